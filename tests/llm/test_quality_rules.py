"""Tests for the quality rule cascade."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorpanel.llm.quality_rules import (
    METRICS,
    RULES,
    TOO_SHORT,
    RuleProfile,
    QualityRule,
    apply_rules,
    order_rules,
    profile_rules,
    run_cascade,
)
from tests.helpers import sorted_rows
from tests.llm.corpora import assert_only_adds_columns, make_documents, random_text

TEXT_FRAGMENTS = ["a ", "a a a a a ", "B", "é\xa0", "#|", "\n", "\r\n", "\x0b", "🙂"]


def reference_metrics(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
    }


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), min_size=1
    )
)
@settings(deadline=None)
def test_metrics_match_reference(texts):
    for name, metric_fn in METRICS.items():
        assert list(metric_fn(pa.array(texts))) == [
            reference_metrics(text)[name] for text in texts
        ]


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    expensive, cheap, redundant, free = map(
        QualityRule, ("dear", "cheap", "twin", "free"), "abcb"
    )
    outcomes = {
        frozenset(["dear"]): 50,
        frozenset(["cheap", "twin"]): 20,
        frozenset(["free"]): 1,
    }
    profile = RuleProfile({"a": 10.0, "b": 1.0, "c": 2.0}, outcomes)
    assert order_rules([expensive, redundant, free, cheap], profile) == [
        cheap,
        free,
        expensive,
        redundant,
    ]


def test_each_rule_rejects_matching_text_regardless_of_order(spark):
    # One clean text, plus a synthetic low-quality text for each rule.
    clean_text = random_text(Random(12), 100)
    texts = {
        None: clean_text,
        "too_short": "just a few words",
        "repetitive": " ".join(clean_text.split() * 2),
        "symbols": clean_text.replace(" ", "# "),
        "word_length": clean_text.replace("a", "a" * 30),
        "shouting": clean_text.upper(),
        "duplicate_lines": "\nmenu\n\nmenu\n".join(clean_text.split(" ", 9)),
    }
    docs = make_documents(spark, texts.values())
    for result in (run_cascade(docs), apply_rules(docs, RULES[::-1])):
        expected = [(n, name, name is None) for n, name in enumerate(texts)]
        assert sorted_rows(result.select("doc_id", "rejected_by", "kept")) == expected
    profile = profile_rules(docs)
    assert profile.outcomes == {frozenset([name]) - {None}: 1 for name in texts}
    assert profile.seconds.keys() == METRICS.keys()


def test_rejected_text_skips_remaining_metrics(spark):
    def fail_on_rejected_text(texts: pa.Array) -> np.ndarray:
        if "short" in texts.to_pylist():
            raise ValueError("measured a rejected text")
        return np.zeros(len(texts))

    docs = make_documents(spark, ["short", "word " * 10])
    rules = [TOO_SHORT, QualityRule("late", "touchy")]
    result = apply_rules(
        docs.coalesce(1), rules, {**METRICS, "touchy": fail_on_rejected_text}
    )
    assert sorted_rows(result.select("doc_id", "kept")) == [(0, False), (1, True)]


def test_handles_edge_case_rows(odd_docs, no_docs):
    result = run_cascade(odd_docs, report=list(METRICS))
    assert_only_adds_columns(result, odd_docs, *METRICS, "rejected_by", "kept")
    for text, kept, *counts in sorted_rows(result.select("text", "kept", *METRICS)):
        assert counts == list(reference_metrics(text or "").values()) and kept == (
            counts[0] >= 10
        )
    assert run_cascade(no_docs).isEmpty()
