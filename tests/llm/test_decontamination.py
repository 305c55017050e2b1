"""Tests for detecting benchmark contamination in documents."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from factorpanel.llm import decontamination
from factorpanel.llm.decontamination import (
    drop_leaks,
    find_leaks,
    index_items,
    mark_leaks,
    overlap,
    split_items,
)
from factorpanel.llm.wand import build_inverted_index, retrieve
from tests.helpers import sorted_rows
from tests.llm.corpora import (
    assert_only_adds_columns,
    make_documents,
    replace_random_words,
    make_table,
    random_text,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [1, 60, 150, 10_000])
def test_retrieval_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(threshold)
    impacts = rng.integers(1, 40, (300, 80)) * (
        rng.random((300, 80)) < 1 / np.arange(1, 81) ** 0.6
    )
    entries, terms = np.nonzero(impacts)
    index = build_inverted_index(entries, terms, impacts[entries, terms])
    queries = rng.integers(-1, 80, (200, 30))
    queries[0] = -1

    scores = np.array(
        [impacts[:, sorted(set(query) - {-1})].sum(axis=1) for query in queries]
    )
    expected = [
        [*hit, scores[*hit]] for hit in np.argwhere(scores >= threshold).tolist()
    ]
    assert (
        sorted(retrieve(index, index.first_postings(queries), threshold).tolist())
        == expected
    )


@pytest.mark.parametrize("index_terms", [700, 10**6])
def test_finds_items_at_any_position_without_false_positives(spark, index_terms):
    rng = Random(13)
    items = [
        (n, random_text(rng, rng.choice([12, 40, 200])), random_text(rng, 10))
        for n in range(30)
    ]
    texts, expected = [], []
    for item_id, question, answer in items:
        words = f"{question} {answer}".split()
        variants = [
            (f"{question} {answer}", True),
            (f"Q: {question.upper()}\nAnswer: {answer.replace(' ', ' - ')}", True),
            (f"{replace_random_words(rng, question, 1)} {answer}", True),
            (question, False),
            (" ".join(rng.sample(words, len(words))), False),
            ("", False),
        ]
        for variant, is_leak in variants:
            expected += [(len(texts), item_id)] * is_leak
            prefix, suffix = (
                random_text(rng, rng.choice([0, 1, 63, 100, 500])) for _ in range(2)
            )
            texts.append(f"{prefix} {variant} {suffix}")
    docs = make_documents(spark, texts)
    benchmark = make_table(spark, items, ITEMS_SCHEMA)
    leaks = find_leaks(docs, benchmark, index_terms=index_terms)
    assert sorted_rows(leaks.select("doc_id", "item_id")) == sorted_rows(expected)


def test_score_is_bm25_normalised_by_item_self_score(spark):
    items = [
        (0, "a b c a d e", "f g h i"),
        (1, "a b x y z", None),
        (2, "a q r s t u i", None),
    ]
    terms = [f"{question} {answer or ''}".split() for _, question, answer in items]

    def bm25(query: str) -> float:
        score = 0
        length_ratio = len(terms[0]) / np.mean(
            [len(item_terms) for item_terms in terms]
        )
        for term in set(query.split()):
            tf = terms[0].count(term)
            df = sum(term in item_terms for item_terms in terms)
            idf = math.log(1 + (len(terms) - df + 0.5) / (df + 0.5))
            score += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * length_ratio))
        return score

    text = "so a b c a and f g h"
    [leak] = find_leaks(
        make_documents(spark, [text]), make_table(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert leak[2:] == pytest.approx(
        (0, bm25(text) / bm25(" ".join(terms[0])), 4 / 6, 3 / 4), 1e-4
    )


def test_short_items_require_full_match_and_cjk_items_match_by_character(spark):
    # Synthetic benchmark items.
    items = [
        (0, "Capital of France?", "Paris"),
        (1, "中国的首都是哪座城市？", "答案是北京"),
    ]
    texts = [
        "He knew the capital of France: PARIS.",
        "Paris is the capital of France.",
        "老师问我们中国的首都是哪座城市，答案是北京啊",
        "北京是中国的一座城市，答案首都是哪",
    ]
    leaks = find_leaks(
        make_documents(spark, texts), make_table(spark, items, ITEMS_SCHEMA)
    )
    assert sorted_rows(leaks.select("doc_id", "item_id")) == [(0, 0), (2, 1)]


def test_long_item_is_verified_once_when_multiple_passages_match(spark, monkeypatch):
    rng, verified_lengths = Random(17), []
    question = random_text(rng, 12_000)
    answer = random_text(rng, 4_000)
    index_files = index_items(make_table(spark, [(7, question, answer)], ITEMS_SCHEMA))

    def overlap_spy(item_part, text):
        verified_lengths.append(len(item_part))
        return overlap(item_part, text)

    monkeypatch.setattr(decontamination, "overlap", overlap_spy)
    text = f"{random_text(rng, 500)} {question} {answer} {random_text(rng, 500)}"
    batch = pa.record_batch({"doc_id": [1], "digest": [2], "text": [text]})
    [leaks] = decontamination.search_batches(
        [batch], index_files, min_score=0.5, min_overlap=0.5
    )
    assert sorted_rows(pa.table(leaks)) == [
        (1, 2, 7, 1, 1, 1)
    ] and verified_lengths == [12_000, 4_000]


def test_splits_item_text_into_question_and_answer(spark):
    items = make_table(
        spark, enumerate(["a b\nc d e f", None, ""], 1), "item_id long, text string"
    )
    assert sorted_rows(split_items(items)) == [
        (1, "a b c d", "e f"),
        (2, None, None),
        (3, "", ""),
    ]


def test_handles_edge_case_rows_and_items(
    spark, without_broadcasts, odd_docs, odd_rows, no_docs
):
    duplicate_text, long_text, null_id_text = (odd_rows[n][1] for n in (4, 6, -2))
    items = [
        (1, duplicate_text, None),
        (1, duplicate_text, None),
        (2, "", long_text[-300:]),
        (None, null_id_text, ""),
    ]
    items = make_table(spark, [*items, (3, None, None), (4, "one", "")], ITEMS_SCHEMA)
    leaks = find_leaks(odd_docs, items, index_terms=20)
    marked = mark_leaks(odd_docs, leaks)
    assert_only_adds_columns(marked, odd_docs, "contaminated", "item_ids")
    contaminated = sorted_rows(
        marked.filter("contaminated").select("doc_id", "item_ids")
    )
    assert contaminated == [
        (3, [4]),
        (4, [1]),
        (4, [1]),
        (5, [1]),
        (6, [2]),
        (None, []),
    ]
    clean = marked.filter("NOT contaminated").drop("contaminated", "item_ids")
    assert_only_adds_columns(drop_leaks(odd_docs, leaks), clean)
    assert (
        find_leaks(no_docs, items).isEmpty()
        and find_leaks(odd_docs, items.limit(0)).isEmpty()
    )
