"""Tests for removing repeated sentence spans and boilerplate lines."""

import re
from collections import defaultdict
from random import Random

import pytest

from factorpanel.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from factorpanel.llm.sentence_spans import remove_repeated_spans
from tests.helpers import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    assert_only_adds_columns,
    make_documents,
    make_table,
    random_text,
    random_word,
)


@pytest.mark.parametrize("settings", [(), (3, 9)])
def test_span_removal_matches_brute_force_search(spark, without_broadcasts, settings):
    rng, (min_sentences, min_words) = Random(3), settings or (2, 20)
    pool = ["A.", "Bé b!", "C c c?", "D d d d.", "E e e e e e e e."]
    pool += [] if settings else ["f " * 11 + "f.", "g " * 69 + "g."]
    texts = [
        "".join(
            rng.choice(pool) + rng.choice([" ", "\n", "  "])
            for _ in range(rng.randint(0, 9))
        )
        for _ in range(60)
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        sentences, removed = re.findall(r"[^.!?]+[.!?]\s*", text), set()
        for start in range(len(sentences)):
            for end in range(start + min_sentences, len(sentences) + 1):
                if (
                    len(span := tuple("".join(sentences[start:end]).split()))
                    >= min_words
                ):
                    removed |= set(range(start, end)) if span in seen else set()
                    seen.add(span)
        cleaned = "".join(
            sentence for n, sentence in enumerate(sentences) if n not in removed
        )
        expected.append(
            (doc_id, cleaned, len(removed), len(text.split()) - len(cleaned.split()))
        )
    assert 10 < sum(row[2] > 0 for row in expected) < 50
    assert_same_rows(
        remove_repeated_spans(make_documents(spark, texts), *settings), expected
    )


def test_repeated_passage_is_kept_only_in_first_document(spark):
    rng = Random(4)
    passage = random_text(rng, 70)
    texts = [
        f"{random_text(rng, 40)}\n{passage * (n % 2)}\n{random_text(rng, 40)}"
        for n in range(40)
    ]
    cleaned = sorted_rows(
        remove_repeated_spans(make_documents(spark, texts)).select("doc_id", "text")
    )
    assert dict(cleaned) == {
        n: text if n == 1 else text.replace(passage + "\n", "")
        for n, text in enumerate(texts)
    }


@pytest.mark.parametrize("stops", [0, 0.02, 0.1])
def test_passage_words_trims_repeated_passages_regardless_of_punctuation(spark, stops):
    rng = Random(15)
    texts, passages = [], []
    for length in [51] * 80 + [rng.randint(52, 400) for _ in range(40)]:
        passage = [
            f"{random_word(rng)}{n}{'.' * (rng.random() < stops)}"
            for n in range(length)
        ]
        passages += [passage, passage]
        for _ in range(2):
            unique_words = [f"own{len(texts)}x{n}" for n in range(rng.randint(0, 60))]
            insert_at = rng.randint(0, len(unique_words))
            texts.append(
                " ".join(unique_words[:insert_at] + passage + unique_words[insert_at:])
            )
    for row in remove_repeated_spans(
        make_documents(spark, texts), passage_words=51
    ).collect():
        before, after, passage = (
            texts[row.doc_id].split(),
            row.text.split(),
            passages[row.doc_id],
        )
        removed = set(before) - set(after)
        assert after == [word for word in before if word not in removed]
        assert row.n_removed_words == len(removed) and removed <= set(passage)
        if row.doc_id % 2:
            assert all(
                len(removed & set(passage[n : n + 51])) >= 20
                for n in range(len(passage) - 50)
            )
        else:
            assert row.text == texts[row.doc_id]


def test_duplicate_long_sentence_is_removed_only_with_passage_words(spark):
    rng = Random(16)
    long, short = (
        " ".join(random_word(rng) for _ in range(length)) for length in (40, 39)
    )
    docs = make_documents(spark, [long, long, short, short])
    assert remove_repeated_spans(docs).filter("n_removed_words > 0").isEmpty()
    cleaned = remove_repeated_spans(docs, passage_words=51)
    assert sorted_rows(cleaned) == [
        (0, long, 0, 0),
        (1, "", 1, 40),
        (2, short, 0, 0),
        (3, short, 0, 0),
    ]


def test_span_removal_handles_edge_case_rows(odd_docs, odd_rows, no_docs):
    cleaned = remove_repeated_spans(odd_docs)
    assert_only_adds_columns(
        cleaned, odd_docs, "text", "n_removed_sentences", "n_removed_words"
    )
    expected = [(doc_id, "" if doc_id == 5 else text) for doc_id, text, *_ in odd_rows]
    assert_same_rows(cleaned.select("doc_id", "text"), expected)
    assert remove_repeated_spans(no_docs).isEmpty()


def test_boilerplate_detection_is_exact_with_low_precision_sketches(
    spark, without_broadcasts
):
    lines = spark.range(1, 400).selectExpr(
        "id AS line", "explode(sequence(1, id)) AS n"
    )
    lines = lines.selectExpr("line", "xxhash64(line, n) AS site")
    boilerplate = find_boilerplate_lines(
        lines.union(lines), min_sites=100, sketch_bits=6
    ).collect()
    assert sorted(row.line for row in boilerplate) == list(range(100, 400))
    assert {row.exact for row in boilerplate} == {True, False}
    assert all(row.n_sites == row.line for row in boilerplate if row.exact)


def test_boilerplate_threshold_counts_distinct_sites_not_occurrences(spark):
    rng = Random(5)
    rows = []
    for n, site in enumerate(rng.choices(["a", "a", "a", "b", "c", "", None], k=100)):
        lines = rng.choices(
            ["", " ", f"own {site}", "all", " all\r", f"x{n % 40}"], k=5
        )
        rows.append((n % 90, "\n".join(lines), site))
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(None, map(str.strip, text.split("\n"))):
            sites_by_line[line] |= {site} - {None}
    expected = []
    for doc_id, text, site in rows:
        retained_lines = [
            line for line in text.split("\n") if len(sites_by_line[line.strip()]) < 3
        ]
        expected.append(
            (doc_id, "\n".join(retained_lines), site, 5 - len(retained_lines))
        )
    docs = make_table(spark, rows, "doc_id long, text string, source string")
    assert_same_rows(remove_boilerplate(docs, min_sites=3), expected)


def test_copies_once_counts_duplicate_documents_once(spark):
    rows = [(n, f"{'story' if n < 5 else n}\nfooter", f"site {n}") for n in range(8)]
    docs = make_table(spark, rows, "doc_id long, text string, source string")
    for copies_once, expected_text in [(False, ""), (True, "story")]:
        cleaned = remove_boilerplate(docs, min_sites=3, copies_once=copies_once)
        assert_same_rows(
            cleaned.select("text"), zip([expected_text] * 5 + ["5", "6", "7"])
        )


def test_boilerplate_removal_handles_edge_case_rows(odd_docs, odd_rows, no_docs):
    assert_only_adds_columns(remove_boilerplate(odd_docs), odd_docs, "n_removed_lines")
    cleaned = remove_boilerplate(odd_docs, min_sites=1).select("text")
    expected = [
        "" if site and (text or "").strip() else text
        for _, text, _, site, _ in odd_rows
    ]
    assert_same_rows(cleaned, zip(expected))
    assert remove_boilerplate(no_docs).isEmpty()
