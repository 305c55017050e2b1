"""Tests for text splitting and n-gram hashing on Arrow batches."""

import re
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from factorpanel.llm.words import (
    iter_chunks,
    hash_ngrams,
    split_sentences,
    split_terms,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text("ab É漢.\n\r\t\x0b\x1c\x85\xa0", max_size=30), min_size=1
)


def split_by_offsets(values: list, offsets) -> list[list]:
    return [values[start:end] for start, end in pairwise(offsets)]


@given(TEXTS)
@settings(deadline=None)
def test_words_and_ngrams_match_regex_reference(texts):
    [(_, chunk)] = iter_chunks(pa.array(["sliced away", *texts], pa.string())[1:])
    words = split_words(chunk)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    assert (
        split_by_offsets(words.vocabulary.take(words.codes).to_pylist(), words.offsets)
        == expected
    )

    hashes, _ = hash_ngrams(words.hashes(), words.offsets, 3)
    ngrams = [
        tuple(tokens[n : n + 3])
        for tokens in expected
        if tokens
        for n in range(max(len(tokens) - 2, 1))
    ]
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_split_terms_lowercases_and_drops_punctuation():
    terms = split_terms(pa.array(["«ÉTÉ»,x2—Y_z!!"]))
    assert terms.vocabulary.take(terms.codes).to_pylist() == ["été", "x2", "y", "z"]


def test_sentences_end_at_punctuation_newline_or_end_of_text():
    sentences, offsets = split_sentences(
        pa.array(['Pi is 3.14. "Yes!" No\nmore', "", "Next"])
    )
    assert split_by_offsets(sentences.to_pylist(), offsets) == [
        ["Pi is 3.14. ", '"Yes!" ', "No\n", "more"],
        [],
        ["Next"],
    ]
