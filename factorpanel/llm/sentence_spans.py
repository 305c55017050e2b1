"""Deduplicate passages across a corpus by hashing spans of consecutive sentences.

A span is a shortest run that meets the minimum sentence and word counts. One starts and one ends at
every sentence, so a longer duplicate passage is fully covered by its spans. The search uses only a
hash and a document id per span; a text is shuffled only if it may have matches to join with.

By default, only whole sentences are removed. For text with little punctuation, callers can enable
word windows, selected by winnowing (Schleimer, Wilkerson and Aiken, 2003), as fallback spans.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import apply_text_udf, struct_array
from factorpanel.llm.key_lists import split_by_bloom_filter, join_sparse_lookup
from factorpanel.llm.words import (
    TokenizedTexts,
    distinct,
    from_utf8,
    lengths_to_offsets,
    offsets_to_row_ids,
    hash_spans,
    mix64,
    sentence_offsets,
    split_words,
    to_utf8,
)
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import stage_as_parquet

MIN_SENTENCES = 2
# Shorter spans repeat by chance or because they are common phrases.
MIN_WORDS = 20

_REMOVAL_RESULT_FIELDS = {
    "text": "string",
    "n_removed_sentences": "long",
    "n_removed_words": "long",
}


class _SpanSize(NamedTuple):
    """The minimum ``sentences`` and ``words`` per span.

    If ``passage`` is set, every passage of that many words must contain a span.
    """

    sentences: int
    words: int
    passage: int | None

    @property
    def window(self) -> int:
        """The window length in words. A single sentence at least this long is also a span."""
        return max(self.passage * 4 // 5, self.words)


class _Spans(NamedTuple):
    """The spans of a batch of texts as word ranges ``[first, end)``, sorted by position."""

    words: TokenizedTexts
    sentences: np.ndarray
    rows: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def new_in_text(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each span within its text."""
        codes = (
            pa.array(self.hashes + mix64(self.rows))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _find_sentence_spans(
    words: TokenizedTexts, sentences: np.ndarray, size: _SpanSize
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end word indices of the spans made of whole sentences."""
    bounds = np.arange(len(sentences))
    forward_ends = np.maximum(
        np.searchsorted(sentences, sentences + size.words), bounds + size.sentences
    )
    backward_starts = np.searchsorted(sentences, sentences - size.words, "right") - 1
    long_sentences = (
        np.flatnonzero(np.diff(sentences) >= size.window)
        if size.passage
        else bounds[:0]
    )
    starts = np.concatenate(
        [bounds, np.minimum(backward_starts, bounds - size.sentences), long_sentences]
    )
    ends = np.concatenate([forward_ends, bounds, long_sentences + 1])
    in_bounds = (starts >= 0) & (ends < len(bounds))
    starts, ends = starts[in_bounds], ends[in_bounds]
    rows = offsets_to_row_ids(np.searchsorted(sentences, words.offsets))
    in_one_text = rows[starts] == rows[ends - 1]
    return sentences[starts[in_one_text]], sentences[ends[in_one_text]]


def _find_window_starts(
    hashes: np.ndarray,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    size: _SpanSize,
) -> np.ndarray:
    """Return a window's start index for each passage that contains none of the given spans.

    The window starts at the word with the minimum hash among the positions where it fits. Every
    copy of the passage selects the same word, as do most overlapping passages.
    """
    positions = np.arange(len(hashes))
    min_span_ends = np.full(len(hashes) + 1, len(hashes))
    np.minimum.at(min_span_ends, starts, ends)
    # Ignore spans on the passage boundary, since they depend on words outside the passage.
    next_span_end = np.minimum.accumulate(min_span_ends[::-1])[::-1][1:]
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    uncovered = np.flatnonzero(
        positions + size.passage <= np.minimum(next_span_end, text_end)
    )
    return uncovered + hashes[
        uncovered[:, None] + np.arange(size.passage - size.window + 1)
    ].argmin(axis=1)


def _find_spans(texts: pa.Array, size: _SpanSize) -> _Spans:
    words = split_words(texts)
    sentences = sentence_offsets(texts, words)
    hashes = words.hashes()
    starts, ends = _find_sentence_spans(words, sentences, size)
    if size.passage:
        window_starts = _find_window_starts(hashes, words.offsets, starts, ends, size)
        starts = np.append(starts, window_starts)
        ends = np.append(ends, window_starts + size.window)
    starts, ends = np.divmod(
        distinct(starts * (len(hashes) + 1) + ends), len(hashes) + 1
    )
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    return _Spans(
        words, sentences, rows, starts, ends, hash_spans(hashes, starts, ends)
    )


def _hash_spans(texts: pa.Array, size: _SpanSize) -> pa.Array:
    spans = _find_spans(texts, size)
    is_first = spans.new_in_text()
    offsets = lengths_to_offsets(
        np.bincount(spans.rows[is_first], minlength=len(texts))
    )
    return pa.LargeListArray.from_arrays(offsets, spans.hashes[is_first].view(np.int64))


def _remove_spans(texts: pa.Array, seen_before: pa.Array, size: _SpanSize) -> pa.Array:
    spans = _find_spans(texts, size)
    seen = pc.list_flatten(seen_before).to_numpy().view(np.uint64)
    seen = seen + mix64(pc.list_parent_indices(seen_before).to_numpy())
    is_duplicate = (
        np.isin(spans.hashes + mix64(spans.rows), seen) | ~spans.new_in_text()
    )
    # Merge overlapping spans into intervals, each of which lies within one text.
    starts = spans.firsts[is_duplicate]
    max_ends = np.maximum.accumulate(spans.ends[is_duplicate])
    is_new_interval = starts >= np.append(0, max_ends)[:-1]
    starts = starts[is_new_interval]
    ends = max_ends[np.roll(is_new_interval, -1)]
    rows = spans.rows[is_duplicate][is_new_interval]

    (data, text_offsets), words = to_utf8(texts), spans.words
    has_next_word = ends < words.offsets[rows + 1]
    byte_ends = np.where(
        has_next_word, words.starts.take(ends, mode="clip"), text_offsets[rows + 1]
    )
    lengths = np.diff(
        np.ravel([words.starts[starts], byte_ends], "F"), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    n_boundaries = spans.sentences.searchsorted(
        ends, "right"
    ) - spans.sentences.searchsorted(starts)
    return struct_array(
        text=from_utf8(
            retained_bytes, text_offsets - lengths_to_offsets(sum_by_row(lengths[1::2]))
        ),
        n_removed_sentences=sum_by_row(np.maximum(n_boundaries - 1, 0)),
        n_removed_words=sum_by_row(ends - starts),
    )


def find_repeated_spans(
    docs: DataFrame,
    min_sentences: int = MIN_SENTENCES,
    min_words: int = MIN_WORDS,
    passage_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id, span, first_doc_id`` for each span that also occurs under a lower id."""
    if min(min_sentences, min_words) < 1:
        raise ValueError("a span needs at least one sentence and one word")
    if passage_words is not None and passage_words < min_words:
        raise ValueError("passage_words must be at least min_words")
    hash_fn = partial(
        _hash_spans, size=_SpanSize(min_sentences, min_words, passage_words)
    )
    spans = stage_as_parquet(
        docs.filter("doc_id IS NOT NULL").select(
            "doc_id", apply_text_udf(hash_fn, "array<long>", "text").alias("spans")
        )
    ).select("doc_id", F.explode("spans").alias("span"))
    shared_spans = stage_as_parquet(
        spans.groupBy("span")
        .agg(
            F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id")
        )
        .filter("first_doc_id < last_doc_id")
        .drop("last_doc_id")
    )
    candidates = split_by_bloom_filter(spans, shared_spans.select("span")).doubtful
    return join_null_safe(candidates, shared_spans, ["span"]).filter(
        "doc_id > first_doc_id"
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_sentences: int = MIN_SENTENCES,
    min_words: int = MIN_WORDS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove the sentences of duplicate spans from ``text``, keeping each span's first occurrence.

    The first occurrence is the earliest in the document with the lowest ``doc_id``. Spans are
    compared by their words, ignoring whitespace. A sentence is removed with its trailing
    whitespace; all other bytes are preserved. Adds ``n_removed_sentences`` and ``n_removed_words``.

    If ``passage_words`` is given, no duplicate passage of that many words is left intact. If the
    passage contains no whole-sentence span, the duplicate words are removed from their sentence.

    All rows are kept, even if their text becomes empty, and null text stays null. Very long texts
    are searched in full. Rows with the same id are not deduplicated against each other. A row with
    a null id is deduplicated only within its own text.
    """
    duplicates_by_doc = (
        find_repeated_spans(docs, min_sentences, min_words, passage_words)
        .groupBy("doc_id")
        .agg(F.collect_set("span").alias("spans"))
    )
    remove_fn = partial(
        _remove_spans, size=_SpanSize(min_sentences, min_words, passage_words)
    )
    result_type = ", ".join(map(" ".join, _REMOVAL_RESULT_FIELDS.items()))

    def build_result_columns(match: Column) -> dict[str, Column]:
        result = apply_text_udf(remove_fn, result_type, "text", match["spans"])
        columns = {name: result[name] for name in _REMOVAL_RESULT_FIELDS}
        return {**columns, "text": F.when(F.isnotnull("text"), result["text"])}

    return join_sparse_lookup(
        docs, duplicates_by_doc, {"doc_id": F.col("doc_id")}, build_result_columns
    )
