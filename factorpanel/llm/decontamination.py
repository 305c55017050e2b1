"""Find training documents that contain benchmark test items.

Tasks build a sharded BM25 index of the items, which every executor memory-maps. Each document
passage is run as a query against the shards in the task that reads it. Passages overlap by half, so
an item segment is always fully contained in one of them. Retrieval ignores word order, so the text
around an item's hits is then verified against its question and answer. Matching ignores case and
punctuation.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.frames import alias_columns, apply_text_udf, row_key, join_lookup
from factorpanel.llm.key_lists import bloom_anti_join
from factorpanel.llm.mapped_files import (
    SERIALISED_BATCH_SCHEMA,
    serialise_batch,
    read_mapped_batches,
    distribute_batches,
)
from factorpanel.llm.wand import InvertedIndex, build_inverted_index, retrieve
from factorpanel.llm.words import (
    TokenizedTexts,
    iter_chunks,
    run_start_mask,
    concat_ranges,
    split_terms,
    hash_strings,
)
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import create_small_dataframe, stage_as_parquet

# Longer items are indexed in equal segments of at most this many terms. Passages are twice as long.
TERMS_PER_SEGMENT = 64
# Minimum BM25 score for a hit, as a fraction of the segment's score against its own text.
MIN_SCORE = 0.5
# A leak requires shared trigrams to cover this fraction of both the question and the answer.
MIN_OVERLAP = 0.5
OVERLAP_NGRAM_SIZE = 3
# Items this short must match in full and in order, since half their terms could match by chance.
SHORT_ITEM_TERMS = 4
# Terms per index shard, at about 50 bytes each. Each shard is built by one task.
INDEX_TERMS = 1_000_000
K1, B = 1.2, 0.75

# Impacts are integers, scaled so that a segment scores about this much against its own text.
_SCORE_SCALE = 1 << 20
_PASSAGE_BATCH_SIZE = 2_048
_ITEM_FIELDS = ("question", "answer")
_MATCH_METRICS = ("score", "question_overlap", "answer_overlap")


class _IndexShard(NamedTuple):
    """An inverted index of segments over the sorted hashes in ``terms``, plus their source items.

    ``item_of`` maps each segment to a position in ``item_ids``. Within ``item_terms``, item ``i``
    has its question at ``offsets[i]:answers[i]`` and its answer at ``answers[i]:offsets[i + 1]``.
    """

    index: InvertedIndex
    terms: np.ndarray
    item_of: np.ndarray
    item_terms: np.ndarray
    offsets: np.ndarray
    answers: np.ndarray
    item_ids: pa.Array


def split_items(benchmark: DataFrame) -> DataFrame:
    """Return ``item_id, question, answer``, using the last third of each ``text`` as the answer."""
    words = benchmark.select(
        "item_id", F.regexp_extract_all("text", F.lit(r"\S+"), 0).alias("all")
    )
    return words.selectExpr(
        "item_id",
        "array_join(slice(all, 1, int(size(all) - size(all) div 3)), ' ') AS question",
        "array_join(slice(all, int(size(all) - size(all) div 3) + 1, size(all)), ' ') AS answer",
    )


def _hash_terms(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    return pa.LargeListArray.from_arrays(terms.offsets, terms.hashes().view(np.int64))


def _build_bm25_postings(items: DataFrame) -> DataFrame:
    """Build ``item, piece, term, impact`` postings using benchmark-wide BM25 statistics."""
    segment_terms = items.selectExpr(
        "item", "size(terms) AS n", "posexplode(terms) AS (position, term)"
    ).selectExpr(
        "item", f"position * ceil(n / {TERMS_PER_SEGMENT}) div n AS piece", "term"
    )
    term_freqs = stage_as_parquet(
        segment_terms.groupBy("item", "piece", "term").agg(F.count("*").alias("tf"))
    )
    n_segments, n_terms = term_freqs.agg(
        F.count_distinct("item", "piece"), F.sum("tf")
    ).first()
    doc_freqs = term_freqs.groupBy("term").agg(F.count("*").alias("df"))

    tf = F.col("tf")
    df = F.col("df")
    segment_window = Window.partitionBy("item", "piece")
    idf = F.log1p((n_segments - df + 0.5) / (df + 0.5))
    relative_length = F.sum(tf).over(segment_window) * n_segments / n_terms
    weight = idf * tf * (K1 + 1) / (tf + K1 * (1 - B + B * relative_length))
    weighted = join_null_safe(term_freqs, doc_freqs, ["term"]).withColumn(
        "weight", weight
    )
    impact = F.ceil(
        _SCORE_SCALE * F.col("weight") / F.sum("weight").over(segment_window)
    )
    return stage_as_parquet(
        weighted.select("item", "piece", "term", impact.alias("impact"))
    )


def _build_index_shard(items: pa.Table, postings: pa.Table) -> pa.Table:
    """Build an :class:`_IndexShard`, serialised as a single row with one list column per array."""
    items = items.sort_by("item").combine_chunks().to_batches()[0]
    postings = postings.sort_by([("item", "ascending"), ("piece", "ascending")])
    item, segment, term, impact = (
        column.to_numpy() for column in postings.drop("part").columns
    )
    is_segment_start = run_start_mask(item) | run_start_mask(segment)
    terms, term_ids = np.unique(term, return_inverse=True)
    index = build_inverted_index(np.cumsum(is_segment_start) - 1, term_ids, impact)
    item_of = np.searchsorted(items["item"].to_numpy(), item[is_segment_start])
    item_terms = items["terms"].values
    offsets = items["terms"].offsets.to_numpy()
    answer_offsets = offsets[:-1] + items["n_question"].to_numpy()
    arrays = [
        *index[1:],
        terms,
        item_of,
        item_terms,
        offsets,
        answer_offsets,
        items["item_id"],
    ]
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    return pa.table(
        serialise_batch(
            pa.record_batch(columns, [*index._fields[1:], *_IndexShard._fields[1:]])
        )
    )


def _load_index_shard(stored: pa.RecordBatch) -> _IndexShard:
    def read_arrays(names: Sequence[str]) -> list[np.ndarray]:
        return [stored[name].values.to_numpy() for name in names]

    index = InvertedIndex(
        len(stored["item_of"].values), *read_arrays(InvertedIndex._fields[1:])
    )
    return _IndexShard(
        index, *read_arrays(_IndexShard._fields[1:-1]), stored["item_ids"].values
    )


def index_items(items: DataFrame, index_terms: int = INDEX_TERMS) -> tuple[str, ...]:
    """Index all items with at least one term and return the shard file names on the executors."""
    question, answer = (
        apply_text_udf(_hash_terms, "array<long>", field) for field in _ITEM_FIELDS
    )
    hashed = stage_as_parquet(
        items.select(
            "item_id",
            *(F.make_valid_utf8(field).alias(field) for field in _ITEM_FIELDS),
        )
        .distinct()
        .select(
            F.xxhash64("item_id", "question", F.lit(""), "answer").alias("item"),
            "item_id",
            F.concat(question, answer).alias("terms"),
            F.size(question).alias("n_question"),
        )
    ).filter("size(terms) > 0")
    n_shards = math.ceil(
        (hashed.agg(F.sum(F.size("terms"))).first()[0] or 0) / index_terms
    )
    if not n_shards:
        return ()
    items_by_shard, postings_by_shard = (
        df.withColumn("part", F.pmod("item", F.lit(n_shards))).groupBy("part")
        for df in (hashed, _build_bm25_postings(hashed))
    )
    return distribute_batches(
        items_by_shard.cogroup(postings_by_shard).applyInArrow(
            _build_index_shard, SERIALISED_BATCH_SCHEMA
        )
    )


def _search_passages(
    terms: TokenizedTexts, vocabulary: np.ndarray, shard: _IndexShard, threshold: int
) -> np.ndarray:
    """Return ``item, row, start, score`` for every passage hit, sorted by those fields."""
    term_ids = np.searchsorted(shard.terms, vocabulary)
    index = shard.index
    term_ids[shard.terms.take(term_ids, mode="clip") != vocabulary] = -1
    postings = np.append(
        index.first_postings(term_ids)[terms.codes], np.int32(index.end())
    )

    lengths = np.diff(terms.offsets)
    passage_counts = np.maximum((lengths - 1) // TERMS_PER_SEGMENT, lengths > 0)
    rows = np.repeat(np.arange(len(lengths)), passage_counts)
    starts = terms.offsets[rows] + TERMS_PER_SEGMENT * concat_ranges(0, passage_counts)
    text_ends = terms.offsets[rows + 1]
    hit_batches = [np.empty((4, 0), np.int64)]
    for batch_start in range(0, len(rows), _PASSAGE_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _PASSAGE_BATCH_SIZE)
        positions = starts[batch_slice, None] + np.arange(2 * TERMS_PER_SEGMENT)
        cursors = postings[
            np.where(positions < text_ends[batch_slice, None], positions, -1)
        ]
        passages, segments, scores = retrieve(index, cursors, threshold).T
        items = shard.item_of[segments]
        # Short items must match in full, and a passage that contains one gets the full score.
        is_short = shard.offsets[items + 1] - shard.offsets[items] <= SHORT_ITEM_TERMS
        hits = np.array(
            [items, rows[batch_slice][passages], starts[batch_slice][passages], scores]
        )
        hit_batches.append(hits[:, ~is_short | (scores >= _SCORE_SCALE)])
    hits = np.hstack(hit_batches)
    return hits[:, np.lexsort(hits[::-1])]


def _hash_ngrams(terms: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` terms."""
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.int64)
    for offset in range(length):
        hashes *= 1_000_003
        hashes += terms[offset : offset + len(hashes)]
    return hashes


def overlap(
    field_terms: np.ndarray, text: np.ndarray, run: int = OVERLAP_NGRAM_SIZE
) -> float | None:
    """Return the fraction of ``field_terms`` covered by n-grams that also occur in ``text``.

    ``run`` is the n-gram size. Returns None if ``field_terms`` is empty.
    """
    if not (run := min(run, len(field_terms))):
        return None
    field_ngrams = _hash_ngrams(field_terms, run)
    text_ngrams = _hash_ngrams(text, run)
    text_ngrams.sort()
    is_shared = np.searchsorted(text_ngrams, field_ngrams) < np.searchsorted(
        text_ngrams, field_ngrams, "right"
    )
    return np.count_nonzero(np.convolve(is_shared, np.ones(run, int))) / len(
        field_terms
    )


def _find_verified_matches(
    terms: TokenizedTexts,
    vocabulary: np.ndarray,
    shard: _IndexShard,
    min_score: float,
    min_overlap: float,
) -> dict[tuple[int, int], list]:
    """Return the best metrics for each verified ``(row, item)`` match. Nearby hits are merged."""
    items, rows, starts, scores = _search_passages(
        terms, vocabulary, shard, math.ceil(min_score * _SCORE_SCALE)
    )
    # The rest of the item may lie on either side of a passage.
    item_lengths = shard.offsets[items + 1] - shard.offsets[items]
    span_starts = np.maximum(starts - item_lengths, terms.offsets[rows])
    span_ends = np.minimum(
        starts + 2 * TERMS_PER_SEGMENT + item_lengths, terms.offsets[rows + 1]
    )
    is_group_start = (
        run_start_mask(items)
        | run_start_mask(rows)
        | (span_starts > np.roll(span_ends, 1))
    )
    matches = {}
    for first, end in pairwise([*np.flatnonzero(is_group_start), len(is_group_start)]):
        row, item = rows[first], items[first]
        context = vocabulary[terms.codes[span_starts[first] : span_ends[end - 1]]]
        item_terms = shard.item_terms[shard.offsets[item] : shard.offsets[item + 1]]
        if len(item_terms) > SHORT_ITEM_TERMS or overlap(
            item_terms, context, len(item_terms)
        ):
            fields = np.split(item_terms, [shard.answers[item] - shard.offsets[item]])
            overlaps = [overlap(field_terms, context) for field_terms in fields]
            if all(ratio is None or ratio >= min_overlap for ratio in overlaps):
                metrics = [min(scores[first:end].max() / _SCORE_SCALE, 1.0), *overlaps]
                matches[row, item] = max(metrics, matches.get((row, item), metrics))
    return matches


def search_batches(
    batches: Iterator[pa.RecordBatch], files: Sequence[str], **limits: float
) -> Iterator[pa.RecordBatch]:
    """Yield the leaks in one partition of ``doc_id, digest, text`` using the index in ``files``."""
    shards = list(map(_load_index_shard, read_mapped_batches(files)))
    for batch in batches:
        for chunk_slice, texts in iter_chunks(batch["text"]):
            terms = split_terms(texts)
            vocabulary = hash_strings(terms.vocabulary).view(np.int64)
            for shard in shards:
                if matches := _find_verified_matches(
                    terms, vocabulary, shard, **limits
                ):
                    rows, items = np.array(list(matches)).T
                    leaks = batch[chunk_slice].select(["doc_id", "digest"]).take(rows)
                    leaks = leaks.append_column("item_id", shard.item_ids.take(items))
                    for name, values in zip(
                        _MATCH_METRICS, zip(*matches.values()), strict=True
                    ):
                        leaks = leaks.append_column(
                            name, pa.array(values, pa.float64())
                        )
                    yield leaks


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    min_overlap: float = MIN_OVERLAP,
    index_terms: int = INDEX_TERMS,
) -> DataFrame:
    """Find which ``items`` (``item_id, question, answer``) each document contains.

    Returns one row per document and matched item, with ``doc_id, digest, item_id`` and the best
    match's ``score``, ``question_overlap`` and ``answer_overlap``. A null or empty question or
    answer has a null overlap, and only the other field is checked. Items are deduplicated, but
    duplicate documents are each reported. Null ids are preserved, and null or empty texts never
    match. Long texts and items are not truncated, and ``docs`` is scanned once.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    texts = docs.select(
        *alias_columns(row_key()), F.make_valid_utf8("text").alias("text")
    )
    schema = texts.drop("text").schema.toNullable()
    schema.add("item_id", items.schema["item_id"].dataType)
    for name in _MATCH_METRICS:
        schema.add(name, "double")
    if not (files := index_items(items, index_terms)):
        return create_small_dataframe(docs.sparkSession, [], schema)
    search = partial(
        search_batches, files=files, min_score=min_score, min_overlap=min_overlap
    )
    return texts.mapInArrow(search, schema)


def mark_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated`` and the sorted ``item_ids`` from the result of :func:`find_leaks`."""
    summary = leaks.groupBy(*row_key()).agg(
        F.sort_array(F.collect_set("item_id")).alias("ids")
    )
    return join_lookup(
        docs,
        summary,
        row_key(),
        lambda match: {
            "contaminated": match.isNotNull(),
            "item_ids": F.coalesce(match["ids"], F.array()),
        },
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents reported by :func:`find_leaks`, leaving all other rows unchanged."""
    rows = docs.select(*alias_columns(row_key()), F.struct("*").alias("row"))
    return bloom_anti_join(rows, leaks.select(*row_key()).distinct()).select("row.*")
