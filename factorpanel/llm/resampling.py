"""Select the documents that best match a target distribution, using importance resampling.

This follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Word
n-grams are hashed into buckets, and a document's weight is the mean log ratio of its buckets'
probabilities in the target and in the corpus. Taking the top weights after adding Gumbel noise
samples without replacement. Each text is read once to compute bucket counts and is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import alias_columns, apply_text_udf, row_key, struct_array
from factorpanel.llm.key_lists import bloom_semi_join
from factorpanel.llm.prefix_crc import compute_prefix_crcs, compute_substring_crcs
from factorpanel.llm.words import (
    ALPHANUMERIC,
    lengths_to_offsets,
    split_chunk,
    offsets_to_row_ids,
    count_values_across_parts,
    to_utf8,
)
from factorpanel.operators.keyed import union_all
from factorpanel.operators.ranking import with_positions
from factorpanel.runtime import stage_as_parquet

# Logarithms are stored as integer thousandths so that sums do not depend on summation order.
LOG_WEIGHT_SCALE = 1_000
# Capped because the log ratios of all buckets are sent to every task.
MAX_BUCKETS = 1 << 22


class FeatureConfig(NamedTuple):
    """Word n-grams of length 1 to ``longest``, hashed with CRC-32 into ``buckets`` buckets."""

    longest: int = 1
    buckets: int = 10_000


class SamplingConfig(NamedTuple):
    """Sample ``percent`` of the documents with at least ``min_words``, using ``seed`` for noise."""

    percent: int = 10
    min_words: int = 20
    seed: int = 2024


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lower-cased, space-terminated words, their end positions and per-text word offsets."""
    data, offsets = to_utf8(pc.ascii_lower(texts))
    data = np.insert(data, offsets[1:], ord(" "))
    keep_mask = ALPHANUMERIC[data]
    separators = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    data[separators], keep_mask[separators] = ord(" "), True
    data = data[keep_mask]
    word_offsets = np.searchsorted(separators, offsets + np.arange(len(offsets)))
    return data, np.flatnonzero(data == ord(" ")), word_offsets


def bucket_counts(texts: pa.Array, features: FeatureConfig) -> pa.Array:
    """Return each text's ``n_words``, its ``buckets`` in ascending order and their ``counts``."""
    n_words = np.zeros(len(texts), np.int64)

    def iter_row_bucket_keys() -> Iterator[np.ndarray]:
        for part, overlap in split_chunk(texts, features.longest - 1, ALPHANUMERIC):
            data, ends, offsets = _normalise_texts(part)
            prefix_crcs = compute_prefix_crcs(data)
            starts = np.append(0, ends + 1)
            rows = offsets_to_row_ids(offsets)
            n_words[:] += np.diff(offsets) - overlap
            for lookback in range(features.longest):
                last_words = np.arange(max(lookback, overlap), len(ends))
                last_words = last_words[rows[last_words - lookback] == rows[last_words]]
                crcs = compute_substring_crcs(
                    prefix_crcs, starts[last_words - lookback], ends[last_words]
                )
                yield rows[last_words] * features.buckets + crcs % features.buckets

    keys, counts = count_values_across_parts(iter_row_bucket_keys())
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * features.buckets)
    return struct_array(
        n_words=n_words,
        buckets=pa.LargeListArray.from_arrays(offsets, keys % features.buckets),
        counts=pa.LargeListArray.from_arrays(offsets, counts),
    )


def _extract_ngram_counts(
    texts: DataFrame, features: FeatureConfig, *passthrough_cols: Column
) -> DataFrame:
    bag_type = "n_words long, buckets array<int>, counts array<int>"
    bag = apply_text_udf(partial(bucket_counts, features=features), bag_type, "text")
    return (
        texts.select(*passthrough_cols, bag.alias("bag"))
        .select("*", "bag.*")
        .drop("bag")
    )


def _sum_bucket_counts(ngram_counts: DataFrame, buckets: int) -> np.ndarray:
    """Return the total feature count per bucket across all rows."""
    exploded = ngram_counts.select(
        "counts", F.posexplode("buckets").alias("place", "bucket")
    )
    summed = (
        exploded.groupBy("bucket")
        .agg(F.sum(F.get("counts", "place")).alias("total"))
        .toArrow()
    )
    totals = np.zeros(buckets, np.int64)
    totals[summed["bucket"].to_numpy()] = summed["total"].to_numpy()
    return totals


def _compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing."""
    numerator = (target_counts + 1.0) * float(corpus_counts.sum() + len(corpus_counts))
    denominator = (corpus_counts + 1.0) * float(
        target_counts.sum() + len(target_counts)
    )
    return np.floor(LOG_WEIGHT_SCALE * np.log(numerator / denominator)).astype(np.int64)


def _importance_weight(log_ratios: np.ndarray) -> Column:
    def compute_weights(buckets: pa.Array, counts: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(pc.list_value_length(counts).to_numpy())
        flat_counts = pc.list_flatten(counts).to_numpy()
        flat_ratios = log_ratios[pc.list_flatten(buckets).to_numpy()]
        n_features, total = (
            np.diff(lengths_to_offsets(terms)[offsets])
            for terms in (flat_counts, flat_counts * flat_ratios)
        )
        return struct_array(
            n_features=n_features, weight=total // np.maximum(n_features, 1)
        )

    return F.arrow_udf(compute_weights, "n_features long, weight long")(
        "buckets", "counts"
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return F.floor(-LOG_WEIGHT_SCALE * F.ln(-F.ln(uniform)))


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return ``doc_id, digest, n_words, n_features, weight, score, rank`` for each row of ``docs``.

    The ``text`` column of ``target`` defines the target distribution. Words are runs of digits,
    letters and non-ASCII characters, with A to Z lower-cased. Both distributions count every
    feature of every row, regardless of text length. ``rank`` numbers the sampled rows from 1 by
    descending score, breaking ties by lowest id, and is null for all other rows.

    A null or empty text has no features and weight 0. An empty target is a uniform distribution.
    Duplicate rows are counted and ranked separately. A row with a null id has no score and is never
    sampled.
    """
    if not (
        features.longest > 0 < features.buckets <= MAX_BUCKETS
        and 0 <= draw.percent <= 100
    ):
        raise ValueError(f"cannot resample with {features} and {draw}")
    ngram_counts = stage_as_parquet(
        _extract_ngram_counts(docs, features, *alias_columns(row_key()))
    )
    log_ratios = _compute_log_ratios(
        *(
            _sum_bucket_counts(df, features.buckets)
            for df in (_extract_ngram_counts(target, features), ngram_counts)
        )
    )
    scored = stage_as_parquet(
        ngram_counts.withColumn("weighed", _importance_weight(log_ratios))
        .select(*row_key(), "n_words", "weighed.*")
        .withColumn("score", F.col("weight") + _gumbel_noise(draw.seed))
    )
    is_eligible = (F.col("n_words") >= draw.min_words) & F.isnotnull("score")
    candidates = scored.filter(is_eligible).withColumn("lag", -F.col("score"))
    rank = f"if(100 * position <= {draw.percent} * group_size, position, NULL) AS rank"
    ranked = with_positions(candidates, [], ["lag", *row_key()]).selectExpr(
        *scored.columns, rank
    )
    return union_all([ranked, scored.filter(~is_eligible)])


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Return the rows sampled by :func:`rank_by_importance` and their duplicates, unchanged."""
    sampled = rank_by_importance(docs, target, features, draw).filter(
        "rank IS NOT NULL"
    )
    keyed_docs = docs.select(*alias_columns(row_key()), F.struct("*").alias("row"))
    return bloom_semi_join(keyed_docs, sampled.select(*row_key())).select("row.*")
