"""Semi, anti and lookup joins against a key list that shuffle as few rows as possible.

A small key list is broadcast. For a larger one, a fixed-size Bloom filter is broadcast instead, and
only the rows that pass it are shuffled for the join. A list that would saturate the filter is
joined to all rows. All three strategies give exact results.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.frames import unique_column_name, join_lookup
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import stage_as_parquet

# Maximum number of key rows to broadcast: tens of megabytes of ids and digests.
BROADCAST_KEYS = 1_000_000
# Maximum Bloom filter size in 64-bit words. All bits for a key are set in a single word.
FILTER_WORDS = 1 << 20

_MAX_BLOOM_HASHES = 6


class BloomSplit(NamedTuple):
    """Rows that may match a key (``doubtful``) and rows that definitely do not (``cleared``)."""

    doubtful: DataFrame
    cleared: DataFrame


def split_by_bloom_filter(rows: DataFrame, keys: DataFrame) -> BloomSplit:
    """Split ``rows`` using a Bloom filter built from ``keys``.

    ``keys`` should be a plain scan, and all of its columns must also exist in ``rows``.
    """
    n_hashes = min(
        round(math.log(2) * 64 * FILTER_WORDS / max(keys.count(), 1)), _MAX_BLOOM_HASHES
    )
    if not n_hashes:
        return BloomSplit(rows, rows.limit(0))
    # Align the key types, because equal numbers of different widths hash differently.
    keys = keys.to(rows.select(keys.columns).schema.toNullable())

    key_hash = F.xxhash64(*keys.columns)
    mask = F.lit(0)
    for i in range(n_hashes):
        bit = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    word_index = F.shiftrightunsigned(key_hash, 6 * _MAX_BLOOM_HASHES) % FILTER_WORDS
    word_col = unique_column_name(rows, "_word")
    bits_col = unique_column_name(rows, "_bits")
    bloom_filter = keys.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = rows.join(F.broadcast(bloom_filter), word_index == F.col(word_col), "left")
    may_match = F.zeroifnull(bits_col).bitwiseAND(mask) == mask
    return BloomSplit(
        *(
            probed.filter(condition).drop(word_col, bits_col)
            for condition in (may_match, ~may_match)
        )
    )


def _prepare_join_inputs(
    rows: DataFrame, keys: DataFrame
) -> tuple[BloomSplit, DataFrame]:
    keys = stage_as_parquet(keys)
    if keys.count() <= BROADCAST_KEYS:
        return BloomSplit(rows, rows.limit(0)), F.broadcast(keys)
    return split_by_bloom_filter(rows, keys), keys


def bloom_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi join ``rows`` to ``keys`` on all columns of ``keys``, which must be fixed-width.

    The join is null-safe and preserves duplicate rows.
    """
    split, keys = _prepare_join_inputs(rows, keys)
    return join_null_safe(split.doubtful, keys, keys.columns, "left_semi")


def bloom_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the ``rows`` with no match in ``keys``, the complement of :func:`bloom_semi_join`.

    ``rows`` may be read twice, so it should be a plain scan.
    """
    split, keys = _prepare_join_inputs(rows, keys)
    return join_null_safe(split.doubtful, keys, keys.columns, "left_anti").union(
        split.cleared
    )


def join_sparse_lookup(
    docs: DataFrame,
    lookup: DataFrame,
    key: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Like :func:`join_lookup`, for a ``lookup`` of any row width that covers only some ``doc_id``.

    ``docs`` is read twice, and documents ruled out by the Bloom filter are not shuffled.
    """
    lookup = stage_as_parquet(lookup)
    candidates, non_candidates = split_by_bloom_filter(docs, lookup.select("doc_id"))
    unmatched = join_lookup(non_candidates, lookup.limit(0), key, build_columns)
    return join_lookup(candidates, lookup, key, build_columns).union(unmatched)
