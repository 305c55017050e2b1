"""PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", 2006).

Similar sets have similar sizes, so sizes are binned into bands, and each set is assigned to its own
band and the next. Within a band, similar sets have a bounded Hamming distance. The shingle hash
space is partitioned into groups, and each group into parts. Each way of omitting some parts from a
group yields a signature: the hash of the shingles in the remaining parts. There are too many groups
for the differing shingles to change every signature, so similar sets always share some.

Extra groups guarantee that similar sets share a known minimum number of signatures, the quorum. A
set can therefore prune its ``quorum - 1`` most frequent signatures without false negatives. This
removes signatures of boilerplate or empty parts, which would otherwise pair unrelated documents.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.llm.frames import apply_text_udf, struct_array
from factorpanel.llm.words import (
    iter_chunks,
    distinct,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    mix64,
    hash_word_ngrams,
)

# Ratio of total groups to the number in which differing shingles can change every signature.
GROUP_HEADROOM_FACTOR = 1.25
# Number of signatures that a task sorts at once, before and after the shuffle.
SIGNATURE_BATCH_SIZE = 1 << 19
# A signature that occurs this often in one batch is a hot key, and is salted to avoid skew.
HOT_SIGNATURE_THRESHOLD = 8

_HOT_SENTINEL = np.iinfo(np.int32).max


class Bands(NamedTuple):
    """One entry per (set, band) assignment, with the band's group count and the set's quorum."""

    rows: np.ndarray
    numbers: np.ndarray
    groups: np.ndarray
    quorums: np.ndarray


class SignatureScheme(NamedTuple):
    """Parameters for shingling, the similarity threshold and signature enumeration."""

    words: int = 5
    percent: int = 80
    parts: int = 3
    left_out: int = 1

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of each text's distinct shingles, and their offsets."""
        shingles, offsets = hash_word_ngrams(pc.ascii_lower(texts), self.words)
        sets = [
            distinct(shingles[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        return np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))

    def _distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def bands(self, sizes: np.ndarray) -> Bands:
        """Assign non-empty sets to size bands. Two similar sets share the larger one's band."""
        upper_bounds = [0, 100 // self.percent]
        while upper_bounds[-2] < sizes.max():
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // self.percent)
        rows = np.repeat(np.flatnonzero(sizes), 2)
        band_ids = np.searchsorted(upper_bounds, sizes[rows]) + np.arange(len(rows)) % 2
        max_size = np.array(upper_bounds)[band_ids]
        size = sizes[rows]
        # A group with d differences still shares at least `diff_limit - d` signatures.
        diff_limit = self.left_out + 1
        n_groups = (
            np.ceil(
                (self._distance(max_size, max_size) + 1)
                * GROUP_HEADROOM_FACTOR
                / diff_limit
            ).astype(int)
            + 1
        )
        max_match_size = np.minimum(max_size, size * 100 // self.percent)
        return Bands(
            rows,
            band_ids,
            n_groups,
            diff_limit * n_groups - self._distance(size, max_match_size),
        )

    def _part_sums(
        self, shingles: np.ndarray, offsets: np.ndarray, bands: Bands
    ) -> np.ndarray:
        """Sum the shingle hashes in each part, returning one row per group of each band."""
        n_parts = bands.groups * self.parts
        part_offsets = lengths_to_offsets(n_parts)
        band_offsets = np.searchsorted(bands.rows, range(len(offsets)))
        sums = np.zeros(part_offsets[-1], np.uint64)
        for start in range(0, len(shingles), SIGNATURE_BATCH_SIZE):
            batch = shingles[start : start + SIGNATURE_BATCH_SIZE]
            lower_band = np.repeat(
                band_offsets[:-1], np.diff(offsets.clip(start, start + len(batch)))
            )
            # Each part covers a contiguous hash range.
            high_bits = (batch >> 32).view(np.int64)
            for band in (lower_band, lower_band + 1):
                np.add.at(
                    sums, part_offsets[band] + (high_bits * n_parts[band] >> 32), batch
                )
        return sums.reshape(-1, self.parts)

    def signatures(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all signatures of the given sets, and the row index of each."""
        bands = self.bands(np.diff(offsets))
        sums = self._part_sums(shingles, offsets, bands)
        group_seeds = mix64(concat_ranges(bands.numbers << 32, bands.groups))
        subsets = list(combinations(range(self.parts), self.parts - self.left_out))
        # The lowest bit distinguishes a set's two bands.
        parity = np.repeat(bands.numbers % 2 == 1, bands.groups)
        hashes = np.empty((len(group_seeds), len(subsets)), np.uint64)
        for i, subset in enumerate(subsets):
            subset_sum = sum((sums[:, part] for part in subset), group_seeds + i)
            hashes[:, i] = mix64(subset_sum) << 1 | parity
        return hashes.ravel(), np.repeat(
            bands.rows.astype(np.int32), bands.groups * len(subsets)
        )


def _describe_shingle_sets(texts: pa.Array, scheme: SignatureScheme) -> pa.Array:
    shingles, offsets = scheme.shingle_sets(texts)
    bands = scheme.bands(np.diff(offsets))
    quorums = np.zeros((2, len(texts)), np.int64)
    quorums[bands.numbers % 2, bands.rows] = bands.quorums
    n_groups = np.bincount(bands.rows, bands.groups, len(texts)).astype(np.int64)
    return struct_array(
        n_shingles=np.diff(offsets),
        content=[
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ],
        n_signatures=n_groups * math.comb(scheme.parts, scheme.left_out),
        even_quorum=quorums[0],
        odd_quorum=quorums[1],
    )


def shingle_set_summary(scheme: SignatureScheme) -> Column:
    """Summarise the shingle set of ``text``: size, 128-bit digest, signature count and quorums."""
    schema = "n_shingles long, content binary, n_signatures long, even_quorum int, odd_quorum int"
    return apply_text_udf(
        partial(_describe_shingle_sets, scheme=scheme), schema, "text"
    )


def _pack_signatures_by_bucket(
    signatures: np.ndarray, doc_ids: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Pack a batch of signatures by bucket, each as a 32-bit fingerprint within its bucket.

    Collisions only add candidates. Hot signatures go to rows with a per-batch salt, and a marker
    with a null document id flags them as hot in their unsalted bucket.
    """
    keys = ((signatures >> 32) % buckets << 32 | signatures & 0xFFFFFFFF).view(np.int64)
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[HOT_SIGNATURE_THRESHOLD - 1 :]
    hot_keys = distinct(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    is_hot = pc.is_in(pa.array(keys), pa.array(hot_keys)).to_numpy(zero_copy_only=False)

    keys = np.append(keys, hot_keys)
    shuffle_keys = (keys >> 32) * 2 + np.pad(is_hot, (0, len(hot_keys)))
    shuffle_keys, order = np.divmod(
        np.sort(shuffle_keys * len(keys) + np.arange(len(keys))), len(keys)
    )
    run_starts = np.flatnonzero(run_start_mask(shuffle_keys))
    offsets = np.append(run_starts, len(keys))
    packed_ids = pa.array(doc_ids.take(order, mode="clip"), mask=order >= len(doc_ids))
    return pa.record_batch(
        {
            "bucket": shuffle_keys[run_starts] // 2,
            "salt": pa.array(
                np.full(len(run_starts), doc_ids[0]),
                mask=shuffle_keys[run_starts] % 2 == 0,
            ),
            "marks": pa.ListArray.from_arrays(offsets, keys[order].astype(np.int32)),
            "holders": pa.ListArray.from_arrays(offsets, packed_ids),
        }
    )


def _emit_signatures(
    batches: Iterator[pa.RecordBatch], scheme: SignatureScheme, buckets: int
) -> Iterator[pa.RecordBatch]:
    signatures, doc_ids = [], []
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"]):
            chunk_signatures, rows = scheme.signatures(*scheme.shingle_sets(texts))
            chunk_ids = batch["doc_id"][row_slice].to_numpy()
            for start in range(0, len(chunk_signatures), SIGNATURE_BATCH_SIZE):
                signatures.append(
                    chunk_signatures[start : start + SIGNATURE_BATCH_SIZE]
                )
                doc_ids.append(chunk_ids[rows[start : start + SIGNATURE_BATCH_SIZE]])
                if sum(map(len, doc_ids)) >= SIGNATURE_BATCH_SIZE:
                    yield _pack_signatures_by_bucket(
                        np.concatenate(signatures), np.concatenate(doc_ids), buckets
                    )
                    signatures, doc_ids = [], []
    if any(map(len, doc_ids)):
        yield _pack_signatures_by_bucket(
            np.concatenate(signatures), np.concatenate(doc_ids), buckets
        )


def _filter_shared_signatures(parcels: pa.Table) -> pa.Table:
    """Return one row per document for each signature that occurs more than once in a bucket."""
    fingerprints = (
        pc.list_flatten(parcels["marks"]).to_numpy().view(np.uint32).astype(np.uint64)
    )
    sorted_keys = np.sort(
        fingerprints << 32 | np.arange(len(fingerprints), dtype=np.uint64)
    )
    is_run_start = run_start_mask(sorted_keys >> 32)
    sorted_keys = sorted_keys[~(is_run_start & np.append(is_run_start[1:], True))]
    fingerprints = sorted_keys >> 32
    doc_ids = pc.list_flatten(parcels["holders"]).take(sorted_keys & 0xFFFFFFFF)

    run_starts = np.flatnonzero(run_start_mask(fingerprints))
    counts = np.diff(run_starts, append=len(fingerprints))
    is_hot = (
        np.logical_or.reduceat(doc_ids.is_null().to_numpy(), run_starts)
        | parcels["salt"][0].is_valid
    )
    signature_hash = mix64(
        fingerprints[run_starts] | parcels["bucket"][0].as_py() << 32
    )
    doc_ids_hash = np.add.reduceat(mix64(doc_ids.fill_null(0).to_numpy()), run_starts)
    return pa.table(
        {
            "doc_id": doc_ids,
            "odd": fingerprints % 2 == 1,
            "frequency": np.repeat(
                np.where(is_hot, _HOT_SENTINEL, counts), counts
            ).astype(np.int32),
            "circle": np.repeat(
                np.where(is_hot, signature_hash, doc_ids_hash), counts
            ).view(np.int64),
        }
    ).drop_null()


def find_candidate_groups(
    texts: DataFrame, summaries: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return ``doc_id`` and its candidate group ids, ``circles``. Similar sets always share one.

    A candidate group is the documents that share a signature, so the many signatures of one
    near-duplicate pair collapse into one group. ``texts`` has a ``doc_id, text`` row for each row
    of ``summaries``, which has ``doc_id`` and the fields of :func:`shingle_set_summary`. Most
    documents produce no output row.
    """
    total_signatures = summaries.agg(F.sum("n_signatures")).first()[0] or 0
    n_partitions = int(summaries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(2 * n_partitions, math.ceil(total_signatures / SIGNATURE_BATCH_SIZE))
    shared_signatures = (
        # Sort so that a retried task builds the same batches and detects the same hot keys.
        texts.select(F.col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_emit_signatures, scheme=scheme, buckets=buckets),
            "bucket long, salt long, marks array<int>, holders array<long>",
        )
        .groupBy("bucket", "salt")
        .applyInArrow(
            _filter_shared_signatures,
            "doc_id long, odd boolean, frequency int, circle long",
        )
    )
    frequency_window = Window.partitionBy("doc_id", "odd").orderBy(
        F.desc("frequency"), "circle"
    )
    return (
        shared_signatures.join(summaries, "doc_id")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter("place >= if(odd, odd_quorum, even_quorum)")
        .groupBy("doc_id")
        .agg(F.collect_set("circle").alias("circles"))
    )
