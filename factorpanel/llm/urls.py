"""Match URLs against host and path rules, indexed as a sorted array of hashes.

Spark hashes and sorts the rules and writes them as files to shared storage. Each executor fetches
the files once and memory-maps them, so the page cache holds one copy per machine regardless of
list size. A lookup is a binary search over a whole batch of hashes. Each hit is then verified
against the stored string, so a hash collision never produces a wrong verdict.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.mapped_files import (
    SERIALISED_BATCH_SCHEMA,
    serialise_batch,
    read_mapped_batches,
    distribute_batches,
)
from factorpanel.runtime import stage_as_parquet

ENTRIES_PER_FILE = 1_000_000
# The seed used by Spark's xxhash64.
_SEED = 42
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_TYPE = pa.struct({"entry": pa.string(), "verdict": pa.string()})


class RuleIndex(NamedTuple):
    """The files of a sorted hash index, and the maximum number of labels in any rule's host."""

    files: tuple[str, ...]
    most_labels: int


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def parse_host_and_path(url: Column) -> dict[str, Column]:
    """Extract the lowercased host after the first ``://``, and the path; both empty if no match."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def build_index(
    rules: DataFrame, entries_per_file: int = ENTRIES_PER_FILE
) -> RuleIndex:
    """Index ``rules`` (``host, path, verdict``) and distribute the index to the executors.

    A path must be empty or start with a slash; null is treated as empty and matches every path.
    Rules with no host or verdict are ignored. If rules share a host and path, ``block`` takes
    precedence over ``allow``.
    """
    valid_rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    # Each host entry stores its rules' path lengths, so lookups only probe those prefixes.
    entries = stage_as_parquet(
        valid_rules.selectExpr(
            "stack(2, host || path, verdict, NULL, host, NULL, length(path)) AS (entry, verdict, n)"
        )
        .groupBy("entry")
        .agg(
            F.max("verdict").alias("verdict"), F.collect_set("n").alias("path_lengths")
        )
        .withColumn("key", F.xxhash64("entry"))
    )
    label_count = F.size(F.split(F.substring_index("entry", "/", 1), r"\."))
    count, max_labels = entries.agg(F.count("*"), F.max(label_count)).first()
    if not count:
        return RuleIndex((), 0)

    partitioned = entries.repartitionByRange(math.ceil(count / entries_per_file), "key")
    serialised = partitioned.sortWithinPartitions("key").mapInArrow(
        _serialise_partition, SERIALISED_BATCH_SCHEMA
    )
    return RuleIndex(distribute_batches(serialised), max_labels)


def _serialise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield serialise_batch(pa.concat_batches(batches))


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the hash key of each string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    digests = np.fromiter(
        map(xxhash.xxh64_intdigest, distinct, repeat(_SEED)), np.uint64
    )
    return digests.view(np.int64)[encoded.indices.to_numpy()]


def find_entries(
    partitions: Sequence[pa.RecordBatch], queries: pa.Array
) -> pa.RecordBatch:
    """Look up ``queries`` in the sorted ``partitions``; ``place`` is each match's query index."""
    probes = _hash_strings(queries)
    order = np.argsort(probes)
    sorted_probes = probes[order]
    matches = [partitions[0].slice(0, 0).append_column("place", pa.array(order[:0]))]
    for partition in partitions:
        keys = partition["key"].to_numpy()
        query_ids = order[
            sorted_probes.searchsorted(keys[0]) : sorted_probes.searchsorted(
                keys[-1], "right"
            )
        ]
        slots = np.searchsorted(keys, probes[query_ids])
        # Entries with the same hash are adjacent, so compare each one to resolve collisions.
        while len(query_ids):
            hit = (slots < len(keys)) & (
                keys.take(slots, mode="clip") == probes[query_ids]
            )
            query_ids, slots = query_ids[hit], slots[hit]
            candidates = partition.take(slots).append_column(
                "place", pa.array(query_ids)
            )
            matches.append(
                candidates.filter(
                    pc.equal(candidates["entry"], queries.take(query_ids))
                )
            )
            slots += 1
    return pa.concat_batches(matches)


def _extract_domain_suffixes(
    hosts: pa.Array, max_labels: int
) -> tuple[np.ndarray, pa.Array]:
    """Return ``(row indices, suffixes)`` for all host suffixes of up to ``max_labels`` labels."""
    labels = pc.split_pattern(hosts, ".", max_splits=max_labels, reverse=True)
    rows = np.arange(len(hosts))
    flat_labels = labels.values
    offsets = labels.offsets.to_numpy()
    levels = [(rows, flat_labels.take(offsets[1:] - 1))]
    for depth in range(2, max_labels + 1):
        rows, suffixes = levels[-1]
        has_label = offsets[rows + 1] - offsets[rows] >= depth
        label = flat_labels.take(offsets[rows[has_label] + 1] - depth)
        levels.append(
            (rows[has_label], _concat_strings(label, ".", suffixes.filter(has_label)))
        )
    rows, suffixes = zip(*levels, strict=True)
    return np.concatenate(rows), pa.concat_arrays(suffixes)


def _concat_strings(left: pa.Array, separator: str, right: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(left, right, pa.scalar(separator, left.type))


def _find_longest_rules(
    partitions: Sequence[pa.RecordBatch],
    max_labels: int,
    hosts: pa.Array,
    paths: pa.Array,
) -> pa.Array:
    """Find each URL's longest matching rule by probing domains, then path prefixes by length."""
    rows, domains = _extract_domain_suffixes(hosts, max_labels)
    host_entries = find_entries(partitions, domains)
    lengths = pc.list_flatten(host_entries["path_lengths"]).to_numpy()
    domain_ids = (
        host_entries["place"]
        .take(pc.list_parent_indices(host_entries["path_lengths"]))
        .to_numpy()
    )
    is_long_enough = pc.utf8_length(paths).to_numpy()[rows[domain_ids]] >= lengths
    lengths = lengths[is_long_enough]
    domain_ids = domain_ids[is_long_enough]
    matches = []
    for length in np.unique(lengths).tolist():
        probe_ids = domain_ids[lengths == length]
        domain = domains.take(probe_ids)
        row = pa.array(rows[probe_ids])
        prefix = pc.utf8_slice_codeunits(paths.take(row), 0, length)
        rules = find_entries(partitions, _concat_strings(domain, "", prefix))
        match_columns = {
            "row": row.take(rules["place"]),
            "length": pc.utf8_length(rules["entry"]),
            "host_length": pc.utf8_length(domain).take(rules["place"]),
            "rule": rules.select(_RULE_TYPE.names).to_struct_array().cast(_RULE_TYPE),
        }
        matches.append(pa.record_batch(match_columns))
    if not matches:
        return pa.nulls(len(hosts), _RULE_TYPE)
    longest_first = [("length", "descending"), ("host_length", "descending")]
    ranked = pa.concat_batches(matches).sort_by(longest_first)
    return ranked["rule"].take(pc.index_in(np.arange(len(hosts)), ranked["row"]))


def match_url_rule(index: RuleIndex, host: Column, path: Column) -> Column:
    """Return the longest matching rule as ``entry, verdict``, breaking ties by longest host."""
    result_type = "struct<entry string, verdict string>"
    if not index.files:
        return F.lit(None).cast(result_type)

    def look_up_rules(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        partitions = read_mapped_batches(index.files)
        for batch in batches:
            hosts, paths = (column.cast(pa.large_string()) for column in batch)
            yield _find_longest_rules(partitions, index.most_labels, hosts, paths)

    return F.arrow_udf(look_up_rules, result_type)(host, path)


def apply_url_rules(
    pages: DataFrame, rules: RuleIndex, fallback: RuleIndex | None = None
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path, and the
    longest match applies. If none matches, ``rule`` is null and ``fallback``, such as a third-party
    blocklist, is applied in the same way. Remaining URLs are allowed, including null or malformed
    ones, whose host and path are empty. Each row is evaluated independently on its full URL, with
    no truncation or shuffle.
    """
    url_parts = parse_host_and_path(F.make_valid_utf8("url"))
    rule = match_url_rule(rules, **url_parts)
    verdicts = [rule["verdict"]]
    if fallback is not None:
        verdicts.append(match_url_rule(fallback, **url_parts)["verdict"])
    verdict = F.coalesce(*verdicts, F.lit("allow"))
    return pages.withColumns({**url_parts, "rule": rule["entry"], "verdict": verdict})
