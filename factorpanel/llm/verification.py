"""Verify similarity join candidates exactly, without materialising a row per pair.

Candidates are partitioned into blocks of bounded size, with likely matches co-located. Each task
compares a block's own sets (the build side, flagged ``resident``) with each other and with probe
sets from later blocks, but only if they share a candidate group (``circle``). In the first pass,
each set probes the first block containing any of its groups, which connects a near-duplicate
cluster of any size in linear work. The second pass runs the remaining probes for groups that still
span multiple components, after :mod:`crowds` has split the oversized ones.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.crowds import MEMBER_COLUMNS, split_oversized_groups
from factorpanel.llm.words import lengths_to_offsets, concat_ranges, offsets_to_row_ids
from factorpanel.operators.components import connected_components
from factorpanel.operators.keyed import join_null_safe, union_all
from factorpanel.operators.ranking import with_running_sum
from factorpanel.runtime import broadcast_if_small, stage_as_parquet

# Target total weight of a block's build side, and of the probe sets sent to one task.
BLOCK_SHINGLES = 500_000
# A set's weight is its shingle count plus this overhead, which also bounds the sets per block.
SET_OVERHEAD = 100
# Bits per shingle in the parity sketches that prune most pairs before the exact comparison.
PARITY_BITS = 6

_EDGE_SCHEMA = "doc_id long, other_id long, similarity double, root long"


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the list offsets."""
    values = pc.list_flatten(lists)
    values = values.chunk(0) if values.num_chunks == 1 else values.combine_chunks()
    return values, lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def _is_similar(overlap: np.ndarray, total: np.ndarray, percent: int) -> np.ndarray:
    """Check whether Jaccard similarity reaches ``percent``. ``total`` is the sum of both sizes."""
    return 100 * overlap >= percent * (total - overlap)


def _compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a bitmap per set by toggling one bit for each shingle.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    n_words = PARITY_BITS * len(shingles) // (64 * (len(offsets) - 1)) + 1
    bitmaps = np.zeros((len(offsets) - 1, n_words), np.uint64)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        hashes = shingles[start:end].astype(np.uint32)
        np.bitwise_xor.at(
            bitmaps[row].view(np.uint32),
            (hashes >> 5) % (2 * n_words),
            1 << hashes % 32,
        )
    return bitmaps


def _compare_block(block: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Return one task's edges, each with the smallest known ID in its component as ``root``."""
    shingles, offsets = _flatten_lists(block["shingles"])
    shingles = shingles.to_numpy().view(np.uint64)
    order = pc.sort_indices(
        block, [("resident", "descending"), ("doc_id", "ascending")]
    ).to_numpy()
    block = block.drop("shingles").take(order)
    parities = _compute_parity_bitmaps(shingles, offsets)[order]
    sets = [shingles[offsets[i] : offsets[i + 1]] for i in order]
    sizes = np.diff(offsets)[order]
    ids = block["doc_id"].to_numpy()
    roots = block["component"].to_numpy().copy()
    n_build_rows = int(block["resident"].to_numpy().sum())
    groups, group_offsets = _flatten_lists(block["circles"])
    groups = groups.dictionary_encode().indices.to_numpy()
    build_groups = groups[: group_offsets[n_build_rows]]
    members = offsets_to_row_ids(group_offsets)[np.argsort(build_groups)]
    member_counts = np.bincount(build_groups, minlength=groups.max() + 1)
    member_offsets = lengths_to_offsets(member_counts)
    edges = []

    # Build-side rows are compared with each other only in the task whose salt (`party`) is 0.
    for row in range(n_build_rows if block["party"][0].as_py() else 0, len(ids)):
        row_groups = groups[group_offsets[row] : group_offsets[row + 1]]
        candidates = members[
            concat_ranges(member_offsets[row_groups], member_counts[row_groups])
        ]
        candidates = np.flatnonzero(np.bincount(candidates)[:row])
        distances = np.bitwise_count(parities[candidates] ^ parities[row]).sum(
            axis=1, dtype=np.int64
        )
        totals = sizes[candidates] + sizes[row]
        may_match = _is_similar((totals - distances) // 2, totals, percent)
        # Check the nearest candidate first: a match usually makes the other comparisons redundant.
        candidates = candidates[may_match][
            np.argsort(distances[may_match], kind="stable")
        ]
        while len(
            candidates := (
                candidates
                if every_link
                else candidates[roots[candidates] != roots[row]]
            )
        ):
            other, candidates = candidates[0], candidates[1:]
            overlap = _intersection_size(sets[row], sets[other])
            total = sizes[row] + sizes[other]
            if _is_similar(overlap, total, percent):
                edges.append((row, other, overlap, total - overlap))
                roots[roots == roots[[row, other]].max()] = roots[[row, other]].min()

    rows, others, overlap, union = np.array(edges, np.int64).reshape(-1, 4).T
    return pa.table(
        {
            "doc_id": np.maximum(ids[rows], ids[others]),
            "other_id": np.minimum(ids[rows], ids[others]),
            "similarity": overlap / union,
            "root": roots[rows],
        }
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the shingles shared by two sorted sets. A stable sort only has to merge them."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _assign_blocks(holders: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a ``position`` and ``block`` to documents that share a group with another component.

    Components are ordered by the smallest component ID within two group hops, then largest first,
    because the first component in a group does not need to probe any block.
    """
    hubs = (
        holders.groupBy("circle")
        .agg(F.min("component").alias("hub"), F.max("component").alias("last"))
        .filter("hub < last")
    )
    nodes = stage_as_parquet(
        join_null_safe(holders, hubs, ["circle"])
        .groupBy("doc_id", "weight", "component")
        .agg(F.min("hub").alias("hub"))
    )
    components = broadcast_if_small(
        nodes.groupBy("component").agg(
            F.min("hub").alias("hub"), (-F.count("*")).alias("rank")
        )
    )
    regions = components.selectExpr("component AS hub", "hub AS region")
    keyed = join_null_safe(
        join_null_safe(nodes.drop("hub"), components, ["component"]), regions, ["hub"]
    )
    ordered = with_running_sum(
        keyed, [], ["region", "rank", "hub", "component", "doc_id"], "weight"
    )
    block_expr = f"(running_sum - weight) div {block_shingles} AS block"
    return stage_as_parquet(
        ordered.selectExpr("doc_id", "weight", "component", "position", block_expr)
    )


def _find_cross_block_members(holders: DataFrame, layout: DataFrame) -> DataFrame:
    """Return the members outside their group's first block (``host``).

    ``leads`` flags those that belong to the group's first component.
    """
    assignments = broadcast_if_small(layout.select("doc_id", "position", "block"))
    members = holders.join(assignments, "doc_id")
    group_bounds = (
        members.groupBy("circle")
        .agg(
            F.min("block").alias("host"),
            F.max("block").alias("last"),
            F.min_by("component", "position").alias("leader"),
        )
        .filter("host < last")
    )
    cross_block = join_null_safe(members, group_bounds, ["circle"]).filter(
        "block > host"
    )
    return stage_as_parquet(
        cross_block.selectExpr(
            *holders.columns, "block", "host", "component = leader AS leads"
        )
    )


def _find_edges_by_block(
    sets: DataFrame,
    layout: DataFrame,
    probes: DataFrame,
    block_shingles: int,
    **rule: int | bool,
) -> DataFrame:
    """Find edges within each block and against its ``probes``, salting heavily probed blocks."""
    probe_docs = probes.selectExpr(
        "doc_id", "weight", "component", "host AS block"
    ).distinct()
    salt_counts = broadcast_if_small(
        probe_docs.groupBy("block").agg(
            F.ceil(F.sum("weight") / block_shingles).alias("parties")
        )
    )
    base_columns = ["doc_id", "component", "block"]
    build_side = layout.join(salt_counts, "block", "left").selectExpr(
        *base_columns,
        "0L AS first",
        "coalesce(parties, 1) AS parties",
        "true AS resident",
    )
    probe_side = probe_docs.join(salt_counts, "block").selectExpr(
        *base_columns,
        "pmod(xxhash64(doc_id), parties) AS first",
        "1L AS parties",
        "false AS resident",
    )
    compare = partial(_compare_block, **rule)
    return stage_as_parquet(
        build_side.unionByName(probe_side)
        .join(sets, "doc_id")
        # Replicate the build side after the join, when a block's rows are spread over many tasks.
        .withColumn("party", F.expr("explode(sequence(first, first + parties - 1))"))
        .groupBy("block", "party")
        .applyInArrow(lambda block: compare(block), _EDGE_SCHEMA)
    )


def _find_edges_within_groups(
    sets: DataFrame, holders: DataFrame, block_shingles: int, **rule: int | bool
) -> DataFrame:
    """Find edges within groups that each fit in a block. A task handles several whole groups."""
    n_blocks = (holders.agg(F.sum("weight")).first()[0] or 0) // block_shingles + 1
    compare = partial(_compare_block, **rule)
    return stage_as_parquet(
        holders.groupBy(
            "doc_id", "component", F.pmod("circle", F.lit(n_blocks)).alias("block")
        )
        .agg(F.collect_list("circle").alias("circles"))
        .withColumns({"resident": F.lit(True), "party": F.lit(0)})
        .join(sets.select("doc_id", "shingles"), "doc_id")
        .groupBy("block")
        .applyInArrow(lambda block: compare(block), _EDGE_SCHEMA)
    )


def _filter_unresolved_groups(holders: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple blocks and components in ``assignments``.

    Each row includes its group's minimum set size (``smallest``) and the total weight outside the
    group's heaviest component (``rivals``).
    """
    members = holders.drop("component").join(broadcast_if_small(assignments), "doc_id")
    bound_aggs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.min("least").alias("least"),
    ]
    unresolved_groups = broadcast_if_small(
        members.selectExpr("*", "block AS low", "block AS high", "weight AS least")
        .groupBy("circle", "component")
        .agg(F.sum("weight").alias("weight"), *bound_aggs)
        .groupBy("circle")
        .agg((F.sum("weight") - F.max("weight")).alias("rivals"), *bound_aggs)
        .filter("rivals > 0 AND low < high")
        .selectExpr("circle", "rivals", f"least - {SET_OVERHEAD} AS smallest")
    )
    return stage_as_parquet(
        join_null_safe(members.drop("block"), unresolved_groups, ["circle"])
    )


def _find_remaining_edges(
    sets: DataFrame,
    holders: DataFrame,
    block_shingles: int,
    percent: int,
    every_link: bool,
) -> list[DataFrame]:
    """Find the edges in the groups returned by :func:`_filter_unresolved_groups`."""
    rule = {"percent": percent, "every_link": every_link}
    edge_dfs = []
    size = f"(weight - {SET_OVERHEAD})"
    min_candidate_size = f"greatest(min(smallest), {size} * {percent} div 100)"
    min_overlap = F.expr(
        f"({percent} * ({size} + {min_candidate_size}) - 1) div {100 + percent} + 1"
    )
    oversized_members = stage_as_parquet(
        holders.groupBy("doc_id", "weight", "component")
        .agg(min_overlap.alias("need"), F.max("rivals").alias("rivals"))
        .filter(F.col("rivals") > block_shingles)
        .drop("rivals")
    )
    holders = holders.select(MEMBER_COLUMNS)
    if not oversized_members.isEmpty():
        subgroups = split_oversized_groups(sets, oversized_members, block_shingles)
        edge_dfs.append(
            _find_edges_within_groups(
                sets, subgroups.filter("alone"), block_shingles, **rule
            )
        )
        retained_groups = (
            holders.join(oversized_members, "doc_id", "left_anti")
            .select("circle")
            .distinct()
        )
        retained_members = join_null_safe(
            holders, broadcast_if_small(retained_groups), ["circle"], "left_semi"
        )
        holders = stage_as_parquet(
            retained_members.union(subgroups.filter("NOT alone").select(MEMBER_COLUMNS))
        )
    layout = _assign_blocks(holders, block_shingles)
    group_blocks = (
        holders.join(layout, "doc_id").selectExpr("circle", "block AS host").distinct()
    )
    cross_block = (
        _find_cross_block_members(holders, layout).filter("NOT leads").drop("host")
    )
    probes = join_null_safe(cross_block, group_blocks, ["circle"]).filter(
        "host < block"
    )
    return [
        *edge_dfs,
        _find_edges_by_block(sets, layout, probes, block_shingles, **rule),
    ]


def _find_components(edges: DataFrame) -> DataFrame:
    # Each task's components are already star graphs, so few iterations are needed.
    return connected_components(
        edges.selectExpr("stack(2, doc_id, root, other_id, root)")
    )


def find_verified_edges(
    sets: DataFrame,
    percent: int,
    every_link: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return the edges and components of ``sets`` (``doc_id, n_shingles, shingles, circles``).

    Edges are ``doc_id, other_id, similarity`` and components are ``node, component``. Unless
    ``every_link`` is set, sets that are already known to be connected are not compared.
    """
    rule = {"percent": percent, "every_link": every_link}
    members = sets.selectExpr(
        "doc_id",
        f"n_shingles + {SET_OVERHEAD} AS weight",
        "doc_id AS component",
        "explode(circles) AS circle",
    )
    layout = _assign_blocks(members, block_shingles)
    cross_block = _find_cross_block_members(members, layout).groupBy(
        "doc_id", "weight", "component"
    )
    edges = _find_edges_by_block(
        sets,
        layout,
        cross_block.agg(F.min("host").alias("host")),
        block_shingles,
        **rule,
    )
    components = _find_components(edges)

    assignments = layout.join(components.toDF("doc_id", "known"), "doc_id", "left")
    component_id = F.col("doc_id") if every_link else F.coalesce("known", "doc_id")
    members = _filter_unresolved_groups(
        members, assignments.select("doc_id", "block", component_id.alias("component"))
    )
    if not members.isEmpty():
        edges = union_all(
            [edges, *_find_remaining_edges(sets, members, block_shingles, **rule)]
        )
        components = _find_components(edges)
    return edges.drop("root").distinct(), components
