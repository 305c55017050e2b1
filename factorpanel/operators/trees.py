"""Statement hierarchies: line-item paths and subtotals recomputed from leaf items.

An item is a root unless its ``parent_no`` references an earlier item in the report. Ancestors are
first resolved within blocks of consecutive item numbers, so a typical report needs no join.
Cross-block links are then resolved by pointer jumping, which supports trees of any size and depth.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.arrays import without_last
from factorpanel.operators.keyed import get_latest_records, union_all
from factorpanel.operators.metrics import collect_periods
from factorpanel.runtime import materialize_and_count

REPORT_KEY = ["ticker", "report_type"]
ITEM_KEY = [*REPORT_KEY, "item_no"]
BLOCK_ITEMS = 256
PATH_SEPARATOR = " > "
# Maximum absolute difference allowed between a reported subtotal and the sum of its leaves.
SUBTOTAL_TOLERANCE = 0.5


def get_latest_items(facts: DataFrame) -> DataFrame:
    """Return the items and their ``figures`` from the latest download per company and report."""
    return get_latest_records(
        collect_periods(facts, "report_type", "item_no", "parent_no", "title"),
        REPORT_KEY,
    )


def _concat_lineage(ancestor_lineage: Column, lineage: Column) -> Column:
    return F.coalesce(F.concat(ancestor_lineage, lineage), lineage)


def _resolve_within_blocks(nodes: DataFrame, block_items: int) -> DataFrame:
    """Resolve each ``lineage`` within its block; ``above`` is the next unresolved ancestor."""

    def get_block_id(item_no: Column) -> Column:
        return (item_no / block_items).cast("int")

    def add_node(acc: Column, node: Column) -> Column:
        parent = F.get(acc, F.array_position(acc.item_no, node.above).cast("int") - 1)
        parent_in_block = get_block_id(node.above) == get_block_id(node.item_no)
        next_ancestor = F.when(parent_in_block, parent.above).otherwise(node.above)
        updated_node = node.withField(
            "lineage", _concat_lineage(parent.lineage, node.lineage)
        )
        return F.array_append(acc, updated_node.withField("above", next_ancestor))

    node = F.struct("item_no", *nodes.drop(*ITEM_KEY).columns)
    return (
        nodes.groupBy(*REPORT_KEY, get_block_id(F.col("item_no")))
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select(
            *REPORT_KEY,
            F.array_compact("nodes.above").alias("parents"),
            F.inline(F.aggregate("nodes", F.slice("nodes", 1, 0), add_node)),
        )
        .withColumn("is_leaf", ~F.array_contains("parents", F.col("item_no")))
        .drop("parents")
    )


def _resolve_across_blocks(lineages: DataFrame) -> DataFrame:
    """Resolve lineages that cross block boundaries using pointer jumping.

    Each iteration joins an unresolved lineage to that of its next ancestor, doubling the distance
    covered. Resolved items are not materialized again.
    """
    resolved_dfs = []
    current = lineages
    unresolved_count = True
    while unresolved_count:
        ancestors = union_all([*resolved_dfs, current]).selectExpr(
            *REPORT_KEY,
            "item_no AS above",
            "lineage AS upper_lineage",
            "above AS further",
        )
        resolved_dfs.append(current.filter("above IS NULL"))
        extended = (
            current.filter("above IS NOT NULL")
            .join(ancestors, [*REPORT_KEY, "above"], "left")
            .withColumn(
                "lineage", _concat_lineage(F.col("upper_lineage"), F.col("lineage"))
            )
            .withColumn("above", F.col("further"))
            .select(*lineages.columns)
        )
        current, unresolved_count = materialize_and_count(
            extended, F.isnotnull("above")
        )

    cross_block_parents = lineages.selectExpr(
        *REPORT_KEY, "above AS item_no", "true AS has_far_child"
    ).distinct()
    return (
        union_all([*resolved_dfs, current])
        .join(cross_block_parents, ITEM_KEY, "left")
        .withColumn("is_leaf", F.expr("is_leaf AND has_far_child IS NULL"))
        .drop("has_far_child")
    )


def _build_lineages(
    items: DataFrame, element: Column, *extra_cols: str, block_items: int
) -> DataFrame:
    """Return each item with ``is_leaf`` and its ``lineage``.

    ``lineage`` is an array with one ``element`` per node on the path from the root to the item.
    """
    nodes = items.select(
        *ITEM_KEY,
        F.expr("if(parent_no < item_no, parent_no, NULL) AS above"),
        F.array(element).alias("lineage"),
        *extra_cols,
    )
    lineages, unresolved_count = materialize_and_count(
        _resolve_within_blocks(nodes, block_items), F.isnotnull("above")
    )
    return _resolve_across_blocks(lineages) if unresolved_count else lineages


def item_paths(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Return each item's root, depth, title path and leaf flag."""
    return _build_lineages(
        items, F.struct("item_no", "title"), block_items=block_items
    ).select(
        *ITEM_KEY,
        F.col("lineage")[0].item_no.alias("root_no"),
        (F.size("lineage") - 1).alias("depth"),
        F.array_join("lineage.title", PATH_SEPARATOR).alias("item_path"),
        "is_leaf",
    )


def subtotal_checks(items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Reconcile each reported subtotal with the sum of all its descendant leaves, per period."""
    lineages = _build_lineages(
        items, F.col("item_no"), "figures", block_items=block_items
    )
    descendant_leaves = lineages.filter("is_leaf").select(
        *REPORT_KEY, F.explode(without_last("lineage")).alias("item_no"), "figures"
    )
    leaf_counts = descendant_leaves.groupBy(*ITEM_KEY).agg(F.count("*").alias("leaves"))
    leaf_sums = (
        descendant_leaves.select(*ITEM_KEY, F.inline("figures"))
        .groupBy(*ITEM_KEY, "period_end")
        .agg(F.count("amount").alias("known_leaves"), F.sum("amount").alias("leaf_sum"))
    )
    return (
        lineages.filter("NOT is_leaf")
        .join(leaf_counts, ITEM_KEY)
        .select(*ITEM_KEY, "leaves", F.inline("figures"))
        .join(leaf_sums, [*ITEM_KEY, "period_end"], "left")
        .selectExpr(
            *ITEM_KEY,
            "period_end",
            "int(leaves) AS leaves",
            "int(leaves - coalesce(known_leaves, 0)) AS missing_leaves",
            "leaf_sum",
            "amount AS reported",
        )
        .withColumn(
            "agrees", F.abs(F.col("reported") - F.col("leaf_sum")) <= SUBTOTAL_TOLERANCE
        )
    )
