"""Exact positions, ranks, medians and running sums within groups of any size.

A window partitioned by year would sort a large share of the panel in a single task. Instead,
rows are range-partitioned and each partition is processed independently. A summary with one row
per partition and group then provides the offsets from the preceding partitions.

Sorting is always ascending; negate a number to rank it in descending order. The sort key must end
in tiebreaker columns that are unique within the group, which also lets a frequent value span
multiple partitions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import (
    broadcast_if_small,
    collect_bounded,
    materialize,
    stage_as_parquet,
    estimate_num_partitions,
)

HISTOGRAM_BINS = 10_000


def _range_partition_and_sort(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Range-partition and sort ``df``, adding ``_slice`` (partition ID) and ``_serial`` (row ID).

    Row IDs are consecutive within a partition. Partition boundaries are sampled and could differ
    between evaluations, so the result is materialized. If ``tasks`` is omitted, Spark chooses the
    number of partitions.
    """
    sort_key = [*group_cols, *order_cols]
    partitioned = (
        df.repartitionByRange(tasks, *sort_key)
        if tasks
        else df.repartitionByRange(*sort_key)
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_key)
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _sum_preceding_partitions(value_col: str, group_cols: Sequence[str]) -> Column:
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value_col).over(preceding_window), F.lit(0))


def _with_positions_and_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Add ``position``, ``group_size`` and the totals of ``sum_cols`` in preceding partitions."""
    partitioned = _range_partition_and_sort(df, group_cols, order_cols, tasks)
    offset_cols = {f"_before_{value_col}": value_col for value_col in sum_cols}
    partition_stats = partitioned.groupBy(*group_cols, "_slice").agg(
        F.min("_serial").alias("_start"),
        F.count("*").alias("rows"),
        *(F.sum(value_col).alias(name) for name, value_col in offset_cols.items()),
    )
    offsets = partition_stats.select(
        *group_cols,
        "_slice",
        "_start",
        _sum_preceding_partitions("rows", group_cols).alias("_rows_before"),
        *(
            _sum_preceding_partitions(name, group_cols).alias(name)
            for name in offset_cols
        ),
        F.sum("rows").over(Window.partitionBy(*group_cols)).alias("group_size"),
    )
    with_offsets = join_null_safe(
        partitioned, broadcast_if_small(offsets), [*group_cols, "_slice"]
    )
    return with_offsets.withColumn(
        "position", F.expr("_rows_before + (_serial - _start) + 1")
    )


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``."""
    return _with_positions_and_offsets(df, group_cols, order_cols).select(
        *df.columns, "position", "group_size"
    )


def group_fraction_size(numerator: int, denominator: int) -> Column:
    """Return ``ceil(group_size * numerator / denominator)`` using integer arithmetic."""
    return F.expr(f"({numerator} * group_size + {denominator - 1}) div {denominator}")


def with_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Add the :func:`with_positions` columns and inclusive running sums, using a single sort.

    ``column_mapping`` maps each output column name to the column to sum.
    """
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy("position")
    running_sums = [
        (F.col(f"_before_{value_col}") + F.sum(value_col).over(partition_window)).alias(
            name
        )
        for name, value_col in column_mapping.items()
    ]
    ranked = _with_positions_and_offsets(
        df, group_cols, order_cols, list(column_mapping.values())
    )
    return ranked.select(*df.columns, "position", "group_size", *running_sums)


def with_running_sum(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the :func:`with_positions` columns and an inclusive ``running_sum`` of ``value_col``."""
    return with_running_sums(df, group_cols, order_cols, {"running_sum": value_col})


def with_median_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_key: Sequence[str]
) -> DataFrame:
    """Add ``middle``, set to ``value_col`` on each group's one or two middle rows, else null.

    The mean of ``middle`` is the exact median of the group's non-null values.
    """
    flagged = df.withColumn("_known", F.isnotnull(value_col))
    ranked = _with_positions_and_offsets(
        flagged, [*group_cols, "_known"], [value_col, *row_key]
    )
    is_middle = F.expr("2 * position BETWEEN group_size AND group_size + 2")
    return ranked.select(
        *df.columns, F.when(is_middle, F.col(value_col)).alias("middle")
    )


def _with_tie_span(ranked: DataFrame, tie_cols: Sequence[str], tasks: int) -> DataFrame:
    """Add the ``first`` and ``last`` position of the rows tied on ``tie_cols``."""
    # Only a partition's first value can tie with rows in an earlier partition, so both broadcast
    # tables have at most one row per partition.
    boundary_values = ranked.filter("_serial = _start AND _rows_before > 0").select(
        *tie_cols
    )
    boundary_spans = (
        join_null_safe(ranked, F.broadcast(boundary_values), tie_cols, "left_semi")
        .groupBy(*tie_cols)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    tie_window = Window.partitionBy("_slice", *tie_cols)
    partitioned = ranked.repartitionById(tasks, "_slice")
    return join_null_safe(
        partitioned, F.broadcast(boundary_spans), tie_cols, "left"
    ).withColumns(
        {
            "first": F.coalesce("first", F.min("position").over(tie_window)),
            "last": F.coalesce("last", F.max("position").over(tie_window)),
        }
    )


def compute_tie_spans(
    df: DataFrame,
    group_cols: Sequence[str],
    row_key: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return the range of tied positions, ``NAME_first`` to ``NAME_last``, per row and measure.

    ``NAME_first`` is the rank shared by ties, and the mean of the two is the mid-rank.
    ``measures`` maps names to expressions, which must not be null; all are ranked in one sort.
    Rows are counted first so that larger inputs increase the task count rather than the task size.
    """
    key_cols = [*group_cols, *row_key]
    staged = stage_as_parquet(
        df.select(*key_cols, F.array(*measures.values()).alias("_values"))
    )
    tasks = estimate_num_partitions(df.sparkSession, staged.count() * len(measures))
    long_df = staged.select(
        *key_cols, F.posexplode("_values").alias("_measure", "_value")
    )
    ranked = _with_positions_and_offsets(
        long_df, [*group_cols, "_measure"], ["_value", *row_key], tasks=tasks
    )
    bound_cols = [
        F.max(F.when(F.col("_measure") == index, F.col(bound))).alias(f"{name}_{bound}")
        for index, name in enumerate(measures)
        for bound in ("first", "last")
    ]
    spans = _with_tie_span(ranked, ["_value", *group_cols, "_measure"], tasks)
    return spans.repartition(tasks, *key_cols).groupBy(*key_cols).agg(*bound_cols)


def kth_smallest(df: DataFrame, value_col: str, k: int, below: int) -> int:
    """Return the ``k``-th smallest value of ``value_col`` without sorting the data.

    Values must be integers in ``[0, below)``. Each pass builds a histogram with a fixed number of
    bins and narrows the search to one bin.
    """
    lower_bound, range_width = 0, below
    while range_width > 1:
        bin_width = math.ceil(range_width / HISTOGRAM_BINS)
        in_range = df.filter(
            F.col(value_col).between(lower_bound, lower_bound + range_width - 1)
        )
        histogram = in_range.groupBy(
            F.floor((F.col(value_col) - lower_bound) / bin_width)
        ).count()
        for bin_index, count in sorted(
            collect_bounded(histogram, "histogram bins", HISTOGRAM_BINS)
        ):
            if count >= k:
                break
            k -= count
        else:
            raise ValueError("there are fewer values than the position asked for")
        lower_bound = lower_bound + bin_index * bin_width
        range_width = bin_width
    return lower_bound
