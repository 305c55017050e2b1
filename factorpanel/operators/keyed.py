"""Relational helpers that tolerate skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.runtime import broadcast_if_small


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_cols``, numbered from 1 in ``rank_col``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so no task shuffles more than ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = ("fetched_at",)
) -> DataFrame:
    """Return the latest rows for each key by ``order_cols``, including ties.

    Each task drops its older rows before the shuffle. Duplicate rows are all retained, so
    deduplicate the input first.
    """
    recency_rank = F.rank().over(
        Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    )
    return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def join_null_safe(
    df: DataFrame, summary: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key ``summary`` to ``df`` using null-safe equality on ``join_keys``.

    A null-safe join never reuses the partitioning of the aggregation that produced ``summary``,
    so adaptive query execution can split a skewed key in ``df`` across multiple tasks.
    """
    key_aliases = {column: f"_{column}_key" for column in join_keys}
    conditions = [F.equal_null(column, alias) for column, alias in key_aliases.items()]
    return df.join(summary.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level ``aggregates`` to each row.

    Unlike a window function, this does not require each group to fit in one partition.
    ``df`` is read twice, so it should be a scan or a checkpoint.
    """
    return join_null_safe(
        df, broadcast_if_small(df.groupBy(*group_cols).agg(*aggregates)), group_cols
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails the job if any key is duplicated."""
    error_message = F.concat(
        F.lit("more than one row for "), F.to_json(F.struct(*key_cols))
    )
    with_counts = df.withColumn(
        "_copies", F.count("*").over(Window.partitionBy(*key_cols))
    )
    return with_counts.filter(
        F.assert_true(F.col("_copies") == 1, error_message).isNull()
    ).drop("_copies")
