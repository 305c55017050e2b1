"""Compute exact weighted quantiles for many groups at once, regardless of group size skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.ranking import with_running_sum


def compute_weighted_split_points(
    points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's ``cut``: the ``key`` whose preceding ``weight`` sum is nearest ``goal``.

    Keys must be unique and ``goal`` constant within a group. A group is omitted if including all
    its points comes nearest to the goal. Running sums are computed over range partitions, so no
    task has to hold an entire group.
    """
    return (
        with_running_sum(points, group_cols, ["key"], "weight")
        .filter("2 * running_sum - weight > 2 * goal")
        .groupBy(*group_cols)
        .agg(F.min("key").alias("cut"))
    )
