"""A vertically partitioned Parquet table with one column per metric, for any number of metrics.

Spark cannot plan, and Parquet cannot buffer, rows with many thousands of columns. Columns are
therefore split into groups: the most populated go in the first, and the rest are assigned by name
hash. Each group is a table that includes the panel key::

    panel/000001/                         all rows, with the first group's columns
    panel/column_groups/000001/2/         rows that have a value in the second group
    panel/column_groups/000001/columns/   column-to-group mapping

The first group is committed last and references the others, so an interrupted write has no effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorpanel.functions.names import column_named
from factorpanel.operators.keyed import join_null_safe, union_all
from factorpanel.runtime import (
    broadcast_by_row_count,
    collect_bounded,
    map_concurrently,
    materialize_and_count,
    stage_as_parquet,
)
from factorpanel.sinks.folder import Folder
from factorpanel.sinks.table import Table

COLUMNS_PER_GROUP = 400

_GROUPS = "column_groups"


def _assign_column_groups(cells: DataFrame, group_size: int) -> DataFrame:
    """Assign each column ``name`` a group (``part``, 1-based) and position (``slot``, 0-based)."""
    named_cells = cells.dropna(subset="name")
    value_counts, num_columns = materialize_and_count(
        named_cells.groupBy("name").agg(F.count("value").alias("uses"))
    )
    most_populated = F.broadcast(
        value_counts.orderBy(F.desc("uses"), "name").limit(group_size)
    )
    hashed_group_id = (
        F.pmod(F.hash("name"), F.lit(max((num_columns - 1) // group_size, 1))) + 2
    )
    slot = F.row_number().over(Window.partitionBy("part").orderBy("name")) - 1
    return (
        value_counts.select("name")
        .join(most_populated, "name", "left")
        .select(
            "name", F.when(F.isnull("uses"), hashed_group_id).otherwise(1).alias("part")
        )
        .withColumn("slot", slot)
    )


def _with_unique_headings(columns: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``heading``, a physical column name that is unique regardless of case.

    Spark column names are case-insensitive. Among names that differ only by case, the first in sort
    order is unchanged unless it collides with a ``key`` column. The rest are suffixed with a hash
    of the original name.
    """

    def fold_case(name: Column) -> Column:
        # Some letters match only in lowercase and others only in uppercase. Lowercasing U+0130 adds a combining dot.
        return F.upper(F.replace(F.lower(name), F.lit("\N{COMBINING DOT ABOVE}")))

    name = F.col("name")
    is_non_key = ~fold_case(name).isin([fold_case(F.lit(column)) for column in key])
    is_first = name == F.min(name).over(Window.partitionBy(fold_case(name)))
    suffixed_name = F.concat_ws("~", name, F.sha2(name, 256).substr(1, 12))
    return columns.withColumn(
        "heading", F.when(is_non_key & is_first, name).otherwise(suffixed_name)
    )


class WideTable:
    """A table stored as column groups at ``path`` and fully overwritten on each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._first = Table(spark, path)

    def exists(self) -> bool:
        """Return whether the latest committed version was written as column groups."""
        return any(
            (version.tag or "").startswith(_GROUPS)
            for version in self._first.versions()[-1:]
        )

    def replace(
        self, cells: DataFrame, key: Sequence[str], group_size: int = COLUMNS_PER_GROUP
    ) -> None:
        """Overwrite the table with one row per ``key``, pivoting each cell's ``value`` on ``name``.

        Keys must be non-null and have at most one cell per name. A cell with a null name only marks
        that its row exists. The first group has ``group_size`` columns, the others roughly as many.
        """
        version_dir = f"{_GROUPS}/{Folder(self.spark, f'{self._first.path}/{_GROUPS}').next_number()}"
        _with_unique_headings(
            _assign_column_groups(cells, group_size), key
        ).write.parquet(f"{self._first.path}/{version_dir}/columns")
        columns = self._scan(version_dir, "columns")
        num_columns, num_groups, max_slot = columns.selectExpr(
            "count(*)", "max(part)", "max(slot)"
        ).first()

        non_null_cells = join_null_safe(
            cells.dropna(), broadcast_by_row_count(columns, num_columns), ["name"]
        )
        pivoted_df = (
            union_all([non_null_cells, cells.select(*key, F.lit(1).alias("part"))])
            .groupBy(*key, "part")
            .pivot("slot", list(range((max_slot or 0) + 1)))
            .agg(F.first("value"))
        )
        extra_group_ids = range(2, (num_groups or 1) + 1)
        pivoted_df = (
            stage_as_parquet(pivoted_df.hint("rebalance", "part"), "part")
            if extra_group_ids
            else pivoted_df
        )

        def select_group(group_id: int) -> DataFrame:
            in_group = F.col("part") == group_id
            headings = sorted(
                columns.filter(in_group).select("slot", "heading").collect()
            )
            value_columns = [
                pivoted_df[str(slot)].alias(heading) for slot, heading in headings
            ]
            return pivoted_df.filter(in_group).select(*key, *value_columns)

        def write_group(group_id: int) -> None:
            select_group(group_id).write.parquet(
                f"{self._first.path}/{version_dir}/{group_id}"
            )

        map_concurrently(self.spark, write_group, extra_group_ids)
        self._first.replace(select_group(1), tag=version_dir)

    def columns(self) -> DataFrame:
        """Return each non-key column's ``name``, group (``part``) and stored name (``heading``)."""
        reader = self.spark.read.schema("name string, part int, heading string")
        columns = reader.parquet(
            f"{self._first.path}/{self._first.versions()[-1].tag}/columns"
        )
        return columns.withColumn("heading", F.coalesce("heading", "name"))

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        """Read the key and the columns in ``names`` (default: all), joining only their groups."""
        df = self._first.read()
        version_dir = self._first.versions()[-1].tag
        columns = self.columns()
        key = df.columns[: len(df.columns) - columns.filter("part = 1").count()]
        requested_columns = (
            columns
            if names is None
            else columns.filter(F.col("name").isin(list(names)))
        )
        columns_by_name = {
            column.name: column
            for column in collect_bounded(requested_columns, "columns in one read")
        }
        for group_id in sorted(
            {column.part for column in columns_by_name.values()} - {1}
        ):
            df = df.join(self._scan(version_dir, group_id), key, "left")
        headings = [
            columns_by_name[name].heading
            for name in (sorted(columns_by_name) if names is None else names)
        ]
        return df.select(*key, *map(column_named, headings))

    def _scan(self, version_dir: str, name: str | int) -> DataFrame:
        return self.spark.read.parquet(f"{self._first.path}/{version_dir}/{name}")
