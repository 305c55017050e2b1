"""Find and drop duplicate panel columns.

Two columns are equal if, in every row, both are missing or both have the same value. The input is
either a regular wide table or the keyed lines from :mod:`factorpanel.operators.metrics`. In both
cases, columns are only compared in full when their digests match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.names import column_named
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import broadcast_if_small, stage_as_parquet

COLUMN_KEY = ["table_name", "column_name"]


def unpivot_table(
    df: DataFrame, key_cols: Sequence[str], table_name: str = ""
) -> DataFrame:
    """Unpivot a wide table into the long format expected by :func:`find_equal_columns`.

    ``key_cols`` must uniquely identify each row and are not unpivoted. NaN is treated as missing.
    """

    def build_cell(position: int, name: str, dtype: str) -> Column:
        value = column_named(name)
        if dtype in ("float", "double"):
            # Adding zero normalizes -0.0 to 0.0, so both cast to the same string.
            value = F.when(~F.isnan(value), value + 0.0)
        is_nested = "<" in dtype
        serialized = F.to_json(F.array(value)) if is_nested else value.cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("kind"),
            F.lit(position).alias("place"),
            F.when(value.isNotNull(), serialized).alias("value"),
        )

    cells = [
        build_cell(position, *field)
        for position, field in enumerate(df.drop(*key_cols).dtypes)
    ]
    row_id = F.to_json(
        F.array(*(column_named(name).cast("string") for name in key_cols))
    )
    packed = df.select(
        F.lit(table_name).alias("table_name"), row_id.alias("row"), F.array(*cells)
    )
    return packed.toDF("table_name", "row", "cells").select(
        "table_name", "row", F.inline("cells")
    )


def find_equal_columns(cells: DataFrame) -> DataFrame:
    """Return each column's non-null count (``filled``) and last later duplicate (``same_as``).

    ``cells`` contains ``table_name, column_name``, the column's data type (``kind``) and position
    (``place``), a ``row`` identifier and the ``value``. Missing values may be null or omitted, as
    long as each column has at least one row. Candidate pairs are found by digest, then verified
    cell by cell. ``cells`` is read three times, so it should be a scan or a checkpoint.
    """
    has_value = F.isnotnull("value")
    digests = [
        F.bit_xor(F.when(has_value, F.xxhash64(F.lit(salt), "row", "value")))
        for salt in (1, 2)
    ]
    column_stats = cells.groupBy(*COLUMN_KEY, "kind").agg(
        F.min("place").alias("place"),
        F.count("value").alias("filled"),
        F.array(*digests).alias("digest"),
    )
    content_key = ["table_name", "kind", "filled", "digest"]
    last_columns = column_stats.groupBy(*content_key).agg(
        F.max(F.struct("place", "column_name")).column_name.alias("same_as")
    )
    digest_matches = broadcast_if_small(
        join_null_safe(column_stats, last_columns, content_key)
    )
    candidates = digest_matches.filter("column_name <> same_as").select(
        *COLUMN_KEY, "same_as"
    )

    # Both columns have the same non-null count, so an anti join in one direction is enough.
    non_null = cells.filter(has_value).select(*COLUMN_KEY, "row", "value")
    target_key = ["table_name", "same_as"]
    targets = non_null.toDF(*target_key, "row", "value").join(
        candidates.select(target_key), target_key, "left_semi"
    )
    mismatches = non_null.join(candidates, COLUMN_KEY).join(
        targets, targets.columns, "left_anti"
    )
    collisions = mismatches.select(*COLUMN_KEY, F.lit(True).alias("differs")).distinct()
    same_as_expr = "if(differs, NULL, nullif(same_as, column_name)) AS same_as"
    return digest_matches.join(collisions, COLUMN_KEY, "left").selectExpr(
        *COLUMN_KEY, "filled", same_as_expr
    )


def find_redundant_columns(
    df: DataFrame, key_cols: Sequence[str], keep_first: bool = False
) -> dict[str, str]:
    """Map each redundant column of a wide table to the equal column of the same type to keep.

    The last duplicate is kept unless ``keep_first`` is set. Use
    ``df.drop(*find_redundant_columns(df, key_cols))`` to drop the rest.
    """
    ordered = df.select(*map(column_named, df.columns[:: -1 if keep_first else 1]))
    matches = find_equal_columns(stage_as_parquet(unpivot_table(ordered, key_cols)))
    return dict(matches.select("column_name", "same_as").dropna().collect())


def _non_null_figures() -> Column:
    return F.filter("figures", lambda figure: figure.amount.isNotNull())


def find_duplicate_columns(ratio_lines: DataFrame) -> DataFrame:
    """Return ``metric_key, same_as`` for each ratio panel column that equals a later column.

    Columns are ordered by their first occurrence in an export, and ``same_as`` is the last
    duplicate. All of a company's years are compared as a single value. ``ratio_lines`` should be
    checkpointed.
    """
    cells = ratio_lines.withColumn("known", _non_null_figures()).selectExpr(
        "'' AS table_name",
        "metric_key AS column_name",
        "'' AS kind",
        "struct(section_no, row_no) AS place",
        "ticker AS row",
        "if(size(known) > 0, known, NULL) AS value",
    )
    return (
        find_equal_columns(cells)
        .selectExpr("column_name AS metric_key", "same_as")
        .dropna()
    )


def drop_duplicate_columns(ratio_lines: DataFrame) -> DataFrame:
    """Set ``metric_key`` to null for all but the last of each set of equal ratio panel columns."""
    duplicates = broadcast_if_small(find_duplicate_columns(ratio_lines))
    masked_key = F.when(F.isnull("same_as"), F.col("metric_key"))
    joined = ratio_lines.join(duplicates, "metric_key", "left")
    return joined.withColumn("metric_key", masked_key).drop("same_as")


def drop_duplicate_items(statement_lines: DataFrame) -> DataFrame:
    """Deduplicate each company's statement lines by their non-null figures, keeping the first.

    Items are ordered by report and position, with per-share and share-count items last. This
    runs within the partition that already holds the company's download, avoiding a shuffle.
    """
    window = Window.partitionBy("ticker", _non_null_figures())
    row_number = F.row_number().over(
        window.orderBy("share_title_no", "report_no", "item_no")
    )
    return (
        statement_lines.withColumn("copy_no", row_number)
        .filter("copy_no = 1")
        .drop("copy_no")
    )
