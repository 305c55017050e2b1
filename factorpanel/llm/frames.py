"""Helpers for adding result columns to document DataFrames with arbitrary schemas."""

from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from factorpanel.llm.words import iter_chunks
from factorpanel.runtime import limit_batch_size


def row_key() -> dict[str, Column]:
    """Return a composite key that identifies a document even if ids are null or duplicated."""
    return {"doc_id": F.col("doc_id"), "digest": F.xxhash64("text")}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its mapping key, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``columns``, the first of which is the text."""
    limit_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        results = [
            func(texts, *(other[rows] for other in arrays[1:])).cast(arrow_type)
            for rows, texts in iter_chunks(arrays[0])
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    return F.arrow_udf(apply_in_chunks, spark_type)(*columns)


def struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array from NumPy or Arrow arrays of equal length."""
    return pa.record_batch(fields).to_struct_array()


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``df`` to ``lookup`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching row as a struct, or null if there is no match. ``key``
    maps the unique key of ``lookup`` to expressions over ``df``. The join is null-safe, so it gets
    its own shuffle, in which adaptive query execution can split a skewed key.
    """
    key_col = unique_column_name(df, "_key")
    match_col = unique_column_name(df, "_match")
    # Compute the key before the join to avoid shuffling text that is only needed for the key.
    keyed = df.withColumn(key_col, F.struct(*alias_columns(key)))
    join_condition = [
        F.equal_null(F.col(key_col)[column], F.col(match_col)[column]) for column in key
    ]
    joined = keyed.join(
        lookup.select(F.struct("*").alias(match_col)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )
