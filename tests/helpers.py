"""Helpers for building small test tables and comparing results."""

import calendar
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from factorpanel import runtime
from factorpanel.sources.tables import SCHEMAS, table_path

NAN, INF = math.nan, math.inf


def fetch_time(day: int, hour: int = 0, month: int = 1, year: int = 2025) -> datetime:
    """Build a ``fetched_at`` timestamp."""
    return datetime(year, month, day, hour)


def month_end(year: int, month: int = 12) -> date:
    """Return the last day of a month."""
    return date(year, month, calendar.monthrange(year, month)[1])


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Force large-data code paths: disable auto-broadcast, small-table handling and coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), patch.object(
        runtime, "SMALL_TABLE_ROWS", 0
    ):
        yield


def make_arrow_table(name: str, rows: Iterable[Sequence | dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Dict rows may omit columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def append_input_file(
    data_dir: Path | str, name: str, rows: Iterable[Sequence | dict] | pa.Table
) -> None:
    """Append one Parquet file to an input table."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def read_input_table(data_dir: Path | str, name: str) -> pa.Table:
    """Read an input table with PyArrow, bypassing Spark."""
    return pq.read_table(table_path(data_dir, name))


def run_sql(data_dir: Path | str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables. ``overrides`` can replace or add tables."""
    with duckdb.connect() as connection:
        for name in {*SCHEMAS, *overrides}:
            if name in overrides:
                connection.register(name, overrides[name])
            elif Path(table_path(data_dir, name)).exists():
                connection.register(name, read_input_table(data_dir, name))
        return pa.table(connection.sql(sql))


def sorted_rows(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates small floating-point errors."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*[column.to_pylist() for column in table.columns])

    def sort_key(row: tuple) -> tuple[str, str]:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return repr(exact_values), repr(
            [f"{value:.6g}" for value in row if isinstance(value, float)]
        )

    return sorted(map(tuple, table), key=sort_key)


def _same_value(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        matches = (
            row == expected_row
            or len(row) == len(expected_row)
            and all(map(_same_value, row, expected_row))
        )
        assert matches, f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
