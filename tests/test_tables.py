"""Tests for snapshots, keyed tables, column groups and processed-file tracking."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from factorpanel.plans.inputs import Inputs
from factorpanel.sinks import arrivals
from factorpanel.sinks import table as table_module
from factorpanel.sinks.table import KeyedTable, Table
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import read_table
from tests.helpers import (
    append_input_file,
    read_input_table,
    get_physical_plan,
    sorted_rows,
)


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(f"VALUES {values} AS t(id, seen, value)")


def test_snapshot_preserves_nested_columns(spark, awkward_dir, tmp_path):
    sheets_df = read_table(spark, awkward_dir, "price_sheets")
    Table(spark, str(tmp_path)).replace(sheets_df)
    assert repr(sorted_rows(Table(spark, str(tmp_path)).read())) == repr(
        sorted_rows(sheets_df)
    )


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    table = Table(spark, str(tmp_path / "nothing"))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(or_empty="id int").dtypes == [("id", "int")]


def test_upsert_replaces_all_rows_for_key_with_latest_version(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], ["seen"])
    table.upsert(
        rows("(1, 5, 'a'), (1, 5, 'b'), (2, 5, 'c'), (3, 5, 'd'), (4, 5, 'e')")
    )
    batch_df = rows("(1, 6, 'newer'), (2, 4, 'late'), (3, 5, 'tie')").selectExpr(
        "*", "0 AS added"
    )
    table.upsert(batch_df)
    table.upsert(batch_df)
    assert sorted_rows(KeyedTable(spark, str(tmp_path), ["id"], ["seen"]).read()) == [
        (1, 6, "newer", 0),
        (2, 5, "c", None),
        (3, 5, "tie", 0),
        (4, 5, "e", None),
    ]
    with pytest.raises(ValueError, match="open it with its key"):
        Table(spark, str(tmp_path)).read()


def test_failed_write_preserves_existing_data(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(rows("(1L, 0, 'kept')"))
    failing_expr = "if(id < 3, 'x', raise_error('lost')) AS value"
    failing_df = spark.range(4).selectExpr("id", "0 AS seen", failing_expr)
    for write in (table.upsert, table.replace):
        with pytest.raises(Exception, match="lost"):
            write(failing_df)
        assert sorted_rows(table.read()) == [(1, 0, "kept")]
    table.upsert(rows("(2L, 0, 'new')"))
    assert sorted_rows(table.read()) == [(1, 0, "kept"), (2, 0, "new")]


def test_compaction_deletes_only_files_from_current_writer(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LAYERS", 3)
    (tmp_path / "notes.txt").write_text("someone else's")
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(
        rows("(9, 0, 'from an earlier run')")
    )
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for step in range(6):
        table.upsert(rows(f"({step % 2}, {step}, 'x')"))
        assert len(table.versions()) <= 3
    assert sorted_rows(table.read()) == [
        (0, 4, "x"),
        (1, 5, "x"),
        (9, 0, "from an earlier run"),
    ]
    remaining = {path.name for path in Path(tmp_path).iterdir()}
    assert {"notes.txt", "000001"} <= remaining and "000002" not in remaining
    table.compact()
    superseded = {Path(path).name for path in table.superseded_paths()}
    assert {"000001", "000001.json"} <= superseded
    assert not superseded & {"notes.txt", table.versions()[0].name}


def test_small_upserts_do_not_rewrite_large_table(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LAYERS", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"], ["seen"])
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS id", "5 AS seen", "'old' AS value")
    )
    for change in [
        "(1, 7, 'newest')",
        "(1, 6, 'newer')",
        "(2, 4, 'late')",
        "(3, 5, 'tie')",
    ]:
        table.upsert(rows(change))
    assert table.versions()[0].name == "000001"

    table.compact()
    parquet_df = spark.read.parquet(
        *[f"{tmp_path}/{version.name}" for version in table.versions()]
    )
    assert parquet_df.count() == 20_000
    assert sorted_rows(parquet_df.filter("value <> 'old'")) == [
        (1, 7, "newest"),
        (3, 5, "tie"),
    ]


def test_deletes_survive_compaction_and_keys_can_be_reinserted(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_LAYERS", 3)
    table = Workspace(spark, str(tmp_path)).keyed("t", ["id"])
    table.upsert(
        spark.range(20_000).selectExpr("int(id) AS id", "5 AS seen", "'old' AS value")
    )
    table.upsert(rows("(0, 6, 'new')"), delete=rows("(1, 0, ''), (2, 0, '')"))
    for change in ["(3, 6, 'new')", "(2, 6, 'back')", "(3, 7, 'newer')"]:
        table.upsert(rows(change))
    changed_df = Workspace(spark, str(tmp_path)).load("t").filter("id < 4")
    assert sorted_rows(changed_df) == [(0, 6, "new"), (2, 6, "back"), (3, 7, "newer")]


def test_file_is_redelivered_until_successfully_consumed(spark, tmp_path):
    data_dir = tmp_path / "landed files"
    inputs = Inputs(spark, str(data_dir))
    workspace = Workspace(spark, str(tmp_path / "out"))
    consumed = []

    def consume(settings: str = "") -> None:
        def record_batch(batch) -> None:
            consumed.append(([row[0] for row in sorted_rows(batch.rows)], batch.is_all))

        inputs.consume("ratio_layout", workspace, record_batch, "test", settings)

    append_input_file(data_dir, "ratio_layout", [(1, "a", "a")])
    with pytest.raises(ZeroDivisionError):
        inputs.consume("ratio_layout", workspace, lambda _: 1 / 0, "test")
    consume()
    consume()
    append_input_file(data_dir, "ratio_layout", [(2, "b", "b")])
    consume()
    consume("other settings")
    (data_dir / "ratio_layout.parquet/part-1.parquet").unlink()
    consume("other settings")
    assert consumed == [([1], True), ([2], False), ([1, 2], True), ([2], True)]


@pytest.mark.parametrize("lanes", [1, arrivals.PATH_LANES])
def test_detects_late_files_and_skips_consumed_files(
    spark, tmp_path, monkeypatch, lanes
):
    monkeypatch.setattr(arrivals, "PATH_LANES", lanes)
    inputs = Inputs(spark, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path / "out"))
    consumed = []
    files = [tmp_path / f"ratio_layout.parquet/part-{n}.parquet" for n in (1, 2, 3)]
    for n, mtime in enumerate([1_000, 3_000, 2_000]):
        append_input_file(tmp_path, "ratio_layout", [(n, "a", "a")])
        os.utime(files[n], (mtime, mtime))
        inputs.consume(
            "ratio_layout",
            workspace,
            lambda batch: consumed.extend(sorted_rows(batch.rows)),
            "test",
        )
        # Corrupt the consumed file, preserving its size and mtime, so that rereading it would fail.
        files[0].write_bytes(bytes(files[0].stat().st_size))
        os.utime(files[0], (1_000, 1_000))
    assert [row_no for row_no, *_ in consumed] == [0, 1, 2]


def test_column_groups_are_stored_sparsely_and_replaced_atomically(
    spark, tmp_path, monkeypatch
):
    def make_long_df(values: str):
        return spark.sql(f"VALUES {values} AS t(id, name, value)")

    wide_table = Workspace(spark, str(tmp_path)).wide("t")
    wide_table.replace(
        make_long_df("(1, 'z', 1D), (2, 'z', 2D), (2, 'a.b', 3D), (3, NULL, NULL)"),
        ["id"],
        1,
    )
    assert sorted_rows(
        spark.read.parquet(str(tmp_path / "t/column_groups/000001/2"))
    ) == [(2, 3)]
    assert "Join" not in get_physical_plan(wide_table.read(["z"]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "replace", lambda *_, tag: 1 / 0)
        wide_table.replace(make_long_df("(1, 'x', 1D), (1, 'y', 1D)"), ["id"], 1)
    assert wide_table.read().columns == ["id", "a.b", "z"]
    assert sorted_rows(wide_table.read()) == [(1, None, 1), (2, 3, 2), (3, None, None)]


@pytest.mark.parametrize("width", [2, 400])
def test_case_insensitive_name_collisions_get_distinct_columns(spark, tmp_path, width):
    names = ["\N{ANGSTROM SIGN}R", "ÅR", "år", "ID", "İd", "ıd", "other"]
    input_table = pa.table(
        {"id": [1] * len(names), "name": names, "value": range(len(names))}
    )
    wide_table = Workspace(spark, str(tmp_path)).wide("t")
    wide_table.replace(spark.createDataFrame(input_table), ["id"], width)
    column_by_name = dict(sorted_rows(wide_table.columns().select("name", "heading")))
    assert [name for name in names if column_by_name[name] == name] == ["ÅR", "other"]
    assert wide_table.read().first().asDict() == {"id": 1} | {
        column_by_name[name]: n for n, name in enumerate(names)
    }
    assert sorted_rows(wide_table.read(["år", "ID"])) == [(1, 2, 3)]
