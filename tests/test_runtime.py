"""Tests for shared storage, broadcast and collect limits, and the CLI."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from factorpanel import cli, runtime
from factorpanel.sinks.table import Table
from tests.helpers import get_physical_plan, session_settings


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with no checkpoint directory set on its context."""
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_root_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.get_shared_root(configured_session) == "hdfs:///shared"
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_root(make_stub_session(master, {}))
    assert Path(runtime.get_shared_root(make_stub_session("local[2]", {}))).is_dir()


def test_broadcasts_only_tables_within_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SMALL_TABLE_ROWS", 10)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, is_broadcast in [(10, True), (11, False)]:
            joined_df = spark.range(99).join(
                runtime.broadcast_if_small(spark.range(row_count)), "id"
            )
            assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
            assert joined_df.count() == row_count


def test_mllib_works_after_broadcast_size_check(spark):
    labels_df = runtime.broadcast_if_small(spark.range(3)).withColumnRenamed(
        "id", "label"
    )
    training_df = labels_df.withColumn("features", array_to_vector(F.array("label")))
    assert (
        len(LinearRegression().fit(training_df).transform(training_df).collect()) == 3
    )


def test_collect_bounded_enforces_row_limit(spark):
    assert len(runtime.collect_bounded(spark.range(5), "names", limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5 names"):
        runtime.collect_bounded(spark.range(6), "names", limit=5)


def test_cli_parses_options_by_type():
    parse_args = cli.build_argument_parser().parse_args
    options = parse_args(["refresh_worklist", "in", "--prices-since", "2020-01-02"])
    assert options.prices_since == date(2020, 1, 2)
    assert parse_args(["ratio_panel", "in", '--keys={"roa": "X1"}']).keys == {
        "roa": "X1"
    }
    options = parse_args(["price_labels", "in", "--margin=0.1", "--out-dir=2024"])
    assert (options.margin, options.out_dir, options.as_of_year) == (0.1, "2024", 2025)


def test_cli_runs_job_and_saves_result(spark, sample_dir, tmp_path, capsys):
    cli.main(["top_picks", sample_dir, "--count=1", f"--save={tmp_path}"])
    assert "value_quality_key" in capsys.readouterr().out
    assert {row.place for row in Table(spark, str(tmp_path)).read().collect()} == {1}
