"""Streaming results match batch results regardless of batching, ordering, replays or restarts."""

import re
from datetime import timedelta

import numpy as np
import pytest

from factorpanel.plans import streams
from factorpanel.plans.catalog import JOBS, load_reference_sql
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import DOWNLOAD_KEY, SCHEMAS, stream_table
from factorpanel.streaming.prices import start_year_end_prices_stream
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    fetch_time,
    append_input_file,
    read_input_table,
    month_end,
    sorted_rows,
    run_sql,
)
from tests.samples import make_download

STREAMED_TABLES = {
    "stream_ratio_ingest": ["ratio_payloads"],
    "stream_statement_ingest": ["statement_payloads"],
    "stream_ingest_monitor": ["ratio_payloads"],
    "stream_download_pairs": ["ratio_payloads", "statement_payloads"],
    "stream_year_end_prices": ["prices"],
    "stream_winner_flags": ["prices"],
    "stream_live_yield": ["prices"],
    "stream_score_updates": ["saved_panel"],
}


def get_batch_result(name: str, data_dir: str):
    if name != "stream_statement_ingest":
        return run_sql(data_dir, load_reference_sql(name))
    facts, units, _ = brute_force.load_statements(data_dir)
    latest = {ticker: fetched_at for ticker, fetched_at, *_ in sorted(units)}
    return [
        (ticker, report, item_no, period, time, parent_no, title, amount, currency)
        for ticker, time, report, item_no, parent_no, title, period, amount, _, currency in facts
        if time == latest[ticker]
    ]


def delete_last_commit(out_dir) -> None:
    """Delete the last checkpoint commit to simulate a crash just after its batch was written."""
    last_commit = max(
        out_dir.glob("checkpoints/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_batch_after_restart_and_replay(
    spark, awkward_dir, tmp_path, name
):
    data_dir = str(tmp_path / "in")
    out_dir = tmp_path / "out"
    rng, batches = np.random.default_rng(9), {}
    for table in SCHEMAS:
        rows = read_input_table(awkward_dir, table)
        if table in STREAMED_TABLES[name]:
            batch_indices = np.array_split(rng.permutation(rows.num_rows), 3)
            batches[table] = [rows.take(indices) for indices in batch_indices]
        else:
            append_input_file(data_dir, table, rows)

    for table in batches:
        append_input_file(data_dir, table, batches[table][0])
        append_input_file(data_dir, table, batches[table][1])
    JOBS[name](spark, data_dir, str(out_dir), files_per_batch=1)
    delete_last_commit(out_dir)
    for table in batches:
        append_input_file(data_dir, table, batches[table][2])
    assert_same_rows(
        JOBS[name](spark, data_dir, str(out_dir)), get_batch_result(name, awkward_dir)
    )


def test_streamed_statements_match_brute_force(spark, sample_dir):
    expected = get_batch_result("stream_statement_ingest", sample_dir)
    assert_same_rows(streams.stream_statement_ingest(spark, sample_dir), expected)


def test_download_is_buffered_until_complete_then_evicted(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path / "out"))

    def ingest_responses(responses: list[tuple]) -> tuple[list, int]:
        append_input_file(tmp_path, "statement_payloads", responses)
        published_df = streams.stream_statement_ingest(
            spark, str(tmp_path), workspace.root
        )
        buffered_df = workspace.load("download_ledger").selectExpr("explode(held)")
        return (
            sorted_rows(published_df.select("fetched_at").distinct()),
            buffered_df.count(),
        )

    old = make_download("A", fetch_time(1))
    new = make_download("A", fetch_time(2))
    invalid = make_download("A", fetch_time(3), cash=None)
    assert ingest_responses(old + new[:2] + new[:1]) == ([(fetch_time(1),)], 2)
    assert ingest_responses(new[2:] + old[:1] + invalid) == ([(fetch_time(2),)], 0)
    quarantine_df = workspace.keyed("statement_quarantine", DOWNLOAD_KEY).read()
    assert sorted_rows(quarantine_df) == [("A", fetch_time(3), "cf", "bad_json", None)]


def test_late_close_updates_its_symbol_and_late_benchmark_updates_all_symbols(
    spark, tmp_path
):
    append_input_file(
        tmp_path, "listing_files", [("a.txt", b"x\tX\tSEK\tx\ny\tY\tSEK\ty")]
    )

    def ingest_and_get_winners(*closes: tuple[str, int, float]) -> list:
        day = len(list(tmp_path.glob("prices.parquet/*"))) + 1
        rows = [
            (symbol, month_end(year), price, fetch_time(day))
            for symbol, year, price in closes
        ]
        append_input_file(tmp_path, "prices", rows)
        labels_df = streams.stream_winner_flags(
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return sorted_rows(labels_df.filter("winner_12m = 1").select("ticker", "year"))

    assert (
        ingest_and_get_winners(
            ("^GDAXI", 2020, 100), ("X.ST", 2021, 20), ("Y.ST", 2020, 10)
        )
        == []
    )
    assert ingest_and_get_winners(("X.ST", 2019, 10)) == [("x", 2021)]
    assert ingest_and_get_winners(("^GDAXI", 2021, 50)) == [("x", 2021), ("y", 2021)]
    written_paths = set(tmp_path.glob("out/price_labels/*"))
    assert ingest_and_get_winners(("^GDAXI", 2021, 50)) == [("x", 2021), ("y", 2021)]
    assert set(tmp_path.glob("out/price_labels/*")) == written_paths


def test_download_join_spreads_skewed_company_day_across_tasks(spark, tmp_path):
    times = [fetch_time(1) + timedelta(minutes=minute) for minute in range(120)]
    append_input_file(tmp_path, "ratio_payloads", [("A", time, "") for time in times])
    append_input_file(
        tmp_path, "statement_payloads", [("A", time, "cf", "") for time in times]
    )
    pairs_df = streams.stream_download_pairs(spark, str(tmp_path))
    assert_same_rows(pairs_df, get_batch_result("stream_download_pairs", str(tmp_path)))
    rows_per_task = [
        row["count"]
        for row in pairs_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert max(rows_per_task) < 0.6 * sum(rows_per_task)


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    append_input_file(tmp_path, "prices", [("X", month_end(2020), 10.0, fetch_time(1))])
    prices_df = stream_table(spark, str(tmp_path), "prices")
    stream = start_year_end_prices_stream(
        prices_df, Workspace(spark), interval="100 milliseconds"
    )
    try:
        stream.query.processAllAvailable()
        append_input_file(
            tmp_path, "prices", [("X", month_end(2020), 12.0, fetch_time(2))]
        )
        stream.query.processAllAvailable()
        assert sorted_rows(stream.read()) == [("X", 2020, 1, 12.0)]
    finally:
        stream.query.stop()
