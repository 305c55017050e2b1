"""Tests for the raw price audit on inputs that span many tasks. All prices are synthetic."""

from datetime import date

from pyspark.sql import functions as F

from factorpanel import runtime
from factorpanel.analytics import price_studies
from factorpanel.plans import audits
from factorpanel.plans.catalog import load_reference_sql
from tests.helpers import NAN, assert_same_rows, fetch_time, append_input_file, run_sql


def test_partition_size_stays_bounded_as_input_grows(table, monkeypatch):
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 100)
    for symbol_count in (500, 2000):
        closes = [
            (str(n), date(2024, 1, day), 1.0, fetch_time(1))
            for n in range(symbol_count)
            for day in (1, 2)
        ]
        report_df = price_studies.build_price_quality_report(table("prices", closes))
        partition_sizes = (
            report_df.groupBy(F.spark_partition_id()).sum("raw_rows").collect()
        )
        assert sum(row_count for _, row_count in partition_sizes) == len(closes)
        assert max(row_count for _, row_count in partition_sizes) < 200


def test_audit_with_skewed_symbol_matches_reference_sql(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(price_studies, "CROWDED_ROWS", 20)
    closes_by_day = [
        [1.0, 2.0, NAN],
        [None, NAN],
        [0.0],
        [30.0, 30.0],
        [-1.0, None],
        [2.0],
    ]
    closes = [
        (date(2024, 1, day), close, fetch_time(fetch_no))
        for day, day_closes in enumerate(closes_by_day, 1)
        for fetch_no, close in enumerate(day_closes, 1)
    ]
    append_input_file(
        tmp_path, "prices", [(symbol, *close) for symbol in "ABBB" for close in closes]
    )
    expected = run_sql(tmp_path, load_reference_sql("price_quality"))
    assert_same_rows(audits.price_quality(spark, str(tmp_path)), expected)
