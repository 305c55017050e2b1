"""Tests that sketch-based estimates match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from factorpanel.analytics.distributions import PERCENTILES
from factorpanel.analytics.price_studies import estimate_priced_symbol_counts
from factorpanel.plans import audits, rankings
from factorpanel.plans.catalog import load_reference_sql
from tests.helpers import sorted_rows, run_sql


def assert_close_counts(estimated, exact, n_count_cols: int) -> None:
    """Assert that the last ``n_count_cols`` columns match within 5% or 2 and the rest match exactly."""
    for actual, expected in zip(
        sorted_rows(estimated), sorted_rows(exact), strict=True
    ):
        assert actual[:-n_count_cols] == expected[:-n_count_cols]
        assert actual[-n_count_cols:] == pytest.approx(
            expected[-n_count_cols:], rel=0.05, abs=2
        )


def test_approx_breakpoints_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT factor, fiscal_year, list(value ORDER BY value)
              FROM ({load_reference_sql("factor_values")}) WHERE factor <> 'p_score' GROUP BY ALL"""
    groups = {
        (factor, year): values
        for factor, year, values in sorted_rows(run_sql(data_dir, sql))
    }
    estimates = sorted_rows(rankings.approx_factor_breakpoints(spark, data_dir))
    assert len(estimates) == len(groups) * len(PERCENTILES)
    for factor, year, pct, n_companies, cutoff in estimates:
        values = groups[factor, year]
        ranks = range(bisect_left(values, cutoff) + 1, bisect_right(values, cutoff) + 1)
        assert n_companies == len(values)
        assert (
            min(abs(rank - n_companies * pct / 100) for rank in ranks)
            <= n_companies / 200 + 1
        )


def test_approx_title_coverage_is_within_tolerance(spark, data_dir):
    sql = """SELECT report_type, title, min(period_end), max(period_end), count(DISTINCT ticker)
             FROM statement_facts WHERE isfinite(amount) GROUP BY ALL"""
    assert_close_counts(
        audits.approx_title_coverage(spark, data_dir), run_sql(data_dir, sql), 1
    )


def test_approx_priced_symbol_counts_are_within_tolerance(spark, data_dir):
    sql = """
        WITH seen AS (
            SELECT DISTINCT symbol, date_trunc('month', trade_date)::DATE AS month,
                   if(contains(symbol, '.'), string_split(symbol, '.')[-1], 'none') AS exchange
            FROM prices WHERE isfinite(adj_close))
        SELECT exchange, month_start, count(*) FILTER (month = month_start), count(DISTINCT symbol)
        FROM (SELECT DISTINCT exchange, month AS month_start FROM seen) JOIN seen USING (exchange)
        WHERE month BETWEEN month_start - INTERVAL 11 MONTHS AND month_start
        GROUP BY ALL"""
    assert_close_counts(
        audits.approx_priced_symbols(spark, data_dir), run_sql(data_dir, sql), 2
    )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    prices = spark.range(400_000).selectExpr(
        "concat(id % 300000, '.ST') AS symbol",
        "make_date(2020, 1 + int(id / 200000), 1) AS trade_date",
        "1D AS adj_close",
    )
    counts = estimate_priced_symbol_counts(prices).selectExpr(
        "month(month_start)", "symbols", "symbols_12m"
    )
    assert_close_counts(counts, [(1, 200_000, 200_000), (2, 200_000, 300_000)], 2)
