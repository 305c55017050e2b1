"""Tests for price analytics, audits and portfolios on synthetic data with hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from factorpanel.plans import audits, backtests, prices, rankings
from tests.helpers import (
    NAN,
    assert_same_rows,
    fetch_time,
    append_input_file,
    month_end,
)
from tests.samples import make_ratio_facts, make_statement_facts

LISTING = [("list.txt", b"Alfa\tA\tSEK\tSE1")]
EPS = "Earnings Per Share SEK"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, **tables):
        for name, rows in tables.items():
            append_input_file(tmp_path, name, rows)
        return job(spark, str(tmp_path))

    return run_job


def make_closing_prices(symbol: str, price_by_date: dict[date, float]) -> list[tuple]:
    return [
        (symbol, day, float(price), fetch_time(1))
        for day, price in price_by_date.items()
    ]


def test_risk_metrics_for_stock_more_volatile_than_benchmark(run):
    days = [date(2020, 1, 1) + timedelta(n) for n in range(31)]
    rows = make_closing_prices("A", dict(zip(days, [100, 200] * 16)))
    rows += make_closing_prices("^GDAXI", dict(zip(days, [100, 125] * 16)))
    # A close after a long gap has no daily return, but still counts toward the drawdown.
    rows += make_closing_prices("A", {date(2020, 6, 1): 50}) + make_closing_prices(
        "brief", dict.fromkeys(days[:30], 1)
    )
    # Alternating returns deviate from their mean by 75 pp (+100%/-50%) and 22.5 pp (+25%/-20%).
    annualisation_factor = math.sqrt(30 / 29 * 252)
    expected = [
        ("A", 2020, 30, 0.75 * annualisation_factor, 0.75 / 0.225, 0.75),
        ("^GDAXI", 2020, 30, 0.225 * annualisation_factor, 1.0, 0.2),
    ]
    assert_same_rows(run(prices.benchmark_risk, prices=rows), expected)


def test_point_in_time_yield_uses_only_data_fetched_before_price_date(run):
    facts = make_ratio_facts(
        "SE1", EPS, {2023: 1, 2024: 2, 2025: 9}, fetched_at=fetch_time(10, 8)
    )
    facts += make_ratio_facts(
        "SE1", EPS, {2023: 3, 2024: NAN}, fetched_at=fetch_time(20)
    )
    facts += make_ratio_facts("SE1", "Tax", {2024: 7}, fetched_at=fetch_time(22))
    rows = make_closing_prices(
        "A.ST",
        {
            fetch_time(day).date(): price
            for day, price in {10: 5, 20: 40, 25: 0}.items()
        },
    )
    result_df = run(
        prices.point_in_time_yield,
        prices=rows,
        ratio_facts=facts,
        listing_files=LISTING,
    )
    expected = [
        ("SE1", "A.ST", fetch_time(20).date(), month_end(2024), 2.0, 40.0, 0.05),
        ("SE1", "A.ST", fetch_time(25).date(), month_end(2023), 3.0, 0.0, None),
    ]
    assert_same_rows(result_df, expected)


def test_monthly_flags_compare_last_seven_day_average_year_over_year(run):
    february_prices = {
        date(2023, 2, 21): 1,
        date(2023, 2, 22): 90,
        date(2023, 2, 28): 110,
    }
    rows = make_closing_prices(
        "A", february_prices | {date(2024, 2, 22): 1, date(2024, 2, 23): 120}
    )
    rows += make_closing_prices("B", {month_end(2023, 2): 100, month_end(2024, 2): 114})
    rows += make_closing_prices(
        "^GDAXI", {month_end(2023, 2): 10, month_end(2024, 2): 11}
    )
    expected = [
        ("A", month_end(2023, 2), 100.0, None, None, 0),
        ("A", month_end(2024, 2), 120.0, 0.2, 0.1, 1),
        ("B", month_end(2023, 2), 100.0, None, None, 0),
        ("B", month_end(2024, 2), 114.0, 0.14, 0.1, 0),
    ]
    assert_same_rows(run(prices.monthly_winner_flags, prices=rows), expected)


def test_march_fiscal_year_end_has_ninety_day_lookahead(run):
    facts = make_ratio_facts("SE1", EPS, {2021: 6}, month=3) + make_ratio_facts(
        "december", EPS, {2021: 1}
    )
    rows = make_closing_prices(
        "A.ST", {date(2020, 12, 25): 30, date(2021, 3, 24): 1, date(2021, 3, 25): 60}
    )
    result_df = run(
        audits.lookahead_audit, prices=rows, ratio_facts=facts, listing_files=LISTING
    )
    assert_same_rows(
        result_df, [("SE1", 2020, month_end(2021, 3), 90, 30.0, 60.0, 0.2, 0.1)]
    )


def test_outliers_are_winsorised_before_computing_peer_zscores(run):
    def make_panel_row(company_id: int, eps: float, currency: str | None) -> dict:
        metrics = {"shares_basic": 1.0, "eoy_price": 1.0, "eps": float(eps)}
        return {
            "ticker": str(company_id),
            "fiscal_year": 2020,
            "currency": currency,
            **metrics,
        }

    # The clipping bounds are the 2nd and 20th of 21 values, giving ten 1s, one 2 and ten 3s.
    yields = [-50, *[1] * 9, 2, *[3] * 9, 900]
    panel = [make_panel_row(n, eps, "SEK") for n, eps in enumerate(yields)] + [
        make_panel_row(21, 7, None)
    ]
    result_df = run(rankings.peer_zscores, saved_panel=panel).filter(
        "factor = 'eps_yield'"
    )
    expected = [(1.0, -1.0)] * 10 + [(2.0, 0.0)] + [(3.0, 1.0)] * 10 + [(7.0, None)]
    assert_same_rows(result_df.select("clipped", "z_score"), expected)


def test_weight_cap_is_enforced_after_redistributing_excess(run):
    # Unchanged debt and share count score one point in total; the remaining metrics increase.
    increasing_metrics = (
        "roa",
        "ocf",
        "current_ratio",
        "gross_margin",
        "asset_turnover",
    )
    market_values = [1_000.0, 40.0, 9.0, *[1.0] * 7]
    panel = [
        {
            "ticker": str(n),
            "fiscal_year": year,
            "currency": "SEK",
            "eoy_price": market_value,
        }
        | {"shares_basic": 1.0, **dict.fromkeys(increasing_metrics, float(year))}
        for n, market_value in enumerate(market_values)
        for year in (2020, 2021)
    ]
    # Two holdings are capped at 30%; the rest (total market value 16) share the other 40% pro rata.
    result_df = run(backtests.capped_portfolio_weights, saved_panel=panel)
    weights = [0.3, 0.3, 0.225, *[0.025] * 7]
    assert_same_rows(
        result_df.select("market_value", "weight"), zip(market_values, weights)
    )


def test_revision_history_adds_version_when_value_changes(run):
    amounts = {1: 5, 2: 5, 3: NAN, 4: None, 6: 5}
    facts = [
        make_ratio_facts("A", "Tax", {2020: amounts[day]}, fetched_at=fetch_time(day))[
            0
        ]
        for day in amounts
    ]
    facts += make_ratio_facts("A", "Tax", {2020: 8}, row_no=1, fetched_at=fetch_time(2))
    result_df = run(audits.ratio_revision_history, ratio_facts=facts)
    versions = [
        (1, 5.0, fetch_time(1), fetch_time(3)),
        (2, None, fetch_time(3), fetch_time(6)),
        (3, 5.0, fetch_time(6), None),
    ]
    assert_same_rows(
        result_df, [("A", 0, "Tax", month_end(2020), *version) for version in versions]
    )


def test_reconciliation_tolerance_is_one_million_or_one_percent(run):
    ratios = make_ratio_facts("A", "Revenue SEK Mil", {2020: 1_010, 2021: 1_011})
    ratios += make_ratio_facts("A", "Net Income SEK Mil", {2020: 3, 2021: 3}, 1)
    line_items = make_statement_facts("A", "bs", 0, "Assets", {2020: 1, 2021: 1})
    line_items += make_statement_facts("A", "is", 0, "Revenue", {2020: 1e9, 2021: 1e9})
    line_items += make_statement_facts(
        "A", "is", 1, "Net income", {2020: 2e6, 2021: 1_999_999}
    )
    tables = {"ratio_facts": ratios, "statement_facts": line_items}
    result_df = run(
        audits.source_reconciliation,
        **tables,
        statement_units=[("A", fetch_time(1), 12, "SEK")],
    )
    expected = [(year, "shares", "missing") for year in (2020, 2021)]
    for measure in ("revenue", "net_income"):
        expected += [(2020, measure, "agrees"), (2021, measure, "differs")]
    assert_same_rows(result_df.select("fiscal_year", "measure", "status"), expected)
