"""Tests for the stock screen and price labels against hand-calculated results."""

from datetime import date

import pytest

from factorpanel.operators.prices import label_prices, year_end_closes, year_end_prices
from factorpanel.operators.screen import INPUTS, SIGNALS, VALUATIONS, screen_panel
from factorpanel.plans import rankings, screening
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import read_table
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    fetch_time,
    append_input_file,
    get_physical_plan,
    sorted_rows,
)

ROWS = [("A", 2014), ("A", 2016), ("B", 2014), ("B", 2015), ("C", 2015)]
INPUT_VALUES = {
    "shares_basic": [10, 10, 10, None, 0],
    "bvps": [5, 6, 5, None, 5],
    "eoy_price": [20, 25, None, None, 20],
    "st_debt": [10, 10, 10, None, 10],
    "lt_debt": [40, 30, 40, NAN, 40],
    "cash": [50, 40, 50, None, 50],
    "ebitda": [40, 50, 40, INF, -40],
    "revenue": [100, 120, 100, None, 100],
    "opex": [70, 80, 70, None, 130],
    "eps": [2, 3, 2, None, -2],
    "assets": [250, 250, 50, None, 250],
    "current_liabilities": [50, 50, 50, None, 50],
    "roa": [4, 6, -2, NAN, -4],
    "ocf": [30, 40, -5, INF, 10],
    "net_income": [20, 30, -1, None, -20],
    "current_ratio": [1.5, 2, 1, None, 1],
    "shares_mil": [10, 10, 10, None, 10],
    "gross_margin": [30, 35, 30, None, 30],
    "asset_turnover": [0.4, 0.5, 0.4, None, 0.4],
    "roic": [10, 12, 5, None, -10],
}
PANEL = [
    {
        "ticker": ticker,
        "fiscal_year": year,
        **{name: INPUT_VALUES[name][n] for name in INPUTS},
    }
    for n, (ticker, year) in enumerate(ROWS)
]


def test_valuations(table):
    screen_df = screen_panel(table("saved_panel", PANEL))
    assert sorted_rows(screen_df.select("ticker", "fiscal_year", *VALUATIONS)) == [
        ("A", 2014, 50, 200, 0.25, 0.2, 30, 0.15, 0.1, 0.2),
        ("A", 2016, 60, 250, 0.24, 0.2, 40, 0.16, 0.12, 0.25),
        ("B", 2014, 50, 0, None, 0, 30, None, None, None),
        ("B", 2015, 0, 0, None, None, 0, None, None, None),
        ("C", 2015, 0, 0, None, None, -30, None, -0.1, -0.2),
    ]


def test_signals_compare_across_year_gaps_and_treat_missing_as_zero(table):
    screen_df = screen_panel(table("saved_panel", reversed(PANEL)))
    signals_expr = f"concat({', '.join(SIGNALS)})"
    assert_same_rows(
        screen_df.selectExpr(
            "ticker", signals_expr, "p_score", "quality_key", "value_quality_key"
        ),
        [
            ("A", "110100000", 3, 30.0, 6.0),
            ("A", "111111111", 9, 108.0, 21.6),
            ("B", "000000000", 0, 0.0, 0.0),
            ("B", "001010100", 3, 0.0, None),
            ("C", "010100000", 2, -20.0, None),
        ],
    )


def test_rejects_panel_with_missing_input_columns(table):
    with pytest.raises(ValueError, match="cash, roic"):
        screen_panel(table("saved_panel", PANEL).drop("cash", "roic"))


def test_saved_screen_preserves_panel_values(spark, table, tmp_path):
    append_input_file(tmp_path, "saved_panel", PANEL * 2)
    workspace = Workspace(spark, str(tmp_path / "out"))
    panel_df = table("saved_panel", PANEL)
    screening.screen(spark, str(tmp_path), workspace.root)
    assert_same_rows(workspace.load("screen").select(panel_df.columns), panel_df)


def test_job_prunes_unused_input_columns(spark, sample_dir):
    plan = get_physical_plan(rankings.score_transitions(spark, sample_dir))
    assert "gross_margin" in plan and "ebitda" not in plan


def test_year_end_price_averages_latest_finite_close_per_day(table):
    closes = [
        ("X", date(2020, 12, 24), 99.0, fetch_time(1)),
        ("X", date(2020, 12, 25), 50.0, fetch_time(1)),
        ("X", date(2020, 12, 25), 9.0, fetch_time(2)),
        ("X", date(2020, 12, 25), 9.0, fetch_time(2)),
        ("X", date(2020, 12, 25), NAN, fetch_time(3)),
        ("X", date(2020, 12, 28), None, fetch_time(1)),
        ("X", date(2020, 12, 31), 11.0, fetch_time(1)),
        ("X", date(2021, 1, 1), 99.0, fetch_time(1)),
    ]
    assert sorted_rows(year_end_prices(table("prices", closes))) == [
        ("X", 2020, 2, 10.0)
    ]


def test_year_end_date_filter_is_pushed_down(spark, sample_dir):
    closes_df = year_end_closes(
        read_table(spark, sample_dir, "prices"), range(2020, 2022)
    )
    assert "GreaterThanOrEqual(trade_date,2020-12-25)" in get_physical_plan(closes_df)


@pytest.mark.parametrize(
    ("margin", "wins"), [(0.05, ["0111", "0001"]), (0.22, ["0001", "0000"])]
)
def test_forward_filled_price_outperforms_falling_benchmark(spark, table, margin, wins):
    prices_by_symbol = {
        "^I": [100, 110, 88, 88],
        "X": [10, 12, None, 15],
        "Y": [None, 100, 80, 84],
    }
    closes = [
        (symbol, date(year, 12, 30), price, fetch_time(1))
        for symbol, prices in prices_by_symbol.items()
        for year, price in enumerate(prices, 2012)
    ]
    ticker_symbols_df = spark.sql(
        "VALUES ('x', 'X'), ('y', 'Y'), ('z', 'unpriced') AS pairs(ticker, symbol)"
    )
    labels = sorted_rows(
        label_prices(table("prices", closes), ticker_symbols_df, 2016, "^I", margin)
    )
    assert len(labels) == 3 * 11
    for symbol, flags in zip("XY", wins):
        symbol_labels = [
            row[3:] for row in labels if row[1] == symbol and row[2] >= 2012
        ]
        assert symbol_labels == list(zip(prices_by_symbol[symbol], map(int, flags)))
