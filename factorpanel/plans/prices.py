"""Jobs for share prices, returns and winner labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factorpanel.analytics import price_studies
from factorpanel.analytics.earnings import compute_daily_yields
from factorpanel.defaults import AS_OF_YEAR, BENCHMARK, WINNER_MARGIN
from factorpanel.operators.prices import (
    day_prices,
    label_prices,
    priced_year_ends,
    priced_years,
    yearly_returns_with_benchmark,
    year_end_closes,
)
from factorpanel.plans.inputs import Inputs
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.price_sheets import unpivot_price_sheets


def price_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot fetched date-by-symbol price matrices into one row per closing price."""
    return unpivot_price_sheets(Inputs(spark, data_dir).table("price_sheets")).drop(
        "fetched_at"
    )


def year_end_window_prices(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return the daily prices in the year-end windows for each listed symbol and the benchmark."""
    inputs = Inputs(spark, data_dir)
    daily_prices = day_prices(
        year_end_closes(inputs.table("prices"), priced_years(as_of_year))
    )
    return daily_prices.join(
        inputs.universe().select("symbol").distinct(), "symbol", "left_semi"
    )


def annual_returns(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute each symbol's year-end prices and annual returns alongside the benchmark's."""
    prices = Inputs(spark, data_dir).table("prices")
    year_ends = priced_year_ends(prices, as_of_year)
    symbols = prices.select("symbol").distinct()
    return yearly_returns_with_benchmark(year_ends, symbols, as_of_year, benchmark)


def price_labels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
    margin: float = WINNER_MARGIN,
) -> DataFrame:
    """Compute eleven year-end prices per listed company and flag the years it beat the benchmark.

    Writes ``price_labels``.
    """
    inputs = Inputs(spark, data_dir)
    prices = inputs.table("prices")
    pairs = inputs.listed_pairs()
    labels = label_prices(prices, pairs, as_of_year, benchmark, margin)
    return Workspace(spark, out_dir).save("price_labels", labels)


def winner_margin_sweep(
    spark: SparkSession,
    data_dir: str,
    margin_points: Sequence[int] = (0, 2, 5, 10, 20),
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Count winners per year and margin, and how many of them rely on a forward-filled price."""
    returns = annual_returns(spark, data_dir, as_of_year, benchmark)
    return price_studies.sweep_winner_margins(returns, margin_points, benchmark)


def monthly_winner_flags(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    margin: float = WINNER_MARGIN,
) -> DataFrame:
    """Compute the twelve-month winner flag at every month end, not just December."""
    return price_studies.compute_monthly_winner_flags(
        Inputs(spark, data_dir).table("prices"), benchmark, margin
    )


def benchmark_risk(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each symbol's yearly volatility, beta and maximum drawdown."""
    return price_studies.compute_yearly_risk(
        Inputs(spark, data_dir).table("prices"), benchmark
    )


def point_in_time_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily earnings yields using only earnings downloaded before each day."""
    inputs = Inputs(spark, data_dir)
    return compute_daily_yields(
        inputs.table("prices"), inputs.table("ratio_facts"), inputs.listed_pairs()
    )
