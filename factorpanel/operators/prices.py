"""Compute year-end prices, annual returns and benchmark outperformance labels from raw closes.

The same day may be fetched many times, and the benchmark is fetched with every request. The daily
price is the most recently fetched finite close. It is always selected with an aggregation, so
duplicates are removed before the shuffle, leaving at most one row per symbol and calendar day.
"""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.defaults import AS_OF_YEAR, BENCHMARK, WINNER_MARGIN
from factorpanel.functions.aggregates import collect_sorted_structs
from factorpanel.functions.numbers import flag, relative_change, is_finite
from factorpanel.operators.keyed import join_null_safe
from factorpanel.runtime import materialize

# Years of price history before the as-of year, and calendar days averaged at the end of a month.
PRICED_YEARS = 11
CLOSING_DAYS = 7


def priced_years(as_of_year: int) -> range:
    """Return the calendar years for which year-end prices are computed."""
    return range(as_of_year - PRICED_YEARS, as_of_year)


def year_end_closes(prices: DataFrame, years: range) -> DataFrame:
    """Filter to 25 to 31 December of ``years``, using date ranges for Parquet predicate pushdown."""
    trade_date = F.col("trade_date")
    predicates = [
        trade_date.between(date(year, 12, 32 - CLOSING_DAYS), date(year, 12, 31))
        for year in years
    ]
    return prices.filter(reduce(operator.or_, predicates))


def day_prices(prices: DataFrame) -> DataFrame:
    """Return ``symbol, trade_date, price, fetched_at`` for each day's last fetched finite close."""
    grouped = prices.filter(is_finite("adj_close")).groupBy("symbol", "trade_date")
    return grouped.agg(
        F.max_by("adj_close", "fetched_at").alias("price"),
        F.max("fetched_at").alias("fetched_at"),
    )


def current_prices(prices: DataFrame) -> DataFrame:
    """Return ``symbol, trade_date, price`` for each symbol's latest price. Supports streaming."""
    last_close = F.max(F.struct("trade_date", "fetched_at", "adj_close"))
    return (
        prices.filter(is_finite("adj_close"))
        .groupBy("symbol")
        .agg(last_close.alias("last"))
        .selectExpr("symbol", "last.trade_date", "last.adj_close AS price")
    )


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Return ``symbol, month_end, priced_days, price``, averaging over each month's closing days.

    Each closing day has its own column in a single aggregation. This needs only one shuffle, sums
    the prices in date order regardless of partitioning, and supports streaming.
    """
    days_left = F.col("days_left")
    fetched_at = F.col("fetched_at")
    daily_closes = {
        f"close_{offset}": F.max_by(
            "adj_close", F.when(days_left == offset, fetched_at)
        )
        for offset in reversed(range(CLOSING_DAYS))
    }
    priced_days = sum(flag(F.isnotnull(name)) for name in daily_closes)
    total = sum(F.coalesce(name, F.lit(0.0)) for name in daily_closes)
    return (
        prices.filter(is_finite("adj_close"))
        .withColumn("month_end", F.last_day("trade_date"))
        .withColumn("days_left", F.datediff("month_end", "trade_date"))
        .filter(days_left < CLOSING_DAYS)
        .groupBy("symbol", "month_end")
        .agg(*[close.alias(name) for name, close in daily_closes.items()])
        .withColumn("priced_days", priced_days)
        .select(
            "symbol",
            "month_end",
            "priced_days",
            (total / F.col("priced_days")).alias("price"),
        )
    )


def year_end_prices(prices: DataFrame) -> DataFrame:
    """Return ``symbol, year, priced_days, eoy_price``, averaging over 25 to 31 December."""
    return month_end_prices(prices.filter("month(trade_date) = 12")).selectExpr(
        "symbol", "year(month_end) AS year", "priced_days", "price AS eoy_price"
    )


def priced_year_ends(prices: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Materialize :func:`year_end_prices` of the priced years, for reuse by stocks and benchmark."""
    return materialize(
        year_end_prices(year_end_closes(prices, priced_years(as_of_year)))
    )


def _price_series() -> Column:
    return collect_sorted_structs("year", "priced_days", "eoy_price").alias("series")


def _compute_series_returns(series: DataFrame, years: range) -> DataFrame:
    """Explode each price series into one row per year and compute annual returns.

    A symbol's prices fit in one small array, so forward-filling gaps needs no window.
    """

    def get_price_as_of(max_year: Column) -> Column:
        history = F.filter(
            "series", lambda entry: entry.year.between(years[0], max_year)
        )
        return F.try_element_at(history, F.lit(-1))

    year, latest = F.col("year"), F.col("latest")
    return (
        series.withColumn(
            "year", F.explode(F.sequence(F.lit(years[0]), F.lit(years[-1])))
        )
        .withColumns(
            {"latest": get_price_as_of(year), "earlier": get_price_as_of(year - 1)}
        )
        .select(
            *series.drop("series").columns,
            "year",
            F.when(latest.year == year, latest.priced_days)
            .otherwise(0)
            .alias("priced_days"),
            F.when(latest.year == year, latest.eoy_price).alias("eoy_price"),
            latest.eoy_price.alias("carried_price"),
            relative_change("latest.eoy_price", "earlier.eoy_price").alias(
                "annual_return"
            ),
        )
    )


def yearly_returns(year_ends: DataFrame, symbols: DataFrame, years: range) -> DataFrame:
    """Compute ``carried_price`` and ``annual_return`` for each row of ``symbols`` and each year.

    A year without a price is forward-filled with the last known price, so its return is 0.
    """
    series = year_ends.groupBy("symbol").agg(_price_series())
    return _compute_series_returns(
        join_null_safe(symbols, series, ["symbol"], "left"), years
    )


def benchmark_returns(
    year_ends: DataFrame, years: range, benchmark: str = BENCHMARK
) -> DataFrame:
    """Return ``year, benchmark_return``, with exactly one row per year in ``years``."""
    series = year_ends.filter(F.col("symbol") == benchmark).agg(_price_series())
    return _compute_series_returns(series, years).selectExpr(
        "year", "annual_return AS benchmark_return"
    )


def yearly_returns_with_benchmark(
    year_ends: DataFrame,
    symbols: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compute :func:`yearly_returns` and join each year's ``benchmark_return``."""
    years = priced_years(as_of_year)
    benchmark_df = F.broadcast(benchmark_returns(year_ends, years, benchmark))
    return join_null_safe(
        yearly_returns(year_ends, symbols, years), benchmark_df, ["year"], "left"
    )


def beats_benchmark(return_col: str, margin: Column | float = WINNER_MARGIN) -> Column:
    """Check whether ``return_col`` exceeds ``benchmark_return`` plus ``margin``; null if unknown."""
    return F.col(return_col) > F.col("benchmark_return") + margin


def label_year_ends(
    year_ends: DataFrame,
    pairs: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
    margin: float = WINNER_MARGIN,
) -> DataFrame:
    """Return ``eoy_price`` and ``winner_12m`` for each ``ticker, symbol`` pair and year.

    Years without a price are included.
    """
    winner_flag = flag(beats_benchmark("annual_return", margin))
    return yearly_returns_with_benchmark(
        year_ends, pairs, as_of_year, benchmark
    ).select("ticker", "symbol", "year", "eoy_price", winner_flag.alias("winner_12m"))


def label_prices(
    prices: DataFrame,
    pairs: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    benchmark: str = BENCHMARK,
    margin: float = WINNER_MARGIN,
) -> DataFrame:
    """Compute year-end prices from raw closes and label them with :func:`label_year_ends`."""
    year_ends = priced_year_ends(prices, as_of_year)
    return label_year_ends(year_ends, pairs, as_of_year, benchmark, margin)
