"""Price history analytics: alternative winner flags, risk, data quality and coverage.

Per-symbol windows run on daily prices, so partition size is bounded by the number of calendar
days, even for the benchmark. For the same reason the benchmark series is small enough to broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from factorpanel.defaults import BENCHMARK, WINNER_MARGIN
from factorpanel.functions.aggregates import hll_sketch, varies
from factorpanel.functions.numbers import (
    finite,
    flag,
    relative_change,
    is_finite,
    positive_or_null,
)
from factorpanel.operators.keyed import join_null_safe
from factorpanel.operators.prices import beats_benchmark, day_prices, month_end_prices
from factorpanel.runtime import broadcast_if_small, estimate_num_partitions

TRADING_DAYS_PER_YEAR = 252
# A daily return may span a weekend and holidays, but not a trading halt.
MAX_GAP_DAYS = 5
MIN_PAIRED_DAYS = 30
# A change by more than this factor between consecutive closes is treated as a data error.
JUMP_FACTOR = 10
# A symbol with more rows than this is a skewed key with many duplicate rows per day.
CROWDED_ROWS = 50_000


def _trade_date_window(*within: str) -> WindowSpec:
    return Window.partitionBy("symbol", *within).orderBy("trade_date")


def sweep_winner_margins(
    returns: DataFrame, margin_points: Sequence[int], benchmark: str = BENCHMARK
) -> DataFrame:
    """Count winners per year and margin, and how many had only a forward-filled price."""
    is_winner = beats_benchmark("annual_return", F.col("margin_points") / 100)
    return (
        returns.filter(F.col("symbol") != benchmark)
        .filter("annual_return IS NOT NULL AND benchmark_return IS NOT NULL")
        .withColumn("margin_points", F.explode(F.lit(list(margin_points))))
        .groupBy("year", "margin_points")
        .agg(
            F.count("*").alias("symbols"),
            F.count_if(is_winner).alias("winners"),
            F.count_if(is_winner & F.isnull("eoy_price")).alias("carried_winners"),
        )
        .withColumn("winner_share", F.col("winners") / F.col("symbols"))
    )


def _compute_twelve_month_returns(prices: DataFrame) -> DataFrame:
    same_month_window = Window.partitionBy("symbol", F.month("month_end")).orderBy(
        "month_end"
    )
    has_prior_year = F.year(F.lag("month_end").over(same_month_window)) + 1 == F.year(
        "month_end"
    )
    prior_year_price = F.when(has_prior_year, F.lag("price").over(same_month_window))
    return month_end_prices(prices).select(
        "symbol",
        "month_end",
        F.col("price").alias("month_price"),
        relative_change("price", prior_year_price).alias("return_12m"),
    )


def compute_monthly_winner_flags(
    prices: DataFrame, benchmark: str = BENCHMARK, margin: float = WINNER_MARGIN
) -> DataFrame:
    """Compute the 12-month return and winner flag per priced month end, without forward-filling."""
    is_benchmark = F.col("symbol") == benchmark
    stock_returns = _compute_twelve_month_returns(prices.filter(~is_benchmark))
    benchmark_returns = _compute_twelve_month_returns(
        prices.filter(is_benchmark)
    ).selectExpr("month_end", "return_12m AS benchmark_return")
    winner_flag = flag(beats_benchmark("return_12m", margin))
    return stock_returns.join(
        F.broadcast(benchmark_returns), "month_end", "left"
    ).select(
        *stock_returns.columns, "benchmark_return", winner_flag.alias("winner_12m")
    )


def _compute_daily_returns_and_drawdowns(prices: DataFrame) -> DataFrame:
    gap_days = F.datediff("trade_date", F.lag("trade_date").over(_trade_date_window()))
    day_return = F.when(
        gap_days <= MAX_GAP_DAYS,
        relative_change("price", F.lag("price").over(_trade_date_window())),
    )
    return (
        day_prices(prices)
        .filter("price > 0")
        .withColumns({"day_return": day_return, "year": F.year("trade_date")})
        .withColumn(
            "drawdown",
            1 - F.col("price") / F.max("price").over(_trade_date_window("year")),
        )
    )


def compute_yearly_risk(prices: DataFrame, benchmark: str = BENCHMARK) -> DataFrame:
    """Compute volatility, beta and max drawdown per symbol and year with enough trading days."""
    benchmark_returns = _compute_daily_returns_and_drawdowns(
        prices.filter(F.col("symbol") == benchmark)
    ).selectExpr("trade_date", "day_return AS market_return")
    stock_return = F.when(F.isnotnull("market_return"), F.col("day_return"))
    market_return = F.when(F.isnotnull("day_return"), F.col("market_return"))
    beta = F.try_divide(
        F.covar_pop(stock_return, market_return), F.var_pop(market_return)
    )
    return (
        _compute_daily_returns_and_drawdowns(prices)
        .join(F.broadcast(benchmark_returns), "trade_date", "left")
        .groupBy("symbol", "year")
        .agg(
            F.count(stock_return).cast("int").alias("paired_days"),
            (F.stddev_samp(stock_return) * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "volatility"
            ),
            F.when(varies(market_return), beta).alias("beta"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(F.col("paired_days") >= MIN_PAIRED_DAYS)
    )


def _aggregate_by_day(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("symbol", "trade_date").agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.max_by("price", "priced_at").alias("price"),
        F.max("priced_at").alias("priced_at"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )


def _compute_daily_audit_stats(prices: DataFrame) -> DataFrame:
    """Compute each day's ``raw_rows``, ``price`` and ``revised`` flag, partitioned by symbol.

    Most days have one row, so aggregating before the shuffle would only waste task memory. Only
    skewed symbols such as the benchmark are pre-aggregated, so no task receives all their raw rows.
    """
    close = finite("adj_close")
    row_stats = prices.select(
        "symbol",
        "trade_date",
        F.lit(1).alias("raw_rows"),
        F.when(close.isNotNull(), F.col("fetched_at")).alias("priced_at"),
        *(close.alias(name) for name in ("price", "lowest", "highest")),
    )
    row_counts = prices.groupBy("symbol").count()
    skewed_symbols = broadcast_if_small(
        row_counts.filter(F.col("count") > CROWDED_ROWS).select("symbol")
    )
    pre_aggregated = _aggregate_by_day(
        join_null_safe(row_stats, skewed_symbols, ["symbol"], "left_semi")
    )
    combined = join_null_safe(
        row_stats, skewed_symbols, ["symbol"], "left_anti"
    ).unionByName(pre_aggregated)
    by_symbol = combined.repartition(
        estimate_num_partitions(prices.sparkSession, prices.count()), "symbol"
    )
    return _aggregate_by_day(by_symbol).withColumn(
        "revised", F.col("lowest") < F.col("highest")
    )


def build_price_quality_report(prices: DataFrame) -> DataFrame:
    """Count raw rows and priced, empty, revised, non-positive and price-jump days per symbol."""
    daily_stats = _compute_daily_audit_stats(prices)
    price = positive_or_null("price")
    previous_price = F.col("previous")
    is_jump = (price > JUMP_FACTOR * previous_price) | (
        previous_price > JUMP_FACTOR * price
    )
    priced_date = F.when(F.isnotnull("price"), F.col("trade_date"))
    preceding_window = _trade_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_stats.withColumn(
            "previous", F.last(price, ignorenulls=True).over(preceding_window)
        )
        .groupBy("symbol")
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.count("price").alias("priced_days"),
            F.count_if(F.isnull("price")).alias("empty_days"),
            F.count_if("revised").alias("revised_days"),
            F.count_if(F.col("price") <= 0).alias("nonpositive_days"),
            F.count_if(is_jump).alias("jump_days"),
            F.min(priced_date).alias("first_date"),
            F.max(priced_date).alias("last_date"),
        )
    )


def estimate_priced_symbol_counts(prices: DataFrame) -> DataFrame:
    """Estimate distinct priced symbols per exchange, by month and over the trailing 12 months.

    Prices are scanned once into monthly HyperLogLog sketches, which are unioned for trailing counts.
    """
    suffix = F.substring_index("symbol", ".", -1)
    exchange = F.when(F.col("symbol").contains("."), suffix).otherwise("none")
    monthly_sketches = (
        prices.filter(is_finite("adj_close"))
        .withColumns(
            {"exchange": exchange, "month_start": F.trunc("trade_date", "month")}
        )
        .groupBy("exchange", "month_start")
        .agg(hll_sketch("symbol").alias("sketch"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_year = (
        Window.partitionBy("exchange").orderBy(month_index).rangeBetween(-11, 0)
    )
    return monthly_sketches.select(
        "exchange",
        "month_start",
        F.hll_sketch_estimate("sketch").alias("symbols"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_year)).alias(
            "symbols_12m"
        ),
    )
