"""Point-in-time earnings yields and look-ahead bias checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.numbers import is_finite
from factorpanel.operators.keyed import join_null_safe, top_n_per_group, union_all
from factorpanel.operators.metrics import ratio_key, ratio_lines, to_wide_metrics
from factorpanel.operators.panel import RATIO_INPUTS
from factorpanel.operators.prices import day_prices, month_end_prices
from factorpanel.runtime import materialize
from factorpanel.sources.tables import DOWNLOAD_KEY, PANEL_KEY


def _get_yearly_earnings(ratio_facts: DataFrame) -> DataFrame:
    return to_wide_metrics(ratio_lines(ratio_facts), {"eps": RATIO_INPUTS["eps"]})


def get_latest_earnings(ratio_facts: DataFrame) -> DataFrame:
    """Return ``ticker, eps`` with each company's latest non-null EPS in the ratio panel."""
    yearly_eps = _get_yearly_earnings(ratio_facts).filter("eps IS NOT NULL")
    return yearly_eps.groupBy("ticker").agg(F.max_by("eps", "fiscal_year").alias("eps"))


def get_point_in_time_earnings(ratio_facts: DataFrame) -> DataFrame:
    """Return ``ticker, known_from, earnings``: the period and EPS effective the day after a fetch.

    Each download contributes the latest period that had ended by its fetch date. If several
    downloads on the same day have earnings, the latest is used.
    """
    fetch_date = F.col("fetched_at").cast("date")
    is_reported = is_finite("amount") & (F.col("period_end") <= fetch_date)
    earnings = F.struct("period_end", F.col("amount").alias("eps"))
    eps_lines = (
        ratio_facts.filter(ratio_key() == RATIO_INPUTS["eps"])
        .groupBy(*DOWNLOAD_KEY, "section_no", "row_no")
        .agg(F.max(F.when(is_reported, earnings)).alias("earnings"))
    )
    return (
        top_n_per_group(eps_lines, DOWNLOAD_KEY, ["section_no", "row_no"], 1)
        .filter("earnings IS NOT NULL")
        .groupBy("ticker", F.date_add(fetch_date, 1).alias("known_from"))
        .agg(F.max_by("earnings", "fetched_at").alias("earnings"))
    )


def compute_daily_yields(
    prices: DataFrame, ratio_facts: DataFrame, ticker_symbols: DataFrame
) -> DataFrame:
    """Compute daily yields per ticker-symbol pair from earnings fetched before each trade date.

    The as-of join unions earnings and prices into one timeline per pair, with at most two events
    a day, and forward-fills the earnings. Each price therefore matches at most one download.
    """
    reports = get_point_in_time_earnings(ratio_facts).withColumnRenamed(
        "known_from", "trade_date"
    )
    daily_prices = day_prices(prices).drop("fetched_at")
    timeline = union_all(
        [
            join_null_safe(ticker_symbols, reports, ["ticker"]),
            ticker_symbols.join(daily_prices, "symbol"),
        ]
    )
    as_of_window = (
        Window.partitionBy("ticker", "symbol")
        .orderBy("trade_date", F.asc_nulls_first("price"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.withColumn(
            "earnings", F.last("earnings", ignorenulls=True).over(as_of_window)
        )
        .filter("price IS NOT NULL AND earnings IS NOT NULL")
        .select("ticker", "symbol", "trade_date", "earnings.*", "price")
        .withColumn("eps_yield", F.try_divide("eps", "price"))
    )


def find_lookahead_rows(
    ratio_facts: DataFrame, prices: DataFrame, symbols: DataFrame
) -> DataFrame:
    """Return panel rows priced before their period ended, with the yield at both dates.

    ``symbols`` must have one row per ticker.
    """
    monthly_prices = materialize(
        month_end_prices(prices).select("symbol", "month_end", "price")
    )
    year_end_prices = monthly_prices.toDF("symbol", "year_end", "panel_price")
    period_end_prices = monthly_prices.toDF("symbol", "period_end", "period_end_price")
    return (
        _get_yearly_earnings(ratio_facts)
        .withColumn("year_end", F.make_date("fiscal_year", F.lit(12), F.lit(31)))
        .filter("period_end > year_end")
        .join(symbols, "ticker", "left")
        .join(year_end_prices, ["symbol", "year_end"], "left")
        .join(period_end_prices, ["symbol", "period_end"], "left")
        .selectExpr(
            *PANEL_KEY,
            "period_end",
            "datediff(period_end, year_end) AS lookahead_days",
            "panel_price",
            "period_end_price",
            "try_divide(eps, panel_price) AS panel_yield",
            "try_divide(eps, period_end_price) AS period_end_yield",
        )
    )
