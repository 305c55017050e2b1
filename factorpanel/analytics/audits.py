"""Data quality checks: source reconciliation, coverage, freshness and failed downloads."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.aggregates import hll_sketch
from factorpanel.functions.numbers import is_finite
from factorpanel.operators.keyed import join_null_safe, union_all
from factorpanel.operators.metrics import to_wide_metrics
from factorpanel.sources.tables import DOWNLOAD_KEY, PANEL_KEY

# Metrics reported by both sources, as (ratio key, statement key). Ratio amounts are in millions.
SHARED_METRICS = {
    "revenue": ("REVENUEMIL1", "REVENUE2"),
    "net_income": ("NETINCOMEMIL1", "NETINCOME2"),
    "shares": ("SHARESMIL1", "BASIC_NOS2"),
}
MILLION = 1_000_000


def _get_downloads_by_feed(ratio_facts: DataFrame, units: DataFrame) -> DataFrame:
    return union_all(
        df.select(*DOWNLOAD_KEY, "currency", F.lit(feed).alias("feed"))
        for feed, df in {"ratios": ratio_facts, "statements": units}.items()
    )


def summarise_reporting_currencies(
    ratio_facts: DataFrame, units: DataFrame
) -> DataFrame:
    """Return download counts and date ranges by ticker and currency, flagging mixed currencies."""
    return (
        _get_downloads_by_feed(ratio_facts, units)
        .distinct()
        .groupBy("ticker", "currency")
        .agg(
            F.count_if(F.col("feed") == "statements").alias("statement_downloads"),
            F.count_if(F.col("feed") == "ratios").alias("ratio_downloads"),
            F.min("fetched_at").cast("date").alias("first_seen"),
            F.max("fetched_at").cast("date").alias("last_seen"),
        )
        .withColumn("mixed", F.count("*").over(Window.partitionBy("ticker")) > 1)
    )


def reconcile_sources(ratio_lines: DataFrame, statement_lines: DataFrame) -> DataFrame:
    """Compare :data:`SHARED_METRICS` for company-years present in both sources.

    Amounts agree if they are within one million (the precision of the ratio feed) or one percent.
    """
    ratio_keys, statement_keys = zip(*SHARED_METRICS.values())
    joined = to_wide_metrics(ratio_lines, {key: key for key in ratio_keys}).join(
        to_wide_metrics(statement_lines, {key: key for key in statement_keys}),
        PANEL_KEY,
    )
    comparisons = [
        F.struct(
            F.lit(metric).alias("measure"),
            (F.col(ratio_key) * MILLION).alias("ratio_amount"),
            F.col(statement_key).alias("statement_amount"),
        )
        for metric, (ratio_key, statement_key) in SHARED_METRICS.items()
    ]
    abs_diff = F.abs(F.col("ratio_amount") - F.col("statement_amount"))
    is_match = (abs_diff <= MILLION) | (100 * abs_diff <= F.abs("statement_amount"))
    status = (
        F.when(abs_diff.isNull(), "missing")
        .when(is_match, "agrees")
        .otherwise("differs")
    )
    return joined.select(*PANEL_KEY, F.inline(F.array(*comparisons))).withColumn(
        "status", status
    )


def find_stale_feeds(
    ticker_symbols: DataFrame,
    ratio_facts: DataFrame,
    units: DataFrame,
    prices: DataFrame,
    fundamentals_cutoff: date,
    prices_cutoff: date,
) -> DataFrame:
    """Return each listed company's feeds that are missing or older than their cutoff date."""
    last_fetches = (
        _get_downloads_by_feed(ratio_facts, units)
        .groupBy("ticker")
        .pivot("feed", ["ratios", "statements"])
        .agg(F.max("fetched_at").cast("date"))
    )
    valid_prices = prices.filter(is_finite("adj_close"))
    last_trades = valid_prices.groupBy("symbol").agg(
        F.max("trade_date").alias("last_trade")
    )
    last_date = F.col("last_date")
    cutoff = F.when(F.col("feed") == "prices", prices_cutoff).otherwise(
        fundamentals_cutoff
    )
    reason = F.when(last_date.isNull(), "absent").when(last_date < cutoff, "stale")
    return (
        join_null_safe(ticker_symbols, last_trades, ["symbol"], "left")
        .groupBy("ticker")
        .agg(F.max("last_trade").alias("prices"))
        .join(last_fetches, "ticker", "left")
        .unpivot("ticker", ["ratios", "statements", "prices"], "feed", "last_date")
        .select("ticker", "feed", reason.alias("reason"), "last_date")
        .filter("reason IS NOT NULL")
    )


def compute_title_coverage(statement_facts: DataFrame) -> DataFrame:
    """Return the period range and approximate distinct ticker count for each line item title."""
    return (
        statement_facts.filter(is_finite("amount"))
        .groupBy("report_type", "title")
        .agg(
            F.min("period_end").alias("first_period"),
            F.max("period_end").alias("last_period"),
            F.hll_sketch_estimate(hll_sketch("ticker")).alias("tickers"),
        )
    )


def get_latest_failures(attempts: DataFrame) -> DataFrame:
    """Return the tickers and feeds whose latest download attempt failed.

    ``attempts`` has one row per download, with a ``feed`` and a ``reason`` that is null on success.
    """
    loaded_at = F.when(F.isnull("reason"), F.col("fetched_at"))
    return (
        attempts.groupBy("ticker", "feed")
        .agg(
            F.max("fetched_at").alias("failed_at"),
            F.max_by("reason", "fetched_at").alias("reason"),
            F.count("reason").alias("failures"),
            F.max(loaded_at).alias("last_good_at"),
        )
        .filter("reason IS NOT NULL")
    )
