"""Structured Streaming jobs.

Each job processes the files that arrived since its last run with the same ``out_dir`` and returns
its output table. ``files_per_batch`` limits the files per micro-batch; 0 means no limit. To run a
stream continuously, call its function in :mod:`factorpanel.streaming` with an ``interval``.
"""

from pyspark.sql import DataFrame, SparkSession

from factorpanel.analytics.earnings import get_latest_earnings
from factorpanel.defaults import AS_OF_YEAR
from factorpanel.plans.inputs import Inputs
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import stream_table
from factorpanel.streaming import downloads, prices, scores


def stream_ratio_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Parse incoming ratio exports and keep the ratio facts table up to date."""
    payloads = stream_table(spark, data_dir, "ratio_payloads", files_per_batch)
    layout = Inputs(spark, data_dir).layout()
    workspace = Workspace(spark, out_dir)
    facts = downloads.start_ratio_facts_stream(payloads, layout, workspace).final_rows()
    return facts.select(
        *downloads.SECTION_PERIOD_KEY, "row_no", "row_label", "amount", "fetched_at"
    )


def stream_statement_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Group incoming responses by download and publish each company's latest valid download."""
    payloads = stream_table(spark, data_dir, "statement_payloads", files_per_batch)
    facts = downloads.start_statement_facts_stream(
        payloads, Workspace(spark, out_dir)
    ).final_rows()
    key = ["ticker", "report_type", "item_no", "period_end"]
    return facts.select(*key, "fetched_at", "parent_no", "title", "amount", "currency")


def stream_ingest_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Count ratio exports by day and outcome to detect provider outages and format changes."""
    payloads = stream_table(spark, data_dir, "ratio_payloads", files_per_batch)
    layout = Inputs(spark, data_dir).layout()
    workspace = Workspace(spark, out_dir)
    return downloads.start_export_outcomes_stream(
        payloads, layout, workspace
    ).final_rows()


def stream_download_pairs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Join each ratio export to the cash-flow response that completes its refresh within a day."""
    exports = stream_table(spark, data_dir, "ratio_payloads", files_per_batch)
    responses = stream_table(spark, data_dir, "statement_payloads", files_per_batch)
    return downloads.start_download_pairs_stream(
        exports, responses, Workspace(spark, out_dir)
    ).final_rows()


def stream_year_end_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update year-end mean prices from incoming closes, handling duplicates and corrections."""
    closes = stream_table(spark, data_dir, "prices", files_per_batch)
    return prices.start_year_end_prices_stream(
        closes, Workspace(spark, out_dir)
    ).final_rows()


def stream_winner_flags(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Update price labels, revising flags when a share or benchmark closing price arrives late."""
    closes = stream_table(spark, data_dir, "prices", files_per_batch)
    pairs = Inputs(spark, data_dir).listed_pairs()
    workspace = Workspace(spark, out_dir)
    return prices.stream_price_labels(
        closes, pairs, workspace, as_of_year=as_of_year
    ).final_rows()


def stream_live_yield(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Recompute each listed company's earnings yield as new prices arrive."""
    closes = stream_table(spark, data_dir, "prices", files_per_batch)
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    earnings = get_latest_earnings(inputs.table("ratio_facts"))
    return prices.stream_live_yields(
        closes, inputs.listed_pairs(), earnings, workspace
    ).final_rows()


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update each company's latest score as annual rows arrive, flagging large changes."""
    panel = stream_table(spark, data_dir, "saved_panel", files_per_batch)
    return scores.stream_latest_scores(panel, Workspace(spark, out_dir)).final_rows()
