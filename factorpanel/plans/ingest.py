"""Ingestion jobs for raw ratio exports and statement responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.analytics.audits import get_latest_failures
from factorpanel.operators.keyed import union_all
from factorpanel.plans.inputs import Inputs
from factorpanel.runtime import cached
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.ratio_exports import (
    extract_export_cells,
    extract_ratio_facts,
    get_rejected_exports,
)
from factorpanel.sources.statement_pages import (
    extract_statement_facts,
    extract_statement_units,
    get_rejected_downloads,
    extract_response_cells,
    extract_response_headers,
    extract_response_items,
)
from factorpanel.sources.tables import DOWNLOAD_KEY


def ratio_section_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every ratio export, valid or not, into sections, rows and cells for inspection."""
    return extract_export_cells(Inputs(spark, data_dir).table("ratio_payloads"))


def ratio_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List rejected ratio exports, each with its first validation error.

    Writes them with their bodies to ``ratio_quarantine``.
    """
    rejected = get_rejected_exports(Inputs(spark, data_dir).ratio_exports())
    return Workspace(spark, out_dir).save("ratio_quarantine", rejected).drop("body")


def load_ratios(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse ratio exports into typed facts, quarantining invalid exports without failing the job.

    Writes ``ratio_facts`` and ``ratio_quarantine``.
    """
    with cached(Inputs(spark, data_dir).ratio_exports()) as exports:
        saved_tables = Workspace(spark, out_dir).save_all(
            ratio_facts=extract_ratio_facts(exports),
            ratio_quarantine=get_rejected_exports(exports),
        )
    return saved_tables["ratio_facts"]


def statement_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the periods, fiscal year-end month and currency from every statement response."""
    return extract_response_headers(Inputs(spark, data_dir).statement_responses())


def statement_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the line-item hierarchy, with titles and parents, from every statement response."""
    return extract_response_items(Inputs(spark, data_dir).statement_responses())


def statement_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numeric cells from every statement response, before matching them to labels."""
    return extract_response_cells(Inputs(spark, data_dir).statement_responses())


def statement_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List rejected statement downloads, each with the failing report and its validation error.

    Writes them with that report's body to ``statement_quarantine``.
    """
    rejected = get_rejected_downloads(Inputs(spark, data_dir).statement_downloads())
    return Workspace(spark, out_dir).save("statement_quarantine", rejected).drop("body")


def load_statements(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse statement responses into line-item facts; each download is loaded or rejected in full.

    Writes ``statement_facts``, ``statement_units`` and ``statement_quarantine``.
    """
    with cached(Inputs(spark, data_dir).statement_downloads()) as downloads:
        saved_tables = Workspace(spark, out_dir).save_all(
            statement_facts=extract_statement_facts(downloads),
            statement_units=extract_statement_units(downloads),
            statement_quarantine=get_rejected_downloads(downloads),
        )
    return saved_tables["statement_facts"]


def failing_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies whose latest ratio or statement download failed, with any fallback.

    ``last_good_at`` identifies the valid download the screen uses instead; null if there is none.
    """
    inputs = Inputs(spark, data_dir)
    ratios = inputs.ratio_exports().select(
        *DOWNLOAD_KEY, F.lit("ratios").alias("feed"), "reason"
    )
    statements = inputs.statement_downloads().select(
        *DOWNLOAD_KEY, F.lit("statements").alias("feed"), "failure.reason"
    )
    return get_latest_failures(union_all([ratios, statements]))
