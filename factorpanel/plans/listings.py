"""Exchange listing ingestion and company universe jobs."""

from pyspark.sql import DataFrame, SparkSession

from factorpanel.analytics.history import find_membership_changes
from factorpanel.defaults import BENCHMARK
from factorpanel.operators.universe import (
    build_file_listings,
    build_identity_groups,
    build_page_listings,
)
from factorpanel.plans.inputs import Inputs
from factorpanel.runtime import materialize
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.listings import extract_page_rows, explode_row_fields


def listing_text_scan(
    spark: SparkSession, data_dir: str, listing_dir: str | None = None
) -> DataFrame:
    """Parse tab-separated listing files into numbered lines and fields, tolerating invalid bytes.

    If ``listing_dir`` is set, read the files in that directory instead of the table.
    """
    return explode_row_fields(Inputs(spark, data_dir).file_rows(listing_dir))


def listing_html_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rows and cells of the company table from every fetched listing page."""
    return explode_row_fields(extract_page_rows(Inputs(spark, data_dir).page_lists()))


def universe_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    listing_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Resolve the fundamentals ID and price symbol of every company in the listing files.

    Writes ``universe``, and ``listing_quarantine`` for lines that are too short. If
    ``listing_dir`` is set, read the files in that directory instead of the table.
    """
    rows = Inputs(spark, data_dir).file_rows(listing_dir)
    return Workspace(spark, out_dir).save_all(**build_file_listings(rows, benchmark))[
        "universe"
    ]


def universe_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Extract IDs and symbols from each listing page's latest fetch containing the company table.

    Writes ``universe``, and ``listing_quarantine`` for failed pages and invalid rows.
    """
    fetches = materialize(Inputs(spark, data_dir).page_lists())
    return Workspace(spark, out_dir).save_all(
        **build_page_listings(fetches, benchmark)
    )["universe"]


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track securities added to and removed from each listing, skipping failed pages."""
    return find_membership_changes(Inputs(spark, data_dir).page_lists())


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs by company, using shared symbols to link renames and dual listings."""
    return build_identity_groups(Inputs(spark, data_dir).listed_pairs())
