"""Data quality and coverage jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorpanel.analytics import audits, price_studies, scores
from factorpanel.analytics.earnings import find_lookahead_rows
from factorpanel.analytics.history import build_revision_history
from factorpanel.operators.universe import select_primary_symbols
from factorpanel.plans.inputs import Inputs
from factorpanel.sinks.workspace import Workspace


def input_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the twenty screen inputs per year, before zero-filling masks missing values."""
    return scores.profile_inputs(Inputs(spark, data_dir).panel())


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many points of each score depend on zero-filled missing values."""
    return scores.decompose_scores(Inputs(spark, data_dir).panel())


def lookahead_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panel rows priced before their fiscal period ended, and reprice them at period end."""
    inputs = Inputs(spark, data_dir)
    symbols = select_primary_symbols(inputs.universe())
    return find_lookahead_rows(
        inputs.table("ratio_facts"), inputs.table("prices"), symbols
    )


def ticker_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each company's reporting currencies, and flag companies with mixed currencies."""
    inputs = Inputs(spark, data_dir)
    return audits.summarise_reporting_currencies(
        inputs.table("ratio_facts"), inputs.table("statement_units")
    )


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile revenue, net income and share counts between the ratio and statement feeds."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_sources(inputs.ratio_lines(), inputs.statement_lines())


def ratio_revision_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each ratio's version history with validity intervals, to track restatements.

    Writes ``ratio_history``.
    """
    history = build_revision_history(Inputs(spark, data_dir).table("ratio_facts"))
    return Workspace(spark, out_dir).save("ratio_history", history)


def refresh_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fundamentals_since: date = date(2023, 7, 1),
    prices_since: date = date(2024, 12, 25),
) -> DataFrame:
    """List the companies whose ratios, statements or prices are missing or stale.

    Writes ``worklist`` for the next download run.
    """
    inputs = Inputs(spark, data_dir)
    stale_feeds = audits.find_stale_feeds(
        inputs.listed_pairs(),
        inputs.table("ratio_facts"),
        inputs.table("statement_units"),
        inputs.table("prices"),
        fundamentals_since,
        prices_since,
    )
    return Workspace(spark, out_dir).save("worklist", stale_feeds)


def price_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each symbol's raw prices for duplicates, corrections, invalid values and jumps."""
    return price_studies.build_price_quality_report(
        Inputs(spark, data_dir).table("prices")
    )


def approx_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many companies report each line item, to help select panel columns."""
    return audits.compute_title_coverage(
        Inputs(spark, data_dir).table("statement_facts")
    )


def approx_priced_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each exchange's distinct priced symbols per month and over the trailing year."""
    return price_studies.estimate_priced_symbol_counts(
        Inputs(spark, data_dir).table("prices")
    )
