"""Jobs that build the stock screen from a saved panel, stored facts or raw inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.analytics.picks import rank_within_market
from factorpanel.analytics.scores import compare_scores
from factorpanel.defaults import AS_OF_YEAR
from factorpanel.operators.panel import build_panel
from factorpanel.operators.refresh import (
    compute_source_digests,
    build_screen_with_digests,
)
from factorpanel.operators.screen import DERIVED, screen_panel, with_valuations
from factorpanel.plans.full_run import FILES, PAGES, FullRun
from factorpanel.plans.inputs import STORED_TABLES, Inputs
from factorpanel.runtime import broadcast_if_small, materialize
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources.tables import PANEL_KEY

# Balance-sheet amounts for the inputs that the ratio export reports as a percentage of assets.
MONETARY_INPUTS = {
    "st_debt": "SHORT-TERMDEBT2",
    "lt_debt": "LONG-TERMDEBT2",
    "current_liabilities": "CURRENTLIABILITIES2",
}
DEBT_SENSITIVE_COLUMNS = ("enterprise_value", "ebitda_yield", "roce")

# Columns a price refresh compares, and all columns it can change (plus the unaffected score).
COMPARISON_COLUMNS = ("eoy_price", "winner_12m", "value_quality_key")
REVALUED_COLUMNS = """eoy_price winner_12m enterprise_value book_to_market ebitda_yield ebit_yield eps_yield
              p_score value_quality_key""".split()

LABELLED_SCREEN_COLUMNS = (*PANEL_KEY, "currency", "eoy_price", "winner_12m", *DERIVED)


def screen(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the saved panel: eight valuations, nine signals, their sum and two ranking keys.

    Writes ``screen``, which also includes the original panel columns.
    """
    saved_screen = Workspace(spark, out_dir).save(
        "screen", Inputs(spark, data_dir).screen()
    )
    return saved_screen.select(*PANEL_KEY, *DERIVED)


def full_screen_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
    lists: str = FILES,
) -> DataFrame:
    """Run the full screening pipeline on listings, raw exports, raw statements and prices.

    Writes ``universe``, ``price_labels``, ``ratio_facts``, ``statement_facts``,
    ``statement_units``, three quarantine tables, ``panel`` and ``screen``. A rerun with the
    same ``out_dir`` recomputes only the stages that are incomplete or whose inputs changed.
    ``lists`` is ``listing_files``, ``listing_pages`` or a directory of listing files.
    """
    run = FullRun(Inputs(spark, data_dir), Workspace(spark, out_dir), as_of_year, lists)
    return run.screen().select(*LABELLED_SCREEN_COLUMNS)


def screen_price_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Reprice the saved screen from newly fetched price sheets and compare old and new values.

    Reuses the ``full_screen_run`` output in ``out_dir``, building it only if missing. The sheets
    are merged into ``day_prices``. The new ``price_labels``, ``panel`` and ``screen`` are written
    to the ``refreshed`` subdirectory, which other jobs can read like the original output.
    Downloads are not reparsed, and the original run's tables are unchanged.
    """
    workspace = Workspace(spark, out_dir)
    run = FullRun(Inputs(spark, data_dir), workspace, as_of_year)
    old_screen, new_screen = run.repriced_screen(
        Workspace(spark, workspace.path("refreshed"))
    )
    old_values = old_screen.select(
        *PANEL_KEY, *(F.col(name).alias(f"old_{name}") for name in COMPARISON_COLUMNS)
    )
    return old_values.join(
        new_screen.select(*PANEL_KEY, *REVALUED_COLUMNS), PANEL_KEY, "left"
    )


def exchange_rankings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of_year: int = AS_OF_YEAR,
    lists: str = PAGES,
) -> DataFrame:
    """Screen each exchange listing using its own prices and rank its companies per year.

    Downloads are parsed and aligned once, even for companies in multiple listings. Writes the
    ``full_screen_run`` tables up to the panel, then ``list_panels``, ``list_screens`` and
    ``rankings``. See that job for ``lists``. For file-based listings, ``url`` is the file name.
    """
    workspace = Workspace(spark, out_dir)
    screens = FullRun(
        Inputs(spark, data_dir), workspace, as_of_year, lists
    ).screens_by_list()
    output_columns = (
        "symbol",
        "eoy_price",
        "winner_12m",
        "p_score",
        "value_quality_key",
    )
    return workspace.save(
        "rankings",
        rank_within_market(screens.select("url", *PANEL_KEY, *output_columns), "url"),
    )


def incremental_screen_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2024, 1, 1),
    as_of_year: int = AS_OF_YEAR,
) -> DataFrame:
    """Rescore the companies whose sources have changed, and compare old and new scores.

    Upserts into ``screen``, first building it from downloads before ``since`` if it does not
    exist. Each row stores a digest of its company's downloads and price labels, so late downloads,
    price corrections and listing changes are also detected and the table always matches a full
    rebuild. The old scores are retained in ``scores_before`` until the inputs change again, so
    rerunning the refresh returns the same comparison.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, out_dir)
    *stored_tables, labels = inputs.panel_sources(as_of_year)
    labels = materialize(labels)

    screen_table = workspace.keyed("screen", ["ticker"])
    if not screen_table.exists():
        is_before_cutoff = F.col("fetched_at") < F.lit(since).cast("timestamp_ntz")
        initial_sources = [
            *(table.filter(is_before_cutoff) for table in stored_tables),
            labels,
        ]
        screen_table.replace(
            build_screen_with_digests(
                initial_sources, compute_source_digests(*initial_sources)
            )
        )
    screen_df = screen_table.read()
    score_columns = [*PANEL_KEY, "p_score", "value_quality_key"]
    fingerprint = f"{inputs.fingerprint(*STORED_TABLES, 'prices', 'listing_files')} as of {as_of_year}"
    old_scores = workspace.table("scores_before").ensure(
        fingerprint, lambda: screen_df.select(*score_columns)
    )

    # A screen saved by another job has no digests, so every company is rescored.
    digest = F.col("sources") if "sources" in screen_df.columns else F.lit(0)
    old_digests = screen_df.select("ticker", digest.alias("scored_from")).distinct()
    changed_digests = broadcast_if_small(
        compute_source_digests(*stored_tables, labels)
        .join(old_digests, "ticker", "full")
        .filter("sources IS DISTINCT FROM scored_from")
        .drop("scored_from")
    )
    if not changed_digests.isEmpty():
        changed_sources = [
            table.join(changed_digests, "ticker", "left_semi")
            for table in (*stored_tables, labels)
        ]
        screen_table.upsert(
            build_screen_with_digests(changed_sources, changed_digests),
            delete=changed_digests.filter("sources IS NULL"),
        )
    return compare_scores(old_scores, screen_table.read())


def period_end_screen(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Screen the stored facts, assigning each reporting period to the year in which it ends.

    This avoids joining financial results to a price from before the period ended.
    """
    panel = build_panel(
        *Inputs(spark, data_dir).panel_sources(as_of_year), year_basis="end"
    )
    return screen_panel(panel).select(*LABELLED_SCREEN_COLUMNS)


def money_debt_valuation(
    spark: SparkSession, data_dir: str, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Compute valuations from balance-sheet debt alongside the percentage-based defaults."""
    monetary_keys = {f"money_{name}": key for name, key in MONETARY_INPUTS.items()}
    sources = Inputs(spark, data_dir).panel_sources(as_of_year)
    monetary_panel = (
        with_valuations(build_panel(*sources, statement_keys=monetary_keys))
        .withColumn("default", F.struct(*DEBT_SENSITIVE_COLUMNS))
        .withColumns({name: F.col(f"money_{name}") for name in MONETARY_INPUTS})
    )
    monetary_columns = [
        F.col(name).alias(f"money_{name}") for name in DEBT_SENSITIVE_COLUMNS
    ]
    return with_valuations(monetary_panel).select(
        *PANEL_KEY, "default.*", *monetary_columns
    )
