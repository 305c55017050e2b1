"""Streaming jobs over raw ratio exports and statement responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.keyed import get_latest_records
from factorpanel.runtime import cached
from factorpanel.sinks.download_ledger import DownloadLedger
from factorpanel.sinks.table import upsert_all
from factorpanel.sinks.workspace import Workspace
from factorpanel.sources import ratio_exports, statement_pages
from factorpanel.sources.ratio_exports import Layout
from factorpanel.sources.tables import DOWNLOAD_KEY, SCHEMAS
from factorpanel.streaming.live import (
    StreamingTable,
    sync_aggregate_to_table,
    start_foreach_batch,
    build_stream_writer,
)

SECTION_PERIOD_KEY = ["ticker", "section_no", "period_end"]
# Salt buckets per join side. Each (ticker, day) key is split into an N x N grid of salted keys.
JOIN_SALT_BUCKETS = 3


def start_ratio_facts_stream(
    payloads: DataFrame,
    layout: Layout,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain ``ratio_facts`` from the latest accepted export per ticker, section and period."""
    facts = workspace.keyed("ratio_facts", SECTION_PERIOD_KEY, recency=["fetched_at"])
    quarantine = workspace.keyed("ratio_quarantine", DOWNLOAD_KEY)

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(ratio_exports.parse_exports(batch_df, layout)) as exports:
            accepted = get_latest_records(
                ratio_exports.extract_ratio_facts(exports), SECTION_PERIOD_KEY
            )
            upsert_all(
                {
                    facts: accepted,
                    quarantine: ratio_exports.get_rejected_exports(exports),
                }
            )

    query = start_foreach_batch(
        payloads, upsert_batch, workspace, "ratio_facts", interval
    )
    return StreamingTable(query, lambda: facts.read(or_empty=SCHEMAS["ratio_facts"]))


def start_statement_facts_stream(
    payloads: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingTable:
    """Maintain ``statement_facts`` from each company's latest complete, valid download.

    Responses are buffered in the ``download_ledger`` table until their download is complete. An
    invalid response sends its download to ``statement_quarantine`` immediately.
    """
    facts = workspace.keyed("statement_facts", ["ticker"], recency=["fetched_at"])
    quarantine = workspace.keyed("statement_quarantine", DOWNLOAD_KEY)
    ledger = DownloadLedger(workspace)

    def upsert_batch(batch_df: DataFrame) -> None:
        with cached(ledger.downloads(batch_df)) as downloads:
            latest_valid = get_latest_records(
                downloads.filter("failure IS NULL"), ["ticker"]
            )
            accepted = statement_pages.extract_statement_facts(latest_valid)
            upsert_all(
                {
                    facts: accepted,
                    quarantine: statement_pages.get_unrecoverable_downloads(downloads),
                }
            )
            ledger.table.upsert(ledger.entries(downloads))

    query = start_foreach_batch(
        payloads, upsert_batch, workspace, "statement_facts", interval
    )
    schema = f"{SCHEMAS['statement_facts']}, fiscal_year_end int, currency string"
    return StreamingTable(query, lambda: facts.read(or_empty=schema))


def start_export_outcomes_stream(
    payloads: DataFrame,
    layout: Layout,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingTable:
    """Maintain ``export_outcomes``: export and character counts by fetch date and outcome."""
    outcomes = ratio_exports.validate_exports(payloads, layout).selectExpr(
        *DOWNLOAD_KEY,
        "coalesce(reason, 'accepted') AS outcome",
        "coalesce(length(body), 0) AS characters",
    )
    counts = (
        outcomes.dropDuplicates(DOWNLOAD_KEY)
        .groupBy(F.col("fetched_at").cast("date").alias("fetch_date"), "outcome")
        .agg(
            F.count("*").alias("exports"), F.sum("characters").alias("body_characters")
        )
    )
    return sync_aggregate_to_table(
        counts, ["fetch_date", "outcome"], workspace, "export_outcomes", interval
    )


def _distinct_fetch_events(payloads: DataFrame, time_col: str) -> DataFrame:
    with_body = payloads.filter("body IS NOT NULL")
    return with_body.select(
        "ticker", F.col("fetched_at").alias(time_col)
    ).dropDuplicates()


def _with_salt_buckets(
    df: DataFrame, time_col: str, salt_col: str, other_salt_col: str, num_buckets: int
) -> DataFrame:
    """Hash ``time_col`` into ``salt_col`` and replicate each row per ``other_salt_col`` bucket."""
    salted = df.withColumn(salt_col, F.pmod(F.hash(time_col), F.lit(num_buckets)))
    return salted.withColumn(other_salt_col, F.explode(F.lit(list(range(num_buckets)))))


def start_download_pairs_stream(
    ratio_payloads: DataFrame,
    statement_payloads: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
    salt_buckets: int = JOIN_SALT_BUCKETS,
) -> StreamingTable:
    """Join exports to cash-flow responses up to 24 hours later and append to ``download_pairs``.

    The join key includes the day as well as the ticker, so a frequently fetched company is spread
    across days, and an export is only compared with responses from the same day and the next.

    Spark does not split skewed keys in streaming joins, so each day is also salted into a
    ``salt_buckets`` by ``salt_buckets`` grid. Each pair matches in exactly one cell, at the cost of
    storing every event ``salt_buckets`` times in the state store. The bucket count must not change
    for the lifetime of the checkpoint.
    """
    if salt_buckets < 1:
        raise ValueError("the streams need at least one lane to meet in")
    exports = _distinct_fetch_events(ratio_payloads, "ratio_at").selectExpr(
        "*", "explode(array(date(ratio_at), date(ratio_at) + 1)) AS day"
    )
    last_reports = statement_payloads.filter(
        F.col("report_type") == statement_pages.LAST_REPORT
    )
    responses = _distinct_fetch_events(last_reports, "statement_at").selectExpr(
        "*", "date(statement_at) AS day"
    )
    wait_seconds = (F.col("statement_at") - F.col("ratio_at")).cast("bigint")
    exports = _with_salt_buckets(
        exports, "ratio_at", "export_lane", "response_lane", salt_buckets
    )
    responses = _with_salt_buckets(
        responses, "statement_at", "response_lane", "export_lane", salt_buckets
    )
    pairs = (
        exports.join(responses, ["ticker", "day", "export_lane", "response_lane"])
        .filter(
            "statement_at >= ratio_at AND statement_at <= ratio_at + INTERVAL 24 HOURS"
        )
        .select(
            "ticker", "ratio_at", "statement_at", wait_seconds.alias("wait_seconds")
        )
    )
    path = workspace.path("download_pairs")
    query = build_stream_writer(pairs, workspace, "download_pairs", interval).start(
        path, format="parquet"
    )
    return StreamingTable(
        query, lambda: workspace.spark.read.schema(pairs.schema).parquet(path)
    )
