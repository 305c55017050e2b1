"""Detect companies in a saved screen whose source data has changed since they were scored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.operators.panel import build_panel
from factorpanel.operators.screen import screen_panel
from factorpanel.sources.tables import DOWNLOAD_KEY


def compute_source_digests(
    ratio_facts: DataFrame,
    statement_facts: DataFrame,
    units: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Return ``ticker`` and a digest of all its inputs (``sources``) for each company with ratios.

    Ingested facts are immutable, so a download is identified by its fetch time and the number of
    rows ingested so far. Only two columns of the facts are read.
    """

    def get_latest_downloads(downloads: DataFrame, alias: str) -> DataFrame:
        return downloads.groupBy("ticker").agg(
            F.max(F.struct("fetched_at", "count")).alias(alias)
        )

    completed = (
        statement_facts.groupBy(*DOWNLOAD_KEY)
        .count()
        .join(units, DOWNLOAD_KEY, "left_semi")
    )
    label_hash = F.xxhash64("year", "winner_12m", "eoy_price")
    return (
        get_latest_downloads(ratio_facts.groupBy(*DOWNLOAD_KEY).count(), "ratios")
        .join(get_latest_downloads(completed, "statements"), "ticker", "left")
        .join(
            labels.groupBy("ticker").agg(F.bit_xor(label_hash).alias("labels")),
            "ticker",
            "left",
        )
        .select("ticker", F.xxhash64("ratios", "statements", "labels").alias("sources"))
    )


def build_screen_with_digests(
    sources: Sequence[DataFrame], digests: DataFrame
) -> DataFrame:
    """Build the screen from the four panel ``sources`` and join each company's source digest."""
    return screen_panel(build_panel(*sources)).join(digests, "ticker")
