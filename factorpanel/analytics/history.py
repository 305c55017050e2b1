"""Change detection between fetches: ratio restatements and exchange list membership.

Fetch counts can be heavily skewed towards one company or list. To limit window partition sizes,
fetches are first compared within each day, and only the reduced rows are compared across days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.numbers import finite
from factorpanel.operators.universe import get_listing_field
from factorpanel.runtime import materialize
from factorpanel.sources.listings import FETCH_KEY

RATIO_FACT_KEYS = ["ticker", "section_no", "row_label", "period_end"]


def _drop_unchanged_amounts(snapshots: DataFrame, *group_keys: str) -> DataFrame:
    """Keep each group's first row and any row whose amount differs from the previous fetch."""
    fetch_window = Window.partitionBy(*group_keys).orderBy("fetched_at")
    is_first = F.row_number().over(fetch_window) == 1
    amount_changed = ~F.equal_null("amount", F.lag("amount").over(fetch_window))
    return snapshots.withColumn("is_change", is_first | amount_changed).filter(
        "is_change"
    )


def build_revision_history(ratio_facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ratio facts, using fetch times as the validity bounds."""
    snapshots = (
        ratio_facts.groupBy(*RATIO_FACT_KEYS, "fetched_at")
        .agg(F.min_by(finite("amount"), "row_no").alias("amount"))
        .withColumn("day", F.col("fetched_at").cast("date"))
    )
    versions = _drop_unchanged_amounts(
        _drop_unchanged_amounts(snapshots, *RATIO_FACT_KEYS, "day"), *RATIO_FACT_KEYS
    )
    fetch_window = Window.partitionBy(*RATIO_FACT_KEYS).orderBy("fetched_at")
    return versions.select(
        *RATIO_FACT_KEYS,
        F.row_number().over(fetch_window).alias("version_no"),
        "amount",
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(fetch_window).alias("valid_to"),
    )


def _pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``url, fetched_at, previous_at`` for each pair of consecutive fetches of a list."""
    dated_fetches = fetches.select(
        *FETCH_KEY, F.col("fetched_at").cast("date").alias("day")
    )
    intraday_window = Window.partitionBy("url", "day").orderBy("fetched_at")
    interday_window = Window.partitionBy("url").orderBy("day")
    intraday_pairs = dated_fetches.select(
        *FETCH_KEY, F.lag("fetched_at").over(intraday_window).alias("previous_at")
    )
    interday_pairs = (
        dated_fetches.groupBy("url", "day")
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            F.max("fetched_at").alias("last_at"),
        )
        .select(*FETCH_KEY, F.lag("last_at").over(interday_window).alias("previous_at"))
    )
    return intraday_pairs.unionByName(interday_pairs).filter("previous_at IS NOT NULL")


def find_membership_changes(page_lists: DataFrame) -> DataFrame:
    """Return the securities added to or removed from each list between successful fetches."""
    security_ids = F.array_compact(
        F.transform("lines", lambda fields: get_listing_field("security_id", fields))
    )
    fetches = materialize(
        page_lists.filter("lines IS NOT NULL").select(
            *FETCH_KEY, security_ids.alias("members")
        )
    )
    return (
        _pair_consecutive_fetches(fetches)
        .join(fetches, FETCH_KEY)
        .join(fetches.toDF("url", "previous_at", "before"), ["url", "previous_at"])
        .selectExpr(
            "*",
            """stack(2, 'added', array_except(members, before),
                        'removed', array_except(before, members)) AS (change, ids)""",
        )
        .select(
            *FETCH_KEY, F.explode("ids").alias("security_id"), "change", "previous_at"
        )
    )
