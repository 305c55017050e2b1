"""Select and rank companies from a screen. Ties are broken by ticker unless stated otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.numbers import is_finite
from factorpanel.operators.keyed import join_null_safe, top_n_per_group
from factorpanel.operators.ranking import (
    group_fraction_size,
    compute_tie_spans,
    with_positions,
)
from factorpanel.operators.screen import filter_positive_enterprise_value
from factorpanel.runtime import broadcast_if_small, materialize
from factorpanel.sources.tables import PANEL_KEY

# Minimum scores for a company to be classified as financially strong or sound.
STRONG_SCORE = 8
SOUND_SCORE = 7

PEER_GROUP_KEYS = ["fiscal_year", "currency"]


def select_top_by_value_and_quality(screen: DataFrame, top_n: int) -> DataFrame:
    """Return each year's ``top_n`` rows by descending ``value_quality_key``, ranked in ``place``."""
    eligible = screen.filter("value_quality_key IS NOT NULL")
    if top_n <= int(
        screen.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_n_per_group(
            eligible, ["fiscal_year"], [F.desc("value_quality_key"), "ticker"], top_n
        )
    # Above the threshold, Spark skips the pre-shuffle limit and would sort each year in one task.
    with_sort_key = eligible.withColumn("best_first", -F.col("value_quality_key"))
    ranked = with_positions(with_sort_key, ["fiscal_year"], ["best_first", "ticker"])
    top_rows = ranked.filter(F.col("position") <= top_n)
    return top_rows.select(
        *eligible.columns, F.col("position").cast("int").alias("place")
    )


def rank_within_market(screen: DataFrame, market_col: str) -> DataFrame:
    """Add ``place``, the rank by descending ``value_quality_key`` per ``market_col`` and year.

    Ties share a rank, and rows with a null key get a null rank.
    """
    eligible = screen.filter("value_quality_key IS NOT NULL")
    group_keys = [market_col, "fiscal_year"]
    tie_spans = compute_tie_spans(
        eligible, group_keys, ["ticker"], {"place": 0 - F.col("value_quality_key")}
    )
    ranked = screen.join(tie_spans, [*group_keys, "ticker"], "left")
    return ranked.select(*screen.columns, F.col("place_first").alias("place"))


def select_top_by_quality(screen: DataFrame, max_rank: int) -> DataFrame:
    """Return rows ranked up to ``max_rank`` by descending ``quality_key`` per currency and year.

    Ties share a rank. Any number of companies may tie, so ranks are computed on the distinct keys.
    """
    scores = materialize(
        screen.select(*PANEL_KEY, "currency", "p_score", "quality_key")
    )
    key_counts = scores.groupBy(*PEER_GROUP_KEYS, "quality_key").agg(
        F.count("*").alias("tied")
    )
    preceding_count = F.sum("tied").over(
        Window.partitionBy(*PEER_GROUP_KEYS).orderBy("place")
    ) - F.col("tied")
    top_keys = (
        top_n_per_group(key_counts, PEER_GROUP_KEYS, [F.desc("quality_key")], max_rank)
        .withColumn("place", preceding_count + 1)
        .filter(F.col("place") <= max_rank)
    )
    peer_counts = scores.groupBy(*PEER_GROUP_KEYS).agg(F.count("*").alias("peers"))
    rank_lookup = broadcast_if_small(
        join_null_safe(top_keys, peer_counts, PEER_GROUP_KEYS)
    )
    return join_null_safe(
        scores, rank_lookup, [*PEER_GROUP_KEYS, "quality_key"]
    ).selectExpr(
        *PANEL_KEY, "currency", "int(place) AS place", "peers", "p_score", "quality_key"
    )


def rank_by_yield_and_return(screen: DataFrame) -> DataFrame:
    """Rank each year's positive-EV companies by the sum of their EBITDA yield and ROIC ranks."""
    sort_keys = {"yield": -F.col("ebitda_yield"), "roic": -F.col("roic")}
    eligible = filter_positive_enterprise_value(screen).filter(is_finite("roic"))
    factor_ranks = compute_tie_spans(
        eligible, ["fiscal_year"], ["ticker"], sort_keys
    ).selectExpr(
        *PANEL_KEY,
        "yield_first AS yield_rank",
        "roic_first AS roic_rank",
        "yield_first + roic_first AS rank_sum",
    )
    ranked = with_positions(factor_ranks, ["fiscal_year"], ["rank_sum", "ticker"])
    return ranked.withColumnRenamed("position", "place").drop("group_size")


def select_strong_value_stocks(
    screen: DataFrame, min_score: int = STRONG_SCORE
) -> DataFrame:
    """Select high-scoring stocks in each year's top ``book_to_market`` quintile, including ties."""
    eligible = filter_positive_enterprise_value(screen).select(
        *PANEL_KEY, "book_to_market", "p_score"
    )
    ranked = with_positions(eligible, ["fiscal_year"], ["book_to_market", "ticker"])
    cutoffs = ranked.filter(F.col("position") == group_fraction_size(4, 5)).selectExpr(
        "fiscal_year", "book_to_market AS cutoff"
    )
    return (
        ranked.filter(F.col("p_score") >= min_score)
        .join(broadcast_if_small(cutoffs), "fiscal_year")
        .filter("book_to_market >= cutoff")
        .select(*PANEL_KEY, "book_to_market", "cutoff", "p_score")
    )
