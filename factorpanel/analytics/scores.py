"""Strength score analytics: trends over time and reliance on imputed inputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.functions.numbers import finite
from factorpanel.operators.screen import (
    INPUTS,
    company_year_window,
    build_signal_conditions,
    with_score,
)
from factorpanel.sources.tables import PANEL_KEY

# A change of at least this many points between consecutive rows raises an alert.
SCORE_CHANGE_ALERT_THRESHOLD = 3


def _with_previous_score(panel: DataFrame) -> DataFrame:
    """Add ``p_score``, ``previous_score`` and a ``comparable`` flag.

    The scores are not comparable if the previous one is a company's first, which is incomplete.
    """
    window = company_year_window()
    return with_score(panel).withColumns(
        {
            "previous_score": F.lag("p_score").over(window),
            "comparable": F.row_number().over(window) > 2,
        }
    )


def count_score_transitions(panel: DataFrame) -> DataFrame:
    """Count year-over-year transitions for each pair of scores."""
    is_consecutive = F.lag("fiscal_year").over(company_year_window()) + 1 == F.col(
        "fiscal_year"
    )
    from_score_total = F.sum("moves").over(Window.partitionBy("from_score"))
    return (
        _with_previous_score(panel)
        .withColumn("consecutive", is_consecutive)
        .filter("comparable AND consecutive")
        .groupBy(
            F.col("previous_score").alias("from_score"),
            F.col("p_score").alias("to_score"),
        )
        .agg(F.count("*").alias("moves"))
        .withColumn("share", F.col("moves") / from_score_total)
    )


def find_score_streaks(panel: DataFrame, min_score: int) -> DataFrame:
    """Find each company's streaks of two or more consecutive years at or above ``min_score``."""
    # Gaps and islands: year minus row number is constant within a streak, so it serves as its id.
    streak_id = F.col("fiscal_year").cast("bigint") - F.row_number().over(
        company_year_window()
    )
    latest_year = panel.agg(F.max("fiscal_year")).scalar()
    return (
        with_score(panel)
        .filter(F.col("p_score") >= min_score)
        .withColumn("run", streak_id)
        .groupBy("ticker", "run")
        .agg(
            F.min("fiscal_year").alias("first_year"),
            F.max("fiscal_year").alias("last_year"),
            F.count("*").cast("int").alias("streak_years"),
            F.avg("p_score").alias("mean_p_score"),
        )
        .filter("streak_years >= 2")
        .withColumn("ongoing", F.col("last_year") == latest_year)
        .drop("run")
    )


def get_latest_scores(panel: DataFrame) -> DataFrame:
    """Return each company's latest and previous score, with an ``alert`` for large changes."""
    change = F.when(F.col("comparable"), F.col("p_score") - F.col("previous_score"))
    alert = F.when(change >= SCORE_CHANGE_ALERT_THRESHOLD, "upgrade").when(
        change <= -SCORE_CHANGE_ALERT_THRESHOLD, "downgrade"
    )
    return (
        _with_previous_score(panel)
        .withColumn("next_year", F.lead("fiscal_year").over(company_year_window()))
        .filter("next_year IS NULL")
        .select(
            *PANEL_KEY,
            "p_score",
            "previous_score",
            alert.otherwise("none").alias("alert"),
        )
    )


def profile_inputs(panel: DataFrame) -> DataFrame:
    """Profile each screen input by year: missing, zero and negative counts, and value range."""
    value = finite("value")
    return (
        panel.unpivot("fiscal_year", list(INPUTS), "input_name", "value")
        .groupBy("fiscal_year", "input_name")
        .agg(
            F.count("*").alias("companies"),
            F.count_if(value.isNull()).alias("missing"),
            F.count_if(value == 0).alias("zeros"),
            F.count_if(value < 0).alias("negatives"),
            F.min(value).alias("least_value"),
            F.max(value).alias("greatest_value"),
        )
    )


def decompose_scores(panel: DataFrame) -> DataFrame:
    """Split each score into points from observed values and points from zero-filled values."""
    signal_results = F.array(*build_signal_conditions(value_of=finite).values())
    return (
        with_score(panel)
        .withColumn("verdicts", signal_results)
        .select(
            *PANEL_KEY,
            "p_score",
            F.size(F.array_compact("verdicts")).alias("testable_signals"),
            F.size(F.filter("verdicts", lambda passed: passed)).alias(
                "supported_score"
            ),
        )
        .withColumn("unsupported_points", F.col("p_score") - F.col("supported_score"))
    )


def compare_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the scores and ranking keys of two screens, marking rows added, removed or kept."""
    old = before.selectExpr(
        *PANEL_KEY, "p_score AS old_p_score", "value_quality_key AS old_key"
    )
    new = after.selectExpr(
        *PANEL_KEY, "p_score AS new_p_score", "value_quality_key AS new_key"
    )
    status = F.when(F.isnull("old_p_score"), "added").when(
        F.isnull("new_p_score"), "removed"
    )
    return (
        old.join(new, PANEL_KEY, "full")
        .withColumn("status", status.otherwise("kept"))
        .select(
            *PANEL_KEY, "status", "old_p_score", "new_p_score", "old_key", "new_key"
        )
    )
