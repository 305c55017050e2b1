"""Do scores and valuation measures foretell next year's returns?

Every function takes a screen that went through
:func:`factorpanel.operators.screen.with_next_year`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorpanel.analytics.distributions import FACTOR_YEAR_KEYS
from factorpanel.functions.aggregates import varies
from factorpanel.operators.ranking import (
    compute_tie_spans,
    with_median_values,
    with_positions,
)
from factorpanel.operators.screen import (
    RANKING_KEYS,
    SIGNALS,
    VALUATION_RATIOS,
    factor_values,
    signal_bitmask,
)
from factorpanel.runtime import materialize


def _outcome_aggregates() -> list[Column]:
    return [F.count("*").alias("cases"), F.sum("outcome").alias("winners")]


def compute_hit_rates(screen: DataFrame) -> DataFrame:
    """How often each score precedes a winning year, per year and, with a null year, overall."""
    scores_of_year = Window.partitionBy("fiscal_year")
    base_rate = F.sum("winners").over(scores_of_year) / F.sum("cases").over(
        scores_of_year
    )
    return (
        screen.filter("outcome IS NOT NULL")
        .groupingSets(
            [["fiscal_year", "p_score"], ["p_score"]], "fiscal_year", "p_score"
        )
        .agg(*_outcome_aggregates())
        .withColumns(
            {"hit_rate": F.col("winners") / F.col("cases"), "base_rate": base_rate}
        )
    )


def count_signal_patterns(screen: DataFrame) -> DataFrame:
    """``pattern, cases, winners`` for each of the at most 512 patterns of the nine signals."""
    cases = screen.filter("outcome IS NOT NULL")
    return cases.groupBy(signal_bitmask().alias("pattern")).agg(*_outcome_aggregates())


def compute_signal_set_hit_rates(screen: DataFrame, min_percent: int = 1) -> DataFrame:
    """Hit rate and lift of every set of signals that ``min_percent`` of the cases show.

    The cases are first counted by their exact pattern of signals. Only those few counts are
    spread over the patterns' subsets.
    """
    patterns = materialize(count_signal_patterns(screen))
    all_cases = patterns.agg(F.sum("cases")).scalar()
    base_rate = patterns.agg(F.sum("winners") / F.sum("cases")).scalar()
    digits = [
        F.when(F.getbit("subset", F.lit(n)) == 1, str(n + 1))
        for n in range(len(SIGNALS))
    ]
    return (
        patterns.selectExpr("*", "explode(sequence(0, pattern)) AS subset")
        .filter("subset > 0 AND subset & pattern = subset")
        .groupBy(F.concat_ws("", *digits).alias("signals"))
        .agg(F.sum("cases").alias("cases"), F.sum("winners").alias("winners"))
        .filter(100 * F.col("cases") >= min_percent * all_cases)
        .withColumn("hit_rate", F.col("winners") / F.col("cases"))
        .withColumn("lift", F.try_divide("hit_rate", base_rate))
    )


def compute_decile_returns(screen: DataFrame) -> DataFrame:
    """Mean and median forward return of each tenth of the market by each ranking key."""
    values = factor_values(screen, RANKING_KEYS, "forward_return")
    best_first = values.withColumn("value", -F.col("value"))
    deciles = with_positions(
        best_first, FACTOR_YEAR_KEYS, ["value", "ticker"]
    ).selectExpr(
        *FACTOR_YEAR_KEYS,
        "int(1 + 10 * (position - 1) div group_size) AS decile",
        "ticker",
        "forward_return",
    )
    group = [*FACTOR_YEAR_KEYS, "decile"]
    return (
        with_median_values(deciles, group, "forward_return", ["ticker"])
        .groupBy(*group)
        .agg(
            F.count("*").alias("companies"),
            F.count("forward_return").alias("measured"),
            F.avg("forward_return").alias("mean_return"),
            F.avg("middle").alias("median_return"),
        )
    )


def compute_rank_correlations(screen: DataFrame) -> DataFrame:
    """Spearman's correlation between each factor and the forward return, year by year."""
    factors = (*VALUATION_RATIOS, "p_score", *RANKING_KEYS)
    cases = factor_values(
        screen.filter("forward_return IS NOT NULL"), factors, "forward_return"
    )
    sides = {"x": F.col("value"), "y": F.col("forward_return")}
    pearson = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        compute_tie_spans(cases, FACTOR_YEAR_KEYS, ["ticker"], sides)
        .selectExpr(
            *FACTOR_YEAR_KEYS,
            "(x_first + x_last) / 2 AS x",
            "(y_first + y_last) / 2 AS y",
        )
        .groupBy(*FACTOR_YEAR_KEYS)
        .agg(
            F.count("*").alias("companies"),
            F.when(varies("x") & varies("y"), pearson).alias("rank_correlation"),
        )
    )
