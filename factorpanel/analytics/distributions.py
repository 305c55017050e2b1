"""Cross-sectional distributions of valuation factors: breakpoints, z-scores and clipped ranges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.analytics.picks import PEER_GROUP_KEYS, STRONG_SCORE
from factorpanel.functions.numbers import clip
from factorpanel.operators.keyed import join_null_safe, with_group_aggregates
from factorpanel.operators.ranking import (
    group_fraction_size,
    with_median_values,
    with_positions,
)
from factorpanel.operators.screen import RANKING_KEYS, VALUATION_RATIOS, factor_values
from factorpanel.runtime import (
    collect_bounded,
    create_small_dataframe,
    stage_as_parquet,
)
from factorpanel.sources.tables import PANEL_KEY

CORE_FACTORS = ("book_to_market", "ebitda_yield", "eps_yield", "roce")
FACTOR_YEAR_KEYS = ["factor", "fiscal_year"]
PERCENTILES = [1, 10, 20, 30, 40, 50, 60, 70, 80, 90, 99]
# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
# Retains values exactly on a clipping bound, e.g. one differing value alongside nine equal ones.
FLOAT_TOLERANCE = 1e-14


def compute_winsorised_zscores(screen: DataFrame) -> DataFrame:
    """Winsorise each factor at its peer group's 5th and 95th percentiles, then compute z-scores."""

    def ventile_value(ventile: int) -> Column:
        return F.max(
            F.when(
                F.col("position") == group_fraction_size(ventile, 20), F.col("value")
            )
        )

    group_keys = ["factor", *PEER_GROUP_KEYS]
    low = F.col("low")
    high = F.col("high")
    ranked = with_positions(
        factor_values(screen, CORE_FACTORS, "currency"), group_keys, ["value", "ticker"]
    )
    with_bounds = with_group_aggregates(
        ranked,
        group_keys,
        ventile_value(1).alias("low"),
        ventile_value(19).alias("high"),
    )
    with_stats = with_group_aggregates(
        with_bounds.withColumn("clipped", clip("value", low, high)),
        group_keys,
        F.avg("clipped").alias("mean"),
        F.stddev_samp("clipped").alias("spread"),
    )
    z_score = F.when(
        low < high, F.try_divide(F.col("clipped") - F.col("mean"), "spread")
    )
    return with_stats.select(*PANEL_KEY, "factor", "clipped", z_score.alias("z_score"))


def compute_sigma_clipped_ranges(screen: DataFrame, num_std_devs: float) -> DataFrame:
    """Compute statistics per factor and year, sigma clipping until no outliers remain.

    Retained values always form an interval, so the only state between iterations is one row of
    statistics per factor and year. The values are staged once and never shuffled, and partition
    pruning limits each scan to the groups that still have outliers.
    """
    if num_std_devs <= 1:
        raise ValueError(
            "within one standard deviation or less, every value may be an outlier"
        )

    def is_inlier(col_name: str) -> Column:
        max_deviation = num_std_devs * (1 + FLOAT_TOLERANCE) * F.col("std_dev")
        return F.abs(F.col(col_name) - F.col("mean_value")) <= max_deviation

    agg_exprs = [
        F.count("*").alias("kept"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("std_dev"),
        F.min("value").alias("least_value"),
        F.max("value").alias("greatest_value"),
    ]
    extremes_are_inliers = is_inlier("least_value") & is_inlier("greatest_value")
    has_outliers = F.expr("least_value < greatest_value") & ~extremes_are_inliers
    is_retained = F.expr("value BETWEEN least_value AND greatest_value") & is_inlier(
        "value"
    )

    spark = screen.sparkSession
    values = stage_as_parquet(
        factor_values(screen, CORE_FACTORS).select(*FACTOR_YEAR_KEYS, "value"),
        *FACTOR_YEAR_KEYS,
    )
    stats = values.groupBy(*FACTOR_YEAR_KEYS).agg(
        F.count("*").alias("total"), *agg_exprs
    )
    schema = stats.withColumn("has_outliers", has_outliers).schema
    converged = []
    while True:
        stats_rows = collect_bounded(
            stats.withColumn("has_outliers", has_outliers), "factor years"
        )
        converged += [row for row in stats_rows if not row.has_outliers]
        if not (unconverged := [row for row in stats_rows if row.has_outliers]):
            break
        partition_keys = [f"{row.factor} {row.fiscal_year}" for row in unconverged]
        stats = (
            values.filter(
                F.format_string("%s %s", *FACTOR_YEAR_KEYS).isin(partition_keys)
            )
            .join(
                F.broadcast(create_small_dataframe(spark, unconverged, schema)),
                FACTOR_YEAR_KEYS,
            )
            .filter(is_retained)
            .groupBy(*FACTOR_YEAR_KEYS, "total")
            .agg(*agg_exprs)
        )
    return create_small_dataframe(spark, converged, schema).selectExpr(
        *FACTOR_YEAR_KEYS,
        "kept",
        "total - kept AS discarded",
        "mean_value",
        "std_dev",
        "least_value",
        "greatest_value",
    )


def compute_percentile_breakpoints(screen: DataFrame) -> DataFrame:
    """Estimate each factor's yearly :data:`PERCENTILES` with mergeable sketches to avoid a sort."""
    sketch = F.percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], SKETCH_ACCURACY
    )
    breakpoint_map = F.map_from_arrays(F.lit(PERCENTILES), "breakpoints")
    return (
        factor_values(screen, (*VALUATION_RATIOS, *RANKING_KEYS))
        .groupBy(*FACTOR_YEAR_KEYS)
        .agg(F.count("*").alias("companies"), sketch.alias("breakpoints"))
        .select("*", F.explode(breakpoint_map).alias("pct", "breakpoint"))
        .select(*FACTOR_YEAR_KEYS, "pct", "companies", "breakpoint")
    )


def summarise_market(screen: DataFrame) -> DataFrame:
    """Summarise scores and exact median EBITDA yield by currency-year, currency, year and total."""
    group_keys = ["grain", "currency", "fiscal_year"]
    yield_expr = "if(enterprise_value > 0, ebitda_yield, NULL) AS ebitda_yield"
    metrics = stage_as_parquet(
        screen.selectExpr("ticker", "fiscal_year", "currency", "p_score", yield_expr)
    )
    stacked = metrics.selectExpr(
        """stack(4, 'currency_year', currency, fiscal_year,
                    'currency', currency, NULL,
                    'year', NULL, fiscal_year,
                    'all', NULL, NULL) AS (grain, currency, fiscal_year)""",
        "ticker",
        "p_score",
        "ebitda_yield",
    )
    yields = stacked.filter("ebitda_yield IS NOT NULL").drop("p_score")
    median_inputs = with_median_values(yields, group_keys, "ebitda_yield", ["ticker"])
    totals = stacked.groupBy(*group_keys).agg(
        F.count("*").alias("company_years"),
        F.count_distinct("ticker").alias("tickers"),
        F.avg("p_score").alias("mean_p_score"),
        (F.count_if(F.col("p_score") >= STRONG_SCORE) / F.count("*")).alias(
            "strong_share"
        ),
    )
    medians = median_inputs.groupBy(*group_keys).agg(
        F.avg("middle").alias("median_yield")
    )
    return join_null_safe(totals, medians, group_keys, "left")
