"""Impute return on invested capital (ROIC) from the other columns in the same row.

ROIC is roughly proportional to other profitability measures, so a linear model on each row's
best available measure approximates it well and can be fitted in a single pass.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.functions.numbers import clip, finite, flag
from factorpanel.models.features import feature_vector, compress_outliers
from factorpanel.operators.screen import INPUTS
from factorpanel.sources.tables import PANEL_KEY

# Returns beyond this percentage count as unit errors: labels are clipped and measures ignored.
MAX_PLAUSIBLE_RETURN = 200
# Assumed ratio of invested capital to assets when current liabilities are missing.
TYPICAL_INVESTED_FRACTION = 0.8
RIDGE_PENALTY = 1e-3


def _profitability_measures() -> dict[str, Column]:
    """Return profitability measures in percent, most informative first."""
    return {
        "return_on_assets": F.col("roa"),
        "income_on_assets": 100
        * F.try_divide(F.col("net_income") * 1e6, finite("assets")),
        "return_on_equity": 100 * F.try_divide("eps", finite("bvps")),
        "ebitda_on_assets": 100 * F.try_divide("ebitda", finite("assets")),
    }


def _build_features() -> dict[str, Column]:
    observed_fraction = clip(1 - finite("current_liabilities") / 100, 0.2, 1.0)
    invested_fraction = F.coalesce(observed_fraction, F.lit(TYPICAL_INVESTED_FRACTION))
    features = {name: compress_outliers(name) for name in INPUTS if name != "roic"}
    all_previous_null = F.lit(True)
    for name, measure in _profitability_measures().items():
        valid_measure = F.when(F.abs(measure) <= MAX_PLAUSIBLE_RETURN, measure)
        is_first_valid = all_previous_null & valid_measure.isNotNull()
        features[name] = F.when(
            is_first_valid, valid_measure / invested_fraction
        ).otherwise(0.0)
        features[f"uses_{name}"] = flag(is_first_valid)
        all_previous_null = all_previous_null & valid_measure.isNull()
    return features


def build_roic_examples(panel: DataFrame) -> DataFrame:
    """Return each row's ``roic`` (null unless finite) and ``features`` from its other inputs."""
    return panel.select(
        *PANEL_KEY,
        finite("roic").alias("roic"),
        feature_vector(_build_features()).alias("features"),
    )


def fit_roic_model(examples: DataFrame) -> LinearRegressionModel | None:
    """Fit a ridge regression on examples with a non-null ``roic``; return None if none exist."""
    label = clip("roic", -MAX_PLAUSIBLE_RETURN, MAX_PLAUSIBLE_RETURN)
    training = examples.filter("roic IS NOT NULL").withColumn("label", label)
    if training.isEmpty():
        return None
    return LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, predictionCol="estimate"
    ).fit(training)


def with_estimates(
    examples: DataFrame, model: LinearRegressionModel | None
) -> DataFrame:
    """Add ``estimate`` (0 without a model) and ``filled_roic``, which imputes null ``roic``."""
    estimated = (
        model.transform(examples)
        if model
        else examples.withColumn("estimate", F.lit(0.0))
    )
    filled_roic = F.coalesce("roic", "estimate").alias("filled_roic")
    return estimated.select(*PANEL_KEY, "roic", "estimate", filled_roic)


def compute_estimation_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute error and bias against observed ROIC for each fiscal year."""
    error = F.col("estimate") - F.col("roic")
    return estimates.groupBy("fiscal_year").agg(
        F.count("roic").alias("cases"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("bias"),
    )
