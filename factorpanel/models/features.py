"""Model features. All are stateless row-level transforms, so none can leak future data."""

from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

from factorpanel.functions.numbers import zero_filled
from factorpanel.operators.screen import INPUTS, SIGNALS, VALUATION_RATIOS

# Magnitude above which a ratio is more likely a unit error than a real value.
FEATURE_SCALES = {
    "roa": 25,
    "roic": 25,
    "book_to_market": 1,
    "ebitda_yield": 0.2,
    "ebit_yield": 2,
    "eps_yield": 0.2,
    "roce": 0.5,
}

FEATURE_SETS = {
    "signals": SIGNALS,
    "value_and_quality": (*VALUATION_RATIOS, "roa", "roic", "p_score"),
    "everything": (*INPUTS, *VALUATION_RATIOS, "p_score"),
}


def compress_outliers(name: str) -> Column:
    """Compress a screen column's outliers with tanh or a signed log, filling missing values with 0.

    Signals and ``p_score`` are only cast to double.
    """
    if name in (*SIGNALS, "p_score"):
        return F.col(name).cast("double")
    value = zero_filled(name)
    if name in FEATURE_SCALES:
        return F.tanh(value / FEATURE_SCALES[name])
    return F.signum(value) * F.log1p(F.abs(value))


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble ``features`` into an MLlib vector, preserving their order."""
    return array_to_vector(F.array(*features.values()))


def feature_set(name: str) -> Column:
    """Build the feature vector for the named entry of :data:`FEATURE_SETS`."""
    return feature_vector(
        {column: compress_outliers(column) for column in FEATURE_SETS[name]}
    )
