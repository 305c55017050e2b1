"""Numeric column expressions for parsing, missing-value handling and storage casts.

Spark orders NaN above every number, so an unhandled NaN would distort comparisons and rankings.
NaN and infinite values are always treated as missing here.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,5)"

# Stricter than a cast, which also accepts "NaN", "inf" and "1d".
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Return ``value`` if it is finite, otherwise null."""
    value = _to_column(value)
    return F.when(is_finite(value), value)


def zero_filled(value: Column | str) -> Column:
    """Return ``value`` if it is finite, otherwise 0."""
    return finite(value).otherwise(0.0)


def positive_or_null(value: Column | str) -> Column:
    """Return ``value`` if it is finite and positive, otherwise null."""
    value = _to_column(value)
    return F.when((value > 0) & (value < math.inf), value)


def clip(value: Column | str, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to the range from ``low`` to ``high``, preserving nulls."""
    value = _to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def relative_change(value: Column | str, previous: Column | str) -> Column:
    """Return the relative change from ``previous`` to ``value``; null if ``previous`` is zero."""
    return F.try_divide(value, previous) - 1


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def parse_number(text: Column, default: float | None = None) -> Column:
    """Parse decimal ``text`` (sign and exponent optional) as a double, or return ``default``."""
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double")).otherwise(
        default
    )


def to_decimal_amount(value: Column) -> Column:
    """Cast to five decimal places, rounding half away from zero; null if non-finite or too large."""
    return value.try_cast(AMOUNT_TYPE)
