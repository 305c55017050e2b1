"""Array slicing helpers that are safe for empty arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def drop_first(array: Column | str) -> Column:
    """Return all elements except the first."""
    return F.slice(array, 2, F.size(array))


def without_last(array: Column | str) -> Column:
    """Return all elements except the last."""
    return F.slice(array, 1, F.greatest(F.size(array) - 1, F.lit(0)))
