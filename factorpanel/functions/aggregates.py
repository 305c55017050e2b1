"""Shared aggregate expressions. All of them support map-side partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
REGISTER_BITS = 14


def hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of ``column``, hashing it first so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(column), REGISTER_BITS)


def varies(column: Column | str) -> Column:
    """Check whether a group's values differ. Avoids variance, which is rarely exactly zero."""
    return F.min(column) < F.max(column)


def collect_sorted_structs(*fields: Column | str) -> Column:
    """Collect a group's distinct rows into a sorted array. Use only for inherently small groups."""
    return F.sort_array(F.collect_set(F.struct(*fields)))


def moments(columns: Sequence[str]) -> list[Column]:
    """Aggregate ``columns`` into ``cases``, ``means``, ``varies`` and population ``covariances``."""
    covariances = [
        F.array([F.covar_pop(*sorted((a, b))) for b in columns]) for a in columns
    ]
    return [
        F.count("*").alias("cases"),
        F.array([F.avg(name) for name in columns]).alias("means"),
        F.array([varies(name) for name in columns]).alias("varies"),
        F.array(covariances).alias("covariances"),
    ]
