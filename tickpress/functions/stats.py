"""Aggregate expressions that return null on degenerate input instead of an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_distinct_values(value: Column) -> Column:
    """Return whether the group contains at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column, min_points: int = 2) -> Column:
    """Compute the Pearson correlation of non-null pairs; null below `min_points` pairs or if a column is constant."""
    both_non_null = x.isNotNull() & y.isNotNull()
    x = F.when(both_non_null, x)
    y = F.when(both_non_null, y)
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        (F.count(x) >= min_points) & has_distinct_values(x) & has_distinct_values(y),
        clamp(coefficient),
    )


def clamp(value: Column) -> Column:
    """Clamp a value to the range [-1, 1], preserving nulls."""
    return F.when(value > 1, 1.0).when(value < -1, -1.0).otherwise(value)
