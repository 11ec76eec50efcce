"""Aggregate functions that safely handle constant or very small groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, signum, stddev_pop, try_divide, when

from skytill.functions import ColumnOrName


def is_non_constant(col: ColumnOrName) -> Column:
    """Check whether a group has multiple distinct values, avoiding the floating-point error of a variance test."""
    return F.min(col) < F.max(col)


def safe_corr(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Compute a group's Pearson correlation; return null if either column is constant, where ``corr`` would fail."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    return when(is_non_constant(x) & is_non_constant(y), clamped)
