"""Exact arithmetic on monetary amounts.

An amount is a double representing a whole number of cents. Amounts are summed as integer
cents, so totals do not depend on row order or partitioning. A mean is stored as a *fraction*,
``struct<cents, rows>``, which keeps threshold checks, ties and half-up rounding exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    count,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from skytill.functions import ColumnOrName, as_column

# Loads reject amounts of this magnitude or more, where doubles are no longer reliably accurate to the cent.
AMOUNT_LIMIT = 1e13


def cents(amount: ColumnOrName) -> Column:
    """Convert an amount to integer cents."""
    return rint(as_column(amount).cast("double") * 100).cast("long")


def sum_or_zero(col: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(col), lit(0))


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum amounts exactly to the cent, treating nulls as 0."""
    return sum_or_zero(cents(amount)) / 100


def sum_of_means(mean: ColumnOrName) -> Column:
    """Sum amounts with fractional cents, returning exactly 0 if they cancel within floating-point tolerance."""
    total = F.sum(mean)
    return when(F.abs(total) <= F.sum(F.abs(mean)) * 1e-13, 0.0).otherwise(total)


def zero_if_negligible(value: Column) -> Column:
    """Treat values within 1e-6 of zero as rounding error and replace them with 0."""
    return when(F.abs(value) <= 1e-6, 0.0).otherwise(value)


def mean_fraction(
    amount: ColumnOrName, where: Column | None = None, over: WindowSpec | None = None
) -> Column:
    """Compute the mean of amounts matching ``where`` as a fraction, per group or over the window ``over``."""
    amount_cents = cents(amount) if where is None else when(where, cents(amount))
    aggs = {"cents": F.sum(amount_cents), "rows": count(amount_cents)}
    return struct(
        *[(agg.over(over) if over else agg).alias(name) for name, agg in aggs.items()]
    )


def mean_value(fraction: ColumnOrName) -> Column:
    """Convert a fraction to an amount; null if its row count is 0. Equal fractions produce identical doubles."""
    fraction = as_column(fraction)
    return try_divide(fraction["cents"], fraction["rows"] * 100)


def exact_mean(amount: ColumnOrName) -> Column:
    """Compute a group's mean as its exact sum divided by the count of non-null amounts."""
    return mean_value(mean_fraction(amount))


def mean_difference(new: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``new - base`` for two fractions, using floating point only in the final step."""
    new, base = as_column(new), as_column(base)
    numerator, _ = _relative_change(new, base)
    return try_divide(
        numerator.cast("double"), new["rows"].cast("double") * base["rows"] * 100
    )


def change_pct(new: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute ``(new - base) / base * 100`` for two fractions; null if either is empty or ``base`` is 0."""
    numerator, denominator = _relative_change(new, base)
    return percentage(numerator, denominator)


def percentage(part: Column, total: Column) -> Column:
    """Compute ``part / total * 100``; null if ``total`` is 0. Negative zero is normalised to 0."""
    return try_divide((part * 100).cast("double"), total.cast("double")) + 0.0


def change_exceeds(
    new: ColumnOrName, base: ColumnOrName, threshold_pct: float
) -> Column:
    """Check whether two fractions differ by strictly more than ``threshold_pct`` percent of ``base``."""
    numerator, denominator = _relative_change(new, base)
    return F.abs(numerator) * 100 > F.abs(denominator) * Decimal(str(threshold_pct))


def format_percent_change(new: ColumnOrName, base: ColumnOrName) -> Column:
    """Format the absolute percent change between two fractions, rounded half up to two decimals, e.g. ``1234.50%``."""
    numerator, denominator = (F.abs(term) for term in _relative_change(new, base))
    basis_points = call_function(
        "div", numerator * 20_000 + denominator, denominator * 2
    )
    percent = basis_points.cast("decimal(19,0)") * Decimal("0.01")
    return when(denominator > 0, concat(percent.cast("string"), lit("%")))


def _relative_change(new: ColumnOrName, base: ColumnOrName) -> tuple[Column, Column]:
    """Return the integer numerator and denominator of ``(new - base) / base``."""
    new, base = as_column(new), as_column(base)
    scaled_new = new["cents"].cast("decimal(19,0)") * base["rows"].cast("decimal(18,0)")
    scaled_base = base["cents"].cast("decimal(19,0)") * new["rows"].cast(
        "decimal(18,0)"
    )
    return scaled_new - scaled_base, scaled_base
