"""Comparisons shared by all findings: rainy versus dry days, and between weather bands."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, least, lit, struct, when

from skytill.functions.money import (
    change_pct,
    format_percent_change,
    mean_fraction,
    mean_value,
    sum_or_zero,
)
from skytill.functions.text import format_template
from skytill.functions.weather import BAND_LABELS

# Message text for rain impact findings.
RAIN_IMPACT_TEMPLATE = "Sales {direction} by {size} on rainy days"
NO_RAIN_IMPACT = "Insufficient data to determine rain impact"
NO_RAIN_IMPACT_NOTE = "Missing data for either rainy or non-rainy conditions"


def pooled_fraction(amount_col: str, condition: Column, count: str | None) -> Column:
    """Return a ``mean_fraction`` aggregate of ``amount_col`` over the rows matching ``condition``.

    For pre-aggregated input, ``count`` names the column holding the number of values summed into
    each row. Without it, each row counts once.
    """
    fraction = mean_fraction(amount_col, condition)
    return (
        fraction.withField("rows", sum_or_zero(when(condition, col(count))))
        if count
        else fraction
    )


def rain_fractions(
    amount_col: str, flag_col: str = "is_rainy", count: str | None = None
) -> list[Column]:
    """Return aggregates for the mean of ``amount_col`` as the pooled fractions ``dry`` and ``rainy``."""
    conditions = {"dry": ~col(flag_col), "rainy": col(flag_col)}
    return [
        pooled_fraction(amount_col, condition, count).alias(name)
        for name, condition in conditions.items()
    ]


def band_fractions(
    amount_col: str, bands: Iterable[str], count: str | None = None
) -> list[Column]:
    """Return aggregates for the mean of ``amount_col``, one pooled fraction per ``band`` value."""
    return [
        pooled_fraction(amount_col, col("band") == band, count).alias(band)
        for band in bands
    ]


def rain_finding(statement_col: str) -> list[Column]:
    """Build the rain impact columns from the ``dry`` and ``rainy`` fractions, statement column first.

    If either mean is missing or the dry mean is zero, the statement reports insufficient data and
    the metrics are null.
    """
    is_comparable = (col("rainy.rows") > 0) & (col("dry.cents") != 0)
    change = change_pct("rainy", "dry")
    direction = when(change > 0, "increase").otherwise("decrease")
    sentence = format_template(
        RAIN_IMPACT_TEMPLATE,
        direction=direction,
        size=format_percent_change("rainy", "dry"),
    )
    return [
        when(is_comparable, sentence).otherwise(NO_RAIN_IMPACT).alias(statement_col),
        change.alias("change_pct"),
        when(is_comparable, mean_value("dry")).alias("average_sales_no_rain"),
        when(is_comparable, mean_value("rainy")).alias("average_sales_with_rain"),
        when(is_comparable, None).otherwise(NO_RAIN_IMPACT_NOTE).alias("note"),
    ]


def best_band(bands: Sequence[str]) -> Column:
    """Return the ``label`` and ``fraction`` of the band with the highest mean; ties go to the earlier band."""
    return _select_extreme_band(bands, sign=-1)


def worst_band(bands: Sequence[str]) -> Column:
    """Return the ``label`` and ``fraction`` of the band with the lowest mean; ties go to the earlier band."""
    return _select_extreme_band(bands, sign=1)


def _select_extreme_band(bands: Sequence[str], sign: int) -> Column:
    def build_candidate(precedence: int, band: str) -> Column:
        candidate = struct(
            (mean_value(band) * sign).alias("score"),
            lit(precedence).alias("precedence"),
            lit(BAND_LABELS[band]).alias("label"),
            col(band).alias("fraction"),
        )
        return when(col(band)["rows"] > 0, candidate)

    return least(
        *[build_candidate(precedence, band) for precedence, band in enumerate(bands)]
    )
