"""Column expressions for the rain flag and the two temperature banding schemes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, when

from skytill.functions import ColumnOrName, as_column

# Maps band names to the display labels used in reports.
BAND_LABELS = {
    "cool": "Cool (< 25°C)",
    "moderate": "Moderate (25-30°C)",
    "hot": "Hot (> 30°C)",
    "unknown": "Unknown",
}
# Analysis band bounds in Celsius: lower exclusive, upper inclusive.
BAND_LIMITS = {"cool": (0, 25), "moderate": (25, 30), "hot": (30, 100)}


def is_rainy(rain_sum: ColumnOrName = "rain_sum") -> Column:
    """Check whether any rain was recorded. A null measurement is treated as dry."""
    return coalesce(as_column(rain_sum) > 0, lit(False))


def analysis_band(
    temperature: ColumnOrName = "temperature_max", *, keep_unknown: bool = False
) -> Column:
    """Return the analysis band for a temperature, or null outside ``(0, 100]``.

    A null temperature maps to null, or to ``unknown`` if ``keep_unknown`` is set.
    """
    temperature = as_column(temperature)
    band = when(temperature.isNull(), "unknown" if keep_unknown else None)
    for name, (low, high) in BAND_LIMITS.items():
        band = band.when((temperature > low) & (temperature <= high), name)
    return band


def band_label(band: ColumnOrName) -> Column:
    """Look up the display label for a band name."""
    labels = map_from_arrays(lit(list(BAND_LABELS)), lit(list(BAND_LABELS.values())))
    return labels[as_column(band)]


def report_band(temperature: ColumnOrName = "temperature_max") -> Column:
    """Return the temperature band for the sales report. The result is never null, so every sale is counted.

    Unlike in ``analysis_band``, exactly 25 degrees Celsius is moderate and a null temperature is hot.
    """
    temperature = as_column(temperature)
    low, high = BAND_LIMITS["moderate"]
    return (
        when(temperature < low, "cool")
        .when(temperature <= high, "moderate")
        .otherwise("hot")
    )


def to_celsius(temperature: Column, unit: Column) -> Column:
    """Convert a temperature in ``F`` or ``C`` to Celsius; return null for any other unit."""
    return when(unit == "C", temperature).when(unit == "F", (temperature - 32) * 5 / 9)
