"""Impact of rain and temperature on sales by store size, measured per store-day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct

from skytill.functions.money import exact_mean, exact_sum, mean_value, sum_or_zero
from skytill.functions.weather import BAND_LABELS, BAND_LIMITS, analysis_band
from skytill.operators.comparisons import (
    band_fractions,
    best_band,
    rain_finding,
    rain_fractions,
    worst_band,
)

# Ties are broken in favor of the cooler band.
_BANDS = list(BAND_LIMITS)


def size_rain_stats(store_days: DataFrame) -> DataFrame:
    """Compute mean and total sales and units by store size and rain flag."""
    keys = ["store_size", "is_rainy"]
    return (
        store_days.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            exact_mean("daily_sales").alias("average_daily_sales"),
            exact_sum("daily_sales").alias("total_sales"),
            count("*").alias("store_days"),
            (F.sum("daily_units") / count("*")).alias("average_daily_units"),
            sum_or_zero("daily_units").alias("total_units"),
        )
    )


def size_band_means(store_days: DataFrame) -> DataFrame:
    """Compute mean sales per store size for all three temperature bands, with null for bands without data."""
    banded = store_days.withColumn("band", analysis_band()).dropna(
        subset=["store_size", "band"]
    )
    means = banded.groupBy("store_size").agg(*band_fractions("daily_sales", _BANDS))
    band_structs = [
        struct(
            lit(BAND_LABELS[band]).alias("temperature_range"),
            mean_value(band).alias("average_daily_sales"),
        )
        for band in _BANDS
    ]
    return means.select("store_size", inline(array(*band_structs)))


def size_findings(store_days: DataFrame) -> DataFrame:
    """Return a text summary of rain impact and the best and worst temperature bands for each store size."""
    means = (
        store_days.dropna(subset=["store_size", "is_rainy"])
        .withColumn("band", analysis_band())
        .groupBy("store_size")
        .agg(*rain_fractions("daily_sales"), *band_fractions("daily_sales", _BANDS))
    )
    return means.select(
        "store_size",
        *rain_finding("rainy_days_impact"),
        best_band(_BANDS)["label"].alias("best_temperature_range"),
        worst_band(_BANDS)["label"].alias("worst_temperature_range"),
    )
