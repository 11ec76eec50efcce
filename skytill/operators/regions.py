"""Impact of rain on daily sales by region."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, bool_or, count

from skytill.functions.money import exact_mean, exact_sum
from skytill.operators.comparisons import rain_finding, rain_fractions


def region_weather_days(fact: DataFrame) -> DataFrame:
    """Aggregate sales by region and date, with weather measures averaged over fact rows."""
    return fact.groupBy("region", "date").agg(
        exact_sum("total_sales").alias("daily_sales"),
        avg("temperature_max").alias("avg_max_temp"),
        avg("temperature_min").alias("avg_min_temp"),
        avg("rain_sum").alias("avg_rain"),
        bool_or("is_rainy").alias("had_rain"),
    )


def region_days(store_days: DataFrame) -> DataFrame:
    """Sum daily sales per non-null region on days with weather data. A day is rainy if any store had rain."""
    daily_sales = store_days.groupBy("region", "date").agg(
        exact_sum("daily_sales").alias("daily_sales"),
        bool_or("is_rainy").alias("had_rain"),
    )
    return daily_sales.dropna(subset=["region", "had_rain"])


def region_rain_stats(daily_sales: DataFrame) -> DataFrame:
    """Compute mean and total sales per region for rainy and dry days."""
    return daily_sales.groupBy("region", "had_rain").agg(
        exact_mean("daily_sales").alias("average_daily_sales"),
        exact_sum("daily_sales").alias("total_sales"),
        count("*").alias("number_of_days"),
    )


def region_findings(daily_sales: DataFrame) -> DataFrame:
    """Return one text finding per region describing how rain affects its sales."""
    means = daily_sales.groupBy("region").agg(
        *rain_fractions("daily_sales", "had_rain")
    )
    return means.select("region", *rain_finding("impact"))
