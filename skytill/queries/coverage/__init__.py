"""Queries to diagnose and fill gaps in the weather coverage of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill.operators import coverage
from skytill.plans.sales_data import SalesData


def unmatched_city_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the most likely match for each store city that is missing from the locations table."""
    data = SalesData(spark, folder)
    return coverage.suggest_city_matches(data.stores, data.inputs.locations)


def weather_gap_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's consecutive date ranges with missing weather, for backfilling."""
    data = SalesData(spark, folder)
    return coverage.find_weather_gaps(data.weather, data.inputs.locations)


def fill_weather_from_nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Impute weather for each missing city and date from the nearest city within 100 km that has data."""
    data = SalesData(spark, folder)
    return coverage.fill_from_nearest_city(data.weather, data.inputs.locations)
