"""Detailed analyses of the effects of rain and heat on sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill.operators import effects, margins, spells
from skytill.plans.sales_data import SalesData
from skytill.session import materialize, run_concurrently


def store_rain_impact_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's rainy-day sales with its dry-day baseline for the same weekday."""
    return effects.rain_impact_by_weekday(SalesData(spark, folder).store_days)


def idle_days_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each open store had no sales on rainy and dry days. Other averages exclude these days."""
    data = SalesData(spark, folder)
    return effects.idle_days(
        data.store_days, data.stores, data.weather, data.inputs.store_periods
    )


def rain_effect_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether rainy-day and dry-day sales differ significantly for each region and category."""
    return effects.rain_significance(SalesData(spark, folder).category_days)


def rain_rebound_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure whether sales lost to rain are recovered the next day."""
    data = SalesData(spark, folder)
    return effects.rain_rebound(data.store_days, data.weather)


def region_weather_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate daily store sales with each of the four weather measures, by region."""
    return effects.weather_correlations(SalesData(spark, folder).store_days)


def store_sales_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Detect store-days whose sales are outliers for their weather conditions."""
    return effects.detect_sales_anomalies(SalesData(spark, folder).store_days)


def rain_margin_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the rain effect on each region's gross margin into volume, product mix and unit margin."""
    data = SalesData(spark, folder)
    return margins.rain_margin_bridge(data.unnamed_fact, data.products)


def heat_spell_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each city's heat spells (three or more consecutive hot days) and the sales during them."""
    data = SalesData(spark, folder)
    return spells.heat_spells(data.weather, data.city_days)


def rain_system_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Identify rain systems connected across cities and days, and aggregate sales for each."""
    data = SalesData(spark, folder)
    systems, sales = run_concurrently(
        spark,
        lambda: spells.rain_systems(data.weather, data.inputs.locations),
        lambda: materialize(data.city_days),
    )
    return spells.rain_system_sales(systems, sales)
