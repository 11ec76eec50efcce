"""Fitted models of weather and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill.models import (
    bootstrap,
    climate,
    demand_factors,
    fixed_effects,
    regression,
    sales_forecast,
    sensitivity,
)
from skytill.operators.regions import region_days
from skytill.plans.sales_data import SalesData
from skytill.session import scratch_folder


def rain_effect_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each region's change in sales on rainy days."""
    return bootstrap.rain_effect_intervals(
        region_days(SalesData(spark, folder).store_days)
    )


def rain_effect_net_of_store_and_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each region's rain effect, controlling for store and date fixed effects."""
    return fixed_effects.net_rain_effects(SalesData(spark, folder).store_days)


def weather_demand_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Fit chain-wide weekday, rain and temperature band multipliers for adjusting any store's unit sales."""
    return demand_factors.fit_demand_factors(SalesData(spark, folder).store_days)


def category_weather_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress daily sales on temperature, rain and a weekend indicator for each region and category."""
    return regression.fit_category_weather_models(
        SalesData(spark, folder).category_days
    )


def weather_adjusted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each store's monthly sales and growth to its typical weather to isolate the underlying trend."""
    return regression.weather_adjusted_months(SalesData(spark, folder).category_days)


def store_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a saved model on the last four weeks and return predicted and actual store-day sales."""
    return sales_forecast.backtest(
        SalesData(spark, folder).store_days, scratch_folder(spark, "model")
    )


def predict_rainfall_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each product's probability of high rainfall sensitivity, training on the labelled products."""
    data = SalesData(spark, folder)
    return sensitivity.score_rainfall_sensitivity(data.products, data.unnamed_fact)


def city_climate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities by weather into three climate zones, as an alternative to the assigned regions."""
    return climate.cluster_climate_zones(
        climate.city_climates(SalesData(spark, folder).weather)
    )
