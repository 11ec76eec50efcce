"""Sales reports and roll-ups that account for every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill import schemas
from skytill.operators import regions, reports
from skytill.plans.sales_data import SalesData
from skytill.queries import export_report
from skytill.sources import reports as files


def report_sales_by_region_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by region and rain flag, and export the report as CSV."""
    report = reports.sales_by_region_weather(SalesData(spark, folder).unnamed_fact)
    return export_report(report, files.SALES_BY_REGION_WEATHER)


def report_product_sales_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales and units by product and temperature band, and export the report as CSV."""
    report = reports.product_sales_by_temperature(SalesData(spark, folder).fact)
    return export_report(report, files.PRODUCT_SALES_BY_TEMPERATURE)


def report_store_sales_by_size_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by store size and rain flag, and export the report as CSV."""
    sales = SalesData(spark, folder).store_days.withColumnRenamed(
        "daily_sales", "total_sales"
    )
    return export_report(
        reports.store_sales_by_size_weather(sales), files.STORE_SALES_BY_SIZE_WEATHER
    )


def region_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's daily sales with its mean weather measures and rain flag."""
    return regions.region_weather_days(SalesData(spark, folder).unnamed_fact)


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's daily sales and units with its size and that day's weather."""
    return SalesData(spark, folder).store_days.select(*schemas.STORE_DAYS.names)


def product_weather_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's daily sales by weather condition, with its sensitivity labels."""
    return SalesData(spark, folder).product_days


def sales_cube_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sales cube by region, category, store size and rain flag with all subtotals, for dashboards."""
    return reports.sales_cube(SalesData(spark, folder).category_days)


def top_products_by_store_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's five best-selling products on rainy and on dry days, for inventory planning."""
    data = SalesData(spark, folder)
    return reports.top_products_by_store(data.unnamed_fact, data.products)
