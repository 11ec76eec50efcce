"""Customer and market basket analysis for rainy and dry days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill.operators import baskets, sketches
from skytill.plans.sales_data import SalesData
from skytill.sources.warehouse import Warehouse


def basket_metrics_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the effect of rain into changes in visit count and basket size, by region."""
    data = SalesData(spark, folder)
    return baskets.basket_metrics(data.transactions, data.stores, data.weather)


def product_pairs_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return product pairs that co-occur in at least five baskets, with their lift."""
    return baskets.frequent_product_pairs(SalesData(spark, folder).located_transactions)


def approx_customers_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and overall distinct customer counts from stored daily sketches."""
    table = Warehouse.scratch(spark).customer_sketches
    table.replace_days(
        sketches.customer_sketches(SalesData(spark, folder).located_transactions)
    )
    return sketches.customers_by_period(table.read())


def approx_frequent_products(spark: SparkSession, folder: str) -> DataFrame:
    """Find products that appear in at least 0.5% of transactions, using bounded memory."""
    return sketches.frequent_products(SalesData(spark, folder).located_transactions)


def approx_daily_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate lower, middle and upper quantiles of daily store sales for each store size."""
    return sketches.daily_sales_quantiles(SalesData(spark, folder).store_days)
