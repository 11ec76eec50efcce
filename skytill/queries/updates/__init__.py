"""Incremental updates. Each query writes a table, applies the update and reads the table back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytill import schemas
from skytill.functions.days import collect_distinct_dates
from skytill.operators.relational import with_merge_actions
from skytill.operators.weather import WEATHER_KEY
from skytill.plans import updates
from skytill.plans.sales_data import SalesData
from skytill.session import run_concurrently
from skytill.sources.warehouse import Warehouse


def upsert_weather_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert refetched weather and return the weather table with each row's merge action."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    changes = _store_and_correct_weather(data, warehouse)
    return with_merge_actions(warehouse.weather.read(), changes, WEATHER_KEY)


def refresh_fact_after_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the fact table after weather corrections, overwriting only the affected dates."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.sales_fact.replace(data.fact_to_store),
        lambda: _store_and_correct_weather(data, warehouse),
    )
    updates.refresh_fact(
        warehouse, collect_distinct_dates(data.inputs.weather_responses, "request_date")
    )
    return warehouse.sales_fact.read()


def merge_late_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving point-of-sale exports and return the transactions table with each row's ``origin``."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.transactions.replace(data.lines.transactions_to_store),
        lambda: warehouse.stores.replace(data.stores),
        lambda: warehouse.products.replace(data.products),
    )
    changes = updates.merge_late_invoices(
        warehouse, data.inputs.landed_files("invoices")
    )
    return updates.with_origin(warehouse.transactions.read(), changes).select(
        *schemas.TRANSACTIONS.names, "origin"
    )


def upsert_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert catalogue files, preferring the latest, and return the products table with each row's merge action."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.products.replace(data.products)
    changes = updates.update_catalog(warehouse, data.inputs.landed_files("products"))
    return with_merge_actions(warehouse.products.read(), changes, ["product_id"])


def derive_product_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each product's sensitivity labels from its sales and overwrite the stored labels."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    warehouse.products.replace(data.products)
    return updates.relabel_products(warehouse, data.product_days).select(
        "product_id",
        "rain_change_pct",
        "temperature_change_pct",
        "rainfall_sensitivity",
        "temperature_sensitivity",
    )


def _store_and_correct_weather(data: SalesData, warehouse: Warehouse) -> DataFrame:
    warehouse.weather.replace(data.weather)
    return updates.correct_weather(warehouse, data.refetched_weather)
