"""Streaming queries that replay historical data in micro-batches. Each returns its table after the final batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytill import schemas
from skytill.plans.load import load_dimensions
from skytill.plans.sales_data import SalesData
from skytill.session import run_concurrently
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse
from skytill.streaming import alerts, sales, weather
from skytill.streaming.arrivals import process_available, replay


def stream_collect_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Update the collected weather table as weather responses arrive."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    batch_handler = partial(weather.collect_answers, warehouse, inputs.locations)
    process_available(
        replay(inputs.weather_responses), batch_handler, warehouse.checkpoint("answers")
    )
    return warehouse.collected_weather.read().select(*schemas.WEATHER.names)


def stream_weather_day_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Update the weather table as new and revised daily files arrive."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    process_available(
        replay(inputs.weather_records),
        partial(weather.reload_days, warehouse),
        warehouse.checkpoint("weather"),
    )
    return warehouse.weather.read()


def stream_load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Update the transactions table as invoice lines arrive."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    invoice_stream, _ = run_concurrently(
        spark,
        lambda: replay(inputs.invoice_lines),
        lambda: load_dimensions(warehouse, inputs),
    )
    process_available(
        invoice_stream,
        partial(sales.add_transactions, warehouse),
        warehouse.checkpoint("transactions"),
    )
    return warehouse.transactions.read().select(*schemas.TRANSACTIONS.names)


def stream_store_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain running hourly sales totals per store, with that day's rain flag."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    invoice_stream, *_ = run_concurrently(
        spark,
        lambda: replay(data.inputs.invoice_lines),
        lambda: load_dimensions(warehouse, data.inputs),
        lambda: warehouse.weather.replace(data.weather),
    )
    process_available(
        invoice_stream,
        partial(sales.add_hourly_sales, warehouse),
        warehouse.checkpoint("store_hours"),
    )
    return warehouse.store_hours.read().drop("date")


def stream_sales_with_late_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain store-day sales joined with weather, regardless of which arrives first."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    invoice_stream, weather_stream, _ = run_concurrently(
        spark,
        lambda: replay(inputs.invoice_lines),
        lambda: replay(inputs.weather_records),
        lambda: load_dimensions(warehouse, inputs),
    )
    combined_stream = sales.union_lines_and_weather(invoice_stream, weather_stream)
    process_available(
        combined_stream,
        partial(sales.update_store_days, warehouse),
        warehouse.checkpoint("store_days"),
    )
    return warehouse.store_days.read()


def stream_alert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a change log of alerts that appeared, changed severity or ended as responses arrive."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    batch_handler = partial(alerts.log_alert_changes, warehouse)
    process_available(
        replay(inputs.alert_responses), batch_handler, warehouse.checkpoint("alerts")
    )
    return warehouse.alert_changes.read().drop("date")
