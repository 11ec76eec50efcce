"""Queries that load raw inputs into validated tables and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skytill import schemas
from skytill.operators.fact import daily_sales
from skytill.operators.ordering import add_row_number
from skytill.operators.weather import WEATHER_KEY
from skytill.plans import load
from skytill.plans.sales_data import SalesData
from skytill.session import materialize
from skytill.sources.database import Database
from skytill.sources.drop_folder import parse_invoice_records, parse_product_records
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse


def load_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stores table: one row per store with a unique id and strings within their length limits."""
    warehouse = Warehouse.scratch(spark)
    load.load_stores(warehouse, RawInputs(spark, folder).raw_stores)
    return warehouse.stores.read()


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    """Load the products table: one row per valid product, with its two weather sensitivity labels."""
    warehouse = Warehouse.scratch(spark)
    load.load_products(warehouse, RawInputs(spark, folder).raw_products)
    return warehouse.products.read()


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the transactions table: valid invoice lines aggregated to one row per invoice and product."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    load.load_dimensions(warehouse, inputs)
    load.load_transactions(warehouse, inputs.invoice_lines)
    return warehouse.transactions.read().select(*schemas.TRANSACTIONS.names)


def load_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load the weather table: one row per date and city, from each day's latest file."""
    warehouse = Warehouse.scratch(spark)
    load.load_weather(warehouse, RawInputs(spark, folder).weather_records)
    return warehouse.weather.read()


def build_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: sales per date, store and product, joined with that day's weather."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    data.inputs.require(
        "invoice_lines", "raw_stores", "raw_products", "weather_records"
    )
    warehouse.sales_fact.replace(data.fact_to_store)
    return warehouse.sales_fact.read()


def fact_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic, consecutive ids to fact rows in key order."""
    key_columns = ["date", "store_id", "product_id"]
    fact_keys = daily_sales(SalesData(spark, folder).transactions, "product_id").select(
        *key_columns
    )
    return add_row_number(fact_keys, key_columns, "id").select("id", *key_columns)


def weather_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic, consecutive ids to weather rows in key order."""
    weather_keys = SalesData(spark, folder).weather.select(*WEATHER_KEY)
    return add_row_number(weather_keys, WEATHER_KEY, "id").select("id", *WEATHER_KEY)


def publish_fact_to_database(
    spark: SparkSession, folder: str, database: Database | None = None
) -> DataFrame:
    """Reload the fact table into a relational database and read back daily control totals."""
    database = database or Database.for_session(spark)
    return load.publish_fact(materialize(SalesData(spark, folder).fact), database)


def invoice_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid invoice lines and return each with its first rejection reason."""
    warehouse = Warehouse.scratch(spark)
    warehouse.quarantine("invoice_lines", SalesData(spark, folder).lines.refused)
    rejects = warehouse.quarantined("invoice_lines").select(
        *schemas.INVOICE_LINES.names, "reason"
    )
    return rejects.withColumn("line_total", col("line_total").cast("double"))


def read_invoice_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all point-of-sale exports into typed invoice lines, regardless of each file's column order."""
    return _quarantine_bad_fields(
        "invoice_files",
        parse_invoice_records(RawInputs(spark, folder).landed_files("invoices")),
    )


def read_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all catalogue files into typed product records, including those with multi-line names."""
    return _quarantine_bad_fields(
        "product_files",
        parse_product_records(RawInputs(spark, folder).landed_files("products")),
    )


def _quarantine_bad_fields(name: str, records: DataFrame) -> DataFrame:
    records = materialize(records)
    Warehouse.scratch(records.sparkSession).quarantine(
        name, records.filter(col("bad_field").isNotNull())
    )
    return records.drop("landed_at", "raw_values")
