"""Data quality audits of the raw inputs and load results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from skytill.operators.dimensions import validate_products, validate_stores
from skytill.operators.fact import product_totals
from skytill.operators.plausibility import find_implausible_readings
from skytill.operators.relational import union_all
from skytill.operators.transactions import find_dropped_duplicates
from skytill.operators.weather import (
    check_weather,
    get_latest_versions,
    weather_revisions,
)
from skytill.plans.sales_data import SalesData
from skytill.sources.inputs import RawInputs


def refusals_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined rows by source table and rejection reason."""
    data = SalesData(spark, folder)
    rejected_dfs = {
        "raw_stores": validate_stores(data.inputs.raw_stores).refused,
        "raw_products": validate_products(data.inputs.raw_products).refused,
        "weather_records": check_weather(data.inputs.weather_records).refused,
        "invoice_lines": data.lines.refused,
    }
    reasons = union_all(
        df.select(lit(name).alias("table_name"), "reason")
        for name, df in rejected_dfs.items()
    )
    return reasons.groupBy("table_name", "reason").agg(count("*").alias("row_count"))


def transaction_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sales dropped when the load deduplicates by invoice and product."""
    return find_dropped_duplicates(SalesData(spark, folder).lines.accepted)


def weather_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each city's daily weather with its validity period, for auditing past reports."""
    return weather_revisions(RawInputs(spark, folder).weather_records)


def implausible_weather_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Find loaded readings that are impossible or outliers among cities within 100 km, with the affected sales."""
    data = SalesData(spark, folder)
    return find_implausible_readings(
        data.weather, data.inputs.locations, data.city_days
    )
