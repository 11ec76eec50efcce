"""End-to-end daily pipelines. Each query runs a pipeline and reads back its persisted output."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytill import schemas
from skytill.functions.days import collect_distinct_dates
from skytill.operators.final_report import build_report_entries
from skytill.operators.relational import union_all
from skytill.plans import insights, load, nightly
from skytill.plans.collect import DailyService
from skytill.plans.sales_data import SalesData
from skytill.queries import REPORT_DATE, create_replay_service
from skytill.session import run_concurrently
from skytill.sources.documents import FINAL_REPORT, REGION_DOCUMENT
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse


def run_load_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load and return row counts and sales totals for its five tables and three reports."""
    warehouse = Warehouse.scratch(spark)
    load.run_load(RawInputs(spark, folder), warehouse)
    return load.load_summary(warehouse)


def run_insights_report(
    spark: SparkSession, folder: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Run the three analyses on the stored fact table and return the final report entries."""
    data = SalesData(spark, folder)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.sales_fact.replace(data.fact_to_store),
        lambda: warehouse.products.replace(data.products),
    )
    insights.run_insights(warehouse, report_date)
    return build_report_entries(FINAL_REPORT.read(spark, warehouse.root))


def run_nightly_flows(
    spark: SparkSession, folder: str, run_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Run the collection, load and insights pipelines as one job and return the regional findings."""
    warehouse = Warehouse.scratch(spark)
    nightly.run_nightly(RawInputs(spark, folder), warehouse, run_date)
    return REGION_DOCUMENT.read(spark, warehouse.root)["regional_findings"].select(
        *schemas.REGION_FINDING.names
    )
