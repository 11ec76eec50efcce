"""Daily load: build the validated tables, the fact table and three sales reports from raw inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skytill.functions.days import collect_distinct_dates
from skytill.operators import reports
from skytill.operators.audits import control_totals, output_summary
from skytill.operators.dimensions import validate_products, validate_stores
from skytill.operators.fact import sales_fact
from skytill.operators.relational import source_bytes, union_all
from skytill.operators.sampling import sample_if_large
from skytill.operators.transactions import LineCheck
from skytill.operators.weather import (
    with_default_version,
    check_weather,
    placeholder_weather,
)
from skytill.plans.journal import Journal, resumable_run
from skytill.session import materialize, run_concurrently
from skytill.sources import reports as report_files
from skytill.sources.csv_files import WEATHER_CSV, read_csv
from skytill.sources.database import Database
from skytill.sources.files import Files
from skytill.sources.formats import empty_dataframe
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse

# Maps each sales report name to its fact table transformation and output file.
SALES_REPORTS = {
    "report_sales_by_region_weather": (
        reports.sales_by_region_weather,
        report_files.SALES_BY_REGION_WEATHER,
    ),
    "report_product_sales_by_temperature": (
        reports.product_sales_by_temperature,
        report_files.PRODUCT_SALES_BY_TEMPERATURE,
    ),
    "report_store_sales_by_size_weather": (
        reports.store_sales_by_size_weather,
        report_files.STORE_SALES_BY_SIZE_WEATHER,
    ),
}


def load_stores(warehouse: Warehouse, raw_stores: DataFrame) -> None:
    """Validate stores and overwrite the stores table and its quarantine."""
    validation = validate_stores(raw_stores)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.stores.replace(validation.accepted),
        lambda: warehouse.quarantine("stores", validation.refused),
    )


def load_products(warehouse: Warehouse, raw_products: DataFrame) -> None:
    """Validate products and overwrite the products table and its quarantine."""
    validation = validate_products(raw_products)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.products.replace(validation.accepted),
        lambda: warehouse.quarantine("products", validation.refused),
    )


def load_dimensions(warehouse: Warehouse, inputs: RawInputs) -> None:
    """Load the store and product dimensions used to validate invoice lines."""
    run_concurrently(
        warehouse.spark,
        lambda: load_stores(warehouse, inputs.raw_stores),
        lambda: load_products(warehouse, inputs.raw_products),
    )


def check_lines(warehouse: Warehouse, invoice_lines: DataFrame) -> LineCheck:
    """Validate invoice lines against the stores and products tables."""
    warehouse.require("stores", "products")
    return LineCheck(invoice_lines, warehouse.stores.read(), warehouse.products.read())


def load_transactions(warehouse: Warehouse, invoice_lines: DataFrame) -> None:
    """Overwrite the transactions table and its quarantine. Stores and products must be loaded first."""
    validation = check_lines(warehouse, invoice_lines)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.transactions.replace(validation.transactions_to_store),
        lambda: warehouse.quarantine("invoice_lines", validation.refused),
    )


def load_weather(
    warehouse: Warehouse, records: DataFrame, days: Collection[dt.date] | None = None
) -> None:
    """Overwrite each date's weather with the valid rows from its latest file, leaving other dates unchanged.

    ``days`` lists the dates for which a file was received and defaults to those in ``records``.
    Dates with no valid rows are cleared.
    """
    days = collect_distinct_dates(records, "file_date") if days is None else days
    validation = check_weather(records)
    quarantine = warehouse.refused_weather
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.weather.replace_days(validation.accepted, days),
        lambda: quarantine.replace_days(
            union_all(
                [
                    validation.refused,
                    empty_dataframe(warehouse.spark, quarantine.schema),
                ]
            ),
            days,
        ),
    )


def load_weather_file(warehouse: Warehouse, path: str, file_date: dt.date) -> None:
    """Load one day of weather from a CSV file with a header row.

    A header-only file clears that date. A missing file leaves the table unchanged, except that an
    empty table gets a placeholder row so that the fact table can still be built.
    """
    spark = warehouse.spark
    if Files(spark).exists(path):
        weather_df = read_csv(spark, path, WEATHER_CSV).withColumn(
            "file_date", lit(file_date)
        )
        load_weather(warehouse, with_default_version(weather_df), [file_date])
    elif warehouse.weather.rows_so_far().isEmpty():
        warehouse.weather.replace_days(placeholder_weather(spark, file_date))


def build_fact_from_warehouse(
    warehouse: Warehouse, days: Collection[dt.date] | None = None
) -> DataFrame:
    """Build fact rows for ``days`` (default: all dates). Raises a single error listing any missing source tables."""
    warehouse.require("transactions", "stores", "products", "weather")
    transactions = warehouse.transactions.read()
    sample = sample_if_large(transactions)
    if days is not None:
        transactions = warehouse.transactions.read(days)
        if sample:
            # Keep tiling enabled: an untiled subset of a large table could shuffle more than the full tiled table.
            sampled_df = transactions.sample(sample.share, seed=0)
            sample = replace(
                sample, rows=sampled_df, table_bytes=source_bytes(transactions)
            )
    lookups = (
        warehouse.stores.read(),
        warehouse.products.read(),
        warehouse.weather.read(days),
    )
    return sales_fact(transactions, *lookups, sample)


def build_fact(warehouse: Warehouse, days: Collection[dt.date] | None = None) -> None:
    """Rebuild the fact table from its four source tables, overwriting only ``days`` if given."""
    fact_df = build_fact_from_warehouse(warehouse, days)
    if days is None:
        warehouse.sales_fact.replace(fact_df)
    else:
        warehouse.sales_fact.replace_days(fact_df, days)


def export_report(warehouse: Warehouse, fact: DataFrame, name: str) -> None:
    """Compute one of the ``SALES_REPORTS`` and overwrite its output."""
    transform, report = SALES_REPORTS[name]
    report.write(transform(fact), warehouse.root)


def run_table_stages(
    journal: Journal,
    inputs: RawInputs,
    warehouse: Warehouse,
    weather_stage: Callable[[], None],
) -> None:
    """Load the five core tables in dependency order."""
    journal.run(
        load_stores=lambda: load_stores(warehouse, inputs.raw_stores),
        load_products=lambda: load_products(warehouse, inputs.raw_products),
    )
    journal.run(
        load_transactions=lambda: load_transactions(warehouse, inputs.invoice_lines),
        load_weather=weather_stage,
    )
    journal.run(build_fact=lambda: build_fact(warehouse))


def run_weather_stages(
    journal: Journal,
    warehouse: Warehouse,
    weather_stage: Callable[[], None],
    days: Collection[dt.date] | None,
) -> None:
    """Load weather and rebuild the fact table for ``days`` (all if None). All other data must be up to date."""
    journal.skip("load_stores", "load_products", "load_transactions")
    journal.run(load_weather=weather_stage)
    journal.run(build_fact=lambda: build_fact(warehouse, days))


def run_report_stages(
    journal: Journal, warehouse: Warehouse, **rollups: DataFrame
) -> None:
    """Export each of the ``SALES_REPORTS`` from its entry in ``rollups``, falling back to the fact table."""
    report_inputs = {
        **dict.fromkeys(SALES_REPORTS, warehouse.sales_fact.read()),
        **rollups,
    }
    journal.run(
        **{
            name: partial(export_report, warehouse, df, name)
            for name, df in report_inputs.items()
        }
    )


def run_load(inputs: RawInputs, warehouse: Warehouse, run_name: str = "load") -> None:
    """Run the daily load, resuming an interrupted run with the same name."""
    with resumable_run(warehouse, run_name) as journal:
        run_table_stages(
            journal,
            inputs,
            warehouse,
            lambda: load_weather(warehouse, inputs.weather_records),
        )
        run_report_stages(journal, warehouse)


def load_summary(warehouse: Warehouse) -> DataFrame:
    """Read back each table and report written by the load and return its row count and total sales."""
    tables = {
        "load_stores": warehouse.stores,
        "load_products": warehouse.products,
        "load_transactions": warehouse.transactions,
        "load_daily_weather": warehouse.weather,
        "build_sales_fact": warehouse.sales_fact,
    }
    table_dfs = {name: table.read() for name, table in tables.items()}
    report_dfs = {
        name: report.read(warehouse.spark, warehouse.root)
        for name, (_, report) in SALES_REPORTS.items()
    }
    return output_summary({**table_dfs, **report_dfs})


def publish_fact(
    fact: DataFrame, database: Database, table: str = "sales_fact", attempts: int = 3
) -> DataFrame:
    """Overwrite a database table with a stored fact table and return the database's control totals.

    If an executor is lost after committing but before reporting success, the retried task inserts
    duplicates. Reconciling the totals detects this, and the table is then cleared and reloaded.
    """
    # Safe to collect: one row per calendar day.
    expected_totals = sorted(control_totals(fact).collect())
    for _ in range(attempts):
        database.replace(table, fact)
        actual_totals = materialize(_query_control_totals(fact, database, table))
        if sorted(actual_totals.collect()) == expected_totals:
            return actual_totals
    raise RuntimeError(
        f"The table {table} differs from the fact table after {attempts} loads"
    )


def _query_control_totals(fact: DataFrame, database: Database, table: str) -> DataFrame:
    """Push the ``control_totals`` aggregation down to the database so that only one row per date is fetched."""
    spark = fact.sparkSession
    date, is_rainy, quantity, sales = database.quoted(
        spark, "date", "is_rainy", "quantity", "total_sales"
    )
    totals = database.read(
        spark,
        f"(SELECT {date}, COUNT(*) AS all_rows, COUNT(*) - COUNT({is_rainy}) AS bare_rows, SUM({quantity}) AS units, "
        f"SUM(CAST(FLOOR({sales} * 100 + 0.5) AS DECIMAL(25))) AS cents FROM {table} GROUP BY {date}) daily_sums",
    )
    row_count, no_weather_count, units, cents = (
        totals[name].cast("long") for name in totals.columns[1:]
    )
    return totals.select(
        totals[0], row_count, no_weather_count, units, cents / 100
    ).toDF(*control_totals(fact).columns)
