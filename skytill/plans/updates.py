"""Incremental updates to warehouse tables. Each job is safe to rerun after an interruption."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skytill.functions.days import collect_distinct_dates
from skytill.operators import fact
from skytill.operators.dimensions import split_catalog_updates
from skytill.operators.products import with_derived_sensitivity
from skytill.operators.relational import changed_rows, union_all
from skytill.operators.sampling import sample_if_large
from skytill.operators.sieve import BloomFilter
from skytill.operators.transactions import TRANSACTION_KEY
from skytill.operators.weather import WEATHER_KEY
from skytill.plans.load import check_lines
from skytill.session import materialize, run_concurrently
from skytill.sources.drop_folder import parse_invoice_records, parse_product_records
from skytill.sources.key_summary import KeySummary
from skytill.sources.warehouse import Warehouse


def correct_weather(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Upsert corrections into the weather table by date and city, and return the inserted or updated rows.

    Only dates with changes are rewritten.
    """
    table = warehouse.weather
    corrections = materialize(corrections)
    changes = materialize(
        changed_rows(
            table.rows_so_far(collect_distinct_dates(corrections)),
            corrections,
            WEATHER_KEY,
        )
    )
    table.upsert(changes, WEATHER_KEY)
    return changes


def refresh_fact(
    warehouse: Warehouse, days: Collection[dt.date] | None = None
) -> list[dt.date]:
    """Rewrite and return the fact table dates that have stale weather, limited to ``days`` if given.

    Stale dates are detected by comparing the fact and weather tables rather than by tracking
    corrections, so an interruption between a correction and the refresh loses no updates.
    """
    table = warehouse.sales_fact
    weather = warehouse.weather
    warehouse.require("sales_fact", "weather")
    stale_dates = collect_distinct_dates(
        fact.find_stale_city_days(table.read(days), weather.read(days))
    )
    if stale_dates:
        fact_df = table.read(stale_dates)
        table.replace_days(
            fact.with_current_weather(
                fact_df, weather.read(stale_dates), sample_if_large(fact_df)
            )
        )
    return stale_dates


def merge_late_invoices(
    warehouse: Warehouse, files: DataFrame, batch_id: str = "latest"
) -> DataFrame:
    """Append transactions from late-arriving POS exports, skipping existing keys, and return the inserted rows."""
    table = warehouse.transactions
    validation = check_lines(warehouse, materialize(parse_invoice_records(files)))
    late_df = materialize(validation.transactions)
    existing_df = BloomFilter(late_df, "transaction_id").near(
        KeySummary(table, "transaction_id").rows_near(late_df)
    )
    new_df = materialize(
        late_df.join(existing_df.hint("merge"), TRANSACTION_KEY, "left_anti").select(
            *late_df.columns
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.append(new_df),
        lambda: warehouse.quarantine(
            "late_invoice_lines", validation.refused, batch_id
        ),
    )
    return new_df


def with_origin(transactions: DataFrame, new_df: DataFrame) -> DataFrame:
    """Set ``origin`` to ``late`` for rows in ``new_df`` and ``stored`` otherwise. Only late invoices are shuffled."""
    bloom_filter = BloomFilter(new_df, "transaction_id")
    origins = new_df.select(*TRANSACTION_KEY, lit("late").alias("origin"))
    tagged_df = bloom_filter.near(transactions).join(
        origins.hint("merge"), TRANSACTION_KEY, "left"
    )
    return union_all([bloom_filter.far(transactions), tagged_df]).fillna(
        {"origin": "stored"}
    )


def update_catalog(
    warehouse: Warehouse, files: DataFrame, batch_id: str = "latest"
) -> DataFrame:
    """Upsert catalogue updates into the products table and return the inserted or updated rows."""
    table = warehouse.products
    updates, rejected_df = split_catalog_updates(
        materialize(parse_product_records(files))
    )
    changes = materialize(changed_rows(table.rows_so_far(), updates, ["product_id"]))
    run_concurrently(
        warehouse.spark,
        lambda: table.upsert(changes, ["product_id"]),
        lambda: warehouse.quarantine("catalog_updates", rejected_df, batch_id),
    )
    return changes


def relabel_products(warehouse: Warehouse, product_days: DataFrame) -> DataFrame:
    """Overwrite product sensitivity labels with derived ones and return the products with supporting metrics."""
    table = warehouse.products
    warehouse.require("products")
    relabelled_df = materialize(with_derived_sensitivity(table.read(), product_days))
    table.replace(relabelled_df)
    return relabelled_df
