"""Reloading the five core tables whole, with every update that has come since the raw files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from skytill.operators.dimensions import split_catalog_updates
from skytill.operators.relational import upsert_rows, union_all
from skytill.operators.sieve import BloomFilter
from skytill.operators.transactions import TRANSACTION_KEY, LineCheck
from skytill.operators.weather import WEATHER_KEY
from skytill.plans.load import build_fact_from_warehouse
from skytill.plans.sales_data import SalesData
from skytill.session import materialize, scratch_table
from skytill.sources.drop_folder import parse_invoice_records, parse_product_records
from skytill.sources.warehouse import CORE_TABLES, Warehouse

# Stored copies of the checked tables of some ``SalesData``, before any update, by name.
Loaded = Mapping[str, DataFrame]


def reload_all(data: SalesData, warehouse: Warehouse) -> None:
    """Reload the core tables in order. A failure keeps that table and all later ones as they were."""
    for name in CORE_TABLES:
        reload_table(data, warehouse, name)


def reload_table(
    data: SalesData,
    warehouse: Warehouse,
    name: str,
    through: Callable[[DataFrame], DataFrame] | None = None,
    rows: DataFrame | None = None,
) -> None:
    """Replace one of the ``CORE_TABLES``, or raise and leave it as it was.

    The new rows pass ``through`` the caller's step as they are written; it may check them and fail.
    Those of a large fact table also have their tile, which is not stored. A caller that may try
    again can prepare the ``current_rows`` once and give them to each attempt as ``rows``.
    """
    rows = build_table_rows(data, warehouse, name) if rows is None else rows
    getattr(warehouse, name).replace(through(rows) if through else rows)


def build_table_rows(
    data: SalesData, warehouse: Warehouse, name: str, loaded: Loaded | None = None
) -> DataFrame:
    """The rows that one of the ``CORE_TABLES`` is reloaded with; for the fact, by the tables as they are now.

    Updates are parsed and merged here, so writing the rows again does not repeat that. Tables of
    ``data`` that are among ``loaded`` are read from there rather than checked again.
    """
    return (
        build_fact_from_warehouse(warehouse)
        if name == "sales_fact"
        else _TABLE_BUILDERS[name](data, loaded or {})
    )


def _get_validated_table(data: SalesData, loaded: Loaded, name: str) -> DataFrame:
    return loaded[name] if name in loaded else getattr(data, name)


def _products(data: SalesData, loaded: Loaded) -> DataFrame:
    updates, _ = split_catalog_updates(
        materialize(parse_product_records(data.inputs.landed_files("products")))
    )
    return _merged(
        _get_validated_table(data, loaded, "products"), updates, ["product_id"]
    )


def _build_transactions(data: SalesData, loaded: Loaded) -> DataFrame:
    lines = materialize(parse_invoice_records(data.inputs.landed_files("invoices")))
    check = LineCheck(
        lines,
        _get_validated_table(data, loaded, "stores"),
        _get_validated_table(data, loaded, "products"),
    )
    late = materialize(check.transactions)
    earlier = (
        loaded["transactions"]
        if "transactions" in loaded
        else materialize(data.transactions)
    )
    contested = BloomFilter(late, "transaction_id")
    return union_all(
        [
            contested.far(earlier),
            _merged(late, contested.near(earlier), TRANSACTION_KEY),
        ]
    )


def _merged(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    # An overlay reads its source twice, and would broadcast one that is small only when compressed.
    with scratch_table(source) as stored:
        return materialize(upsert_rows(target, stored.hint("merge"), keys))


_TABLE_BUILDERS: dict[str, Callable[[SalesData, Loaded], DataFrame]] = {
    "stores": lambda data, loaded: _get_validated_table(data, loaded, "stores"),
    "products": _products,
    "transactions": _build_transactions,
    "weather": lambda data, loaded: _merged(
        _get_validated_table(data, loaded, "weather"),
        data.refetched_weather,
        WEATHER_KEY,
    ),
}
