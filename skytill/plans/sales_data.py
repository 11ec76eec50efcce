"""Validated tables and their rollups as lazy DataFrames over the raw inputs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from skytill import schemas
from skytill.operators import collection, fact
from skytill.operators.dimensions import validate_products, validate_stores
from skytill.operators.tiles import TILE
from skytill.operators.transactions import LineCheck
from skytill.operators.weather import check_weather
from skytill.sources.inputs import RawInputs


class SalesData:
    """Expose the daily load's tables as DataFrames without writing them to the warehouse.

    Each rollup aggregates transactions directly to its own grain, so store-level queries
    avoid the cost of building the product-grain fact table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, only_products: Column | None = None
    ):
        """``only_products`` is an optional product filter, applied before invoice lines are shuffled.

        Filtering early is safe because lines are never merged or deduplicated across products.
        """
        self.inputs = RawInputs(spark, folder)
        self._only_products = only_products

    @cached_property
    def stores(self) -> DataFrame:
        """Validated stores, one row per store."""
        return validate_stores(self.inputs.raw_stores).accepted.select(
            *schemas.STORES.names
        )

    @cached_property
    def products(self) -> DataFrame:
        """Validated products, one row per product."""
        products = validate_products(self.inputs.raw_products).accepted.select(
            *schemas.PRODUCTS.names
        )
        return (
            products
            if self._only_products is None
            else products.filter(self._only_products)
        )

    @cached_property
    def weather(self) -> DataFrame:
        """Validated weather, one row per date and city."""
        return check_weather(self.inputs.weather_records).accepted.select(
            *schemas.WEATHER.names
        )

    @cached_property
    def refetched_weather(self) -> DataFrame:
        """Weather from the latest valid landed API response for each date and city."""
        validated_df = collection.validate_responses(
            self.inputs.weather_responses, self.inputs.locations
        )
        return collection.get_latest_records(
            collection.get_valid_records(validated_df)
        ).select(*schemas.WEATHER.names)

    @cached_property
    def lines(self) -> LineCheck:
        """Invoice line validation results, with accepted and rejected rows."""
        return LineCheck(self.inputs.invoice_lines, self.stores, self.products)

    @cached_property
    def transactions(self) -> DataFrame:
        """Deduplicated transactions, one row per invoice and product."""
        return self.lines.transactions

    @cached_property
    def located_transactions(self) -> DataFrame:
        """Transactions enriched with store attributes and weather, with the amount renamed to ``total_sales``."""
        sales = self.transactions.withColumnRenamed("total_amount", "total_sales")
        return fact.with_store_and_weather(
            sales, self.stores, self.weather, ["transaction_id", "product_id"]
        )

    @cached_property
    def fact(self) -> DataFrame:
        """Sales fact table, one row per date, store and product."""
        return self.fact_to_store.drop(TILE)

    @cached_property
    def fact_to_store(self) -> DataFrame:
        """Fact rows including the tile column, if present, to avoid another shuffle on write."""
        return fact.sales_fact(
            self.transactions,
            self.stores,
            self.products,
            self.weather,
            self.lines.sample,
        )

    @cached_property
    def unnamed_fact(self) -> DataFrame:
        """Fact rows without the product dimension join."""
        return fact.unnamed_fact(
            self.transactions, self.stores, self.weather, self.lines.sample
        )

    @cached_property
    def store_days(self) -> DataFrame:
        """Sales aggregated by store and date."""
        return fact.store_days(self.transactions, self.stores, self.weather)

    @cached_property
    def city_days(self) -> DataFrame:
        """Sales aggregated by city and date."""
        return fact.city_days(self.transactions, self.stores)

    @cached_property
    def category_days(self) -> DataFrame:
        """Sales aggregated by store, date and category."""
        return fact.category_days(
            self.transactions, self.stores, self.products, self.weather
        )

    @cached_property
    def product_days(self) -> DataFrame:
        """Sales aggregated by product, date and weather conditions."""
        return fact.product_days(self.unnamed_fact, self.products, self.lines.sample)
