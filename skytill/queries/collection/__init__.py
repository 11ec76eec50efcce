"""Daily weather ingestion queries: request planning, API responses and missing data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skytill import schemas
from skytill.functions.days import date_range, collect_distinct_dates
from skytill.operators import collection
from skytill.plans import collect
from skytill.queries import EXAMPLE_DAILY_URL, create_replay_service
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse


def weather_request_plan(
    spark: SparkSession,
    folder: str,
    start_date: dt.date = dt.date(2024, 1, 1),
    end_date: dt.date = dt.date(2024, 6, 30),
    base_url: str = EXAMPLE_DAILY_URL,
    timezone: str = collection.DEFAULT_TIMEZONE,
) -> DataFrame:
    """Build the requests for a backfill, one per location and date, without sending them."""
    return collection.build_weather_requests(
        RawInputs(spark, folder).locations,
        date_range(start_date, end_date),
        base_url,
        timezone,
    )


def fetch_and_collect_weather(
    spark: SparkSession,
    folder: str,
    service: collect.DailyService | None = None,
    days: Collection[dt.date] | None = None,
) -> DataFrame:
    """Fetch daily weather per city and return each request's outcome with the stored measurements.

    By default, replays the landed responses for all available dates.
    """
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    days = (
        collect_distinct_dates(inputs.weather_responses, "request_date")
        if days is None
        else days
    )
    collect.fetch_daily_weather(
        warehouse,
        inputs.locations,
        days,
        service or create_replay_service(inputs, days),
    )
    attempts = warehouse.weather_attempts.read()
    collect.collect_weather(warehouse, attempts, inputs.locations)
    return collection.request_outcomes(
        collection.validate_responses(attempts, inputs.locations)
    )


def collect_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the weather from the latest valid response for each city and date."""
    inputs = RawInputs(spark, folder)
    warehouse = Warehouse.scratch(spark)
    collect.collect_weather(warehouse, inputs.weather_responses, inputs.locations)
    return warehouse.collected_weather.read().select(*schemas.WEATHER.names)


def combine_daily_weather_files(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each date's per-city JSON files into a daily CSV and return the combined rows."""
    return collect.combine_weather_files(
        Warehouse.scratch(spark), RawInputs(spark, folder).landed_files("weather")
    )


def fetch_health_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily request outcomes and the number of cities with missing weather."""
    inputs = RawInputs(spark, folder)
    validated_df = collection.validate_responses(
        inputs.weather_responses, inputs.locations
    )
    return collection.fetch_health(validated_df, inputs.locations)
