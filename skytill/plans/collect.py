"""Weather ingestion: fetch API responses, upsert one record per city and day, and write combined daily files."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Collection
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, when, xxhash64
from pyspark.sql.types import StructType

from skytill import schemas
from skytill.functions.days import is_in_dates, date_range, collect_distinct_dates
from skytill.operators import collection
from skytill.operators.forecasts import extract_forecast_urls
from skytill.operators.relational import union_all
from skytill.plans.journal import resumable_run
from skytill.session import scratch_table, run_concurrently
from skytill.sources.drop_folder import parse_weather_file_records
from skytill.sources.exports import DayPartitionedFiles
from skytill.sources.http import BulkTransport, FetchPolicy, Transport, fetch
from skytill.sources.warehouse import Warehouse

RESPONSE_TABLES = {
    "weather_responses": schemas.WEATHER_RESPONSES,
    "alert_responses": schemas.ALERT_RESPONSES,
    "point_responses": schemas.POINT_RESPONSES,
    "forecast_responses": schemas.FORECAST_RESPONSES,
}


@dataclass(frozen=True)
class WeatherServices:
    """Endpoints and request settings for the daily weather API and the alerts and forecasts API."""

    daily_url: str
    outlook_url: str
    transport: Transport
    zone: str = collection.DEFAULT_TIMEZONE
    policy: FetchPolicy = FetchPolicy()


@dataclass(frozen=True)
class DailyService:
    """Endpoint, transport and retry settings for the daily weather API."""

    url: str
    transport: BulkTransport
    zone: str = collection.DEFAULT_TIMEZONE
    attempts: int = 4
    wait_seconds: float = 300.0


def response_table(landing: Warehouse, name: str) -> DayPartitionedFiles:
    """Return one of the ``RESPONSE_TABLES``, laid out so that ``RawInputs`` can read the landing folder."""
    metadata_schema = schemas.schema(
        url=schemas.TEXT, attempt=schemas.INT, error=schemas.TEXT, run_date=schemas.DATE
    )
    fields = {
        field.name: field
        for field in schemas.schema(RESPONSE_TABLES[name], metadata_schema)
    }
    return DayPartitionedFiles(
        landing.spark,
        landing.root,
        f"{name}.parquet",
        StructType(list(fields.values())),
        "run_date",
    )


def fetch_payloads(
    locations: DataFrame,
    landing: Warehouse,
    services: WeatherServices,
    run_date: dt.date,
    since: dt.date | None = None,
) -> None:
    """Fetch daily weather from ``since`` to ``run_date``, and current alerts and forecasts.

    Every attempt is written to the landing zone with its status and body. A rerun for the same
    date overwrites that run's responses, and a resumed run skips the response types already written.
    """

    def fetch_and_write(table_name: str, requests: DataFrame) -> None:
        table = response_table(landing, table_name)
        next_id = (table.read().agg(F.max("response_id")).first()[0] or 0) + 1
        responses = fetch(requests, services.transport, services.policy)
        metadata_cols = {
            "response_id": monotonically_increasing_id() + next_id,
            "run_date": lit(run_date),
        }
        # Each task writes its responses in the stage that fetches them, so losing an
        # executor retries only its own requests, and only one copy of the responses is kept.
        with scratch_table(responses.withColumns(metadata_cols)) as staged:
            table.replace_days(staged)

    def build_forecast_requests() -> DataFrame:
        forecast_urls = extract_forecast_urls(
            response_table(landing, "point_responses").read([run_date])
        )
        return (
            forecast_urls.select(col("forecast_url").alias("url")).dropna().distinct()
        )

    days = date_range(since or run_date, run_date)
    daily_requests = collection.build_weather_requests(
        locations, days, services.daily_url, services.zone
    )
    with resumable_run(landing, f"fetch-{run_date}") as journal:
        journal.run(
            weather=lambda: fetch_and_write(
                "weather_responses",
                daily_requests.withColumnRenamed("date", "request_date"),
            )
        )
        journal.run(
            alerts=lambda: fetch_and_write(
                "alert_responses",
                collection.build_alert_requests(locations, services.outlook_url),
            )
        )
        journal.run(
            points=lambda: fetch_and_write(
                "point_responses",
                collection.build_point_requests(locations, services.outlook_url),
            )
        )
        journal.run(
            forecasts=lambda: fetch_and_write(
                "forecast_responses", build_forecast_requests()
            )
        )


def read_landed_responses(landing: Warehouse) -> DataFrame:
    """Union all response tables in the landing zone, adding a ``kind`` column for the response type."""
    common_cols = ["response_id", "url", "attempt", "http_status", "body", "error"]
    return union_all(
        response_table(landing, name)
        .read()
        .select(lit(name.removesuffix("_responses")).alias("kind"), *common_cols)
        for name in RESPONSE_TABLES
    )


def fetch_daily_weather(
    warehouse: Warehouse,
    locations: DataFrame,
    days: Collection[dt.date],
    service: DailyService,
) -> None:
    """Fetch weather for each location and day, and overwrite those days' attempts in the warehouse.

    Requests that time out or return an invalid body are retried as a batch, so no task has to
    sleep. Responses with a non-200 status are not retried.
    """
    requests = collection.build_weather_requests(
        locations, days, service.url, service.zone
    )
    pending = requests.select("city", col("date").alias("request_date"), "url")
    staged_batches = []
    with ExitStack() as stack:
        for attempt in range(1, service.attempts + 1):
            if staged_batches:
                time.sleep(service.wait_seconds)
            metadata_cols = {
                "attempt": lit(attempt),
                "response_id": xxhash64("city", "request_date", lit(attempt)),
                "fetched_at": lit(dt.datetime.now(dt.timezone.utc).isoformat()).cast(
                    "timestamp_ntz"
                ),
            }
            responses = service.transport(pending, attempt).withColumns(metadata_cols)
            staged_batches.append(stack.enter_context(scratch_table(responses)))
            validated = collection.validate_responses(staged_batches[-1], locations)
            pending = validated.filter("reason IN ('no_answer', 'bad_body')").select(
                *pending.columns
            )
            if pending.isEmpty():
                break
        warehouse.weather_attempts.replace_days(union_all(staged_batches), days)


def upsert_weather_responses(
    warehouse: Warehouse, responses: DataFrame, locations: DataFrame, delivery: str
) -> list[dt.date]:
    """Upsert daily weather responses into the stored records and return the affected dates.

    The most recently fetched valid response is kept regardless of arrival order, so the upsert
    is idempotent. Invalid responses are quarantined under ``delivery``.
    """
    table = warehouse.collected_weather
    is_invalid = col("reason").isNotNull()
    parsed = collection.validate_responses(responses, locations).withColumn(
        "body", when(is_invalid, col("body"))
    )
    with scratch_table(parsed) as validated:
        updates = collection.get_valid_records(validated)
        days = collect_distinct_dates(updates)
        rejected = validated.filter(is_invalid).select(*responses.columns, "reason")
        run_concurrently(
            warehouse.spark,
            lambda: table.replace_days(
                collection.get_latest_records(
                    table.rows_so_far(days).unionByName(updates)
                )
            ),
            lambda: warehouse.quarantine("weather_responses", rejected, delivery),
        )
    return days


def collect_weather(
    warehouse: Warehouse,
    responses: DataFrame,
    locations: DataFrame,
    days: Collection[dt.date] | None = None,
) -> list[dt.date]:
    """Upsert responses for ``days`` (default: all), rebuild daily files for dates with valid ones, and return those dates."""
    if days is not None:
        responses = responses.filter(is_in_dates("request_date", days))
    affected_days = upsert_weather_responses(
        warehouse, responses, locations, date_range_name(days)
    )
    warehouse.daily_weather_files.replace_days(
        warehouse.collected_weather.read(affected_days)
    )
    return affected_days


def date_range_name(days: Collection[dt.date] | None) -> str:
    """Return a run label: ``<first>_<last>``, ``all`` if ``days`` is ``None``, or ``none`` if it is empty."""
    if days is None:
        return "all"
    return f"{min(days)}_{max(days)}" if days else "none"


def combine_weather_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Overwrite the daily CSV for each day that has readable per-city JSON files, and return the rows written."""
    records = parse_weather_file_records(files)
    combined = records.filter("readable").select(*schemas.DAILY_WEATHER_FILES.names)
    unreadable = records.filter(~col("readable"))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.daily_weather_files.replace_days(combined),
        lambda: warehouse.unreadable_weather_files.replace_days(
            unreadable, collect_distinct_dates(records, "file_date")
        ),
    )
    return combined
