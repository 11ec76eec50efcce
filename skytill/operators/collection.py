"""Build weather API requests and parse their responses into city-day records."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    format_string,
    get,
    lit,
    size,
    when,
)

from skytill import schemas
from skytill.functions.days import date_array
from skytill.functions.json_values import parse_json_document
from skytill.functions.text import format_template, slugify
from skytill.operators.checks import any_of, first_rejection_reason
from skytill.operators.relational import join_lookup, last_per_key

# Maps each measure to the name of its array in a daily weather response.
DAILY_ARRAYS = {
    "temperature_max": "temperature_2m_max",
    "temperature_min": "temperature_2m_min",
    "rain_sum": "rain_sum",
    "precipitation_hours": "precipitation_hours",
}
# Time zone that defines the retail chain's day boundaries.
DEFAULT_TIMEZONE = "Asia/Ho_Chi_Minh"
# URL templates for the weather APIs.
DAILY_URL = (
    "{base}?latitude={latitude}&longitude={longitude}&daily={arrays}"
    "&timezone={zone}&start_date={date}&end_date={date}"
)
ALERTS_URL = "{base}/alerts/active/area/{state_code}"
POINT_URL = "{base}/points/{latitude},{longitude}"

_DAILY_BODY_SCHEMA = "daily: struct<{}>".format(
    ", ".join(f"{name}: array<double>" for name in DAILY_ARRAYS.values())
)


def build_weather_requests(
    locations: DataFrame,
    dates: Collection[dt.date],
    base_url: str,
    timezone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Build one daily weather request per location and date."""
    constants = {
        "base": lit(base_url),
        "arrays": lit(",".join(DAILY_ARRAYS.values())),
        "zone": lit(timezone),
    }
    # Each location explodes into many rows, so repartition across all cores first, even for a small input.
    return (
        locations.repartition(
            locations.sparkSession.sparkContext.defaultParallelism, "city"
        )
        .withColumns({"city_slug": slugify("city"), **_format_coordinates()})
        .withColumn("date", explode(date_array(dates)))
        .select(
            "city",
            "date",
            "city_slug",
            format_template(DAILY_URL, **constants).alias("url"),
        )
    )


def build_alert_requests(locations: DataFrame, base_url: str) -> DataFrame:
    """Build one alerts request per distinct state in ``locations``."""
    return (
        locations.select("state_code")
        .distinct()
        .withColumn("url", format_template(ALERTS_URL, base=lit(base_url)))
    )


def build_point_requests(locations: DataFrame, base_url: str) -> DataFrame:
    """Build one request per distinct coordinate to look up its forecast URL."""
    points = locations.select("latitude", "longitude").distinct()
    return points.withColumn(
        "url", format_template(POINT_URL, base=lit(base_url), **_format_coordinates())
    )


def _format_coordinates() -> dict[str, Column]:
    return {name: format_string("%.4f", name) for name in ("latitude", "longitude")}


def validate_responses(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the region, parsed measures and rejection ``reason`` (null if valid) to each daily weather response."""
    cities = locations.select("city", "region", lit(True).alias("_listed"))
    body = when(col("http_status") == 200, col("body"))
    parsed = responses.withColumn(
        "_body", parse_json_document(body, _DAILY_BODY_SCHEMA)
    )
    arrays = {
        measure: col(f"_body.daily.{name}") for measure, name in DAILY_ARRAYS.items()
    }
    reason = first_rejection_reason(
        {
            "unlisted_city": col("_listed").isNull(),
            "no_answer": col("http_status").isNull(),
            "http_error": col("http_status") != 200,
            "bad_body": any_of(
                values.isNull() | (size(values) == 0) for values in arrays.values()
            ),
        }
    )
    return join_lookup(
        parsed, cities, ["city"], "left", spread_by=["response_id"]
    ).select(
        *responses.columns,
        "region",
        *[get(values, 0).alias(measure) for measure, values in arrays.items()],
        reason.alias("reason"),
    )


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return valid responses in the collected weather schema, without deduplicating by city and date."""
    derived_cols = {
        "file_date": col("request_date"),
        "date": col("request_date"),
        "city_slug": slugify("city"),
    }
    return (
        validated_df.filter(col("reason").isNull())
        .withColumns(derived_cols)
        .select(*schemas.COLLECTED_WEATHER.names)
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the most recently fetched record for each city and date."""
    return last_per_key(records, ["date", "city"], ["fetched_at", "response_id"])


def request_outcomes(validated_df: DataFrame) -> DataFrame:
    """Classify each request by its final attempt as ``collected``, ``http_error`` or ``gave_up``."""
    is_collected = col("reason").isNull()
    outcome = (
        when(is_collected, "collected")
        .when(col("reason") == "http_error", "http_error")
        .otherwise("gave_up")
    )
    return last_per_key(validated_df, ["request_date", "city"], ["attempt"]).select(
        col("request_date").alias("date"),
        "city",
        "region",
        outcome.alias("outcome"),
        col("attempt").alias("attempts"),
        "http_status",
        *[
            when(is_collected, col(measure)).alias(measure)
            for measure in schemas.MEASURES
        ],
    )


def fetch_health(validated_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Count response outcomes and collected and missing cities per request date, for cities in ``locations``."""
    outcomes = {
        "no_answer": "no_answer",
        "http_errors": "http_error",
        "bad_bodies": "bad_body",
        "usable": None,
    }
    per_city = (
        validated_df.filter(~col("reason").eqNullSafe("unlisted_city"))
        .groupBy("request_date", "city")
        .agg(
            count("*").alias("responses"),
            *[
                count_if(col("reason").eqNullSafe(reason)).alias(name)
                for name, reason in outcomes.items()
            ],
        )
    )
    per_day = per_city.groupBy("request_date").agg(
        *[F.sum(name).alias(name) for name in ("responses", *outcomes)],
        count_if(col("usable") > 0).alias("cities_collected"),
    )
    return per_day.withColumn(
        "cities_missing", locations.agg(count("*")).scalar() - col("cities_collected")
    )
