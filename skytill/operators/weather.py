"""Validation and deduplication of daily weather files into one row per city and day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, lit, max_by, struct, when

from skytill import schemas
from skytill.operators.checks import (
    UniqueKeyValidator,
    too_long,
    is_corrupt_record,
    with_finite_numbers,
    with_missing_as_null,
)
from skytill.operators.relational import join_lookup

WEATHER_KEY = ["date", "city"]
# Maximum string length per column, in code points.
WEATHER_LIMITS = {"city": 100, "region": 50}
# Placeholder row used until the first weather file arrives.
PLACEHOLDER = {
    "city": "Unknown",
    "region": "Unknown",
    "temperature_max": 25.0,
    "temperature_min": 15.0,
    "rain_sum": 0.0,
    "precipitation_hours": 0.0,
}


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the rows of each day's most recently written file."""
    latest_versions = records.groupBy("file_date").agg(
        F.max("written_at").alias("written_at")
    )
    # Safe to broadcast: one row per calendar day, regardless of the number of cities.
    return records.join(
        broadcast(latest_versions), ["file_date", "written_at"], "left_semi"
    )


def with_default_version(records: DataFrame) -> DataFrame:
    """Add a default ``written_at`` to unversioned records, which have one file per ``file_date``."""
    return records.withColumn("written_at", col("file_date").cast("timestamp_ntz"))


def check_weather(records: DataFrame) -> UniqueKeyValidator:
    """Validate each day's latest file. ``date`` is the file date and ``weather_date`` is the date in the row."""
    return _check_rows(get_latest_versions(records).drop("written_at"), WEATHER_KEY)


def weather_revisions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 weather history per city and day, with each revision's validity period and end reason.

    Each version of a day's file is validated independently. Consecutive versions with identical values form one revision.
    """
    # Each window partition holds only one row per version of a single day.
    day_window, city_window = (
        Window.partitionBy(*keys).orderBy("written_at")
        for keys in (["date"], WEATHER_KEY)
    )
    versions = records.select(col("file_date").alias("date"), "written_at").distinct()
    versions = versions.withColumn("replaced_at", lead("written_at").over(day_window))
    valid_records = _check_rows(records, [*WEATHER_KEY, "written_at"]).accepted
    snapshots = join_lookup(
        valid_records, versions, ["date", "written_at"], spread_by=["city"]
    )

    value_cols = ["region", *schemas.MEASURES]
    replaced_at = col("replaced_at")
    in_prev_version = lag(replaced_at).over(city_window).eqNullSafe(col("written_at"))
    is_new = ~(
        in_prev_version
        & lag(struct(*value_cols)).over(city_window).eqNullSafe(struct(*value_cols))
    )
    in_next_version = lead("written_at").over(city_window) == replaced_at
    end_reason = when(in_next_version, "changed").when(
        replaced_at.isNotNull(), "removed"
    )
    snapshots = snapshots.withColumns(
        {"is_new": is_new.cast("int"), "fate": end_reason}
    )
    revisions = snapshots.withColumn(
        "revision", F.sum("is_new").over(city_window).cast("int")
    )
    return revisions.groupBy(*WEATHER_KEY, "revision", *value_cols).agg(
        F.min("written_at").alias("valid_from"),
        max_by(replaced_at, "written_at").alias("valid_to"),
        max_by("fate", "written_at").alias("ended_by"),
    )


def _check_rows(records: DataFrame, keys: Sequence[str]) -> UniqueKeyValidator:
    normalized = with_finite_numbers(with_missing_as_null(records), schemas.MEASURES)
    return UniqueKeyValidator(
        normalized.withColumnRenamed("file_date", "date"),
        keys=keys,
        before={
            "unreadable_field": is_corrupt_record(records),
            "wrong_day": ~col("weather_date").eqNullSafe(col("date")),
            "missing_key": col("city").isNull(),
            "too_long": too_long(WEATHER_LIMITS),
        },
        after={},
    )


def placeholder_weather(spark: SparkSession, day: dt.date) -> DataFrame:
    """Return a single placeholder row so the fact table can be built before any weather is collected."""
    return spark.range(1).select(
        *[
            lit(value).alias(name)
            for name, value in {"date": day, **PLACEHOLDER}.items()
        ]
    )
