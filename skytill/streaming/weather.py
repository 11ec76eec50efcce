"""Micro-batch handlers for weather API responses and weather files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract

from skytill.functions.days import collect_distinct_dates
from skytill.functions.parsing import parse_date
from skytill.operators.relational import union_all
from skytill.operators.weather import with_default_version, get_latest_versions
from skytill.plans.collect import combine_weather_files, upsert_weather_responses
from skytill.plans.load import load_weather
from skytill.sources.drop_folder import read_drop_folder
from skytill.sources.warehouse import Warehouse


def collect_answers(
    warehouse: Warehouse, locations: DataFrame, responses: DataFrame, tag: str
) -> list[dt.date]:
    """Upsert a batch of daily weather responses into the collector's records."""
    return upsert_weather_responses(warehouse, responses, locations, delivery=tag)


def reload_days(warehouse: Warehouse, records: DataFrame, tag: str) -> list[dt.date]:
    """Reload and return the dates affected by a batch of weather file rows.

    A file may span batches and versions may arrive out of order. The raw rows of each date's
    latest version are therefore staged, and the date is always reloaded from all of them.
    """
    versions = warehouse.weather_versions
    days = collect_distinct_dates(records, "file_date")
    versions.replace_days(
        get_latest_versions(versions.rows_so_far(days).unionByName(records)).distinct(),
        tag=tag,
    )
    load_weather(warehouse, versions.read(days), days)
    return days


def reload_city_files(
    warehouse: Warehouse, drop_folder: str, paths: DataFrame, tag: str
) -> list[dt.date]:
    """Combine and reload the per-city JSON files for every date with a new file, and return those dates.

    A batch may contain only some of a date's cities, so the date's entire directory is reread.
    """
    folder_date = parse_date(
        regexp_extract("path", r"/weather/([^/]+)/[^/]+\.json\z", 1)
    )
    days = collect_distinct_dates(paths.select(folder_date.alias("date")))
    if days:
        files = union_all(
            read_drop_folder(warehouse.spark, drop_folder, f"weather/{day}")
            for day in days
        )
        combine_weather_files(warehouse, files)
        weather_df = warehouse.daily_weather_files.read(days).withColumnRenamed(
            "date", "weather_date"
        )
        load_weather(warehouse, with_default_version(weather_df))
    return days
