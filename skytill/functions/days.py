"""Helpers for sets of dates. Their cardinality is bounded by the calendar, regardless of row count."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr, lit


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}")
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def collect_distinct_dates(df: DataFrame, date_col: str = "date") -> list[dt.date]:
    """Collect a column's distinct dates to the driver as a sorted list."""
    return sorted(df.agg(collect_set(date_col)).first()[0])


def is_in_dates(date_col: str, dates: Collection[dt.date]) -> Column:
    """Check whether ``date_col`` is in ``dates``. Unlike ``isin``, this needs only one JVM call."""
    return expr(f"{date_col} IN ({_date_literals(dates)})") if dates else lit(False)


def date_array(dates: Collection[dt.date | None]) -> Column:
    """Build an ``array<date>`` literal from ``dates``."""
    return expr(f"array({_date_literals(dates)})").cast("array<date>")


def _date_literals(dates: Collection[dt.date | None]) -> str:
    return ", ".join(f"DATE '{date}'" if date else "NULL" for date in dates)
