"""Builders for small test inputs. All names, sales and weather data are synthetic."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from skytill import schemas

COOL = "Cool (< 25°C)"
MODERATE = "Moderate (25-30°C)"
HOT = "Hot (> 30°C)"
INPUTS = (
    "locations raw_stores raw_products invoice_lines weather_records weather_responses "
    "alert_responses point_responses forecast_responses landed_files store_periods"
).split()


def day(number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Monday, 1 April 2024."""
    return dt.date(2024, 4, 1) + dt.timedelta(days=number - 1)


def timestamp_at(number: int, hour: int = 0) -> dt.datetime:
    return dt.datetime.combine(day(number), dt.time(hour))


def arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    """Build an Arrow table from mappings or tuples, filling missing fields with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable
) -> DataFrame:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables: Iterable) -> str:
    """Write all raw input tables as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUTS:
        pq.write_table(
            arrow_table(getattr(schemas, name.upper()), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def line(
    invoice_id, sold_at, store=1, product=10, quantity=1, total="10", customer=100
) -> tuple:
    amount = None if total is None else Decimal(total)
    return (
        invoice_id,
        None if sold_at is None else str(sold_at),
        store,
        product,
        quantity,
        amount,
        customer,
    )


def reading(
    number, city, high=20.0, rain=0.0, written=0, region="North", claimed=None
) -> tuple:
    """Build a weather file row whose version timestamp is ``written`` hours after the end of the day."""
    return (
        day(number),
        timestamp_at(number + 1, written),
        claimed or day(number),
        city,
        region,
        high,
        10.0,
        rain,
        0.0,
    )


def daily_body(high=20.0, rain=0.0) -> str:
    metrics = {
        "temperature_2m_max": [high],
        "temperature_2m_min": [10],
        "rain_sum": [rain],
        "precipitation_hours": [0],
    }
    return json.dumps({"daily": metrics})


def alerts_body(*alerts: dict) -> str:
    return json.dumps({"features": [{"properties": alert} for alert in alerts]})


def store_day(
    store, number, sales, rainy=False, high=20.0, region="North", size="Small", units=1
) -> tuple:
    """Build a row matching ``schemas.STORE_DAYS``."""
    return (
        store,
        f"City {store}",
        region,
        size,
        day(number),
        rainy,
        high,
        float(sales),
        units,
    )


# Two days of data for a five-store chain, small enough to compute every expected result by hand.
TINY_CHAIN_INPUTS = {
    "locations": [
        ("Ash Ford", 21.0, 105.0, "North", "QA"),
        ("Birch Bay", 21.0, 105.3, "North", "QA"),
        ("Cedar", 10.0, 105.0, "South", "QB"),
        ("Dún Eo", 16.0, 107.0, "Central", "QB"),
    ],
    "raw_stores": [
        (1, "One", "Ash Ford", "North", "Small", "00100"),
        (2, "Two", "Birch Bay", "North", "Large", "200"),
        (3, "Three", "Cedar", "South", "Large", "300"),
        (4, "Four", "Dún Eo", "Central", "Small", "400"),
        (5, "Five", "Nowhere", "West", "Medium", "500"),
    ],
    "raw_products": [
        (10, "Umbrella", "Gear", 4.0, "medium", "High"),
        (11, "Fan", "Home", 20.0, "High", "medium"),
        (12, "Cap", "Gear", 5.0, "high", "high"),
    ],
    "weather_records": [
        reading(1, "Ash Ford", 25.0, 0.0),
        reading(2, "Ash Ford", 31.0, 4.0),
        reading(1, "Birch Bay", 30.0, 0.0),
        reading(2, "Birch Bay", 0.0, 0.0),
        reading(1, "Cedar", 33.0, 0.0, region="South"),
        reading(2, "Cedar", None, 2.0, region="South"),
        reading(1, "Dún Eo", 28.0, float("nan"), region="Central"),
    ],
    "invoice_lines": [
        line("I1", timestamp_at(1, 9), 1, 10, 1, "10", 100),
        line("I1", timestamp_at(1, 9), 1, 10, 1, "10", 100),
        line("I1", timestamp_at(1, 17), 1, 10, 9, "90", 100),
        line("I2", timestamp_at(2, 10), 1, 10, 5, "50", 101),
        line("I3", timestamp_at(1, 10), 1, 11, 1, "40", 101),
        line("I4", timestamp_at(2, 11), 1, 11, 3, "120", 102),
        line("I5", timestamp_at(1, 12), 2, 11, 2, "80", 102),
        line("I6", timestamp_at(2, 12), 2, 12, 1, "40", 103),
        line("I7", timestamp_at(1, 8), 3, 12, 2, "30", 103),
        line("I8", timestamp_at(2, 8), 3, 11, 1, "30", 104),
        line("I9", timestamp_at(1, 8), 4, 10, 2, "20", 104),
        line("I10", timestamp_at(1, 8), 5, 12, 1, "15", 105),
        line("I11", timestamp_at(1, 8), 1, 10, 1, "10", None),
        line("I12", timestamp_at(1, 8), 99, 10, 1, "10", 106),
    ],
    "weather_responses": [
        (1, "Ash Ford", day(2), timestamp_at(3, 1), 200, daily_body(31.0, 4.0)),
        (2, "Birch Bay", day(2), timestamp_at(3, 1), 200, daily_body(18.0, 1.5)),
        (3, "Cedar", day(2), timestamp_at(3, 1), 503, daily_body()),
    ],
}
