"""Tests for weather revision history, implausible readings and weather-adjusted sales. All data is synthetic."""

from __future__ import annotations

import datetime as dt
import random

from skytill import schemas
from skytill.models.regression import weather_adjusted_months
from skytill.operators.plausibility import find_implausible_readings
from skytill.operators.weather import weather_revisions
from skytill.queries.audits import implausible_weather_readings
from tests.builders import timestamp_at, day, make_dataframe, reading, write_inputs
from tests.compare import assert_matches_sql, assert_rows


def test_revision_is_valid_until_later_version_changes_or_removes_it(spark):
    max_temp_by_hour = {0: 20.0, 1: 20.0, 2: 21.0, 4: 21.0}
    records = [
        reading(1, "Ash", max_temp, written=hour)
        for hour, max_temp in max_temp_by_hour.items()
    ]
    # The fourth version contains only rejected rows, and the second has conflicting records for Birch.
    records += [reading(1, None, written=3), reading(1, "Birch", None)]
    records += [reading(1, "Birch", max_temp, written=1) for max_temp in (1.0, 2.0)]
    history_df = weather_revisions(
        make_dataframe(spark, schemas.WEATHER_RECORDS, records)
    )
    assert_rows(
        history_df.select(
            "city", "revision", "temperature_max", "valid_from", "valid_to", "ended_by"
        ),
        [
            ("Ash", 1, 20.0, timestamp_at(2, 0), timestamp_at(2, 2), "changed"),
            ("Ash", 2, 21.0, timestamp_at(2, 2), timestamp_at(2, 3), "removed"),
            ("Ash", 3, 21.0, timestamp_at(2, 4), None, None),
            ("Birch", 1, None, timestamp_at(2, 0), timestamp_at(2, 1), "removed"),
        ],
    )


def test_outlier_requires_three_neighbours_and_deviation_over_fifteen_degrees(spark):
    nearby_cities = [(city, 0.1 * n, 0.0) for n, city in enumerate("ABCDE")]
    locations_df = make_dataframe(
        spark, schemas.LOCATIONS, [*nearby_cities, ("Far", 2.0, 0.0)]
    )
    max_temps_by_day = {
        1: [36.6, 20.0, 21.0, 22.0, 23.0, 90.0],
        2: [35.1, 20.1, 20.1, 20.1],
        3: [50.0, 20.0, 20.0, None],
    }
    weather_rows = [
        (day(n), city, None, max_temp)
        for n in max_temps_by_day
        for city, max_temp in zip([*"ABCDE", "Far"], max_temps_by_day[n])
    ]
    weather_rows += [
        (day(4), "Unlisted", None, 5.0, 6.0, -1.0, 24.5),
        (day(4), "A", None, 5.0, 5.0, 0.0, 24.0),
    ]
    sales_df = make_dataframe(
        spark, "date date, city string, total_sales double", [(day(1), "A", 12.5)]
    )
    assert_rows(
        find_implausible_readings(
            make_dataframe(spark, schemas.WEATHER, weather_rows), locations_df, sales_df
        ),
        [
            (day(1), "A", "unlike_neighbours", 36.6, 21.5, 12.5),
            (day(4), "Unlisted", "max_below_min", 5.0, None, 0.0),
            (day(4), "Unlisted", "negative_rain", -1.0, None, 0.0),
            (day(4), "Unlisted", "bad_hours", 24.5, None, 0.0),
        ],
    )


def test_grid_cell_prefilter_does_not_drop_outliers(spark, tmp_path):
    rng = random.Random(0)
    locations = [
        (f"City {n}", rng.gauss(0, 1) ** 3, rng.gauss(180, 0.7), "North", "QA")
        for n in range(150)
    ]
    records = [
        reading(
            n,
            city,
            rng.choice([10, 25.5, 300] if rng.random() < n / 6 else [10])
            + rng.random(),
        )
        for n in range(1, 7)
        for city, *_ in locations
    ]
    input_dir = write_inputs(tmp_path, locations=locations, weather_records=records)
    assert_matches_sql(
        implausible_weather_readings(spark, input_dir),
        input_dir,
        "implausible_weather_readings",
    )


def test_weather_driven_sales_increase_shows_no_adjusted_growth(spark):
    def make_sales_row(date, max_temp, is_rainy):
        return (
            1,
            date,
            "North",
            "Gear",
            max_temp,
            is_rainy,
            100.0 + 2 * max_temp + 30 * is_rainy + 10 * (date.weekday() >= 5),
        )

    # Each month has a Monday, a Tuesday and a Saturday; the baseline is 20 degrees with rain on half of the days.
    april_rows = [
        make_sales_row(day(1), 10.0, False),
        make_sales_row(day(2), 20.0, False),
        make_sales_row(day(6), 15.0, True),
    ]
    may_rows = [
        make_sales_row(day(36), 20.0, True),
        make_sales_row(day(37), 30.0, True),
        make_sales_row(day(41), 25.0, False),
    ]
    missing_weather_rows = [
        (1, dt.date(2024, 7, 31), "North", category, None, None, 5.0)
        for category in ("Gear", None)
    ]
    base_schema = "store_id long, date date, region string, category string, temperature_max double, is_rainy boolean"
    assert_rows(
        weather_adjusted_months(
            make_dataframe(
                spark,
                f"{base_schema}, total_sales double",
                april_rows + may_rows + missing_weather_rows,
            )
        ),
        [
            (1, "2024-04", 3, 430.0, 475.0, None, None),
            (1, "2024-05", 3, 520.0, 475.0, 520 / 430, 1.0),
            (1, "2024-07", 1, 10.0, 10.0, None, None),
        ],
    )
