"""Tests for raw input validation and rejection reasons."""

from __future__ import annotations

import math

import pytest

from skytill import schemas
from skytill.operators.dimensions import validate_products, validate_stores
from skytill.operators.transactions import (
    LineCheck,
    find_dropped_duplicates,
    to_transactions,
)
from skytill.operators.weather import check_weather
from tests.builders import timestamp_at, day, make_dataframe, line, reading
from tests.compare import assert_rows, collect_rows


def test_store_validation_deduplicates_and_rejects_invalid_rows(spark):
    raw_rows = [
        (1, "😀" * 100, " ash ", "NA", "", "007"),
        (1, "😀" * 100, " ash ", "NA", None, "007"),
        (2, "Two"),
        (2, "x" * 101),
        (3, "Three", None, None, None, "9" * 21),
        (None, "Nameless"),
        (None, "Nameless"),
        (2**40,),
    ]
    check = validate_stores(make_dataframe(spark, schemas.RAW_STORES, raw_rows))
    assert_rows(
        check.accepted,
        [
            (1, "😀" * 100, " ash ", "NA", None, "007"),
            (2**40, None, None, None, None, None),
        ],
    )
    reasons = [
        (2, "conflicting_key"),
        (2, "conflicting_key"),
        (3, "too_long"),
        (None, "missing_key"),
    ]
    assert_rows(check.refused.select("store_id", "reason"), reasons)


def test_sensitivity_defaults_only_when_column_is_missing(spark):
    duplicate_rows = [
        (1, "Fan", "Home", math.nan, "", "High"),
        (1, "Fan", "Home", None, None, "High"),
    ]
    raw_df = make_dataframe(spark, schemas.RAW_PRODUCTS, duplicate_rows)
    assert_rows(
        validate_products(raw_df).accepted, [(1, "Fan", "Home", None, None, "High")]
    )
    assert_rows(
        validate_products(raw_df.drop("rainfall_sensitivity")).accepted,
        [(1, "Fan", "Home", None, None, "medium")],
    )


def test_weather_validation_uses_only_latest_file(spark):
    raw_rows = [
        reading(1, "Only in the old file"),
        reading(1, "Repeated", math.inf, written=5),
        reading(1, "Repeated", math.nan, written=5),
        reading(1, "Disputed", 20.0, written=5),
        reading(1, "Disputed", 21.0, written=5),
        reading(1, "Stray", 101.0, written=5),
        reading(1, "Stray", 9.0, written=5, claimed=day(2)),
        reading(1, "", written=5),
        reading(1, "Wordy", written=5, region="r" * 51),
    ]
    check = check_weather(make_dataframe(spark, schemas.WEATHER_RECORDS, raw_rows))
    assert collect_rows(check.accepted, "city", "temperature_max") == [
        ("Repeated", None),
        ("Stray", 101.0),
    ]
    reasons = [("Stray", "wrong_day"), (None, "missing_key"), ("Wordy", "too_long")]
    reasons += [("Disputed", "conflicting_key")] * 2
    assert_rows(check.refused.select("city", "reason"), reasons)


@pytest.fixture
def check_lines(spark):
    stores = make_dataframe(spark, schemas.STORES, [(1,), (2,)])
    products = make_dataframe(spark, schemas.PRODUCTS, [(10,), (11,)])
    return lambda lines: LineCheck(
        make_dataframe(spark, schemas.INVOICE_LINES, lines), stores, products
    )


def test_rejected_line_reports_first_failing_rule(check_lines):
    cases = [
        (line("", timestamp_at(1)), "missing_key"),
        (line("A", "", store=99), "missing_key"),
        (line("A", timestamp_at(1), customer=None), "missing_key"),
        (line("x" * 101, "n/a"), "too_long"),
        (line("A", "2024-02-30 10:00:00", store=99), "bad_time"),
        (line("A", timestamp_at(1), store=99, product=99), "unknown_store"),
        (line("A", timestamp_at(1), product=99), "unknown_product"),
        (line("A", timestamp_at(1), product=99), "unknown_product"),
    ]
    check = check_lines(
        [row for row, _ in cases]
        + [line("x" * 100, timestamp_at(1), quantity=None, total=None)]
    )
    assert_rows(check.refused, [(*row, reason) for row, reason in cases])
    assert collect_rows(
        to_transactions(check.accepted), "quantity", "total_amount"
    ) == [(0, 0.0)]


def test_deduplication_keeps_earliest_sale_and_reports_dropped_duplicates(
    check_lines, cluster_sized
):
    accepted = check_lines(
        [
            line("A", timestamp_at(1, 8), store=99, total="1"),
            line("A", timestamp_at(1, 9), store=2, customer=1, total="2"),
            line("A", timestamp_at(1, 9), store=1, customer=7, total="0.10"),
            line("A", timestamp_at(1, 9), store=1, customer=7, total="0.10"),
            line(
                "A", timestamp_at(1, 9), store=1, customer=7, total="0.10", quantity=-3
            ),
            line("A", timestamp_at(1, 9), store=1, customer=8, total="4"),
            line("A", timestamp_at(2), total="8"),
            line("A", timestamp_at(2), total="8"),
            line("A", timestamp_at(2), product=11, total="32"),
        ]
    ).accepted
    expected = [("A", day(1), 1, 10, -1, 0.3, 7), ("A", day(2), 1, 11, 1, 32.0, 100)]
    assert_rows(to_transactions(accepted).drop("sold_at"), expected)
    dropped = find_dropped_duplicates(accepted).select(
        "position", "line_count", "total_amount", "kept_sold_at"
    )
    assert_rows(
        dropped,
        [
            (2, 1, 4.0, timestamp_at(1, 9)),
            (3, 1, 2.0, timestamp_at(1, 9)),
            (4, 2, 16.0, timestamp_at(1, 9)),
        ],
    )
