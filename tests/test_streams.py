"""Streaming tests for out-of-order data and restarts after a batch is processed but before it is committed."""

from __future__ import annotations

import datetime as dt
import json
import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skytill import cli, schemas
from skytill.plans.load import load_dimensions, load_weather
from skytill.sources.inputs import RawInputs
from skytill.streaming import alerts, sales, weather
from skytill.streaming.arrivals import read_file_stream, process_available
from tests.builders import (
    alerts_body,
    arrow_table,
    timestamp_at,
    daily_body,
    day,
    make_dataframe,
    line,
    reading,
)
from tests.compare import assert_rows, data_files, collect_rows, table_files


@pytest.fixture
def arriving(spark, tmp_path):
    """Return a factory that writes batches of an input to Parquet and streams them in order."""

    def make_stream(name, *batches):
        input_dir = tmp_path / f"{name}.parquet"
        schema = getattr(schemas, name.upper())
        input_dir.mkdir(exist_ok=True)
        for file_index, rows in enumerate(batches, len(os.listdir(input_dir))):
            pq.write_table(
                arrow_table(schema, rows), input_dir / f"{file_index}.parquet"
            )
            os.utime(input_dir / f"{file_index}.parquet", (1e9 + file_index,) * 2)
        return read_file_stream(spark, str(input_dir), schema, files_per_batch=1)

    return make_stream


def run_with_restart(stream, batch_handler, warehouse, fail_after=2):
    batch_tags = []

    def process_and_fail_once(batch_df, tag):
        batch_handler(batch_df, tag)
        batch_tags.append(tag)
        if len(batch_tags) == fail_after:
            raise OSError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        process_available(stream, process_and_fail_once, warehouse.checkpoint("test"))
    process_available(stream, process_and_fail_once, warehouse.checkpoint("test"))
    assert batch_tags[fail_after - 1] == batch_tags[fail_after]


def test_stale_or_failed_response_does_not_overwrite_record(
    spark, tiny_chain, warehouse, arriving
):
    stream = arriving(
        "weather_responses",
        [
            (
                2,
                "Cedar",
                day(1),
                timestamp_at(3).replace(microsecond=2),
                200,
                daily_body(22.0),
            )
        ],
        [
            (
                3,
                "Cedar",
                day(1),
                timestamp_at(3).replace(microsecond=1),
                200,
                daily_body(11.0),
            ),
            (4, "Cedar", day(1), timestamp_at(4), 500),
        ],
    )
    locations_df = RawInputs(spark, tiny_chain).locations
    run_with_restart(
        stream, partial(weather.collect_answers, warehouse, locations_df), warehouse
    )
    assert collect_rows(warehouse.collected_weather.read(), "temperature_max") == [
        (22.0,)
    ]
    assert collect_rows(warehouse.quarantined("weather_responses"), "http_status") == [
        (500,)
    ]


def test_weather_partition_keeps_latest_version_across_batches_and_runs(
    warehouse, arriving, tmp_path
):
    def ingest_and_get_cities(*rows):
        arriving("weather_records", rows)
        cli.main(
            [
                "stream",
                "weather",
                "--inputs",
                str(tmp_path),
                "--warehouse",
                warehouse.root,
            ]
        )
        return [
            city for _, city in collect_rows(warehouse.weather.read(), "date", "city")
        ]

    assert ingest_and_get_cities(
        reading(1, "A", written=1), reading(2, "B"), reading(3, "C")
    ) == ["A", "B", "C"]
    original_files = table_files(warehouse.weather, day(3))
    assert ingest_and_get_cities(
        reading(1, "New", written=2), reading(2, "B", high=1.0)
    ) == ["New", "C"]
    assert ingest_and_get_cities(
        reading(1, "Old", written=0), reading(1, "Straggler", written=2)
    ) == ["New", "Straggler", "C"]
    assert (
        collect_rows(warehouse.refused_weather.read(), "city", "reason")
        == [("B", "conflicting_key")] * 2
    )
    assert table_files(warehouse.weather, day(3)) == original_files


def test_late_city_file_is_merged_into_date_partition(warehouse, tmp_path):
    landing_dir = tmp_path / f"landed_files/weather/{day(1)}"
    landing_dir.mkdir(parents=True)

    def ingest_and_get_cities(filename, city):
        (landing_dir / filename).write_text(
            json.dumps({"date": str(day(1)), "city": city})
        )
        cli.main(
            ["follow-weather", "--inputs", str(tmp_path), "--warehouse", warehouse.root]
        )
        return [city for (city,) in collect_rows(warehouse.weather.read(), "city")]

    assert ingest_and_get_cities("a.json", "A") == ["A"]
    assert ingest_and_get_cities("stray.json.tmp", "Stray") == ["A"]
    assert ingest_and_get_cities("b.json", "B") == ["A", "B"]


def test_sales_are_merged_and_joined_to_weather_in_any_arrival_order(
    spark, tiny_chain, warehouse, arriving
):
    load_dimensions(warehouse, RawInputs(spark, tiny_chain))
    lines_stream = arriving(
        "invoice_lines",
        [
            line("A", timestamp_at(1), total="1"),
            line("B", timestamp_at(5), total="2"),
            line("C", timestamp_at(2), total="4"),
        ],
        [
            line("A", timestamp_at(1), total="1"),
            line("B", timestamp_at(1), store=2, total="8"),
            line("C", timestamp_at(3)),
            line("D", "n/a"),
        ],
    )
    weather_stream = arriving(
        "weather_records",
        [reading(2, "Ash Ford")],
        [],
        [reading(1, "Ash Ford", rain=1.0), reading(2, "Cedar", written=1)],
    )
    run_with_restart(
        sales.union_lines_and_weather(lines_stream, weather_stream),
        partial(sales.update_store_days, warehouse),
        warehouse,
    )
    transactions = collect_rows(
        warehouse.transactions.read(), "transaction_id", "date", "total_amount"
    )
    assert transactions == [("A", day(1), 2.0), ("B", day(1), 8.0), ("C", day(2), 4.0)]
    daily_sales = collect_rows(
        warehouse.store_days.read(), "store_id", "date", "is_rainy", "daily_sales"
    )
    assert daily_sales == [
        (1, day(1), True, 2.0),
        (1, day(2), None, 4.0),
        (2, day(1), None, 8.0),
    ]
    assert collect_rows(warehouse.quarantined("lines_for_transactions"), "reason") == [
        ("bad_time",)
    ]


def test_batch_prunes_unrelated_partitions_and_writes_each_changed_partition_once(
    spark, tiny_chain, warehouse
):
    def ingest_batch(tag, *lines):
        return sales.add_transactions(
            warehouse, make_dataframe(spark, schemas.INVOICE_LINES, lines), tag
        )

    load_dimensions(warehouse, RawInputs(spark, tiny_chain))
    table = warehouse.transactions
    ingest_batch(
        "history",
        *(
            line(f"{prefix}-{n * 1000:010d}", timestamp_at(n))
            for n in range(1, 9)
            for prefix in ("INV", "RET")
        ),
    )
    original_files = data_files(f"{table.path}/_data")
    latest_partition_files = table_files(table, day(8))
    # Temporarily corrupt unrelated partitions so the batch fails if it reads any of them.
    file_backups = {
        file: file.read_bytes()
        for file in table_files(table, *map(day, (1, 2, 4, 5, 6, 7)))
    }
    for file in file_backups:
        file.write_bytes(b"not parquet")
    changed_dates = ingest_batch(
        "small",
        line("INV-0000008001", timestamp_at(8)),
        line("RET-0000003000", timestamp_at(2), total="3"),
    )
    for file, content in file_backups.items():
        file.write_bytes(content)

    assert changed_dates == [day(2), day(3), day(8)] and set(
        latest_partition_files
    ) < set(table_files(table, day(8)))
    new_files = set(data_files(f"{table.path}/_data")) - set(original_files)
    assert sorted(file.parent.name for file in new_files) == [
        f"date={date}" for date in changed_dates
    ]
    assert (
        collect_rows(table.read().filter("total_amount = 3"), "date") == [(day(2),)]
        and table.read().count() == 17
    )


def test_partition_is_compacted_when_segment_limit_is_exceeded(
    spark, tiny_chain, warehouse, monkeypatch
):
    monkeypatch.setattr(sales, "MOST_SEGMENTS_PER_DAY", 2)
    load_dimensions(warehouse, RawInputs(spark, tiny_chain))
    for invoice_id in "ABC":
        sales.add_transactions(
            warehouse,
            make_dataframe(
                spark, schemas.INVOICE_LINES, [line(invoice_id, timestamp_at(1))]
            ),
            invoice_id,
        )
    assert len(warehouse.transactions.segments()) == 1
    assert collect_rows(warehouse.transactions.read(), "transaction_id") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_hourly_sales_count_each_line_exactly_once(
    spark, tiny_chain, warehouse, arriving
):
    inputs = RawInputs(spark, tiny_chain)
    load_dimensions(warehouse, inputs)
    load_weather(warehouse, inputs.weather_records)
    # This hour falls in the daylight saving time gap of the session time zone.
    dst_gap_hour = dt.datetime(2024, 3, 10, 2)
    stream = arriving(
        "invoice_lines",
        [
            line("A", "2024-04-02 09:00:00"),
            line("B", "2024-03-10 02:30:00", quantity=None, total=None),
        ],
        [line("A", "2024-04-02 09:59:59"), line("A", "2024-04-02 10:00:00")],
    )
    run_with_restart(stream, partial(sales.add_hourly_sales, warehouse), warehouse)
    expected = [
        (1, timestamp_at(2, 9), True, 2, 2, 20.0),
        (1, timestamp_at(2, 10), True, 1, 1, 10.0),
        (1, dst_gap_hour, None, 1, 0, 0.0),
    ]
    assert_rows(warehouse.store_hours.read().drop("date"), expected)


def test_late_snapshot_is_applied_to_change_log_in_event_time_order(
    warehouse, arriving
):
    minor_alert = {"id": "a", "severity": "Minor"}
    severe_alert = {"id": "a", "severity": "Severe"}
    other_alert = {"id": "b", "severity": None}
    stream = arriving(
        "alert_responses",
        [
            (
                1,
                "QA",
                timestamp_at(1),
                200,
                alerts_body(severe_alert, minor_alert, {"severity": "Nameless"}),
            ),
            (2, "QA", timestamp_at(2), 200, '{"features": null}'),
            (5, "QA", timestamp_at(9), 200, alerts_body(severe_alert, other_alert)),
            (6, "QA", timestamp_at(12), 200, alerts_body()),
            (7, "qa", timestamp_at(6), 200, alerts_body(other_alert)),
        ],
        [(3, "QA", timestamp_at(5), 200, alerts_body(other_alert, severe_alert))],
    )
    run_with_restart(stream, partial(alerts.log_alert_changes, warehouse), warehouse)
    expected = [
        (1, "a", "new", "Minor"),
        (3, "a", "changed", "Severe"),
        (3, "b", "new", None),
    ]
    expected += [
        (6, "a", "ended", "Severe"),
        (6, "b", "ended", None),
        (7, "b", "new", None),
    ]
    assert (
        collect_rows(
            warehouse.alert_changes.read(),
            "response_id",
            "alert_id",
            "change_type",
            "severity",
        )
        == expected
    )
