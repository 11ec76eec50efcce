"""Tests for weather fetching and collection. All responses are mocked; no network requests are made."""

from __future__ import annotations

import json
import zlib
from pathlib import Path

import pytest

from skytill import schemas
from skytill.functions.days import date_range
from skytill.operators import collection
from skytill.operators.forecasts import resolve_forecasts
from skytill.plans import collect, load
from skytill.sources.http import FetchPolicy, recorded, urllib_transport
from skytill.sources.inputs import RawInputs
from tests.builders import (
    TINY_CHAIN_INPUTS,
    timestamp_at,
    daily_body,
    day,
    make_dataframe,
)
from tests.compare import assert_rows, data_files, collect_rows, table_files


@pytest.fixture
def locations(spark):
    return make_dataframe(spark, schemas.LOCATIONS, TINY_CHAIN_INPUTS["locations"])


def test_requests_cover_each_city_and_day(spark):
    single_location = make_dataframe(
        spark, schemas.LOCATIONS, [("Dún Eo", 0.00012, -107.0)]
    )
    requests = collection.build_weather_requests(
        single_location, date_range(day(1), day(2)), "https://weather.invalid", "UTC"
    ).collect()
    assert [request[:3] for request in requests] == [
        ("Dún Eo", day(n), "dún_eo") for n in (1, 2)
    ]
    assert requests[1].url == (
        "https://weather.invalid?latitude=0.0001&longitude=-107.0000"
        "&daily=temperature_2m_max,temperature_2m_min,rain_sum,precipitation_hours"
        "&timezone=UTC&start_date=2024-04-02&end_date=2024-04-02"
    )
    with pytest.raises(ValueError):
        date_range(day(2), day(1))


def test_keeps_latest_valid_response_and_upserts_on_rerun(spark, locations, warehouse):
    response_rows = [
        (1, "Cedar", day(1), timestamp_at(2, 5), 200, daily_body(11.0)),
        (2, "Cedar", day(1), timestamp_at(2, 5), 200, daily_body(None)),
        (3, "Cedar", day(1), timestamp_at(2, 4), 200, daily_body(13.0)),
        (4, "Cedar", day(1), timestamp_at(2, 6), 200, daily_body("14")),
        (
            5,
            "Cedar",
            day(1),
            timestamp_at(2, 6),
            200,
            daily_body().replace("[0]", "[]"),
        ),
        (6, "Cedar", day(1), timestamp_at(2, 6), 201, daily_body()),
        (7, "cedar", day(1), timestamp_at(2, 6), 200, daily_body()),
        (8, "Dún Eo", day(1), timestamp_at(2), 200, daily_body(21.0)),
        (9, "Cedar", day(2), timestamp_at(3), 200, daily_body(22.0)),
        (10, "Cedar", day(3), timestamp_at(4), None, None),
    ]
    responses = make_dataframe(spark, schemas.WEATHER_RESPONSES, response_rows)
    health = collection.fetch_health(
        collection.validate_responses(responses, locations), locations
    )
    assert_rows(
        health,
        [
            (day(1), 7, 0, 1, 2, 4, 2, 2),
            (day(2), 1, 0, 0, 0, 1, 1, 3),
            (day(3), 1, 1, 0, 0, 0, 0, 4),
        ],
    )

    collect.collect_weather(warehouse, responses, locations)
    rejected = collect_rows(
        warehouse.quarantined("weather_responses"), "http_status", "reason"
    )
    assert rejected == [
        *[(200, "bad_body")] * 2,
        (200, "unlisted_city"),
        (201, "http_error"),
        (None, "no_answer"),
    ]
    daily_table = warehouse.daily_weather_files
    assert not Path(f"{daily_table.path}/file_date={day(3)}").exists()
    second_day_files = data_files(f"{daily_table.path}/file_date={day(2)}")

    rerun_rows = [
        (11, "Dún Eo", day(1), timestamp_at(5), 200, daily_body(23.0)),
        (12, "Cedar", day(2), timestamp_at(5), 200, daily_body()),
    ]
    collect.collect_weather(
        warehouse,
        make_dataframe(spark, schemas.WEATHER_RESPONSES, rerun_rows),
        locations,
        [day(1)],
    )
    expected = [
        (day(1), "Cedar", None),
        (day(1), "Dún Eo", 23.0),
        (day(2), "Cedar", 22.0),
    ]
    assert_rows(daily_table.read().select("date", "city", "temperature_max"), expected)
    assert data_files(f"{daily_table.path}/file_date={day(2)}") == second_day_files
    records = "".join(
        file.read_text() for file in table_files(warehouse.collected_weather, day(1))
    ).splitlines()
    assert sorted(json.loads(record)["city_slug"] for record in records) == [
        "cedar",
        "dún_eo",
    ]

    load.load_weather_file(warehouse, f"{daily_table.path}/file_date={day(1)}", day(1))
    assert_rows(
        warehouse.weather.read().select("date", "city", "temperature_max"), expected[:2]
    )


def test_fetch_retries_and_records_each_attempt_exactly_once(
    spark, locations, warehouse, tmp_path
):
    calls_dir = tmp_path / "calls"
    weather_body = daily_body()
    calls_dir.mkdir()

    def fake_transport(url, timeout_seconds):
        with open(calls_dir / str(zlib.crc32(url.encode())), "a") as counter_file:
            attempt = counter_file.tell() + counter_file.write("x")
        if "/area/QA" in url and attempt == 1:
            raise TimeoutError(timeout_seconds)
        if "/area/" in url:
            return (200, '{"features": []}') if "QA" in url else (503, "busy")
        if "/points/21" in url:
            return 200, '{"properties": {"forecast": "https://outlook.invalid/shared"}}'
        if "/points/" in url:
            return 404, "unknown"
        return 200, (
            '{"properties": {"periods": []}}' if "shared" in url else weather_body
        )

    policy = FetchPolicy(timeout_seconds=7, attempts=3, backoff_seconds=0, tasks=2)
    services = collect.WeatherServices(
        "https://daily.invalid",
        "https://outlook.invalid",
        fake_transport,
        policy=policy,
    )
    collect.fetch_payloads(locations, warehouse, services, day(2), since=day(1))

    responses = collect.read_landed_responses(warehouse)
    expected_counts = [
        ("weather", 200, 8),
        ("alert", None, 1),
        ("alert", 200, 1),
        ("alert", 503, 3),
    ]
    expected_counts += [("point", 200, 2), ("point", 404, 2), ("forecast", 200, 1)]
    assert_rows(responses.groupBy("kind", "http_status").count(), expected_counts)
    assert collect_rows(responses.filter("http_status is null"), "error") == [
        ("TimeoutError(7)",)
    ]
    assert responses.select("kind", "response_id").distinct().count() == 18
    assert sum(path.stat().st_size for path in calls_dir.iterdir()) == 18

    inputs = RawInputs(spark, warehouse.root)
    outcomes = (
        resolve_forecasts(inputs.point_responses, inputs.forecast_responses)
        .groupBy("outcome")
        .count()
    )
    assert_rows(outcomes, [("ok", 2), ("point_failed", 2)])
    assert (
        collection.get_valid_records(
            collection.validate_responses(inputs.weather_responses, locations)
        ).count()
        == 8
    )


def test_retries_timeouts_and_invalid_bodies_and_handles_city_slug_collisions(
    spark, warehouse
):
    same_slug_locations = make_dataframe(
        spark, schemas.LOCATIONS, [(city, 1.0, 2.0, "North") for city in ("A b", "a b")]
    )
    responses = [
        (None, daily_body()),
        (200, "{}"),
        (200, daily_body(13.0)),
        (200, daily_body(14.0)),
    ]
    rows = [
        (n, "A b", day(1), timestamp_at(2), *response)
        for n, response in enumerate(responses)
    ]
    rows.append((9, "a b", day(1), timestamp_at(2), 200, daily_body(14.0)))
    replay = recorded(
        make_dataframe(spark, schemas.WEATHER_RESPONSES, rows), ["city", "request_date"]
    )
    for _ in range(2):
        collect.fetch_daily_weather(
            warehouse,
            same_slug_locations,
            [day(1)],
            collect.DailyService("", replay, wait_seconds=0),
        )
    attempts = warehouse.weather_attempts.read()
    assert collect_rows(attempts, "city", "attempt") == [
        ("A b", 1),
        ("A b", 2),
        ("A b", 3),
        ("a b", 1),
    ]
    collect.collect_weather(warehouse, attempts, same_slug_locations)
    records = collect_rows(
        warehouse.collected_weather.read(), "city", "city_slug", "temperature_max"
    )
    assert records == [("A b", "a_b", 13.0), ("a b", "a_b", 14.0)]


def test_urllib_transport_rejects_non_http_urls():
    with pytest.raises(ValueError):
        urllib_transport("file:///made/up", 1)
