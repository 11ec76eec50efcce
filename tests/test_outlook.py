"""Tests for weather alerts and forecasts. All API responses, including the malformed ones, are synthetic."""

from __future__ import annotations

import json

from skytill import schemas
from skytill.operators import alerts, forecasts
from tests.builders import alerts_body, timestamp_at, day, make_dataframe, store_day
from tests.compare import assert_rows, collect_rows

FAILED = "Unable to fetch alerts or no alerts found."
QUIET = "No active alerts for this state."
DEFAULT_ALERT_TEXT = "Description: No description available\nInstructions: No specific instructions provided\n"


def create_alert_responses_df(spark, *responses):
    rows = [
        (n, "QA", timestamp_at(1, n), status, body)
        for n, (status, body) in enumerate(responses)
    ]
    return make_dataframe(spark, schemas.ALERT_RESPONSES, rows)


def test_alert_digests_distinguish_missing_fields_from_nulls(spark):
    body = json.dumps(
        {
            "features": [
                {"properties": {"event": " Gale\n", "severity": None, "AreaDesc": "x"}},
                {},
            ]
        }
    )
    expected_digest = (
        f"\nEvent:  Gale\n\nArea: Unknown\nSeverity: None\n{DEFAULT_ALERT_TEXT}\n---\n"
        f"\nEvent: Unknown\nArea: Unknown\nSeverity: Unknown\n{DEFAULT_ALERT_TEXT}"
    )
    cases = {
        (299, body): expected_digest,
        (300, body): FAILED,
        (None, None): FAILED,
        (200, body[:-1]): FAILED,
        (200, "{}"): FAILED,
        (200, '{"features": {}}'): FAILED,
        (200, '{"features": "[]"}'): FAILED,
        (200, '{"features": null}'): QUIET,
        (200, '{"features": []}'): QUIET,
    }
    responses_df = create_alert_responses_df(spark, *cases)
    assert_rows(
        alerts.alert_digests(responses_df).drop("state_code"), enumerate(cases.values())
    )
    assert collect_rows(
        alerts.explode_alerts(responses_df), "position", "severity"
    ) == [(1, None), (2, "Unknown")]


def test_duplicate_json_keys_keep_last_value_with_default_session_config(spark):
    session = spark.newSession()
    alert_body = '{"features": 1, "features": [{"properties": {"event": "Calm", "x": 1, "event": "Gale", "x": 2}}]}'
    assert collect_rows(
        alerts.explode_alerts(create_alert_responses_df(session, (200, alert_body))),
        "event",
    ) == [("Gale",)]

    session = spark.newSession()
    point_body = '{"geometry": {"x": 1, "x": 2}, "properties": 1, "properties": {"forecast": "old", "forecast": "new"}}'
    forecast_body = (
        '{"properties": {"periods": [], "periods": [{"name": "Then", "name": "Now"}]}}'
    )
    points_df = make_dataframe(
        session, schemas.POINT_RESPONSES, [point(1, body=point_body)]
    )
    forecasts_df = make_dataframe(
        session,
        schemas.FORECAST_RESPONSES,
        [(1, "new", timestamp_at(1), 200, forecast_body)],
    )
    assert collect_rows(
        forecasts.forecast_periods(points_df, forecasts_df), "name"
    ) == [("Now",)]


def test_rejects_bodies_that_are_not_a_single_json_object(spark):
    valid_body = '{"features":[]}'
    bodies = [
        valid_body + suffix
        for suffix in ('],"x":[', ',{}],"x":[', "]}", f",{valid_body}", ",")
    ] + ['{"x":[', ""]
    digests_df = alerts.alert_digests(
        create_alert_responses_df(spark, *[(200, body) for body in bodies])
    )
    assert collect_rows(digests_df, "digest") == [(FAILED,)] * len(bodies)


def test_alert_history_keeps_latest_record_even_with_missing_fields(spark):
    full_alert = {
        "id": "a",
        "event": "Gale",
        "severity": "Minor",
        "onset": "2024-04-01T06:00:00",
    }
    sparse_alert = {
        "id": "a",
        "severity": None,
        "onset": "2024-04-01 06:00:00",
        "expires": "2024-04-02T00:00:00",
    }
    responses_df = create_alert_responses_df(
        spark,
        (200, alerts_body(full_alert, {"id": 7})),
        (200, alerts_body(full_alert, sparse_alert)),
    )
    assert_rows(
        alerts.alert_history(responses_df),
        [
            (
                "QA",
                "a",
                timestamp_at(1, 0),
                timestamp_at(1, 1),
                2,
                "Unknown",
                None,
                None,
                timestamp_at(2),
            )
        ],
    )


def test_alert_date_range_excludes_expiry_date_when_expiring_at_midnight(spark):
    history = [
        ("QA", "Gale", timestamp_at(2, 23), timestamp_at(3)),
        ("QA", "Gale", timestamp_at(2, 1), timestamp_at(2, 2)),
        ("QA", "Heat", timestamp_at(2), timestamp_at(3, 1)),
        ("QA", "Backwards", timestamp_at(1, 9), timestamp_at(1, 8)),
        ("QB", "Endless", timestamp_at(-9000), timestamp_at(90000)),
    ]
    history = make_dataframe(
        spark,
        "state_code string, event string, onset timestamp_ntz, expires timestamp_ntz",
        history,
    )
    locations_df = make_dataframe(
        spark, "city string, state_code string", [("City 1", "QA"), ("City 2", "QB")]
    )
    store_days = [store_day(1, n, sales) for n, sales in enumerate([10, 5, 35, 30], 1)]
    store_days += [store_day(2, 1, 9), store_day(3, 2, 9)]
    result_df = alerts.sales_under_alerts(
        make_dataframe(spark, schemas.STORE_DAYS, store_days), history, locations_df
    )
    assert_rows(
        result_df, [("Gale", 1, 5.0, 20.0, -75.0), ("Heat", 2, 20.0, 20.0, 0.0)]
    )


def point(response_id, url=None, body=None, status=200):
    return (
        response_id,
        1.0,
        2.0,
        timestamp_at(1),
        status,
        body or json.dumps({"properties": {"forecast": url}}),
    )


def forecast(response_id, url, periods, hour=0, status=200):
    return (
        response_id,
        url,
        timestamp_at(1, hour),
        status,
        json.dumps({"properties": {"periods": periods}}),
    )


def test_point_and_forecast_request_failures_have_distinct_messages(spark):
    today = {
        "name": "Today",
        "temperature": 72,
        "temperatureUnit": "F",
        "windSpeed": None,
        "windDirection": "N",
    }
    point_rows = [
        point(1, "long"),
        point(2, "empty"),
        point(3, "broke"),
        point(4, "never fetched"),
        point(5, 7),
    ]
    point_rows += [
        point(6, body='{"other": 1}'),
        point(7, body="{}"),
        point(8, "long", status=500),
    ]
    forecast_rows = [
        forecast(1, "long", []),
        forecast(2, "long", [today] * 7),
        forecast(3, "empty", []),
    ]
    forecast_rows += [
        forecast(4, "broke", [today], hour=1, status=500),
        forecast(5, "broke", [today]),
    ]
    tables = make_dataframe(spark, schemas.POINT_RESPONSES, point_rows), make_dataframe(
        spark, schemas.FORECAST_RESPONSES, forecast_rows
    )

    resolved = collect_rows(
        forecasts.resolve_forecasts(*tables),
        "response_id",
        "forecast_url",
        "forecast_response_id",
    )
    expected_with_url = [
        (1, "long", 2),
        (2, "empty", 3),
        (3, "broke", 4),
        (4, "never fetched", None),
    ]
    assert resolved == expected_with_url + [(n, None, None) for n in (5, 6, 7, 8)]
    period_text = "\nToday:\nTemperature: 72°F\nWind: None N\nForecast: None\n"
    digests = [
        "\n---\n".join([period_text] * 5),
        "",
        *["Unable to fetch detailed forecast."] * 4,
    ]
    digests += ["Unable to fetch forecast data for this location."] * 2
    assert_rows(
        forecasts.summarize_forecasts(*tables).select("response_id", "digest"),
        enumerate(digests, 1),
    )
    assert_rows(
        forecasts.forecast_periods(*tables),
        [(1, n, "Today", "72", "F", None, "N", None) for n in range(1, 6)],
    )


def test_accuracy_and_outlook_use_only_numeric_daytime_temperatures(spark):
    def make_period(temperature, unit="C", daytime=True):
        start = timestamp_at(3, 6).isoformat()
        return {
            "temperature": temperature,
            "temperatureUnit": unit,
            "isDaytime": daytime,
            "startTime": start,
        }

    periods = [
        make_period(77, "F"),
        make_period("30"),
        make_period(30, daytime="true"),
        make_period(300, "K"),
        make_period(-2),
        make_period(22),
    ]
    points_df = make_dataframe(
        spark, schemas.POINT_RESPONSES, [point(1, "u"), point(2, "u")]
    )
    forecasts_df = make_dataframe(
        spark, schemas.FORECAST_RESPONSES, [forecast(1, "u", periods)]
    )
    locations_df = make_dataframe(
        spark, schemas.LOCATIONS, [("City 1", 1.0, 2.0), ("City 2", 1.0, 2.1)]
    )
    weather_df = make_dataframe(
        spark, schemas.WEATHER, [(day(3), f"City {n}", None, 22.0) for n in (1, 2)]
    )
    assert_rows(
        forecasts.forecast_accuracy(points_df, forecasts_df, locations_df, weather_df),
        [(2, 3, -7.0, 9.0, 195**0.5)],
    )

    stores_df = make_dataframe(spark, schemas.STORES, [(1, "One", "City 1")])
    store_days_df = make_dataframe(
        spark,
        schemas.STORE_DAYS,
        [store_day(1, 1, 10), store_day(1, 2, 20), store_day(1, 3, 99, high=26.0)],
    )
    outlook_df = forecasts.sales_outlook(
        forecasts.city_outlooks(points_df, forecasts_df, locations_df),
        stores_df,
        store_days_df,
    )
    assert_rows(outlook_df, [(1, 1, None, 25.0, 2, 15.0), (1, 5, None, -2.0, 0, None)])
