"""Generate a few days of adversarial inputs, sampling each field from a small pool of edge cases.

Small pools make ties, conflicts, zero totals and bucket boundary values common. All data,
including the malformed JSON, is synthetic.
"""

from __future__ import annotations

import json
import math
import random

from tests.builders import timestamp_at, day, line

DAYS = 12
CITIES = ["Ash", "ash", "Dún Eo", "Du\u0301n Eo", 'O"Hare, Upper']
NAMES = ["Fan", "fan", 'A "b",\nc', "😀", "～", "10", "9", " Cap ", "", None]
TEMPERATURES = [-0.0, 0.0, 12.5, 25.0, 30.0, 30.1, 31.0, 35.0, 35.0, 100.0, 100.1, None]
RAIN = [0.0, 0.0, 0.0, -1.0, 0.1, 7.0, None]


def make_adversarial_inputs(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    choice = rng.choice

    def fuzz(default, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.08 else default

    def random_timestamp():
        return timestamp_at(rng.randint(1, DAYS), choice([0, 23]))

    def fuzz_fields(**fields):
        return {
            key: fuzz(value, None) for key, value in fields.items() if fuzz(True, False)
        }

    def make_response(**payload):
        body = json.dumps(fuzz_fields(**payload), ensure_ascii=choice([True, False]))
        return (
            random_timestamp(),
            fuzz(200, None, 204, 500),
            fuzz(body, None, "{}", "[]", "<html>", body[:-1], body + "}"),
        )

    def make_store(store_id):
        region = ["North", "South", "Central", "NA"][store_id % 4]
        size = choice(["Small", "Large", "10", "9"])
        return (
            fuzz(store_id, None, 1),
            choice(NAMES),
            fuzz(choice(CITIES), None, "Asj"),
            fuzz(region, ""),
            size,
            "01",
        )

    def make_product(product_id):
        labels = [fuzz("High", "high", "", None) for _ in range(2)]
        name = fuzz(choice(NAMES), "x" * 101)
        return (
            fuzz(product_id, None, 1),
            name,
            choice(["Home", "A, B", None]),
            choice([1.0, math.nan]),
            *labels,
        )

    def make_invoice_line():
        invoice_id = fuzz(f"I{rng.randint(1, 900)}", "", None, "x" * 101, "SHARED")
        ids = [fuzz(rng.randint(0, 15), None, 2**40) for _ in range(2)]
        total = choice(["0", "0.10", "0.11", "1.00", "8.01", "-1.00", None])
        sold_at = fuzz(
            random_timestamp(), "", None, "2024-04-31 10:00:00", "2024-4-1 10:00:00"
        )
        return line(
            invoice_id,
            sold_at,
            *ids,
            choice([1, 2, -1, 0, None, 2**31 - 1]),
            total,
            fuzz(choice([1, -2]), None),
        )

    def make_weather_row(day_number, city, version):
        metrics = (
            fuzz(choice(TEMPERATURES), math.nan, math.inf),
            5.0,
            fuzz(choice(RAIN), math.nan),
            choice(RAIN),
        )
        weather_date = fuzz(day(day_number), None, day(0))
        region = fuzz("North", "", "r" * 51)
        return (
            day(day_number),
            timestamp_at(day_number + 1, version),
            weather_date,
            fuzz(city, "", None, "Ash"),
            region,
            *metrics,
        )

    def make_daily_metrics():
        names = [
            "temperature_2m_max",
            "temperature_2m_min",
            "rain_sum",
            "precipitation_hours",
        ]
        return {
            name: fuzz([choice(RAIN)], [], [1, 2], ["1"], [1, True], 3, None)
            for name in names
        }

    def make_alert():
        time_fields = {
            name: fuzz(random_timestamp().isoformat(), "soon")
            for name in ("onset", "expires")
        }
        text_fields = {
            key: choice(NAMES)
            for key in ("areaDesc", "severity", "description", "instruction")
        }
        return fuzz_fields(
            properties=fuzz_fields(
                id=fuzz(choice("abcdef"), 7),
                event=choice(["Gale", "Heat"]),
                **time_fields,
                **text_fields,
            )
        )

    def make_forecast_period():
        text_fields = {
            key: choice(NAMES)
            for key in ("name", "windSpeed", "windDirection", "detailedForecast")
        }
        temperature_fields = {
            "temperature": fuzz(choice([0, 25, 77, 86]), "77"),
            "temperatureUnit": fuzz(choice("FC"), "K"),
        }
        return fuzz_fields(
            startTime=random_timestamp().isoformat(),
            isDaytime=fuzz(True, False, "true"),
            **temperature_fields,
            **text_fields,
        )

    def random_list(factory, max_length):
        return fuzz([factory() for _ in range(rng.randint(0, max_length))], {}, "none")

    def make_weather_file(index):
        record = fuzz_fields(
            date=fuzz(str(day(1)), "1 April"),
            city=fuzz(choice(NAMES), 7),
            rain_sum=fuzz(1, "1"),
        )
        return (
            f"weather/{day(index % 3)}/{index}.{fuzz('json', 'JSON')}",
            timestamp_at(1),
            make_response(**record)[2] or "",
        )

    stores = [make_store(store_id) for store_id in range(16)]
    versions = [
        (day_number, version)
        for day_number in range(1, DAYS)
        for version in range(choice([1, 1, 2]))
    ]
    return {
        "locations": [
            (city, float(n % 3), 0.0, "North", choice(["QA", "QB"]))
            for n, city in enumerate(CITIES)
        ],
        "raw_stores": stores + stores[:3],
        "raw_products": [make_product(product_id) for product_id in range(16)],
        "invoice_lines": [make_invoice_line() for _ in range(2500)],
        "weather_records": [
            make_weather_row(day_number, city, version)
            for city in CITIES
            for day_number, version in versions
        ],
        "weather_responses": [
            (
                n,
                choice([*CITIES, "?"]),
                day(n % 3 + 2),
                *make_response(daily=make_daily_metrics()),
            )
            for n in range(60)
        ],
        "alert_responses": [
            (
                n,
                choice(["QA", "QB", "qa"]),
                *make_response(features=random_list(make_alert, 4)),
            )
            for n in range(90)
        ],
        "point_responses": [
            (
                n,
                float(n % 4),
                0.0,
                *make_response(
                    properties=fuzz_fields(forecast=fuzz(choice("uvwxyz"), 7))
                ),
            )
            for n in range(60)
        ],
        "forecast_responses": [
            (
                n,
                choice("uvwxy"),
                *make_response(
                    properties=fuzz_fields(periods=random_list(make_forecast_period, 8))
                ),
            )
            for n in range(30)
        ],
        "landed_files": [make_weather_file(index) for index in range(60)],
        "store_periods": [
            (
                n % 12,
                fuzz(day(choice([-9, 3, 8])), None),
                choice([day(3), day(6), None]),
            )
            for n in range(20)
        ],
    }
