"""Tests for weather gaps, nearest-city imputation, rain systems and city suggestions against brute-force results."""

from __future__ import annotations

import itertools
import math
import random
import unicodedata
from collections import defaultdict

import pytest

from skytill import schemas
from skytill.operators import coverage, proximity, spells
from skytill.operators.relational import first_per_key
from skytill.queries import coverage as coverage_queries
from skytill.queries import effects as effect_queries
from skytill.sources.inputs import RawInputs
from tests.builders import day, make_dataframe
from tests.compare import assert_rows, run_sql

CITY_DAILY_SALES_SCHEMA = "date date, city string, store_days long, total_sales double"


def haversine_km(origin, destination):
    if not all(map(math.isfinite, (*origin, *destination))):
        return math.inf
    lat_term, lon_term = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(origin, destination)
    )
    cos_lat_product = math.cos(math.radians(origin[0])) * math.cos(
        math.radians(destination[0])
    )
    return (
        2 * 6371 * math.asin(math.sqrt(min(1, lat_term + cos_lat_product * lon_term)))
    )


def compute_expected_imputed_weather(city_coords, weather):
    measurements = {
        (row[0], row[1]): row[3:] for row in weather if row[1] in city_coords
    }
    for date, city in itertools.product({row[0] for row in weather}, city_coords):
        if (date, city) not in measurements:
            candidates = [
                (haversine_km(city_coords[city], city_coords[source_city]), source_city)
                for source_city in city_coords
                if (date, source_city) in measurements
            ]
            distance, source_city = min(candidates, default=(math.inf, None))
            imputed_values = (
                (source_city, distance, *measurements[date, source_city])
                if distance <= 100
                else [None] * 6
            )
            yield date, city, *imputed_values


def compute_expected_weather_systems(city_coords, weather, sales):
    rainfall = {
        (row[0], row[1]): row[5]
        for row in weather
        if row[1] in city_coords and (row[5] or 0) > 0
    }
    unvisited = set(rainfall)
    while unvisited:
        component = [unvisited.pop()]
        for date, city in component:
            nearby = {
                (date, other_city)
                for other_city in city_coords
                if haversine_km(city_coords[city], city_coords[other_city]) <= 50
            }
            neighbors = unvisited & (
                nearby | {(date + offset * date.resolution, city) for offset in (-1, 1)}
            )
            unvisited -= neighbors
            component += neighbors
        total_sales = math.fsum(sales.get(node, 0) for node in component)
        city_count = len({city for _, city in component})
        yield *min(component), max(component)[0], city_count, len(component), max(
            map(rainfall.get, component)
        ), total_sales


@pytest.fixture(scope="module")
def awkward_map():
    """Return city coordinates and weather rows that cover spatial edge cases.

    Includes clusters about one search radius apart, duplicate coordinates, the antimeridian,
    a pole and non-finite coordinates.
    """
    rng = random.Random(5)
    clusters = [
        (10, 20, 0.05),
        (10.5, 20, 0.05),
        (11.4, 20, 0.03),
        (0, 180, 0.6),
        (89.7, 0, 0.3),
        (30, 30, 0),
    ]
    city_coords = {
        "Adrift": (math.nan, 0.0),
        "Astray": (0.0, math.inf),
        "Alone": (-40.0, 0.0),
        "Polar": (89.9, 180.0),
    }
    for i in range(120):
        latitude, longitude, spread = clusters[i % len(clusters)]
        wrapped_longitude = (longitude + rng.uniform(-spread, spread) + 180) % 360 - 180
        city_coords[f"City {i}"] = (
            latitude + rng.uniform(-spread, spread),
            wrapped_longitude,
        )
    weather = [
        (
            day(day_number),
            city,
            None,
            rng.random(),
            None,
            rng.choice([None, 0.0, rng.random(), rng.random()]),
            0.0,
        )
        for day_number, coverage_rate in {
            1: 0.9,
            2: 0.5,
            3: 0.15,
            5: 0.05,
            6: 0.7,
        }.items()
        for city in [*city_coords, "Unlisted"]
        if rng.random() < coverage_rate
    ]
    return city_coords, weather


def tables(spark, city_coords, weather):
    locations = [(city, *coordinates) for city, coordinates in city_coords.items()]
    return make_dataframe(spark, schemas.WEATHER, weather), make_dataframe(
        spark, schemas.LOCATIONS, locations
    )


def test_nearest_city_imputation_with_subdivided_cells(spark, awkward_map):
    imputed_df = coverage.fill_from_nearest_city(
        *tables(spark, *awkward_map), direct_comparisons=4
    )
    assert_rows(imputed_df, compute_expected_imputed_weather(*awkward_map))


def test_imputation_ranks_only_nearest_candidates_in_dense_cell(spark, monkeypatch):
    rng, ranked_row_counts = random.Random(7), []
    city_coords = {
        f"City {i}": (10 + rng.random() / 1000, 20 + rng.random() / 1000)
        for i in range(100)
    }
    weather = [
        (day(1), city, None, rng.random(), None, 0.0, 0.0)
        for city in list(city_coords)[:50]
    ]

    def first_per_key_spy(df, *args):
        ranked_row_counts.append(df.count())
        return first_per_key(df, *args)

    monkeypatch.setattr(proximity, "first_per_key", first_per_key_spy)
    assert_rows(
        coverage.fill_from_nearest_city(*tables(spark, city_coords, weather)),
        compute_expected_imputed_weather(city_coords, weather),
    )
    assert max(ranked_row_counts) == 50


def test_rain_systems_with_subdivided_cells(spark, awkward_map):
    sales = {(row[0], row[1]): 1.25 for row in awkward_map[1][::2]}
    systems_df = spells.rain_systems(*tables(spark, *awkward_map), direct_comparisons=4)
    city_days_df = make_dataframe(
        spark,
        CITY_DAILY_SALES_SCHEMA,
        [(*key, 1, total) for key, total in sales.items()],
    )
    totals_df = spells.rain_system_sales(systems_df, city_days_df)
    assert_rows(totals_df, compute_expected_weather_systems(*awkward_map, sales))


def test_imputation_and_rain_systems_match_brute_force_on_medium_inputs(
    spark, medium_inputs
):
    city_coords = {
        row.city: (row.latitude, row.longitude)
        for row in RawInputs(spark, medium_inputs).locations.collect()
    }
    weather = run_sql(medium_inputs, "load_daily_weather").fetchall()
    sales = defaultdict(float)
    store_days = run_sql(medium_inputs, "store_daily_sales").select(
        "date, location, daily_sales"
    )
    for date, city, total in store_days.fetchall():
        sales[date, city] += total
    assert_rows(
        coverage_queries.fill_weather_from_nearest_city(spark, medium_inputs),
        compute_expected_imputed_weather(city_coords, weather),
    )
    assert_rows(
        effect_queries.rain_system_sales(spark, medium_inputs),
        compute_expected_weather_systems(city_coords, weather, sales),
    )


def test_weather_gaps_include_date_range_boundaries(spark):
    weather_rows = [
        (day(1), "Unlisted"),
        (day(9), "Unlisted"),
        (day(3), "A"),
        (day(4), "A"),
        (day(6), "A"),
    ]
    weather_df, locations_df = tables(
        spark, {"A": (0.0, 0.0), "B": (0.0, 0.0)}, weather_rows
    )
    expected = [
        ("A", day(1), day(2), 2),
        ("A", day(5), day(5), 1),
        ("A", day(7), day(9), 3),
        ("B", day(1), day(9), 9),
    ]
    assert_rows(coverage.find_weather_gaps(weather_df, locations_df), expected)
    assert coverage.find_weather_gaps(weather_df.limit(0), locations_df).isEmpty()


def test_heat_spell_ends_at_date_gap_null_or_out_of_range_temperature(spark):
    max_temps = dict(
        enumerate([31.0, 100.0, 30.1, 30.0, 35.0, 35.0, None, 35.0, 35.0], 1)
    )
    max_temps.update({11: 35.0, 12: 35.0, 13: 101.0})
    weather_df = make_dataframe(
        spark,
        schemas.WEATHER,
        [
            (day(n), city, None, max_temp)
            for n, max_temp in max_temps.items()
            for city in "AB"
        ],
    )
    sales_df = make_dataframe(
        spark, CITY_DAILY_SALES_SCHEMA, [(day(2), "A", 2, 9.0), (day(4), "A", 1, 50.0)]
    )
    expected = [
        ("A", day(1), day(3), 3, 100.0, 2, 9.0, 4.5),
        ("B", day(1), day(3), 3, 100.0, 0, 0.0, None),
    ]
    assert_rows(spells.heat_spells(weather_df, sales_df), expected)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def compute_expected_city_suggestions(stores, cities):
    def normalize_name(name):
        return "".join(filter(str.isalnum, unicodedata.normalize("NFD", name).lower()))

    for store_id, _, location, *_ in stores:
        if location is not None and location not in cities:
            distance, city = min(
                (edit_distance(normalize_name(location), normalize_name(city)), city)
                for city in cities
            )
            suggestion = (
                (city, distance)
                if distance <= 1 and normalize_name(location)
                else (None, None)
            )
            yield store_id, location, *suggestion


def test_city_suggestions_match_brute_force(spark, medium_inputs):
    rng = random.Random(8)
    names = [
        "".join(rng.choices("abcdÉe\u0301𐐀1 -?", k=rng.randint(1, 6)))
        for _ in range(400)
    ]
    cities = {*names[:80], "x" * 5000}
    stores = [(n, None, name) for n, name in enumerate([*names[60:], None])]
    suggestions_df = coverage.suggest_city_matches(
        make_dataframe(spark, schemas.STORES, stores),
        make_dataframe(spark, "city string", zip(cities)),
    )
    assert_rows(suggestions_df, compute_expected_city_suggestions(stores, cities))

    cities = {row.city for row in RawInputs(spark, medium_inputs).locations.collect()}
    expected = compute_expected_city_suggestions(
        run_sql(medium_inputs, "load_stores").fetchall(), cities
    )
    assert_rows(
        coverage_queries.unmatched_city_suggestions(spark, medium_inputs), expected
    )
