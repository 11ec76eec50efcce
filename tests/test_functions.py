"""Tests for column expressions: exact monetary arithmetic, strict parsing, temperature bands and distances."""

from __future__ import annotations

import datetime as dt
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, parse_json, struct

from skytill.functions import geo, json_values, money, parsing, text, weather
from tests.builders import make_dataframe


def evaluate(spark, data_type, values, *expressions):
    """Evaluate the expressions with ``values`` as column ``x`` and return the results in input order."""
    rows = (
        make_dataframe(spark, f"n int, x {data_type}", enumerate(values))
        .select("n", *expressions)
        .orderBy("n")
        .collect()
    )
    return [row[1] if len(expressions) == 1 else row[1:] for row in rows]


def check(spark, data_type, cases, *expressions):
    assert (
        dict(zip(cases, evaluate(spark, data_type, list(cases), *expressions))) == cases
    )


def test_sums_are_exact_to_the_cent(spark):
    amounts_df = make_dataframe(
        spark,
        "x double",
        [(0.1,)] * 1000 + [(9_999_999_999.99,), (None,), (-9_999_999_999.99,)],
    )
    assert amounts_df.repartition(7).agg(money.exact_sum("x")).first()[0] == 100.0
    assert amounts_df.filter("x is null").agg(money.exact_sum("x")).first()[0] == 0.0


def test_percent_change_between_means_matches_exact_fractions(spark):
    rng = random.Random(1)
    # Edge cases: exactly 0.125%, 2.675% and 10%, no change from a negative baseline, and very large totals.
    cases = [
        (801, 1, 800, 1),
        (4107, 3, 4000, 3),
        (11, 3, 10, 3),
        (-5, 1, -10, 2),
        (11 * 10**16, 10**9, 10**17, 10**9),
    ]
    cases += [
        (rng.randint(-999, 999), rng.randint(1, 9), rng.choice([-8, 16, 400, 777]), 5)
        for _ in range(200)
    ]
    means_df = make_dataframe(spark, "a long, b long, c long, d long", cases)
    new_mean, base_mean = (
        struct(col(total_col).alias("cents"), col(count_col).alias("rows"))
        for total_col, count_col in ("ab", "cd")
    )
    columns = (
        money.change_pct(new_mean, base_mean),
        money.format_percent_change(new_mean, base_mean),
        money.change_exceeds(new_mean, base_mean, 10),
    )
    for a, b, c, d, actual_pct, formatted_pct, exceeds_threshold in means_df.select(
        "*", *columns
    ).collect():
        expected_pct = (Fraction(a, b) / Fraction(c, d) - 1) * 100
        hundredths = math.floor(abs(expected_pct) * 100 + Fraction(1, 2))
        assert (
            actual_pct == pytest.approx(float(expected_pct), rel=1e-15)
            and str(actual_pct) != "-0.0"
        )
        assert formatted_pct == f"{hundredths // 100}.{hundredths % 100:02d}%"
        assert exceeds_threshold == (abs(expected_pct) > 10)


def test_parse_timestamp_rejects_invalid_and_malformed_values(spark):
    invalid = [
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "0000-01-01 00:00:00",
        "",
        None,
    ]
    malformed = [
        "2024-1-01 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        " 2024-01-01 10:00:00",
    ]
    # This timestamp falls in the DST gap of the session time zone.
    cases = {
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid + malformed),
    }
    check(spark, "string", cases, parsing.parse_timestamp("x"))


def test_numeric_parsers_enforce_format_range_and_scale(spark):
    cases = {
        "-007": (-7, -7.0, -7.0),
        "2147483648": (None, 2147483648.0, 2147483648.0),
        "1.25": (None, 1.25, 1.25),
        "1.255": (None, None, 1.255),
        **dict.fromkeys(["+1", " 1", "1e3", "1,5", "NaN", "٣"], (None, None, None)),
    }
    expressions = (
        parsing.parse_integer("x", "int"),
        parsing.parse_money("x"),
        parsing.parse_decimal("x"),
    )
    check(spark, "string", cases, *expressions)


def test_parse_json_document_requires_single_object_matching_schema(spark):
    # Synthetic, deliberately malformed JSON.
    malformed = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"a":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        '{"a":1,"b":[}',
        '{"a"',
    ]
    mismatched_or_empty = ['[{"a":1}]', '{"a":"1"}', "null", "5", "", None]
    cases = {
        ' {"b": {},\n "a": 1}\n': (1.0,),
        '{"A":1}': (None,),
        **dict.fromkeys(malformed + mismatched_or_empty),
    }
    check(spark, "string", cases, json_values.parse_json_document("x", "a: double"))


def test_json_extractors_respect_value_types(spark):
    value = parse_json("x")
    extractors = (
        json_values.json_text,
        json_values.json_number,
        json_values.json_is_true,
        json_values.json_printed,
    )
    cases = {
        '"72"': ("72", None, False, "72"),
        "72": (None, 72.0, False, "72"),
        "70.0": (None, 70.0, False, "70"),
        "true": (None, None, True, "true"),
        '"true"': ("true", None, False, "true"),
        "null": (None, None, False, None),
    }
    check(spark, "string", cases, *[extractor(value) for extractor in extractors])


def test_temperature_band_variants_differ_on_boundaries_and_nulls(spark):
    cases = {
        None: ("hot", "unknown", None),
        0.0: ("cool", None, None),
        0.1: ("cool", "cool", "cool"),
        25.0: ("moderate", "cool", "cool"),
        30.0: ("moderate", "moderate", "moderate"),
        100.0: ("hot", "hot", "hot"),
        100.1: ("hot", None, None),
    }
    bands = (
        weather.report_band("x"),
        weather.analysis_band("x", keep_unknown=True),
        weather.analysis_band("x"),
    )
    check(spark, "double", cases, *bands)


def test_slugify_preserves_accents_and_normalize_name_strips_them(spark):
    cases = {
        "Êlm  Wev-2": ("êlm__wev-2", "elmwev2"),
        " - ": ("_-_", ""),
        None: (None, None),
    }
    check(spark, "string", cases, text.slugify("x"), text.normalize_name("x"))


def test_distance_handles_antimeridian_and_non_finite_coordinates(spark):
    distance = geo.distance_km(
        geo.place(lit(0.0), lit(179.5)), geo.place(lit(0.0), "x")
    )
    km_per_degree = math.pi * 6371 / 180
    distances = evaluate(
        spark, "double", [-179.5, -0.5, 179.5, math.nan, math.inf], distance
    )
    assert distances == [
        pytest.approx(km_per_degree),
        pytest.approx(180 * km_per_degree),
        0.0,
        None,
        None,
    ]
