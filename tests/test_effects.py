"""Edge case tests for sales anomaly detection and weather effect statistics."""

from __future__ import annotations

import math

from pyspark.sql.functions import col, lit

from skytill import schemas
from skytill.operators import effects
from tests.builders import day, make_dataframe, store_day
from tests.compare import assert_rows, collect_rows


def test_anomaly_requires_non_constant_history_and_absolute_z_score_above_three(spark):
    # This history has a mean of 0.20 and a standard deviation of exactly 0.10.
    history = [0.1, 0.1, 0.1, 0.2, 0.3, 0.3, 0.3]
    sales_by_store = {
        1: [*history, 0.5],
        2: [*history, 0.51],
        3: [0.1] * 7 + [9],
        4: [*history[1:], 9],
    }
    rows = [
        store_day(store, n, sales)
        for store, series in sales_by_store.items()
        for n, sales in enumerate(series, 1)
    ]
    for store, last_day in ((5, 29), (6, 30)):
        rows += [
            store_day(store, n, sales)
            for n, sales in [*enumerate(history, 1), (last_day, -0.2)]
        ]
    anomalies = effects.detect_sales_anomalies(
        make_dataframe(spark, schemas.STORE_DAYS, rows)
    )
    assert_rows(
        anomalies,
        [
            (2, day(8), False, 0.51, 7, 0.2, 3.1),
            (5, day(29), False, -0.2, 7, 0.2, -4.0),
        ],
    )


def test_rain_impact_percentage_is_null_when_expected_sales_sum_to_zero(spark):
    dry_days = [
        store_day(1, n, sales) for n, sales in {1: 0.1, 2: 0.2, 3: -0.3}.items()
    ]
    rainy_days = [store_day(1, n, 1, rainy=True) for n in (8, 9, 10, 11)]
    assert_rows(
        effects.rain_impact_by_weekday(
            make_dataframe(spark, schemas.STORE_DAYS, dry_days + rainy_days)
        ),
        [(1, 3, 3.0, 0.0, None)],
    )


def test_welch_t_test_handles_constant_and_small_samples(spark):
    samples = {
        "constant": ([0.7] * 3, [0.1] * 7),
        "varied": ([1.0, 3.0], [1.0, 1.0]),
        "short": ([1.0], [1.0, 2.0]),
    }
    rows = [
        ("N", name, True, sales)
        for name, (rainy, _) in samples.items()
        for sales in rainy
    ]
    rows += [
        ("N", name, False, sales) for name, (_, dry) in samples.items() for sales in dry
    ]
    daily_sales = make_dataframe(
        spark,
        "region string, category string, is_rainy boolean, total_sales double",
        rows,
    ).repartition(3)
    expected = [
        ("N", "constant", 3, 7, 0.6, 0.0, None, None),
        ("N", "varied", 2, 2, 1.0, 1.0, 1.0, 1.0),
    ]
    assert_rows(effects.rain_significance(daily_sales), expected)


def test_correlations_with_ties_constants_and_nulls(spark, cluster_sized):
    sales_and_max_temps = [(1, 1.0), (2, 1.0), (9, 2.0), (5, None)]
    rows = [
        store_day(1, n, sales, high=max_temp)
        for n, (sales, max_temp) in enumerate(sales_and_max_temps)
    ]
    weather_columns = {
        "temperature_min": lit(None).cast("double"),
        "rain_sum": lit(0.1),
        "precipitation_hours": -col("daily_sales"),
    }
    result = effects.weather_correlations(
        make_dataframe(spark, schemas.STORE_DAYS, rows).withColumns(weather_columns)
    )
    expected = [
        ("temperature_max", 3, 5 / math.sqrt(38 * 2 / 3), math.sqrt(3) / 2),
        ("rain_sum", 4, None, None),
        ("precipitation_hours", 4, -1.0, -1.0),
    ]
    assert_rows(result.drop("region"), expected)


def test_rain_rebound_uses_previous_day_weather_even_without_sales(spark):
    weather = [
        (day(n), "City 1", None, None, None, rain)
        for n, rain in {1: 2.0, 2: None}.items()
    ]
    store_days = make_dataframe(
        spark,
        schemas.STORE_DAYS,
        [store_day(1, 2, 30), store_day(1, 3, 20), store_day(1, 4, 99)],
    )
    rebound = effects.rain_rebound(
        store_days, make_dataframe(spark, schemas.WEATHER, weather)
    )
    assert collect_rows(rebound, "rained_day_before", "change_pct") == [
        (False, 0.0),
        (True, 50.0),
    ]
