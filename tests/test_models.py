"""Validate the models against reference numerical solutions and by their accuracy on holdout data."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from skytill import schemas
from skytill.models import (
    bootstrap,
    climate,
    demand_factors,
    fixed_effects,
    regression,
    sales_forecast,
    sensitivity,
)
from skytill.operators.regions import region_days
from skytill.plans.sales_data import SalesData
from skytill.queries import models
from skytill.session import materialize
from tests.builders import day, make_dataframe, store_day
from tests.compare import assert_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def store_days(spark, medium_inputs):
    return materialize(
        SalesData(spark, medium_inputs).store_days.select(schemas.STORE_DAYS.names)
    )


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_net_rain_effects_match_dummy_variable_least_squares(spark, store_days):
    rng = random.Random(6)
    # Edge cases: two groups of stores with disjoint dates, a long cycle of stores linked by overlapping dates,
    # stores with identical weather, and a single-row region.
    edge_cases = []
    for s, n in itertools.product(range(6), range(5)):
        edge_cases.append(
            store_day(
                s,
                n + 50 * (s % 2),
                rng.randint(1, 99),
                rng.random() < 0.4,
                region="Split",
            )
        )
    for s, n in itertools.product(range(40), range(2)):
        edge_cases.append(
            store_day(s, (s + n) % 40, rng.randint(1, 99), s + n == 0, region="Ring")
        )
    edge_cases += [
        store_day(s, n, rng.randint(1, 99), n % 3 == 0, region="One city")
        for s in range(4)
        for n in range(s, 20)
    ]
    store_days_df = store_days.unionByName(
        make_dataframe(
            spark, schemas.STORE_DAYS, [*edge_cases, store_day(1, 1, 5, region="Lone")]
        )
    )

    expected = []
    for region, pdf in (
        to_pandas(store_days_df).dropna(subset=["region", "is_rainy"]).groupby("region")
    ):
        dummies = np.hstack(
            [pd.get_dummies(pdf[name]).to_numpy(float) for name in ("store_id", "date")]
        )
        targets = pdf[["is_rainy", "daily_sales"]].to_numpy(float)
        rain_resid, sales_resid = (
            targets - dummies @ np.linalg.lstsq(dummies, targets, rcond=1e-10)[0]
        ).T
        effect = (
            float(rain_resid @ sales_resid / (rain_resid @ rain_resid))
            if rain_resid @ rain_resid > 1e-9
            else None
        )
        expected.append(
            (region, pdf.store_id.nunique(), pdf.date.nunique(), len(pdf), effect)
        )
    assert {"Lone", "One city"} <= {row[0] for row in expected if row[-1] is None}
    assert_rows(fixed_effects.net_rain_effects(store_days_df), expected, tolerance=1e-7)


def test_net_rain_effects_are_unchanged_when_a_region_spans_tasks(store_days, request):
    expected = fixed_effects.net_rain_effects(store_days).collect()
    request.getfixturevalue("cluster_sized")
    assert_rows(fixed_effects.net_rain_effects(store_days), expected, tolerance=1e-7)


def test_demand_factors_match_iterative_proportional_fitting(store_days):
    pdf = (
        to_pandas(store_days)
        .query("daily_units > 0 and 0 < temperature_max <= 100")
        .dropna(subset="is_rainy")
    )
    levels = {
        "store": pdf.store_id,
        "weekday": pdf.date.map(lambda date: str(date.isoweekday())),
        "rain": pdf.is_rainy.map({True: "rainy", False: "dry"}),
        "band": pdf.temperature_max.map(
            lambda temp: "cool" if temp <= 25 else "moderate" if temp <= 30 else "hot"
        ),
    }
    factors = pd.DataFrame(1.0, pdf.index, list(levels))
    for _ in range(150):
        for name, level in levels.items():
            fitted = factors.prod(axis=1).groupby(level).transform("sum")
            factors[name] *= pdf.daily_units.groupby(level).transform("sum") / fitted
    expected = []
    for name, base_level in {"weekday": "1", "rain": "dry", "band": "cool"}.items():
        factor = factors[name].groupby(levels[name]).first()
        for level, units in pdf.daily_units.groupby(levels[name]):
            expected.append(
                (
                    name,
                    level,
                    len(units),
                    int(units.sum()),
                    float(factor[level] / factor[base_level]),
                )
            )
    assert_rows(demand_factors.fit_demand_factors(store_days), expected)


def test_demand_factors_handle_missing_levels_and_extreme_effects(spark):
    rows = [store_day(store, 2, 0, False, high=35.0, units=store) for store in (1, 2)]
    rows += [
        store_day(store, 9, 0, True, high=35.0, units=store * 500) for store in (1, 2)
    ]
    factors_df = demand_factors.fit_demand_factors(
        make_dataframe(spark, schemas.STORE_DAYS, rows)
    ).select("level", "multiplier")
    assert_rows(factors_df, [("2", 1.0), ("dry", 1.0), ("rainy", 500.0), ("hot", 1.0)])
    assert demand_factors.fit_demand_factors(
        make_dataframe(spark, schemas.STORE_DAYS, [])
    ).isEmpty()


def compute_expected_regression_fits(observations: pd.DataFrame):
    for key, pdf in observations.dropna().groupby(["region", "category"]):
        is_weekend = [date.weekday() >= 5 for date in pdf.date]
        design = np.column_stack(
            [np.ones(len(pdf)), pdf.temperature_max, pdf.is_rainy, is_weekend]
        ).astype(float)
        sales = pdf.total_sales.to_numpy()
        coefficients, _, rank, _ = np.linalg.lstsq(design, sales, rcond=1e-10)
        r_squared = (
            float(1 - np.var(sales - design @ coefficients) / np.var(sales))
            if np.ptp(sales)
            else None
        )
        yield *key, len(pdf), *(
            [*coefficients.tolist(), r_squared] if rank == 4 else [None] * 5
        )


def test_category_regression_matches_least_squares(spark, medium_inputs):
    aggregation_sql = """
        SELECT region, category, store_id, date, temperature_max, is_rainy, sum(cents) / 100 AS total_sales
        FROM result GROUP BY ALL
    """
    expected = compute_expected_regression_fits(
        run_sql(medium_inputs, "fact_in_cents", aggregation_sql).df()
    )
    assert_rows(
        models.category_weather_regression(spark, medium_inputs),
        expected,
        tolerance=1e-7,
    )


def test_category_regression_handles_collinear_predictors_and_constant_sales(spark):
    cases = {
        "constant sales": lambda n: (n * 1.1, n % 3 == 0, 0.7),
        "never rains": lambda n: (n * 1.1, False, float(n)),
        "constant temperature": lambda n: (20.1, n % 3 == 0, float(n)),
        "rain sets the temperature": lambda n: (
            20.1 + 0.3 * (n % 3 == 0),
            n % 3 == 0,
            float(n),
        ),
        "rains at weekends": lambda n: (n * 1.1, day(n).weekday() >= 5, float(n)),
    }
    schema = "region string, category string, date date, temperature_max double, is_rainy boolean, total_sales double"
    df = make_dataframe(
        spark,
        schema,
        [
            ("N", name, day(n), *make_values(n))
            for name, make_values in cases.items()
            for n in range(21)
        ],
    )
    assert_rows(
        regression.fit_category_weather_models(df.repartition(3)),
        compute_expected_regression_fits(to_pandas(df)),
    )


def test_bootstrap_intervals_are_deterministic_and_match_numpy_reference(store_days):
    region_days_df = materialize(region_days(store_days))
    rng = np.random.default_rng(0)
    intervals = bootstrap.rain_effect_intervals(region_days_df).collect()
    sales = to_pandas(region_days_df).groupby(["region", "had_rain"]).daily_sales
    counts = sales.size().unstack(fill_value=0)
    assert {row.region for row in intervals} == set(
        counts.index[counts.min(axis=1) >= 10]
    )
    for row in intervals:
        rainy, dry = (
            sales.get_group((row.region, had_rain)).to_numpy()
            for had_rain in (True, False)
        )
        assert row[1:4] == (
            len(rainy),
            len(dry),
            pytest.approx((rainy.mean() / dry.mean() - 1) * 100),
        )
        means = [
            rng.choice(sample, (40_000, len(sample))).mean(axis=1)
            for sample in (rainy, dry)
        ]
        bounds = np.percentile((means[0] / means[1] - 1) * 100, [1, 4, 96, 99])
        assert (
            bounds[0] < row.ci_low < bounds[1] and bounds[2] < row.ci_high < bounds[3]
        )
    assert_rows(
        bootstrap.rain_effect_intervals(region_days_df.repartition(5)),
        intervals,
        tolerance=0,
    )


def test_bootstrap_requires_minimum_days_and_skips_resamples_without_dry_sales(spark):
    dry_sales = {
        "Steady": [2.0] * 10,
        "Mostly shut": [0.0] * 9 + [10.0],
        "Short": [2.0] * 9,
        "Refunds": [-1.0] * 10,
    }
    rows = [
        (region, False, sales)
        for region, daily_sales in dry_sales.items()
        for sales in daily_sales
    ]
    rows += [(region, True, 3.0) for region in dry_sales] * 10
    region_days_df = make_dataframe(
        spark, "region string, had_rain boolean, daily_sales double", rows
    )
    # For "Mostly shut", the only dry day with sales is sampled once in most valid resamples,
    # and more than three times in under 2%.
    expected = [
        ("Steady", 10, 10, 50.0, 50.0, 50.0),
        ("Mostly shut", 10, 10, 200.0, 0.0, 200.0),
    ]
    assert_rows(
        bootstrap.rain_effect_intervals(region_days_df, resamples=40_000), expected
    )


def test_forecast_beats_baseline_without_holdout_leakage(store_days, tmp_path):
    result = to_pandas(sales_forecast.backtest(store_days, f"{tmp_path}/first"))
    errors = {
        name: ((result[name] - result.actual_sales) ** 2).sum()
        for name in ("predicted_sales", "baseline_sales")
    }
    assert (
        result.date.nunique() == 28
        and errors["predicted_sales"] < 0.95 * errors["baseline_sales"]
    )

    masked_sales = when(col("date") >= result.date.min(), 0.0).otherwise(
        col("daily_sales")
    )
    rerun_df = sales_forecast.backtest(
        store_days.withColumn("daily_sales", masked_sales), f"{tmp_path}/second"
    )
    assert_rows(
        rerun_df.drop("actual_sales"),
        result.drop(columns="actual_sales").itertuples(index=False),
    )


@pytest.mark.parametrize(
    "training, baseline",
    [([], 0.0), ([store_day(1, 1, 10), store_day(1, 2, 20), store_day(2, 1, -6)], 8.0)],
)
def test_forecast_handles_new_stores_without_weather(
    spark, tmp_path, training, baseline
):
    store_days_df = make_dataframe(
        spark,
        schemas.STORE_DAYS,
        [*training, store_day(9, 60, 5, None, None, None, None)],
    )
    [row] = sales_forecast.backtest(store_days_df, str(tmp_path)).collect()
    assert row.baseline_sales == baseline and np.isfinite(row.predicted_sales)


def test_sensitivity_scores_rank_holdout_products_without_label_leakage(
    spark, medium_inputs
):
    data = SalesData(spark, medium_inputs)
    fact_df = materialize(data.fact.select("product_id", "is_rainy"))
    scores = to_pandas(sensitivity.score_rainfall_sensitivity(data.products, fact_df))
    assert len(scores) == data.products.count() and scores.score.between(0, 1).all()
    holdout = scores[scores.split == "test"].groupby("is_high").score
    assert (
        np.greater.outer(
            holdout.get_group(True).to_numpy(), holdout.get_group(False).to_numpy()
        ).mean()
        > 0.85
    )

    label = col("rainfall_sensitivity")
    masked_label = when(
        (col("product_id") % 5 == 0) & label.isNotNull(), "HIGH"
    ).otherwise(label)
    rerun_df = sensitivity.score_rainfall_sensitivity(
        data.products.withColumn("rainfall_sensitivity", masked_label), fact_df
    )
    assert_rows(
        rerun_df.select("product_id", "score"),
        scores[["product_id", "score"]].itertuples(index=False),
    )


def test_sensitivity_scores_without_labels_or_sales(spark):
    products_df = make_dataframe(spark, schemas.PRODUCTS, [(1,)])
    fact_df = make_dataframe(spark, schemas.SALES_FACT, [])
    assert_rows(
        sensitivity.score_rainfall_sensitivity(products_df, fact_df),
        [(1, "unlabelled", None, 0.5)],
    )


def test_cities_are_assigned_to_the_nearest_centroid(spark, data_root):
    zones_df = models.city_climate_clusters(spark, f"{data_root}/sf0.1")
    cities = to_pandas(zones_df)
    features = cities[list(climate.CLIMATE_FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(cities.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        distances[cities.index, cities.cluster_id - 1] - distances.min(axis=1)
    ).max() <= 0.04
    assert_rows(
        climate.cluster_climate_zones(zones_df.drop("cluster_id").repartition(5)),
        zones_df,
    )


@pytest.mark.parametrize(
    "shares, zones",
    [([], 0), ([0.1] * 7, 1), ([0.1, 0.1, 0.9], 2), ([0.1] * 9 + [0.11, 0.9], 3)],
)
def test_no_cluster_is_empty_given_enough_distinct_cities(spark, shares, zones):
    schema = "city int, mean_max double, mean_min double, rainy_share double"
    result_df = climate.cluster_climate_zones(
        make_dataframe(
            spark, schema, [(n, 20.1, 10.1, share) for n, share in enumerate(shares)]
        )
    )
    assignments = set(collect_rows(result_df, "rainy_share", "cluster_id"))
    assert len(assignments) == len({zone for _, zone in assignments}) == zones
