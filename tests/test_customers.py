"""Tests comparing product pairs with brute-force counts, and sketch estimates with exact results."""

from __future__ import annotations

import bisect
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, floor, lit, when

from skytill import schemas
from skytill.operators import baskets, sketches
from skytill.queries import customers
from tests.builders import day, make_dataframe, store_day
from tests.compare import assert_rows, run_sql

ITEMS_SCHEMA = "transaction_id string, store_id long, date date, is_rainy boolean, product_id long, quantity long"


def brute_force_pairs(items):
    products_by_basket = defaultdict(list)
    for invoice, store, date, rainy, product, quantity in items:
        if quantity > 0 and rainy is not None:
            products_by_basket[rainy, invoice, store, date].append(product)
    basket_counts = Counter(key[0] for key in products_by_basket)
    support = Counter(
        (key[0], product)
        for key, products in products_by_basket.items()
        for product in products
    )
    pair_counts = Counter(
        (key[0], *pair)
        for key, products in products_by_basket.items()
        for pair in itertools.combinations(sorted(products), 2)
    )
    return [
        (r, a, b, n, n * basket_counts[r] / support[r, a] / support[r, b])
        for (r, a, b), n in pair_counts.items()
        if n >= 5
    ]


def test_product_pairs_are_exact_when_large_baskets_are_processed_separately(spark):
    rng, items = random.Random(2), []
    for i in range(150):
        basket_key = (f"I{i // 2}", i % 2, day(i % 3), [True, False, None][i % 3])
        products = rng.sample(range(30), rng.choice([1, 2, 4, 4, 9, 25]))
        items += [
            (*basket_key, product, rng.choice([1, 1, 1, 2, 0, -1]))
            for product in products
        ]
    expected = brute_force_pairs(items)
    assert 100 < len(expected) < 800
    assert_rows(
        baskets.frequent_product_pairs(
            make_dataframe(spark, ITEMS_SCHEMA, items), large_basket=4
        ),
        expected,
    )


def test_large_basket_is_not_exploded_into_pairs(spark):
    # A basket of 50,000 frequent products would generate over a billion pairs.
    product = (col("id") % 50_000).alias("product_id")
    invoice = (
        when(col("id") < 50_000, -1).otherwise(floor(col("id") / 2)).cast("string")
    )
    constant_columns = {
        "store_id": lit(1),
        "date": lit(day(1)),
        "is_rainy": lit(True),
        "quantity": lit(1),
    }
    items = (
        spark.range(250_000)
        .select(invoice.alias("transaction_id"), product)
        .withColumns(constant_columns)
    )
    pairs = baskets.frequent_product_pairs(items)
    assert_rows(
        pairs.groupBy(col("product_b") - col("product_a"), "baskets").count(),
        [(1, 5, 25_000)],
    )


def test_product_pairs_match_brute_force_on_six_months_of_sales(spark, medium_inputs):
    items = run_sql(medium_inputs, "located_transactions").select(
        *[column.split()[0] for column in ITEMS_SCHEMA.split(", ")]
    )
    assert_rows(
        customers.product_pairs_by_weather(spark, medium_inputs),
        brute_force_pairs(items.fetchall()),
    )


def test_distinct_customer_estimates_are_within_five_percent(spark, medium_inputs):
    query = """
        SELECT region, is_rainy, period, count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), 'all']) AS period FROM result) GROUP BY ALL
    """
    exact_counts = {
        row[:3]: row[3]
        for row in run_sql(medium_inputs, "located_transactions", query).fetchall()
    }
    estimates = {
        row[:3]: row[3]
        for row in customers.approx_customers_by_weather(spark, medium_inputs).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, count * 0.05)
        for key, count in exact_counts.items()
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, medium_inputs):
    query = "SELECT store_size, is_rainy, list(daily_sales ORDER BY daily_sales) FROM result GROUP BY ALL"
    rows = run_sql(medium_inputs, "store_daily_sales", query).fetchall()
    groups = {row[:2]: row[2] for row in rows if None not in row}
    estimates = customers.approx_daily_sales_quantiles(spark, medium_inputs).collect()
    assert {row[:3] for row in estimates} == {
        (*key, percentile) for key in groups for percentile in (10, 50, 90, 99)
    }
    for size, rainy, percentile, count, sales in estimates:
        values = groups[size, rainy]
        target_rank = count * percentile / 100
        tolerance = count * 0.005 + 1
        assert count == len(values) and sales in values
        assert (
            bisect.bisect_left(values, sales) + 1 - tolerance
            <= target_rank
            <= bisect.bisect_right(values, sales) + tolerance
        )


def test_sketches_are_exact_on_small_edge_case_inputs(spark):
    visits = [
        (day(n), None, None, customer)
        for n, customer in [(1, 2**40), (2, 2**40), (2, 0), (31, 0)]
    ]
    visits = make_dataframe(
        spark, "date date, region string, is_rainy boolean, customer_id long", visits
    )
    counts = sketches.customers_by_period(sketches.customer_sketches(visits))
    assert_rows(
        counts,
        [
            (None, None, "2024-04", 2),
            (None, None, "2024-05", 1),
            (None, None, "all", 2),
        ],
    )

    store_days = [
        store_day(1, n, sales) for n, sales in enumerate([-5, 0, 0, 0, 0, 7, 7])
    ]
    store_days += [store_day(2, 1, 99, rainy=None), store_day(3, 1, 99, size=None)]
    quantiles = sketches.daily_sales_quantiles(
        make_dataframe(spark, schemas.STORE_DAYS, store_days)
    ).drop("store_size", "is_rainy")
    assert_rows(quantiles, [(10, 7, -5.0), (50, 7, 0.0), (90, 7, 7.0), (99, 7, 7.0)])


def assert_frequent(estimates, counts):
    for rainy in {flag for flag, _ in counts}:
        exact_counts = {
            product: count for (flag, product), count in counts.items() if flag == rainy
        }
        total, reported = sum(exact_counts.values()), [
            row for row in estimates if row.is_rainy == rainy
        ]
        heavy_hitters = {
            product for product, count in exact_counts.items() if count >= total * 0.005
        }
        assert heavy_hitters <= {row.product_id for row in reported}
        for _, product, estimate, all_transactions in reported:
            assert all_transactions == total and exact_counts[product] >= total * 0.004
            assert abs(estimate - exact_counts[product]) <= total * 0.001


def test_frequent_product_estimates_are_within_error_bounds(spark, medium_inputs):
    rows = (
        run_sql(medium_inputs, "located_transactions")
        .filter("is_rainy IS NOT NULL")
        .select("is_rainy, product_id")
    )
    assert_frequent(
        customers.approx_frequent_products(spark, medium_inputs).collect(),
        Counter(rows.fetchall()),
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    rows = [
        (True, product) for product in [-1] * 1000 + [-2] * 799 + list(range(198_201))
    ]
    random.Random(4).shuffle(rows)
    transactions = make_dataframe(spark, "is_rainy boolean, product_id long", rows)
    assert_frequent(sketches.frequent_products(transactions).collect(), Counter(rows))
