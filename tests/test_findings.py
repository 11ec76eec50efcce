"""Tests for reports, findings and conclusions, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from skytill import schemas
from skytill.operators import fact, final_report, products, regions, reports, sizes
from skytill.plans.sales_data import SalesData
from skytill.session import materialize
from tests.builders import COOL, HOT, MODERATE, make_dataframe, store_day
from tests.compare import assert_rows, collect_rows

INSUFFICIENT_DATA_FINDING = (
    "Insufficient data to determine rain impact",
    None,
    None,
    None,
)
MISSING_DATA_NOTE = "Missing data for either rainy or non-rainy conditions"


@pytest.fixture(scope="module")
def tiny_fact(spark, tiny_chain):
    return materialize(SalesData(spark, tiny_chain).fact)


def product_days(spark, rows):
    """Build daily product sales from (name, temperature, rain flag, sales), using the name's code point as the ID."""
    schema = (
        "product_name string, temperature_max double, is_rainy boolean, total_sales double, "
        "product_id long, temperature_sensitivity string, rainfall_sensitivity string"
    )
    return make_dataframe(
        spark, schema, [(*row, ord(row[0]), "High", "High") for row in rows]
    )


def test_fact_table_preserves_all_sales_with_nullable_rain_flag(tiny_fact):
    rain_flags = dict(
        collect_rows(tiny_fact.filter("store_id > 3"), "location", "is_rainy")
    )
    assert rain_flags == {"Dún Eo": False, "Nowhere": None}
    assert tuple(tiny_fact.selectExpr("count(*)", "sum(total_sales)").first()) == (
        10,
        445.0,
    )


def test_store_days_from_fact_match_direct_aggregation(spark, tiny_chain, tiny_fact):
    expected_df = SalesData(spark, tiny_chain).store_days
    assert_rows(
        fact.store_days_from_fact(tiny_fact).select(expected_df.columns), expected_df
    )


def test_sales_reports_keep_sales_without_weather(tiny_fact):
    expected_by_region = [
        ("Central", False, 20.0, 20.0),
        ("North", False, 180.0, 45.0),
        ("North", True, 170.0, 85.0),
        ("South", False, 30.0, 30.0),
        ("South", True, 30.0, 30.0),
        ("West", None, 15.0, 15.0),
    ]
    assert_rows(reports.sales_by_region_weather(tiny_fact), expected_by_region)
    fan_sales_df = reports.product_sales_by_temperature(tiny_fact).filter(
        "product_name = 'Fan'"
    )
    assert_rows(
        fan_sales_df,
        [("Home", "Fan", MODERATE, 120.0, 3), ("Home", "Fan", HOT, 150.0, 4)],
    )


def test_means_per_calendar_day_and_per_store_day_differ(tiny_fact):
    per_date_df = reports.store_sales_by_size_weather(tiny_fact).filter(
        "is_rainy is not true"
    )
    assert collect_rows(per_date_df, "store_size", "avg_daily_sales") == [
        ("Large", 75.0),
        ("Medium", 15.0),
        ("Small", 80.0),
    ]
    per_store_day_df = sizes.size_rain_stats(
        fact.store_days_from_fact(tiny_fact)
    ).filter("is_rainy is not true")
    assert collect_rows(per_store_day_df, "store_size", "average_daily_sales") == [
        ("Large", 50.0),
        ("Small", 40.0),
    ]


def test_region_findings_with_zero_negative_and_missing_means(spark):
    sales_by_region = {
        "Flat": (30, 30),
        "Free": (0, 5),
        "Refunds": (-10, -5),
        "Halfway": (8, 8.01),
        None: (1, 2),
    }
    rows = [
        store_day(1, 1, dry_sales, False, region=name)
        for name, (dry_sales, _) in sales_by_region.items()
    ]
    rows += [
        store_day(1, 2, rainy_sales, True, region=name)
        for name, (_, rainy_sales) in sales_by_region.items()
    ]
    single_condition_regions = {"Arid": False, "Wet": True, "Unseen": None}
    rows += [
        store_day(1, 1, 5, is_rainy, region=name)
        for name, is_rainy in single_condition_regions.items()
    ]
    findings_df = regions.region_findings(
        regions.region_days(make_dataframe(spark, schemas.STORE_DAYS, rows))
    )
    expected = [
        ("Flat", "Sales decrease by 0.00% on rainy days", 0.0, 30.0, 30.0, None),
        ("Refunds", "Sales decrease by 50.00% on rainy days", -50.0, -10.0, -5.0, None),
        ("Halfway", "Sales increase by 0.13% on rainy days", 0.125, 8.0, 8.01, None),
        *[
            (name, *INSUFFICIENT_DATA_FINDING, MISSING_DATA_NOTE)
            for name in ("Free", "Arid", "Wet")
        ],
    ]
    assert_rows(findings_df, expected)


def test_size_findings_break_ties_by_coolest_band_and_allow_missing_bands(spark):
    rows = [
        store_day(1, 1, 5, high=35.0),
        store_day(1, 2, 5, high=28.0),
        store_day(2, 1, 5, high=0.0, size="Large"),
    ]
    store_days_df = make_dataframe(spark, schemas.STORE_DAYS, rows)
    assert_rows(
        sizes.size_band_means(store_days_df),
        [("Small", COOL, None), ("Small", MODERATE, 5.0), ("Small", HOT, 5.0)],
    )
    expected = [
        ("Small", *INSUFFICIENT_DATA_FINDING, MISSING_DATA_NOTE, MODERATE, MODERATE),
        ("Large", *INSUFFICIENT_DATA_FINDING, MISSING_DATA_NOTE, None, None),
    ]
    assert_rows(sizes.size_findings(store_days_df), expected)


def test_temperature_findings_rank_before_filtering_non_positive_means(spark):
    cool_and_hot_sales = {
        "A": (0, 90),
        "B": (10, 60),
        "C": (50, 10),
        "D": (10, 40),
        "G": (1, 1),
    }
    # These two products tie for fifth place, although their differences are unequal as doubles.
    cool_and_hot_sales.update({"f": (0.2, 0.4), "F": (0.1, 0.3)})
    rows = [
        (name, max_temp, False, sales)
        for name, pair in cool_and_hot_sales.items()
        for max_temp, sales in zip((20, 35), pair)
    ]
    rows += [("D", 28, False, 40), ("D", None, None, 10), ("D", 101, False, 999)]
    expected = [
        (2, "B", HOT, COOL, "500.00%"),
        (3, "C", COOL, HOT, "400.00%"),
        (4, "D", HOT, COOL, "300.00%"),
    ]
    assert_rows(
        products.temperature_findings(product_days(spark, rows)),
        [*expected, (5, "F", HOT, COOL, "200.00%")],
    )


def test_band_profiles_require_two_bands_overall_not_per_product(spark):
    assert products.band_profiles(
        product_days(spark, [("A", 20, False, 1), ("B", 21, False, 9)])
    ).isEmpty()
    findings_df = products.temperature_findings(
        product_days(spark, [("A", 20, False, 1), ("B", None, None, 9)])
    )
    assert_rows(
        findings_df,
        [(1, "A", COOL, COOL, "0.00%"), (2, "B", "Unknown", "Unknown", "0.00%")],
    )


def test_sensitivity_threshold_excludes_exactly_ten_percent(spark):
    dry_and_rainy_sales = {
        "A": (0.7, 0.77),
        "b": (100, 110.01),
        "C": (100, 50),
        "D": (-10, 50),
        "E": (0, 50),
    }
    rows = [
        (name, 20, False, dry_sales)
        for name, (dry_sales, _) in dry_and_rainy_sales.items()
    ]
    rows += [
        (name, 35, True, rainy_sales)
        for name, (_, rainy_sales) in dry_and_rainy_sales.items()
    ]
    product_days_df = product_days(spark, [*rows, ("F", 20, False, 5)])
    expected = [
        (1, "C", "non-rainy days", -50.0, "50.00%"),
        (2, "b", "rainy days", 10.01, "10.01%"),
    ]
    assert_rows(products.rainfall_findings(product_days_df), expected)

    products_df = make_dataframe(
        spark, schemas.PRODUCTS, [(ord(name), name) for name in "AbCDEFG"]
    )
    sensitivity_df = products.with_derived_sensitivity(
        products_df, product_days_df
    ).drop("product_id", "category", "price")
    high_sensitivity_rows = [
        ("b", 10.01, 10.01, "High", "High"),
        ("C", -50.0, 100.0, "High", "High"),
    ]
    default_sensitivity_rows = [
        (name, None, None, "medium", "medium") for name in "DEFG"
    ]
    assert_rows(
        sensitivity_df,
        [
            ("A", 10.0, 10.0, "medium", "medium"),
            *high_sensitivity_rows,
            *default_sensitivity_rows,
        ],
    )


def test_region_conclusion_starts_with_largest_change(spark):
    def build_conclusion(**changes):
        rows = [
            (name, f"Sales change by {change} on rainy days", change)
            for name, change in changes.items()
        ]
        return (
            final_report.region_conclusion(
                make_dataframe(spark, schemas.REGION_FINDING, rows)
            )
            .first()
            .content
        )

    assert build_conclusion(North=1.0, South=-5.0, Central=5.0, West=9.0) == (
        "Regional analysis: The South region is most affected by rain with a change of -5.0 on rainy days. "
        "Meanwhile, the North region shows a change of 1.0 on rainy days and the Central region 5.0 on rainy days."
    )
    assert (
        build_conclusion(North=1.0, South=2.0, Central=None)
        == build_conclusion()
        == "Regional analysis: "
    )


def test_size_conclusion_omits_comparisons_without_data_for_both_sizes(spark):
    def build_conclusion(*rows):
        return (
            final_report.size_conclusion(
                make_dataframe(spark, schemas.SIZE_FINDING, rows)
            )
            .first()
            .content
        )

    small_store_finding = {
        "store_size": "Small",
        "rainy_days_impact": "gains",
        "best_temperature_range": HOT,
    }
    assert build_conclusion(small_store_finding) == "Store performance by size: "
    assert build_conclusion(small_store_finding, ("Large", "losses")) == (
        "Store performance by size: Small stores have gains while large stores have losses. "
    )
