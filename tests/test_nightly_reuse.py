"""Tests that the nightly job reuses results instead of recomputing them. All test data is synthetic."""

from __future__ import annotations

import itertools

import pytest

from skytill import schemas
from skytill.operators import products, sampling
from skytill.operators.tiles import TILE
from skytill.plans import insights, load, nightly
from skytill.sources.inputs import RawInputs
from tests.builders import (
    TINY_CHAIN_INPUTS,
    timestamp_at,
    day,
    make_dataframe,
    line,
    write_inputs,
)
from tests.compare import assert_rows, table_files
from tests.test_flows import stop


@pytest.fixture
def product_days(spark):
    """Product-day rows with duplicates, nulls, and temperatures at and beyond the band boundaries."""
    max_temps = [
        None,
        float("nan"),
        -3.0,
        0.0,
        0.5,
        25.0,
        25.5,
        30.0,
        31.0,
        100.0,
        101.0,
    ]
    combinations = itertools.product(
        ["Fan", "Cap", None],
        ["Home", None],
        ["High", None],
        [True, False, None],
        max_temps,
    )
    rows = [
        (
            n % 4,
            name,
            category,
            level,
            level,
            day(1),
            is_rainy,
            max_temp,
            n % 5 or None,
            n % 7 * (3.07 if is_rainy else 1) or None,
        )
        for n, (name, category, level, is_rainy, max_temp) in enumerate(combinations)
    ]
    rows.append((9, "Unsold", "Home", "High", "High", day(1), True, 20.0, None, None))
    return make_dataframe(spark, schemas.PRODUCT_DAYS, rows + rows[::3])


@pytest.fixture
def without_reports(monkeypatch):
    for name in ("run_roll_up_stages", "run_report_stages", "run_insight_stages"):
        monkeypatch.setattr(nightly, name, lambda *_, **__: None)


def test_backfill_does_not_rewrite_transactions_or_other_fact_partitions(
    spark, tmp_path, warehouse, without_reports
):
    lines = TINY_CHAIN_INPUTS["invoice_lines"] * 2 + [
        line(None, timestamp_at(2)),
        line("N", timestamp_at(2), 2, quantity=None, total=None),
    ]
    inputs = RawInputs(
        spark,
        write_inputs(
            tmp_path / "inputs", **{**TINY_CHAIN_INPUTS, "invoice_lines": lines}
        ),
    )
    previous_run = nightly.run_nightly(inputs, warehouse, day(3), [day(1)])
    files_before = table_files(warehouse.transactions), table_files(
        warehouse.sales_fact, day(1)
    )

    nightly.run_nightly(inputs, warehouse, day(3), [day(2), day(7)], after=previous_run)
    assert (
        table_files(warehouse.transactions),
        table_files(warehouse.sales_fact, day(1)),
    ) == files_before
    assert warehouse.sales_fact.read().filter("is_rainy").count() == 4
    assert_rows(
        warehouse.sales_fact.read(),
        load.build_fact_from_warehouse(warehouse),
        tolerance=0,
    )


def test_sales_are_reloaded_unless_known_to_be_up_to_date(
    spark, tiny_chain, warehouse, without_reports, monkeypatch
):
    loads, inputs = [], RawInputs(spark, tiny_chain)
    monkeypatch.setattr(
        nightly,
        "run_table_stages",
        lambda journal, *_: journal.run(load=lambda: loads.append("all")),
    )
    monkeypatch.setattr(
        nightly, "run_weather_stages", lambda *_: loads.append("weather")
    )

    def run_job(inputs, previous_run):
        return nightly.run_nightly(
            inputs, warehouse, day(3), [day(2)], after=previous_run
        )

    state = run_job(inputs, run_job(inputs, None))
    run_job(RawInputs(spark, tiny_chain), state)
    warehouse.stores.replace(make_dataframe(spark, schemas.STORES, []))
    run_job(inputs, state)
    assert loads == ["all", "weather", "all", "all"]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(nightly, "run_insight_stages", stop)
        run_job(inputs, None)
    assert run_job(inputs, None) is None


def test_partial_build_of_a_large_fact_table_uses_tiles(
    spark, tiny_chain, warehouse, monkeypatch
):
    load.load_dimensions(warehouse, RawInputs(spark, tiny_chain))
    sales = [
        (f"N{n}", day(n % 8 + 1), n % 5 + 1, n % 3 + 10, 1, n / 100, n)
        for n in range(8000)
    ]
    warehouse.transactions.replace(
        make_dataframe(spark, schemas.TIMED_TRANSACTIONS, sales)
    )
    warehouse.weather.replace(
        make_dataframe(
            spark, schemas.WEATHER, [(day(2), "Cedar", "South", 30.0, 20.0, 1.0, 1.0)]
        )
    )
    expected_df = load.build_fact_from_warehouse(warehouse).filter(
        f"date <= '{day(4)}'"
    )
    monkeypatch.setattr(
        sampling,
        "LARGE_TABLE_BYTES",
        sampling.source_bytes(warehouse.transactions.read()) - 1,
    )
    monkeypatch.setattr(sampling, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)

    fact_df = load.build_fact_from_warehouse(warehouse, [day(n) for n in (1, 2, 3, 4)])
    assert TILE in fact_df.columns
    assert_rows(fact_df.drop(TILE), expected_df, tolerance=0)
    assert load.build_fact_from_warehouse(warehouse, []).isEmpty()


@pytest.mark.parametrize(
    "analysis",
    [
        "product_temperature_stats",
        "product_rain_stats",
        "temperature_findings",
        "rainfall_findings",
    ],
)
def test_pre_aggregating_product_days_preserves_results(product_days, analysis):
    analyse = getattr(products, analysis)
    expected = analyse(product_days).collect()
    assert expected
    assert_rows(
        analyse(products.aggregate_product_days(product_days)), expected, tolerance=0
    )
    assert analyse(products.aggregate_product_days(product_days.limit(0))).isEmpty()


def test_product_analyses_share_one_scan_of_product_days(
    product_days, warehouse, monkeypatch
):
    warehouse.fact_by_product.replace(product_days)
    input_files = []
    for name in (
        "product_temperature_stats",
        "product_rain_stats",
        "temperature_findings",
        "rainfall_findings",
    ):
        analyse = getattr(products, name)
        monkeypatch.setattr(
            products,
            name,
            lambda df, original=analyse: input_files.append(df.inputFiles())
            or original(df),
        )
    insights.analyse_products(warehouse)
    assert len(input_files) == 4 and not any(
        "fact_by_product" in path for paths in input_files for path in paths
    )
