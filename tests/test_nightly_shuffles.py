"""Tests for shuffles and broadcasts in the nightly job. All test data is synthetic."""

from __future__ import annotations

from pyspark.sql.functions import lit, repeat

from skytill import schemas
from skytill.operators.tiles import TileGrid
from skytill.plans import load, nightly
from skytill.session import materialize
from skytill.sources.http import recorded
from skytill.sources.inputs import RawInputs
from tests.builders import day, make_dataframe
from tests.compare import assert_matches_sql, assert_rows
from tests.test_query_plans import get_physical_plan


def test_nightly_reports_reuse_rollup_tables(spark, tiny_chain, warehouse, monkeypatch):
    source_tables = {}
    original_export = load.export_report

    def spy_export(warehouse, df, name):
        source_tables[name] = {
            path.partition("/_data/")[0].rpartition("/")[2] for path in df.inputFiles()
        }
        original_export(warehouse, df, name)

    monkeypatch.setattr(load, "export_report", spy_export)
    inputs = RawInputs(spark, tiny_chain)
    load.load_weather(warehouse, inputs.weather_records)
    nightly.run_nightly(inputs, warehouse, day(3), [])
    assert source_tables == {
        "report_sales_by_region_weather": {"sales_fact"},
        "report_product_sales_by_temperature": {"fact_by_product"},
        "report_store_sales_by_size_weather": {"fact_by_store"},
    }
    for name, (_, report) in load.SALES_REPORTS.items():
        assert_matches_sql(report.read(spark, warehouse.root), tiny_chain, name)


def test_tiling_shuffles_amounts_as_cents_without_precision_loss(spark, monkeypatch):
    amounts = [None, 0.0, 0.07, -19.99, 56.98, 9_999_999_999_999.99]
    sales_df = make_dataframe(
        spark,
        schemas.TRANSACTIONS,
        [{"date": day(1), "product_id": 10, "total_amount": n} for n in amounts],
    )
    shuffled_types = []
    original_repartition = type(sales_df).repartitionById

    def spy_repartition(df, *args):
        shuffled_types.append(dict(df.dtypes)["total_amount"])
        return original_repartition(df, *args)

    monkeypatch.setattr(type(sales_df), "repartitionById", spy_repartition)
    assert_rows(
        TileGrid(2, 2).deal(sales_df).select(*sales_df.columns), sales_df, tolerance=0
    )
    assert shuffled_types == ["bigint"]


def test_replayed_responses_are_not_broadcast(spark):
    requests_df = materialize(spark.range(5000).toDF("response_id"))
    response_columns = {
        "fetched_at": lit(day(1)),
        "http_status": lit(200),
        "body": repeat(lit("{}"), 500),
    }
    responses_df = recorded(
        materialize(requests_df.withColumns(response_columns)), ["response_id"]
    )(requests_df, 1)
    assert "Broadcast" not in get_physical_plan(responses_df)
    assert responses_df.filter("http_status = 200").count() == 5000
