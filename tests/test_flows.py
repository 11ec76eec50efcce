"""End-to-end tests for the daily flows: stored outputs, failure recovery and idempotency."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from skytill import cli, schemas
from skytill.operators.fact import sales_fact
from skytill.plans import insights, load, nightly, updates
from skytill.plans.collect import DailyService
from skytill.plans.journal import resumable_run
from skytill.plans.sales_data import SalesData
from skytill.sources.database import Database
from skytill.sources.documents import FINAL_REPORT, REGION_DOCUMENT
from skytill.sources.http import FetchPolicy, to_bulk_transport
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse
from tests.builders import (
    HOT,
    MODERATE,
    TINY_CHAIN_INPUTS,
    daily_body,
    day,
    make_dataframe,
    write_inputs,
)
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    data_files,
    folder_text,
    collect_rows,
    table_files,
)

REPORT_WITHOUT_FINDINGS = (
    "# Weather and Sales Relationship Analysis\nDate generated: 2024-04-03\n\n"
    "## Summary\n- How weather affects sales in different regions\n"
    "- Which products are most sensitive to weather changes\n"
    "- How different store sizes perform in various weather conditions\n\n"
    "## Key Conclusions\n### Weather Impact by Region\nRegional analysis: \n\n"
    "### Weather-Sensitive Products\nWeather-sensitive products: \n\n"
    "### Store Performance by Size in Different Weather Conditions\nStore performance by size: \n\n\n"
    "## Detailed Insights\n\n### Regional Impact\n\n### Top Temperature-Sensitive Products\n\n"
    "### Top Rainfall-Sensitive Products\n\n### Store Performance by Size\n"
)


def stop(*_):
    raise OSError("stopped")


@pytest.fixture(scope="module")
def loaded(spark, tiny_chain, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("loaded"))
    cli.main(
        ["load", "--inputs", tiny_chain, "--warehouse", root, "--date", str(day(3))]
    )
    return Warehouse(spark, root)


def test_journal_resumes_failed_run_and_reruns_completed_run(warehouse):
    calls = []

    def run_job(second_step):
        with resumable_run(warehouse, "job") as journal:
            journal.run(first=lambda: calls.append("first"), second=second_step)
            journal.run(third=lambda: calls.append("third"))

    with pytest.raises(OSError):
        run_job(stop)
    assert calls == ["first"]
    for _ in range(5):
        run_job(lambda: None)
    assert calls == ["first", "third"] * 5


def test_load_is_idempotent(spark, tiny_chain, loaded):
    load.run_load(RawInputs(spark, tiny_chain), loaded)
    assert_matches_sql(load.load_summary(loaded), tiny_chain, "run_load_and_report")
    loaded.register_views()
    assert (
        spark.sql(
            "SELECT sum(total_sales) FROM sales_fact JOIN stores USING (store_id)"
        ).first()[0]
        == 445
    )


def test_insights_command_writes_final_report(loaded):
    cli.main(["insights", "--warehouse", loaded.root, "--date", str(day(3))])
    report = json.loads(folder_text(f"{loaded.root}/{FINAL_REPORT.folder}"))
    assert list(report) == [
        "title",
        "date_generated",
        "summary",
        "insights",
        "conclusions",
    ]
    assert [list(finding) for finding in report["insights"]["regional_findings"]][
        0
    ] == ["region", "impact", "note"]
    assert folder_text(f"{loaded.root}/{insights.REPORT_TEXT_FOLDER}").endswith(
        "### Regional Impact\n"
        "- Region Central: Insufficient data to determine rain impact\n"
        "- Region North: Sales increase by 50.00% on rainy days\n"
        "- Region South: Sales decrease by 0.00% on rainy days\n\n"
        f"### Top Temperature-Sensitive Products\n- Fan: Best at {HOT}, worst at Unknown, difference 300.00%\n\n"
        "### Top Rainfall-Sensitive Products\n- Umbrella: Performs better on rainy days, difference 150.00%\n\n"
        "### Store Performance by Size\n"
        f"- Large stores: Sales decrease by 40.00% on rainy days\n  + Best at: {MODERATE}, worst at: {HOT}\n"
        f"- Small stores: Sales increase by 325.00% on rainy days\n  + Best at: {HOT}, worst at: {MODERATE}\n"
    )


def test_failed_nightly_run_without_weather_resumes_and_reports_no_findings(
    spark, warehouse, tmp_path, monkeypatch
):
    input_dir = write_inputs(
        tmp_path / "inputs",
        **{**TINY_CHAIN_INPUTS, "weather_records": [], "weather_responses": []},
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(load, "build_fact", stop)
        nightly.run_nightly(RawInputs(spark, input_dir), warehouse, day(3))
    assert not Path(warehouse.root, "reports").exists()
    transaction_files = table_files(warehouse.transactions)

    cli.main(
        [
            "nightly",
            "--inputs",
            input_dir,
            "--warehouse",
            warehouse.root,
            "--date",
            str(day(3)),
            "--all-days",
        ]
    )
    assert table_files(warehouse.transactions) == transaction_files
    assert (
        folder_text(f"{warehouse.root}/{insights.REPORT_TEXT_FOLDER}")
        == REPORT_WITHOUT_FINDINGS
    )
    document = json.loads(folder_text(f"{warehouse.root}/{REGION_DOCUMENT.folder}"))
    assert document == {"title": "Weather Impact on Sales by Region", "findings": []}


def test_nightly_run_writes_only_requested_weather_partitions(
    spark, tiny_chain, warehouse
):
    rainy_response = daily_body(rain=9.0)

    def fake_transport(url, timeout_seconds):
        return (
            (200, rainy_response)
            if "latitude=21" in url and f"start_date={day(1)}" in url
            else (404, "unknown")
        )

    def list_second_day_files():
        tables = warehouse.weather, warehouse.collected_weather
        daily_weather_files = data_files(
            f"{warehouse.daily_weather_files.path}/file_date={day(2)}"
        )
        return [daily_weather_files, *(table_files(table, day(2)) for table in tables)]

    cli.main(
        [
            "nightly",
            "--inputs",
            tiny_chain,
            "--warehouse",
            warehouse.root,
            "--date",
            str(day(2)),
        ]
    )
    files_before = list_second_day_files()
    service = DailyService(
        "https://daily.invalid",
        to_bulk_transport(fake_transport, FetchPolicy(tasks=1)),
        wait_seconds=0,
    )
    nightly.run_nightly(
        RawInputs(spark, tiny_chain), warehouse, day(3), [day(1)], service
    )

    assert all(files_before) and list_second_day_files() == files_before
    assert (
        collect_rows(warehouse.weather_attempts.read(), "request_date")
        == [(day(1),)] * 4
    )
    assert collect_rows(warehouse.weather.read([day(1)]), "city", "rain_sum") == [
        ("Ash Ford", 9.0),
        ("Birch Bay", 9.0),
    ]
    assert (
        warehouse.sales_fact.read()
        .filter("is_rainy")
        .agg(F.sum("total_sales"))
        .first()[0]
        == 350
    )


def test_corrections_rewrite_only_changed_date_partitions(spark, tiny_chain, warehouse):
    data = SalesData(spark, tiny_chain)
    warehouse.weather.replace(data.weather)
    warehouse.sales_fact.replace(data.fact)
    files_before = [
        table_files(table, day(1))
        for table in (warehouse.weather, warehouse.sales_fact)
    ]
    corrections = [
        (day(1), "Ash Ford", "North", 25.0, 10.0, 0.0, 0.0),
        (day(2), "Ash Ford", "North", 31.0, 10.0, None, 0.0),
        (day(2), "Dún Eo", "Central", 22.0, 10.0, 1.0, 0.0),
    ]
    corrections = make_dataframe(spark, schemas.WEATHER, corrections)

    changes = collect_rows(
        updates.correct_weather(warehouse, corrections), "city", "action"
    )
    assert changes == [("Ash Ford", "updated"), ("Dún Eo", "inserted")]
    # Simulate retrying a run that failed before the refresh: reapplying the corrections is a no-op.
    assert updates.correct_weather(warehouse, corrections).isEmpty()
    assert updates.refresh_fact(warehouse) == [day(2)]
    assert updates.refresh_fact(warehouse) == []
    assert [
        table_files(table, day(1))
        for table in (warehouse.weather, warehouse.sales_fact)
    ] == files_before
    expected_df = sales_fact(
        data.transactions, data.stores, data.products, warehouse.weather.read()
    )
    assert_rows(warehouse.sales_fact.read(), expected_df)


def test_publish_preserves_values_and_recovers_from_duplicate_inserts(
    spark, loaded, monkeypatch
):
    edge_case_columns = {
        "store_id": col("store_id") + 2**60,
        "product_name": concat("product_name", lit(' "☂😀"\n')),
    }
    fact_df = loaded.sales_fact.read().withColumns(edge_case_columns)
    database = Database.for_session(spark)
    original_replace = Database.replace
    duplicate_dfs = [fact_df.limit(0), fact_df.limit(2)]
    monkeypatch.setattr(
        Database,
        "replace",
        lambda self, table, df: original_replace(
            self, table, df.union(duplicate_dfs.pop())
        ),
    )

    totals_df = load.publish_fact(fact_df, database, "published_fact")
    assert_rows(totals_df, [(day(1), 6, 1, 10, 205.0), (day(2), 4, 0, 10, 240.0)])
    assert_rows(database.read(spark, "published_fact"), fact_df, tolerance=0)
