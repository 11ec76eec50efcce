"""Tests for the on-disk format of CSV reports and JSON documents."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import col, format_string

from skytill import schemas
from skytill.operators.relational import union_all
from skytill.sources import reports
from skytill.sources.documents import PRODUCT_DOCUMENT
from tests.builders import make_dataframe
from tests.compare import assert_rows, data_files, folder_text, collect_rows


def test_report_is_sorted_by_key_with_nulls_last(spark, tmp_path):
    report = reports.PRODUCT_SALES_BY_TEMPERATURE
    special_chars_row = ("Toys, Games", 'The "big"\nkite ', "Hot", 0.1, 2)
    rows = [
        (None, "a", "Hot", 1.5, 1),
        special_chars_row,
        ("Home", None, "Hot", 3.0, 3),
    ]
    report.write(make_dataframe(spark, report.columns, [("Stale",)]), tmp_path)
    report.write(make_dataframe(spark, report.columns, rows).repartition(3), tmp_path)
    assert folder_text(tmp_path / report.folder) == (
        "category,product_name,temperature_range,total_sales,total_quantity\n"
        'Home,,Hot,3.0,3\n"Toys, Games","The ""big""\nkite ",Hot,0.1,2\n,a,Hot,1.5,1\n'
    )
    assert_rows(report.read(spark, tmp_path), rows, tolerance=0)


def test_empty_stats_reports_include_display_headers(spark, tmp_path):
    product_metric_headers = (
        "Average Daily Quantity,Total Quantity,Average Daily Sales,Total Sales"
    )
    cases = [
        (
            reports.REGION_RAIN_STATS,
            "Region,Had Rain,Average Daily Sales,Total Sales,Number of Days",
        ),
        (
            reports.PRODUCT_RAIN_STATS,
            f"Product,Category,Rainfall Sensitivity,Is Rainy,{product_metric_headers}",
        ),
        (
            reports.PRODUCT_TEMPERATURE_STATS,
            f"Product,Category,Temperature Sensitivity,Temperature Range,{product_metric_headers}",
        ),
        (
            reports.SIZE_RAIN_STATS,
            "Store Size,Is Rainy,Average Daily Sales,Total Sales,Count,Average Daily Units,Total Units",
        ),
    ]
    for report, header in cases:
        report.write(make_dataframe(spark, report.columns, []), tmp_path)
        assert folder_text(tmp_path / report.folder) == header + "\n"


@pytest.mark.parametrize("count", [0, 1, 120_000])
def test_document_round_trips_as_single_json_value_at_any_size(
    spark, tmp_path, cluster_sized, count
):
    def make_findings(schema, ids_df):
        products_df = ids_df.select(
            col("id").alias("position"),
            format_string('"%d",\n]é', "id").alias("product"),
        )
        return union_all([products_df, make_dataframe(spark, schema, [])])

    findings_by_section = {
        "temperature_sensitive_products": make_findings(
            schemas.TEMPERATURE_FINDING, spark.range(2, 5, 2)
        ),
        "rainfall_sensitive_products": make_findings(
            schemas.RAINFALL_FINDING, spark.range(1, count + 1).repartition(3)
        ),
    }
    PRODUCT_DOCUMENT.write(findings_by_section, tmp_path)
    folder = tmp_path / PRODUCT_DOCUMENT.folder
    names = [f'"{n}",\n]é' for n in range(1, count + 1)]
    assert json.loads(folder_text(folder)) == {
        "title": "Product Weather Sensitivity Insights",
        "temperature_sensitive_products": [
            {"product": '"2",\n]é'},
            {"product": '"4",\n]é'},
        ],
        "rainfall_sensitive_products": [{"product": name} for name in names],
    }
    assert (
        max(path.read_text().count("\n") for path in data_files(folder))
        <= 6 + count / 4
    )

    stored_sections = PRODUCT_DOCUMENT.read(spark, tmp_path)
    assert collect_rows(
        stored_sections["temperature_sensitive_products"], "position"
    ) == [(1,), (2,)]
    rainfall_df = stored_sections["rainfall_sensitive_products"].select(
        "position", "product"
    )
    assert sorted(rainfall_df.collect()) == list(enumerate(names, 1))
