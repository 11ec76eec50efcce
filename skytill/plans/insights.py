"""Insights pipeline: region, product and store size analyses of the fact table, plus the final report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, repeat

from skytill.operators import fact, final_report, products, regions, sizes
from skytill.operators.final_report import ReportSections
from skytill.operators.ordering import add_row_number
from skytill.operators.sampling import sample_if_large
from skytill.plans.journal import Journal, resumable_run
from skytill.session import materialize, scratch_table, run_concurrently
from skytill.sources import reports
from skytill.sources.documents import (
    FINAL_REPORT,
    PRODUCT_DOCUMENT,
    REGION_DOCUMENT,
    SIZE_DOCUMENT,
)
from skytill.sources.exports import replacing
from skytill.sources.warehouse import Warehouse

REPORT_TEXT_FOLDER = "final_report/text"


def build_region_findings(store_days: DataFrame) -> ReportSections:
    """Build the regional findings section, ordered by region."""
    findings = regions.region_findings(regions.region_days(store_days))
    return {"regional_findings": add_row_number(findings, ["region"], "position")}


def build_size_findings(store_days: DataFrame) -> ReportSections:
    """Build the store size findings section, ordered by store size."""
    return {
        "store_size_findings": add_row_number(
            sizes.size_findings(store_days), ["store_size"], "position"
        )
    }


def build_product_findings(product_days: DataFrame) -> ReportSections:
    """Build the temperature and rainfall sections. ``product_days`` is scanned twice, so materialize it first."""
    temperature_df, rainfall_df = run_concurrently(
        product_days.sparkSession,
        lambda: materialize(
            products.temperature_findings(product_days).withColumn(
                "position", col("rank")
            )
        ),
        lambda: products.rainfall_findings(product_days),
    )
    return {
        "temperature_sensitive_products": temperature_df,
        "rainfall_sensitive_products": rainfall_df,
    }


def analyse_regions(warehouse: Warehouse) -> None:
    """Write the regional statistics and findings."""
    store_days = warehouse.fact_by_store.read()
    root = warehouse.root
    run_concurrently(
        warehouse.spark,
        lambda: reports.REGION_RAIN_STATS.write(
            regions.region_rain_stats(regions.region_days(store_days)), root
        ),
        lambda: REGION_DOCUMENT.write(build_region_findings(store_days), root),
    )


def analyse_sizes(warehouse: Warehouse) -> None:
    """Write the store size statistics and findings."""
    store_days = warehouse.fact_by_store.read()
    root = warehouse.root
    run_concurrently(
        warehouse.spark,
        lambda: reports.SIZE_RAIN_STATS.write(sizes.size_rain_stats(store_days), root),
        lambda: SIZE_DOCUMENT.write(build_size_findings(store_days), root),
    )


def analyse_products(warehouse: Warehouse) -> None:
    """Write the product temperature and rain statistics and the findings, scanning the product rollup once."""
    root = warehouse.root
    with scratch_table(
        products.aggregate_product_days(warehouse.fact_by_product.read())
    ) as product_days:
        run_concurrently(
            warehouse.spark,
            lambda: reports.PRODUCT_TEMPERATURE_STATS.write(
                products.product_temperature_stats(product_days), root
            ),
            lambda: reports.PRODUCT_RAIN_STATS.write(
                products.product_rain_stats(product_days), root
            ),
            lambda: PRODUCT_DOCUMENT.write(build_product_findings(product_days), root),
        )


def read_findings(warehouse: Warehouse) -> ReportSections:
    """Read the four findings sections from the region, product and store size documents."""
    findings = {}
    for document in (REGION_DOCUMENT, PRODUCT_DOCUMENT, SIZE_DOCUMENT):
        findings.update(document.read(warehouse.spark, warehouse.root))
    return findings


def write_report_json(
    warehouse: Warehouse, sections: ReportSections, report_date: dt.date
) -> None:
    """Overwrite the final JSON report."""
    FINAL_REPORT.write(
        sections,
        warehouse.root,
        date_generated=str(report_date),
        summary=final_report.SUMMARY,
    )


def write_report_text(
    warehouse: Warehouse, sections: ReportSections, report_date: dt.date
) -> DataFrame:
    """Overwrite the final text report and return its numbered, non-blank lines."""
    lines = final_report.render_report_lines(sections, report_date)
    padded_line = concat(repeat(lit("\n"), "blank_lines"), "line")
    with replacing(warehouse.spark, warehouse.root, REPORT_TEXT_FOLDER) as path:
        lines.orderBy("line_no").select(padded_line).write.text(path)
    return lines.select("line_no", "line")


def write_final_report(warehouse: Warehouse, report_date: dt.date) -> None:
    """Build the final report from the stored findings and overwrite its JSON and text outputs."""
    sections = final_report.build_report_sections(read_findings(warehouse))
    run_concurrently(
        warehouse.spark,
        lambda: write_report_json(warehouse, sections, report_date),
        lambda: write_report_text(warehouse, sections, report_date),
    )


def run_roll_up_stages(journal: Journal, warehouse: Warehouse) -> None:
    """Aggregate the fact table into the daily store and product rollup tables."""
    warehouse.require("sales_fact", "products")
    sales_fact = warehouse.sales_fact.read()
    products_df = warehouse.products.read()
    sample = sample_if_large(sales_fact)
    journal.run(
        fact_by_store=lambda: warehouse.fact_by_store.replace(
            fact.store_days_from_fact(sales_fact)
        ),
        fact_by_product=lambda: warehouse.fact_by_product.replace(
            fact.product_days(sales_fact, products_df, sample)
        ),
    )


def run_insight_stages(
    journal: Journal, warehouse: Warehouse, report_date: dt.date
) -> None:
    """Run the three analyses on the rollup tables, then write the final report if all succeed."""
    journal.run(
        analyse_regions=lambda: analyse_regions(warehouse),
        analyse_products=lambda: analyse_products(warehouse),
        analyse_sizes=lambda: analyse_sizes(warehouse),
    )
    journal.run(final_report=lambda: write_final_report(warehouse, report_date))


def run_insights(warehouse: Warehouse, report_date: dt.date) -> None:
    """Run the insights pipeline, resuming an interrupted run for the same date."""
    with resumable_run(warehouse, f"insights-{report_date}") as journal:
        run_roll_up_stages(journal, warehouse)
        run_insight_stages(journal, warehouse, report_date)
