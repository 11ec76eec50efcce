"""Analyses by region, product and store size, with their findings and conclusions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from skytill import schemas
from skytill.operators import fact, final_report, products, regions, sizes
from skytill.operators.checks import any_of
from skytill.operators.dimensions import HIGH_SENSITIVITY
from skytill.operators.final_report import ReportSections
from skytill.plans import insights
from skytill.plans.sales_data import SalesData
from skytill.queries import REPORT_DATE, export_report
from skytill.session import materialize, run_concurrently
from skytill.sources import reports as files
from skytill.sources.documents import (
    PRODUCT_DOCUMENT,
    REGION_DOCUMENT,
    SIZE_DOCUMENT,
    Document,
)
from skytill.sources.warehouse import Warehouse


def region_rain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each region's mean and total daily sales on rainy and dry days, and export them as CSV."""
    region_days = regions.region_days(SalesData(spark, folder).store_days)
    return export_report(
        regions.region_rain_stats(region_days), files.REGION_RAIN_STATS
    )


def region_rain_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the region findings document and return each region's change in daily sales on rainy days."""
    sections = _write_findings_document(
        insights.build_region_findings(SalesData(spark, folder).store_days),
        REGION_DOCUMENT,
    )
    return sections["regional_findings"].drop("position")


def region_conclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final report's conclusion on rain in the North, South and Central regions."""
    region_days = regions.region_days(SalesData(spark, folder).store_days)
    return final_report.region_conclusion(regions.region_findings(region_days))


def product_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's mean and total units and sales by temperature band, and export them as CSV."""
    stats = products.product_temperature_stats(SalesData(spark, folder).product_days)
    return export_report(stats, files.PRODUCT_TEMPERATURE_STATS)


def product_rain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each product's mean and total units and sales on rainy and dry days, and export them as CSV."""
    return export_report(
        products.product_rain_stats(SalesData(spark, folder).product_days),
        files.PRODUCT_RAIN_STATS,
    )


def product_band_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per band and the spread across bands for temperature-sensitive products."""
    return products.pivot_band_profiles(
        products.band_profiles(
            _sensitive_product_days(spark, folder, "temperature_sensitivity")
        )
    )


def top_product_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per band for the five most temperature-sensitive products, unpivoted for charting."""
    profiles = products.band_profiles(
        _sensitive_product_days(spark, folder, "temperature_sensitivity")
    )
    return products.unpivot_band_profiles(products.top_profiles_by_spread(profiles))


def temperature_sensitive_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product findings document and return the top five products by sales spread across bands."""
    sections = _write_findings_document(
        _build_product_findings(spark, folder), PRODUCT_DOCUMENT
    )
    return sections["temperature_sensitive_products"].drop("position")


def rainfall_sensitive_products(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product findings document and return products whose sales change by over 10% on rainy days."""
    return _write_findings_document(
        _build_product_findings(spark, folder), PRODUCT_DOCUMENT
    )["rainfall_sensitive_products"]


def product_conclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final report's conclusion on weather-sensitive products."""
    sections = _build_product_findings(spark, folder)
    temperature = sections["temperature_sensitive_products"]
    rainfall = sections["rainfall_sensitive_products"]
    return final_report.product_conclusion(temperature, rainfall)


def size_rain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales and units per store-day by store size on rainy and dry days, and export them as CSV."""
    return export_report(
        sizes.size_rain_stats(SalesData(spark, folder).store_days),
        files.SIZE_RAIN_STATS,
    )


def size_band_means(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean sales per store-day by store size and temperature band."""
    return sizes.size_band_means(SalesData(spark, folder).store_days)


def store_size_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store size findings document and return each size's rain impact and best and worst bands."""
    sections = _write_findings_document(
        insights.build_size_findings(SalesData(spark, folder).store_days), SIZE_DOCUMENT
    )
    return sections["store_size_findings"].drop("position")


def size_conclusion(spark: SparkSession, folder: str) -> DataFrame:
    """Return the final report's conclusion comparing small and large stores."""
    return final_report.size_conclusion(
        sizes.size_findings(SalesData(spark, folder).store_days)
    )


def final_report_text(
    spark: SparkSession, folder: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Write the final report as a text file and return its numbered lines."""
    data = SalesData(spark, folder)
    sales = materialize(data.unnamed_fact)
    sensitive_products = data.products.filter(_highly_sensitive(*schemas.SENSITIVITIES))
    store_days, product_days = run_concurrently(
        spark,
        lambda: materialize(fact.store_days_from_fact(sales)),
        lambda: materialize(
            fact.product_days(sales, sensitive_products, data.lines.sample)
        ),
    )
    region_findings, product_findings, size_findings = run_concurrently(
        spark,
        lambda: insights.build_region_findings(store_days),
        lambda: insights.build_product_findings(product_days),
        lambda: insights.build_size_findings(store_days),
    )
    sections = final_report.build_report_sections(
        {**region_findings, **product_findings, **size_findings}
    )
    return insights.write_report_text(Warehouse.scratch(spark), sections, report_date)


def _highly_sensitive(*sensitivity_columns: str) -> Column:
    return any_of(col(name) == HIGH_SENSITIVITY for name in sensitivity_columns)


def _sensitive_product_days(
    spark: SparkSession, folder: str, *sensitivity_columns: str
) -> DataFrame:
    """Return product-days for products labelled highly sensitive in any of the given columns."""
    return SalesData(
        spark, folder, only_products=_highly_sensitive(*sensitivity_columns)
    ).product_days


def _build_product_findings(spark: SparkSession, folder: str) -> ReportSections:
    return insights.build_product_findings(
        materialize(_sensitive_product_days(spark, folder, *schemas.SENSITIVITIES))
    )


def _write_findings_document(
    sections: ReportSections, document: Document
) -> ReportSections:
    document.write(
        sections, Warehouse.scratch(next(iter(sections.values())).sparkSession).root
    )
    return sections
