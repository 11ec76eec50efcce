"""Build the final report: derive three conclusions from the findings and render the text."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    collect_list,
    concat_ws,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    substring_index,
    when,
)

from skytill.functions.text import format_template
from skytill.operators.ordering import add_row_number
from skytill.operators.relational import union_all

# Maps each section name to its entries, whose order is given by a ``position`` column.
ReportSections = Mapping[str, DataFrame]

PRODUCTS_IN_REPORT = 3

# Report text and templates.
TITLE = "Weather and Sales Relationship Analysis"
SUMMARY = {
    "regional_impact": "How weather affects sales in different regions",
    "product_sensitivity": "Which products are most sensitive to weather changes",
    "store_performance": "How different store sizes perform in various weather conditions",
}
REGION_TITLE = "Weather Impact by Region"
REGION_LEAD = "Regional analysis: "
REGION_TEMPLATE = (
    "The {first} region is most affected by rain with a change of {first_change}. "
    "Meanwhile, the {second} region shows a change of {second_change} and the {third} region {third_change}."
)
PRODUCT_TITLE = "Weather-Sensitive Products"
PRODUCT_LEAD = "Weather-sensitive products: "
TEMPERATURE_TEMPLATE = (
    "{product} has the best sales in {best_temperature} conditions and the lowest in "
    "{worst_temperature} conditions, with a difference of {sales_difference_percentage}. "
)
RAINFALL_TEMPLATE = "{product} performs better on {performs_better_on} with a difference of {sales_difference_percentage}."
SIZE_TITLE = "Store Performance by Size in Different Weather Conditions"
SIZE_LEAD = "Store performance by size: "
SIZE_RAIN_TEMPLATE = "Small stores have {small} while large stores have {large}. "
SIZE_BAND_TEMPLATE = (
    "Small stores perform best in {small} temperature conditions, "
    "while large stores perform best in {large} conditions."
)
# Heading and per-entry line templates for each findings section.
SECTION_TEMPLATES = {
    "regional_findings": ("### Regional Impact", ["- Region {region}: {impact}"]),
    "temperature_sensitive_products": (
        "### Top Temperature-Sensitive Products",
        [
            "- {product}: Best at {best_temperature}, worst at {worst_temperature}, "
            "difference {sales_difference_percentage}"
        ],
    ),
    "rainfall_sensitive_products": (
        "### Top Rainfall-Sensitive Products",
        [
            "- {product}: Performs better on {performs_better_on}, difference {sales_difference_percentage}"
        ],
    ),
    "store_size_findings": (
        "### Store Performance by Size",
        [
            "- {store_size} stores: {rainy_days_impact}",
            "  + Best at: {best_temperature_range}, worst at: {worst_temperature_range}",
        ],
    ),
}
# Subject and statement columns for each report section.
_ENTRY_FIELDS = {
    "regional_findings": ("region", "impact"),
    "temperature_sensitive_products": ("product", "sales_difference_percentage"),
    "rainfall_sensitive_products": ("product", "sales_difference_percentage"),
    "store_size_findings": ("store_size", "rainy_days_impact"),
    "conclusions": ("title", "content"),
}


def region_conclusion(
    findings: DataFrame, regions: tuple[str, str, str] = ("North", "South", "Central")
) -> DataFrame:
    """Compare rain impact across three regions, most affected first, if all three have a non-null ``change_pct``."""
    entry = struct(
        array_position(lit(list(regions)), col("region")).alias("precedence"),
        col("region"),
        substring_index("impact", "by ", -1).alias("change"),
    )
    comparison = (
        findings.filter(col("region").isin(*regions) & col("change_pct").isNotNull())
        .select(entry.alias("entry"), (-F.abs("change_pct")).alias("weakness"))
        .agg(
            min_by("entry", struct("weakness", "entry.precedence")).alias("leader"),
            sort_array(collect_list("entry")).alias("entries"),
        )
    )
    other_entries = array_remove("entries", col("leader"))
    ordered_entries = {
        "first": col("leader"),
        "second": get(other_entries, 0),
        "third": get(other_entries, 1),
    }
    names = {ordinal: entry["region"] for ordinal, entry in ordered_entries.items()}
    changes = {
        f"{ordinal}_change": entry["change"]
        for ordinal, entry in ordered_entries.items()
    }
    return _build_conclusion(
        comparison,
        REGION_TITLE,
        REGION_LEAD,
        format_template(REGION_TEMPLATE, **names, **changes),
    )


def product_conclusion(
    temperature_findings: DataFrame, rainfall_findings: DataFrame
) -> DataFrame:
    """Summarise the top entry of each non-empty product section in one sentence."""
    sentences = union_all(
        [
            temperature_findings.select(
                "rank", format_template(TEMPERATURE_TEMPLATE).alias("sentence")
            ),
            rainfall_findings.select(
                "position", format_template(RAINFALL_TEMPLATE).alias("sentence")
            ),
        ]
    )
    top_sentences = sentences.agg(
        min_by("sentence", "rank").alias("heat"),
        min_by("sentence", "position").alias("rain"),
    )
    return _build_conclusion(
        top_sentences, PRODUCT_TITLE, PRODUCT_LEAD, col("heat"), col("rain")
    )


def size_conclusion(
    findings: DataFrame, small: str = "Small", large: str = "Large"
) -> DataFrame:
    """Compare two store sizes by rain impact and best temperature band, where both have findings."""
    finding = struct("rainy_days_impact", "best_temperature_range")
    comparison = findings.filter(col("store_size").isin(small, large)).agg(
        F.max(when(col("store_size") == small, finding)).alias("small"),
        F.max(when(col("store_size") == large, finding)).alias("large"),
    )
    rain_sentence = format_template(
        SIZE_RAIN_TEMPLATE,
        small="small.rainy_days_impact",
        large="large.rainy_days_impact",
    )
    band_sentence = format_template(
        SIZE_BAND_TEMPLATE,
        small="small.best_temperature_range",
        large="large.best_temperature_range",
    )
    return _build_conclusion(
        comparison, SIZE_TITLE, SIZE_LEAD, rain_sentence, band_sentence
    )


def _build_conclusion(
    df: DataFrame, title: str, prefix: str, *sentences: Column
) -> DataFrame:
    """Build a conclusion's ``title`` and ``content``. Sentences with missing inputs are null and are omitted."""
    return df.select(
        lit(title).alias("title"),
        concat_ws("", lit(prefix), *sentences).alias("content"),
    )


def build_report_sections(findings: ReportSections) -> ReportSections:
    """Build the report sections: all regions and store sizes, the top products, and the conclusions."""
    regions, temperature, rainfall, sizes = (
        findings[name] for name in SECTION_TEMPLATES
    )
    conclusions = [
        region_conclusion(regions),
        product_conclusion(temperature, rainfall),
        size_conclusion(sizes),
    ]
    return {
        "regional_findings": regions,
        "temperature_sensitive_products": temperature.orderBy("position").limit(
            PRODUCTS_IN_REPORT
        ),
        "rainfall_sensitive_products": rainfall.orderBy("position").limit(
            PRODUCTS_IN_REPORT
        ),
        "store_size_findings": sizes,
        "conclusions": union_all(
            df.withColumn("position", lit(n)) for n, df in enumerate(conclusions, 1)
        ),
    }


def build_report_entries(sections: ReportSections) -> DataFrame:
    """Flatten the report sections into one table of section, position, subject and statement."""
    return union_all(
        sections[section].select(
            lit(section).alias("section"),
            col("position").cast("int"),
            col(subject_col).alias("subject"),
            col(statement_col).alias("statement"),
        )
        for section, (subject_col, statement_col) in _ENTRY_FIELDS.items()
    )


def render_report_lines(sections: ReportSections, report_date: dt.date) -> DataFrame:
    """Render the report as rows of ``line_no``, ``line`` and the number of preceding ``blank_lines``."""
    spark = sections["conclusions"].sparkSession
    header_lines = [
        (0, f"# {TITLE}"),
        (0, f"Date generated: {report_date}"),
        (1, "## Summary"),
        *[(0, f"- {topic}") for topic in SUMMARY.values()],
        (1, "## Key Conclusions"),
    ]
    heading_spacing = (col("position") > 1).cast("int")
    blocks = [
        _render_static_lines(spark, header_lines),
        _render_entry_lines(
            sections["conclusions"],
            [
                (heading_spacing, format_template("### {title}")),
                (lit(0), col("content")),
            ],
        ),
        _render_static_lines(spark, [(2, "## Detailed Insights")]),
    ]
    for name, (heading, templates) in SECTION_TEMPLATES.items():
        blocks.append(_render_static_lines(spark, [(1, heading)]))
        blocks.append(
            _render_entry_lines(
                sections[name],
                [(lit(0), format_template(template)) for template in templates],
            )
        )

    lines = union_all(
        block.withColumn("block", lit(index)) for index, block in enumerate(blocks)
    )
    numbered = add_row_number(
        lines.dropna(subset="line"), ["block", "position", "pos"], "line_no"
    )
    return numbered.select(col("line_no").cast("int"), "line", "blank_lines")


def _render_entry_lines(
    entries: DataFrame, lines: Sequence[tuple[Column, Column]]
) -> DataFrame:
    line_structs = array(
        *[
            struct(blank_lines.alias("blank_lines"), line.alias("line"))
            for blank_lines, line in lines
        ]
    )
    return entries.select("position", posexplode(line_structs)).select(
        "position", "pos", "col.*"
    )


def _render_static_lines(
    spark: SparkSession, lines: Sequence[tuple[int, str]]
) -> DataFrame:
    single_entry = spark.range(1, numPartitions=1).toDF("position")
    return _render_entry_lines(
        single_entry, [(lit(blank_lines), lit(line)) for blank_lines, line in lines]
    )
