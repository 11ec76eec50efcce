"""Read and write JSON documents containing ordered lists of findings.

Lists grow with the number of regions, sizes and products, so no task builds a whole list. Each entry
is written as one text line, and concatenating the part files in order gives one JSON document of any size.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    rtrim,
    struct,
    to_json,
    when,
)

from skytill import schemas
from skytill.operators.final_report import TITLE, ReportSections
from skytill.operators.ordering import add_row_number
from skytill.operators.relational import union_all
from skytill.sources.exports import replacing

# Indentation distinguishes entry lines from the enclosing JSON.
_INDENT = "  "
# The entry schema for each section that a document can contain.
ENTRY_SCHEMAS = {
    "regional_findings": schemas.REGION_FINDING,
    "temperature_sensitive_products": schemas.TEMPERATURE_FINDING,
    "rainfall_sensitive_products": schemas.RAINFALL_FINDING,
    "store_size_findings": schemas.SIZE_FINDING,
    "conclusions": schemas.CONCLUSION,
}


@dataclass(frozen=True)
class Document:
    """A JSON document with a title. ``fields`` maps each section name to its dot-separated JSON path."""

    folder: str
    title: str
    fields: Mapping[str, str]

    def write(self, sections: ReportSections, root: str, **header: object) -> None:
        """Overwrite the document under ``root``. Null fields are omitted; empty lists are kept."""
        spark = next(iter(sections.values())).sparkSession
        envelope = posexplode(lit(self._around_lists(header))).alias("part", "line")
        part_dfs = [spark.range(1, numPartitions=1).select(envelope)]
        for part_index, name in enumerate(self.fields):
            comma = when(
                col("position") < sections[name].agg(F.max("position")).scalar(), ","
            ).otherwise("")
            entry = to_json(
                struct(*ENTRY_SCHEMAS[name].names), {"ignoreNullFields": "true"}
            )
            line = concat(lit(_INDENT), entry, comma).alias("line")
            part_dfs.append(
                sections[name].select(lit(part_index).alias("part"), "position", line)
            )
        lines_df = (
            union_all(part_dfs)
            .orderBy("part", asc_nulls_first("position"))
            .select("line")
        )
        with replacing(spark, root, self.folder) as path:
            lines_df.write.text(path)

    def read(self, spark: SparkSession, root: str) -> ReportSections:
        """Read the stored sections, giving their entries a consecutive, 1-based ``position``."""
        order_columns = [
            "_metadata.file_name",
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("index"),
        ]
        lines_df = spark.read.text(f"{root}/{self.folder}").select(
            "value", *order_columns
        )
        lines_df = add_row_number(
            lines_df, ["file_name", "file_block_start", "index"], "number"
        )
        line_number = col("number")
        # There is one boundary line before each list and one after the last.
        boundaries = sorted(
            lines_df.filter(~col("value").startswith(_INDENT))
            .agg(collect_list(line_number))
            .first()[0]
        )
        if len(boundaries) != len(self.fields) + 1:
            raise ValueError(f"{root}/{self.folder} does not hold a whole document")
        return {
            name: lines_df.filter(line_number.between(start + 1, end - 1)).select(
                (line_number - start).alias("position"),
                inline(
                    array(
                        from_json(
                            rtrim("value", lit(",")),
                            ENTRY_SCHEMAS[name],
                            {"mode": "FAILFAST"},
                        )
                    )
                ),
            )
            for name, start, end in zip(self.fields, boundaries, boundaries[1:])
        }

    def _around_lists(self, header: Mapping[str, object]) -> list[str]:
        """Return the JSON fragments that go before, between and after the sections' entries."""
        envelope = {"title": self.title, **header}
        placeholder = "\0"
        for json_path in self.fields.values():
            parent_key, _, key = json_path.rpartition(".")
            (envelope.setdefault(parent_key, {}) if parent_key else envelope)[key] = [
                placeholder
            ]
        return json.dumps(envelope, ensure_ascii=False).split(json.dumps(placeholder))


REGION_DOCUMENT = Document(
    "insights/region_findings",
    "Weather Impact on Sales by Region",
    {"regional_findings": "findings"},
)
PRODUCT_DOCUMENT = Document(
    "insights/product_findings",
    "Product Weather Sensitivity Insights",
    {
        name: name
        for name in ("temperature_sensitive_products", "rainfall_sensitive_products")
    },
)
SIZE_DOCUMENT = Document(
    "insights/size_findings",
    "Store Size Performance in Different Weather Conditions",
    {"store_size_findings": "findings"},
)
FINAL_REPORT = Document(
    "final_report/json",
    TITLE,
    {
        name: name if name == "conclusions" else f"insights.{name}"
        for name in ENTRY_SCHEMAS
    },
)
