"""Read CSV files of any size, matching columns by header name and casting them to an explicit schema."""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

from skytill import schemas
from skytill.functions import evaluate_once
from skytill.functions.parsing import parse_date, parse_money
from skytill.operators.relational import union_all
from skytill.session import cached
from skytill.sources.formats import empty_dataframe

BYTE_ORDER_MARK = "\ufeff"
_GLOB_CHARACTER = re.compile(r"[][{}*?\\]")


@dataclass(frozen=True)
class CsvLayout:
    """The schema of a CSV source, with a column-to-header mapping for names that differ."""

    schema: StructType
    headers: Mapping[str, str]
    optional: tuple[str, ...] = ()

    def header(self, column: str) -> str:
        """Return the CSV header name for a column."""
        return self.headers.get(column, column)


@dataclass(frozen=True)
class _CsvFileGroup:
    """Files that share a header. ``multi_line`` files have line breaks inside fields and are not splittable."""

    paths: list[str]
    header: list[str]
    multi_line: bool


STORES_CSV = CsvLayout(
    schemas.RAW_STORES,
    {
        "store_id": "Store ID",
        "store_name": "Store Name",
        "city": "City",
        "country": "Country",
        "number_of_employees": "Number of Employees",
        "zip_code": "ZIP Code",
    },
)
PRODUCTS_CSV = CsvLayout(
    schemas.RAW_PRODUCTS,
    {
        "product_id": "Product ID",
        "description_en": "Description EN",
        "category": "Category",
        "production_cost": "Production Cost",
    },
    optional=schemas.SENSITIVITIES,
)
INVOICES_CSV = CsvLayout(
    schemas.INVOICE_LINES,
    {
        "invoice_id": "Invoice ID",
        "sold_at": "Date",
        "store_id": "Store ID",
        "product_id": "Product ID",
        "quantity": "Quantity",
        "line_total": "Line Total",
        "customer_id": "Customer ID",
    },
)
WEATHER_CSV = CsvLayout(schemas.WEATHER_FILE_ROWS, {"weather_date": "date"})


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files whose columns may differ in order and number.

    A value that fails to cast becomes null; ``bad_field`` then holds the header of the first such
    column and ``raw_values`` preserves the raw record. Missing optional columns are filled
    from ``defaults``. A missing required column raises ``ValueError``.
    """
    raw_dfs = [
        _read_text_columns(spark, file_group, layout, defaults or {})
        for file_group in _group_files_by_header(spark, path)
    ]
    raw_df = union_all(
        raw_dfs or [empty_dataframe(spark, _string_schema(layout.schema.names))]
    )
    return with_typed_columns(
        raw_df, {field.name: _cast_column(field) for field in layout.schema}, layout
    )


def with_typed_columns(
    raw_df: DataFrame, casts: Mapping[str, Column], layout: CsvLayout
) -> DataFrame:
    """Apply ``casts`` to the string columns, recording cast failures in ``bad_field`` and ``raw_values``."""
    cast_df = raw_df.withColumns({f"_{name}": expr for name, expr in casts.items()})
    cast_failures = [
        when(col(name).isNotNull() & col(f"_{name}").isNull(), layout.header(name))
        for name in casts
    ]
    raw_values = to_json(
        struct(*[col(name).alias(layout.header(name)) for name in casts])
    )
    return cast_df.withColumn(
        "bad_field", evaluate_once(coalesce(*cast_failures))
    ).select(
        *[
            col(f"_{name}").alias(name) if name in casts else name
            for name in raw_df.columns
        ],
        "bad_field",
        when(col("bad_field").isNotNull(), raw_values).alias("raw_values"),
    )


def _string_schema(names: list[str]) -> StructType:
    return schemas.schema(**dict.fromkeys(names, schemas.TEXT))


def _cast_column(field: StructField) -> Column:
    if field.dataType == schemas.DATE:
        return parse_date(field.name)
    if isinstance(field.dataType, DecimalType):
        return parse_money(field.name, field.dataType.simpleString())
    if isinstance(field.dataType, IntegralType):
        # Spreadsheets export integer columns that contain blanks as floats, e.g. 12.0.
        return regexp_replace(field.name, r"\.0+\z", "").try_cast(field.dataType)
    return col(field.name).try_cast(field.dataType)


def _group_files_by_header(spark: SparkSession, path: str) -> list[_CsvFileGroup]:
    """Group the files under ``path`` by header and multi-line flag, in one pass on the executors.

    Spark binds CSV columns by position, so files read together need the same header. A line with an odd number of
    quotes indicates a possible multi-line field. File paths are collected only if there are multiple groups.
    """
    line = col("value")
    line_position = struct("file_block_start", "index")
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        line,
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("index"),
    )
    has_odd_quotes = line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)
    # Pairing min_by with collect_set lets Spark find the first line without a sort-based aggregation.
    aggregations = min_by(line, line_position).alias("header"), array_max(
        collect_set(has_odd_quotes)
    ).alias("multi_line")
    with cached(
        lines.filter(line.rlike(rf"[^\s{BYTE_ORDER_MARK}]"))
        .groupBy("file_path")
        .agg(*aggregations)
    ) as files:
        groups = [
            (*group_key, [path])
            for group_key in files.select("header", "multi_line").distinct().take(2)
        ]
        if len(groups) > 1:
            group_rows = (
                files.groupBy("header", "multi_line")
                .agg(collect_list("file_path"))
                .collect()
            )
            groups = [
                (
                    *group_key,
                    [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(uri)) for uri in uris],
                )
                for *group_key, uris in group_rows
            ]
    return [
        _CsvFileGroup(
            paths, next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)])), multi_line
        )
        for header, multi_line, paths in groups
    ]


def _read_text_columns(
    spark: SparkSession,
    file_group: _CsvFileGroup,
    layout: CsvLayout,
    defaults: Mapping[str, str],
) -> DataFrame:
    header = file_group.header
    missing_columns = [
        name for name in layout.schema.names if layout.header(name) not in header
    ]
    if missing_required := [
        layout.header(name) for name in missing_columns if name not in layout.optional
    ]:
        raise ValueError(
            f"{file_group.paths[0]} lacks the columns {', '.join(missing_required)}"
        )
    positional_names = [f"_{index}" for index in range(len(header))]
    # Spark warns about every file whose header differs from the schema, but rejects duplicate column names.
    column_names = (
        header
        if len({name.lower() for name in header}) == len(header)
        else positional_names
    )
    reader = spark.read.schema(_string_schema(column_names)).option(
        "recursiveFileLookup", True
    )
    raw_df = reader.csv(
        file_group.paths, header=True, escape='"', multiLine=file_group.multi_line
    ).toDF(*positional_names)

    def resolve_column(name: str) -> Column:
        if name in missing_columns:
            return lit(defaults.get(name)).cast("string")
        return col(f"_{header.index(layout.header(name))}")

    return raw_df.select(
        *[resolve_column(name).alias(name) for name in layout.schema.names]
    )
