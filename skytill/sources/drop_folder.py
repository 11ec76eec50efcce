"""Read the drop folder: many small point-of-sale exports, catalogue updates and weather records.

Each file is loaded as one row of ``file_path``, ``landed_at`` and ``file_text``, so the task that reads it
can resolve its header. No Python UDFs are used, and only records from large files are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    every,
    explode,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from skytill import schemas
from skytill.functions import evaluate_once
from skytill.functions.json_values import json_printed, json_text, with_json_document
from skytill.functions.parsing import (
    blank_to_null,
    parse_date,
    parse_decimal,
    parse_integer,
    parse_money,
    parse_timestamp,
)
from skytill.operators.checks import any_of
from skytill.operators.dimensions import DEFAULT_SENSITIVITIES, PRODUCT_COLUMN_MAPPING
from skytill.operators.relational import join_lookup
from skytill.session import materialize
from skytill.sources.csv_files import (
    BYTE_ORDER_MARK,
    INVOICES_CSV,
    PRODUCTS_CSV,
    CsvLayout,
    with_typed_columns,
)
from skytill.sources.files import Files
from skytill.sources.formats import empty_dataframe

# Records from files above this size are rebalanced across tasks before parsing.
LARGE_FILE_BYTES = 1 << 20
# CSV files above this size are also split across tasks when they are read.
WHOLE_FILE_BYTES = 32 << 20

_FILE_METADATA_COLUMNS = ("file_path", "landed_at")
_URI = "_metadata.file_path"
# A CSV field, quoted or not. Possessive quantifiers keep matching linear on fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+[^,\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
# A line with no unterminated quoted fields.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_LINE = rf"^{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"

_WEATHER_RECORD = "date: variant, city: variant, region: variant, {}".format(
    ", ".join(f"{measure}: double" for measure in schemas.MEASURES)
)


def read_drop_folder(
    spark: SparkSession, root: str, subfolder: str, whole_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the files under ``root/subfolder``, with paths relative to ``root``. A missing folder gives no rows.

    A CSV file larger than ``whole_bytes`` is split across tasks and yields one row per record, each
    prefixed with the file's header. Files with multiline quoted fields must still be read whole.
    """
    fs, folder = Files(spark), f"{root}/{subfolder}"
    if not fs.exists(folder):
        return empty_dataframe(spark, schemas.LANDED_FILES)
    root_prefix = rf"^[^/]*(//[^/]*)?(/[^/]+){{{fs.depth(root)}}}/"
    metadata_columns = [
        regexp_replace("path", root_prefix, "").alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    ]
    text = col("content").cast("string").alias("file_text")
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    # Spark applies a filter that only references _metadata before opening the file.
    is_large_csv = col("_metadata.file_name").endswith(".csv") & (
        col("_metadata.file_size") > whole_bytes
    )
    if files_df.filter(is_large_csv).isEmpty():
        return files_df.select(*metadata_columns, text)

    records_df, unsplittable_uris = _records_with_header(
        spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
            is_large_csv
        )
    )
    metadata_df = materialize(
        files_df.filter(is_large_csv).select(*metadata_columns, col(_URI).alias("uri"))
    )
    whole_files_df = files_df.filter(
        ~is_large_csv | col(_URI).isin(unsplittable_uris)
    ).select(*metadata_columns, text)
    return whole_files_df.union(
        join_lookup(records_df, metadata_df, ["uri"], spread_by=["place"]).select(
            *whole_files_df.columns
        )
    )


def parse_invoice_records(files_df: DataFrame) -> DataFrame:
    """Parse ``invoices/*.csv`` into typed invoice lines, flagging fields that fail to parse."""
    typed_columns = {
        "invoice_id": col("invoice_id"),
        "sold_at": parse_timestamp("sold_at"),
        "store_id": parse_integer("store_id"),
        "product_id": parse_integer("product_id"),
        "quantity": parse_integer("quantity", "int"),
        "line_total": parse_money("line_total"),
        "customer_id": parse_integer("customer_id"),
    }
    return _parse_csv_records(
        files_df, "invoices", INVOICES_CSV, typed_columns, defaults={}
    )


def parse_product_records(files_df: DataFrame) -> DataFrame:
    """Parse ``products/*.csv`` into typed product records, flagging fields that fail to parse."""
    typed_columns = {name: col(name) for name in schemas.RAW_PRODUCTS.names}
    typed_columns.update(
        product_id=parse_integer("product_id"),
        production_cost=parse_decimal("production_cost"),
    )
    return _parse_csv_records(
        files_df, "products", PRODUCTS_CSV, typed_columns, DEFAULT_SENSITIVITIES
    ).withColumnsRenamed(PRODUCT_COLUMN_MAPPING)


def parse_weather_file_records(files_df: DataFrame) -> DataFrame:
    """Parse each ``weather/<day>/*.json`` into one row: the file columns, a ``readable`` flag and its fields."""
    folder_date = parse_date(
        regexp_extract("file_path", r"^weather/([^/]+)/[^/]+\.json\z", 1)
    )
    dated_df = files_df.withColumn("file_date", folder_date).dropna(subset="file_date")
    parsed_df = with_json_document(dated_df, "record", "file_text", _WEATHER_RECORD)
    parsed_fields = {
        name: json_text(f"record.{name}") for name in ("date", "city", "region")
    }
    parsed_fields["date"] = parse_date(parsed_fields["date"])
    is_malformed = any_of(
        json_printed(f"record.{name}").isNotNull() & value.isNull()
        for name, value in parsed_fields.items()
    )
    return parsed_df.select(
        *files_df.columns,
        (col("record").isNotNull() & ~is_malformed).alias("readable"),
        "file_date",
        *[value.alias(name) for name, value in parsed_fields.items()],
        *[f"record.{measure}" for measure in schemas.MEASURES],
    )


def _records_with_header(lines_df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return header-prefixed records from files with one record per line, and the URIs of the other files."""
    line = col("value")
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("index")
    )
    lines_df = materialize(
        lines_df.filter(~line.isin("", "\r")).select(
            line, col(_URI).alias("uri"), position.alias("place")
        )
    )
    aggregations = F.min(struct("place", line)).alias("header"), every(
        line.rlike(_CLOSED_LINE)
    ).alias("splits")
    files_df = materialize(lines_df.groupBy("uri").agg(*aggregations))
    records_df = join_lookup(
        lines_df, files_df.filter("splits"), ["uri"], spread_by=["place"]
    ).filter("place != header.place")
    unsplittable_uris = (
        files_df.filter("NOT splits").agg(collect_list("uri")).first()[0]
    )
    return (
        records_df.withColumn("file_text", concat_ws("\n", "header.value", line)),
        unsplittable_uris,
    )


def _parse_csv_records(
    files_df: DataFrame,
    subfolder: str,
    layout: CsvLayout,
    typed_columns: Mapping[str, Column],
    defaults: Mapping[str, str],
) -> DataFrame:
    headers = [layout.header(name) for name in typed_columns]
    default_values = lit([defaults.get(name) for name in typed_columns])
    files_df = files_df.filter(col("file_path").rlike(rf"^{subfolder}/[^/]+\.csv\z"))
    is_large = octet_length("file_text") > LARGE_FILE_BYTES
    records_df = _split_records(files_df.filter(~is_large), headers).union(
        _split_records(files_df.filter(is_large), headers).hint("rebalance")
    )

    def extract_field(position: Column, default: Column) -> Column:
        return when(position == 0, default).otherwise(
            _unquote(get("fields", position - 1))
        )

    raw_df = (
        records_df.withColumn("fields", _split_fields(col("line")))
        .select(
            *_FILE_METADATA_COLUMNS,
            evaluate_once(zip_with("places", default_values, extract_field)).alias(
                "texts"
            ),
        )
        .select(
            *_FILE_METADATA_COLUMNS,
            *[
                blank_to_null(get("texts", index)).alias(name)
                for index, name in enumerate(typed_columns)
            ],
        )
    )
    return with_typed_columns(raw_df, typed_columns, layout)


def _split_records(files_df: DataFrame, headers: list[str]) -> DataFrame:
    """Explode files into one ``line`` per record. ``places`` holds each header's 1-based position, or 0 if missing."""
    text = regexp_replace("file_text", f"^{BYTE_ORDER_MARK}", "")
    lines = F.filter(
        regexp_extract_all(text, lit(_RECORD), 0), lambda line: ~line.isin("", "\r")
    )
    return (
        files_df.withColumn("lines", lines)
        .withColumn("header", transform(_split_fields(get("lines", 0)), _unquote))
        .withColumn(
            "places",
            array(
                *[array_position("header", header).cast("int") for header in headers]
            ),
        )
        .select(
            *_FILE_METADATA_COLUMNS,
            "places",
            explode(F.slice("lines", 2, size("lines"))).alias("line"),
        )
    )


def _split_fields(line: Column) -> Column:
    line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD}),"), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
