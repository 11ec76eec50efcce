"""Strict JSON parsing and type-checked accessors for variant values."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    schema_of_variant,
    to_json,
    transform,
    try_variant_get,
    when,
)

from skytill.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Randomly generated so that it cannot collide with a key in an API response.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def with_json_document(
    df: DataFrame, output_col: str, text: ColumnOrName, fields_ddl: str
) -> DataFrame:
    """Add ``output_col`` by parsing ``text`` with ``parse_json_document``. Duplicate keys keep their last value.

    Spark reads the duplicate-key setting at execution time, so it is enabled on the session and left enabled.
    """
    for session in {df.sparkSession, SparkSession.active()}:
        session.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(output_col, parse_json_document(text, fields_ddl))


def parse_json_document(text: ColumnOrName, fields_ddl: str) -> Column:
    """Parse exactly one JSON object matching the ``fields_ddl`` schema; return null for anything else.

    ``from_json`` alone accepts trailing garbage and partial schema matches. The text is therefore wrapped
    in an array and followed by a sentinel, which is the second element only if the text is one complete value.
    The result is a generator, which avoids re-parsing the text for each downstream filter. It must
    be used as a top-level expression in ``select`` or ``withColumn``.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL_KEY}":['),
        as_column(text),
        lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    parsed = from_json(
        envelope,
        f"{_SENTINEL_KEY} array<struct<{fields_ddl}, {_SENTINEL_KEY}: boolean>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_document(result: Column) -> Column:
        elements = result[_SENTINEL_KEY]
        is_valid = result["corrupt"].isNull() & get(elements, 1)[_SENTINEL_KEY]
        return when(is_valid, get(elements, 0).dropFields(_SENTINEL_KEY))

    return explode(transform(array(parsed), extract_document))


def successful_body() -> Column:
    """Return the response ``body`` if ``http_status`` is 2xx, otherwise null."""
    return when(col("http_status").between(200, 299), col("body"))


def json_at(value: ColumnOrName, path: str) -> Column:
    """Extract the variant at ``path``. A missing key returns SQL null, which is distinct from JSON null."""
    return try_variant_get(value, path, "variant")


def json_array(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the array at ``path``; return null for any other type."""
    return try_variant_get(value, path, "array<variant>")


def json_printed(value: ColumnOrName, path: str = "$") -> Column:
    """Cast the value at ``path`` to a string, with no decimals for whole numbers; null if null or missing."""
    return try_variant_get(value, path, "string")


def json_text(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the string at ``path``; return null for any other type."""
    return when(
        schema_of_variant(json_at(value, path)) == "STRING", json_printed(value, path)
    )


def json_number(value: ColumnOrName, path: str = "$") -> Column:
    """Extract the number at ``path``; return null for any other type, including numeric strings."""
    is_numeric = schema_of_variant(json_at(value, path)).rlike(
        "^(BIGINT|DECIMAL|DOUBLE)"
    )
    return when(is_numeric, try_variant_get(value, path, "double"))


def json_is_true(value: ColumnOrName, path: str = "$") -> Column:
    """Check whether the value at ``path`` is the JSON literal ``true``."""
    return to_json(json_at(value, path)).eqNullSafe("true")
