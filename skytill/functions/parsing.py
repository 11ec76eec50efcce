"""Strict string parsers that return null for malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, when

from skytill.functions import ColumnOrName, as_column

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return when(F.abs(number) < float("inf"), number)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format."""
    return _cast_if_matching(text, _DATE_PATTERN, "date")


def parse_timestamp(text: ColumnOrName, separator: str = " ") -> Column:
    """Parse a valid ``timestamp_ntz`` in strict ``yyyy-MM-dd<separator>HH:mm:ss`` format."""
    return _cast_if_matching(
        text, _DATE_PATTERN + separator + _TIME_PATTERN, "timestamp_ntz"
    )


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign as the integer type ``data_type``; null on overflow."""
    return _cast_if_matching(text, r"-?\d+", data_type)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a number with an optional decimal point as a double, rejecting exponents and thousands separators."""
    return _cast_if_matching(text, r"-?\d+(\.\d+)?", "double")


def parse_money(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse a plain decimal amount that fits ``data_type``. Values with over two decimals are rejected, not rounded."""
    return _cast_if_matching(text, r"-?\d+(\.\d\d?)?", data_type)


def _cast_if_matching(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"^{pattern}\z"), text.try_cast(data_type))
