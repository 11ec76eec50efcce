"""String formatting and normalisation helpers."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    pandas_udf,
    replace,
    transform,
)

from skytill.functions import ColumnOrName, as_column
from skytill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Block separator and null placeholder used in digests.
BLOCK_SEPARATOR = "\n---\n"
NULL_TEXT = "None"


def format_template(template: str, **values: ColumnOrName) -> Column:
    """Fill each ``{name}`` placeholder from ``values`` or the column of that name; null if any value is null."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name:
            parts.append(as_column(values.get(name, name)).cast("string"))
    return concat(*parts)


def format_nullable(text: Column) -> Column:
    """Replace null with the ``NULL_TEXT`` placeholder for display in a digest."""
    return coalesce(text, lit(NULL_TEXT))


def format_digest(
    items: ColumnOrName, format_item: Callable[[Column], Column]
) -> Column:
    """Format each array element and join the results in order with ``BLOCK_SEPARATOR``."""
    return array_join(transform(items, format_item), BLOCK_SEPARATOR)


def slugify(name: ColumnOrName) -> Column:
    """Lowercase a name and replace spaces with underscores."""
    return replace(lower(name), lit(" "), lit("_"))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a name and strip accents and non-alphanumeric characters.

    Uses a pandas UDF because Spark has no built-in Unicode decomposition.
    """
    return pandas_udf(_normalize_names_udf, "string")(name)


def _normalize_names_udf(names: pd.Series) -> pd.Series:
    def normalize(name: str) -> str:
        decomposed = unicodedata.normalize("NFD", name).lower()
        return "".join(
            char for char in decomposed if char.isalpha() or char.isdecimal()
        )

    return names.map(normalize, na_action="ignore")
