"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Coerce a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection.
    Wrapping the expression in a generator blocks that pushdown.
    """
    return explode(array(expr))
