"""Helpers for comparing Spark results with expected rows and reference SQL queries."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame

from skytill.queries import plain_sql
from skytill.sources.tables import Table


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return _sort_rows(df.select(*columns or ["*"]).collect())


def assert_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else _sort_rows(rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_with_views(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(
    folder: str, query_name: str, select: str = "SELECT * FROM result"
) -> duckdb.DuckDBPyRelation:
    """Run ``select`` on the inputs in ``folder``, with the named reference query as the ``result`` CTE."""
    return connect_with_views(folder).sql(
        f"WITH result AS ({plain_sql(query_name)}) {select}"
    )


def assert_matches_sql(df: DataFrame, folder: str, query_name: str) -> None:
    """Assert that ``df`` has the same columns and rows as the named reference query."""
    expected = run_sql(folder, query_name)
    assert df.columns == expected.columns
    assert_rows(df, expected.fetchall())


def data_files(folder: str | Path) -> list[Path]:
    """List the part files under ``folder`` recursively. Every write produces new file names."""
    return sorted(Path(folder).rglob("part-*"))


def table_files(table: Table, *days: dt.date) -> list[Path]:
    """List the part files in the table's current version, optionally limited to ``days``."""
    return sorted(
        Path(unquote(urlparse(uri).path))
        for uri in table.read(days or None).inputFiles()
    )


def folder_text(folder: str | Path) -> str:
    """Concatenate the text of the part files under ``folder`` in path order."""
    return "".join(path.read_text(encoding="utf-8") for path in data_files(folder))


def _sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            math.inf if math.isnan(value) else value
            for value in row
            if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
