"""Query entry points. Each takes a SparkSession and a raw input folder and returns a DataFrame.

Queries that persist data write to a new warehouse in the shared scratch folder. To choose the
output location, call the underlying job in ``skytill.plans`` or ``skytill.streaming`` directly.

Most queries have an accompanying ``.sql`` file with the equivalent DuckDB SQL. It serves as a
readable reference implementation, which the tests compare with the Spark result.
"""

from __future__ import annotations

import datetime as dt
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Collection
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skytill.functions.days import is_in_dates
from skytill.plans.collect import DailyService
from skytill.session import materialize
from skytill.sources.http import recorded
from skytill.sources.inputs import RawInputs
from skytill.sources.reports import CsvReport
from skytill.sources.warehouse import Warehouse

# Default report date.
REPORT_DATE = dt.date(2024, 7, 1)
# Placeholder URL for dry-run and replayed requests.
EXAMPLE_DAILY_URL = "https://weather.invalid/v1/forecast"


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def export_report(df: DataFrame, report: CsvReport) -> DataFrame:
    """Materialize a report, write it as CSV to a scratch warehouse and return the DataFrame."""
    df = materialize(df)
    report.write(df, Warehouse.scratch(df.sparkSession).root)
    return df


def create_replay_service(inputs: RawInputs, days: Collection[dt.date]) -> DailyService:
    """Create a weather service that replays the recorded responses for ``days`` with no delay."""
    responses = inputs.weather_responses.filter(is_in_dates("request_date", days))
    return DailyService(
        EXAMPLE_DAILY_URL, recorded(responses, ["city", "request_date"]), wait_seconds=0
    )


def has_plain_sql(name: str) -> bool:
    """Return whether the query has a reference SQL implementation."""
    return name in _load_sql_statements()


def plain_sql(name: str) -> str:
    """Build a query's reference SQL over the raw input views, including its dependencies as CTEs."""
    statements, ctes = _load_sql_statements(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            for dependency in re.findall(
                r"\b(?:FROM|JOIN)\s+(\w+)", statements[cte_name]
            ):
                if dependency in statements:
                    add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
