"""End-to-end nightly job combining the weather collection, load and insights pipelines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from skytill.functions.days import is_in_dates
from skytill.plans.collect import (
    DailyService,
    collect_weather,
    fetch_daily_weather,
    date_range_name,
)
from skytill.plans.insights import run_insight_stages, run_roll_up_stages
from skytill.plans.journal import resumable_run
from skytill.plans.load import (
    load_weather,
    run_report_stages,
    run_table_stages,
    run_weather_stages,
)
from skytill.sources.inputs import RawInputs
from skytill.sources.tables import Version
from skytill.sources.warehouse import CORE_TABLES, Warehouse


@dataclass(frozen=True)
class LoadedState:
    """Snapshot of the core table versions and their source ``inputs``, whose file lists are fixed on first read."""

    inputs: RawInputs
    versions: tuple[Version, ...]

    @classmethod
    def of(cls, inputs: RawInputs, warehouse: Warehouse) -> LoadedState:
        """Capture the current state of the warehouse."""
        return cls(
            inputs, tuple(getattr(warehouse, name).version() for name in CORE_TABLES)
        )


def run_nightly(
    inputs: RawInputs,
    warehouse: Warehouse,
    run_date: dt.date,
    days: Collection[dt.date] | None = None,
    service: DailyService | None = None,
    after: LoadedState | None = None,
) -> LoadedState | None:
    """Collect weather for ``days``, reload all sales, and write an insights report dated ``run_date``.

    Weather is fetched from ``service`` if given, and otherwise read from the landed API responses.
    Each collected date is fully overwritten; other dates are unchanged. If ``days`` is omitted, the
    run backfills all history from the landed responses, falling back to the delivered weather files
    for dates that have none. An interrupted run resumes at its first incomplete stage.

    Returns the loaded state to pass to the next run as ``after``, or None if this run was resumed.
    If ``after`` has the same ``inputs`` object and no core table has changed, the sales reload is
    skipped and the fact table is rebuilt only for ``days``. All reports are always regenerated.
    """
    if service and days is None:
        raise ValueError("Name the days whose weather is to be fetched")

    def update_weather() -> None:
        responses = (
            warehouse.weather_attempts.read(days)
            if service
            else inputs.weather_responses
        )
        collected_dates = collect_weather(warehouse, responses, inputs.locations, days)
        if days is None and inputs.has("weather_records"):
            load_weather(
                warehouse,
                inputs.weather_records.filter(
                    ~is_in_dates("file_date", collected_dates)
                ),
            )
        warehouse.weather.replace_days(
            warehouse.daily_weather_files.read(collected_dates)
        )

    with resumable_run(
        warehouse, f"nightly-{run_date}-{date_range_name(days)}"
    ) as journal:
        if service:
            journal.run(
                fetch_weather=lambda: fetch_daily_weather(
                    warehouse, inputs.locations, days, service
                )
            )
        if after and after == LoadedState.of(inputs, warehouse):
            run_weather_stages(journal, warehouse, update_weather, days)
        else:
            run_table_stages(journal, inputs, warehouse, update_weather)
        loaded_state = LoadedState.of(inputs, warehouse)
        run_roll_up_stages(journal, warehouse)
        # Report from the rollups. With a large catalogue, map-side aggregation by product barely reduces
        # the data, so using the fact table would reshuffle most of its rows along with their product names.
        by_product = warehouse.fact_by_product.read()
        by_store = warehouse.fact_by_store.read()
        run_report_stages(
            journal,
            warehouse,
            report_product_sales_by_temperature=by_product.withColumnRenamed(
                "total_quantity", "quantity"
            ),
            report_store_sales_by_size_weather=by_store.withColumnRenamed(
                "daily_sales", "total_sales"
            ),
        )
        run_insight_stages(journal, warehouse, run_date)
    # Stages completed before a restart may have read different input files, so the state is not reusable.
    return None if journal.is_resumed else loaded_state
