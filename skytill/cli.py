"""Command-line interface: run ``python -m skytill <command>`` or ``spark-submit skytill/__main__.py``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from skytill import queries, schemas
from skytill.functions.days import date_range, collect_distinct_dates
from skytill.operators.collection import DEFAULT_TIMEZONE
from skytill.plans import collect, insights, load, nightly, reload, updates
from skytill.plans.sales_data import SalesData
from skytill.session import create_session
from skytill.sources.database import Database
from skytill.sources.http import to_bulk_transport, urllib_transport
from skytill.sources.inputs import RawInputs
from skytill.sources.warehouse import Warehouse
from skytill.streaming import alerts, arrivals, sales, weather

Options = argparse.Namespace

_CLI_OPTIONS = {
    "inputs": {"required": True, "help": "folder of raw inputs"},
    "warehouse": {
        "required": True,
        "help": "folder for tables, quarantine and reports",
    },
    "date": {
        "type": dt.date.fromisoformat,
        "required": True,
        "help": "the run date, as yyyy-mm-dd",
    },
    "since": {
        "type": dt.date.fromisoformat,
        "help": "first day of a range that ends on the run date",
    },
    "all-days": {
        "action": "store_true",
        "help": "take in all landed answers and delivered weather files",
    },
    "fetch-from": {
        "help": "address of the daily weather service; by default landed answers are used"
    },
    "file": {"required": True, "help": "the day's weather CSV"},
    "daily-url": {"required": True, "help": "address of the daily weather service"},
    "outlook-url": {
        "required": True,
        "help": "address of the alerts and forecasts service",
    },
    "zone": {"default": DEFAULT_TIMEZONE, "help": "time zone of the requested days"},
    "jdbc-url": {"required": True, "help": "address of the database"},
    "table": {"default": "sales_fact", "help": "name of the database table"},
    "every": {
        "help": "keep running at this interval, such as '1 minute'; by default stop when caught up"
    },
    "output": {
        "help": "new folder for the result as Parquet; by default its first rows are printed"
    },
}


def fetch(options: Options) -> None:
    """Fetch daily weather, alerts and forecasts for all locations into the inputs folder."""
    inputs = options.inputs
    services = collect.WeatherServices(
        options.daily_url, options.outlook_url, urllib_transport, options.zone
    )
    landing_zone = Warehouse(inputs.spark, inputs.folder)
    collect.fetch_payloads(
        inputs.locations, landing_zone, services, options.date, options.since
    )


def collect_weather(options: Options) -> None:
    """Parse the weather API responses for a date or date range into records and daily CSVs."""
    inputs = options.inputs
    dates = date_range(options.since or options.date, options.date)
    collect.collect_weather(
        options.warehouse, inputs.weather_responses, inputs.locations, dates
    )


def combine_weather(options: Options) -> None:
    """Combine one day's per-city JSON files from the drop folder into a daily CSV."""
    collect.combine_weather_files(
        options.warehouse, options.inputs.landed_files(f"weather/{options.date}")
    )


def load_weather(options: Options) -> None:
    """Overwrite one date in the weather table from its daily CSV."""
    load.load_weather_file(options.warehouse, options.file, options.date)


def load_all(options: Options) -> None:
    """Load the four inputs, build the fact table and export the sales reports."""
    load.run_load(options.inputs, options.warehouse, f"load-{options.date}")


def analyse(options: Options) -> None:
    """Analyse the stored fact table and write the final report."""
    insights.run_insights(options.warehouse, options.date)


def run_nightly(options: Options) -> None:
    """Collect weather for a date or date range, then load and analyse, as a single resumable job."""
    dates = (
        None
        if options.all_days
        else date_range(options.since or options.date, options.date)
    )
    service = (
        collect.DailyService(options.fetch_from, to_bulk_transport(), options.zone)
        if options.fetch_from
        else None
    )
    nightly.run_nightly(options.inputs, options.warehouse, options.date, dates, service)


def reload_tables(options: Options) -> None:
    """Fully reload the five core tables, including catalogue updates, late POS exports and refetched weather."""
    reload.reload_all(
        SalesData(options.inputs.spark, options.inputs.folder), options.warehouse
    )


def list_unused(options: Options) -> None:
    """List folders left by superseded or failed writes. They are safe to delete once all earlier jobs have ended."""
    for folder in options.warehouse.unused_folders():
        print(folder)


def correct_weather(options: Options) -> None:
    """Merge the collector's records into the weather table and refresh the fact table's affected dates."""
    corrections_df = options.warehouse.collected_weather.read()
    updates.correct_weather(options.warehouse, corrections_df)
    updates.refresh_fact(options.warehouse, collect_distinct_dates(corrections_df))


def merge_files(options: Options) -> None:
    """Merge catalogue updates and late POS exports from the drop folder, then rebuild the fact table."""
    updates.update_catalog(options.warehouse, options.inputs.landed_files("products"))
    updates.merge_late_invoices(
        options.warehouse, options.inputs.landed_files("invoices")
    )
    load.build_fact(options.warehouse)


def publish(options: Options) -> None:
    """Reload the stored fact table into a relational database and print control totals."""
    options.warehouse.require("sales_fact")
    load.publish_fact(
        options.warehouse.sales_fact.read(), Database(options.jdbc_url), options.table
    ).show()


def stream(options: Options) -> None:
    """Update a table incrementally as Parquet files land in its input folders."""
    inputs = options.inputs
    warehouse = options.warehouse
    handler, input_schemas = _STREAMS[options.name]
    source_dfs = [
        arrivals.read_file_stream(
            inputs.spark,
            f"{inputs.folder}/{name}.parquet",
            schema,
            recursiveFileLookup="true",
        )
        for name, schema in input_schemas.items()
    ]
    stream_df = (
        sales.union_lines_and_weather(*source_dfs)
        if len(source_dfs) > 1
        else source_dfs[0]
    )
    static_dfs = [inputs.locations] if handler is weather.collect_answers else []
    process_batch = partial(handler, warehouse, *static_dfs)
    arrivals.start(
        stream_df, process_batch, warehouse.checkpoint(options.name), options.every
    ).awaitTermination()


def follow_weather(options: Options) -> None:
    """Update the daily CSVs and the weather table as per-city JSON files land in the drop folder."""
    warehouse = options.warehouse
    drop_folder = options.inputs.drop_folder
    paths_df = arrivals.read_path_stream(warehouse.spark, f"{drop_folder}/weather")
    process_batch = partial(weather.reload_city_files, warehouse, drop_folder)
    arrivals.start(
        paths_df, process_batch, warehouse.checkpoint("city-files"), options.every
    ).awaitTermination()


def query(options: Options) -> None:
    """Run a predefined query on the raw inputs."""
    result_df = queries.catalog()[options.name](
        options.inputs.spark, options.inputs.folder
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


# Maps each stream name to its micro-batch handler and input schemas.
_STREAMS = {
    "answers": (
        weather.collect_answers,
        {"weather_responses": schemas.WEATHER_RESPONSES},
    ),
    "weather": (weather.reload_days, {"weather_records": schemas.WEATHER_RECORDS}),
    "transactions": (sales.add_transactions, {"invoice_lines": schemas.INVOICE_LINES}),
    "store-hours": (sales.add_hourly_sales, {"invoice_lines": schemas.INVOICE_LINES}),
    "store-days": (
        sales.update_store_days,
        {
            "invoice_lines": schemas.INVOICE_LINES,
            "weather_records": schemas.WEATHER_RECORDS,
        },
    ),
    "alerts": (alerts.log_alert_changes, {"alert_responses": schemas.ALERT_RESPONSES}),
}
_COMMANDS = {
    "fetch": (fetch, "inputs date since daily-url outlook-url zone"),
    "collect": (collect_weather, "inputs warehouse date since"),
    "combine": (combine_weather, "inputs warehouse date"),
    "load-weather": (load_weather, "warehouse file date"),
    "load": (load_all, "inputs warehouse date"),
    "insights": (analyse, "warehouse date"),
    "nightly": (run_nightly, "inputs warehouse date since all-days fetch-from zone"),
    "reload": (reload_tables, "inputs warehouse"),
    "unused-folders": (list_unused, "warehouse"),
    "correct-weather": (correct_weather, "warehouse"),
    "merge-files": (merge_files, "inputs warehouse"),
    "publish": (publish, "warehouse jdbc-url table"),
    "stream": (stream, "inputs warehouse every"),
    "follow-weather": (follow_weather, "inputs warehouse every"),
    "query": (query, "inputs output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command in the active Spark session, creating one if needed."""
    parser = argparse.ArgumentParser(
        prog="skytill", description="Relate a shop chain's sales to the weather."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    name_choices = {"stream": list(_STREAMS), "query": sorted(queries.catalog())}
    for name, (action, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if name in name_choices:
            subparser.add_argument(
                "name",
                choices=name_choices[name],
                metavar="name",
                help=", ".join(name_choices[name]),
            )
        for option in option_names.split():
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("skytill").setLevel(logging.INFO)
    spark = create_session()
    if "inputs" in options:
        options.inputs = RawInputs(spark, options.inputs)
    if "warehouse" in options:
        options.warehouse = Warehouse(spark, options.warehouse)
    options.action(options)
