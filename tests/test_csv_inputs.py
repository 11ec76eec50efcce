"""Tests for loading CSV files, with columns resolved by header name."""

from __future__ import annotations

import csv
import gzip
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skytill import schemas
from skytill.plans import load
from skytill.plans.sales_data import SalesData
from skytill.session import setting
from skytill.sources.csv_files import INVOICES_CSV, PRODUCTS_CSV, STORES_CSV, read_csv
from skytill.sources.inputs import RawInputs
from tests.builders import TINY_CHAIN_INPUTS, timestamp_at, day
from tests.compare import assert_rows, collect_rows

WEATHER_HEADER = (
    "date,city,region,temperature_max,temperature_min,rain_sum,precipitation_hours\n"
)


def write_csv(path, rows):
    with open(path, "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file).writerows(rows)


def test_csv_inputs_match_typed_inputs_regardless_of_column_order(
    spark, tiny_chain, tmp_path
):
    for name, layout in {
        "raw_stores": STORES_CSV,
        "raw_products": PRODUCTS_CSV,
        "invoice_lines": INVOICES_CSV,
    }.items():
        folder = tmp_path / f"{name}.csv/delivery=1"
        folder.mkdir(parents=True)
        header, (first, *rest) = [
            layout.header(column) for column in layout.schema.names
        ], TINY_CHAIN_INPUTS[name]
        write_csv(folder / "plain 100%.csv", [header, first])
        write_csv(
            folder / "reversed [2].csv",
            [[*reversed(row), "extra, unused"] for row in [header, *rest]],
        )
    csv_data = SalesData(spark, tmp_path)
    typed_data = SalesData(spark, tiny_chain)
    for table in ("stores", "products", "transactions"):
        assert_rows(getattr(csv_data, table), getattr(typed_data, table))


def test_product_load_handles_name_and_cost_edge_cases_and_missing_sensitivities(
    spark, warehouse, tmp_path
):
    rows = [
        ["1", 'A "tall",\nthin fan', "Home", "NaN"],
        ["2.0", " NA ", "", "1e-2"],
        ["3", "Cap", "Gear", "4,20"],
    ]
    write_csv(
        tmp_path / "raw_products.csv",
        [["Product ID", "Description EN", "Category", "Production Cost"], *rows],
    )
    load.load_products(warehouse, RawInputs(spark, tmp_path).raw_products)
    defaults = ("medium", "medium")
    expected = [
        (1, 'A "tall",\nthin fan', "Home", None, *defaults),
        (2, " NA ", None, 0.01, *defaults),
    ]
    assert_rows(warehouse.products.read(), expected)
    [rejected] = warehouse.quarantined("products").collect()
    assert (rejected.reason, json.loads(rejected.raw_values)[rejected.bad_field]) == (
        "unreadable_field",
        "4,20",
    )


def test_invoice_load_parses_multiline_fields_and_quarantines_invalid_amounts(
    spark, tiny_chain, warehouse, tmp_path
):
    header = [
        "Note",
        *(INVOICES_CSV.header(name) for name in INVOICES_CSV.schema.names),
    ]

    def make_record(invoice, total="10.50", note=""):
        return [note, invoice, timestamp_at(1), 1, 10, 1, total, 100]

    folder = tmp_path / "invoice_lines.csv"
    folder.mkdir()
    write_csv(
        folder / "broken.csv",
        [
            header,
            make_record("C\nD"),
            make_record("E", note="one\r\n\ntwo"),
            make_record("F"),
        ],
    )
    write_csv(
        folder / "plain.csv",
        [
            header,
            make_record('"G",'),
            make_record("H", "1.005"),
            make_record("I", "1" + "0" * 17),
        ],
    )
    (folder / "empty.csv").touch()
    load.load_dimensions(warehouse, RawInputs(spark, tiny_chain))
    load.load_transactions(warehouse, RawInputs(spark, tmp_path).invoice_lines)
    loaded = warehouse.transactions.read().select("transaction_id", "total_amount")
    assert_rows(loaded, [(invoice, 10.5) for invoice in ("C\nD", "E", "F", '"G",')])
    rejected = warehouse.quarantined("invoice_lines").select("invoice_id", "bad_field")
    assert_rows(rejected, [("H", "Line Total"), ("I", "Line Total")])


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    header = [STORES_CSV.header(name) for name in STORES_CSV.schema.names]
    write_csv(
        tmp_path / "stores.csv",
        [header, *([n, 'The "Shop", Ltd', "", "", "", ""] for n in range(2000))],
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10k"):
        stores = read_csv(spark, f"{tmp_path}/stores.csv", STORES_CSV)
        rows_per_partition = [
            count
            for _, count in stores.groupBy(spark_partition_id())
            .agg(F.count("store_id"))
            .collect()
        ]
    assert len(rows_per_partition) > 3 and sum(rows_per_partition) == 2000


def test_error_lists_missing_columns(spark, tmp_path):
    (tmp_path / "stores.csv.gz").write_bytes(
        gzip.compress(b"Store ID,Store Name,Country,Number of Employees\n")
    )
    with pytest.raises(ValueError, match="City, ZIP Code"):
        read_csv(spark, f"{tmp_path}/stores.csv.gz", STORES_CSV)


def test_daily_weather_load_overwrites_one_day_and_handles_missing_files(
    warehouse, tmp_path
):
    def load_day(day_number, text=None):
        path = tmp_path / ("absent.csv" if text is None else f"{day(day_number)}.csv")
        if text is not None:
            path.write_text(WEATHER_HEADER + text)
        load.load_weather_file(warehouse, str(path), day(day_number))
        return collect_rows(warehouse.weather.read(), "date", "city")

    load_day(1)
    assert_rows(
        warehouse.weather.read(), [(day(1), "Unknown", "Unknown", 25.0, 15.0, 0.0, 0.0)]
    )
    first_day_csv = f"{day(1)},Ash,N,1,1,,1\n{day(2)},Early,N,1,1,1,1\n{day(1)},Smudged,N,warm,1,1,1\n"
    assert load_day(1, first_day_csv) == [(day(1), "Ash")]
    assert collect_rows(warehouse.refused_weather.read(), "reason") == [
        ("unreadable_field",),
        ("wrong_day",),
    ]
    assert load_day(2, f"{day(2)},Birch,N,1,1,1,1\n") == [
        (day(1), "Ash"),
        (day(2), "Birch"),
    ]
    assert load_day(2) == [(day(1), "Ash"), (day(2), "Birch")]
    assert load_day(1, "") == [(day(2), "Birch")]
    assert warehouse.refused_weather.read().isEmpty()
    assert warehouse.weather.read().columns == schemas.WEATHER.names
