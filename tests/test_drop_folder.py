"""Tests for parsing landed files (checked against Python's CSV reader) and merging them into tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import random
import re

import pyarrow.parquet as pq

from skytill import schemas
from skytill.plans import collect, load, updates
from skytill.queries import loading
from skytill.queries import updates as update_queries
from skytill.session import setting
from skytill.sources.drop_folder import (
    LARGE_FILE_BYTES,
    parse_invoice_records,
    parse_product_records,
    read_drop_folder,
)
from skytill.sources.inputs import RawInputs
from tests.builders import timestamp_at, day, make_dataframe
from tests.compare import assert_rows, collect_rows, run_sql

INVOICE_HEADER = "Invoice ID,Date,Store ID,Product ID,Quantity,Line Total,Customer ID\n"
PRODUCT_HEADER = "Product ID,Description EN,Category,Production Cost\n"


def regex_parser(pattern, convert):
    def parse(text):
        if not re.fullmatch(pattern, text, re.ASCII):
            raise ValueError(text)
        return convert(text)

    return parse


def integer_parser(num_bytes):
    def parse_bounded_int(text):
        if not -(2 ** (num_bytes * 8 - 1)) <= int(text) < 2 ** (num_bytes * 8 - 1):
            raise OverflowError(text)
        return int(text)

    return regex_parser(r"-?\d+", parse_bounded_int)


INVOICE_PARSERS = {
    "Invoice ID": str,
    "Date": regex_parser(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", dt.datetime.fromisoformat),
    "Store ID": integer_parser(8),
    "Product ID": integer_parser(8),
    "Quantity": integer_parser(4),
    "Line Total": regex_parser(r"-?\d+(\.\d\d?)?", float),
    "Customer ID": integer_parser(8),
}
PRODUCT_PARSERS = {
    "Product ID": integer_parser(8),
    "Description EN": str,
    "Category": str,
    "Production Cost": regex_parser(r"-?\d+(\.\d+)?", float),
    **dict.fromkeys(schemas.SENSITIVITIES, str),
}


def parse_expected_records(files, subfolder, parsers):
    for file in files:
        if re.fullmatch(rf"{subfolder}/[^/]+\.csv", file["file_path"]):
            for record in csv.DictReader(
                io.StringIO(file["file_text"].removeprefix("\ufeff"), newline="")
            ):
                values, bad_fields = [], []
                for header, parse in parsers.items():
                    text = record.get(
                        header, "medium" if header in schemas.SENSITIVITIES else None
                    )
                    try:
                        values.append(parse(text) if text else None)
                    except (ValueError, OverflowError):
                        values.append(None)
                        bad_fields.append(header)
                yield file["file_path"], *values, next(iter(bad_fields), None)


def read_landed_files(folder):
    return pq.read_table(f"{folder}/landed_files.parquet").to_pylist()


def test_invoice_and_product_parsing_matches_python_csv_reader(spark, medium_inputs):
    files = read_landed_files(medium_inputs)
    assert_rows(
        loading.read_invoice_files(spark, medium_inputs),
        parse_expected_records(files, "invoices", INVOICE_PARSERS),
    )
    assert_rows(
        loading.read_product_files(spark, medium_inputs),
        parse_expected_records(files, "products", PRODUCT_PARSERS),
    )


def test_arbitrary_text_round_trips_through_csv_quoting(spark):
    rng, files = random.Random(3), []
    for i in range(60):
        buffer = io.StringIO(newline="")
        header = rng.sample([*PRODUCT_PARSERS, "Colour"], rng.randint(1, 7))
        writer = csv.writer(
            buffer,
            lineterminator="\r\n",
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(header)
        for _ in range(i % 9):
            num_fields = rng.randint(0, len(header) + 1)
            writer.writerow(
                [
                    "".join(rng.choices('1234,"\n\r é\\.-', k=rng.randint(0, 4)))
                    for _ in range(num_fields)
                ]
            )
        files.append(
            {
                "file_path": f"products/{i}.csv",
                "file_text": "\ufeff" * (i % 2) + buffer.getvalue(),
            }
        )
    files.append(
        {
            "file_path": "products/long.csv",
            "file_text": 'Description EN\n"' + 'a,""\n' * 25_000 + '"',
        }
    )
    files.append(
        {
            "file_path": "products/large.csv",
            "file_text": "Category\n" + ("x" * 999 + "\n") * 2000,
        }
    )
    assert len(files[-1]["file_text"]) > LARGE_FILE_BYTES
    records = parse_product_records(
        make_dataframe(spark, schemas.LANDED_FILES, files)
    ).drop("landed_at", "raw_values")
    assert_rows(records, parse_expected_records(files, "products", PRODUCT_PARSERS))


def test_reads_drop_folder_from_disk(spark, warehouse, tmp_path):
    record = {"date": str(day(1)), "city": "Dún Eo", "rain_sum": 2, "source": "mast"}
    # The malformed files are synthetic test data.
    file_contents = {
        "invoices/till é 1.csv": INVOICE_HEADER
        + f"\n\nA,{timestamp_at(1)},1,2,many,4.5,6",
        "invoices/till.csv.tmp": INVOICE_HEADER + "B",
        f"weather/{day(1)}/dún_eo.json": json.dumps(record, indent=2),
        f"weather/{day(1)}/copy.json": json.dumps(record),
        f"weather/{day(1)}/old.json.bak": json.dumps(record),
        f"weather/{day(2)}/cut.json": json.dumps(record)[:20],
        f"weather/{day(2)}/numbered.json": json.dumps({"city": 7}),
        f"weather/{day(2)}/undated.json": json.dumps({"date": "2024-4-2"}),
        f"weather/{day(2)}/quoted.json": json.dumps({"rain_sum": "2"}),
        "weather/2024-02-30/nowhen.json": json.dumps(record),
    }
    root = tmp_path / "drop folder"
    for name, text in file_contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text, encoding="utf-8")

    [invoice] = parse_invoice_records(
        read_drop_folder(spark, str(root), "invoices")
    ).collect()
    assert (invoice.file_path, invoice.line_total, invoice.bad_field) == (
        "invoices/till é 1.csv",
        4.5,
        "Quantity",
    )
    assert json.loads(invoice.raw_values)["Quantity"] == "many"

    collect.combine_weather_files(
        warehouse, read_drop_folder(spark, str(root), "weather")
    )
    collect.combine_weather_files(
        warehouse, read_drop_folder(spark, str(root), f"weather/{day(9)}")
    )
    assert_rows(
        warehouse.daily_weather_files.read(),
        [(day(1), day(1), "Dún Eo", None, None, None, 2.0, None)] * 2,
    )
    assert warehouse.unreadable_weather_files.read().count() == 4


def test_split_read_of_large_file_matches_whole_file_read(spark, tmp_path):
    # The stray quotes and repeated header are synthetic test data.
    invoice_ids = ["A", "A", '"B,1"', '"say ""C"""', 'D 5" nail', '""', '"E"x', "F\rG"]
    records = "".join(
        f"{invoice_id},{timestamp_at(1)},1,2,3,4.5,6\r\n" for invoice_id in invoice_ids
    )
    file_contents = {
        "long é 100%.csv": f"\ufeff\r\n{INVOICE_HEADER}{records * 100}\n{INVOICE_HEADER}H",
        "runs on é.csv": f'{INVOICE_HEADER}{records * 5}"I\nJ",{timestamp_at(1)},1,2,3,4.5,6',
        "short.csv": INVOICE_HEADER + records,
    }
    (tmp_path / "invoices").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "invoices" / name).write_bytes(text.encode())
    expected = parse_invoice_records(
        read_drop_folder(spark, str(tmp_path), "invoices")
    ).collect()
    assert len(expected) == 106 * len(invoice_ids) + 3
    with (
        setting(spark, "spark.sql.sources.binaryFile.maxLength", "10000"),
        setting(spark, "spark.sql.files.maxPartitionBytes", "8000"),
    ):
        assert_rows(
            parse_invoice_records(
                read_drop_folder(spark, str(tmp_path), "invoices", whole_bytes=1000)
            ),
            expected,
        )


def test_late_invoice_merge_is_insert_only(spark, tiny_chain, warehouse):
    inputs = RawInputs(spark, tiny_chain)
    load.load_dimensions(warehouse, inputs)
    load.load_transactions(warehouse, inputs.invoice_lines)
    existing_rows = warehouse.transactions.read().collect()
    first_csv = f"I2,{timestamp_at(1)},1,10,1,1,1\nL1,{timestamp_at(3)},1,10,1,2.50,1\nL1,{timestamp_at(4)},1,10,1,9,1\nL2,,1,10,1,1,1\n"
    second_csv = (
        f"L1,{timestamp_at(3)},1,10,1,2.50,1\nL3,{timestamp_at(3)},1,10,1,1.999,1\n"
    )
    overflow_csv = f"L9,{timestamp_at(3)},1,10,1,{10**17},1\n"
    files = [
        (f"invoices/{n}.csv", timestamp_at(9), INVOICE_HEADER + text)
        for n, text in enumerate([first_csv, second_csv, overflow_csv])
    ]
    late_row = ("L1", day(3), 1, 10, 2, 5.0, 1, timestamp_at(3))

    assert_rows(
        updates.merge_late_invoices(
            warehouse, make_dataframe(spark, schemas.LANDED_FILES, files)
        ),
        [late_row],
    )
    assert updates.merge_late_invoices(
        warehouse, make_dataframe(spark, schemas.LANDED_FILES, files)
    ).isEmpty()
    assert_rows(warehouse.transactions.read(), [*existing_rows, late_row])
    reasons = collect_rows(warehouse.quarantined("late_invoice_lines"), "reason")
    assert reasons == [("amount_too_large",), ("missing_key",), ("unreadable_field",)]


def test_late_invoice_merge_matches_reference_implementation(spark, small_inputs):
    store_ids = {row[0] for row in run_sql(small_inputs, "load_stores").fetchall()}
    product_ids = {row[0] for row in run_sql(small_inputs, "load_products").fetchall()}
    sales = {}
    records = parse_expected_records(
        read_landed_files(small_inputs), "invoices", INVOICE_PARSERS
    )
    for (
        _,
        invoice,
        sold_at,
        store,
        product,
        quantity,
        total,
        customer,
        bad_field,
    ) in records:
        has_valid_key = (
            invoice and len(invoice) <= 100 and sold_at and customer is not None
        )
        if (
            has_valid_key
            and not bad_field
            and store in store_ids
            and product in product_ids
        ):
            sums = sales.setdefault(
                (invoice, product, sold_at, store, customer), [0, 0]
            )
            sums[0] += quantity or 0
            sums[1] += round((total or 0) * 100)
    expected = {
        (row[0], row[3]): (*row, "stored")
        for row in run_sql(small_inputs, "load_transactions").fetchall()
    }
    for (invoice, product, sold_at, store, customer), (quantity, cents) in sorted(
        sales.items()
    ):
        late_row = (
            invoice,
            sold_at.date(),
            store,
            product,
            quantity,
            cents / 100,
            customer,
            "late",
        )
        expected.setdefault((invoice, product), late_row)
    assert_rows(
        update_queries.merge_late_invoices(spark, small_inputs), expected.values()
    )


def test_catalog_upsert_uses_latest_file_and_rejects_conflicting_rows(spark, warehouse):
    existing_rows = [(n, "Old", "Home", 1.0, "medium", "medium") for n in (1, 2, 3, 4)]
    warehouse.products.replace(make_dataframe(spark, schemas.PRODUCTS, existing_rows))
    files = [
        (
            "products/z.csv",
            timestamp_at(1),
            PRODUCT_HEADER + "1,Oldest,Home,1\n2,Oldest,Home,1\n3,Sound,Home,1\n",
        ),
        ("products/a.csv", timestamp_at(2), PRODUCT_HEADER + "1,Older,Home,1\n"),
        (
            "products/b.csv",
            timestamp_at(2),
            PRODUCT_HEADER + "1,New,,\n1,New,,\n2,A,,\n2,B,,\n3,Bad,,x\n",
        ),
        (
            "products/c.csv",
            timestamp_at(2),
            PRODUCT_HEADER + "4,Old,Home,1\n5,Added,,\n",
        ),
    ]
    files = make_dataframe(spark, schemas.LANDED_FILES, files)
    changes = collect_rows(
        updates.update_catalog(warehouse, files), "product_id", "action"
    )
    assert changes == [(1, "updated"), (3, "updated"), (5, "inserted")]
    assert updates.update_catalog(warehouse, files).isEmpty()
    expected = [
        (1, "New", None),
        (2, "Old", 1.0),
        (3, "Sound", 1.0),
        (4, "Old", 1.0),
        (5, "Added", None),
    ]
    assert (
        collect_rows(warehouse.products.read(), "product_id", "product_name", "price")
        == expected
    )
    rejected = collect_rows(
        warehouse.quarantined("catalog_updates"), "product_name", "reason"
    )
    assert rejected == [
        ("A", "conflicting_key"),
        ("B", "conflicting_key"),
        ("Bad", "unreadable_field"),
    ]


def test_catalog_upsert_matches_reference_implementation(spark, medium_inputs):
    files = read_landed_files(medium_inputs)
    versions_by_product = {}
    landed_at = {file["file_path"]: file["landed_at"] for file in files}
    for path, *row, bad_field in parse_expected_records(
        files, "products", PRODUCT_PARSERS
    ):
        has_valid_lengths = all(
            len(row[index] or "") <= limit
            for index, limit in {1: 100, 2: 50, 4: 20, 5: 20}.items()
        )
        if row[0] is not None and has_valid_lengths and not bad_field:
            versions_by_product.setdefault(row[0], {}).setdefault(
                (landed_at[path], path), set()
            ).add(tuple(row))
    expected = {
        row[0]: (*row, "unchanged")
        for row in run_sql(medium_inputs, "load_products").fetchall()
    }
    for product, versions in versions_by_product.items():
        row, *conflicting_rows = versions[max(versions)]
        if not conflicting_rows and expected.get(product, ())[:-1] != row:
            expected[product] = (*row, "updated" if product in expected else "inserted")
    assert_rows(
        update_queries.upsert_product_catalog(spark, medium_inputs), expected.values()
    )
