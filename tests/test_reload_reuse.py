"""Tests that a reload reuses results instead of recomputing them. All test rows and files are synthetic."""

from __future__ import annotations

import pytest

from skytill.plans.reload import build_table_rows, reload_all, reload_table
from skytill.plans.sales_data import SalesData
from skytill.sources.warehouse import CORE_TABLES, Warehouse
from tests.builders import TINY_CHAIN_INPUTS, timestamp_at, day, line, write_inputs
from tests.compare import assert_rows
from tests.test_tables import unwritable

SOURCE_FILES = {
    "products/new.csv": "Product ID,Description EN,Category,Production Cost\n10,Brolly,Gear,4\n,Nameless,Gear,1\n"
    "13,Boots,Gear,4\n13,Boots,Gear,4\n",
    "invoices/late.csv": "Invoice ID,Date,Store ID,Product ID,Quantity,Line Total,Customer ID\n"
    f"I2,{timestamp_at(1)},1,10,1,999,1\nI2,{timestamp_at(1)},1,11,1,7,1\nL1,{timestamp_at(2)},2,10,1,5,1\nL1,{timestamp_at(2)},2,10,1,5,1\n"
    f",{timestamp_at(2)},2,10,1,5,1\nL2,{timestamp_at(2)},2,13,1,5,1\n",
}


def test_retry_matches_a_normal_reload_without_rereading_raw_inputs(
    spark, warehouse, tmp_path
):
    inputs = {
        **TINY_CHAIN_INPUTS,
        "invoice_lines": TINY_CHAIN_INPUTS["invoice_lines"]
        + [line(None, timestamp_at(1)), line("I2", None)],
    }
    input_dir = write_inputs(
        tmp_path / "inputs",
        **inputs,
        landed_files=[
            (name, timestamp_at(9), SOURCE_FILES[name]) for name in SOURCE_FILES
        ],
    )
    data = SalesData(spark, input_dir)
    reference_warehouse = Warehouse(spark, tmp_path / "plain")
    reload_all(data, reference_warehouse)
    for name in CORE_TABLES[:-1]:
        getattr(warehouse, name).replace(getattr(data, name))
    loaded_tables = {name: getattr(warehouse, name).read() for name in CORE_TABLES[:-1]}

    def corrupt_inputs(*names):
        # Corrupt the files so that any attempt to reread them fails.
        for name in names:
            (tmp_path / f"inputs/{name}.parquet").write_bytes(b"not parquet")

    corrupt_inputs("raw_stores", "raw_products", "invoice_lines", "weather_records")
    prepared_tables = {
        name: build_table_rows(data, warehouse, name, loaded_tables)
        for name in loaded_tables
    }
    corrupt_inputs("landed_files", "weather_responses")
    for name, df in prepared_tables.items():
        with pytest.raises(Exception, match="made-up fault"):
            reload_table(data, warehouse, name, through=unwritable, rows=df)
        assert_rows(getattr(warehouse, name).read(), loaded_tables[name])
        reload_table(data, warehouse, name, rows=df)
        assert_rows(
            getattr(warehouse, name).read(), getattr(reference_warehouse, name).read()
        )

    sales_df = warehouse.transactions.read().select(
        "transaction_id", "product_id", "date", "total_amount"
    )
    expected = [
        ("I2", 10, day(2), 50.0),
        ("I2", 11, day(1), 7.0),
        ("L1", 10, day(2), 10.0),
    ]
    assert_rows(sales_df.filter("transaction_id IN ('I2', 'L1', 'L2')"), expected)
    assert sales_df.count() == 12
