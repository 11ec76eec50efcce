"""Tests for table storage: round trips, date partition overwrites and atomic writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from skytill import cli, schemas
from skytill.operators.relational import union_all
from skytill.plans import load
from skytill.plans.reload import reload_table
from skytill.plans.sales_data import SalesData
from skytill.sources import reports
from skytill.sources.exports import DayPartitionedFiles
from skytill.sources.formats import CSV_WITH_HEADER, JSON_LINES, PARQUET
from skytill.sources.inputs import MissingTablesError, RawInputs
from skytill.sources.tables import Table
from tests.builders import (
    TINY_CHAIN_INPUTS,
    timestamp_at,
    day,
    make_dataframe,
    write_inputs,
)
from tests.compare import assert_rows, data_files, table_files

TABLE_SCHEMA = schemas.schema(
    date=schemas.DATE, name=schemas.TEXT, value=schemas.DOUBLE
)
ROWS = [(day(1), "a", 1.0), (day(2), "a", 2.0), (day(2), "b", 3.0), (day(3), "a", 4.0)]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    table = Table(spark, f"{tmp_path}/table", TABLE_SCHEMA, "date")
    table.replace(make_dataframe(spark, TABLE_SCHEMA, ROWS))
    return table


@pytest.mark.parametrize(
    "file_format", [PARQUET, JSON_LINES, CSV_WITH_HEADER], ids=lambda fmt: fmt.name
)
def test_values_round_trip_in_each_format(spark, tmp_path, file_format):
    names = [' a, "b" \\', "two\nlines", "two\r\nlines", "#é😀", "NA", None]
    rows = [
        (day(1), name, value)
        for name, value in zip(names, [0.1, 1e-9, 1e22, -3.5, None, 1 / 3])
    ]
    table = Table(spark, f"{tmp_path}/table", TABLE_SCHEMA, "date", file_format)
    assert not table.exists() and table.read().isEmpty()
    table.replace(make_dataframe(spark, TABLE_SCHEMA, rows))
    assert table.exists()
    assert_rows(table.read(), rows, tolerance=0)


def test_replace_days_preserves_other_partitions_and_clears_empty_ones(spark, table):
    original_files = table_files(table, day(1))
    table.replace_days(
        make_dataframe(spark, TABLE_SCHEMA, [(day(2), "c", 5.0)]),
        [day(2), day(3), day(9)],
    )
    assert_rows(table.read(), [(day(1), "a", 1.0), (day(2), "c", 5.0)])
    assert_rows(table.read([day(2), day(3), day(9)]), [(day(2), "c", 5.0)])
    assert table_files(table, day(1)) == original_files


def unwritable(rows):
    """Append a row that raises an error when the DataFrame is written."""
    error_col = when(col("id") == 0, raise_error("made-up fault")).cast(
        rows.dtypes[0][1]
    )
    return union_all(
        [rows, rows.sparkSession.range(1).select(error_col.alias(rows.columns[0]))]
    )


@pytest.mark.parametrize("change", ["replace", "replace_days", "append"])
def test_failed_write_preserves_rows_and_retry_excludes_uncommitted_data(
    spark, table, change, monkeypatch
):
    def fail_commit(*_):
        raise OSError("stopped")

    doubled_df = table.read([day(1)]).withColumn("value", col("value") * 2)
    with pytest.raises(Exception, match="made-up fault"):
        getattr(table, change)(unwritable(doubled_df))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_commit", fail_commit)
        getattr(table, change)(doubled_df)
    snapshot_df = Table(spark, table.path, TABLE_SCHEMA, "date").read()

    getattr(table, change)(doubled_df, tag="double")
    retained_rows = {"replace": [], "replace_days": ROWS[1:], "append": ROWS}[change]
    assert_rows(table.read(), [*retained_rows, (day(1), "a", 2.0)])
    assert_rows(snapshot_df, ROWS)
    assert (table.version().number, table.version().tag) == (2, "double")
    unreferenced_files = [
        file for directory in table.unused_folders() for file in data_files(directory)
    ]
    assert sorted([*unreferenced_files, *table_files(table)]) == data_files(table.path)


def test_failed_export_preserves_old_files_and_successful_export_archives_them(
    spark, warehouse
):
    report = reports.SALES_BY_REGION_WEATHER
    root = warehouse.root
    old_df, new_df = (
        make_dataframe(spark, report.columns, [(region, True, 2.0, 1.0)])
        for region in ("North", "South")
    )
    exports = [
        (lambda rows: report.write(rows, root), lambda: report.read(spark, root)),
        (
            lambda rows: warehouse.quarantine("sales", rows),
            lambda: warehouse.quarantined("sales"),
        ),
    ]
    for write, read in exports:
        write(old_df)
        with pytest.raises(Exception, match="made-up fault"):
            write(unwritable(new_df))
        assert read().collect() == old_df.collect()
        write(new_df)
        assert read().collect() == new_df.collect()
    assert [
        bool(data_files(directory))
        for directory in warehouse.unused_folders()
        if directory.endswith("-old")
    ] == [True] * 2


def test_partitioned_export_overwrites_only_written_partitions_on_success(
    spark, tmp_path
):
    export = DayPartitionedFiles(
        spark, str(tmp_path), "daily/values", TABLE_SCHEMA, "date", CSV_WITH_HEADER
    )
    export.replace_days(make_dataframe(spark, TABLE_SCHEMA, []))
    assert Path(export.path).is_dir() and export.read().isEmpty()
    export.replace_days(make_dataframe(spark, TABLE_SCHEMA, ROWS))
    doubled_df = export.read([day(1)]).withColumn("value", col("value") * 2)
    with pytest.raises(Exception, match="made-up fault"):
        export.replace_days(unwritable(doubled_df))
    assert_rows(export.read(), ROWS)
    export.replace_days(doubled_df)
    assert_rows(export.read(), [(day(1), "a", 2.0), *ROWS[1:]])


def test_small_join_result_partitions_are_written_by_multiple_tasks(spark, tmp_path):
    dates_df = spark.range(2000).selectExpr(
        "id", "DATE '2024-01-01' + int(id % 30) AS date"
    )
    joined_df = dates_df.join(
        spark.range(2000).selectExpr("id", "string(id) AS name", "double(id) AS value"),
        "id",
    )
    table = Table(spark, f"{tmp_path}/table", TABLE_SCHEMA, "date")
    table.replace(joined_df)
    task_ids = {file.name.split("-")[1] for file in table_files(table)}
    assert len(table_files(table)) == 30 and len(task_ids) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_upsert_changes_only_affected_partitions(spark, table):
    table.upsert(
        make_dataframe(spark, TABLE_SCHEMA, [(day(2), "b", 7.0), (day(4), "c", 8.0)]),
        ["date", "name"],
    )
    assert_rows(
        table.read(), [*ROWS[:2], (day(2), "b", 7.0), ROWS[3], (day(4), "c", 8.0)]
    )
    assert table.version().changed_days == [day(2), day(4)]


def test_table_is_reported_missing_after_failed_initial_load(spark, warehouse):
    with pytest.raises(Exception, match="made-up fault"):
        warehouse.stores.replace(
            unwritable(make_dataframe(spark, schemas.STORES, [(1, "One")]))
        )
    for read in (warehouse.stores.read, warehouse.register_views):
        with pytest.raises(MissingTablesError, match="stores"):
            read()


def test_reload_applies_all_updates_and_failed_reload_preserves_views(
    spark, warehouse, tmp_path
):
    files = {
        "products/new.csv": "Product ID,Description EN,Category,Production Cost\n10,Brolly,Gear,4\n",
        "invoices/late.csv": "Invoice ID,Date,Store ID,Product ID,Quantity,Line Total,Customer ID\n"
        f"I2,{timestamp_at(1)},1,10,1,999,1\nL1,{timestamp_at(2)},2,10,1,5,1\n",
    }
    landed_files = [(name, timestamp_at(9), content) for name, content in files.items()]
    input_dir = write_inputs(
        tmp_path / "inputs", **TINY_CHAIN_INPUTS, landed_files=landed_files
    )
    cli.main(["reload", "--inputs", input_dir, "--warehouse", warehouse.root])
    for name in ("products", "sales_fact"):
        with pytest.raises(Exception, match="made-up fault"):
            reload_table(
                SalesData(spark, input_dir), warehouse, name, through=unwritable
            )
    warehouse.register_views()
    product_sales_query = "SELECT is_rainy, sum(total_sales) FROM sales_fact WHERE product_name = 'Brolly' GROUP BY ALL"
    assert_rows(spark.sql(product_sales_query), [(False, 40.0), (True, 55.0)])
    assert spark.table("products").count() == 3


def test_error_lists_all_missing_tables(spark, warehouse, tmp_path):
    warehouse.stores.replace(make_dataframe(spark, schemas.STORES, []))
    with pytest.raises(MissingTablesError, match="transactions, products, weather"):
        load.build_fact(warehouse)
    assert not Path(warehouse.sales_fact.path).exists()
    with pytest.raises(MissingTablesError, match="raw_stores, invoice_lines"):
        RawInputs(spark, tmp_path).require("raw_stores", "invoice_lines")
