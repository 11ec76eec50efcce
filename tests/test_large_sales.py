"""Tests for the query plans used on large sales tables, run against small synthetic datasets."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql.functions import (
    col,
    date_add,
    greatest,
    lit,
    spark_partition_id,
    xxhash64,
)

from skytill import schemas
from skytill.operators import sampling
from skytill.operators.tiles import range_partition_by_day, choose_tile_grid
from skytill.plans.load import load_dimensions
from skytill.plans.reload import reload_all
from skytill.plans.sales_data import SalesData
from skytill.queries import catalog
from skytill.session import setting
from skytill.sources.formats import FileFormat
from skytill.streaming.sales import add_transactions
from tests.builders import (
    TINY_CHAIN_INPUTS,
    timestamp_at,
    make_dataframe,
    line,
    write_inputs,
)
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.test_query_plans import get_invoice_line_operators, get_physical_plan

INVOICE_LINES = TINY_CHAIN_INPUTS["invoice_lines"] + [
    line(
        f"N{n // 4}",
        timestamp_at(n // 3 % 8 + 1) + dt.timedelta(seconds=n // 8),
        n // 6 % 5 + 1,
        n % 3 + 10,
        n % 7,
        n % 997,
    )
    for n in range(24_000)
]


@pytest.fixture(scope="module")
def busy_chain(tmp_path_factory) -> str:
    """Write eight days of sales, most without weather data, with mergeable and conflicting invoice lines."""
    return write_inputs(
        tmp_path_factory.mktemp("busy_chain"),
        **{**TINY_CHAIN_INPUTS, "invoice_lines": INVOICE_LINES},
    )


@pytest.fixture(autouse=True)
def everything_is_large(spark, monkeypatch):
    """Force large-table plans, with a default parallelism of 2 and automatic broadcast joins disabled."""
    monkeypatch.setattr(sampling, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(sampling, "SAMPLED_SHARE", 1.0)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


@pytest.fixture
def fact_writes(monkeypatch) -> list[bool]:
    """Record whether each date-partitioned fact write avoids an extra shuffle."""
    prepartitioned_flags = []
    original_writer = FileFormat.writer

    def writer_spy(self, df, day_column, arranged=False):
        if day_column and {"store_id", "product_name"} <= set(df.columns):
            prepartitioned_flags.append(arranged)
        return original_writer(self, df, day_column, arranged)

    monkeypatch.setattr(FileFormat, "writer", writer_spy)
    return prepartitioned_flags


def transaction_writes(monkeypatch) -> list[bool]:
    """Record whether each subsequent transaction write avoids an extra shuffle."""
    prepartitioned_flags = []
    original_writer = FileFormat.writer

    def writer_spy(self, df, day_column, arranged=False):
        if day_column and "transaction_id" in df.columns:
            prepartitioned_flags.append(arranged)
        return original_writer(self, df, day_column, arranged)

    monkeypatch.setattr(FileFormat, "writer", writer_spy)
    return prepartitioned_flags


def get_invoice_line_shuffle_keys(df) -> list[str]:
    """Return the partition keys of each invoice line shuffle in the DataFrame's physical plan."""
    operators = get_invoice_line_operators(get_physical_plan(df))
    return [
        re.search(r"\(([\w, ]+)\)?, \d+\)", operator)[1]
        for operator in operators
        if operator.startswith("Exchange")
    ]


def test_fact_aggregation_join_and_write_share_one_shuffle(
    spark, busy_chain, fact_writes
):
    assert get_invoice_line_shuffle_keys(SalesData(spark, busy_chain).fact) == [
        "transaction_id",
        "_tile",
    ]
    assert_matches_sql(
        catalog()["build_sales_fact"](spark, busy_chain), busy_chain, "build_sales_fact"
    )
    assert fact_writes == [True]


def test_single_day_sales_are_tiled_by_product_only_with_multiple_products(spark):
    def choose_grid(product_id_col):
        sales_df = spark.range(5000).select(
            lit(timestamp_at(1).date()).alias("date"),
            product_id_col.alias("product_id"),
        )
        return choose_tile_grid(sampling.sample_if_large(sales_df))

    assert choose_grid(col("id")).product_groups > 1
    assert choose_grid(lit(10)) is None


def test_oversized_lookup_tables_are_not_replicated_to_tiles(spark, busy_chain):
    assert (
        choose_tile_grid(
            SalesData(spark, busy_chain).lines.sample,
            spark.range(10**9).toDF("store_id"),
        )
        is None
    )


def test_skewed_invoice_is_reduced_before_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sampling, "ROWS_PER_TASK", 1000)
    lines = INVOICE_LINES[:100] + [
        line("HOT", timestamp_at(1), customer=n % 2) for n in range(2000)
    ]
    input_dir = write_inputs(tmp_path, **{**TINY_CHAIN_INPUTS, "invoice_lines": lines})
    data = SalesData(spark, input_dir)
    assert data.lines.sample.hot_values("transaction_id") == ["HOT"]
    assert re.search(
        "WindowGroupLimit.* 1, Partial", get_physical_plan(data.transactions)
    )
    assert_matches_sql(
        data.transactions.drop("sold_at"), input_dir, "load_transactions"
    )


def test_transactions_require_one_shuffle(spark, busy_chain):
    assert get_invoice_line_shuffle_keys(SalesData(spark, busy_chain).transactions) == [
        "transaction_id"
    ]
    assert_matches_sql(
        catalog()["load_transactions"](spark, busy_chain),
        busy_chain,
        "load_transactions",
    )


def test_product_days_are_aggregated_and_enriched_with_one_extra_shuffle(
    spark, busy_chain
):
    product_days_df = SalesData(spark, busy_chain).product_days
    assert get_invoice_line_shuffle_keys(product_days_df) == [
        "transaction_id",
        "_tile",
        "_tile",
    ]
    assert_matches_sql(product_days_df, busy_chain, "product_weather_days")


def test_daily_load_writes_fact_without_extra_shuffle(spark, busy_chain, fact_writes):
    assert_matches_sql(
        catalog()["run_load_and_report"](spark, busy_chain),
        busy_chain,
        "run_load_and_report",
    )
    assert fact_writes == [True]


def test_refresh_writes_partitions_without_extra_shuffle(
    spark, busy_chain, fact_writes
):
    query_name = "refresh_fact_after_corrections"
    assert_matches_sql(catalog()[query_name](spark, busy_chain), busy_chain, query_name)
    assert fact_writes == [True, True]


def test_each_micro_batch_is_shuffled_by_invoice(spark, busy_chain, monkeypatch):
    checked_columns = []
    original_hot_values = sampling.Sample.hot_values
    monkeypatch.setattr(
        sampling.Sample,
        "hot_values",
        lambda self, column: checked_columns.append(column)
        or original_hot_values(self, column),
    )
    assert_matches_sql(
        catalog()["stream_load_transactions"](spark, busy_chain),
        busy_chain,
        "stream_load_transactions",
    )
    assert checked_columns == ["transaction_id"] * 3


def test_reload_writes_fact_without_extra_shuffle(
    spark, busy_chain, warehouse, fact_writes
):
    reload_all(SalesData(spark, busy_chain), warehouse)
    sales_columns = ["date", "store_id", "product_id", "quantity", "total_sales"]
    expected = run_sql(busy_chain, "build_sales_fact").select(", ".join(sales_columns))
    assert_rows(warehouse.sales_fact.read().select(*sales_columns), expected.fetchall())
    assert fact_writes == [True]


def test_nightly_job_writes_fact_without_extra_shuffle(spark, busy_chain, fact_writes):
    assert_matches_sql(
        catalog()["run_nightly_flows"](spark, busy_chain),
        busy_chain,
        "run_nightly_flows",
    )
    assert fact_writes == [True]


def test_large_load_writes_transactions_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sampling, "ROWS_PER_TASK", 1000)
    lines = INVOICE_LINES[:2000] + [
        line("HOT", timestamp_at(1), product=n % 2 + 10, customer=n % 3)
        for n in range(2000)
    ]
    input_dir = write_inputs(tmp_path, **{**TINY_CHAIN_INPUTS, "invoice_lines": lines})
    prepartitioned_flags = transaction_writes(monkeypatch)
    assert_matches_sql(
        catalog()["load_transactions"](spark, input_dir), input_dir, "load_transactions"
    )
    assert prepartitioned_flags == [True]


def test_skewed_date_is_split_across_partitions(spark):
    date = date_add(
        lit(timestamp_at(1).date()), greatest(col("id") % 40 - 36, lit(0)).cast("int")
    )
    sales_df = spark.range(8000).withColumn("date", date)
    partitioned_df = range_partition_by_day(
        sales_df, sampling.sample_if_large(sales_df), xxhash64("id")
    )
    partition_sizes = [
        count
        for _, count in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_large_batch_rewrites_partitions_without_extra_shuffle(
    spark, tmp_path, warehouse, monkeypatch
):
    batches = [
        INVOICE_LINES[:400],
        [*INVOICE_LINES[200:600], line("I2", timestamp_at(-5), 2)],
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        **{**TINY_CHAIN_INPUTS, "invoice_lines": batches[0] + batches[1]},
    )
    load_dimensions(warehouse, SalesData(spark, input_dir).inputs)
    prepartitioned_flags = transaction_writes(monkeypatch)
    for batch_tag, lines in zip("ab", batches):
        add_transactions(
            warehouse, make_dataframe(spark, schemas.INVOICE_LINES, lines), batch_tag
        )
    assert_matches_sql(
        warehouse.transactions.read().drop("sold_at"), input_dir, "load_transactions"
    )
    assert prepartitioned_flags == [True, True]


def test_late_invoices_are_merged_without_shuffling_existing_transactions(
    spark, tmp_path, monkeypatch
):
    header = "Invoice ID,Date,Store ID,Product ID,Quantity,Line Total,Customer ID\n"
    late_csv = header + "".join(
        f"{invoice_id},{timestamp_at(1)},1,10,1,5.00,100\n"
        for invoice_id in ("I1", "LATE")
    )
    input_dir = write_inputs(
        tmp_path,
        **TINY_CHAIN_INPUTS,
        landed_files=[("invoices/late.csv", timestamp_at(3), late_csv)],
    )
    prepartitioned_flags = transaction_writes(monkeypatch)
    merged_df = catalog()["merge_late_invoices"](spark, input_dir)
    assert_rows(
        merged_df.filter("origin = 'late'").select("transaction_id", "total_amount"),
        [("LATE", 5.0)],
    )
    assert_matches_sql(
        merged_df.filter("origin = 'stored'").drop("origin"),
        input_dir,
        "load_transactions",
    )
    assert prepartitioned_flags == [True, False]
    plan = get_physical_plan(merged_df)
    assert plan.index("FileScan") < plan.index("SortMergeJoin")
