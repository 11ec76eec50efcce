"""Tests for the physical plan properties that determine whether the jobs scale on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from skytill import schemas
from skytill.operators import reports
from skytill.operators.transactions import LineCheck
from skytill.plans.sales_data import SalesData
from skytill.queries import catalog
from skytill.session import checkpoint
from tests.builders import (
    TINY_CHAIN_INPUTS,
    timestamp_at,
    make_dataframe,
    line,
    write_inputs,
)
from tests.compare import assert_matches_sql


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_invoice_line_operators(plan: str) -> list[str]:
    """Return the plan's single invoice line scan, followed by its downstream operators."""
    operators = [
        re.match(r"([ :+-]*)(.*)", plan_line).groups()
        for plan_line in plan.splitlines()
    ]
    [scan_index] = [
        index
        for index, (_, operator) in enumerate(operators)
        if operator.startswith("FileScan parquet [invoice_id")
    ]
    path = [operators[scan_index]]
    for indent, operator in reversed(operators[:scan_index]):
        if len(indent) < len(path[-1][0]):
            path.append((indent, operator))
    return [re.sub(r"#\d+L?", "", operator) for _, operator in path]


def extract_shuffle_keys(operators: list[str]) -> list[str]:
    return [
        match[1]
        for operator in operators
        if (match := re.match(r"Exchange hashpartitioning\((.*), \d+\)", operator))
    ]


def test_large_fact_table_salts_every_join_and_shuffles_no_raw_lines(
    spark, small_inputs, cluster_sized
):
    fact_df = SalesData(spark, small_inputs).fact
    plan = get_physical_plan(fact_df)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    assert all("_salt" in join for join in re.findall("SortMergeJoin.*", plan))
    operators = get_invoice_line_operators(plan)
    assert "PushedFilters: [IsNotNull(" in operators[0]
    assert extract_shuffle_keys(operators) == [
        "transaction_id, product_id, sold_at, store_id, customer_id",
        "_w0, transaction_id, product_id",
        "date, store_id, product_id",
        "_day, store_id, _salt",
        "product_id, _salt",
    ]
    assert_matches_sql(fact_df, small_inputs, "build_sales_fact")


def test_product_days_are_aggregated_before_joins(spark, small_inputs, cluster_sized):
    shuffle_keys = extract_shuffle_keys(
        get_invoice_line_operators(
            get_physical_plan(SalesData(spark, small_inputs).product_days)
        )
    )
    assert shuffle_keys[2:4] == ["date, store_id, product_id", "_day, store_id, _salt"]


def test_basket_metrics_plan_has_no_expand_operator(spark, tiny_chain):
    assert "Expand" not in get_physical_plan(
        catalog()["basket_metrics_by_weather"](spark, tiny_chain)
    )


@pytest.mark.parametrize(
    "customers", [1, 5000], ids=["copies of a line", "a shared invoice id"]
)
def test_hot_invoice_key_is_reduced_before_each_shuffle(spark, tmp_path, customers):
    lines = [line(f"I{n}", timestamp_at(1)) for n in range(10_000)]
    lines += [line("HOT", timestamp_at(1), customer=n % customers) for n in range(5000)]
    input_dir = write_inputs(tmp_path, **{**TINY_CHAIN_INPUTS, "invoice_lines": lines})
    transactions_df = SalesData(spark, input_dir).transactions.drop("sold_at")
    plan = get_physical_plan(transactions_df)
    assert (
        plan.count("Window [")
        == len(re.findall("WindowGroupLimit.* 1, Partial", plan))
        == 1
    )
    assert re.search(r"HashAggregate\(keys=\[transaction_id.*partial_sum", plan)
    assert_matches_sql(transactions_df, input_dir, "load_transactions")


def test_duplicate_lines_are_distributed_across_lookup_tasks(spark, cluster_sized):
    values = dict(zip(schemas.INVOICE_LINES.names, line("A", timestamp_at(1))))
    duplicates_df = spark.range(6400, numPartitions=64).select(
        *[lit(value).alias(name) for name, value in values.items()]
    )
    stores_df = make_dataframe(spark, schemas.STORES, [(1,), (2,)])
    products_df = make_dataframe(spark, schemas.PRODUCTS, [(10,), (11,)])
    accepted_df = LineCheck(checkpoint(duplicates_df), stores_df, products_df).accepted
    partition_sizes = [
        count
        for _, count in accepted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 6400 / 2


def test_plan_scans_invoice_lines_and_parses_timestamps_only_once(spark, small_inputs):
    plan = get_physical_plan(SalesData(spark, small_inputs).store_days)
    [scan] = re.findall(r"FileScan parquet \[invoice_id.*", plan)
    assert "IsNotNull(" in scan
    assert plan.count("RLIKE(sold_at") == 1


def test_unused_columns_are_pruned(spark, small_inputs):
    plan = get_physical_plan(
        SalesData(spark, small_inputs).fact.select("region", "total_sales")
    )
    [columns] = re.findall(r"FileScan parquet \[(invoice_id[^\]]*)", plan)
    assert "line_total" in columns and "quantity" not in columns


@pytest.mark.parametrize(
    "name, tables",
    [
        ("alert_digest", 1),
        ("alert_history", 1),
        ("fetch_health_by_day", 1),
        ("forecast_digest", 2),
    ],
)
def test_each_response_body_is_parsed_once(spark, small_inputs, name, tables):
    assert (
        get_physical_plan(catalog()[name](spark, small_inputs)).count("from_json(")
        == tables
    )


def test_top_products_apply_window_group_limit_before_the_shuffle(spark, small_inputs):
    data = SalesData(spark, small_inputs)
    assert re.search(
        "WindowGroupLimit.*5, Partial",
        get_physical_plan(reports.top_products_by_store(data.fact, data.products)),
    )
