"""Tests that micro-batches of the sales stream avoid redundant reads. All test data is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from skytill import schemas
from skytill.operators import sampling, sieve
from skytill.plans.load import load_dimensions
from skytill.sources.inputs import RawInputs
from skytill.streaming import sales
from tests.builders import (
    TINY_CHAIN_INPUTS,
    timestamp_at,
    day,
    make_dataframe,
    line,
    reading,
    write_inputs,
)
from tests.compare import assert_matches_sql, assert_rows

BATCHES = [
    [
        line("A-0001", timestamp_at(2)),
        line("A-0001", timestamp_at(2)),
        line("B-0001", timestamp_at(2)),
        line("C-0001", timestamp_at(3)),
        line(None, timestamp_at(2)),
    ],
    [
        line("A-0001", timestamp_at(1), total="3"),
        line("A-0001", timestamp_at(4), product=11),
        line("D", timestamp_at(3), quantity=None, total=None),
    ],
    [
        line("B-0001", timestamp_at(2)),
        line("C-0001", timestamp_at(1), store=2),
        line("D", timestamp_at(5)),
        line("A-0001", timestamp_at(1)),
        line("E", None),
    ],
]


def test_weather_records_are_extracted_in_one_scan_of_the_batch(
    spark, tiny_chain, warehouse, monkeypatch
):
    load_dimensions(warehouse, RawInputs(spark, tiny_chain))
    weather_df = make_dataframe(
        spark,
        schemas.WEATHER_RECORDS,
        [reading(1, "Cedar"), reading(1, "Cedar"), reading(2, None)],
    )
    batch_df = sales.union_lines_and_weather(
        make_dataframe(spark, schemas.INVOICE_LINES, BATCHES[0]), weather_df
    )
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = spark.createDataFrame(
        batch_df.coalesce(1).rdd.map(lambda row: rows_read.add(1) or row),
        batch_df.schema,
    )
    monkeypatch.setattr(sales, "add_transactions", lambda *_: [])

    assert sales.update_store_days(warehouse, instrumented_df, "first") == [
        day(1),
        day(2),
    ]
    assert rows_read.value == 8
    assert_rows(warehouse.weather.read().select("date", "city"), [(day(1), "Cedar")])


@pytest.mark.parametrize("large", ["nothing", "table", "batch"])
def test_batch_resolves_key_conflicts_without_rereading_its_own_writes(
    spark, tmp_path, warehouse, monkeypatch, large
):
    input_dir = write_inputs(
        tmp_path / "inputs", **{**TINY_CHAIN_INPUTS, "invoice_lines": sum(BATCHES, [])}
    )
    load_dimensions(warehouse, RawInputs(spark, input_dir))
    # Every date partition hits the segment limit. With a constant hash, any non-empty Bloom filter
    # passes all rows, including those whose keys were never looked up.
    monkeypatch.setattr(sales, "MOST_SEGMENTS_PER_DAY", 1)
    monkeypatch.setattr(sieve.BloomFilter, "_hash", lit(0).cast("long"))
    if large == "table":
        monkeypatch.setattr(sales, "is_large", lambda df: True)
    if large == "batch":
        monkeypatch.setattr(sampling, "LARGE_TABLE_BYTES", 0)
    segments_read = set()
    original_read = warehouse.transactions.read_segments
    monkeypatch.setattr(
        warehouse.transactions,
        "read_segments",
        lambda segments: segments_read.update(segments) or original_read(segments),
    )

    for batch_id, lines in enumerate([*BATCHES, []]):
        existing_segments = set(warehouse.transactions.segments())
        segments_read.clear()
        sales.add_transactions(
            warehouse,
            make_dataframe(spark, schemas.INVOICE_LINES, lines),
            str(batch_id),
        )
        assert segments_read <= existing_segments
    assert_matches_sql(
        warehouse.transactions.read().drop("sold_at"), input_dir, "load_transactions"
    )
