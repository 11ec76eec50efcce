"""Tests that transaction-level tables use ZSTD compression to minimize storage."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.builders import day, make_dataframe
from tests.compare import assert_rows, table_files


@pytest.mark.parametrize("name", ["transactions", "sales_fact", "fact_by_product"])
def test_fact_tables_are_compressed_with_zstd(spark, warehouse, name):
    table = getattr(warehouse, name)
    df = make_dataframe(spark, table.schema, [{"date": day(1), "product_id": 10}])
    table.replace(df)
    assert_rows(table.read(), df)
    non_empty_footers = [
        footer
        for footer in map(pq.read_metadata, table_files(table))
        if footer.num_rows
    ]
    assert {
        footer.row_group(0).column(0).compression for footer in non_empty_footers
    } == {"ZSTD"}
