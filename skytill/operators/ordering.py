"""Global row numbers, running totals and top-N ranks, without moving all rows to a single partition.

Rows are range-partitioned and sorted. Each partition then needs only a single offset: the total
of all preceding partitions.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from skytill.functions import ColumnOrName
from skytill.session import checkpoint

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33


def add_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers as ``output_col``. ``order_by`` must uniquely identify each row."""
    sorted_df = _sort_with_partition_ids(df, order_by)
    row_number = _partition_offset(sorted_df, lit(1)) + col("_index") + 1
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def add_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive cumulative sum of the integer column ``value_col`` as ``output_col``."""
    sorted_df = _sort_with_partition_ids(df, order_by)
    window = (
        Window.partitionBy("_slice")
        .orderBy("_index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _partition_offset(sorted_df, value_col) + F.sum(value_col).over(
        window
    )
    return sorted_df.select(*df.columns, running_total.alias(output_col))


def rank_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, with their 1-based rank as ``output_col``."""
    entry = struct(struct(*order_by).alias("key"), struct(*df.columns).alias("row"))
    top_entries = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    return top_entries.select(posexplode("entries.row")).select(
        (col("pos") + 1).alias(output_col), "col.*"
    )


def _sort_with_partition_ids(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    # Range partition boundaries are sampled, so checkpoint to keep them stable before computing offsets.
    position_cols = {
        "_slice": spark_partition_id(),
        "_index": monotonically_increasing_id() % _IDS_PER_PARTITION,
    }
    return checkpoint(df.orderBy(*order_by).withColumns(position_cols))


def _partition_offset(sorted_df: DataFrame, value_col: ColumnOrName) -> Column:
    totals = dict(sorted_df.groupBy("_slice").agg(F.sum(value_col)).collect())
    offsets = itertools.accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_slice")
    ]
