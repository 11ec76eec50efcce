"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from skytill.operators.relational import first_per_key

# Minimum target size of a salt bucket, and the approximate cap on salt buckets across all keys.
ROWS_PER_SALT = 256
MAX_SALT_BUCKETS = 1 << 16


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Return one row per id, so that results can use the id as a unique key.

    Rows with a null id are dropped. Among rows with the same id, the one with the greatest
    ``content_col`` is kept. The check for duplicates reads only the id column.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(col(id_col).alias("id")).count().filter("count > 1").isEmpty():
        return df
    wrapped = df.select(col(id_col).alias("id"), struct("*").alias("row"))
    order_by = [col("row")[content_col].desc(), col("row").cast("string").desc()]
    return first_per_key(wrapped, ["id"], order_by).select("row.*")


def exclude_ids(df: DataFrame, id_col: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``df`` with ``excluded_ids`` on ``id_col``, leaving its columns unchanged."""
    join_condition = col(f"rows.{id_col}") == col(f"unwanted.{id_col}")
    return df.alias("rows").join(
        excluded_ids.select(id_col).alias("unwanted"), join_condition, "left_anti"
    )


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    size: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` to ``groups``, a materialized table with one row per key and that key's row count in ``size``.

    Hot keys are salted in proportion to their size, which keeps tasks balanced regardless of skew.
    The list of hot keys is broadcast because it has fewer than ``MAX_SALT_BUCKETS`` rows.
    """
    rows_per_salt = max(
        ROWS_PER_SALT, (groups.agg(F.sum(size)).first()[0] or 0) // MAX_SALT_BUCKETS + 1
    )
    hot_keys = groups.filter(col(size) > rows_per_salt).groupBy(
        xxhash64(*keys).alias("_large")
    )
    hot_keys = broadcast(
        hot_keys.agg(ceil(F.max(size) / rows_per_salt).alias("_pieces"))
    )
    num_salts = coalesce("_pieces", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(hot_keys, xxhash64(*keys) == col("_large"), "left")
        return joined.select(*input_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, pmod(xxhash64(*spread_by), num_salts))
    replicated_groups = add_salt(groups, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_groups, [*keys, "_salt"], how).drop("_salt")


def apply_per_group(
    groups: GroupedData, func: Callable[..., pa.Table], schema: str, **kwargs
) -> DataFrame:
    """Wrap ``applyInArrow`` so ``func`` can be a method or take keyword arguments. Callers must keep groups small."""

    def apply(table: pa.Table) -> pa.Table:
        return func(table, **kwargs)

    return groups.applyInArrow(apply, schema)


def apply_per_cogroup(
    left: GroupedData,
    right: GroupedData,
    func: Callable[..., pa.Table],
    schema: str,
    **kwargs,
) -> DataFrame:
    """Like ``apply_per_group``, but for two cogrouped DataFrames. Either side may be empty for a given key."""

    def apply(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        return func(left_table, right_table, **kwargs)

    return left.cogroup(right).applyInArrow(apply, schema)


def choose_partition_count(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count that respects ``max_partition_size``, using smaller partitions to fill idle cores."""
    min_partitions = total_size // max_partition_size + 1
    return max(
        min_partitions,
        min(
            spark.sparkContext.defaultParallelism, 16 * total_size // max_partition_size
        ),
    )
