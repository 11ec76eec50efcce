"""Skew-resistant joins and deduplication, with size estimation and upsert helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from skytill.functions import ColumnOrName

# Replication factors for the lookup table in a salted join: high if it is much smaller than
# the other side, and low if it may be nearly as large.
HIGH_SALT_FACTOR = 16
LOW_SALT_FACTOR = 4

# Files rarely compress by more than this factor, so a table this far below the broadcast threshold is not measured.
_MAX_COMPRESSION_RATIO = 32


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file size for a scan and is far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's leaf nodes. Join inputs are summed, whereas Spark multiplies them."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def decoded_bytes(df: DataFrame) -> int:
    """Measure in-memory size by scanning: 8 bytes per row and per value, plus variable-width values as text."""
    fixed_width_types = (NumericType, BooleanType, DateType, TimestampNTZType)
    string_cols = [
        col(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, fixed_width_types)
    ]
    return (
        df.agg(
            F.sum(octet_length(concat_ws("", *string_cols)) + 8 * (len(df.columns) + 1))
        ).first()[0]
        or 0
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's own estimate rests on compressed files, so a table anywhere near the limit is measured.
    """
    estimate = estimated_bytes(df)
    limit = _broadcast_limit(df)
    return estimate <= limit and (
        estimate * _MAX_COMPRESSION_RATIO <= limit or decoded_bytes(df) <= limit
    )


def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[ColumnOrName],
    copies: int = HIGH_SALT_FACTOR,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup is broadcast if it fits the threshold; ``df`` never is. Otherwise the join is salted
    with a hash of ``spread_by``, distributing each key across ``copies`` tasks. Salting also gives
    the join its own shuffles, which adaptive query execution needs to split partitions further.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(copies)).cast("int"))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), lit(copies - 1))))
    # Without the hint Spark may broadcast the replicated table: its size estimate ignores the
    # replication and shrinks with every pruned column.
    return salted.join(replicated.hint("merge"), [*on, "_salt"], how).drop("_salt")


def source_partition_salt() -> Column:
    """Return a ``spread_by`` salt for raw rows, where exact duplicates differ only by source partition.

    Unlike a random salt, it is stable across task retries, so no rows are lost or duplicated.
    """
    return spark_partition_id()


def hash_prefixed_keys(
    keys: Sequence[str], cluster_by: Sequence[str] = ()
) -> list[ColumnOrName]:
    """Prepend a hash to ``keys``, making them cheaper to sort without changing the grouping.

    Spark sorts on an eight-byte prefix of the first key and compares whole rows on a tie. Hashes
    rarely tie, whereas dates and invoice id prefixes nearly always do. Rows with the same values
    for ``cluster_by``, a prefix of ``keys``, sort next to each other.
    """
    return [F.hash(*(cluster_by or keys)), *keys]


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. See ``hash_prefixed_keys`` for ``cluster_by``.

    Spark plans this as a window group limit on both sides of the shuffle: each task emits only its
    first row per key, so a hot key shuffles one row per task. Unlike aggregating a struct of the
    whole row, this also allows column pruning.
    """
    window = Window.partitionBy(*hash_prefixed_keys(keys, cluster_by)).orderBy(
        *order_by
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, with the same skew handling as ``first_per_key``."""
    return first_per_key(df, keys, [desc(name) for name in order_by])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def changed_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that would change the target, with ``action`` set to ``inserted`` or ``updated``.

    Keys must be unique on both sides. Value comparison is null-safe.
    """
    values = struct(*[name for name in target.columns if name not in keys])
    joined = source.select(*target.columns).join(
        target.select(*keys, values.alias("_stored")), list(keys), "left"
    )
    action = when(col("_stored").isNull(), "inserted").when(
        col("_stored") != values, "updated"
    )
    return joined.select(*target.columns, action.alias("action")).dropna(
        subset="action"
    )


def upsert_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, replacing rows with matching keys and inserting the rest."""
    return target.join(source, list(keys), "left_anti").unionByName(
        source.select(*target.columns)
    )


def with_merge_actions(
    merged: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each merged row's ``action`` from ``changes``, defaulting to ``unchanged``."""
    return merged.join(changes.select(*keys, "action"), list(keys), "left").fillna(
        {"action": "unchanged"}
    )
