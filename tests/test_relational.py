"""Validate salted joins, distributed ordering and connected components against simple reference results."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, sha2, spark_partition_id, when

from skytill.operators.components import connected_components
from skytill.operators.ordering import add_row_number, add_running_total, rank_top_n
from skytill.operators.references import ForeignKeyCheck
from skytill.operators.relational import changed_rows, fits_broadcast, join_lookup
from skytill.session import materialize, setting
from tests.builders import make_dataframe
from tests.compare import assert_rows, collect_rows


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, cluster_sized, how):
    df = make_dataframe(
        spark, "key int, n int", [([1, 1, 2, 3, None][n % 5], n) for n in range(200)]
    )
    lookup_df = make_dataframe(
        spark,
        "key int, label string",
        [(1, "a"), (1, "b"), (2, "c"), (4, "d"), (None, "e")],
    )
    assert not fits_broadcast(lookup_df)
    assert_rows(
        join_lookup(df, lookup_df, ["key"], how, spread_by=["n"]),
        df.join(lookup_df, "key", how),
    )


def test_table_that_is_small_only_when_compressed_is_not_broadcast(spark):
    lookup_df = materialize(
        spark.range(2000, numPartitions=1).select(
            col("id").alias("key"), repeat(lit("x"), 500)
        )
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100k"):
        assert fits_broadcast(lookup_df.select("key")) and not fits_broadcast(lookup_df)
        joined_df = join_lookup(
            spark.range(10**6).toDF("key"), lookup_df, ["key"], spread_by=["key"]
        )
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )


def test_large_table_is_not_broadcast_after_column_pruning(spark):
    text_columns = {
        f"text_{n}": sha2((col("key") * n).cast("string"), 256) for n in range(1, 9)
    }
    lookup_df = materialize(
        spark.range(2000, numPartitions=1).toDF("key").withColumns(text_columns)
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "500k"):
        assert not fits_broadcast(lookup_df)
        joined_df = join_lookup(
            spark.range(10**6).toDF("key"), lookup_df, ["key"], spread_by=["key"]
        ).select("key")
        assert (
            "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert joined_df.count() == 2000


@pytest.mark.parametrize("most_orphans", [0, 100], ids=["many orphans", "few orphans"])
def test_foreign_key_check_flags_orphan_keys_with_large_tables(
    spark, cluster_sized, most_orphans
):
    df = make_dataframe(spark, "a long, b long", [(1, 1), (1, 2), (2, 2), (None, 3)])
    check = ForeignKeyCheck(
        df,
        {"a": spark.range(2).toDF("a"), "b": spark.range(2, 4).toDF("b")},
        most_orphans,
    )
    flagged_df = check.mark(df).select(
        "a", "b", check.is_unknown("a"), check.is_unknown("b")
    )
    assert_rows(
        flagged_df,
        [
            (1, 1, False, True),
            (1, 2, False, False),
            (2, 2, True, False),
            (None, 3, True, False),
        ],
    )


def test_salted_join_distributes_a_hot_key_across_partitions(spark, cluster_sized):
    skewed_df = spark.range(8000).withColumn(
        "key", when(col("id") > 10, 0).otherwise(col("id"))
    )
    joined_df = join_lookup(
        skewed_df, spark.range(10).toDF("key"), ["key"], spread_by=["id"]
    )
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_aqe_splits_skewed_partitions_of_a_salted_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for config_key in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_key}", "1k")
    skewed_df = session.range(80_000, numPartitions=8).withColumn(
        "key", when(col("id") > 10, 0).otherwise(col("id"))
    )
    # Without salting, grouping by the join key before or after the join would stop AQE splitting skewed partitions.
    lookup_df = session.range(10).groupBy(col("id").alias("key")).count()
    totals_df = (
        join_lookup(skewed_df, lookup_df, ["key"], spread_by=["id"], copies=2)
        .groupBy("key")
        .sum("id")
    )
    assert len(totals_df.collect()) == 10
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_and_running_totals_are_global_across_partitions(
    spark, cluster_sized
):
    words = sorted({f"{random.Random(n).choice('aZé9😀～')}{n}" for n in range(500)})
    df = make_dataframe(
        spark, "word string, weight long", [(word, len(word)) for word in words]
    ).repartition(5)
    assert_rows(
        add_row_number(df, ["word"], "n").select("word", "n"),
        zip(words, itertools.count(1)),
    )
    totals_df = add_running_total(df, ["word"], "weight", "total").select(
        "word", "total"
    )
    assert_rows(totals_df, zip(words, itertools.accumulate(map(len, words))))
    assert collect_rows(rank_top_n(df, ["word"], 2, "rank"), "rank", "word") == [
        (1, words[0]),
        (2, words[1]),
    ]
    assert add_row_number(df.filter("weight < 0"), ["word"], "n").isEmpty()


def test_changed_rows_uses_null_safe_comparison(spark):
    target_df = make_dataframe(
        spark,
        "key int, value double",
        [(1, None), (2, None), (3, 1.0), (4, 1.0), (6, 0.0)],
    )
    source_df = make_dataframe(
        spark,
        "key int, value double",
        [(1, None), (2, 2.0), (3, None), (5, None), (6, -0.0)],
    )
    expected = [(2, 2.0, "updated"), (3, None, "updated"), (5, None, "inserted")]
    assert_rows(changed_rows(target_df, source_df, ["key"]), expected)


def test_connected_components_of_a_long_chain_a_star_and_a_pair(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(1000, n) for n in range(1001, 1100)]
    edges_df = make_dataframe(
        spark, "a long, b long", chain + star + [(5000, 5001), (5001, 5000), (7, 7)]
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
    )
    assert_rows(
        components_df.drop("component"),
        [(0, 150, 151), (1000, 1099, 100), (5000, 5001, 2)],
    )
