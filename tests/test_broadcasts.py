"""Tests that tables are not broadcast just because they are small on disk. All test data is synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, nullif

from skytill import schemas
from skytill.models import sensitivity
from skytill.operators import references
from skytill.operators.effects import idle_days
from skytill.operators.products import with_derived_sensitivity
from skytill.operators.relational import join_lookup
from skytill.plans.sales_data import SalesData
from skytill.session import materialize, setting
from tests.test_query_plans import get_physical_plan


def capture_scratch_plans(monkeypatch, module) -> list[str]:
    """Patch the module's `materialize` and return a list that collects the physical plan of each subsequent call."""
    plans = []
    monkeypatch.setattr(
        module,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or materialize(df),
    )
    return plans


def test_foreign_key_check_does_not_broadcast_known_ids_above_threshold(
    spark, monkeypatch
):
    known_ids = materialize(spark.range(20_000, numPartitions=1).toDF("key"))
    plans = capture_scratch_plans(monkeypatch, references)
    df = spark.range(20_003).toDF("key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "250k"):
        check = references.ForeignKeyCheck(df, {"key": known_ids})
    assert check.mark(df).filter(check.is_unknown("key")).count() == 3
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_lookup_join_does_not_broadcast_highly_compressed_left_side(spark):
    df = materialize(
        spark.range(10**6, numPartitions=1).select(lit(7).cast("long").alias("key"))
    )
    joined = join_lookup(
        df, materialize(spark.range(20_000).toDF("key")), ["key"], spread_by=["key"]
    )
    assert "BuildRight" in get_physical_plan(
        joined
    ) and "BuildLeft" not in get_physical_plan(joined)
    assert joined.count() == 10**6


def test_per_product_means_are_not_broadcast(spark, tiny_chain):
    data = SalesData(spark, tiny_chain)
    assert "Broadcast" not in get_physical_plan(
        with_derived_sensitivity(data.products, materialize(data.product_days))
    )


def test_idle_days_does_not_broadcast_store_days_or_periods(spark, tiny_chain):
    data = SalesData(spark, tiny_chain)
    store_days = materialize(data.store_days.select(*schemas.STORE_DAYS.names))
    plan = get_physical_plan(
        idle_days(
            store_days,
            data.stores,
            materialize(data.weather),
            data.inputs.store_periods,
        )
    )
    assert (
        "BroadcastHashJoin [store_id" not in plan
        and plan.count("SortMergeJoin [store_id") == 2
    )


def test_per_product_rain_counts_are_not_broadcast(spark, tiny_chain, monkeypatch):
    data = SalesData(spark, tiny_chain)
    plans = capture_scratch_plans(monkeypatch, sensitivity)
    assert (
        sensitivity.score_rainfall_sensitivity(
            data.products, materialize(data.unnamed_fact)
        ).count()
        == 3
    )
    assert len(plans) == 1 and "Broadcast" not in plans[0]


def test_known_ids_are_broadcast_when_most_ids_are_orphans(
    spark, cluster_sized, monkeypatch
):
    broadcast_counts = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda ids: broadcast_counts.append(ids.count()) or original_broadcast(ids),
    )
    df = spark.range(1001).select(nullif("id", lit(1000)).alias("key"))
    check = references.ForeignKeyCheck(
        df, {"key": spark.range(20).select((col("id") % 10).alias("key"))}
    )
    marked = check.mark(df)
    assert sorted(
        row.key for row in marked.filter(~check.is_unknown("key")).collect()
    ) == list(range(10))
    assert marked.filter(check.is_unknown("key")).count() == 991
    assert broadcast_counts == [10]
