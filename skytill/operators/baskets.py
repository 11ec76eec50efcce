"""Market basket analysis. A basket is the items on one invoice in one store on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from skytill.functions.money import exact_sum, sum_or_zero
from skytill.operators.fact import with_store_and_weather
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup, union_all
from skytill.session import materialize, run_concurrently

BASKET_KEY = ["transaction_id", "store_id", "date"]
# Baskets with more products than this are treated as large.
LARGE_BASKET_THRESHOLD = 64
_PAIR_COLUMNS = ("product_a", "product_b")


def basket_metrics(
    transactions: DataFrame, stores: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute visits and basket sizes by region and rain flag, pre-aggregating before the store and weather joins."""
    total_aggs = exact_sum("total_amount").alias("total_amount"), sum_or_zero(
        "quantity"
    ).alias("quantity")
    visits = materialize(
        transactions.groupBy(*BASKET_KEY, "customer_id").agg(*total_aggs)
    )
    store_days = visits.groupBy("date", "store_id").agg(
        count_distinct("transaction_id").alias("baskets"), *total_aggs
    )
    enriched_visits = with_store_and_weather(visits, stores, weather, ["customer_id"])
    metric_inputs = [
        with_store_and_weather(store_days, stores, weather),
        enriched_visits.select("region", "is_rainy", "customer_id").distinct(),
    ]
    groups = union_all(metric_inputs).groupBy("region", "is_rainy")
    counts = groups.agg(
        F.sum("baskets").alias("baskets"),
        count("customer_id").alias("customers"),
        count("baskets").alias("store_days"),
        *total_aggs,
    )
    ratios = {
        "baskets_per_store_day": col("baskets") / col("store_days"),
        "average_basket_value": col("total_amount") / col("baskets"),
        "average_basket_units": col("quantity") / col("baskets"),
    }
    return counts.withColumns(ratios).drop("total_amount", "quantity")


def frequent_product_pairs(
    transactions: DataFrame,
    min_baskets: int = 5,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets per rain flag, with their lift.

    ``transactions`` must include ``is_rainy``.

    The result is exact, although most possible pairs are never generated. Products below the minimum
    support are pruned first. Then, of each product's large baskets, the ``min_baskets - 1`` largest are
    deferred: a frequent pair must still co-occur in another basket (the prefix filter of Chaudhuri, Ganti
    and Kaushik, ICDE 2006), so only those candidate pairs are looked up in the deferred baskets.
    """
    purchases = transactions.filter(col("quantity") > 0).dropna(subset="is_rainy")
    items = materialize(
        purchases.select("is_rainy", "product_id", struct(*BASKET_KEY).alias("basket"))
    )
    support, sizes = run_concurrently(
        items.sparkSession,
        lambda: materialize(
            items.groupBy("is_rainy", "product_id")
            .count()
            .filter(col("count") >= min_baskets)
        ),
        lambda: materialize(_basket_sizes(items, large_basket)),
    )

    frequent_items = join_lookup(
        items, support, ["is_rainy", "product_id"], "left_semi", spread_by=["basket"]
    )
    items_with_size = join_lookup(
        frequent_items,
        sizes.select("basket", "size"),
        ["basket"],
        "left",
        spread_by=["product_id"],
    )
    large_basket_items = materialize(items_with_size.filter(col("size").isNotNull()))
    size_window = Window.partitionBy("is_rainy", "product_id").orderBy(
        desc("size"), "basket"
    )
    deferred_items = large_basket_items.withColumn(
        "place", row_number().over(size_window)
    ).filter(col("place") < min_baskets)
    prefix_items = items_with_size.filter(col("size").isNull()).unionByName(
        large_basket_items.join(deferred_items, ["basket", "product_id"], "left_anti")
    )
    pairs = _add_deferred_counts(
        _count_cooccurrences(prefix_items, large_basket),
        deferred_items,
        large_basket_items,
        min_baskets,
    )

    for side in _PAIR_COLUMNS:
        pairs = _join_pair_lookup(
            pairs, support.toDF("is_rainy", side, f"{side}_baskets"), ["is_rainy", side]
        )
    # Safe to broadcast: one row per rain flag.
    totals = broadcast(
        sizes.groupBy("is_rainy").agg(
            F.sum("baskets").cast("double").alias("all_baskets")
        )
    )
    support_product = col("product_a_baskets").cast("double") * col("product_b_baskets")
    lift = col("baskets") * col("all_baskets") / support_product
    return pairs.join(totals, "is_rainy").select(
        "is_rainy", *_PAIR_COLUMNS, "baskets", lift.alias("lift")
    )


def _basket_sizes(items: DataFrame, large_basket: int) -> DataFrame:
    """Return each large basket's ``size``, plus one row per rain flag counting all other ``baskets``."""
    sizes = items.groupBy("is_rainy", "basket").agg(count("*").alias("size"))
    large_basket_key = when(col("size") > large_basket, col("basket")).alias("basket")
    return sizes.groupBy("is_rainy", large_basket_key).agg(
        F.max("size").alias("size"), count("*").alias("baskets")
    )


def _count_cooccurrences(items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets in ``items`` that contain each product pair.

    Large baskets are hash-partitioned into blocks, and each pair of blocks (a tile) is processed
    independently, so no task holds more than about two blocks of a basket.
    """
    num_blocks = coalesce(ceil(col("size") / block_size), lit(1)).cast("int")
    tiles = (
        items.withColumn("block", pmod(F.hash("product_id"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("is_rainy", "basket", "low", "high")
        .agg(sort_array(collect_list(struct("product_id", "block"))).alias("members"))
    )
    later_members = F.slice("members", col("index") + 2, size("members"))
    return (
        tiles.select("*", posexplode("members").alias("index", "a"))
        .withColumn("b", explode(later_members))
        .filter((col("low") == col("high")) | (col("a.block") != col("b.block")))
        .groupBy(
            "is_rainy",
            col("a.product_id").alias("product_a"),
            col("b.product_id").alias("product_b"),
        )
        .agg(count("*").alias("baskets"))
    )


def _add_deferred_counts(
    pair_counts: DataFrame,
    deferred_items: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add co-occurrences from deferred baskets to the counts, and keep the pairs that reach ``min_baskets``."""
    deferred_by_product = deferred_items.groupBy("is_rainy", "product_id").agg(
        collect_list("basket")
    )
    for side in _PAIR_COLUMNS:
        pair_counts = _join_pair_lookup(
            pair_counts,
            deferred_by_product.toDF("is_rainy", side, f"{side}_held"),
            ["is_rainy", side],
            "left",
        )
    max_deferred_count = least(
        *[size(coalesce(f"{side}_held", array())) for side in _PAIR_COLUMNS]
    )
    candidates = materialize(
        pair_counts.filter(col("baskets") + max_deferred_count >= min_baskets)
    )

    deferred_basket = explode(array_union("product_a_held", "product_b_held")).alias(
        "basket"
    )
    deferred_pairs = candidates.select(
        "is_rainy", *_PAIR_COLUMNS, deferred_basket, lit(1).alias("baskets")
    )
    for side in _PAIR_COLUMNS:
        basket_products = large_basket_items.select(
            "basket", col("product_id").alias(side)
        )
        deferred_pairs = _join_pair_lookup(
            deferred_pairs, basket_products, ["basket", side], "left_semi"
        )
    counts = (
        union_all([candidates, deferred_pairs])
        .groupBy("is_rainy", *_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return counts.filter(col("baskets") >= min_baskets)


def _join_pair_lookup(
    pairs: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    return join_lookup(
        pairs, lookup_df, on, how, spread_by=_PAIR_COLUMNS, copies=LOW_SALT_FACTOR
    )
