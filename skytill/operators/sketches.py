"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    month,
    percentile_approx,
    year,
)

# 2**14 HyperLogLog buckets give a standard error below 1%.
_CUSTOMER_BUCKET_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customer ids for each date, region and rain flag."""
    return transactions.groupBy("date", "region", "is_rainy").agg(
        hll_sketch_agg("customer_id", _CUSTOMER_BUCKET_BITS).alias("sketch")
    )


def customers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and rain flag, for each month and overall (period ``all``)."""
    period = explode(
        array(format_string("%04d-%02d", year("date"), month("date")), lit("all"))
    )
    return (
        sketches.withColumn("period", period)
        .groupBy("region", "is_rainy", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("customers"))
    )


def daily_sales_quantiles(
    store_days: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate store-day sales percentiles per store size and rain flag. Values are observed, not interpolated."""
    keys = ["store_size", "is_rainy"]
    quantiles = percentile_approx(
        "daily_sales",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    valid_days = store_days.dropna(subset=keys)
    aggregated = valid_days.groupBy(*keys).agg(
        count("*").alias("store_days"), quantiles.alias("values")
    )
    exploded_quantiles = inline(arrays_zip(lit(list(percentiles)), "values")).alias(
        "percent", "daily_sales"
    )
    return aggregated.select("*", exploded_quantiles).select(
        *keys, "percent", "store_days", "daily_sales"
    )


def frequent_products(
    transactions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find products with at least ``min_share`` of the transactions per rain flag, with estimated counts.

    There are no false negatives, and any false positive has a share of at least ``min_share - tolerance``.
    """
    k = math.ceil(1 / (min_share - tolerance))
    # A sketch tracking m items has a count error below 3.5 / m of all rows, which is under half the tolerance.
    max_items_tracked = max(k, math.ceil(10 / tolerance))
    top_k = call_function("approx_top_k", "product_id", lit(k), lit(max_items_tracked))
    top_k_df = (
        transactions.dropna(subset="is_rainy")
        .groupBy("is_rainy")
        .agg(top_k.alias("leaders"), count("*").alias("all_transactions"))
    )
    estimates = top_k_df.select(
        "is_rainy",
        inline("leaders").alias("product_id", "transactions"),
        "all_transactions",
    )
    return estimates.filter(
        col("transactions") >= col("all_transactions") * (min_share - tolerance / 2)
    )
