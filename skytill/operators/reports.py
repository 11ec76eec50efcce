"""Sales reports. Null grouping keys are retained so that every sale is counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping, row_number

from skytill.functions.money import exact_mean, exact_sum, sum_or_zero
from skytill.functions.weather import band_label, report_band
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup


def sales_by_region_weather(fact: DataFrame) -> DataFrame:
    """Compute total sales and mean sales per fact row, by region and rain flag."""
    return fact.groupBy("region", "is_rainy").agg(
        exact_sum("total_sales").alias("total_sales"),
        exact_mean("total_sales").alias("avg_sales"),
    )


def product_sales_by_temperature(fact: DataFrame) -> DataFrame:
    """Compute total sales and units by category, product name and temperature band."""
    return fact.groupBy(
        "category", "product_name", band_label(report_band()).alias("temperature_range")
    ).agg(
        exact_sum("total_sales").alias("total_sales"),
        sum_or_zero("quantity").alias("total_quantity"),
    )


def store_sales_by_size_weather(fact: DataFrame) -> DataFrame:
    """Compute total sales and mean sales per calendar day, by store size and rain flag."""
    daily_totals = fact.groupBy("store_size", "is_rainy", "date").agg(
        exact_sum("total_sales").alias("daily_sales")
    )
    return daily_totals.groupBy("store_size", "is_rainy").agg(
        exact_sum("daily_sales").alias("total_sales"),
        count("*").alias("number_of_days"),
        exact_mean("daily_sales").alias("avg_daily_sales"),
    )


def sales_cube(category_days: DataFrame) -> DataFrame:
    """Build a sales cube over region, category, store size and rain flag.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1, respectively. Each
    store-day has one region, size and rain flag, so distinct store-day counts are additive across
    those dimensions. Only category needs separate counts with and without it, so the large input
    is expanded 2x rather than 16x.
    """
    dims = ["region", "store_size", "is_rainy"]
    day_keys = ["store_id", "date", *dims]
    totals = [
        exact_sum("total_sales").alias("total_sales"),
        sum_or_zero("quantity").alias("quantity"),
    ]
    daily_agg = category_days.groupingSets(
        [[*day_keys, "category"], day_keys], *day_keys, "category"
    ).agg(grouping("category").alias("all_categories"), *totals)
    base_agg = daily_agg.groupBy("all_categories", "category", *dims).agg(
        count("*").alias("store_days"), *totals
    )

    fixed_keys = ["all_categories", "category"]
    grouping_sets = [
        fixed_keys + [dim for bit, dim in enumerate(dims) if mask >> bit & 1]
        for mask in range(2 ** len(dims))
    ]
    rolled_up = (
        grouping("region") * 8
        + F.max("every_category") * 4
        + grouping("store_size") * 2
        + grouping("is_rainy")
    )
    cube = (
        base_agg.withColumn("every_category", col("all_categories"))
        .groupingSets(grouping_sets, *fixed_keys, *dims)
        .agg(
            rolled_up.cast("int").alias("rolled_up"),
            F.sum("store_days").alias("store_days"),
            *totals,
        )
    )
    return cube.select(
        "rolled_up",
        "region",
        "category",
        "store_size",
        "is_rainy",
        "total_sales",
        col("quantity").alias("total_quantity"),
        "store_days",
        (col("total_sales") / col("store_days")).alias("sales_per_store_day"),
    )


def top_products_by_store(
    sales: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by sales per store and rain flag, from rows at fact grain or finer."""
    totals = (
        sales.dropna(subset="is_rainy")
        .groupBy("store_id", "is_rainy", "product_id")
        .agg(
            exact_sum("total_sales").alias("total_sales"),
            sum_or_zero("quantity").alias("total_quantity"),
        )
    )
    # Spark applies the rank limit within each task first, so only a large store's top rows are shuffled.
    rank_window = Window.partitionBy("store_id", "is_rainy").orderBy(
        desc("total_sales"), "product_id"
    )
    top_products = totals.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    names = products.select("product_id", "product_name")
    return join_lookup(
        top_products,
        names,
        ["product_id"],
        spread_by=["store_id"],
        copies=LOW_SALT_FACTOR,
    ).select(
        "store_id",
        "is_rainy",
        "rank",
        "product_id",
        "product_name",
        "total_sales",
        "total_quantity",
    )
