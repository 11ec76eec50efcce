"""Decompose the impact of rain on gross margin into volume, mix and rate effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from skytill.functions.money import exact_sum, sum_or_zero, zero_if_negligible
from skytill.functions.parsing import finite_or_null
from skytill.operators.relational import join_lookup
from skytill.session import materialize

_RAIN_CONDITIONS = {"dry": False, "rainy": True}


def rain_margin_bridge(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each region's margin per dry and rainy store-day, and three effects that sum to the difference.

    Volume is the change in units valued at the dry unit margin. Rate is the change in unit margin of products
    sold on both dry and rainy days, and mix is the residual. Products without a known cost are excluded.
    """
    costs = products.select(
        "product_id", finite_or_null("price").alias("price")
    ).dropna()
    valid_sales = fact.select(
        "region",
        "is_rainy",
        "store_id",
        "date",
        "product_id",
        "quantity",
        "total_sales",
    ).dropna()
    sales = materialize(
        join_lookup(valid_sales, costs, ["product_id"], spread_by=["date", "store_id"])
    )

    def value_when(condition: str, column: str) -> Column:
        return when(col("is_rainy") == _RAIN_CONDITIONS[condition], col(column))

    store_days = sales.select("region", "is_rainy", "store_id", "date").distinct()
    day_counts = store_days.groupBy("region").agg(
        *[
            count(value_when(condition, "date")).alias(f"{condition}_days")
            for condition in _RAIN_CONDITIONS
        ]
    )
    by_product = sales.groupBy("region", "product_id", "price").agg(
        *[
            sum_or_zero(value_when(condition, "quantity")).alias(f"{condition}_units")
            for condition in _RAIN_CONDITIONS
        ],
        *[
            exact_sum(value_when(condition, "total_sales")).alias(f"{condition}_sales")
            for condition in _RAIN_CONDITIONS
        ],
    )
    dry_units = col("dry_units")
    rainy_units = col("rainy_units")

    def volume_adjusted_change(metric: str) -> Column:
        """Return the rainy total minus the rainy units valued at the dry per-unit amount."""
        return when(
            dry_units > 0,
            col(f"rainy_{metric}") - rainy_units * (col(f"dry_{metric}") / dry_units),
        )

    # Aggregate sales and costs separately: a product's cost cancels exactly and would only add rounding error.
    by_region = by_product.groupBy("region").agg(
        *[
            F.sum(f"{condition}_units").alias(f"{condition}_units")
            for condition in _RAIN_CONDITIONS
        ],
        *[
            exact_sum(f"{condition}_sales").alias(f"{condition}_sales")
            for condition in _RAIN_CONDITIONS
        ],
        *[
            F.sum(col(f"{condition}_units") * col("price")).alias(f"{condition}_cost")
            for condition in _RAIN_CONDITIONS
        ],
        coalesce(
            F.sum(when(rainy_units > 0, volume_adjusted_change("sales"))), lit(0.0)
        ).alias("repriced"),
    )
    dry_margin, rainy_margin = (
        (col(f"{condition}_sales") - col(f"{condition}_cost"))
        / col(f"{condition}_days")
        for condition in _RAIN_CONDITIONS
    )
    mix_and_rate = (
        volume_adjusted_change("sales") - volume_adjusted_change("cost")
    ) / col("rainy_days")
    rate = when(dry_units > 0, col("repriced") / col("rainy_days"))
    metrics = {
        "dry_margin": dry_margin,
        "rainy_margin": rainy_margin,
        "volume_effect": rainy_margin - dry_margin - mix_and_rate,
        "mix_effect": mix_and_rate - rate,
        "rate_effect": rate,
    }
    comparable_regions = by_region.join(
        day_counts.filter("dry_days > 0 AND rainy_days > 0"), "region"
    )
    return comparable_regions.select(
        "region",
        *[zero_if_negligible(value).alias(name) for name, value in metrics.items()],
    )
