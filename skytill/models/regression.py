"""OLS regression of sales on temperature, rain and weekend per region and category, and weather-adjusted sales."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    date_format,
    expr,
    lag,
    least,
    lit,
    trunc,
    try_divide,
    weekday,
    when,
)

from skytill.functions.money import exact_sum, zero_if_negligible
from skytill.functions.statistics import is_non_constant
from skytill.operators.relational import join_lookup
from skytill.session import materialize

_EFFECTS = ("per_degree", "rain_effect", "weekend_effect")
# Maps each weather feature to its coefficient column.
_FEATURE_TO_EFFECT = {"temperature_max": "per_degree", "is_rainy": "rain_effect"}
# Predictors are treated as collinear if the determinant of their correlation matrix is below this.
_SINGULARITY_TOLERANCE = 1e-11


def fit_category_weather_models(category_days: DataFrame) -> DataFrame:
    """Return coefficients and R-squared per region and category; null where the solution is not unique.

    A single aggregation computes each group's means and covariances, and its three normal equations
    are solved in closed form, so a group's observations are never collected into one task.
    """
    predictors = [
        col("temperature_max"),
        col("is_rainy").cast("double"),
        (weekday("date") >= 5).cast("double"),
    ]
    variables = [*predictors, col("total_sales")]
    indices = range(len(predictors))
    sales_idx = len(predictors)
    moments = (
        category_days.dropna(subset=["region", "category", "temperature_max"])
        .groupBy("region", "category")
        .agg(
            count("*").alias("observations"),
            *[avg(value).alias(f"mean_{i}") for i, value in enumerate(variables)],
            *[
                is_non_constant(value).alias(f"varies_{i}")
                for i, value in enumerate(variables)
            ],
            *[
                covar_pop(variables[i], variables[j]).alias(f"covariance_{i}_{j}")
                for i, j in itertools.combinations_with_replacement(
                    range(len(variables)), 2
                )
            ],
        )
    )

    def covariance(i: int, j: int) -> Column:
        return col(f"covariance_{min(i, j)}_{max(i, j)}")

    def cofactor(i: int, j: int) -> Column:
        (top, bottom), (left, right) = (((k + 1) % 3, (k + 2) % 3) for k in (i, j))
        return covariance(top, left) * covariance(bottom, right) - covariance(
            top, right
        ) * covariance(bottom, left)

    determinant = sum(covariance(0, j) * cofactor(0, j) for j in indices)
    is_full_rank = determinant > _SINGULARITY_TOLERANCE * math.prod(
        covariance(i, i) for i in indices
    )
    has_unique_solution = least(is_full_rank, *[col(f"varies_{i}") for i in indices])

    def coefficient(i: int) -> Column:
        estimate = try_divide(
            sum(cofactor(i, j) * covariance(j, sales_idx) for j in indices), determinant
        )
        return when(
            has_unique_solution,
            when(col(f"varies_{sales_idx}"), estimate).otherwise(0.0),
        )

    fitted = moments.withColumns(
        {name: coefficient(i) for i, name in enumerate(_EFFECTS)}
    )
    intercept = col(f"mean_{sales_idx}") - sum(
        col(name) * col(f"mean_{i}") for i, name in enumerate(_EFFECTS)
    )
    explained_variance = sum(
        col(name) * covariance(i, sales_idx) for i, name in enumerate(_EFFECTS)
    )
    r_squared = when(
        col(f"varies_{sales_idx}"),
        try_divide(explained_variance, covariance(sales_idx, sales_idx)),
    )
    return fitted.select(
        "region",
        "category",
        "observations",
        intercept.alias("intercept"),
        *_EFFECTS,
        r_squared.alias("r_squared"),
    )


def weather_adjusted_months(category_days: DataFrame) -> DataFrame:
    """Return each store's monthly sales and growth, both actual and adjusted to its average weather.

    The models are linear, so the adjustment can be computed from monthly sums of temperature and rain.
    """
    daily_df = materialize(
        category_days.select(
            "store_id", "date", "region", "category", *_FEATURE_TO_EFFECT, "total_sales"
        )
    )
    is_observed = col("temperature_max").isNotNull()
    monthly_df = daily_df.groupBy(
        "store_id", "region", "category", trunc("date", "month").alias("month")
    ).agg(
        bit_or(expr("shiftleft(1L, day(date))")).alias("days_of_month"),
        exact_sum("total_sales").alias("total_sales"),
        count_if(is_observed).alias("observed"),
        *[
            F.sum(when(is_observed, col(name).cast("double"))).alias(name)
            for name in _FEATURE_TO_EFFECT
        ],
    )
    coefficients = materialize(
        fit_category_weather_models(daily_df).select(
            "region", "category", *_FEATURE_TO_EFFECT.values()
        )
    )
    joined_df = join_lookup(
        monthly_df, coefficients, ["region", "category"], "left", spread_by=["store_id"]
    )

    # These window partitions are small: one row per calendar month.
    category_window = Window.partitionBy("store_id", "category")
    month_window = Window.partitionBy("store_id").orderBy("month")
    share = try_divide("observed", F.sum("observed").over(category_window))
    anomalies = {
        slope: col(name) - share * F.sum(name).over(category_window)
        for name, slope in _FEATURE_TO_EFFECT.items()
    }
    effect = sum(col(slope) * anomaly for slope, anomaly in anomalies.items())
    totals = joined_df.withColumn("effect", coalesce(effect, lit(0.0))).groupBy(
        "store_id", "month"
    )
    totals = totals.agg(
        bit_count(bit_or("days_of_month")).cast("long").alias("store_days"),
        exact_sum("total_sales").alias("total_sales"),
        zero_if_negligible(exact_sum("total_sales") - F.sum("effect")).alias(
            "adjusted_sales"
        ),
    )

    def compute_growth(sales_col: str) -> Column:
        per_day = col(sales_col) / col("store_days")
        is_consecutive = lag("month").over(month_window) == add_months("month", -1)
        is_comparable = is_consecutive & (lag(sales_col).over(month_window) > 0.005)
        return when(
            is_comparable, zero_if_negligible(per_day / lag(per_day).over(month_window))
        )

    growth_df = totals.withColumns(
        {
            "growth": compute_growth("total_sales"),
            "adjusted_growth": compute_growth("adjusted_sales"),
        }
    )
    return growth_df.withColumn("month", date_format("month", "yyyy-MM"))
