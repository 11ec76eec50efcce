"""Product sales sensitivity to rain and temperature. Inputs are product-days, individual or pre-aggregated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from skytill import schemas
from skytill.functions import money
from skytill.functions.weather import (
    BAND_LABELS,
    BAND_LIMITS,
    analysis_band,
    band_label,
)
from skytill.operators.comparisons import (
    band_fractions,
    best_band,
    pooled_fraction,
    rain_fractions,
    worst_band,
)
from skytill.operators.dimensions import DEFAULT_SENSITIVITY, HIGH_SENSITIVITY
from skytill.operators.ordering import add_row_number, rank_top_n
from skytill.session import materialize

# Changes in mean sales are reported only above this percentage.
NOTABLE_CHANGE_PCT = 10
# Ties between bands go to the label that sorts first.
_BANDS_BY_LABEL = sorted(BAND_LABELS, key=BAND_LABELS.get)


def aggregate_product_days(product_days: DataFrame) -> DataFrame:
    """Pre-aggregate product-days by name, category, sensitivity labels, rain flag and temperature band.

    The statistics and findings functions accept the result in place of product-days. Each row represents
    ``days`` product-days, of which ``sales_days`` have non-null sales. ``temperature_max`` is the group minimum.
    """
    group_keys = ["product_name", "category", *schemas.SENSITIVITIES, "is_rainy"]
    return product_days.groupBy(
        *group_keys, analysis_band(keep_unknown=True).alias("band")
    ).agg(
        F.min("temperature_max").alias("temperature_max"),
        F.count("*").alias("days"),
        F.count("total_sales").alias("sales_days"),
        F.sum("total_quantity").alias("total_quantity"),
        (F.sum(money.cents("total_sales")) / 100).alias("total_sales"),
    )


def _sales_days_column(product_days: DataFrame) -> str | None:
    return "sales_days" if "sales_days" in product_days.columns else None


def product_temperature_stats(product_days: DataFrame) -> DataFrame:
    """Compute mean and total units and sales per product name and temperature band."""
    banded = product_days.withColumn(
        "temperature_range", band_label(analysis_band(keep_unknown=True))
    )
    return _product_stats(banded, "temperature_sensitivity", "temperature_range")


def product_rain_stats(product_days: DataFrame) -> DataFrame:
    """Compute mean and total units and sales per product name for rainy and dry days."""
    return _product_stats(product_days, "rainfall_sensitivity", "is_rainy")


def _product_stats(
    product_days: DataFrame, sensitivity_col: str, condition_col: str
) -> DataFrame:
    group_keys = ["product", "category", sensitivity_col, condition_col]
    if count_col := _sales_days_column(product_days):
        day_count = F.sum("days")
        mean_sales = money.mean_value(
            pooled_fraction("total_sales", lit(True), count_col)
        )
    else:
        day_count = F.count("*")
        mean_sales = money.exact_mean("total_sales")
    return (
        product_days.withColumnRenamed("product_name", "product")
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            (F.sum("total_quantity") / day_count).alias("average_daily_quantity"),
            money.sum_or_zero("total_quantity").alias("total_quantity"),
            mean_sales.alias("average_daily_sales"),
            money.exact_sum("total_sales").alias("total_sales"),
        )
    )


def band_profiles(
    product_days: DataFrame, sensitivity: str = HIGH_SENSITIVITY
) -> DataFrame:
    """Compute mean sales per band, stored as fractions, for each temperature-sensitive product name.

    ``max_diff`` is the difference between the best and worst means. The result is empty unless
    these products together have data in at least two bands.
    """
    banded = (
        product_days.filter(col("temperature_sensitivity") == sensitivity)
        .withColumn("band", analysis_band(keep_unknown=True))
        .dropna(subset=["product_name", "band"])
    )
    fractions = band_fractions(
        "total_sales", BAND_LABELS, _sales_days_column(product_days)
    )
    means = materialize(banded.groupBy("product_name").agg(*fractions))
    observed_band_count = means.agg(
        sum(bool_or(col(band)["rows"] > 0).cast("int") for band in BAND_LABELS)
    )
    extremes = {
        "best": best_band(_BANDS_BY_LABEL),
        "worst": worst_band(_BANDS_BY_LABEL),
    }
    return (
        means.filter(observed_band_count.scalar() >= 2)
        .withColumns(extremes)
        .withColumn(
            "max_diff", money.mean_difference("best.fraction", "worst.fraction")
        )
    )


def pivot_band_profiles(profiles: DataFrame) -> DataFrame:
    """Return band profiles in wide format, with one mean sales column per band."""
    means = [money.mean_value(band).alias(f"{band}_mean") for band in BAND_LABELS]
    return profiles.select("product_name", *means, "max_diff")


def top_profiles_by_spread(profiles: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` band profiles with the largest ``max_diff``, numbered by ``rank``."""
    return rank_top_n(profiles, [-col("max_diff"), "product_name"], count, "rank")


def unpivot_band_profiles(profiles: DataFrame) -> DataFrame:
    """Unpivot band profiles to one row per product name and observed band, for charting."""
    band_structs = [
        struct(
            lit(label).alias("temperature_range"),
            money.mean_value(band).alias("average_sales"),
        )
        for band, label in BAND_LABELS.items()
    ]
    return profiles.select("product_name", inline(array(*band_structs))).dropna(
        subset="average_sales"
    )


def temperature_findings(
    product_days: DataFrame, count: int = 5, sensitivity: str = HIGH_SENSITIVITY
) -> DataFrame:
    """Return the best and worst bands for the products with the largest spread in mean sales.

    Products whose worst mean is not positive have no percentage change and are dropped, leaving gaps in ``rank``.
    """
    top_profiles = top_profiles_by_spread(
        band_profiles(product_days, sensitivity), count
    )
    return top_profiles.filter(col("worst.fraction.cents") > 0).select(
        "rank",
        col("product_name").alias("product"),
        col("best.label").alias("best_temperature"),
        col("worst.label").alias("worst_temperature"),
        money.format_percent_change("best.fraction", "worst.fraction").alias(
            "sales_difference_percentage"
        ),
    )


def rainfall_findings(
    product_days: DataFrame,
    threshold_pct: float = NOTABLE_CHANGE_PCT,
    sensitivity: str = HIGH_SENSITIVITY,
) -> DataFrame:
    """Return rain-sensitive products whose sales change by over ``threshold_pct`` in rain, numbered in name order."""
    means = (
        product_days.filter(col("rainfall_sensitivity") == sensitivity)
        .dropna(subset=["product_name", "is_rainy"])
        .groupBy("product_name")
        .agg(*rain_fractions("total_sales", count=_sales_days_column(product_days)))
    )
    above_threshold = means.filter(
        (col("dry.cents") > 0) & money.change_exceeds("rainy", "dry", threshold_pct)
    )
    change_pct = money.change_pct("rainy", "dry")
    return add_row_number(above_threshold, ["product_name"], "position").select(
        col("position").cast("int"),
        col("product_name").alias("product"),
        when(change_pct > 0, "rainy days")
        .otherwise("non-rainy days")
        .alias("performs_better_on"),
        change_pct.alias("change_pct"),
        money.format_percent_change("rainy", "dry").alias(
            "sales_difference_percentage"
        ),
    )


def with_derived_sensitivity(
    products: DataFrame,
    product_days: DataFrame,
    threshold_pct: float = NOTABLE_CHANGE_PCT,
) -> DataFrame:
    """Replace both sensitivity labels with ones derived from sales, and add the underlying percentage changes."""
    bands = list(BAND_LIMITS)
    means = (
        product_days.withColumn("band", analysis_band())
        .groupBy("product_id")
        .agg(*rain_fractions("total_sales"), *band_fractions("total_sales", bands))
    )
    has_multiple_bands = sum((col(band)["rows"] > 0).cast("int") for band in bands) >= 2
    comparisons = means.select(
        "product_id",
        "dry",
        "rainy",
        when(has_multiple_bands, worst_band(bands)["fraction"]).alias("worst"),
        best_band(bands)["fraction"].alias("best"),
    )

    def safe_change_pct(new: str, base: str) -> Column:
        return when(col(base)["cents"] > 0, money.change_pct(new, base))

    def classify_sensitivity(new: str, base: str) -> Column:
        exceeds_threshold = (col(base)["cents"] > 0) & money.change_exceeds(
            new, base, threshold_pct
        )
        return when(exceeds_threshold, HIGH_SENSITIVITY).otherwise(DEFAULT_SENSITIVITY)

    unlabelled = products.drop(*schemas.SENSITIVITIES)
    # Both sides have one row per product, so a broadcast would save little and grow with the catalogue.
    return unlabelled.join(comparisons.hint("merge"), "product_id", "left").select(
        *unlabelled.columns,
        safe_change_pct("rainy", "dry").alias("rain_change_pct"),
        safe_change_pct("best", "worst").alias("temperature_change_pct"),
        classify_sensitivity("rainy", "dry").alias("rainfall_sensitivity"),
        classify_sensitivity("best", "worst").alias("temperature_sensitivity"),
    )
