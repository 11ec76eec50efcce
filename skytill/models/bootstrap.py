"""Bootstrap confidence intervals for each region's change in sales on rainy days."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, least, pandas_udf, sort_array, when

from skytill.functions.money import cents, change_pct
from skytill.operators.comparisons import rain_fractions
from skytill.session import register_pickle_by_value

register_pickle_by_value(__name__)


def rain_effect_intervals(
    region_days: DataFrame,
    confidence: float = 0.95,
    resamples: int = 4_000,
    min_days: int = 10,
) -> DataFrame:
    """Return the percent change in sales and its percentile interval for each region with enough rainy and dry days.

    A region has one value per calendar day, so resampling fits in one task regardless of the number of
    stores. Samples are seeded by the region name and drawn from sorted values, so results are reproducible.
    """

    def collect_sorted_sales(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, cents("daily_sales"))))

    def compute_intervals(
        rainy: pd.Series, dry: pd.Series, seeds: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                _bootstrap_interval(*region, confidence, resamples)
                for region in zip(rainy, dry, seeds)
            ]
        )

    regions = region_days.groupBy("region").agg(
        *rain_fractions("daily_sales", "had_rain"),
        collect_sorted_sales(col("had_rain")).alias("rainy_values"),
        collect_sorted_sales(~col("had_rain")).alias("dry_values"),
    )
    interval = pandas_udf(compute_intervals, "array<double>")(
        "rainy_values", "dry_values", F.hash("region")
    )
    return regions.where(
        (least("rainy.rows", "dry.rows") >= min_days) & (col("dry.cents") > 0)
    ).select(
        "region",
        col("rainy.rows").alias("rainy_days"),
        col("dry.rows").alias("dry_days"),
        change_pct("rainy", "dry").alias("change_pct"),
        interval[0].alias("ci_low"),
        interval[1].alias("ci_high"),
    )


def _bootstrap_interval(
    rainy: np.ndarray, dry: np.ndarray, seed: int, confidence: float, resamples: int
) -> np.ndarray:
    rng = np.random.default_rng(abs(int(seed)))
    rainy_means, dry_means = (
        rng.choice(sales, (resamples, len(sales))).mean(axis=1)
        for sales in (rainy, dry)
    )
    is_defined = dry_means != 0
    pct_changes = (
        (rainy_means[is_defined] - dry_means[is_defined]) / dry_means[is_defined] * 100
    )
    return np.quantile(pct_changes, [(1 - confidence) / 2, (1 + confidence) / 2])
