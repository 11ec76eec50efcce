"""Forecast a store's daily sales as its baseline times a calendar and weather factor."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, try_divide, weekday, when

from skytill.functions.money import cents, exact_sum
from skytill.functions.text import format_template
from skytill.functions.weather import BAND_LIMITS, analysis_band
from skytill.operators.relational import union_all
from skytill.session import materialize

_BASELINE_SCHEMA = "store_id long, total_sales double, days long"
# Region and store size cardinality grows with the chain, so their rain interactions are hashed into this many features.
_RAIN_RESPONSES = 512
# L2 regularization strength, roughly equal to this many store-days with no effect per coefficient.
_SHRINKAGE_DAYS = 50


def train(store_days: DataFrame, path: str) -> None:
    """Fit the per-store baselines and the shared factor model, and save them to the new directory ``path``."""
    spark = store_days.sparkSession
    store_totals = store_days.groupBy("store_id").agg(
        exact_sum("daily_sales").alias("total_sales"), count("*").alias("days")
    )
    store_totals.write.parquet(f"{path}/levels")

    # Ratios have lower variance in larger stores, so each day is weighted by its store's baseline.
    ratios = _with_baseline(store_days, path).filter(col("baseline_sales") > 0)
    ratios = ratios.withColumn("ratio", col("daily_sales") / col("baseline_sales"))
    # A pseudo-observation with ratio 1 keeps the fit defined when the training set is empty.
    prior = spark.range(1, numPartitions=1).select(
        lit(1.0).alias("ratio"), lit(1.0).alias("baseline_sales")
    )
    penalty = _SHRINKAGE_DAYS / (store_days.count() + 1)
    regression = LinearRegression(
        labelCol="ratio",
        weightCol="baseline_sales",
        regParam=penalty,
        standardization=False,
        solver="normal",
    )
    regression.fit(_with_features(union_all([ratios, prior]))).save(f"{path}/factor")


def predict(store_days: DataFrame, path: str) -> DataFrame:
    """Add ``baseline_sales`` and ``predicted_sales`` from the saved model. Actual sales are not read."""
    scored = LinearRegressionModel.load(f"{path}/factor").transform(
        _with_features(_with_baseline(store_days, path))
    )
    predicted = cents(col("baseline_sales") * col("prediction")) / 100
    return scored.select(
        *store_days.columns, "baseline_sales", predicted.alias("predicted_sales")
    )


def backtest(store_days: DataFrame, path: str, holdout_days: int = 28) -> DataFrame:
    """Train on all but the last ``holdout_days`` calendar days, then predict the holdout period."""
    store_days = materialize(store_days)
    max_date = store_days.agg(F.max("date")).first()[0] or dt.date.max
    is_holdout = datediff(lit(max_date), "date") < holdout_days
    train(store_days.filter(~is_holdout), path)
    return predict(store_days.filter(is_holdout), path).select(
        "store_id",
        "date",
        col("daily_sales").alias("actual_sales"),
        "baseline_sales",
        "predicted_sales",
    )


def _with_baseline(store_days: DataFrame, path: str) -> DataFrame:
    """Add each store's mean training sales. Unseen stores get the chain mean, or 0 without training data."""
    store_totals = store_days.sparkSession.read.schema(_BASELINE_SCHEMA).parquet(
        f"{path}/levels"
    )
    chain_mean = (
        store_totals.agg(try_divide(exact_sum("total_sales"), F.sum("days"))).first()[0]
        or 0.0
    )
    baselines = store_totals.select(
        "store_id", (col("total_sales") / col("days")).alias("baseline_sales")
    )
    return store_days.join(baselines, "store_id", "left").fillna(
        {"baseline_sales": chain_mean}
    )


def _with_features(store_days: DataFrame) -> DataFrame:
    conditions = {
        **{f"weekday_{day}": weekday("date") == day for day in range(7)},
        **{f"band_{band}": analysis_band() == band for band in BAND_LIMITS},
        "rainy": col("is_rainy"),
        "dry": ~col("is_rainy"),
    }
    indicators = {
        name: when(condition, 1.0).otherwise(0.0)
        for name, condition in conditions.items()
    }
    interactions = {
        "region_in_rain": format_template("{region} {is_rainy}"),
        "size_in_rain": format_template("{store_size} {is_rainy}"),
    }
    hasher = FeatureHasher(
        inputCols=list(interactions), outputCol="responses", numFeatures=_RAIN_RESPONSES
    )
    assembler = VectorAssembler(
        inputCols=[*indicators, "responses"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(store_days.withColumns({**indicators, **interactions}))
    )
