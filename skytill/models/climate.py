"""K-means clustering of cities into climate zones based on their weather."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    lit,
    rint,
    stddev_pop,
    struct,
)

from skytill.functions.weather import is_rainy
from skytill.session import materialize

CLIMATE_FEATURES = ("mean_max", "mean_min", "rainy_share")
# Fitting stops when no centroid moves further than this, in standard deviations. A city's distance to
# its assigned centroid then exceeds the distance to the nearest one by at most twice this tolerance.
_CONVERGENCE_TOLERANCE = 0.02
_MAX_ITERATIONS = 300

Point = tuple[float, ...]


def city_climates(weather: DataFrame) -> DataFrame:
    """Compute each city's mean temperatures and fraction of rainy days, ignoring rows with missing measurements."""
    return (
        weather.dropna(subset=["temperature_max", "temperature_min", "rain_sum"])
        .groupBy("city")
        .agg(
            avg("temperature_max").alias("mean_max"),
            avg("temperature_min").alias("mean_min"),
            avg(is_rainy().cast("int")).alias("rainy_share"),
        )
    )


def cluster_climate_zones(climates: DataFrame, num_zones: int = 3) -> DataFrame:
    """Add a 1-based ``cluster_id`` by running k-means on the standardized features.

    MLlib's k-means initializes by sampling partitions and may leave a cluster empty. Here the centroids
    start evenly spaced from cool to warm, and an empty cluster is reseeded at the city farthest from its
    centroid, so all zones are used and the result does not depend on partitioning.
    """
    climates = materialize(climates)
    points = climates.withColumn("point", _standardize_features(climates))
    centroids = [
        (temperature, temperature, 0.0)
        for temperature in (
            2 * zone / max(1, num_zones - 1) - 1 for zone in range(num_zones)
        )
    ]
    for _ in range(_MAX_ITERATIONS):
        assigned = points.withColumn("nearest", _nearest_centroid(centroids))
        # Safe to collect: one row per zone.
        clusters = (
            assigned.groupBy("nearest.zone")
            .agg(
                array(
                    *[avg(col("point")[axis]) for axis in range(len(CLIMATE_FEATURES))]
                ).alias("centre"),
                F.max(struct("nearest.squared_distance", "point")).alias("farthest"),
                (F.min("point") != F.max("point")).alias("divisible"),
            )
            .collect()
        )
        new_centroids = {
            row.zone: tuple(round(value, 9) for value in row.centre) for row in clusters
        }
        empty_zones = [zone for zone in range(num_zones) if zone not in new_centroids]
        reseed_candidates = [row.farthest for row in clusters if row.divisible]
        converged = all(
            math.dist(centroid, centroids[zone]) <= _CONVERGENCE_TOLERANCE
            for zone, centroid in new_centroids.items()
        )
        if empty_zones and reseed_candidates:
            new_centroids[empty_zones[0]] = tuple(max(reseed_candidates).point)
        elif converged:
            return assigned.select(
                *climates.columns, (col("nearest.zone") + 1).alias("cluster_id")
            )
        centroids = [
            new_centroids.get(zone, centroid) for zone, centroid in enumerate(centroids)
        ]
    raise RuntimeError(f"The climate zones did not settle in {_MAX_ITERATIONS} passes")


def _standardize_features(climates: DataFrame) -> Column:
    """Return the features as z-scores, rounded to remove floating-point noise caused by summation order."""
    moments = climates.agg(
        *[array(avg(feature), stddev_pop(feature)) for feature in CLIMATE_FEATURES]
    ).first()

    def standardize(feature: str, mean: float | None, stddev: float | None) -> Column:
        if not stddev or stddev <= 1e-12 * abs(mean):
            return lit(0.0)
        return rint((col(feature) - mean) / stddev * 1e9) / 1e9

    return array(
        *[
            standardize(feature, *stats)
            for feature, stats in zip(CLIMATE_FEATURES, moments)
        ]
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    def build_distance_struct(zone: int, centroid: Point) -> Column:
        squared_distance = sum(
            (col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        return struct(
            squared_distance.alias("squared_distance"), lit(zone).alias("zone")
        )

    return array_min(
        array(
            *[
                build_distance_struct(zone, centroid)
                for zone, centroid in enumerate(centroids)
            ]
        )
    )
