"""Data quality checks for loaded weather: physically impossible values and spatial outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit, median, when

from skytill.functions import geo
from skytill.operators.proximity import candidate_cell_pairs, fine_grid_cell
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup, union_all
from skytill.operators.weather import WEATHER_KEY
from skytill.session import materialize

_MIN_NEIGHBOURS = 3
# Readings are binned by whole degree; values outside these limits fall into the edge bins.
_COLDEST, _HOTTEST = -100.0, 100.0


def find_implausible_readings(
    weather: DataFrame,
    locations: DataFrame,
    city_days: DataFrame,
    radius_km: float = 100.0,
    max_deviation: float = 15.0,
) -> DataFrame:
    """Return one row per date, city and failed check, with the failing ``reading`` and that city-day's sales.

    In addition to impossible values, a maximum temperature is flagged if it is more than ``max_deviation``
    degrees from the median of the other cities within the radius, provided there are at least three.
    """
    weather = materialize(weather)
    checks = {
        "max_below_min": (
            "temperature_max",
            col("temperature_max") < col("temperature_min"),
        ),
        "negative_rain": ("rain_sum", col("rain_sum") < 0),
        "bad_hours": (
            "precipitation_hours",
            ~col("precipitation_hours").between(0, 24),
        ),
    }
    violations = [
        weather.filter(is_invalid).select(
            *WEATHER_KEY, lit(name).alias("check_name"), col(measure).alias("reading")
        )
        for name, (measure, is_invalid) in checks.items()
    ]
    outliers = _find_spatial_outliers(weather, locations, radius_km, max_deviation)
    flagged = union_all(
        [*violations, outliers.withColumn("check_name", lit("unlike_neighbours"))]
    )
    return flagged.join(
        city_days.select(*WEATHER_KEY, "total_sales"), WEATHER_KEY, "left"
    ).fillna({"total_sales": 0.0})


def _find_spatial_outliers(
    weather: DataFrame, locations: DataFrame, radius_km: float, max_deviation: float
) -> DataFrame:
    city_cells = (
        locations.select("city", geo.place().alias("place"))
        .dropna()
        .withColumn("cell", fine_grid_cell(radius_km))
    )
    degree_bin = floor(least(greatest("reading", lit(_COLDEST)), lit(_HOTTEST)))
    readings = (
        weather.select(*WEATHER_KEY, col("temperature_max").alias("reading"))
        .dropna()
        .join(city_cells, "city")
    )
    readings = materialize(readings.withColumn("degree", degree_bin))
    cell_pairs = materialize(
        candidate_cell_pairs(city_cells.select("cell")).toDF("cell", "other_cell")
    )

    def join_nearby(df: DataFrame, other_df: DataFrame, salt_col: str) -> DataFrame:
        other_df = other_df.toDF(
            *[name if name == "date" else f"other_{name}" for name in other_df.columns]
        )
        expanded = join_lookup(
            df,
            cell_pairs,
            ["cell"],
            spread_by=["date", salt_col],
            copies=LOW_SALT_FACTOR,
        )
        return join_lookup(
            expanded,
            other_df,
            ["date", "other_cell"],
            spread_by=[salt_col],
            copies=LOW_SALT_FACTOR,
        )

    # A reading can be far from the median only if it is far from at least half its neighbours. Per-cell counts
    # prune nearly all readings at any city density: every city in the same cell is a neighbour, and no city
    # outside the candidate cells is.
    bin_key = ["date", "cell", "degree"]
    bins = readings.groupBy(*bin_key).agg(
        count("*").alias("cities"),
        F.min("reading").alias("low"),
        F.max("reading").alias("high"),
    )
    may_deviate = (
        greatest(col("high") - col("other_low"), col("other_high") - col("low"))
        > max_deviation
    )
    vote = when(may_deviate, col("other_cities")).when(
        col("cell") == col("other_cell"), -col("other_cities")
    )
    bin_votes = (
        join_nearby(bins, bins, "degree")
        .groupBy(*bin_key)
        .agg(F.sum(vote).alias("lead"), F.max(vote).alias("far"))
    )
    # Allow a net vote of -1 because the reading itself may be counted among the negative votes.
    candidate_bins = materialize(
        bin_votes.filter("far > 0 AND lead >= -1").select(*bin_key)
    )
    candidates = join_lookup(
        readings, candidate_bins, bin_key, "left_semi", spread_by=["city"]
    )

    is_neighbour = (col("city") != col("other_city")) & (
        geo.distance_km("place", "other_place") <= radius_km
    )
    grouped = (
        join_nearby(candidates, readings, "city")
        .filter(is_neighbour)
        .groupBy(*WEATHER_KEY, "reading")
    )
    medians = grouped.agg(
        median("other_reading").alias("neighbour_median"),
        count("*").alias("neighbours"),
    )
    is_outlier = (
        F.round(F.abs(col("reading") - col("neighbour_median")), 6) > max_deviation
    )
    return medians.filter(is_outlier & (col("neighbours") >= _MIN_NEIGHBOURS)).drop(
        "neighbours"
    )
