"""Detect and resolve the causes of sales with no matching weather: date gaps and misspelt cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lit,
    overlay,
    sort_array,
    transform,
)

from skytill import schemas
from skytill.functions import geo
from skytill.functions.text import normalize_name
from skytill.operators.proximity import DIRECT_COMPARISONS, find_nearest_donors
from skytill.operators.relational import LOW_SALT_FACTOR, first_per_key, join_lookup
from skytill.session import materialize


def _with_recorded_dates(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``recorded``, a sorted array of each location's weather dates (at most one entry per calendar day)."""
    recorded_dates = weather.groupBy("city").agg(
        sort_array(collect_list("date")).alias("recorded")
    )
    return locations.join(recorded_dates, "city", "left").withColumn(
        "recorded", coalesce("recorded", array())
    )


def find_weather_gaps(weather: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each location's contiguous ranges of missing dates within the weather table's overall date range."""
    date_bounds = weather.agg(
        array(date_sub(F.min("date"), 1), date_add(F.max("date"), 1))
    ).scalar()
    starts = array_prepend("recorded", col("fences")[0]).alias("after")
    ends = array_append("recorded", col("fences")[1]).alias("before")
    city_dates = _with_recorded_dates(weather, locations).withColumn(
        "fences", date_bounds
    )
    gaps = city_dates.select("city", inline(arrays_zip(starts, ends))).select(
        "city",
        date_add("after", 1).alias("gap_start"),
        date_sub("before", 1).alias("gap_end"),
        (datediff("before", "after") - 1).alias("days"),
    )
    return gaps.filter(col("days") > 0)


def fill_from_nearest_city(
    weather: DataFrame,
    locations: DataFrame,
    radius_km: float = 100.0,
    direct_comparisons: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Impute each missing city-day from the nearest city within ``radius_km`` that has weather for that date."""
    weather = materialize(weather)
    cities = locations.select("city", geo.place().alias("place"))
    all_dates = weather.agg(collect_set("date")).scalar()
    missing = materialize(
        _with_recorded_dates(weather, cities)
        .withColumn("calendar", all_dates)
        .select(
            explode(array_except("calendar", "recorded")).alias("date"), "city", "place"
        )
    )
    has_coordinates = col("place").isNotNull()
    donors = weather.select("date", "city").join(cities.filter(has_coordinates), "city")
    nearest = find_nearest_donors(
        missing.filter(has_coordinates), donors, radius_km, direct_comparisons
    )
    readings = weather.select("date", col("city").alias("donor"), *schemas.MEASURES)
    imputed = join_lookup(
        nearest, readings, ["date", "donor"], spread_by=["city"], copies=LOW_SALT_FACTOR
    )
    return missing.join(imputed, ["date", "city"], "left").select(
        "date",
        "city",
        col("donor").alias("source_city"),
        "distance_km",
        *schemas.MEASURES,
    )


def suggest_city_matches(stores: DataFrame, locations: DataFrame) -> DataFrame:
    """Fuzzy-match each store's unknown city to a known city within edit distance 1, using normalised names.

    Two names are within one edit if and only if they share a pattern: a name with at most one
    character replaced by a wildcard. Only the best city per pattern is kept, so matching uses
    an equi-join instead of pairwise comparisons.
    """
    known_cities = locations.select(col("city").alias("location"))
    store_locations = stores.select("store_id", "location").dropna(subset="location")
    unmatched = join_lookup(
        store_locations, known_cities, ["location"], "left_anti", spread_by=["store_id"]
    )
    unmatched_names = materialize(
        unmatched.select("location")
        .distinct()
        .withColumn("name", normalize_name("location"))
    )

    max_length = unmatched_names.agg(F.max(F.length("name"))).scalar()
    city_patterns = (
        materialize(locations.select("city", normalize_name("city").alias("name")))
        .filter(F.length("name") <= max_length + 1)
        .select(
            "city",
            explode(array_append(_edit_patterns("?", 1), col("name"))).alias("pattern"),
        )
        .groupBy("pattern")
        .agg(F.min("city").alias("suggested_city"))
    )
    variants = concat(
        array("name"),
        _edit_patterns("?", 1),
        _edit_patterns("?", 0),
        _edit_patterns("", 1),
    )
    query_patterns = unmatched_names.filter(col("name") != "").withColumn(
        "pattern", explode(variants)
    )
    matches = join_lookup(
        query_patterns,
        city_patterns,
        ["pattern"],
        spread_by=["location"],
        copies=LOW_SALT_FACTOR,
    ).select(
        "location",
        "suggested_city",
        (col("pattern") != col("name")).cast("int").alias("distance"),
    )
    best_matches = first_per_key(matches, ["location"], ["distance", "suggested_city"])
    return join_lookup(
        unmatched,
        best_matches,
        ["location"],
        "left",
        spread_by=["store_id"],
        copies=LOW_SALT_FACTOR,
    ).select("store_id", "location", "suggested_city", "distance")


def _edit_patterns(replacement: str, length: int) -> Column:
    """Return every variant of ``name`` with ``length`` consecutive characters replaced by ``replacement``."""
    repeated_names = array_repeat("name", F.length("name") + 1 - length)
    return transform(
        repeated_names,
        lambda name, index: overlay(name, lit(replacement), index + 1, length),
    )
