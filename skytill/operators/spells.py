"""Detection of multi-day and multi-city weather events, and aggregation of the sales during them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    lag,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from skytill.functions import geo
from skytill.functions.money import exact_sum, sum_or_zero
from skytill.functions.weather import analysis_band, is_rainy
from skytill.operators.components import connected_components
from skytill.operators.proximity import (
    DIRECT_COMPARISONS,
    fine_grid_cell,
    connected_cell_pairs,
)
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup
from skytill.session import materialize


def _consecutive_days_key() -> Column:
    """Return a gaps-and-islands key for consecutive dates per ``city``. Requires one row per city and date."""
    return unix_date("date") - row_number().over(
        Window.partitionBy("city").orderBy("date")
    )


def heat_spells(
    weather: DataFrame, city_days: DataFrame, min_days: int = 3
) -> DataFrame:
    """Find each city's maximal runs of at least ``min_days`` consecutive hot days, with their sales."""
    hot_days = weather.filter(analysis_band() == "hot").withColumn(
        "run", _consecutive_days_key()
    )
    spells = (
        hot_days.join(city_days, ["date", "city"], "left")
        .groupBy("city", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("days"),
            F.max("temperature_max").alias("peak_temperature"),
            sum_or_zero("store_days").alias("store_days"),
            exact_sum("total_sales").alias("total_sales"),
        )
    )
    qualifying_spells = spells.filter(col("days") >= min_days).drop("run")
    return qualifying_spells.withColumn(
        "average_daily_sales", try_divide("total_sales", "store_days")
    )


def rain_systems(
    weather: DataFrame,
    locations: DataFrame,
    radius_km: float = 50.0,
    direct_comparisons: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Assign a rain ``system`` to each rainy day of each city in ``locations``.

    A system is a connected component of rainy city-days, linked by consecutive dates in one city
    or by cities within the radius on one date. The search runs on a much smaller contracted graph
    whose nodes are runs of days in grid cells where all cities are mutually connected. Its size is
    therefore bounded by the geographic extent and date range.
    """
    city_coords = locations.select("city", geo.place().alias("place"))
    # A city without coordinates has no neighbors, so it forms its own area.
    area = struct(
        fine_grid_cell(radius_km).alias("cell"),
        when(col("place").isNull(), col("city")).alias("city"),
    )
    prev_day_rainy = (
        lag("date")
        .over(Window.partitionBy("city").orderBy("date"))
        .eqNullSafe(date_sub("date", 1))
    )
    rainy_days = materialize(
        weather.filter(is_rainy())
        .join(city_coords, "city")
        .select(
            "date",
            "city",
            "rain_sum",
            "place",
            area.alias("area"),
            prev_day_rainy.alias("continues"),
        )
    )

    run_start = F.max(when(~col("continues"), col("date"))).over(
        Window.partitionBy("area").orderBy("date")
    )
    area_days = rainy_days.groupBy("date", "area").agg(
        bool_or("continues").alias("continues")
    )
    runs = materialize(
        area_days.select(
            "date", "area", struct("area", run_start.alias("start")).alias("node")
        )
    )

    edges = connected_cell_pairs(
        rainy_days.filter(col("place").isNotNull()), radius_km, direct_comparisons
    )
    for side in ("one", "other"):
        edges = edges.join(
            runs.select("date", "area.cell", "node").toDF("date", side, f"{side}_node"),
            ["date", side],
        )
    components = connected_components(edges.select("one_node", "other_node").distinct())
    system_id = coalesce("component", "node").alias("system")
    systems = runs.join(components, "node", "left").select("date", "area", system_id)
    labeled_days = join_lookup(
        rainy_days,
        systems,
        ["date", "area"],
        spread_by=["city"],
        copies=LOW_SALT_FACTOR,
    )
    return labeled_days.select("date", "city", "rain_sum", "system")


def rain_system_sales(systems: DataFrame, city_days: DataFrame) -> DataFrame:
    """Return one row per rain system with its first city, date range, extent, peak rainfall and total sales."""
    per_city = (
        systems.join(city_days, ["date", "city"], "left")
        .groupBy("system", "city")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("city_days"),
            F.max("rain_sum").alias("peak_rain"),
            exact_sum("total_sales").alias("total_sales"),
        )
    )
    totals = per_city.groupBy("system").agg(
        F.min("first_date").alias("first_date"),
        F.min(struct("first_date", "city"))["city"].alias("first_city"),
        F.max("last_date").alias("last_date"),
        count("*").alias("cities"),
        F.sum("city_days").alias("city_days"),
        F.max("peak_rain").alias("peak_rain"),
        exact_sum("total_sales").alias("total_sales"),
    )
    return totals.drop("system")
