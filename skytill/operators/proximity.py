"""Exact proximity searches between places on the same date, without an all-pairs comparison.

Each grid cell is summarised by its place count, bounding box and one sample place. These
summaries prune most cells. Remaining sparse cells are searched by brute force, while dense cells
are subdivided and summarised again, so a dense cluster of cities costs a few extra passes
rather than quadratic work. Inputs have ``date``, ``city`` and a non-null ``place``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, lit

from skytill.functions import geo
from skytill.operators.relational import (
    LOW_SALT_FACTOR,
    first_per_key,
    join_lookup,
    union_all,
)
from skytill.session import materialize

# Maximum distance computations per query point and cell, or per cell pair, before subdividing.
DIRECT_COMPARISONS = 512
_PARTS_PER_AXIS = 4
# Tolerance well above floating-point error, so that pruning never discards a true neighbour.
_MARGIN_KM = 1e-7


def find_nearest_donors(
    queries: DataFrame,
    donors: DataFrame,
    radius_km: float,
    direct_comparisons: int = DIRECT_COMPARISONS,
) -> DataFrame:
    """Find the nearest donor within the radius for each query point, omitting points that have none.

    Returns ``date``, ``city``, ``distance_km`` and ``donor``. Ties go to the donor whose name sorts first.
    """
    max_chord_km = side_km = geo.chord_km(radius_km) + _MARGIN_KM
    points = first_per_key(donors, ["date", "place"], ["city"]).withColumn(
        "cell", geo.grid_cell("place", side_km)
    )
    points = points.withColumn("parent", col("cell"))
    pending = queries.withColumn(
        "parent", explode(geo.neighboring_cells(geo.grid_cell("place", side_km), 1))
    )
    candidates = []
    while True:
        points = materialize(points)
        query_box = geo.point_bounding_box("place")
        # Each query point joins only to its surrounding cells and their subcells, so window partitions stay small.
        nearest_sample_km = F.min(
            geo.box_distance_km(query_box, geo.point_bounding_box("sample"))
        ).over(Window.partitionBy("date", "city"))
        candidate_cells = materialize(
            _join_on_cell(pending, _summarize_cells(points), "parent")
            .withColumn(
                "bound", least(nearest_sample_km + _MARGIN_KM, lit(max_chord_km))
            )
            .filter(geo.box_distance_km(query_box, "box") <= col("bound"))
            .select(
                "date",
                "city",
                "place",
                "cell",
                _should_subdivide(col("size"), direct_comparisons, side_km),
            )
        )
        candidates.append(
            _nearest_in_cells(candidate_cells.filter("not crowded"), points)
        )
        pending = candidate_cells.filter("crowded").select(
            "date", "city", "place", col("cell").alias("parent")
        )
        if pending.isEmpty():
            break
        side_km /= _PARTS_PER_AXIS
        points = _subdivide_cells(points, pending, side_km)

    distance = geo.distance_km("place", "other_place").alias("distance_km")
    distances = union_all(candidates).select(
        "date", "city", distance, col("other_city").alias("donor")
    )
    return first_per_key(
        distances.filter(col("distance_km") <= radius_km),
        ["date", "city"],
        ["distance_km", "donor"],
    )


def fine_grid_cell(radius_km: float) -> Column:
    """Return a place's cell in a grid fine enough that all places in a cell are within the radius of each other."""
    return geo.grid_cell("place", _fine_cell_side_km(radius_km))


def candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return pairs (``one``, ``other``) of the given fine-grid cells that may be in range, including self-pairs."""
    occupied = cells.toDF("one").distinct()
    neighbours = occupied.withColumn("other", explode(geo.neighboring_cells("one", 2)))
    return neighbours.join(occupied.toDF("other"), "other", "left_semi").select(
        "one", "other"
    )


def connected_cell_pairs(
    places: DataFrame, radius_km: float, direct_comparisons: int = DIRECT_COMPARISONS
) -> DataFrame:
    """Return fine-grid cell pairs (``date``, ``one``, ``other``) connected by two places at most the radius apart."""
    side_km = _fine_cell_side_km(radius_km)
    edge_key = ["date", "one", "other"]
    points = (
        places.select("date", "place")
        .distinct()
        .withColumn("cell", fine_grid_cell(radius_km))
    )
    points = materialize(points.withColumn("parent", col("cell")))

    neighbours = candidate_cell_pairs(points.select("cell")).filter(
        col("one") < col("other")
    )
    pending = (
        points.select("date", col("cell").alias("one"))
        .distinct()
        .join(neighbours, "one")
    )
    pending = pending.withColumns({"parent": col("one"), "other_parent": col("other")})
    edges = []
    while True:
        cells = _summarize_cells(points)
        candidates = materialize(
            _join_on_cell(
                _join_on_cell(pending, cells, "parent"),
                _add_other_prefix(cells),
                "other_parent",
            )
            .filter(
                geo.box_distance_km("box", "other_box")
                <= geo.chord_km(radius_km) + _MARGIN_KM
            )
            .select(
                *edge_key,
                "cell",
                "other_cell",
                (geo.distance_km("sample", "other_sample") <= radius_km).alias(
                    "linked"
                ),
                _should_subdivide(
                    col("size") * col("other_size"), direct_comparisons, side_km
                ),
            )
        )
        connected = candidates.filter("linked").select(*edge_key)
        unresolved = candidates.join(connected.distinct(), edge_key, "left_anti")
        point_pairs = _join_on_cell(
            _join_on_cell(unresolved.filter("not crowded"), points, "cell"),
            _add_other_prefix(points),
            "other_cell",
        )
        edges += [
            connected,
            point_pairs.filter(
                geo.distance_km("place", "other_place") <= radius_km
            ).select(*edge_key),
        ]
        if candidates.filter("crowded and not linked").isEmpty():
            return union_all(edges).distinct()
        pending = (
            unresolved.filter("crowded")
            .select(*edge_key, "cell", "other_cell")
            .toDF(*edge_key, "parent", "other_parent")
        )
        side_km /= _PARTS_PER_AXIS
        parents = pending.select(
            "date", explode(array("parent", "other_parent")).alias("parent")
        )
        points = materialize(_subdivide_cells(points, parents, side_km))


def _fine_cell_side_km(radius_km: float) -> float:
    return (geo.chord_km(radius_km) - _MARGIN_KM) / math.sqrt(len(geo.AXES))


def _summarize_cells(points: DataFrame) -> DataFrame:
    return points.groupBy("date", "parent", "cell").agg(
        count("*").alias("size"),
        geo.bounding_box("place").alias("box"),
        F.min("place").alias("sample"),
    )


def _nearest_in_cells(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Return the nearest point for each query point and cell, including ties within the tolerance.

    The number of pairs is quadratic in density, so they are computed twice rather than materialized:
    once to find the minimum distance, and once to filter on it.
    """
    other_points = _add_other_prefix(points, keep="cell")
    distance = geo.box_distance_km(
        geo.point_bounding_box("place"), geo.point_bounding_box("other_place")
    )
    min_distances = (
        _join_on_cell(queries, other_points, "cell")
        .groupBy(*queries.columns)
        .agg(F.min(distance).alias("least_gap"))
    )
    return _join_on_cell(min_distances, other_points, "cell").filter(
        distance <= col("least_gap") + _MARGIN_KM
    )


def _should_subdivide(comparisons: Column, limit: int, side_km: float) -> Column:
    """Flag cells over the comparison limit. Cells no larger than the tolerance are always searched directly."""
    return ((comparisons > limit) & lit(side_km > _MARGIN_KM)).alias("crowded")


def _subdivide_cells(
    points: DataFrame, parents: DataFrame, side_km: float
) -> DataFrame:
    """Return the points in the ``parents`` cells, reassigned to the next finer grid."""
    subdivided = points.withColumns(
        {"parent": col("cell"), "cell": geo.grid_cell("place", side_km)}
    )
    parent_keys = parents.select("date", "parent").distinct()
    return join_lookup(
        subdivided, parent_keys, ["date", "parent"], "left_semi", spread_by=["place"]
    )


def _join_on_cell(rows: DataFrame, cells: DataFrame, cell: str) -> DataFrame:
    return join_lookup(
        rows, cells, ["date", cell], spread_by=rows.columns, copies=LOW_SALT_FACTOR
    )


def _add_other_prefix(rows: DataFrame, keep: str = "") -> DataFrame:
    return rows.toDF(
        *[name if name in ("date", keep) else f"other_{name}" for name in rows.columns]
    )
