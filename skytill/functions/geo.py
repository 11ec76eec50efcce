"""Geospatial points, distances and a 3D grid index.

Grid cells are cubes in Earth-centred Cartesian space, so the poles and the antimeridian need no
special handling. Euclidean distance in this space gives the same ordering as great-circle distance.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    expr,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    transform,
    when,
)

from skytill.functions import ColumnOrName, as_column
from skytill.functions.parsing import finite_or_null

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def place(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Build a ``struct<latitude, longitude, x, y, z>`` point with x, y, z in km; null unless both inputs are finite."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return when(
        finite_or_null(latitude).isNotNull() & finite_or_null(longitude).isNotNull(),
        struct(
            as_column(latitude).alias("latitude"),
            as_column(longitude).alias("longitude"),
            (EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad)).alias("x"),
            (EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad)).alias("y"),
            (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
        ),
    )


def distance_km(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    point_a, point_b = as_column(point_a), as_column(point_b)

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(point_b[coordinate] - point_a[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(point_a["latitude"])) * cos(
        radians(point_b["latitude"])
    )
    hav_angle = F.abs(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def grid_cell(point: ColumnOrName, cell_size_km: float) -> Column:
    """Return the grid cell containing a point, for cells with edge length ``cell_size_km``."""
    point = as_column(point)
    return struct(*[floor(point[axis] / cell_size_km).alias(axis) for axis in AXES])


def neighboring_cells(cell: ColumnOrName, radius: int) -> Column:
    """Return all cells within ``radius`` cells along every axis, including ``cell`` itself."""
    cell = as_column(cell)
    deltas = itertools.product(range(-radius, radius + 1), repeat=len(AXES))
    offsets = expr(f"array({', '.join(f'array{delta}' for delta in deltas)})")
    return transform(
        offsets,
        lambda offset: struct(
            *[(cell[axis] + offset[i]).alias(axis) for i, axis in enumerate(AXES)]
        ),
    )


def bounding_box(point: ColumnOrName) -> Column:
    """Aggregate points into a bounding box, returned as its ``struct<low, high>`` corners."""
    point = as_column(point)
    return struct(
        struct(*[F.min(point[axis]).alias(axis) for axis in AXES]).alias("low"),
        struct(*[F.max(point[axis]).alias(axis) for axis in AXES]).alias("high"),
    )


def point_bounding_box(point: ColumnOrName) -> Column:
    """Return the zero-size bounding box of a single point."""
    point = as_column(point)
    return struct(point.alias("low"), point.alias("high"))


def box_distance_km(box_a: ColumnOrName, box_b: ColumnOrName) -> Column:
    """Compute the minimum Euclidean distance between two bounding boxes."""
    box_a, box_b = as_column(box_a), as_column(box_b)
    gaps = [
        greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            lit(0.0),
        )
        for axis in AXES
    ]
    return sqrt(sum(F.pow(gap, 2) for gap in gaps))
