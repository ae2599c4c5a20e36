"""Great-circle distance, grid cells for spatial joins, and even-odd point-in-polygon.

All expressions are native Spark math, so the exact distance and containment tests
run inside whole-stage codegen after a cheap equi-join on grid cells has reduced
the candidate pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def radius_cell_deg(radius_m: float) -> float:
    """Grid cell size (degrees of latitude) equal to the search radius."""
    return math.degrees(radius_m / EARTH_RADIUS_M)


def lon_reach(lat: Column, cell_deg: float) -> Column:
    """How many longitude cells a radius of one cell spans at this latitude."""
    edge = F.least(F.abs(lat) + F.lit(cell_deg), F.lit(89.0))
    return F.ceil(F.lit(1.0) / F.cos(F.radians(edge))).cast("int")


def point_in_polygon(lat: Column, lon: Column, boundary: Column) -> Column:
    """Even-odd rule on the plane x = lon, y = lat; fewer than 3 vertices is never inside.

    For each edge (previous vertex j, vertex i) the horizontal ray from the point
    crosses it when the edge straddles the point's y and the crossing x lies right
    of the point; an odd number of crossings means inside.
    """
    n = F.size(boundary)

    def crosses(v: Column, i: Column) -> Column:
        prev = F.element_at(boundary, F.when(i == 0, n).otherwise(i))
        yi, xi, yj, xj = v["lat"], v["lon"], prev["lat"], prev["lon"]
        straddles = (yi > lat) != (yj > lat)
        x_cross = (xj - xi) * (lat - yi) / (yj - yi) + xi
        return straddles & (lon < x_cross)

    count = F.size(F.filter(F.transform(boundary, crosses), lambda c: c))
    return (n >= 3) & (count % 2 == 1)
