"""Areas on a spherical Earth as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every area on the sphere.
EARTH_RADIUS_M = 6371008.8
# Metres per degree of longitude at the equator, for nominal pixel sizes.
METRES_PER_DEGREE = 111319.49


def cell_area_m2(lon1: Column, lon2: Column, lat1: Column, lat2: Column,
                 radius: float = EARTH_RADIUS_M) -> Column:
    """Area of the lon/lat rectangle [lon1, lon2] x [lat1, lat2] on the sphere.

    R^2 * (lon2 - lon1) in radians * |sin lat2 - sin lat1|.
    """
    return (
        F.lit(radius * radius)
        * F.abs(F.radians(lon2 - lon1))
        * F.abs(F.sin(F.radians(lat2)) - F.sin(F.radians(lat1)))
    )


def grid_cell_area_m2(grid, py: Column | str = "py") -> Column:
    """Area of row ``py`` of a lon/lat ``grid``; it depends on the row only."""
    py = F.col(py) if isinstance(py, str) else py
    lat1 = F.lit(grid.y0) + py.cast("double") * F.lit(grid.dy)
    lat2 = lat1 + F.lit(grid.dy)
    return cell_area_m2(F.lit(0.0), F.lit(abs(grid.dx)), lat1, lat2)


def ring_area_m2_expr(ring: str, radius: float = EARTH_RADIUS_M) -> str:
    """SQL for the unsigned area of one closed or open lon/lat ring.

    Edges are taken as straight lines in the cylindrical equal-area plane
    (lon, sin lat), where the shoelace formula is exact; for admin-sized
    rings this equals the geodesic area well within 1e-3.
    """
    r2 = repr(radius * radius)
    rad = repr(math.pi / 180.0)
    return (
        f"abs(aggregate(sequence(0, size({ring}) - 1), cast(0.0 as double), "
        f"(acc, i) -> acc + ({ring}[i][0] * {rad}) * sin({ring}[(i + 1) % size({ring})][1] * {rad})"
        f" - ({ring}[(i + 1) % size({ring})][0] * {rad}) * sin({ring}[i][1] * {rad}))) / 2 * {r2}"
    )


def polygon_area_m2(geom: str = "geom", radius: float = EARTH_RADIUS_M) -> Column:
    """Area of a multipolygon column: outer rings minus holes, parts added."""
    ring = ring_area_m2_expr("r", radius)
    sql = (
        f"aggregate(transform({geom}, poly -> "
        f"aggregate(transform(poly, (r, k) -> if(k = 0, 1d, -1d) * ({ring})), 0d, (a, b) -> a + b)),"
        f" 0d, (a, b) -> a + b)"
    )
    return F.expr(sql)
