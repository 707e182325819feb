"""Grids: the affine link between pixel indices and map coordinates.

A grid is north-up: the centre of pixel (px, py) is
``x = x0 + (px + 0.5) * dx`` and ``y = y0 + (py + 0.5) * dy`` with dy < 0.
A point goes to the pixel ``floor((x - x0) / dx)``, ``floor((y - y0) / dy)``;
never a cast, which truncates toward zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def d(v: float | str) -> str:
    """A double literal for SQL text (a bare 0.5 would be a DECIMAL); a column name stays."""
    return v if isinstance(v, str) else f"{float(v)!r}D"


@dataclass(frozen=True)
class Grid:
    """Origin, cell size, extent and reference system of a grid.

    Origin and cell size may name columns instead, so that rows of several
    grids go through one SQL expression; only the ``*_sql`` forms allow it.
    """

    x0: float
    y0: float
    dx: float
    dy: float
    width: int | None = None
    height: int | None = None
    crs: str = "EPSG:4326"

    # SQL-text forms: one parsed expression instead of a py4j call per operator.
    def cx_sql(self, px: str = "px") -> str:
        return f"({d(self.x0)} + (CAST({px} AS DOUBLE) + 0.5D) * {d(self.dx)})"

    def cy_sql(self, py: str = "py") -> str:
        return f"({d(self.y0)} + (CAST({py} AS DOUBLE) + 0.5D) * {d(self.dy)})"

    def col_sql(self, x: str) -> str:
        return f"CAST(FLOOR(({x} - {d(self.x0)}) / {d(self.dx)}) AS BIGINT)"

    def row_sql(self, y: str) -> str:
        return f"CAST(FLOOR(({y} - {d(self.y0)}) / {d(self.dy)}) AS BIGINT)"

    def extent_sql(self, px: str = "px", py: str = "py") -> str:
        cond = f"{px} >= 0 AND {py} >= 0"
        if self.width is not None:
            cond += f" AND {px} < {int(self.width)}"
        if self.height is not None:
            cond += f" AND {py} < {int(self.height)}"
        return f"({cond})"

    def centre_x(self, px: Column | str = "px") -> Column:
        px = F.col(px) if isinstance(px, str) else px
        return F.lit(self.x0) + (px.cast("double") + F.lit(0.5)) * F.lit(self.dx)

    def centre_y(self, py: Column | str = "py") -> Column:
        py = F.col(py) if isinstance(py, str) else py
        return F.lit(self.y0) + (py.cast("double") + F.lit(0.5)) * F.lit(self.dy)

    def col_of(self, x: Column | str) -> Column:
        x = F.col(x) if isinstance(x, str) else x
        return F.floor((x - F.lit(self.x0)) / F.lit(self.dx)).cast("long")

    def row_of(self, y: Column | str) -> Column:
        y = F.col(y) if isinstance(y, str) else y
        return F.floor((y - F.lit(self.y0)) / F.lit(self.dy)).cast("long")

    def to_px(self, x: Column) -> Column:
        """Continuous pixel-space coordinate of a map x (centre of px is px + 0.5)."""
        return (x - F.lit(self.x0)) / F.lit(self.dx)

    def to_py(self, y: Column) -> Column:
        return (y - F.lit(self.y0)) / F.lit(self.dy)

    def scaled(self, k: float) -> "Grid":
        """The same origin with cells ``k`` times larger."""
        w = None if self.width is None else int(-(-self.width // k))
        h = None if self.height is None else int(-(-self.height // k))
        return Grid(self.x0, self.y0, self.dx * k, self.dy * k, w, h, self.crs)

    def on_grid(self, px: Column | str = "px", py: Column | str = "py") -> Column:
        px = F.col(px) if isinstance(px, str) else px
        py = F.col(py) if isinstance(py, str) else py
        cond = (px >= 0) & (py >= 0)
        if self.width is not None:
            cond = cond & (px < F.lit(self.width))
        if self.height is not None:
            cond = cond & (py < F.lit(self.height))
        return cond

    def pixel_size_m(self) -> float:
        """East-west cell width in metres at the grid's centre latitude."""
        import math

        from .functions.area import METRES_PER_DEGREE

        h = self.height or 0
        lat = self.y0 + self.dy * h / 2.0
        return abs(self.dx) * METRES_PER_DEGREE * math.cos(math.radians(lat))


# Identifier of the catalogue row that describes the base optical grid.
BASE_LAYER_ID = "base_optical"


def grid_rows(catalog: DataFrame, layer_id: str) -> list:
    return list(_grid_rows(catalog, layer_id))


def _grid_rows(catalog: DataFrame, layer_id: str) -> tuple:
    """Catalogue rows of one layer, NULL year first, then by year.

    The catalogue is a small, fixed-size manifest, so reading its rows on
    the driver is the same as reading a configuration file.
    """
    rows = (
        catalog.where(F.col("layer_id") == layer_id)
        .select("layer_id", "band", "year", "resample_method", "crs",
                "x0", "y0", "dx", "dy", "width", "height", "scale_factor")
        .dropDuplicates()
        .orderBy(F.col("year").asc_nulls_first(), F.col("band").asc_nulls_first(),
                 F.col("resample_method").asc_nulls_first())
        .collect()
    )
    if not rows:
        raise KeyError(f"layer {layer_id!r} is not in the catalogue")
    return tuple(rows)


def grid_from_row(r) -> Grid:
    return Grid(float(r["x0"]), float(r["y0"]), float(r["dx"]), float(r["dy"]),
                int(r["width"]), int(r["height"]), (r["crs"] or "").strip().upper())


def layer_grid(catalog: DataFrame, layer_id: str, band: str | None = None) -> Grid:
    """Grid of a catalogued layer: the row with NULL year, else the smallest year.

    With ``band`` given, rows of that band are preferred.
    """
    rows = grid_rows(catalog, layer_id)
    if band is not None:
        rows = [r for r in rows if r["band"] == band] or rows
    return grid_from_row(rows[0])


def base_grid(catalog: DataFrame, layer_id: str = BASE_LAYER_ID) -> Grid:
    """The base grid that every optical raster shares."""
    return layer_grid(catalog, layer_id)
