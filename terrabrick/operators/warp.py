"""Resampling between grids whose axes depend on each other, such as UTM and longitude/latitude.

A cell's corners are moved to the target system.  The target cells in the box
around them are candidates, and moving their centres back settles which
belong to the cell.  So the work grows with the output, as in
:mod:`.resample`, whose rules these functions follow.  A grid's origin and
cell size may name columns, so one plan serves many layers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..grid import Grid
from .crs import convert


def _value(v: float | str) -> Column:
    return F.col(v) if isinstance(v, str) else F.lit(float(v))


def _at(grid: Grid, i: Column, j: Column) -> tuple[Column, Column]:
    """Map coordinates of a place given in cells of ``grid``."""
    return _value(grid.x0) + i * _value(grid.dx), _value(grid.y0) + j * _value(grid.dy)


def _place(grid: Grid, x: Column, y: Column) -> tuple[Column, Column]:
    """A place in cells of ``grid``, with fractions."""
    return (x - _value(grid.x0)) / _value(grid.dx), (y - _value(grid.y0)) / _value(grid.dy)


def _targets(df: DataFrame, i: Column, j: Column, src: Grid, dst: Grid) -> DataFrame:
    """Each row with the target cells (px, py) that may have their centre in the source square from (i, j).

    ``u`` and ``v`` say where in the source grid that centre lies.
    """
    corners = F.array(*[F.struct(*[c.alias(n) for c, n in zip(
        _place(dst, *convert(*_at(src, i + a, j + b), src.crs, dst.crs)), "xy")]) for a in (0, 1) for b in (0, 1)])
    found = df.withColumn("_corners", corners)
    for name, axis in (("px", "x"), ("py", "y")):
        # Edges bend between the corners; a cell more on each side covers that.
        low, high = F.array_min(f"_corners.{axis}"), F.array_max(f"_corners.{axis}")
        found = found.withColumn(name, F.explode(F.sequence(F.floor(low - 1.5).cast("bigint"),
                                                            F.ceil(high + 0.5).cast("bigint"))))
    found = found.drop("_corners").where(dst.on_grid())
    u, v = _place(src, *convert(*_at(dst, F.col("px") + 0.5, F.col("py") + 0.5), dst.crs, src.crs))
    return found.withColumns({"u": u, "v": v})


def nearest(cells: DataFrame, src: Grid, dst: Grid, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each target cell takes the source cell that holds its centre."""
    c = cells.select(*keep, F.col("px").alias("cx"), F.col("py").alias("cy"), F.nanvl("value", F.lit(None)).alias("value"))
    return _targets(c, F.col("cx"), F.col("cy"), src, dst).where(
        "floor(u) = cx AND floor(v) = cy").select(*keep, "px", "py", "value")


def total(cells: DataFrame, src: Grid, dst: Grid, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sum source cells into the target cell that holds their centre."""
    x, y = _place(dst, *convert(*_at(src, F.col("px") + 0.5, F.col("py") + 0.5), src.crs, dst.crs))
    return (cells.where("value IS NOT NULL AND NOT isnan(value)")
            .select(*keep, F.floor(x).cast("bigint").alias("px"), F.floor(y).cast("bigint").alias("py"), "value")
            .where(dst.on_grid()).groupBy(*keep, "px", "py").agg(F.sum("value").alias("value")))


def bilinear(blocks: DataFrame, src: Grid, dst: Grid, keep: tuple[str, ...] = ()) -> DataFrame:
    """Interpolate inside squares of four source centres (ax, ay, bad, v0 to v3)."""
    found = _targets(blocks, F.col("ax") + 0.5, F.col("ay") + 0.5, src, dst).selectExpr(
        "*", "u - 0.5D - ax AS s", "v - 0.5D - ay AS t").where("s >= 0 AND s < 1 AND t >= 0 AND t < 1")
    value = "(1 - s) * (1 - t) * v0 + s * (1 - t) * v1 + (1 - s) * t * v2 + s * t * v3"
    return found.selectExpr(*keep, "px", "py", f"IF(bad = 0, {value}, NULL) AS value")


def share(cells: DataFrame, src: Grid, dst: Grid, keep: tuple[str, ...] = ()) -> DataFrame:
    """Share each cell's value among the target cells that it overlaps, by area; totals are kept.

    A cell's corners are moved to the target system and joined by straight
    lines.  Its overlap with a target cell is a sum over these four edges: the
    signed area below the part of the edge in the cell's column, with heights
    limited to the cell's row.  So each edge adds to the totals by itself.
    Without a width and height, the target grid has no end.  Missing values
    have no share.
    """
    corners = F.array(*[F.struct(*[c.alias(n) for c, n in zip(_place(
        dst, *convert(*_at(src, F.col("px") + a, F.col("py") + b), src.crs, dst.crs)), "uv")])
        for a, b in ((0, 0), (1, 0), (1, 1), (0, 1))])
    shapes = cells.where("value IS NOT NULL AND NOT isnan(value)").select(*keep, "value", corners.alias("c"))
    for name, axis in (("px", "u"), ("py", "v")):
        shapes = shapes.selectExpr("*", f"explode(sequence(CAST(floor(array_min(c.{axis})) AS BIGINT), "
                                        f"CAST(ceil(array_max(c.{axis})) - 1 AS BIGINT))) AS {name}")
    if dst.width is not None:
        shapes = shapes.where(dst.on_grid())
    # Twice the area of a shape with four corners is the product of its diagonals.
    area = "((c[2].u - c[0].u) * (c[3].v - c[1].v) - (c[3].u - c[1].u) * (c[2].v - c[0].v)) / 2D"
    edges = shapes.selectExpr(*keep, "px", "py", f"value / ({area}) AS density", "c", "explode(sequence(0, 3)) AS k")
    edges = edges.selectExpr(*keep, "px", "py", "density", "c[k].u - px AS x1", "c[k].v - py AS y1",
                             "c[(k + 1) % 4].u - px AS x2", "c[(k + 1) % 4].v - py AS y2")

    def limited(v: str) -> str:
        return f"least(greatest({v}, 0D), 1D)"

    def below(v: str) -> str:
        """The area below a limited height that rises steadily from 0 to ``v``."""
        return f"({limited(v)} * {limited(v)} / 2D + greatest({v} - 1D, 0D))"

    inside = edges.selectExpr("*", f"{limited('x1')} AS a", f"{limited('x2')} AS b").where("a <> b").selectExpr(
        "*", "y1 + (a - x1) * (y2 - y1) / (x2 - x1) AS h1", "y1 + (b - x1) * (y2 - y1) / (x2 - x1) AS h2")
    part = (f"(a - b) * IF(abs(h2 - h1) < 1e-7, {limited('(h1 + h2) / 2D')}, "
            f"({below('h2')} - {below('h1')}) / (h2 - h1))")
    return (inside.selectExpr(*keep, "px", "py", f"density * ({part}) AS value")
            .groupBy(*keep, "px", "py").agg(F.sum("value").alias("value")).where("abs(value) > 1e-12"))
