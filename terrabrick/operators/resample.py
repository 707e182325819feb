"""Grid alignment: nearest, bilinear and sum resampling, mean overviews.

Each method starts from the source cells and emits only the target pixels
they feed, so the work grows with the output, not with a dense target grid.
Candidate target indices come from a one-pixel-wide margin around the
covered interval and are then settled by the exact floor formula, so
floating-point rounding at cell edges cannot move a pixel.  Expressions are
written as SQL text so that a plan is built with a handful of calls.

Source and target may differ in their reference system.  These functions serve
systems that are both ``crs.SEPARABLE``; ``resample`` takes those of
:mod:`.warp` for others.  The columns named in ``keep`` tell layers apart and may
hold each layer's origin and cell size, so one plan serves many layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..grid import Grid, d
from . import warp
from .crs import SEPARABLE, axis_sql


def _candidates(edge_a: str, edge_b: str, origin: float, step: float) -> str:
    """SQL for the target indices whose centre may fall between two coordinates (+- 1)."""
    ta = f"(({edge_a}) - {d(origin)}) / {d(step)} - 0.5D"
    tb = f"(({edge_b}) - {d(origin)}) / {d(step)} - 0.5D"
    return (f"sequence(CAST(FLOOR(least({ta}, {tb})) AS BIGINT), "
            f"CAST(CEIL(greatest({ta}, {tb})) AS BIGINT))")


def _moved(src: Grid, dst: Grid):
    """SQL forms of coordinates moved from ``src``'s system to ``dst``'s, by axis."""
    return (lambda v: axis_sql(v, "x", src.crs, dst.crs)), (lambda v: axis_sql(v, "y", src.crs, dst.crs))


def resample_nearest(cells: DataFrame, src: Grid, dst: Grid, value: str = "value",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Each target pixel takes the source cell holding its centre.

    ``cells`` has one row per source (px, py).  Output (px, py, value) for
    every target pixel in ``dst``'s extent whose source cell exists; a NULL
    or NaN cell value gives NULL.
    """
    xa = f"({d(src.x0)} + CAST(cx AS DOUBLE) * {d(src.dx)})"
    ya = f"({d(src.y0)} + CAST(cy AS DOUBLE) * {d(src.dy)})"
    to_x, to_y = _moved(src, dst)
    from_x, from_y = _moved(dst, src)
    c = cells.selectExpr(*keep, "px AS cx", "py AS cy", f"IF(isnan({value}), NULL, {value}) AS value")
    c = c.selectExpr(
        "*", f"explode({_candidates(to_x(xa), to_x(f'{xa} + {d(src.dx)}'), dst.x0, dst.dx)}) AS px")
    c = c.selectExpr(
        "*", f"explode({_candidates(to_y(ya), to_y(f'{ya} + {d(src.dy)}'), dst.y0, dst.dy)}) AS py")
    exact = (f"{src.col_sql(from_x(dst.cx_sql('px')))} = cx AND "
             f"{src.row_sql(from_y(dst.cy_sql('py')))} = cy AND {dst.extent_sql()}")
    return c.where(exact).select(*keep, "px", "py", "value")


def _centre_squares(cells: DataFrame, value: str, invalid: tuple[float, ...], keep: tuple[str, ...]) -> DataFrame:
    """Squares of four neighbouring cell centres: anchor (ax, ay), values v0 to v3, and whether one is ``bad``."""
    fills = ", ".join(d(x) for x in invalid)
    bad = f"({value} IS NULL OR isnan({value}) OR {value} IN ({fills}))"
    sent = cells.selectExpr(
        *keep, "px", "py", f"IF({bad}, NULL, {value}) AS v", f"{bad} AS bad",
        "explode(array(named_struct('di', 0, 'dj', 0), named_struct('di', 1, 'dj', 0), "
        "named_struct('di', 0, 'dj', 1), named_struct('di', 1, 'dj', 1))) AS r",
    ).selectExpr(*keep, "px - r.di AS ax", "py - r.dj AS ay", "r.di + 2 * r.dj AS role", "v", "bad")
    return sent.groupBy(*keep, "ax", "ay").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("bad").cast("int")).alias("bad"),
        *[F.expr(f"max(IF(role = {k}, v, NULL))").alias(f"v{k}") for k in range(4)],
    ).where("n = 4")


def resample_bilinear(cells: DataFrame, src: Grid, dst: Grid, value: str = "value",
                      invalid: tuple[float, ...] = (-32768.0,),
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Bilinear interpolation from the four source cell centres around each pixel.

    ``cells`` must hold one row per source (px, py).  Each source cell is
    sent to the four anchors (lower-left corners of the 2 x 2 blocks) it
    belongs to; one aggregation gathers every block, and each complete
    block then emits the target pixels whose centre lies in it.  A block
    with a missing, NULL, NaN or fill-valued cell gives NULL.
    """
    to_x, to_y = _moved(src, dst)
    from_x, from_y = _moved(dst, src)
    blocks = _centre_squares(cells, value, invalid, keep)
    # Centres of the anchor cell and of the one diagonally after it.
    xa = f"({d(src.x0)} + (CAST(ax AS DOUBLE) + 0.5D) * {d(src.dx)})"
    ya = f"({d(src.y0)} + (CAST(ay AS DOUBLE) + 0.5D) * {d(src.dy)})"
    out = blocks.selectExpr(
        "*", f"explode({_candidates(to_x(xa), to_x(f'{xa} + {d(src.dx)}'), dst.x0, dst.dx)}) AS px")
    out = out.selectExpr(
        "*", f"explode({_candidates(to_y(ya), to_y(f'{ya} + {d(src.dy)}'), dst.y0, dst.dy)}) AS py")
    u = f"({from_x(dst.cx_sql('px'))} - {d(src.x0)}) / {d(src.dx)} - 0.5D"
    w = f"({from_y(dst.cy_sql('py'))} - {d(src.y0)}) / {d(src.dy)} - 0.5D"
    out = out.selectExpr("*", f"{u} AS _u", f"{w} AS _w").where(
        f"FLOOR(_u) = ax AND FLOOR(_w) = ay AND {dst.extent_sql()}")
    val = ("(1 - (_u - ax)) * (1 - (_w - ay)) * v0 + (_u - ax) * (1 - (_w - ay)) * v1"
           " + (1 - (_u - ax)) * (_w - ay) * v2 + (_u - ax) * (_w - ay) * v3")
    return out.selectExpr(*keep, "px", "py", f"IF(bad = 0, {val}, NULL) AS value")


def resample_sum(cells: DataFrame, src: Grid, dst: Grid, value: str = "value",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Sum fine cells into the target pixel holding each cell's centre.

    Totals are kept for every cell whose centre lies in the target extent.
    Output (px, py, value, n_cells) for pixels receiving a valid value.
    """
    to_x, to_y = _moved(src, dst)
    c = cells.where(f"{value} IS NOT NULL AND NOT isnan({value})").selectExpr(
        *keep, f"{dst.col_sql(to_x(src.cx_sql('px')))} AS px",
        f"{dst.row_sql(to_y(src.cy_sql('py')))} AS py",
        f"{value} AS value",
    ).where(dst.extent_sql())
    return c.groupBy(*keep, "px", "py").agg(F.sum("value").alias("value"),
                                            F.count(F.lit(1)).alias("n_cells"))


def coarsen_mean(raster: DataFrame, k: int, value: str = "value") -> DataFrame:
    """Mean overview at integer factor ``k``: cells (floor(px / k), floor(py / k))."""
    r = raster.where(f"{value} IS NOT NULL").selectExpr(
        f"CAST(FLOOR(px / {int(k)}) AS BIGINT) AS cx", f"CAST(FLOOR(py / {int(k)}) AS BIGINT) AS cy",
        f"{value} AS value")
    return r.groupBy("cx", "cy").agg(F.avg("value").alias("value"),
                                     F.count(F.lit(1)).alias("n"))


# Resampling methods a catalogue entry may name.
METHODS = ("sum", "nearest", "bilinear", "none")


def resample(cells: DataFrame, method: str, src: Grid, dst: Grid,
             keep: tuple[str, ...] = ()) -> DataFrame:
    """Bring ``cells`` to ``dst`` by a named method; unknown methods raise ValueError."""
    m = (method or "").strip().lower()
    if m in METHODS[:3] and src.crs != dst.crs and not {src.crs, dst.crs} <= set(SEPARABLE):
        if m == "bilinear":
            return warp.bilinear(_centre_squares(cells, "value", (-32768.0,), keep), src, dst, keep)
        return (warp.total if m == "sum" else warp.nearest)(cells, src, dst, keep)
    if m == "sum":
        return resample_sum(cells, src, dst, keep=keep).select(*keep, "px", "py", "value")
    if m == "nearest":
        return resample_nearest(cells, src, dst, keep=keep)
    if m == "bilinear":
        return resample_bilinear(cells, src, dst, keep=keep)
    if m == "none":
        return cells.select(*keep, "px", "py", "value")
    raise ValueError(f"unknown resampling method {method!r}")


def resample_layers(cells: DataFrame, layers: dict[str, tuple[str, Grid]], dst: Grid) -> DataFrame:
    """Many layers on one grid: (layer, px, py, value).

    ``cells`` holds one row per (layer, px, py); ``layers`` gives each
    layer's method and grid.  All layers of one method and reference system
    share a plan in which their grids are columns, so the number of scans
    and shuffles does not follow the number of layers.
    """
    spark = cells.sparkSession
    grid_columns = ("grid_x0", "grid_y0", "grid_dx", "grid_dy")
    out = spark.createDataFrame([], "layer string, px bigint, py bigint, value double")
    for method, crs in sorted({(m, g.crs) for m, g in layers.values()}):
        rows = [(name, float(g.x0), float(g.y0), float(g.dx), float(g.dy))
                for name, (m, g) in layers.items() if (m, g.crs) == (method, crs)]
        grids = spark.createDataFrame(rows, "layer string, " + ", ".join(f"{c} double" for c in grid_columns))
        # One row for each catalogued layer, a list that already is on the driver.
        part = cells.join(F.broadcast(grids), "layer")
        part = resample(part, method, Grid(*grid_columns, crs=crs), dst, keep=("layer", *grid_columns))
        out = out.unionByName(part.select("layer", "px", "py", "value"))
    return out
