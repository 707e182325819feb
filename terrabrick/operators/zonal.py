"""Zonal statistics: six statistics of a raster per zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..grid import Grid
from .zones import assign_zones, zone_spans

STATS = ("mean", "sum", "min", "max", "std", "count")


def _six(value: str = "value", std_name: str = "std"):
    return [
        F.avg(value).alias("mean"), F.sum(value).alias("sum"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.stddev_pop(value).alias(std_name), F.count(value).alias("count"),
    ]


def zonal_stats(raster: DataFrame, zones: DataFrame, grid: Grid, value: str = "value",
                nodata: float | None = None, spans: DataFrame | None = None,
                std_name: str = "std") -> DataFrame:
    """Mean, sum, min, max, population std and count of ``value`` per zone.

    ``raster`` has one row per (px, py) of ``grid``.  NULL, NaN and ``nodata``
    values are ignored.  Every zone appears; a zone with no pixels has count
    0 and NULL statistics.
    """
    v = F.col(value)
    ok = v.isNotNull() & ~F.isnan(v)
    if nodata is not None:
        ok = ok & (v != F.lit(float(nodata)))
    r = raster.select("px", "py", F.when(ok, v).alias("value"))
    if spans is None:
        spans = zone_spans(zones, grid)
    per_zone = assign_zones(r, spans).groupBy("zone_id").agg(*_six("value", std_name))
    ids = zones.select("zone_id").distinct()
    out = ids.join(per_zone, "zone_id", "left")
    return out.withColumn("count", F.coalesce("count", F.lit(0).cast("long")))


def coverage_spans(zones: DataFrame, grid: Grid, sub: int = 4) -> DataFrame:
    """Pieces of pixel rows with constant zone coverage: (zone_id, py, px_start, px_end, w, centre).

    ``w`` is the share of a pixel's ``sub`` x ``sub`` sample points (offsets
    1/8, 3/8, 5/8, 7/8 for ``sub`` = 4) inside the zone; those points are
    the cell centres of a grid ``sub`` times finer, so the fine grid's spans
    count them.  ``centre`` says whether the pixel centre itself is inside.
    Every fine span and every centre span becomes a few change events along
    its base row; a running sum over each (zone, row) turns the events into
    pieces.  The table grows with zone perimeters, not areas; pieces of one
    zone never overlap, and pixels with neither samples nor centre inside
    are in no piece.
    """
    fine = Grid(grid.x0, grid.y0, grid.dx / sub, grid.dy / sub,
                None if grid.width is None else grid.width * sub,
                None if grid.height is None else grid.height * sub, grid.crs)
    fs = zone_spans(zones, fine).select(
        "zone_id", F.floor(F.col("py") / sub).cast("long").alias("py"),
        F.col("px_start").alias("a"), F.col("px_end").alias("b"),
        F.floor(F.col("px_start") / sub).cast("long").alias("ca"),
        F.floor(F.col("px_end") / sub).cast("long").alias("cb"))
    # Samples per base column: partial at both ends, ``sub`` in between, or all in one column.
    one = "b - a + 1"
    head, tail = f"{sub} * (ca + 1) - a", f"b - {sub} * cb + 1"
    fine_events = fs.selectExpr("zone_id", "py", f"""inline(CASE WHEN ca = cb THEN array(
            named_struct('col', ca, 'dn', {one}), named_struct('col', ca + 1, 'dn', -({one})))
        ELSE array(
            named_struct('col', ca, 'dn', {head}), named_struct('col', ca + 1, 'dn', -({head})),
            named_struct('col', ca + 1, 'dn', {sub}), named_struct('col', cb, 'dn', -{sub}),
            named_struct('col', cb, 'dn', {tail}), named_struct('col', cb + 1, 'dn', -({tail})))
        END)""").selectExpr("zone_id", "py", "col", "dn", "0 AS dc")
    centre_events = zone_spans(zones, grid).selectExpr(
        "zone_id", "py", "inline(array(named_struct('col', px_start, 'd', 1), "
        "named_struct('col', px_end + 1, 'd', -1)))").selectExpr(
        "zone_id", "py", "col", "0 AS dn", "d AS dc")
    ev = fine_events.unionByName(centre_events).groupBy("zone_id", "py", "col").agg(
        F.sum("dn").alias("dn"), F.sum("dc").alias("dc"))
    row = Window.partitionBy("zone_id", "py").orderBy("col")
    pieces = ev.select(
        "zone_id", "py", F.col("col").alias("px_start"),
        (F.lead("col").over(row) - 1).alias("px_end"),
        F.sum("dn").over(row).alias("n"), F.sum("dc").over(row).alias("c"))
    return pieces.where((F.col("n") > 0) | (F.col("c") > 0)).select(
        "zone_id", "py", "px_start", "px_end", (F.col("n") / float(sub * sub)).alias("w"),
        (F.col("c") > 0).alias("centre"))


def weighted_cover(values: DataFrame, zones: DataFrame, grid: Grid, sub: int = 4) -> DataFrame:
    """``values`` pixels joined to the zones covering them, with coverage ``w`` and ``centre``."""
    return assign_zones(values, coverage_spans(zones, grid, sub), carry=("w", "centre"))


def zonal_stats_weighted(raster: DataFrame, zones: DataFrame, grid: Grid,
                         value: str = "value", sub: int = 4,
                         std_name: str = "stdDev") -> DataFrame:
    """Zone statistics where sum and mean weight edge pixels by covered share.

    sum = sum(w * v), mean = sum / sum(w); min, max, count and population
    std use pixels whose centre is inside.  NULL and NaN values are ignored.
    """
    v = F.col(value)
    r = raster.select("px", "py", F.when(v.isNotNull() & ~F.isnan(v), v).alias("value")).where(
        F.col("value").isNotNull()
    )
    j = weighted_cover(r, zones, grid, sub)
    cv = F.when(F.col("centre"), F.col("value"))
    per_zone = j.groupBy("zone_id").agg(
        F.sum(F.col("w") * F.col("value")).alias("sum"),
        F.sum(F.when(F.col("w") > 0, F.col("w"))).alias("_sw"),
        F.min(cv).alias("min"), F.max(cv).alias("max"),
        F.stddev_pop(cv).alias(std_name), F.count(cv).alias("count"),
    ).withColumn("mean", F.try_divide(F.col("sum"), F.col("_sw")))
    ids = zones.select("zone_id").distinct()
    out = ids.join(per_zone, "zone_id", "left").select(
        "zone_id", "mean", "sum", "min", "max", std_name,
        F.coalesce("count", F.lit(0).cast("long")).alias("count"),
    )
    return out


def finalize_stats(stats: DataFrame, cols=STATS, digits: int = 4) -> DataFrame:
    """Missing statistics become 0; all become doubles rounded to ``digits``."""
    return stats.withColumns(
        {c: F.round(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), digits) for c in cols}
    )
