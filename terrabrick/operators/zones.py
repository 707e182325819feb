"""Zone geometry: polygons rasterised to pixel spans, point in polygon.

A zone's geometry is ``array<array<array<array<double>>>>``: polygons, rings,
vertices, [lon, lat]; the first ring of a polygon is its outer ring and
later rings are holes.  Testing each pixel against each polygon does not
scale to thousands of zones, so polygons are rasterised once by a scanline
pass: every edge is exploded to the pixel rows whose centre line it
crosses, the crossings of a row are sorted and paired (even-odd rule, so
holes fall out), and each pair becomes a span of pixel columns whose
centres lie inside.  The span table grows with the perimeter, not the
area, and pixels meet it through an equi-join on ``(py, tile_x)`` plus a
range test on ``px``.

The centre rule is half-open: the centre ``(px + 0.5, py + 0.5)`` is inside
when a crossing pair ``(a, b)`` has ``a <= px + 0.5 < b``.  Each edge is
oriented by y before its crossing is computed, so two zones that share a
border compute the same crossing and a centre on it goes to exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.curve import curve_key, region_ranges
from ..grid import Grid, d
from .sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, materialize

# Width in pixels of the column tiles that spans are split at for the join.
TILE = 256


def polygon_rings(zones: DataFrame, id_col: str = "zone_id") -> DataFrame:
    """One row per (zone, part, ring) with its vertex array; NULL geometry dropped."""
    return (
        zones.where(F.col("geom").isNotNull())
        .select(F.col(id_col).alias("zone_id"), F.posexplode("geom").alias("part", "poly"))
        .select("zone_id", "part", F.posexplode("poly").alias("ring", "coords"))
        .where(F.size("coords") >= 3)
    )


_EDGES_SQL = (
    "transform(sequence(0, size(coords) - 1), i -> named_struct("
    "'ax', coords[i][0], 'ay', coords[i][1], "
    "'bx', coords[(i + 1) % size(coords)][0], 'by', coords[(i + 1) % size(coords)][1]))"
)


def _edges(rings: DataFrame) -> DataFrame:
    """One row per ring edge (ax, ay) -> (bx, by); open and closed rings both work."""
    return rings.selectExpr("zone_id", "part", "ring", f"explode({_EDGES_SQL}) AS e").selectExpr(
        "zone_id", "part", "ring", "e.*")


def row_crossings(zones: DataFrame, grid: Grid, id_col: str = "zone_id") -> DataFrame:
    """Crossings of polygon edges with pixel-row centre lines, in pixel space.

    Returns (zone_id, part, py, xc): ``xc`` is the pixel-space x where an edge
    crosses the line y = py + 0.5.  Each edge is first oriented by y (then x)
    so that the two zones sharing it compute the same crossing.
    """
    ed = _edges(polygon_rings(zones, id_col))
    X = lambda c: f"(({c} - {d(grid.x0)}) / {d(grid.dx)})"
    Y = lambda c: f"(({c} - {d(grid.y0)}) / {d(grid.dy)})"
    ed = ed.selectExpr("zone_id", "part", f"{X('ax')} AS X1", f"{Y('ay')} AS Y1",
                       f"{X('bx')} AS X2", f"{Y('by')} AS Y2")
    swap = "(Y1 > Y2 OR (Y1 = Y2 AND X1 > X2))"
    ed = ed.selectExpr("zone_id", "part", f"IF({swap}, X2, X1) AS x1", f"IF({swap}, Y2, Y1) AS y1",
                       f"IF({swap}, X1, X2) AS x2", f"IF({swap}, Y1, Y2) AS y2")
    lo = "CAST(CEIL(y1 - 0.5D) AS BIGINT)"
    hi = "CAST(CEIL(y2 - 0.5D) - 1 AS BIGINT)"
    if grid.height is not None:
        lo = f"greatest({lo}, CAST(0 AS BIGINT))"
        hi = f"least({hi}, CAST({int(grid.height) - 1} AS BIGINT))"
    ed = ed.selectExpr("*", f"{lo} AS lo", f"{hi} AS hi").where("y1 < y2 AND lo <= hi")
    rows = ed.selectExpr("zone_id", "part", "x1", "y1", "x2", "y2", "explode(sequence(lo, hi)) AS py")
    return rows.selectExpr(
        "zone_id", "part", "py",
        "x1 + (CAST(py AS DOUBLE) + 0.5D - y1) * (x2 - x1) / (y2 - y1) AS xc")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Union overlapping or touching spans of one zone and row."""
    w = Window.partitionBy("zone_id", "py").orderBy("px_start", "px_end")
    prev_end = F.max("px_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "_new", F.when(prev_end.isNull() | (F.col("px_start") > prev_end + 1), 1).otherwise(0)
    ).withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return flagged.groupBy("zone_id", "py", "_grp").agg(
        F.min("px_start").alias("px_start"), F.max("px_end").alias("px_end")
    ).drop("_grp")


def zone_spans(zones: DataFrame, grid: Grid, id_col: str = "zone_id",
               merge: bool = True) -> DataFrame:
    """Pixel spans (zone_id, py, px_start, px_end) covered by each zone (centre rule).

    Spans of one zone never overlap, so a pixel counts once per zone even
    when the zone has several polygons.
    """
    xs = row_crossings(zones, grid, id_col).groupBy("zone_id", "part", "py").agg(
        F.sort_array(F.collect_list("xc")).alias("xs")
    )
    pairs = xs.where("size(xs) >= 2").selectExpr(
        "zone_id", "py",
        "explode(transform(sequence(0, CAST(size(xs) / 2 AS INT) - 1), "
        "i -> named_struct('a', xs[2 * i], 'b', xs[2 * i + 1]))) AS p")
    start = "CAST(CEIL(p.a - 0.5D) AS BIGINT)"
    end = "CAST(CEIL(p.b - 0.5D) - 1 AS BIGINT)"
    if grid.width is not None:
        start = f"greatest({start}, CAST(0 AS BIGINT))"
        end = f"least({end}, CAST({int(grid.width) - 1} AS BIGINT))"
    spans = pairs.selectExpr("zone_id", "py", f"{start} AS px_start", f"{end} AS px_end").where(
        "px_start <= px_end")
    return _merge_spans(spans) if merge else spans


def spans_of_labels(polygons: DataFrame, grid: Grid) -> DataFrame:
    """Pixel spans under the polygons (polygon_id, label, geom) of each label, as ``zone_id``; they may overlap."""
    labels = polygons.select(F.col("polygon_id").alias("zone_id"), "label")
    return _merge_spans(zone_spans(polygons, grid, "polygon_id").join(labels, "zone_id").select(
        F.col("label").cast("bigint").alias("zone_id"), "py", "px_start", "px_end"))


def region_spans(zones: DataFrame, grid: Grid) -> DataFrame:
    """Spans of the union of all given zones, as one region with zone_id 0."""
    return zone_spans(zones.withColumn("zone_id", F.lit(0).cast("long")), grid)


def tile_spans(spans: DataFrame, tile: int = TILE) -> DataFrame:
    """Split spans at column-tile borders and add ``tile_x`` for the join key."""
    t = F.explode(
        F.sequence(F.floor(F.col("px_start") / tile).cast("long"),
                   F.floor(F.col("px_end") / tile).cast("long"))
    )
    out = spans.select("*", t.alias("tile_x"))
    return out.select(
        *[c for c in spans.columns if c not in ("px_start", "px_end")],
        "tile_x",
        F.greatest("px_start", F.col("tile_x") * tile).alias("px_start"),
        F.least("px_end", F.col("tile_x") * tile + (tile - 1)).alias("px_end"),
    )


def _span_join(pixels: DataFrame, spans: DataFrame, how: str, tile: int,
               carry: tuple[str, ...] = ()) -> DataFrame:
    # Pixels outside the spans' box never match; as a filter the box reaches the file scan.
    tiled = materialize(tile_spans(spans, tile))
    n, *box = tiled.agg(F.count(F.lit(1)), F.min("px_start"), F.max("px_end"), F.min("py"), F.max("py")).first()
    x0, x1, y0, y1 = box if n else (0, -1, 0, -1)
    pixels = pixels.where(F.col("px").between(x0, x1) & F.col("py").between(y0, y1))
    s = (F.broadcast(tiled) if n <= DEFAULT_BROADCAST_ROWS else tiled).select(
        F.col("zone_id").alias("_zone_id"), F.col("py").alias("_s_py"),
        F.col("tile_x").alias("_s_tile"), F.col("px_start").alias("_s0"),
        F.col("px_end").alias("_s1"), *carry,
    )
    p = pixels.withColumn("_tile_x", F.floor(F.col("px") / tile).cast("long"))
    cond = (
        (p["py"] == s["_s_py"]) & (p["_tile_x"] == s["_s_tile"])
        & (p["px"] >= s["_s0"]) & (p["px"] <= s["_s1"])
    )
    return p.join(s, cond, how)


def assign_zones(pixels: DataFrame, spans: DataFrame, tile: int = TILE,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of pixels with zone spans; adds ``zone_id`` and the span columns in ``carry``.

    A pixel inside several zones appears once per zone.
    """
    j = _span_join(pixels, spans, "inner", tile, carry)
    return j.withColumnRenamed("_zone_id", "zone_id").drop(
        "_tile_x", "_s_py", "_s_tile", "_s0", "_s1"
    )


def clip(pixels: DataFrame, spans: DataFrame, tile: int = TILE) -> DataFrame:
    """Pixels whose centre lies inside the spans; each input row at most once."""
    return _span_join(pixels, spans, "left_semi", tile).drop("_tile_x")


def block_ranges(spans: DataFrame, block: int) -> list[tuple[int, int]]:
    """Z-order ranges of the ``block`` x ``block`` squares of pixels that the spans touch."""
    blocks = tile_spans(spans, block).select(curve_key(F.col("tile_x"), F.floor(F.col("py") / block)).alias("key"))
    return region_ranges(blocks, "key")


def spans_to_pixels(spans: DataFrame) -> DataFrame:
    """Explode spans to one row per (zone_id, px, py)."""
    return spans.select(
        "zone_id", F.explode(F.sequence("px_start", "px_end")).alias("px"), "py"
    )


# ---------------------------------------------------------------------------
# Point in polygon


# Edges of a polygon part that one band of it holds on average.
EDGES_A_BAND = 32
# Largest edge table in bytes that is sent whole to every executor.
MAX_EDGE_BYTES = 64 << 20

# The band of height {y} in a part; it never falls as y rises.
_BAND = ("CAST(least(bands - 1, greatest(0, floor(coalesce(try_divide({y} - ymin, ymax - ymin), 0) * bands)))"
         " AS INT)")


def _level(width: str, height: str) -> str:
    """SQL for the least power of two, as its exponent, that a box of this size fits into."""
    return f"CAST(ceil(log2(greatest({width}, {height}, 1e-9D))) AS INT)"


def _cells_at(df: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str) -> DataFrame:
    """One row for each cell (cx, cy) of size 2 ** ``level`` that a box touches: at most four."""
    for name, low, high in (("cx", xmin, xmax), ("cy", ymin, ymax)):
        df = df.selectExpr("*", f"explode(sequence(CAST(floor({low} / power(2D, level)) AS BIGINT), "
                                f"CAST(floor({high} / power(2D, level)) AS BIGINT))) AS {name}")
    return df


def _banded_parts(zones: DataFrame, id_col: str = "zone_id") -> tuple[DataFrame, DataFrame]:
    """Polygon parts with their box, size level and number of bands; and their edges by band.

    A part is cut into horizontal bands.  An edge is listed in each band it
    reaches, so a test at one height reads the edges of one band only.
    """
    edges = _edges(polygon_rings(zones, id_col))
    parts = edges.groupBy("zone_id", "part").agg(
        F.min(F.least("ax", "bx")).alias("xmin"), F.max(F.greatest("ax", "bx")).alias("xmax"),
        F.min(F.least("ay", "by")).alias("ymin"), F.max(F.greatest("ay", "by")).alias("ymax"),
        F.ceil(F.count(F.lit(1)) / EDGES_A_BAND).cast("int").alias("bands"))
    parts = materialize(parts.selectExpr("*", f"{_level('xmax - xmin', 'ymax - ymin')} AS size_level"))
    low, high = _BAND.format(y="least(ay, by)"), _BAND.format(y="greatest(ay, by)")
    listed = edges.join(broadcast_if_small(parts), ["zone_id", "part"]).selectExpr(
        "zone_id", "part", "named_struct('ax', ax, 'ay', ay, 'bx', bx, 'by', by) AS e",
        f"explode(sequence({low}, {high})) AS band")
    listed = materialize(listed.groupBy("zone_id", "part", "band").agg(F.collect_list("e").alias("edges")))
    size = listed.agg(F.sum(F.size("edges") * 40 + 64)).first()[0] or 0
    return parts, F.broadcast(listed) if size <= MAX_EDGE_BYTES else listed


# Even-odd ray cast of point (x, y) against every edge of a polygon part.
_RAY_CAST = (
    "aggregate(edges, false, (acc, e) -> acc != if((e.ay > {y}) != (e.by > {y}), "
    "{x} < (e.bx - e.ax) * ({y} - e.ay) / (e.by - e.ay) + e.ax, false))"
)


def ray_cast(x: str, y: str) -> Column:
    """True when (x, y) is inside the polygon whose ``edges`` column is in scope."""
    return F.expr(_RAY_CAST.format(x=x, y=y))


def _levels(*dfs: DataFrame) -> Column:
    """The size levels that occur, as an array literal; sizes double, so there are few."""
    found = {r[0] for df in dfs for r in df.select("size_level").distinct().collect()}
    return F.array(*[F.lit(x) for x in sorted(found)]).cast("array<int>")


def locate_points(points: DataFrame, zones: DataFrame, point_id: str,
                  x: str = "x", y: str = "y", id_col: str = "zone_id") -> DataFrame:
    """Pairs (point_id, zone_id) for every zone polygon holding a point.

    Each polygon part lies in at most four cells of a grid that fits its own
    size, so one large part among many tiny ones costs no more than they do.
    A point looks up its cell on each of these grids.  Candidates are settled
    exactly by an even-odd ray cast over the edges at the point's height, all
    rings included, so holes are excluded.  Points on a boundary may go
    either way.
    """
    parts, edges = _banded_parts(zones, id_col)
    cells = _cells_at(parts.withColumn("level", F.col("size_level")), "xmin", "ymin", "xmax", "ymax")
    pts = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(point_id).alias("_pid"), F.col(x).alias("_x"), F.col(y).alias("_y"),
        F.explode(_levels(parts)).alias("level"))
    pts = pts.selectExpr("*", "CAST(floor(_x / power(2D, level)) AS BIGINT) AS cx",
                         "CAST(floor(_y / power(2D, level)) AS BIGINT) AS cy")
    cand = pts.join(broadcast_if_small(cells), ["level", "cx", "cy"]).where(
        "_x BETWEEN xmin AND xmax AND _y BETWEEN ymin AND ymax").selectExpr(
        "_pid", "_x", "_y", "zone_id", "part", f"{_BAND.format(y='_y')} AS band")
    inside = cand.join(edges, ["zone_id", "part", "band"]).where(ray_cast("_x", "_y"))
    return inside.select(F.col("_pid").alias(point_id), "zone_id").distinct()


def label_points(points: DataFrame, zones: DataFrame, point_id: str,
                 attrs: list[str], x: str = "x", y: str = "y") -> DataFrame:
    """Each point with the attributes of the lowest zone_id holding it; NULL outside."""
    hits = locate_points(points, zones, point_id, x, y).groupBy(point_id).agg(
        F.min("zone_id").alias("zone_id")
    )
    z = zones.select("zone_id", *attrs)
    labelled = hits.join(broadcast_if_small(z), "zone_id", "left")
    return points.join(labelled, point_id, "left")


# ---------------------------------------------------------------------------
# Rectangles against polygons


def rect_meets_edge(xmin: str, ymin: str, xmax: str, ymax: str) -> Column:
    """True when one of ``edges`` touches the rectangle [xmin, xmax] x [ymin, ymax].

    Their boxes overlap and the rectangle's corners are not all strictly on
    one side of the edge's line.
    """
    side = "((e.bx - e.ax) * ({cy} - e.ay) - (e.by - e.ay) * ({cx} - e.ax))"
    corners = [(xmin, ymin), (xmin, ymax), (xmax, ymin), (xmax, ymax)]
    s = [side.format(cx=cx, cy=cy) for cx, cy in corners]
    all_pos = " and ".join(f"{v} > 0" for v in s)
    all_neg = " and ".join(f"{v} < 0" for v in s)
    edge_hit = (
        f"exists(edges, e -> least(e.ax, e.bx) <= {xmax} and greatest(e.ax, e.bx) >= {xmin} "
        f"and least(e.ay, e.by) <= {ymax} and greatest(e.ay, e.by) >= {ymin} "
        f"and not (({all_pos}) or ({all_neg})))"
    )
    return F.expr(edge_hit)


def rectangles_meeting_zones(rects: DataFrame, rect_id: str, zones: DataFrame,
                             bbox_col: str = "footprint") -> DataFrame:
    """Ids of rectangles that share at least one point with any zone polygon.

    Either an edge touches the rectangle, or the rectangle lies wholly inside
    a polygon and so does its corner.  A rectangle and a part meet on the grid
    that fits the larger of the two, where each lies in at most four cells.
    """
    parts, edges = _banded_parts(zones)
    r = rects.where(F.col(bbox_col).isNotNull()).select(
        F.col(rect_id).alias("_rid"),
        F.col(f"{bbox_col}.xmin").alias("_x0"), F.col(f"{bbox_col}.ymin").alias("_y0"),
        F.col(f"{bbox_col}.xmax").alias("_x1"), F.col(f"{bbox_col}.ymax").alias("_y1"),
    ).where("_x0 <= _x1 AND _y0 <= _y1").selectExpr("*", f"{_level('_x1 - _x0', '_y1 - _y0')} AS size_level")
    levels = _levels(parts, r)

    def at_each_level(df: DataFrame) -> DataFrame:
        return df.select("*", F.explode(levels).alias("level")).where("level >= size_level")

    cells = _cells_at(at_each_level(parts), "xmin", "ymin", "xmax", "ymax").withColumnRenamed(
        "size_level", "part_level")
    cand = _cells_at(at_each_level(r), "_x0", "_y0", "_x1", "_y1").join(
        broadcast_if_small(cells), ["level", "cx", "cy"]).where(
        "level = greatest(size_level, part_level) AND _x0 <= xmax AND _x1 >= xmin AND _y0 <= ymax AND _y1 >= ymin")
    low, high = _BAND.format(y="greatest(_y0, ymin)"), _BAND.format(y="least(_y1, ymax)")
    cand = cand.selectExpr("_rid", "_x0", "_y0", "_x1", "_y1", "zone_id", "part", f"{low} AS lowest",
                           f"explode(sequence({low}, {high})) AS band")
    # The lowest band has every edge at the height of the rectangle's lower corners.
    hit = cand.join(edges, ["zone_id", "part", "band"]).where(
        rect_meets_edge("_x0", "_y0", "_x1", "_y1") | ((F.col("band") == F.col("lowest")) & ray_cast("_x0", "_y0")))
    return hit.select(F.col("_rid").alias(rect_id)).distinct()


def region_bbox(zones: DataFrame) -> DataFrame:
    """One row: number of zones with geometry and the bbox of all their vertices."""
    v = zones.where(F.col("geom").isNotNull()).select(
        "zone_id", F.explode(F.flatten(F.flatten("geom"))).alias("v")
    )
    stats = v.agg(
        F.countDistinct("zone_id").alias("n_zones"),
        F.min(F.col("v")[0]).alias("xmin"), F.min(F.col("v")[1]).alias("ymin"),
        F.max(F.col("v")[0]).alias("xmax"), F.max(F.col("v")[1]).alias("ymax"),
    )
    return stats
