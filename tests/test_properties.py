"""Properties checked against brute-force versions on generated inputs."""

import math
import random

from pyspark.sql import functions as F

from terrabrick.grid import Grid
from terrabrick.operators import drainage as dr
from terrabrick.operators import zones as zn
from terrabrick.operators.classify import split_train_test

GEOM = "zone_id long, geom array<array<array<array<double>>>>"


def _ray(x, y, rings):
    inside = False
    for ring in rings:
        n = len(ring)
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                inside = not inside
    return inside


def _star(rng, cx, cy, r, k):
    pts = []
    for i in range(k):
        a = 2 * math.pi * i / k
        rr = r * rng.uniform(0.4, 1.0)
        pts.append([cx + rr * math.cos(a), cy + rr * math.sin(a)])
    return pts + [pts[0]]


def test_spans_match_ray_cast(spark):
    rng = random.Random(3)
    grid = Grid(0.03, 0.07, 0.25, -0.25, 48, 48)
    zones = []
    for z in range(6):
        cx, cy = rng.uniform(2, 10), rng.uniform(-10, -2)
        outer = _star(rng, cx, cy, rng.uniform(1, 3), rng.randint(5, 30))
        hole = _star(rng, cx, cy, 0.3, 6)[::-1]
        parts = [[outer, hole]]
        if z % 2:
            parts.append([_star(rng, cx + 4, cy, 0.8, 7)])
        zones.append((z, parts))
    zdf = spark.createDataFrame(zones, GEOM)
    got = {(r["zone_id"], r["px"], r["py"])
           for r in zn.spans_to_pixels(zn.zone_spans(zdf, grid)).collect()}
    want = set()
    for z, parts in zones:
        for px in range(grid.width):
            for py in range(grid.height):
                x = grid.x0 + (px + 0.5) * grid.dx
                y = grid.y0 + (py + 0.5) * grid.dy
                if any(_ray(x, y, p) for p in parts):
                    want.add((z, px, py))
    assert got == want


def test_clip_twice_changes_nothing(spark):
    grid = Grid(0.0, 0.0, 1.0, 1.0, 20, 20)
    zdf = spark.createDataFrame([(1, [[[[1.2, 1.1], [15.3, 2.2], [9.7, 17.9], [1.2, 1.1]]]])], GEOM)
    spans = zn.region_spans(zdf, grid)
    px = spark.range(400).select((F.col("id") % 20).alias("px"), (F.col("id") / 20).cast("long").alias("py"))
    once = zn.clip(px, spans)
    twice = zn.clip(once, spans)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_accumulation_matches_walk(spark):
    rng = random.Random(11)
    n = 14
    rows = [(x, y, float(3 * y + 2 * abs(x - n // 2)) + rng.random()) for x in range(n) for y in range(n)]
    cells = spark.createDataFrame(rows, "px long, py long, value double")
    d = {(r[0], r[1]): (r[2], r[3]) for r in dr.flow_directions(cells).collect()}
    want = {}
    for x, y, _ in rows:
        c = (x, y)
        while c is not None:
            want[c] = want.get(c, 0) + 1
            c = d.get(c)
    got = {(r["px"], r["py"]): r["accumulation"] for r in dr.flow_accumulation(cells, spark.createDataFrame(
        [(a, b, c, e) for (a, b), (c, e) in d.items()], "src_px long, src_py long, dst_px long, dst_py long")).collect()}
    assert got == {k: float(v) for k, v in want.items()}


def test_split_independent_of_partitioning(spark):
    a = split_train_test(spark.range(500).withColumnRenamed("id", "point_id").repartition(7))
    b = split_train_test(spark.range(500).withColumnRenamed("id", "point_id").coalesce(1))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("train").count() / 500
    assert 0.5 < share < 0.7


def test_skew_safe_join_equals_plain_join(spark):
    from terrabrick.operators.sizing import skew_safe_join

    # A third of the rows share key 0.
    many = spark.range(3000).select((F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))).alias("k"),
                                    F.col("id").alias("v"))
    one = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    got = skew_safe_join(many, one, "k", "left", hot_share=0.1, min_hot_rows=10)
    want = many.join(one, "k", "left")
    assert sorted(got.select("k", "v", "w").collect()) == sorted(want.select("k", "v", "w").collect())


def test_coverage_pieces_match_sample_points(spark):
    from terrabrick.operators.zonal import weighted_cover

    rng = random.Random(9)
    grid = Grid(0.03, 0.07, 0.5, -0.5, 26, 26)
    zones = []
    for z in range(4):
        cx, cy = rng.uniform(3, 9), rng.uniform(-9, -3)
        parts = [[_star(rng, cx, cy, rng.uniform(1.5, 3), rng.randint(5, 20)),
                  _star(rng, cx, cy, 0.6, 6)[::-1]]]
        if z % 2:
            parts.append([_star(rng, cx + 3.5, cy, 0.7, 7)])
        zones.append((z, parts))
    zdf = spark.createDataFrame(zones, GEOM)
    px = spark.range(grid.width * grid.height).select(
        (F.col("id") % grid.width).alias("px"), (F.col("id") / grid.width).cast("long").alias("py"))
    got = {(r["zone_id"], r["px"], r["py"]): (r["w"], r["centre"])
           for r in weighted_cover(px, zdf, grid).collect()}
    want = {}
    offsets = [(k + 0.5) / 4 for k in range(4)]
    for z, parts in zones:
        for x in range(grid.width):
            for y in range(grid.height):
                inside = lambda fx, fy: any(_ray(grid.x0 + fx * grid.dx, grid.y0 + fy * grid.dy, p)
                                            for p in parts)
                n = sum(inside(x + ox, y + oy) for ox in offsets for oy in offsets)
                c = inside(x + 0.5, y + 0.5)
                if n or c:
                    want[(z, x, y)] = (n / 16, c)
    assert got == want
