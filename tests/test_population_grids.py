"""Population on a metric grid and in overviews: shares by area, kept totals, means of pixels."""

import random

import pytest
from pyspark.sql import functions as F

from terrabrick.functions.bands import valid_reflectance
from terrabrick.grid import Grid
from terrabrick.operators import warp
from terrabrick.operators import zones as zn
from terrabrick.plans import composites, population
from terrabrick.plans.common import base, first_iso3, region_zones, table
from terrabrick.sources.overviews import read_at_scale


def cut(polygon, inside, cross):
    made = []
    for a, b in zip(polygon, polygon[1:] + polygon[:1]):
        if inside(a):
            made.append(a)
        if inside(a) != inside(b):
            made.append(cross(a, b))
    return made


def overlap(polygon, x, y):
    """Area of a polygon in the unit square at (x, y), by cutting it along each side."""
    for axis, at, keep in ((0, x, 1), (0, x + 1, -1), (1, y, 1), (1, y + 1, -1)):
        def cross(a, b):
            t = (at - a[axis]) / (b[axis] - a[axis])
            return tuple(p + t * (q - p) for p, q in zip(a, b))

        polygon = cut(polygon, lambda p: keep * (p[axis] - at) >= 0, cross)
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(polygon, polygon[1:] + polygon[:1]))) / 2


@pytest.mark.parametrize("size", [90.0, 1000.0, 333.3])
def test_shares_equal_cut_polygons(spark, size):
    r = random.Random(size)
    src = Grid(34.0, 0.01, 1 / 512, -1 / 512)
    dst = Grid(0.0, 0.0, size, size, crs="EPSG:32636")
    rows = [(px, py, r.random() * 10) for px in range(6) for py in range(12)]  # on both sides of the equator
    cells = spark.createDataFrame([*rows, (9, 9, None), (9, 8, float("nan"))], "px long, py long, value double")
    found = {(q.px, q.py): q.value for q in warp.share(cells, src, dst).collect()}
    assert sum(found.values()) == pytest.approx(sum(v for *_, v in rows), rel=1e-9)
    corners = spark.createDataFrame([(px, py, k, float(px + a), float(py + b)) for px, py, _ in rows for k, (a, b) in enumerate(
        ((0, 0), (1, 0), (1, 1), (0, 1)))], "px long, py long, k int, i double, j double")
    u, v = warp._place(dst, *warp.convert(*warp._at(src, F.col("i"), F.col("j")), src.crs, dst.crs))
    shapes = {}
    for q in corners.select("px", "py", "k", u.alias("u"), v.alias("v")).orderBy("k").collect():
        shapes.setdefault((q.px, q.py), []).append((q.u, q.v))
    want = {}
    for px, py, value in rows:
        shape = shapes[px, py]
        us, vs = zip(*shape)
        x0, y0 = int(min(us)) - 1, int(min(vs)) - 2
        whole = sum(a[0] * b[1] - b[0] * a[1] for a, b in (
            ((p[0] - us[0], p[1] - vs[0]), (q[0] - us[0], q[1] - vs[0])) for p, q in zip(shape, shape[1:] + shape[:1]))) / 2
        for x in range(x0, int(max(us)) + 2):
            for y in range(y0, int(max(vs)) + 2):
                part = overlap(shape, x, y)
                if part > 1e-9:
                    want[x, y] = want.get((x, y), 0) + value * part / abs(whole)
    for k in want.keys() | found.keys():
        assert found.get(k, 0) == pytest.approx(want.get(k, 0), abs=1e-5)


def test_totals_do_not_depend_on_the_cell_size(spark, sf001):
    totals = [population.population_km_grid(spark, sf001, cell_m=m).agg(F.sum("people")).first()[0] for m in (250.0, 1000.0)]
    people = population._pixel_groups(spark, sf001, 2020, ("total",)).agg(F.sum("total")).first()[0]
    assert totals == pytest.approx([people, people], rel=1e-9) and people > 0


def test_overviews_are_means_of_pixels(spark, sf001, scratch):
    found = population.population_overviews(spark, sf001, levels=3, out=scratch)
    pixels = population._pixel_groups(spark, sf001, 2020, population.GROUPS)
    for level in (1, 3):
        cell = [F.floor(F.col(c) / 2**level).alias(n) for c, n in (("px", "cx"), ("py", "cy"))]
        want = pixels.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), *[F.avg(g).alias(g) for g in population.GROUPS])
        a, b = (sorted(map(tuple, d.select("cx", "cy", "n", *population.GROUPS).collect()))
                for d in (found.where(F.col("level") == level), want))
        assert [x[:3] for x in a] == [x[:3] for x in b]
        assert [v for x in a for v in x] == pytest.approx([v for x in b for v in x], rel=1e-9)
    for scale, factor in ((50, 1), (217, 1), (450, 2), (1000, 4), (1e6, 8)):
        raster, grid = read_at_scale(spark, scratch, scale)
        assert grid.dx == base(spark, sf001).dx * factor and raster.columns == ["px", "py", "n", *population.GROUPS]


def test_series_at_a_scale_reads_the_matching_level(spark, sf001, scratch):
    composites.store_scene_overviews(spark, sf001, scratch, ("B8",), levels=3)
    found = {r.scene_id: (r.mean, r.n_pixels) for r in composites.region_series(
        spark, sf001, scale_m=1000, overviews=scratch).collect()}
    zones = table(spark, sf001, "admin_zones")
    coarse = zn.region_spans(region_zones(zones, first_iso3(zones)), base(spark, sf001).scaled(4))
    pixels = table(spark, sf001, "band_pixels").dropDuplicates(["scene_id", "px", "py"]).select(
        "scene_id", valid_reflectance("B8").alias("v"), F.floor(F.col("px") / 4).alias("px"), F.floor(F.col("py") / 4).alias("py"))
    want = zn.clip(pixels, coarse).groupBy("scene_id").agg(F.avg("v").alias("mean"), F.count("v").alias("n")).collect()
    assert len(want) == len(found) > 0
    for r in want:
        assert found[r.scene_id] == (pytest.approx(r["mean"]), r.n)
    whole = {r.scene_id: r.n_pixels for r in composites.region_series(spark, sf001, overviews=scratch).collect()}
    assert whole == {r.scene_id: r.n_pixels for r in composites.region_series(spark, sf001).collect()}
