"""Properties over generated inputs: totals kept, planes reproduced, borders shared, flow conserved."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terrabrick.grid import Grid
from terrabrick.operators import drainage as dr
from terrabrick.operators import resample as rs
from terrabrick.operators import zones as zn

# Each example runs Spark jobs, so examples are few and have no deadline.
SLOW = settings(max_examples=6, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SLOW
@given(ratio=st.integers(2, 5), w=st.integers(3, 9), h=st.integers(3, 9),
       shift=st.floats(0.0, 0.9), seed=st.integers(0, 1000))
def test_sum_resampling_keeps_totals(spark, ratio, w, h, shift, seed):
    dst = Grid(10.0, 20.0, 1.0, -1.0, w, h)
    # A fine grid inside the target extent, offset by a fraction of a fine cell.
    fine = 1.0 / ratio
    src = Grid(10.0 + shift * fine, 20.0 - shift * fine, fine, -fine, w * ratio - 1, h * ratio - 1)
    cells = spark.range(src.width * src.height).select(
        (F.col("id") % src.width).alias("px"), (F.col("id") / src.width).cast("long").alias("py"),
        ((F.col("id") * 7919 + seed) % 101).cast("double").alias("value"))
    total = cells.agg(F.sum("value")).first()[0]
    out = rs.resample_sum(cells, src, dst)
    assert out.agg(F.sum("value")).first()[0] == pytest.approx(total)
    assert out.agg(F.sum("n_cells")).first()[0] == src.width * src.height


@SLOW
@given(a=st.floats(-5, 5), b=st.floats(-2, 2), c=st.floats(-2, 2),
       scale=st.sampled_from([0.3, 0.5, 0.7]), off=st.floats(0.0, 1.0))
def test_bilinear_reproduces_a_plane(spark, a, b, c, scale, off):
    src = Grid(0.0, 10.0, 1.0, -1.0, 10, 10)
    dst = Grid(off, 10.0 - off, scale, -scale, int(8 / scale), int(8 / scale))
    cells = spark.range(100).select((F.col("id") % 10).alias("px"), (F.col("id") / 10).cast("long").alias("py"))
    # value = a + b * x + c * y at each source cell centre.
    cells = cells.select("px", "py", (F.lit(a) + F.lit(b) * (F.col("px") + 0.5)
                                      + F.lit(c) * (10.0 - (F.col("py") + 0.5))).alias("value"))
    got = rs.resample_bilinear(cells, src, dst).collect()
    assert got
    for r in got:
        x = dst.x0 + (r["px"] + 0.5) * dst.dx
        y = dst.y0 + (r["py"] + 0.5) * dst.dy
        assert r["value"] == pytest.approx(a + b * x + c * y, abs=1e-9)


@SLOW
@given(cuts=st.lists(st.floats(1.0, 11.0), min_size=1, max_size=4, unique=True),
       tilt=st.floats(-0.8, 0.8))
def test_zones_tiling_a_region_share_each_pixel_once(spark, cuts, tilt):
    # Slanted cuts split a rectangle into strips that share their borders exactly.
    grid = Grid(0.0, 0.0, 0.5, 0.5, 24, 12)
    xs = [0.0] + sorted(cuts) + [12.0]
    zones = []
    for i in range(len(xs) - 1):
        lo, hi = xs[i], xs[i + 1]
        if i == 0:
            lo_b, lo_t = lo, lo
        else:
            lo_b, lo_t = lo - tilt, lo + tilt
        hi_b, hi_t = (hi, hi) if i == len(xs) - 2 else (hi - tilt, hi + tilt)
        ring = [[lo_b, 0.0], [hi_b, 0.0], [hi_t, 6.0], [lo_t, 6.0], [lo_b, 0.0]]
        zones.append((i, [[ring]]))
    zdf = spark.createDataFrame(zones, "zone_id long, geom array<array<array<array<double>>>>")
    px = zn.spans_to_pixels(zn.zone_spans(zdf, grid))
    counts = px.groupBy("px", "py").count()
    assert counts.where("count > 1").count() == 0
    inside = sum(1 for x in range(24) for y in range(12)
                 if 0.0 < (x + 0.5) * 0.5 < 12.0 and 0.0 < (y + 0.5) * 0.5 < 6.0)
    assert counts.count() == inside


@SLOW
@given(seed=st.integers(0, 10_000), tile=st.sampled_from([1, 2, 3, 7, 256]),
       method=st.sampled_from(["mfd", "dinf", "d8"]))
def test_dispersive_accumulation_conserves_flow(spark, seed, tile, method):
    import random

    rng = random.Random(seed)
    n = 9
    z = {(x, y): 1.5 * y + abs(x - 4) + 2 * rng.random() for x in range(n) for y in range(n)
         if rng.random() > 0.08}
    cells = spark.createDataFrame([(x, y, v, 1.0 + (x * y) % 3) for (x, y), v in z.items()],
                                  "px long, py long, value double, runoff double")
    edges = dr.flow_edges(cells, method)
    acc = dr.flow_accumulation_dag(cells, edges, {"q": F.col("runoff")}, tile=tile)
    out = {(r["px"], r["py"]): r["q"] for r in acc.collect()}
    assert set(out) == set(z)
    sources = {(r["src_px"], r["src_py"]) for r in edges.collect()}
    total = sum(1.0 + (x * y) % 3 for x, y in z)
    assert math.isclose(sum(v for c, v in out.items() if c not in sources), total, rel_tol=1e-9)
