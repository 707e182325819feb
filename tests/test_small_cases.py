"""Hand-computed cases with known answers for the building blocks."""

import datetime as dt
import pytest
from pyspark.sql import functions as F

from terrabrick.functions.bands import ndvi, threshold, valid_reflectance
from terrabrick.grid import Grid
from terrabrick.operators import composite as comp
from terrabrick.operators import drainage as dr
from terrabrick.operators import resample as rs
from terrabrick.operators import zonal as zs
from terrabrick.operators import zones as zn
from terrabrick.operators.classify import accuracy
from terrabrick.operators.scenes import select_scenes

UNIT = Grid(0.0, 0.0, 1.0, 1.0, 10, 10)


def test_median_skips_null_and_interpolates(spark):
    px = spark.createDataFrame([(1, 0, 0, 1.0), (2, 0, 0, 4.0), (3, 0, 0, None)],
                               "scene_id long, px long, py long, B8 double")
    r = comp.median_composite(px, bands=("B8",)).first()
    assert r["B8"] == 2.5 and r["n_scenes"] == 3


def test_mosaic_latest_valid_wins(spark):
    px = spark.createDataFrame(
        [(1, dt.datetime(2020, 1, 1), 0, 0, 1.0), (2, dt.datetime(2020, 2, 1), 0, 0, 4.0),
         (3, dt.datetime(2020, 3, 1), 0, 0, None)],
        "scene_id long, acquired timestamp, px long, py long, B8 double")
    assert comp.mosaic_latest(px, bands=("B8",)).first()["B8"] == 4.0


def test_zonal_stats_centre_rule(spark):
    zones = spark.createDataFrame(
        [(1, [[[[0.0, 0.0], [4.0, 0.0], [4.0, 1.0], [0.0, 1.0], [0.0, 0.0]]]]),
         (2, [[[[5.0, 5.0], [6.0, 5.0], [6.0, 6.0], [5.0, 5.0]]]])],
        "zone_id long, geom array<array<array<array<double>>>>")
    r = spark.createDataFrame([(0, 0, 0.0), (1, 0, 2.0), (2, 0, 4.0), (3, 0, None)],
                              "px long, py long, value double")
    st = {x["zone_id"]: x for x in zs.zonal_stats(r, zones, UNIT).collect()}
    assert st[1]["count"] == 3 and st[1]["mean"] == 2.0 and st[1]["min"] == 0.0
    assert st[1]["max"] == 4.0 and st[1]["sum"] == 6.0
    assert st[2]["count"] == 0 and st[2]["mean"] is None
    nz = {x["zone_id"]: x for x in zs.zonal_stats(r, zones, UNIT, nodata=0.0).collect()}
    assert nz[1]["count"] == 2 and nz[1]["mean"] == 3.0 and nz[1]["std"] == 1.0
    fin = {x["zone_id"]: x for x in zs.finalize_stats(zs.zonal_stats(r, zones, UNIT)).collect()}
    assert fin[2]["mean"] == 0.0 and fin[2]["count"] == 0.0


def test_weighted_edge_share(spark):
    # Zone covers pixel 0 fully and the left half of pixel 1.
    zones = spark.createDataFrame([(1, [[[[0.0, 0.0], [1.5, 0.0], [1.5, 1.0], [0.0, 1.0]]]])],
                                  "zone_id long, geom array<array<array<array<double>>>>")
    r = spark.createDataFrame([(0, 0, 10.0), (1, 0, 20.0)], "px long, py long, value double")
    row = zs.zonal_stats_weighted(r, zones, UNIT).first()
    assert row["sum"] == pytest.approx(20.0)
    assert row["mean"] == pytest.approx(13.3333, abs=1e-4)
    assert row["count"] == 1


def test_point_in_polygon_with_hole(spark):
    zones = spark.createDataFrame(
        [(7, [[[[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 4.0], [0.0, 0.0]],
               [[1.0, 1.0], [3.0, 1.0], [3.0, 3.0], [1.0, 3.0], [1.0, 1.0]]]])],
        "zone_id long, geom array<array<array<array<double>>>>")
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 0.0, 2.0), (3, 2.0, 2.0), (4, 5.0, 2.0)],
                                "id long, x double, y double")
    hits = {r["id"] for r in zn.locate_points(pts, zones, "id").collect()}
    assert 1 in hits and 2 in hits and 3 not in hits and 4 not in hits


def test_scene_filters_edges(spark):
    cat = spark.createDataFrame(
        [(1, "optical_l2a", dt.datetime(2023, 5, 1), 30.0),
         (2, " Optical_L2A ", dt.datetime(2023, 5, 1), 29.9),
         (3, "optical_l2a", dt.datetime(2024, 1, 1), 1.0),
         (4, "optical_l2a", dt.datetime(2023, 6, 1), None)],
        "scene_id long, collection string, acquired timestamp, cloud_pct double")
    out = select_scenes(cat, "optical_l2a", dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), 30.0)
    assert [r["scene_id"] for r in out.collect()] == [2]


def test_index_and_threshold(spark):
    df = spark.createDataFrame([(3000.0, 1000.0), (0.0, 0.0), (-1.0, 5.0), (float("nan"), 1.0)],
                               "b8 double, b4 double")
    got = [r[0] for r in df.select(ndvi(valid_reflectance("b8"), valid_reflectance("b4"))).collect()]
    assert got == [0.5, None, None, None]
    t = spark.createDataFrame([(0.2,), (None,)], "v double").select(threshold("v", "gt", 0.2)).collect()
    assert [r[0] for r in t] == [0, None]


def test_bilinear_midpoint(spark):
    src = Grid(0.0, 0.0, 2.0, 2.0)
    dst = Grid(1.0, 1.0, 2.0, 2.0, 1, 1)
    cells = spark.createDataFrame([(0, 0, 0.0), (1, 0, 10.0), (0, 1, 20.0), (1, 1, 30.0)],
                                  "px long, py long, value double")
    assert rs.resample_bilinear(cells, src, dst).first()["value"] == pytest.approx(15.0)


def test_resample_sum_keeps_totals(spark):
    src = Grid(0.0, 0.0, 0.5, 0.5)
    dst = Grid(0.0, 0.0, 1.0, 1.0, 3, 3)
    rows = [(i, j, float(i * 7 + j)) for i in range(6) for j in range(6)]
    cells = spark.createDataFrame(rows, "px long, py long, value double")
    out = rs.resample_sum(cells, src, dst)
    assert out.agg(F.sum("value")).first()[0] == pytest.approx(sum(r[2] for r in rows))
    assert out.count() == 9


def test_accuracy_of_matrix(spark):
    m = spark.createDataFrame([(0, 0, 3), (0, 1, 1), (1, 0, 2), (1, 1, 4)],
                              "actual int, predicted int, n long")
    r = accuracy(m).first()
    assert r["accuracy"] == pytest.approx(0.7) and r["n"] == 10
    pe = (4 * 5 + 6 * 5) / 100
    assert r["kappa"] == pytest.approx((0.7 - pe) / (1 - pe))
    empty = accuracy(m.where("n < 0")).first()
    assert empty["accuracy"] is None


def test_flow_chain_accumulates(spark):
    cells = spark.createDataFrame([(0, 0, 3.0), (0, 1, 2.0), (0, 2, 1.0)], "px long, py long, value double")
    d = dr.flow_directions(cells)
    acc = {(r["px"], r["py"]): r["accumulation"] for r in dr.flow_accumulation(cells, d).collect()}
    assert acc == {(0, 0): 1.0, (0, 1): 2.0, (0, 2): 3.0}


def test_flow_direction_ties_prefer_north(spark):
    cells = spark.createDataFrame([(1, 1, 5.0), (1, 0, 4.0), (2, 1, 4.0), (1, 2, 4.0)],
                                  "px long, py long, value double")
    d = dr.flow_directions(cells).where("src_px = 1 AND src_py = 1").first()
    assert (d["dst_px"], d["dst_py"]) == (1, 0)
