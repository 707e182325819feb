"""Classification quality on held-out points, and agreement of the two accuracy routes."""

from pyspark.sql import functions as F

from terrabrick.functions.bands import BANDS
from terrabrick.operators import classify as cl
from terrabrick.plans import classification as cp
from terrabrick.plans.common import base


def test_land_cover_accuracy_on_held_out_points(spark, sf01):
    pred = cp.land_cover_map(spark, sf01, out=False)
    pts = cp.merge_training_sets(spark, sf01, out=False)
    pts = cl.split_train_test(pts).where(~F.col("train"))
    g = base(spark, sf01)
    pts = pts.select("label", g.col_of("x").alias("px"), g.row_of("y").alias("py"))
    j = pts.join(pred, ["px", "py"])
    n = j.count()
    assert n > 0
    assert j.where(F.col("label") == F.col("classification")).count() / n >= 0.8
    assert pred.where(~F.col("classification").between(0, 3)).count() == 0


def test_assess_accuracy_routes_agree(spark, sf01):
    m = cp.assess_accuracy(spark, sf01)
    img = sorted((r["actual"], r["predicted"], r["n"]) for r in m.where("route = 'image'").collect())
    tab = sorted((r["actual"], r["predicted"], r["n"]) for r in m.where("route = 'table'").collect())
    assert img == tab and img
    total = sum(n for _, _, n in img)
    assert sum(n for a, p, n in img if a == p) / total >= 0.8


def test_urban_change_without_scenes_stores_an_area_of_zero(spark, sf01, scratch):
    assert cp.urban_change(spark, sf01, out=f"{scratch}/change").count() == 0
    assert [r.changed_ha for r in spark.read.parquet(f"{scratch}/change/changed_area").collect()] == [0.0]


def test_urban_change_held_out(spark, sf01):
    pred = cp.urban_change(spark, sf01, ("2019-01-01", "2019-02-01"), ("2021-01-01", "2021-02-01"), out=False)
    assert pred.count() > 0
    assert set(r[0] for r in pred.select("change").distinct().collect()) <= {0, 1}
    assert BANDS
