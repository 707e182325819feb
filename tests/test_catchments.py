"""Stops along rivers, exact quantiles and block-wise validation on small made-up inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from terrabrick.operators import drainage as dr
from terrabrick.operators.quantiles import exact_quantiles
from terrabrick.plans import classification


def test_each_cell_finds_its_first_stop_and_stops_their_chain(spark):
    draw = random.Random(5)
    # A made-up forest: each cell drains to a random cell with a smaller number.
    down = {i: draw.randrange(max(0, i - 9), i) for i in range(1, 300) if i % 60}
    stops = set(draw.sample(range(300), 25))
    cells = spark.createDataFrame([(i, 0) for i in range(300)], "px long, py long")
    edges = spark.createDataFrame([(a, 0, b, 0) for a, b in down.items()],
                                  "src_px long, src_py long, dst_px long, dst_py long")

    def first_stop(i):
        while i is not None and i not in stops:
            i = down.get(i)
        return i

    got = dr.first_stop_downstream(cells, edges, spark.createDataFrame([(i, 0) for i in stops], "px long, py long"))
    assert {r.px: r.stop.px for r in got.collect()} == {
        i: first_stop(i) for i in range(300) if first_stop(i) is not None}

    below = {s: first_stop(down.get(s)) for s in stops}
    chain = dr.stops_downstream(spark.createDataFrame(list(below.items()), "stop long, below long")).collect()
    want = []
    for s in stops:
        at = s
        while at is not None:
            want.append((s, at))
            at = below[at]
    assert sorted(map(tuple, chain)) == sorted(want)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0] * 40 + [7.0], list(np.random.default_rng(1).normal(size=999))])
def test_exact_quantiles_equal_a_sort(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    shares = [0.0, 1 / 3, 0.5, 2 / 3, 1.0]
    assert exact_quantiles(df, "v", shares, accuracy=100) == pytest.approx(list(np.quantile(values, shares)), abs=1e-12)


def test_blocks_are_held_out_whole(spark, sf01, scratch):
    got = classification.spatial_cross_validation(spark, sf01, folds=3, out=scratch).cache()
    samples = classification.sample_regions(spark, sf01)
    assert got.count() == samples.count() == got.select("point_id").distinct().count()
    assert got.where("predicted = actual").count() > 0.8 * got.count()
    points = classification.merge_training_sets(spark, sf01, out=False)
    block = F.struct(F.floor((F.col("x") - 34) * 32), F.floor((1 - F.col("y")) * 32))
    folds = got.join(points, "point_id").groupBy(block).agg(F.countDistinct("fold").alias("n"))
    assert folds.agg(F.max("n")).first()[0] == 1
    report = spark.read.parquet(f"{scratch}/accuracy")
    assert report.where("fold IS NULL").first().n == got.count()
