"""Outlines of units: the same pixels as their zones, without inner borders or filled holes."""

import pytest
from pyspark.sql import functions as F

from terrabrick.grid import Grid
from terrabrick.operators.classify import balanced_sample
from terrabrick.operators.zones import spans_of_labels, spans_to_pixels, zone_spans
from terrabrick.plans.common import base, table

SCHEMA = "zone_id long, unit string, geom array<array<array<array<double>>>>"


def box(x, y, w=1.0, h=1.0, clockwise=False):
    ring = [[x, y], [x + w, y], [x + w, y + h], [x, y + h], [x, y]]
    return ring[::-1] if clockwise else ring


def rows(spark, zones):
    return spark.createDataFrame([(i, u, [[[[float(a), float(b)] for a, b in r] for r in p] for p in g] if g else None)
                                  for i, (u, g) in enumerate(zones)], SCHEMA)


def test_labels_of_overlapping_polygons(spark):
    grid = Grid(0.0, 10.0, 1.0, -1.0, 10, 10)
    df = rows(spark, [("1", [[box(0, 0, 3, 3)]]), ("1", [[box(1, 1, 3, 3)]]), ("2", [[box(2, 2, 1, 1)]])])
    spans = spans_of_labels(df.select(F.col("zone_id").alias("polygon_id"), F.col("unit").cast("int").alias("label"), "geom"), grid)
    found = spans_to_pixels(spans).collect()
    assert len(found) == len(set(found)) == (9 + 9 - 4) + 1


def test_balanced_draw_depends_on_seed_and_rows_only(spark):
    df = spark.range(3000).selectExpr("id AS px", "id % 7 AS py", "IF(id < 2950, 0, 1) AS label")
    draw = lambda d, seed: {tuple(r) for r in balanced_sample(d, "label", ["px", "py"], 100, seed).collect()}
    first = draw(df, 1)
    assert first == draw(df.repartition(13).orderBy(F.desc("px")), 1) != draw(df, 2)
    assert sum(r[2] == 0 for r in first) == 100 and sum(r[2] == 1 for r in first) == 50
    assert 1100 < sum(r[0] for r in first if r[2] == 0) / 100 < 1850
