"""Sources and sinks: write then read back, plus hand-assembled files."""

import json
import os

from pyspark.sql import functions as F
from terrabrick.sources import snapshots
from terrabrick.sources.tables import SCHEMAS


def test_snapshot_versions_and_keyed_append(spark, scratch):
    batch = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert snapshots.read_snapshot(spark, scratch, "t", schema=batch.schema).count() == 0
    snapshots.append_snapshot(batch, scratch, "t")
    snapshots.append_snapshot(batch, scratch, "t")
    assert snapshots.read_snapshot(spark, scratch, "t").count() == 4
    assert snapshots.list_versions(spark, scratch, "t") == [1, 2]
    assert snapshots.read_snapshot(spark, scratch, "t", version=1).count() == 2
    snapshots.append_snapshot(batch, scratch, "k", key=["k"])
    snapshots.append_snapshot(batch, scratch, "k", key=["k"])
    assert snapshots.read_snapshot(spark, scratch, "k").count() == 2


def test_incomplete_version_is_invisible(spark, scratch):
    df = spark.createDataFrame([(1,)], "k long")
    snapshots.write_snapshot(df, scratch, "t")
    os.makedirs(os.path.join(scratch, "t", "version=2"))
    assert snapshots.list_versions(spark, scratch, "t") == [1]


def test_explicit_schemas_cover_tables():
    assert set(SCHEMAS) >= {"band_pixels", "scene_catalog", "admin_zones", "layer_cells"}
    assert SCHEMAS["population_bands"]["F_80"].dataType.typeName() == "float"
    assert F is not None
