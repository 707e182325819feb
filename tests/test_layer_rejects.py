"""Catalogue entries that cannot be aligned are reported and take no valid entry with them."""

import glob
import os

from pyspark.sql import functions as F

from terrabrick.plans import layers, scenes, zonal


def workspace(spark, source, target):
    """A copy of the layer tables with made-up bad entries for ``tree_cover``."""
    catalog = spark.read.parquet(f"{source}/layer_catalog.parquet")
    good = catalog.where("layer_id = 'tree_cover'").limit(1)
    no_method = good.withColumn("resample_method", F.lit(None).cast("string"))
    in_metres = good.withColumn("crs", F.lit("EPSG:2056")).withColumn("year", F.lit(1990))
    catalog.unionByName(no_method).unionByName(in_metres).coalesce(1).write.parquet(f"{target}/layer_catalog.parquet")
    spark.read.parquet(f"{source}/layer_cells.parquet").write.parquet(f"{target}/layer_cells.parquet")
    return target


def test_a_bad_entry_before_a_valid_one_takes_nothing_with_it(spark, sf001, scratch):
    root = workspace(spark, sf001, f"{scratch}/ws")
    _, rejects, names = zonal.catalog_layers(spark, root)
    assert sorted(names) == sorted(zonal.catalog_layers(spark, sf001)[2])
    reasons = [r.reason for r in rejects.where("layer_id = 'tree_cover'").collect()]
    assert any("resampling method None" in r for r in reasons)

    aligned = layers.align_layers(spark, root, f"{scratch}/out")
    assert aligned.where("layer_id = 'tree_cover'").count() > 0
    stored = [r.reason for r in spark.read.parquet(f"{scratch}/out/rejected").where("layer_id = 'tree_cover'").collect()]
    assert any("method None" in r for r in stored) and any("EPSG:2056" in r for r in stored)


def test_a_month_of_pixels_is_written_by_several_tasks(spark, sf001, scratch):
    # Else Spark merges the tasks again, as these rows are few.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = scenes.ingest_band_pixels(spark, sf001, f"{scratch}/split", rows_per_task=200).count()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    blocks = glob.glob(f"{scratch}/split/pixels/month=*/block=*")
    files = [sum(f.endswith(".parquet") for f in os.listdir(b)) for b in blocks]
    assert max(files) > 1
    assert rows == scenes.ingest_band_pixels(spark, sf001, f"{scratch}/whole").count()
