"""Streaming ingest: restart resumes without loss or doubling; late rows are kept."""

import datetime as dt

from pyspark.sql import functions as F

from terrabrick.plans.scenes import clean_pixel_table
from terrabrick.streaming import ingest


def _rows(spark, ids):
    # A repeated key is an exact copy; ids from 35 arrive a year after acquisition.
    return spark.createDataFrame(
        [(i % 3, dt.datetime(2021, 1, 1), i, 0, 100.0, 200.0, 300.0, float(i), 5.0,
          dt.datetime(2021 + (i >= 35), 1, 2 + i // 10)) for i in ids],
        "scene_id long, acquired timestamp_ntz, px long, py long, B2 double, B3 double, "
        "B4 double, B8 double, B12 double, ingested_at timestamp_ntz")


def test_restart_and_repeats(spark, scratch):
    cat = spark.createDataFrame([(0, "optical_l2a", 5.0), (1, "optical_l2a", 5.0)],
                                "scene_id long, collection string, cloud_pct double")
    src = f"{scratch}/landing"
    _rows(spark, range(0, 20)).coalesce(1).write.mode("append").parquet(src)
    _rows(spark, range(10, 30)).coalesce(1).write.mode("append").parquet(src)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = ingest.run_pixel_ingest(spark, src, cat, out, ck)
    assert first.count() == 30
    # More files arrive, including repeats and a late row; the job restarts from its checkpoint.
    _rows(spark, range(25, 40)).coalesce(1).write.mode("append").parquet(src)
    again = ingest.run_pixel_ingest(spark, src, cat, out, ck)
    assert again.count() == 40
    assert again.groupBy("scene_id", "px", "py").count().where("count > 1").count() == 0
    orphans = again.where(F.col("orphan")).select("scene_id").distinct().collect()
    assert [r[0] for r in orphans] == [2]
    batch = clean_pixel_table(spark.read.parquet(src), cat).drop("collection", "cloud_pct")
    assert sorted(again.collect()) == sorted(batch.select(*again.columns).collect())


def test_incremental_composite_equals_batch(spark, scratch):
    from terrabrick.operators import composite as comp
    from terrabrick.operators.pixels import clean_bands

    scenes = spark.createDataFrame([(0,), (1,), (2,)], "scene_id long")
    src = f"{scratch}/landing"
    _rows(spark, range(0, 12)).coalesce(1).write.mode("append").parquet(src)
    _rows(spark, range(6, 18)).coalesce(1).write.mode("append").parquet(src)
    got = ingest.run_incremental_composite(spark, src, scenes, f"{scratch}/o", f"{scratch}/ck")
    want = comp.median_composite(comp.stack_by_pixel(clean_bands(spark.read.parquet(src))))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
