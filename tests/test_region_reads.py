"""Region queries read only the files and rows that the region's box or blocks meet."""

import glob
import os
import re

from pyspark.sql import functions as F

from terrabrick.functions.curve import curve_key, key_ranges, region_ranges
from terrabrick.operators.sizing import broadcast_if_small
from terrabrick.operators.zones import clip
from terrabrick.plans.scenes import ingest_band_pixels, read_clean_pixels

BLOCK = 16


def test_curve_keys_follow_the_grid(spark):
    cells = spark.range(64).select((F.col("id") % 8).alias("x"), F.floor(F.col("id") / 8).alias("y"))
    keys = {(r.x, r.y): r.k for r in cells.select("x", "y", curve_key(F.col("x"), F.col("y")).alias("k")).collect()}
    for (x, y), k in keys.items():
        assert k == sum(((x >> i & 1) << 2 * i) + ((y >> i & 1) << 2 * i + 1) for i in range(3))
    far = spark.range(1).select(curve_key(F.lit(2**31 - 1), F.lit(0)).alias("k")).first().k
    assert bin(far).count("1") == 31


def test_ranges_hold_all_keys_and_skip_the_widest_gaps(spark):
    assert key_ranges([]) == []
    assert key_ranges([5, 3, 4, 9, 100, 101]) == [(3, 5), (9, 9), (100, 101)]
    assert key_ranges([5, 3, 4, 9, 100, 101], most=2) == [(3, 9), (100, 101)]
    assert region_ranges(spark.range(0, 4000, 1000), "id", most_keys=2) == [(0, 4095)]


def test_region_read_opens_only_its_files(spark, sf001, scratch):
    whole = ingest_band_pixels(spark, sf001, out=scratch, block=BLOCK)
    region = spark.createDataFrame([(0, y, 3, 3 + y % 5) for y in range(2, 20)],
                                   "zone_id long, py long, px_start long, px_end long")
    want = sorted(clip(whole, region).where("acquired >= '2021-01-01' AND acquired < '2023-01-01'").collect(), key=str)
    assert want
    # Files elsewhere are replaced by text, so that opening one of them would fail.
    kept = {0, 2}  # keys of the blocks (0, 0) and (0, 1)
    spoiled = 0
    for path in glob.glob(f"{scratch}/pixels/month=*/block=*/*.parquet"):
        month, block = re.search(r"month=(\d+)-.*block=(\d+)", path).groups()
        if int(block) not in kept or not 2021 <= int(month) <= 2022:
            with open(path, "w") as f:
                f.write("not a table")
            os.utime(path)
            spoiled += 1
    assert spoiled
    spark.catalog.clearCache()
    found = read_clean_pixels(spark, f"{scratch}/pixels", region, "2021-01-01", "2023-01-01", BLOCK)
    assert sorted(found.collect(), key=str) == want


def test_clip_filters_the_scan_by_the_region_s_box(spark, sf001):
    region = spark.createDataFrame([(0, 4, 3, 9)], "zone_id long, py long, px_start long, px_end long")
    pixels = clip(spark.read.parquet(f"{sf001}/band_pixels.parquet").dropDuplicates(["scene_id", "px", "py"]), region)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = pixels._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    assert "LessThanOrEqual(px,9)" in filters and "GreaterThanOrEqual(py,4)" in filters
    assert clip(pixels, region.limit(0)).count() == 0


def test_broadcasts_are_bounded_by_rows_and_bytes(spark):
    df = spark.range(10).select("id", F.expr("repeat('x', 1000)").alias("text"), F.array("id").alias("ids"))
    hinted = lambda d: "ResolvedHint" in d._jdf.queryExecution().analyzed().toString()
    assert hinted(broadcast_if_small(df)) and hinted(broadcast_if_small(df.limit(0)))
    assert not hinted(broadcast_if_small(df, max_rows=9)) and not hinted(broadcast_if_small(df, max_bytes=9_000))
