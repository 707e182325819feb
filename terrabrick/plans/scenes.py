"""Scene catalogue and pixel ingest jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import BANDS, valid_reflectance
from ..functions.curve import curve_key, in_ranges
from ..functions.names import trimmed_lower
from ..operators.pixels import unique_pixels, unique_scores
from ..operators.scenes import select_scenes as pick
from ..operators.scenes import unique_scenes
from ..operators.sizing import broadcast_if_small
from ..operators.zones import block_ranges, clip
from ..session import new_run_folder
from .common import table, ts_bounds


def select_scenes(spark: SparkSession, root: str, collection: str = "optical_l2a",
                  start="2023-01-01", end="2024-01-01", max_cloud: float = 30.0,
                  year: int | None = None) -> DataFrame:
    """Scenes of a collection in a half-open range, strictly under a cloud percentage."""
    if year is not None:
        start, end = f"{year}-01-01", f"{year + 1}-01-01"
    s, e = ts_bounds(start, end)
    return pick(table(spark, root, "scene_catalog"), collection, s, e, max_cloud).select(
        "scene_id", "acquired", "cloud_pct")


def clean_pixel_table(px: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct scene pixels with valid bands, joined to their (de-duplicated) scene."""
    cat = unique_scenes(catalog).select(
        "scene_id", trimmed_lower("collection").alias("collection"), "cloud_pct",
        F.lit(False).alias("orphan"))
    p = unique_pixels(px).withColumns({b: valid_reflectance(b) for b in BANDS})
    j = p.join(broadcast_if_small(cat), "scene_id", "left")
    return j.select("scene_id", "acquired", "px", "py", *BANDS, "ingested_at", "collection",
                    "cloud_pct", F.coalesce("orphan", F.lit(True)).alias("orphan"))


def invalid_band_counts(px: DataFrame) -> DataFrame:
    """Per band, how many distinct pixel rows carry an invalid value."""
    p = unique_pixels(px)
    return p.agg(*[F.sum((valid_reflectance(b).isNull()).cast("long")).alias(b) for b in BANDS])


# Side, in pixels, of the square blocks that the stored pixel table is split into.
BLOCK = 1024


def ingest_band_pixels(spark: SparkSession, root: str, out: str | None = None,
                       rows_per_task: int = 5_000_000, block: int = BLOCK) -> DataFrame:
    """Clean, de-duplicated pixel table joined to the scene catalogue.

    Written partitioned by acquisition month and, within it, by blocks of the
    grid in Z-order, so that a reader of one region opens few files.  With
    dynamic partition overwrite a rerun over the same input rewrites the same
    partitions with the same rows.  Invalid band counts are stored beside the
    table.
    """
    px = table(spark, root, "band_pixels")
    t = clean_pixel_table(px, table(spark, root, "scene_catalog"))
    if out is False:
        return t
    folder = out or new_run_folder(spark, "ingest_band_pixels")
    month = F.date_format("acquired", "yyyy-MM")
    # A pixel off the grid to the north or west belongs to the first block of its row or column.
    key = curve_key(*[F.greatest(F.floor(F.col(c) / block), F.lit(0)) for c in ("px", "py")])
    # A block's month goes to as many tasks as its rows need, split by pixel.
    largest = px.groupBy(month, key).count().agg(F.max("count")).first()[0] or 0
    tasks = -(-largest // rows_per_task) or 1
    (t.withColumn("month", month).withColumn("block", key)
      .repartition("month", "block", F.pmod(F.xxhash64("px", "py"), F.lit(tasks))).write.mode("overwrite")
      .option("partitionOverwriteMode", "dynamic").partitionBy("month", "block")
      .parquet(f"{folder}/pixels"))
    invalid_band_counts(px).write.mode("overwrite").parquet(f"{folder}/invalid_counts")
    return read_clean_pixels(spark, f"{folder}/pixels")


# Schema of the stored clean pixel table without its partition columns.
CLEAN_SCHEMA = ("scene_id BIGINT, acquired TIMESTAMP_NTZ, px BIGINT, py BIGINT, B2 DOUBLE, "
                "B3 DOUBLE, B4 DOUBLE, B8 DOUBLE, B12 DOUBLE, ingested_at TIMESTAMP_NTZ, "
                "collection STRING, cloud_pct DOUBLE, orphan BOOLEAN")


def read_clean_pixels(spark: SparkSession, path: str, region: DataFrame | None = None, start=None, end=None,
                      block: int = BLOCK) -> DataFrame:
    """The stored clean pixel table, or its pixels inside ``region`` (spans) and in [start, end).

    Only the files of months and blocks that the region and dates meet are
    opened.  ``block`` is the side that the table was written with.
    """
    from ..sources.tables import _fields

    px = spark.read.schema(_fields(CLEAN_SCHEMA + ", month STRING, block BIGINT")).parquet(path)
    if start is not None:
        s, e = ts_bounds(start, end)
        px = px.where((F.col("month") >= f"{s:%Y-%m}") & (F.col("month") <= f"{e:%Y-%m}")
                      & (F.col("acquired") >= F.lit(s)) & (F.col("acquired") < F.lit(e)))
    if region is not None:
        px = clip(px.where(in_ranges("block", block_ranges(region, block))), region)
    return px.drop("month", "block")


def scene_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per scene: pixels delivered, scored, clear and with a valid B8."""
    px = unique_pixels(table(spark, root, "band_pixels"))
    sc = unique_scores(table(spark, root, "cloud_scores")).withColumn("_scored", F.lit(1))
    j = px.select("scene_id", "px", "py", "B8").join(sc, ["scene_id", "px", "py"], "left")
    per = j.groupBy("scene_id").agg(
        F.count(F.lit(1)).alias("n_pixels"),
        F.count("_scored").alias("n_scored"),
        F.sum((F.col("cs") >= 0.5).cast("long")).alias("n_clear"),
        F.count(valid_reflectance("B8")).alias("n_valid_b8"))
    cat = unique_scenes(table(spark, root, "scene_catalog")).select(
        "scene_id", "cloud_pct", F.lit(True).alias("in_catalog"))
    out = per.join(cat, "scene_id", "full_outer")
    zero = F.lit(0).cast("long")
    return out.select(
        "scene_id", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"), "cloud_pct",
        *[F.coalesce(c, zero).alias(c) for c in ("n_pixels", "n_scored", "n_clear", "n_valid_b8")])


def late_arrival_report(spark: SparkSession, root: str, limit_days: int = 7) -> DataFrame:
    """Per acquisition month: rows, rows ingested later than the limit, and the longest delay."""
    px = unique_pixels(table(spark, root, "band_pixels"))
    delay = F.expr("timestampdiff(MICROSECOND, acquired, ingested_at)")
    day_us = 86400 * 1_000_000
    p = px.select(F.trunc(F.col("acquired").cast("date"), "month").alias("month"),
                  delay.alias("d"))
    return p.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("d") > F.lit(limit_days * day_us)).cast("long")).alias("n_late"),
        F.floor(F.max("d") / F.lit(day_us)).cast("long").alias("max_delay_days"))


def distinct_pixels_approx(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Rows (exact) and distinct pixels (HyperLogLog++) per acquisition month."""
    px = table(spark, root, "band_pixels")
    key = F.col("px") * F.lit(4294967296) + F.col("py")
    return px.groupBy(F.trunc(F.col("acquired").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct(key, rsd).alias("n_pixels"))



def scene_properties(spark: SparkSession, root: str, properties: dict[str, str] | None = None) -> DataFrame:
    """The ``key=value`` tags of each scene as rows, with its year and further ``properties`` set.

    The last of several tags with one key counts, and a set property replaces
    the tag of its key.  A tag without ``=`` is a key without a value.
    """
    scenes = table(spark, root, "scene_catalog").select("scene_id", "acquired", "tags").dropDuplicates(["scene_id"])
    given = F.create_map(*[F.lit(x) for item in (properties or {}).items() for x in item],
                         *([] if "year" in (properties or {}) else [F.lit("year"), F.year("acquired").cast("string")]))
    at = F.instr("tag", "=")
    tags = (scenes.select("scene_id", "acquired", F.posexplode("tags").alias("place", "tag"))
            .where(F.col("tag").isNotNull())
            .select("scene_id", "acquired", F.substring_index("tag", "=", 1).alias("key"),
                    F.struct("place", F.when(at > 0, F.expr("substring(tag, instr(tag, '=') + 1)")).alias("value")).alias("tag"))
            .where(~F.col("key").isin("year", *(properties or {})))
            .groupBy("scene_id", "acquired", "key").agg(F.max("tag").alias("tag"))
            .select("scene_id", "acquired", "key", F.col("tag.value").alias("value")))
    return tags.unionByName(scenes.select("scene_id", "acquired", F.explode(given).alias("key", "value")))
