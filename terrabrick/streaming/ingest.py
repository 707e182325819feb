"""Streaming pixel ingest and an incrementally maintained median composite.

Both jobs read a folder of Parquet files as a stream.  Progress lives in a
checkpoint folder, so a stopped job resumes from its last committed batch.
The pixel table merges each micro-batch by key; the composite writes it into
its own ``batch=<id>`` folder with overwrite.  Either way a replayed batch
changes nothing.  No watermark is set, so late rows (acquired long before they
arrive) are never dropped, and repeated rows count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import BANDS, valid_reflectance
from ..operators import composite as comp
from ..operators.pixels import PIXEL_KEY
from ..operators.scenes import unique_scenes
from ..operators.sizing import broadcast_if_small, materialize
from ..sources.keyed import KeyedTable
from ..sources.tables import SCHEMAS, _fields

TILE = 256

# Stored stack rows (batch, tile_y and tile_x are partition columns of the folders).
_STACK = _fields("scene_id BIGINT, px BIGINT, py BIGINT, B2 DOUBLE, B3 DOUBLE, B4 DOUBLE, "
                 "B8 DOUBLE, B12 DOUBLE, batch BIGINT, tile_y BIGINT, tile_x BIGINT")
_BATCH_STACK = _fields("scene_id BIGINT, px BIGINT, py BIGINT, B2 DOUBLE, B3 DOUBLE, B4 DOUBLE, "
                       "B8 DOUBLE, B12 DOUBLE, tile_y BIGINT, tile_x BIGINT")
_GENERATIONS = _fields("px BIGINT, py BIGINT, B2 DOUBLE, B3 DOUBLE, B4 DOUBLE, B8 DOUBLE, "
                       "B12 DOUBLE, n_scenes BIGINT, generation BIGINT, batch BIGINT")


def _stream(spark: SparkSession, source: str, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["band_pixels"])
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


PIXELS = _fields("scene_id BIGINT, acquired TIMESTAMP_NTZ, px BIGINT, py BIGINT, B2 DOUBLE, B3 DOUBLE, B4 DOUBLE, "
                 "B8 DOUBLE, B12 DOUBLE, ingested_at TIMESTAMP_NTZ")


def pixel_store(spark: SparkSession, out: str) -> KeyedTable:
    """The stored clean pixels, in buckets by scene and tile, of which a batch touches few."""
    return KeyedTable(spark, out, PIXELS, PIXEL_KEY, lambda rows: rows.dropDuplicates(list(PIXEL_KEY)),
                      bucket_by=("scene_id", f"floor(px / {4 * TILE})", f"floor(py / {4 * TILE})"))


def run_pixel_ingest(spark: SparkSession, source: str, catalog: DataFrame, out: str,
                     checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Consume every file in ``source`` into the clean pixel table at ``out``.

    Runs with an ``availableNow`` trigger: it processes what has arrived,
    in batches of ``files_per_batch`` files, and stops.  Rerunning after a
    stop resumes from the checkpoint; a batch that is merged twice changes
    nothing.  Returns the current table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        pixel_store(spark, out).upsert(batch.withColumns({c: valid_reflectance(c) for c in BANDS}))

    q = (_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_pixel_table(spark, out, catalog)


def read_pixel_table(spark: SparkSession, out: str, catalog: DataFrame) -> DataFrame:
    """The ingested table, one row per (scene_id, px, py); ``orphan`` if the catalogue lacks the scene by now."""
    ids = unique_scenes(catalog).select("scene_id", F.lit(False).alias("orphan"))
    return (pixel_store(spark, out).read().join(broadcast_if_small(ids), "scene_id", "left")
            .select("scene_id", "acquired", "px", "py", *BANDS, "ingested_at",
                    F.coalesce("orphan", F.lit(True)).alias("orphan")))


def run_incremental_composite(spark: SparkSession, source: str, scenes: DataFrame, out: str,
                              checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Keep a per-pixel median composite current as pixel rows stream in.

    Each batch appends its rows of the selected scenes to a stack table
    partitioned by batch and tile, then recomputes the median only for the
    pixels the batch touched, reading only the stack tiles it touched, and
    writes those pixels as a new generation.  Reading takes each pixel's
    latest generation.  Returns the current composite.
    """
    # The selected scenes are fixed for the run: stored once, broadcast only when few.
    ids = broadcast_if_small(materialize(unique_scenes(scenes).select("scene_id")))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.join(ids, "scene_id", "left_semi")
                .dropDuplicates(list(PIXEL_KEY))
                .select(*PIXEL_KEY, *[valid_reflectance(b).alias(b) for b in BANDS])
                .withColumn("tile_y", F.floor(F.col("py") / TILE).cast("long"))
                .withColumn("tile_x", F.floor(F.col("px") / TILE).cast("long")))
        (rows.write.mode("overwrite").partitionBy("tile_y", "tile_x")
             .parquet(f"{out}/stack/batch={batch_id}"))
        touched = spark.read.schema(_BATCH_STACK).parquet(f"{out}/stack/batch={batch_id}").select(
            "tile_y", "tile_x", "px", "py").distinct()
        tiles = touched.select("tile_y", "tile_x").distinct()
        # Tiles are partition columns, so a broadcast tile list prunes the stack scan
        # (dynamic partition pruning); a batch touching very many tiles joins by shuffle.
        stack = (spark.read.schema(_STACK).parquet(f"{out}/stack").where(F.col("batch") <= batch_id)
                 .join(broadcast_if_small(tiles), ["tile_y", "tile_x"], "left_semi"))
        affected = stack.join(touched, ["tile_y", "tile_x", "px", "py"], "left_semi")
        med = comp.median_composite(comp.stack_by_pixel(affected.drop("batch", "tile_x", "tile_y")))
        med.withColumn("generation", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/composite/batch={batch_id}")

    q = (_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return read_composite(spark, out)


def read_composite(spark: SparkSession, out: str) -> DataFrame:
    """Current composite: each pixel's row from the latest batch that rewrote it."""
    gens = spark.read.schema(_GENERATIONS).parquet(f"{out}/composite").drop("batch")
    cols = [*BANDS, "n_scenes"]
    latest = gens.groupBy("px", "py").agg(
        F.max_by(F.struct(*cols), "generation").alias("r"))
    return latest.select("px", "py", "r.*")
