"""Overview pyramids: a stored raster with its means at every zoom level.

A cell of level L covers 2**L x 2**L pixels.  Each level is summed up from the
stored one below it, which has a quarter of its cells, so all levels together
cost a third of a pass over the raster.  Levels carry sums and counts, not
means: a cell's mean is then that of its pixels, however unevenly they lie.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..grid import Grid
from .files import TILE


def build_overviews(raster: DataFrame, grid: Grid, path: str, bands: Sequence[str], levels: int = 8,
                    keys: Sequence[str] = ()) -> None:
    """Store ``raster`` (one row for each px and py) and its overviews up to ``levels`` under ``path``.

    Columns in ``keys`` tell several rasters apart, such as the scenes of a
    stack.  NULL and NaN values do not count for their band.
    """
    spark = raster.sparkSession
    sums = [c for b in bands for c in (f"{b}_sum", f"{b}_count")]
    known = [F.nanvl(F.col(b).cast("double"), F.lit(None)) for b in bands]
    table = raster.select(*keys, "px", "py", F.lit(1).cast("bigint").alias("n"), *[
        c for b, v in zip(bands, known)
        for c in (F.coalesce(v, F.lit(0.0)).alias(f"{b}_sum"), v.isNotNull().cast("bigint").alias(f"{b}_count"))])
    for level in range(levels + 1):
        if level:
            half = [F.floor(F.col(c) / 2).cast("bigint").alias(c) for c in ("px", "py")]
            table = below.groupBy(*keys, *half).agg(*[F.sum(c).alias(c) for c in ("n", *sums)])
        # Clustered by tile, so that readers of a window skip most row groups.
        tile = [F.floor(F.col(c) / TILE) for c in ("py", "px")]
        (table.repartitionByRange(*tile, *keys).sortWithinPartitions(*tile, *keys, "py", "px")
         .write.parquet(f"{path}/level={level}"))
        below = spark.read.schema(table.schema).parquet(f"{path}/level={level}")
    meta = {"grid": [grid.x0, grid.y0, grid.dx, grid.dy, grid.width, grid.height, grid.crs], "bands": list(bands),
            "keys": list(keys), "levels": levels}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(f"{path}/_meta")


def _meta(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(f"{path}/_meta").first()[0])


def _mean(band: str) -> Column:
    return F.try_divide(f"{band}_sum", f"{band}_count").alias(band)


def read_levels(spark: SparkSession, path: str, levels: Sequence[int] | None = None, sums: bool = False) -> DataFrame:
    """level, the keys, px and py in cells of that level, n (pixels) and the mean of each band.

    With ``sums`` there are the sum and count of each band instead.
    """
    meta = _meta(spark, path)
    levels = range(1, meta["levels"] + 1) if levels is None else levels
    stored = spark.read.option("basePath", path).parquet(*[f"{path}/level={k}" for k in levels])
    values = [c for b in meta["bands"] for c in ([f"{b}_sum", f"{b}_count"] if sums else [_mean(b)])]
    return stored.select(F.col("level").cast("int").alias("level"), *meta["keys"], "px", "py", "n", *values)


def read_at_scale(spark: SparkSession, path: str, scale_m: float, sums: bool = False) -> tuple[DataFrame, Grid]:
    """The coarsest level whose cells are not wider than ``scale_m`` metres, and its grid."""
    meta = _meta(spark, path)
    grid = Grid(*meta["grid"])
    width = grid.pixel_size_m() if grid.crs == "EPSG:4326" else abs(grid.dx)
    level = min(max(math.floor(math.log2(scale_m / width) + 1e-9), 0), meta["levels"])
    return read_levels(spark, path, [level], sums).drop("level"), grid.scaled(2**level)
