"""Shared inputs of the jobs: tables, grids and regions of a workspace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import name_key
from ..grid import Grid, layer_grid
from ..operators.pixels import clean_bands, pixels_of_scenes
from ..operators.scenes import select_scenes
from ..operators.sizing import broadcast_if_small, materialize
from ..sources.tables import read_table, table_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# Grids read from a workspace's catalogue, per session, workspace, layer and band, and the time
# the catalogue changed.  It is a small manifest, so one read per layer serves every job of a session.
_GRIDS: dict[tuple, Grid] = {}


def grid_of(spark: SparkSession, root: str, layer_id: str, band: str | None = None) -> Grid:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, "layer_catalog"))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    key = (spark.sparkContext.applicationId, root, layer_id, band, files.getFileStatus(path).getModificationTime())
    if key not in _GRIDS:
        _GRIDS[key] = layer_grid(table(spark, root, "layer_catalog"), layer_id, band)
    return _GRIDS[key]


def base(spark: SparkSession, root: str) -> Grid:
    from ..grid import BASE_LAYER_ID

    return grid_of(spark, root, BASE_LAYER_ID)


def first_iso3(zones: DataFrame) -> str:
    """The first country code in sort order."""
    return zones.agg(F.min("iso3")).first()[0]


def region_zones(zones: DataFrame, iso3: str | None) -> DataFrame:
    """Zones of one country (all zones when ``iso3`` is None), geometry present."""
    z = zones.where(F.col("geom").isNotNull())
    return z if iso3 is None else z.where(F.col("iso3") == iso3)


def dates(start, end) -> tuple[dt.date, dt.date]:
    s = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    e = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    return s, e


def ts_bounds(start, end) -> tuple[dt.datetime, dt.datetime]:
    """Literal timestamp bounds, so filters on timestamp columns stay pushable."""
    s, e = dates(start, end)
    return dt.datetime(s.year, s.month, s.day), dt.datetime(e.year, e.month, e.day)


def selected_pixels(spark: SparkSession, root: str, collection: str | None = "optical_l2a",
                    start="2023-01-01", end="2024-01-01", max_cloud: float | None = 30.0,
                    scenes: DataFrame | None = None) -> DataFrame:
    """Cleaned pixel rows of the selected scenes (not yet de-duplicated)."""
    if scenes is None:
        s, e = ts_bounds(start, end)
        scenes = select_scenes(table(spark, root, "scene_catalog"), collection, s, e, max_cloud)
    px = pixels_of_scenes(table(spark, root, "band_pixels"), scenes)
    return clean_bands(px)


def with_name_key(df: DataFrame, name: str, key: str) -> DataFrame:
    """``df`` with the normalised key of column ``name``; each distinct name is normalised once."""
    names = df.select(F.col(name).alias("_name")).where("_name IS NOT NULL").distinct()
    keys = broadcast_if_small(materialize(names.select("_name", name_key("_name").alias(key))))
    return df.join(keys, F.col(name) == F.col("_name"), "left").drop("_name")
