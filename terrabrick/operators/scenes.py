"""Scene catalogue selection: collection, dates, cloud cover and footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import in_range
from ..functions.names import trimmed_lower


def unique_scenes(catalog: DataFrame) -> DataFrame:
    """One row per scene_id (repeated catalogue rows are copies)."""
    return catalog.dropDuplicates(["scene_id"])


def filter_collection(catalog: DataFrame, collection: str) -> DataFrame:
    """Scenes of one collection, compared trimmed and without case."""
    return catalog.where(trimmed_lower("collection") == collection.strip().lower())


def filter_cloud(catalog: DataFrame, max_pct: float) -> DataFrame:
    """Scenes strictly under ``max_pct`` cloud cover; NULL cover is dropped."""
    return catalog.where(F.col("cloud_pct") < F.lit(float(max_pct)))


def filter_date(df: DataFrame, start, end, col: str = "acquired") -> DataFrame:
    """Half-open date range [start, end)."""
    return df.where(in_range(col, start, end))


def select_scenes(catalog: DataFrame, collection: str | None = "optical_l2a",
                  start=None, end=None, max_cloud: float | None = 30.0) -> DataFrame:
    """Scenes of a collection, in [start, end), strictly under ``max_cloud``.

    Repeated catalogue rows are copies, so the filters run before the
    de-duplication and reach the Parquet scan.
    """
    out = catalog
    if collection is not None:
        out = filter_collection(out, collection)
    if start is not None and end is not None:
        out = filter_date(out, start, end)
    if max_cloud is not None:
        out = filter_cloud(out, max_cloud)
    return unique_scenes(out)


def footprint_contains(lon: float, lat: float, col: str = "footprint"):
    """Footprint rectangle holds the point, edges included; NULL holds nothing."""
    return (
        (F.col(f"{col}.xmin") <= F.lit(lon)) & (F.col(f"{col}.xmax") >= F.lit(lon))
        & (F.col(f"{col}.ymin") <= F.lit(lat)) & (F.col(f"{col}.ymax") >= F.lit(lat))
    )
