"""Auxiliary layer cells: cleaning, catalogue entries and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.area import METRES_PER_DEGREE
from ..functions.bands import FILL_VALUES, clean_fill

CELL_KEY = ("layer_id", "ts", "px", "py")


def unique_cells(cells: DataFrame) -> DataFrame:
    """One row per (layer_id, ts, px, py); repeated cells are copies."""
    return cells.dropDuplicates(list(CELL_KEY))


def clean_layer_nodata(cells: DataFrame, zero_is_nodata: bool = False,
                       fills=FILL_VALUES) -> DataFrame:
    """De-duplicated cells with NULL, NaN and fill values (and optionally 0) as NULL."""
    return unique_cells(cells).select(
        "layer_id", "ts", "px", "py",
        clean_fill("value", fills, zero_is_nodata).alias("value"),
    )


def static_cells(cells: DataFrame, layer_id: str) -> DataFrame:
    return cells.where((F.col("layer_id") == layer_id) & F.col("ts").isNull())


def describe_layers(catalog: DataFrame, cells: DataFrame) -> DataFrame:
    """Each distinct catalogue row with its pixel size in metres and cell count."""
    cat = catalog.dropDuplicates()
    lat = F.col("y0") + F.col("dy") * F.col("height") / 2.0
    n = cells.select("layer_id", "ts", "px", "py").distinct().groupBy("layer_id").agg(
        F.count(F.lit(1)).alias("n_cells")
    )
    return cat.join(n, "layer_id", "left").select(
        "layer_id", "band", "year", "crs", "resample_method",
        (F.abs(F.col("dx")) * F.lit(METRES_PER_DEGREE) * F.cos(F.radians(lat))).alias("pixel_m"),
        F.coalesce("n_cells", F.lit(0).cast("long")).alias("n_cells"),
    )
