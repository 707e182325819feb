"""Pixel tables: de-duplication, band cleaning and quality masking."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import BANDS, valid_reflectance
from .sizing import broadcast_if_small, small_key_list

PIXEL_KEY = ("scene_id", "px", "py")


def unique_pixels(px: DataFrame) -> DataFrame:
    """One row per (scene_id, px, py); repeated rows are copies."""
    return px.dropDuplicates(list(PIXEL_KEY))


def clean_bands(px: DataFrame, bands=BANDS) -> DataFrame:
    """Band values outside 0 to 10000, NaN or NULL become NULL."""
    return px.withColumns({b: valid_reflectance(b) for b in bands})


def pixels_of_scenes(px: DataFrame, scenes: DataFrame) -> DataFrame:
    """Pixel rows of the given scenes.

    A short scene list becomes an ``IN`` filter that reaches the Parquet
    scan (row groups outside the scene-id range are skipped); a long one is
    a semi-join against a size-checked broadcast.
    """
    ids = small_key_list(scenes, "scene_id")
    if ids is not None:
        return px.where(F.col("scene_id").isin(ids))
    return px.join(broadcast_if_small(scenes.select("scene_id").distinct()), "scene_id", "left_semi")


def select_bands(px: DataFrame, pattern: str, keys: tuple[str, ...] = ("px", "py")) -> DataFrame:
    """The columns ``keys`` and every other one whose whole name fits ``pattern``; case counts."""
    bands = [c for c in px.columns if c not in keys and re.fullmatch(pattern, c)]
    if not bands:
        raise ValueError(f"no band fits {pattern!r}; there are {[c for c in px.columns if c not in keys]}")
    return px.select(*[F.col(f"`{c}`") for c in (*keys, *bands)])


def cast_bands(px: DataFrame, dtype: str = "float", keys: tuple[str, ...] = ("px", "py")) -> DataFrame:
    """Every column but ``keys`` as another type."""
    return px.select(*keys, *[F.col(f"`{c}`").cast(dtype).alias(c) for c in px.columns if c not in keys])


def unique_scores(scores: DataFrame) -> DataFrame:
    return scores.dropDuplicates(list(PIXEL_KEY)).select(*PIXEL_KEY, "cs")


def link_quality(px: DataFrame, scores: DataFrame, threshold: float = 0.5,
                 bands=BANDS) -> DataFrame:
    """Attach each pixel's clear-sky score; mask bands unless ``cs >= threshold``.

    Pixels without a score row stay, with ``cs`` NULL and every band masked.
    """
    j = unique_pixels(px).join(unique_scores(scores), list(PIXEL_KEY), "left")
    clear = F.coalesce(F.col("cs") >= F.lit(float(threshold)), F.lit(False))
    out = j.withColumn("clear", clear)
    return out.withColumns(
        {b: F.when(F.col("clear"), valid_reflectance(b)) for b in bands}
    )
