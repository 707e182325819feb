"""Per-pixel reductions over a scene stack: median composite and mosaic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bands import BANDS


def _any_not_null(bands) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(b).isNotNull() for b in bands])


def stack_by_pixel(px: DataFrame) -> DataFrame:
    """De-duplicate scene pixels inside one hash partitioning on (px, py).

    The explicit repartition lets the de-duplication and the per-pixel
    reduction that follows share one shuffle instead of two.
    """
    return px.repartition("px", "py").dropDuplicates(["scene_id", "px", "py"])


def median_composite(px: DataFrame, bands=BANDS, with_count: bool = True) -> DataFrame:
    """Per-pixel, per-band exact median of the non-NULL values.

    ``px`` holds one row per scene and pixel with bands already cleaned.
    A band with no value is NULL; pixels with no value in any band drop.
    """
    aggs = [F.median(b).alias(b) for b in bands]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_scenes"))
    out = px.groupBy("px", "py").agg(*aggs)
    return out.where(_any_not_null(bands))


def mosaic_latest(px: DataFrame, bands=BANDS, order=("acquired", "scene_id")) -> DataFrame:
    """Latest scene wins per pixel and band; masked values show the scene below."""
    key = F.struct(*order)
    aggs = [F.max_by(b, F.when(F.col(b).isNotNull(), key)).alias(b) for b in bands]
    out = px.groupBy("px", "py").agg(*aggs)
    return out.where(_any_not_null(bands))


def stack_bands(a: DataFrame, b: DataFrame, bands=BANDS, suffix: str = "_1") -> DataFrame:
    """Two images side by side on (px, py); clashing names of ``b`` get ``suffix``."""
    b2 = b.select("px", "py", *[F.col(c).alias(c + suffix) for c in bands])
    return a.select("px", "py", *bands).join(b2, ["px", "py"], "full_outer")


def image_difference(before: DataFrame, after: DataFrame, band: str) -> DataFrame:
    """Pixel-wise before minus after where both sides have a value."""
    l = before.select("px", "py", F.col(band).alias("before")).where(F.col("before").isNotNull())
    r = after.select("px", "py", F.col(band).alias("after")).where(F.col("after").isNotNull())
    return l.join(r, ["px", "py"]).withColumn("diff", F.col("before") - F.col("after"))
