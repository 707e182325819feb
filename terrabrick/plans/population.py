"""Population jobs: age-group bands and totals per zone."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import band_sum
from ..grid import Grid
from ..operators import warp
from ..operators import zones as zn
from ..operators.sizing import materialize
from ..sources.files import write_raster
from ..sources.overviews import build_overviews, read_levels
from ..sources.tables import AGES, POP_BANDS
from ..session import new_run_folder
from .common import base, first_iso3, region_zones, table

# Output groups: name -> bands summed.  The groups overlap.
AGE_GROUPS = {
    "children_under_5": ("F_0", "F_1", "M_0", "M_1"),
    "youth_15_24": ("F_15", "F_20", "M_15", "M_20"),
    "all_men": tuple(f"M_{a}" for a in AGES),
    "women_reproductive_15_49": tuple(f"F_{a}" for a in AGES if 15 <= a <= 45),
    "all_women": tuple(f"F_{a}" for a in AGES),
    "elderly_60_plus": tuple(f"{s}_{a}" for s in "FM" for a in AGES if a >= 60),
}
GROUPS = tuple(AGE_GROUPS)


def age_groups(pop: DataFrame) -> DataFrame:
    """Six group columns per row; negative fill values and NULL count as 0."""
    return pop.select("year", "tile_id", "px", "py",
                      *[band_sum(cols).alias(g) for g, cols in AGE_GROUPS.items()])


def _pop(spark, root, year=None):
    p = table(spark, root, "population_bands").dropDuplicates(["year", "tile_id", "px", "py"])
    return p if year is None else p.where(F.col("year") == year)


def age_categories(spark: SparkSession, root: str, year: int = 2020, iso3: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Six population groups per pixel and tile; the bands clipped to a country are stored."""
    g = age_groups(_pop(spark, root, year)).select("tile_id", "px", "py", *GROUPS)
    if out is not False:
        zones = table(spark, root, "admin_zones")
        grid = base(spark, root)
        clipped = zn.clip(g, zn.region_spans(region_zones(zones, iso3 or first_iso3(zones)), grid))
        write_raster(clipped, grid, out or new_run_folder(spark, "age_categories"))
    return g


def _pixel_groups(spark, root, year, cols):
    """Per pixel, the mean over overlapping tiles of each column."""
    g = age_groups(_pop(spark, root, year)) if cols == GROUPS else _pop(spark, root, year).select(
        "px", "py", band_sum(POP_BANDS).alias("total"))
    return g.groupBy("px", "py").agg(*[F.avg(c).alias(c) for c in cols])


def population_by_zone(spark: SparkSession, root: str, year: int = 2020) -> DataFrame:
    """Six age-group totals per zone; zones without settled pixels get 0."""
    zones = table(spark, root, "admin_zones")
    px = _pixel_groups(spark, root, year, GROUPS)
    j = zn.assign_zones(px, zn.zone_spans(zones, base(spark, root)))
    per = j.groupBy("zone_id").agg(*[F.sum(c).alias(c) for c in GROUPS])
    out = zones.select("zone_id").join(per, "zone_id", "left")
    return out.select("zone_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in GROUPS])


def population_change_by_zone(spark: SparkSession, root: str, year_a: int = 2020,
                              year_b: int = 2023) -> DataFrame:
    """Total population per zone in two census years and the change between them."""
    zones = table(spark, root, "admin_zones")
    p = _pop(spark, root).where(F.col("year").isin(year_a, year_b)).select(
        "year", "px", "py", band_sum(POP_BANDS).alias("total"))
    px = p.groupBy("year", "px", "py").agg(F.avg("total").alias("total"))
    j = zn.assign_zones(px, zn.zone_spans(zones, base(spark, root)))
    per = j.groupBy("zone_id").agg(
        F.sum(F.when(F.col("year") == year_a, F.col("total"))).alias("a"),
        F.sum(F.when(F.col("year") == year_b, F.col("total"))).alias("b"))
    out = zones.select("zone_id").join(per, "zone_id", "left").select(
        "zone_id", F.coalesce("a", F.lit(0.0)).alias(f"pop_{year_a}"),
        F.coalesce("b", F.lit(0.0)).alias(f"pop_{year_b}"))
    return out.withColumn("change", F.col(f"pop_{year_b}") - F.col(f"pop_{year_a}"))


def population_pyramid(spark: SparkSession, root: str, year: int = 2020, pattern: str = "[FM]_.*") -> DataFrame:
    """People by sex and age band in each level-1 unit, from the bands whose whole name fits ``pattern``.

    A pixel counts once for a unit, with the mean over tiles that overlap in
    it.  Units without settled pixels have 0 people in every band.
    """
    bands = [b for b in POP_BANDS if re.fullmatch(pattern, b)]
    zones = table(spark, root, "admin_zones")
    if not bands:
        return spark.createDataFrame([], "iso3 string, adm1_name string, sex string, age int, people double")
    people = (_pop(spark, root, year).select("px", "py", *[band_sum((b,)).alias(b) for b in bands])
              .groupBy("px", "py").agg(*[F.avg(b).alias(b) for b in bands]))
    unit_of = zones.select("zone_id", "iso3", "adm1_name")
    inside = (zn.assign_zones(people, zn.zone_spans(zones, base(spark, root))).select("zone_id", "px", "py", *bands)
              .join(unit_of, "zone_id").dropDuplicates(["iso3", "adm1_name", "px", "py"]))
    totals = inside.groupBy("iso3", "adm1_name").agg(*[F.sum(b).alias(b) for b in bands])
    wide = unit_of.select("iso3", "adm1_name").distinct().join(totals, ["iso3", "adm1_name"], "left")
    return wide.unpivot(["iso3", "adm1_name"], bands, "band", "people").select(
        "iso3", "adm1_name", F.substring_index("band", "_", 1).alias("sex"),
        F.substring_index("band", "_", -1).cast("int").alias("age"),
        F.coalesce(F.col("people").cast("double"), F.lit(0.0)).alias("people"))


def population_km_grid(spark: SparkSession, root: str, year: int = 2020, crs: str = "EPSG:32636",
                       cell_m: float = 1000.0, out: str | None = None) -> DataFrame:
    """People and people per square km on a metric grid, which keeps the total of all pixels.

    A pixel's people are shared among the cells that it overlaps, by area.
    The cell (cx, cy) starts at ``cx * cell_m`` east and ``cy * cell_m`` north.
    The grid is stored with its reference system, origin and cell size.
    """
    people = _pixel_groups(spark, root, year, ("total",)).select("px", "py", F.col("total").alias("value"))
    grid = Grid(0.0, 0.0, cell_m, cell_m, crs=crs)
    found = materialize(warp.share(people, base(spark, root), grid))
    write_raster(found, grid, out or new_run_folder(spark, "population_km_grid"))
    return found.select(F.col("px").alias("cx"), F.col("py").alias("cy"), F.col("value").alias("people"),
                        (F.col("value") / (cell_m * cell_m / 1e6)).alias("density"))


def population_overviews(spark: SparkSession, root: str, year: int = 2020, levels: int = 8,
                         out: str | None = None) -> DataFrame:
    """The age groups of each pixel, stored with mean overviews; returns all cells of levels 1 to ``levels``.

    ``sources.overviews.read_at_scale`` reads the level that fits a scale.
    """
    out = out or new_run_folder(spark, "population_overviews")
    build_overviews(_pixel_groups(spark, root, year, GROUPS), base(spark, root), out, GROUPS, levels)
    return read_levels(spark, out).select("level", F.col("px").alias("cx"), F.col("py").alias("cy"), "n", *GROUPS)


def pixel_population(spark: SparkSession, root: str, year: int) -> DataFrame:
    """People of each pixel (px, py, people), the mean where tiles overlap."""
    return _pixel_groups(spark, root, year, ("total",)).withColumnRenamed("total", "people")
