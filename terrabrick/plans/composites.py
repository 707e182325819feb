"""Composites, indices, clipping and area jobs over the optical scenes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.area import grid_cell_area_m2
from ..functions.bands import BANDS, nbr, ndvi, threshold, valid_reflectance
from ..functions.dates import event_windows
from ..operators import composite as comp
from ..operators import zones as zn
from ..operators.pixels import cast_bands, clean_bands, link_quality, select_bands, unique_pixels
from ..operators.resample import coarsen_mean as coarsen
from ..operators.scenes import footprint_contains, unique_scenes
from ..operators.zonal import zonal_stats
from ..sources.files import check_raster_format, store_raster
from ..sources.overviews import build_overviews, read_at_scale
from ..operators.sizing import materialize
from ..session import new_run_folder
from .common import base, first_iso3, region_zones, selected_pixels, table, ts_bounds


def median_composite(spark: SparkSession, root: str, collection: str = "optical_l2a",
                     start="2023-01-01", end="2024-01-01", max_cloud: float = 30.0) -> DataFrame:
    """Per-pixel, per-band median of valid values over the selected scenes.

    Columns: px, py, B2, B3, B4, B8, B12, n_scenes.
    """
    px = selected_pixels(spark, root, collection, start, end, max_cloud)
    return comp.median_composite(comp.stack_by_pixel(px))


def mosaic_latest(spark: SparkSession, root: str, collection: str = "optical_l2a",
                  start="2023-01-01", end="2024-01-01", max_cloud: float = 30.0) -> DataFrame:
    """Latest valid value per pixel and band over the selected scenes."""
    px = selected_pixels(spark, root, collection, start, end, max_cloud)
    return comp.mosaic_latest(comp.stack_by_pixel(px))


def _clipped(spark, root, year, iso3, max_cloud, collection="optical_l2a"):
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    grid = base(spark, root)
    px = selected_pixels(spark, root, collection, f"{year}-01-01", f"{year + 1}-01-01", max_cloud)
    spans = zn.region_spans(region_zones(zones, iso3), grid)
    # Clip below the composite: the median then runs only on region pixels.
    px = zn.clip(px, spans)
    return comp.median_composite(comp.stack_by_pixel(px), with_count=False), grid


def clipped_composite(spark: SparkSession, root: str, year: int = 2023, iso3: str | None = None,
                      max_cloud: float = 30.0, out: str | None = None,
                      fmt: str = "parquet", pattern: str = "B.*", dtype: str = "double") -> DataFrame:
    """Low-cloud yearly median of the spectral bands, clipped to a country's zones.

    ``pattern`` picks the bands whose whole name fits it, ``dtype`` their type:
    ``float`` takes half the room.  The composite is also written as a stored
    raster (``fmt`` parquet or geotiff).
    """
    check_raster_format(fmt)
    c, grid = _clipped(spark, root, year, iso3, max_cloud)
    c = cast_bands(select_bands(c, pattern), dtype)
    if out is not False:
        c = materialize(c)
        store_raster(c, grid, out or new_run_folder(spark, "clipped_composite"), c.columns[2:], fmt)
    return c


def ndvi_composite(spark: SparkSession, root: str, year: int = 2023, iso3: str | None = None,
                   max_cloud: float = 30.0) -> DataFrame:
    """NDVI of the median bands (not the median of per-scene NDVI)."""
    c, _ = _clipped(spark, root, year, iso3, max_cloud)
    return c.select("px", "py", ndvi("B8", "B4").alias("ndvi"))


def district_ndvi(spark: SparkSession, root: str, year: int = 2023, max_cloud: float = 30.0) -> DataFrame:
    """Cloud-free NDVI of each district: six statistics of the composite's NDVI per zone.

    Scenes under 30% cloud are composited by per-pixel median, NDVI is taken
    of the median bands, and every zone gets mean, sum, min, max, std and
    count (zones without pixels have count 0).
    """
    zones = table(spark, root, "admin_zones")
    grid = base(spark, root)
    px = selected_pixels(spark, root, "optical_l2a", f"{year}-01-01", f"{year + 1}-01-01", max_cloud)
    c = comp.median_composite(comp.stack_by_pixel(px), bands=("B4", "B8"), with_count=False)
    r = c.select("px", "py", ndvi("B8", "B4").alias("value"))
    return zonal_stats(r, zones, grid)


def zone_ndvi_median_approx(spark: SparkSession, root: str, year: int = 2023,
                            max_cloud: float = 30.0, accuracy: int = 10000) -> DataFrame:
    """Approximate median NDVI of each zone's composite pixels.

    ``percentile_approx`` keeps a bounded sketch per zone, so a zone holding
    a third of all pixels never gathers them in one buffer.
    """
    zones = table(spark, root, "admin_zones")
    grid = base(spark, root)
    px = selected_pixels(spark, root, "optical_l2a", f"{year}-01-01", f"{year + 1}-01-01", max_cloud)
    c = comp.median_composite(comp.stack_by_pixel(px), bands=("B4", "B8"), with_count=False)
    r = c.select("px", "py", ndvi("B8", "B4").alias("ndvi")).where(F.col("ndvi").isNotNull())
    j = zn.assign_zones(r, zn.zone_spans(zones, grid))
    return j.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ndvi", 0.5, accuracy).alias("median_ndvi"),
    )


def mosaic_and_composite(spark: SparkSession, root: str, lon: float = 34.08, lat: float = 0.96,
                         start="2019-01-01", end="2025-01-01") -> DataFrame:
    """Latest-wins mosaic and median of one stack around a point, long by band."""
    s, e = ts_bounds(start, end)
    cat = unique_scenes(table(spark, root, "scene_catalog"))
    scenes = cat.where((F.col("acquired") >= F.lit(s)) & (F.col("acquired") < F.lit(e))
                       & footprint_contains(lon, lat))
    px = selected_pixels(spark, root, scenes=scenes)
    st = comp.stack_by_pixel(px)
    key = F.struct("acquired", "scene_id")
    aggs = []
    for b in BANDS:
        aggs += [F.max_by(b, F.when(F.col(b).isNotNull(), key)).alias(f"m_{b}"),
                 F.median(b).alias(f"d_{b}")]
    wide = st.groupBy("px", "py").agg(*aggs)
    long = wide.select("px", "py", F.explode(F.array(*[
        F.struct(F.lit(b).alias("band"), F.col(f"m_{b}").alias("mosaic"),
                 F.col(f"d_{b}").alias("median")) for b in BANDS])).alias("r"))
    return long.select("px", "py", "r.*").where(F.col("mosaic").isNotNull())


def stack_bands(spark: SparkSession, root: str, a=("2021-01-01", "2022-01-01"),
                b=("2023-01-01", "2024-01-01"), collection: str = "optical_l2a",
                max_cloud: float = 30.0) -> DataFrame:
    """Two composites side by side; bands of the second get a _1 suffix."""
    ca = median_composite(spark, root, collection, a[0], a[1], max_cloud)
    cb = median_composite(spark, root, collection, b[0], b[1], max_cloud)
    return comp.stack_bands(ca, cb)


def image_difference(spark: SparkSession, root: str, band: str = "B8",
                     before=("2021-01-01", "2022-01-01"), after=("2023-01-01", "2024-01-01"),
                     collection: str = "optical_l2a", max_cloud: float = 30.0) -> DataFrame:
    """Pixel-wise before minus after of one band between two composites."""
    cb = median_composite(spark, root, collection, before[0], before[1], max_cloud)
    ca = median_composite(spark, root, collection, after[0], after[1], max_cloud)
    return comp.image_difference(cb, ca, band)


def clip_to_region(spark: SparkSession, root: str, iso3: str | None = None,
                   scene_id: int | None = None) -> DataFrame:
    """Rows of band_pixels (repeats once) whose centre lies inside a country."""
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    px = table(spark, root, "band_pixels")
    if scene_id is not None:
        px = px.where(F.col("scene_id") == scene_id)
    spans = zn.region_spans(region_zones(zones, iso3), base(spark, root))
    return zn.clip(unique_pixels(px), spans)


def _widest_scene(spark, root) -> int:
    """The scene with the largest footprint in the catalogue, the lowest id of several."""
    box = F.col("footprint")
    area = (box["xmax"] - box["xmin"]) * (box["ymax"] - box["ymin"])
    return table(spark, root, "scene_catalog").orderBy(F.desc_nulls_last(area), "scene_id").first()["scene_id"]


def export_clipped_raster(spark: SparkSession, root: str, scene_id: int | None = None,
                          iso3: str | None = None, out: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """One scene clipped to a country at the base grid, stored as a reusable layer.

    ``fmt="parquet"`` stores cells clustered by tile with the grid beside
    them; ``fmt="geotiff"`` stores one GeoTIFF per tile plus a manifest of
    the files (``_manifest``).
    """
    check_raster_format(fmt)
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    scene_id = scene_id if scene_id is not None else _widest_scene(spark, root)
    grid = base(spark, root)
    px = table(spark, root, "band_pixels").where(F.col("scene_id") == scene_id)
    px = zn.clip(px.dropDuplicates(["px", "py"]), zn.region_spans(region_zones(zones, iso3), grid))
    r = px.select("px", "py", grid.centre_x("px").alias("x"), grid.centre_y("py").alias("y"),
                  *[F.when(~F.isnan(b), F.col(b)).alias(b) for b in BANDS])
    if out is not False:
        r = materialize(r)
        store_raster(r, grid, out or new_run_folder(spark, "export_clipped_raster"), list(BANDS), fmt)
    return r


def coarsen_mean(spark: SparkSession, root: str, scene_id: int | None = None, k: int = 4,
                 band: str = "B8") -> DataFrame:
    """Mean overview of one scene's band at integer factor ``k``."""
    scene_id = scene_id if scene_id is not None else _widest_scene(spark, root)
    px = table(spark, root, "band_pixels").where(F.col("scene_id") == scene_id)
    px = px.dropDuplicates(["px", "py"]).select("px", "py", valid_reflectance(band).alias("value"))
    return coarsen(px, k)


def pixel_indices(spark: SparkSession, root: str) -> DataFrame:
    """Per scene pixel NDVI and burn ratio from valid bands."""
    px = clean_bands(unique_pixels(table(spark, root, "band_pixels")), ("B4", "B8", "B12"))
    return px.select("scene_id", "px", "py", ndvi().alias("ndvi"), nbr().alias("nbr"))


def pixel_area(spark: SparkSession, root: str) -> DataFrame:
    """Square metres of every base pixel present in band_pixels."""
    grid = base(spark, root)
    px = table(spark, root, "band_pixels").select("px", "py").distinct()
    return px.select("px", "py", grid_cell_area_m2(grid).alias("area_m2"))


def masked_area(spark: SparkSession, root: str, scene_id: int | None = None, band: str = "B8",
                t: float = 3000.0, op: str = "gt", iso3: str | None = None) -> DataFrame:
    """Area of a 0/1 band threshold mask inside a country."""
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    scene_id = scene_id if scene_id is not None else _widest_scene(spark, root)
    grid = base(spark, root)
    px = table(spark, root, "band_pixels").where(F.col("scene_id") == scene_id)
    px = zn.clip(px.dropDuplicates(["px", "py"]), zn.region_spans(region_zones(zones, iso3), grid))
    m = F.coalesce(threshold(valid_reflectance(band), op, t), F.lit(0))
    a = px.select(m.alias("m"), grid_cell_area_m2(grid).alias("a")).agg(
        F.sum(F.col("m") * F.col("a")).alias("area_m2"), F.sum("m").cast("long").alias("n_pixels"))
    a = a.select(F.coalesce("area_m2", F.lit(0.0)).alias("area_m2"),
                 F.coalesce("n_pixels", F.lit(0).cast("long")).alias("n_pixels"))
    return a.select("area_m2", (F.col("area_m2") / 1e6).alias("area_km2"),
                    (F.col("area_m2") / 1e4).alias("area_ha"), "n_pixels")


def burned_area(spark: SparkSession, root: str, start="2023-02-12", end="2023-02-20",
                iso3: str | None = None, threshold_nbr: float = 0.2) -> DataFrame:
    """Hectares where the burn ratio fell by more than the threshold across a fire.

    Both windows come from one scan: each pixel row is tagged before or
    after, and one grouping takes the two conditional medians.
    """
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    grid = base(spark, root)
    (b0, b1), (a0, a1) = event_windows(start, end)
    tb0, tb1 = ts_bounds(b0, b1)
    ta0, ta1 = ts_bounds(a0, a1)
    px = table(spark, root, "band_pixels")
    px = px.where(((F.col("acquired") >= F.lit(tb0)) & (F.col("acquired") < F.lit(tb1)))
                  | ((F.col("acquired") >= F.lit(ta0)) & (F.col("acquired") < F.lit(ta1))))
    scores = table(spark, root, "cloud_scores")
    spans = zn.region_spans(region_zones(zones, iso3), grid)
    px = zn.clip(px, spans)
    q = link_quality(px, scores, bands=("B8", "B12"))
    before = (F.col("acquired") >= F.lit(tb0)) & (F.col("acquired") < F.lit(tb1))
    g = q.groupBy("px", "py").agg(
        F.median(F.when(before, F.col("B8"))).alias("b8_0"),
        F.median(F.when(before, F.col("B12"))).alias("b12_0"),
        F.median(F.when(~before, F.col("B8"))).alias("b8_1"),
        F.median(F.when(~before, F.col("B12"))).alias("b12_1"),
    )
    dnbr = nbr("b8_0", "b12_0") - nbr("b8_1", "b12_1")
    burned = g.where(dnbr > F.lit(float(threshold_nbr)))
    out = burned.agg(F.sum(grid_cell_area_m2(grid)).alias("m2"), F.count(F.lit(1)).alias("n_burned"))
    return out.select((F.coalesce("m2", F.lit(0.0)) / 1e4).alias("burned_ha"), "n_burned")


def region_series(spark: SparkSession, root: str, band: str = "B8", iso3: str | None = None,
                  start="2019-01-01", end="2025-01-01", scale_m: float | None = None,
                  overviews: str | None = None) -> DataFrame:
    """Regional mean of a band per scene: the table behind a time chart.

    With ``overviews``, a folder that ``store_scene_overviews`` has filled, the
    series is read from the level that fits ``scale_m``: the mean over cells
    whose centre lies in the region, each weighted by its pixels.
    """
    zones = table(spark, root, "admin_zones")
    region = region_zones(zones, iso3 or first_iso3(zones))
    s, e = ts_bounds(start, end)
    within = (F.col("acquired") >= F.lit(s)) & (F.col("acquired") < F.lit(e))
    if overviews:
        cells, grid = read_at_scale(spark, overviews, scale_m or 0.001, sums=True)
        px = zn.clip(cells.where(within), zn.region_spans(region, grid))
        return px.groupBy("scene_id").agg(
            F.min("acquired").alias("acquired"), F.try_divide(F.sum(f"{band}_sum"), F.sum(f"{band}_count")).alias("mean"),
            F.sum(f"{band}_count").alias("n_pixels"))
    px = zn.clip(table(spark, root, "band_pixels").where(within), zn.region_spans(region, base(spark, root)))
    px = unique_pixels(px).select("scene_id", "acquired", valid_reflectance(band).alias("v"))
    return px.groupBy("scene_id").agg(
        F.min("acquired").alias("acquired"), F.avg("v").alias("mean"),
        F.count("v").alias("n_pixels"))


def store_scene_overviews(spark: SparkSession, root: str, out: str, bands=BANDS, levels: int = 8) -> None:
    """Store every scene's valid bands with overviews, for series at a coarse scale."""
    px = clean_bands(unique_pixels(table(spark, root, "band_pixels")), bands)
    build_overviews(px, base(spark, root), out, bands, levels, keys=("scene_id", "acquired"))


def ndvi_series(spark: SparkSession, root: str, iso3: str | None = None,
                start="2020-01-01", end="2025-01-01") -> DataFrame:
    """Regional mean of per-pixel NDVI per scene, unclear pixels masked."""
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    s, e = ts_bounds(start, end)
    px = table(spark, root, "band_pixels").where(
        (F.col("acquired") >= F.lit(s)) & (F.col("acquired") < F.lit(e)))
    px = zn.clip(px, zn.region_spans(region_zones(zones, iso3), base(spark, root)))
    q = link_quality(px, table(spark, root, "cloud_scores"), bands=("B4", "B8"))
    v = q.select("scene_id", "acquired", ndvi().alias("v"))
    return v.groupBy("scene_id").agg(
        F.min("acquired").alias("acquired"), F.avg("v").alias("mean_ndvi"),
        F.count("v").alias("n_pixels"))


def quality_linked_pixels(spark: SparkSession, root: str, threshold_cs: float = 0.5) -> DataFrame:
    """Every distinct pixel with its clear-sky score and bands masked unless clear."""
    q = link_quality(table(spark, root, "band_pixels"), table(spark, root, "cloud_scores"),
                     threshold_cs)
    return q.select("scene_id", "acquired", "px", "py", *BANDS, "cs", "clear")
