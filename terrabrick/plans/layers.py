"""Jobs over the auxiliary layers: cleaning, resampling, extraction and areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.area import grid_cell_area_m2
from ..grid import Grid, grid_from_row, grid_rows
from ..operators import layers as ly
from ..operators import resample as rs
from ..operators import zones as zn
from ..operators.classify import confusion_matrix as confusion
from ..operators.classify import accuracy
from ..operators.crs import convert, is_supported
from ..operators.sizing import materialize
from ..sources.files import check_raster_format, store_raster, write_features
from ..session import new_run_folder
from .common import base, first_iso3, grid_of, region_zones, table, ts_bounds

# Default legend of the land-cover classes.
LEGEND = {0: "water", 1: "built-up", 2: "bare", 3: "vegetation"}


def _cells(spark, root, layer_id: str, static: bool | None = True) -> DataFrame:
    c = table(spark, root, "layer_cells").where(F.col("layer_id") == layer_id)
    if static is True:
        c = c.where(F.col("ts").isNull())
    return c


def clean_layer_nodata(spark: SparkSession, root: str, zero_is_nodata: bool = False) -> DataFrame:
    """Layer cells once each, with NULL, NaN and fill values as missing."""
    return ly.clean_layer_nodata(table(spark, root, "layer_cells"), zero_is_nodata)


def describe_layers(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogue entry's band, reference system, pixel size in metres and cell count."""
    return ly.describe_layers(table(spark, root, "layer_catalog"), table(spark, root, "layer_cells"))


def raster_to_points(spark: SparkSession, root: str, layer_id: str = "elevation",
                     ts=None) -> DataFrame:
    """One point per valid cell of a layer with its centre coordinates."""
    g = grid_of(spark, root, layer_id)
    c = table(spark, root, "layer_cells").where(F.col("layer_id") == layer_id)
    c = c.where(F.col("ts").isNull() if ts is None else F.col("ts") == F.lit(ts))
    c = ly.clean_layer_nodata(c).where(F.col("value").isNotNull()).dropDuplicates(["px", "py"])
    return c.select("px", "py", g.centre_x("px").alias("x"), g.centre_y("py").alias("y"), "value")


def _base_cells(spark, root, layer_id):
    return _cells(spark, root, layer_id).dropDuplicates(["px", "py"])


def resample_nearest(spark: SparkSession, root: str, layer_id: str = "tree_cover") -> DataFrame:
    """A coarser layer on the base grid: each pixel takes the cell holding its centre."""
    return rs.resample_nearest(_base_cells(spark, root, layer_id), grid_of(spark, root, layer_id),
                               base(spark, root))


def resample_bilinear(spark: SparkSession, root: str, layer_id: str = "elevation") -> DataFrame:
    """A continuous layer interpolated onto the base grid from four cell centres."""
    return rs.resample_bilinear(_base_cells(spark, root, layer_id), grid_of(spark, root, layer_id),
                                base(spark, root))


def resample_sum(spark: SparkSession, root: str, layer_id: str = "pop_count") -> DataFrame:
    """A finer count layer summed to the base grid; totals are kept."""
    return rs.resample_sum(_base_cells(spark, root, layer_id), grid_of(spark, root, layer_id),
                           base(spark, root))


def catalog_entries(spark: SparkSession, root: str, static: bool = True) -> list:
    """Distinct catalogue entries whose layer has cells (static cells when ``static``).

    The catalogue and the list of layer ids with cells are small, so the
    plan for every entry is built on the driver; no cell reaches it.
    """
    cat = table(spark, root, "layer_catalog")
    cells = table(spark, root, "layer_cells")
    if static:
        cells = cells.where(F.col("ts").isNull())
    with_cells = {r[0] for r in cells.select("layer_id").distinct().collect()}
    rows = (cat.dropDuplicates(["layer_id", "band", "year", "resample_method"])
            .orderBy("layer_id", F.col("year").asc_nulls_first(), F.col("band").asc_nulls_first(),
                     F.col("resample_method").asc_nulls_first()).collect())
    return [r for r in rows if r["layer_id"] in with_cells]


def _method(r) -> str | None:
    m = r["resample_method"]
    m = None if m is None else m.strip().lower()
    return m if m in rs.METHODS else None


def rejection(r) -> str | None:
    """Why a catalogue entry cannot be put on the base grid, or None if it can."""
    if _method(r) is None:
        return f"unknown resampling method {r['resample_method']!r}"
    if not is_supported(grid_from_row(r).crs):
        return f"coordinate system {r['crs']!r} cannot be converted to that of the base grid"
    return None


def align_layers_with_rejects(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Static layers on the base grid, and the entries rejected with a reason."""
    aligned, rej, _ = align_layers_named(spark, root)
    return aligned, rej


def align_layers_named(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Aligned static layers, rejected entries, and the names of the aligned layers."""
    rejects, found = [], {}
    for r in catalog_entries(spark, root, static=True):
        reason = rejection(r)
        if reason:
            rejects.append((r["layer_id"], r["band"], r["year"], r["resample_method"], reason))
        elif r["layer_id"] not in found:
            found[r["layer_id"]] = (_method(r), grid_from_row(r))
    cells = table(spark, root, "layer_cells").where(F.col("ts").isNull() & F.col("layer_id").isin(*found))
    cells = cells.select(F.col("layer_id").alias("layer"), "px", "py", "value").dropDuplicates(
        ["layer", "px", "py"])
    aligned = rs.resample_layers(cells, found, base(spark, root)).withColumnRenamed("layer", "layer_id")
    aligned = aligned.where(F.col("value").isNotNull() & ~F.isnan("value"))
    rej = spark.createDataFrame(
        rejects, "layer_id string, band string, year int, resample_method string, reason string")
    return aligned, rej, sorted(found)


def align_layers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every catalogued static layer on the base grid by its stated method.

    Rejected entries are stored with their reasons, under ``rejected`` in
    ``out`` or in a fresh run folder.
    """
    aligned, rejects = align_layers_with_rejects(spark, root)
    rejects.write.parquet(f"{out or new_run_folder(spark, 'align_layers')}/rejected")
    return aligned


def _night_grid(spark, root):
    return grid_of(spark, root, "night_radiance", band="avg_rad")


def first_scene_extract(spark: SparkSession, root: str, iso3: str | None = None,
                        start="2016-01-01", end="2025-01-01", out: str | None = None,
                        fmt: str = "parquet") -> DataFrame:
    """The first night-lights month in range, clipped to a country, stored with its grid.

    ``fmt`` picks the stored form: clustered Parquet or one GeoTIFF per tile.
    """
    check_raster_format(fmt)
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    g = _night_grid(spark, root)
    s, e = ts_bounds(start, end)
    c = _cells(spark, root, "night_radiance", static=None).where(
        (F.col("ts") >= F.lit(s)) & (F.col("ts") < F.lit(e)))
    first = c.agg(F.min("ts").alias("ts"))
    c = c.join(F.broadcast(first), "ts").dropDuplicates(["px", "py"])
    c = zn.clip(c, zn.region_spans(region_zones(zones, iso3), g))
    r = c.select("ts", "px", "py", F.when(~F.isnan("value"), F.col("value")).alias("avg_rad"))
    if out is not False:
        r = materialize(r)
        store_raster(r, g, out or new_run_folder(spark, "first_scene_extract"), ["avg_rad"], fmt)
    return r


def night_lights_zone_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean night-time radiance per zone, cells on their own grid."""
    g = _night_grid(spark, root)
    c = ly.unique_cells(_cells(spark, root, "night_radiance", static=None)).where(
        F.col("ts").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    j = zn.assign_zones(c, zn.zone_spans(table(spark, root, "admin_zones"), g))
    return j.groupBy("zone_id", "ts").agg(F.avg("value").alias("mean_rad"),
                                          F.count(F.lit(1)).alias("n_cells"))


def temperature_series(spark: SparkSession, root: str, lon: float = 34.05, lat: float = 0.97,
                       start="2023-01-01", end="2025-01-01") -> DataFrame:
    """Monthly maximum temperature in degrees at a point."""
    rows = grid_rows(table(spark, root, "layer_catalog"), "tmmx")
    g, factor = grid_from_row(rows[0]), float(rows[0]["scale_factor"])
    s, e = ts_bounds(start, end)
    import math
    cx = math.floor((lon - g.x0) / g.dx)
    cy = math.floor((lat - g.y0) / g.dy)
    c = _cells(spark, root, "tmmx", static=None).where(
        (F.col("px") == cx) & (F.col("py") == cy)
        & (F.col("ts") >= F.lit(s)) & (F.col("ts") < F.lit(e)))
    c = c.dropDuplicates(["ts"]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    return c.select("ts", (F.col("value") * F.lit(factor)).alias("tmmx_c"))


def class_cells(spark: SparkSession, root: str) -> tuple[DataFrame, Grid]:
    """The land_class cells with a value, repeats once, and their grid."""
    g = grid_of(spark, root, "land_class")
    c = _cells(spark, root, "land_class").dropDuplicates(["px", "py"]).where(
        F.col("value").isNotNull() & ~F.isnan("value"))
    return c, g


def _region_class_cells(spark, root, iso3):
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    c, g = class_cells(spark, root)
    c = zn.clip(c, zn.region_spans(region_zones(zones, iso3), g))
    return c.select(F.col("value").cast("int").alias("class"),
                    grid_cell_area_m2(g).alias("a")), g


def area_by_class(spark: SparkSession, root: str, iso3: str | None = None) -> DataFrame:
    """Square kilometres per land-cover class inside a country, in one pass."""
    c, _ = _region_class_cells(spark, root, iso3)
    return c.groupBy("class").agg((F.sum("a") / 1e6).alias("area_km2"),
                                  F.count(F.lit(1)).alias("n_cells"))


def class_area_report(spark: SparkSession, root: str, iso3: str | None = None,
                      legend: dict[int, str] | None = None, out: str | None = None) -> DataFrame:
    """Named land-cover areas per class in square km, stored as a feature table."""
    legend = LEGEND if legend is None else legend
    names = F.create_map(*[x for k, v in sorted(legend.items()) for x in (F.lit(k), F.lit(v))])
    a = area_by_class(spark, root, iso3)
    r = a.select(F.col("class").cast("string").alias("class"),
                 F.try_element_at(names, F.col("class")).alias("class_name"),
                 F.col("area_km2").alias("area"))
    if out is not False:
        r = materialize(r)
        write_features(r, out or new_run_folder(spark, "class_area_report"))
    return r


def zone_area_share_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per zone, the area of each land-cover class and its share of the zone's classified area."""
    c, g = class_cells(spark, root)
    j = zn.assign_zones(c, zn.zone_spans(table(spark, root, "admin_zones"), g))
    per = j.groupBy("zone_id", F.col("value").cast("int").alias("class")).agg(
        F.sum(grid_cell_area_m2(g)).alias("m2"))
    tot = per.groupBy("zone_id").agg(F.sum("m2").alias("tot"))
    return per.join(tot, "zone_id").select(
        "zone_id", "class", (F.col("m2") / 1e6).alias("area_km2"),
        F.try_divide(F.col("m2"), F.col("tot")).alias("share"))


def _class_predictions(spark, root):
    c, g = class_cells(spark, root)
    pts = table(spark, root, "training_points").where(F.col("task") == "landcover")
    pts = pts.dropDuplicates(["point_id"]).where(F.col("label").isNotNull())
    pts = pts.select("point_id", F.col("label").alias("actual"),
                     g.col_of("x").alias("px"), g.row_of("y").alias("py"))
    return pts.join(c.select("px", "py", F.col("value").cast("int").alias("predicted")),
                    ["px", "py"])


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Label by land_class pairs of the reference points, with counts."""
    return confusion(_class_predictions(spark, root))


def overall_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, kappa and point count of the land_class layer at the reference points."""
    return accuracy(confusion_matrix(spark, root))


def reproject_raster(spark: SparkSession, root: str, layer_id: str = "elevation",
                     dst_crs: str = "EPSG:3857", scale_m: float | None = None) -> DataFrame:
    """A static layer moved to another reference system and scale (nearest cell)."""
    return reprojected_layer(spark, root, layer_id, dst_crs, scale_m)[0]


def reprojected_layer(spark: SparkSession, root: str, layer_id: str = "elevation", dst_crs: str = "EPSG:3857",
                      scale_m: float | None = None) -> tuple[DataFrame, Grid]:
    """The cells of :func:`reproject_raster` and their grid.

    The target grid covers the source extent at ``scale_m`` metres (default
    the layer's nominal pixel size).  Each target cell takes the source cell
    that holds its centre.  The layer may be in any supported system itself.
    """
    import math

    src = grid_of(spark, root, layer_id)
    scale = scale_m or (src.pixel_size_m() if src.crs == "EPSG:4326" else abs(src.dx))
    # The extent's edges bend in the target system, so points along them are moved, not only its corners.
    steps = [i / 64 for i in range(65)]
    edge = [(a, b) for s in steps for a, b in ((s, 0.0), (s, 1.0), (0.0, s), (1.0, s))]
    places = spark.createDataFrame([(src.x0 + a * src.dx * src.width, src.y0 + b * src.dy * src.height)
                                    for a, b in edge], "x double, y double")
    x, y = convert(F.col("x"), F.col("y"), src.crs, dst_crs)
    west, north, east, south = places.select(x.alias("x"), y.alias("y")).agg(
        F.min("x"), F.max("y"), F.max("x"), F.min("y")).first()
    dst = Grid(west, north, scale, -scale, math.ceil((east - west) / scale), math.ceil((north - south) / scale),
               dst_crs.upper())
    cells = ly.clean_layer_nodata(_cells(spark, root, layer_id)).dropDuplicates(["px", "py"])
    out = rs.resample(cells, "nearest", src, dst)
    return out.select("px", "py", dst.centre_x("px").alias("x"), dst.centre_y("py").alias("y"), "value"), dst
