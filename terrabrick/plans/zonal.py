"""Zonal statistics jobs: per-zone statistics of aligned layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import FILL_VALUES
from ..functions.names import name_key
from ..grid import Grid, grid_from_row
from ..operators import resample as rs
from ..operators import zonal as zs
from ..operators import zones as zn
from ..sources.files import write_stats_csv
from ..sources.geotiff import read_geotiff
from ..sources.workspace import ingest_zone_geojson
from ..operators.sizing import broadcast_if_small, materialize
from ..session import new_run_folder
from .common import base, table
from .layers import _method, rejection, align_layers_named


def zone_cover(spark: SparkSession, root: str) -> DataFrame:
    """Base-grid pixels of each zone by the pixel-centre rule: (zone_id, px, py)."""
    spans = zn.zone_spans(table(spark, root, "admin_zones"), base(spark, root))
    return zn.spans_to_pixels(spans)


def _pop_layer(spark, root):
    from .layers import resample_sum

    return resample_sum(spark, root, "pop_count").select("px", "py", "value")


def zonal_stats(spark: SparkSession, root: str, nodata: float | None = None) -> DataFrame:
    """Six statistics per zone of the population count summed to the base grid."""
    return zs.zonal_stats(_pop_layer(spark, root), table(spark, root, "admin_zones"),
                          base(spark, root), nodata=nodata).select(
        "zone_id", "mean", "sum", "min", "max", "std", "count")


def zonal_stats_weighted(spark: SparkSession, root: str) -> DataFrame:
    """Coverage-weighted zone statistics of the population count on the base grid."""
    return zs.zonal_stats_weighted(_pop_layer(spark, root), table(spark, root, "admin_zones"),
                                   base(spark, root))


def finalize_stats(spark: SparkSession, root: str) -> DataFrame:
    """Zonal statistics of bilinear elevation with gaps as 0, rounded to 4 places."""
    from .layers import resample_bilinear

    elev = resample_bilinear(spark, root, "elevation")
    st = zs.zonal_stats(elev, table(spark, root, "admin_zones"), base(spark, root))
    return zs.finalize_stats(st).select("zone_id", *zs.STATS)


def zonal_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Six statistics per zone name and static layer, zeros as nodata, rounded.

    Zones that share a normalised name form one region; the spans of the
    region are merged so a pixel counts once.  The long table is also
    written as CSV with a header and no index column.
    """
    zones = table(spark, root, "admin_zones").withColumn("region", name_key("adm3_name"))
    grid = base(spark, root)
    aligned, _, layers = align_layers_named(spark, root)
    rep = _region_report(aligned.withColumnRenamed("layer_id", "layer"), layers, zones, grid)
    if out is not False:
        rep = materialize(rep)
        write_stats_csv(rep, out or new_run_folder(spark, "zonal_report"))
    return rep


def _region_report(values: DataFrame, layers: list[str], zones: DataFrame, grid: Grid) -> DataFrame:
    """Rounded statistics per ``region`` of ``zones`` and layer; zeros and fill values don't count."""
    bad = F.isnan("value") | F.col("value").isin(*[F.lit(v) for v in FILL_VALUES]) | (
        F.col("value") == 0)
    vals = values.where(~bad)
    spans = zn.zone_spans(zones.select(F.col("region").alias("zone_id"), "geom"), grid)
    st = zn.assign_zones(vals, spans).groupBy(F.col("zone_id").alias("region"), "layer").agg(
        F.avg("value").alias("mean"), F.sum("value").alias("sum"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.stddev_pop("value").alias("std"),
        F.count(F.lit(1)).alias("count"))
    keys = zones.select("region").distinct().where(F.col("region").isNotNull()).select(
        "region", F.explode(F.array(*[F.lit(x) for x in layers])).alias("layer"))
    return zs.finalize_stats(keys.join(st, ["region", "layer"], "left")).select(
        "region", "layer", *zs.STATS)


def zonal_report_from_files(spark: SparkSession, boundaries: str, raster: str, grid: Grid,
                            iso3: str | None = None, out: str | None = None) -> DataFrame:
    """Statistics of a GeoTIFF raster for each region of GeoJSON boundary files.

    Each pixel of ``grid`` takes the value of the raster cell that holds its
    centre, whatever the raster's own grid; the raster may be cut into many
    files.  ``out`` receives the zone table, the features without geometry
    (``rejected``) and the report as CSV (``report``).
    """
    out = out or new_run_folder(spark, "zonal_report_from_files")
    ingest_zone_geojson(spark, boundaries, out).write.parquet(f"{out}/rejected")
    zones = table(spark, out, "admin_zones")
    if iso3 is not None:
        zones = zones.where(F.col("iso3") == iso3)
    pixels, grids = read_geotiff(spark, raster)
    origin = ("x0", "y0", "dx", "dy")
    cells = pixels.where("band = 1").join(broadcast_if_small(grids.select("path", "crs", *origin)), "path")
    values = spark.createDataFrame([], "layer string, px bigint, py bigint, value double")
    for crs in sorted(r[0] for r in grids.select("crs").distinct().collect()):
        part = rs.resample_nearest(cells.where(F.col("crs") == crs), Grid(*origin, crs=crs), grid, keep=origin)
        values = values.unionByName(part.select(F.lit("raster").alias("layer"), "px", "py", "value"))
    zones = zones.withColumn("region", name_key("adm3_name"))
    rep = materialize(_region_report(values.where("value IS NOT NULL"), ["raster"], zones, grid).drop("layer"))
    write_stats_csv(rep, f"{out}/report")
    return rep


def catalog_layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Every (layer_id, band) entry of the catalogue on the base grid.

    Returns the aligned long table (layer, px, py, value), the rejected
    entries with a reason, and the layer names.
    """
    cat = table(spark, root, "layer_catalog")
    cells = table(spark, root, "layer_cells")
    with_cells = {r[0] for r in cells.select("layer_id").distinct().collect()}
    rows = (cat.dropDuplicates(["layer_id", "band", "year", "resample_method"])
            .orderBy("layer_id", F.col("band").asc_nulls_first(), F.col("year").asc_nulls_first(),
                     F.col("resample_method").asc_nulls_first()).collect())
    rejects, found, sources, named = [], {}, [], {}
    for r in rows:
        name = r["layer_id"] if r["band"] is None else f"{r['layer_id']}_{r['band']}"
        entry = (r["layer_id"], r["band"])
        if r["layer_id"] not in with_cells or named.get(name) == entry:
            continue
        other = named.get(name)
        reason = f"layer {other[0]!r} with band {other[1]!r} has the same name" if other else rejection(r)
        if reason:
            rejects.append((name, r["layer_id"], r["band"], r["year"], r["resample_method"], reason))
            continue
        found[name], named[name] = (_method(r), grid_from_row(r)), entry
        sources.append((r["layer_id"], name, r["year"]))
    entries = spark.createDataFrame(sources, "layer_id string, layer string, year int")
    # Copies of a cell and its months meet in the same task, so one shuffle serves both steps.
    cells = cells.where(F.col("layer_id").isin(*{s[0] for s in sources})).repartition(
        "layer_id", "px", "py").dropDuplicates(["layer_id", "ts", "px", "py"])
    in_year = F.col("ts").isNull() | F.col("year").isNull() | (F.year("ts") == F.col("year"))
    cells = cells.join(F.broadcast(entries), "layer_id").where(in_year).groupBy(
        "layer_id", "layer", "px", "py").agg(F.avg(F.when(~F.isnan("value"), F.col("value"))).alias("value"))
    aligned = rs.resample_layers(cells.drop("layer_id"), found, base(spark, root))
    rej = spark.createDataFrame(
        rejects, "layer string, layer_id string, band string, year int, resample_method string, "
                 "reason string")
    return aligned, rej, list(found)


def catalog_zonal_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coverage-weighted statistics per zone for every catalogue layer entry.

    Rejected entries are reported next to the results; the wide table keyed
    by zone id (columns ``<layer>.<stat>``) is written as CSV.
    """
    zones = table(spark, root, "admin_zones")
    grid = base(spark, root)
    aligned, rejects, names = catalog_layers(spark, root)
    v = aligned.where(F.col("value").isNotNull() & ~F.isnan("value"))
    j = zs.weighted_cover(v, zones, grid)
    cv = F.when(F.col("centre"), F.col("value"))
    st = j.groupBy("zone_id", "layer").agg(
        F.sum(F.col("w") * F.col("value")).alias("sum"),
        F.sum(F.when(F.col("w") > 0, F.col("w"))).alias("_sw"),
        F.min(cv).alias("min"), F.max(cv).alias("max"),
        F.stddev_pop(cv).alias("stdDev"), F.count(cv).alias("count"),
    ).withColumn("mean", F.try_divide(F.col("sum"), F.col("_sw")))
    keys = zones.select("zone_id", "adm3_name", F.explode(
        F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    ).alias("layer"))
    rep = keys.join(st, ["zone_id", "layer"], "left").select(
        "zone_id", "adm3_name", "layer", "mean", "sum", "min", "max", "stdDev",
        F.coalesce("count", F.lit(0).cast("long")).alias("count"))
    if out is not False:
        rep = materialize(rep)
        folder = out or new_run_folder(spark, "catalog_zonal_report")
        stats = ("mean", "sum", "min", "max", "stdDev", "count")
        wide = rep.groupBy("zone_id", "adm3_name").pivot("layer", names).agg(
            *[F.first(s).alias(s) for s in stats])
        wide = wide.select("zone_id", "adm3_name", *[
            F.col(f"`{n}_{s}`").alias(f"{n}.{s}") for n in names for s in stats])
        write_stats_csv(wide, f"{folder}/wide")
        rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
    return rep
