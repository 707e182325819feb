"""Jobs that bring several layers together: drought, unlit settlements, habitats, map errors and rain gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.area import grid_cell_area_m2
from ..functions.bands import ndvi
from ..grid import grid_rows
from ..operators import zones as zn
from ..operators.layers import clean_layer_nodata, unique_cells
from ..operators.pixels import link_quality
from ..operators.sizing import materialize
from .common import base, grid_of, table, with_name_key
from .layers import class_cells, confusion_matrix
from .population import pixel_population
from .rain import rain_grid, valid_rain


def vegetation_condition(spark: SparkSession, root: str) -> DataFrame:
    """How green each zone is in a month, against the same calendar month of other years.

    ``anomaly`` is the difference from the mean of the other years, ``vci`` the
    place between the least (0) and the greenest year (100).
    """
    clear = link_quality(table(spark, root, "band_pixels"), table(spark, root, "cloud_scores"), bands=("B4", "B8"))
    values = clear.select("acquired", "px", "py", ndvi().alias("v")).where("v IS NOT NULL")
    spans = zn.zone_spans(table(spark, root, "admin_zones"), base(spark, root))
    months = materialize(zn.assign_zones(values, spans)
                         .groupBy("zone_id", F.trunc(F.col("acquired").cast("date"), "month").alias("month"))
                         .agg(F.avg("v").alias("mean_ndvi"), F.count("v").alias("n_values")))
    years = Window.partitionBy("zone_id", F.month("month"))
    v, n = F.col("mean_ndvi"), F.count(F.lit(1)).over(years)
    least, greatest = F.min(v).over(years), F.max(v).over(years)
    baseline = F.when(n > 1, (F.sum(v).over(years) - v) / (n - 1))
    return months.select("zone_id", "month", "mean_ndvi", "n_values", baseline.alias("baseline"),
                         (v - baseline).alias("anomaly"),
                         F.when(greatest > least, 100 * (v - least) / (greatest - least)).alias("vci"))


def people_without_light(spark: SparkSession, root: str, year: int = 2023, threshold: float = 1.0) -> DataFrame:
    """People of each zone in pixels whose nights are dark, or for which no radiance is known."""
    grid, lights = base(spark, root), grid_of(spark, root, "night_radiance", "avg_rad")
    radiance = (unique_cells(table(spark, root, "layer_cells").where("layer_id = 'night_radiance'"))
                .where((F.year("ts") == year) & F.col("value").isNotNull() & ~F.isnan("value"))
                .groupBy(F.col("px").alias("cx"), F.col("py").alias("cy")).agg(F.avg("value").alias("radiance")))
    people = pixel_population(spark, root, year).where("people > 0").select(
        "px", "py", "people", lights.col_of(grid.centre_x()).alias("cx"), lights.row_of(grid.centre_y()).alias("cy"))
    zones = table(spark, root, "admin_zones")
    inside = zn.assign_zones(people.join(radiance, ["cx", "cy"], "left"), zn.zone_spans(zones, grid))
    known = F.col("radiance").isNotNull()

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("people")).otherwise(0.0))

    sums = inside.groupBy("zone_id").agg(
        F.sum("people").alias("people"), total(F.col("radiance") < threshold - 1e-9).alias("people_dark"),
        total(~known).alias("people_unknown"), total(known).alias("people_known"))
    found = zones.select("zone_id").join(sums, "zone_id", "left")
    return found.select("zone_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("people", "people_dark", "people_unknown")],
                        F.when(F.col("people_known") > 0, F.col("people_dark") / F.col("people_known")).alias("share_dark"))


# Static layers that describe a place, and the name of the column for each.
COVARIATES = {"elevation": "elevation", "tree_cover": "tree_cover", "land_class": "land_class"}


def sighting_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Terrain, tree cover, land class, the month's temperature and the day's rain at each sighting.

    Each sighting looks up its cell in every layer by one join.  What is
    missing there is NULL; no sighting is dropped.
    """
    points = with_name_key(table(spark, root, "sightings").dropDuplicates(["obs_id"]), "vernacular_name", "species")
    month = F.trunc(F.col("observed_at").cast("date"), "month")
    lookups = []
    for layer in (*COVARIATES, "tmmx"):
        g = grid_of(spark, root, layer)
        lookups.append(F.struct(F.lit(layer).alias("layer_id"), g.col_of("longitude").alias("px"),
                                g.row_of("latitude").alias("py"),
                                (month if layer == "tmmx" else F.lit("1000-01-01").cast("date")).alias("month")))
    cells = clean_layer_nodata(table(spark, root, "layer_cells").where(F.col("layer_id").isin(*COVARIATES, "tmmx")))
    # Static cells have no time; a date that no month has stands for it.
    cells = cells.select("layer_id", "px", "py", F.coalesce(F.trunc(F.col("ts").cast("date"), "month"),
                                                             F.lit("1000-01-01").cast("date")).alias("month"), "value")
    found = (points.select("obs_id", F.explode(F.array(*lookups)).alias("l")).select("obs_id", "l.*")
             .where("px IS NOT NULL AND py IS NOT NULL").join(cells, ["layer_id", "px", "py", "month"])
             .groupBy("obs_id").agg(*[F.max(F.when(F.col("layer_id") == k, F.col("value"))).alias(n)
                                      for k, n in (*COVARIATES.items(), ("tmmx", "tmax"))]))
    factor = float(grid_rows(table(spark, root, "layer_catalog"), "tmmx")[0]["scale_factor"])

    g = rain_grid(spark, root)
    days = F.array(*[F.col(f"band_{i}").cast("double") for i in range(1, 32)])
    rain = table(spark, root, "rain_brick").select("px", "py", F.col("month_start").alias("month"), days.alias("days"))
    places = points.select("obs_id", "species", month.alias("month"), F.dayofmonth("observed_at").alias("day"),
                           g.col_of("longitude").alias("px"), g.row_of("latitude").alias("py"))
    return (places.join(rain, ["px", "py", "month"], "left").withColumn("value", F.get("days", F.col("day") - 1))
            .join(found, "obs_id", "left")
            .select("obs_id", "species", "elevation", "tree_cover", F.col("land_class").cast("int").alias("land_class"),
                    (F.col("tmax") * factor).alias("tmax_c"), valid_rain().alias("rain_mm")))


def adjusted_class_areas(spark: SparkSession, root: str) -> DataFrame:
    """Land-cover areas corrected for the errors that reference points show, with a 95% margin.

    The points under each mapped class estimate what share of its area is
    really of each class (a stratified estimate).  Mapped classes with
    fewer than two points are left out.
    """
    cells, grid = class_cells(spark, root)
    areas = cells.groupBy(F.col("value").cast("int").alias("predicted")).agg((F.sum(grid_cell_area_m2(grid)) / 1e6).alias("km2"))
    pairs = confusion_matrix(spark, root)
    used = materialize(areas.join(pairs.groupBy("predicted").agg(F.sum("n").alias("points")).where("points >= 2"), "predicted"))
    total = used.agg(F.sum("km2")).first()[0] or 0.0
    share = pairs.join(used, "predicted").withColumn("q", F.col("n") / F.col("points"))
    # A class's area is the sum of its shares in the mapped classes.
    real = share.groupBy(F.col("actual").alias("class")).agg(
        F.sum(F.col("km2") * F.col("q")).alias("adjusted"),
        F.sum(F.col("km2") ** 2 * F.col("q") * (1 - F.col("q")) / (F.col("points") - 1)).alias("variance"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("q"))).alias("right"))
    found = used.select(F.col("predicted").alias("class"), F.col("km2").alias("mapped")).join(real, "class", "full")
    right, adjusted = F.coalesce("right", F.lit(0.0)), F.coalesce("adjusted", F.lit(0.0))
    mapped = F.coalesce("mapped", F.lit(0.0))
    return found.where(F.lit(total > 0)).select(
        "class", mapped.alias("mapped_km2"), adjusted.alias("adjusted_km2"),
        (1.96 * F.sqrt(F.coalesce("variance", F.lit(0.0)))).alias("margin_km2"),
        F.when(F.col("mapped").isNotNull(), right).alias("users_accuracy"),
        F.when(adjusted > 0, mapped * right / adjusted).alias("producers_accuracy"))


def complete_rain_map(spark: SparkSession, root: str, radius: int = 3) -> DataFrame:
    """Daily rain of each cell, missing days filled from measured cells within ``radius``.

    Neighbours weigh by the inverse square of their distance.  Only missing
    values ask their neighbours, so the work follows the gaps.
    """
    brick = table(spark, root, "rain_brick").dropDuplicates(["px", "py", "month_start"])
    days = F.array(*[valid_rain(F.col(f"band_{i}").cast("double")) for i in range(1, 32)])
    maps = brick.select("px", "py", "month_start", F.slice(days, 1, F.dayofmonth(F.last_day("month_start"))).alias("days"))
    offsets = [(i, j) for i in range(-radius, radius + 1) for j in range(-radius, radius + 1) if 0 < i * i + j * j <= radius**2]
    around = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(1 / (i * i + j * j)).alias("w"))
                       for i, j in offsets])
    gaps = F.expr("filter(transform(days, (v, i) -> if(v IS NULL, i, NULL)), i -> i IS NOT NULL)")
    asked = (maps.select(F.col("px").alias("x"), F.col("py").alias("y"), "month_start", gaps.alias("gaps"))
             .where("size(gaps) > 0").select("x", "y", "month_start", "gaps", F.explode(around).alias("o"))
             .selectExpr("x", "y", "month_start", "gaps", "o.w", "x + o.i AS px", "y + o.j AS py"))
    filled = (asked.join(maps, ["px", "py", "month_start"])
              .select("x", "y", "month_start", "w", "days", F.explode("gaps").alias("day"))
              .withColumn("v", F.get("days", F.col("day"))).where("v IS NOT NULL")
              .groupBy("x", "y", "month_start", "day").agg((F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean")))
    long = maps.select("px", "py", "month_start", F.posexplode("days").alias("day", "v"))
    return long.join(filled.withColumnsRenamed({"x": "px", "y": "py"}), ["px", "py", "month_start", "day"], "left").select(
        "px", "py", F.date_add("month_start", F.col("day")).alias("date"), F.coalesce("v", "mean").alias("rain_mm"),
        (F.col("v").isNull() & F.col("mean").isNotNull()).alias("filled"))
