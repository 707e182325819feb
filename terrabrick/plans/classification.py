"""Land-cover and change classification jobs with a 50-tree random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.bands import BANDS
from ..functions.area import grid_cell_area_m2
from ..operators import classify as cl
from ..operators import composite as comp
from ..operators import zones as zn
from ..operators.pixels import link_quality
from ..sources import snapshots as snap
from ..sources.files import write_raster
from ..operators.sizing import materialize
from ..session import new_run_folder
from .common import base, first_iso3, region_zones, selected_pixels, table, ts_bounds

TREES = 50
SEED = 0


def merge_training_sets(spark: SparkSession, root: str, task: str = "landcover",
                        out: str | None = None) -> DataFrame:
    """All labelled batches of a task in one training table, stored as features."""
    t = table(spark, root, "training_points").where(F.col("task") == task)
    t = t.dropDuplicates(["point_id"]).where(F.col("label").isNotNull()).select(
        "point_id", "batch", "x", "y", "label")
    if out is not False:
        snap.write_snapshot(t, out or new_run_folder(spark, "merge_training_sets"), "training_set")
    return t


def write_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the land-cover training set and read it back unchanged.

    Each write is a new complete version, so a rerun replaces the table
    atomically for readers and the older version stays readable.
    """
    store = store or new_run_folder(spark, "write_features")
    t = merge_training_sets(spark, root, "landcover", out=False)
    snap.write_snapshot(t, store, "features")
    return snap.read_snapshot(spark, store, "features")


def split_train_test(spark: SparkSession, root: str, seed: int = SEED, frac: float = 0.6) -> DataFrame:
    """Seeded uniform draw per point; under ``frac`` trains, the rest validates."""
    t = table(spark, root, "training_points").select("point_id").distinct()
    return cl.split_train_test(t, "point_id", frac, seed).select("point_id", "u", "train")


def _composite(spark, root, year, points=None):
    """The year's median composite, of the pixels under ``points`` only if there are any."""
    px = selected_pixels(spark, root, "optical_l2a", f"{year}-01-01", f"{year + 1}-01-01", 30.0)
    if points is not None:
        under = cl.points_to_pixels(points, base(spark, root), "x", "y").select("px", "py").distinct()
        px = px.join(under, ["px", "py"], "left_semi")
    return comp.median_composite(comp.stack_by_pixel(px), with_count=False)


def _region_and_points(spark, root, iso3, task):
    """Pixel spans of a country, and of it together with the pixels under a task's points."""
    grid = base(spark, root)
    region = materialize(zn.region_spans(region_zones(table(spark, root, "admin_zones"), iso3), grid))
    points = cl.points_to_pixels(merge_training_sets(spark, root, task, out=False), grid, "x", "y")
    single = points.select(F.lit(0).cast("bigint").alias("zone_id"), "py", F.col("px").alias("px_start"),
                           F.col("px").alias("px_end")).distinct()
    return region, region.unionByName(single)


def sample_regions(spark: SparkSession, root: str, task: str = "landcover", year: int = 2023,
                   composite: DataFrame | None = None) -> DataFrame:
    """Composite band values under each labelled point; masked points drop."""
    pts = merge_training_sets(spark, root, task, out=False)
    c = composite if composite is not None else _composite(spark, root, year, pts)
    s = cl.sample_regions(pts, c, base(spark, root), BANDS)
    return s.select("point_id", "label", *BANDS)


def _split_samples(spark, root, composite, task="landcover", bands=BANDS, year=2023):
    pts = merge_training_sets(spark, root, task, out=False)
    s = cl.sample_regions(pts, composite, base(spark, root), bands)
    return cl.split_train_test(s.select("point_id", "label", "px", "py", *bands), seed=SEED)


def land_cover_map(spark: SparkSession, root: str, year: int = 2023, iso3: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Classify every region pixel of the clipped composite into land-cover classes.

    The composite is computed once, for the region and the labelled points only:
    it feeds both the samples and the prediction.  The model and the classified
    raster are stored.
    """
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    grid = base(spark, root)
    inside, wanted = _region_and_points(spark, root, iso3, "landcover")
    px = selected_pixels(spark, root, "optical_l2a", f"{year}-01-01", f"{year + 1}-01-01", 30.0)
    c = materialize(comp.median_composite(comp.stack_by_pixel(zn.clip(px, wanted)), with_count=False))
    samples = _split_samples(spark, root, c)
    model = cl.train_forest(samples.where("train"), BANDS, trees=TREES)
    region = zn.clip(c, inside).where(
        F.greatest(*[F.col(b).isNull() for b in BANDS]) == F.lit(False))
    pred = cl.classify(model, region.select("px", "py", *BANDS)).select("px", "py", "classification")
    if out is not False:
        pred = materialize(pred)
        folder = out or new_run_folder(spark, "land_cover_map")
        model.write().save(f"{folder}/model")
        write_raster(pred, grid, f"{folder}/classified")
    return pred


def assess_accuracy(spark: SparkSession, root: str, year: int = 2023) -> DataFrame:
    """Hold-out confusion counts by two routes that must agree.

    Route ``image`` classifies the composite and reads the class at the
    validation points; route ``table`` classifies the validation samples.
    """
    points = merge_training_sets(spark, root, "landcover", out=False)
    c = _composite(spark, root, year, points).persist()
    samples = _split_samples(spark, root, c).persist()
    model = cl.train_forest(samples.where("train"), BANDS, trees=TREES)
    val = samples.where(~F.col("train"))
    img = cl.classify(model, c.select("px", "py", *BANDS))
    route_image = val.select("px", "py", F.col("label").alias("actual")).join(
        img.select("px", "py", F.col("classification").alias("predicted")), ["px", "py"])
    route_table = cl.classify(model, val, "predicted").select(
        F.col("label").alias("actual"), "predicted")
    a = cl.confusion_matrix(route_image).withColumn("route", F.lit("image"))
    b = cl.confusion_matrix(route_table).withColumn("route", F.lit("table"))
    return a.unionByName(b).select("route", "actual", "predicted", "n")


def _clear_composite(spark, root, start, end, wanted):
    s, e = ts_bounds(start, end)
    from ..operators.scenes import select_scenes

    scenes = select_scenes(table(spark, root, "scene_catalog"), None, s, e, None)
    px = zn.clip(selected_pixels(spark, root, scenes=scenes), wanted)
    q = link_quality(px, table(spark, root, "cloud_scores"))
    return comp.median_composite(q.select("scene_id", "px", "py", *BANDS), with_count=False)


def urban_change(spark: SparkSession, root: str, period_a=("2020-01-01", "2020-02-01"),
                 period_b=("2024-01-01", "2024-02-01"), iso3: str | None = None,
                 out: str | None = None) -> DataFrame:
    """Change / no-change classes from two stacked composites, January 2020 and 2024 by default.

    The changed area in hectares is stored beside the classified pixels.
    Where a period has no scenes, or no labelled point has all bands, nothing
    can be classified: there are no rows and the stored area is 0.
    """
    zones = table(spark, root, "admin_zones")
    iso3 = iso3 or first_iso3(zones)
    grid = base(spark, root)
    inside, wanted = _region_and_points(spark, root, iso3, "urban_change")
    stacked = materialize(comp.stack_bands(*[_clear_composite(spark, root, *period, wanted)
                                             for period in (period_a, period_b)]))
    bands10 = list(BANDS) + [b + "_1" for b in BANDS]
    samples = _split_samples(spark, root, stacked, task="urban_change", bands=bands10)
    full = stacked.where(F.greatest(*[F.col(b).isNull() for b in bands10]) == F.lit(False))
    region = zn.clip(full, inside)
    train = samples.where("train")
    if train.limit(1).count() == 0:
        pred = spark.createDataFrame([], "px bigint, py bigint, change int")
    else:
        model = cl.train_forest(train, bands10, trees=TREES)
        pred = cl.classify(model, region.select("px", "py", *bands10), "change").select(
            "px", "py", "change")
    if out is not False:
        pred = materialize(pred)
        folder = out or new_run_folder(spark, "urban_change")
        area = pred.where(F.col("change") == 1).agg(
            (F.coalesce(F.sum(grid_cell_area_m2(grid)), F.lit(0.0)) / 1e4).alias("changed_ha"))
        area.write.mode("errorifexists").parquet(f"{folder}/changed_area")
        write_raster(pred, grid, f"{folder}/change")
    return pred


def spatial_cross_validation(spark: SparkSession, root: str, folds: int = 5, block: int = 16, seed: int = SEED,
                             year: int = 2023, out: str | None = None) -> DataFrame:
    """Predicted class of each labelled point by a model that has not seen its surroundings.

    The map is cut into blocks of ``block`` x ``block`` pixels, and each block
    lies in one fold.  For every fold a forest learns from the others.  The
    accuracy of each fold and over all (fold NULL) is stored as a report.
    Where all samples lie in one fold there is nothing to learn from, and
    ``predicted`` is NULL.
    """
    points = merge_training_sets(spark, root, "landcover", out=False)
    samples = cl.sample_regions(points, _composite(spark, root, year, points), base(spark, root), BANDS)
    place = F.concat_ws(":", F.floor(F.col("px") / block), F.floor(F.col("py") / block))
    samples = samples.withColumn("_block", place)
    samples = materialize(samples.select(
        "point_id", "label", *BANDS, F.floor(cl.split_uniform("_block", seed) * folds).cast("int").alias("fold")))
    used = sorted(r[0] for r in samples.select("fold").distinct().collect())
    result = spark.createDataFrame([], "point_id bigint, fold int, actual int, predicted int")
    for fold in used:
        held_out = samples.where(F.col("fold") == fold)
        if len(used) > 1:
            model = cl.train_forest(samples.where(F.col("fold") != fold), BANDS, trees=TREES)
            held_out = cl.classify(model, held_out, "predicted")
        else:
            held_out = held_out.withColumn("predicted", F.lit(None).cast("int"))
        result = result.unionByName(held_out.select("point_id", "fold", F.col("label").alias("actual"), "predicted"))
    if out is not False:
        result = materialize(result)
        right = F.avg((F.col("actual") == F.col("predicted")).cast("double"))
        report = result.rollup("fold").agg(F.count(F.lit(1)).alias("n"), right.alias("accuracy"))
        report.write.parquet(f"{out or new_run_folder(spark, 'spatial_cross_validation')}/accuracy")
    return result


def balanced_training_pixels(spark: SparkSession, root: str, polygons: DataFrame, n: int = 500, seed: int = SEED,
                             year: int = 2023) -> DataFrame:
    """``n`` training pixels of each label from under labelled polygons (polygon_id, label, geom).

    A pixel counts once for a label, however many of its polygons hold it, and
    only if the year's composite has all bands there.
    """
    spans = materialize(zn.spans_of_labels(polygons, base(spark, root)))
    px = selected_pixels(spark, root, "optical_l2a", f"{year}-01-01", f"{year + 1}-01-01", 30.0)
    composite = comp.median_composite(comp.stack_by_pixel(zn.clip(px, spans)), with_count=False).dropna(subset=list(BANDS))
    found = zn.assign_zones(composite, spans).withColumn("label", F.col("zone_id").cast("int"))
    return cl.balanced_sample(found, "label", ["px", "py"], n, seed).select("px", "py", "label", *BANDS)
