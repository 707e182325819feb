"""Daily rain bricks: long tables, versioned history and station extraction."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import band_name_for, parse_band_date
from ..functions.area import grid_cell_area_m2
from ..grid import grid_from_row, grid_rows
from ..operators import drainage as dr
from ..operators import zones as zn
from ..operators.quantiles import exact_quantiles
from ..operators.sizing import broadcast_if_small, materialize
from ..sources import snapshots as snap
from ..session import new_run_folder
from .common import base, dates, grid_of, table
from .drainage import ELEVATION, valid_elevation

# Rain cells are this many base pixels wide, on the base grid's origin.
RAIN_FACTOR = 8
HISTORY = "precipitation_history"
HISTORY_SCHEMA = ("x double, y double, date date, precipitation double, year int, month int, "
                  "day int")


def rain_grid(spark, root):
    return base(spark, root).scaled(RAIN_FACTOR)


def daily_long(brick: DataFrame) -> DataFrame:
    """(px, py, month_start, n, date, value): band N is day N; days past month end drop."""
    bands = [f"band_{i}" for i in range(1, 32)]
    long = brick.select("px", "py", "month_start", F.explode(F.array(*[
        F.struct(F.lit(i).alias("n"), F.col(b).cast("double").alias("value"))
        for i, b in enumerate(bands, start=1)])).alias("d")).select(
        "px", "py", "month_start", "d.n", "d.value")
    long = long.where(F.col("n") <= F.dayofmonth(F.last_day("month_start")))
    return long.withColumn("date", F.date_add("month_start", F.col("n") - 1))


def valid_rain(c: Column | str = "value") -> Column:
    """The amount unless it is NULL, NaN or negative."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (c >= 0), c)


def precipitation_window(spark: SparkSession, root: str, start="2024-01-01",
                         end="2024-01-31") -> DataFrame:
    """Long table of daily rain per coarse cell for an inclusive date window."""
    s, e = dates(start, end)
    g = rain_grid(spark, root)
    brick = table(spark, root, "rain_brick").where(
        (F.col("month_start") >= F.lit(dt.date(s.year, s.month, 1))) & (F.col("month_start") <= F.lit(e)))
    # Whether a cell has any value is settled on whole months, before they become days.
    wet = [valid_rain(f"band_{i}").isNotNull() & (F.date_add("month_start", i - 1) <= F.last_day("month_start"))
           & F.date_add("month_start", i - 1).between(F.lit(s), F.lit(e)) for i in range(1, 32)]
    has = brick.where(reduce(or_, wet)).select("px", "py").distinct()
    long = daily_long(brick.join(has, ["px", "py"], "left_semi")).where(F.col("date").between(F.lit(s), F.lit(e)))
    return long.withColumn("precipitation", valid_rain()).select(
        g.centre_x("px").alias("x"), g.centre_y("py").alias("y"), "date", "precipitation",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"))


def append_precipitation(spark: SparkSession, root: str, history_root: str, start, end) -> int:
    """Append one window to the versioned history; a rerun adds no duplicate rows."""
    w = precipitation_window(spark, root, start, end)
    return snap.append_snapshot(w, history_root, HISTORY, key=["x", "y", "date"])


def precipitation_history(spark: SparkSession, root: str, start="2024-01-01", end="2024-01-31",
                          history_root: str | None = None) -> DataFrame:
    """Append a window to the history (a missing history starts empty) and read it back."""
    hr = history_root or new_run_folder(spark, "precipitation_history")
    append_precipitation(spark, root, hr, start, end)
    return snap.read_snapshot(spark, hr, HISTORY)


def read_latest_snapshot(spark: SparkSession, root: str, version: int | None = None,
                         history_root: str | None = None,
                         windows=(("2024-01-01", "2024-01-31"), ("2024-02-01", "2024-02-29"))) -> DataFrame:
    """Newest (or a named) version of the precipitation history.

    Without a history folder, two windows are written first, giving versions 1 and 2.
    """
    if history_root is None:
        history_root = new_run_folder(spark, "read_latest_snapshot")
        for s, e in windows:
            append_precipitation(spark, root, history_root, s, e)
    return snap.read_snapshot(spark, history_root, HISTORY, version,
                              schema=None if version else _schema())


def _schema():
    from ..sources.tables import _fields

    return _fields(HISTORY_SCHEMA)


def daily_band_names(spark: SparkSession, root: str) -> DataFrame:
    """Band position, name dYYYY.MM.DD and parsed date for every day of each brick month."""
    m = table(spark, root, "rain_brick").select("month_start").distinct()
    days = m.select("month_start", F.explode(
        F.sequence(F.lit(1), F.dayofmonth(F.last_day("month_start")))).alias("n"))
    days = days.withColumn("band_name", band_name_for(F.date_add("month_start", F.col("n") - 1)))
    return days.withColumn("date", parse_band_date(F.col("band_name")))


def rain_at_stations(spark: SparkSession, root: str, start="2024-01-01",
                     end="2024-12-31") -> DataFrame:
    """Daily gridded rain at each gauge location, for an inclusive window."""
    s, e = dates(start, end)
    g = rain_grid(spark, root)
    st = table(spark, root, "gauge_stations").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", g.col_of("longitude").alias("px"), g.row_of("latitude").alias("py"))
    st = st.where((F.col("px") >= 0) & (F.col("py") >= 0))
    brick = table(spark, root, "rain_brick").where(
        (F.col("month_start") >= F.lit(dt.date(s.year, s.month, 1))) & (F.col("month_start") <= F.lit(e)))
    brick = brick.join(broadcast_if_small(st.select("px", "py").distinct()), ["px", "py"],
                       "left_semi")
    long = daily_long(brick).where(F.col("date").between(F.lit(s), F.lit(e)))
    j = st.join(long, ["px", "py"])
    return j.select("station_id", "date", valid_rain().alias("precipitation"))


def monthly_rain_by_zone(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rain total averaged over each zone's coarse cells (centre rule)."""
    g = rain_grid(spark, root)
    days = F.array(*[valid_rain(f"band_{i}").cast("double") for i in range(1, 32)])
    brick = table(spark, root, "rain_brick").select("px", "py", "month_start", F.array_compact(
        F.slice(days, 1, F.dayofmonth(F.last_day("month_start")))).alias("days")).where("size(days) > 0")
    tot = brick.select("px", "py", "month_start", F.aggregate("days", F.lit(0.0), lambda a, v: a + v).alias("total"))
    j = zn.assign_zones(tot, zn.zone_spans(table(spark, root, "admin_zones"), g))
    return j.groupBy("zone_id", "month_start").agg(
        F.avg("total").alias("mean_mm"), F.count(F.lit(1)).alias("n_cells"))


def catchment_rain_series(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Daily rain on the catchment above each gauge: depth, volume and cells with a value.

    A catchment is the gauge's elevation cell and every cell that drains to it.
    Each cell belongs to the first gauge on its way down.  Rain is summed once
    for these separate areas, and the sums then add up along the rivers, so
    nested catchments don't repeat each other's cells.  Without dates every day
    counts.
    """
    elevation, rain = grid_of(spark, root, ELEVATION), rain_grid(spark, root)
    cells = materialize(valid_elevation(spark, root))
    directions = materialize(dr.flow_directions(cells))
    gauges = table(spark, root, "gauge_stations").where("longitude IS NOT NULL AND latitude IS NOT NULL").select(
        "station_id", elevation.col_of("longitude").alias("px"), elevation.row_of("latitude").alias("py"))
    gauges = materialize(gauges.join(cells.select("px", "py"), ["px", "py"], "left_semi"))
    stops = gauges.select("px", "py").distinct()
    drained = dr.first_stop_downstream(cells, directions, stops)

    area = grid_cell_area_m2(elevation)
    parts = drained.select(
        "stop", rain.col_of(elevation.centre_x("px")).alias("rain_px"),
        rain.row_of(elevation.centre_y("py")).alias("rain_py"), area.alias("m2")).groupBy(
        "stop", "rain_px", "rain_py").agg(F.sum("m2").alias("m2"), F.count(F.lit(1)).alias("n_cells"))
    days = daily_long(table(spark, root, "rain_brick")).withColumn("rain", valid_rain()).where("rain IS NOT NULL")
    if start is not None:
        days = days.where(F.col("date") >= F.lit(dates(start, start)[0]))
    if end is not None:
        days = days.where(F.col("date") <= F.lit(dates(end, end)[0]))
    days = days.select(F.col("px").alias("rain_px"), F.col("py").alias("rain_py"), "date", "rain")
    sums = parts.join(days, ["rain_px", "rain_py"]).groupBy("stop", "date").agg(
        F.sum(F.col("rain") / 1000.0 * F.col("m2")).alias("volume_m3"), F.sum("m2").alias("m2"),
        F.sum("n_cells").alias("n_cells"))

    # The next gauge down is the first one met from the cell that a gauge's cell drains to.
    below = directions.join(stops.toDF("src_px", "src_py"), ["src_px", "src_py"], "left_semi").select(
        F.struct(F.col("src_px").alias("px"), F.col("src_py").alias("py")).alias("stop"),
        F.col("dst_px").alias("px"), F.col("dst_py").alias("py")).join(
        drained.withColumnRenamed("stop", "below"), ["px", "py"]).select("stop", "below")
    chain = dr.stops_downstream(stops.select(F.struct("px", "py").alias("stop")).join(below, "stop", "left"))
    total = sums.join(broadcast_if_small(chain), "stop").groupBy("below", "date").agg(
        *[F.sum(c).alias(c) for c in ("volume_m3", "m2", "n_cells")])
    at = gauges.select("station_id", F.struct("px", "py").alias("below"))
    return total.join(broadcast_if_small(at), "below").select(
        "station_id", "date", (F.col("volume_m3") * 1000.0 / F.col("m2")).alias("rain_mm"), "volume_m3", "n_cells")


def bivariate_climate_map(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """How warm and how wet each rain cell is in a year, each in three equally filled classes.

    ``bi_class`` joins the class of the mean monthly maximum temperature and
    that of the yearly rain: 1-3 is cool and wet.  Cells that lack either value
    have no row.
    """
    rain = rain_grid(spark, root)
    entry = grid_rows(table(spark, root, "layer_catalog"), "tmmx")[0]
    warmth, factor = grid_from_row(entry), float(entry["scale_factor"])
    brick = table(spark, root, "rain_brick").where(F.year("month_start") == year)
    wet = daily_long(brick).groupBy("px", "py").agg(F.sum(valid_rain()).alias("rain_mm")).where(
        "rain_mm IS NOT NULL")
    months = table(spark, root, "layer_cells").where((F.col("layer_id") == "tmmx") & (F.year("ts") == year))
    warm = months.dropDuplicates(["ts", "px", "py"]).where("value IS NOT NULL AND NOT isnan(value)").groupBy(
        F.col("px").alias("warm_px"), F.col("py").alias("warm_py")).agg(
        (F.avg("value") * factor).alias("tmax_c"))
    cells = materialize(wet.withColumns({
        "warm_px": warmth.col_of(rain.centre_x("px")), "warm_py": warmth.row_of(rain.centre_y("py"))}).join(
        warm, ["warm_px", "warm_py"]).select("px", "py", "tmax_c", "rain_mm"))

    def third(column: str) -> F.Column:
        first, second = exact_quantiles(cells, column, [1 / 3, 2 / 3])
        # Values that equal a cut but for rounding belong to the lower class.
        return F.when(F.col(column) <= first + 1e-9, "1").when(F.col(column) <= second + 1e-9, "2").otherwise("3")

    return cells.withColumn("bi_class", F.concat_ws("-", third("tmax_c"), third("rain_mm")))
