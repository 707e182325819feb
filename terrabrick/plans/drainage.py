"""Drainage jobs on the elevation layer: directions, accumulation, catchments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.area import grid_cell_area_m2
from ..operators import drainage as dr
from ..operators import gauges as gg
from ..operators.sizing import broadcast_if_small
from .common import grid_of, table

ELEVATION = "elevation"


def valid_elevation(spark: SparkSession, root: str) -> DataFrame:
    """Elevation cells once each; NULL, NaN and the -32768 fill are invalid and drop."""
    c = table(spark, root, "layer_cells").where(
        (F.col("layer_id") == ELEVATION) & F.col("ts").isNull())
    c = c.dropDuplicates(["px", "py"])
    v = F.col("value")
    return c.where(v.isNotNull() & ~F.isnan(v) & (v != -32768.0)).select("px", "py", "value")


def flow_directions(spark: SparkSession, root: str) -> DataFrame:
    """Each non-sink elevation cell and the neighbour it drains to (D8)."""
    return dr.flow_directions(valid_elevation(spark, root))


def flow_edges_mfd(spark: SparkSession, root: str) -> DataFrame:
    """Multiple-flow-direction edges of the elevation layer with their flow fractions."""
    return dr.flow_edges(valid_elevation(spark, root), "mfd")


def flow_edges_dinf(spark: SparkSession, root: str) -> DataFrame:
    """D-infinity edges of the elevation layer: at most two per cell, with flow fractions."""
    return dr.flow_edges(valid_elevation(spark, root), "dinf")


def accumulate(cells: DataFrame, method: str, values: dict[str, F.Column] | None = None) -> DataFrame:
    """Values summed downstream under ``d8`` (pointer doubling) or ``mfd`` / ``dinf`` routing."""
    if method == "d8":
        return dr.flow_accumulation(cells, dr.flow_directions(cells), values)
    return dr.flow_accumulation_dag(cells, dr.flow_edges(cells, method), values)


def flow_accumulation(spark: SparkSession, root: str, method: str = "d8") -> DataFrame:
    """Number of cells draining through each cell, itself included."""
    return accumulate(valid_elevation(spark, root), method)


def flow_accumulation_mfd(spark: SparkSession, root: str) -> DataFrame:
    """Contributing cells of each cell when flow spreads over all lower neighbours."""
    return flow_accumulation(spark, root, "mfd")


def flow_accumulation_dinf(spark: SparkSession, root: str) -> DataFrame:
    """Contributing cells of each cell under D-infinity routing."""
    return flow_accumulation(spark, root, "dinf")


def catchment_area_at_stations(spark: SparkSession, root: str, method: str = "d8") -> DataFrame:
    """Upstream drainage area in square km and cell count at each gauge.

    Under ``mfd`` or ``dinf`` a cell counts by the share of its flow that
    reaches the gauge, so ``n_cells`` is rounded down to whole cells.
    """
    g = grid_of(spark, root, ELEVATION)
    cells = valid_elevation(spark, root)
    acc = accumulate(cells, method, {"catchment_km2": grid_cell_area_m2(g) / 1e6, "n_cells": F.lit(1.0)})
    st = table(spark, root, "gauge_stations").select(
        "station_id",
        F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
               g.col_of("longitude")).alias("px"),
        F.when(F.col("longitude").isNotNull() & F.col("latitude").isNotNull(),
               g.row_of("latitude")).alias("py"))
    j = st.join(acc, ["px", "py"], "left")
    return j.select("station_id", "catchment_km2", F.col("n_cells").cast("long").alias("n_cells"))


def area_normalized_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Observed discharge as runoff depth in mm per day over the catchment."""
    area = catchment_area_at_stations(spark, root).where(
        F.col("catchment_km2").isNotNull() & (F.col("catchment_km2") > 0))
    obs = gg.current_observed(table(spark, root, "gauge_series")).where(
        F.col("discharge").isNotNull())
    j = obs.join(broadcast_if_small(area.select("station_id", "catchment_km2")), "station_id")
    runoff = F.col("discharge") * 86400.0 / (F.col("catchment_km2") * 1e6) * 1000.0
    return j.select("station_id", "obs_date", "discharge", runoff.alias("runoff_mm"))

