"""Explicit schemas and readers for the workspace tables.

Every reader passes an explicit ``StructType`` so that a malformed file
fails fast instead of silently changing a column type, and so that Spark
never has to sample files to infer a schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_FOOTPRINT = T.StructType(
    [T.StructField(n, T.DoubleType()) for n in ("xmin", "ymin", "xmax", "ymax")]
)
_GEOM = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

# Age and sex band names of the population table: ages 0, 1, then 5-year steps to 80.
AGES = (0, 1, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70, 75, 80)
POP_BANDS = tuple(f"F_{a}" for a in AGES) + tuple(f"M_{a}" for a in AGES)


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(),
    "FLOAT": T.FloatType(), "STRING": T.StringType(), "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(), "BOOLEAN": T.BooleanType(),
}


def _fields(spec: str) -> T.StructType:
    """Flat schema from ``"name TYPE, ..."`` without needing a session."""
    out = []
    for part in spec.split(","):
        name, typ = part.split()
        out.append(T.StructField(name, _TYPES[typ.upper()]))
    return T.StructType(out)


SCHEMAS: dict[str, T.StructType] = {
    "scene_catalog": T.StructType(
        [
            T.StructField("scene_id", T.LongType()),
            T.StructField("collection", T.StringType()),
            T.StructField("tile_code", T.StringType()),
            T.StructField("acquired", T.TimestampNTZType()),
            T.StructField("cloud_pct", T.DoubleType()),
            T.StructField("sun_elevation", T.DoubleType()),
            T.StructField("footprint", _FOOTPRINT),
            T.StructField("tags", T.ArrayType(T.StringType())),
        ]
    ),
    "band_pixels": _fields(
        "scene_id BIGINT, acquired TIMESTAMP_NTZ, px BIGINT, py BIGINT, B2 DOUBLE, "
        "B3 DOUBLE, B4 DOUBLE, B8 DOUBLE, B12 DOUBLE, ingested_at TIMESTAMP_NTZ"
    ),
    "cloud_scores": _fields(
        "scene_id BIGINT, acquired TIMESTAMP_NTZ, px BIGINT, py BIGINT, cs DOUBLE"
    ),
    "admin_zones": T.StructType(
        [
            T.StructField("zone_id", T.LongType()),
            T.StructField("iso3", T.StringType()),
            T.StructField("adm1_name", T.StringType()),
            T.StructField("adm2_name", T.StringType()),
            T.StructField("adm3_name", T.StringType()),
            T.StructField("geom", _GEOM),
        ]
    ),
    "layer_catalog": _fields(
        "layer_id STRING, band STRING, year INT, resample_method STRING, crs STRING, "
        "x0 DOUBLE, y0 DOUBLE, dx DOUBLE, dy DOUBLE, width BIGINT, height BIGINT, "
        "units STRING, scale_factor DOUBLE"
    ),
    "layer_cells": _fields(
        "layer_id STRING, ts TIMESTAMP_NTZ, px BIGINT, py BIGINT, value DOUBLE"
    ),
    "population_bands": T.StructType(
        [
            T.StructField("year", T.IntegerType()),
            T.StructField("tile_id", T.StringType()),
            T.StructField("px", T.LongType()),
            T.StructField("py", T.LongType()),
        ]
        + [T.StructField(b, T.FloatType()) for b in POP_BANDS]
    ),
    "rain_brick": T.StructType(
        [
            T.StructField("px", T.LongType()),
            T.StructField("py", T.LongType()),
            T.StructField("month_start", T.DateType()),
        ]
        + [T.StructField(f"band_{i}", T.FloatType()) for i in range(1, 32)]
    ),
    "sightings": _fields(
        "obs_id BIGINT, vernacular_name STRING, longitude DOUBLE, latitude DOUBLE, "
        "individual_count INT, observed_at TIMESTAMP_NTZ"
    ),
    "training_points": _fields(
        "point_id BIGINT, task STRING, batch STRING, x DOUBLE, y DOUBLE, label INT, "
        "collected_at TIMESTAMP_NTZ"
    ),
    "gauge_stations": _fields(
        "station_id STRING, name STRING, latitude DOUBLE, longitude DOUBLE"
    ),
    "gauge_series": _fields(
        "station_id STRING, obs_date DATE, source STRING, run_id STRING, "
        "discharge DOUBLE, reported_at TIMESTAMP_NTZ"
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a workspace folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read workspace table ``name`` from ``root`` with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
