"""Burned area after a made-up fire that crosses the border of two made-up countries."""

import datetime as dt
import math

import pytest

from terrabrick.functions.area import EARTH_RADIUS_M
from terrabrick.plans import composites
from terrabrick.sources.tables import SCHEMAS

BEFORE, AFTER = dt.datetime(2023, 1, 10), dt.datetime(2023, 3, 1)
GREEN, BURNED = (3000.0, 1000.0), (1500.0, 1500.0)


def square(west, east):
    return [[[[west, 1.0], [east, 1.0], [east, 0.0], [west, 0.0], [west, 1.0]]]]


@pytest.fixture()
def workspace(spark, scratch):
    def store(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")

    store("layer_catalog", [("base_optical", None, None, "none", "EPSG:4326", 34.0, 1.0, 0.1, -0.1, 10, 10, "", 1.0)])
    store("admin_zones", [(1, "AAA", "a", "a", "a", square(34.0, 34.5)), (2, "BBB", "b", "b", "b", square(34.5, 35.0))])
    # Pixels 0 to 3 lie in the first country, 7 in the second.  2 stays green, 3 is under clouds after the fire.
    after = {0: BURNED, 1: BURNED, 2: GREEN, 3: BURNED, 7: BURNED}
    pixels = [(1, BEFORE, px, 0, *GREEN) for px in after] + [(2, AFTER, px, 0, *v) for px, v in after.items()]
    store("band_pixels", [(s, t, px, py, 500.0, 500.0, 500.0, b8, b12, t) for s, t, px, py, b8, b12 in pixels])
    store("cloud_scores", [(s, t, px, py, 0.2 if (s, px) == (2, 3) else 0.9) for s, t, px, py, *_ in pixels])
    return scratch


def test_only_clear_burned_pixels_of_the_country_count(spark, workspace):
    step = math.radians(0.1)
    hectares = EARTH_RADIUS_M**2 * step * (math.sin(math.radians(1.0)) - math.sin(math.radians(0.9))) / 1e4
    for country, n in (("AAA", 2), ("BBB", 1)):
        r = composites.burned_area(spark, workspace, iso3=country).first()
        assert r.n_burned == n and r.burned_ha == pytest.approx(n * hectares)
