"""Jobs over several layers against plain loops over whole small tables."""

import math
from collections import defaultdict

import pandas as pd
import pytest

from terrabrick.functions.names import normalize_name
from terrabrick.plans import environment, zonal


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


def rows(root, name):
    return pd.read_parquet(f"{root}/{name}.parquet")


def valid(v, low=0.0, high=math.inf):
    return v is not None and not math.isnan(v) and low <= v <= high


@pytest.fixture(scope="module")
def zones_of(spark, root):
    found = defaultdict(list)
    for r in zonal.zone_cover(spark, root).collect():
        found[r.px, r.py].append(r.zone_id)
    return found


def grid(root, layer, band=None):
    """The catalogue row without a year, or else that of the first one."""
    found = rows(root, "layer_catalog").query("layer_id == @layer")
    found = found[found.band == band] if band else found
    return found.sort_values("year", na_position="first").iloc[0]


def test_vegetation_condition(spark, root, zones_of):
    key = ["scene_id", "px", "py"]
    clear = {tuple(r) for r in rows(root, "cloud_scores").query("cs >= 0.5")[key].itertuples(index=False)}
    values = defaultdict(list)
    for r in rows(root, "band_pixels").drop_duplicates(key).itertuples():
        if (r.scene_id, r.px, r.py) in clear and valid(r.B4, 0, 1e4) and valid(r.B8, 0, 1e4) and r.B4 + r.B8 > 0:
            for z in zones_of[r.px, r.py]:
                values[z, r.acquired.year, r.acquired.month].append((r.B8 - r.B4) / (r.B8 + r.B4))
    means = {k: sum(v) / len(v) for k, v in values.items()}
    found = environment.vegetation_condition(spark, root).collect()
    assert len(found) == len(means) > 0
    for r in found:
        k = (r.zone_id, r.month.year, r.month.month)
        assert (r.n_values, r.mean_ndvi) == (len(values[k]), pytest.approx(means[k]))
        others = [v for (z, y, m), v in means.items() if (z, m) == (k[0], k[2]) and y != k[1]]
        if not others:
            assert r.baseline is r.anomaly is r.vci is None
        else:
            assert r.baseline == pytest.approx(sum(others) / len(others))
            assert r.anomaly == pytest.approx(r.mean_ndvi - r.baseline)
            low, high = min(*others, means[k]), max(*others, means[k])
            assert r.vci == pytest.approx(100 * (means[k] - low) / (high - low), abs=1e-6)


def test_people_without_light(spark, root, zones_of):
    g = grid(root, "night_radiance", "avg_rad")
    lights = rows(root, "layer_cells").query("layer_id == 'night_radiance'").drop_duplicates(["ts", "px", "py"])
    lights = lights[lights.ts.dt.year == 2023].dropna(subset=["value"]).groupby(["px", "py"]).value.mean().to_dict()
    people = rows(root, "population_bands").query("year == 2023")
    bands = people.filter(regex="^[FM]_").astype("float64").clip(lower=0).fillna(0).sum(axis=1)
    pixels = people.assign(n=bands).groupby(["px", "py"]).n.mean()
    want = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for (px, py), n in pixels.items():
        x, y = 34 + (px + 0.5) / 512, 1 - (py + 0.5) / 512
        light = lights.get((math.floor((x - g.x0) / g.dx), math.floor((y - g.y0) / g.dy)))
        for z in zones_of[px, py]:
            want[z][0] += n
            want[z][1] += n * (light is not None and light < 1 - 1e-9)
            want[z][2] += n * (light is None)
            want[z][3] += n * (light is not None)
    found = environment.people_without_light(spark, root).collect()
    assert len(found) == len(rows(root, "admin_zones"))
    for r in found:
        total, dark, unknown, known = want[r.zone_id]
        assert (r.people, r.people_dark, r.people_unknown) == pytest.approx((total, dark, unknown))
        assert r.share_dark == (pytest.approx(dark / known) if known else None)


def test_sighting_covariates(spark, root):
    cells = rows(root, "layer_cells")
    cells = cells[cells.layer_id.isin(["elevation", "tree_cover", "land_class", "tmmx"])]
    values = {(r.layer_id, None if pd.isna(r.ts) else (r.ts.year, r.ts.month), r.px, r.py): r.value
              for r in cells.itertuples() if valid(r.value, -1e300) and r.value not in (-32768, -9999, -99999)}
    rain = {(r["px"], r["py"], r["month_start"].year, r["month_start"].month): r for r in rows(root, "rain_brick").to_dict("records")}
    found = {r.obs_id: r for r in environment.sighting_covariates(spark, root).collect()}
    sightings = rows(root, "sightings").drop_duplicates("obs_id")
    assert len(found) == len(sightings)
    scale, seen = grid(root, "tmmx").scale_factor, 0
    for s in sightings.itertuples():
        r, month = found[s.obs_id], (s.observed_at.year, s.observed_at.month)
        assert r.species == (None if pd.isna(s.vernacular_name) else normalize_name(s.vernacular_name))
        want = dict.fromkeys(("elevation", "tree_cover", "land_class", "tmmx"))
        wet = None
        if not (pd.isna(s.longitude) or pd.isna(s.latitude)):
            for layer in want:
                g = grid(root, layer) if (root, layer) not in GRIDS else GRIDS[root, layer]
                GRIDS[root, layer] = g
                at = math.floor((s.longitude - g.x0) / g.dx), math.floor((s.latitude - g.y0) / g.dy)
                want[layer] = values.get((layer, month if layer == "tmmx" else None, *at))
            brick = rain.get((math.floor((s.longitude - 34) * 64), math.floor((s.latitude - 1) * -64), *month))
            wet = brick and brick[f"band_{s.observed_at.day}"]
        assert (r.elevation, r.tree_cover, r.land_class) == (want["elevation"], want["tree_cover"], want["land_class"])
        assert r.tmax_c == (None if want["tmmx"] is None else pytest.approx(want["tmmx"] * scale))
        assert r.rain_mm == (wet if wet is not None and valid(wet) else None)
        seen += r.rain_mm is not None
    assert seen


GRIDS: dict = {}


def test_complete_rain_map(spark, root):
    known, days = {}, set()
    for r in rows(root, "rain_brick").to_dict("records"):
        for day in range(1, r["month_start"].replace(day=28).day + 4):
            try:
                date = r["month_start"].replace(day=day)
            except ValueError:
                continue
            days.add((r["px"], r["py"], date))
            if valid(v := r[f"band_{day}"]):
                known[r["px"], r["py"], date] = v
    found = environment.complete_rain_map(spark, root).collect()
    assert {(r.px, r.py, r.date) for r in found} == days and len(found) == len(days)
    around = [(i, j) for i in range(-3, 4) for j in range(-3, 4) if 0 < i * i + j * j <= 9]
    for r in found:
        own = known.get((r.px, r.py, r.date))
        near = [(1 / (i * i + j * j), known[k]) for i, j in around if (k := (r.px + i, r.py + j, r.date)) in known] if own is None else []
        assert r.filled == bool(near)
        assert r.rain_mm == (own if own is not None else pytest.approx(
            sum(w * v for w, v in near) / sum(w for w, _ in near)) if near else None)


def test_adjusted_areas_add_up(spark, root):
    found = environment.adjusted_class_areas(spark, root).collect()
    assert sum(r.mapped_km2 for r in found) == pytest.approx(sum(r.adjusted_km2 for r in found)) and found
    for r in found:
        assert r.margin_km2 >= 0 and (r.users_accuracy is None) == (r.mapped_km2 == 0)


def test_adjusted_areas_of_a_known_case(spark, monkeypatch):
    # A published kind of example: 3 classes mapped, one with a single point, labels that no map class has.
    pairs = [(1, 1, 8), (2, 1, 2), (1, 2, 1), (2, 2, 3), (9, 2, 1), (3, 3, 1)]
    monkeypatch.setattr(environment, "confusion_matrix", lambda *_: spark.createDataFrame(
        pairs, "actual int, predicted int, n long"))
    cells = spark.createDataFrame([(1.0, i) for i in range(60)] + [(2.0, i) for i in range(40)] + [(3.0, 1)], "value double, py long")
    monkeypatch.setattr(environment, "class_cells", lambda *_: (cells, None))
    monkeypatch.setattr(environment, "grid_cell_area_m2", lambda _: environment.F.lit(1e6))
    found = {r["class"]: tuple(r)[1:] for r in environment.adjusted_class_areas(spark, "").collect()}
    margin = lambda *parts: 1.96 * math.sqrt(sum(w * w * q * (1 - q) / (n - 1) for w, q, n in parts))
    assert found == {
        1: pytest.approx((60, 60 * 0.8 + 40 * 0.2, margin((60, 0.8, 10), (40, 0.2, 5)), 0.8, 60 * 0.8 / 56)),
        2: pytest.approx((40, 60 * 0.2 + 40 * 0.6, margin((60, 0.2, 10), (40, 0.6, 5)), 0.6, 40 * 0.6 / 36)),
        9: (0.0, pytest.approx(8), pytest.approx(margin((40, 0.2, 5))), None, 0.0)}
