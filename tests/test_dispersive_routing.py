"""Multiple-flow-direction and D-infinity routing, and accumulation over fractional edges."""

import math
import random

import pytest
from pyspark.sql import functions as F

from terrabrick.operators import drainage as dr

NEIGHBOURS = [(0, -1), (1, -1), (1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1)]


def random_dem(seed, n=12, holes=10):
    """A bumpy slope with a few invalid cells removed."""
    rng = random.Random(seed)
    z = {(x, y): 2.0 * y + abs(x - n / 2) + 3.0 * rng.random() for x in range(n) for y in range(n)}
    for _ in range(holes):
        z.pop((rng.randrange(n), rng.randrange(n)), None)
    return z


def mfd_by_hand(z, p=1.0):
    edges = {}
    for (x, y), own in z.items():
        w = {}
        for ox, oy in NEIGHBOURS:
            nb = z.get((x + ox, y + oy))
            if nb is None or nb >= own:
                continue
            corner = ox != 0 and oy != 0
            tan = (own - nb) / (math.sqrt(2) if corner else 1.0)
            w[(x + ox, y + oy)] = (tan * (math.sqrt(2) / 4 if corner else 0.5)) ** p
        total = sum(w.values())
        for d, v in w.items():
            edges[((x, y), d)] = v / total
    return edges


def dinf_by_hand(z):
    # Facets as (edge offset, corner offset), counter-clockwise from east.
    facets = [((1, 0), (1, -1)), ((0, -1), (1, -1)), ((0, -1), (-1, -1)), ((-1, 0), (-1, -1)),
              ((-1, 0), (-1, 1)), ((0, 1), (-1, 1)), ((0, 1), (1, 1)), ((1, 0), (1, 1))]
    edges = {}
    for (x, y), own in z.items():
        best = None
        for e, c in facets:
            e1, e2 = z.get((x + e[0], y + e[1])), z.get((x + c[0], y + c[1]))
            if e1 is None or e2 is None:
                continue
            s1, s2 = own - e1, e1 - e2
            r = math.atan2(s2, s1)
            s = math.hypot(s1, s2)
            if r < 0:
                r, s = 0.0, s1
            elif r > math.pi / 4:
                r, s = math.pi / 4, (own - e2) / math.sqrt(2)
            if s > 0 and (best is None or s > best[0]):
                best = (s, r, e, c)
        if best is None:
            continue
        _, r, e, c = best
        a = r / (math.pi / 4)
        for off, frac in ((e, 1 - a), (c, a)):
            if frac > 0:
                edges[((x, y), (x + off[0], y + off[1]))] = frac
    return edges


def accumulate_by_hand(z, edges):
    acc = {c: 1.0 for c in z}
    for c in sorted(z, key=lambda k: -z[k]):
        for (s, d), w in edges.items():
            if s == c:
                acc[d] += w * acc[c]
    return acc


def cells_of(spark, z):
    return spark.createDataFrame([(x, y, v) for (x, y), v in z.items()],
                                 "px long, py long, value double")


def edges_of(df):
    return {((r["src_px"], r["src_py"]), (r["dst_px"], r["dst_py"])): r["fraction"]
            for r in df.collect()}


def edges_df(spark, edges):
    return spark.createDataFrame([(s[0], s[1], d[0], d[1], w) for (s, d), w in edges.items()],
                                 "src_px long, src_py long, dst_px long, dst_py long, fraction double")


def assert_close_maps(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12), k


@pytest.mark.parametrize("seed", [1, 2])
def test_mfd_edges_match_hand_rule(spark, seed):
    z = random_dem(seed)
    assert_close_maps(edges_of(dr.flow_edges_mfd(cells_of(spark, z))), mfd_by_hand(z))


@pytest.mark.parametrize("seed", [1, 2])
def test_dinf_edges_match_hand_rule(spark, seed):
    z = random_dem(seed)
    assert_close_maps(edges_of(dr.flow_edges_dinf(cells_of(spark, z))), dinf_by_hand(z))


def test_mfd_exponent(spark):
    z = random_dem(3, n=6, holes=2)
    got = edges_of(dr.flow_edges_mfd(cells_of(spark, z), exponent=1.1))
    assert_close_maps(got, mfd_by_hand(z, p=1.1))


def test_mfd_two_lower_neighbours(spark):
    # Centre 10; north is 9 (drop 1) and east 8 (drop 2); every other neighbour is higher.
    z = {(x, y): 11.0 for x in range(3) for y in range(3)}
    z[(1, 1)], z[(1, 0)], z[(2, 1)] = 10.0, 9.0, 8.0
    got = edges_of(dr.flow_edges_mfd(cells_of(spark, z)).where("src_px = 1 AND src_py = 1"))
    assert got == pytest.approx({((1, 1), (1, 0)): 1 / 3, ((1, 1), (2, 1)): 2 / 3})


def test_dinf_splits_by_angle_on_a_tilted_plane(spark):
    # A plane falling towards 30 degrees north of east; north is py - 1.
    t = math.radians(30)
    z = {(x, y): -(x * math.cos(t) - y * math.sin(t)) for x in range(3) for y in range(3)}
    got = edges_of(dr.flow_edges_dinf(cells_of(spark, z)).where("src_px = 1 AND src_py = 1"))
    assert got == pytest.approx({((1, 1), (2, 1)): 1 / 3, ((1, 1), (2, 0)): 2 / 3})


def test_dinf_straight_down_an_axis_uses_one_cell(spark):
    z = {(x, y): float(-x) for x in range(3) for y in range(3)}
    got = edges_of(dr.flow_edges_dinf(cells_of(spark, z)).where("src_px = 1 AND src_py = 1"))
    assert got == {((1, 1), (2, 1)): 1.0}


@pytest.mark.parametrize("method", ["mfd", "dinf"])
def test_fractions_sum_to_one(spark, method):
    z = random_dem(4)
    e = dr.flow_edges(cells_of(spark, z), method)
    sums = e.groupBy("src_px", "src_py").agg(F.sum("fraction").alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) for r in sums)


@pytest.mark.parametrize("method,tile", [("mfd", 256), ("mfd", 1), ("mfd", 5), ("dinf", 4), ("d8", 3)])
def test_dag_accumulation_matches_elevation_order(spark, method, tile):
    z = random_dem(5)
    cells = cells_of(spark, z)
    edges = dr.flow_edges(cells, method)
    got = {(r["px"], r["py"]): r["accumulation"]
           for r in dr.flow_accumulation_dag(cells, edges, tile=tile).collect()}
    want = accumulate_by_hand(z, edges_of(edges))
    assert_close_maps(got, want)
    # Every unit of flow ends in a sink, so sinks hold the whole total.
    sinks = set(z) - {s for s, _ in edges_of(edges)}
    assert sum(got[c] for c in sinks) == pytest.approx(len(z))


def test_dag_accumulation_equals_pointer_doubling_on_d8(spark):
    z = random_dem(6)
    cells = cells_of(spark, z)
    a = {(r["px"], r["py"]): r["accumulation"]
         for r in dr.flow_accumulation(cells, dr.flow_directions(cells)).collect()}
    b = {(r["px"], r["py"]): r["accumulation"]
         for r in dr.flow_accumulation_dag(cells, dr.flow_edges(cells, "d8")).collect()}
    assert_close_maps(b, a)


def test_dag_accumulation_chain_and_split(spark):
    # a -> b (whole), b -> c and d (half each); values 1, 2, 3, 4.
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 0, 2.0), (2, 0, 3.0), (2, 1, 4.0)],
                                  "px long, py long, v double")
    edges = edges_df(spark, {((0, 0), (1, 0)): 1.0, ((1, 0), (2, 0)): 0.5, ((1, 0), (2, 1)): 0.5})
    for tile in (1, 2, 256):
        got = {(r["px"], r["py"]): r["acc"]
               for r in dr.flow_accumulation_dag(cells, edges, {"acc": F.col("v")}, tile=tile).collect()}
        assert got == {(0, 0): 1.0, (1, 0): 3.0, (2, 0): 4.5, (2, 1): 5.5}


def test_dag_accumulation_keeps_cells_with_nothing_to_pass(spark):
    # A zero value and a cell whose only edge leads to a missing cell.
    cells = spark.createDataFrame([(0, 0, 0.0), (1, 0, 2.0), (-3, 7, 1.5)], "px long, py long, v double")
    edges = edges_df(spark, {((0, 0), (1, 0)): 1.0, ((-3, 7), (-4, 7)): 1.0})
    for tile in (1, 256):
        got = {(r["px"], r["py"]): r["acc"]
               for r in dr.flow_accumulation_dag(cells, edges, {"acc": F.col("v")}, tile=tile).collect()}
        assert got == {(0, 0): 0.0, (1, 0): 2.0, (-3, 7): 1.5}


def test_dag_accumulation_rejects_a_cycle(spark):
    cells = spark.createDataFrame([(0, 0), (1, 0)], "px long, py long")
    edges = edges_df(spark, {((0, 0), (1, 0)): 1.0, ((1, 0), (0, 0)): 1.0})
    for tile in (1, 256):
        with pytest.raises(Exception):
            dr.flow_accumulation_dag(cells, edges, tile=tile)


def test_unknown_routing_method(spark):
    with pytest.raises(ValueError):
        dr.flow_edges(spark.createDataFrame([(0, 0, 1.0)], "px long, py long, value double"), "d16")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_routing_jobs_on_workspaces(spark, data_dir, folder):
    import os

    from terrabrick.plans import drainage

    root = os.path.join(data_dir, folder)
    cells = {(r["px"], r["py"]) for r in drainage.valid_elevation(spark, root).collect()}
    d8 = {(r["px"], r["py"]): r["accumulation"]
          for r in drainage.flow_accumulation(spark, root).collect()}
    for method, edges_job, acc_job in (
            ("mfd", drainage.flow_edges_mfd, drainage.flow_accumulation_mfd),
            ("dinf", drainage.flow_edges_dinf, drainage.flow_accumulation_dinf)):
        edges = edges_of(edges_job(spark, root))
        assert {s for s, _ in edges} <= cells and {d for _, d in edges} <= cells
        acc = {(r["px"], r["py"]): r["accumulation"] for r in acc_job(spark, root).collect()}
        assert set(acc) == cells == set(d8)
        sinks = cells - {s for s, _ in edges}
        assert sum(acc[c] for c in sinks) == pytest.approx(len(cells)), method
        assert all(v >= 1.0 - 1e-9 for v in acc.values())


def test_neighbourhood_matches_lookup(spark):
    z = random_dem(8, n=11, holes=12)
    z[(-2, -1)] = 99.0  # a lone cell left of and above the rest
    got = {(r["cx"], r["cy"]): tuple(r[f"z{i}"] for i in range(8)) + (r["own"],)
           for r in dr._neighbourhood(cells_of(spark, z), "value").collect()}
    want = {(x, y): tuple(z.get((x + ox, y + oy)) for ox, oy in NEIGHBOURS) + (v,)
            for (x, y), v in z.items()}
    assert got == want
