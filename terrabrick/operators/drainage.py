"""Drainage on an elevation grid: D8 flow directions and flow accumulation.

Flow directions (O'Callaghan and Mark, 1984): every cell drains to the
neighbour with the steepest positive drop.  Each cell sends its height to
its eight neighbours, so one aggregation gathers every neighbourhood.

Flow accumulation by pointer doubling: with ``P_k(c)`` the cell 2^k steps
downstream of ``c`` and ``A_k(d)`` the total of cells less than 2^k steps
upstream of ``d`` (itself included),

    A_{k+1}(d) = A_k(d) + sum of A_k(e) over e with P_k(e) = d
    P_{k+1}(e) = P_k(P_k(e))

so the number of rounds is logarithmic in the longest flow path.  Each
round is one aggregation and two joins; lineage is cut with a reliable
checkpoint every round.  The pointer join is many-to-one and its hot keys
(cells many others pass through) are split off and broadcast.

Dispersive routing sends one cell's flow to several neighbours, each with a
fraction:

* ``mfd`` (Quinn et al., 1991): every lower neighbour gets a share
  proportional to ``(tan(slope) * contour length) ** p``, with contour
  length 1/2 for edge and sqrt(2)/4 for corner neighbours and ``p = 1``.
* ``dinf`` (Tarboton, 1997): the steepest downslope direction over the
  eight triangular facets, its flow split between the facet's two cells by
  angle.

With several targets per cell the network is a DAG rather than a tree, so
pointer doubling no longer applies; :func:`flow_accumulation_dag` settles
whole tiles in topological order and passes flow between tiles in rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, new_run_folder
from .sizing import broadcast_if_small, hot_keys_of, join_splitting_hot_keys

# Neighbour offsets (dx, dy) in tie-break order N, NE, E, SE, S, SW, W, NW; N is py - 1.
D8 = ((0, -1), (1, -1), (1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1))


def _neighbourhood(cells: DataFrame, value: str) -> DataFrame:
    """(cx, cy, own, z0..z7): each valid cell with the heights of its eight neighbours.

    Every cell sends its height to its neighbours and one aggregation
    gathers them.  The map-side partial aggregation merges the messages for
    one centre that start in the same input partition, so the shuffle
    carries about one row per cell, not nine.  A neighbour that is missing
    or invalid is NULL.
    """
    msgs = F.array(
        F.struct(F.lit(-1).alias("d"), F.lit(0).alias("ox"), F.lit(0).alias("oy")),
        *[F.struct(F.lit(i).alias("d"), F.lit(ox).alias("ox"), F.lit(oy).alias("oy"))
          for i, (ox, oy) in enumerate(D8)],
    )
    # A cell at (px, py) is neighbour d of the centre (px - ox, py - oy).
    sent = cells.select("px", "py", F.col(value).cast("double").alias("z"),
                        F.explode(msgs).alias("m")).select(
        (F.col("px") - F.col("m.ox")).alias("cx"), (F.col("py") - F.col("m.oy")).alias("cy"),
        F.col("m.d").alias("d"), "z",
    )
    return sent.groupBy("cx", "cy").agg(
        F.max(F.when(F.col("d") == -1, F.col("z"))).alias("own"),
        *[F.max(F.when(F.col("d") == i, F.col("z"))).alias(f"z{i}") for i in range(8)],
    ).where(F.col("own").isNotNull())


def _offset_case(k: str, axis: int) -> str:
    """SQL CASE mapping a direction index to its x (axis 0) or y (axis 1) offset."""
    return f"CASE {k} " + " ".join(f"WHEN {i} THEN {o[axis]}" for i, o in enumerate(D8)) + " END"


def flow_directions(cells: DataFrame, value: str = "value") -> DataFrame:
    """(src_px, src_py, dst_px, dst_py) of each non-sink cell.

    ``cells`` holds one row per valid cell.  drop = (own - neighbour) /
    distance, 1 for edge and sqrt 2 for corner neighbours; ties go to the
    first direction in N, NE, E, SE, S, SW, W, NW order.
    """
    drops = []
    for i, (ox, oy) in enumerate(D8):
        dist = repr(math.sqrt(2.0) if ox and oy else 1.0) + "D"
        drops.append(f"(own - z{i}) / {dist}")
    hood = _neighbourhood(cells, value).selectExpr(
        "cx", "cy", *[f"{e} AS d{i}" for i, e in enumerate(drops)])
    # greatest() skips NULL neighbours; the first direction reaching it wins ties.
    hood = hood.selectExpr("*", f"greatest({', '.join(f'd{i}' for i in range(8))}) AS best").where(
        "best > 0")
    pick = "CASE " + " ".join(f"WHEN d{i} = best THEN {i}" for i in range(8)) + " END"
    return hood.selectExpr("cx", "cy", f"{pick} AS k").selectExpr(
        "cx AS src_px", "cy AS src_py",
        f"cx + {_offset_case('k', 0)} AS dst_px", f"cy + {_offset_case('k', 1)} AS dst_py")


# Contour length of the cell edge facing each neighbour, in cell sizes (Quinn et al., 1991):
# one half for the four edge neighbours, sqrt(2) / 4 for the four corner neighbours.
MFD_CONTOUR_EDGE = 0.5
MFD_CONTOUR_CORNER = math.sqrt(2.0) / 4.0

# The eight triangular facets of D-infinity as (edge neighbour, corner neighbour)
# direction indices, counter-clockwise from east: E-NE, N-NE, N-NW, W-NW, W-SW,
# S-SW, S-SE, E-SE.  Ties between facets go to the first in this order.
DINF_FACETS = ((2, 1), (0, 1), (0, 7), (6, 7), (6, 5), (4, 5), (4, 3), (2, 3))


def _edges_from_targets(hood: DataFrame, targets: str) -> DataFrame:
    """Explode an array<struct<k, w>> of direction indices and fractions into edge rows."""
    return hood.selectExpr("cx", "cy", f"inline({targets})").where("w > 0").selectExpr(
        "cx AS src_px", "cy AS src_py",
        f"cx + {_offset_case('k', 0)} AS dst_px", f"cy + {_offset_case('k', 1)} AS dst_py",
        "w AS fraction")


def flow_edges_mfd(cells: DataFrame, value: str = "value", exponent: float = 1.0) -> DataFrame:
    """Multiple-flow-direction edges (src, dst, fraction); fractions of a cell sum to 1.

    Each neighbour with a positive slope tan = (own - neighbour) / distance
    gets weight ``(tan * contour length) ** exponent``; a cell with no lower
    neighbour is a sink and has no rows.
    """
    terms = []
    for i, (ox, oy) in enumerate(D8):
        corner = bool(ox and oy)
        dist = repr(math.sqrt(2.0) if corner else 1.0) + "D"
        length = repr(MFD_CONTOUR_CORNER if corner else MFD_CONTOUR_EDGE) + "D"
        terms.append(f"CASE WHEN own > z{i} THEN power((own - z{i}) / {dist} * {length}, "
                     f"{float(exponent)!r}D) ELSE 0D END")
    hood = _neighbourhood(cells, value).selectExpr(
        "cx", "cy", *[f"coalesce({t}, 0D) AS t{i}" for i, t in enumerate(terms)])
    total = " + ".join(f"t{i}" for i in range(8))
    hood = hood.selectExpr("*", f"{total} AS total").where("total > 0")
    targets = "array(" + ", ".join(
        f"named_struct('k', {i}, 'w', t{i} / total)" for i in range(8)) + ")"
    return _edges_from_targets(hood, targets)


def flow_edges_dinf(cells: DataFrame, value: str = "value") -> DataFrame:
    """D-infinity edges (src, dst, fraction): at most two per cell, fractions summing to 1.

    For facet (e1 edge, e2 corner) with unit cell sides: s1 = own - e1,
    s2 = e1 - e2, angle r = atan2(s2, s1) and slope sqrt(s1^2 + s2^2); an
    angle below 0 is clamped to the edge cell (slope s1), above pi/4 to the
    corner cell (slope (own - e2) / sqrt 2).  The steepest facet with a
    positive slope wins; a facet counts only when both of its cells are
    valid.  Its flow goes ``1 - r / (pi/4)`` to the edge cell and
    ``r / (pi/4)`` to the corner cell.
    """
    quarter = repr(math.pi / 4.0) + "D"
    root2 = repr(math.sqrt(2.0)) + "D"
    cols = []
    for f, (e, c) in enumerate(DINF_FACETS):
        s1, s2 = f"(own - z{e})", f"(z{e} - z{c})"
        raw = f"atan2({s2}, {s1})"
        cols.append(f"CASE WHEN {raw} < 0D THEN 0D WHEN {raw} > {quarter} THEN {quarter} "
                    f"ELSE {raw} END AS r{f}")
        cols.append(f"CASE WHEN {raw} < 0D THEN {s1} WHEN {raw} > {quarter} THEN "
                    f"(own - z{c}) / {root2} ELSE sqrt({s1} * {s1} + {s2} * {s2}) END AS s{f}")
    hood = _neighbourhood(cells, value).selectExpr("cx", "cy", *cols)
    hood = hood.selectExpr("*", f"greatest({', '.join(f's{f}' for f in range(8))}) AS best").where(
        "best > 0")
    pick = "CASE " + " ".join(f"WHEN s{f} = best THEN {f}" for f in range(8)) + " END"
    hood = hood.selectExpr("cx", "cy", f"{pick} AS f", *[f"r{f}" for f in range(8)])
    angle = "CASE f " + " ".join(f"WHEN {f} THEN r{f}" for f in range(8)) + " END"
    edge_k = "CASE f " + " ".join(f"WHEN {f} THEN {e}" for f, (e, _) in enumerate(DINF_FACETS)) + " END"
    corner_k = "CASE f " + " ".join(f"WHEN {f} THEN {c}" for f, (_, c) in enumerate(DINF_FACETS)) + " END"
    hood = hood.selectExpr("cx", "cy", f"{angle} / {quarter} AS a", f"{edge_k} AS ke",
                           f"{corner_k} AS kc")
    targets = "array(named_struct('k', ke, 'w', 1D - a), named_struct('k', kc, 'w', a))"
    return _edges_from_targets(hood, targets)


def flow_edges(cells: DataFrame, method: str = "d8", value: str = "value") -> DataFrame:
    """Drainage edges (src_px, src_py, dst_px, dst_py, fraction) by ``d8``, ``mfd`` or ``dinf``."""
    if method == "d8":
        return flow_directions(cells, value).withColumn("fraction", F.lit(1.0))
    if method == "mfd":
        return flow_edges_mfd(cells, value)
    if method == "dinf":
        return flow_edges_dinf(cells, value)
    raise ValueError(f"unknown flow routing method: {method!r} (use d8, mfd or dinf)")


def flow_accumulation(cells: DataFrame, directions: DataFrame,
                      values: dict[str, F.Column] | None = None,
                      max_rounds: int = 64) -> DataFrame:
    """Accumulate values downstream: each cell's own value plus all upstream cells.

    ``cells`` holds one row per valid cell (px, py, ...); ``values`` maps
    output names to per-cell expressions (default ``accumulation`` = 1).
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    values = values or {"accumulation": F.lit(1.0)}
    names = list(values)
    nodes = cells.select(
        F.struct("px", "py").alias("c"), *[values[n].cast("double").alias(n) for n in names]
    )
    ptr = directions.select(
        F.struct(F.col("src_px").alias("px"), F.col("src_py").alias("py")).alias("c"),
        F.struct(F.col("dst_px").alias("px"), F.col("dst_py").alias("py")).alias("p"),
    )
    state = nodes.join(ptr, "c", "left").checkpoint()
    for _ in range(max_rounds):
        # One row per ancestor with the totals arriving from exactly 2^k upstream
        # and how many cells send them; it also tells when every pointer is gone.
        inflow = state.where(F.col("p").isNotNull()).groupBy(F.col("p").alias("c")).agg(
            *[F.sum(n).alias(f"_in_{n}") for n in names], F.count(F.lit(1)).alias("_n")
        ).checkpoint()
        total, hot = hot_keys_of(inflow.withColumnRenamed("c", "p"), "p", "_n")
        if total == 0:
            break
        hop = state.select(F.col("c").alias("p"), F.col("p").alias("_pp"))
        # Many cells can share one ancestor (a large basin's outlet), so the
        # pointer join splits hot ancestors off the shuffle.  Cells whose path
        # has ended have no pointer to follow and stay out of it.
        moving = join_splitting_hot_keys(state.where(F.col("p").isNotNull()), hop, "p", hot, "left")
        ended = state.where(F.col("p").isNull()).withColumn("_pp", F.col("p"))
        nxt = (
            moving.unionByName(ended)
            .join(inflow, "c", "left")
            .select(
                "c",
                *[(F.col(n) + F.coalesce(F.col(f"_in_{n}"), F.lit(0.0))).alias(n) for n in names],
                F.col("_pp").alias("p"),
            )
        )
        state = nxt.checkpoint()
    else:
        raise RuntimeError("flow accumulation did not converge; is the network acyclic?")
    return state.select(F.col("c.px").alias("px"), F.col("c.py").alias("py"), *names)


def flow_accumulation_dag(cells: DataFrame, edges: DataFrame,
                          values: dict[str, F.Column] | None = None,
                          tile: int = 256, max_rounds: int | None = None) -> DataFrame:
    """Accumulate values downstream over fractional edges (src, dst, fraction).

    accumulation(d) = value(d) + sum of fraction(e, d) * accumulation(e)
    over the cells e draining into d.  The grid is cut into ``tile`` x
    ``tile`` tiles anchored at the data's corner, and each tile's graph (at
    most eight out-edges per cell) is stored once, partitioned by tile.
    Every round solves each tile that receives flow, in topological order
    inside the tile (see :mod:`.tile_flow`), and sends on only the flow
    that crosses a tile border.  Accumulation is linear, so a cell's result
    is the sum of its amounts over all rounds, and each round may use its
    own tiling: odd rounds use tiles shifted by half a tile, so flow running
    along a border of one tiling moves inside the tiles of the other.
    Rounds therefore follow the tile borders crossed along the longest flow
    path, not its length in cells.  Each round's amounts go to a run folder
    and its border flows are checkpointed.
    """
    from . import tile_flow

    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    values = values or {"accumulation": F.lit(1.0)}
    names = list(values)
    nodes = cells.select("px", "py", *[values[n].cast("double").alias(n) for n in names])
    n_cells, x0, y0 = nodes.agg(F.count(F.lit(1)), F.min("px"), F.min("py")).first()
    if n_cells == 0:
        return nodes
    half = tile // 2
    origins = [(x0, y0), (x0 - half, y0 - half)] if half else [(x0, y0)]

    def tiles(origin):
        ox, oy = origin
        return [F.floor((F.col("px") - F.lit(ox)) / tile).cast("long").alias("tile_x"),
                F.floor((F.col("py") - F.lit(oy)) / tile).cast("long").alias("tile_y")]

    e = edges.select(F.col("src_px").alias("px"), F.col("src_py").alias("py"), "dst_px", "dst_py",
                     F.col("fraction").cast("double").alias("w"))
    graph = nodes.select("px", "py").join(e, ["px", "py"], "left")
    graphs = [graph.select(*tiles(o), "px", "py", "dst_px", "dst_py", "w")
              .repartition("tile_x", "tile_y").checkpoint() for o in origins]
    limit = n_cells + 1 if max_rounds is None else max_rounds
    schema = "kind int, px long, py long, " + ", ".join(f"{n} double" for n in names)

    def solver(origin):
        def solve(g, arriving):
            return tile_flow.solve_tile(g, arriving, names, tile, origin)
        return solve

    folder = new_run_folder(spark, "flow_accumulation")
    arriving = nodes
    rounds = 0
    while rounds == 0 or not arriving.isEmpty():
        if rounds >= limit:
            raise RuntimeError("flow accumulation did not finish; is the network acyclic?")
        origin = origins[rounds % len(origins)]
        part, here = graphs[rounds % len(origins)], arriving.select(*tiles(origin), "px", "py", *names)
        if rounds:
            touched = broadcast_if_small(here.select("tile_x", "tile_y").distinct())
            part = part.join(touched, ["tile_x", "tile_y"], "left_semi")
        out = part.groupBy("tile_x", "tile_y").cogroup(here.groupBy("tile_x", "tile_y")) \
            .applyInPandas(solver(origin), schema).checkpoint()
        out.where("kind = 0").select("px", "py", *names).write.parquet(f"{folder}/round={rounds}")
        arriving = out.where("kind = 1").select("px", "py", *names)
        rounds += 1
    got = spark.read.schema(f"px long, py long, {', '.join(f'{n} double' for n in names)}") \
        .parquet(folder).groupBy("px", "py").agg(*[F.sum(n).alias(n) for n in names])
    return nodes.select("px", "py").join(got, ["px", "py"], "left").select(
        "px", "py", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


def first_stop_downstream(cells: DataFrame, directions: DataFrame, stops: DataFrame,
                          max_rounds: int = 64) -> DataFrame:
    """(px, py, stop): the first of ``stops`` on each cell's way down, the cell itself included.

    ``stops`` holds one row per (px, py); ``stop`` is a struct of both.  Cells
    whose way down meets no stop have no row.  Pointers double each round, as in
    :func:`flow_accumulation`, but end at a stop.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    here = F.struct("px", "py")
    down = directions.select(F.struct(F.col("src_px").alias("px"), F.col("src_py").alias("py")).alias("c"),
                             F.struct(F.col("dst_px").alias("px"), F.col("dst_py").alias("py")).alias("p"))
    state = cells.select(here.alias("c")).join(down, "c", "left").join(
        stops.select(here.alias("c"), here.alias("stop")), "c", "left")
    state = state.select("c", "stop", F.when(F.col("stop").isNull(), F.col("p")).alias("p")).where(
        "stop IS NOT NULL OR p IS NOT NULL").checkpoint()
    for _ in range(max_rounds):
        moving = state.where("p IS NOT NULL").select("c", "p")
        total, hot = hot_keys_of(moving.groupBy("p").agg(F.count(F.lit(1)).alias("n")).checkpoint(), "p")
        if total == 0:
            return state.select("c.px", "c.py", "stop")
        hop = state.select(F.col("c").alias("p"), "stop", F.col("p").alias("next"))
        moved = join_splitting_hot_keys(moving, hop, "p", hot, "inner").select(
            "c", "stop", F.col("next").alias("p"))
        state = state.where("p IS NULL").unionByName(moved).checkpoint()
    raise RuntimeError("the way down did not end; is the network acyclic?")


def stops_downstream(next_stop: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(stop, below): every stop with itself and all stops further down.

    ``next_stop`` has one row per ``stop`` with the next one down, ``below``
    (NULL for the last).  The number of rounds is logarithmic in the longest
    chain of stops.
    """
    ensure_checkpoint_dir(next_stop.sparkSession)
    reached = next_stop.select("stop", F.col("stop").alias("below"))
    jump = next_stop.where("below IS NOT NULL").checkpoint()
    for _ in range(max_rounds):
        if jump.isEmpty():
            return reached
        via = jump.select("stop", F.col("below").alias("via"))
        further = via.join(reached.withColumnRenamed("stop", "via"), "via").select("stop", "below")
        reached = reached.unionByName(further).checkpoint()
        jump = via.join(jump.withColumnRenamed("stop", "via"), "via").select("stop", "below").checkpoint()
    raise RuntimeError("the chain of stops did not end; is the network acyclic?")
