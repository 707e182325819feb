"""Per-tile solve of downstream accumulation, run by ``applyInPandas`` on executors.

One call receives the drainage graph of one tile (a row per cell and
out-edge) and the flow arriving at its cells in this round.  It settles
the tile's cells in topological order (Kahn's algorithm, one vectorised
step per level), so flow that stays inside the tile is passed on within
the call, and returns:

* kind 0: the amount each cell of the tile received and passed through
  in this round (the round's share of its accumulation), and
* kind 1: the flow leaving the tile, addressed to cells of other tiles.

Accumulation is linear in the arriving flow, so the final value of a cell
is the sum of its kind-0 amounts over all rounds.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

_SHIFT = np.int64(1 << 32)
_OFFSET = np.int64(1 << 31)


def _keys(px: pd.Series, py: pd.Series) -> np.ndarray:
    return px.to_numpy(np.int64) * _SHIFT + (py.to_numpy(np.int64) + _OFFSET)


def solve_tile(graph: pd.DataFrame, arriving: pd.DataFrame, names: list[str],
               tile: int, origin: tuple[int, int] = (0, 0)) -> pd.DataFrame:
    """Settle one tile: see the module docstring.  Raises on a cycle inside the tile.

    Tiles are ``tile`` cells wide, counted from ``origin`` (px, py).
    """
    cols = ["kind", "px", "py", *names]
    if graph.empty or arriving.empty:
        return pd.DataFrame({c: pd.Series(dtype="int32" if c == "kind" else
                                          "int64" if c in ("px", "py") else "float64")
                             for c in cols})
    src = _keys(graph["px"], graph["py"])
    nodes, src_idx = np.unique(src, return_inverse=True)
    n = len(nodes)
    has = graph["dst_px"].notna().to_numpy()
    dpx = graph["dst_px"].to_numpy()[has].astype(np.int64)
    dpy = graph["dst_py"].to_numpy()[has].astype(np.int64)
    w = graph["w"].to_numpy()[has].astype(np.float64)
    e_src = src_idx[has]
    dkey = dpx * _SHIFT + (dpy + _OFFSET)
    pos = np.minimum(np.searchsorted(nodes, dkey), n - 1)
    inside = nodes[pos] == dkey
    tx, ty = graph["tile_x"].iloc[0], graph["tile_y"].iloc[0]
    leaves = ~inside & ((np.floor_divide(dpx - origin[0], tile) != tx)
                        | (np.floor_divide(dpy - origin[1], tile) != ty))

    amount = np.zeros((n, len(names)))
    akey = _keys(arriving["px"], arriving["py"])
    apos = np.minimum(np.searchsorted(nodes, akey), n - 1)
    hit = nodes[apos] == akey
    np.add.at(amount, apos[hit], arriving[names].to_numpy(np.float64)[hit])

    # Internal edges as adjacency lists ordered by source.
    i_src, i_dst, i_w = e_src[inside], pos[inside], w[inside]
    order = np.argsort(i_src, kind="stable")
    i_src, i_dst, i_w = i_src[order], i_dst[order], i_w[order]
    starts = np.searchsorted(i_src, np.arange(n + 1))

    def out_edges(nodes: np.ndarray) -> np.ndarray:
        first, count = starts[nodes], starts[nodes + 1] - starts[nodes]
        within = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(first, count) + within

    # Only cells downstream of arriving flow can change: after the first round
    # that is a small part of the tile, so the solve is limited to it.
    live = np.zeros(n, dtype=bool)
    frontier = np.flatnonzero(amount.any(axis=1))
    live[frontier] = True
    while frontier.size:
        nxt = np.unique(i_dst[out_edges(frontier)])
        frontier = nxt[~live[nxt]]
        live[frontier] = True
    n_live = int(live.sum())
    indeg = np.bincount(i_dst[live[i_src]], minlength=n)
    # Kahn's algorithm one level at a time: every cell of the frontier is final,
    # and all of its out-edges are applied in one vectorised step.
    frontier = np.flatnonzero(live & (indeg == 0))
    settled = 0
    while frontier.size:
        settled += frontier.size
        edge = out_edges(frontier)
        if edge.size == 0:
            break
        dst = i_dst[edge]
        np.add.at(amount, dst, amount[i_src[edge]] * i_w[edge][:, None])
        indeg -= np.bincount(dst, minlength=n)
        reached = np.unique(dst)
        frontier = reached[indeg[reached] == 0]
    if settled < n_live:
        raise RuntimeError("drainage network has a cycle inside a tile")

    kept = amount.any(axis=1)
    own = pd.DataFrame(amount[kept], columns=names)
    own.insert(0, "py", (nodes[kept] % _SHIFT) - _OFFSET)
    own.insert(0, "px", nodes[kept] // _SHIFT)
    own.insert(0, "kind", np.int32(0))
    out_amount = amount[e_src[leaves]] * w[leaves][:, None]
    moving = out_amount.any(axis=1)
    out = pd.DataFrame(out_amount[moving], columns=names)
    out.insert(0, "py", dpy[leaves][moving])
    out.insert(0, "px", dpx[leaves][moving])
    out.insert(0, "kind", np.int32(1))
    return pd.concat([own, out], ignore_index=True)[cols]


# Ship this module's code with the function, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
