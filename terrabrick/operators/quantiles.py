"""Exact quantiles of a column without gathering or sorting it in one place."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, column: str, shares: list[float], accuracy: int = 10_000) -> list[float]:
    """The value at position ``share * (n - 1)`` of the sorted column, interpolated linearly.

    An approximate sketch brackets each position first.  Only the distinct
    values inside a bracket, about one in ``accuracy / 4``, are then ranked.
    ``column`` must hold no NULL or NaN; an empty column gives NaN.
    """
    n = df.count()
    if n == 0:
        return [math.nan] * len(shares)
    edge = 2.0 / accuracy
    bounds = [min(1.0, max(0.0, s + e)) for s in shares for e in (-edge, edge)]
    sketch = df.agg(F.percentile_approx(column, bounds, accuracy), F.min(column), F.max(column)).first()
    out = []
    for i, share in enumerate(shares):
        place = share * (n - 1)
        ranks = (math.floor(place), math.ceil(place))
        low, high = sketch[0][2 * i], sketch[0][2 * i + 1]
        found = _at_ranks(df, column, low, high, ranks) or _at_ranks(df, column, sketch[1], sketch[2], ranks)
        out.append(found[0] + (found[1] - found[0]) * (place - ranks[0]))
    return out


def _at_ranks(df: DataFrame, column: str, low: float, high: float, ranks: tuple[int, int]) -> list[float] | None:
    """Values at two ranks (from 0) if both lie between ``low`` and ``high``, else None."""
    v = F.col(column)
    below = df.where(v < low).count()
    inside = df.where(v.between(low, high)).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    upto = F.expr(f"sum(n) OVER (ORDER BY {column})") + below
    ranked = inside.select(column, (upto - F.col("n")).alias("first"), upto.alias("end"))
    found = [ranked.where((F.col("first") <= r) & (F.col("end") > r)).select(column).first() for r in ranks]
    return None if None in found else [r[0] for r in found]
