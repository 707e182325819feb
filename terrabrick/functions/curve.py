"""Z-order keys: one number for a block of the grid, near for blocks that are near each other.

The key interleaves the bits of column and row, so a square of blocks whose
side is a power of two has consecutive keys, and a key without its last two
bits stands for the square of four blocks around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
           (1, 0x5555555555555555))


def curve_key(x: Column, y: Column) -> Column:
    """The Z-order key of column ``x`` and row ``y``, both from 0 to 2**31 - 1."""
    def spread(v: Column) -> Column:
        for bits, mask in _SPREAD:
            v = v.bitwiseOR(F.shiftleft(v, bits)).bitwiseAND(F.lit(mask))
        return v

    return spread(x.cast("bigint")).bitwiseOR(F.shiftleft(spread(y.cast("bigint")), 1))


def key_ranges(keys: Sequence[int], most: int = 64) -> list[tuple[int, int]]:
    """At most ``most`` ranges, ends included, that hold all keys and leave out the widest gaps."""
    keys = sorted(set(keys))
    gaps = sorted(((b - a, i) for i, (a, b) in enumerate(zip(keys, keys[1:])) if b - a > 1), reverse=True)[:most - 1]
    cuts = [0, *sorted(i + 1 for _, i in gaps), len(keys)]
    return [(keys[a], keys[b - 1]) for a, b in zip(cuts, cuts[1:]) if a < b]


def region_ranges(blocks: DataFrame, key: str, most_keys: int = 10_000) -> list[tuple[int, int]]:
    """Ranges of the keys in ``blocks``; four neighbours count as one block while there are more than ``most_keys``."""
    for shift in range(0, 64, 2):
        found = blocks.select(F.shiftright(key, shift).alias("k")).distinct().limit(most_keys + 1).collect()
        if len(found) <= most_keys:
            return [(a << shift, ((b + 1) << shift) - 1) for a, b in key_ranges([r.k for r in found])]
    raise AssertionError("a key has 64 bits")


def in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Whether ``key`` lies in one of the ranges."""
    found = F.lit(False)
    for low, high in ranges:
        found = found | F.col(key).between(low, high)
    return found
