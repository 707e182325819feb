"""Band maths as JVM-side Column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spectral bands of the optical scenes: blue, green, red, near infrared, short-wave infrared.
BANDS = ("B2", "B3", "B4", "B8", "B12")
# Valid reflectance range, inclusive.
REFLECTANCE_MIN = 0.0
REFLECTANCE_MAX = 10000.0
# Fill values that stand for "no data" in layer cells.
FILL_VALUES = (-32768.0, -9999.0, -99999.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_reflectance(c: Column | str) -> Column:
    """The value when it is not NULL, not NaN and within 0 to 10000, else NULL."""
    c = _col(c)
    return F.when(
        ~F.isnan(c) & (c >= F.lit(REFLECTANCE_MIN)) & (c <= F.lit(REFLECTANCE_MAX)), c
    )


def not_nan(c: Column | str) -> Column:
    """The value unless it is NaN; NaN becomes NULL (NaN > x is true in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def clean_fill(c: Column | str, fills: Iterable[float] = FILL_VALUES,
               zero_is_nodata: bool = False) -> Column:
    """NULL for NULL, NaN, the fill values and, optionally, zero."""
    c = _col(c)
    bad = F.isnan(c) | c.isin(*[F.lit(float(v)) for v in fills])
    if zero_is_nodata:
        bad = bad | (c == F.lit(0.0))
    return F.when(~bad, c)


def normalized_difference(a: Column | str, b: Column | str) -> Column:
    """(a - b) / (a + b); NULL when an input is NULL or the sum is 0."""
    a, b = _col(a), _col(b)
    return F.try_divide(a - b, a + b)


def ndvi(nir: Column | str = "B8", red: Column | str = "B4") -> Column:
    """Vegetation index (B8 - B4) / (B8 + B4)."""
    return normalized_difference(nir, red)


def nbr(nir: Column | str = "B8", swir: Column | str = "B12") -> Column:
    """Burn ratio (B8 - B12) / (B8 + B12)."""
    return normalized_difference(nir, swir)


def threshold(c: Column | str, op: str, value: float) -> Column:
    """0/1 mask from a comparison; NULL stays NULL. ``op`` is gt, gte or eq."""
    c = _col(c)
    v = F.lit(float(value))
    ops = {"gt": c > v, "gte": c >= v, "eq": c == v}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}; use gt, gte or eq")
    return ops[op].cast("int")


def band_sum(cols: Iterable[Column | str], negative_is_zero: bool = True) -> Column:
    """Per-pixel sum across bands; NULL and (optionally) NaN and negative fill values count 0."""
    terms = []
    for c in cols:
        c = _col(c).cast("double")
        if negative_is_zero:
            c = F.when((c >= 0) & ~F.isnan(c), c)
        terms.append(F.coalesce(c, F.lit(0.0)))
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def scale_band(c: Column | str, factor: float) -> Column:
    """Apply a stored scale factor, e.g. 0.1 for temperatures kept in tenths."""
    return _col(c) * F.lit(float(factor))


def round_half_away(c: Column | str, digits: int = 4) -> Column:
    """Round half away from zero at ``digits`` places (Spark's ``round``)."""
    return F.round(_col(c).cast("double"), digits)
