"""Run a job and its reference SQL (DuckDB over the same tables) and compare rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb


def duck(folder: str):
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        s = v.isoformat(sep=" ")
        return s[:-9] if s.endswith(" 00:00:00") else s
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (list, tuple, str, bytes)):
        return norm(v.tolist())
    if type(v).__name__ in ("NaTType", "NAType"):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows(pdf):
    return [tuple(norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return str(a) == str(b)


def difference(spark_df, sql: str, con) -> str | None:
    got = rows(spark_df.toPandas())
    ref = con.execute(sql).fetchdf()
    if list(ref.columns) != spark_df.columns:
        return f"columns {list(ref.columns)} != {spark_df.columns}"
    want = rows(ref)
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    for x, y in zip(sorted(got, key=_key), sorted(want, key=_key)):
        if not close(x, y):
            return f"{x} != {y}"
    return None
