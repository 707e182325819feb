"""End-to-end jobs over a workspace folder of tables.

Every job takes ``(spark, root, ...)``: ``root`` is the folder that holds the
workspace tables as ``<name>.parquet``.  Jobs return a DataFrame and perform
their stored outputs in a fresh run folder under the session's checkpoint
root, or under ``out`` when one is given.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """DuckDB SQL that states the result of job ``name`` over the same tables."""
    return (_SQL / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL.glob("*.sql"))
