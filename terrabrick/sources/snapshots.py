"""Versioned tables: every write adds a version, and older ones stay readable.

``version=N`` holds a whole table, ``version=N-added`` only the rows that
version N has beside those of the version before it, so an append costs what
it adds.  A version counts only once its ``_SUCCESS`` marker exists, so readers
never see a half-written version.  One writer per table at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


# Folders that a version may consist of before an append writes the whole table anew.
MAX_PARTS = 100
_FOLDER = re.compile(r"version=(\d+)(-added)?")


def _folders(spark: SparkSession, root: str, name: str) -> tuple[dict[int, str], int]:
    """Folder of each complete version of a table, and the highest number in use."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{name}")
    complete, last = {}, 0
    for st in fs.listStatus(p) if fs.exists(p) else []:
        m = _FOLDER.fullmatch(st.getPath().getName())
        if m and st.isDirectory():
            last = max(last, int(m[1]))
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                complete[int(m[1])] = m[0]
    return complete, last


def list_versions(spark: SparkSession, root: str, name: str) -> list[int]:
    """Complete versions of table ``name`` under ``root``, ascending."""
    return sorted(_folders(spark, root, name)[0])


def _parts(folders: dict[int, str], version: int) -> list[str]:
    """The folders whose rows together are a version: a whole table and what was added since."""
    parts = []
    for v in sorted((v for v in folders if v <= version), reverse=True):
        parts.append(folders[v])
        if not folders[v].endswith("-added"):
            break
    return parts


def write_snapshot(df: DataFrame, root: str, name: str, added: bool = False) -> int:
    """Write the next version of ``name``: ``df``, or with ``added`` the last version and ``df``.

    Returns the version's number.  Numbers of writes that did not finish are
    not used again.
    """
    version = _folders(df.sparkSession, root, name)[1] + 1
    folder = f"version={version}" + ("-added" if added else "")
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{name}/{folder}")
    return version


def read_snapshot(spark: SparkSession, root: str, name: str, version: int | None = None,
                  schema: T.StructType | None = None) -> DataFrame:
    """The newest complete version, or the named one.

    A missing table reads as empty when ``schema`` is given.
    """
    folders = _folders(spark, root, name)[0]
    if version is None:
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no versions of {name!r} under {root!r}")
            return spark.createDataFrame([], schema)
        version = max(folders)
    elif version not in folders:
        raise FileNotFoundError(f"version {version} of {name!r} is not complete or missing")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[f"{root.rstrip('/')}/{name}/{folder}" for folder in _parts(folders, version)])


def append_snapshot(batch: DataFrame, root: str, name: str, key: list[str] | None = None,
                    order: str | None = None) -> int:
    """Append ``batch`` to the newest version, which makes a new version.

    Without ``key`` rows are appended as they are.  With ``key`` a batch row
    replaces a stored row of the same key only when it is later by
    ``order`` (or, without ``order``, is ignored), so re-appending a batch
    adds nothing.  Only replacing rows writes the whole table again.
    """
    from pyspark.sql import functions as F

    spark = batch.sparkSession
    prev = read_snapshot(spark, root, name, schema=batch.schema)
    if order is None or key is None:
        new = batch if key is None else batch.join(prev.select(*key), key, "left_anti").select(*batch.columns)
        folders = _folders(spark, root, name)[0]
        added = bool(folders) and len(_parts(folders, max(folders))) < MAX_PARTS
        return write_snapshot(new if added else prev.unionByName(new), root, name, added)
    both = prev.unionByName(batch)
    rest = [c for c in batch.columns if c not in key]
    win = F.max_by(F.struct(*rest), F.struct(order, *[c for c in rest if c != order]))
    out = both.groupBy(*key).agg(win.alias("_w")).select(*key, "_w.*").select(*batch.columns)
    return write_snapshot(out, root, name)
