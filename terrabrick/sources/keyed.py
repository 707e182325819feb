"""Keyed tables: hash buckets of Parquet files, of which a merge rewrites only those it touches.

A version is a small manifest that names the folder of every bucket.  A merge
writes new folders for the buckets that its rows fall into and then commits
the next manifest by a rename that fails if that version exists.  So a reader
sees a version whole or not at all, older versions stay readable, and a
second writer notices that it came late: it keeps the buckets that nobody
else changed and merges only the others again.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sizing import materialize

# Brings rows of one table together: at most one for each key.
Merge = Callable[[DataFrame], DataFrame]
_MANIFEST = re.compile(r"(\d+)\.json")


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with a row for each ``key``; ``schema`` lists all columns.

    ``merge`` takes stored and new rows together and leaves one for each key.
    It must give the same result in whatever order and however often rows are
    merged, such as the row with the latest report.

    ``bucket_by`` are SQL expressions over the key that say which rows share a
    bucket, by default the whole key.  Fewer buckets are rewritten if rows
    that arrive together share them.  A bucket is merged by one task, so there
    should be enough of them for one to have a few hundred megabytes.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...]
    merge: Merge
    buckets: int = 64
    bucket_by: tuple[str, ...] = ()

    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path.rstrip('/')}/{name}")

    def _fs(self):
        path = self._path("manifests")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> list[int]:
        """All versions, oldest first."""
        fs, folder = self._fs()
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(m[1]) for m in map(_MANIFEST.fullmatch, names) if m)

    def _manifest(self, version: int) -> dict:
        """What a version consists of: its number of buckets and each filled bucket's folder."""
        if not version:
            return {"buckets": self.buckets, "folders": {}}
        (text,) = self.spark.read.text(str(self._path(f"manifests/{version}.json")), wholetext=True).first()
        return json.loads(text)

    def _commit(self, version: int, manifest: dict) -> bool:
        """Make ``manifest`` the given version, unless another writer was faster."""
        jvm = self.spark.sparkContext._jvm
        fs, folder = self._fs()
        fs.mkdirs(folder)
        draft = self._path(f"manifests/_{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        out.write(json.dumps(manifest).encode())
        out.close()
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(draft, self._path(f"manifests/{version}.json"), options)
            return True
        except Exception as e:
            if "FileAlreadyExistsException" not in str(e):
                raise
            fs.delete(draft, False)
            return False

    def _bucket(self, buckets: int) -> Column:
        by = [F.expr(e) for e in self.bucket_by] or [F.col(k) for k in self.key]
        return F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")

    def _read(self, manifest: dict, buckets: list[int] | None = None) -> DataFrame:
        folders = [f for b, f in manifest["folders"].items() if buckets is None or int(b) in buckets]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[str(self._path(f)) for f in folders])

    def read(self, version: int | None = None, where: dict | None = None) -> DataFrame:
        """The newest or the given version; a table without versions is empty.

        ``where`` gives a value for each key column; only that key's bucket is
        read then.
        """
        versions = self.versions()
        if version is not None and version not in versions:
            raise FileNotFoundError(f"{self.path} has no version {version}")
        manifest = self._manifest(version or max(versions, default=0))
        if where is None:
            return self._read(manifest)
        values = self.spark.range(1).select(*[F.lit(where[k]).cast(self.schema[k].dataType).alias(k) for k in self.key])
        found = self._read(manifest, [values.select(self._bucket(manifest["buckets"])).first()[0]])
        for k in self.key:
            found = found.where(F.col(k).eqNullSafe(F.lit(where[k]).cast(self.schema[k].dataType)))
        return found

    def upsert(self, rows: DataFrame) -> int:
        """Merge ``rows`` into the table and return the version that has them.

        Rows that change nothing still make a version, but with the same
        content.  No rows make none.
        """
        version = max(self.versions(), default=0)
        manifest = self._manifest(version)
        n = manifest["buckets"]
        new = materialize(self.merge(rows.select(*self.schema.names)).withColumn("bucket", self._bucket(n)))
        todo = [r[0] for r in new.select("bucket").distinct().collect()]
        if not todo:
            return version
        written: dict[str, str] = {}
        while True:
            if todo:
                run = f"data/{uuid.uuid4().hex}"
                merged = self.merge(self._read(manifest, todo).unionByName(
                    new.where(F.col("bucket").isin(todo)).drop("bucket")))
                (merged.withColumn("bucket", self._bucket(n)).repartition("bucket")
                 .write.partitionBy("bucket").parquet(str(self._path(run))))
                written |= {str(b): f"{run}/bucket={b}" for b in todo}
            if self._commit(version + 1, {**manifest, "folders": manifest["folders"] | written}):
                return version + 1
            # Others were faster.  Buckets that they changed too are merged again, with their rows.
            before, version = manifest["folders"], max(self.versions())
            manifest = self._manifest(version)
            todo = [int(b) for b in written if manifest["folders"].get(b) != before.get(b)]
