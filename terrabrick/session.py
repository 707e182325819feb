"""Session helpers: checkpoint and workspace folders taken from the session.

Lineage is cut with reliable checkpoints in the folder the cluster names in
``spark.checkpoint.dir``.  Only when no folder is set does the library pick
one under the SQL warehouse, which on a cluster is shared storage too.
Stored outputs of jobs go to a fresh run folder under the same root, so a
job never removes or overwrites files that it did not make in that run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("/", "file:")):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return f"{warehouse}/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from configuration when unset."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's stored outputs, under the checkpoint root."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/terrabrick-runs/{job}-{uuid.uuid4().hex[:12]}"
