"""Prepare a corpus for training: from a folder's documents to packed training sequences.

Each stage takes the documents that the one before it kept and works on all
of them.  ``run`` writes every stage's result as Parquet into the shared
checkpoint folder and reads it again, so a lost executor costs one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from terrabrick.llm import jobs
from terrabrick.session import new_run_folder
from terrabrick.sources.tables import read_table

STAGES = [
    ("known_language", jobs.keep_known_languages),
    ("not_toxic", jobs.drop_toxic),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents that pass every stage."""
    folder = new_run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
