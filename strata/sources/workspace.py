"""Shared scratch space for jobs that write files or cut lineage.

The folder comes from the session's ``spark.checkpoint.dir`` (a shared folder on
a cluster). Only when the session names none and runs in local mode does the
library choose a local temporary folder, as tests do. Every call returns a new,
unique sub-folder, so runs never overwrite one another and nothing is deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="strata-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder path (not yet created) under the shared root."""
    app = spark.sparkContext.applicationId
    return f"{checkpoint_root(spark)}/strata/{app}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable with the shared root."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/strata-rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize a frame as Parquet in a new folder under the shared
    checkpoint root and read it back.

    Used between the steps of iterative and multi-output jobs: the plan after
    this point starts from files on shared storage, so plans stay small, the
    frame is computed once however many consumers read it, and a lost
    executor recomputes from here, not from the start. (A reliable RDD
    checkpoint would compute the frame twice and store Java-serialized rows.)
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "cut")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def bulk_listing(spark: SparkSession) -> Iterator[None]:
    """Have Spark look up many files or folders per task while files are found.

    By default it starts a task for each of them, up to 10,000, and starting a task takes
    much longer than the lookup. Here only a few tasks per core share them.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def packed_reading(spark: SparkSession) -> Iterator[None]:
    """Have Spark read many small files per task while an action runs.

    By default it counts 4 MB for opening a file, so that a task takes few of them and
    writes a small file of its own. There is still a task for each core.
    """
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(256 * 1024))
    try:
        yield
    finally:
        spark.conf.set(key, before)
