"""Session settings and shared scratch locations.

Jobs never pick machine-local folders on a cluster: intermediate tables and streaming
checkpoints go below the folder the session names as its checkpoint directory
(`spark.checkpoint.dir`, or one set with `SparkContext.setCheckpointDir`).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from measured
# shuffle sizes: a side measured under the broadcast threshold becomes a broadcast
# join, larger sides stay sort-merge joins, and skewed partitions (a hot seller or
# product) are split.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app: str = "marketlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; explicit `conf` entries win."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def share_library(spark: SparkSession) -> None:
    """Lets the session's Python workers import the library from the folder it was loaded from.

    On a cluster, install the package on all machines or ship it with the session.
    """
    root, known = str(Path(__file__).parents[1]), spark.sparkContext.environment
    paths = list(filter(None, known.get("PYTHONPATH", "").split(os.pathsep)))
    if root not in paths:
        known["PYTHONPATH"] = os.pathsep.join([root, *paths])


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Taken from the SparkContext or from `spark.checkpoint.dir`; a cluster session without
    either is an error. Only a local-mode session gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir() or named
    if sc.master.startswith("local"):
        # A single-machine session has no cluster to share with: a private temporary
        # folder is as good as any.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no checkpoint directory: set spark.checkpoint.dir to a folder shared by the cluster"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint directory, unique to this call."""
    return os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to a fresh shared folder and read back from there.

    Later steps reread the files instead of repeating the work, also after the loss of
    an executor.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint directory and read from there, lineage cut.

    The rows are cached while the checkpoint is written, so they are computed once
    rather than once for the cache-less count and again for the checkpoint files.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
