"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import session
from marketlens.session import stored

__all__ = ["broadcast_if_small", "share_library", "stored"]

# Texts are read and reach Python workers in small batches, and workers give freed memory back at
# once: both keep an executor's memory flat, however many jobs its workers have run.
BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
WORKER_ENV = {"ARROW_DEFAULT_MEMORY_POOL": "system", "MALLOC_MMAP_THRESHOLD_": "1000000", "MALLOC_TRIM_THRESHOLD_": "1000000"}


def share_library(spark: SparkSession) -> None:
    """Lets the session's Python workers import the library, and keeps their memory low.

    The latter by BATCH_CONF and WORKER_ENV, where the session does not set these itself.
    """
    session.share_library(spark)
    known, given = spark.sparkContext.environment, spark.sparkContext.getConf()
    for name, value in WORKER_ENV.items():
        known.setdefault(name, value)
    for name, value in BATCH_CONF.items():
        if given.get(name) is None:
            spark.conf.set(name, value)


def broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    """`df`, marked for a broadcast join if it has no more than `rows` rows.

    A larger one is joined by shuffles. `df` is counted, so it should be a stored table.
    """
    return F.broadcast(df) if df.count() <= rows else df
