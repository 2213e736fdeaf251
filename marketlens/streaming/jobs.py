"""Structured Streaming jobs over raw tables arriving as files.

Every job reads a folder of Parquet files as an unbounded stream (a bounded number of bytes
per micro-batch, in file order), keeps its progress in a checkpoint folder and writes to a
stored table, so a stopped job restarted with the same checkpoint resumes without loss
or repeats.

Late rows are never dropped, so no watermark bounds the state: deduplication keeps one
entry per key and aggregations one per group in the state store (use the RocksDB
provider for large state). Aggregated results are written per micro-batch with
`foreachBatch` into `batch_id=<n>` folders, replacing that folder if a batch is
replayed after a failure; the current value of a key is its row from the latest batch.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marketlens.schemas import RAW_SCHEMAS


BATCH_BYTES = 16 << 30


def read_stream(spark: SparkSession, source: str, table: str, file_glob: str | None = None,
                batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A raw table as a stream of the Parquet files in folder `source`, typed by its schema.

    `file_glob` picks the table's files when the folder holds other files too.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxBytesPerTrigger", batch_bytes)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_writer(out: DataFrame, sink: str):
    """Writes each micro-batch to a folder of its own; an empty one gives the sink its columns."""
    out.sparkSession.createDataFrame([], out.schema).write.mode("ignore").parquet(os.path.join(sink, "batch_id=-1"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    return write


def latest_per_key(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The current row of each key: its row from the latest micro-batch that wrote it.

    An aggregate (with partial aggregation) rather than a window, so a key rewritten by
    every micro-batch of a long-running stream never gathers its rows in one task.
    """
    rows = spark.read.parquet(sink)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# Order ingest -------------------------------------------------------------------------


def start_order_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                       available_now: bool = True, file_glob: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Append each order once to the Parquet table at `sink`.

    Rows equal in order_id are copies, so deduplicating on order_id drops exact repeats
    within a batch, across batches and across restarts.
    """
    orders = read_stream(spark, source, "purchase_orders", file_glob, batch_bytes).dropDuplicates(["order_id"])
    writer = (
        orders.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def _stored_rows(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The rows that a stream has appended; none if it has not written any yet."""
    try:
        return spark.read.schema(schema).parquet(sink).select(*schema.names)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ingested_orders(spark: SparkSession, sink: str) -> DataFrame:
    """The stored orders."""
    return _stored_rows(spark, sink, RAW_SCHEMAS["purchase_orders"])


# Daily order counts ------------------------------------------------------------------


def start_daily_order_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                             available_now: bool = True, file_glob: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Distinct orders per (purchase day, status), kept current as rows arrive."""
    orders = read_stream(spark, source, "purchase_orders", file_glob, batch_bytes).dropDuplicates(["order_id"])
    counts = orders.groupBy(F.window("order_purchase_timestamp", "1 day").alias("w"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    out = counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_status", "orders"
    )
    writer = (
        out.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out, sink))
    )
    return _run(writer, available_now)


def daily_order_counts(spark: SparkSession, sink: str) -> DataFrame:
    r = latest_per_key(spark, sink, ["window_start", "order_status"])
    return r.select(
        F.col("window_start").cast("timestamp_ntz"),
        F.col("window_end").cast("timestamp_ntz"),
        "order_status",
        F.col("orders").cast("bigint"),
    ).orderBy("window_start", "order_status")


# Seller running totals ---------------------------------------------------------------


def start_seller_running_totals(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                available_now: bool = True, file_glob: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Distinct lines and revenue per seller, kept current as lines arrive.

    The per-seller aggregate is partially computed in every task before its shuffle, so
    a seller holding a tenth of the lines adds one partial row per task, not a hot task.
    """
    lines = read_stream(spark, source, "order_lines", file_glob, batch_bytes).dropDuplicates(["order_id", "order_item_id"])
    totals = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(totals, sink))
    )
    return _run(writer, available_now)


def seller_running_totals(spark: SparkSession, sink: str) -> DataFrame:
    r = latest_per_key(spark, sink, ["seller_id"])
    return r.select(
        "seller_id", F.col("lines").cast("bigint"), F.col("revenue").cast("decimal(38,2)")
    ).orderBy("seller_id")


# Review score updates ------------------------------------------------------------------


def start_review_score_updates(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               available_now: bool = True, file_glob: str | None = None,
                       batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Per-order score sums and counts, kept current as (possibly late) reviews arrive."""
    reviews = read_stream(spark, source, "order_reviews", file_glob, batch_bytes)
    per_order = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count(F.lit(1)).alias("n_reviews"),
    )
    writer = (
        per_order.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(per_order, sink))
    )
    return _run(writer, available_now)


def review_scores(spark: SparkSession, sink: str) -> DataFrame:
    r = latest_per_key(spark, sink, ["order_id"])
    return r.select(
        "order_id",
        F.try_divide(F.col("score_sum").cast("double"), F.col("score_n")).alias("review_score"),
        F.col("n_reviews").cast("bigint"),
    ).orderBy("order_id")


# Order lines with their orders --------------------------------------------------------


def start_order_line_join(spark: SparkSession, orders: str, lines: str, sink: str, checkpoint: str,
                          available_now: bool = True, order_glob: str | None = None, line_glob: str | None = None,
                          batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Append each sold line with its order's data to the Parquet table at `sink`, once both have arrived.

    Neither side has a watermark: a line waits in the state store for its order, and an order
    for its lines, however long that takes. Copies of a row are dropped on either side before
    the join, within a batch, across batches and across restarts.
    """
    o = read_stream(spark, orders, "purchase_orders", order_glob, batch_bytes).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    ).dropDuplicates(["order_id"])
    sold = read_stream(spark, lines, "order_lines", line_glob, batch_bytes).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        (F.col("price") + F.col("freight_value")).cast("decimal(18,2)").alias("total_value"),
    ).dropDuplicates(["order_id", "order_item_id"])
    writer = (
        sold.join(o, "order_id").select(*JOINED_COLUMNS).writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


JOINED_COLUMNS = ("order_id", "order_item_id", "customer_id", "product_id", "seller_id", "order_status",
                  "order_purchase_timestamp", "total_value")


def joined_order_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The joined lines stored so far."""
    schema = ("order_id string, order_item_id int, customer_id string, product_id string, seller_id string, "
              "order_status string, order_purchase_timestamp timestamp_ntz, total_value decimal(18,2)")
    return _stored_rows(spark, sink, spark.createDataFrame([], schema).schema)
