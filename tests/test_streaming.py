"""Streaming jobs fed file by file, stopped and restarted, against the same query at rest."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.operators.star import order_review_score
from marketlens.sources.raw import read_raw
from marketlens.streaming import jobs
from tests.conftest import data_root


def _feed(df, folder: str, parts: range, n_parts: int) -> None:
    """Append parts of `df` to `folder` as separate files; rows are spread by a hash."""
    part = F.abs(F.hash(*df.columns)) % n_parts
    for i in parts:
        df.where(part == i).coalesce(1).write.mode("append").parquet(folder)


def _run_in_two_sittings(spark, scratch, table, start, n_parts=4):
    raw = read_raw(spark, os.path.join(data_root(), "odd"))[table]
    src, sink, ckpt = (os.path.join(scratch, d) for d in ("src", "sink", "ckpt"))
    _feed(raw, src, range(0, 2), n_parts)
    start(spark, src, sink, ckpt).awaitTermination()
    _feed(raw, src, range(2, n_parts), n_parts)
    start(spark, src, sink, ckpt).awaitTermination()
    # A third start with nothing new must change nothing.
    start(spark, src, sink, ckpt).awaitTermination()
    return raw, sink


def _same(a, b) -> None:
    cols = a.columns
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.select(*cols).collect()), key=repr)


def test_order_ingest_survives_restart(spark, scratch):
    raw, sink = _run_in_two_sittings(spark, scratch, "purchase_orders", jobs.start_order_ingest)
    _same(jobs.ingested_orders(spark, sink), raw.distinct())


def test_daily_counts_survive_restart(spark, scratch):
    raw, sink = _run_in_two_sittings(spark, scratch, "purchase_orders", jobs.start_daily_order_counts)
    at_rest = (
        raw.groupBy(F.window("order_purchase_timestamp", "1 day").alias("w"), "order_status")
        .agg(F.countDistinct("order_id").alias("orders"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "order_status",
                F.col("orders").cast("bigint"))
    )
    _same(jobs.daily_order_counts(spark, sink), at_rest)


def test_seller_totals_survive_restart(spark, scratch):
    raw, sink = _run_in_two_sittings(spark, scratch, "order_lines", jobs.start_seller_running_totals)
    lines = raw.dropDuplicates(["order_id", "order_item_id"])
    at_rest = lines.groupBy("seller_id").agg(
        F.count("*").alias("lines"), F.sum(F.col("price") + F.col("freight_value")).cast("decimal(38,2)").alias("revenue")
    )
    _same(jobs.seller_running_totals(spark, sink), at_rest)


def test_review_scores_survive_restart(spark, scratch):
    raw, sink = _run_in_two_sittings(spark, scratch, "order_reviews", jobs.start_review_score_updates)
    _same(jobs.review_scores(spark, sink), order_review_score(raw))


def test_joined_lines_equal_the_join_at_rest(spark, scratch):
    raw = read_raw(spark, os.path.join(data_root(), "odd"))
    orders, lines = raw["purchase_orders"], raw["order_lines"]
    at_rest = (
        lines.dropDuplicates(["order_id", "order_item_id"]).join(orders.dropDuplicates(["order_id"]), "order_id")
        .withColumn("total_value", (F.col("price") + F.col("freight_value")).cast("decimal(18,2)")).select(*jobs.JOINED_COLUMNS)
    )
    # who comes first, and in how large batches, must not matter
    for first, batch_bytes in (("lines", 1), ("orders", 1 << 30)):
        folder = {d: f"{scratch}/{first}-{d}" for d in ("orders", "lines", "sink", "ckpt")}
        early, late = (range(0, 1), range(1, 3)) if first == "orders" else (range(1, 3), range(0, 1))
        sittings = [(early, late), (late, early), (range(0, 1), range(0, 1))]  # at last, copies of earlier files
        for order_parts, line_parts in sittings:
            _feed(orders, folder["orders"], order_parts, 3)
            _feed(lines, folder["lines"], line_parts, 3)
            jobs.start_order_line_join(
                spark, folder["orders"], folder["lines"], folder["sink"], folder["ckpt"], batch_bytes=batch_bytes
            ).awaitTermination()
        got = jobs.joined_order_lines(spark, folder["sink"])
        assert got.dtypes == at_rest.dtypes
        _same(got, at_rest)
