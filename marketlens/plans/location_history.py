"""A stored history of where people live, kept up to date batch by batch.

Each run writes a new version next to the one it read and commits it last, so a stopped run
leaves the stored history as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.customers import (HISTORY_COLUMNS, extend_location_history, located_orders,
                                            location_history)
from marketlens.plans.upsert import VERSIONS, current_version, version_root
from marketlens.sources.storage import read_table, write_table

TABLE = "location_history"


def stored_history(spark: SparkSession, store_root: str) -> DataFrame | None:
    """The committed history, or None if there is none yet."""
    version = current_version(spark, store_root)
    return None if version is None else read_table(spark, version_root(store_root, version), TABLE)


def merge_orders(spark: SparkSession, store_root: str, new_orders: DataFrame, all_orders: DataFrame,
                 buyers: DataFrame) -> DataFrame:
    """Merges `new_orders` into the stored history; `all_orders` are these and all before.

    Returns the new history and how each interval changed: added, closed (it was current and
    no longer is), extended (still current, with more orders) or kept. Merging orders again
    changes nothing. Only people with an order that arrived late are read from `all_orders`.
    """
    before, version = stored_history(spark, store_root), current_version(spark, store_root) or 0
    new, known = located_orders(new_orders, buyers), located_orders(all_orders, buyers)
    after = location_history(known) if before is None else extend_location_history(before, new, known)
    target = version_root(store_root, version + 1)
    write_table(after, target, TABLE)
    commit = spark.createDataFrame([(version + 1, version + 1)], "version long, batch_id long")
    commit.write.mode("append").parquet(f"{store_root}/{VERSIONS}")

    after = read_table(spark, target, TABLE)
    if before is None:
        return after.select(*HISTORY_COLUMNS).withColumn("change", F.lit("added"))
    start = ["customer_unique_id", "first_order_id"]  # several intervals may start at one time
    old = before.select(*start, F.col("is_current").alias("_was_current"), F.col("n_orders").alias("_had"))
    change = (
        F.when(F.col("_had").isNull(), "added")
        .when(F.col("_was_current") & ~F.col("is_current"), "closed")
        .when(F.col("is_current") & (F.col("n_orders") > F.col("_had")), "extended")
        .otherwise("kept")
    )
    return after.join(old, start, "left").select(*HISTORY_COLUMNS, change.alias("change"))
