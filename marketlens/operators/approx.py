"""Approximate aggregates for dashboards over very large data, built on mergeable sketches.

Each estimate comes from a sketch built with partial aggregation (one small sketch per
task and group, merged after the shuffle), so memory per group is bounded whatever
the group's size, and sketches of several groups can be merged without rereading rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import year_month
from marketlens.operators.delivery import delivered_orders_with_state
from marketlens.operators.revenue import delivered

# HyperLogLog with 2^14 buckets: relative standard error about 0.8%, so a 5% bound is
# more than six standard errors.
HLL_LG_K = 14


def monthly_buyer_sketches(fact: DataFrame, customers: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(year_month, sketch): an HLL sketch of the distinct people buying in each month."""
    c = customers.select("customer_key", "customer_unique_id")
    return (
        fact.join(c, "customer_key", "inner")
        .groupBy(year_month(F.col("order_purchase_timestamp")).alias("year_month"))
        .agg(F.hll_sketch_agg("customer_unique_id", lg_k).alias("sketch"))
    )


def merged_estimate(sketches: DataFrame) -> DataFrame:
    """One estimate of distinct people over all the given months, from their sketches."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("approx_customers"))


def approx_distinct_buyers_by_month(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct people per purchase month, from per-month HLL sketches."""
    s = monthly_buyer_sketches(fact, customers)
    return s.select(
        "year_month", F.hll_sketch_estimate("sketch").cast("double").alias("approx_customers")
    ).orderBy("year_month")


# Relative rank accuracy of the quantile summaries: 1 / 2000 of the group's size.
QUANTILE_ACCURACY = 2000


def approx_delivery_quantiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per state, order grain.

    Each returned value is one of the state's values, with rank error within 1 / 2000
    of the state's orders.
    """
    o = delivered_orders_with_state(fact, customers)
    q = F.percentile_approx(F.col("days_to_deliver"), [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        o.groupBy("customer_state")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"), q.alias("_q"))
        .select("customer_state", "orders", F.col("_q")[0].cast("int").alias("p50"),
                F.col("_q")[1].cast("int").alias("p90"))
        .orderBy("customer_state")
    )


# Items tracked by the frequent-items sketch. Its count error is at most a few
# N / MAX_TRACKED, far inside 0.5% of N.
MAX_TRACKED = 10000


def approx_top_products(fact: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k most sold products by delivered lines, from one frequent-items sketch.

    The sketch runs over product keys in a single pass (built per task and merged), and
    only the few keys it returns are joined to the product dimension for their ids, so
    no line is shuffled for the lookup.
    """
    keys = delivered(fact).where(F.col("product_key").isNotNull())
    top = keys.agg(F.expr(f"approx_top_k(product_key, {k + 10}, {MAX_TRACKED})").alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").cast("bigint").alias("product_key"), F.col("t.count").cast("double").alias("approx_items")
    )
    named = items.join(products.select("product_key", "product_id"), "product_key", "inner")
    w = Window.orderBy(F.col("approx_items").desc(), "product_id")
    return (
        named.withColumn("approx_rank", F.row_number().over(w).cast("int"))
        .where(F.col("approx_rank") <= k)
        .select("approx_rank", "product_id", "approx_items")
        .orderBy("approx_rank")
    )
