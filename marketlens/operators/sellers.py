"""Seller rankings and scorecards.

Every seller report first aggregates the fact per (seller_key, order_id) and then per
seller_key, and joins the seller dimension only to that per-seller result. Partial
aggregation absorbs a seller holding a tenth of all lines, and the dimension join runs
over one row per seller instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import SCORE_DECIMAL, pct, round_money, round_ratio
from marketlens.operators.delivery import delivery_band
from marketlens.operators.revenue import delivered
from marketlens.operators.star import distinct_lines


def seller_totals(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Delivered per-seller totals with exact sums, before rounding.

    Columns: seller_id, seller_state, total_items, total_orders, revenue (exact),
    avg_review_score, avg_delivery_days, late_orders. Sellers without a dimension
    row are left out.
    """
    per_order = (
        delivered(fact)
        .where(F.col("seller_key").isNotNull())
        .groupBy("seller_key", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.sum("total_value").alias("_rev"),
            F.sum(F.col("review_score").cast(SCORE_DECIMAL)).alias("_score_sum"),
            F.count("review_score").alias("_score_n"),
            F.sum(F.col("days_to_deliver").cast("bigint")).alias("_days_sum"),
            F.count("days_to_deliver").alias("_days_n"),
            F.max((F.col("delay_days") > 0).cast("int")).alias("_late"),
        )
    )
    per_seller = per_order.groupBy("seller_key").agg(
        F.sum("_rows").alias("total_items"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_rev").alias("revenue"),
        F.sum("_score_sum").alias("_score_sum"),
        F.sum("_score_n").alias("_score_n"),
        F.sum("_days_sum").alias("_days_sum"),
        F.sum("_days_n").alias("_days_n"),
        F.sum(F.coalesce(F.col("_late"), F.lit(0))).alias("late_orders"),
    )
    s = sellers.select("seller_key", "seller_id", "seller_state")
    return per_seller.join(s, "seller_key", "inner").select(
        "seller_id",
        "seller_state",
        F.col("total_items").cast("bigint"),
        F.col("total_orders").cast("bigint"),
        "revenue",
        round_ratio(F.col("_score_sum"), F.col("_score_n"), num_scale=10).alias("avg_review_score"),
        round_ratio(F.col("_days_sum"), F.col("_days_n")).alias("avg_delivery_days"),
        F.col("late_orders").cast("bigint"),
    )


def top_sellers(fact: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """The n sellers with the highest rounded delivered revenue, ties by seller_id."""
    t = seller_totals(fact, sellers).select(
        "seller_id",
        "seller_state",
        "total_orders",
        round_money(F.col("revenue")).alias("total_revenue"),
        "avg_review_score",
        "avg_delivery_days",
    )
    return t.orderBy(F.col("total_revenue").desc_nulls_last(), "seller_id").limit(n)


def low_satisfaction_sellers(fact: DataFrame, sellers: DataFrame, min_orders: int = 50,
                             n: int = 20) -> DataFrame:
    """Among sellers with at least min_orders delivered orders, the n lowest mean scores."""
    t = seller_totals(fact, sellers).where(F.col("total_orders") >= min_orders)
    return (
        t.select("seller_id", "avg_delivery_days", "avg_review_score", "total_orders", "seller_state")
        .orderBy(F.col("avg_review_score").asc_nulls_last(), "seller_id")
        .limit(n)
    )


def seller_revenue_rank(fact: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """top_sellers with a gapless rank 1..n; the window runs over the n kept rows only."""
    top = top_sellers(fact, sellers, n)
    w = Window.orderBy(F.col("total_revenue").desc_nulls_last(), "seller_id")
    return top.select(F.row_number().over(w).cast("int").alias("seller_rank"), *top.columns).orderBy("seller_rank")


def seller_scorecard(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every seller's delivered volume, revenue, score, delivery time and late share."""
    t = seller_totals(fact, sellers)
    return t.select(
        "seller_id",
        "seller_state",
        "total_items",
        "total_orders",
        round_money(F.col("revenue")).alias("total_revenue"),
        "avg_review_score",
        "avg_delivery_days",
        "late_orders",
        pct(F.col("late_orders"), F.col("total_orders")).alias("late_pct"),
    ).orderBy("seller_id")


def top_categories_by_state(fact: DataFrame, customers: DataFrame, products: DataFrame,
                            k: int = 3) -> DataFrame:
    """The k English categories with the most delivered revenue per customer state.

    The ranking window runs over (state, category) totals, a few dozen rows per state.
    """
    c = customers.select("customer_key", "customer_state")
    p = products.select("product_key", "category_name_en")
    g = (
        delivered(fact)
        .join(p, "product_key", "inner")
        .join(c, "customer_key", "inner")
        .where(F.col("customer_state").isNotNull() & F.col("category_name_en").isNotNull())
        .groupBy("customer_state", "category_name_en")
        .agg(F.sum("total_value").alias("_rev"), F.countDistinct("order_id").alias("total_orders"))
    )
    w = Window.partitionBy("customer_state").orderBy(F.col("_rev").desc(), "category_name_en")
    ranked = g.withColumn("category_rank", F.row_number().over(w)).where(F.col("category_rank") <= k)
    return ranked.select(
        "customer_state",
        F.col("category_rank").cast("int"),
        "category_name_en",
        round_money(F.col("_rev")).alias("total_revenue"),
        F.col("total_orders").cast("bigint"),
    ).orderBy("customer_state", "category_rank")


def seller_response_time(reviews: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean hours from a review survey's creation to its answer, per seller, ranked fastest first.

    A review counts once for each seller on its order's lines.
    """
    asked = reviews.select("review_id", "order_id", "review_creation_date", "review_answer_timestamp").distinct()
    micros = F.expr("timestampdiff(MICROSECOND, review_creation_date, review_answer_timestamp)")
    per_seller = (
        asked.join(distinct_lines(lines, "order_id", "seller_id"), "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_reviews"),
            round_ratio(F.sum(micros.cast("decimal(38,0)")), F.count(micros) * F.lit(3_600_000_000)).alias("avg_response_hours"),
        )
    )
    # ranked by the means as shown, of which there are few, so the window stays small
    means = per_seller.groupBy("avg_response_hours").agg(F.count(F.lit(1)).alias("_n"))
    faster = F.sum("_n").over(Window.partitionBy().orderBy("avg_response_hours").rowsBetween(Window.unboundedPreceding, -1))
    ranks = means.select("avg_response_hours", (F.coalesce(faster, F.lit(0)) + 1).cast("bigint").alias("response_rank"))
    return per_seller.join(ranks, "avg_response_hours").select(
        "seller_id", "n_reviews", "avg_response_hours", "response_rank"
    ).orderBy("response_rank", "seller_id")


def seller_score_gap(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Each seller's mean review score against the score usual for the same delivery times.

    An order counts once for each of its sellers. What is usual is the mean score of each
    `delivery_band`; the gap is negative where buyers are less happy than delivery explains.
    """
    per_band = (
        delivered(fact)
        .where(F.col("seller_key").isNotNull() & F.col("review_score").isNotNull() & F.col("days_to_deliver").isNotNull())
        .select("order_id", "seller_key", "review_score", "days_to_deliver").distinct()
        .groupBy("seller_key", delivery_band(F.col("days_to_deliver")).alias("band"))
        .agg(F.count("*").alias("n"), F.sum(F.col("review_score").cast(SCORE_DECIMAL)).alias("score"))
        .join(sellers.select("seller_key", "seller_id"), "seller_key")
    )
    usual = per_band.groupBy("band").agg((F.sum("score").cast("double") / F.sum("n")).alias("usual"))  # one row per band
    orders, mean = F.sum("n"), F.sum("score").cast("double") / F.sum("n")
    expected = F.sum(F.col("n") * F.col("usual")) / F.sum("n")
    shown = lambda score: F.round(F.round(score, 9), 2)  # drops what binary fractions add below a tie
    return per_band.join(F.broadcast(usual), "band").groupBy("seller_id").agg(
        orders.alias("orders"), shown(mean).alias("avg_review_score"), shown(expected).alias("expected_score"), shown(mean - expected).alias("score_gap")
    )
