"""Daily totals kept current batch by batch, and headline reports that read nothing else.

This works like a ledger. Each batch books what its orders add to their day and status, and books out
what the same orders had added before. Its entries are stored per order, and summed per day and status;
the totals are the sums over all batches. A batch that stopped is run again and replaces its own entries.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import DELIVERED, SCORE_DECIMAL, round_money, round_ratio
from marketlens.operators.star import distinct_lines, distinct_orders, order_review_score

ROW = ("purchase_date", "order_status")
AMOUNTS = {
    "items": "bigint", "orders": "bigint", "revenue": "decimal(38,2)", "delivery_days": "bigint", "timed_items": "bigint",
    "score_sum": "decimal(38,10)", "scored_items": "bigint",
}
ENTRIES = f"purchase_date date, order_status string, {', '.join(f'{n} {kind}' for n, kind in AMOUNTS.items())}, batch string"


def _of_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows of these orders, and of any other with an equal hash.

    Spark may broadcast the orders' hashes, once for all tables; the ids take several times the space.
    """
    hashed = F.xxhash64("order_id")
    return rows.withColumn("_order", hashed).join(orders.select(hashed.alias("_order")), "_order", "left_semi").drop("_order")


def order_amounts(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """What each order with lines adds to the totals: order_id, purchase_date, order_status and AMOUNTS."""
    bought = F.to_date("order_purchase_timestamp")
    o = distinct_orders(orders, "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date").select(
        "order_id", "order_status", bought.alias("purchase_date"), F.datediff("order_delivered_customer_date", bought).alias("days")
    )
    sold = distinct_lines(_of_orders(lines, orders), "order_id", "order_item_id", "price", "freight_value")
    sums = sold.groupBy("order_id").agg(F.count("*").alias("items"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"))
    scores = order_review_score(_of_orders(reviews, orders)).select("order_id", F.col("review_score").cast(SCORE_DECIMAL).alias("score"))
    timed, scored = F.col("days").isNotNull(), F.col("score").isNotNull()
    amounts = {
        "items": F.col("items"), "orders": F.lit(1), "revenue": F.col("revenue"),
        "delivery_days": F.when(timed, F.col("days") * F.col("items")).otherwise(0), "timed_items": F.when(timed, F.col("items")).otherwise(0),
        "score_sum": F.when(scored, F.col("score") * F.col("items")).otherwise(0), "scored_items": F.when(scored, F.col("items")).otherwise(0),
    }
    # These have a row for each order of the batch, too many to send to the driver for a broadcast.
    return o.join(sums.hint("merge"), "order_id").join(scores.hint("merge"), "order_id", "left").select(
        "order_id", *ROW, *[amounts[n].cast(kind).alias(n) for n, kind in AMOUNTS.items()]
    )


def _entries(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The entries of all batches below `path`; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _summed(entries: DataFrame, *by: str) -> DataFrame:
    sums = [F.sum(n).cast(kind).alias(n) for n, kind in AMOUNTS.items()]
    return entries.groupBy(*by).agg(*sums, F.max("batch").alias("last_batch"))


def add_batch(spark: SparkSession, path: str, orders: DataFrame, lines: DataFrame, reviews: DataFrame, label: str) -> None:
    """Brings the totals stored at `path` up to date with a batch of orders.

    `lines` and `reviews` hold all rows of these orders, and may hold others. An order that came
    before leaves its earlier day and status. Labels ascend from batch to batch; only the newest
    batch can be run again.
    """
    booked, schema = f"{path}/orders", f"order_id string, {ENTRIES}"
    earlier = _of_orders(_entries(spark, booked, schema).where(F.col("batch") < label), orders)
    again = earlier.join(orders.select("order_id").hint("merge"), "order_id", "left_semi")
    held = _summed(again, "order_id", *ROW).where("items > 0")
    out = held.select("order_id", *ROW, *[(-F.col(n)).cast(kind).alias(n) for n, kind in AMOUNTS.items()])
    order_amounts(orders, lines, reviews).unionAll(out).write.mode("overwrite").parquet(f"{booked}/batch={label}")
    sums = _summed(_entries(spark, booked, schema).where(F.col("batch") == label), *ROW).drop("last_batch")
    sums.coalesce(1).write.mode("overwrite").parquet(f"{path}/totals/batch={label}")  # a few rows a day


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """purchase_date, order_status, AMOUNTS and last_batch for each day and status that has order lines."""
    return _summed(_entries(spark, f"{path}/totals", ENTRIES), *ROW).where("items > 0")


# Reports from the totals. Each order is in one day and status, so order counts add up.


def _dated(totals: DataFrame) -> DataFrame:
    return totals.withColumns({"year": F.year("purchase_date"), "month": F.month("purchase_date")})


def yearly_orders_revenue(totals: DataFrame) -> DataFrame:
    """Delivered orders and revenue per purchase year."""
    return _dated(totals).where(F.col("order_status") == DELIVERED).groupBy("year").agg(
        F.sum("orders").alias("total_orders"), round_money(F.sum("revenue")).alias("total_revenue")
    ).orderBy("year")


def monthly_orders(totals: DataFrame, years: tuple[int, ...] = (2017, 2018)) -> DataFrame:
    """Delivered orders per month of the chosen years."""
    chosen = _dated(totals).where((F.col("order_status") == DELIVERED) & F.col("year").isin(list(years)))
    return chosen.groupBy("year", "month").agg(F.sum("orders").alias("orders")).orderBy("year", "month")


def yoy_revenue_growth(totals: DataFrame, base: int = 2017, current: int = 2018, through_month: int = 8) -> DataFrame:
    """Revenue of the same first months of two years, and its growth in percent."""
    of_year = lambda year: F.sum(F.when(F.col("year") == year, F.col("revenue"))).cast("decimal(38,2)")
    sums = _dated(totals).where(F.col("month") <= through_month).agg(of_year(base).alias("rev_base"), of_year(current).alias("rev_current"))
    growth = round_ratio(F.col("rev_current") - F.col("rev_base"), F.col("rev_base"), times=100, num_scale=2, den_scale=2)
    return sums.withColumn("yoy_growth_pct", growth)


def monthly_revenue_trend(totals: DataFrame, since_year: int = 2017) -> DataFrame:
    """Revenue and orders of all statuses per month from a year on."""
    return _dated(totals).where(F.col("year") >= since_year).groupBy("year", "month").agg(
        round_money(F.sum("revenue")).alias("total_revenue"), F.sum("orders").alias("total_orders")
    ).orderBy("year", "month")


def kpi_summary(totals: DataFrame) -> DataFrame:
    """Revenue, orders, mean delivery days and mean review score over all statuses."""
    return totals.agg(
        round_money(F.sum("revenue")).alias("total_revenue"), F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        round_ratio(F.sum("delivery_days"), F.sum("timed_items")).alias("avg_delivery_days"),
        round_ratio(F.sum("score_sum"), F.sum("scored_items"), num_scale=10).alias("avg_review_score"),
    )
