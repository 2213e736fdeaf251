"""Delivery performance: lateness, delivery times, their spread and their effect on reviews.

Day counts come from the fact (calendar days between dates). Reports "at order grain"
first reduce the fact to one row per order (status, dates, score and day counts repeat
on every line); the others weigh each line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    exact_mean,
    haversine_km,
    pct,
    round_ratio,
    score_mean,
    year_month,
)
from marketlens.operators.revenue import delivered
from marketlens.operators.star import distinct_lines, distinct_orders


def delay_bucket_distribution(fact: DataFrame, edges: Sequence[int] = (0, 7, 14)) -> DataFrame:
    """Delivered lines by days late in four buckets plus a null bucket, with shares.

    With edges (0, 7, 14): at most 0 is on time, 1-7 and 8-14 days late, and 15 or more
    is '14+ days late'. A null delay gives a null bucket, which counts in the shares.
    """
    e0, e1, e2 = edges
    d = F.col("delay_days")
    bucket = (
        F.when(d <= e0, "On time or early")
        .when(d.between(e0 + 1, e1), f"{e0 + 1}-{e1} days late")
        .when(d.between(e1 + 1, e2), f"{e1 + 1}-{e2} days late")
        .when(d > e2, f"{e2}+ days late")
    )
    g = delivered(fact).groupBy(bucket.alias("delay_bucket")).agg(F.count(F.lit(1)).alias("total"))
    # At most five grouped rows: the grand total is an unpartitioned window over them.
    total = F.sum("total").over(Window.partitionBy())
    return g.select(
        "delay_bucket", F.col("total").cast("bigint"), pct(F.col("total"), total).alias("pct")
    ).orderBy(F.col("total").desc(), F.col("delay_bucket").asc_nulls_last())


def review_vs_delivery(fact: DataFrame) -> DataFrame:
    """Mean delay and delivery time per review score over delivered, reviewed lines."""
    return (
        delivered(fact)
        .where(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(
            exact_mean("delay_days").alias("avg_delay"),
            exact_mean("days_to_deliver").alias("avg_delivery_days"),
            F.count(F.lit(1)).cast("bigint").alias("total"),
        )
        .orderBy("review_score")
    )


def delivery_outliers(fact: DataFrame, late: int = 30, early: int = 60, slow: int = 60) -> DataFrame:
    """Delivered lines with extreme day counts; comparisons are strict."""
    return delivered(fact).agg(
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.count_if(F.col("delay_days") > late).cast("bigint").alias("over_30_days_late"),
        F.count_if(F.col("delay_days") < -early).cast("bigint").alias("over_60_days_early"),
        F.count_if(F.col("days_to_deliver") > slow).cast("bigint").alias("delivery_over_60_days"),
    )


def _customer_state(customers: DataFrame) -> DataFrame:
    return customers.select("customer_key", "customer_state")


def delivery_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean delivery days (lines weigh) and distinct delivered orders per customer state."""
    return (
        delivered(fact)
        .join(_customer_state(customers), "customer_key", "inner")
        .groupBy("customer_state")
        .agg(
            exact_mean("days_to_deliver").alias("avg_delivery_days"),
            F.countDistinct("order_id").cast("bigint").alias("total_orders"),
        )
        .orderBy(F.col("avg_delivery_days").desc_nulls_last(), "customer_state")
    )


def reviewed_delivered_orders(fact: DataFrame) -> DataFrame:
    """One row per delivered order with a review score and a delivery time."""
    return (
        delivered(fact)
        .where(F.col("review_score").isNotNull() & F.col("days_to_deliver").isNotNull())
        .select("order_id", "review_score", "days_to_deliver")
        .distinct()
    )


def delivery_band(days: Column, width: int = 5, cap: int = 30) -> Column:
    """First day of the band of delivery days: 1-5, 6-10, ..., over cap.

    Days of 0 or fewer join the first band; days above cap form one band starting at
    cap + 1.
    """
    return F.when(days <= width, 1).when(days > cap, cap + 1).otherwise(((days - 1) / width).cast("int") * width + 1).cast("int")


def review_by_delivery_band(fact: DataFrame, width: int = 5, cap: int = 30) -> DataFrame:
    """Mean score of delivered orders in each `delivery_band`."""
    return (
        reviewed_delivered_orders(fact)
        .groupBy(delivery_band(F.col("days_to_deliver"), width, cap).alias("band_start"))
        .agg(score_mean("review_score").alias("avg_review_score"), F.count(F.lit(1)).cast("bigint").alias("total_orders"))
        .orderBy("band_start")
    )


def review_delivery_slope(fact: DataFrame, per_days: int = 5) -> DataFrame:
    """Least-squares line of review score on delivery days over delivered, reviewed orders.

    The slope is scaled to `per_days`. All fit values are null with fewer than two
    orders or constant days; r2 is also null when scores are constant.
    """
    o = reviewed_delivered_orders(fact)
    x, y = F.col("days_to_deliver").cast("double"), F.col("review_score")
    agg = o.agg(
        F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_icpt"),
        F.regr_r2(y, x).alias("_r2"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    fit = (F.col("total_orders") >= 2) & (F.col("_vx") > 0)
    return agg.select(
        F.when(fit, F.round(F.col("_slope") * per_days, 4)).alias("slope_per_period"),
        F.when(fit, F.round(F.col("_icpt"), 4)).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.round(F.col("_r2"), 4)).alias("r2"),
        F.col("total_orders").cast("bigint"),
    )


def late_delivery_rate_monthly(fact: DataFrame) -> DataFrame:
    """Delivered orders per purchase month and the share delivered after the estimate."""
    o = (
        delivered(fact)
        .where(F.col("delay_days").isNotNull())
        .select("order_id", "order_purchase_timestamp", "delay_days")
        .distinct()
    )
    g = o.groupBy(year_month(F.col("order_purchase_timestamp")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("delay_days") > 0).alias("late_orders"),
    )
    return g.select(
        "year_month",
        F.col("orders").cast("bigint"),
        F.col("late_orders").cast("bigint"),
        pct(F.col("late_orders"), F.col("orders")).alias("late_pct"),
    ).orderBy("year_month")


def delivered_orders_with_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders with a delivery time, one row each, with the buyer's state."""
    o = (
        delivered(fact)
        .where(F.col("days_to_deliver").isNotNull())
        .select(
            "order_id",
            "customer_key",
            "days_to_deliver",
            "delay_days",
            "order_purchase_timestamp",
            "order_estimated_delivery_date",
        )
        .distinct()
    )
    return o.join(_customer_state(customers), "customer_key", "inner")


def estimate_accuracy_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Promised against actual delivery days per customer state, at order grain."""
    o = delivered_orders_with_state(fact, customers).withColumn(
        "estimated_days",
        F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date("order_purchase_timestamp")),
    )
    g = o.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_mean("estimated_days").alias("avg_estimated_days"),
        exact_mean("days_to_deliver").alias("avg_actual_days"),
        exact_mean("delay_days").alias("avg_delay_days"),
        F.count_if(F.col("delay_days") <= 0).alias("_on_time"),
    )
    return g.select(
        "customer_state",
        F.col("orders").cast("bigint"),
        "avg_estimated_days",
        "avg_actual_days",
        "avg_delay_days",
        pct(F.col("_on_time"), F.col("orders")).alias("on_time_pct"),
    ).orderBy("customer_state")


MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def _mean_duration(start: str, end: str, unit_micros: int) -> F.Column:
    d = _micros_between(start, end)
    return round_ratio(F.sum(d.cast("decimal(38,0)")), F.count(d) * F.lit(unit_micros))


def order_lifecycle_durations(orders: DataFrame) -> DataFrame:
    """Per purchase month: mean hours to approval, days to carrier, days in transit.

    Durations are exact elapsed microseconds, fractional and possibly negative, averaged
    over the orders that have both ends, and rounded once on output.
    """
    o = distinct_orders(
        orders, "order_id", "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date",
    )
    return (
        o.groupBy(year_month(F.col("order_purchase_timestamp")).alias("year_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            _mean_duration("order_purchase_timestamp", "order_approved_at", MICROS_PER_HOUR).alias("approval_hours"),
            _mean_duration("order_approved_at", "order_delivered_carrier_date", MICROS_PER_DAY).alias("handling_days"),
            _mean_duration("order_delivered_carrier_date", "order_delivered_customer_date", MICROS_PER_DAY).alias(
                "transit_days"
            ),
        )
        .orderBy("year_month")
    )


def exact_percentiles(values: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Nearest-rank percentiles per group: the smallest v with at least p% of values <= v.

    Values are first counted per (group, value), so each group's window runs over its
    distinct values only (a few hundred day counts), however many rows the group has.
    """
    counts = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    ranked = counts.select(
        group,
        value,
        F.sum("_c").over(by_value).alias("_cum"),
        F.sum("_c").over(whole).alias("_n"),
    )
    aggs = [F.max("_n").cast("bigint").alias("orders")]
    for p in percents:
        aggs.append(F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * p, F.col(value))).alias(f"p{p}"))
    return ranked.groupBy(group).agg(*aggs)


def delivery_percentiles_by_state(fact: DataFrame, customers: DataFrame,
                                  percents: Sequence[int] = (50, 90, 95)) -> DataFrame:
    """Exact nearest-rank percentiles of delivery days per customer state, order grain."""
    o = delivered_orders_with_state(fact, customers)
    r = exact_percentiles(o, "customer_state", "days_to_deliver", percents)
    return r.select(
        "customer_state", "orders", *[F.col(f"p{p}").cast("int") for p in percents]
    ).orderBy("customer_state")


def state_lane_delivery(fact: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivery days and lateness per (seller state, customer state) lane.

    Lines are first reduced to (lane, order) rows, so the distinct-order counts need no
    row expansion; an order with two sellers counts in both lanes.
    """
    f = (
        delivered(fact)
        .where(F.col("days_to_deliver").isNotNull())
        .join(sellers.select("seller_key", "seller_state"), "seller_key", "inner")
        .join(_customer_state(customers), "customer_key", "inner")
    )
    per_order = f.groupBy("seller_state", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("days_to_deliver").cast("bigint")).alias("_days"),
        F.max((F.col("delay_days") > 0).cast("int")).alias("_late"),
    )
    g = per_order.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_rows").alias("_rows"),
        F.sum("_days").alias("_days"),
        F.sum("_late").alias("_late"),
    )
    return g.select(
        "seller_state",
        "customer_state",
        F.col("total_orders").cast("bigint"),
        round_ratio(F.col("_days"), F.col("_rows")).alias("avg_delivery_days"),
        pct(F.col("_late"), F.col("total_orders")).alias("late_pct"),
    ).orderBy("seller_state", "customer_state")


def seller_customer_distance_delivery(fact: DataFrame, sellers: DataFrame, customers: DataFrame,
                                      band_km: int = 100) -> DataFrame:
    """Delivery days and freight by great-circle distance band between zip centroids."""
    s = sellers.select("seller_key", F.col("geo_lat").alias("_slat"), F.col("geo_lng").alias("_slng"))
    c = customers.select("customer_key", F.col("geo_lat").alias("_clat"), F.col("geo_lng").alias("_clng"))
    f = (
        delivered(fact)
        .where(F.col("days_to_deliver").isNotNull())
        .join(s, "seller_key", "inner")
        .join(c, "customer_key", "inner")
        .where(F.col("_slat").isNotNull() & F.col("_slng").isNotNull()
               & F.col("_clat").isNotNull() & F.col("_clng").isNotNull())
    )
    dist = haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng"))
    band = (F.floor(dist / band_km) * band_km).cast("int")
    return (
        f.groupBy(band.alias("band_start_km"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_items"),
            F.countDistinct("order_id").cast("bigint").alias("total_orders"),
            exact_mean("days_to_deliver").alias("avg_delivery_days"),
            exact_mean("freight_value", scale=2).alias("avg_freight"),
        )
        .orderBy("band_start_km")
    )


def shipping_limit_breaches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: distinct lines handed to the carrier and those handed over late.

    A line is late when its order's carrier time is strictly after the line's shipping
    limit. Partial aggregation per seller runs before the shuffle, so a seller with a
    tenth of all lines sends one partial row per task.
    """
    o = distinct_orders(orders, "order_id", "order_delivered_carrier_date").where(
        F.col("order_delivered_carrier_date").isNotNull()
    )
    ln = distinct_lines(lines, "order_id", "order_item_id", "seller_id", "shipping_limit_date")
    f = ln.join(o, "order_id", "inner")
    g = f.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.count_if(F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("late_lines"),
    )
    return g.select(
        "seller_id",
        F.col("shipped_lines").cast("bigint"),
        F.col("late_lines").cast("bigint"),
        pct(F.col("late_lines"), F.col("shipped_lines")).alias("late_pct"),
    ).orderBy("seller_id")


def open_orders_daily(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders placed, delivered, still open at its end, and overdue among these.

    Canceled and unavailable orders are left out, and delivered ones without a delivery time.
    An order is open from its purchase date until its delivery date, and overdue on days after
    its estimated date. Each order is at most four changes of a daily count, so the running
    totals go over one row per day.
    """
    o = distinct_orders(
        orders, "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ).where(
        ~F.col("order_status").isin("canceled", "unavailable")
        & ~((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull())
    )
    spans = o.select(
        F.to_date("order_purchase_timestamp").alias("opened"),
        F.when(
            F.col("order_delivered_customer_date").isNotNull(),
            F.greatest(F.to_date("order_delivered_customer_date"), F.to_date("order_purchase_timestamp")),
        ).alias("closed"),
        F.date_add(F.to_date("order_estimated_delivery_date"), 1).alias("late"),
    ).withColumn("late", F.greatest("late", "opened"))
    turns_late = (F.col("closed").isNull() | (F.col("late") < F.col("closed"))).cast("int")
    changes = spans.select(F.explode(F.array(
        F.struct(F.col("opened").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("delivered"), F.lit(0).alias("late")),
        F.struct(F.col("closed").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("delivered"), (-turns_late).alias("late")),
        F.struct(F.col("late").alias("day"), F.lit(0).alias("placed"), F.lit(0).alias("delivered"), turns_late.alias("late")),
    )).alias("c")).select("c.*").where(F.col("day").isNotNull())
    days = spans.agg(F.min("opened").alias("a"), F.max("opened").alias("b")).where(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b")).alias("day")
    )
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("placed", "delivered", "late")])
    so_far = Window.partitionBy().orderBy("day")
    filled = days.join(daily, "day", "left").fillna(0)
    return filled.select(
        "day", F.col("placed").cast("bigint"), F.col("delivered").cast("bigint"),
        F.sum(F.col("placed") - F.col("delivered")).over(so_far).cast("bigint").alias("open_orders"),
        F.sum("late").over(so_far).cast("bigint").alias("overdue"),
    ).orderBy("day")
