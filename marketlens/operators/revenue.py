"""Orders and revenue over time, all from the order-line fact.

Revenue is price plus freight from lines (never payments), summed exactly as decimals
and rounded half away from zero only on output. Orders are distinct order_id because
status and dates repeat on each line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import DELIVERED, exact_mean, pct, round_money, round_ratio, score_mean
from marketlens.operators.star import distinct_orders, distinct_payments


def delivered(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_status") == DELIVERED)


def _with_calendar(fact: DataFrame, dates: DataFrame) -> DataFrame:
    # dim_date has one row per observed calendar day, so its size is bounded by the
    # date span, not by the data volume: safe to broadcast.
    cal = F.broadcast(dates.select("date_key", "date", "year", "month", "year_month"))
    return fact.join(cal, "date_key", "inner")


def _purchased_in(fact: DataFrame, first: int, last: int | None = None) -> DataFrame:
    """Rows purchased from year `first` to year `last`, by a filter that reaches the scan."""
    at = F.col("order_purchase_timestamp")
    rows = fact.where(at >= F.lit(f"{first}-01-01").cast("timestamp_ntz"))
    return rows if last is None else rows.where(at < F.lit(f"{last + 1}-01-01").cast("timestamp_ntz"))


def yearly_orders_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Delivered distinct orders and revenue per purchase year, ascending."""
    return (
        _with_calendar(delivered(fact), dates)
        .groupBy("year")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("total_value").alias("_rev"),
        )
        .select(
            F.col("year").cast("int"),
            F.col("total_orders").cast("bigint"),
            round_money(F.col("_rev")).alias("total_revenue"),
        )
        .orderBy("year")
    )


def monthly_orders(fact: DataFrame, dates: DataFrame, years: Iterable[int] = (2017, 2018)) -> DataFrame:
    """Delivered distinct orders per (year, month) of the chosen years; empty months absent."""
    ys = [int(y) for y in years]
    return (
        _with_calendar(_purchased_in(delivered(fact), min(ys), max(ys)), dates)
        .where(F.col("year").isin(ys))
        .groupBy("year", "month")
        .agg(F.countDistinct("order_id").alias("orders"))
        .select(F.col("year").cast("int"), F.col("month").cast("int"), F.col("orders").cast("bigint"))
        .orderBy("year", "month")
    )


def yoy_revenue_growth(fact: DataFrame, dates: DataFrame, base: int = 2017, current: int = 2018,
                       through_month: int = 8) -> DataFrame:
    """Revenue of months 1..through_month in two years, all statuses, and the growth.

    Growth is null when the base is missing or zero, or the current year is missing.
    """
    span = _purchased_in(fact, min(base, current), max(base, current))
    f = _with_calendar(span, dates).where(F.col("month") <= through_month)
    agg = f.agg(
        F.sum(F.when(F.col("year") == base, F.col("total_value"))).alias("rev_base"),
        F.sum(F.when(F.col("year") == current, F.col("total_value"))).alias("rev_current"),
    )
    b, c = F.col("rev_base"), F.col("rev_current")
    return agg.select(
        b.cast("decimal(38,2)").alias("rev_base"),
        c.cast("decimal(38,2)").alias("rev_current"),
        F.when(c.isNotNull(), round_ratio(c - b, b, times=100, num_scale=2, den_scale=2)).alias("yoy_growth_pct"),
    )


def kpi_summary(fact: DataFrame) -> DataFrame:
    """Headline figures over all statuses; means are over lines, so big orders weigh more."""
    return fact.agg(
        round_money(F.sum("total_value")).alias("total_revenue"),
        F.countDistinct("order_id").cast("bigint").alias("total_orders"),
        exact_mean("days_to_deliver").alias("avg_delivery_days"),
        score_mean("review_score").alias("avg_review_score"),
    )


def monthly_revenue_trend(fact: DataFrame, dates: DataFrame, since_year: int = 2017) -> DataFrame:
    """Monthly revenue and distinct orders, all statuses, from since_year on."""
    return (
        _with_calendar(_purchased_in(fact, since_year), dates)
        .where(F.col("year") >= since_year)
        .groupBy("year", "month")
        .agg(F.sum("total_value").alias("_rev"), F.countDistinct("order_id").alias("total_orders"))
        .select(
            F.col("year").cast("int"),
            F.col("month").cast("int"),
            round_money(F.col("_rev")).alias("total_revenue"),
            F.col("total_orders").cast("bigint"),
        )
        .orderBy("year", "month")
    )


def _month_index(year_month: F.Column) -> F.Column:
    return (F.substring(year_month, 1, 4).cast("int") * 12 + F.substring(year_month, 6, 2).cast("int") - 1)


def monthly_revenue_mom_growth(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Month-over-month growth against the immediately preceding calendar month.

    The window runs over at most one row per calendar month, so an unpartitioned
    window is cheap; a range frame of exactly one month back yields null when that
    month has no rows, rather than taking the previous month present.
    """
    monthly = (
        _with_calendar(fact, dates)
        .groupBy("year_month")
        .agg(F.sum("total_value").alias("revenue"))
        .withColumn("_m", _month_index(F.col("year_month")))
    )
    w = Window.orderBy("_m").rangeBetween(-1, -1)
    prev = F.max("revenue").over(w)
    r = monthly.withColumn("prev", prev)
    return r.select(
        "year_month",
        round_money(F.col("revenue")).alias("revenue"),
        round_money(F.col("prev")).alias("prev_revenue"),
        round_ratio(F.col("revenue") - F.col("prev"), F.col("prev"), times=100, num_scale=2,
                    den_scale=2).alias("mom_growth_pct"),
    ).orderBy("year_month")


def daily_orders_rolling(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Daily delivered orders and revenue with trailing seven-calendar-day totals.

    Orders are counted per day first; a day holds each order once (an order has one
    purchase date), so seven-day totals are sums of daily counts. The range frame
    covers dates, not rows, and runs over one row per day.
    """
    daily = (
        _with_calendar(delivered(fact), dates)
        .groupBy("date")
        .agg(F.countDistinct("order_id").alias("orders"), F.sum("total_value").alias("revenue"))
        .withColumn("_d", F.datediff(F.col("date"), F.lit("1970-01-01").cast("date")))
    )
    w = Window.orderBy("_d").rangeBetween(-6, 0)
    return daily.select(
        "date",
        F.col("orders").cast("bigint"),
        round_money(F.col("revenue")).alias("revenue"),
        F.sum("orders").over(w).cast("bigint").alias("orders_7d"),
        round_money(F.sum("revenue").over(w)).alias("revenue_7d"),
    ).orderBy("date")


def category_revenue_monthly(fact: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered lines, orders and revenue per (year_month, English category)."""
    p = products.select("product_key", "category_name_en")
    return (
        _with_calendar(delivered(fact), dates)
        .join(p, "product_key", "inner")
        .groupBy("year_month", "category_name_en")
        .agg(
            F.count(F.lit(1)).alias("total_items"),
            F.countDistinct("order_id").alias("total_orders"),
            F.sum("total_value").alias("_rev"),
        )
        .select(
            "year_month",
            "category_name_en",
            F.col("total_items").cast("bigint"),
            F.col("total_orders").cast("bigint"),
            round_money(F.col("_rev")).alias("total_revenue"),
        )
        .orderBy("year_month", "category_name_en")
    )


def revenue_rollup_year_state_category(fact: DataFrame, dates: DataFrame, customers: DataFrame,
                                       products: DataFrame) -> DataFrame:
    """Delivered revenue by (year, state, category) with every rollup level.

    grouping_level 0 is the finest level and 3 the grand total; a null in a grouped
    column is a real null group, told apart from a rolled-up column by grouping_id.
    """
    c = customers.select("customer_key", "customer_state")
    p = products.select("product_key", "category_name_en")
    f = (
        _with_calendar(delivered(fact), dates)
        .join(c, "customer_key", "left")
        .join(p, "product_key", "left")
    )
    r = f.rollup("year", "customer_state", "category_name_en").agg(
        F.grouping_id().alias("_gid"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("total_value").alias("_rev"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    )
    return r.select(
        level.cast("int").alias("grouping_level"),
        F.col("year").cast("int"),
        "customer_state",
        "category_name_en",
        F.col("total_orders").cast("bigint"),
        round_money(F.col("_rev")).alias("total_revenue"),
    ).orderBy("grouping_level", "year", "customer_state", "category_name_en")


def payment_mix_by_type(payments: DataFrame) -> DataFrame:
    """Payments, orders, value and instalments per payment type, distinct rows only."""
    per_type = (
        distinct_payments(payments)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.countDistinct("order_id").alias("orders"),
            F.sum("payment_value").alias("_value"),
            F.sum(F.col("payment_installments").cast("bigint")).alias("_inst"),
            F.count("payment_installments").alias("_n_inst"),
        )
    )
    # One row per payment type: the grand total is a window over a handful of rows.
    total = F.sum("_value").over(Window.partitionBy())
    return per_type.select(
        "payment_type",
        F.col("payments").cast("bigint"),
        F.col("orders").cast("bigint"),
        round_money(F.col("_value")).alias("total_value"),
        round_ratio(F.col("_value"), total, times=100, num_scale=2, den_scale=2).alias("pct_value"),
        round_ratio(F.col("_inst"), F.col("_n_inst")).alias("avg_installments"),
    ).orderBy(F.col("total_value").desc(), "payment_type")


def freight_ratio_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered price, freight and freight share per customer state."""
    c = customers.select("customer_key", "customer_state")
    g = (
        delivered(fact)
        .join(c, "customer_key", "inner")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("total_items"),
            F.sum("price").alias("_price"),
            F.sum("freight_value").alias("_freight"),
        )
    )
    return g.select(
        "customer_state",
        F.col("total_items").cast("bigint"),
        round_money(F.col("_price")).alias("total_price"),
        round_money(F.col("_freight")).alias("total_freight"),
        round_ratio(F.col("_freight"), F.col("_price"), times=100, num_scale=2, den_scale=2).alias("freight_pct"),
        round_ratio(F.col("_freight"), F.col("total_items"), num_scale=2).alias("avg_freight_per_item"),
    ).orderBy("customer_state")


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Orders by number of lines, with share, mean order value and multi-seller count."""
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum("total_value").alias("value"),
        F.countDistinct("seller_key").alias("n_sellers"),
    )
    g = per_order.groupBy("n_items").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("value").alias("_value"),
        F.count_if(F.col("n_sellers") >= 2).alias("multi_seller_orders"),
    )
    total = F.sum("orders").over(Window.partitionBy())
    return g.select(
        F.col("n_items").cast("int"),
        F.col("orders").cast("bigint"),
        pct(F.col("orders"), total).alias("pct"),
        round_ratio(F.col("_value"), F.col("orders"), num_scale=2).alias("avg_order_value"),
        F.col("multi_seller_orders").cast("bigint"),
    ).orderBy("n_items")


def purchase_hour_weekday_heatmap(orders: DataFrame) -> DataFrame:
    """Distinct orders per ISO weekday (1 Monday .. 7 Sunday) and hour, all statuses."""
    ts = F.col("order_purchase_timestamp")
    o = distinct_orders(orders, "order_id", "order_purchase_timestamp").where(ts.isNotNull())
    dow = ((F.dayofweek(ts) + 5) % 7 + 1).cast("int")
    return (
        o.groupBy(dow.alias("day_of_week"), F.hour(ts).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders"))
        .orderBy("day_of_week", "hour")
    )


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products in one delivered order, and how much more often than chance (lift).

    Pairs are made within an order, whose products are few, and never across a product's orders.
    """
    held = (
        delivered(fact).join(products.select("product_key", "product_id"), "product_key")
        .select("order_id", "product_id").distinct()
    )
    total = held.agg(F.countDistinct("order_id")).scalar()
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        held.withColumnRenamed("product_id", "product_a").join(held.withColumnRenamed("product_id", "product_b"), "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("bigint").alias("orders_together"))
    )
    lift = F.col("orders_together") * total.cast("double") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(per_product.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )
