"""People: segments, acquisition, repeat purchases, cohorts and location history.

A person is customer_unique_id; customer_id is issued per order, so grouping by it
would hide every repeat buyer. People reports start from `person_orders`, delivered
fact rows reduced to one row per (person, order).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import pct, round_money, round_ratio, year_month
from marketlens.operators.revenue import delivered
from marketlens.operators.star import distinct_orders


def person_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per (person, delivered order): purchase date and time, state, lines, value.

    Fact rows join dim_customer by customer_key; rows without a match are left out.
    """
    c = customers.select("customer_key", "customer_unique_id", "customer_state")
    return (
        delivered(fact)
        .join(c, "customer_key", "inner")
        .groupBy("customer_unique_id", "order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("purchased_at"),
            F.min("customer_state").alias("customer_state"),
            F.count(F.lit(1)).alias("n_items"),
            F.sum("total_value").alias("order_value"),
        )
        .withColumn("purchase_date", F.to_date("purchased_at"))
    )


def people(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person: delivered order count, first and last purchase date."""
    return person_orders(fact, customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
    )


def latest_delivered_date(fact: DataFrame) -> Column:
    """Scalar subquery: the last purchase date among delivered fact rows."""
    return delivered(fact).agg(F.max(F.to_date("order_purchase_timestamp"))).scalar()


def segment_of(orders: Column, last: Column, as_of: Column, split_returning: bool = True) -> Column:
    """The segment, as of a date, of a person with that many orders of which the last is from `last`."""
    seg = F.when(orders >= 2, "Returning")
    if split_returning:
        seg = F.when((orders >= 2) & (last < F.add_months(as_of, -6)), "Churned (was Returning)").when(
            orders >= 2, "Returning"
        )
    return (
        seg.when(last >= F.date_sub(as_of, 90), "New")
        .when(last >= F.date_sub(as_of, 365), "Dormant")
        .otherwise("Churned")
    )


def _segments(fact: DataFrame, customers: DataFrame, as_of: dt.date | str | None,
              split_returning: bool) -> DataFrame:
    anchor = latest_delivered_date(fact) if as_of is None else F.lit(as_of).cast("date")
    p = people(fact, customers)
    seg = segment_of(F.col("orders"), F.col("last"), anchor, split_returning)
    g = p.groupBy(seg.alias("segment")).agg(F.count(F.lit(1)).alias("total_customers"))
    # At most five grouped rows: the total is an unpartitioned window over them.
    total = F.sum("total_customers").over(Window.partitionBy())
    return g.select(
        "segment",
        F.col("total_customers").cast("bigint"),
        pct(F.col("total_customers"), total).alias("pct"),
    ).orderBy(F.col("total_customers").desc(), "segment")


def customer_segments(fact: DataFrame, customers: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Five segments by delivered order count and recency, first matching rule wins.

    as_of defaults to the last delivered purchase date. Two or more orders with the last
    before as_of moved back six months (day clipped to month end): Churned (was
    Returning); otherwise Returning. One order: New within 90 days, Dormant within 365
    days, else Churned.
    """
    return _segments(fact, customers, as_of, split_returning=True)


def customer_segments_dashboard(fact: DataFrame, customers: DataFrame,
                                as_of: dt.date | str | None = None) -> DataFrame:
    """Four segments: everyone with two or more delivered orders is Returning."""
    return _segments(fact, customers, as_of, split_returning=False)


def acquisition_curve(fact: DataFrame, customers: DataFrame, since: str = "2017-01-01") -> DataFrame:
    """New people per month of first delivered purchase; the cutoff applies after the minimum."""
    p = people(fact, customers).where(F.col("first") >= F.lit(since).cast("date"))
    return (
        p.groupBy(year_month(F.col("first")).alias("first_purchase_month"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"))
        .orderBy("first_purchase_month")
    )


def repeat_purchase_rate(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of people with at least two delivered orders."""
    a = people(fact, customers).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    )
    return a.select(
        F.col("total_customers").cast("bigint"),
        F.col("repeat_customers").cast("bigint"),
        pct(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_pct"),
    )


def customer_order_history(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person summarising their delivered orders."""
    g = person_orders(fact, customers).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("n_items").alias("total_items"),
        F.sum("order_value").alias("_rev"),
        F.min("purchase_date").alias("first_order_date"),
        F.max("purchase_date").alias("last_order_date"),
        F.countDistinct("customer_state").alias("n_states"),
    )
    return g.select(
        "customer_unique_id",
        F.col("total_orders").cast("bigint"),
        F.col("total_items").cast("bigint"),
        round_money(F.col("_rev")).alias("total_revenue"),
        "first_order_date",
        "last_order_date",
        F.col("n_states").cast("bigint"),
    )


def _month_number(date_col: Column) -> Column:
    return F.year(date_col) * 12 + F.month(date_col) - 1


def monthly_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per cohort (month of first delivered purchase), active people per later month.

    Activity is reduced to distinct (person, month) rows first, so the per-person window
    that finds the cohort runs over at most one row per calendar month.
    """
    active = (
        person_orders(fact, customers)
        .select("customer_unique_id", _month_number(F.col("purchase_date")).alias("_m"))
        .distinct()
    )
    cohort = F.min("_m").over(Window.partitionBy("customer_unique_id"))
    a = active.withColumn("_c", cohort)
    g = a.groupBy("_c", (F.col("_m") - F.col("_c")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("_c"))
    y = (F.col("_c") / 12).cast("int")
    m = F.col("_c") % 12 + 1
    cohort_month = F.format_string("%04d-%02d", y, m)
    return g.select(
        cohort_month.alias("cohort_month"),
        F.col("month_offset").cast("int"),
        size.cast("bigint").alias("cohort_size"),
        F.col("active_customers").cast("bigint"),
        pct(F.col("active_customers"), size).alias("retention_pct"),
    ).orderBy("cohort_month", "month_offset")


def time_between_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Days between consecutive delivered orders, for people with two or more.

    Orders are reduced to (person, purchase date, orders that day) first: several orders
    on one day give gaps of 0, and the gaps between distinct days are found by a
    per-person window over at most one row per calendar day.
    """
    days = person_orders(fact, customers).groupBy("customer_unique_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("_k")
    )
    w = Window.partitionBy("customer_unique_id").orderBy("purchase_date")
    gaps = days.withColumn("_gap", F.datediff(F.col("purchase_date"), F.lag("purchase_date").over(w)))
    g = gaps.groupBy("customer_unique_id").agg(
        F.sum("_k").alias("n_orders"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
        F.max("_k").alias("_max_k"),
        F.min("purchase_date").alias("_first"),
        F.max("purchase_date").alias("_last"),
    ).where(F.col("n_orders") >= 2)
    min_gap = F.when(F.col("_max_k") >= 2, F.lit(0)).otherwise(F.col("_min_gap"))
    max_gap = F.coalesce(F.col("_max_gap"), F.lit(0))
    return g.select(
        "customer_unique_id",
        F.col("n_orders").cast("bigint"),
        min_gap.cast("int").alias("min_gap_days"),
        max_gap.cast("int").alias("max_gap_days"),
        round_ratio(F.datediff(F.col("_last"), F.col("_first")), F.col("n_orders") - 1).alias("avg_gap_days"),
    )


LOCATION = ("customer_zip_code_prefix", "customer_city", "customer_state")


def located_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct orders of known buyers with the person and the buyer row's location."""
    o = distinct_orders(orders, "order_id", "customer_id", "order_purchase_timestamp")
    b = buyers.select("customer_id", "customer_unique_id", *LOCATION)
    return o.join(b, "customer_id", "inner").select(
        "customer_unique_id", "order_id", "order_purchase_timestamp", *LOCATION
    )


def _as_run_rows(located: DataFrame) -> DataFrame:
    ts = F.col("order_purchase_timestamp")
    return located.select(
        "customer_unique_id",
        F.lit(1).alias("_k"),
        ts.alias("_t"),
        F.col("order_id").alias("_oid"),
        *LOCATION,
        F.struct(ts.alias("at"), F.col("order_id").alias("id")).alias("_from"),
        F.struct(ts.alias("at"), F.col("order_id").alias("id")).alias("_last"),
        F.lit(1).cast("bigint").alias("_w"),
    )


HISTORY_COLUMNS = (
    "customer_unique_id",
    "valid_from",
    "valid_to",
    *LOCATION,
    "is_current",
    "n_orders",
)


def _runs(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rows at one location, per person (one window per person).

    Rows carry a sort key (_k, _t, _oid), a location, their first and last order
    (_from, _last) and a weight (_w, orders represented).
    """
    w = Window.partitionBy("customer_unique_id").orderBy("_k", "_t", "_oid")
    same = None
    for c in LOCATION:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    change = F.when(F.lag("_oid").over(w).isNull() & F.lag("_t").over(w).isNull(), 1).when(same, 0).otherwise(1)
    runs = rows.withColumn("_change", change).withColumn(
        "_run", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    g = runs.groupBy("customer_unique_id", "_run", *LOCATION).agg(
        F.min("_from").alias("_from"),
        F.sum("_w").alias("n_orders"),
        F.max("_last").alias("_last"),
    )
    wr = Window.partitionBy("customer_unique_id").orderBy("_run")
    nxt = F.lead("_from.at").over(wr)
    return g.select(
        "customer_unique_id",
        F.col("_from.at").alias("valid_from"),
        nxt.alias("valid_to"),
        *LOCATION,
        nxt.isNull().alias("is_current"),
        F.col("n_orders").cast("bigint"),
        F.col("_from.id").alias("first_order_id"),
        F.col("_last.at").alias("last_order_at"),
        F.col("_last.id").alias("last_order_id"),
    )


def _day_runs(rows: DataFrame) -> DataFrame:
    """Runs within each (person, purchase day), as rows for `_runs`.

    Cutting a person's orders by day first bounds each window by the orders one person
    places in one day; the per-person window in `_runs` then sees one row per day and
    location change instead of one per order, so a person with a huge number of orders
    is spread over many tasks. Rows seeded from a stored history form a bucket of their
    own, which sorts first.
    """
    day = F.when(F.col("_k") == 0, F.lit(None).cast("date")).otherwise(F.to_date("_t"))
    rows = rows.withColumn("_d", day)
    w = Window.partitionBy("customer_unique_id", "_d").orderBy("_k", "_t", "_oid")
    same = None
    for c in LOCATION:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    change = F.when(F.row_number().over(w) == 1, 1).when(same, 0).otherwise(1)
    local = rows.withColumn("_change", change).withColumn(
        "_lrun", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    g = local.groupBy("customer_unique_id", "_d", "_lrun", *LOCATION).agg(
        F.min(F.struct("_k", "_t", "_oid")).alias("_first"),
        F.min("_from").alias("_from"),
        F.max("_last").alias("_last"),
        F.sum("_w").alias("_w"),
    )
    return g.select(
        "customer_unique_id",
        F.col("_first._k").alias("_k"),
        F.col("_first._t").alias("_t"),
        F.col("_first._oid").alias("_oid"),
        *LOCATION,
        "_from",
        "_last",
        F.col("_w").cast("bigint").alias("_w"),
    )


def location_history(located: DataFrame) -> DataFrame:
    """The stored form of the history: the report's columns plus each run's first and last order."""
    return _runs(_day_runs(_as_run_rows(located)))


def person_location_scd2(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """History of each person's zip, city and state across their orders (type-2 rows).

    Orders of all statuses whose buyer is known are ordered per person by purchase time,
    ties by order_id; each maximal run of consecutive orders at one location is one row,
    valid from its first order's time until the next run's first order's time.
    """
    return location_history(located_orders(orders, buyers)).select(*HISTORY_COLUMNS).orderBy(
        "customer_unique_id", "valid_from"
    )


def extend_location_history(history: DataFrame, new_orders: DataFrame, all_orders: DataFrame) -> DataFrame:
    """A stored history (`location_history` form) brought up to date with new orders.

    For a person whose new orders all come after the last order already recorded, only
    the current interval is touched: extended when the location stays, closed
    otherwise, with new intervals appended. A person with a new order placed before
    the recorded ones (a late arrival) is rebuilt from `all_orders`. People without new
    orders keep their rows. `new_orders` and `all_orders` are `located_orders` frames.
    """
    person = "customer_unique_id"
    first_new = new_orders.groupBy(person).agg(
        F.min(F.struct(F.col("order_purchase_timestamp").alias("at"), F.col("order_id").alias("id"))).alias("_first")
    )
    current = history.where("is_current").select(
        person, F.struct(F.col("last_order_at").alias("at"), F.col("last_order_id").alias("id")).alias("_seen")
    )
    touched = first_new.join(current, person, "left").select(
        person, (F.col("_seen").isNull() | (F.col("_first") > F.col("_seen"))).alias("_append")
    )
    append = touched.where("_append").select(person)
    rebuild = touched.where(~F.col("_append")).select(person)
    seeds = history.where("is_current").join(append, person, "left_semi").select(
        person,
        F.lit(0).alias("_k"),
        F.col("valid_from").alias("_t"),
        F.col("last_order_id").alias("_oid"),
        *LOCATION,
        F.struct(F.col("valid_from").alias("at"), F.col("first_order_id").alias("id")).alias("_from"),
        F.struct(F.col("last_order_at").alias("at"), F.col("last_order_id").alias("id")).alias("_last"),
        F.col("n_orders").cast("bigint").alias("_w"),
    )
    extended = _runs(_day_runs(seeds.unionByName(_as_run_rows(new_orders.join(append, person, "left_semi")))))
    rebuilt = location_history(all_orders.join(rebuild, person, "left_semi"))
    untouched = history.join(touched.select(person), person, "left_anti")
    closed = history.where(~F.col("is_current")).join(append, person, "left_semi")
    cols = list(HISTORY_COLUMNS) + ["first_order_id", "last_order_at", "last_order_id"]
    return (
        untouched.select(*cols)
        .unionByName(closed.select(*cols))
        .unionByName(extended.select(*cols))
        .unionByName(rebuilt.select(*cols))
    )


def geo_rollup(fact: DataFrame, customers: DataFrame, level: str = "state") -> DataFrame:
    """Orders, revenue and mean buyer coordinates per state (or state and city).

    All statuses. Coordinates are averaged over the distinct buyer records of the group
    that have them, so buyers with many orders do not weigh more.
    """
    if level not in ("state", "city"):
        raise ValueError("level must be 'state' or 'city'")
    keys = ["customer_state"] if level == "state" else ["customer_state", "customer_city"]
    c = customers.select("customer_key", *keys, "geo_lat", "geo_lng")
    per_buyer = (
        fact.join(c, "customer_key", "inner")
        .groupBy(*keys, "customer_key")
        .agg(
            F.countDistinct("order_id").alias("_orders"),
            F.sum("total_value").alias("_rev"),
            F.first("geo_lat").alias("geo_lat"),
            F.first("geo_lng").alias("geo_lng"),
        )
    )
    g = per_buyer.groupBy(*keys).agg(
        F.sum("_orders").alias("total_orders"),
        F.sum("_rev").alias("_rev"),
        F.avg("geo_lat").alias("geo_lat"),
        F.avg("geo_lng").alias("geo_lng"),
    )
    return g.select(
        *keys,
        F.col("total_orders").cast("bigint"),
        round_money(F.col("_rev")).alias("total_revenue"),
        "geo_lat",
        "geo_lng",
    ).orderBy(*keys)
