"""Where revenue growth comes from, and when sales moved to a new level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _each(**columns: str) -> Column:
    """One (scope, member) row for each of `columns`, so that one pass over the rows serves them all."""
    return F.inline(F.array(*[F.struct(F.lit(name).alias("scope"), F.col(c).alias("member")) for name, c in columns.items()]))


def revenue_growth_drivers(fact: DataFrame, sellers: DataFrame, products: DataFrame, customers: DataFrame,
                           base: int = 2017, current: int = 2018, through_month: int = 8) -> DataFrame:
    """What each seller, category and customer state added to revenue between the same months of two years.

    All order statuses count. Rows whose seller, product or customer is unknown, or whose value is
    null, belong to a null member. growth_points are shares of the base year's whole revenue in
    percent, so those of one dimension add up to the growth of all revenue; null without base revenue.
    """
    year, month = F.year("order_purchase_timestamp"), F.month("order_purchase_timestamp")
    bought = fact.where(year.isin(base, current) & (month <= through_month)).select("total_value", year.alias("year"), _each(
        seller="seller_key", category="product_key", customer_state="customer_key"
    ))
    in_base, in_current = F.col("year") == base, F.col("year") == current
    sums = bought.groupBy("scope", F.col("member").alias("key")).agg(
        F.sum(F.when(in_base, F.col("total_value")).otherwise(0)).alias("rev_base"),
        F.sum(F.when(in_current, F.col("total_value")).otherwise(0)).alias("rev_current"),
        F.bool_or(in_base).alias("was"), F.bool_or(in_current).alias("is"),
    )
    names = (
        sellers.select(F.lit("seller").alias("scope"), F.col("seller_key").alias("key"), F.col("seller_id").alias("member"))
        .unionAll(products.select(F.lit("category"), "product_key", "category_name_en"))
        .unionAll(customers.select(F.lit("customer_state"), "customer_key", "customer_state"))
    )
    whole = sums.where("scope = 'customer_state'").agg(F.sum("rev_base")).scalar().cast("double")
    members = sums.join(names, ["scope", "key"], "left").groupBy(F.col("scope").alias("dimension"), "member").agg(
        F.sum("rev_base").cast("decimal(38,2)").alias("rev_base"), F.sum("rev_current").cast("decimal(38,2)").alias("rev_current"),
        F.bool_or("was").alias("was"), F.bool_or("is").alias("is"),
    )
    change = (F.col("rev_current") - F.col("rev_base")).cast("decimal(38,2)")
    return members.select(
        "dimension", "member", "rev_base", "rev_current", change.alias("change"),
        F.try_divide(change.cast("double") * 100, whole).alias("growth_points"),
        F.when(~F.col("was"), "new").when(~F.col("is"), "lost").otherwise("both").alias("presence"),
    )


def sales_level_shifts(fact: DataFrame, customers: DataFrame, products: DataFrame, first_day: str = "2017-01-01",
                       last_day: str = "2018-08-31", min_days: int = 28) -> DataFrame:
    """The day on which daily orders moved to a new level: overall, per customer state and per category.

    Each series of daily order counts is cut in two parts of at least `min_days` days so that the days
    differ least from their own part's mean; of equally good cuts the earliest counts. `explained` is the
    share of the series' variance that the cut accounts for. Series equal on all days have no row.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    day = F.to_date("order_purchase_timestamp")
    sold = (
        fact.where(day.between(first, last)).select("order_id", day.alias("day"), "customer_key", "product_key")
        .join(customers.select("customer_key", "customer_state"), "customer_key", "left")
        .join(products.select("product_key", "category_name_en"), "product_key", "left")
        .select("order_id", "day", "customer_state", "category_name_en", F.lit(None).cast("string").alias("all"))
    )
    counts = (
        sold.select("order_id", "day", _each(all="all", customer_state="customer_state", category="category_name_en"))
        .where("scope = 'all' or member is not null")
        .groupBy("scope", "member", "day").agg(F.countDistinct("order_id").alias("orders"))
    )
    quiet = counts.select("scope", "member").distinct().select("*", F.explode(F.sequence(first, last)).alias("day"), F.lit(0).alias("orders"))
    daily = counts.unionAll(quiet).groupBy("scope", "member", "day").agg(F.sum("orders").alias("orders"))

    # A series has one row for each day of the span, so its windows stay small.
    series = Window.partitionBy("scope", "member")
    before = series.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    cuts = daily.select(
        "scope", "member", "day", F.count("*").over(before).alias("k"), F.coalesce(F.sum("orders").over(before), F.lit(0)).alias("s"),
        F.count("*").over(series).alias("n"), F.sum("orders").over(series).alias("total"),
        F.sum(F.col("orders").cast("decimal(19,0)") * F.col("orders")).over(series).alias("squares"),
    ).where((F.col("k") >= min_days) & (F.col("n") - F.col("k") >= min_days))
    # n times the squared deviation that a cut removes. Exact to twelve places, so that equal cuts compare as equal.
    apart = (F.col("n") * F.col("s") - F.col("k") * F.col("total")).cast("decimal(19,0)")
    removed = (apart * apart).cast("decimal(26,0)") / (F.col("k") * (F.col("n") - F.col("k"))).cast("decimal(11,0)")
    best = cuts.groupBy("scope", "member").agg(F.max(F.struct(removed.alias("removed"), (-F.col("k")).alias("early"), *cuts.columns[2:])).alias("cut"))
    spread = F.col("n") * F.col("squares") - F.col("total").cast("decimal(19,0)") * F.col("total")
    return best.select("scope", "member", "cut.*").where(spread > 0).select(
        "scope", "member", F.col("day").alias("shift_date"), (F.col("s") / F.col("k")).alias("level_before"),
        ((F.col("total") - F.col("s")) / (F.col("n") - F.col("k"))).alias("level_after"),
        (F.col("removed").cast("double") / spread.cast("double")).alias("explained"),
    )
