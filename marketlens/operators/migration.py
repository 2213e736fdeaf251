"""How people move between customer segments from month to month.

A person's segment changes on few dates: with a purchase, and when a purchase gets too old.
Only these changes are computed per person. How long a purchase date means which segment is
worked out once per date, and people who stay are counted as spans of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.customers import person_orders, segment_of


def _month(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), month % 12 + 1, F.lit(1)))


def _spans(days: DataFrame) -> DataFrame:
    """For each last purchase date and single or repeated buyers: segment, first and last month that end in it.

    A few rows per calendar day, whatever the number of people.
    """
    range_ = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = range_.select(F.explode(F.sequence("first", "last")).alias("day"), _month(F.col("last")).alias("last"))
    ends = dates.select("day", F.explode(F.sequence(_month(F.col("day")), F.col("last"))).alias("month"))
    both = ends.select("*", F.explode(F.array(F.lit(1), F.lit(2))).alias("kind"))
    segment = segment_of(F.col("kind"), F.col("day"), _month_end(F.col("month")))
    return both.groupBy("day", "kind", segment.alias("segment")).agg(F.min("month").alias("since"), F.max("month").alias("until"))


def customer_segment_migration(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """(month_end, from_segment, to_segment, people) for every month from the first to the last delivered purchase.

    Segments are those of `customer_segments` as of each month's last day. from_segment is
    null for people without a purchase by the end of the month before. Those who stay count too.
    """
    person = Window.partitionBy("customer_unique_id")
    days = person_orders(fact, customers).groupBy("customer_unique_id", F.col("purchase_date").alias("day")).agg(F.count("*").alias("n"))
    following = F.lead(_month(F.col("day"))).over(person.orderBy("day"))
    states = days.select(
        "customer_unique_id", "day", F.least(F.lit(2), F.sum("n").over(person.orderBy("day"))).cast("int").alias("kind"),
        (following - 1).alias("before_next"),
    )
    runs = states.join(F.broadcast(_spans(days)), ["day", "kind"]).withColumn("until", F.least("until", "before_next")).where("since <= until")
    changes = runs.select(
        "segment", "since", "until", F.lag("segment").over(person.orderBy("since")).alias("before")
    ).groupBy("before", "segment", "since", "until").agg(F.count("*").alias("people"))
    moved = changes.select(F.col("since").alias("month"), "before", "segment", "people")
    stayed = changes.where("until > since").select(
        F.explode(F.sequence(F.col("since") + 1, F.col("until"))).alias("month"), F.col("segment").alias("before"), "segment", "people"
    )
    return moved.unionAll(stayed).groupBy("month", "before", "segment").agg(F.sum("people").alias("people")).select(
        _month_end(F.col("month")).alias("month_end"), F.col("before").alias("from_segment"), F.col("segment").alias("to_segment"), "people"
    ).orderBy("month_end", "from_segment", "to_segment")
