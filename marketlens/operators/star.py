"""Builders of the seven-table star schema: six dimensions and the order-line fact.

Each builder is a pure DataFrame function. Surrogate keys are hashes of the natural
key (`surrogate_key`), so a dimension and the fact agree on keys whether the dimension
is computed in memory, read back from storage or rebuilt on another partitioning.

Shuffle layout of the fact: exact repeats are removed by aggregates with partial
(map-side) aggregation, so a group of identical rows holding a third of a table
collapses before it is shuffled. Payments and reviews are reduced to one row per
order_id and all the order_id joins share one order_id partitioning, planned by Spark
itself so that adaptive execution may split a hot order's partition. The buyer lookup
is done at order grain before the line join, so only orders (not lines) are shuffled by
customer_id. Product and seller lookups join against their distinct ids only; with
adaptive execution they become broadcast joins when the measured id list is small, and
sort-merge joins otherwise. Adaptive execution splits these at a hot seller (who may hold a
tenth of all lines) if the ids come from a stored dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import date_key, surrogate_key
from marketlens.functions.expand import expand_counts


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix over every recorded point.

    Prefixes are compared exactly as text; repeated points each count and far-off
    points are kept. Partial aggregation runs before the shuffle, so a zip holding
    many points costs one partial row per task.
    """
    return (
        geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("geo_lat"),
            F.avg("geolocation_lng").alias("geo_lng"),
            F.count(F.lit(1)).alias("n_points"),
        )
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Calendar of the distinct purchase dates of all orders.

    week is the ISO-8601 week paired with the calendar year, so 2017-01-01 is year 2017,
    week 52. Only observed dates are present.
    """
    d = F.col("date")
    return (
        orders.select(F.to_date("order_purchase_timestamp").alias("date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            d,
            date_key(d).alias("date_key"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.quarter(d).alias("quarter"),
            F.weekofyear(d).alias("week"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.date_format(d, "yyyy-MM").alias("year_month"),
            F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        )
    )


def _with_centroid(df: DataFrame, zip_col: str, centroids: DataFrame) -> DataFrame:
    c = centroids.select(
        F.col("zip_code_prefix").alias("_zip"), F.col("geo_lat"), F.col("geo_lng")
    )
    return df.join(c, df[zip_col] == c["_zip"], "left").drop("_zip")


def dim_customer(buyers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per buyer record with a hashed key and its zip centroid (null if none)."""
    df = buyers.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
        "customer_zip_code_prefix",
    )
    return _with_centroid(df, "customer_zip_code_prefix", centroids)


def category_names(translation: DataFrame) -> DataFrame:
    """One English name per category: repeats once, the smallest name on conflict."""
    return translation.groupBy("product_category_name").agg(
        F.min("product_category_name_english").alias("category_name_en")
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with a hashed key and its category in Portuguese and English.

    The translation table is fixed-size (one row per category), so it is broadcast.
    """
    names = F.broadcast(category_names(translation))
    p = products.select(
        surrogate_key("product_id").alias("product_key"),
        "product_id",
        F.col("product_category_name").alias("category_name_pt"),
        "product_weight_g",
        "product_photos_qty",
        "product_name_lenght",
    )
    joined = p.join(names, p["category_name_pt"] == names["product_category_name"], "left")
    return joined.select(
        "product_key",
        "product_id",
        "category_name_pt",
        "category_name_en",
        "product_weight_g",
        "product_photos_qty",
        "product_name_lenght",
    )


def dim_seller(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per seller with a hashed key and its zip centroid (null if none)."""
    df = sellers.select(
        surrogate_key("seller_id").alias("seller_key"),
        "seller_id",
        "seller_city",
        "seller_state",
        "seller_zip_code_prefix",
    )
    return _with_centroid(df, "seller_zip_code_prefix", centroids)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """Payment rows with exact repeats removed (partially aggregated before the shuffle)."""
    return payments.dropDuplicates()


def dim_payment(payments: DataFrame) -> DataFrame:
    """One row per paid order summarising its distinct payment rows.

    payment_type is the type of the lowest sequence number (ties by the smaller type);
    installments and value are summed; payment_sequential is the numeric maximum.
    """
    first = F.min(F.struct("payment_sequential", "payment_type"))
    return (
        distinct_payments(payments)
        .groupBy("order_id")
        .agg(
            first["payment_type"].alias("payment_type"),
            F.sum("payment_installments").cast("int").alias("payment_installments"),
            F.sum("payment_value").cast("decimal(18,2)").alias("payment_value"),
            F.max("payment_sequential").alias("payment_sequential"),
        )
        .withColumn("payment_key", surrogate_key("order_id"))
    )


GEO_FIELDS = (
    ("geolocation_zip_code_prefix", "zip_code_prefix"),
    ("geolocation_city", "city"),
    ("geolocation_state", "state"),
    ("geolocation_lat", "geo_lat"),
    ("geolocation_lng", "geo_lng"),
)


def _marked_text(col: str) -> F.Column:
    # 'v' + value for a value, 'n' for null, so (null, 'a') and ('a', null) differ.
    return F.coalesce(F.concat(F.lit("v"), F.col(col).cast("string")), F.lit("n"))


def dim_geography(geolocation: DataFrame) -> DataFrame:
    """Every recorded zip point renamed and keyed; exact repeats are kept.

    Identical rows are counted once per group (with partial aggregation) and expanded
    back to one row per occurrence; the key hashes the five values, nulls marked, and
    the occurrence number, so it does not depend on partitioning or row order.
    """
    renamed = geolocation.select(*[F.col(src).alias(dst) for src, dst in GEO_FIELDS])
    names = [dst for _, dst in GEO_FIELDS]
    grouped = renamed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n"))
    rows = expand_counts(grouped, "_n", "_occurrence").drop("_n")
    key_text = F.concat_ws("\u0001", *[_marked_text(c) for c in names], F.col("_occurrence").cast("string"))
    return rows.select(surrogate_key(key_text).alias("geo_key"), *names)


def order_review_score(reviews: DataFrame) -> DataFrame:
    """Mean review score per order over its review rows; null scores skipped."""
    return reviews.groupBy("order_id").agg(
        F.avg("review_score").alias("review_score"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def natural_keys(df: DataFrame, natural: str, key: str) -> DataFrame:
    """Distinct natural ids of a dimension with their surrogate key, for lookups."""
    return df.select(natural).where(F.col(natural).isNotNull()).distinct().withColumn(key, surrogate_key(natural))


def distinct_orders(orders: DataFrame, *cols: str) -> DataFrame:
    """One row per order_id, projected to `cols` (all columns when none are given).

    Rows equal in order_id are copies, so distinct rows are distinct orders; a plain
    distinct plans as a hash aggregate on the grouping keys and lets filters on any
    kept column reach the scan.
    """
    return (orders.select(*cols) if cols else orders).distinct()


LINE_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price",
                "freight_value")


def distinct_lines(lines: DataFrame, *cols: str) -> DataFrame:
    """One row per (order_id, order_item_id), projected to `cols`.

    Rows equal in (order_id, order_item_id) are copies, so distinct rows are distinct
    lines; the distinct runs a partial aggregate before its shuffle.
    """
    return lines.select(*(cols or LINE_COLUMNS)).distinct()


FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "seller_key",
    "payment_key",
    "date_key",
    "order_status",
    "price",
    "freight_value",
    "total_value",
    "days_to_deliver",
    "delay_days",
    "review_score",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def fact_orders(
    orders: DataFrame,
    lines: DataFrame,
    review_scores: DataFrame,
    customer_keys: DataFrame,
    product_keys: DataFrame,
    seller_keys: DataFrame,
    payment_keys: DataFrame,
) -> DataFrame:
    """Order-line fact with dimension keys, money, day counts and the order's score.

    Lines without an order and orders without lines are dropped (inner join); every
    lookup is a left join, so a missing dimension row leaves a null key. The key
    frames map a natural id to its surrogate key, one row per id.
    """
    o = distinct_orders(
        orders,
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    o = o.join(customer_keys.select("customer_id", "customer_key"), "customer_id", "left")
    scores = review_scores.select("order_id", "review_score")
    pay = payment_keys.select("order_id", "payment_key")
    f = (
        distinct_lines(lines, "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        .join(o, "order_id", "inner")
        .join(scores, "order_id", "left")
        .join(pay, "order_id", "left")
        .join(product_keys.select("product_id", "product_key"), "product_id", "left")
        .join(seller_keys.select("seller_id", "seller_key"), "seller_id", "left")
    )
    bought = F.to_date("order_purchase_timestamp")
    delivered = F.to_date("order_delivered_customer_date")
    estimated = F.to_date("order_estimated_delivery_date")
    return f.select(
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        "payment_key",
        date_key(bought).alias("date_key"),
        "order_status",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).cast("decimal(18,2)").alias("total_value"),
        F.datediff(delivered, bought).alias("days_to_deliver"),
        F.datediff(delivered, estimated).alias("delay_days"),
        "review_score",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
