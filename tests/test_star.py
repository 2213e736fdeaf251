"""Star builders on small hand-built inputs: keys, orphans, payments, dates, centroids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.functions.columns import round_ratio
from marketlens.functions.keys import fail_on_collision
from marketlens.operators import star as S
from marketlens.plans.model import Star
from tests.rawdata import buyer, line, order, raw_tables, review, table


def test_keys_do_not_depend_on_partitioning(spark):
    ids = [(f"id-{i}",) for i in range(200)]
    df = spark.createDataFrame(ids, "customer_id string")
    one = S.natural_keys(df.repartition(1), "customer_id", "k").orderBy("customer_id").collect()
    seven = S.natural_keys(df.repartition(7), "customer_id", "k").orderBy("customer_id").collect()
    subset = S.natural_keys(df.where(F.col("customer_id") < "id-5"), "customer_id", "k").collect()
    assert one == seven
    by_id = {r.customer_id: r.k for r in one}
    assert all(by_id[r.customer_id] == r.k for r in subset)
    assert len(set(by_id.values())) == 200


def test_collision_is_an_error(spark):
    # Two natural keys forced onto one key value stand in for a hash collision.
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 1)], "entity string, natural_key string, surrogate_key long")
    checked = fail_on_collision(df, ["entity"], "surrogate_key", "natural_key")
    try:
        checked.collect()
    except Exception as exc:
        assert "collision" in str(exc)
    else:
        raise AssertionError("collision not reported")


def test_orphans_and_null_keys(spark):
    raw = raw_tables(
        spark,
        purchase_orders=[order("o1"), order("o2"), order("o3", customer_id="ghost")],
        order_lines=[line("o1"), line("o1"), line("o3", product_id="nope", seller_id="nobody"),
                     line("o9")],
        buyers=[buyer("c-o1", "u1"), buyer("c-o2", "u2")],
        products=[{"product_id": "p1"}],
        sellers=[{"seller_id": "s1", "seller_zip_code_prefix": "01000", "seller_city": "c", "seller_state": "SP"}],
    )
    fact = Star(raw).fact
    rows = {r.order_id: r for r in fact.collect()}
    assert set(rows) == {"o1", "o3"}  # o2 has no lines, o9 no order; the repeated o1 line counts once
    assert fact.columns.count("order_id") == 1
    o3 = rows["o3"]
    assert o3.customer_key is None and o3.product_key is None and o3.seller_key is None
    assert rows["o1"].customer_key is not None and rows["o1"].payment_key is None


def test_payment_summary(spark):
    pays = [
        {"order_id": "o1", "payment_sequential": 10, "payment_type": "voucher", "payment_installments": 1,
         "payment_value": Decimal("1.00")},
        {"order_id": "o1", "payment_sequential": 9, "payment_type": "voucher", "payment_installments": 1,
         "payment_value": Decimal("2.00")},
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 3,
         "payment_value": Decimal("3.00")},
        {"order_id": "o1", "payment_sequential": 1, "payment_type": "credit_card", "payment_installments": 3,
         "payment_value": Decimal("3.00")},
    ]
    r = S.dim_payment(table(spark, "order_payments", pays)).collect()
    assert len(r) == 1
    assert (r[0].payment_type, r[0].payment_installments, r[0].payment_sequential) == ("credit_card", 5, 10)
    assert r[0].payment_value == Decimal("6.00")


def test_two_reviews_average_without_extra_rows(spark):
    raw = raw_tables(
        spark,
        purchase_orders=[order("o1")],
        order_lines=[line("o1")],
        order_reviews=[review("o1", 3), review("o1", 4)],
    )
    rows = Star(raw).fact.collect()
    assert len(rows) == 1 and rows[0].review_score == 3.5


def test_midnight_counts_one_day(spark):
    bought = dt.datetime(2018, 3, 1, 23, 59)
    raw = raw_tables(
        spark,
        purchase_orders=[order("o1", bought=bought, delivered=dt.datetime(2018, 3, 2, 0, 1),
                               estimated=dt.datetime(2018, 3, 2))],
        order_lines=[line("o1")],
    )
    r = Star(raw).fact.first()
    assert r.days_to_deliver == 1 and r.delay_days == 0
    assert r.total_value == Decimal("11.00")


def test_calendar_attributes(spark):
    orders = table(spark, "purchase_orders", [order("o1", bought=dt.datetime(2017, 1, 1, 12))])
    r = S.dim_date(orders).first()
    assert (r.date_key, r.year, r.week, r.quarter, r.month_name, r.year_month, r.is_weekend) == (
        20170101, 2017, 52, 1, "January", "2017-01", True)


def test_centroid_and_geography_keys(spark):
    pts = [
        {"geolocation_zip_code_prefix": "01000", "geolocation_lat": 0.0, "geolocation_lng": 1.0,
         "geolocation_city": "a", "geolocation_state": "SP"},
        {"geolocation_zip_code_prefix": "01000", "geolocation_lat": 0.0, "geolocation_lng": 1.0,
         "geolocation_city": "a", "geolocation_state": "SP"},
        {"geolocation_zip_code_prefix": "01000", "geolocation_lat": 3.0, "geolocation_lng": 1.0,
         "geolocation_city": "a", "geolocation_state": "SP"},
        {"geolocation_zip_code_prefix": "1000", "geolocation_lat": 9.0, "geolocation_lng": 9.0,
         "geolocation_city": "a", "geolocation_state": "SP"},
    ]
    geo = table(spark, "geolocation", pts)
    c = {r.zip_code_prefix: r for r in S.zip_centroids(geo).collect()}
    assert c["01000"].geo_lat == 1.0 and c["01000"].n_points == 3 and c["1000"].n_points == 1
    g = S.dim_geography(geo).collect()
    assert len(g) == 4 and len({r.geo_key for r in g}) == 4
    again = S.dim_geography(geo.repartition(3)).collect()
    assert sorted(r.geo_key for r in g) == sorted(r.geo_key for r in again)


def test_expansion_of_large_groups(spark):
    from marketlens.functions.expand import expand_counts

    df = spark.createDataFrame([("a", 10_000), ("b", 3)], "k string, n long")
    out = expand_counts(df, "n", "i", chunk=1000)
    got = out.groupBy("k").agg(F.count("*").alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi"),
                               F.countDistinct("i").alias("d"))
    rows = {r.k: r for r in got.collect()}
    assert (rows["a"].c, rows["a"].lo, rows["a"].hi, rows["a"].d) == (10_000, 1, 10_000, 10_000)
    assert (rows["b"].c, rows["b"].lo, rows["b"].hi) == (3, 1, 3)


def test_translation_conflict_takes_smallest_name(spark):
    products = table(spark, "products", [{"product_id": "p1", "product_category_name": "casa"}])
    tr = table(spark, "category_translation", [
        {"product_category_name": "casa", "product_category_name_english": "zhome"},
        {"product_category_name": "casa", "product_category_name_english": "home"},
        {"product_category_name": "casa", "product_category_name_english": "home"},
    ])
    rows = S.dim_product(products, tr).collect()
    assert len(rows) == 1 and rows[0].category_name_en == "home"


def test_exact_half_away_rounding(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (1, 3), (2, 3), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None]
    money = spark.createDataFrame([(Decimal("0.05"), 2)], "n decimal(18,2), d long")
    assert money.select(round_ratio(F.col("n"), F.col("d"), num_scale=2)).first()[0] == 0.03
