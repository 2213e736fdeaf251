from marketlens.operators.offers import dormant_buyer_offers
from pyspark.sql import functions as F

DAY = {"old": "2018-01-01 10:00:00", "now": "2018-08-01 10:00:00"}


def offers(spark, bought, categories):
    """`bought`: (person, product or None, DAY key); one order per person and day."""
    people = sorted({p for p, *_ in bought})
    products = sorted(categories)
    fact = spark.createDataFrame(
        [(f"{p}-{d}", people.index(p), products.index(x) if x else None, "delivered", 1, DAY[d]) for p, x, d in bought],
        "order_id string, customer_key long, product_key long, order_status string, total_value int, at string",
    ).selectExpr("*", "cast(at as timestamp_ntz) order_purchase_timestamp")
    buyers = spark.createDataFrame([(i, p, "SP") for i, p in enumerate(people)], "customer_key long, customer_unique_id string, customer_state string")
    goods = spark.createDataFrame([(i, x, categories[x]) for i, x in enumerate(products)], "product_key long, product_id string, category_name_pt string")
    return {r[0]: tuple(r)[2:] for r in dormant_buyer_offers(fact, buyers, goods).collect()}


def test_shared_buyers_come_before_category_and_sales(spark):
    bought = [("ann", "a", "old"), ("bo", "a", "now"), ("bo", "z", "now"), ("cy", "b", "now"), ("di", "b", "now"), ("ed", "c", "now")]
    got = offers(spark, bought, {"a": "toys", "b": "toys", "c": "toys", "z": None})
    assert got == {"ann": ("z", 1, False, 1)}


def test_fallbacks_and_baskets(spark):
    bought = [
        ("ann", "a", "old"),  # nobody shares a: the best seller of its category
        ("eve", None, "old"),  # an unknown product: the best seller of all
        ("fay", "b", "old"), ("fay", "d", "old"),  # gus has both and counts once
        ("gus", "b", "now"), ("gus", "d", "now"), ("gus", "e", "now"), ("hal", "b", "now"), ("ida", "c", "now"),
    ]
    got = offers(spark, bought, {"a": "toys", "b": "food", "c": "toys", "d": None, "e": None})
    assert got == {"ann": ("c", 0, True, 1), "eve": ("b", 0, False, 3), "fay": ("e", 1, False, 1)}


def test_nothing_left_to_offer(spark):
    assert offers(spark, [("ann", "a", "old"), ("bo", "a", "now")], {"a": "toys", "b": "toys"}) == {}


def test_the_fact_is_read_once(spark):
    reads = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda x: reads.add(1) or x, "string").asNondeterministic()
    fact = spark.createDataFrame([("o1", 0, 0, 1, "delivered"), ("o2", 1, 1, 1, "delivered"), ("o3", 1, 0, 1, "delivered")],
                                 "order_id string, customer_key long, product_key long, total_value int, order_status string")
    fact = fact.withColumns({"order_purchase_timestamp": F.lit("2018-01-01").cast("timestamp_ntz"), "order_status": seen("order_status")})
    buyers = spark.createDataFrame([(0, "ann", "SP"), (1, "bo", "SP")], "customer_key long, customer_unique_id string, customer_state string")
    goods = spark.createDataFrame([(0, "a", "toys"), (1, "b", "toys")], "product_key long, product_id string, category_name_pt string")
    dormant_buyer_offers(fact, buyers, goods).collect()
    assert reads.value == 3
