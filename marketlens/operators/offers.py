"""Which product to offer each dormant buyer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import purchase_date, surrogate_key
from marketlens.operators.customers import segment_of
from marketlens.operators.revenue import delivered
from marketlens.session import stored

DORMANT_DAYS = 365


def _first_new(ranked: Column) -> Column:
    """The first product of a ranked list that is not in the basket."""
    return F.try_element_at(F.filter(ranked, lambda p: ~F.array_contains("basket", p)), F.lit(1))


def dormant_buyer_offers(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """For each buyer in the segment Dormant, the best product that they don't own.

    Best is what most owners of the buyer's own products bought too (shared_buyers), then products of
    a category that the buyer knows, then what most people own, then the lowest product_id. Only
    products that somebody owns are offered.

    Dormant buyers have one order, and all who bought the same products get the same offer. So offers
    are worked out per basket of products, and only people who own several products are looked at for
    them. Baskets that no one shares products with take the best of their categories, or of all.

    The fact is read once, to store what each person owns; all else comes from that.
    """
    bought = delivered(fact).select("customer_key", "product_key", surrogate_key("order_id").alias("order_key"), purchase_date().alias("date"))
    named = bought.join(customers.select("customer_key", "customer_unique_id"), "customer_key", "left")
    single = F.min("order_key") == F.max("order_key")
    # Purchases of unknown people, in the row without a name, only count for the last day.
    owners = stored(named.groupBy("customer_unique_id").agg(
        F.max("date").alias("last"), F.when(single, 1).otherwise(2).alias("orders"),
        F.array_sort(F.collect_set(F.when(F.col("customer_unique_id").isNotNull(), F.col("product_key")))).alias("basket"),
    ), "product-owners")
    segment = segment_of(F.col("orders"), F.col("last"), owners.agg(F.max("last")).scalar())
    people = owners.where("customer_unique_id is not null")
    baskets_of = people.where(segment == "Dormant").select("customer_unique_id", "last", "basket")
    owned = people.select(surrogate_key("customer_unique_id").alias("person"), "basket")
    baskets = baskets_of.select("basket").distinct()
    largest = baskets.agg(F.coalesce(F.max(F.size("basket")), F.lit(0))).first()[0]

    offered = owned.select(F.explode("basket").alias("product_key")).groupBy("product_key").agg(F.count("*").alias("buyers")).join(
        products.select("product_key", "product_id", F.col("category_name_pt").alias("category")), "product_key"
    )
    order = (F.col("buyers").desc(), F.col("product_id"))
    in_category = F.row_number().over(Window.partitionBy("category").orderBy(*order))
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("buyers")).alias("rank"), "product_id", "product_key"))).product_key.alias("tops")
    tops = offered.where("category is not null").withColumn("place", in_category).where(F.col("place") <= largest + 1)
    category_tops = tops.groupBy("category").agg(best_first)
    overall = offered.orderBy(*order).limit(largest + 1)
    overall_tops = overall.agg(best_first).scalar()

    items = baskets.select("basket", F.explode("basket").alias("product_key"))
    known = items.join(products.select("product_key", F.col("category_name_pt").alias("category")), "product_key").select("basket", "category").distinct()
    collectors = owned.where(F.size("basket") > 1).select("person", F.explode("basket").alias("product_key"))
    alike = items.join(collectors, "product_key").select("basket", "person").distinct()
    shared = alike.join(collectors, "person").where(~F.array_contains("basket", F.col("product_key"))).groupBy(
        "basket", "product_key"
    ).agg(F.count("*").alias("shared_buyers"))

    none = F.lit(0).cast("bigint")
    candidates = (
        shared.unionAll(known.join(category_tops, "category").select("basket", _first_new(F.col("tops")), none))
        .unionAll(baskets.select("basket", overall_tops.alias("tops")).select("basket", _first_new(F.col("tops")), none))
    )
    categories = known.groupBy("basket").agg(F.collect_set("category").alias("categories"))
    same = F.coalesce(F.array_contains("categories", F.col("category")), F.lit(False))
    rank = F.struct((-F.col("shared_buyers")).alias("shared"), (~same).alias("other"), (-F.col("buyers")).alias("buyers"), "product_id")
    best = candidates.join(offered, "product_key").join(categories, "basket", "left").groupBy("basket").agg(F.min(rank).alias("best"))
    return baskets_of.join(best, "basket").select(
        "customer_unique_id", F.date_add("last", DORMANT_DAYS).alias("dormant_until"), "best.product_id",
        (-F.col("best.shared")).alias("shared_buyers"), (~F.col("best.other")).alias("same_category"), (-F.col("best.buyers")).alias("buyers"),
    )
