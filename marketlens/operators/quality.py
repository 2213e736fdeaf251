"""Build validation and data-quality audits over the raw tables and the star.

Each audit is one or a few aggregates over whole tables; results are small (one row per
check, table, status or key value), so they can be read directly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import pct
from marketlens.operators.revenue import delivered
from marketlens.operators.star import distinct_lines, distinct_orders
from marketlens.schemas import ORDER_STATUSES, RAW_SCHEMAS, STAR_TABLES


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per star table with its row count."""
    names = [t for t in STAR_TABLES if t in tables]
    return _union([
        tables[t].agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(t).alias("tbl"), "rows")
        for t in names
    ])


FACT_KEYS = ("customer_key", "product_key", "seller_key", "payment_key", "date_key")


def null_key_audit(fact: DataFrame) -> DataFrame:
    """Fact rows and, per foreign key, the rows whose lookup found no dimension row."""
    return fact.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        *[F.count_if(F.col(k).isNull()).cast("bigint").alias(f"null_{k}") for k in FACT_KEYS],
    )


def order_status_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows (lines, not orders) per status, largest first."""
    return (
        fact.groupBy("order_status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("total"))
        .orderBy(F.col("total").desc(), F.col("order_status").asc_nulls_last())
    )


def delivered_date_range(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Latest and earliest purchase date among delivered fact rows, through dim_date.

    Delivered rows are reduced to their distinct date keys before meeting the calendar
    (bounded by the date span, so broadcast).
    """
    keys = delivered(fact).select("date_key").distinct()
    cal = F.broadcast(dates.select("date_key", "date"))
    return keys.join(cal, "date_key", "inner").agg(
        F.max("date").alias("max_date"), F.min("date").alias("min_date")
    )


def order_status_share(fact: DataFrame) -> DataFrame:
    """Share of distinct orders per status among orders with lines."""
    g = fact.select("order_id", "order_status").distinct().groupBy("order_status").agg(
        F.count(F.lit(1)).alias("total_orders")
    )
    total = F.sum("total_orders").over(Window.partitionBy())
    return g.select(
        "order_status",
        F.col("total_orders").cast("bigint"),
        pct(F.col("total_orders"), total).alias("pct"),
    ).orderBy(F.col("total_orders").desc(), F.col("order_status").asc_nulls_last())


# Keys that the star's joins assume unique, per raw table.
AUDITED_KEYS: dict[str, tuple[str, ...]] = {
    "purchase_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "buyers": ("customer_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "geolocation": ("geolocation_zip_code_prefix",),
    "category_translation": ("product_category_name",),
}


def duplicate_keys(df: DataFrame, keys: tuple[str, ...], tbl: str) -> DataFrame:
    """Key values occurring in more than one row of one table; null keys not listed."""
    text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    not_null = None
    for k in keys:
        c = F.col(k).isNotNull()
        not_null = c if not_null is None else not_null & c
    return (
        df.where(not_null)
        .groupBy(text.alias("key_value"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(tbl).alias("tbl"), "key_value", "n_rows")
    )


def duplicate_key_audit(raw: Mapping[str, DataFrame],
                        keys: Mapping[str, tuple[str, ...]] = AUDITED_KEYS) -> DataFrame:
    """Repeated key values across the audited tables, exact repeats included."""
    return _union([duplicate_keys(raw[t], k, t) for t, k in keys.items() if t in raw]).orderBy("tbl", "key_value")


def join_coverage_audit(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per fact key, fact rows whose value is null or absent from its dimension.

    One pass over the fact counts each value of each key; the counts are then looked up among
    the dimensions' keys. A null fact key never matches.
    """
    checks = [
        ("customer_key", "dim_customer", "customer_key", "customer_key"),
        ("product_key", "dim_product", "product_key", "product_key"),
        ("seller_key", "dim_seller", "seller_key", "seller_key"),
        ("payment_key", "dim_payment", "payment_key", "payment_key"),
        ("date_key", "dim_date", "date_key", "date_key"),
        ("payment_order_id", "dim_payment", "order_id", "order_id"),
    ]
    names = F.array(*[F.lit(name) for name, *_ in checks])
    values = [F.struct(F.lit(name).alias("key_column"), F.col(c).cast("string").alias("value")) for name, _, _, c in checks]
    used = fact.select(F.inline(F.array(*values))).groupBy("key_column", "value").agg(F.count("*").alias("n"))
    known = _union([
        dims[dim].select(F.lit(name).alias("key_column"), F.col(c).cast("string").alias("value")) for name, dim, c, _ in checks
    ]).distinct().withColumn("hit", F.lit(True))
    found = used.join(known, ["key_column", "value"], "left").groupBy("key_column").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("hit").isNull(), F.col("n"))).alias("missed")
    )
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    listed = fact.sparkSession.range(1).select(F.explode(names).alias("key_column"))  # also for a fact without rows
    return listed.join(found, "key_column", "left").select(
        "key_column", count("total").alias("total_rows"), count("missed").alias("unmatched_rows")
    )


def _orphans(name: str, left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """rows: rows of `left` whose `left_col` is null or absent from `right_col`; total: rows of left.

    A left join to the distinct right keys followed by one aggregate, so both numbers
    come from a single pass over `left`.
    """
    r = right.select(F.col(right_col).alias("_r")).where(F.col("_r").isNotNull()).distinct().withColumn(
        "_hit", F.lit(True)
    )
    j = left.join(r, left[left_col] == r["_r"], "left")
    return j.agg(
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
    ).select(F.lit(name).alias("check"), "rows", "total")


def orphan_rows_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Raw rows whose references point nowhere, exact repeats counted once.

    Rows with equal keys are copies, so only keys and references are read and shuffled.
    """
    orders = distinct_orders(raw["purchase_orders"], "order_id", "customer_id")
    lines = raw["order_lines"].select("order_id", "order_item_id", "product_id", "seller_id").distinct()
    payments = raw["order_payments"].select("order_id", "payment_sequential").distinct()
    reviews = raw["order_reviews"].select("review_id", "order_id").distinct()
    buyers = raw["buyers"].select("customer_id", "customer_zip_code_prefix").distinct()
    sellers = raw["sellers"].select("seller_id", "seller_zip_code_prefix").distinct()
    geo = raw["geolocation"]
    return _union([
        _orphans("orders_without_lines", orders, "order_id", lines, "order_id"),
        _orphans("lines_without_order", lines, "order_id", orders, "order_id"),
        _orphans("lines_unknown_product", lines, "product_id", raw["products"], "product_id"),
        _orphans("lines_unknown_seller", lines, "seller_id", raw["sellers"], "seller_id"),
        _orphans("orders_unknown_buyer", orders, "customer_id", raw["buyers"], "customer_id"),
        _orphans("orders_without_payment", orders, "order_id", payments, "order_id"),
        _orphans("payments_without_order", payments, "order_id", orders, "order_id"),
        _orphans("orders_without_review", orders, "order_id", reviews, "order_id"),
        _orphans("reviews_without_order", reviews, "order_id", orders, "order_id"),
        _orphans("buyers_zip_without_points", buyers, "customer_zip_code_prefix", geo,
                 "geolocation_zip_code_prefix"),
        _orphans("sellers_zip_without_points", sellers, "seller_zip_code_prefix", geo,
                 "geolocation_zip_code_prefix"),
    ])


def category_translation_gaps(products: DataFrame, translation: DataFrame, orders: DataFrame,
                              lines: DataFrame) -> DataFrame:
    """Categories with no English name or with conflicting names, and what they touch."""
    names = translation.groupBy("product_category_name").agg(
        F.countDistinct("product_category_name_english").alias("n_translations")
    )
    cats = (
        products.where(F.col("product_category_name").isNotNull())
        .select("product_id", "product_category_name")
        .join(F.broadcast(names), "product_category_name", "left")
        .withColumn("n_translations", F.coalesce(F.col("n_translations"), F.lit(0)))
        .where(F.col("n_translations") != 1)
    )
    order_ids = distinct_orders(orders, "order_id")
    ln = distinct_lines(lines, "order_id", "order_item_id", "product_id").join(order_ids, "order_id", "left_semi")
    per_product = ln.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    g = (
        cats.join(per_product, "product_id", "left")
        .groupBy("product_category_name", "n_translations")
        .agg(
            F.countDistinct("product_id").alias("n_products"),
            F.sum(F.coalesce(F.col("_lines"), F.lit(0))).alias("n_lines"),
        )
    )
    return g.select(
        "product_category_name",
        F.col("n_translations").cast("bigint"),
        F.col("n_products").cast("bigint"),
        F.col("n_lines").cast("bigint"),
    ).orderBy("product_category_name")


def payment_item_reconciliation(orders: DataFrame, lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from the price plus freight of their lines.

    All three inputs are reduced to one row per order_id before they meet, so the two
    joins are between per-order aggregates.
    """
    o = distinct_orders(orders, "order_id", "order_status")
    items = (
        distinct_lines(lines, "order_id", "order_item_id", "price", "freight_value")
        .groupBy("order_id")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("_items"))
    )
    paid = payments.distinct().groupBy("order_id").agg(F.sum("payment_value").alias("_paid"))
    j = o.join(items, "order_id", "left").join(paid, "order_id", "left")
    items_total = F.coalesce(F.col("_items"), F.lit(0)).cast("decimal(38,2)")
    paid_total = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(38,2)")
    r = j.select(
        "order_id",
        "order_status",
        items_total.alias("items_total"),
        paid_total.alias("paid_total"),
    )
    return (
        r.where(F.col("items_total") != F.col("paid_total"))
        .withColumn("difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(38,2)"))
        .orderBy("order_id")
    )


def _first_broken(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for name, broken in rules:
        expr = F.when(broken, F.lit(name)) if expr is None else expr.when(broken, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def _zip_ok(col: str) -> Column:
    return F.col(col).rlike(r"^[0-9]{5}\z")


def quarantine_rules(tbl: str) -> list[tuple[str, Column]]:
    """The checks after missing_key and repeated_row, in order, for one raw table."""
    cols = [f.name for f in RAW_SCHEMAS[tbl].fields]
    rules: list[tuple[str, Column]] = []
    zips = [c for c in cols if c.endswith("zip_code_prefix")]
    if zips:
        bad = None
        for z in zips:
            b = F.col(z).isNull() | ~_zip_ok(z)
            bad = b if bad is None else bad | b
        rules.append(("bad_zip", bad))
    if "review_score" in cols:
        s = F.col("review_score")
        rules.append(("bad_score", s.isNull() | (s < 1) | (s > 5)))
    money = [c for c in ("price", "freight_value", "payment_value") if c in cols]
    if money:
        bad = None
        for m in money:
            b = F.col(m) < 0
            bad = b if bad is None else bad | b
        rules.append(("negative_money", bad))
    seq = [c for c in ("order_item_id", "payment_sequential") if c in cols]
    if seq:
        bad = None
        for q in seq:
            b = F.col(q) < 1
            bad = b if bad is None else bad | b
        rules.append(("bad_sequence", bad))
    if "order_status" in cols:
        st = F.col("order_status")
        rules.append(("unknown_status", st.isNull() | ~st.isin(*ORDER_STATUSES)))
    return rules


def classify_rows(df: DataFrame, tbl: str) -> DataFrame:
    """Each distinct raw row with its copy count and the first rule its kept copy breaks.

    Columns: the table's columns, `_copies` (rows identical to it) and `rule` (null when
    the kept copy is valid). Rows with a null first column break missing_key, every
    copy of them; of the other groups one copy goes on to the later rules and the
    remaining copies are repeated_row.
    """
    cols = [f.name for f in RAW_SCHEMAS[tbl].fields]
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    missing = F.col(cols[0]).isNull()
    return grouped.withColumn(
        "rule", F.when(missing, F.lit("missing_key")).otherwise(_first_broken(quarantine_rules(tbl)))
    )


def quarantine_counts(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Quarantined rows per (table, first broken rule)."""
    parts = []
    for tbl, df in raw.items():
        c = classify_rows(df, tbl)
        missing = F.col("rule") == "missing_key"
        kept_rule = F.when(missing, F.col("_copies")).otherwise(F.lit(1))
        per_rule = c.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.sum(kept_rule).alias("rows"))
        repeats = c.where(~F.coalesce(missing, F.lit(False)) & (F.col("_copies") > 1)).agg(
            F.sum(F.col("_copies") - 1).alias("rows")
        ).select(F.lit("repeated_row").alias("rule"), "rows")
        parts.append(
            per_rule.unionByName(repeats)
            .where(F.col("rows") > 0)
            .select(F.lit(tbl).alias("tbl"), "rule", F.col("rows").cast("bigint"))
        )
    return _union(parts).orderBy("tbl", "rule")
