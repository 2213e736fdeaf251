"""Full refresh of the star schema: raw inputs to seven stored, registered tables.

Order of work: the six dimensions are built and stored first; their natural and
surrogate keys are checked unique on the stored copies; the fact is then built
against the stored dimensions' keys (so stored keys and fact keys agree by
construction) and stored; finally all seven are registered by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import star as S
from marketlens.schemas import STAR_TABLES
from marketlens.sources.raw import read_raw
from marketlens.sources.storage import catalog_register, read_table, stored_counts, write_table, write_tables

# Natural and surrogate key columns that must be unique in each stored dimension.
UNIQUE_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_product": ("product_id", "product_key"),
    "dim_seller": ("seller_id", "seller_key"),
    "dim_payment": ("order_id", "payment_key"),
    "dim_date": ("date", "date_key"),
    "dim_geography": ("geo_key",),
}


class KeyCheckError(RuntimeError):
    """A dimension key that the star's joins assume unique is not."""


def check_unique_keys(dims: Mapping[str, DataFrame]) -> None:
    """Raise KeyCheckError unless every listed key column is unique and non-null.

    Surrogate keys follow from natural keys, so where they are unique and non-null, natural keys
    are too. These longer texts are only counted to tell what is wrong.
    """
    if _repeated_keys(dims, {name: cols[-1:] for name, cols in UNIQUE_COLUMNS.items()}):
        raise KeyCheckError("; ".join(_repeated_keys(dims, UNIQUE_COLUMNS)))


def _repeated_keys(dims: Mapping[str, DataFrame], columns: Mapping[str, tuple[str, ...]]) -> list[str]:
    """What is wrong with the key `columns` of each dimension.

    One aggregate per dimension over its stored copy, all in one job; only the counts
    reach the driver.
    """
    parts = []
    for name, cols in columns.items():
        if name not in dims:
            continue
        counts = [F.struct(F.lit(c).alias("col"), F.countDistinct(c).alias("n")) for c in cols]
        parts.append(
            dims[name].agg(F.count(F.lit(1)).alias("rows"), F.array(*counts).alias("cols"))
            .select(F.lit(name).alias("tbl"), "rows", F.explode("cols").alias("c"))
            .select("tbl", "rows", "c.col", "c.n")
        )
    if not parts:
        return []
    checked = parts[0]
    for p in parts[1:]:
        checked = checked.unionByName(p)
    return [
        f"{r.tbl}.{r.col}: {r.n} distinct values over {r.rows} rows"
        for r in checked.where(F.col("n") != F.col("rows")).collect()
    ]


def build_dimensions(raw: Mapping[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    centroids = S.zip_centroids(raw["geolocation"]).persist(StorageLevel.MEMORY_AND_DISK)
    dims = {
        "dim_customer": S.dim_customer(raw["buyers"], centroids),
        "dim_product": S.dim_product(raw["products"], raw["category_translation"]),
        "dim_seller": S.dim_seller(raw["sellers"], centroids),
        "dim_date": S.dim_date(raw["purchase_orders"]),
        "dim_payment": S.dim_payment(raw["order_payments"]),
        "dim_geography": S.dim_geography(raw["geolocation"]),
    }
    return dims, centroids


def fact_from_stored(raw: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]) -> DataFrame:
    """The fact built against the stored dimensions' key columns."""
    return S.fact_orders(
        raw["purchase_orders"],
        raw["order_lines"],
        S.order_review_score(raw["order_reviews"]),
        stored["dim_customer"].select("customer_id", "customer_key"),
        stored["dim_product"].select("product_id", "product_key"),
        stored["dim_seller"].select("seller_id", "seller_key"),
        stored["dim_payment"].select("order_id", "payment_key"),
    )


def store_star(spark: SparkSession, raw: Mapping[str, DataFrame], out_root: str,
               namespace: str | None = None) -> dict[str, DataFrame]:
    """Build, check, store and (optionally) register the seven star tables.

    Returns the stored tables as read back from `out_root`.
    """
    dims, centroids = build_dimensions(raw)
    try:
        write_tables(dims, out_root)
    finally:
        centroids.unpersist()
    stored = {name: read_table(spark, out_root, name) for name in dims}
    check_unique_keys(stored)
    write_table(fact_from_stored(raw, stored), out_root, "fact_orders")
    stored["fact_orders"] = read_table(spark, out_root, "fact_orders")
    if namespace:
        catalog_register(spark, out_root, namespace, STAR_TABLES)
    return {t: stored[t] for t in STAR_TABLES}


def star_schema_build(spark: SparkSession, raw_root: str, out_root: str, namespace: str | None = None,
                      fmt: str = "parquet", paths: dict[str, str] | None = None) -> DataFrame:
    """One entry point: raw inputs at `raw_root`, star tables stored at `out_root`.

    `paths` gives the place of raw tables that do not lie there as <name>.<fmt>.
    Returns (tbl, rows) read back from storage.
    """
    store_star(spark, read_raw(spark, raw_root, fmt, paths), out_root, namespace)
    return stored_counts(spark, out_root, STAR_TABLES)


def _measure(check: str, kind: str, value: F.Column) -> F.Column:
    return F.struct(F.lit(check).alias("check"), F.lit(kind).alias("kind"),
                    value.cast("decimal(38,2)").alias("value"))


def star_integrity_report(raw: Mapping[str, DataFrame], star: Mapping[str, DataFrame]) -> DataFrame:
    """Expected and observed numbers of each star invariant, and whether they agree.

    Every measure is a global aggregate emitting (check, kind, value) rows; one final
    group by check pairs expected with observed.
    """
    fact = star["fact_orders"]
    order_ids = S.distinct_orders(raw["purchase_orders"], "order_id")
    lines = S.distinct_lines(raw["order_lines"], "order_id", "order_item_id", "price", "freight_value").join(
        order_ids, "order_id", "left_semi"
    )
    parts: list[DataFrame] = []

    def emit(df: DataFrame, *measures: F.Column) -> None:
        parts.append(df.agg(F.array(*measures).alias("m")).select(F.explode("m").alias("m")).select("m.*"))

    emit(lines, _measure("fact_rows", "expected", F.count(F.lit(1))),
         _measure("fact_revenue", "expected", F.sum(F.col("price") + F.col("freight_value"))))
    emit(fact, _measure("fact_rows", "observed", F.count(F.lit(1))),
         _measure("fact_revenue", "observed", F.sum("total_value")))
    for name, cols in UNIQUE_COLUMNS.items():
        t = star[name]
        emit(t, *[_measure(f"unique_{name}_{c}", "expected", F.count(F.lit(1))) for c in cols],
             *[_measure(f"unique_{name}_{c}", "observed", F.countDistinct(c)) for c in cols])
    resolves = {
        "customer_key": "dim_customer",
        "product_key": "dim_product",
        "seller_key": "dim_seller",
        "payment_key": "dim_payment",
        "date_key": "dim_date",
    }
    for col, dim in resolves.items():
        k = star[dim].select(F.col(col).alias("_k")).distinct().withColumn("_hit", F.lit(1))
        j = fact.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).join(k, "_k", "left")
        emit(j, _measure(f"resolved_{col}", "expected", F.count(F.lit(1))),
             _measure(f"resolved_{col}", "observed", F.count("_hit")))
    m = parts[0]
    for p in parts[1:]:
        m = m.unionByName(p)
    g = m.groupBy("check").agg(
        F.max(F.when(F.col("kind") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("kind") == "observed", F.col("value"))).alias("observed"),
    )
    return g.select(
        "check",
        F.col("expected").cast("decimal(38,2)"),
        F.col("observed").cast("decimal(38,2)"),
        F.coalesce(F.col("expected") == F.col("observed"), F.lit(False)).alias("passed"),
    ).orderBy("check")
