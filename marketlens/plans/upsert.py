"""Merging batches of raw rows into a stored raw layer and star schema.

Layout under the store root: each applied batch writes a version folder `v<n>` whose
`raw/<table>` holds the merged raw rows, each tagged with the id of the batch it came
from (`_batch`), and whose `star/<table>` holds the star built from them; `_versions`
lists the committed versions. Applying batch b:

* first drops every stored row that came from batch b, so applying a batch again
  changes nothing;
* keyed tables (orders by order_id; buyers, products, sellers and category names by
  their first column) keep, per key, only the rows of the latest batch holding it;
* lines, payments and reviews older than the order's own latest batch are dropped, in
  whatever order batches are applied; others are kept, exact repeats once;
* geolocation points accumulate.

A version is only ever read by the next one, never overwritten in place. The
dimensions are rebuilt from the merged raw layer with the full-refresh builders (they are small next to
the fact); the fact is updated from its stored copy: rows of the orders a batch
touches are rebuilt, other rows are kept and only their failed lookups are retried.
Keys are hashes of natural keys, so existing keys never change and the result equals
a full rebuild on all batches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import star as S
from marketlens.plans.build import build_dimensions, check_unique_keys, fact_from_stored, store_star
from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES, STAR_TABLES
from marketlens.session import stored
from marketlens.sources.storage import read_table, stored_counts, write_table, write_tables

BATCH = "_batch"
BROADCAST_ORDERS = 200_000

KEYED = {
    "purchase_orders": "order_id",
    "buyers": "customer_id",
    "products": "product_id",
    "sellers": "seller_id",
    "category_translation": "product_category_name",
}
ORDER_CHILDREN = ("order_lines", "order_payments", "order_reviews")


def _cols(tbl: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[tbl].fields]


def _latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Rows of the latest batch holding each key (all of that batch's rows for it), exact repeats once.

    Repeats collapse before the one shuffle, so a key has no more rows there than different ones.
    """
    found = rows.groupBy(key).agg(
        F.max(BATCH).alias("_latest"), F.collect_set(F.struct(*[c for c in rows.columns if c != key])).alias("_rows")
    )
    latest = F.filter("_rows", lambda row: row[BATCH] == F.col("_latest"))
    return found.select(key, F.inline(latest)).select(*rows.columns)


def _not_older(rows: DataFrame, held: DataFrame) -> DataFrame:
    """Rows that are not older than their order's `_held` batch.

    An order's different rows travel together, so that comparing them and removing repeats
    afterwards needs no other shuffle.
    """
    per_order = rows.groupBy("order_id").agg(F.collect_set(F.struct(*[c for c in rows.columns if c != "order_id"])).alias("_rows"))
    current = F.filter("_rows", lambda row: F.col("_held").isNull() | (row[BATCH] >= F.col("_held")))
    return per_order.join(held, "order_id", "left").select("order_id", F.inline(current)).select(*rows.columns)


def _with_batch(earlier: Mapping[str, DataFrame] | None, batch: Mapping[str, DataFrame], batch_id: int, t: str) -> DataFrame:
    """The stored rows of table `t` and those of `batch` (without `_batch`), which replace what batch_id brought before."""
    new = batch[t].select(*_cols(t)).withColumn(BATCH, F.lit(batch_id).cast("long"))
    return new if earlier is None else earlier[t].where(F.col(BATCH) != batch_id).unionByName(new)


def store_merged_raw(spark: SparkSession, earlier: Mapping[str, DataFrame] | None, batch: Mapping[str, DataFrame],
                     batch_id: int, target: str) -> None:
    """Stores the merged raw layer after applying `batch` as batch_id below `target`.

    Orders are stored first. Their lines, payments and reviews are then compared with the stored
    copy instead of merging the orders once more for each of these tables.
    """
    both = {t: _with_batch(earlier, batch, batch_id, t) for t in RAW_TABLES}
    merged = {t: _latest_per_key(both[t], KEYED[t]) if t in KEYED else both[t] for t in RAW_TABLES if t not in ORDER_CHILDREN}
    write_tables({f"raw/{t}": df for t, df in merged.items()}, target)
    children = {t: both[t] for t in ORDER_CHILDREN}
    if earlier is not None:  # a first batch has no older rows
        held = read_table(spark, target, "raw/purchase_orders").groupBy("order_id").agg(F.max(BATCH).alias("_held"))
        children = {t: _not_older(df, held) for t, df in children.items()}
    write_tables({f"raw/{t}": df.groupBy(*_cols(t)).agg(F.max(BATCH).alias(BATCH)) for t, df in children.items()}, target)


def affected_orders(batch: Mapping[str, DataFrame]) -> DataFrame:
    """Orders whose fact rows a batch can change: orders, lines, payments or reviews in it."""
    ids = None
    for t in ("purchase_orders",) + ORDER_CHILDREN:
        part = batch[t].select("order_id")
        ids = part if ids is None else ids.unionByName(part)
    return ids.where(F.col("order_id").isNotNull()).distinct()


def refresh_fact(raw: Mapping[str, DataFrame], stored_dims: Mapping[str, DataFrame], old_fact: DataFrame,
                 affected: DataFrame) -> DataFrame:
    """The fact after a batch, from the previous fact instead of all raw lines.

    Rows of affected orders are rebuilt from the merged raw tables. Other rows are kept;
    only those whose customer, product or seller lookup had failed are looked up again,
    since a batch can add the missing dimension row (it never removes one). They are stored
    first: where they are few, the raw tables are searched for them without a shuffle.
    """
    keys = {
        "customer": stored_dims["dim_customer"].select("customer_id", "customer_key"),
        "product": stored_dims["dim_product"].select("product_id", "product_key"),
        "seller": stored_dims["dim_seller"].select("seller_id", "seller_key"),
    }
    kept = old_fact.join(affected, "order_id", "left_anti")
    missing = F.col("customer_key").isNull() | F.col("product_key").isNull() | F.col("seller_key").isNull()
    complete = kept.where(~missing)
    failed = stored(kept.where(missing), "failed-lookups")
    orders = failed.select("order_id").distinct()
    if failed.count() <= BROADCAST_ORDERS:
        orders = F.broadcast(orders)
    of_failed = {t: raw[t].join(orders, "order_id", "left_semi") for t in ("order_lines", "purchase_orders")}
    ids = S.distinct_lines(of_failed["order_lines"], "order_id", "order_item_id", "product_id", "seller_id").join(
        S.distinct_orders(of_failed["purchase_orders"], "order_id", "customer_id"), "order_id", "left"
    )
    relooked = (
        failed
        .drop("customer_key", "product_key", "seller_key")
        .join(ids, ["order_id", "order_item_id"], "left")
        .join(keys["customer"], "customer_id", "left")
        .join(keys["product"], "product_id", "left")
        .join(keys["seller"], "seller_id", "left")
    )

    def only_affected(t: str) -> DataFrame:
        return raw[t].join(affected, "order_id", "left_semi")

    fresh = S.fact_orders(
        only_affected("purchase_orders"),
        only_affected("order_lines"),
        S.order_review_score(only_affected("order_reviews")),
        keys["customer"],
        keys["product"],
        keys["seller"],
        stored_dims["dim_payment"].select("order_id", "payment_key"),
    )
    cols = list(S.FACT_COLUMNS)
    return complete.select(*cols).unionByName(relooked.select(*cols)).unionByName(fresh.select(*cols))


VERSIONS = "_versions"


def current_version(spark: SparkSession, store_root: str) -> int | None:
    """The latest committed version of the store, or None for an empty store."""
    try:
        versions = spark.read.parquet(f"{store_root}/{VERSIONS}")
    except AnalysisException:
        return None
    return versions.agg(F.max("version")).first()[0]


def _was_applied(spark: SparkSession, store_root: str, batch_id: int) -> bool:
    versions = spark.read.parquet(f"{store_root}/{VERSIONS}")
    return not versions.where(F.col("batch_id") == batch_id).isEmpty()


def version_root(store_root: str, version: int) -> str:
    return f"{store_root}/v{version}"


def current_star_root(spark: SparkSession, store_root: str) -> str:
    """Where the star of the latest committed version is stored."""
    version = current_version(spark, store_root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {store_root}")
    return f"{version_root(store_root, version)}/star"


def upsert_batch(spark: SparkSession, store_root: str, batch: Mapping[str, DataFrame], batch_id: int,
                 first: bool = False) -> DataFrame:
    """Apply one batch to the store; returns (tbl, rows) of the updated star.

    Every application writes a new version folder `v<n>` (merged raw layer and star)
    next to the previous one, which it only reads, and commits it last by adding a row
    to `_versions`; a run that stops midway leaves the last committed version intact
    and is simply run again. The first batch builds the star in full. Later batches
    rebuild the dimensions from the merged raw layer and update the fact from the
    previous version's (`refresh_fact`). A batch that is applied again replaces what it brought
    before, which may take away orders or dimension rows, so the fact is then built in full.
    """
    previous = current_version(spark, store_root)
    if first and previous is not None:
        raise FileExistsError(f"{store_root} has committed versions; apply the batch without first=True")
    if not first and previous is None:
        raise FileNotFoundError(f"no committed version under {store_root}; apply a first batch")
    version = (previous or 0) + 1
    target = version_root(store_root, version)
    earlier = None
    if previous is not None:
        before = version_root(store_root, previous)
        earlier = {t: read_table(spark, before, f"raw/{t}") for t in RAW_TABLES}
    store_merged_raw(spark, earlier, batch, batch_id, target)
    raw = {t: read_table(spark, target, f"raw/{t}").drop(BATCH) for t in RAW_TABLES}
    star_root = f"{target}/star"
    if previous is None:
        store_star(spark, raw, star_root)
    else:
        old_fact = read_table(spark, version_root(store_root, previous), "star/fact_orders")
        dims, centroids = build_dimensions(raw)
        try:
            write_tables(dims, star_root)
        finally:
            centroids.unpersist()
        stored_dims = {name: read_table(spark, star_root, name) for name in dims}
        check_unique_keys(stored_dims)
        if _was_applied(spark, store_root, batch_id):
            fact = fact_from_stored(raw, stored_dims)
        else:
            fact = refresh_fact(raw, stored_dims, old_fact, stored(affected_orders(batch), "affected-orders"))
        write_table(fact, star_root, "fact_orders")
    commit = spark.createDataFrame([(version, batch_id)], "version long, batch_id long")
    commit.write.mode("append").parquet(f"{store_root}/{VERSIONS}")
    return stored_counts(spark, star_root, STAR_TABLES)
