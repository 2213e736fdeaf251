"""Surrogate keys for the dimensions' natural keys, with a collision check."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import surrogate_key

# Natural key column of each keyed entity, and the raw table it comes from.
ENTITIES: dict[str, tuple[str, str]] = {
    "customer": ("buyers", "customer_id"),
    "product": ("products", "product_id"),
    "seller": ("sellers", "seller_id"),
    "payment": ("order_payments", "order_id"),
}


def fail_on_collision(keys: DataFrame, group: list[str], key: str, natural: str) -> DataFrame:
    """Pass `keys` through, raising an error if one key value maps to two natural keys.

    The check is a window partitioned by the key itself; hashed keys spread evenly, so
    no partition is hot.
    """
    w = Window.partitionBy(*group, key)
    n = F.count(F.lit(1)).over(w)
    checked = F.when(n > 1, F.raise_error(F.concat(F.lit("surrogate key collision on "), F.col(natural)))).otherwise(
        F.col(key)
    )
    return keys.withColumn(key, checked.cast("bigint"))


def surrogate_key_table(raw: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (entity, distinct natural key) with its 64-bit surrogate key."""
    parts = []
    for entity, (tbl, col) in ENTITIES.items():
        parts.append(
            raw[tbl].select(F.col(col).alias("natural_key"))
            .where(F.col("natural_key").isNotNull())
            .distinct()
            .select(F.lit(entity).alias("entity"), "natural_key", surrogate_key("natural_key").alias("surrogate_key"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return fail_on_collision(out, ["entity"], "surrogate_key", "natural_key")
