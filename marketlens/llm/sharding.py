"""Shards of bounded size by extendible hashing.

A shard is named by the leading bits of its documents' hashes. The directory starts from one
shard; one that exceeds the byte limit splits on its next bit, all others stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import stored

SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 64
KEY_BITS = 32
LEVEL_BITS = 12


def _prefix(place: Column, bits: int | Column) -> Column:
    """The first `bits` of a text of zeros and ones."""
    return F.substring(place, F.lit(1), F.lit(bits) if isinstance(bits, int) else bits)


def _hash_bits(value: Column, bits: int) -> Column:
    return F.substring(F.lpad(F.bin(F.xxhash64(value)), 64, "0"), 1, bits)


def _split_level(rows: DataFrame, done: int, limit: int) -> DataFrame:
    """The shards found within the next bits: one row per hash prefix of full length.

    shard is null where even the full prefix exceeds the limit. Sizes are summed to one row
    per full prefix first, so that only those few rows are repeated for each length.
    """
    full = min(done + LEVEL_BITS, HASH_BITS)
    leaves = rows.groupBy(_prefix(F.col("place"), full).alias("prefix")).agg(
        F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n_rows")
    )
    nodes = leaves.select(
        "prefix", "n_bytes", "n_rows", F.explode(F.sequence(F.lit(done), F.lit(full))).alias("bits")
    ).withColumn("shard", _prefix(F.col("prefix"), F.col("bits")))
    fitting = (
        nodes.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n_rows").alias("n_rows"))
        .where((F.col("shard_bytes") <= limit) | (F.col("n_rows") == 1) | (F.length("shard") == HASH_BITS))
    )
    return (
        nodes.select("prefix", "shard").join(fitting, "shard", "left")
        .groupBy("prefix")
        .agg(F.min(F.when(F.col("shard_bytes").isNotNull(), F.struct(F.length("shard"), "shard", "shard_bytes"))).alias("found"))
        .select("prefix", F.col("found.shard").alias("shard"), F.col("found.shard_bytes").alias("shard_bytes"))
    )


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """One row per row of `docs` (doc_id, text): doc_id, n_bytes, shard and shard_bytes.

    shard is the leading bits of the hash, as text, and shard_bytes the UTF-8 size of all its
    texts, which is at most `limit` unless a single document exceeds it. The first 32 bits
    come from doc_id, the rest from the row's position in the table as read, so that a doc_id that
    repeats without end can still split. Null texts have no bytes, null doc_ids hash like any other value, one
    shard that needs no split is named "", and other columns are ignored.
    """
    sized = stored(
        docs.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.concat(
                _hash_bits(F.col("doc_id"), KEY_BITS),
                _hash_bits(F.monotonically_increasing_id(), HASH_BITS - KEY_BITS),
            ).alias("place"),
        ),
        "shard-sizes",
    )
    rows, placed = sized, []
    for done in range(0, HASH_BITS, LEVEL_BITS):
        full = min(done + LEVEL_BITS, HASH_BITS)
        level = stored(_split_level(rows, done, limit), "shard-directory")
        joined = rows.withColumn("prefix", _prefix(F.col("place"), full)).join(level, "prefix")
        placed.append(joined.where("shard is not null").select("doc_id", "n_bytes", "shard", "shard_bytes"))
        if level.where("shard is null").isEmpty():
            break
        rows = joined.where("shard is null").select("doc_id", "n_bytes", "place")
    return reduce(DataFrame.unionAll, placed)


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> DataFrame:
    """Stores `docs` as one folder per shard below `path`, each written by one task.

    Folders are called shard_name=s<bits>; if `docs` has a column of that name, underscores are
    added to the folders'. doc_ids must be unique. Returns the assignment.
    """
    taken, folder = {c.lower() for c in docs.columns}, "shard_name"
    while folder in taken:
        folder += "_"
    shards = stored(assign_shards(docs, limit), "shard-assignment")
    named = shards.select(F.col("doc_id").alias(f"{folder}_doc"), F.concat(F.lit("s"), "shard").alias(folder)).alias("named")
    (
        docs.alias("docs").join(named, F.col("docs.doc_id").eqNullSafe(F.col(f"named.{folder}_doc"))).select("docs.*", f"named.{folder}")
        .repartition(folder).write.partitionBy(folder).parquet(path)
    )
    return shards
