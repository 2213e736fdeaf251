"""Storing named tables as Parquet and registering them in a catalog namespace."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target


def table_location(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_table(df: DataFrame, root: str, name: str) -> str:
    """Replace the table stored under root/name with `df`.

    Spark's overwrite mode clears the target before the job's files are committed, so
    rerunning after a failed or interrupted write leaves exactly one complete copy.
    """
    path = table_location(root, name)
    df.write.option("compression", "zstd").mode("overwrite").parquet(path)  # ids take half the space
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str, parallel: int = 4) -> None:
    """Store several tables under root, running up to `parallel` write jobs at once.

    Small tables (dimensions, per-table splits) leave most of a cluster idle when written
    one after another; concurrent jobs share the executors through the scheduler.
    """
    items = list(tables.items())
    if parallel <= 1 or len(items) <= 1:
        for name, df in items:
            write_table(df, root, name)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(items))) as pool:
        write = inheritable_thread_target(items[0][1].sparkSession)(write_table)  # keeps the caller's job group
        for f in [pool.submit(write, df, root, name) for name, df in items]:
            f.result()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def stored_counts(spark: SparkSession, root: str, names: Iterable[str]) -> DataFrame:
    """(tbl, rows) read back from storage, one row per table."""
    parts = [
        read_table(spark, root, n).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(n).alias("tbl"), "rows"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parquet_overwrite(tables: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Store each table under root/<name>, replacing earlier output; return read-back counts."""
    spark = next(iter(tables.values())).sparkSession
    write_tables(tables, root)
    return stored_counts(spark, root, list(tables))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def stored_tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables stored under root, found by their files; _ and . folders are none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root).select("path")
    below = F.substring_index(F.regexp_replace("path", r"^[a-z0-9]+:/*", "/"), _local_part(root) + "/", -1)
    names = files.select(F.split(below, "/")[0].alias("name")).distinct()
    return sorted(r.name for r in names.where("name not rlike '^[_.]'").collect())


def _local_part(uri: str) -> str:
    """The path within a URI's file system, as file listings show it after their scheme."""
    return re.sub(r"^[a-z0-9]+:/*", "/", uri).rstrip("/")


def catalog_register(spark: SparkSession, root: str, namespace: str, names: Iterable[str] | None = None) -> DataFrame:
    """Register each stored table root/<name> as the external table <namespace>.<name>.

    Without `names`, these are all tables found under root.

    Re-registering drops and recreates the catalog entries only; the data files are
    never copied or removed. A name that belongs to a managed table is refused, as dropping
    it would delete its data. Returns (tbl, rows, n_columns) read by name.
    """
    names = stored_tables(spark, root) if names is None else list(names)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(namespace)} LOCATION '{root}'")
    for n in names:
        qualified = f"{quoted(namespace)}.{quoted(n)}"
        if spark.catalog.tableExists(qualified) and spark.catalog.getTable(qualified).tableType == "MANAGED":
            raise ValueError(f"{qualified} is a managed table; choose another name")
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{table_location(root, n)}'")
    parts = []
    for n in names:
        t = spark.table(f"{quoted(namespace)}.{quoted(n)}")
        parts.append(
            t.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
                F.lit(n).alias("tbl"), "rows", F.lit(len(t.columns)).cast("int").alias("n_columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
