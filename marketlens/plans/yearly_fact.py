"""The fact table stored by purchase year, and refreshed year by year.

A refresh replaces the folders of the years it names in one commit; files of other years are
neither read nor written. Spark puts a refresh's new files in place at its end, so one
that stops midway is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.star import FACT_COLUMNS
from marketlens.plans.model import Star

YEAR = "purchase_year"
BOUGHT = "order_purchase_timestamp"


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored fact. Filters on purchase_year skip the other years' files."""
    return spark.read.parquet(path).select(*FACT_COLUMNS, F.col(YEAR).cast("int"))


def _write(fact: DataFrame, path: str) -> set[int]:
    """Replaces the years that `fact` has rows of, and returns them."""
    written = Observation()
    rows = fact.withColumn(YEAR, F.year(BOUGHT)).observe(written, F.collect_set(YEAR).alias("years"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(YEAR).parquet(path)
    return set(written.get["years"])


def store_fact(raw: Mapping[str, DataFrame], path: str) -> None:
    """Builds the fact from raw tables and stores all its years at `path`."""
    _write(Star(raw).fact, path)


def refresh_years(spark: SparkSession, raw: Mapping[str, DataFrame], path: str, years: Iterable[int]) -> None:
    """Builds the fact rows of the given purchase years anew and puts them in place of the stored ones.

    Only orders of these years are read from the raw orders. A year without rows any more is
    left with an empty file, so that reading the store no longer shows it.
    """
    years = sorted(set(years))
    if not years:
        return
    start = [F.lit(dt.datetime(y, 1, 1)).cast("timestamp_ntz") for y in [y for year in years for y in (year, year + 1)]]
    inside = reduce(or_, [(F.col(BOUGHT) >= a) & (F.col(BOUGHT) < b) for a, b in zip(start[::2], start[1::2], strict=True)])
    orders = raw["purchase_orders"].where(inside)
    filled = _write(Star(ChainMap({"purchase_orders": orders}, raw)).fact, path)
    stored = spark.read.parquet(path)
    emptied = stored.where(F.col(YEAR).isin([y for y in years if y not in filled])).select(YEAR).distinct().collect()
    for row in emptied:
        none = stored.where("false").drop(YEAR).coalesce(1)
        none.write.mode("overwrite").parquet(f"{path}/{YEAR}={row[0]}")


def yearly_totals(spark: SparkSession, path: str, refreshed: Iterable[int] = ()) -> DataFrame:
    """Rows, orders and revenue of each stored year, and whether it is among the `refreshed` ones."""
    return read_fact(spark, path).groupBy(YEAR).agg(
        F.count("*").alias("fact_rows"), F.countDistinct("order_id").alias("orders"),
        F.sum("total_value").cast("decimal(38,2)").alias("revenue"),
    ).withColumn("refreshed", F.col(YEAR).isin(list(refreshed)))
