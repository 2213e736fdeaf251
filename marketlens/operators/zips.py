"""Zip prefixes with one clean city name each, shared by buyers, sellers and recorded points."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marketlens.session import share_library

ZIP_COLUMNS = ("zip_code_prefix", "city", "state", "geo_lat", "geo_lng", "n_points", "n_buyers", "n_sellers")


def clean_city_name(text: str) -> str:
    """Lower case without accents, and with single spaces.

    A text that is UTF-8 read as Latin-1 is read again as what it was.
    """
    try:
        text = text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    letters = (c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return " ".join(word for word in "".join(letters).lower().split(" ") if word)


@pandas_udf(StringType())
def clean_city(names: pd.Series) -> pd.Series:
    return names.map(clean_city_name, na_action="ignore")


def full_zip(prefix: Column) -> Column:
    """One to four digits get their leading zeros back; other text stays."""
    return F.when(prefix.rlike(r"\A[0-9]{1,4}\z"), F.lpad(prefix, 5, "0")).otherwise(prefix)


def dim_zip(geolocation: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per zip prefix of any of the three tables.

    city and state are the most frequent pair over all their rows, the first by code point on a tie.
    geo_lat and geo_lng are means over the recorded points, null without any. Each table is counted
    per spelling before anything is shuffled, so a large city costs one row per task and name,
    and names are cleaned once per spelling.
    """
    share_library(geolocation.sparkSession)
    none = F.lit(None).cast("double")

    def spellings(table: DataFrame, prefix: str, source: str, lat: Column = none, lng: Column = none) -> DataFrame:
        zip_code, city, state = (F.col(f"{prefix}_{x}") for x in ("zip_code_prefix", "city", "state"))
        return table.groupBy(full_zip(zip_code).alias("zip_code_prefix"), city.alias("spelling"), state.alias("state")).agg(
            F.count("*").alias("n"), F.sum(lat).alias("lat"), F.count(lat).alias("n_lat"), F.sum(lng).alias("lng"), F.count(lng).alias("n_lng")
        ).withColumn("source", F.lit(source))

    rows = (
        spellings(geolocation, "geolocation", "points", F.col("geolocation_lat"), F.col("geolocation_lng"))
        .unionAll(spellings(buyers, "customer", "buyers")).unionAll(spellings(sellers, "seller", "sellers"))
    )
    def of(source: str) -> Column:
        return F.sum(F.when(F.col("source") == source, F.col("n")).otherwise(0))

    sums = [F.sum(c).alias(c) for c in ("n", "lat", "n_lat", "lng", "n_lng")]
    per_name = rows.withColumn("city", clean_city("spelling")).groupBy("zip_code_prefix", "city", "state").agg(
        *sums, *[of(source).alias(f"n_{source}") for source in ("points", "buyers", "sellers")]
    )
    most = F.min(F.struct((-F.col("n")).alias("votes"), "city", "state")).alias("most")
    return per_name.groupBy("zip_code_prefix").agg(
        most, F.try_divide(F.sum("lat"), F.sum("n_lat")).alias("geo_lat"), F.try_divide(F.sum("lng"), F.sum("n_lng")).alias("geo_lng"),
        *[F.sum(f"n_{source}").alias(f"n_{source}") for source in ("points", "buyers", "sellers")],
    ).select("zip_code_prefix", "most.city", "most.state", *ZIP_COLUMNS[3:])
