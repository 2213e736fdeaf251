"""The raw orders as a table that keeps its versions."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.versions import VersionedTable


def order_store(spark: SparkSession, path: str, buckets: int = 1) -> VersionedTable:
    """Orders by order_id, in `buckets` parts for each purchase month.

    Orders change in the weeks after their purchase, so a batch writes the parts of few months.
    With more buckets, a single late change writes less.
    """
    month, bucket = F.date_format("order_purchase_timestamp", "yyyy-MM"), F.pmod(F.xxhash64("order_id"), F.lit(buckets))
    return VersionedTable(spark, path, RAW_SCHEMAS["purchase_orders"], ("order_id",), F.concat_ws("-", month, bucket))
