"""Building small raw input tables by hand for tests.

Every value here is made up for the tests: ids are short readable strings rather than
the 32-character hex ids of real exports.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES

T0 = dt.datetime(2018, 1, 10, 10, 0, 0)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    fields = [f.name for f in schema.fields]
    data = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(data, schema)


def order(order_id: str, customer_id: str | None = None, status: str = "delivered",
          bought: dt.datetime = T0, delivered: dt.datetime | None = None,
          estimated: dt.datetime | None = None, **extra) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id or f"c-{order_id}",
        "order_status": status,
        "order_purchase_timestamp": bought,
        "order_approved_at": extra.get("approved"),
        "order_delivered_carrier_date": extra.get("carrier"),
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated or (bought + dt.timedelta(days=20)),
    }


def line(order_id: str, item: int = 1, product_id: str = "p1", seller_id: str = "s1",
         price: str = "10.00", freight: str = "1.00", limit: dt.datetime = T0) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": item,
        "product_id": product_id,
        "seller_id": seller_id,
        "shipping_limit_date": limit,
        "price": Decimal(price),
        "freight_value": Decimal(freight),
    }


def buyer(customer_id: str, person: str, zip_code: str = "01000", city: str = "city", state: str = "SP") -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": person,
        "customer_zip_code_prefix": zip_code,
        "customer_city": city,
        "customer_state": state,
    }


def review(order_id: str, score: int | None, review_id: str | None = None) -> dict:
    return {
        "review_id": review_id or f"r-{order_id}-{score}",
        "order_id": order_id,
        "review_score": score,
        "review_creation_date": T0,
        "review_answer_timestamp": T0,
    }


def raw_tables(spark: SparkSession, **tables: list[dict]) -> dict[str, DataFrame]:
    """All nine raw tables; those not given are empty."""
    return {t: table(spark, t, tables.get(t, [])) for t in RAW_TABLES}
