"""The star schema as a set of lazily built DataFrames over the raw inputs.

`Star` holds no data: each property is a Catalyst plan over the raw tables, built on
first use, so a report that needs only the fact and one dimension plans only those. Every
report builds its own `Star` and so reads the files that are there when it runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import star as S
from marketlens.sources.raw import read_raw
from marketlens.sources.storage import quoted, read_table


class Star:
    """Star tables derived from the nine raw inputs."""

    def __init__(self, raw: dict[str, DataFrame]):
        self.raw = raw

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "Star":
        return cls(read_raw(spark, root, fmt))

    @cached_property
    def centroids(self) -> DataFrame:
        return S.zip_centroids(self.raw["geolocation"])

    @cached_property
    def dim_date(self) -> DataFrame:
        return S.dim_date(self.raw["purchase_orders"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return S.dim_customer(self.raw["buyers"], self.centroids)

    @cached_property
    def dim_product(self) -> DataFrame:
        return S.dim_product(self.raw["products"], self.raw["category_translation"])

    @cached_property
    def dim_seller(self) -> DataFrame:
        return S.dim_seller(self.raw["sellers"], self.centroids)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return S.dim_payment(self.raw["order_payments"])

    @cached_property
    def dim_geography(self) -> DataFrame:
        return S.dim_geography(self.raw["geolocation"])

    @cached_property
    def review_scores(self) -> DataFrame:
        return S.order_review_score(self.raw["order_reviews"])

    @cached_property
    def fact(self) -> DataFrame:
        return S.fact_orders(
            self.raw["purchase_orders"],
            self.raw["order_lines"],
            self.review_scores,
            S.natural_keys(self.raw["buyers"], "customer_id", "customer_key"),
            S.natural_keys(self.raw["products"], "product_id", "product_key"),
            S.natural_keys(self.raw["sellers"], "seller_id", "seller_key"),
            self.dim_payment,
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_orders": self.fact,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_seller": self.dim_seller,
            "dim_date": self.dim_date,
            "dim_payment": self.dim_payment,
            "dim_geography": self.dim_geography,
        }


class StoredStar:
    """The seven star tables read from a store written by the full refresh.

    Offers the same attributes as `Star` (fact, dim_date, dim_customer, ...), so every
    report function runs unchanged over the stored tables, where column pruning and
    filter pushdown apply to the Parquet files themselves.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._read = lambda name: read_table(spark, root, name)

    @cached_property
    def fact(self) -> DataFrame:
        return self._read("fact_orders")

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._read("dim_date")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self._read("dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._read("dim_product")

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self._read("dim_seller")

    @cached_property
    def dim_payment(self) -> DataFrame:
        return self._read("dim_payment")

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self._read("dim_geography")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_orders": self.fact,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_seller": self.dim_seller,
            "dim_date": self.dim_date,
            "dim_payment": self.dim_payment,
            "dim_geography": self.dim_geography,
        }


class RegisteredStar(StoredStar):
    """The same tables read by name from a catalog namespace.

    Files are listed anew for every star, so a build in the same session shows at once.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        def read(name: str) -> DataFrame:
            qualified = f"{quoted(namespace)}.{quoted(name)}"
            spark.catalog.refreshTable(qualified)
            return spark.table(qualified)

        self._read = read
