"""All standard analyses of a marketplace, answered by table name from the stored star.

One run takes raw files to a stored and registered star, answers every analysis from the
registered tables and stores the answers, so dashboards read a few small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans import reports
from marketlens.plans.build import store_star
from marketlens.plans.model import RegisteredStar
from marketlens.sources.raw import read_raw
from marketlens.sources.storage import catalog_register, read_table, write_tables

# Each analysis with the columns that tell its rows apart.
ANALYSES: dict[str, tuple[str, ...]] = {
    "table_row_counts": ("tbl",),
    "null_key_audit": (),
    "order_status_distribution": ("order_status",),
    "delay_bucket_distribution": ("delay_bucket",),
    "review_vs_delivery": ("review_score",),
    "delivery_outliers": (),
    "yearly_orders_revenue": ("year",),
    "monthly_orders": ("year", "month"),
    "yoy_revenue_growth": (),
    "top_sellers": ("seller_id",),
    "low_satisfaction_sellers": ("seller_id",),
    "delivered_date_range": (),
    "customer_segments": ("segment",),
    "acquisition_curve": ("first_purchase_month",),
}


def _key_text(field: T.StructField) -> Column:
    fractional = isinstance(field.dataType, (T.DoubleType, T.FloatType))
    text = F.format_string("%.6f", field.name) if fractional else F.col(field.name).cast("string")
    return F.when(F.col(field.name).isNull(), "").otherwise(text)


def _number(field: T.StructField) -> Column:
    value = F.date_format(field.name, "yyyyMMdd") if isinstance(field.dataType, T.DateType) else F.col(field.name)
    return value.cast("double")


def as_measures(report: str, answer: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """(report, row_key, measure, value) of every number and date in `answer`.

    row_key joins the row's key values with `|`; dates count as yyyymmdd. Texts other than
    keys describe the row and are left out.
    """
    fields = {f.name: f for f in answer.schema.fields}
    values = [f for f in fields.values() if f.name not in keys and not isinstance(f.dataType, T.StringType)]
    measures = F.array(*[F.struct(F.lit(f.name).alias("measure"), _number(f).alias("value")) for f in values])
    row_key = F.concat_ws("|", *[_key_text(fields[k]) for k in keys]) if keys else F.lit("")
    return answer.select(F.lit(report).alias("report"), row_key.alias("row_key"), F.explode(measures).alias("m")).select(
        "report", "row_key", "m.*"
    )


def answer_by_name(spark: SparkSession, namespace: str, out_root: str) -> DataFrame:
    """Answers all analyses from the tables registered in `namespace`, and stores each under out_root."""
    star = RegisteredStar(spark, namespace)
    write_tables({name: getattr(reports, name)(spark, star) for name in ANALYSES}, out_root)
    parts = [as_measures(name, read_table(spark, out_root, name), keys) for name, keys in ANALYSES.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def stored_star_reports(spark: SparkSession, raw_root: str, out_root: str, namespace: str, fmt: str = "parquet",
                        paths: dict[str, str] | None = None) -> DataFrame:
    """Raw files to stored answers: builds, stores and registers the star, then answers by name.

    The star lies in <out_root>/star and the answers in <out_root>/reports. `paths` gives the
    place of raw tables that do not lie in raw_root as <name>.<fmt>.
    """
    star_root = f"{out_root}/star"
    store_star(spark, read_raw(spark, raw_root, fmt, paths), star_root)
    catalog_register(spark, star_root, namespace)
    return answer_by_name(spark, namespace, f"{out_root}/reports")
