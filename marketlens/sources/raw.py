"""Reading the nine raw inputs by column name with declared types.

Inputs may be typed files (Parquet) or header text files (CSV). Columns are bound by
name, never by position: extra columns are ignored and a missing declared column reads
as null. A value that does not parse becomes null and its row is kept (`try_cast`), so
ANSI mode can stay on for the rest of the job.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES

# Tables whose text may hold quoted line breaks; read whole records for these only, because
# a multi-line CSV file cannot be split across tasks.
MULTILINE_TABLES = frozenset({"order_reviews"})


def _typed(column: Column, present: T.DataType, declared: T.DataType) -> Column:
    """`column` as the declared type, null where its value has no equal there.

    Numbers go to whole numbers by value, so 3.0 becomes 3; a fraction or a number out of
    range becomes null.
    """
    numbers = isinstance(present, T.NumericType) and isinstance(declared, T.NumericType)
    cast = column.try_cast(declared)
    if numbers and isinstance(declared, T.IntegralType) and not isinstance(present, T.IntegralType):
        return F.when(cast == column, cast)
    if numbers or isinstance(present, T.StringType) or isinstance(declared, T.StringType):
        return cast
    return column.cast("string").try_cast(declared)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, casting each to its declared type."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(_typed(F.col(field.name), present[field.name], field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(root: str, name: str, fmt: str) -> str:
    return os.path.join(root, f"{name}.{fmt}")


def _csv_by_header(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table's CSV files, each bound by its own header.

    Files are grouped by their header line, which takes one more pass over a folder of several
    files. Quotes inside quoted text are doubled.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    if name in MULTILINE_TABLES:
        reader = reader.option("multiLine", True)
    found = reader.csv(path)
    if len(found.inputFiles()) < 2:
        return conform(found, RAW_SCHEMAS[name])
    at = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    heads = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), at.alias("at"), "value")
    orders = heads.groupBy("file").agg(F.min_by("value", "at").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files"))
    same_order = [reader.csv([unquote(file) for file in group.files]) for group in orders.collect()]
    return reduce(DataFrame.unionAll, [conform(df, RAW_SCHEMAS[name]) for df in same_order])


def _of_one_type(spark: SparkSession, paths: list[str], name: str) -> list[DataFrame]:
    """The Parquet files of `paths`, in groups within which no column has two types.

    One group is the rule. Where types clash, the files are halved in order of their names until
    each part agrees, which takes few steps when a type changed at some time.
    """
    try:
        return [spark.read.option("mergeSchema", True).parquet(*paths)]
    except Py4JJavaError as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e.java_exception):
            raise
    files = sorted(unquote(file) for file in spark.read.schema(RAW_SCHEMAS[name]).parquet(*paths).inputFiles())
    half = len(files) // 2
    return [df for part in (files[:half], files[half:]) for df in _of_one_type(spark, part, name)]


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw input, typed by its declared schema. Each of its files binds by name."""
    if fmt == "parquet":
        return reduce(DataFrame.unionAll, [conform(df, RAW_SCHEMAS[name]) for df in _of_one_type(spark, [path], name)])
    if fmt == "csv":
        return _csv_by_header(spark, path, name)
    raise ValueError(f"unsupported raw format: {fmt}")


class RawTables(Mapping):
    """The nine raw inputs, each opened on first use.

    A report that needs two tables lists and reads the footers of two tables only.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 paths: dict[str, str] | None = None):
        self._spark, self._root, self._fmt, self._paths = spark, root, fmt, paths or {}
        self._open: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._open:
            path = self._paths.get(name) or table_path(self._root, name, self._fmt)
            self._open[name] = read_table(self._spark, path, name, self._fmt)
        return self._open[name]

    def __iter__(self):
        return iter(RAW_TABLES)

    def __len__(self) -> int:
        return len(RAW_TABLES)


def read_raw(spark: SparkSession, root: str, fmt: str = "parquet",
             paths: dict[str, str] | None = None) -> RawTables:
    """The nine raw inputs under `root` as `{name}.{fmt}`, or at the given `paths`."""
    return RawTables(spark, root, fmt, paths)


def csv_ingest(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The nine raw inputs from header CSV files `{root}/{name}.csv`."""
    return read_raw(spark, root, fmt="csv")


def ingest_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows read and nulls after typing, per (table, declared column).

    One aggregate per table computes every column's null count in a single scan.
    """
    parts = []
    for name, df in raw.items():
        cols = [f.name for f in RAW_SCHEMAS[name].fields]
        agg = df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)],
        )
        stacked = agg.select(
            F.col("rows_read"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_values"))
                for i, c in enumerate(cols)
            ])).alias("c"),
        )
        parts.append(stacked.select(
            F.lit(name).alias("tbl"),
            F.col("c.column_name").alias("column_name"),
            F.col("rows_read").cast("bigint").alias("rows_read"),
            F.col("c.null_values").cast("bigint").alias("null_values"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
