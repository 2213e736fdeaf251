"""Splitting raw rows into valid and quarantined tables, each quarantined row tagged
with the first rule it breaks.

Rules, in order: missing_key (first column null), repeated_row (an exact copy of an
earlier row; one copy of each group stays), bad_zip, bad_score, negative_money,
bad_sequence, unknown_status. Identical rows are grouped once with partial
aggregation and expanded back to their copies in parallel, so a group holding a third
of a table is never materialised by one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expand import expand_counts
from marketlens.operators.quality import classify_rows
from marketlens.schemas import RAW_SCHEMAS
from marketlens.sources.storage import read_table, write_tables


def split_rows(c: DataFrame, tbl: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with tbl and rule) of one raw table's classified rows."""
    cols = [f.name for f in RAW_SCHEMAS[tbl].fields]
    missing = F.col("rule") == "missing_key"
    valid = c.where(F.col("rule").isNull()).select(*cols)
    # Copies of a row with a missing key all break that rule.
    missing_rows = expand_counts(c.where(missing), "_copies", "_copy").select(
        *cols, F.col("rule")
    )
    # The kept copy of a keyed group breaks the first later rule, if any.
    first_copy = c.where(~missing & F.col("rule").isNotNull()).select(*cols, "rule")
    # The other copies of a keyed group are repeats.
    repeats = (
        c.where(F.col("rule").isNull() | ~missing)
        .where(F.col("_copies") > 1)
        .withColumn("_extra", F.col("_copies") - 1)
        .drop("_copies", "rule")
    )
    repeat_rows = expand_counts(repeats, "_extra", "_copy").select(*cols, F.lit("repeated_row").alias("rule"))
    quarantined = missing_rows.unionByName(first_copy).unionByName(repeat_rows).select(
        F.lit(tbl).alias("tbl"), "rule", *cols
    )
    return valid, quarantined


def quarantine_raw(spark: SparkSession, raw: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Store valid/<tbl> and quarantine/<tbl> for every raw table; return (tbl, rule, rows).

    Rows are grouped and judged once, into classified/<tbl>, and both tables come from there.
    Raises if valid plus quarantined rows read back differ from a table's input rows.
    """
    write_tables({f"classified/{tbl}": classify_rows(df, tbl) for tbl, df in raw.items()}, out_root)
    outputs = {}
    for tbl in raw:
        valid, quarantined = split_rows(read_table(spark, out_root, f"classified/{tbl}"), tbl)
        outputs[f"valid/{tbl}"] = valid
        outputs[f"quarantine/{tbl}"] = quarantined
    write_tables(outputs, out_root)
    parts, sizes = [], []
    for tbl, df in raw.items():
        q = read_table(spark, out_root, f"quarantine/{tbl}")
        v = read_table(spark, out_root, f"valid/{tbl}")
        parts.append(q.groupBy("tbl", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
        for kind, t in (("input", df), ("valid", v), ("quarantined", q)):
            sizes.append(t.agg(F.count(F.lit(1)).alias("n")).select(F.lit(tbl).alias("tbl"), F.lit(kind).alias("kind"), "n"))
    counted = sizes[0]
    for p in sizes[1:]:
        counted = counted.unionByName(p)
    n = {(r.tbl, r.kind): r.n for r in counted.collect()}
    for tbl in raw:
        if n[(tbl, "input")] != n[(tbl, "valid")] + n[(tbl, "quarantined")]:
            raise RuntimeError(
                f"{tbl}: {n[(tbl, 'input')]} input rows but {n[(tbl, 'valid')]} valid and "
                f"{n[(tbl, 'quarantined')]} quarantined"
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("tbl", "rule")
