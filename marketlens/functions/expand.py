"""Turning grouped counts back into rows without putting a large group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 4096


def expand_counts(df: DataFrame, count_col: str, index_col: str, start: int = 1,
                  chunk: int = CHUNK_ROWS) -> DataFrame:
    """Replace each row with `count_col` copies numbered `start`, `start + 1`, ...

    Each group is first cut into chunk descriptors, which are spread over tasks by a shuffle,
    and each task expands its chunks; so a group holding a third of all rows is generated by
    many tasks.
    """
    n = F.col(count_col)
    return (
        df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((n - 1) / chunk).cast("long"))))
        .where(n > 0)
        .repartition("_chunk", *[c for c in df.columns if c != count_col])
        .withColumn(
            index_col,
            F.explode(F.sequence(
                (F.col("_chunk") * chunk + start).cast("long"),
                F.least(F.col("_chunk") * chunk + chunk, n).cast("long") + (start - 1),
            )),
        )
        .drop("_chunk")
    )
