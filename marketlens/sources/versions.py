"""A stored table that keeps all its versions and writes only the parts that change.

Rows lie in parts, such as one for each purchase month. A merge finds the parts that its rows
touch, writes these anew in a folder of its own and then adds them to the log. Files are never
replaced: any version is read by taking, for each part, the last files logged up to it. A merge
that stops midway has logged nothing, so the version before stays whole and the merge is run again.

Layout below the table's path: `rows/saved=<merge>/part=<part>`, `changes/<merge>` and `log`.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "version int, label string, part string, saved string"
ADDED, CHANGED = "_added", "_changed"


@dataclass(frozen=True)
class VersionedTable:
    """The table of columns `schema` stored at `path`, with one row for each value of `keys` (never null).

    `part` gives a row's part: a text of letters, digits and hyphens that should keep rows together
    which change together. The number of parts times versions should stay below some millions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    part: Column

    def log(self) -> DataFrame:
        """One row for each part that a version wrote; saved is null where the part became empty."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.path}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG)

    def _saved(self, label: str | None = None) -> tuple[int, dict[str, str | None]]:
        """The last version (up to the one called `label`), and where each part's rows are."""
        log = self.log()
        if label is not None:
            last = log.where(F.col("label") == label).agg(F.max("version")).first()[0]
            if last is None:
                raise KeyError(f"no version {label} in {self.path}")
            log = log.where(F.col("version") <= last)
        latest = F.max(F.struct("version", "saved")).alias("at")
        rows = log.groupBy("part").agg(latest).collect()
        return max((r["at"]["version"] for r in rows), default=0), {r["part"]: r["at"]["saved"] for r in rows}

    def _rows(self, saved: Mapping[str, str | None]) -> DataFrame:
        paths = [f"{self.path}/rows/saved={folder}/part={part}" for part, folder in saved.items() if folder]
        schema = StructType([*self.schema.fields]).add(ADDED, "integer").add(CHANGED, "integer")
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, label: str | None = None) -> DataFrame:
        """All rows of the last version, or of the last one called `label`."""
        return self._rows(self._saved(label)[1]).drop(ADDED, CHANGED)

    def merge(self, rows: DataFrame, label: str) -> bool:
        """Adds `rows` in place of those with equal keys; False if that changes nothing and makes no version.

        Of different rows with equal keys the greatest is taken. To find rows that are to be replaced, only
        the keys and the columns behind `part` are read from parts that `rows` do not fall into, and only
        hashes of the keys are sent. Parts that hold no more than an equal hash are left as they are.
        """
        keys, names = list(self.keys), self.schema.names
        part = F.concat(F.lit("p"), self.part)
        version, saved = self._saved()
        version, folder = version + 1, f"v{version + 1}-{uuid.uuid4().hex}"
        new = rows.groupBy(*keys).agg(F.max(F.struct(*names)).alias("row")).select("row.*")

        own = new.select(part.alias("part"))
        if any(saved.values()):
            hashed = F.xxhash64(*keys).alias("key")
            held = self._rows(saved).select(hashed, part.alias("part"))
            own = own.unionAll(held.join(rows.select(hashed), "key", "left_semi").select("part"))
        near = {r.part: saved.get(r.part) for r in own.distinct().collect()}

        old = self._rows(near).select(*keys, F.struct(*names).alias("old"), F.col(ADDED), part.alias("old_part"))
        both = new.select(*keys, F.struct(*names).alias("new"), part.alias("new_part")).join(old, keys, "left")
        needed = both.select("new.*", ADDED)
        found = Observation()
        moved = both.where(~F.col("old").eqNullSafe(F.col("new"))).observe(
            found, F.collect_set("old_part").alias("old"), F.collect_set("new_part").alias("new")
        )
        moved.select("new.*", ADDED).write.option("compression", "zstd").parquet(f"{self.path}/changes/{folder}")
        changes = self.spark.read.schema(needed.schema).parquet(f"{self.path}/changes/{folder}")
        touched = {*found.get["old"], *found.get["new"]}
        if not touched:
            return False

        kept = self._rows({p: near[p] for p in touched}).join(changes.select(*keys), keys, "left_anti")
        fresh = changes.select(*names, F.coalesce(ADDED, F.lit(version)).alias(ADDED), F.lit(version).alias(CHANGED))
        filled = Observation()
        out = kept.select(*fresh.columns).unionAll(fresh).withColumn("part", part).hint("rebalance", "part")
        out.observe(filled, F.collect_set("part").alias("parts")).write.option("compression", "zstd").partitionBy("part").parquet(f"{self.path}/rows/saved={folder}")
        full = set(filled.get["parts"])
        entries = [(version, label, p, folder if p in full else None) for p in sorted(touched)]
        columns = dict(zip(("version", "label", "part", "saved"), map(list, zip(*entries, strict=True)), strict=True))
        self.spark.createDataFrame(pa.table(columns), LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
        return True

    def history(self, **counted: Column) -> DataFrame:
        """One row per version: version (its label), rows, added, changed, and rows for which each of `counted` holds.

        Every stored file is read once, whatever the number of versions that it belongs to.
        """
        log = self.log()
        stored = self.spark.read.parquet(f"{self.path}/rows").join(F.broadcast(log.select("saved", "part", "version")), ["saved", "part"])
        since = {
            "added": F.count_if(F.col(ADDED) == F.col("version")),
            "changed": F.count_if((F.col(CHANGED) == F.col("version")) & (F.col(ADDED) < F.col("version"))),
        }
        level = {"rows": F.count("*"), **{name: F.count_if(holds) for name, holds in counted.items()}}
        sums = stored.groupBy("saved", "part").agg(*[c.alias(name) for name, c in {**level, **since}.items()])
        # A part's new files replace its last ones, so their difference is what the version adds to the totals.
        before = Window.partitionBy("part").orderBy("version")
        value = lambda name: F.coalesce(name, F.lit(0))
        steps = log.join(sums, ["saved", "part"], "left").select(
            "version", "label", *[value(n).alias(n) for n in since], *[(value(n) - F.lag(value(n), 1, 0).over(before)).alias(n) for n in level]
        )
        by_version = steps.groupBy("version", "label").agg(*[F.sum(n).alias(n) for n in [*level, *since]])
        so_far = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0)  # one row per version
        return by_version.select(
            F.col("label").alias("version"), F.sum("rows").over(so_far).alias("rows"), "added", "changed",
            *[F.sum(n).over(so_far).alias(n) for n in counted],
        )
