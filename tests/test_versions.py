"""Tables that keep their versions: what merges write, what stays readable, and repeated merges."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.versions import VersionedTable

SCHEMA = "id string, month string, state string, extra int"


def _table(spark, path):
    return VersionedTable(spark, f"{path}/table", StructType.fromDDL(SCHEMA), ("id",), F.col("month"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{path}/table/rows") for f in names if f.endswith("parquet")}


def test_versions_stay_readable_and_only_changed_parts_are_written(spark, scratch):
    t = _table(spark, scratch)
    first = [("a", "01", "new", 1), ("b", "01", "new", None), ("c", "02", "new", None), ("d", "03", None, 3)]
    assert t.merge(spark.createDataFrame(first + first[:2], SCHEMA), "one")
    files = _files(scratch)
    second = [("b", "01", "sent", None), ("d", "03", None, 3), ("e", "04", "new", 5)]
    assert t.merge(spark.createDataFrame(second, SCHEMA), "two")
    third = [("c", "05", "new", None)]  # leaves its part, which becomes empty
    assert t.merge(spark.createDataFrame(third, SCHEMA), "three")

    assert _rows(t.read("one")) == sorted(first, key=repr)
    two = [first[0], second[0], first[2], first[3], second[2]]
    assert _rows(t.read("two")) == sorted(two, key=repr)
    assert _rows(t.read()) == sorted([r for r in two if r[0] != "c"] + third, key=repr)
    now = _files(scratch)
    assert {f: now[f] for f in files} == files
    assert sorted({f.split("part=")[1].split("/")[0] for f in now if "saved=v2" in f}) == ["p01", "p04"]
    history = _rows(t.history(sent=F.col("state") == "sent"))
    assert history == [("one", 4, 4, 0, 0), ("three", 5, 0, 1, 1), ("two", 5, 1, 1, 1)]


def test_merging_again_makes_no_version(spark, scratch):
    t, rows = _table(spark, scratch), spark.createDataFrame([("a", "01", None, None)], SCHEMA)
    assert t.merge(rows, "one") and not t.merge(rows, "one") and not t.merge(rows.where("false"), "two")
    assert t.log().count() == 1
    with pytest.raises(KeyError):
        t.read("two")


def test_a_stopped_merge_leaves_the_version_before(spark, scratch, monkeypatch):
    t = _table(spark, scratch)
    t.merge(spark.createDataFrame([("a", "01", "new", 1)], SCHEMA), "one")
    change = spark.createDataFrame([("a", "01", "sent", 1), ("b", "01", "new", 2)], SCHEMA)
    with monkeypatch.context() as m:  # stops when the log is to be written, after the rows
        m.setattr("pyspark.sql.DataFrame.coalesce", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        m.setattr(type(change), "coalesce", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            t.merge(change, "two")
    assert _rows(t.read()) == [("a", "01", "new", 1)]
    assert t.merge(change, "two")
    assert _rows(t.read()) == _rows(change)
    assert _rows(t.history()) == [("one", 1, 1, 0), ("two", 2, 1, 1)]


def test_changes_hold_new_rows_only(spark, scratch):
    t = _table(spark, scratch)
    t.merge(spark.createDataFrame([("a", "01", "new", 1)], SCHEMA), "one")
    t.merge(spark.createDataFrame([("a", "01", "sent", 1)], SCHEMA), "two")
    changes = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/table/changes")
    assert changes.columns == ["id", "month", "state", "extra", "_added"]
    assert _rows(changes) == [("a", "01", "new", 1, None), ("a", "01", "sent", 1, 1)]
