"""Merging rows of several batches: which stay, and how often they are shuffled."""

from __future__ import annotations

from marketlens.plans.upsert import _latest_per_key, _not_older


def _shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0].count("Exchange hashpartitioning")


def test_latest_rows_per_key_take_one_shuffle(spark, capsys):
    rows = [("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("a", None, 2), ("b", 5, 1), (None, 1, 1), (None, 2, 2)]
    latest = _latest_per_key(spark.createDataFrame(rows, "id string, x int, _batch long"), "id")
    assert sorted(map(tuple, latest.collect()), key=repr) == sorted([("a", 2, 2), ("a", None, 2), ("b", 5, 1), (None, 2, 2)], key=repr)
    assert _shuffles(latest, capsys) == 1


def test_rows_older_than_their_order_go(spark, capsys):
    rows = spark.createDataFrame([("a", 1, 1), ("a", 1, 2), ("a", 2, 1), ("b", 3, 1), ("b", 3, 1), (None, 4, 1)], "order_id string, x int, _batch long")
    held = spark.createDataFrame([("a", 2), ("b", 1), (None, 3)], "order_id string, _held long")
    left = _not_older(rows, held).groupBy("order_id", "x").agg({"_batch": "max"})
    assert sorted(map(tuple, left.collect()), key=repr) == sorted([("a", 1, 2), ("b", 3, 1), (None, 4, 1)], key=repr)
    assert _shuffles(left, capsys) <= 2  # of the rows, and of the orders
