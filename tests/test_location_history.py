"""Merging batches of orders into the stored location history, on made-up orders."""

from __future__ import annotations

import datetime as dt

from marketlens.plans.location_history import merge_orders, stored_history
from tests.rawdata import T0, buyer, order, table


def test_changes_and_replay(spark, scratch):
    day = lambda n: T0 + dt.timedelta(days=n)
    buyers = table(spark, "buyers", [buyer("c-a1", "a"), buyer("c-a2", "a", city="new"), buyer("c-b1", "b"), buyer("c-b2", "b"),
                                     buyer("c-c1", "c"), buyer("c-d2", "d")])
    first = table(spark, "purchase_orders", [order("a1"), order("b1"), order("c1")])
    second = table(spark, "purchase_orders", [order("a2", bought=day(5)), order("b2", bought=day(6)), order("d2", bought=day(7))])
    every = first.unionByName(second)
    merge_orders(spark, scratch, first, first, buyers)
    got = {(r.customer_unique_id, r.customer_city): r.change for r in merge_orders(spark, scratch, second, every, buyers).collect()}
    assert got == {("a", "city"): "closed", ("a", "new"): "added", ("b", "city"): "extended", ("c", "city"): "kept", ("d", "city"): "added"}
    before = sorted(map(tuple, stored_history(spark, scratch).collect()), key=repr)
    again = merge_orders(spark, scratch, second, every, buyers)
    assert {r.change for r in again.collect()} == {"kept"}
    after = stored_history(spark, scratch)
    assert sorted(map(tuple, after.collect()), key=repr) == before


def test_intervals_that_start_at_one_time(spark, scratch):
    """Three orders at the same moment from places A, B and A again, then a later one."""
    places = {"a1": "A", "a2": "B", "a3": "A", "a4": "A"}
    buyers = table(spark, "buyers", [buyer(f"c-{i}", "a", city=city) for i, city in places.items()])
    first = table(spark, "purchase_orders", [order(i) for i in ("a1", "a2", "a3")])
    second = table(spark, "purchase_orders", [order("a4", bought=T0 + dt.timedelta(days=1))])
    merge_orders(spark, scratch, first, first, buyers)
    got = merge_orders(spark, scratch, second, first.unionByName(second), buyers).collect()
    assert sorted((r.customer_city, r.n_orders, r.is_current, r.change) for r in got) == [
        ("A", 1, False, "kept"), ("A", 2, True, "extended"), ("B", 1, False, "kept")
    ]
