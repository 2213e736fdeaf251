"""Daily totals kept batch by batch equal totals over the fact, and so do the reports from them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import revenue
from marketlens.plans import daily_totals as D
from marketlens.plans.model import Star
from tests.rawdata import buyer, line, order, raw_tables, review, table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _day(month, day=5, year=2018):
    return dt.datetime(year, month, day, 12)


def test_batches_equal_the_fact(spark, scratch):
    first = [
        order("a", status="shipped", bought=_day(1)), order("b", bought=_day(1), delivered=_day(1, 9)), order("old", bought=_day(2, year=2017)),
        order("empty", bought=_day(1)),  # has no lines
    ]
    second = [order("a", bought=_day(1), delivered=_day(2)), order("c", status="canceled", bought=_day(2))]
    raw = raw_tables(
        spark, purchase_orders=[second[0], *first[1:], second[1]], buyers=[buyer(f"c-{i}", i) for i in "abc"],
        order_lines=[line("a"), line("a"), line("a", 2, price="0.33"), line("b", price="7.77"), line("old"), line("c"), line("lost")],
        order_reviews=[review("a", 5), review("a", 4), review("a", 4, "r2"), review("b", None), review("old", 1)],
    )
    add = lambda rows, label: D.add_batch(spark, scratch, table(spark, "purchase_orders", rows), raw["order_lines"], raw["order_reviews"], label)
    add([], "2017-12")
    assert _rows(D.read_totals(spark, scratch)) == []
    add(first, "2018-01")
    assert {r.order_status: r.items for r in D.read_totals(spark, scratch).where("purchase_date = '2018-01-05'").collect()} == {"shipped": 2, "delivered": 1}
    add(second, "2018-02")
    totals = D.read_totals(spark, scratch)
    once = _rows(totals)
    add(second, "2018-02")  # again, as after a stop
    totals = D.read_totals(spark, scratch)
    assert _rows(totals) == once
    assert {(r.purchase_date.isoformat(), r.order_status): (r.items, r.last_batch) for r in totals.collect()} == {
        ("2018-01-05", "delivered"): (3, "2018-02"), ("2018-02-05", "canceled"): (1, "2018-02"), ("2017-02-05", "delivered"): (1, "2018-01"),
    }

    star = Star(raw)
    for name in ("yearly_orders_revenue", "monthly_orders", "yoy_revenue_growth", "monthly_revenue_trend"):
        assert _rows(getattr(D, name)(totals)) == _rows(getattr(revenue, name)(star.fact, star.dim_date)), name
    assert _rows(D.kpi_summary(totals)) == _rows(revenue.kpi_summary(star.fact))
    assert _rows(D.kpi_summary(totals.where(F.lit(False)))) == _rows(revenue.kpi_summary(star.fact.where("false")))


def test_a_batch_stopped_before_the_totals_is_repeated(spark, scratch, monkeypatch):
    raw = raw_tables(spark, purchase_orders=[order("a")], order_lines=[line("a")])
    tables = [raw[t] for t in ("purchase_orders", "order_lines", "order_reviews")]
    with monkeypatch.context() as m:  # stops once the orders' entries are stored
        m.setattr(type(tables[0]), "coalesce", None)
        with pytest.raises(TypeError):
            D.add_batch(spark, scratch, *tables, "2018-01")
    assert D.read_totals(spark, scratch).collect() == []
    D.add_batch(spark, scratch, *tables, "2018-01")
    assert [(r.items, r.orders) for r in D.read_totals(spark, scratch).collect()] == [(1, 1)]


def test_order_ids_are_not_broadcast(spark, scratch, capsys):
    raw = raw_tables(spark, purchase_orders=[order("a")], order_lines=[line("a")])
    tables = []
    for name in ("purchase_orders", "order_lines", "order_reviews"):
        raw[name].write.parquet(f"{scratch}/{name}")
        tables.append(spark.read.parquet(f"{scratch}/{name}"))
    D.order_amounts(*tables).explain()
    sent = [row for row in capsys.readouterr().out.splitlines() if "BroadcastExchange" in row]
    assert sent and all("bigint" in row and "string" not in row for row in sent)
