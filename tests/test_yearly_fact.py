"""The fact stored by year: refreshes touch the named years only and can be repeated."""

from __future__ import annotations

import datetime as dt
import os

from marketlens.operators.star import FACT_COLUMNS
from marketlens.plans import yearly_fact as Y
from marketlens.plans.model import Star
from tests.rawdata import buyer, line, order, raw_tables


def _raw(spark, years, price="10.00"):
    ids = [(f"o{y}-{i}", y) for y in years for i in range(3)]
    return raw_tables(
        spark, purchase_orders=[order(i, bought=dt.datetime(y, 12, 31, 23, 59)) for i, y in ids],
        order_lines=[line(i, n, price=price) for i, _ in ids for n in (1, 2)], buyers=[buyer(f"c-{i}", i) for i, _ in ids],
    )


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names if "=" in d}


def _rows(df):
    return sorted(map(tuple, df.select(*FACT_COLUMNS).collect()), key=repr)


def test_refresh_replaces_only_the_named_years(spark, scratch):
    path = f"{scratch}/fact"
    before, after = _raw(spark, (2016, 2017, 2018)), _raw(spark, (2016, 2018), "99.00")
    Y.store_fact(before, path)
    stored = Y.read_fact(spark, path)
    assert _rows(stored) == _rows(Star(before).fact)
    assert stored.drop("purchase_year").dtypes == Star(before).fact.dtypes
    files = _files(path)
    for _ in range(2):  # run again, as after a stop
        Y.refresh_years(spark, after, path, (2017, 2018, 2030))
        kept = {f: t for f, t in files.items() if "=2016" in f}
        assert kept and {f: t for f, t in _files(path).items() if "=2016" in f} == kept
        totals = {r.purchase_year: (r.fact_rows, r.orders, str(r.revenue), r.refreshed) for r in Y.yearly_totals(spark, path, (2017, 2018)).collect()}
        assert totals == {2016: (6, 3, "66.00", False), 2018: (6, 3, "600.00", True)}


def test_nothing_named_changes_nothing(spark, scratch):
    raw = _raw(spark, (2017,))
    Y.store_fact(raw, f"{scratch}/fact")
    files = _files(scratch)
    Y.refresh_years(spark, raw, f"{scratch}/fact", ())
    assert _files(scratch) == files
