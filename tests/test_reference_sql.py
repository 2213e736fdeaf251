"""Every report with reference SQL matches DuckDB on the same raw tables."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import reports
from marketlens.plans.reference_sql import reference_sql
from tests.compare import compare, duck
from tests.conftest import data_root

SQL = reference_sql()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    root = os.path.join(data_root(), request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference(spark, folder, name):
    root, con = folder
    fn = getattr(reports, name)
    compare(fn(spark, root), con, SQL[name])


# Reports whose rows come in a fixed order (unique sort keys): compared row by row.
ORDERED = [
    "order_status_distribution", "delay_bucket_distribution", "yearly_orders_revenue", "monthly_orders",
    "delivery_by_state", "top_sellers", "low_satisfaction_sellers", "seller_revenue_rank",
    "customer_segments", "customer_segments_dashboard", "acquisition_curve", "top_categories_by_state",
    "daily_orders_rolling", "monthly_revenue_mom_growth", "order_status_share",
]


@pytest.mark.parametrize("name", ORDERED)
def test_row_order(spark, name):
    root = os.path.join(data_root(), "sf0.01")
    compare(getattr(reports, name)(spark, root), duck(root), SQL[name], ordered=True)


def test_city_level_rollup(spark):
    from marketlens.operators.customers import geo_rollup
    from marketlens.plans.model import Star
    from marketlens.sources.raw import read_raw

    s = Star(read_raw(spark, os.path.join(data_root(), "sf0.01")))
    by_city = geo_rollup(s.fact, s.dim_customer, level="city")
    by_state = {r.customer_state: r for r in geo_rollup(s.fact, s.dim_customer).collect()}
    assert by_city.columns[:2] == ["customer_state", "customer_city"]
    totals: dict[str, int] = {}
    for r in by_city.collect():
        totals[r.customer_state] = totals.get(r.customer_state, 0) + r.total_orders
    assert totals == {k: v.total_orders for k, v in by_state.items()}
