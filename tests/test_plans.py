"""Physical plans of the read-only reports: no Python UDFs, no cartesian products, and
pushed-down filters and pruned columns at the scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from marketlens.plans import reports
from marketlens.plans.reference_sql import reference_sql
from tests.conftest import data_root

WRITING = {
    "star_schema_build", "star_integrity_report", "parquet_overwrite", "catalog_register",
    "raw_validation_quarantine", "geo_point_validation", "person_location_scd2",
}
READ_ONLY = sorted(n for n in reference_sql() if n not in WRITING and not n.startswith("streaming_"))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian_steps(spark, name):
    plan = _plan(getattr(reports, name)(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(reports.yearly_orders_revenue(spark, os.path.join(data_root(), "sf0.001")))
    assert "EqualTo(order_status,delivered)" in plan
    lines_scan = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema") and "order_item_id" in ln]
    assert lines_scan and "shipping_limit_date" not in lines_scan[0]
    assert all("review_comment_message" not in ln for ln in plan.splitlines() if ln.startswith("ReadSchema"))


def _scans(df) -> str:
    return "\n".join(line for line in _plan(df).splitlines() if line.startswith(("ReadSchema", "PushedFilters")))


def test_date_filters_reach_the_scan(spark):
    root = os.path.join(data_root(), "sf0.001")
    for name in ("monthly_orders", "monthly_revenue_trend", "yoy_revenue_growth"):
        assert "GreaterThanOrEqual(order_purchase_timestamp" in _scans(getattr(reports, name)(spark, root)), name


def test_audits_read_keys_only(spark):
    root = os.path.join(data_root(), "sf0.001")
    assert "review_comment" not in _scans(reports.orphan_rows_audit(spark, root))
    assert "order_status" not in _scans(reports.purchase_hour_weekday_heatmap(spark, root))
