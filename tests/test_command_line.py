"""Building from CSV files under other names, then reporting on the stored star alone."""

from __future__ import annotations

import os

import pytest

from marketlens.__main__ import main
from marketlens.plans import reports
from marketlens.plans.model import StoredStar
from marketlens.schemas import RAW_TABLES, STAR_TABLES
from marketlens.sources.raw import read_raw
from marketlens.sources.storage import stored_tables
from tests.conftest import data_root

ANALYSES = ["table_row_counts", "null_key_audit", "order_status_distribution", "delay_bucket_distribution", "review_vs_delivery",
            "delivery_outliers", "yearly_orders_revenue", "monthly_orders", "yoy_revenue_growth", "top_sellers",
            "low_satisfaction_sellers", "delivered_date_range", "customer_segments", "acquisition_curve"]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("star"))
    raw = read_raw(spark, os.path.join(data_root(), "odd"))
    paths = []
    for name in RAW_TABLES:
        raw[name].write.option("header", True).option("escape", '"').csv(f"{folder}/in/export_{name}.csv")
        paths += ["--path", f"{name}={folder}/in/export_{name}.csv"]
    main(["build", "unused", f"{folder}/out", "--csv", *paths])
    return f"{folder}/out"


def test_tables_are_found_by_their_files(spark, built):
    assert stored_tables(spark, built) == sorted(STAR_TABLES)


@pytest.mark.parametrize("name", ANALYSES)
def test_stored_star_gives_the_same_report(spark, built, name):
    report = getattr(reports, name)
    raw = report(spark, os.path.join(data_root(), "odd"))
    assert list(map(tuple, report(spark, StoredStar(spark, built)).collect())) == list(map(tuple, raw.collect()))


def test_report_command(built, capsys):
    main(["report", "yearly_orders_revenue", built, "--stored"])
    assert "total_revenue" in capsys.readouterr().out
