"""All analyses from raw files to stored answers, against each report planned over the raw tables."""

from __future__ import annotations

import os

from marketlens.plans import reports
from marketlens.plans.stored_reports import ANALYSES, as_measures, stored_star_reports
from marketlens.schemas import RAW_TABLES
from marketlens.sources.raw import read_raw
from tests.compare import rows_of
from tests.conftest import data_root


def _rows(df):
    return rows_of(tuple(r) for r in df.collect())


def test_typed_and_text_files_give_the_direct_answers(spark, scratch):
    root = os.path.join(data_root(), "odd")
    expected = sorted(
        (row for name, keys in ANALYSES.items() for row in _rows(as_measures(name, getattr(reports, name)(spark, root), keys))), key=repr
    )
    got = stored_star_reports(spark, root, f"{scratch}/typed", "analyses_test")
    assert sorted(_rows(got), key=repr) == expected
    assert got.columns == ["report", "row_key", "measure", "value"]

    files = {}
    for name, df in read_raw(spark, root).items():
        files[name] = f"{scratch}/export_{name}.txt"
        df.write.option("header", True).option("escape", '"').csv(files[name])
    assert set(files) == set(RAW_TABLES)
    again = stored_star_reports(spark, "unused", f"{scratch}/text", "analyses_test", fmt="csv", paths=files)
    assert sorted(_rows(again), key=repr) == expected


def test_a_new_build_shows_in_the_same_session(spark, scratch):
    counts = []
    for size in ("odd", "sf0.001"):
        rows = stored_star_reports(spark, os.path.join(data_root(), size), f"{scratch}/out", "analyses_again")
        counts.append(rows.where("report = 'table_row_counts' and row_key = 'fact_orders'").first().value)
        assert counts[-1] == reports.fact_orders(spark, os.path.join(data_root(), size)).count()
    assert counts[0] != counts[1]
