"""Ingest, storage, catalog, full build, quarantine and batch merge."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marketlens.plans.build import star_integrity_report, star_schema_build, store_star
from marketlens.plans.model import Star
from marketlens.plans.quarantine import quarantine_raw
from marketlens.plans.upsert import upsert_batch
from marketlens.schemas import RAW_TABLES, STAR_TABLES
from marketlens.sources.raw import ingest_report, read_raw
from marketlens.sources.storage import catalog_register, parquet_overwrite
from tests.conftest import data_root
from tests.rawdata import buyer, raw_tables

HEADERS = {
    "order_reviews": "review_id,order_id,review_score,review_comment_title,review_comment_message,"
                     "review_creation_date,review_answer_timestamp,extra_column",
    "buyers": "customer_state,customer_id,customer_unique_id,customer_zip_code_prefix,customer_city",
}


def test_csv_ingest_by_name_with_bad_values(spark, scratch):
    # Made-up CSV rows: a non-numeric score, a bad date, a quoted line break and a zip
    # with a leading zero, columns in a shuffled order plus one unknown column.
    with open(os.path.join(scratch, "order_reviews.csv"), "w") as fh:
        fh.write(HEADERS["order_reviews"] + "\n")
        fh.write('r1,o1,oops,,"first line\nsecond line",nope,2018-01-02 10:00:00,x\n')
        fh.write("r2,o2,4,,,2018-01-01 00:00:00,2018-01-02 10:00:00,y\n")
    with open(os.path.join(scratch, "buyers.csv"), "w") as fh:
        fh.write(HEADERS["buyers"] + "\n")
        fh.write("SP,c1,u1,01037,sao paulo\n")
    raw = read_raw(spark, scratch, fmt="csv")
    reviews = {r.review_id: r for r in raw["order_reviews"].collect()}
    assert len(reviews) == 2
    assert reviews["r1"].review_score is None and reviews["r1"].review_creation_date is None
    assert reviews["r1"].review_comment_message == "first line\nsecond line"
    b = raw["buyers"].first()
    assert (b.customer_zip_code_prefix, b.customer_state) == ("01037", "SP")
    report = {(r.tbl, r.column_name): (r.rows_read, r.null_values)
              for r in ingest_report({"order_reviews": raw["order_reviews"]}).collect()}
    assert report[("order_reviews", "review_score")] == (2, 1)


def test_overwrite_and_register_are_idempotent(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    raw = read_raw(spark, root)
    first = {r.tbl: r.rows for r in parquet_overwrite(raw, scratch).collect()}
    again = {r.tbl: r.rows for r in parquet_overwrite(raw, scratch).collect()}
    expected = {t: raw[t].count() for t in RAW_TABLES}
    assert first == again == expected
    reg = {r.tbl: (r.rows, r.n_columns) for r in catalog_register(spark, scratch, "test_ns", RAW_TABLES).collect()}
    reg2 = {r.tbl: (r.rows, r.n_columns) for r in catalog_register(spark, scratch, "test_ns", RAW_TABLES).collect()}
    assert reg == reg2 and reg["buyers"][0] == expected["buyers"]
    assert spark.sql("SELECT count(*) FROM test_ns.purchase_orders").first()[0] == expected["purchase_orders"]


def test_full_build_round_trip(spark, scratch):
    root = os.path.join(data_root(), "odd")
    raw = read_raw(spark, root)
    counts = {r.tbl: r.rows for r in star_schema_build(spark, root, scratch).collect()}
    rerun = {r.tbl: r.rows for r in star_schema_build(spark, root, scratch).collect()}
    assert counts == rerun and set(counts) == set(STAR_TABLES)
    memory = Star(raw).tables()
    for t in ("fact_orders", "dim_customer", "dim_payment"):
        stored = spark.read.parquet(os.path.join(scratch, t))
        assert stored.exceptAll(memory[t]).count() == 0 and memory[t].exceptAll(stored).count() == 0
    stored = store_star(spark, raw, scratch)
    report = star_integrity_report(raw, stored).collect()
    assert report and all(r.passed for r in report), [r for r in report if not r.passed]


def test_quarantine_accounts_for_every_row(spark, scratch):
    root = os.path.join(data_root(), "odd")
    raw = read_raw(spark, root)
    counts = quarantine_raw(spark, raw, scratch).collect()
    by_table = {}
    for r in counts:
        by_table[r.tbl] = by_table.get(r.tbl, 0) + r.rows
    for t in RAW_TABLES:
        valid = spark.read.parquet(os.path.join(scratch, "valid", t)).count()
        assert valid + by_table.get(t, 0) == raw[t].count()
    repeats = {r.tbl: r.rows for r in counts if r.rule == "repeated_row"}
    assert repeats["purchase_orders"] == raw["purchase_orders"].count() - raw["purchase_orders"].distinct().count()
    four_digit = raw["buyers"].where(F.length("customer_zip_code_prefix") != 5).count()
    assert {r.tbl: r.rows for r in counts if r.rule == "bad_zip"}.get("buyers", 0) == four_digit


def test_batch_merge_equals_full_build(spark, scratch):
    root = os.path.join(data_root(), "sf0.001")
    raw = read_raw(spark, root)
    early = F.col("order_id") < F.lit("8")
    order_tables = ("purchase_orders", "order_lines", "order_payments", "order_reviews")
    b1 = {t: (df.where(early) if t in order_tables else df) for t, df in raw.items()}
    b2 = {t: (df.where(~early) if t in order_tables else df.where(F.lit(False)) if t == "geolocation" else df)
          for t, df in raw.items()}
    upsert_batch(spark, scratch, b1, 1, first=True).collect()
    upsert_batch(spark, scratch, b2, 2).collect()
    merged = {r.tbl: r.rows for r in upsert_batch(spark, scratch, b2, 2).collect()}
    full = Star(raw).tables()
    assert merged == {t: full[t].count() for t in STAR_TABLES}
    from marketlens.plans.upsert import current_star_root

    fact = spark.read.parquet(os.path.join(current_star_root(spark, scratch), "fact_orders"))
    assert fact.exceptAll(full["fact_orders"]).count() == 0


def test_batch_adding_missing_dimension_rows_resolves_old_lines(spark, scratch):
    from tests.rawdata import buyer, line, order, raw_tables

    # Made-up batches: the first has an order whose buyer and product are unknown; the
    # second brings only the buyer and the product.
    b1 = raw_tables(spark, purchase_orders=[order("o1", customer_id="c1"), order("o2", customer_id="c2")],
                    order_lines=[line("o1", product_id="p9"), line("o2", product_id="p1")],
                    buyers=[buyer("c2", "u2")], products=[{"product_id": "p1"}])
    b2 = raw_tables(spark, buyers=[buyer("c1", "u1")], products=[{"product_id": "p9"}])
    from marketlens.plans.upsert import current_star_root

    upsert_batch(spark, scratch, b1, 1, first=True).collect()
    star_path = os.path.join(current_star_root(spark, scratch), "fact_orders")
    before = {r.order_id: r for r in spark.read.parquet(star_path).collect()}
    assert before["o1"].customer_key is None and before["o1"].product_key is None
    upsert_batch(spark, scratch, b2, 2).collect()
    star_path = os.path.join(current_star_root(spark, scratch), "fact_orders")
    after = {r.order_id: r for r in spark.read.parquet(star_path).collect()}
    all_rows = {t: b1[t].unionByName(b2[t]) for t in b1}
    full = {r.order_id: r for r in Star(all_rows).fact.collect()}
    assert after == full and after["o1"].customer_key is not None and after["o1"].product_key is not None


def test_reports_over_the_stored_star(spark, scratch):
    from marketlens.operators import customers, revenue, sellers
    from marketlens.plans.model import StoredStar

    root = os.path.join(data_root(), "sf0.001")
    star_schema_build(spark, root, scratch).collect()
    memory, stored = Star(read_raw(spark, root)), StoredStar(spark, scratch)
    for report in (
        lambda s: revenue.yearly_orders_revenue(s.fact, s.dim_date),
        lambda s: sellers.top_sellers(s.fact, s.dim_seller),
        lambda s: customers.customer_segments(s.fact, s.dim_customer),
    ):
        assert report(stored).collect() == report(memory).collect()


def test_interrupted_merge_leaves_last_version(spark, scratch):
    from marketlens.plans.upsert import current_star_root, current_version, upsert_batch
    from tests.rawdata import line, order, raw_tables

    # Made-up batches; a half-written next version stands in for a run that stopped.
    b1 = raw_tables(spark, purchase_orders=[order("o1")], order_lines=[line("o1")])
    b2 = raw_tables(spark, purchase_orders=[order("o2")], order_lines=[line("o2"), line("o2", 2)])
    upsert_batch(spark, scratch, b1, 1, first=True).collect()
    b2["purchase_orders"].write.parquet(os.path.join(scratch, "v2", "raw", "purchase_orders"))
    assert current_version(spark, scratch) == 1
    assert spark.read.parquet(os.path.join(current_star_root(spark, scratch), "fact_orders")).count() == 1
    counts = {r.tbl: r.rows for r in upsert_batch(spark, scratch, b2, 2).collect()}
    assert current_version(spark, scratch) == 2 and counts["fact_orders"] == 3


def test_duplicate_dimension_keys_stop_the_build(spark):
    import pytest

    from marketlens.plans.build import KeyCheckError, check_unique_keys

    # Made-up dimension with one customer id twice.
    dim = spark.createDataFrame([("c1", 1), ("c1", 1), ("c2", 2)], "customer_id string, customer_key long")
    with pytest.raises(KeyCheckError, match="dim_customer.customer_id"):
        check_unique_keys({"dim_customer": dim})


def test_natural_keys_are_not_counted_while_surrogate_keys_are_unique(spark):
    from marketlens.plans.build import check_unique_keys

    check_unique_keys({"dim_customer": spark.createDataFrame([(1,), (2,)], "customer_key long")})


def test_zip_with_a_line_break_is_quarantined(spark, scratch):
    raw = raw_tables(spark, buyers=[buyer("c1", "p", "01000\n"), buyer("c2", "p", "01000")])
    assert [tuple(r) for r in quarantine_raw(spark, raw, scratch).collect()] == [("buyers", "bad_zip", 1)]
