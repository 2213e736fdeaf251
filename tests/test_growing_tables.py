"""Tables that grow during a session, or lie in folders of several unlike files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.plans import reports
from marketlens.plans.upsert import current_star_root, upsert_batch
from marketlens.schemas import RAW_TABLES, STAR_TABLES
from marketlens.sources.raw import read_raw, read_table
from tests.conftest import data_root
from tests.rawdata import buyer, line, order, raw_tables, review


@pytest.fixture()
def folder_tables(spark, scratch):
    """The small tables, each stored as a folder of three files."""
    raw = read_raw(spark, os.path.join(data_root(), "odd"))
    for name in RAW_TABLES:
        raw[name].repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reports_see_files_added_in_the_session(spark, folder_tables):
    count = lambda: sum(r.total_orders for r in reports.order_status_share(spark, folder_tables).collect())
    before = count()
    for name in ("purchase_orders", "order_lines"):
        df = read_raw(spark, os.path.join(data_root(), "odd"))[name]
        df.withColumn("order_id", F.concat(F.lit("new-"), "order_id")).write.mode("append").parquet(f"{folder_tables}/{name}.parquet")
    assert count() == 2 * before


@pytest.mark.parametrize("name", ["streaming_order_ingest", "streaming_daily_order_counts",
                                  "streaming_seller_running_totals", "streaming_review_score_updates"])
def test_streams_read_folders_and_single_files_alike(spark, folder_tables, name):
    report = getattr(reports, name)
    assert rows(report(spark, folder_tables)) == rows(report(spark, os.path.join(data_root(), "odd"))) != []


def test_stream_of_an_empty_table_is_empty_and_typed(spark, scratch):
    for name, df in raw_tables(spark).items():
        df.write.parquet(f"{scratch}/{name}.parquet")
    assert reports.streaming_order_ingest(spark, scratch).count() == 0
    assert reports.streaming_seller_running_totals(spark, scratch).count() == 0


def test_numbers_keep_their_value(spark, scratch):
    values = [3.0, 2.5, 1e12, None]
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "order_id string, order_item_id double")
    df.write.parquet(f"{scratch}/lines")
    got = {r.order_id: r.order_item_id for r in read_table(spark, f"{scratch}/lines", "order_lines").collect()}
    assert got == {"0": 3, "1": None, "2": None, "3": None}


def test_files_with_other_columns_bind_by_name(spark, scratch):
    spark.createDataFrame([("a", "x")], "seller_id string, seller_city string").write.parquet(f"{scratch}/s")
    spark.createDataFrame([("SP", "b")], "seller_state string, seller_id string").write.mode("append").parquet(f"{scratch}/s")
    got = {r.seller_id: (r.seller_city, r.seller_state) for r in read_table(spark, f"{scratch}/s", "sellers").collect()}
    assert got == {"a": ("x", None), "b": (None, "SP")}


def test_csv_files_bind_by_their_own_header(spark, scratch):
    os.mkdir(f"{scratch}/s c")
    for name, text in {"a b.csv": 'seller_id,seller_city\n1,"the ""old"" town"\n', "c.csv": "seller_city,seller_id\ncity,2\n"}.items():
        with open(f"{scratch}/s c/{name}", "w") as out:
            out.write(text)
    got = {r.seller_id: r.seller_city for r in read_table(spark, f"{scratch}/s c", "sellers", "csv").collect()}
    assert got == {"1": 'the "old" town', "2": "city"}


def test_a_rewritten_table_shows_its_new_columns(spark, scratch):
    path = f"{scratch}/sellers"
    spark.createDataFrame([("a",)], "seller_id string").write.parquet(path)
    assert read_table(spark, path, "sellers").first().seller_city is None
    spark.createDataFrame([("a", "x")], "seller_id string, seller_city string").write.mode("overwrite").parquet(path)
    assert read_table(spark, path, "sellers").first().seller_city == "x"


def test_replaying_an_older_batch_changes_nothing(spark, scratch):
    one = raw_tables(spark, purchase_orders=[order("o1"), order("o2")], buyers=[buyer("c-o1", "p"), buyer("c-o2", "q")],
                     order_lines=[line("o1", 1), line("o1", 2), line("o2")], order_reviews=[review("o1", 1)])
    two = raw_tables(spark, purchase_orders=[order("o1", status="canceled")],
                     order_lines=[line("o1", 1, price="99.00")], order_reviews=[review("o2", 5)])
    store = f"{scratch}/store"
    star = lambda: {t: rows(spark.read.parquet(f"{current_star_root(spark, store)}/{t}")) for t in STAR_TABLES}
    upsert_batch(spark, store, one, 1, first=True)
    upsert_batch(spark, store, two, 2)
    after = star()
    assert len(after["fact_orders"]) == 2
    upsert_batch(spark, store, one, 1)
    assert star() == after
    with pytest.raises(FileExistsError):
        upsert_batch(spark, store, one, 3, first=True)


def test_a_corrected_batch_takes_its_dropped_rows_away(spark, scratch):
    def batch(ids, products):
        return raw_tables(spark, purchase_orders=[order(i) for i in ids], order_lines=[line(i, product_id=p) for i in ids for p in ("p1",)],
                          buyers=[buyer(f"c-{i}", i) for i in ids], products=[{"product_id": p} for p in products])

    upsert_batch(spark, scratch, batch(["a"], []), 1, first=True)
    fact = lambda: {(r.order_id, r.product_key is None) for r in spark.read.parquet(f"{current_star_root(spark, scratch)}/fact_orders").collect()}
    upsert_batch(spark, scratch, batch(["x", "y"], ["p1"]), 2)
    assert fact() == {("a", False), ("x", False), ("y", False)}
    upsert_batch(spark, scratch, batch(["y"], []), 2)
    assert fact() == {("a", True), ("y", True)}


def test_files_that_disagree_on_a_type(spark, scratch):
    for i, (kind, score) in enumerate([("int", "5"), ("string", "4"), ("string", "bad"), ("bigint", "3")]):
        rows = spark.createDataFrame([(f"o{i}", score)], "order_id string, review_score string")
        rows.withColumn("review_score", F.col("review_score").cast(kind)).coalesce(1).write.mode("append").parquet(f"{scratch}/reviews")
    got = {r.order_id: r.review_score for r in read_table(spark, f"{scratch}/reviews", "order_reviews").collect()}
    assert got == {"o0": 5, "o1": 4, "o2": None, "o3": 3}
