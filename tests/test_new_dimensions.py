"""Zip dimension, segment migration and review words, each against a direct computation."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.operators.customers import customer_segments
from marketlens.operators.migration import customer_segment_migration
from marketlens.operators.review_words import review_word_contrast
from marketlens.operators.zips import clean_city_name, dim_zip
from marketlens.plans.model import Star
from marketlens.sources.raw import read_raw
from tests.conftest import data_root
from tests.rawdata import buyer, line, order, raw_tables, review


def test_clean_city_names():
    cases = {"São  Paulo ": "sao paulo", "sÃ£o paulo": "sao paulo", "  ": "", "": "", "Zürich\t": "zurich\t", "Łódź": "łodz", "Ã": "a",
             "東京": "東京", "d'Oeste": "d'oeste"}
    assert {name: clean_city_name(name) for name in cases} == cases


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_zip_dimension_matches_a_direct_vote(spark, size):
    raw = read_raw(spark, os.path.join(data_root(), size))
    votes, n, points = defaultdict(Counter), defaultdict(Counter), defaultdict(list)
    for table, prefix in (("geolocation", "geolocation"), ("buyers", "customer"), ("sellers", "seller")):
        for r in raw[table].collect():
            zip_code = r[f"{prefix}_zip_code_prefix"]
            zip_code = zip_code.zfill(5) if re.fullmatch("[0-9]{1,4}", zip_code) else zip_code
            votes[zip_code][clean_city_name(r[f"{prefix}_city"]), r[f"{prefix}_state"]] += 1
            n[zip_code][table] += 1
            if table == "geolocation":
                points[zip_code].append((r.geolocation_lat, r.geolocation_lng))
    got = {r.zip_code_prefix: r for r in dim_zip(raw["geolocation"], raw["buyers"], raw["sellers"]).collect()}
    assert set(got) == set(votes)
    for zip_code, r in got.items():
        assert (r.city, r.state) == min(votes[zip_code], key=lambda pair: (-votes[zip_code][pair], pair))
        assert (r.n_points, r.n_buyers, r.n_sellers) == tuple(n[zip_code][t] for t in ("geolocation", "buyers", "sellers"))
        for i, mean in enumerate((r.geo_lat, r.geo_lng)):
            values = [p[i] for p in points[zip_code]]
            assert mean == (pytest.approx(sum(values) / len(values)) if values else None)


def test_zip_ties_go_to_the_first_name(spark):
    people = [buyer("a", "a", "123", "Ábc", "SP"), buyer("b", "b", "00123", "abb", "SP"), buyer("c", "c", "00123", "ABB ", "RJ")]
    raw = raw_tables(spark, buyers=people)
    rows = dim_zip(raw["geolocation"], raw["buyers"], raw["sellers"]).collect()
    assert [tuple(r) for r in rows] == [("00123", "abb", "RJ", None, None, 0, 3, 0)]


def _check_migration(fact, customers):
    rows = [tuple(r) for r in customer_segment_migration(fact, customers).collect()]
    months = sorted({r[0] for r in rows})
    bounds = fact.where("order_status = 'delivered'").agg(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).first()
    month = lambda d: d.year * 12 + d.month
    assert [month(m) for m in months] == list(range(month(bounds[0]), month(bounds[1]) + 1))
    before = Counter()
    for end in months:
        now, came_from = Counter(), Counter()
        for _, old, new, people in (r for r in rows if r[0] == end):
            now[new] += people
            came_from[old] += people
        known = fact.where(F.to_date("order_purchase_timestamp") <= F.lit(end))
        assert now == {r.segment: r.total_customers for r in customer_segments(known, customers, as_of=end).collect()}
        came_from.pop(None, None)
        assert came_from == before
        before = now
    assert len(rows) == len({r[:3] for r in rows})


def test_migration_matches_the_segments_of_each_month(spark):
    star = Star(read_raw(spark, os.path.join(data_root(), "odd")))
    fact, customers = star.fact.cache(), star.dim_customer.cache()
    _check_migration(fact, customers)


def test_migration_of_single_people(spark):
    days = {"a": [(2018, 1, 31)], "b": [(2018, 1, 31), (2018, 1, 31)], "c": [(2018, 2, 28), (2019, 3, 1)], "d": [(2018, 11, 1), (2018, 12, 31)]}
    bought = [(f"{who}{i}", who, dt.datetime(*day, 23, 59)) for who, at in days.items() for i, day in enumerate(at)]
    raw = raw_tables(
        spark, purchase_orders=[order(i, bought=at) for i, _, at in bought], order_lines=[line(i) for i, _, _ in bought],
        buyers=[buyer(f"c-{i}", who) for i, who, _ in bought],
    )
    star = Star(raw)
    _check_migration(star.fact.cache(), star.dim_customer.cache())


def _word_contrast(rows):
    seen = {(r["review_id"], r["order_id"]): r for r in rows if r["review_comment_message"] is not None and r["review_score"] != 3}
    totals, counts = Counter(), defaultdict(Counter)
    for r in seen.values():
        low = r["review_score"] <= 2
        totals[low] += 1
        text = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in r["review_comment_message"].lower())
        for word in set(text.split()):
            counts[word][low] += 1
    odds = lambda n, total: (n + 0.5) / (total - n + 0.5)
    return {w: (c[True], c[False], pytest.approx(odds(c[True], totals[True]) / odds(c[False], totals[False]))) for w, c in counts.items()}


def test_review_words_match_a_direct_count(spark):
    # made-up messages: accents as letters and as combining marks, emoji, digits, repeats
    messages = ["Não chegou!! não", "Não‍👍🏽chegou2vezes", "ÓTIMO ótimo 10/10", "", "  ", None, "a\nb\r\na_b", "好き ß", "ótimo"]
    rows = [{**review(f"o{i}", score), "review_comment_message": m} for i, (m, score) in enumerate((m, s) for m in messages for s in (1, 2, 3, 4, 5))]
    rows.append(rows[0])
    raw = raw_tables(spark, order_reviews=rows)
    assert {r[0]: tuple(r)[1:] for r in review_word_contrast(raw["order_reviews"]).collect()} == _word_contrast(rows)
    stored = read_raw(spark, os.path.join(data_root(), "odd"))["order_reviews"]
    known = [r.asDict() for r in stored.collect()]
    assert {r[0]: tuple(r)[1:] for r in review_word_contrast(stored).collect()} == _word_contrast(known)
