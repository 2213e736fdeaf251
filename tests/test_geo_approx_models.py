"""Robust centroids against a direct per-zip loop; sketch error bounds; model quality."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from marketlens.operators import approx, geo, models
from marketlens.plans.model import Star
from marketlens.sources.raw import read_raw
from tests.conftest import data_root
from tests.rawdata import table


def _km(a_lat, a_lng, b_lat, b_lng):
    p1, p2 = math.radians(a_lat), math.radians(b_lat)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b_lng - a_lng) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, max(0.0, h))))


def _trim_direct(points, radius=50.0, max_rounds=20):
    """The trimming rule written as a plain loop over one zip's points."""
    lat = sum(p[0] for p in points) / len(points)
    lng = sum(p[1] for p in points) / len(points)
    kept = [True] * len(points)
    rounds = 0
    for r in range(1, max_rounds + 1):
        rounds = r
        new = [_km(p[0], p[1], lat, lng) <= radius for p in points]
        n = sum(new)
        if n == 0:
            return len(points), 0, r, None, None
        lat = sum(p[0] for p, k in zip(points, new) if k) / n
        lng = sum(p[1] for p, k in zip(points, new) if k) / n
        if new == kept:
            break
        kept = new
    return len(points), sum(kept), rounds, lat, lng


def test_iterative_trim_matches_direct_loop(spark):
    # Made-up points: a tight cluster with a far outlier, a zip whose mean sits between
    # two clusters, a zip with a single point and exact repeats.
    pts = {
        "10000": [(-23.5, -46.6), (-23.51, -46.61), (-23.49, -46.6), (-23.5, -46.6), (-3.0, -60.0)],
        "20000": [(-22.0, -43.0), (-22.0, -43.0), (-22.3, -43.2), (-22.6, -43.4), (-22.9, -43.6)],
        "30000": [(-10.0, -50.0)],
        "40000": [(-20.0, -40.0), (-25.0, -50.0)],
    }
    rows = [{"geolocation_zip_code_prefix": z, "geolocation_lat": a, "geolocation_lng": b,
             "geolocation_city": "x", "geolocation_state": "SP"} for z, ps in pts.items() for a, b in ps]
    got = {r.zip_code_prefix: r for r in geo.zip_centroid_iterative_trim(table(spark, "geolocation", rows)).collect()}
    for z, ps in pts.items():
        n, k, rounds, lat, lng = _trim_direct(ps)
        r = got[z]
        assert (r.n_points, r.n_kept, r.rounds) == (n, k, rounds), z
        if lat is None:
            assert r.geo_lat is None and r.geo_lng is None
        else:
            assert math.isclose(r.geo_lat, lat, abs_tol=1e-9) and math.isclose(r.geo_lng, lng, abs_tol=1e-9)


def test_iterative_trim_on_recorded_points(spark):
    raw = read_raw(spark, os.path.join(data_root(), "sf0.001"))["geolocation"]
    got = {r.zip_code_prefix: r for r in geo.zip_centroid_iterative_trim(raw).collect()}
    by_zip: dict[str, list] = {}
    for r in raw.collect():
        by_zip.setdefault(r.geolocation_zip_code_prefix, []).append((r.geolocation_lat, r.geolocation_lng))
    assert set(got) == set(by_zip)
    for z, ps in by_zip.items():
        n, k, rounds, lat, lng = _trim_direct(ps)
        assert (got[z].n_points, got[z].n_kept, got[z].rounds) == (n, k, rounds), z


def _star(spark, folder="sf0.01"):
    return Star(read_raw(spark, os.path.join(data_root(), folder)))


def test_distinct_buyer_estimates_within_bound(spark):
    s = _star(spark)
    est = {r.year_month: r.approx_customers for r in approx.approx_distinct_buyers_by_month(s.fact, s.dim_customer).collect()}
    c = s.dim_customer.select("customer_key", "customer_unique_id")
    exact = {
        r.ym: r.n
        for r in s.fact.join(c, "customer_key")
        .groupBy(F.date_format("order_purchase_timestamp", "yyyy-MM").alias("ym"))
        .agg(F.countDistinct("customer_unique_id").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    merged = approx.merged_estimate(approx.monthly_buyer_sketches(s.fact, s.dim_customer)).first()[0]
    total = s.fact.join(c, "customer_key").select("customer_unique_id").distinct().count()
    assert abs(merged - total) <= 0.05 * total


def test_quantile_rank_bounds(spark):
    from marketlens.operators.delivery import delivered_orders_with_state

    s = _star(spark)
    got = {r.customer_state: r for r in approx.approx_delivery_quantiles(s.fact, s.dim_customer).collect()}
    values: dict[str, list[int]] = {}
    for r in delivered_orders_with_state(s.fact, s.dim_customer).collect():
        values.setdefault(r.customer_state, []).append(r.days_to_deliver)
    for state, vs in values.items():
        n = len(vs)
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, got[state].p50), (0.9, got[state].p90)):
            assert v in vs
            assert sum(x < v for x in vs) <= q * n + slack
            assert sum(x <= v for x in vs) >= q * n - slack


def test_top_products_bounds(spark):
    s = _star(spark)
    got = approx.approx_top_products(s.fact, s.dim_product).collect()
    lines = s.fact.where("order_status = 'delivered'").join(s.dim_product.select("product_key", "product_id"),
                                                            "product_key")
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    kth = sorted(exact.values(), reverse=True)[19]
    ids = {r.product_id for r in got}
    assert len(got) == 20 and [r.approx_rank for r in got] == list(range(1, 21))
    assert all(abs(r.approx_items - exact[r.product_id]) <= 0.005 * n for r in got)
    assert all(p in ids for p, c in exact.items() if c > kth + 0.01 * n)
    assert all(exact[p] >= kth - 0.01 * n for p in ids)


def test_delivery_model_beats_both_baselines(spark, scratch):
    s = _star(spark)
    feats = models.order_features(s.fact, s.dim_customer, s.dim_seller, s.dim_product)
    preds, ev = models.delivery_time_model(feats, model_path=os.path.join(scratch, "model"))
    e = ev.first()
    assert e.mae_model <= 0.9 * min(e.mae_promise, e.mae_constant)
    test_orders = feats.where(F.col("purchased_at") >= F.lit("2018-05-01").cast("timestamp_ntz")).count()
    assert preds.count() == test_orders == e.test_orders
    assert os.path.isdir(os.path.join(scratch, "model"))


def test_low_review_classifier_ranks_better_than_chance(spark):
    s = _star(spark)
    feats = models.order_features(s.fact, s.dim_customer, s.dim_seller, s.dim_product)
    _, ev = models.low_review_classifier(feats)
    assert ev.first().auc > 0.7
