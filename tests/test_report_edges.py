"""Reports on small hand-built inputs at their boundaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.operators import customers, delivery, revenue, sellers
from marketlens.plans.model import Star
from tests.rawdata import T0, buyer, line, order, raw_tables, review


def _delivered_with_delays(spark, delays):
    orders, lines = [], []
    for i, d in enumerate(delays):
        est = dt.datetime(2018, 2, 1)
        got = None if d is None else est + dt.timedelta(days=d)
        orders.append(order(f"o{i}", bought=dt.datetime(2018, 1, 1), delivered=got, estimated=est))
        lines.append(line(f"o{i}"))
    return Star(raw_tables(spark, purchase_orders=orders, order_lines=lines))


def test_delay_buckets(spark):
    s = _delivered_with_delays(spark, [-1, 0, 1, 7, 8, 14, 15, None])
    rows = {r.delay_bucket: (r.total, r.pct) for r in delivery.delay_bucket_distribution(s.fact).collect()}
    assert rows == {
        "On time or early": (2, 25.0),
        "1-7 days late": (2, 25.0),
        "8-14 days late": (2, 25.0),
        "14+ days late": (1, 12.5),
        None: (1, 12.5),
    }


def test_outlier_edges(spark):
    s = _delivered_with_delays(spark, [30, 31, -60, -61])
    r = delivery.delivery_outliers(s.fact).first()
    assert (r.total, r.over_30_days_late, r.over_60_days_early) == (4, 1, 1)
    bought = dt.datetime(2018, 1, 1)
    orders = [order("a", bought=bought, delivered=bought + dt.timedelta(days=60)),
              order("b", bought=bought, delivered=bought + dt.timedelta(days=61))]
    s2 = Star(raw_tables(spark, purchase_orders=orders, order_lines=[line("a"), line("b")]))
    assert delivery.delivery_outliers(s2.fact).first().delivery_over_60_days == 1


def test_growth_uses_all_statuses_and_months(spark):
    orders = [
        order("b1", bought=dt.datetime(2017, 3, 1)),
        order("c1", bought=dt.datetime(2018, 3, 1)),
        order("c2", status="canceled", bought=dt.datetime(2018, 4, 1)),
        order("c3", bought=dt.datetime(2018, 9, 1)),
    ]
    lines = [line("b1", price="99.00"), line("c1", price="149.00"), line("c2", price="49.00"),
             line("c3", price="998.00")]
    s = Star(raw_tables(spark, purchase_orders=orders, order_lines=lines))
    r = revenue.yoy_revenue_growth(s.fact, s.dim_date).first()
    assert (float(r.rev_base), float(r.rev_current), r.yoy_growth_pct) == (100.0, 200.0, 100.0)
    missing = revenue.yoy_revenue_growth(s.fact, s.dim_date, base=2016).first()
    assert missing.rev_base is None and missing.yoy_growth_pct is None


def test_lines_weigh_in_seller_means(spark):
    orders = [order("big"), order("small")]
    lines = [line("big", 1), line("big", 2), line("big", 3), line("small")]
    raw = raw_tables(spark, purchase_orders=orders, order_lines=lines,
                     order_reviews=[review("big", 5), review("small", 1)],
                     sellers=[{"seller_id": "s1", "seller_zip_code_prefix": "01000", "seller_city": "c",
                               "seller_state": "SP"}])
    s = Star(raw)
    r = sellers.top_sellers(s.fact, s.dim_seller).first()
    assert (r.total_orders, r.avg_review_score) == (2, 4.0)


def test_seller_bar_ties_and_unreviewed(spark):
    seller_rows, orders, lines, reviews = [], [], [], []
    plan = {"s49": (49, 3), "s50a": (50, 2), "s50b": (50, 2), "s50c": (50, None)}
    for sid, (n, score) in plan.items():
        seller_rows.append({"seller_id": sid, "seller_zip_code_prefix": "01000", "seller_city": "c",
                            "seller_state": "SP"})
        for i in range(n):
            oid = f"{sid}-{i}"
            orders.append(order(oid))
            lines.append(line(oid, seller_id=sid))
            if score is not None:
                reviews.append(review(oid, score))
    s = Star(raw_tables(spark, purchase_orders=orders, order_lines=lines, order_reviews=reviews, sellers=seller_rows))
    got = [r.seller_id for r in sellers.low_satisfaction_sellers(s.fact, s.dim_seller).collect()]
    assert got == ["s50a", "s50b", "s50c"]


def _people_star(spark, purchases):
    orders, lines, buyers = [], [], []
    for i, (person, day) in enumerate(purchases):
        oid = f"o{i}"
        orders.append(order(oid, customer_id=f"c{i}", bought=dt.datetime.combine(day, dt.time(12))))
        lines.append(line(oid))
        buyers.append(buyer(f"c{i}", person))
    return Star(raw_tables(spark, purchase_orders=orders, order_lines=lines, buyers=buyers))


def test_one_order_segments(spark):
    d = dt.date
    s = _people_star(spark, [("a", d(2018, 5, 31)), ("b", d(2018, 5, 30)), ("c", d(2017, 8, 29)),
                             ("d", d(2017, 8, 28)), ("anchor", d(2018, 8, 29))])
    rows = {r.segment: r.total_customers for r in customers.customer_segments(s.fact, s.dim_customer).collect()}
    assert rows == {"New": 2, "Dormant": 2, "Churned": 1}


def test_two_order_segments(spark):
    d = dt.date
    s = _people_star(spark, [("x", d(2017, 1, 5)), ("x", d(2018, 2, 28)), ("y", d(2017, 1, 5)),
                             ("y", d(2018, 2, 27)), ("anchor", d(2018, 8, 29))])
    five = {r.segment: r.total_customers for r in customers.customer_segments(s.fact, s.dim_customer).collect()}
    four = {r.segment: r.total_customers
            for r in customers.customer_segments_dashboard(s.fact, s.dim_customer).collect()}
    assert five == {"Returning": 1, "Churned (was Returning)": 1, "New": 1}
    assert four == {"Returning": 2, "New": 1}


def test_acquisition_cutoff_after_minimum(spark):
    d = dt.date
    s = _people_star(spark, [("early", d(2016, 12, 3)), ("early", d(2017, 3, 3)), ("new", d(2017, 3, 9))])
    rows = [(r.first_purchase_month, r.new_customers)
            for r in customers.acquisition_curve(s.fact, s.dim_customer).collect()]
    assert rows == [("2017-03", 1)]


def test_gaps_between_orders(spark):
    d = dt.date
    s = _people_star(spark, [("p", d(2018, 1, 1)), ("p", d(2018, 1, 1)), ("p", d(2018, 1, 11)),
                             ("q", d(2018, 1, 1)), ("q", d(2018, 1, 4)), ("q", d(2018, 1, 10)),
                             ("solo", d(2018, 1, 1))])
    rows = {r.customer_unique_id: (r.n_orders, r.min_gap_days, r.max_gap_days, r.avg_gap_days)
            for r in customers.time_between_orders(s.fact, s.dim_customer).collect()}
    assert rows == {"p": (3, 0, 10, 5.0), "q": (3, 3, 6, 4.5)}


def test_location_history_runs(spark):
    from tests.rawdata import table

    orders = [order(f"o{i}", customer_id=f"c{i}", bought=T0 + dt.timedelta(days=i)) for i in range(4)]
    buyers = [buyer("c0", "p", "01000"), buyer("c1", "p", "02000"), buyer("c2", "p", "02000"),
              buyer("c3", "p", "01000")]
    hist = customers.person_location_scd2(table(spark, "purchase_orders", orders),
                                          table(spark, "buyers", buyers)).collect()
    assert [(r.customer_zip_code_prefix, r.n_orders, r.is_current) for r in hist] == [
        ("01000", 1, False), ("02000", 2, False), ("01000", 1, True)]
    assert hist[0].valid_to == hist[1].valid_from and hist[2].valid_to is None


def test_exact_percentiles_nearest_rank(spark):
    vals = spark.createDataFrame([("a", v) for v in range(1, 11)] + [("b", 7)], "g string, v int")
    r = {x.g: x for x in delivery.exact_percentiles(vals, "g", "v", (50, 90, 95)).collect()}
    assert (r["a"].p50, r["a"].p90, r["a"].p95, r["a"].orders) == (5, 9, 10, 10)
    assert (r["b"].p50, r["b"].p95) == (7, 7)


def test_rolling_window_covers_dates_not_rows(spark):
    orders = [order("a", bought=dt.datetime(2018, 1, 1)), order("b", bought=dt.datetime(2018, 1, 7)),
              order("c", bought=dt.datetime(2018, 1, 8))]
    s = Star(raw_tables(spark, purchase_orders=orders, order_lines=[line("a"), line("b"), line("c")]))
    r = {x.date: x.orders_7d for x in revenue.daily_orders_rolling(s.fact, s.dim_date).collect()}
    assert r == {dt.date(2018, 1, 1): 1, dt.date(2018, 1, 7): 2, dt.date(2018, 1, 8): 2}


def test_month_over_month_skips_gaps(spark):
    orders = [order("a", bought=dt.datetime(2018, 1, 5)), order("b", bought=dt.datetime(2018, 3, 5))]
    s = Star(raw_tables(spark, purchase_orders=orders, order_lines=[line("a"), line("b")]))
    rows = revenue.monthly_revenue_mom_growth(s.fact, s.dim_date).where(F.col("year_month") == "2018-03").first()
    assert rows.prev_revenue is None and rows.mom_growth_pct is None


def test_location_history_extends_by_closing_or_appending(spark):
    from tests.rawdata import table

    # Made-up moves: p moves and comes back, q stays, r is new in the second part and
    # s gets a late order placed before its recorded ones.
    plan = [("p", "01000"), ("p", "02000"), ("q", "03000"), ("s", "05000"), ("p", "02000"), ("p", "01000"),
            ("q", "03000"), ("r", "04000"), ("s", "06000")]
    orders, buyers_rows = [], []
    for i, (person, zip_code) in enumerate(plan):
        when = T0 + dt.timedelta(days=i)
        if person == "s" and i == 8:
            when = T0 - dt.timedelta(days=5)
        orders.append(order(f"o{i}", customer_id=f"c{i}", bought=when))
        buyers_rows.append(buyer(f"c{i}", person, zip_code))
    o = table(spark, "purchase_orders", orders)
    b = table(spark, "buyers", buyers_rows)
    located = customers.located_orders(o, b)
    cut = F.col("order_id").isin("o0", "o1", "o2", "o3")
    before = customers.location_history(located.where(cut))
    after = customers.extend_location_history(before, located.where(~cut), located)
    full = customers.location_history(located)

    def key(r):
        return (r.customer_unique_id, r.valid_from)

    assert sorted(map(tuple, after.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)
    kept = {key(r): r for r in after.collect()}
    for r in before.where("customer_unique_id = 'p' AND NOT is_current").collect():
        assert kept[key(r)] == r


def test_location_runs_within_and_across_days(spark):
    from tests.rawdata import table

    # Made-up orders of one person: three on one day (moving away and back), then the
    # last location continues on the next two days.
    plan = [(0, 1, "01000"), (0, 2, "02000"), (0, 3, "01000"), (1, 1, "01000"), (2, 5, "01000"), (2, 6, "03000")]
    orders = [order(f"o{i}", customer_id=f"c{i}", bought=T0 + dt.timedelta(days=d, hours=h))
              for i, (d, h, _) in enumerate(plan)]
    buyers_rows = [buyer(f"c{i}", "p", z) for i, (_, _, z) in enumerate(plan)]
    hist = customers.person_location_scd2(table(spark, "purchase_orders", orders),
                                          table(spark, "buyers", buyers_rows)).collect()
    assert [(r.customer_zip_code_prefix, r.n_orders) for r in hist] == [
        ("01000", 1), ("02000", 1), ("01000", 3), ("03000", 1)]
    assert hist[2].valid_from == T0 + dt.timedelta(hours=3) and hist[2].valid_to == T0 + dt.timedelta(days=2, hours=6)
