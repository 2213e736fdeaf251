"""Reference SQL (DuckDB dialect) stating what the reports return.

Each constant is a complete query over the nine raw tables registered as views under
their own names (purchase_orders, order_lines, ...). They share STAR, a chain of common
table expressions that defines the star tables the way the Spark builders do. The test
suite runs them in DuckDB and compares the results with the Spark reports.

Rounding half away from zero is done on integers (`_rr`), as the Spark side does, so
both engines give the same doubles.
"""

from __future__ import annotations

from marketlens.schemas import ORDER_STATUSES as _STATUSES
from marketlens.schemas import RAW_SCHEMAS as _RAW


def _key(col: str) -> str:
    """The surrogate key: the first 64 bits of the MD5 digest of the text, as a signed number."""
    high, low = (f"('0x' || substr(md5({col}), {at}, 8))::BIGINT" for at in (1, 9))
    return f"(CASE WHEN {high} >= 2147483648 THEN {high} - 4294967296 ELSE {high} END * 4294967296 + {low})"


def _rr(num: str, den: str, times: int = 1, ns: int = 0, ds: int = 0, places: int = 2) -> str:
    """times * num / den rounded half away from zero to `places`, as DOUBLE."""
    a = f"((({num}) * {10 ** ns})::HUGEINT * {times * 10 ** (ds + places)})"
    b = f"((({den}) * {10 ** ds})::HUGEINT * {10 ** ns})"
    sign = f"(CASE WHEN ({a} < 0) <> ({b} < 0) THEN -1 ELSE 1 END)"
    whole = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE ({sign} * {whole})::DOUBLE / {10 ** places} END)"
    )


def _mean(col: str) -> str:
    return _rr(f"sum({col})", f"count({col})")


def _money_mean(col: str) -> str:
    return _rr(f"sum({col})", f"count({col})", ns=2)


def _score_mean(col: str = "review_score") -> str:
    return _rr(f"sum(({col})::DECIMAL(20,10))", f"count({col})", ns=10)


def _pct(part: str, whole: str) -> str:
    return _rr(part, whole, times=100)


def _money(col: str) -> str:
    return f"round({col}, 2)::DOUBLE"


def _date_key(d: str) -> str:
    return f"(year({d}) * 10000 + month({d}) * 100 + day({d}))::INTEGER"


STAR = f"""
WITH
src_orders AS (
    SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM purchase_orders
),
src_lines AS (
    SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value
    FROM order_lines
),
order_review_score AS (
    SELECT order_id, avg(review_score) AS review_score, count(*)::BIGINT AS n_reviews
    FROM order_reviews GROUP BY order_id
),
dim_payment AS (
    SELECT order_id,
           (list(payment_type ORDER BY payment_sequential, payment_type))[1] AS payment_type,
           sum(payment_installments)::INTEGER AS payment_installments,
           sum(payment_value)::DECIMAL(18,2) AS payment_value,
           max(payment_sequential)::INTEGER AS payment_sequential,
           {_key('order_id')} AS payment_key
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id
),
zip_centroids AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, avg(geolocation_lat) AS geo_lat,
           avg(geolocation_lng) AS geo_lng, count(*)::BIGINT AS n_points
    FROM geolocation GROUP BY geolocation_zip_code_prefix
),
dim_customer AS (
    SELECT {_key('b.customer_id')} AS customer_key, b.customer_id, b.customer_unique_id, b.customer_city,
           b.customer_state, b.customer_zip_code_prefix, c.geo_lat, c.geo_lng
    FROM buyers b LEFT JOIN zip_centroids c ON b.customer_zip_code_prefix = c.zip_code_prefix
),
category_names AS (
    SELECT product_category_name, min(product_category_name_english) AS category_name_en
    FROM category_translation GROUP BY product_category_name
),
dim_product AS (
    SELECT {_key('p.product_id')} AS product_key, p.product_id, p.product_category_name AS category_name_pt,
           n.category_name_en, p.product_weight_g, p.product_photos_qty, p.product_name_lenght
    FROM products p LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
),
dim_seller AS (
    SELECT {_key('s.seller_id')} AS seller_key, s.seller_id, s.seller_city, s.seller_state,
           s.seller_zip_code_prefix, c.geo_lat, c.geo_lng
    FROM sellers s LEFT JOIN zip_centroids c ON s.seller_zip_code_prefix = c.zip_code_prefix
),
dim_date AS (
    SELECT d AS date, {_date_key('d')} AS date_key, year(d)::INTEGER AS year, month(d)::INTEGER AS month,
           quarter(d)::INTEGER AS quarter, weekofyear(d)::INTEGER AS week, strftime(d, '%B') AS month_name,
           strftime(d, '%Y-%m') AS year_month, isodow(d) IN (6, 7) AS is_weekend
    FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM purchase_orders
          WHERE order_purchase_timestamp IS NOT NULL)
),
buyer_ids AS (SELECT DISTINCT customer_id FROM buyers WHERE customer_id IS NOT NULL),
product_ids AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
seller_ids AS (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL),
fact_orders AS (
    SELECT l.order_id, l.order_item_id,
           {_key('bi.customer_id')} AS customer_key,
           {_key('pi.product_id')} AS product_key,
           {_key('si.seller_id')} AS seller_key,
           p.payment_key,
           {_date_key('o.pd')} AS date_key,
           o.order_status, l.price, l.freight_value,
           (l.price + l.freight_value)::DECIMAL(18,2) AS total_value,
           date_diff('day', o.pd, CAST(o.order_delivered_customer_date AS DATE))::INTEGER AS days_to_deliver,
           date_diff('day', CAST(o.order_estimated_delivery_date AS DATE),
                     CAST(o.order_delivered_customer_date AS DATE))::INTEGER AS delay_days,
           r.review_score,
           o.order_purchase_timestamp, o.order_delivered_customer_date, o.order_estimated_delivery_date
    FROM src_lines l
    JOIN (SELECT *, CAST(order_purchase_timestamp AS DATE) AS pd FROM src_orders) o ON l.order_id = o.order_id
    LEFT JOIN buyer_ids bi ON o.customer_id = bi.customer_id
    LEFT JOIN product_ids pi ON l.product_id = pi.product_id
    LEFT JOIN seller_ids si ON l.seller_id = si.seller_id
    LEFT JOIN dim_payment p ON l.order_id = p.order_id
    LEFT JOIN order_review_score r ON l.order_id = r.order_id
),
delivered AS (SELECT * FROM fact_orders WHERE order_status = 'delivered')
"""

# Star tables ---------------------------------------------------------------------

DIM_DATE_SQL = STAR + "SELECT * FROM dim_date ORDER BY date"
ZIP_CENTROIDS_SQL = STAR + "SELECT * FROM zip_centroids ORDER BY zip_code_prefix"
DIM_CUSTOMER_SQL = STAR + "SELECT * FROM dim_customer ORDER BY customer_id"
DIM_PRODUCT_SQL = STAR + "SELECT * FROM dim_product ORDER BY product_id"
DIM_SELLER_SQL = STAR + "SELECT * FROM dim_seller ORDER BY seller_id"
DIM_PAYMENT_SQL = STAR + "SELECT * FROM dim_payment ORDER BY order_id"
ORDER_REVIEW_SCORE_SQL = STAR + "SELECT * FROM order_review_score ORDER BY order_id"
FACT_ORDERS_SQL = STAR + "SELECT * FROM fact_orders ORDER BY order_id, order_item_id"

SURROGATE_KEYS_SQL = f"""
SELECT 'customer' AS entity, customer_id AS natural_key, {_key('customer_id')} AS surrogate_key
FROM (SELECT DISTINCT customer_id FROM buyers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'product', product_id, {_key('product_id')}
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL
SELECT 'seller', seller_id, {_key('seller_id')}
FROM (SELECT DISTINCT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL
SELECT 'payment', order_id, {_key('order_id')}
FROM (SELECT DISTINCT order_id FROM order_payments WHERE order_id IS NOT NULL)
"""

# Validation and quality -----------------------------------------------------------

TABLE_ROW_COUNTS_SQL = STAR + """
SELECT 'fact_orders' AS tbl, count(*)::BIGINT AS rows FROM fact_orders
UNION ALL SELECT 'dim_customer', count(*)::BIGINT FROM dim_customer
UNION ALL SELECT 'dim_product', count(*)::BIGINT FROM dim_product
UNION ALL SELECT 'dim_seller', count(*)::BIGINT FROM dim_seller
UNION ALL SELECT 'dim_date', count(*)::BIGINT FROM dim_date
UNION ALL SELECT 'dim_payment', count(*)::BIGINT FROM dim_payment
UNION ALL SELECT 'dim_geography', count(*)::BIGINT FROM geolocation
"""

NULL_KEY_AUDIT_SQL = STAR + """
SELECT count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE customer_key IS NULL)::BIGINT AS null_customer_key,
       count(*) FILTER (WHERE product_key IS NULL)::BIGINT AS null_product_key,
       count(*) FILTER (WHERE seller_key IS NULL)::BIGINT AS null_seller_key,
       count(*) FILTER (WHERE payment_key IS NULL)::BIGINT AS null_payment_key,
       count(*) FILTER (WHERE date_key IS NULL)::BIGINT AS null_date_key
FROM fact_orders
"""

ORDER_STATUS_DISTRIBUTION_SQL = STAR + """
SELECT order_status, count(*)::BIGINT AS total FROM fact_orders
GROUP BY order_status ORDER BY total DESC, order_status
"""

DELIVERED_DATE_RANGE_SQL = STAR + """
SELECT max(d.date) AS max_date, min(d.date) AS min_date
FROM delivered f JOIN dim_date d ON f.date_key = d.date_key
"""

ORDER_STATUS_SHARE_SQL = STAR + f"""
SELECT order_status, total_orders, {_pct('total_orders', 'sum(total_orders) OVER ()')} AS pct
FROM (SELECT order_status, count(DISTINCT order_id)::BIGINT AS total_orders FROM fact_orders GROUP BY order_status)
ORDER BY total_orders DESC, order_status
"""


def _dup(tbl: str, cols: list[str]) -> str:
    text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    cond = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return (
        f"SELECT '{tbl}' AS tbl, {text} AS key_value, count(*)::BIGINT AS n_rows FROM {tbl} "
        f"WHERE {cond} GROUP BY key_value HAVING count(*) > 1"
    )


DUPLICATE_KEY_AUDIT_SQL = "\nUNION ALL\n".join([
    _dup("purchase_orders", ["order_id"]),
    _dup("order_lines", ["order_id", "order_item_id"]),
    _dup("buyers", ["customer_id"]),
    _dup("products", ["product_id"]),
    _dup("sellers", ["seller_id"]),
    _dup("order_payments", ["order_id", "payment_sequential"]),
    _dup("order_reviews", ["review_id"]),
    _dup("geolocation", ["geolocation_zip_code_prefix"]),
    _dup("category_translation", ["product_category_name"]),
])


def _coverage(name: str, fact_col: str, dim: str, dim_col: str) -> str:
    return (
        f"SELECT '{name}' AS key_column, count(*)::BIGINT AS total_rows, "
        f"count(*) FILTER (WHERE k.k IS NULL)::BIGINT AS unmatched_rows "
        f"FROM fact_orders f LEFT JOIN (SELECT DISTINCT {dim_col} AS k FROM {dim} WHERE {dim_col} IS NOT NULL) k "
        f"ON f.{fact_col} = k.k"
    )


JOIN_COVERAGE_AUDIT_SQL = STAR + "\nUNION ALL\n".join([
    _coverage("customer_key", "customer_key", "dim_customer", "customer_key"),
    _coverage("product_key", "product_key", "dim_product", "product_key"),
    _coverage("seller_key", "seller_key", "dim_seller", "seller_key"),
    _coverage("payment_key", "payment_key", "dim_payment", "payment_key"),
    _coverage("date_key", "date_key", "dim_date", "date_key"),
    _coverage("payment_order_id", "order_id", "dim_payment", "order_id"),
])


def _orphan(name: str, left: str, left_col: str, right: str, right_col: str) -> str:
    return (
        f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE r.k IS NULL)::BIGINT AS rows, count(*)::BIGINT AS total "
        f"FROM {left} l LEFT JOIN (SELECT DISTINCT {right_col} AS k FROM {right} WHERE {right_col} IS NOT NULL) r "
        f"ON l.{left_col} = r.k"
    )


ORPHAN_ROWS_AUDIT_SQL = (
    "WITH o AS (SELECT DISTINCT order_id, customer_id FROM purchase_orders),\n"
    "ln AS (SELECT DISTINCT * FROM order_lines), pay AS (SELECT DISTINCT * FROM order_payments),\n"
    "rev AS (SELECT DISTINCT * FROM order_reviews), b AS (SELECT DISTINCT * FROM buyers),\n"
    "s AS (SELECT DISTINCT * FROM sellers)\n"
    + "\nUNION ALL\n".join([
        _orphan("orders_without_lines", "o", "order_id", "ln", "order_id"),
        _orphan("lines_without_order", "ln", "order_id", "o", "order_id"),
        _orphan("lines_unknown_product", "ln", "product_id", "products", "product_id"),
        _orphan("lines_unknown_seller", "ln", "seller_id", "sellers", "seller_id"),
        _orphan("orders_unknown_buyer", "o", "customer_id", "buyers", "customer_id"),
        _orphan("orders_without_payment", "o", "order_id", "pay", "order_id"),
        _orphan("payments_without_order", "pay", "order_id", "o", "order_id"),
        _orphan("orders_without_review", "o", "order_id", "rev", "order_id"),
        _orphan("reviews_without_order", "rev", "order_id", "o", "order_id"),
        _orphan("buyers_zip_without_points", "b", "customer_zip_code_prefix", "geolocation",
                "geolocation_zip_code_prefix"),
        _orphan("sellers_zip_without_points", "s", "seller_zip_code_prefix", "geolocation",
                "geolocation_zip_code_prefix"),
    ])
)

CATEGORY_TRANSLATION_GAPS_SQL = """
WITH names AS (
    SELECT product_category_name, count(DISTINCT product_category_name_english) AS n
    FROM category_translation GROUP BY product_category_name
),
cats AS (
    SELECT p.product_id, p.product_category_name, coalesce(n.n, 0) AS n_translations
    FROM products p LEFT JOIN names n ON p.product_category_name = n.product_category_name
    WHERE p.product_category_name IS NOT NULL AND coalesce(n.n, 0) <> 1
),
ln AS (
    SELECT DISTINCT order_id, order_item_id, product_id FROM order_lines
    WHERE order_id IN (SELECT order_id FROM purchase_orders)
)
SELECT c.product_category_name, c.n_translations::BIGINT AS n_translations,
       count(DISTINCT c.product_id)::BIGINT AS n_products,
       count(ln.order_id)::BIGINT AS n_lines
FROM cats c LEFT JOIN ln ON c.product_id = ln.product_id
GROUP BY c.product_category_name, c.n_translations
ORDER BY c.product_category_name
"""

PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status FROM purchase_orders),
items AS (
    SELECT order_id, sum(price + freight_value) AS t
    FROM (SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_lines) GROUP BY order_id
),
paid AS (SELECT order_id, sum(payment_value) AS t FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
j AS (
    SELECT o.order_id, o.order_status, coalesce(i.t, 0)::DECIMAL(38,2) AS items_total,
           coalesce(p.t, 0)::DECIMAL(38,2) AS paid_total
    FROM o LEFT JOIN items i ON o.order_id = i.order_id LEFT JOIN paid p ON o.order_id = p.order_id
)
SELECT order_id, order_status, items_total, paid_total, (paid_total - items_total)::DECIMAL(38,2) AS difference
FROM j WHERE items_total <> paid_total ORDER BY order_id
"""

# Delivery -----------------------------------------------------------------------

DELAY_BUCKET_DISTRIBUTION_SQL = STAR + f"""
SELECT delay_bucket, total, {_pct('total', 'sum(total) OVER ()')} AS pct FROM (
    SELECT CASE WHEN delay_days <= 0 THEN 'On time or early'
                WHEN delay_days BETWEEN 1 AND 7 THEN '1-7 days late'
                WHEN delay_days BETWEEN 8 AND 14 THEN '8-14 days late'
                WHEN delay_days > 14 THEN '14+ days late' END AS delay_bucket,
           count(*)::BIGINT AS total
    FROM delivered GROUP BY 1)
ORDER BY total DESC, delay_bucket NULLS LAST
"""

REVIEW_VS_DELIVERY_SQL = STAR + f"""
SELECT review_score, {_mean('delay_days')} AS avg_delay, {_mean('days_to_deliver')} AS avg_delivery_days,
       count(*)::BIGINT AS total
FROM delivered WHERE review_score IS NOT NULL GROUP BY review_score ORDER BY review_score
"""

DELIVERY_OUTLIERS_SQL = STAR + """
SELECT count(*)::BIGINT AS total,
       count(*) FILTER (WHERE delay_days > 30)::BIGINT AS over_30_days_late,
       count(*) FILTER (WHERE delay_days < -60)::BIGINT AS over_60_days_early,
       count(*) FILTER (WHERE days_to_deliver > 60)::BIGINT AS delivery_over_60_days
FROM delivered
"""

DELIVERY_BY_STATE_SQL = STAR + f"""
SELECT c.customer_state, {_mean('f.days_to_deliver')} AS avg_delivery_days,
       count(DISTINCT f.order_id)::BIGINT AS total_orders
FROM delivered f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_state ORDER BY avg_delivery_days DESC NULLS LAST, c.customer_state
"""

_REVIEWED_ORDERS = """
reviewed AS (
    SELECT DISTINCT order_id, review_score, days_to_deliver FROM delivered
    WHERE review_score IS NOT NULL AND days_to_deliver IS NOT NULL
)
"""

REVIEW_BY_DELIVERY_BAND_SQL = STAR + "," + _REVIEWED_ORDERS + f"""
SELECT band_start, {_score_mean()} AS avg_review_score, count(*)::BIGINT AS total_orders FROM (
    SELECT review_score,
           (CASE WHEN days_to_deliver <= 5 THEN 1 WHEN days_to_deliver > 30 THEN 31
                 ELSE ((days_to_deliver - 1) // 5) * 5 + 1 END)::INTEGER AS band_start
    FROM reviewed)
GROUP BY band_start ORDER BY band_start
"""

REVIEW_DELIVERY_SLOPE_SQL = STAR + "," + _REVIEWED_ORDERS + """
SELECT CASE WHEN n >= 2 AND vx > 0 THEN round(slope * 5, 4) END AS slope_per_period,
       CASE WHEN n >= 2 AND vx > 0 THEN round(icpt, 4) END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN round(r2, 4) END AS r2,
       n AS total_orders
FROM (
    SELECT regr_slope(review_score, days_to_deliver::DOUBLE) AS slope,
           regr_intercept(review_score, days_to_deliver::DOUBLE) AS icpt,
           regr_r2(review_score, days_to_deliver::DOUBLE) AS r2,
           var_pop(days_to_deliver::DOUBLE) AS vx, var_pop(review_score) AS vy, count(*)::BIGINT AS n
    FROM reviewed)
"""

LATE_DELIVERY_RATE_MONTHLY_SQL = STAR + f"""
SELECT year_month, orders, late_orders, {_pct('late_orders', 'orders')} AS late_pct FROM (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*)::BIGINT AS orders,
           count(*) FILTER (WHERE delay_days > 0)::BIGINT AS late_orders
    FROM (SELECT DISTINCT order_id, order_purchase_timestamp, delay_days FROM delivered WHERE delay_days IS NOT NULL)
    GROUP BY 1)
ORDER BY year_month
"""

_ORDERS_WITH_STATE = """
ows AS (
    SELECT o.*, c.customer_state FROM (
        SELECT DISTINCT order_id, customer_key, days_to_deliver, delay_days, order_purchase_timestamp,
               order_estimated_delivery_date
        FROM delivered WHERE days_to_deliver IS NOT NULL) o
    JOIN dim_customer c ON o.customer_key = c.customer_key
)
"""

ESTIMATE_ACCURACY_BY_STATE_SQL = STAR + "," + _ORDERS_WITH_STATE + f"""
SELECT customer_state, count(*)::BIGINT AS orders, {_mean('est')} AS avg_estimated_days,
       {_mean('days_to_deliver')} AS avg_actual_days, {_mean('delay_days')} AS avg_delay_days,
       {_pct('count(*) FILTER (WHERE delay_days <= 0)', 'count(*)')} AS on_time_pct
FROM (SELECT *, date_diff('day', CAST(order_purchase_timestamp AS DATE),
                          CAST(order_estimated_delivery_date AS DATE)) AS est FROM ows)
GROUP BY customer_state ORDER BY customer_state
"""


def _dur(a: str, b: str, unit: int) -> str:
    d = f"(epoch_us({b}) - epoch_us({a}))"
    return _rr(f"sum({d})", f"count({d}) * {unit}")


ORDER_LIFECYCLE_DURATIONS_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month, count(*)::BIGINT AS orders,
       {_dur('order_purchase_timestamp', 'order_approved_at', 3_600_000_000)} AS approval_hours,
       {_dur('order_approved_at', 'order_delivered_carrier_date', 86_400_000_000)} AS handling_days,
       {_dur('order_delivered_carrier_date', 'order_delivered_customer_date', 86_400_000_000)} AS transit_days
FROM (SELECT DISTINCT * FROM purchase_orders)
GROUP BY 1 ORDER BY 1
"""

DELIVERY_PERCENTILES_BY_STATE_SQL = STAR + "," + _ORDERS_WITH_STATE + """
SELECT customer_state, max(n)::BIGINT AS orders,
       min(days_to_deliver) FILTER (WHERE rn * 100 >= n * 50)::INTEGER AS p50,
       min(days_to_deliver) FILTER (WHERE rn * 100 >= n * 90)::INTEGER AS p90,
       min(days_to_deliver) FILTER (WHERE rn * 100 >= n * 95)::INTEGER AS p95
FROM (SELECT customer_state, days_to_deliver,
             row_number() OVER (PARTITION BY customer_state ORDER BY days_to_deliver) AS rn,
             count(*) OVER (PARTITION BY customer_state) AS n
      FROM ows)
GROUP BY customer_state ORDER BY customer_state
"""

STATE_LANE_DELIVERY_SQL = STAR + f"""
SELECT s.seller_state, c.customer_state, count(DISTINCT f.order_id)::BIGINT AS total_orders,
       {_mean('f.days_to_deliver')} AS avg_delivery_days,
       {_pct('count(DISTINCT CASE WHEN f.delay_days > 0 THEN f.order_id END)', 'count(DISTINCT f.order_id)')}
           AS late_pct
FROM delivered f JOIN dim_seller s ON f.seller_key = s.seller_key
JOIN dim_customer c ON f.customer_key = c.customer_key
WHERE f.days_to_deliver IS NOT NULL
GROUP BY s.seller_state, c.customer_state ORDER BY 1, 2
"""

SELLER_CUSTOMER_DISTANCE_DELIVERY_SQL = STAR + f"""
SELECT band_start_km, count(*)::BIGINT AS total_items, count(DISTINCT order_id)::BIGINT AS total_orders,
       {_mean('days_to_deliver')} AS avg_delivery_days, {_money_mean('freight_value')} AS avg_freight
FROM (
    SELECT f.*, (floor(2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
                 pow(sin(radians(c.geo_lat - s.geo_lat) / 2), 2)
                 + cos(radians(s.geo_lat)) * cos(radians(c.geo_lat))
                   * pow(sin(radians(c.geo_lng - s.geo_lng) / 2), 2))))) / 100) * 100)::INTEGER AS band_start_km
    FROM delivered f JOIN dim_seller s ON f.seller_key = s.seller_key
    JOIN dim_customer c ON f.customer_key = c.customer_key
    WHERE f.days_to_deliver IS NOT NULL AND s.geo_lat IS NOT NULL AND s.geo_lng IS NOT NULL
      AND c.geo_lat IS NOT NULL AND c.geo_lng IS NOT NULL)
GROUP BY band_start_km ORDER BY band_start_km
"""

SHIPPING_LIMIT_BREACHES_SQL = f"""
SELECT seller_id, shipped_lines, late_lines, {_pct('late_lines', 'shipped_lines')} AS late_pct FROM (
    SELECT l.seller_id, count(*)::BIGINT AS shipped_lines,
           count(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date)::BIGINT AS late_lines
    FROM (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_lines) l
    JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date FROM purchase_orders
          WHERE order_delivered_carrier_date IS NOT NULL) o ON l.order_id = o.order_id
    GROUP BY l.seller_id)
ORDER BY seller_id
"""

# Revenue ------------------------------------------------------------------------

YEARLY_ORDERS_REVENUE_SQL = STAR + f"""
SELECT d.year, count(DISTINCT f.order_id)::BIGINT AS total_orders, {_money('sum(f.total_value)')} AS total_revenue
FROM delivered f JOIN dim_date d ON f.date_key = d.date_key
GROUP BY d.year ORDER BY d.year
"""

MONTHLY_ORDERS_SQL = STAR + """
SELECT d.year, d.month, count(DISTINCT f.order_id)::BIGINT AS orders
FROM delivered f JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year IN (2017, 2018) GROUP BY d.year, d.month ORDER BY d.year, d.month
"""

YOY_REVENUE_GROWTH_SQL = STAR + f"""
SELECT rev_base::DECIMAL(38,2) AS rev_base, rev_current::DECIMAL(38,2) AS rev_current,
       CASE WHEN rev_current IS NOT NULL THEN {_rr('rev_current - rev_base', 'rev_base', times=100, ns=2, ds=2)}
       END AS yoy_growth_pct
FROM (
    SELECT sum(CASE WHEN d.year = 2017 THEN f.total_value END) AS rev_base,
           sum(CASE WHEN d.year = 2018 THEN f.total_value END) AS rev_current
    FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key WHERE d.month <= 8)
"""

KPI_SUMMARY_SQL = STAR + f"""
SELECT {_money('sum(total_value)')} AS total_revenue, count(DISTINCT order_id)::BIGINT AS total_orders,
       {_mean('days_to_deliver')} AS avg_delivery_days, {_score_mean()} AS avg_review_score
FROM fact_orders
"""

MONTHLY_REVENUE_TREND_SQL = STAR + f"""
SELECT d.year, d.month, {_money('sum(f.total_value)')} AS total_revenue,
       count(DISTINCT f.order_id)::BIGINT AS total_orders
FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year >= 2017 GROUP BY d.year, d.month ORDER BY d.year, d.month
"""

MONTHLY_REVENUE_MOM_GROWTH_SQL = STAR + f"""
, m AS (
    SELECT d.year_month, sum(f.total_value) AS revenue,
           CAST(substr(d.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(d.year_month, 6, 2) AS INTEGER) - 1 AS mi
    FROM fact_orders f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year_month
)
SELECT a.year_month, {_money('a.revenue')} AS revenue, {_money('b.revenue')} AS prev_revenue,
       {_rr('a.revenue - b.revenue', 'b.revenue', times=100, ns=2, ds=2)} AS mom_growth_pct
FROM m a LEFT JOIN m b ON b.mi = a.mi - 1 ORDER BY a.year_month
"""

DAILY_ORDERS_ROLLING_SQL = STAR + f"""
, daily AS (
    SELECT d.date, count(DISTINCT f.order_id) AS orders, sum(f.total_value) AS revenue
    FROM delivered f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.date
)
SELECT a.date, a.orders::BIGINT AS orders, {_money('a.revenue')} AS revenue,
       sum(b.orders)::BIGINT AS orders_7d, {_money('sum(b.revenue)')} AS revenue_7d
FROM daily a JOIN daily b ON b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.orders, a.revenue ORDER BY a.date
"""

CATEGORY_REVENUE_MONTHLY_SQL = STAR + f"""
SELECT d.year_month, p.category_name_en, count(*)::BIGINT AS total_items,
       count(DISTINCT f.order_id)::BIGINT AS total_orders, {_money('sum(f.total_value)')} AS total_revenue
FROM delivered f JOIN dim_date d ON f.date_key = d.date_key JOIN dim_product p ON f.product_key = p.product_key
GROUP BY d.year_month, p.category_name_en ORDER BY 1, 2
"""

REVENUE_ROLLUP_YEAR_STATE_CATEGORY_SQL = STAR + f"""
SELECT (CASE grouping(d.year, c.customer_state, p.category_name_en)
             WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END)::INTEGER AS grouping_level,
       d.year, c.customer_state, p.category_name_en,
       count(DISTINCT f.order_id)::BIGINT AS total_orders, {_money('sum(f.total_value)')} AS total_revenue
FROM delivered f JOIN dim_date d ON f.date_key = d.date_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY ROLLUP (d.year, c.customer_state, p.category_name_en)
ORDER BY 1, 2, 3, 4
"""

PAYMENT_MIX_BY_TYPE_SQL = f"""
SELECT payment_type, payments, orders, {_money('v')} AS total_value,
       {_rr('v', 'sum(v) OVER ()', times=100, ns=2, ds=2)} AS pct_value,
       {_rr('inst', 'n_inst')} AS avg_installments
FROM (
    SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
           sum(payment_value) AS v, sum(payment_installments) AS inst, count(payment_installments) AS n_inst
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY payment_type)
ORDER BY total_value DESC, payment_type
"""

FREIGHT_RATIO_BY_STATE_SQL = STAR + f"""
SELECT customer_state, total_items, {_money('p')} AS total_price, {_money('fr')} AS total_freight,
       {_rr('fr', 'p', times=100, ns=2, ds=2)} AS freight_pct,
       {_rr('fr', 'total_items', ns=2)} AS avg_freight_per_item
FROM (
    SELECT c.customer_state, count(*)::BIGINT AS total_items, sum(f.price) AS p, sum(f.freight_value) AS fr
    FROM delivered f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.customer_state)
ORDER BY customer_state
"""

BASKET_SIZE_DISTRIBUTION_SQL = STAR + f"""
SELECT n_items, orders, {_pct('orders', 'sum(orders) OVER ()')} AS pct, {_rr('v', 'orders', ns=2)} AS avg_order_value,
       multi_seller_orders
FROM (
    SELECT n_items::INTEGER AS n_items, count(*)::BIGINT AS orders, sum(value) AS v,
           count(*) FILTER (WHERE n_sellers >= 2)::BIGINT AS multi_seller_orders
    FROM (SELECT order_id, count(*) AS n_items, sum(total_value) AS value, count(DISTINCT seller_key) AS n_sellers
          FROM fact_orders GROUP BY order_id)
    GROUP BY n_items)
ORDER BY n_items
"""

PURCHASE_HOUR_WEEKDAY_HEATMAP_SQL = """
SELECT isodow(order_purchase_timestamp)::INTEGER AS day_of_week, hour(order_purchase_timestamp)::INTEGER AS hour,
       count(*)::BIGINT AS orders
FROM (SELECT DISTINCT order_id, order_purchase_timestamp FROM purchase_orders WHERE order_purchase_timestamp IS NOT NULL)
GROUP BY 1, 2 ORDER BY 1, 2
"""

# Sellers ------------------------------------------------------------------------

_SELLER_TOTALS = f"""
, st AS (
    SELECT s.seller_id, s.seller_state, count(*)::BIGINT AS total_items,
           count(DISTINCT f.order_id)::BIGINT AS total_orders, sum(f.total_value) AS revenue,
           {_score_mean('f.review_score')} AS avg_review_score, {_mean('f.days_to_deliver')} AS avg_delivery_days,
           count(DISTINCT CASE WHEN f.delay_days > 0 THEN f.order_id END)::BIGINT AS late_orders
    FROM delivered f JOIN dim_seller s ON f.seller_key = s.seller_key
    GROUP BY s.seller_id, s.seller_state
)
"""

TOP_SELLERS_SQL = STAR + _SELLER_TOTALS + f"""
SELECT seller_id, seller_state, total_orders, {_money('revenue')} AS total_revenue, avg_review_score,
       avg_delivery_days
FROM st ORDER BY total_revenue DESC, seller_id LIMIT 10
"""

LOW_SATISFACTION_SELLERS_SQL = STAR + _SELLER_TOTALS + """
SELECT seller_id, avg_delivery_days, avg_review_score, total_orders, seller_state
FROM st WHERE total_orders >= 50 ORDER BY avg_review_score ASC NULLS LAST, seller_id LIMIT 20
"""

SELLER_REVENUE_RANK_SQL = STAR + _SELLER_TOTALS + f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, seller_id)::INTEGER AS seller_rank, * FROM (
    SELECT seller_id, seller_state, total_orders, {_money('revenue')} AS total_revenue, avg_review_score,
           avg_delivery_days
    FROM st ORDER BY total_revenue DESC, seller_id LIMIT 10)
ORDER BY seller_rank
"""

SELLER_SCORECARD_SQL = STAR + _SELLER_TOTALS + f"""
SELECT seller_id, seller_state, total_items, total_orders, {_money('revenue')} AS total_revenue, avg_review_score,
       avg_delivery_days, late_orders, {_pct('late_orders', 'total_orders')} AS late_pct
FROM st ORDER BY seller_id
"""

TOP_CATEGORIES_BY_STATE_SQL = STAR + f"""
SELECT customer_state, category_rank::INTEGER AS category_rank, category_name_en, {_money('rev')} AS total_revenue,
       total_orders
FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY rev DESC, category_name_en) AS category_rank
    FROM (
        SELECT c.customer_state, p.category_name_en, sum(f.total_value) AS rev,
               count(DISTINCT f.order_id)::BIGINT AS total_orders
        FROM delivered f JOIN dim_product p ON f.product_key = p.product_key
        JOIN dim_customer c ON f.customer_key = c.customer_key
        WHERE c.customer_state IS NOT NULL AND p.category_name_en IS NOT NULL
        GROUP BY c.customer_state, p.category_name_en))
WHERE category_rank <= 3 ORDER BY customer_state, category_rank
"""

# Customers ----------------------------------------------------------------------

_PEOPLE = """
, po AS (
    SELECT c.customer_unique_id, f.order_id, min(f.order_purchase_timestamp) AS ts,
           CAST(min(f.order_purchase_timestamp) AS DATE) AS d, min(c.customer_state) AS customer_state,
           count(*) AS n_items, sum(f.total_value) AS value
    FROM delivered f JOIN dim_customer c ON f.customer_key = c.customer_key
    GROUP BY c.customer_unique_id, f.order_id
),
people AS (
    SELECT customer_unique_id, count(*) AS orders, min(d) AS first, max(d) AS last FROM po GROUP BY 1
),
anchor AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS as_of FROM delivered)
"""

CUSTOMER_SEGMENTS_SQL = STAR + _PEOPLE + f"""
SELECT segment, total_customers, {_pct('total_customers', 'sum(total_customers) OVER ()')} AS pct FROM (
    SELECT CASE WHEN orders >= 2 AND last < (SELECT as_of FROM anchor) - INTERVAL 6 MONTH
                     THEN 'Churned (was Returning)'
                WHEN orders >= 2 THEN 'Returning'
                WHEN last >= (SELECT as_of FROM anchor) - 90 THEN 'New'
                WHEN last >= (SELECT as_of FROM anchor) - 365 THEN 'Dormant'
                ELSE 'Churned' END AS segment,
           count(*)::BIGINT AS total_customers
    FROM people GROUP BY 1)
ORDER BY total_customers DESC, segment
"""

CUSTOMER_SEGMENTS_DASHBOARD_SQL = STAR + _PEOPLE + f"""
SELECT segment, total_customers, {_pct('total_customers', 'sum(total_customers) OVER ()')} AS pct FROM (
    SELECT CASE WHEN orders >= 2 THEN 'Returning'
                WHEN last >= (SELECT as_of FROM anchor) - 90 THEN 'New'
                WHEN last >= (SELECT as_of FROM anchor) - 365 THEN 'Dormant'
                ELSE 'Churned' END AS segment,
           count(*)::BIGINT AS total_customers
    FROM people GROUP BY 1)
ORDER BY total_customers DESC, segment
"""

ACQUISITION_CURVE_SQL = STAR + _PEOPLE + """
SELECT strftime(first, '%Y-%m') AS first_purchase_month, count(*)::BIGINT AS new_customers
FROM people WHERE first >= DATE '2017-01-01' GROUP BY 1 ORDER BY 1
"""

REPEAT_PURCHASE_RATE_SQL = STAR + _PEOPLE + f"""
SELECT total_customers, repeat_customers, {_pct('repeat_customers', 'total_customers')} AS repeat_pct FROM (
    SELECT count(*)::BIGINT AS total_customers, count(*) FILTER (WHERE orders >= 2)::BIGINT AS repeat_customers
    FROM people)
"""

CUSTOMER_ORDER_HISTORY_SQL = STAR + _PEOPLE + f"""
SELECT customer_unique_id, count(*)::BIGINT AS total_orders, sum(n_items)::BIGINT AS total_items,
       {_money('sum(value)')} AS total_revenue, min(d) AS first_order_date, max(d) AS last_order_date,
       count(DISTINCT customer_state)::BIGINT AS n_states
FROM po GROUP BY customer_unique_id ORDER BY customer_unique_id
"""

MONTHLY_COHORT_RETENTION_SQL = STAR + _PEOPLE + f"""
, act AS (SELECT DISTINCT customer_unique_id, year(d) * 12 + month(d) - 1 AS m FROM po),
coh AS (SELECT customer_unique_id, min(m) AS c FROM act GROUP BY 1),
g AS (
    SELECT coh.c, (act.m - coh.c)::INTEGER AS month_offset, count(*)::BIGINT AS active_customers
    FROM act JOIN coh ON act.customer_unique_id = coh.customer_unique_id GROUP BY 1, 2
),
sz AS (SELECT c, count(*)::BIGINT AS cohort_size FROM coh GROUP BY c)
SELECT printf('%04d-%02d', g.c // 12, g.c % 12 + 1) AS cohort_month, g.month_offset, sz.cohort_size,
       g.active_customers, {_pct('g.active_customers', 'sz.cohort_size')} AS retention_pct
FROM g JOIN sz ON g.c = sz.c ORDER BY 1, 2
"""

TIME_BETWEEN_ORDERS_SQL = STAR + _PEOPLE + f"""
, gaps AS (
    SELECT customer_unique_id, d,
           date_diff('day', lag(d) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id), d) AS gap
    FROM po
)
SELECT customer_unique_id, count(*)::BIGINT AS n_orders, min(gap)::INTEGER AS min_gap_days,
       max(gap)::INTEGER AS max_gap_days, {_rr('date_diff(\'day\', min(d), max(d))', 'count(*) - 1')} AS avg_gap_days
FROM gaps GROUP BY customer_unique_id HAVING count(*) >= 2 ORDER BY customer_unique_id
"""

PERSON_LOCATION_SCD2_SQL = """
WITH x AS (
    SELECT o.order_id, o.order_purchase_timestamp AS ts, b.customer_unique_id, b.customer_zip_code_prefix,
           b.customer_city, b.customer_state
    FROM (SELECT DISTINCT order_id, customer_id, order_purchase_timestamp FROM purchase_orders) o
    JOIN buyers b ON o.customer_id = b.customer_id
),
flagged AS (
    SELECT *, CASE WHEN lag(order_id) OVER w IS NULL THEN 1
                   WHEN customer_zip_code_prefix IS NOT DISTINCT FROM lag(customer_zip_code_prefix) OVER w
                    AND customer_city IS NOT DISTINCT FROM lag(customer_city) OVER w
                    AND customer_state IS NOT DISTINCT FROM lag(customer_state) OVER w THEN 0
                   ELSE 1 END AS chg
    FROM x WINDOW w AS (PARTITION BY customer_unique_id ORDER BY ts, order_id)
),
runs AS (
    SELECT *, sum(chg) OVER (PARTITION BY customer_unique_id ORDER BY ts, order_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM flagged
),
g AS (
    SELECT customer_unique_id, run, customer_zip_code_prefix, customer_city, customer_state,
           min(ts) AS valid_from, count(*)::BIGINT AS n_orders
    FROM runs GROUP BY ALL
)
SELECT customer_unique_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY run) AS valid_to,
       customer_zip_code_prefix, customer_city, customer_state,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY run) IS NULL AS is_current, n_orders
FROM g ORDER BY customer_unique_id, valid_from
"""

GEO_ROLLUP_SQL = STAR + f"""
, pb AS (
    SELECT c.customer_state, c.customer_key, count(DISTINCT f.order_id) AS n, sum(f.total_value) AS v,
           any_value(c.geo_lat) AS geo_lat, any_value(c.geo_lng) AS geo_lng
    FROM fact_orders f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY 1, 2
)
SELECT customer_state, sum(n)::BIGINT AS total_orders, {_money('sum(v)')} AS total_revenue,
       avg(geo_lat) AS geo_lat, avg(geo_lng) AS geo_lng
FROM pb GROUP BY customer_state ORDER BY customer_state
"""

# Geography ----------------------------------------------------------------------

GEO_POINT_VALIDATION_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*)::BIGINT AS n_points,
       count(*) FILTER (WHERE NOT coalesce(geolocation_lat BETWEEN -34 AND 6
                                           AND geolocation_lng BETWEEN -74 AND -34, false))::BIGINT AS n_outside,
       avg(geolocation_lat) FILTER (WHERE coalesce(geolocation_lat BETWEEN -34 AND 6
                                                   AND geolocation_lng BETWEEN -74 AND -34, false)) AS geo_lat,
       avg(geolocation_lng) FILTER (WHERE coalesce(geolocation_lat BETWEEN -34 AND 6
                                                   AND geolocation_lng BETWEEN -74 AND -34, false)) AS geo_lng
FROM geolocation GROUP BY 1 ORDER BY 1
"""

# Streaming results, equal to the same computation on the table at rest -----------------

STREAMING_ORDER_INGEST_SQL = "SELECT DISTINCT * FROM purchase_orders ORDER BY order_id"

STREAMING_DAILY_ORDER_COUNTS_SQL = """
SELECT date_trunc('day', order_purchase_timestamp) AS window_start,
       date_trunc('day', order_purchase_timestamp) + INTERVAL 1 DAY AS window_end,
       order_status, count(DISTINCT order_id)::BIGINT AS orders
FROM purchase_orders GROUP BY 1, 2, 3 ORDER BY 1, 3
"""

STREAMING_SELLER_RUNNING_TOTALS_SQL = """
SELECT seller_id, count(*)::BIGINT AS lines, sum(price + freight_value)::DECIMAL(38,2) AS revenue
FROM (SELECT DISTINCT order_id, order_item_id, seller_id, price, freight_value FROM order_lines)
GROUP BY seller_id ORDER BY seller_id
"""

STREAMING_REVIEW_SCORE_UPDATES_SQL = """
SELECT order_id, avg(review_score) AS review_score, count(*)::BIGINT AS n_reviews
FROM order_reviews GROUP BY order_id ORDER BY order_id
"""

# Ingest, storage and build ------------------------------------------------------


RAW_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, '{f.name}' AS column_name, count(*)::BIGINT AS rows_read, "
    f"(count(*) - count({f.name}))::BIGINT AS null_values FROM {t}"
    for t, schema in _RAW.items()
    for f in schema.fields
)

PARQUET_OVERWRITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, count(*)::BIGINT AS rows FROM {t}" for t in _RAW
)

CATALOG_REGISTER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tbl, count(*)::BIGINT AS rows, {len(s.fields)}::INTEGER AS n_columns FROM {t}"
    for t, s in _RAW.items()
)

STAR_SCHEMA_BUILD_SQL = TABLE_ROW_COUNTS_SQL


def _check(name: str, expected: str, observed: str) -> str:
    return (
        f"SELECT '{name}' AS \"check\", ({expected})::DECIMAL(38,2) AS expected, "
        f"({observed})::DECIMAL(38,2) AS observed"
    )


_UNIQUE = [
    ("dim_customer", "customer_id"), ("dim_customer", "customer_key"),
    ("dim_product", "product_id"), ("dim_product", "product_key"),
    ("dim_seller", "seller_id"), ("dim_seller", "seller_key"),
    ("dim_payment", "order_id"), ("dim_payment", "payment_key"),
    ("dim_date", "date"), ("dim_date", "date_key"),
]
_RESOLVED = [("customer_key", "dim_customer"), ("product_key", "dim_product"), ("seller_key", "dim_seller"),
             ("payment_key", "dim_payment"), ("date_key", "dim_date")]

STAR_INTEGRITY_REPORT_SQL = STAR + """
, lines_in AS (SELECT * FROM src_lines WHERE order_id IN (SELECT order_id FROM purchase_orders)),
checks AS (
""" + "\nUNION ALL\n".join(
    [
        _check("fact_rows", "SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM lines_in)",
               "SELECT count(*) FROM fact_orders"),
        _check("fact_revenue", "SELECT sum(price + freight_value) FROM lines_in",
               "SELECT sum(total_value) FROM fact_orders"),
        _check("unique_dim_geography_geo_key", "SELECT count(*) FROM geolocation",
               "SELECT count(*) FROM geolocation"),
    ]
    + [_check(f"unique_{t}_{c}", f"SELECT count(*) FROM {t}", f"SELECT count(DISTINCT {c}) FROM {t}")
       for t, c in _UNIQUE]
    + [_check(f"resolved_{c}", f"SELECT count({c}) FROM fact_orders",
              f"SELECT count(*) FROM fact_orders WHERE {c} IN (SELECT {c} FROM {d})") for c, d in _RESOLVED]
) + """
)
SELECT "check", expected, observed, coalesce(expected = observed, false) AS passed FROM checks ORDER BY 1
"""


def _quarantine_sql(t: str) -> str:
    cols = [f.name for f in _RAW[t].fields]
    rules = []
    zips = [c for c in cols if c.endswith("zip_code_prefix")]
    if zips:
        rules.append(("bad_zip", " OR ".join(f"({z} IS NULL OR NOT regexp_full_match({z}, '[0-9]{{5}}'))"
                                              for z in zips)))
    if "review_score" in cols:
        rules.append(("bad_score", "review_score IS NULL OR review_score < 1 OR review_score > 5"))
    money = [c for c in ("price", "freight_value", "payment_value") if c in cols]
    if money:
        rules.append(("negative_money", " OR ".join(f"{m} < 0" for m in money)))
    seq = [c for c in ("order_item_id", "payment_sequential") if c in cols]
    if seq:
        rules.append(("bad_sequence", " OR ".join(f"{q} < 1" for q in seq)))
    if "order_status" in cols:
        listed = ", ".join(f"'{s}'" for s in _STATUSES)
        rules.append(("unknown_status", f"order_status IS NULL OR order_status NOT IN ({listed})"))
    case = " ".join(f"WHEN coalesce({cond}, false) THEN '{name}'" for name, cond in rules)
    rule = f"CASE WHEN {cols[0]} IS NULL THEN 'missing_key' {case} END" if rules else \
        f"CASE WHEN {cols[0]} IS NULL THEN 'missing_key' END"
    g = f"(SELECT *, {rule} AS rule FROM (SELECT {', '.join(cols)}, count(*) AS copies FROM {t} GROUP BY ALL))"
    return (
        f"SELECT '{t}' AS tbl, rule, sum(CASE WHEN rule = 'missing_key' THEN copies ELSE 1 END) AS rows "
        f"FROM {g} WHERE rule IS NOT NULL GROUP BY rule "
        f"UNION ALL SELECT '{t}', 'repeated_row', sum(copies - 1) FROM {g} "
        f"WHERE rule IS DISTINCT FROM 'missing_key' AND copies > 1"
    )


RAW_VALIDATION_QUARANTINE_SQL = (
    "SELECT tbl, rule, rows::BIGINT AS rows FROM (\n"
    + "\nUNION ALL\n".join(_quarantine_sql(t) for t in _RAW)
    + "\n) WHERE rows > 0 ORDER BY tbl, rule"
)

SELLER_RESPONSE_TIME_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_creation_date AS a, review_answer_timestamp AS b FROM order_reviews),
     s AS (SELECT DISTINCT order_id, seller_id FROM order_lines),
     m AS (SELECT seller_id, count(*) AS n_reviews,
                  {_rr('sum(epoch_us(b) - epoch_us(a))', 'count(*) * 3600000000')} AS avg_response_hours
           FROM r JOIN s USING (order_id) GROUP BY seller_id)
SELECT *, rank() OVER (ORDER BY avg_response_hours) AS response_rank FROM m
"""

OPEN_ORDERS_DAILY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_purchase_timestamp::DATE AS opened, order_estimated_delivery_date::DATE AS promised,
                  greatest(order_delivered_customer_date::DATE, order_purchase_timestamp::DATE) AS closed,
                  order_delivered_customer_date AS arrived
           FROM purchase_orders
           WHERE order_status NOT IN ('canceled', 'unavailable')
             AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
     d AS (SELECT unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY))::DATE AS day FROM o)
SELECT day, count(*) FILTER (opened = day) AS placed, count(*) FILTER (arrived IS NOT NULL AND closed = day) AS delivered,
       count(*) FILTER (opened <= day AND (arrived IS NULL OR closed > day)) AS open_orders,
       count(*) FILTER (opened <= day AND (arrived IS NULL OR closed > day) AND promised < day) AS overdue
FROM d CROSS JOIN o GROUP BY day ORDER BY day
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = STAR + """,
h AS (SELECT DISTINCT order_id, product_id FROM fact_orders JOIN dim_product USING (product_key) WHERE order_status = 'delivered'),
c AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, ca.n AS orders_a, cb.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM h)::DOUBLE / (ca.n::DOUBLE * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b
"""

REVENUE_GROWTH_DRIVERS_SQL = STAR + """,
f AS (SELECT seller_id AS seller, category_name_en AS category, customer_state, year(order_purchase_timestamp) = 2018 AS late, total_value AS v
      FROM fact_orders LEFT JOIN dim_seller USING (seller_key) LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_customer USING (customer_key)
      WHERE year(order_purchase_timestamp) IN (2017, 2018) AND month(order_purchase_timestamp) <= 8),
m AS (SELECT 'seller' AS dimension, seller AS member, late, v FROM f UNION ALL SELECT 'category', category, late, v FROM f
      UNION ALL SELECT 'customer_state', customer_state, late, v FROM f),
g AS (SELECT dimension, member, coalesce(sum(v) FILTER (NOT late), 0)::DECIMAL(38,2) AS rev_base, coalesce(sum(v) FILTER (late), 0)::DECIMAL(38,2) AS rev_current,
             CASE WHEN bool_and(late) THEN 'new' WHEN NOT bool_or(late) THEN 'lost' ELSE 'both' END AS presence
      FROM m GROUP BY dimension, member)
SELECT dimension, member, rev_base, rev_current, (rev_current - rev_base)::DECIMAL(38,2) AS change,
       100 * (rev_current - rev_base)::DOUBLE / nullif((SELECT sum(v) FROM f WHERE NOT late)::DOUBLE, 0) AS growth_points, presence
FROM g
"""

SALES_LEVEL_SHIFTS_SQL = STAR + """,
f AS (SELECT order_id, order_purchase_timestamp::DATE AS day, customer_state, category_name_en
      FROM fact_orders LEFT JOIN dim_customer USING (customer_key) LEFT JOIN dim_product USING (product_key)),
m AS (SELECT 'all' AS scope, NULL AS member, day, order_id FROM f UNION ALL SELECT 'customer_state', customer_state, day, order_id FROM f WHERE customer_state IS NOT NULL
      UNION ALL SELECT 'category', category_name_en, day, order_id FROM f WHERE category_name_en IS NOT NULL),
days AS (SELECT unnest(generate_series(DATE '2017-01-01', DATE '2018-08-31', INTERVAL 1 DAY))::DATE AS day),
c AS (SELECT scope, member, day, count(DISTINCT order_id) AS x FROM m WHERE day BETWEEN DATE '2017-01-01' AND DATE '2018-08-31' GROUP BY ALL),
y AS (SELECT s.scope, s.member, days.day, coalesce(c.x, 0) AS x FROM (SELECT DISTINCT scope, member FROM c) s CROSS JOIN days
      LEFT JOIN c ON c.scope = s.scope AND c.member IS NOT DISTINCT FROM s.member AND c.day = days.day),
cuts AS (SELECT a.scope, a.member, d.day, avg(a.x) FILTER (a.day < d.day) AS low, avg(a.x) FILTER (a.day >= d.day) AS high,
                var_pop(a.x) FILTER (a.day < d.day) * count(*) FILTER (a.day < d.day) + var_pop(a.x) FILTER (a.day >= d.day) * count(*) FILTER (a.day >= d.day) AS rest,
                var_pop(a.x) * count(*) AS spread
         FROM y a CROSS JOIN days d WHERE d.day BETWEEN DATE '2017-01-29' AND DATE '2018-08-04' GROUP BY a.scope, a.member, d.day)
SELECT scope, member, day AS shift_date, low AS level_before, high AS level_after, 1 - rest / spread AS explained
FROM cuts WHERE spread > 0 QUALIFY row_number() OVER (PARTITION BY scope, member ORDER BY round(rest, 7), day) = 1
"""

SELLER_SCORE_GAP_SQL = STAR + """,
p AS (SELECT DISTINCT order_id, seller_id, review_score AS score, greatest(0, least(6, (days_to_deliver - 1) // 5)) AS band
      FROM delivered JOIN dim_seller USING (seller_key) WHERE review_score IS NOT NULL AND days_to_deliver IS NOT NULL),
u AS (SELECT band, avg(score) AS usual FROM p GROUP BY band)
SELECT seller_id, count(*) AS orders, round(round(avg(score), 9), 2) AS avg_review_score, round(round(avg(usual), 9), 2) AS expected_score,
       round(round(avg(score) - avg(usual), 9), 2) AS score_gap
FROM p JOIN u USING (band) GROUP BY seller_id
"""

DORMANT_BUYER_OFFERS_SQL = STAR + _PEOPLE + """,
own AS (SELECT DISTINCT customer_unique_id AS person, product_id, category_name_pt AS category
        FROM delivered JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)),
sold AS (SELECT product_id, any_value(category) AS category, count(*) AS buyers FROM own GROUP BY product_id),
dormant AS (SELECT customer_unique_id AS person, last FROM people, anchor WHERE orders = 1 AND last < as_of - 90 AND last >= as_of - 365),
alike AS (SELECT DISTINCT d.person, b.person AS other FROM dormant d JOIN own a ON a.person = d.person JOIN own b ON b.product_id = a.product_id),
shared AS (SELECT a.person, o.product_id, count(*) AS n FROM alike a JOIN own o ON o.person = a.other GROUP BY ALL),
knows AS (SELECT DISTINCT person, category FROM own WHERE category IS NOT NULL)
SELECT d.person AS customer_unique_id, (d.last + 365)::DATE AS dormant_until, s.product_id, coalesce(h.n, 0) AS shared_buyers,
       k.category IS NOT NULL AS same_category, s.buyers
FROM dormant d CROSS JOIN sold s LEFT JOIN shared h ON h.person = d.person AND h.product_id = s.product_id
LEFT JOIN knows k ON k.person = d.person AND k.category = s.category
ANTI JOIN own x ON x.person = d.person AND x.product_id = s.product_id
QUALIFY row_number() OVER (PARTITION BY d.person ORDER BY coalesce(h.n, 0) DESC, k.category IS NOT NULL DESC, s.buyers DESC, s.product_id) = 1
"""
