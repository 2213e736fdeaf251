"""Reports over a folder of raw inputs.

Each function takes (spark, root) and returns a DataFrame computed by Spark from the
nine raw tables stored as `{root}/{name}.parquet`, with the report's default
parameters. The star tables are planned in memory from the raw inputs; only the parts a
report uses are planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers, delivery, growth, offers, quality, revenue, sellers
from marketlens.plans.model import Star, StoredStar
from marketlens.sources.raw import ingest_report, read_raw


def _star(spark: SparkSession, root: str | StoredStar) -> Star | StoredStar:
    """The star to report on: planned over the raw tables in `root`, or one that is stored already."""
    return root if isinstance(root, StoredStar) else Star.from_root(spark, root)


# Star tables -----------------------------------------------------------------


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_date


def zip_centroids(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).centroids


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_customer


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_product


def dim_seller(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_seller


def dim_payment(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_payment


def dim_geography(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dim_geography


def order_review_score(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).review_scores


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).fact


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.functions.keys import surrogate_key_table

    return surrogate_key_table(read_raw(spark, root))


# Validation and quality ----------------------------------------------------------


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.table_row_counts(_star(spark, root).tables())


def null_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_key_audit(_star(spark, root).fact)


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_distribution(_star(spark, root).fact)


def delivered_date_range(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.delivered_date_range(s.fact, s.dim_date)


def order_status_share(spark: SparkSession, root: str) -> DataFrame:
    return quality.order_status_share(_star(spark, root).fact)


def duplicate_key_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_key_audit(read_raw(spark, root))


def join_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return quality.join_coverage_audit(s.fact, s.tables())


def orphan_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows_audit(read_raw(spark, root))


def category_translation_gaps(spark: SparkSession, root: str) -> DataFrame:
    r = read_raw(spark, root)
    return quality.category_translation_gaps(
        r["products"], r["category_translation"], r["purchase_orders"], r["order_lines"]
    )


def payment_item_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    r = read_raw(spark, root)
    return quality.payment_item_reconciliation(r["purchase_orders"], r["order_lines"], r["order_payments"])


def raw_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_report(read_raw(spark, root))


# Delivery ----------------------------------------------------------------------


def delay_bucket_distribution(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delay_bucket_distribution(_star(spark, root).fact)


def review_vs_delivery(spark: SparkSession, root: str) -> DataFrame:
    return delivery.review_vs_delivery(_star(spark, root).fact)


def delivery_outliers(spark: SparkSession, root: str) -> DataFrame:
    return delivery.delivery_outliers(_star(spark, root).fact)


def delivery_by_state(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return delivery.delivery_by_state(s.fact, s.dim_customer)


def review_by_delivery_band(spark: SparkSession, root: str) -> DataFrame:
    return delivery.review_by_delivery_band(_star(spark, root).fact)


def review_delivery_slope(spark: SparkSession, root: str) -> DataFrame:
    return delivery.review_delivery_slope(_star(spark, root).fact)


def late_delivery_rate_monthly(spark: SparkSession, root: str) -> DataFrame:
    return delivery.late_delivery_rate_monthly(_star(spark, root).fact)


def estimate_accuracy_by_state(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return delivery.estimate_accuracy_by_state(s.fact, s.dim_customer)


def order_lifecycle_durations(spark: SparkSession, root: str) -> DataFrame:
    return delivery.order_lifecycle_durations(read_raw(spark, root)["purchase_orders"])


def delivery_percentiles_by_state(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return delivery.delivery_percentiles_by_state(s.fact, s.dim_customer)


def state_lane_delivery(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return delivery.state_lane_delivery(s.fact, s.dim_seller, s.dim_customer)


def seller_customer_distance_delivery(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return delivery.seller_customer_distance_delivery(s.fact, s.dim_seller, s.dim_customer)


def shipping_limit_breaches(spark: SparkSession, root: str) -> DataFrame:
    r = read_raw(spark, root)
    return delivery.shipping_limit_breaches(r["purchase_orders"], r["order_lines"])


# Revenue -------------------------------------------------------------------------


def yearly_orders_revenue(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.yearly_orders_revenue(s.fact, s.dim_date)


def monthly_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.monthly_orders(s.fact, s.dim_date)


def yoy_revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.yoy_revenue_growth(s.fact, s.dim_date)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return revenue.kpi_summary(_star(spark, root).fact)


def monthly_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.monthly_revenue_trend(s.fact, s.dim_date)


def monthly_revenue_mom_growth(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.monthly_revenue_mom_growth(s.fact, s.dim_date)


def daily_orders_rolling(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.daily_orders_rolling(s.fact, s.dim_date)


def category_revenue_monthly(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.category_revenue_monthly(s.fact, s.dim_date, s.dim_product)


def revenue_rollup_year_state_category(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.revenue_rollup_year_state_category(s.fact, s.dim_date, s.dim_customer, s.dim_product)


def payment_mix_by_type(spark: SparkSession, root: str) -> DataFrame:
    return revenue.payment_mix_by_type(read_raw(spark, root)["order_payments"])


def freight_ratio_by_state(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.freight_ratio_by_state(s.fact, s.dim_customer)


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return revenue.basket_size_distribution(_star(spark, root).fact)


def purchase_hour_weekday_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return revenue.purchase_hour_weekday_heatmap(read_raw(spark, root)["purchase_orders"])


# Sellers -------------------------------------------------------------------------


def top_sellers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sellers.top_sellers(s.fact, s.dim_seller)


def low_satisfaction_sellers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sellers.low_satisfaction_sellers(s.fact, s.dim_seller)


def seller_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sellers.seller_revenue_rank(s.fact, s.dim_seller)


def seller_response_time(spark: SparkSession, root: str) -> DataFrame:
    r = read_raw(spark, root)
    return sellers.seller_response_time(r["order_reviews"], r["order_lines"])


def open_orders_daily(spark: SparkSession, root: str) -> DataFrame:
    return delivery.open_orders_daily(read_raw(spark, root)["purchase_orders"])


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return revenue.products_bought_together(s.fact, s.dim_product)


def revenue_growth_drivers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return growth.revenue_growth_drivers(s.fact, s.dim_seller, s.dim_product, s.dim_customer)


def sales_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return growth.sales_level_shifts(s.fact, s.dim_customer, s.dim_product)


def seller_score_gap(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sellers.seller_score_gap(s.fact, s.dim_seller)


def dormant_buyer_offers(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return offers.dormant_buyer_offers(s.fact, s.dim_customer, s.dim_product)


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sellers.seller_scorecard(s.fact, s.dim_seller)


def top_categories_by_state(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return sellers.top_categories_by_state(s.fact, s.dim_customer, s.dim_product)


# Customers -----------------------------------------------------------------------


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_segments(s.fact, s.dim_customer)


def customer_segments_dashboard(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_segments_dashboard(s.fact, s.dim_customer)


def acquisition_curve(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.acquisition_curve(s.fact, s.dim_customer)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.repeat_purchase_rate(s.fact, s.dim_customer)


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.customer_order_history(s.fact, s.dim_customer)


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.monthly_cohort_retention(s.fact, s.dim_customer)


def time_between_orders(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.time_between_orders(s.fact, s.dim_customer)


def person_location_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Builds and stores the history (with each run's last order, which later batches
    extend through `customers.extend_location_history`), and returns it read back."""
    from marketlens.session import scratch_path
    from marketlens.sources.storage import read_table, write_table

    r = read_raw(spark, root)
    work = scratch_path(spark, "location-history")
    write_table(customers.location_history(customers.located_orders(r["purchase_orders"], r["buyers"])), work,
                "history")
    return read_table(spark, work, "history").select(*customers.HISTORY_COLUMNS).orderBy(
        "customer_unique_id", "valid_from"
    )


def geo_rollup(spark: SparkSession, root: str) -> DataFrame:
    s = _star(spark, root)
    return customers.geo_rollup(s.fact, s.dim_customer)


def customer_segment_migration(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import migration

    s = _star(spark, root)
    return migration.customer_segment_migration(s.fact, s.dim_customer)


def review_word_contrast(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import review_words

    return review_words.review_word_contrast(read_raw(spark, root)["order_reviews"])


# Storage and build ---------------------------------------------------------------
#
# These reports write: each run stores its output in a fresh folder below the
# session's checkpoint directory and returns what it reads back.


def star_schema_build(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.plans.build import star_schema_build as build
    from marketlens.session import scratch_path

    return build(spark, root, scratch_path(spark, "star"), namespace="marketlens_star")


def star_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.plans.build import star_integrity_report as report
    from marketlens.plans.build import store_star
    from marketlens.session import scratch_path

    raw = read_raw(spark, root)
    stored = store_star(spark, raw, scratch_path(spark, "star"))
    return report(raw, stored)


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.session import scratch_path
    from marketlens.sources.storage import parquet_overwrite as store

    return store(read_raw(spark, root), scratch_path(spark, "raw"))


def catalog_register(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.session import scratch_path
    from marketlens.sources.storage import catalog_register as register
    from marketlens.sources.storage import parquet_overwrite as store

    out = scratch_path(spark, "raw")
    store(read_raw(spark, root), out).collect()
    return register(spark, out, "marketlens_raw")


def raw_validation_quarantine(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.plans.quarantine import quarantine_raw
    from marketlens.session import scratch_path

    return quarantine_raw(spark, read_raw(spark, root), scratch_path(spark, "quarantine"))


def fact_year_refresh(spark: SparkSession, root: str, years: tuple[int, ...] = (2018,)) -> DataFrame:
    """Stores the fact by purchase year, refreshes `years` and reports every year from the store."""
    from marketlens.plans import yearly_fact
    from marketlens.session import scratch_path

    raw, path = read_raw(spark, root), scratch_path(spark, "fact-by-year")
    yearly_fact.store_fact(raw, path)
    yearly_fact.refresh_years(spark, raw, path, years)
    return yearly_fact.yearly_totals(spark, path, years)


# Geography and approximate aggregates ----------------------------------------------


def dim_zip(spark: SparkSession, root: str) -> DataFrame:
    """Stores the zip dimension and returns it read back."""
    from marketlens.operators import zips
    from marketlens.session import scratch_path
    from marketlens.sources.storage import read_table, write_table

    raw, work = read_raw(spark, root), scratch_path(spark, "zips")
    write_table(zips.dim_zip(raw["geolocation"], raw["buyers"], raw["sellers"]), work, "dim_zip")
    return read_table(spark, work, "dim_zip")


def geo_point_validation(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import geo
    from marketlens.session import scratch_path
    from marketlens.sources.storage import write_table

    points = read_raw(spark, root)["geolocation"]
    write_table(geo.outside_points(points), scratch_path(spark, "geo"), "outside_points")
    return geo.geo_point_validation(points)


def zip_centroid_iterative_trim(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import geo

    return geo.zip_centroid_iterative_trim(read_raw(spark, root)["geolocation"])


def approx_distinct_buyers_by_month(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import approx

    s = _star(spark, root)
    return approx.approx_distinct_buyers_by_month(s.fact, s.dim_customer)


def approx_delivery_quantiles(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import approx

    s = _star(spark, root)
    return approx.approx_delivery_quantiles(s.fact, s.dim_customer)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import approx

    s = _star(spark, root)
    return approx.approx_top_products(s.fact, s.dim_product)


# Streaming -------------------------------------------------------------------------
#
# Each report streams one raw table from its stored file(s) to completion into a fresh
# folder below the checkpoint directory, then reads the stored result.


def _arrivals(spark: SparkSession, root: str, table: str) -> tuple[str, str | None]:
    """The folder in which the table's files arrive, and their name if it holds other files too."""
    import os

    from marketlens.schemas import RAW_SCHEMAS

    path = os.path.join(root, f"{table}.parquet")
    files = spark.read.schema(RAW_SCHEMAS[table]).parquet(path).inputFiles()
    if [os.path.basename(f) for f in files] == [os.path.basename(path)]:  # a single file, not a folder of them
        return root, os.path.basename(path)
    return path, None


def _stream_to_end(spark: SparkSession, root: str, table: str, start, finish) -> DataFrame:
    from marketlens.session import scratch_path

    work = scratch_path(spark, f"stream-{table}")
    source, file_glob = _arrivals(spark, root, table)
    start(spark, source, f"{work}/sink", f"{work}/checkpoint", file_glob=file_glob).awaitTermination()
    return finish(spark, f"{work}/sink")


def streaming_order_ingest(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.streaming import jobs

    return _stream_to_end(spark, root, "purchase_orders", jobs.start_order_ingest, jobs.ingested_orders)


def streaming_daily_order_counts(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.streaming import jobs

    return _stream_to_end(spark, root, "purchase_orders", jobs.start_daily_order_counts, jobs.daily_order_counts)


def streaming_seller_running_totals(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.streaming import jobs

    return _stream_to_end(spark, root, "order_lines", jobs.start_seller_running_totals, jobs.seller_running_totals)


def streaming_review_score_updates(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.streaming import jobs

    return _stream_to_end(spark, root, "order_reviews", jobs.start_review_score_updates, jobs.review_scores)


def streaming_order_line_join(spark: SparkSession, root: str) -> DataFrame:
    """Orders and order lines, each read as a stream, joined as they arrive."""
    from marketlens.session import scratch_path
    from marketlens.streaming import jobs

    work = scratch_path(spark, "stream-order-lines")
    (orders, order_glob), (lines, line_glob) = (_arrivals(spark, root, t) for t in ("purchase_orders", "order_lines"))
    jobs.start_order_line_join(
        spark, orders, lines, f"{work}/sink", f"{work}/checkpoint", order_glob=order_glob, line_glob=line_glob
    ).awaitTermination()
    return jobs.joined_order_lines(spark, f"{work}/sink")


# Models --------------------------------------------------------------------------


def _order_features(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import models

    s = _star(spark, root)
    return models.order_features(s.fact, s.dim_customer, s.dim_seller, s.dim_product)


def _model_run(spark: SparkSession, root: str, train) -> tuple[DataFrame, DataFrame]:
    import os

    from marketlens.session import scratch_path
    from marketlens.sources.storage import read_table, write_table

    work = scratch_path(spark, "model")
    write_table(_order_features(spark, root), work, "features")
    features = read_table(spark, work, "features")
    predictions, evaluation = train(features, model_path=os.path.join(work, "model"))
    write_table(evaluation, work, "evaluation")
    return predictions, evaluation


def delivery_time_model(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import models

    return _model_run(spark, root, models.delivery_time_model)[0]


def delivery_time_model_evaluation(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import models

    return _model_run(spark, root, models.delivery_time_model)[1]


def low_review_classifier(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import models

    return _model_run(spark, root, models.low_review_classifier)[0]


def low_review_classifier_evaluation(spark: SparkSession, root: str) -> DataFrame:
    from marketlens.operators import models

    return _model_run(spark, root, models.low_review_classifier)[1]
