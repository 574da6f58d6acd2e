"""Runnable jobs: each takes a Spark session and the folder holding the delivered
tables (``shop_events``, ``log_increment``, ``purchase_export``,
``brand_picks`` as ``<name>.parquet``) and returns its result as a DataFrame.

Jobs whose result is a stored layer write it under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return it as read back.
Jobs over Silver read the stored Silver layer of the raw log, which is built
once per version of the raw files (see :func:`silver`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import asof, customers, engagement, feed, gold, journeys, lifetime, market, merchandising, paths, prediction, pricing, profile, quality, reconcile, sessions, shifts, traffic, trends
from shoplake.operators.clean import invalid_events, silver_data, silver_events as clean_to_silver
from shoplake.plans import batch, incremental
from shoplake.schema import EVENT_KEY
from shoplake.session import materialize, use_utc, work_path
from shoplake.sources import bronze, fs, inspect, sample
from shoplake.sources.layers import read_layer, write_layer
from shoplake.sources.tables import (
    read_brand_picks,
    read_purchase_export,
    read_raw_log,
    read_raw_with_lineage,
    table_path,
)

RAW_LOG = "shop_events"
INCREMENT = "log_increment"
PURCHASE_EXPORT = "purchase_export"
BRAND_PICKS = "brand_picks"
HEAD_SAMPLE_ROWS = 100_000


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log as delivered."""
    use_utc(spark)
    return read_raw_log(spark, table_path(data_dir, RAW_LOG))


def silver_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver over the raw log, as a lazy plan."""
    use_utc(spark)
    return clean_to_silver(read_raw_with_lineage(spark, table_path(data_dir, RAW_LOG)))


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored Silver layer of the raw log, built first if the raw files changed.

    Analyses read Silver as the layered design intends: it is cleaned and
    deduplicated once per version of the raw files (identified by their
    names, sizes and modification times) and then read by every Gold job,
    with row groups skipped by date through their statistics.
    """
    use_utc(spark)
    raw_path = table_path(data_dir, RAW_LOG)
    path = work_path(spark, data_dir, "silver", fs.fingerprint(spark, raw_path))
    if not fs.is_complete(spark, path):
        batch.build_silver(read_raw_with_lineage(spark, raw_path), path, by_date=False)
    return incremental.read_silver(spark, path)


def _stored(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Write a Gold table (replacing an earlier one) and return it as read back."""
    path = work_path(spark, data_dir, "gold", name)
    write_layer(df, path)
    return read_layer(spark, path).select(*df.columns)


# Gold tables ---------------------------------------------------------------

def gold_event_funnel(spark, data_dir):
    return _stored(spark, data_dir, "gold_event_funnel", gold.gold_event_funnel(silver(spark, data_dir)))


def gold_daily_sales_trend(spark, data_dir):
    return _stored(spark, data_dir, "gold_daily_sales_trend", gold.gold_daily_sales_trend(silver(spark, data_dir)))


def gold_hourly_behavior(spark, data_dir):
    return _stored(spark, data_dir, "gold_hourly_behavior", gold.gold_hourly_behavior(silver(spark, data_dir)))


def gold_brand_performance(spark, data_dir):
    return _stored(spark, data_dir, "gold_brand_performance", gold.gold_brand_performance(silver(spark, data_dir)))


def gold_category_performance(spark, data_dir):
    return _stored(
        spark, data_dir, "gold_category_performance", gold.gold_category_performance(silver(spark, data_dir))
    )


def gold_product_performance(spark, data_dir):
    return _stored(
        spark, data_dir, "gold_product_performance", gold.gold_product_performance(silver(spark, data_dir))
    )


def gold_session_summary(spark, data_dir):
    return _stored(spark, data_dir, "gold_session_summary", gold.gold_session_summary(silver(spark, data_dir)))


def gold_cohort_retention(spark, data_dir):
    return _stored(spark, data_dir, "gold_cohort_retention", gold.gold_cohort_retention(silver(spark, data_dir)))


def gold_rfm_segments(spark, data_dir):
    return _stored(spark, data_dir, "gold_rfm_segments", gold.gold_rfm_segments(silver(spark, data_dir)))


# Analyses over Silver and Gold ---------------------------------------------

def session_comparison(spark, data_dir):
    return sessions.session_comparison(gold.gold_session_summary(silver(spark, data_dir)))


def approx_session_medians(spark, data_dir):
    return sessions.session_comparison(gold.gold_session_summary(silver(spark, data_dir)), approx=True)


def purchase_session_rate(spark, data_dir):
    return sessions.purchase_session_rate(gold.gold_session_summary(silver(spark, data_dir)))


def user_first_purchase(spark, data_dir):
    return gold.user_first_purchase(silver(spark, data_dir))


def cohort_ranking(spark, data_dir):
    return customers.cohort_ranking(gold.gold_cohort_retention(silver(spark, data_dir)))


def retention_curve(spark, data_dir):
    return customers.retention_curve(gold.gold_cohort_retention(silver(spark, data_dir)))


def top_customers(spark, data_dir):
    return customers.top_customers(gold.gold_rfm_segments(silver(spark, data_dir)))


def rfm_segment_summary(spark, data_dir):
    return customers.rfm_segment_summary(gold.gold_rfm_segments(silver(spark, data_dir)))


def approx_rfm_segments(spark, data_dir):
    return gold.gold_rfm_segments(silver(spark, data_dir), approx=True)


def revenue_per_purchasing_user(spark, data_dir):
    return customers.revenue_per_purchasing_user(silver(spark, data_dir))


def brand_high_view_low_purchase(spark, data_dir):
    return market.brand_high_view_low_purchase(gold.gold_brand_performance(silver(spark, data_dir)))


def approx_high_view_low_purchase(spark, data_dir):
    return gold.gold_product_performance(silver(spark, data_dir), approx=True)


def top_performers(spark, data_dir):
    s = silver(spark, data_dir)
    return market.top_performers(
        {
            "brand": gold.gold_brand_performance(s),
            "category_code": gold.gold_category_performance(s),
            "product_id": gold.performance(s, "product_id"),
        }
    )


def brand_price_volume(spark, data_dir):
    return market.brand_price_volume(gold.gold_brand_performance(silver(spark, data_dir)))


def brand_comparison(spark, data_dir):
    picks = read_brand_picks(spark, table_path(data_dir, BRAND_PICKS))
    return market.brand_comparison(gold.gold_brand_performance(silver(spark, data_dir)), picks)


def cart_dropoff(spark, data_dir):
    return market.cart_dropoff(silver(spark, data_dir))


def category_level_performance(spark, data_dir):
    return market.category_level_performance(silver(spark, data_dir))


def first_view_lag(spark, data_dir):
    return asof.first_view_lag(silver(spark, data_dir))


def last_cart_lag(spark, data_dir):
    return asof.last_cart_lag(silver(spark, data_dir))


def purchase_lag_in_session(spark, data_dir):
    return asof.purchase_lag_in_session(silver(spark, data_dir))


def _daily(spark, data_dir):
    """The daily table, written once for analyses that compare its days with each other."""
    return materialize(gold.gold_daily_sales_trend(silver(spark, data_dir)))


def lagged_interest_signal(spark, data_dir):
    return trends.lagged_interest_signal(_daily(spark, data_dir))


def peak_periods(spark, data_dir):
    s = silver(spark, data_dir)
    return trends.peak_periods(gold.gold_daily_sales_trend(s), gold.gold_hourly_behavior(s))


def revenue_growth_drivers(spark, data_dir):
    return trends.revenue_growth_drivers(_daily(spark, data_dir))


def cart_purchase_divergence(spark, data_dir):
    return trends.cart_purchase_divergence(_daily(spark, data_dir))


def weekday_hour_activity(spark, data_dir):
    return trends.weekday_hour_activity(silver(spark, data_dir))


def session_funnel_by_hour(spark, data_dir):
    return sessions.session_funnel_by_hour(gold.gold_session_summary(silver(spark, data_dir)))


def brand_drilldown(spark, data_dir):
    return market.brand_drilldown(silver(spark, data_dir))


def purchase_export_reconciliation(spark, data_dir):
    export = read_purchase_export(spark, table_path(data_dir, PURCHASE_EXPORT))
    return reconcile.purchase_export_reconciliation(silver(spark, data_dir), export)


def repeat_purchase_interval(spark, data_dir):
    return customers.repeat_purchase_interval(silver(spark, data_dir))


def abandoned_carts(spark, data_dir):
    return merchandising.abandoned_carts(silver(spark, data_dir))


def also_bought_products(spark, data_dir):
    return merchandising.also_bought_products(silver(spark, data_dir))


def price_band_conversion(spark, data_dir):
    return merchandising.price_band_conversion(silver(spark, data_dir))


def crawler_adjusted_funnel(spark, data_dir):
    return traffic.crawler_adjusted_funnel(silver(spark, data_dir))


def category_code_recovery(spark, data_dir):
    """Write Silver with recovered category codes; return what was recovered per category id."""
    s = silver(spark, data_dir)
    usage = merchandising.category_code_usage(s)
    codes = merchandising.category_codes(usage)
    write_layer(merchandising.with_recovered_codes(s, codes), work_path(spark, data_dir, "layers", "silver_recovered"))
    return merchandising.category_code_recovery(usage, codes)


# Profiling -----------------------------------------------------------------

def event_type_distribution(spark, data_dir):
    return profile.event_type_distribution(raw(spark, data_dir))


def cardinality_overview(spark, data_dir):
    return profile.cardinality_overview(raw(spark, data_dir))


def approx_cardinality_overview(spark, data_dir):
    return profile.cardinality_overview(raw(spark, data_dir), approx=True)


def silver_cardinality_overview(spark, data_dir):
    return profile.cardinality_overview(silver(spark, data_dir))


def silver_time_range(spark, data_dir):
    return profile.time_range(silver(spark, data_dir))


def price_stats(spark, data_dir):
    return profile.price_stats(raw(spark, data_dir))


def invalid_price_counts(spark, data_dir):
    return profile.invalid_price_counts(raw(spark, data_dir))


def missing_value_report(spark, data_dir):
    return profile.missing_counts(raw(spark, data_dir))


def duplicate_report(spark, data_dir):
    return profile.duplicate_report(raw(spark, data_dir))


def top_brands(spark, data_dir):
    return profile.top_brands(raw(spark, data_dir))


def top_category_codes(spark, data_dir):
    return profile.top_category_codes(raw(spark, data_dir))


def top_category_level_1(spark, data_dir):
    return profile.top_category_level_1(silver(spark, data_dir))


def raw_profile_report(spark, data_dir):
    return profile.raw_profile_report(raw(spark, data_dir))


def silver_event_type_counts(spark, data_dir):
    return profile.event_type_counts(silver(spark, data_dir))


def silver_missing_report(spark, data_dir):
    return quality.silver_missing_report(silver(spark, data_dir))


def silver_unknown_counts(spark, data_dir):
    return quality.unknown_counts(silver(spark, data_dir))


def cleaning_summary(spark, data_dir):
    return profile.cleaning_summary(raw(spark, data_dir), silver(spark, data_dir))


def clickstream_sql_max_category(spark, data_dir):
    return profile.sql_query(
        raw(spark, data_dir), "SELECT max(category_code) AS max_category_code FROM clickstream"
    )


def preview_rows(spark, data_dir, n: int = 5):
    return profile.preview_rows(silver(spark, data_dir), n, EVENT_KEY)


def _delivered(spark, data_dir, names):
    return {name: inspect.read_as_delivered(spark, table_path(data_dir, name)) for name in names}


def source_event_type_counts(spark, data_dir):
    return inspect.source_event_type_counts(_delivered(spark, data_dir, [RAW_LOG, INCREMENT, PURCHASE_EXPORT]))


def raw_source_inspection(spark, data_dir):
    """Columns, types and row counts; event type counts of the sources that have them are written beside."""
    sources = _delivered(spark, data_dir, [RAW_LOG, PURCHASE_EXPORT])
    counts = inspect.source_event_type_counts(sources)
    if counts is not None:
        write_layer(counts, work_path(spark, data_dir, "inspection", "event_type_counts"))
    return inspect.inspect_sources(sources)


# Layers --------------------------------------------------------------------

def bronze_ingest(spark, data_dir):
    use_utc(spark)
    return bronze.bronze_ingest(
        spark, table_path(data_dir, RAW_LOG), work_path(spark, data_dir, "layers", "bronze")
    )


def silver_events(spark, data_dir):
    b = bronze_ingest(spark, data_dir)
    path = work_path(spark, data_dir, "layers", "silver")
    batch.build_silver(b, path)
    return incremental.read_silver(spark, path)


def silver_quality_gate(spark, data_dir):
    silver_events(spark, data_dir)
    return quality.silver_quality_gate(incremental.read_as_written(spark, work_path(spark, data_dir, "layers", "silver")))


def invalid_event_quarantine(spark, data_dir):
    """Write the raw rows that cleaning rejects, with the columns at fault, and return them."""
    found = invalid_events(raw(spark, data_dir))
    path = work_path(spark, data_dir, "layers", "quarantine")
    write_layer(found, path)
    return read_layer(spark, path, found.schema)


def head_sample(spark, data_dir, n: int = HEAD_SAMPLE_ROWS):
    return sample.head_sample(
        spark,
        table_path(data_dir, RAW_LOG),
        work_path(spark, data_dir, "samples", f"head_{n}"),
        n,
    )


def clickstream_batch_run(spark, data_dir):
    return batch.run_batch(spark, table_path(data_dir, RAW_LOG), work_path(spark, data_dir, "batch"))


def delivery_refresh_run(spark, data_dir):
    root = work_path(spark, data_dir, "delivery_refresh")
    batch.run_batch(spark, table_path(data_dir, RAW_LOG), root)
    return batch.refresh_with_delivery(spark, table_path(data_dir, INCREMENT), root)


def _initial_layers(spark, data_dir, root):
    """Bronze and Silver over the raw log, as the state a later delivery is merged into."""
    use_utc(spark)
    b = bronze.bronze_ingest(spark, table_path(data_dir, RAW_LOG), f"{root}/bronze/{RAW_LOG}")
    batch.build_silver(b, f"{root}/silver")
    return f"{root}/silver"


def _merge_increment(spark, data_dir, root, silver_path):
    delivery = bronze.bronze_ingest(spark, table_path(data_dir, INCREMENT), f"{root}/bronze/{INCREMENT}")
    return incremental.merge_delivery(spark, silver_path, delivery, f"{root}/staging/{INCREMENT}")


def silver_incremental_merge(spark, data_dir):
    root = work_path(spark, data_dir, "incremental_merge")
    silver_path = _initial_layers(spark, data_dir, root)
    _merge_increment(spark, data_dir, root, silver_path)
    return silver_data(incremental.read_silver(spark, silver_path))


def gold_daily_incremental_refresh(spark, data_dir):
    root = work_path(spark, data_dir, "incremental_refresh")
    silver_path = _initial_layers(spark, data_dir, root)
    daily_path = f"{root}/gold/gold_daily_sales_trend"
    incremental.write_daily(gold.gold_daily_sales_trend(incremental.read_silver(spark, silver_path)), daily_path)
    changed = _merge_increment(spark, data_dir, root, silver_path)
    incremental.refresh_daily(spark, silver_path, daily_path, changed)
    return incremental.read_daily(spark, daily_path)


def bronze_delivery_history(spark, data_dir):
    """Bronze with the log and a later delivery, each row as delivered; Silver is rebuilt from all of it."""
    root = work_path(spark, data_dir, "bronze_history")
    layers = batch.layer_paths(root)
    use_utc(spark)
    bronze.land_delivery(spark, table_path(data_dir, RAW_LOG), layers["bronze"], first=True)
    bronze.land_delivery(spark, table_path(data_dir, INCREMENT), layers["bronze"])
    batch.rebuild_silver(spark, root)
    return bronze.read_bronze(spark, layers["bronze"])


# Journeys, prices and engagement over time ----------------------------------

def ordered_session_funnel(spark, data_dir):
    return journeys.ordered_session_funnel(silver(spark, data_dir))


def cart_to_purchase_survival(spark, data_dir):
    return journeys.cart_to_purchase_survival(silver(spark, data_dir))


def price_history_intervals(spark, data_dir):
    return pricing.price_history_intervals(silver(spark, data_dir))


def price_response(spark, data_dir):
    return pricing.price_response(silver(spark, data_dir))


def silver_change_feed(spark, data_dir):
    """What the later delivery inserts or corrects in the Silver of the log."""
    delivered = materialize(clean_to_silver(read_raw_log(spark, table_path(data_dir, INCREMENT))))
    return feed.silver_change_feed(silver(spark, data_dir), delivered)


def active_buyers_any_range(spark, data_dir, ranges=None):
    """Buyers in each range of dates (range_start, range_end), or in the last 1, 7 and 28 days up to each date.

    The sketches are stored once per version of the raw log and serve every later range.
    """
    path = work_path(spark, data_dir, "buyer_sketches", fs.fingerprint(spark, table_path(data_dir, RAW_LOG)))
    if not fs.is_complete(spark, path):
        write_layer(engagement.daily_buyer_sketches(silver(spark, data_dir)), path)
    sketches = spark.read.schema("event_date date, buyers binary").parquet(path)
    return engagement.active_buyers(sketches, engagement.trailing_ranges(sketches) if ranges is None else ranges)


def conversion_change_points(spark, data_dir):
    return shifts.conversion_change_points(silver(spark, data_dir))


def purchase_path_value(spark, data_dir):
    return paths.purchase_path_value(silver(spark, data_dir))


def next_week_buyers(spark, data_dir):
    return prediction.next_week_buyers(silver(spark, data_dir))


def expected_customer_value(spark, data_dir):
    return lifetime.expected_customer_value(silver(spark, data_dir))
