"""Continuous versions of the ingest, Silver and Gold jobs (Structured Streaming).

The raw log is read as a file stream.  Progress lives in a checkpoint per job,
so a stopped job resumes where it left off:

* Bronze appends through the file sink, which commits each micro-batch exactly
  once (its metadata log lists only committed files).
* Silver is upserted per micro-batch with the same idempotent, date-partitioned
  merge as later deliveries; the Silver table itself is the deduplication
  state, so no row is ever dropped for arriving late, and a replayed batch
  changes nothing.
* The hourly and session tables keep one partial row per (hour) or
  (session, date) in tables partitioned by event date; each micro-batch
  recomputes only the dates it touched, from Silver.
* The funnel keeps the event keys it has seen in the state store
  (``dropDuplicates``) and a running count per event type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import count_type, ratio
from shoplake.functions.measures import money_sum, revenue_sum
from shoplake.operators.clean import SILVER_EVENTS_SQL, clean_events, over_silver, silver_data
from shoplake.operators.gold import GOLD_EVENT_FUNNEL_SQL, GOLD_SESSION_SUMMARY_SQL
from shoplake.plans.incremental import merge_delivery, read_silver
from shoplake.schema import BRONZE_SCHEMA, EVENT_KEY, RAW_COLUMNS, RAW_SCHEMA, SILVER_SCHEMA
from shoplake.session import small_splits, use_utc, work_path
from shoplake.sources import fs
from shoplake.sources.layers import read_layer, write_layer
from shoplake.sources.tables import table_path

RAW_LOG = "shop_events"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def raw_stream(spark: SparkSession, raw_path: str, files_per_trigger: int | None = None) -> DataFrame:
    """New raw rows as they are delivered, with lineage columns.

    ``raw_path`` is a folder that receives delivery files, or one file, in
    which case its folder is watched for files of that name.  A backlog is one batch
    unless ``files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    folder, name = raw_path.rstrip("/").rsplit("/", 1)
    if name.endswith(".parquet") and not fs.is_dir(spark, raw_path):
        reader = reader.option("pathGlobFilter", name)
        raw_path = folder
    stream = reader.parquet(raw_path)
    return stream.select(
        *RAW_COLUMNS,
        F.current_timestamp().alias("ingestion_time"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def run_until_drained(writer) -> None:
    """Process everything available now, then stop (the checkpoint keeps the position)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Bronze ----------------------------------------------------------------------

def stream_bronze(spark: SparkSession, raw_path: str, bronze_path: str, checkpoint: str) -> None:
    """Append new raw rows to Bronze; each micro-batch stamps its own ingestion time."""
    run_until_drained(
        raw_stream(spark, raw_path)
        .writeStream.format("parquet")
        .option("path", bronze_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


# Silver and the tables maintained from it ----------------------------------

def hourly_partials(silver: DataFrame) -> DataFrame:
    """Per one-hour window of event time: views, carts, purchases, exact revenue; with its date."""
    return silver.groupBy(F.window("event_time", "1 hour").alias("w"), "event_date").agg(
        count_type("view").alias("views"),
        count_type("cart").alias("carts"),
        count_type("purchase").alias("purchases"),
        revenue_sum().alias("revenue"),
    ).select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "views",
        "carts",
        "purchases",
        "revenue",
        "event_date",
    )


def session_partials(silver: DataFrame) -> DataFrame:
    """Per session and event date: first and last event, counts by type, exact revenue."""
    return silver.groupBy("user_session", "event_date").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        count_type("view").alias("view_count"),
        count_type("cart").alias("cart_count"),
        count_type("purchase").alias("purchase_count"),
        revenue_sum().alias("session_revenue"),
    )


def sessions_from_partials(partials: DataFrame) -> DataFrame:
    """Merge per-date session partials into the session summary."""
    merged = partials.groupBy("user_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("view_count").alias("view_count"),
        F.sum("cart_count").alias("cart_count"),
        F.sum("purchase_count").alias("purchase_count"),
        money_sum("session_revenue").alias("session_revenue"),
    )
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(60_000_000.0)
    return merged.select(
        "user_session",
        "session_start",
        "session_end",
        duration.alias("session_duration_minutes"),
        "event_count",
        "view_count",
        "cart_count",
        "purchase_count",
        (F.col("purchase_count") > 0).alias("has_purchase"),
        "session_revenue",
    )


def _refresh_dates(spark, silver_path, target_path, build, dates) -> None:
    if not dates:
        return
    touched = read_silver(spark, silver_path).where(F.col("event_date").isin([F.lit(d) for d in dates]))
    write_layer(build(touched), target_path, partition_by=["event_date"], dynamic=True)


def _maintained(spark: SparkSession, path: str, build) -> DataFrame:
    """A maintained table with the types of its builder; without rows so far, an empty one."""
    empty = build(spark.createDataFrame([], SILVER_SCHEMA))
    return read_layer(spark, path, empty.schema) if fs.exists(spark, path) else empty


def stream_silver(
    spark: SparkSession,
    raw_path: str,
    root: str,
    maintain: dict[str, callable] | None = None,
) -> str:
    """Upsert each micro-batch into Silver, then refresh the ``maintain`` tables for the dates it touched.

    ``maintain`` maps a table name (stored under ``root``) to a builder from
    Silver rows to rows partitioned by event_date.  Returns the Silver path.
    """
    silver_path = f"{root}/silver"
    maintain = maintain or {}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        dates = merge_delivery(session, silver_path, batch, f"{root}/staging/batch={batch_id}")
        for name, build in maintain.items():
            _refresh_dates(session, silver_path, f"{root}/{name}", build, dates)

    with small_splits(spark):
        run_until_drained(
            raw_stream(spark, raw_path)
            .writeStream.foreachBatch(upsert)
            .option("checkpointLocation", f"{root}/checkpoint")
        )
    return silver_path


# Funnel ----------------------------------------------------------------------

def funnel_from_counts(counts: DataFrame) -> DataFrame:
    """The funnel row from per-event-type counts."""
    totals = counts.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("event_type") == t, F.col("count"))), F.lit(0)).alias(n)
            for t, n in (("view", "views"), ("cart", "carts"), ("purchase", "purchases"))
        ]
    )
    return totals.select(
        "views",
        "carts",
        "purchases",
        ratio("carts", "views").alias("view_to_cart_rate"),
        ratio("purchases", "carts").alias("cart_to_purchase_rate"),
        ratio("purchases", "views").alias("view_to_purchase_rate"),
    )


def stream_funnel(spark: SparkSession, raw_path: str, root: str) -> str:
    """Count distinct valid events per type; the seen keys and counts live in the state store."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    counts_path = f"{root}/counts"
    counts = (
        clean_events(raw_stream(spark, raw_path))
        .dropDuplicates(EVENT_KEY)
        .groupBy("event_type")
        .count()
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_layer(batch, counts_path)

    run_until_drained(
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    return counts_path


# Jobs --------------------------------------------------------------------------

def streaming_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = work_path(spark, data_dir, "streaming", "bronze")
    stream_bronze(spark, table_path(data_dir, RAW_LOG), f"{root}/table", f"{root}/checkpoint")
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{root}/table")


def streaming_silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = work_path(spark, data_dir, "streaming", "silver")
    silver_path = stream_silver(spark, table_path(data_dir, RAW_LOG), root)
    if not fs.exists(spark, silver_path):
        return silver_data(spark.createDataFrame([], SILVER_SCHEMA))
    return silver_data(read_silver(spark, silver_path))


def streaming_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = work_path(spark, data_dir, "streaming", "hourly")
    stream_silver(spark, table_path(data_dir, RAW_LOG), root, {"hourly": hourly_partials})
    hourly = _maintained(spark, f"{root}/hourly", hourly_partials)
    return hourly.select(
        "window_start", "window_end", "views", "carts", "purchases", F.col("revenue").cast("double")
    )


def streaming_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = work_path(spark, data_dir, "streaming", "sessions")
    stream_silver(spark, table_path(data_dir, RAW_LOG), root, {"session_partials": session_partials})
    return sessions_from_partials(_maintained(spark, f"{root}/session_partials", session_partials))


def streaming_event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    root = work_path(spark, data_dir, "streaming", "funnel")
    counts_path = stream_funnel(spark, table_path(data_dir, RAW_LOG), root)
    return funnel_from_counts(spark.read.parquet(counts_path))


# DuckDB statements of the drained results over the view ``shop_events``: the
# streams must end with exactly the batch results.
STREAMING_SILVER_EVENTS_SQL = SILVER_EVENTS_SQL
STREAMING_EVENT_FUNNEL_SQL = GOLD_EVENT_FUNNEL_SQL
STREAMING_SESSION_SUMMARY_SQL = GOLD_SESSION_SUMMARY_SQL
STREAMING_HOURLY_ACTIVITY_SQL = over_silver(
    """
SELECT date_trunc('hour', event_time) AS window_start,
  date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
  count_if(event_type = 'view') AS views, count_if(event_type = 'cart') AS carts,
  count_if(event_type = 'purchase') AS purchases,
  coalesce(sum(CASE WHEN event_type = 'purchase' THEN price END), 0) AS revenue
FROM silver GROUP BY 1
"""
)
