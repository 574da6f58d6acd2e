"""Upserting later deliveries into Silver and refreshing the daily Gold table.

Silver is stored partitioned by ``event_date``.  Because the event key
contains the event time, two rows can only be duplicates if they share a
date, so a delivery touches only the date partitions it has rows for: those
partitions are read (partition pruning), united with the cleaned delivery,
deduplicated with the Silver survivor rule and written back with dynamic
partition overwrite.  All other partitions are never read or rewritten.

Merging is idempotent: the survivor of a key is the minimum over every copy
seen, so merging the same rows again changes nothing.  To survive a stop in
the middle of replacing partitions, the merged partitions are first written
completely to a staging folder; a restart that finds a committed, unapplied
staging folder applies it instead of recomputing from a half-replaced Silver.
If Silver has been built anew since, the staged rows are out of date and are ignored.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.clean import (
    SILVER_EVENTS_MERGED_SQL,
    dedup_events,
    over_merged_silver,
    silver_events,
    split_category,
)
from shoplake.operators.gold import GOLD_DAILY_SALES_TREND_BODY, gold_daily_sales_trend
from shoplake.schema import SILVER_COLUMNS, SILVER_SCHEMA
from shoplake.session import materialize, small_splits
from shoplake.sources import fs
from shoplake.sources.layers import read_layer, write_layer

log = logging.getLogger("shoplake")

DAILY_COLUMNS = [
    "event_date",
    "views",
    "carts",
    "purchases",
    "revenue",
    "view_to_purchase_rate",
    "cart_to_purchase_rate",
    "average_purchase_price",
    "prev_day_views",
    "prev_day_carts",
]


def write_silver(silver: DataFrame, silver_path: str, dynamic: bool = False) -> None:
    """Write Silver partitioned by event_date, rows clustered by time inside each file."""
    ordered = silver.select(*SILVER_COLUMNS).sortWithinPartitions("event_date", "event_time")
    with small_splits(silver.sparkSession):
        write_layer(ordered, silver_path, partition_by=["event_date"], dynamic=dynamic)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Stored Silver with its declared schema and column order."""
    return read_layer(spark, silver_path, SILVER_SCHEMA)


def read_as_written(spark: SparkSession, silver_path: str) -> DataFrame:
    """Stored Silver with the columns and types its files really have, for checking them.

    A layer without rows has no files, and so the declared schema.
    """
    try:
        return spark.read.parquet(silver_path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return read_silver(spark, silver_path)


def _dates_literal(dates: list[dt.date]):
    return [F.lit(d) for d in dates]


def merge_delivery(
    spark: SparkSession, silver_path: str, delivery: DataFrame, staging_path: str
) -> list[dt.date]:
    """Upsert raw or Bronze rows of a delivery into the Silver layer at ``silver_path``.

    A merge that an earlier call staged but did not finish is applied first, unless Silver
    was rebuilt after it.  Returns the event dates touched by either (bounded by the calendar).
    """
    dates = set()
    if _is_pending(spark, silver_path, staging_path):
        log.info("finishing the merge staged in %s", staging_path)
        dates |= _apply_staged(spark, silver_path, staging_path)
    # Silver written by an earlier merge has no _SUCCESS marker of its own
    # (dynamic partition overwrite commits through a temporary folder), so
    # the folder itself tells whether there is stored Silver to merge with.
    if not fs.exists(spark, silver_path):
        # Nothing to merge with, so nothing to stage: if this stops halfway, the same delivery
        # is merged with the dates that were written, and changes nothing in them.
        write_silver(silver_events(delivery, by_time=True), silver_path, dynamic=True)
        return _dates(read_silver(spark, silver_path)) if fs.exists(spark, silver_path) else []
    # The delivery is cleaned once; its dates and the merge both come from the written rows.
    cleaned = materialize(silver_events(delivery))
    touched = _dates(cleaned)
    if touched:
        stored = read_silver(spark, silver_path).where(F.col("event_date").isin(_dates_literal(touched)))
        # The category levels follow from the code, so they are left out of the shuffle.
        copies = stored.unionByName(cleaned).drop("category_level_1", "category_level_2", "category_level_3")
        write_silver(split_category(dedup_events(copies, by_time=True)), staging_path)
        dates |= _apply_staged(spark, silver_path, staging_path)
    return sorted(dates)


def _dates(silver: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in silver.select("event_date").distinct().collect())


def _is_pending(spark: SparkSession, silver_path: str, staging_path: str) -> bool:
    """Whether a merge is staged for the Silver of now, and not yet applied.

    A full build of Silver leaves a ``_SUCCESS`` marker, which merges do not touch.
    """
    staged, built = (f"{path.rstrip('/')}/_SUCCESS" for path in (staging_path, silver_path))
    if not fs.exists(spark, staged) or fs.exists(spark, f"{staging_path.rstrip('/')}/_APPLIED"):
        return False
    return not fs.exists(spark, built) or fs.modified(spark, built) <= fs.modified(spark, staged)


def _apply_staged(spark: SparkSession, silver_path: str, staging_path: str) -> set[dt.date]:
    """Replace the staged dates in Silver and mark the staging folder as applied."""
    staged = read_silver(spark, staging_path)
    dates = set(_dates(staged))
    write_silver(staged, silver_path, dynamic=True)
    fs.touch(spark, f"{staging_path.rstrip('/')}/_APPLIED")
    return dates


def affected_daily_dates(changed: list[dt.date]) -> list[dt.date]:
    """Dates whose daily row can change: each changed date and the day after it."""
    out = set(changed)
    out.update(d + dt.timedelta(days=1) for d in changed)
    return sorted(out)


def write_daily(daily: DataFrame, daily_path: str, dynamic: bool = False) -> None:
    """Store the daily Gold table partitioned by event_date."""
    write_layer(daily.select(*DAILY_COLUMNS), daily_path, partition_by=["event_date"], dynamic=dynamic)


def read_daily(spark: SparkSession, daily_path: str) -> DataFrame:
    """The stored daily table; its types are declared, as a table without rows has no files to take them from."""
    no_events = spark.createDataFrame([], SILVER_SCHEMA)
    return read_layer(spark, daily_path, gold_daily_sales_trend(no_events).select(*DAILY_COLUMNS).schema)


def refresh_daily(
    spark: SparkSession, silver_path: str, daily_path: str, changed: list[dt.date]
) -> list[dt.date]:
    """Recompute the daily rows of the affected dates from Silver and replace only those partitions.

    Silver is read for the affected dates and the day before each (for the
    previous-day columns), by partition pruning.
    """
    affected = affected_daily_dates(changed)
    if not affected:
        return []
    needed = sorted(set(affected) | {d - dt.timedelta(days=1) for d in affected})
    silver = read_silver(spark, silver_path).where(F.col("event_date").isin(_dates_literal(needed)))
    daily = gold_daily_sales_trend(silver).where(F.col("event_date").isin(_dates_literal(affected)))
    write_daily(daily, daily_path, dynamic=True)
    return affected


# DuckDB statements of the merged results over the views ``shop_events`` and ``log_increment``.
SILVER_INCREMENTAL_MERGE_SQL = SILVER_EVENTS_MERGED_SQL
GOLD_DAILY_INCREMENTAL_REFRESH_SQL = over_merged_silver(GOLD_DAILY_SALES_TREND_BODY)
