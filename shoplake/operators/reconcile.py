"""Reconciliation of the shop's purchase export with the purchases of the event log.

The export has no ``event_type`` column, so a purchase is identified by the
event key without it: (event_time, product_id, user_id, user_session).  The
export is cleaned by the same rules as Silver (every row taken as a
purchase); repeated export rows count once and keep their lowest price, as
Silver's survivor rule does.

Both sides are tagged and stacked, then grouped once on the purchase key.
That single hash shuffle finds keys present on one side only, collapses the
export's repeats and compares prices; the key contains the event instant, so
no shopper or product concentrates rows in one task.  No join is needed, and
the per-day summary that follows is a partial aggregation over at most one
group per calendar day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import money_sum
from shoplake.operators.clean import SILVER_EVENTS_SQL, clean_events, over_silver
from shoplake.schema import RAW_COLUMNS

PURCHASE_KEY = ["event_time", "product_id", "user_id", "user_session"]


def export_as_events(export: DataFrame) -> DataFrame:
    """Export rows in the raw log's column order, each one a purchase."""
    return export.withColumn("event_type", F.lit("purchase")).select(*RAW_COLUMNS)


def purchase_export_reconciliation(silver: DataFrame, export: DataFrame) -> DataFrame:
    """Per event date: purchases in the export, in the log, in both, in one side only,
    matched purchases whose prices differ, and the revenue found on one side only."""
    from_export = clean_events(export_as_events(export)).select(
        *PURCHASE_KEY, "price", F.lit(True).alias("_export")
    )
    from_log = silver.where(F.col("event_type") == "purchase").select(
        *PURCHASE_KEY, "price", F.lit(False).alias("_export")
    )
    keyed = (
        from_export.unionByName(from_log)
        .groupBy(*PURCHASE_KEY)
        .agg(
            F.bool_or("_export").alias("in_export"),
            F.bool_or(~F.col("_export")).alias("in_log"),
            F.min(F.when(F.col("_export"), F.col("price"))).alias("export_price"),
            F.min(F.when(~F.col("_export"), F.col("price"))).alias("log_price"),
        )
    )
    export_only = F.col("in_export") & ~F.col("in_log")
    log_only = F.col("in_log") & ~F.col("in_export")
    both = F.col("in_export") & F.col("in_log")
    return keyed.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.count_if("in_export").alias("export_purchases"),
        F.count_if("in_log").alias("log_purchases"),
        F.count_if(both).alias("matched_purchases"),
        F.count_if(export_only).alias("export_only_purchases"),
        F.count_if(log_only).alias("log_only_purchases"),
        F.count_if(both & (F.col("export_price") != F.col("log_price"))).alias("price_mismatches"),
        money_sum(F.when(export_only, F.col("export_price"))).alias("export_only_revenue"),
        money_sum(F.when(log_only, F.col("log_price"))).alias("log_only_revenue"),
    )


# DuckDB statement over the views ``shop_events`` and ``purchase_export``: the
# export is cleaned by the Silver statement with every row taken as a purchase.
_EXPORT_AS_EVENTS_SQL = (
    "(SELECT event_time, 'purchase' AS event_type, product_id, category_id, category_code, "
    "brand, price, user_id, user_session FROM purchase_export)"
)
_EXPORT_CLEAN_SQL = SILVER_EVENTS_SQL.replace("FROM shop_events", f"FROM {_EXPORT_AS_EVENTS_SQL}")

PURCHASE_EXPORT_RECONCILIATION_SQL = over_silver(
    f"""
WITH export AS ({_EXPORT_CLEAN_SQL}),
tagged AS (
  SELECT event_time, product_id, user_id, user_session, price, TRUE AS is_export FROM export
  UNION ALL
  SELECT event_time, product_id, user_id, user_session, price, FALSE FROM silver
  WHERE event_type = 'purchase'
), keyed AS (
  SELECT event_time, product_id, user_id, user_session,
    bool_or(is_export) AS e, bool_or(NOT is_export) AS l,
    min(CASE WHEN is_export THEN price END) AS ep,
    min(CASE WHEN NOT is_export THEN price END) AS lp
  FROM tagged GROUP BY event_time, product_id, user_id, user_session
)
SELECT CAST(event_time AS DATE) AS event_date,
  count_if(e) AS export_purchases,
  count_if(l) AS log_purchases,
  count_if(e AND l) AS matched_purchases,
  count_if(e AND NOT l) AS export_only_purchases,
  count_if(l AND NOT e) AS log_only_purchases,
  count_if(e AND l AND ep <> lp) AS price_mismatches,
  CAST(coalesce(sum(CASE WHEN e AND NOT l THEN CAST(ep AS DECIMAL(28, 6)) END), 0) AS DOUBLE)
    AS export_only_revenue,
  CAST(coalesce(sum(CASE WHEN l AND NOT e THEN CAST(lp AS DECIMAL(28, 6)) END), 0) AS DOUBLE)
    AS log_only_revenue
FROM keyed GROUP BY 1
"""
)
