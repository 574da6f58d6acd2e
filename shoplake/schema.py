"""Column names, declared schemas and domain constants shared by every layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the raw event log, in delivery order.
RAW_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "category_code",
    "brand",
    "price",
    "user_id",
    "user_session",
]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
    ]
)

# The purchase export has no event_type column and its own column order.
PURCHASE_EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_time", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_session", T.StringType()),
    ]
)

BRAND_PICKS_SCHEMA = T.StructType(
    [
        T.StructField("pick_id", T.LongType()),
        T.StructField("brand_name", T.StringType()),
    ]
)

LINEAGE_COLUMNS = ["ingestion_time", "source_file"]

BRONZE_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Silver: one valid event per event key, with lineage, date and category levels.
SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("category_code", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_session", T.StringType()),
        T.StructField("ingestion_time", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("category_level_1", T.StringType()),
        T.StructField("category_level_2", T.StringType()),
        T.StructField("category_level_3", T.StringType()),
    ]
)
SILVER_COLUMNS = SILVER_SCHEMA.fieldNames()
SILVER_DATA_COLUMNS = [c for c in SILVER_COLUMNS if c not in LINEAGE_COLUMNS]

# An event is identified by these five columns; price, brand and category are not part of it.
EVENT_KEY = ["event_time", "event_type", "product_id", "user_id", "user_session"]

# Among rows sharing an event key, the one with the lowest of these survives.
SURVIVOR_ORDER = ["price", "category_id", "category_code", "brand"]

# Columns a Silver row must have non-null.
REQUIRED_COLUMNS = [
    "event_time",
    "event_type",
    "product_id",
    "category_id",
    "price",
    "user_id",
    "user_session",
]

VALID_EVENT_TYPES = ["view", "cart", "purchase"]

# Filled into brand and category_code when they are missing.
UNKNOWN = "unknown"

# Exact text layout of event_time in the raw log.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# Names of the Gold tables built by the batch run, in build order.
GOLD_TABLES = [
    "gold_event_funnel",
    "gold_daily_sales_trend",
    "gold_hourly_behavior",
    "gold_brand_performance",
    "gold_category_performance",
    "gold_product_performance",
    "gold_session_summary",
    "gold_cohort_retention",
    "gold_rfm_segments",
]
