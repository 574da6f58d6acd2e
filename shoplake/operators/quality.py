"""Silver data-quality checks and the gate that must pass before Gold is built.

All data checks share one aggregate over Silver; schema checks read only the
DataFrame's schema.  Each check is a report row, so a failing check is data
a caller can act on, not console text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators.clean import over_silver
from shoplake.operators.profile import key_digest, missing_counts, missing_counts_sql, top_values_sql
from shoplake.schema import EVENT_KEY, RAW_COLUMNS, SILVER_COLUMNS, UNKNOWN, VALID_EVENT_TYPES
from shoplake.session import small_splits

GATE_CHECKS = ["columns", "types", "event_type", "price", "unique_key"]


class QualityGateError(RuntimeError):
    """Raised when Silver fails the gate; no Gold table may be written."""


def absent_columns(df: DataFrame, expected: list[str] | None = None) -> list[str]:
    """Expected column names missing from ``df``; extras and order are ignored."""
    have = set(df.columns)
    return [c for c in (expected or SILVER_COLUMNS) if c not in have]


def type_violations(df: DataFrame) -> int:
    """event_time must be TIMESTAMP (session time zone, not NTZ) and event_date DATE."""
    types = {f.name: f.dataType for f in df.schema.fields}
    bad = 0
    if not isinstance(types.get("event_time"), T.TimestampType):
        bad += 1
    if not isinstance(types.get("event_date"), T.DateType):
        bad += 1
    return bad


def _col_or_null(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None)


def _event_type_violations(df: DataFrame) -> F.Column:
    t = _col_or_null(df, "event_type")
    return F.count_if(t.isNull() | ~t.isin(VALID_EVENT_TYPES))


def _price_violations(df: DataFrame) -> F.Column:
    p = _col_or_null(df, "price")
    return F.count_if(p.isNull() | ~(p > 0))


def _distinct_keys(df: DataFrame) -> F.Column:
    return F.count_distinct(*key_digest(*[_col_or_null(df, c) for c in EVENT_KEY]))


def _report(df: DataFrame, check: str, extra: list[str] | None = None) -> DataFrame:
    return df.select(
        F.lit(check).alias("check"),
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
        *(extra or []),
    )


def check_event_types(silver: DataFrame) -> DataFrame:
    """Rows whose event type is null or not view, cart or purchase; passes at 0."""
    return _report(silver.agg(_event_type_violations(silver).alias("violations")), "event_type")


def check_prices(silver: DataFrame) -> DataFrame:
    """Rows with a null or non-positive price; passes at 0.  Also the lowest and highest price."""
    price = _col_or_null(silver, "price")
    agg = silver.agg(
        _price_violations(silver).alias("violations"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )
    return _report(agg, "price", ["min_price", "max_price"])


def check_unique_key(silver: DataFrame) -> DataFrame:
    """Rows minus distinct event keys (null parts equal); passes at 0."""
    agg = silver.agg(F.count(F.lit(1)).alias("rows"), _distinct_keys(silver).alias("distinct_keys"))
    agg = agg.withColumn("violations", F.col("rows") - F.col("distinct_keys"))
    return _report(agg, "unique_key", ["rows", "distinct_keys"])


def check_columns(silver: DataFrame, expected: list[str] | None = None) -> DataFrame:
    """One row per expected Silver column: whether it is present.  Extras and order are ignored."""
    spark = silver.sparkSession
    have = set(silver.columns)
    rows = [(c, c in have) for c in (expected or SILVER_COLUMNS)]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def check_types(silver: DataFrame) -> DataFrame:
    """event_time must be TIMESTAMP (session time zone, not NTZ) and event_date DATE: one row each."""
    spark = silver.sparkSession
    types = {f.name: f.dataType for f in silver.schema.fields}
    wanted = {"event_time": T.TimestampType(), "event_date": T.DateType()}
    rows = [
        (name, want.simpleString(), types[name].simpleString() if name in types else None,
         isinstance(types.get(name), type(want)))
        for name, want in wanted.items()
    ]
    return spark.createDataFrame(rows, "column_name string, expected_type string, actual_type string, passed boolean")


def silver_quality_gate(silver: DataFrame) -> DataFrame:
    """One row per check (columns, types, event_type, price, unique_key, gate): violations and passed.

    The three data checks are those of :func:`check_event_types`, :func:`check_prices` and
    :func:`check_unique_key`, evaluated at once in one aggregate.  Equal keys have equal
    hashes, so keys are unique if one short hash of each is; only if some hash repeats is
    Silver read again, to count the repeated keys themselves.
    """
    short_hash = key_digest(*[_col_or_null(silver, c) for c in EVENT_KEY])[0]
    checks = silver.agg(
        _event_type_violations(silver).alias("event_type"),
        _price_violations(silver).alias("price"),
        (F.count(F.lit(1)) - F.count_distinct(short_hash)).alias("unique_key"),
    )
    violations = {"columns": len(absent_columns(silver)), "types": type_violations(silver)}
    # A task keeps the hashes of all rows it reads until they are shuffled.
    with small_splits(silver.sparkSession):
        violations |= checks.first().asDict()
        if violations["unique_key"]:
            violations["unique_key"] = check_unique_key(silver).first()["violations"]
    data = silver.sparkSession.range(1).select(*[F.lit(violations[c]).cast("bigint").alias(c) for c in GATE_CHECKS])
    data = data.withColumn("gate", sum(F.col(c) for c in GATE_CHECKS))
    long = data.unpivot([], GATE_CHECKS + ["gate"], "check", "violations")
    return long.select("check", "violations", (F.col("violations") == 0).alias("passed"))


def assert_gate(report: DataFrame) -> None:
    """Raise :class:`QualityGateError` unless the gate row passed (reads one row)."""
    row = report.where(F.col("check") == "gate").select("violations", "passed").first()
    if row is None or not row["passed"]:
        failed = report.where(~F.col("passed") & (F.col("check") != "gate")).collect()
        detail = ", ".join(f"{r['check']}={r['violations']}" for r in failed)
        raise QualityGateError(f"Silver failed the quality gate: {detail}")


def silver_missing_report(silver: DataFrame) -> DataFrame:
    """Missing values per raw column and event_date; informational."""
    return missing_counts(silver, RAW_COLUMNS + ["event_date"])


def unknown_counts(silver: DataFrame) -> DataFrame:
    """Rows whose category code or brand was filled as ``unknown``; informational."""
    return silver.agg(
        F.count_if(F.col("category_code") == UNKNOWN).alias("unknown_category_rows"),
        F.count_if(F.col("brand") == UNKNOWN).alias("unknown_brand_rows"),
    )


# DuckDB statements of the Silver reports over the relation ``silver``.
SILVER_MISSING_REPORT_SQL = over_silver(missing_counts_sql("silver", RAW_COLUMNS + ["event_date"]))
SILVER_UNKNOWN_COUNTS_SQL = over_silver(
    "SELECT count_if(category_code = 'unknown') AS unknown_category_rows,"
    " count_if(brand = 'unknown') AS unknown_brand_rows FROM silver"
)
SILVER_EVENT_TYPE_COUNTS_SQL = over_silver(
    "SELECT event_type, count(*) AS event_count FROM silver GROUP BY event_type"
)
SILVER_CARDINALITY_OVERVIEW_SQL = over_silver(
    "SELECT count(*) AS total_rows, count(DISTINCT user_id) AS distinct_users,"
    " count(DISTINCT product_id) AS distinct_products, count(DISTINCT user_session) AS distinct_sessions,"
    " count(DISTINCT category_id) AS distinct_category_ids, count(DISTINCT brand) AS distinct_brands FROM silver"
)
SILVER_TIME_RANGE_SQL = over_silver(
    "SELECT min(event_time) AS min_event_time, max(event_time) AS max_event_time,"
    " min(event_date) AS min_event_date, max(event_date) AS max_event_date FROM silver"
)
TOP_CATEGORY_LEVEL_1_SQL = over_silver(top_values_sql("silver", "category_level_1"))
CLEANING_SUMMARY_SQL = over_silver(
    "SELECT b AS bronze_rows, s AS silver_rows, b - s AS removed_rows,"
    " 100.0 * (b - s) / NULLIF(b, 0) AS removed_percentage"
    " FROM (SELECT (SELECT count(*) FROM shop_events) AS b, (SELECT count(*) FROM silver) AS s)"
)
SILVER_QUALITY_GATE_SQL = over_silver(
    """
WITH c AS (
  SELECT count_if(event_type IS NULL OR event_type NOT IN ('view', 'cart', 'purchase')) AS et,
         count_if(price IS NULL OR NOT price > 0) AS pr,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT event_time, event_type, product_id, user_id,
                                                  user_session FROM silver)) AS uk
  FROM silver),
checks AS (
  SELECT 'columns' AS "check", 0::BIGINT AS violations FROM c
  UNION ALL SELECT 'types', 0::BIGINT FROM c
  UNION ALL SELECT 'event_type', et FROM c
  UNION ALL SELECT 'price', pr FROM c
  UNION ALL SELECT 'unique_key', uk FROM c
  UNION ALL SELECT 'gate', et + pr + uk FROM c)
SELECT "check", violations, violations = 0 AS passed FROM checks
"""
)
