"""Bronze: every raw row unchanged, plus when it was ingested and from which file.

:func:`bronze_ingest` lands one log and replaces what was there.  With
:func:`land_delivery` Bronze keeps every delivery in a folder of its own, so Silver can be
rebuilt from all of them at any time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import BRONZE_SCHEMA
from shoplake.sources import fs
from shoplake.sources.layers import count_metric, read_layer, write_observed
from shoplake.sources.tables import read_raw_with_lineage


def bronze_ingest(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    ingested_at: dt.datetime | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Land the raw log at ``raw_path`` in Bronze at ``bronze_path`` and return Bronze.

    The raw log is read with its declared schema, from ``parquet`` or headed ``csv`` files
    (``multi_line`` if texts in them hold line breaks); the write replaces any earlier
    Bronze, so a rerun never appends.  The row count is observed during the
    write and logged.
    """
    rows = read_raw_with_lineage(spark, raw_path, ingested_at, file_format, multi_line)
    write_observed(rows, bronze_path, {"bronze_rows": count_metric()}, "bronze")
    return read_layer(spark, bronze_path, BRONZE_SCHEMA)


def land_delivery(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    ingested_at: dt.datetime | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
    first: bool = False,
) -> DataFrame:
    """Add the delivery at ``raw_path`` to the Bronze layer at ``bronze_path``; returns the rows of this delivery.

    A delivery is known by its files (names, sizes and modification times).  One that is
    complete is left as it is, and one whose landing was stopped is written again, so landing
    a delivery twice adds and loses nothing.  ``first`` starts Bronze anew with this delivery.
    """
    delivery = fs.fingerprint(spark, raw_path)
    folder = f"{bronze_path.rstrip('/')}/delivery={delivery}"
    metrics = {"bronze_rows": count_metric()}
    if first or not fs.is_complete(spark, folder):
        rows = read_raw_with_lineage(spark, raw_path, ingested_at, file_format, multi_line)
        if first:
            write_observed(rows.withColumn("delivery", F.lit(delivery)), bronze_path, metrics, "bronze", partition_by=["delivery"])
            if fs.exists(spark, folder):
                fs.touch(spark, f"{folder}/_SUCCESS")
        else:
            write_observed(rows, folder, metrics, "bronze")
    return read_bronze(spark, bronze_path, delivery)


def read_bronze(spark: SparkSession, bronze_path: str, delivery: str | None = None) -> DataFrame:
    """The rows of all deliveries landed at ``bronze_path``, or of one of them."""
    rows = spark.read.schema(T.StructType([*BRONZE_SCHEMA.fields, T.StructField("delivery", T.StringType())])).parquet(bronze_path)
    if delivery is not None:
        rows = rows.where(F.col("delivery") == delivery)
    return rows.select(*BRONZE_SCHEMA.fieldNames())
