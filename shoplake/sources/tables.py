"""Scans of the delivered files, always with a declared schema.

Each table of a delivery folder is stored as ``<folder>/<name>.parquet``; the
raw log may also arrive as headed CSV.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import (
    BRAND_PICKS_SCHEMA,
    PURCHASE_EXPORT_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a delivery folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet, with the declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# CSV as the shop delivers it and as samples are written: quotes doubled, surrounding
# spaces kept, null an empty field and empty text a quoted one.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# On reading, an unquoted empty field becomes this marker (which no delivered text
# contains), and only the marker is turned back into null, so "" stays empty text.
NULL_MARKER = "\u0000null\u0000"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV file or folder, its columns matched to ``schema`` by name.

    All files must have the header of the first one; another header fails the read.
    Columns that ``schema`` does not name are read as text.  Large files are split over
    tasks; texts with line breaks need ``multi_line``, which reads each file in one task.
    """
    reader = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", multi_line)
        .option("nullValue", NULL_MARKER)
        .option("emptyValue", "")
    )
    types = {f.name: f.dataType for f in schema.fields}
    header = reader.csv(path).columns
    stored = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    return reader.option("enforceSchema", False).schema(stored).csv(path)


def read_raw_log(
    spark: SparkSession, path: str, file_format: str = "parquet", multi_line: bool = False
) -> DataFrame:
    """The raw event log with its nine declared columns, from ``parquet`` or headed ``csv`` files."""
    if file_format == "csv":
        return csv_scan(spark, path, RAW_SCHEMA, multi_line)
    if file_format != "parquet":
        raise ValueError(f"file_format must be parquet or csv, not {file_format}")
    return parquet_scan(spark, path, RAW_SCHEMA)


def read_purchase_export(spark: SparkSession, path: str) -> DataFrame:
    """The purchase export, in its own column order and without event_type."""
    return parquet_scan(spark, path, PURCHASE_EXPORT_SCHEMA)


def read_brand_picks(spark: SparkSession, path: str) -> DataFrame:
    """Brands an analyst asked to compare, as typed by hand."""
    return parquet_scan(spark, path, BRAND_PICKS_SCHEMA)


def ingestion_instant(at: dt.datetime | None = None) -> Column:
    """One instant for a whole run: the query start time, or a fixed instant."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def with_lineage(scan: DataFrame, ingested_at: dt.datetime | None = None) -> DataFrame:
    """Raw columns plus ``ingestion_time`` and ``source_file`` (full URI of the row's file).

    ``scan`` must come straight from a file scan so that its hidden
    ``_metadata`` column is available.
    """
    return scan.select(
        *RAW_COLUMNS,
        ingestion_instant(ingested_at).alias("ingestion_time"),
        F.col("_metadata.file_path").alias("source_file"),
    )


def read_raw_with_lineage(
    spark: SparkSession,
    path: str,
    ingested_at: dt.datetime | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Raw log rows with lineage columns, as Bronze stores them."""
    return with_lineage(read_raw_log(spark, path, file_format, multi_line), ingested_at)
