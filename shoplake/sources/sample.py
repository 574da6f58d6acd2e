"""Head samples of the raw log for exploration runs.

The first ``n`` rows in stored order (files by path, then row position in the
file) are found without sorting the log: Parquet exposes each row's position
as ``_metadata.row_index``, and the row counts of the files before it give a file's
offset.  Files are counted in order, and only until they hold ``n`` rows; the rest of
the log is never opened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import RAW_SCHEMA
from shoplake.sources.tables import CSV_OPTIONS, csv_scan

SAMPLE_SCHEMA = T.StructType([T.StructField("row_number", T.LongType())] + RAW_SCHEMA.fields)


#: Files counted at first; each further step counts twice as many.
FIRST_FILES = 8


def file_offsets(
    spark: SparkSession, path: str, n: int, schema: T.StructType = RAW_SCHEMA, step: int = FIRST_FILES
) -> list[tuple[str, int]]:
    """Each file that holds some of the first ``n`` rows, with the number of rows in files before it."""
    table = spark.read.schema(schema).parquet(path)
    file = F.col("_metadata.file_path")
    # A listing: none of the files is opened for their names.
    files = sorted(r[0] for r in spark.read.format("binaryFile").load(path).select(file).collect())
    found, before, at = [], 0, 0
    while at < len(files) and before < n:
        names = files[at : at + step]
        counted = table.select(file.alias("file")).where(F.col("file").isin(names)).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
        rows = {r["file"]: r["rows"] for r in counted.collect()}
        for name in names:
            if before < n:
                found.append((name, before))
                before += rows.get(name, 0)
        at, step = at + step, step * 2
    return found


def head_rows(spark: SparkSession, path: str, n: int, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """The first ``n`` rows of the Parquet table at ``path``, numbered from 1, columns unchanged."""
    if n <= 0:
        return spark.createDataFrame([], SAMPLE_SCHEMA)
    needed = file_offsets(spark, path, n, schema)
    if not needed:
        return spark.createDataFrame([], SAMPLE_SCHEMA)
    positioned = spark.read.schema(schema).parquet(path).select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    )
    # Spark compares the paths with the file listing and opens only these files.
    positioned = positioned.where(F.col("_file").isin([name for name, _ in needed]))
    starts = spark.createDataFrame(needed, "_file string, offset long")
    numbered = positioned.join(F.broadcast(starts), "_file").withColumn(
        "row_number", F.col("offset") + F.col("_pos") + 1
    )
    return numbered.where(F.col("row_number") <= n).select("row_number", *schema.fieldNames())


def repair_text(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 byte sequences in every string column with U+FFFD."""
    return df.select(
        *[
            F.make_valid_utf8(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv_sample(df: DataFrame, out_path: str) -> None:
    """Write a headed CSV folder, replacing any earlier sample."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(out_path)


def read_csv_sample(spark: SparkSession, out_path: str) -> DataFrame:
    """Read a sample written by :func:`write_csv_sample`."""
    return csv_scan(spark, out_path, SAMPLE_SCHEMA, multi_line=True).select(*SAMPLE_SCHEMA.fieldNames())


def head_sample(spark: SparkSession, raw_path: str, out_path: str, n: int) -> DataFrame:
    """Write the first ``n`` raw rows as a headed CSV sample and return it as read back."""
    write_csv_sample(repair_text(head_rows(spark, raw_path, n)), out_path)
    return read_csv_sample(spark, out_path)

