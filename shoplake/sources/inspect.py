"""First inspection of delivered files: columns, stored or inferred types, and row counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import parse_event_time
from shoplake.sources.tables import CSV_OPTIONS, csv_scan

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|Infinity)$"

#: What a CSV column can hold, narrow types first.
CSV_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "string": T.StringType(),
}

INSPECTION_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ]
)


def inspect_source(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: source, 1-based ordinal, name, stored type and the row count.

    The column list comes from the schema (metadata); the row count is an
    aggregate over the data.
    """
    spark = df.sparkSession
    columns = spark.createDataFrame(
        [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        INSPECTION_SCHEMA,
    )
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    return columns.crossJoin(F.broadcast(count))


def inspect_sources(sources: dict[str, DataFrame]) -> DataFrame:
    """:func:`inspect_source` over several sources."""
    parts = [inspect_source(n, df) for n, df in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_event_type_counts(sources: dict[str, DataFrame]) -> DataFrame | None:
    """Rows per event_type of each source that has the column; None when none has it."""
    parts = [
        df.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count")).select(
            F.lit(name).alias("source"), "event_type", "event_count"
        )
        for name, df in sources.items()
        if "event_type" in df.columns
    ]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_as_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file with the schema it was stored with (nothing inferred or cast)."""
    return spark.read.parquet(path)


def fitting_types(value: Column) -> dict[str, Column]:
    """Whether a text fits each type that a CSV column can have, narrow types first."""
    whole = value.rlike(WHOLE_NUMBER)
    return {
        "int": whole & value.try_cast("int").isNotNull(),
        "bigint": whole & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER),
        "timestamp": parse_event_time(value).isNotNull(),
    }


def inspect_csv(spark: SparkSession, name: str, path: str, multi_line: bool = False) -> DataFrame:
    """One row per column of the headed CSV files at ``path``: source, ordinal, column_name, inferred_type, row_count.

    Nothing but the files is needed.  Every record is checked, in one pass that keeps a few
    flags per column, so a single value anywhere decides: a column has the first type of
    ``int``, ``bigint``, ``double`` and ``timestamp`` that all its values fit, or else
    ``string``.  Missing and empty fields fit any type; a column with no others is ``string``.
    Texts with line breaks need ``multi_line``, which reads each file in one task.
    """
    table = spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).csv(path)
    header, flags = table.columns, []
    # Headers can hold any text, so columns are addressed by number.
    table = table.toDF(*(f"c{i}" for i in range(len(header))))
    for i, column in enumerate(table.columns):
        filled = F.nullif(F.col(column), F.lit(""))
        fits = [F.coalesce(F.bool_and(F.when(filled.isNotNull(), fit)), F.lit(False)).alias(kind) for kind, fit in fitting_types(filled).items()]
        flags.append(F.struct(F.lit(i + 1).alias("ordinal"), F.lit(header[i]).alias("column_name"), *fits))
    checked = table.agg(F.count(F.lit(1)).alias("row_count"), F.array(*flags).alias("columns"))
    inferred = F.coalesce(*(F.when(F.col(f"c.{kind}"), F.lit(kind)) for kind in CSV_TYPES if kind != "string"), F.lit("string"))
    return checked.select("row_count", F.explode("columns").alias("c")).select(
        F.lit(name).alias("source"), "c.ordinal", "c.column_name", inferred.alias("inferred_type"), "row_count"
    )


def read_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Headed CSV files with the column types that :func:`inspect_csv` finds, for exploring an unknown source."""
    found = inspect_csv(spark, "", path, multi_line).orderBy("ordinal").collect()  # one row per column
    schema = T.StructType([T.StructField(c["column_name"], CSV_TYPES[c["inferred_type"]]) for c in found])
    return csv_scan(spark, path, schema, multi_line)
