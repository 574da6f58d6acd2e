"""Writing and reading the Parquet layers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.session import COMPRESSION, small_splits

log = logging.getLogger("shoplake")


def write_layer(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    dynamic: bool = False,
) -> None:
    """Replace the layer at ``path`` (never append).

    With ``dynamic`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite").format("parquet").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_layer(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a layer, with its declared schema when given (columns returned in that order)."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_observed(df: DataFrame, path: str, metrics: dict, name: str, **kw) -> dict:
    """Write ``df`` and return aggregate ``metrics`` gathered during that same write."""
    obs = Observation(name)
    observed = df.observe(obs, *[expr.alias(k) for k, expr in metrics.items()])
    with small_splits(df.sparkSession):
        write_layer(observed, path, **kw)
    values = obs.get
    log.info("%s written to %s: %s", name, path, values)
    return values


def count_metric() -> F.Column:
    return F.count(F.lit(1))
