"""The whole batch: raw log -> Bronze -> Silver -> quality gate -> nine Gold tables.

Every layer is written with overwrite and built from the layer written just
before it in the same run, so a rerun (also after a stop at any point)
replaces every layer and ends with the same rows; only the lineage columns
record the new run.  Gold is never written when the gate fails.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.clean import silver_events
from shoplake.operators import gold
from shoplake.operators.clean import over_merged_silver, over_silver
from shoplake.operators.gold import GOLD_BUILDERS
from shoplake.operators.quality import assert_gate, silver_quality_gate
from shoplake.plans.incremental import merge_delivery, read_as_written, read_silver
from shoplake.session import use_utc
from shoplake.sources.bronze import land_delivery, read_bronze
from shoplake.sources.layers import count_metric, write_layer, write_observed
from shoplake.schema import VALID_EVENT_TYPES

log = logging.getLogger("shoplake")


def layer_paths(out_root: str) -> dict[str, str]:
    """Where each layer of a batch run is stored."""
    root = out_root.rstrip("/")
    paths = {"bronze": f"{root}/bronze", "silver": f"{root}/silver"}
    paths.update({name: f"{root}/gold/{name}" for name in GOLD_BUILDERS})
    return paths


def build_silver(bronze: DataFrame, silver_path: str, by_date: bool = True) -> dict:
    """Clean Bronze into Silver at ``silver_path``; returns rows per event type, observed during the write.

    With ``by_date`` the layer is partitioned by event_date, which later
    deliveries upsert partition by partition.  Without it the files are only
    ranges of time, which keeps a read-only copy to one folder while row-group
    statistics still skip by date.  Events of a session lie close together either
    way, so its repeated values compress well in the shuffle and in the files.
    """
    metrics = {t: F.count_if(F.col("event_type") == t) for t in VALID_EVENT_TYPES}
    metrics["silver_rows"] = count_metric()
    silver = silver_events(bronze, by_time=True).sortWithinPartitions("event_date", "event_time")
    return write_observed(
        silver, silver_path, metrics, "silver", partition_by=["event_date"] if by_date else None
    )


def run_batch(
    spark: SparkSession,
    raw_path: str,
    out_root: str,
    ingested_at: dt.datetime | None = None,
    file_format: str = "parquet",
    multi_line: bool = False,
) -> DataFrame:
    """Run every layer; returns one row per written table: layer, row_count (read from the written table).

    The raw log may be ``parquet`` or headed ``csv`` (see :func:`land_delivery`).
    """
    use_utc(spark)
    paths = layer_paths(out_root)
    bronze = land_delivery(spark, raw_path, paths["bronze"], ingested_at, file_format, multi_line, first=True)
    build_silver(bronze, paths["silver"])
    build_gold(spark, paths)
    return layer_counts(spark, paths)


def build_gold(spark: SparkSession, paths: dict[str, str]) -> None:
    """Replace the nine Gold tables from stored Silver; raises before the first one if the gate fails."""
    assert_gate(silver_quality_gate(read_as_written(spark, paths["silver"])))
    silver = read_silver(spark, paths["silver"])
    for name, build in GOLD_BUILDERS.items():
        write_layer(build(silver), paths[name])


def refresh_with_delivery(spark: SparkSession, delivery_path: str, out_root: str) -> DataFrame:
    """Take a later delivery through the layers that :func:`run_batch` wrote to ``out_root``.

    Bronze keeps its raw rows beside those of earlier deliveries.  Silver is merged date by date.  Gold is built again from all of Silver, since shares,
    scores, flags and retention can change in rows the delivery has no event for.  Running
    the same delivery again, also after a stop, ends with the same layers.  Returns layer
    and row_count of Silver and the Gold tables.
    """
    use_utc(spark)
    root = out_root.rstrip("/")
    paths = layer_paths(root)
    delivery = land_delivery(spark, delivery_path, paths["bronze"])
    merge_delivery(spark, paths["silver"], delivery, f"{root}/delivery/staging")
    build_gold(spark, paths)
    return layer_counts(spark, {name: path for name, path in paths.items() if name != "bronze"})


def rebuild_silver(spark: SparkSession, out_root: str) -> DataFrame:
    """Build Silver again from the raw rows of every delivery that Bronze keeps, and return it."""
    use_utc(spark)
    paths = layer_paths(out_root)
    build_silver(read_bronze(spark, paths["bronze"]), paths["silver"])
    return read_silver(spark, paths["silver"])


def layer_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Row count of each written layer, from Parquet footers."""
    parts = [
        (read_silver(spark, path) if layer == "silver" else spark.read.parquet(path)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), "row_count"
        )
        for layer, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def _layer_counts_sql() -> str:
    parts = ["SELECT 'silver' AS layer, count(*) AS row_count FROM silver"]
    for name in GOLD_BUILDERS:
        body = getattr(gold, f"{name.upper()}_BODY")
        parts.append(f"SELECT '{name}', count(*) FROM ({body})")
    return "\nUNION ALL\n".join(parts)


# DuckDB statement of the batch run's layer counts over the view ``shop_events``.
CLICKSTREAM_BATCH_RUN_SQL = over_silver(
    f"SELECT 'bronze' AS layer, count(*) AS row_count FROM shop_events UNION ALL {_layer_counts_sql()}"
)

# The counts after a later delivery, over ``shop_events`` and ``log_increment``.
DELIVERY_REFRESH_RUN_SQL = over_merged_silver(_layer_counts_sql())
