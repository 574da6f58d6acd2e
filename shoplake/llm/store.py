"""Intermediate tables in the shared folder, so that a lost executor repeats one step and not all."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplake.session import materialize

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared folder; its shuffle files go as soon as the table stands."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, "false")
    conf.set(CLEAN_UP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(CLEAN_UP, before)
