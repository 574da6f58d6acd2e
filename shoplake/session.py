"""Session settings the jobs rely on and the shared folder they write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Sessions are long texts of random digits, which Spark's default (snappy) stores at full length.
COMPRESSION = "zstd"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC: event times, dates and hours are all UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def small_splits(spark: SparkSession):
    """While raw or Silver rows are written or checked, a task reads at most 32 MB of files, unless the session sets its own limit.

    Event rows take over ten times as much memory as they take in a file.  With Spark's 128 MB,
    a task could not hold its rows until they are shuffled, and would write them to disk first.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if key in spark.conf.getAll:
        yield
        return
    spark.conf.set(key, "32m")
    try:
        yield
    finally:
        spark.conf.unset(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor sees.  Only a local
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    # The configured folder itself: Spark derives another folder below it for each session,
    # in which a later session would not find what this one wrote.
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="shoplake-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A location under the shared folder for tables derived from ``data_dir``.

    Different inputs get different subfolders, so jobs over two datasets never
    overwrite each other's layers.
    """
    source = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([checkpoint_root(spark), "shoplake", tag, *parts])


def materialize(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and continue from that table.

    Used where several jobs read the same intermediate (a per-product,
    per-buyer or per-session table): it is computed once instead of once per
    job, and a lost executor recomputes nothing upstream of it.  Unlike an
    RDD checkpoint, which runs the plan once to count and again to write,
    the table is written in a single pass.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/shoplake/intermediate/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
