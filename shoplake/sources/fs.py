"""Marker files on the cluster file system (through Hadoop's FileSystem API)."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, replacing an existing one."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def modified(spark: SparkSession, path: str) -> int:
    """When a file was last written, in milliseconds."""
    fs, p = _fs_path(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short hash of the files under ``path`` (names, sizes, modification times).

    It changes whenever a file is added, replaced or rewritten, so a layer
    derived from ``path`` can be reused exactly while the input is unchanged.
    Only the listing is read, by Spark, and none of the content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(one)).first()
    return f"{count:x}-{int(total or 0) % 2**64:016x}"
