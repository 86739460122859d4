"""Thin access to the Hadoop file system of the session: listing, marking steps as done, removing own folders."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark lists folders on the executors from this many siblings on, in this many tasks at most.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "8",
           "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


@contextmanager
def listing_many(spark: SparkSession) -> Iterator[None]:
    """For opening a table of very many small folders: by default Spark starts a task for each of them."""
    before = {name: spark.conf.get(name) for name in LISTING}
    try:
        for name, value in LISTING.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file, with its folders, as a sign that a step is done."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one Parquet data file at any depth."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if name.endswith(".parquet") and not name.startswith((".", "_")):
            return True
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created itself (never a path from the caller or the data)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0
