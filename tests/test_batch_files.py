"""Partition folders written by the tasks themselves."""

import os

from pyspark.sql import functions as F

from larder.session import scratch_path
from larder.sources import fs
from larder.sources.batch_files import add_files


def test_files_read_back_as_spark_would_have_written_them(spark):
    root = scratch_path(spark, "t-files")
    rows = spark.createDataFrame(
        [("a b", 1, 0, 1.5), ("x:y/%z", 1, 0, None), ("x:y/%z", 1, 1, 2.5), ("", 2, 0, 3.5), (None, 2, 0, 4.5), ("a b", 1, 0, 1.5)],
        "name string, month int, part int, value double",
    ).withColumns({"at": F.lit("2026-01-05 10:00:00.123456").cast("timestamp"), "tags": F.array(F.lit("t"), F.lit(None))})
    folders = ["name", "month"]
    add_files(rows.repartition(3, *folders, "part").sortWithinPartitions(*folders, "part"), root, folders, "part")
    expected = scratch_path(spark, "t-files")
    rows.drop("part").write.partitionBy(*folders).parquet(expected)
    found, wanted = spark.read.parquet(root), spark.read.parquet(expected)
    assert dict(found.dtypes) == dict(wanted.dtypes)
    assert found.exceptAll(wanted.select(found.columns)).isEmpty() and found.count() == wanted.count() == 6
    assert sorted(d for d, _, _ in os.walk(root.removeprefix("file:")))[1:] == sorted(
        d.replace(expected, root) for d, _, _ in os.walk(expected.removeprefix("file:")))[1:]


def test_batches_of_many_folders_are_listed_in_few_tasks(spark):
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    with fs.listing_many(spark):
        assert int(spark.conf.get(name)) < int(before)
    assert spark.conf.get(name) == before
