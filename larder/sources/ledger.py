"""The batch ledger: which batches the raw layer holds, where, and how many rows each has.

Every write adds its batches to the ledger before it writes their rows.  A
batch that is written again is therefore found without listing the raw
layer, also after a write that was interrupted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.sketches import PROFILE, merge_profiles
from larder.sources import fs

KEY = ("table_name", "batch_id")
ENTRY = ("table_name string, batch_id string, year int, month int, rows long, newest_fetch timestamp, "
         f"part boolean, written_at timestamp, write_id string, {PROFILE}")


class BatchLedger:
    """A small append-only Parquet table, one row for each batch of each write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], ENTRY)
        return self.spark.read.schema(ENTRY).parquet(self.path)

    def current(self) -> DataFrame:
        """Entries of what the store holds: a batch's last whole write and the parts added since."""
        whole = F.max(F.when(~F.col("part"), F.col("written_at"))).over(Window.partitionBy(*KEY))
        return self.entries().withColumn("_whole", whole).where("_whole is null or written_at >= _whole").drop("_whole")

    def profile(self) -> DataFrame:
        """Rows, periods and estimated distinct series and keys of every table, without reading any of its rows."""
        return merge_profiles(self.current())

    def batches(self) -> DataFrame:
        """One row per batch: table_name, batch_id, year, month, rows and newest_fetch."""
        return self.current().groupBy(*KEY).agg(
            F.min(F.struct("year", "month")).alias("_place"), F.sum("rows").alias("rows"), F.max("newest_fetch").alias("newest_fetch"),
        ).select(*KEY, "_place.year", "_place.month", "rows", "newest_fetch")

    def rewritten(self) -> DataFrame:
        """Table and id of the batches that more than one write brought."""
        return self.entries().groupBy(*KEY).count().where("count > 1").drop("count")

    def add(self, stamps: DataFrame, part: bool = False) -> DataFrame:
        """Record batches (table_name, batch_id, year, month, rows, newest_fetch and profile) and return them as recorded.

        A batch that the ledger knows keeps its year and month.
        """
        if fs.exists(self.spark, self.path):
            known = self.batches().select(*KEY, F.struct("year", "month").alias("_known"))
            stamps = (stamps.join(known, [*KEY], "left").withColumn("year", F.coalesce("_known.year", "year"))
                      .withColumn("month", F.coalesce("_known.month", "month")))
        write = uuid.uuid4().hex
        (stamps.select(*KEY, "year", "month", "rows", "newest_fetch", F.lit(part).alias("part"),
                       F.current_timestamp().alias("written_at"), F.lit(write).alias("write_id"), "min_date", "max_date", "series_sketch", "key_sketch")
         .write.mode("append").parquet(self.path))
        return self.entries().where(F.col("write_id") == write)
