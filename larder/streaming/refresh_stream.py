"""The refresh as a file stream over landed observation batches.

Each micro-batch is appended to the raw layer and folded into the curated
snapshots of its tables.  A landed batch may be split over micro-batches: its
parts add up in raw.  A mark beside the checkpoint tells which micro-batches
raw holds, so one that is replayed after a restart isn't appended again; only
a failure between the append and its mark can leave rows in raw twice, which
compaction removes.  The newest-wins merge is a maximum, so replays don't change
it, and the final curated rows equal a full compaction whatever the
micro-batch sizes.
No watermark is used: a restated period may reach back through all history,
and the merge keeps no per-key state in the stream itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from larder.plans.series_store import merge_into_curated
from larder.sources import fs
from larder.sources.store import Store

LANDED_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("batch_id", T.StringType()),
])


def apply_micro_batch(store: Store, batch: DataFrame, mark: str) -> None:
    """Append one micro-batch to raw, unless the file ``mark`` says it is there, and merge it into curated."""
    batch = batch.drop("year", "month")
    if batch.isEmpty():
        return
    if not fs.exists(store.spark, mark):
        store.write_batches(batch, add=True)
        fs.mark(store.spark, mark)
    merge_into_curated(store, batch)


def start_refresh_stream(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                         max_files_per_trigger: int = 1, available_now: bool = True,
                         schema: T.StructType = LANDED_SCHEMA):
    """Start the stream; returns the StreamingQuery.

    ``landing`` is a folder of Parquet files of observation rows.  With
    ``available_now`` the query processes what has landed and stops.
    """
    src = (spark.readStream.schema(schema)
           .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))
    writer = (src.writeStream.foreachBatch(
                  lambda df, number: apply_micro_batch(store, df, f"{checkpoint}-appended/{number}"))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_refresh_stream(spark: SparkSession, landing: str, store: Store, checkpoint: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Process every landed file, then return the curated rows."""
    q = start_refresh_stream(spark, landing, store, checkpoint, max_files_per_trigger)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.parquet(store.curated_root).select(
        "table_name", "series_id", "date", "value", "fetched_at", "batch_id")
