"""Input tables and small column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return: what separates words.
WORD_GAP = r"[\x20\x09-\x0D]+"
GAP_CHARACTERS = " \t\n\x0b\x0c\r"
#: Bytes up to which a looked-up table goes to all workers whole.
LOOKUP_BYTES = 32 << 20
#: Rows that go to Python at once where they carry whole texts.
TEXTS_SENT = 1_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text as an array: runs without white space; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def lookup(df: DataFrame, row_bytes: Column) -> DataFrame:
    """``df`` for a join with a far larger table: broadcast if its rows are measured to fit, else shuffled as usual."""
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= LOOKUP_BYTES else df


def settle(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared scratch folder and read back.

    Cuts lineage so that a lost executor costs a reread, not a recomputation,
    and gives the planner true sizes to choose joins by.
    """
    from larder.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def sending_texts(spark: SparkSession) -> Iterator[None]:
    """For jobs that send whole texts to Python: by default a batch has ten thousand rows, which both sides hold in memory."""
    before = int(spark.conf.get(BATCH_ROWS))
    spark.conf.set(BATCH_ROWS, str(min(before, TEXTS_SENT) if before > 0 else TEXTS_SENT))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, str(before))
