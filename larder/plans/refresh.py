"""End-to-end refresh of the series store: append, validate, compact.

Every landed batch is appended to the raw layer (one partitioned write for
all tables; rewriting a batch replaces only that batch), the newest batch of
each table is validated, and the curated snapshot of every table whose
ingest succeeded is rebuilt.  A failing table is retried on its own so it
cannot stop the others, and a rerun after a stop gives the same result
because every write replaces exactly what it owns.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import quality
from larder.plans.series_store import (
    AS_OF, _tables_of, compact_store, new_store, observations,
)
from larder.sources.store import Store


def _pick(raw: DataFrame, picks: dict[str, str]) -> DataFrame:
    cond = None
    for t, b in picks.items():
        c = (F.col("table_name") == t) & (F.col("batch_id") == b)
        cond = c if cond is None else cond | c
    return raw.where(cond if cond is not None else F.lit(False))


def validate_newest(store: Store, tables: Sequence[str], as_of: _dt.datetime = AS_OF,
                    raw: DataFrame | None = None) -> DataFrame:
    """Check results of each table's newest raw batch against the previous batch.

    Only the two newest batch folders of each table are read.  ``raw`` is the
    opened raw layer, if the caller has it.
    """
    spark = store.spark
    listing = store.newest_batches(2)
    raw = (store.read_raw() if raw is None else raw).withColumn(
        "batch_id", F.col("batch_id").cast("string"))
    newest = _pick(raw, {t: ids[0] for t, ids in listing.items() if t in tables})
    prev = _pick(raw, {t: ids[1] for t, ids in listing.items()
                       if t in tables and len(ids) > 1})
    prev_counts = prev.groupBy("table_name").agg(F.count(F.lit(1)).alias("prev_rows"))
    opts = quality.CheckOptions(as_of=as_of, freshness=False, store_layout=True)
    return quality.check_rows(spark, newest.drop("year", "month"), list(tables), opts,
                              prev_counts)


def refresh_store(store: Store, landed: DataFrame, as_of: _dt.datetime = AS_OF,
                  validate: bool = True, compact: bool = True) -> DataFrame:
    """Append landed batches, validate, compact the tables whose ingest succeeded.

    Returns one row per table: status PASS or FAIL (FAIL on an ERROR result
    or a failed ingest), errors, warnings and curated_rows.
    """
    spark = store.spark
    landed = landed.drop("year", "month")
    tables = _tables_of(landed)
    failed: dict[str, str] = {}
    try:
        store.write_batches(landed)
    except Exception:
        for t in tables:
            try:
                store.write_batches(landed.where(F.col("table_name") == t))
            except Exception as e:
                failed[t] = str(e).splitlines()[0]
    ok = [t for t in tables if t not in failed]
    layer = store.read_raw() if ok and (validate or compact) else None
    if validate and ok:
        summary = quality.summarize(validate_newest(store, ok, as_of, layer))
    else:
        summary = spark.createDataFrame([], "table_name string, passed boolean, "
                                            "errors long, warnings long")
    curated = spark.createDataFrame([], "table_name string, curated_rows long")
    if compact and ok:
        raw = layer.where(F.col("table_name").isin(ok))
        try:
            compact_store(store, raw)
        except Exception:
            for t in ok:
                try:
                    compact_store(store, raw.where(F.col("table_name") == t))
                except Exception as e:
                    failed[t] = str(e).splitlines()[0]
        curated = (spark.read.parquet(store.curated_root)
                   .where(F.col("table_name").isin(ok))
                   .groupBy("table_name").agg(F.count(F.lit(1)).alias("curated_rows")))
    names = spark.createDataFrame([(t, t in failed) for t in tables],
                                  "table_name string, ingest_failed boolean")
    out = names.join(summary, "table_name", "left").join(curated, "table_name", "left")
    errors = F.coalesce("errors", F.lit(0)).cast("long")
    return out.select(
        "table_name",
        F.when(F.col("ingest_failed") | (errors > 0), "FAIL").otherwise("PASS").alias("status"),
        errors.alias("errors"),
        F.coalesce("warnings", F.lit(0)).cast("long").alias("warnings"),
        F.col("curated_rows").cast("long").alias("curated_rows"))


def refresh(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
            store: Store | None = None) -> DataFrame:
    """Refresh the series store from every batch of the observation table."""
    store = store or new_store(spark, "refresh")
    return refresh_store(store, observations(spark, data_dir), as_of)
