"""Raw batch writes and scans of the Parquet store."""

import datetime as dt

from pyspark.sql import functions as F

from larder.plans.series_store import new_store, scan_store

SCHEMA = ("series_id string, table_name string, date date, value double, "
          "fetched_at timestamp, batch_id string")


def _rows(batch, when, n=3):
    return [(f"S{i}", "bls_cpi", dt.date(2025, i + 1, 1), float(i), when, batch)
            for i in range(n)]


def test_batch_lands_in_month_of_newest_fetch(spark):
    store = new_store(spark, "t-month")
    rows = _rows("b1", dt.datetime(2026, 3, 31, 23)) + [
        ("S9", "bls_cpi", dt.date(2025, 1, 1), 1.0, dt.datetime(2026, 4, 1, 1), "b1")]
    store.write_batches(spark.createDataFrame(rows, SCHEMA))
    raw = spark.read.parquet(store.raw_root)
    parts = {(r.year, r.month) for r in raw.select("year", "month").distinct().collect()}
    assert parts == {(2026, 4)}


def test_rewriting_a_batch_replaces_only_it(spark):
    store = new_store(spark, "t-rewrite")
    a = spark.createDataFrame(_rows("b1", dt.datetime(2026, 1, 5)), SCHEMA)
    b = spark.createDataFrame(_rows("b2", dt.datetime(2026, 1, 6)), SCHEMA)
    store.write_batches(a)
    store.write_batches(b)
    store.write_batches(a)
    counts = {r.batch_id: r["count"] for r in
              spark.read.parquet(store.raw_root).groupBy("batch_id").count().collect()}
    assert counts == {"b1": 3, "b2": 3}


def test_reserved_columns_are_rejected(spark):
    store = new_store(spark, "t-reserved")
    df = spark.createDataFrame(_rows("b1", dt.datetime(2026, 1, 5)), SCHEMA).withColumn(
        "year", F.lit(1))
    try:
        store.write_batches(df)
    except ValueError:
        return
    raise AssertionError("a payload column named year must be rejected")


def test_scan_aligns_drifted_batches(spark):
    store = new_store(spark, "t-drift")
    parts = ["table_name", "year", "month", "batch_id"]
    good = spark.createDataFrame(_rows("b1", dt.datetime(2026, 1, 5)), SCHEMA).withColumns(
        {"year": F.lit(2026), "month": F.lit(1)})
    good.write.partitionBy(*parts).parquet(store.raw_root)
    text = spark.createDataFrame(_rows("b2", dt.datetime(2026, 2, 5)), SCHEMA).withColumns(
        {"year": F.lit(2026), "month": F.lit(2), "value": F.col("value").cast("string")})
    text.write.mode("append").partitionBy(*parts).parquet(store.raw_root)
    bare = spark.createDataFrame(_rows("b3", None), SCHEMA).withColumns(
        {"year": F.lit(2026), "month": F.lit(3)}).drop("fetched_at")
    bare.write.mode("append").partitionBy(*parts).parquet(store.raw_root)
    out = scan_store(store)
    assert dict(out.dtypes)["value"] == "double"
    rows = out.collect()
    assert len(rows) == 9
    assert {r.value for r in rows if r.batch_id == "b2"} == {0.0, 1.0, 2.0}
    assert all(r.fetched_at is None for r in rows if r.batch_id == "b3")
    assert {r.month for r in rows if r.batch_id == "b3"} == {3}
