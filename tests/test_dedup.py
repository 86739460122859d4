"""Newest-wins deduplication against a brute-force reading of the same rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from larder.operators import dedup
from larder.plans.series_store import compact_rows

T0 = dt.datetime(2026, 1, 1, 10)
T1 = dt.datetime(2026, 1, 2, 10)
D = dt.date(2025, 12, 1)
NAN = float("nan")

SCHEMA = ("series_id string, table_name string, date date, value double, "
          "fetched_at timestamp, batch_id string")

# Odd rows: null dates, null fetched_at, equal timestamps with different
# values, NaN and exact repeats.
ROWS = [
    ("A", "t", D, 1.0, T0, "b1"),
    ("A", "t", D, 2.0, T1, "b2"),          # newer fetch wins
    ("B", "t", D, 5.0, T1, "b2"),
    ("B", "t", D, 6.0, None, "b1"),        # null fetched_at beats any timestamp
    ("C", "t", D, 1.0, T1, "b1"),
    ("C", "t", D, 3.0, T1, "b2"),          # tie on time: greatest batch_id
    ("E", "t", D, 3.0, T1, "b2"),
    ("E", "t", D, NAN, T1, "b2"),          # then greatest value, NaN first
    ("F", "t", D, 3.0, T1, "b2"),
    ("F", "t", D, None, T1, "b2"),         # null value first
    ("G", "t", None, 1.0, T0, "b1"),
    ("G", "t", None, 2.0, T1, "b1"),       # a null date is one group
    ("H", "u", D, 7.0, T0, "b1"),
    ("H", "u", D, 7.0, T0, "b1"),          # exact repeat
]


def _rank(row):
    _, _, _, value, fetched, batch = row
    value_rank = (2, 0) if value is None else (1, 0) if math.isnan(value) else (0, value)
    return (fetched is None, fetched or dt.datetime.min, batch, value_rank)


def brute_force(rows):
    best = {}
    for r in rows:
        k = (r[1], r[0], r[2])
        if k not in best or _rank(r) > _rank(best[k]):
            best[k] = r
    return best


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_compact_rows_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r.table_name, r.series_id, r.date): tuple(_norm(x) for x in r)
           for r in compact_rows(df).collect()}
    want = {k: tuple(_norm(x) for x in v) for k, v in brute_force(ROWS).items()}
    assert got == want


def test_keep_top_window_agrees_with_aggregate(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    order = [dedup.desc("fetched_at"), dedup.desc("batch_id"), dedup.desc("value")]
    key = ["table_name", "series_id", "date"]
    a = {tuple(_norm(x) for x in r) for r in dedup.keep_top(df, key, order).collect()}
    b = {tuple(_norm(x) for x in r) for r in dedup.keep_top_window(df, key, order).collect()}
    assert a == b


def test_full_row_dedup_keeps_newest_copy(spark):
    rows = [("A", "t", D, 1.0, T0, "b1"), ("A", "t", D, 1.0, T1, "b2"),
            ("A", "t", D, 2.0, T0, "b1")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = dedup.dedup_full_row(df).collect()
    assert sorted((r.value, r.batch_id) for r in out) == [(1.0, "b2"), (2.0, "b1")]


def test_rows_of_one_large_read_are_compared_in_several_tasks(spark, monkeypatch):
    """A task sorts what it compares, so its memory may not grow with the file that it reads."""
    monkeypatch.setattr(dedup, "STRETCH_ROWS", 1 << 13)
    rows = spark.range(0, 1 << 20, 1, 1).select((F.col("id") % 1000).alias("k"), F.xxhash64("id").alias("v"))
    stretches = dedup._in_stretches(rows).groupBy(F.spark_partition_id()).agg(F.count("k").alias("count"), F.max("v")).collect()
    assert sum(r["count"] for r in stretches) == 1 << 20
    assert max(r["count"] for r in stretches) <= 1 << 19
    newest = dedup.keep_top(rows, ["k"], [dedup.desc("v")])
    assert newest.exceptAll(rows.groupBy("k").agg(F.max("v").alias("v"))).count() == 0 and newest.count() == 1000


def test_newest_version_is_chosen_in_a_set_number_of_tasks(spark):
    rows = spark.range(20_000).selectExpr("id % 5000 as k", "id as value", "timestamp_seconds(id) as fetched_at")
    newest = dedup.dedup_latest(rows, ["k"])
    # Joining the few compressed bytes of these rows would leave a single task to sort them all.
    assert newest.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert newest.agg({"value": "min", "k": "count"}).first().asDict() == {"min(value)": 15_000, "count(k)": 5000}
