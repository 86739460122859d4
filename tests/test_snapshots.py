"""Curated snapshots in slices: merges rewrite few of them, rebuilds leave nothing behind."""

import datetime as dt
import os

from larder.plans import series_store
from larder.sources.store import SNAPSHOT_SLICES

SCHEMA = "table_name string, series_id string, date date, value double, fetched_at timestamp, batch_id string"


def months(n, value, fetched, batch, table="bls_cpi", first=0):
    return [(table, s, dt.date(2020 + m // 12, m % 12 + 1, 1), value, fetched, batch)
            for m in range(first, n) for s in ("a", "b")]


def files(store):
    return {os.path.relpath(os.path.join(folder, name), store.curated_root)
            for folder, _, names in os.walk(store.curated_root) for name in names if name.endswith(".parquet")}


def contents(store):
    return sorted((tuple(r) for r in store.spark.read.parquet(store.curated_root).select(
        "table_name", "series_id", "date", "value", "batch_id").collect()), key=repr)


def test_merge_rewrites_only_slices_with_new_rows(spark):
    store, rebuilt = series_store.new_store(spark, "merged"), series_store.new_store(spark, "rebuilt")
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = months(36, 1.0, early, "1") + months(36, 5.0, early, "1", "fred_cpi") + [("bls_cpi", "a", None, 0.5, early, "1")]
    new = months(37, 2.0, late, "2", first=35)
    series_store.merge_into_curated(store, spark.createDataFrame(old, SCHEMA))
    before = files(store)
    series_store.merge_into_curated(store, spark.createDataFrame(new, SCHEMA))
    changed = {os.path.dirname(f) for f in before ^ files(store)}
    assert len(changed) == 2 and all(c.startswith("table_name=bls_cpi/") for c in changed)
    series_store.compact_store(rebuilt, spark.createDataFrame(old + new, SCHEMA))
    assert contents(store) == contents(rebuilt)
    assert len(contents(store)) == 36 * 2 * 2 + 1 + 2


def test_rebuild_clears_slices_without_rows(spark):
    store = series_store.new_store(spark, "shrunk")
    at = dt.datetime(2024, 1, 1)
    store.write_curated(spark.createDataFrame(months(36, 1.0, at, "1") + months(3, 4.0, at, "1", "fred_cpi"), SCHEMA))
    assert len({f.split("/")[1] for f in files(store)}) == SNAPSHOT_SLICES
    store.write_curated(spark.createDataFrame(months(2, 3.0, at, "2"), SCHEMA))
    assert [r[0] for r in contents(store)] == ["bls_cpi"] * 4 + ["fred_cpi"] * 6
    store.write_curated(spark.createDataFrame([], SCHEMA), "bls_cpi")
    assert {r[0] for r in contents(store)} == {"fred_cpi"}
    assert store.read_curated("bls_cpi").count() == 0
