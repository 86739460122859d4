"""Merged profiles of batches against exact counts."""

from pyspark.sql import functions as F

from larder.plans import series_store


def exact(rows):
    return rows.groupBy("table_name").agg(F.count("*").alias("rows"), F.countDistinct("series_id").alias("series"),
                                          F.countDistinct("series_id", "date").alias("keys"), F.min("date").alias("first"), F.max("date").alias("last"))


def close(got, want):
    found = {r["table_name"]: r for r in got.collect()}
    rows = want.collect()
    assert len(rows) == len(found)
    for r in rows:
        g = found[r["table_name"]]
        assert (g["rows"], g["min_date"], g["max_date"]) == (r["rows"], r["first"], r["last"])
        assert abs(g["approx_series"] - r["series"]) <= 0.05 * r["series"] and abs(g["approx_keys"] - r["keys"]) <= 0.05 * r["keys"]


def test_store_wide_profile(spark, small_dir):
    close(series_store.batch_profile_approx(spark, small_dir), exact(series_store.observations(spark, small_dir)))


def test_ledger_profiles_what_the_store_holds(spark, small_dir):
    rows = series_store.observations(spark, small_dir).where("table_name in ('fred_cpi', 'oecd_cpi')").drop("year", "month")
    store = series_store.new_store(spark, "t-profile")
    store.write_batches(rows)
    store.write_batches(rows.where("table_name = 'fred_cpi'"))  # again, which changes nothing
    close(store.ledger.profile(), exact(rows))
