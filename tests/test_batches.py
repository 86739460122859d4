"""Batches that are written again or at the same moment, and checks on them."""

import datetime as dt

from pyspark.sql import functions as F

from larder.plans import feeds, series_store
from larder.plans.refresh import refresh_store
from larder.plans.series_store import new_store
from larder.sources.store import Store
from larder.streaming.refresh_stream import apply_micro_batch, run_refresh_stream

UTC = dt.timezone.utc
JANUARY, FEBRUARY = dt.datetime(2027, 1, 9, tzinfo=UTC), dt.datetime(2027, 2, 9, tzinfo=UTC)
OBSERVATION = "series_id string, table_name string, date date, value double, fetched_at timestamp, batch_id string"


def observation(series, value, fetched=JANUARY, table="bls_avg_prices", batch="20270109T0000Z-t-001"):
    return series, table, dt.date(2026, 12, 1), value, fetched, batch


def test_a_batch_without_fetch_time_written_in_two_months_is_stored_once(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "series_id string, value double")
    for now in (JANUARY, FEBRUARY):
        store.write_batch(rows, "t", "b1", now=now)
    assert spark.read.parquet(store.raw_root).count() == 2


def test_a_rewrite_with_a_newer_fetch_replaces_the_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for fetched in (JANUARY, FEBRUARY):
        store.write_batches(spark.createDataFrame([observation("a", 1.0, fetched)], OBSERVATION))
    assert [r["fetched_at"].month for r in spark.read.parquet(store.raw_root).collect()] == [2]


def test_two_ingests_in_one_moment_keep_both_batches(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    rows = spark.createDataFrame([("a", 1.0)], "series_id string, value double")
    first, second = (feeds.land_batch(store, "t", rows, now=JANUARY) for _ in range(2))
    assert first != second and spark.read.parquet(store.raw_root).count() == 2


def test_a_batch_split_over_micro_batches_stays_whole_in_raw(spark, tmp_path):
    landing, store = str(tmp_path / "landing"), Store(spark, str(tmp_path / "store"))
    for series in ("a", "b"):  # two files, one micro-batch each
        spark.createDataFrame([observation(series, 1.0)], OBSERVATION).coalesce(1).write.mode("append").parquet(landing)
    curated = run_refresh_stream(spark, landing, store, str(tmp_path / "checkpoint"))
    assert sorted(r["series_id"] for r in curated.collect()) == ["a", "b"]
    assert sorted(r["series_id"] for r in spark.read.parquet(store.raw_root).collect()) == ["a", "b"]


def test_a_replayed_micro_batch_is_appended_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame([observation("a", 1.0)], OBSERVATION)
    for _ in range(2):
        apply_micro_batch(store, rows, str(tmp_path / "marks" / "0"))
    assert spark.read.parquet(store.raw_root).count() == 1


def write_observations(spark, folder, rows):
    spark.createDataFrame(rows, OBSERVATION).write.parquet(f"{folder}/observations.parquet")
    return str(folder)


def test_the_store_check_asks_only_for_series_period_and_value(spark, tmp_path):
    old, new = "20270101T0000Z-t-001", "20270109T0000Z-t-001"
    rows = [observation(str(i), 1e9, batch=old) for i in range(20)] + [observation(str(i), 1e9, batch=new) for i in range(10)]
    rows += [observation(str(i), None if i < 6 else 1.0, table="bls_cpi", batch=new) for i in range(10)]
    rows += [observation(str(i), None if i < 5 else 1.0, table="fred_cpi", batch=new) for i in range(10)]
    got = {r["table_name"]: tuple(r)[1:] for r in series_store.validate_store(spark, write_observations(spark, tmp_path, rows)).collect()}
    assert got == {"bls_avg_prices": ("PASS", 0, 0), "bls_cpi": ("FAIL", 1, 0), "fred_cpi": ("PASS", 0, 1)}


def test_every_fetch_of_a_price_survives(spark, tmp_path):
    schema = ("page_id long, store_id string, store_name string, zip_code string, match_term string, page_no int, "
              "fetched_at timestamp, products array<struct<upc:string,productId:string,description:string,brand:string,"
              "categories:array<string>,items:array<struct<size:string,price:struct<regular:double,promo:double>,"
              "fulfillment:struct<inStore:boolean,curbside:boolean,delivery:boolean,shipToHome:boolean>>>>>")

    def page(number, fetched, price):
        item = ("1 lb", (price, 0.0), (True, True, False, False))
        return number, "00000001", "Store", "00001", "milk", 1, fetched, [("7", "7", "Milk", "Cow", ["Dairy"], [item])]

    pages = [page(1, JANUARY, 1.0), page(2, JANUARY, 1.5), page(3, FEBRUARY, 2.0)]
    spark.createDataFrame(pages, schema).write.parquet(f"{tmp_path}/store_product_pages.parquet")
    got = feeds.dedup_snapshot_history(spark, str(tmp_path)).orderBy("fetched_at").collect()
    assert [(r["fetched_at"].month, r["price"]) for r in got] == [(1, 1.5), (2, 2.0)]


def test_batch_without_a_fetch_time_is_stored_once_in_any_month(spark):
    store = new_store(spark, "t-ledger")
    rows = spark.createDataFrame([observation("a", 1.0, None), observation("b", 2.0, None)], OBSERVATION)
    for month in (1, 2):
        store.write_batches(rows, now=dt.datetime(2026, month, 10))
    assert spark.read.parquet(store.raw_root).count() == 2
    assert [(r["month"], r["rows"]) for r in store.batches().collect()] == [(1, 2)]
    store.write_batches(rows.limit(1), now=dt.datetime(2026, 3, 10), add=True)
    assert store.batches().first()["rows"] == 3 == spark.read.parquet(store.raw_root).count()


def test_ledger_starts_from_raw_files_and_reads_one_folder(spark):
    store = new_store(spark, "t-adopt")
    rows = spark.createDataFrame([observation("a", 1.0, dt.datetime(2026, 1, 5))], OBSERVATION).drop("batch_id")
    parts = ["table_name", "year", "month", "batch_id"]
    for month, batch in ((1, "odd:name=1%"), (2, "b2")):
        rows.withColumns({"year": F.lit(2026), "month": F.lit(month), "batch_id": F.lit(batch)}).write.mode("append").partitionBy(*parts).parquet(store.raw_root)
    table = rows.first()["table_name"]
    assert store.batch_ids(table) == ["b2", "odd:name=1%"]
    one = store.scan_batch(table, "odd:name=1%")
    assert len(one.inputFiles()) == 1 and one.first()["batch_id"] == "odd:name=1%"
    assert store.scan_batch(table, "absent") is None


def test_refresh_again_leaves_one_copy_of_every_batch(spark, small_dir):
    store = new_store(spark, "t-refresh")
    landed = spark.read.parquet(f"{small_dir}/observations.parquet").where("table_name in ('fred_cpi', 'eurostat_hicp')").drop("year", "month")
    landed = landed.withColumn("fetched_at", F.when(F.crc32(F.col("batch_id").cast("binary")) % 3 > 0, F.col("fetched_at")))
    first = {tuple(r) for r in refresh_store(store, landed).collect()}
    assert {tuple(r) for r in refresh_store(store, landed).collect()} == first
    assert spark.read.parquet(store.raw_root).count() == landed.count()


def test_a_feed_of_several_tables_is_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    def parse(batches):
        for batch in batches:
            parsed.add(len(batch))
            yield batch

    schema = "source string, series_id string, date date, value double, fetched_at timestamp"
    rows = spark.createDataFrame([(t, "a", dt.date(2026, 1, 1), 1.0, JANUARY) for t in ("ers_fruit_nut_prices", "ers_veg_prices")], schema)
    tables = ("ers_fruit_nut_prices", "ers_veg_prices")
    got = feeds.ingest_split(new_store(spark, "t-split"), rows.mapInPandas(parse, schema), "source", tables)
    assert sorted(r["source"] for r in got.collect()) == sorted(tables)
    assert parsed.value == 2
    only = feeds.ingest_split(new_store(spark, "t-one"), rows.where("source = 'ers_veg_prices'"), "source", tables)
    assert [r["source"] for r in only.collect()] == ["ers_veg_prices"]


def test_batches_keep_their_names_when_read_back(spark):
    store = new_store(spark, "t-names")
    ids = ["007", "1.50", "2024"]
    for extra in ([], ["a+b c", "x%20y:z"]):  # numbers alone first: read from folders by type, they'd lose their zeros
        ids += extra
        rows = spark.createDataFrame([(b, "t", dt.datetime(2026, 2, 1), b) for b in ids],
                                     "series_id string, table_name string, fetched_at timestamp, batch_id string")
        store.write_batches(rows)
        for back in (store.read_raw(), store.scan_raw("t"), store.scan_all()):
            assert sorted((r["series_id"], r["batch_id"], r["table_name"], r["year"], r["month"]) for r in back.collect()) == \
                sorted((b, b, "t", 2026, 2) for b in ids)
