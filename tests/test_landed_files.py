"""Files and record pages as they land; all rows are made up for the tests."""

import datetime as dt
import json

import pytest

from larder.plans import feeds, landed_files, landed_records
from larder.plans.series_store import new_store

WHEN = dt.datetime(2026, 3, 1)


def lines(spark, files):
    """``files``: (name, feed, label, text)."""
    rows = [(name, feed, label, i, WHEN, line) for name, feed, label, text in files for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows + rows[:2], "file string, feed string, label string, line_no int, fetched_at timestamp, text string")


def test_topic_files_keep_own_series_and_the_first_price(spark):
    text = "series_id  \tyear\tperiod\tvalue\tnotes\nA1  \t2024\tM01\t  1,200.5\t\nA1\t2024\tM01\t9\nA1\t2024\tM13\t9\nB1\t2024\tM02\t7\nA1\t2024\tM03\t-\nA1\t2024\nZ\t2024\tM01\t1\n"
    catalog = spark.createDataFrame([("A1", "bls_avg_prices", "Bread", "lb", "food"), ("B1", "bls_avg_prices", "Fuel", None, "fuel")],
                                    "series_id string, table_name string, name string, unit string, topic string")
    got = landed_files.topic_price_rows(lines(spark, [("f", "bls_avg_prices", "food", text), ("g", "bls_avg_prices", "fuel", text)]), catalog)
    assert sorted((r["series_id"], r["item"], r["date"], r["price"]) for r in got.collect()) == [
        ("A1", "Bread", dt.date(2024, 1, 1), 1200.5), ("B1", "Fuel", dt.date(2024, 2, 1), 7.0)]


def test_tidy_and_wide_price_files(spark):
    wide = 'Category,Jan 2024,Feb 2024,Notes\n"Pears, fresh - PPI","1,001.5",n/a,revised\nPEARS FRESH / PPI,5,6\n\nKale,,7,'
    tidy = " SeriesID,seriesname,seriesType,YEAR,monthNumber,Value\nX,Kale,CPI,2024,2,3.5\nX,Kale,CPI,2024,2,4\nX,Kale,CPI,2024,,4\nX,Kale,CPI,2024,13,4"
    files = landed_files.csv_records(lines(spark, [("w", "ers_veg_prices", "v", wide), ("t", "ers_veg_prices", "v", tidy)]))
    got = landed_files.first_prices(landed_files.tidy_price_rows(files).unionByName(landed_files.wide_price_rows(files)))
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert sorted((r["series_id"], r["series_type"] or "", r["date"], r["value"]) for r in got.collect()) == [
        ("X", "CPI", feb, 3.5), ("kale", "", feb, 7.0), ("pears_fresh_ppi", "PPI", jan, 1001.5), ("pears_fresh_ppi", "PPI", feb, 6.0)]


def test_trade_files_with_other_columns(spark):
    one = 'Trade Flow,Partner Country,Commodity,Date,Amount,Price/Unit\nImports,X,"a ""b"", c",Jan 2024,"1,000.5",2\nImports,X,"a ""b"", c",Jan 2024,"1,000.5",2\nImports,X,y,soon,1,2'
    two = "commodity,trade flow,Date,Amount\nz,Exports,FEB 2024,3"
    got = landed_files.trade_file_rows(landed_files.csv_records(lines(spark, [("a", "ers_veg_trade", "v", one), ("b", "ers_veg_trade", "v", two)]))).collect()
    assert sorted((r["commodity"], r["trade_flow"], r["date"], r["amount"], r["price_per_unit"], r["source"]) for r in got) == [
        ('a "b", c', "Imports", dt.date(2024, 1, 1), 1000.5, 2.0, "ers_veg_trade"), ("z", "Exports", dt.date(2024, 2, 1), 3.0, None, "ers_veg_trade")]


@pytest.mark.parametrize(("ingest", "tables"), [
    (landed_files.bls_avg_flatfile_ingest, ["bls_avg_prices"]), (landed_files.crop_price_files_ingest, landed_files.PRICE_FEEDS),
    (landed_files.ers_prices_wide_ingest, landed_files.PRICE_FEEDS), (landed_files.ers_trade_ingest, landed_files.TRADE_FEEDS)])
def test_landed_files_pass_their_table_contracts(spark, small_dir, ingest, tables):
    feeds.LAST_CHECKS.clear()
    assert ingest(spark, small_dir).count() > 0
    assert {t: feeds.LAST_CHECKS[t][:2] for t in tables} == {t: (True, 0) for t in tables}


def test_record_pages_of_every_shape(spark):
    pages = [
        (1, landed_records.SEAFOOD, {"items": [{"ts_afs_name": "COD", "YEAR": "2020", "pounds": 4, "dollars": "10"}, {"ts_afs_name": "", "year": 2020},
                                               {"ts_afs_name": "EEL", "year": 2021, "pounds": 0, "dollars": 5}]}),
        (2, landed_records.FARM_PRICES, {"data": [{"commodity_desc": "OATS", "year": 2024, "begin_code": "03", "Value": "1,234.5"},
                                                  {"commodity_desc": "OATS", "year": 2024, "begin_code": "00", "reference_period_desc": "DEC", "value": 2},
                                                  {"commodity_desc": "OATS", "year": 2024, "Value": "(D)"}, {"commodity_desc": "RYE", "year": None, "Value": "1"}]}),
        (3, landed_records.DRUGS, [{"Brnd_Name": "", "Gnrc_Name": "ibu", "Tot_Spndng_2022": "7", "tot_spndng_2023": None, "Avg_Spnd_Per_Dsg_Unt_Wghtd_2021": "1"}]),
        (4, landed_records.DRUGS, {"error": "busy"}), (5, landed_records.DRUGS, "<html>"), (6, landed_records.DRUGS, None)]
    rows = [(i, feed, "r", WHEN, body if isinstance(body, str) or body is None else json.dumps(body)) for i, feed, body in pages]
    store = new_store(spark, "t-records")
    got = landed_records.land_records(store, spark.createDataFrame(rows, "message_id long, feed string, request string, fetched_at timestamp, body string"))
    day = dt.date
    assert sorted((r["message_id"], r["record_no"], str(r["date"]), r["name"], r["value"], r["rejected"]) for r in got.collect()) == [
        (1, 1, str(day(2020, 1, 1)), "COD", 2.5, False), (1, 2, str(day(2020, 1, 1)), None, None, True), (1, 3, str(day(2021, 1, 1)), "EEL", None, False),
        (2, 1, str(day(2024, 3, 1)), "OATS", 1234.5, False), (2, 2, str(day(2024, 12, 1)), "OATS", 2.0, False),
        (2, 3, str(day(2024, 1, 1)), "OATS", None, True), (2, 4, "None", "RYE", 1.0, True),
        (3, 1, str(day(2022, 1, 1)), "ibu", 7.0, False), (3, 1, str(day(2023, 1, 1)), "ibu", None, True)]
    assert spark.read.parquet(f"{store.root}/quarantine").count() == 4
    assert store.scan_raw(landed_records.DRUGS).first()["generic_name"] == "ibu"
    assert {r["table_name"]: r["rows"] for r in store.batches().collect()} == {landed_records.SEAFOOD: 2, landed_records.FARM_PRICES: 2, landed_records.DRUGS: 1}
