"""Price monitoring against reference SQL over the tables, and rows worked out by hand."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from larder.plans import price_monitoring as monitoring

CASES = [
    (monitoring.suspect_observations, monitoring.SUSPECT_VALUES_SQL), (monitoring.blended_price_index, monitoring.BLENDED_INDEX_SQL),
    (monitoring.market_price_anomalies, monitoring.SEASONAL_DEVIATION_SQL), (monitoring.weekly_basket_cost, monitoring.WEEKLY_BASKET_SQL),
]


def rounded(rows):
    return sorted((tuple(float(f"{v:.8g}") + 0.0 if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
@pytest.mark.parametrize(("query", "sql"), CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, part, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{data_root}/{part}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    want = rounded(con.sql(sql).fetchall())
    assert rounded(query(spark, f"{data_root}/{part}").collect()) == want


def test_wrong_unit_is_replaced_by_the_last_plausible_report(spark):
    def row(month, value, fetched):
        return "bls_cpi", "a", dt.date(2024, month, 1), value, dt.datetime(2025, 1, fetched), str(fetched)
    rows = [row(m, 100.0 + m, 1) for m in range(1, 10)] + [row(4, 104.5, 2), row(4, 10450.0, 3), row(7, -107.0, 4)]
    raw = spark.createDataFrame(rows, "table_name string, series_id string, date date, value double, fetched_at timestamp, batch_id string")
    found = monitoring.suspects(raw).orderBy("date").collect()
    assert [(r["date"].month, r["value"], r["expected"], r["replacement"]) for r in found] == [(4, 10450.0, 104.0, 104.5), (7, -107.0, 105.5, 107.0)]


def test_months_above_end_at_gaps(spark):
    def row(year, month, value):
        return "X", "m", "c", "Retail", "kg", "XQD", dt.date(year, month, 9), value
    rows = [row(2020, m, 10.0) for m in range(1, 7)] + [row(2021, m, v) for m, v in ((1, 11.0), (2, 12.0), (4, 13.0), (5, 14.0), (6, 9.0))]
    prices = spark.createDataFrame(rows, "country string, market string, cpcv2 string, price_type string, unit string, currency string, period_date date, value double")
    found = monitoring.seasonal_deviation(prices).where("month >= '2021-01-01'").orderBy("month").collect()
    assert [r["months_above"] for r in found] == [1, 2, 1, 2, 0]
