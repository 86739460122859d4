"""Queries against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from larder.plans import feeds, series_store

CASES = [
    (series_store.dedup_latest, series_store.NEWEST_VERSION_SQL),
    (series_store.compact, series_store.CURATED_ROWS_SQL),
    (series_store.check_truncation, series_store.CAPPED_PAGES_SQL),
    (feeds.fews_prices_ingest, feeds.MARKET_PRICES_SQL),
    (feeds.fao_meat_ingest, feeds.MEAT_PRICES_SQL),
    (feeds.fao_food_ingest, feeds.MONTHLY_PRODUCER_PRICES_SQL),
    (feeds.cms_drugs_ingest, feeds.DRUG_SPENDING_SQL),
    (feeds.eia_electricity_ingest, feeds.ELECTRICITY_ROWS_SQL),
    (feeds.fred_series_ingest, feeds.RESERVE_BANK_ROWS_SQL),
    (feeds.eia_gas_retail_ingest, feeds.GAS_RETAIL_ROWS_SQL),
    (feeds.bls_index_ingest, feeds.CPI_SERIES_ROWS_SQL),
    (feeds.bls_avg_api_ingest, feeds.AVG_PRICE_SERIES_ROWS_SQL),
    (feeds.kroger_products_ingest, feeds.STORE_PRODUCT_ROWS_SQL),
    (feeds.ams_reports_ingest, feeds.MARKET_REPORT_ROWS_SQL),
    (feeds.kroger_catalog_ingest, feeds.STORE_CATALOG_ROWS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{folder}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS SELECT * FROM '{p}'")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, tables, query, sql):
    folder, con = tables
    assert _bag(query(spark, folder).collect()) == _bag(con.sql(sql).fetchall())
