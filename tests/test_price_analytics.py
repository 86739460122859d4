"""Price analyses: against SQL over the tables, plain Python, and rows worked out by hand."""

import csv
import datetime as dt
import json
import math
import os
from collections import defaultdict

import duckdb
import pytest

from larder.plans import feeds, field_drift, price_analytics, retail_tables


def rounded(rows):
    def plain(v):
        if isinstance(v, dt.datetime) and v.tzinfo:
            return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return float(f"{v:.9g}") if isinstance(v, float) else v
    return sorted((tuple(plain(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def table(folder, name):
    rel = duckdb.sql(f"SELECT * FROM '{folder}/{name}.parquet'")
    return [dict(zip(rel.columns, r, strict=True)) for r in rel.fetchall()]


@pytest.mark.parametrize(("query", "sql"), [
    (price_analytics.point_in_time_panel, price_analytics.KNOWN_AT_MONTH_START_SQL),
    (price_analytics.real_average_prices, price_analytics.REAL_PRICES_SQL)])
def test_matches_reference_sql(spark, folder, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("observations", "series_catalog"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    want = rounded(con.sql(sql).fetchall())
    assert want and rounded(query(spark, folder).collect()) == want


def test_price_spells_by_hand(spark):
    day = lambda n: dt.datetime(2025, 1, n)
    prices = [("a", "s", day(n), p) for n, p in [(1, 2.0), (2, 2.0), (5, 3.0), (6, 2.0), (9, 0.0), (10, 4.0)]]
    rows = spark.createDataFrame([*prices, ("b", "s", day(3), 1.0)], "upc string, store_id string, fetched_at timestamp, price double")
    got = [tuple(r) for r in price_analytics.price_spells(rows).orderBy("upc", "valid_from").collect()]
    assert got == [
        ("a", "s", day(1), day(5), day(2), 2.0, 2, None, None),
        ("a", "s", day(5), day(6), day(5), 3.0, 1, 2.0, 50.0),
        ("a", "s", day(6), day(9), day(6), 2.0, 1, 3.0, pytest.approx(-100 / 3)),
        ("a", "s", day(9), day(10), day(9), 0.0, 1, 2.0, -100.0),
        ("a", "s", day(10), None, day(10), 4.0, 1, 0.0, None),
        ("b", "s", day(3), None, day(3), 1.0, 1, None, None)]


def test_spells_cover_every_fetch(spark, folder):
    history = feeds.dedup_snapshot_history(spark, folder)
    spells = price_analytics.store_price_spells(spark, folder)
    assert spells.selectExpr("sum(fetches)").first()[0] == history.count() > 0


def test_csv_fields_like_the_csv_module(spark):
    lines = ['a,b', ',', '"x, y",2', '"say ""hi""",', '"",,"z"', 'one', '""""']
    rows = spark.createDataFrame([(x,) for x in lines], "text string")
    got = [r[0] for r in rows.select(retail_tables.csv_fields(rows["text"])).collect()]
    assert got == [next(csv.reader([x])) for x in lines]


def brute_index(folder):
    files, best = defaultdict(dict), {}
    for r in table(folder, "landed_csv_lines"):
        files[r["archive"], r["member"]][r["line_no"]] = (r["text"].lstrip("\ufeff"), r["fetched_at"])
    for lines in files.values():
        header = next(csv.reader([lines[1][0]]))
        if "REF_DATE" not in header:
            continue
        for no, (text, fetched) in lines.items():
            row = dict(zip(header, next(csv.reader([text])), strict=False))
            try:
                price, month = float(row["VALUE"].replace(",", "")), dt.date.fromisoformat(row["REF_DATE"] + "-01")
            except ValueError:
                continue
            if no > 1 and price > 0 and row["Products"]:
                key = (row["GEO"], row["Products"], month)
                best[key] = max(best.get(key, (fetched, price)), (fetched, price))
    out, months = [], defaultdict(dict)
    for (geo, item, month), (_, price) in best.items():
        months[geo, month][item] = price
    index = {}
    for geo, month in sorted(months):
        last = (month - dt.timedelta(days=1)).replace(day=1)
        now, before = months[geo, month], months.get((geo, last), {})
        logs = [math.log(p / before[i]) for i, p in now.items() if i in before]
        link = math.exp(sum(logs) / len(logs)) if logs else None
        index[geo, month] = index[geo, last] * link if logs else 100.0
        out.append((geo, month, len(now), len(logs), link, index[geo, month]))
    return out


def test_retail_price_index_matches_brute_force(spark, folder):
    want = brute_index(folder)
    assert want and rounded(retail_tables.retail_price_index(spark, folder).collect()) == rounded(want)


def records_of(body):
    try:
        whole = json.loads(body)
    except (TypeError, ValueError):
        return []
    if isinstance(whole, dict):
        inner = whole.get("response")
        places = [inner.get("data") if isinstance(inner, dict) else None]
        places += [whole.get(k) for k in ("items", "data", "products", "observations", "results")]
        whole = next((p for p in places if isinstance(p, list)), [])
    return [r for r in whole if isinstance(r, dict)] if isinstance(whole, list) else []


def test_field_drift_matches_brute_force(spark, folder):
    total, seen = defaultdict(int), defaultdict(list)
    bodies = [r for r in table(folder, "landed_pages") if r["http_status"] == 200] + table(folder, "landed_messages")
    for b in bodies:
        for record in records_of(b["body"]):
            total[b["feed"]] += 1
            for k, v in record.items():
                seen[b["feed"], k].append((b["fetched_at"], v is None or v == ""))
    want = [(feed, k, total[feed], len(s), sum(x for _, x in s), min(s)[0], max(s)[0]) for (feed, k), s in seen.items()]
    assert want and rounded(field_drift.field_drift_report(spark, folder).collect()) == rounded(want)
