"""Cube, message and melt decoders on small made-up payloads."""

import datetime as dt
import json
import re
from collections import Counter

import pytest

from larder.operators import records, sheets
from larder.plans import feeds
from larder.sources import cubes, landed


def test_cube_positions_decode_to_labels(spark):
    body = {"id": ["geo", "coicop", "time"], "size": [2, 2, 3],
            "dimension": {
                "geo": {"category": {"index": {"AA": 0, "BB": 1}}},
                "coicop": {"category": {"index": {"X": 0, "Y": 1}}},
                "time": {"category": {"index": {"2024-01": 0, "2024-02": 1, "2024-03": 2}}}},
            "value": {"0": 1.0, "5": 2.0, "11": 3.0}}
    pages = spark.createDataFrame([(1, json.dumps(body))], "page_id long, body string")
    got = {tuple(r) for r in cubes.flatten_cubes(pages, ["geo", "coicop", "time"],
                                                 keep=("page_id",)).collect()}
    # 5 = (0*2 + 1)*3 + 2 and 11 = (1*2 + 1)*3 + 2
    assert got == {(1, "AA", "X", "2024-01", 1.0), (1, "AA", "Y", "2024-03", 2.0),
                   (1, "BB", "Y", "2024-03", 3.0)}


def test_dense_cube_equals_sparse_cube(spark):
    dims = {"time": {"category": {"index": {"2024M02": 1, "2024M01": 0}}},
            "geo": {"category": {"index": {"BB": 1, "AA": 0, "CC": 2}}}}
    dense = {"id": ["time", "geo"], "size": [2, 3], "dimension": dims, "value": [1.5, None, 2, None, 3, None]}
    sparse = dense | {"value": {"0": 1.5, "2": 2, "4": 3, "5": None}}
    bodies = [(1, json.dumps(dense)), (2, json.dumps(sparse)), (3, None), (4, "<html>"), (5, "{}")]
    pages = spark.createDataFrame(bodies, "page_id long, body string")
    got = {tuple(r) for r in cubes.flatten_cubes(pages, ["geo", "unit", "time"], keep=("page_id",)).collect()}
    want = [("AA", None, "2024M01", 1.5), ("CC", None, "2024M01", 2.0), ("BB", None, "2024M02", 3.0)]
    assert got == {(page, *row) for page in (1, 2) for row in want}


def test_statistical_messages_decode_codes_by_place(spark):
    def message(dims, series):
        layout = {"series": [{"id": d, "values": [{"id": c} for c in codes]} for d, codes in dims],
                  "observation": [{"id": "TIME_PERIOD", "values": [{"value": "2024-M01"}, {"value": "2024-M02"}]}]}
        return json.dumps({"data": {"dataSets": [{"series": series}], "structures": [{"dimensions": layout}]}})

    one = message([("ITEM", ["P", "Q"]), ("UNIT", ["USD"])],
                  {"1:0": {"observations": {"0": [1.5, 0, None], "1": [None]}}})
    other = message([("UNIT", ["EUR", "USD"]), ("ITEM", ["R"])],
                    {"1:0": {"observations": {"0": ["2.25"], "1": 3, "7": 4}}})
    pages = spark.createDataFrame([(1, one), (2, other), (3, None), (4, "{}"), (5, "no")], "id long, body string")
    got = {tuple(r) for r in cubes.flatten_messages(pages, ["ITEM", "UNIT"], keep=("id",)).collect()}
    assert got == {(1, "Q", "USD", "2024-M01", 1.5), (2, "R", "USD", "2024-M01", 2.25),
                   (2, "R", "USD", "2024-M02", 3.0), (2, "R", "USD", None, 4.0)}


def test_product_search_keeps_numeric_prices(spark):
    body = {"products": [{"code": "1", "product_name": "a", "stores": "s", "price": "2.5"},
                         {"code": "2", "price": 3, "currency": None}, {"code": "3", "price": "4 XX"},
                         {"code": "4", "price": None}, {"code": "5"}]}
    ts = dt.datetime(2026, 1, 1)
    pages = spark.createDataFrame([(json.dumps(body), ts), ('{"error": []}', ts), (None, ts)],
                                  "body string, fetched_at timestamp")
    rows = landed.product_search_rows(pages, dt.date(2026, 1, 2)).collect()
    assert sorted((r.barcode, r.retailer, r.price, r.currency) for r in rows) == [
        ("1", "s", 2.5, "USD"), ("2", None, 3.0, None)] and {r.date for r in rows} == {dt.date(2026, 1, 2)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_cubes_and_workbooks_match_plain_python(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    want = []
    for m in spark.read.parquet(f"{path}/landed_messages.parquet").where("feed = 'eurostat_hicp'").collect():
        try:
            cube = json.loads(m.body or "null") or {}
        except ValueError:
            continue
        cells = cube.get("value") or {}
        cells = cells.items() if isinstance(cells, dict) else enumerate(cells)
        for place, value in cells:
            if value is None:
                continue
            place, codes = int(place), {}
            for dim, size in reversed(list(zip(cube["id"], cube["size"], strict=True))):
                place, at = divmod(place, size)
                codes[dim] = {v: k for k, v in cube["dimension"][dim]["category"]["index"].items()}.get(at)
            day = dt.date(int(codes["time"][:4]), int(codes["time"][-2:]), 1)
            want.append((codes["geo"], codes["coicop"], codes["unit"], day, float(value), m.fetched_at))
    got = feeds.eurostat_hicp_ingest(spark, path).drop("series_id").collect()
    assert want and Counter(map(tuple, got)) == Counter(want)

    books, want = {}, []
    for r in spark.read.parquet(f"{path}/workbook_rows.parquet").where("sheet = 'Monthly Prices'").collect():
        books.setdefault(r.workbook, {})[r.row_no] = r
    for rows in books.values():
        names, units = ([c.text for c in rows[n].cells] for n in (5, 6))
        for n, r in rows.items():
            month = r.cells[0].text if n >= 7 and r.cells else None
            if not month or not re.fullmatch(r"\d{4}M\d{2}", month):
                continue
            for i, c in enumerate(r.cells[1:], 1):
                if c.number is not None and c.number == c.number and i < len(names) and names[i] is not None:
                    unit = units[i] if i < len(units) else None
                    want.append((names[i], unit, dt.date(int(month[:4]), int(month[5:]), 1), c.number,
                                 f"{names[i]}.{unit or ''}", r.fetched_at))
    got = feeds.worldbank_prices_ingest(spark, path).collect()
    assert want and Counter(map(tuple, got)) == Counter(want)


def test_trade_files_are_dated_by_text_or_by_numbers(spark):
    text = spark.createDataFrame([("Jan 2024", "x", 1), ("Jan 2024", "x", 1), ("total", "y", 2)], "`Time Period` string, Item string, Year int")
    numbers = spark.createDataFrame([(2024, 1)], "Year int, Month int")
    plain = spark.createDataFrame([("x",)], "Item string")
    assert [r["date"] for r in records.trade_rows(text, "t").collect()] == [dt.date(2024, 1, 1)]
    assert [r["date"] for r in records.trade_rows(numbers, "t").collect()] == [dt.date(2024, 1, 1)]
    assert [tuple(r) for r in records.trade_rows(plain, "t").collect()] == [("x", "t")]


def test_month_label_melt_keeps_only_filled_month_columns(spark):
    sheet = spark.createDataFrame(
        [("Apples", "Fresh", "1,234.5", None, "x"), ("Pears", None, "", "2", "y")],
        "commodity string, form string, `Jan-2024` string, `Feb-2024` string, note string")
    labels = sheets.month_label_columns(sheet.columns)
    assert labels == {"Jan-2024": dt.date(2024, 1, 1), "Feb-2024": dt.date(2024, 2, 1)}
    rows = sheets.melt_labelled_columns(sheet, ["commodity"], labels).collect()
    assert sorted(tuple(r) for r in rows) == [("Apples", dt.date(2024, 1, 1), 1234.5),
                                              ("Pears", dt.date(2024, 2, 1), 2.0)]
