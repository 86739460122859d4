"""Producer and consumer prices against a plain reading of the files, and a made-up pair with a known delay."""

import csv
import datetime as dt

import numpy as np
import pyarrow.parquet as pq
import pytest

from larder.plans import pass_through

COLUMNS = ["seriestype", "seriesid", "seriesname", "year", "monthnumber", "value"]


def plain_pass_through(lines):
    """The same figures file by file and pair by pair, with months numbered from year 0."""
    files, newest = {}, {}
    for line in lines:
        files.setdefault((line["fetched_at"], line["file"]), {})[line["line_no"]] = line["text"]
    for _, texts in sorted(files.items()):
        head = [h.strip().lower() for h in next(csv.reader([texts.get(1, "")]), [])]
        if not set(COLUMNS) <= set(head):
            continue
        here = {}
        for _, text in sorted(texts.items())[1:]:
            row = dict(zip(head, next(csv.reader([text]), []), strict=False))
            try:
                kind, series, name, year, month, value = (row[c].strip() for c in COLUMNS)
                at, price = int(year) * 12 + int(month) - 1, float(value.replace(",", ""))
            except (KeyError, ValueError):
                continue
            if series and price > 0 and 1 <= int(month) <= 12:
                here.setdefault((series, at), (kind, name, price))
        newest |= here
    changes = {}
    for (series, at), (kind, name, price) in newest.items():
        if (series, at - 1) in newest:
            changes.setdefault((kind, name, series), {})[at] = price / newest[series, at - 1][2] - 1
    found = {}
    for (kind, name, producer), x in changes.items():
        for (other, same, consumer), y in changes.items():
            if (kind, other, same) != (pass_through.PRODUCER, pass_through.CONSUMER, name):
                continue
            for lag in range(13):
                pairs = np.array([(x[at - lag], y[at]) for at in y if at - lag in x])
                if len(pairs) >= 24:
                    fit = np.corrcoef(pairs.T)[0, 1]
                    if (producer, consumer) not in found or fit > found[producer, consumer][3]:
                        found[producer, consumer] = (name, lag, len(pairs), fit, np.polyfit(*pairs.T, 1)[0])
    return found


@pytest.mark.parametrize("part", ["sf0.001", "sf0.01", "odd"])
def test_equals_a_plain_reading_of_the_files(spark, data_root, part):
    want = plain_pass_through(pq.read_table(f"{data_root}/{part}/landed_file_lines.parquet").to_pylist())
    got = {tuple(r)[:2]: tuple(r)[2:] for r in pass_through.producer_price_pass_through(spark, f"{data_root}/{part}").collect()}
    assert got.keys() == want.keys() and got
    for pair, row in got.items():
        assert row[:3] == want[pair][:3]
        assert row[3:] == pytest.approx(want[pair][3:], rel=1e-6)


def test_half_of_a_change_arrives_after_three_months(spark):
    changes = np.random.default_rng(5).normal(0, 0.02, 60)
    months = [dt.date(2018 + i // 12, i % 12 + 1, 1) for i in range(60)]
    rows = [("p", m, pass_through.PRODUCER, "Kale", float(c)) for m, c in zip(months, changes, strict=True)]
    rows += [("c", m, pass_through.CONSUMER, "Kale", float(c) / 2) for m, c in zip(months[3:], changes, strict=False)]
    rows += [("flat", m, pass_through.CONSUMER, "Kale", 0.0) for m in months] + [("few", m, pass_through.CONSUMER, "Kale", 0.1 * m.month) for m in months[:23]]
    table = spark.createDataFrame(rows, "series_id string, date date, series_type string, name string, change double")
    (found,) = pass_through.pass_through(table).collect()
    assert (found["producer_series"], found["consumer_series"], found["lag"], found["months"]) == ("p", "c", 3, 57)
    assert (found["correlation"], found["pass_through"]) == pytest.approx((1.0, 0.5))
