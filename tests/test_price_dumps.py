"""Changes between full price dumps against sets in plain Python; all prices are made up."""

import datetime as dt
import random

from larder.plans import feeds, price_dumps
from larder.plans.series_store import new_store

SCHEMA = ("dump string, dumped_at timestamp, id long, currency string, price double, date string, "
          "location_osm_address_country_code string, location_osm_lat double, location_osm_lon double")


def made_up_dumps():
    rng, prices, rows = random.Random(2), {}, []
    for no in range(4):
        for i in range(60):
            if rng.random() < 0.3:
                prices[i] = (rng.choice(["EUR", "EUR", None]), rng.choice([1.5, 2.0, None]), rng.choice(["2024-02-29", "2024-02-30", "soon", None, "2024-01-05"]),
                             rng.choice(["FR", None]), rng.choice([1.0, None]), 2.0)
            if rng.random() < 0.1:
                prices.pop(i, None)
        rows += [(f"d{9 - no}", dt.datetime(2026, 1 + no, 1), i, *p) for i, p in prices.items()]
    return rows


def test_changes_match_sets_and_lead_to_the_last_dump(spark):
    rows = made_up_dumps()
    store = new_store(spark, "t-dumps")
    frame = spark.createDataFrame(rows + rows[:5], SCHEMA)
    got = {(r["dump"], r["id"]): tuple(r)[2:] for r in price_dumps.apply_dumps(store, frame).collect()}
    want, before = {}, {}
    for no in range(4):
        name = f"d{9 - no}"
        now = {r[2]: r[3:] for r in rows if r[0] == name and r[3] and r[4] and r[5] in ("2024-02-29", "2024-01-05")}
        for i in now.keys() | before.keys():
            a, b = now.get(i), before.get(i)
            if a != b:
                change = "new" if b is None else "removed" if a is None else "changed"
                want[name, i] = (change, a and a[1], b and b[1], *(a or b)[3:])
        before = now
    assert got == want
    current = store.read_curated(price_dumps.TABLE)
    assert {r["id"]: r["price"] for r in current.collect()} == {i: p[1] for i, p in before.items()}
    assert store.scan_raw(price_dumps.TABLE).count() == sum(c[0] != "removed" for c in want.values())
    assert feeds.LAST_CHECKS[price_dumps.TABLE][0]
