"""Checks, reports and filtered reads on small observation tables with rows on every threshold."""

import datetime as dt
import os

import pytest

from larder.functions.text import slugify
from larder.operators.transforms import prefer_source
from larder.plans import series_store

UTC = dt.timezone.utc
AS_OF = dt.datetime(2027, 1, 1, tzinfo=UTC)
FETCHED = dt.datetime(2026, 12, 31, 22, tzinfo=UTC)  # two hours before AS_OF
OLD, NEW = "20261201T0000Z-x-000", "20261231T0000Z-x-000"
SCHEMA = "series_id string, table_name string, date date, value double, fetched_at timestamp, batch_id string"
NAN = float("nan")


def row(table, series, date="2026-12-01", value=1.0, fetched=FETCHED, batch=NEW):
    return series, table, date and dt.date.fromisoformat(date), value, fetched, batch


@pytest.fixture
def store(spark, tmp_path):
    """Function that writes observation rows, and other tables by name, and returns their folder."""
    def write(rows, **tables):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/observations.parquet")
        for name, (data, schema) in tables.items():
            spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def results(df):
    return {(r["table_name"], r["check"]): (r["severity"], r["observed"]) for r in df.collect()}


def test_checks_of_the_newest_batch_on_their_thresholds(spark, store):
    rows = [row("bls_cpi", f"s{i}", value=None if i < 1 else NAN if i < 2 else 1.0) for i in range(40)]  # 5 % without value
    rows += [row("bls_cpi", f"s{i}", batch=OLD) for i in range(80)]  # the new batch has exactly half
    late = FETCHED - dt.timedelta(minutes=1)
    rows += [row("eia_gas_spot", "g", value=v, fetched=late) for v in (0.0, 20.0, 20.5, -1.0, NAN, None)]
    rows += [row("eia_gas_spot", "g", batch=OLD) for _ in range(13)]
    rows += [row("oecd_cpi", "o", d, None, None) for d in ("2027-01-01", "2027-01-02", None)]
    folder = store(rows)
    s = series_store
    assert results(s.check_not_empty(spark, folder)) == {
        ("bls_cpi", "not_empty"): ("OK", 40), ("eia_gas_spot", "not_empty"): ("OK", 6), ("oecd_cpi", "not_empty"): ("OK", 3)}
    assert set(results(s.check_required_columns(spark, folder)).values()) == {("OK", 0.0)}
    nulls = results(s.check_null_rates(spark, folder))
    assert nulls["bls_cpi", "null_rate:value"] == ("OK", 0.05) and nulls["oecd_cpi", "null_rate:value"] == ("ERROR", 1.0)
    assert nulls["eia_gas_spot", "null_rate:value"][0] == nulls["oecd_cpi", "null_rate:date"][0] == "WARN"
    future = results(s.check_future_dates(spark, folder))
    assert future["oecd_cpi", "future_dates"] == ("WARN", 1) and future["bls_cpi", "future_dates"] == ("OK", 0)
    assert results(s.check_value_ranges(spark, folder)) == {("eia_gas_spot", "range:value"): ("WARN", 2)}
    counts = results(s.check_row_count(spark, folder))
    assert counts["bls_cpi", "row_count"] == ("OK", 0.5) and counts["eia_gas_spot", "row_count"][0] == "WARN"
    assert counts["oecd_cpi", "row_count"] == ("OK", None)
    age = results(s.check_freshness(spark, folder))
    assert age["bls_cpi", "freshness"] == ("OK", 2.0) and age["eia_gas_spot", "freshness"][0] == "WARN"
    assert age["oecd_cpi", "freshness"] == ("WARN", None)
    summary = {r["table_name"]: tuple(r)[1:] for r in s.validate_frame(spark, folder).collect()}
    assert summary == {"bls_cpi": (True, 0, 0), "eia_gas_spot": (True, 0, 4), "oecd_cpi": (False, 1, 3)}
    table = {r["check"]: r["severity"] for r in s.validate_table(spark, folder, "oecd_cpi").collect()}
    assert "freshness" not in table and table["null_rate:value"] == "ERROR"
    assert s.validate_table(spark, folder, "nothing").first()["severity"] == "ERROR"


def test_reports_count_keys_batches_and_periods(spark, store):
    rows = [row("bls_cpi", f"s{i}") for i in range(19)] + [row("bls_cpi", "s0", batch=OLD)]  # 1 of 20 goes: exactly 5 %
    rows += [row("oecd_cpi", "o", None), row("oecd_cpi", "o", None), row("oecd_cpi", None, "2020-01-01")]
    folder = store(rows, published_snapshot=(
        [("bls_cpi", 20), ("oecd_cpi", 2), ("fred_cpi", 5), ("bls_ppi", 0)], "table_name string, rows long"))
    s = series_store
    assert [tuple(r) for r in s.duplication_report(spark, folder).collect()] == [
        ("oecd_cpi", 3, 2, 1, 33.3, "key"), ("bls_cpi", 20, 19, 1, 5.0, "key")]
    assert tuple(s.duplication_gate(spark, folder).first()) == (1, False, 2, 8.7)
    day, first = dt.date(2026, 12, 1), dt.date(2020, 1, 1)
    profile = {(r["batch_id"], r["table_name"]): tuple(r)[2:] for r in s.batch_profile(spark, folder).collect()}
    assert profile == {(NEW, "bls_cpi"): (19, 19, day, day), (OLD, "bls_cpi"): (1, 1, day, day),
                       (NEW, "oecd_cpi"): (3, 1, first, first)}
    counts = {r["table_name"]: r["rows"] for r in s.table_counts(spark, folder).collect()}
    assert counts["bls_cpi"] == 19 and counts["oecd_cpi"] == 2 and counts["fred_cpi"] is None
    assert {tuple(r) for r in s.date_ranges(spark, folder).collect()} == {("bls_cpi", day, day), ("oecd_cpi", first, first)}
    assert {tuple(r) for r in s.snapshot_regressions(spark, folder).collect()} == {
        ("bls_cpi", 20, 19, -5.0), ("fred_cpi", 5, 0, -100.0)}


def test_an_export_goes_ahead_only_without_regressions(spark, store, tmp_path):
    folder = store([row("bls_cpi", "a"), row("bls_cpi", "a", batch=OLD)],
                   published_snapshot=([("bls_cpi", 2)], "table_name string, rows long"))
    target = str(tmp_path / "published")
    refused = series_store.export_snapshot(spark, folder, destination=target).collect()
    assert [r["published"] for r in refused] == [False] and not os.path.exists(target)
    forced = series_store.export_snapshot(spark, folder, force=True, destination=target).collect()
    assert [r["published"] for r in forced] == [True]
    assert spark.read.parquet(f"{target}/tables").count() == 1
    manifest = {r["table_name"]: r["rows"] for r in spark.read.json(f"{target}/manifest").collect()}
    assert manifest == {"bls_cpi": 1, "_total": 1}


def test_an_unreadable_publication_stops_the_export(spark, store, tmp_path):
    folder = store([row("bls_cpi", "a")])
    assert series_store.export_snapshot(spark, folder).first()["published"]  # nothing was published before
    (tmp_path / "published_snapshot.parquet").write_text("not a table")
    with pytest.raises(Exception, match="(?i)parquet"):
        series_store.export_snapshot(spark, folder)


def test_reads_filter_label_and_keep_recent_periods(spark, store):
    rows = [row("bls_cpi", "a'b", "2025-01-01", 1.0, batch=OLD), row("bls_cpi", "a'b", "2025-01-01", 2.0, batch=NEW),
            row("bls_cpi", "c", "2025-12-31", 3.0), row("bls_cpi", "c", "2024-12-31"), row("bls_cpi", "d", None),
            row("eia_gas_spot", "g", "2026-10-03"), row("eia_gas_spot", "g", "2026-10-02"), row("oecd_cpi", "o", "2025-01-01"),
            row("oecd_cpi", "o", "2024-12-31")]
    folder = store(rows, series_catalog=(
        [("c", "bls_cpi", "Cheese", None, "food", "M"), ("C", "bls_cpi", "other", "x", "food", "M")],
        "series_id string, table_name string, name string, unit string, topic string, frequency string"))
    s = series_store

    def loaded(**kw):
        return sorted((r["series_id"], r["value"]) for r in s.load(spark, folder, **kw).collect())

    assert loaded() == [("a'b", 2.0), ("c", 3.0)] and loaded(series_id="a'b") == [("a'b", 2.0)]
    assert loaded(series_id=[]) == loaded(limit=0) == [] and loaded(series_id=["c"], start=None) == [("c", 1.0), ("c", 3.0)]
    with pytest.raises(KeyError):
        s.load(spark, folder, table="nothing")
    assert s.resolve_table(spark, folder).count() == 4 and s.resolve_table(spark, folder, layer="raw").count() == 5
    assert s.scan_latest_batch(spark, folder).where("table_name = 'bls_cpi'").count() == 4
    assert {(r["table_name"], r["n"]) for r in s.sql(spark, folder).collect()} == {("bls_cpi", 4), ("eia_gas_spot", 2), ("oecd_cpi", 2)}
    assert {(r["series_id"], r["name"], r["unit"]) for r in s.attach_catalog(spark, folder).collect()} == {("c", "Cheese", None)}
    recent = {(r["series_id"], str(r["date"])) for r in s.incremental_window(spark, folder).collect()}
    assert recent == {("a'b", "2025-01-01"), ("c", "2025-12-31"), ("g", "2026-10-03"), ("o", "2025-01-01")}
    assert s.incremental_window(spark, folder, backfill=True).count() == len(rows)
    names = [r["column_name"] for r in s.describe_table(spark, folder).orderBy("position").collect()]
    assert {"series_id", "date", "value"} <= set(names)


def test_slugs_and_preferred_sources(spark):
    texts = spark.createDataFrame([(" Fresh -- Apples (1 lb)",), ("",), (None,)], "t string")
    assert [r[0] for r in texts.select(slugify("t")).collect()] == ["fresh_apples_1_lb", "", None]
    empty = texts.where("false")
    assert prefer_source(empty, texts).count() == 3 and prefer_source(texts.limit(1), texts).count() == 1
