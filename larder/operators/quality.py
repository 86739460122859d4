"""Data-quality checks over batches of many tables at once.

Each check yields rows ``table_name, check, severity, observed, message``
with severity OK, WARN or ERROR; only ERROR fails a batch.  All row-level
checks (emptiness, null shares, future dates, value ranges, freshness) come
from a single grouped aggregate over the batches, keyed by ``table_name``;
the per-table rules come from a small contract frame joined to those
statistics, so one pass serves every table in the input.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder import catalog
from larder.catalog import Contract

RESULT_SCHEMA = "table_name string, check string, severity string, observed double, message string"
RESULT_COLUMNS = ["table_name", "check", "severity", "observed", "message"]

DEFAULT_AS_OF = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)


@dataclass(frozen=True)
class CheckOptions:
    """Which checks run and against what moment."""

    as_of: _dt.datetime = DEFAULT_AS_OF
    freshness: bool = True
    max_age_hours: float = 2.0
    series_layout: bool = False
    store_layout: bool = False


def _as_of_date(o: CheckOptions) -> _dt.date:
    return o.as_of.astimezone(_dt.timezone.utc).date() if o.as_of.tzinfo else o.as_of.date()


def _is_missing(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _contract_for(table: str, o: CheckOptions) -> Contract | None:
    if not catalog.is_known(table):
        return None
    c = catalog.contract(table)
    if o.store_layout:
        return c.store_layout()
    return c.series_layout() if o.series_layout and c.measure else c


def contract_frame(spark: SparkSession, tables: Sequence[str], columns: Sequence[str],
                   o: CheckOptions) -> tuple[DataFrame, list[str], list[str], bool]:
    """One row per table with its rules as columns (a frame of catalog size).

    Returns the frame, the critical columns and the ranged columns that some
    table checks and the batch carries, and whether any table has a date check.
    """
    present = set(columns)
    crit, ranged = [], []
    for t in tables:
        c = _contract_for(t, o)
        if c is None:
            continue
        crit += [x for x in c.critical if x in present and x not in crit]
        ranged += [x for x in c.ranges if x in present and x not in ranged]
    rows, any_date = [], False
    for t in tables:
        c = _contract_for(t, o)
        if c is None:
            rows.append((t, False, 0, "", None) + (False,) * len(crit)
                        + (None, None, None) * len(ranged))
            continue
        missing = [x for x in c.required if x not in present]
        date_col = c.date_col if c.date_col in present else None
        any_date = any_date or date_col is not None
        rng = []
        for x in ranged:
            lo_hi = c.ranges.get(x)
            rng += ([float(lo_hi[0]), float(lo_hi[1]), "ERROR" if c.range_error else "WARN"]
                    if lo_hi else [None, None, None])
        rows.append((t, True, len(missing), ", ".join(missing), date_col)
                    + tuple(x in c.critical for x in crit) + tuple(rng))
    schema = ("table_name string, known boolean, n_missing int, missing string, "
              "date_col string")
    schema += "".join(f", crit__{i} boolean" for i in range(len(crit)))
    schema += "".join(f", lo__{i} double, hi__{i} double, sev__{i} string"
                      for i in range(len(ranged)))
    return spark.createDataFrame(rows, schema), crit, ranged, any_date


def batch_stats(batches: DataFrame, rules: DataFrame, crit: Sequence[str],
                ranged: Sequence[str], date_col: str | None,
                as_of_date: _dt.date | None = None) -> DataFrame:
    """One row per table_name with every count the row-level checks need.

    The rules frame has one row per table, so it is broadcast to the batch
    rows; the counts then come from a single grouped aggregate.
    """
    types = {f.name: f.dataType for f in batches.schema.fields}
    bounds = rules.select("table_name", *[c for i in range(len(ranged))
                                          for c in (f"lo__{i}", f"hi__{i}")])
    rows = batches.join(F.broadcast(bounds), "table_name", "left") if ranged else batches
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, x in enumerate(crit):
        aggs.append(F.count_if(_is_missing(F.col(x), types[x])).alias(f"null__{i}"))
    if date_col:
        d = F.col(date_col)
        if not isinstance(types[date_col], T.DateType):
            d = d.cast("string").try_cast("date")
        aggs.append(F.count_if(d > F.lit(as_of_date)).alias("future"))
    for i, x in enumerate(ranged):
        num = F.col(x)
        if not isinstance(types[x], (T.DoubleType, T.FloatType, T.IntegerType, T.LongType)):
            num = num.cast("string").try_cast("double")
        out = (num < F.col(f"lo__{i}")) | (num > F.col(f"hi__{i}"))
        aggs.append(F.count_if(~F.isnan(num) & out).alias(f"range__{i}"))
    if "fetched_at" in types:
        ts = F.col("fetched_at")
        if not isinstance(types["fetched_at"], T.TimestampType):
            ts = ts.cast("string").try_cast("timestamp")
        aggs.append(F.max(ts).alias("newest_fetch"))
    return rows.groupBy("table_name").agg(*aggs)


def _result(check: Column, severity: Column, observed: Column, message: Column,
            keep: Column) -> Column:
    return F.struct(check.alias("check"), severity.alias("severity"),
                    observed.cast("double").alias("observed"), message.alias("message"),
                    keep.alias("keep"))


def pct_text(n: Column, d: Column) -> Column:
    """Share n/d as a percentage with one decimal, rounded half up ('12.5')."""
    tenths = F.when(d > 0, F.floor((n.cast("long") * 2000 + d) / (d.cast("long") * 2))) \
        .otherwise(F.lit(0))
    return F.concat((tenths / 10).cast("long").cast("string"), F.lit("."),
                    (tenths % 10).cast("string"))


def check_rows(spark: SparkSession, newest: DataFrame, tables: Sequence[str],
               o: CheckOptions, previous_counts: DataFrame | None = None) -> DataFrame:
    """All check results for the newest batch of each table in ``tables``.

    ``newest`` holds the rows of each table's newest batch (with a
    ``table_name`` column); ``previous_counts`` holds ``table_name,
    prev_rows`` for the batch before it.  Tables of ``tables`` absent from
    ``newest`` count as empty batches.
    """
    rules, crit, ranged, any_date = contract_frame(spark, tables, newest.columns, o)
    date_col = None
    if any_date:
        dates = {_contract_for(t, o).date_col for t in tables if _contract_for(t, o)}
        date_col = next(d for d in dates if d in newest.columns)
    as_of_date = _as_of_date(o)
    stats = batch_stats(newest, rules, crit, ranged, date_col, as_of_date)
    j = rules.join(stats, "table_name", "left")
    if previous_counts is not None:
        j = j.join(previous_counts, "table_name", "left")
    else:
        j = j.withColumn("prev_rows", F.lit(None).cast("long"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    known = F.col("known")
    res = [
        _result(F.lit("no_contract"), F.lit("WARN"), F.lit(None),
                F.concat(F.lit("no quality contract for table "), F.col("table_name")), ~known),
        _result(F.lit("not_empty"), F.when(rows == 0, "ERROR").otherwise("OK"), rows,
                F.when(rows == 0, F.lit("batch has no rows"))
                 .otherwise(F.concat(rows.cast("string"), F.lit(" rows"))), known),
        _result(F.lit("required_columns"),
                F.when(F.col("n_missing") > 0, "ERROR").otherwise("OK"), F.col("n_missing"),
                F.when(F.col("n_missing") > 0,
                       F.concat(F.lit("missing required columns: "), F.col("missing")))
                 .otherwise(F.lit("all required columns present")), known),
    ]
    for i, x in enumerate(crit):
        n = F.coalesce(F.col(f"null__{i}"), F.lit(0)).cast("long")
        share = F.when(rows > 0, n / rows).otherwise(F.lit(0.0))
        res.append(_result(
            F.lit(f"null_rate:{x}"),
            F.when(share > 0.5, "ERROR").when(share > 0.05, "WARN").otherwise("OK"), share,
            F.concat(n.cast("string"), F.lit(" of "), rows.cast("string"),
                     F.lit(f" rows null in {x}")), known & F.col(f"crit__{i}")))
    if date_col:
        n = F.coalesce(F.col("future"), F.lit(0)).cast("long")
        res.append(_result(
            F.lit("future_dates"), F.when(n > 0, "WARN").otherwise("OK"), n,
            F.concat(n.cast("string"), F.lit(" of "), rows.cast("string"), F.lit(" rows ("),
                     pct_text(n, rows), F.lit(f"%) dated after {as_of_date}")),
            known & F.col("date_col").isNotNull()))
    for i, x in enumerate(ranged):
        n = F.coalesce(F.col(f"range__{i}"), F.lit(0)).cast("long")
        res.append(_result(
            F.lit(f"range:{x}"), F.when(n > 0, F.col(f"sev__{i}")).otherwise("OK"), n,
            F.concat(n.cast("string"), F.lit(f" values of {x} outside ["),
                     F.col(f"lo__{i}").cast("long").cast("string"), F.lit(", "),
                     F.col(f"hi__{i}").cast("long").cast("string"), F.lit("]")),
            known & F.col(f"sev__{i}").isNotNull()))
    prev = F.col("prev_rows")
    res.append(_result(
        F.lit("row_count"), F.when((prev > 0) & (rows < prev * 0.5), "WARN").otherwise("OK"),
        F.when(prev > 0, rows / prev),
        F.when(prev > 0, F.concat(rows.cast("string"), F.lit(" rows against "),
                                  prev.cast("string"), F.lit(" in the previous batch")))
         .otherwise(F.lit("no previous batch to compare")), known))
    if o.freshness and "fetched_at" in newest.columns:
        diff = (F.unix_micros(F.lit(o.as_of).cast("timestamp"))
                - F.unix_micros(F.col("newest_fetch")))
        hours = diff / 3.6e9
        tenths = F.floor((diff * 2 + 360_000_000) / 720_000_000)
        text = F.concat((tenths / 10).cast("long").cast("string"), F.lit("."),
                        F.abs(tenths % 10).cast("string"))
        res.append(_result(
            F.lit("freshness"),
            F.when(F.col("newest_fetch").isNull() | (hours > o.max_age_hours), "WARN")
             .otherwise("OK"), hours,
            F.when(F.col("newest_fetch").isNull(), F.lit("no parseable fetched_at"))
             .otherwise(F.concat(text, F.lit(f" hours old (limit {o.max_age_hours:g})"))),
            known))
    out = j.select("table_name", F.inline(F.array(*res)))
    return out.where("keep").select(*RESULT_COLUMNS)


def summarize(results: DataFrame) -> DataFrame:
    """Per table: passed (no ERROR), error and warning counts."""
    return (results.groupBy("table_name")
            .agg(F.count_if(F.col("severity") == "ERROR").alias("errors"),
                 F.count_if(F.col("severity") == "WARN").alias("warnings"))
            .select("table_name", (F.col("errors") == 0).alias("passed"),
                    "errors", "warnings"))


def newest_and_previous(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a multi-table raw frame into newest-batch rows and previous-batch counts.

    Batches sort by ``batch_id`` within a table.  Only per-batch counts (one
    row per batch) are ranked, never the rows themselves.
    """
    counts = batches.groupBy("table_name", "batch_id").count()
    w = Window.partitionBy("table_name").orderBy(F.col("batch_id").desc())
    ranked = counts.withColumn("__rank", F.row_number().over(w)).where("__rank <= 2")
    newest_ids = ranked.where("__rank = 1").select("table_name", "batch_id")
    previous = ranked.where("__rank = 2").select("table_name",
                                                  F.col("count").alias("prev_rows"))
    newest = batches.join(newest_ids, ["table_name", "batch_id"], "left_semi")
    return newest, previous


def truncated_pages(pages: DataFrame) -> DataFrame:
    """Landed report pages that hit the provider's row cap and so miss rows.

    A page is capped when ``returnedRows = userAllowedRows`` and
    ``totalRows > returnedRows``; pages without stats are not flagged.
    """
    stats_schema = ("stats struct<returnedRows:long,userAllowedRows:long,totalRows:long>")
    parsed = pages.select("page_id", "feed", "request",
                          F.from_json("body", stats_schema).getField("stats").alias("s"))
    ret = parsed.s.getField("returnedRows")
    allowed = parsed.s.getField("userAllowedRows")
    total = parsed.s.getField("totalRows")
    return (parsed.where((ret == allowed) & (total > ret))
            .select("page_id", "feed", "request", ret.alias("returned"),
                    total.alias("total"), (total - ret).alias("missing")))
