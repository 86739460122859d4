"""Jobs over the long observation layer of the series tables.

The observation table is the raw layer: one row per observation as
appended, batch after batch, with re-fetched and restated values side by
side.  Each job here takes the folder holding the input tables and returns
a DataFrame; jobs that persist data write to a store under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog
from larder.operators import dedup, quality, reports, sketches
from larder.operators.joins import attach_catalog as _attach
from larder.operators.transforms import incremental_window as _window
from larder.session import scratch_path
from larder.sources import fs
from larder.sources.store import SERIES_LAYOUT, Store

SERIES_KEY = ("table_name", "series_id", "date")
AS_OF = _dt.datetime(2027, 1, 1, tzinfo=_dt.timezone.utc)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def compact_rows(raw: DataFrame) -> DataFrame:
    """Newest version per table, series and period (a NULL period is one group).

    The greatest fetched_at wins and a NULL fetched_at beats every
    timestamp; ties go to the greatest batch_id, then the greatest value
    with NULL and NaN first.
    """
    return dedup.dedup_latest(raw, SERIES_KEY)


def _curated_layout(df: DataFrame) -> DataFrame:
    return df.select(*SERIES_LAYOUT)


# Reference SQL (standard SQL over the input tables) of the newest version per key.
NEWEST_VERSION_SQL = """
SELECT series_id, table_name, date, value, fetched_at, batch_id, year, month
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY table_name, series_id, date
    ORDER BY fetched_at DESC NULLS FIRST, batch_id DESC NULLS LAST,
             CASE WHEN value IS NULL THEN 2 WHEN isnan(value) THEN 1 ELSE 0 END DESC,
             value DESC) AS rn
  FROM observations) ranked
WHERE rn = 1
"""

# Reference SQL of the curated snapshot rows that compaction writes.
CURATED_ROWS_SQL = f"""
SELECT table_name, series_id, date, value, fetched_at, batch_id
FROM ({NEWEST_VERSION_SQL}) newest
"""

# Reference SQL of capped report pages.
CAPPED_PAGES_SQL = """
SELECT page_id, feed, request, returned, total, total - returned AS missing
FROM (
  SELECT page_id, feed, request,
         TRY_CAST(TRY(json_extract(body, '$.stats.returnedRows')) AS BIGINT) AS returned,
         TRY_CAST(TRY(json_extract(body, '$.stats.userAllowedRows')) AS BIGINT) AS allowed,
         TRY_CAST(TRY(json_extract(body, '$.stats.totalRows')) AS BIGINT) AS total
  FROM landed_pages
  WHERE feed IN ('usda_ams_retail', 'usda_ams_wholesale')) stats
WHERE returned = allowed AND total > returned
"""


def new_store(spark: SparkSession, purpose: str = "store") -> Store:
    return Store(spark, scratch_path(spark, purpose))


# --------------------------------------------------------------- dedup jobs
def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (table_name, series_id, date): the most recently fetched version."""
    obs = observations(spark, data_dir)
    return compact_rows(obs).select(*obs.columns)


def dedup_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct payload (series_id, table_name, date, value), newest copy."""
    obs = observations(spark, data_dir).drop("year", "month")
    return dedup.dedup_full_row(obs).select(
        "series_id", "table_name", "date", "value", "fetched_at", "batch_id")


def compact_store(store: Store, raw: DataFrame) -> DataFrame:
    """Rebuild curated snapshots of every table in ``raw``; returns counts per table.

    One shuffle on the key, one write partitioned by table (dynamic
    overwrite replaces only the tables present).  The counts come from the
    written files, so they report what was actually stored.
    """
    curated = _curated_layout(compact_rows(raw.drop("year", "month")))
    store.write_curated(curated)
    raw_counts = raw.groupBy("table_name").agg(F.count(F.lit(1)).alias("raw_rows"))
    cur = store.spark.read.parquet(store.curated_root)
    cur_counts = cur.groupBy("table_name").agg(F.count(F.lit(1)).alias("curated_rows"))
    return raw_counts.join(cur_counts, "table_name", "left")


def compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild curated snapshots from the whole raw layer; newest fetch wins per key.

    Writes one curated snapshot per table and returns the curated rows
    (without the raw partition columns).
    """
    store = new_store(spark, "compact")
    compact_store(store, observations(spark, data_dir))
    return store.spark.read.parquet(store.curated_root).select(
        "table_name", "series_id", "date", "value", "fetched_at", "batch_id")


def compact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and curated row counts per table after a full compaction."""
    store = new_store(spark, "compact")
    return compact_store(store, observations(spark, data_dir))


def curated_upsert(spark: SparkSession, data_dir: str, cutoff: str = "20260101"
                   ) -> DataFrame:
    """Merge new raw batches into an existing curated snapshot.

    The existing snapshot is the compaction of batches dated before
    ``cutoff`` (first eight characters of batch_id); the rest are new.  Only
    slices with new rows are rewritten, and within them only the snapshot
    rows and the new rows compete per key, so the result equals a full
    rebuild.
    """
    obs = observations(spark, data_dir).drop("year", "month")
    store = new_store(spark, "upsert")
    old = obs.where(F.substring("batch_id", 1, 8) < cutoff)
    new = obs.where(~(F.substring("batch_id", 1, 8) < cutoff))
    store.write_curated(_curated_layout(compact_rows(old)))
    merge_into_curated(store, new)
    return store.spark.read.parquet(store.curated_root).select(
        "table_name", "series_id", "date", "value", "fetched_at", "batch_id")


def merge_into_curated(store: Store, new_rows: DataFrame) -> None:
    """Fold new observation rows into the curated snapshots of their tables.

    Only the slices of a snapshot that get new rows are read and rewritten.
    The merged rows are checkpointed to the shared folder before they
    replace them, which both cuts the lineage and keeps the job from
    overwriting files it is still reading.
    """
    new_rows = _curated_layout(new_rows.drop("year", "month"))
    current = store.slices_around(new_rows)
    competing = new_rows if current is None else _curated_layout(current).unionByName(new_rows)
    merged = _curated_layout(compact_rows(competing)).checkpoint(eager=True)
    store.write_curated(merged, whole=False)


# ---------------------------------------------------------- lookups & audit
def attach_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated observations labelled with catalog name, unit, topic and frequency.

    Series the catalog does not know drop (exact match on series_id and
    table_name).
    """
    cur = compact_rows(observations(spark, data_dir))
    cat = read_table(spark, data_dir, "series_catalog")
    out = _attach(cur, cat, ["series_id", "table_name"], ["name", "unit", "topic", "frequency"])
    return out.select("table_name", "series_id", "date", "value", "name", "unit", "topic",
                      "frequency")


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value reported per series and period, in fetch order.

    ``version`` numbers the values of a period by their first fetch (ties by
    value).  Counting per value first combines on the map side; the window
    then ranks only distinct values of one period.
    """
    from pyspark.sql import Window
    obs = observations(spark, data_dir).where(
        F.col("date").isNotNull() & F.col("fetched_at").isNotNull()
        & F.col("value").isNotNull() & ~F.isnan("value"))
    per_value = (obs.groupBy("table_name", "series_id", "date", "value")
                 .agg(F.min("fetched_at").alias("first_fetched"),
                      F.max("fetched_at").alias("last_fetched"),
                      F.count(F.lit(1)).alias("fetches")))
    w = Window.partitionBy("table_name", "series_id", "date").orderBy("first_fetched", "value")
    return per_value.withColumn("version", F.row_number().over(w).cast("int"))


def incremental_window(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                       backfill: bool = False) -> DataFrame:
    """Rows inside each table's re-fetch window (all rows on a backfill)."""
    obs = observations(spark, data_dir).drop("year", "month")
    return _window(obs, as_of, backfill=backfill)


# ------------------------------------------------------------------ checks
def _tables_of(obs: DataFrame) -> list[str]:
    """Distinct table names (a handful per store; a tiny aggregate)."""
    return sorted(r[0] for r in obs.select("table_name").distinct().collect())


def store_checks(spark: SparkSession, obs: DataFrame, freshness: bool,
                 as_of: _dt.datetime = AS_OF, max_age_hours: float = 2.0,
                 tables: Sequence[str] | None = None, store_layout: bool = False) -> DataFrame:
    """All check results for the newest batch of each table of ``obs``.

    With ``store_layout`` every table is held to what the store itself needs,
    instead of to its own contract.
    """
    opts = quality.CheckOptions(as_of=as_of, freshness=freshness, max_age_hours=max_age_hours,
                                series_layout=True, store_layout=store_layout)
    newest, previous = quality.newest_and_previous(obs)
    names = list(tables) if tables is not None else _tables_of(obs)
    return quality.check_rows(spark, newest, names, opts, previous)


def _one_check(spark, data_dir, prefix: str, **kw) -> DataFrame:
    res = store_checks(spark, observations(spark, data_dir), freshness=prefix == "freshness",
                       **kw)
    if prefix.endswith(":"):
        return res.where(F.col("check").startswith(prefix))
    return res.where(F.col("check") == prefix)


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR for a table whose newest batch has no rows; observed is the row count."""
    return _one_check(spark, data_dir, "not_empty")


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """ERROR listing required columns the batch lacks; observed is how many."""
    return _one_check(spark, data_dir, "required_columns")


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-or-NaN share of each critical column: above 50% ERROR, above 5% WARN."""
    return _one_check(spark, data_dir, "null_rate:")


def check_future_dates(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF
                       ) -> DataFrame:
    """WARN with the count and share of period dates after the as-of day."""
    return _one_check(spark, data_dir, "future_dates", as_of=as_of)


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of values outside the table's inclusive range; WARN or ERROR per contract."""
    return _one_check(spark, data_dir, "range:")


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARN when the newest batch has under half the rows of the previous one."""
    return _one_check(spark, data_dir, "row_count")


def check_freshness(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF,
                    max_age_hours: float = 2.0) -> DataFrame:
    """WARN when the newest fetch of the batch is older than the allowed age."""
    return _one_check(spark, data_dir, "freshness", as_of=as_of,
                      max_age_hours=max_age_hours)


def validate_frame(spark: SparkSession, data_dir: str, freshness: bool = True,
                   as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Pass or fail per table's newest batch, with error and warning counts."""
    res = store_checks(spark, observations(spark, data_dir), freshness=freshness,
                       as_of=as_of)
    return quality.summarize(res).select("table_name", "passed", "errors", "warnings")


def validate_table(spark: SparkSession, data_dir: str, table: str = "bls_cpi"
                   ) -> DataFrame:
    """Check results of one table's newest batch, without freshness.

    An unknown table gives one ERROR row ('contract'); a known table with no
    rows gives one WARN row ('files').
    """
    schema = quality.RESULT_SCHEMA
    if not catalog.is_known(table):
        return spark.createDataFrame(
            [(table, "contract", "ERROR", None, f"unknown table {table}")], schema)
    obs = observations(spark, data_dir).where(F.col("table_name") == table)
    if obs.isEmpty():
        return spark.createDataFrame(
            [(table, "files", "WARN", None, f"no batches for table {table}")], schema)
    return store_checks(spark, obs, freshness=False, tables=[table])


def validate_store(spark: SparkSession, data_dir: str, as_of: _dt.datetime = AS_OF
                   ) -> DataFrame:
    """PASS or FAIL per table's newest batch, with error and warning counts."""
    res = store_checks(spark, observations(spark, data_dir), freshness=False, as_of=as_of,
                       store_layout=True)
    s = quality.summarize(res)
    return s.select("table_name", F.when(F.col("errors") > 0, "FAIL").otherwise("PASS")
                    .alias("status"), "errors", "warnings")


# ----------------------------------------------------------------- reports
def duplication_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw rows compaction would remove per table, worst first."""
    return reports.duplication_report(observations(spark, data_dir), SERIES_KEY)


def duplication_gate(spark: SparkSession, data_dir: str, threshold_pct: float = 5.0
                     ) -> DataFrame:
    """Fails when any table's rounded duplication share is above the threshold."""
    return reports.duplication_gate(duplication_report(spark, data_dir), threshold_pct)


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, exact distinct series and period span of every written batch."""
    return reports.batch_profile(observations(spark, data_dir))


def batch_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-wide profile per table, merged from stored profiles of its batches."""
    path = scratch_path(spark, "profiles")
    sketches.profile_batches(observations(spark, data_dir)).write.parquet(path)
    return sketches.merge_profiles(spark.read.parquet(path))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact row count of every registered table; NULL for tables without data."""
    counts = compact_rows(observations(spark, data_dir)).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"))
    return reports.table_counts(spark, counts)


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest period date per table of the compact rows."""
    return reports.date_ranges(compact_rows(observations(spark, data_dir)))


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bytes and category per curated table, plus a '_total' row."""
    store = new_store(spark, "manifest")
    store.write_curated(_curated_layout(compact_rows(observations(spark, data_dir))))
    per_table = reports.file_manifest(spark.read.parquet(store.curated_root))
    return reports.manifest_with_total(per_table)


def _local_counts(spark, data_dir) -> DataFrame:
    return compact_rows(observations(spark, data_dir)).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"))


def _published(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Counts of the published snapshot; None only if there has never been one."""
    try:
        return read_table(spark, data_dir, "published_snapshot")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def snapshot_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published tables the new snapshot would shrink or drop, with percent change."""
    published = _published(spark, data_dir)
    return reports.snapshot_regressions(published, _local_counts(spark, data_dir))


def export_snapshot(spark: SparkSession, data_dir: str, force: bool = False,
                    destination: str | None = None) -> DataFrame:
    """Publish all curated tables with a manifest, unless it would be empty or regress.

    The export is refused when the snapshot has no rows, or, unless
    ``force``, when any published table would shrink or vanish.  Returns one
    row per curated table with ``published`` telling whether it went ahead.
    """
    store = new_store(spark, "export")
    store.write_curated(_curated_layout(compact_rows(observations(spark, data_dir))))
    snap = spark.read.parquet(store.curated_root)
    per_table = reports.file_manifest(snap).cache()
    # Metadata only: one row per table.
    totals = per_table.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    published = _published(spark, data_dir)
    regressions = reports.snapshot_regressions(published, per_table)
    go = totals > 0 and (force or regressions.isEmpty())
    if go:
        dest = destination or scratch_path(spark, "published")
        (snap.write.mode("overwrite").partitionBy("table_name").parquet(f"{dest}/tables"))
        (reports.manifest_with_total(per_table).coalesce(1).write.mode("overwrite")
         .json(f"{dest}/manifest"))
    out = per_table.select("table_name", "rows",
                           reports.category_column(F.col("table_name")).alias("category"),
                           F.lit(go).alias("published"))
    return out


def check_truncation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed market-report pages that hit the provider's row cap and so miss rows."""
    pages = read_table(spark, data_dir, "landed_pages").where(
        F.col("feed").isin("usda_ams_retail", "usda_ams_wholesale"))
    return quality.truncated_pages(pages)


# ------------------------------------------------------------- store access
def write_raw(spark: SparkSession, data_dir: str, store: Store | None = None,
              now: _dt.datetime | None = None) -> DataFrame:
    """Append every batch to the raw store; one row per batch with its partition.

    The batch lands under the year and month of its greatest non-null
    fetched_at (the write time when it has none); rewriting a batch replaces
    only that batch.
    """
    store = store or new_store(spark, "raw")
    obs = observations(spark, data_dir).drop("year", "month")
    store.write_batches(obs, now=now)
    return store.batches().select("batch_id", "table_name", "year", "month", "rows")


def scan_store(store: Store) -> DataFrame:
    """Read every raw batch back, columns aligned by name.

    Batches written with drifted layouts (a value stored as text, a missing
    fetched_at) are conformed to the observation layout: absent columns are
    NULL, text numbers are cast back to doubles, and year and month come
    from the partition path.
    """
    df = store.scan_all()
    if df is None:
        return store.spark.createDataFrame(
            [], "series_id string, table_name string, date date, value double, "
                "fetched_at timestamp, batch_id string, year int, month int")
    return df


def scan_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of each table's newest batch (greatest batch_id), repeats kept."""
    obs = observations(spark, data_dir)
    newest = obs.groupBy("table_name").agg(F.max("batch_id").alias("batch_id"))
    return obs.join(newest, ["table_name", "batch_id"], "left_semi").select(*obs.columns)


def _store_with_raw_and_curated(spark, data_dir, tables: Sequence[str] | None = None
                                ) -> Store:
    store = new_store(spark, "store")
    obs = observations(spark, data_dir)
    if tables is not None:
        obs = obs.where(F.col("table_name").isin(list(tables)))
    store.write_curated(_curated_layout(compact_rows(obs)))
    return store


def resolve_table(spark: SparkSession, data_dir: str, table: str = "bls_cpi",
                  layer: str = "curated") -> DataFrame:
    """The table's curated snapshot when enabled and present, else its raw rows."""
    catalog.contract(table)
    obs = observations(spark, data_dir)
    store = new_store(spark, "resolve")
    rows = obs.where(F.col("table_name") == table)
    if layer == "curated":
        store.write_curated(_curated_layout(compact_rows(rows)))
        cur = store.read_curated(table)
        if cur is not None:
            return cur.select("series_id", "date", "value", "fetched_at")
    return rows.select("series_id", "date", "value", "fetched_at")


def load(spark: SparkSession, data_dir: str, table: str = "bls_cpi", series_id=None,
         start: _dt.date | str | None = _dt.date(2025, 1, 1),
         end: _dt.date | str | None = _dt.date(2025, 12, 31),
         columns: Sequence[str] | None = ("series_id", "date", "value", "fetched_at"),
         limit: int | None = None, **equals) -> DataFrame:
    """Filtered read of a curated table (series, metric or item, date range, limit)."""
    catalog.contract(table)
    store = _store_with_raw_and_curated(spark, data_dir, [table])
    if not store.has_curated(table):
        return spark.createDataFrame(
            [], "series_id string, date date, value double, fetched_at timestamp")
    return store.load(table, series_id=series_id, start=start, end=end, columns=columns,
                      limit=limit, **equals)


DEFAULT_SQL_TEMPLATE = ("SELECT table_name, COUNT(*) AS n, MIN(date) AS first_date, "
                        "MAX(date) AS last_date FROM ({union}) GROUP BY table_name")


def sql(spark: SparkSession, data_dir: str, query: str | None = None,
        args: dict | None = None) -> DataFrame:
    """Run SQL over every registered table, each resolved to its curated rows.

    Without ``query``, counts rows and period span per table over the union
    of all registered tables.  ``args`` bind as named parameters.
    """
    store = _store_with_raw_and_curated(spark, data_dir)
    names = store.register_views()
    if query is None:
        union = " UNION ALL ".join(
            f"SELECT table_name, date FROM {n}" for n in names)
        query = DEFAULT_SQL_TEMPLATE.format(union=union)
    return store.sql(query, args)


# Named cross-table views over the resolved tables: name -> (SQL, base tables).
ANALYTICS_VIEWS: dict[str, tuple[str, tuple[str, ...]]] = {
    "cpi_vs_fred": (
        "SELECT date, b.value AS bls_value, f.value AS fred_value "
        "FROM (SELECT date, avg(value) AS value FROM bls_cpi GROUP BY date) b "
        "JOIN (SELECT date, avg(value) AS value FROM fred_cpi GROUP BY date) f USING (date)",
        ("bls_cpi", "fred_cpi")),
    "energy_monthly": (
        "SELECT table_name, date_trunc('MONTH', date) AS month, avg(value) AS avg_value, "
        "count(*) AS n FROM (SELECT table_name, date, value FROM eia_gas_spot UNION ALL "
        "SELECT table_name, date, value FROM eia_natgas_price UNION ALL "
        "SELECT table_name, date, value FROM eia_electricity_price) "
        "GROUP BY table_name, date_trunc('MONTH', date)",
        ("eia_gas_spot", "eia_natgas_price", "eia_electricity_price")),
    "ebay_vs_walmart": (
        "SELECT e.title, e.price AS ebay_price, w.price AS walmart_price "
        "FROM ebay_listings e JOIN walmart_products w ON e.title = w.product_name",
        ("ebay_listings", "walmart_products")),
}


def derived_view(spark: SparkSession, data_dir: str,
                 views: dict | None = None) -> DataFrame:
    """Register the named views whose base tables exist; list every view with its state."""
    views = ANALYTICS_VIEWS if views is None else views
    store = _store_with_raw_and_curated(spark, data_dir)
    store.register_views()
    done = set(store.register_derived_views(views))
    rows = []
    for name in views:
        n = spark.table(name).count() if name in done else None
        rows.append((name, name in done, n))
    return spark.createDataFrame(rows, "view_name string, registered boolean, rows long")


def describe_table(spark: SparkSession, data_dir: str, table: str = "bls_cpi"
                   ) -> DataFrame:
    """Column names and types of a registered table's curated layout, in order."""
    catalog.contract(table)
    store = _store_with_raw_and_curated(spark, data_dir, [table])
    return store.describe(table)
