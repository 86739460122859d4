"""Feed ingests: landed payloads to tidy rows, appended to raw and validated.

Every ingest follows the same three steps.  The feed's payload is parsed
into the table's tidy layout (pure DataFrame transforms in
:mod:`larder.sources.landed` and :mod:`larder.operators.sheets`), the rows
are appended to the raw layer as one batch per table, and the written batch
is checked against the table's quality contract.  The job returns the rows
as stored; the check results are kept on :data:`LAST_CHECKS` per table.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parsing import month_token_to_date, period_code_to_date, to_number
from larder.functions.text import series_key, slugify
from larder.catalog import STORE_COLUMNS
from larder.operators import dedup, quality, records, sheets
from larder.operators.transforms import incremental_window, prefer_source
from larder.sources.cubes import flatten_cubes, flatten_messages
from larder.plans.series_store import AS_OF, new_store, read_table
from larder.sources import fs, landed
from larder.sources.store import Store, batch_id_for

log = logging.getLogger(__name__)

# Check summaries of the most recent ingest of each table: table -> (passed, errors, warnings).
LAST_CHECKS: dict[str, tuple[bool, int, int]] = {}


def land_batch(store: Store, table: str, rows: DataFrame,
               now: _dt.datetime | None = None, stage: bool = False,
               sort_by: tuple[str, ...] = ()) -> str:
    """Append ``rows`` to ``table``'s raw layer as one batch; returns its batch_id.

    The batch is named after the ingest time, so batch ids sort by time
    within a table, and ends in a random part, so no two ingests share one.  Placing the batch needs its newest fetch, so the write
    evaluates ``rows`` twice (a partial aggregate, then the rows).  With
    ``stage`` the rows are first written once to a staging folder of the
    store and the batch is written from those files, which pays off when
    the payload is much costlier to parse than to write; the staging folder
    is removed afterwards.
    """
    when = now or _dt.datetime.now(_dt.timezone.utc)
    batch_id = f"{batch_id_for(table, when, seq=when.minute)}-{when:%S%f}-{uuid.uuid4().hex[:8]}"
    if not stage:
        store.write_batch(rows, table, batch_id, now=now, sort_by=sort_by)
        return batch_id
    staging = f"{store.root}/_staging/{table}/{batch_id}"
    rows.write.mode("overwrite").parquet(staging)
    store.write_batch(store.spark.read.parquet(staging), table, batch_id, now=now, sort_by=sort_by)
    fs.remove_own(store.spark, staging)
    return batch_id


def validate_batch(store: Store, table: str, batch_id: str,
                   as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Check results of one written batch against ``table``'s contract."""
    spark = store.spark
    written = store.scan_batch(table, batch_id)
    if written is None:
        written = spark.createDataFrame([], "table_name string")
    else:
        written = written.withColumn("table_name", F.lit(table))
    opts = quality.CheckOptions(as_of=as_of, freshness=False)
    return quality.check_rows(spark, written, [table], opts)


def report_checks(table: str, batch_id: str, checks: DataFrame) -> None:
    """Keep and log the summary of a batch's check results."""
    summary = quality.summarize(checks).first()
    if summary is not None:
        LAST_CHECKS[table] = (summary["passed"], summary["errors"], summary["warnings"])
        log.info("ingest %s batch %s: passed=%s errors=%s warnings=%s", table, batch_id,
                 summary["passed"], summary["errors"], summary["warnings"])


def ingest(store: Store, table: str, rows: DataFrame, as_of: _dt.datetime = AS_OF,
           sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Land ``rows`` as a batch of ``table``, validate it, return the stored rows.

    Payload columns that share a name with the store's partition columns
    (a trade file's ``year`` and ``month``) are stored under a ``payload_``
    prefix and renamed back on the way out.
    """
    columns = rows.columns
    renamed = {c: f"payload_{c}" for c in STORE_COLUMNS if c in columns}
    batch_id = land_batch(store, table, rows.withColumnsRenamed(renamed), sort_by=sort_by)
    checks = validate_batch(store, table, batch_id, as_of)
    report_checks(table, batch_id, checks)
    written = store.scan_batch(table, batch_id)
    if written is None:  # an empty batch writes no files
        return rows.where(F.lit(False))
    written = written.drop(*[c for c in STORE_COLUMNS if c in renamed])
    return written.withColumnsRenamed({v: k for k, v in renamed.items()}).select(*columns)


def ingest_split(store: Store, rows: DataFrame, table_col: str,
                 tables: tuple[str, ...], as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Land one batch per value of ``table_col`` (a multi-table feed); return all rows.

    The rows are parsed once, into a staging folder of the store that is
    removed afterwards, and every batch is placed and written from there.
    """
    staging = f"{store.root}/_staging/{uuid.uuid4().hex}"
    rows.write.parquet(staging)
    staged, out = store.spark.read.schema(rows.schema).parquet(staging), None
    for table in tables:
        part = ingest(store, table, staged.where(F.col(table_col) == table), as_of)
        out = part if out is None else out.unionByName(part)
    fs.remove_own(store.spark, staging)
    return out


def land_table(spark: SparkSession, table: str, rows: DataFrame, sort_by: tuple[str, ...] = ()) -> DataFrame:
    """Ingest already-normalised rows of ``table`` into a fresh store."""
    return ingest(new_store(spark, table.replace("_", "-")), table, rows, sort_by=sort_by)


# ------------------------------------------------------------- landed pages
def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_pages")


def bls_index_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumer-index series pages to bls_cpi rows, appended and validated."""
    rows = landed.bls_index_rows(_pages(spark, data_dir),
                                 read_table(spark, data_dir, "series_catalog"))
    return ingest(new_store(spark, "bls-cpi"), "bls_cpi", rows)


def bls_avg_api_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-price series pages to bls_avg_prices rows, appended and validated."""
    rows = landed.bls_avg_rows(_pages(spark, data_dir),
                               read_table(spark, data_dir, "series_catalog"))
    return ingest(new_store(spark, "bls-avg"), "bls_avg_prices", rows)


def fred_series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reserve-bank observation pages to fred_consumer_prices rows."""
    rows = landed.fred_rows(_pages(spark, data_dir),
                            read_table(spark, data_dir, "series_catalog"))
    return ingest(new_store(spark, "fred"), "fred_consumer_prices", rows)


def eia_gas_retail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retail fuel price pages to eia_gas_retail rows."""
    rows = landed.gas_retail_rows(_pages(spark, data_dir))
    return ingest(new_store(spark, "gas-retail"), "eia_gas_retail", rows)


def eia_electricity_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly electricity price pages to eia_electricity_price rows."""
    rows = landed.electricity_rows(_pages(spark, data_dir))
    return ingest(new_store(spark, "electricity"), "eia_electricity_price", rows)


# Reference SQL of the electricity ingest (DuckDB JSON functions over landed pages).
ELECTRICITY_ROWS_SQL = r"""
SELECT page_id, date, stateid, sectorid, stateid || '-' || sectorid AS series_id,
       cents_per_kwh, units, fetched_at
FROM (
  SELECT page_id, fetched_at,
         CASE WHEN regexp_matches(json_extract_string(r, '$.period'), '^\d{4}-\d{2}$')
              THEN TRY_CAST(json_extract_string(r, '$.period') || '-01' AS DATE) END AS date,
         json_extract_string(r, '$.stateid') AS stateid,
         json_extract_string(r, '$.sectorid') AS sectorid,
         CASE WHEN regexp_matches(json_extract_string(r, '$.price'),
                                  '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN TRY_CAST(trim(json_extract_string(r, '$.price')) AS DOUBLE) END
           AS cents_per_kwh,
         json_extract_string(r, '$."price-units"') AS units
  FROM (SELECT page_id, fetched_at,
               unnest(TRY(CAST(json_extract(body, '$.response.data') AS JSON[]))) AS r
        FROM landed_pages
        WHERE feed = 'eia_electricity_price' AND http_status = 200) recs) typed
WHERE cents_per_kwh IS NOT NULL
"""

# Reference SQL of the reserve-bank ingest: first observation per page and date.
RESERVE_BANK_ROWS_SQL = r"""
SELECT page_id, series_id, name, date, value, fetched_at
FROM (
  SELECT o.page_id, o.series_id, c.name, o.date, o.value, o.fetched_at,
         row_number() OVER (PARTITION BY o.page_id, o.date ORDER BY o.pos) AS rn
  FROM (
    SELECT page_id, series_id, fetched_at, pos,
           CASE WHEN regexp_matches(trim(json_extract_string(ob, '$.date')),
                                    '^\d{4}-\d{1,2}-\d{1,2}$')
                THEN TRY_CAST(trim(json_extract_string(ob, '$.date')) AS DATE) END AS date,
           CASE WHEN regexp_matches(json_extract_string(ob, '$.value'),
                                    '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(json_extract_string(ob, '$.value')) AS DOUBLE) END AS value
    FROM (SELECT page_id, request AS series_id, fetched_at,
                 unnest(arr) AS ob, generate_subscripts(arr, 1) AS pos
          FROM (SELECT page_id, request, fetched_at,
                       TRY(CAST(json_extract(body, '$.observations') AS JSON[])) AS arr
                FROM landed_pages
                WHERE feed = 'fred_consumer_prices' AND http_status = 200) pages) obs) o
  LEFT JOIN series_catalog c ON c.series_id = o.series_id
  WHERE o.date IS NOT NULL AND o.value IS NOT NULL) ranked
WHERE rn = 1
"""


# Reference SQL of the retail fuel ingest (product labels from the fixed code map).
GAS_RETAIL_ROWS_SQL = r"""
SELECT page_id,
       CASE WHEN regexp_matches(trim(period), '^\d{4}-\d{1,2}-\d{1,2}$')
            THEN TRY_CAST(trim(period) AS DATE) END AS date,
       duoarea, product,
       CASE product WHEN 'EPMR' THEN 'Regular Gasoline' WHEN 'EPMM' THEN 'Midgrade Gasoline'
                    WHEN 'EPMP' THEN 'Premium Gasoline'
                    WHEN 'EPD2D' THEN 'No. 2 Diesel (On-Highway)' END AS product_name,
       price_usd_gallon, 'retail' AS price_type, 'weekly' AS frequency, units, fetched_at
FROM (
  SELECT page_id, fetched_at, json_extract_string(r, '$.period') AS period,
         json_extract_string(r, '$.duoarea') AS duoarea,
         json_extract_string(r, '$.product') AS product,
         CASE WHEN regexp_matches(json_extract_string(r, '$.value'),
                                  '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
              THEN TRY_CAST(trim(json_extract_string(r, '$.value')) AS DOUBLE) END
           AS price_usd_gallon,
         json_extract_string(r, '$.units') AS units
  FROM (SELECT page_id, fetched_at,
               unnest(TRY(CAST(json_extract(body, '$.response.data') AS JSON[]))) AS r
        FROM landed_pages WHERE feed = 'eia_gas_retail' AND http_status = 200) recs) typed
WHERE price_usd_gallon IS NOT NULL
"""

# Reference SQL of the consumer-index ingest: catalog series, period codes, first in page.
CPI_SERIES_ROWS_SQL = r"""
SELECT page_id, series_id, name, unit, date, period, value, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id, series_id, date
                               ORDER BY spos, dpos) AS rn
  FROM (
    SELECT e.page_id, e.series_id, c.name, c.unit, e.period, e.fetched_at, e.spos, e.dpos,
           CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL THEN make_date(y, m, 1) END
             AS date,
           CASE WHEN regexp_matches(vtext, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(vtext) AS DOUBLE) END AS value
    FROM (
      SELECT *,
             CASE WHEN regexp_matches(year, '^\s*[+-]?\d{1,9}(\.0*)?\s*$')
                  THEN CAST(CAST(trim(year) AS DOUBLE) AS INTEGER) END AS y,
             CASE WHEN NOT regexp_matches(period, '^(M\d{2}|Q\d{1,2}|A\d{2})$') THEN NULL
                  WHEN left(period, 1) = 'M' AND n BETWEEN 1 AND 12 THEN n
                  WHEN left(period, 1) = 'Q' AND n BETWEEN 1 AND 4 THEN 3 * n - 2
                  WHEN left(period, 1) = 'A' AND n = 1 THEN 1 END AS m
      FROM (
        SELECT page_id, fetched_at, spos, dpos,
               json_extract_string(s, '$.seriesID') AS series_id,
               json_extract_string(d, '$.period') AS period,
               json_extract_string(d, '$.year') AS year,
               json_extract_string(d, '$.value') AS vtext,
               TRY_CAST(substr(json_extract_string(d, '$.period'), 2) AS INTEGER) AS n
        FROM (
          SELECT page_id, fetched_at, s, spos, unnest(darr) AS d,
                 generate_subscripts(darr, 1) AS dpos
          FROM (
            SELECT page_id, fetched_at, s, spos,
                   TRY(CAST(json_extract(s, '$.data') AS JSON[])) AS darr
            FROM (
              SELECT page_id, fetched_at, unnest(sarr) AS s,
                     generate_subscripts(sarr, 1) AS spos
              FROM (
                SELECT page_id, fetched_at,
                       TRY(CAST(json_extract(body, '$.Results.series') AS JSON[])) AS sarr
                FROM landed_pages
                WHERE feed = 'bls_cpi' AND http_status = 200
                  AND TRY(json_extract_string(body, '$.status')) = 'REQUEST_SUCCEEDED'
              ) pages) series) with_data) entries) coded) e
    JOIN series_catalog c ON c.series_id = e.series_id AND c.table_name = 'bls_cpi') typed
  WHERE date IS NOT NULL AND value IS NOT NULL) ranked
WHERE rn = 1
"""


# Reference SQL of the average-price ingest: catalog series, monthly codes, first in page.
AVG_PRICE_SERIES_ROWS_SQL = r"""
SELECT page_id, series_id, item, unit, date, price, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id, series_id, date
                               ORDER BY spos, dpos) AS rn
  FROM (
    SELECT e.page_id, e.series_id, c.name AS item, c.unit, e.fetched_at, e.spos, e.dpos,
           CASE WHEN y BETWEEN 1 AND 9999 AND m IS NOT NULL THEN make_date(y, m, 1) END
             AS date,
           CASE WHEN regexp_matches(vtext, '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(vtext) AS DOUBLE) END AS price
    FROM (
      SELECT *,
             CASE WHEN regexp_matches(year, '^\s*[+-]?\d{1,9}(\.0*)?\s*$')
                  THEN CAST(CAST(trim(year) AS DOUBLE) AS INTEGER) END AS y,
             CASE WHEN regexp_matches(period, '^M\d{2}$') AND n BETWEEN 1 AND 12 THEN n END
               AS m
      FROM (
        SELECT page_id, fetched_at, spos, dpos,
               json_extract_string(s, '$.seriesID') AS series_id,
               json_extract_string(d, '$.period') AS period,
               json_extract_string(d, '$.year') AS year,
               json_extract_string(d, '$.value') AS vtext,
               TRY_CAST(substr(json_extract_string(d, '$.period'), 2) AS INTEGER) AS n
        FROM (
          SELECT page_id, fetched_at, s, spos, unnest(darr) AS d,
                 generate_subscripts(darr, 1) AS dpos
          FROM (
            SELECT page_id, fetched_at, s, spos,
                   TRY(CAST(json_extract(s, '$.data') AS JSON[])) AS darr
            FROM (
              SELECT page_id, fetched_at, unnest(sarr) AS s,
                     generate_subscripts(sarr, 1) AS spos
              FROM (
                SELECT page_id, fetched_at,
                       TRY(CAST(json_extract(body, '$.Results.series') AS JSON[])) AS sarr
                FROM landed_pages
                WHERE feed = 'bls_avg_prices' AND http_status = 200
                  AND TRY(json_extract_string(body, '$.status')) = 'REQUEST_SUCCEEDED'
              ) pages) series) with_data) entries) coded) e
    JOIN series_catalog c ON c.series_id = e.series_id AND c.table_name = 'bls_avg_prices'
  ) typed
  WHERE date IS NOT NULL AND price IS NOT NULL) ranked
WHERE rn = 1
"""


# Reference SQL of the market-report ingest: the weighted-price key picks the layout.
MARKET_REPORT_ROWS_SQL = r"""
SELECT DISTINCT "table", page_id, report, commodity, variety, grade, size, unit, organic,
       origin, location, date, price, fetched_at
FROM (
  SELECT feed AS "table", page_id, fetched_at,
         json_extract_string(r, '$.slug_name') AS report,
         json_extract_string(r, '$.commodity') AS commodity,
         json_extract_string(r, '$.variety') AS variety,
         json_extract_string(r, '$.grade') AS grade,
         CASE WHEN weighted THEN json_extract_string(r, '$.size')
              ELSE json_extract_string(r, '$.item_size') END AS size,
         json_extract_string(r, '$.package') AS unit,
         json_extract_string(r, '$.organic') AS organic,
         json_extract_string(r, '$.origin') AS origin,
         CASE WHEN weighted THEN json_extract_string(r, '$.region')
              ELSE json_extract_string(r, '$.market_location_name') END AS location,
         COALESCE(
           CASE WHEN regexp_matches(trim(dtext), '^\d{4}-\d{1,2}-\d{1,2}$')
                THEN TRY_CAST(trim(dtext) AS DATE) END,
           CAST(TRY_STRPTIME(trim(dtext), '%m/%d/%Y') AS DATE)) AS date,
         CASE WHEN weighted THEN wtd
              WHEN lo IS NOT NULL AND hi IS NOT NULL THEN (lo + hi) / 2
              ELSE COALESCE(lo, hi) END AS price
  FROM (
    SELECT *, list_contains(json_keys(r), 'wtd_avg_price') AS weighted,
           COALESCE(CASE WHEN regexp_replace(json_extract_string(r, '$.report_begin_date'),
                                             '\s+', '', 'g') <> ''
                         THEN json_extract_string(r, '$.report_begin_date') END,
                    json_extract_string(r, '$.report_date')) AS dtext,
           CASE WHEN regexp_matches(json_extract_string(r, '$.wtd_avg_price'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(json_extract_string(r, '$.wtd_avg_price')) AS DOUBLE) END AS wtd,
           CASE WHEN regexp_matches(json_extract_string(r, '$.low_price'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(json_extract_string(r, '$.low_price')) AS DOUBLE) END AS lo,
           CASE WHEN regexp_matches(json_extract_string(r, '$.high_price'), '^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$')
                THEN TRY_CAST(trim(json_extract_string(r, '$.high_price')) AS DOUBLE) END AS hi
    FROM (SELECT feed, page_id, fetched_at,
                 unnest(TRY(CAST(json_extract(body, '$.results') AS JSON[]))) AS r
          FROM landed_pages
          WHERE feed IN ('usda_ams_retail', 'usda_ams_wholesale') AND http_status = 200
         ) recs) fields) typed
WHERE commodity IS NOT NULL AND date IS NOT NULL AND price IS NOT NULL
"""


def ams_reports_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-news report pages to usda_ams_retail and usda_ams_wholesale rows.

    The log counts pages cut off by the provider's row cap, whose rows are
    incomplete; ``series_store.check_truncation`` lists every one of them.
    """
    pages = _pages(spark, data_dir)
    capped = quality.truncated_pages(
        pages.where(F.col("feed").isin("usda_ams_retail", "usda_ams_wholesale")))
    n_capped = capped.count()
    if n_capped:
        log.warning("%d report pages hit the row cap", n_capped)
    rows = landed.market_report_rows(pages)
    return ingest_split(new_store(spark, "ams"), rows, "table",
                        ("usda_ams_retail", "usda_ams_wholesale"))


# ---------------------------------------------------- sheets and CSV rows
_NUMBER_SQL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _number_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '{_NUMBER_SQL}') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END")


# Reference SQL of the market-price ingest: first copy of each key by file and line.
MARKET_PRICES_SQL = rf"""
SELECT country, country_code, market, product, cpcv2, period_date, price_type, unit,
       currency, value, 'fews_net' AS source, TIMESTAMP '2026-12-31 00:00:00' AS fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, market, cpcv2, price_type, period_date
                               ORDER BY source_file, line_no) AS rn
  FROM (
    SELECT country, country_code, market, product, cpcv2,
           CASE WHEN regexp_matches(trim(period_date), '^\d{{4}}-\d{{1,2}}-\d{{1,2}}$')
                THEN TRY_CAST(trim(period_date) AS DATE) END AS period_date,
           price_type, unit, currency,
           {_number_sql("replace(value, ',', '')")} AS value, source_file, line_no
    FROM market_price_rows) typed
  WHERE period_date IS NOT NULL AND market IS NOT NULL AND product IS NOT NULL) ranked
WHERE rn = 1
"""

# Reference SQL of the yearly meat prices (window from 2024, the default as-of year minus 3).
MEAT_PRICES_SQL = """
SELECT Area AS area, Item AS item, Unit AS unit, make_date(y, 1, 1) AS date, v AS value
FROM (
  SELECT Area, Item, Unit, y, v FROM area_price_sheets, (VALUES (2024), (2025)) AS yrs(y),
  LATERAL (SELECT CASE y WHEN 2024 THEN Y2024 WHEN 2025 THEN Y2025 END AS v) cell
  WHERE Item LIKE '%Meat%' AND Element = 'Producer Price (USD/tonne)') melted
WHERE v IS NOT NULL
"""

# Reference SQL of the monthly producer prices (window from 2024).
MONTHLY_PRODUCER_PRICES_SQL = """
SELECT Area AS area, Item AS item, Element AS element, Unit AS unit,
       make_date(y, m, 1) AS date, v AS value
FROM (
  SELECT Area, Item, Element, Unit, y,
         CASE Months WHEN 'January' THEN 1 WHEN 'February' THEN 2 WHEN 'March' THEN 3
           WHEN 'April' THEN 4 WHEN 'May' THEN 5 WHEN 'June' THEN 6 WHEN 'July' THEN 7
           WHEN 'August' THEN 8 WHEN 'September' THEN 9 WHEN 'October' THEN 10
           WHEN 'November' THEN 11 WHEN 'December' THEN 12 END AS m,
         CASE y WHEN 2024 THEN Y2024 WHEN 2025 THEN Y2025 END AS v
  FROM area_price_sheets, (VALUES (2024), (2025)) AS yrs(y)) melted
WHERE v IS NOT NULL AND m IS NOT NULL
"""

# Reference SQL of the long drug spending rows, one branch per spending year.
DRUG_SPENDING_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT Brnd_Name AS brand_name, Gnrc_Name AS generic_name, Mftr_Name AS manufacturer,
         COALESCE(NULLIF(Brnd_Name, ''), Gnrc_Name) AS drug_name, {y} AS spending_year,
         {_number_sql(f"Tot_Spndng_{y}")} AS total_spending,
         {_number_sql(f"Avg_Spnd_Per_Dsg_Unt_Wghtd_{y}")} AS avg_spend_per_dosage_unit,
         {_number_sql(f"Avg_Spnd_Per_Clm_{y}")} AS avg_spend_per_claim,
         {_number_sql(f"Tot_Clms_{y}")} AS total_claims,
         {_number_sql(f"Tot_Benes_{y}")} AS total_beneficiaries
  FROM drug_spending_wide) y{y}
WHERE total_spending IS NOT NULL OR avg_spend_per_dosage_unit IS NOT NULL"""
    for y in range(2019, 2024))

FEWS_FETCHED_AT = _dt.datetime(2026, 12, 31, tzinfo=_dt.timezone.utc)
# Element of the producer-price sheet that carries meat prices per tonne.
MEAT_ELEMENT = "Producer Price (USD/tonne)"


def fao_food_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                    backfill: bool = False) -> DataFrame:
    """Monthly producer prices melted from the wide sheet, within the recent window."""
    sheet = read_table(spark, data_dir, "area_price_sheets")
    rows = sheets.producer_prices_monthly(sheet, sheets.min_year(as_of, backfill))
    return ingest(new_store(spark, "fao-food"), "fao_food_prices", rows)


def fao_meat_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                    backfill: bool = False) -> DataFrame:
    """Yearly meat prices per tonne melted from the wide sheet."""
    sheet = read_table(spark, data_dir, "area_price_sheets")
    rows = sheets.producer_prices_yearly(sheet, sheets.min_year(as_of, backfill), "Meat",
                                         MEAT_ELEMENT)
    return ingest(new_store(spark, "fao-meat"), "fao_meat_prices", rows)


def cms_drugs_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide drug spending records to one row per drug, manufacturer and year."""
    rows = sheets.drug_spending_long(read_table(spark, data_dir, "drug_spending_wide"))
    return ingest(new_store(spark, "cms"), "cms_drug_pricing", rows)


def fews_prices_ingest(spark: SparkSession, data_dir: str,
                       fetched_at: _dt.datetime = FEWS_FETCHED_AT) -> DataFrame:
    """Market-price CSV rows to fews_net_food_prices, first copy of each key."""
    rows = sheets.market_prices(read_table(spark, data_dir, "market_price_rows"), fetched_at,
                                "fews_net")
    return ingest(new_store(spark, "fews"), "fews_net_food_prices", rows)


# ------------------------------------------------------------ product pages
# Reference SQL of the grocery product ingest: first item, promo unless null or zero.
STORE_PRODUCT_ROWS_SQL = r"""
SELECT page_id, upc, product_id, product_name, brand, category, size, price, regular_price,
       promo_price, store_id, zip_code, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY page_id, upc, store_id ORDER BY pos) AS rn
  FROM (
    SELECT page_id, store_id, zip_code, fetched_at, pos,
           p.upc AS upc, p.productId AS product_id, p.description AS product_name,
           p.brand AS brand, COALESCE(array_to_string(p.categories, ','), '') AS category,
           p.items[1].size AS size,
           COALESCE(NULLIF(p.items[1].price.promo, 0.0), p.items[1].price.regular) AS price,
           p.items[1].price.regular AS regular_price, p.items[1].price.promo AS promo_price
    FROM (SELECT page_id, store_id, zip_code, fetched_at, unnest(products) AS p,
                 generate_subscripts(products, 1) AS pos
          FROM store_product_pages) entries) candidates
  WHERE upc IS NOT NULL AND regexp_replace(upc, '\s+', '', 'g') <> ''
    AND product_name IS NOT NULL AND price IS NOT NULL) ranked
WHERE rn = 1
"""


# Reference SQL of the grocery catalog ingest: first per page, then latest per UPC and store.
STORE_CATALOG_ROWS_SQL = r"""
SELECT upc, product_id, product_name, brand, category, size, price, regular_price,
       promo_price, in_store, curbside, delivery, ship_to_home, store_id, store_name,
       zip_code, match_term, fetched_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY upc, store_id
                               ORDER BY fetched_at DESC NULLS LAST, page_id DESC NULLS LAST,
                                        pos) AS latest
  FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id, store_id, match_term, upc
                                 ORDER BY pos) AS first_in_page
    FROM (
      SELECT page_id, store_id, store_name, zip_code, match_term, fetched_at, pos,
             p.upc AS upc, p.productId AS product_id, p.description AS product_name,
             p.brand AS brand, COALESCE(array_to_string(p.categories, ','), '') AS category,
             p.items[1].size AS size,
             COALESCE(NULLIF(p.items[1].price.promo, 0.0), p.items[1].price.regular) AS price,
             p.items[1].price.regular AS regular_price, p.items[1].price.promo AS promo_price,
             COALESCE(p.items[1].fulfillment.inStore, false) AS in_store,
             COALESCE(p.items[1].fulfillment.curbside, false) AS curbside,
             COALESCE(p.items[1].fulfillment.delivery, false) AS delivery,
             COALESCE(p.items[1].fulfillment.shipToHome, false) AS ship_to_home
      FROM (SELECT page_id, store_id, store_name, zip_code, match_term, fetched_at,
                   unnest(products) AS p, generate_subscripts(products, 1) AS pos
            FROM store_product_pages) entries) candidates
    WHERE upc IS NOT NULL AND regexp_replace(upc, '\s+', '', 'g') <> '') with_upc
  WHERE first_in_page = 1 AND product_name IS NOT NULL AND price IS NOT NULL) ranked
WHERE latest = 1
"""


def kroger_products_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery search pages to one priced row per fetch, UPC and store."""
    rows = sheets.store_products(read_table(spark, data_dir, "store_product_pages"))
    return ingest(new_store(spark, "kroger"), "kroger_products", rows)


def dedup_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of each product in each store at each fetch, from the last page that showed it."""
    rows = sheets.store_products(read_table(spark, data_dir, "store_product_pages"))
    key = ["upc", "store_id", "fetched_at"]
    return dedup.keep_top(rows, key, [dedup.desc("page_id", nulls_first=False)]).select(
        *key, "price", "regular_price", "promo_price")


def kroger_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery search pages to the latest catalog row per UPC and store."""
    rows = sheets.store_catalog(read_table(spark, data_dir, "store_product_pages"))
    return ingest(new_store(spark, "kroger-catalog"), "kroger_catalog", rows)


# ------------------------------------------------- cubes, sheets and files
def _messages(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_messages").where(F.col("feed") == feed)


def eurostat_hicp_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                         backfill: bool = True) -> DataFrame:
    """Landed consumer price cubes to eurostat_hicp rows by geo, coicop and unit."""
    cells = flatten_cubes(_messages(spark, data_dir, "eurostat_hicp"), ["geo", "coicop", "unit", "time"],
                          keep=("fetched_at",))
    rows = cells.select("geo", "coicop", "unit", month_token_to_date("time").alias("date"), "value",
                        series_key("geo", "coicop", "unit").alias("series_id"), "fetched_at")
    rows = incremental_window(rows.dropna(subset=["geo", "coicop", "date"]), as_of, backfill, table="eurostat_hicp")
    return land_table(spark, "eurostat_hicp", rows, sort_by=("geo", "coicop", "date"))


def worldbank_prices_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                            backfill: bool = True) -> DataFrame:
    """The monthly price sheet of landed workbooks to worldbank_pinksheet rows."""
    long = sheets.melt_header_grid(read_table(spark, data_dir, "workbook_rows"), "Monthly Prices",
                                   name_row=5, unit_row=6)
    rows = long.select("commodity", "unit", "date", "value", series_key("commodity", "unit").alias("series_id"),
                       "fetched_at")
    rows = incremental_window(rows, as_of, backfill, table="worldbank_pinksheet")
    return land_table(spark, "worldbank_pinksheet", rows, sort_by=("commodity", "date"))


def imf_commodities_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                           backfill: bool = True) -> DataFrame:
    """Landed statistical messages to imf_commodities rows, a series per indicator and transformation."""
    found = flatten_messages(_messages(spark, data_dir, "imf_commodities"),
                             ["COUNTRY", "INDICATOR", "DATA_TRANSFORMATION", "FREQUENCY"])
    rows = found.select(
        F.col("COUNTRY").alias("country"), F.col("INDICATOR").alias("indicator"),
        F.col("DATA_TRANSFORMATION").alias("transformation"), F.col("FREQUENCY").alias("frequency"),
        month_token_to_date("period").alias("date"), "value",
        series_key("INDICATOR", "DATA_TRANSFORMATION").alias("series_id"), "fetched_at")
    rows = incremental_window(rows.dropna(subset=["indicator", "date"]), as_of, backfill, table="imf_commodities")
    return land_table(spark, "imf_commodities", rows, sort_by=("indicator", "date"))


def product_search_prices_ingest(spark: SparkSession, data_dir: str,
                                 ingest_day: _dt.date = AS_OF.date()) -> DataFrame:
    """Landed product-search pages to product_search_prices rows, dated by the ingest day."""
    rows = landed.product_search_rows(_messages(spark, data_dir, "product_search"), ingest_day)
    return land_table(spark, "product_search_prices", rows, sort_by=("barcode",))


def bls_avg_preferred(file_rows: DataFrame, api_rows: DataFrame) -> DataFrame:
    """Flat-file rows when the files yield any, else the API rows (same layout)."""
    api = api_rows.select("series_id", "item", "unit", "date", "price", "fetched_at")
    return prefer_source(file_rows, api)
