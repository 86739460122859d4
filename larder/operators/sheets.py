"""Reshaping of wide sheets, CSV rows and nested product pages into tidy rows.

Wide-to-long melts build one array of (label, value) structs per row from
the column list known on the driver and explode it, so a melt is a single
narrow projection: no shuffle, no per-row Python.
"""

from __future__ import annotations

import datetime as _dt
import re
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import month_name_to_number, month_token_to_date, safe_make_date, to_number
from larder.functions.products import product_columns
from larder.functions.util import blank_to_null
from larder.operators import dedup

_YEAR_COLUMN = re.compile(r"^Y(\d+)$")


def min_year(as_of: _dt.date, backfill: bool, lookback_years: int = 3) -> int:
    """First year a sheet ingest keeps: 1900 on a backfill, else as_of's year minus lookback."""
    return 1900 if backfill else as_of.year - lookback_years


def year_columns(columns: Sequence[str], first_year: int) -> list[tuple[str, int]]:
    """Columns named Y followed by digits only, with their year, from ``first_year`` on."""
    out = []
    for c in columns:
        m = _YEAR_COLUMN.match(c)
        if m and int(m.group(1)) >= first_year:
            out.append((c, int(m.group(1))))
    return out


def melt_years(df: DataFrame, keep: Sequence[str], first_year: int) -> DataFrame:
    """One row per input row and year column with a non-null cell: keep columns, year, value."""
    cols = year_columns(df.columns, first_year)
    if not cols:
        return df.select(*keep, F.lit(None).cast("int").alias("year"),
                         F.lit(None).cast("double").alias("value")).limit(0)
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(c).cast("double").alias("value"))
                      for c, y in cols])
    out = df.select(*keep, F.inline(cells))
    return out.where(F.col("value").isNotNull())


def producer_prices_monthly(sheet: DataFrame, first_year: int) -> DataFrame:
    """Monthly producer prices: month-name rows of the sheet melted by year."""
    long = melt_years(sheet.withColumn("__m", month_name_to_number(F.col("Months")))
                      .where(F.col("__m").isNotNull()),
                      ["Area", "Item", "Element", "Unit", "__m"], first_year)
    return long.select(F.col("Area").alias("area"), F.col("Item").alias("item"),
                       F.col("Element").alias("element"), F.col("Unit").alias("unit"),
                       safe_make_date(F.col("year"), F.col("__m")).alias("date"), "value")


def producer_prices_yearly(sheet: DataFrame, first_year: int, item_contains: str,
                           element: str) -> DataFrame:
    """Yearly producer prices of the selected items and element, dated 1 January."""
    sel = sheet.where(F.col("Item").contains(item_contains) & (F.col("Element") == element))
    long = melt_years(sel, ["Area", "Item", "Unit"], first_year)
    return long.select(F.col("Area").alias("area"), F.col("Item").alias("item"),
                       F.col("Unit").alias("unit"),
                       safe_make_date(F.col("year"), F.lit(1)).alias("date"), "value")


def melt_labelled_columns(df: DataFrame, keep: Sequence[str],
                          labels: dict[str, _dt.date]) -> DataFrame:
    """Melt the columns named in ``labels`` into (date, value) rows with non-null cells.

    The label-to-date parsing happens once on the driver over column names
    (for instance 'Jan-1997'), so the melt itself is one projection.
    """
    cells = F.array(*[F.struct(F.lit(d).alias("date"),
                               F.col(f"`{c}`").cast("string").alias("text"))
                      for c, d in labels.items()])
    out = df.select(*keep, F.inline(cells))
    return (out.withColumn("value", to_number(F.col("text"), strip_commas=True))
               .where(F.col("value").isNotNull()).drop("text"))


def month_label_columns(columns: Sequence[str], fmt: str = "%b-%Y") -> dict[str, _dt.date]:
    """Columns whose name is a month label in ``fmt``, with the first day of that month."""
    out = {}
    for c in columns:
        try:
            out[c] = _dt.datetime.strptime(c.strip(), fmt).date().replace(day=1)
        except ValueError:
            continue
    return out


def melt_header_grid(cells: DataFrame, sheet: str, name_row: int, unit_row: int) -> DataFrame:
    """Monthly sheets of workbooks to (commodity, unit, date, value, fetched_at), one row per number.

    ``cells`` holds one row per sheet row: workbook, sheet, row_no, fetched_at
    and an array of (text, number).  ``name_row`` names the commodities and
    ``unit_row`` their units by position; later rows are data if they begin
    with a month such as 2024M03.  Columns without a name, texts and NaN drop.
    """
    rows = cells.where(F.col("sheet") == sheet)
    texts = F.transform("cells", lambda c: c["text"])
    heads = rows.where(F.col("row_no").isin(name_row, unit_row)).groupBy("workbook").agg(
        F.max(F.when(F.col("row_no") == name_row, texts)).alias("names"),
        F.max(F.when(F.col("row_no") == unit_row, texts)).alias("units"))
    month = F.get("cells", F.lit(0))["text"]
    data = rows.where((F.col("row_no") > max(name_row, unit_row)) & month.rlike(r"^[0-9]{4}M[0-9]{2}\z"))
    named = F.transform("cells", lambda c, i: F.struct(
        F.when(i > 0, F.get("names", i)).alias("commodity"), F.get("units", i).alias("unit"), c["number"].alias("value")))
    kept = F.filter(named, lambda x: x["commodity"].isNotNull() & x["value"].isNotNull() & ~F.isnan(x["value"]))
    return data.join(heads, "workbook").select(
        month_token_to_date(month).alias("date"), "fetched_at", F.inline(kept)).where("date is not null")


# Spending measures of the wide drug sheet: output name and column prefix.
DRUG_MEASURES = (
    ("total_spending", "Tot_Spndng_"),
    ("avg_spend_per_dosage_unit", "Avg_Spnd_Per_Dsg_Unt_Wghtd_"),
    ("avg_spend_per_claim", "Avg_Spnd_Per_Clm_"),
    ("total_claims", "Tot_Clms_"),
    ("total_beneficiaries", "Tot_Benes_"),
)


def drug_spending_long(wide: DataFrame) -> DataFrame:
    """One row per drug, manufacturer and spending year with five numeric measures.

    Years are those with a total-spending column; a year where both total
    spending and the per-dosage-unit average are missing gives no row.
    """
    years = sorted(int(c[len("Tot_Spndng_"):]) for c in wide.columns
                   if re.fullmatch(r"Tot_Spndng_\d+", c))
    present = set(wide.columns)

    def measure(prefix: str, year: int) -> Column:
        name = f"{prefix}{year}"
        return to_number(F.col(name)) if name in present else F.lit(None).cast("double")

    cells = F.array(*[F.struct(F.lit(y).alias("spending_year"),
                               *[measure(p, y).alias(n) for n, p in DRUG_MEASURES])
                      for y in years])
    long = wide.select(
        F.col("Brnd_Name").alias("brand_name"), F.col("Gnrc_Name").alias("generic_name"),
        F.col("Mftr_Name").alias("manufacturer"),
        F.coalesce(F.when(F.col("Brnd_Name") != "", F.col("Brnd_Name")),
                   F.col("Gnrc_Name")).alias("drug_name"),
        F.inline(cells))
    return long.where(F.col("total_spending").isNotNull()
                      | F.col("avg_spend_per_dosage_unit").isNotNull())


def market_prices(rows: DataFrame, fetched_at: _dt.datetime, source: str) -> DataFrame:
    """Market-price CSV rows to typed rows, one per market, product code, price type and period.

    Rows without a parseable period, a market or a product drop; repeats of
    a key keep the first by source file, then line number.
    """
    typed = rows.select(
        "country", "country_code", "market", "product", "cpcv2",
        F.when(F.trim("period_date").rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"),
               F.trim("period_date").try_cast("date")).alias("period_date"),
        "price_type", "unit", "currency",
        to_number(F.col("value"), strip_commas=True).alias("value"),
        "source_file", "line_no")
    typed = typed.where(F.col("period_date").isNotNull() & F.col("market").isNotNull()
                        & F.col("product").isNotNull())
    first = dedup.keep_top(typed, ["country", "market", "cpcv2", "price_type", "period_date"],
                           [dedup.asc("source_file"), dedup.asc("line_no")])
    return first.select(
        "country", "country_code", "market", "product", "cpcv2", "period_date", "price_type",
        "unit", "currency", "value", F.lit(source).alias("source"),
        F.lit(fetched_at).cast("timestamp").alias("fetched_at"))


# ------------------------------------------------------------ product pages
def page_products(pages: DataFrame, with_flags: bool = False) -> DataFrame:
    """One candidate row per product entry of each page, with its page position."""
    ex = pages.select("page_id", "store_id", "store_name", "zip_code", "match_term",
                      "fetched_at", F.posexplode("products").alias("pos", "p"))
    return ex.select("page_id", "store_id", "store_name", "zip_code", "match_term",
                     "fetched_at", "pos", *product_columns(F.col("p"), with_flags))


def _has_upc(df: DataFrame) -> DataFrame:
    return df.where(blank_to_null(F.col("upc")).isNotNull())


def store_products(pages: DataFrame) -> DataFrame:
    """Priced products per fetch: the first entry of each UPC on a page."""
    c = _has_upc(page_products(pages)).where(
        F.col("product_name").isNotNull() & F.col("price").isNotNull())
    first = dedup.keep_top(c, ["page_id", "upc", "store_id"], [dedup.asc("pos")])
    return first.select("page_id", "upc", "product_id", "product_name", "brand", "category",
                        "size", "price", "regular_price", "promo_price", "store_id",
                        "zip_code", "fetched_at")


def store_catalog(pages: DataFrame) -> DataFrame:
    """Latest catalog row per UPC and store, with fulfilment flags and matching term."""
    c = _has_upc(page_products(pages, with_flags=True))
    per_page = dedup.keep_top(c, ["page_id", "store_id", "match_term", "upc"],
                              [dedup.asc("pos")])
    priced = per_page.where(F.col("product_name").isNotNull() & F.col("price").isNotNull())
    latest = dedup.keep_top(priced, ["upc", "store_id"],
                            [dedup.desc("fetched_at", nulls_first=False),
                             dedup.desc("page_id", nulls_first=False), dedup.asc("pos")])
    return latest.select("upc", "product_id", "product_name", "brand", "category", "size",
                         "price", "regular_price", "promo_price", "in_store", "curbside",
                         "delivery", "ship_to_home", "store_id", "store_name", "zip_code",
                         "match_term", "fetched_at")

