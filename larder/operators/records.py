"""Normalisers for flat feed records (CSV rows, API records, product dumps).

Each function takes the records as the provider delivers them (text
numbers, provider column names) and returns the tidy rows of one store
table.  All of them are narrow projections and filters, except where a
feed needs "first row per key" semantics, which is a partial-aggregated
top-1 (see :func:`larder.operators.dedup.keep_top`).
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import safe_make_date, to_date_lenient, to_int, to_number
from larder.functions.prices import sale_price
from larder.functions.text import series_key
from larder.functions.util import blank_to_null
from larder.operators import dedup

FETCHED_AT = _dt.datetime(2026, 12, 31, tzinfo=_dt.timezone.utc)
AS_OF = _dt.date(2027, 1, 1)


def _ts(when: _dt.datetime):
    return F.lit(when).cast("timestamp")


def _month_start(period) -> F.Column:
    """'YYYY-MM' text to the first of that month; NULL otherwise."""
    p = F.trim(period)
    return F.when(p.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(p, F.lit("-01")),
                                                          "yyyy-MM-dd"))


def gas_spot(records: DataFrame, fetched_at: _dt.datetime = FETCHED_AT) -> DataFrame:
    """Daily spot fuel prices; records without a value drop, repeats stay."""
    out = records.select(
        to_date_lenient(F.col("period")).alias("date"), F.col("series"),
        F.col("`series-description`").alias("series_name"),
        to_number(F.col("value")).alias("price_usd_gallon"),
        F.lit("spot").alias("price_type"), F.lit("daily").alias("frequency"),
        F.lit("$/GAL").alias("units"), _ts(fetched_at).alias("fetched_at"))
    return out.where(F.col("price_usd_gallon").isNotNull())


def natgas(records: DataFrame, fetched_at: _dt.datetime = FETCHED_AT) -> DataFrame:
    """Monthly natural gas prices; records whose value does not parse drop."""
    out = records.select(
        _month_start(F.col("period")).alias("date"), "duoarea", "process",
        F.col("series").alias("series_id"),
        F.col("`series-description`").alias("series_description"),
        to_number(F.col("value")).alias("price"), F.lit("$/MCF").alias("units"),
        _ts(fetched_at).alias("fetched_at"))
    return out.where(F.col("price").isNotNull())


def prices_received(records: DataFrame, fetched_at: _dt.datetime = FETCHED_AT) -> DataFrame:
    """Farm prices received: numeric values only; month code 00 or invalid means January."""
    month = to_int(F.col("begin_code"))
    month = F.when(month.between(1, 12), month).otherwise(F.lit(1))
    out = records.select(
        F.col("commodity_desc").alias("commodity"),
        F.col("statisticcat_desc").alias("stat_category"),
        F.col("short_desc").alias("description"), F.col("unit_desc").alias("unit"),
        safe_make_date(to_int(F.col("year")), month).alias("date"),
        F.col("agg_level_desc").alias("agg_level"),
        to_number(F.col("Value"), strip_commas=True).alias("value"),
        F.lit("received").alias("price_type"), F.lit("nass").alias("source"),
        _ts(fetched_at).alias("fetched_at"))
    return out.where(F.col("value").isNotNull())


def seafood_landings(records: DataFrame, as_of: _dt.date = AS_OF,
                     backfill: bool = True, lookback_years: int = 5) -> DataFrame:
    """Landings per species, state and year with price per pound."""
    pounds = F.col("pounds").cast("double")
    dollars = F.col("dollars").cast("double")
    out = records.select(
        F.col("tsn").cast("long").alias("species_tsn"),
        F.col("ts_afs_name").alias("species"), F.col("state_name").alias("state"),
        to_int(F.col("year")).alias("landing_year"),
        safe_make_date(to_int(F.col("year")), F.lit(1)).alias("date"),
        pounds.alias("pounds"), dollars.alias("dollars"),
        F.when(pounds > 0, dollars / pounds).alias("price_per_lb"),
        F.lit("noaa").alias("source"), F.lit("Commercial").alias("collection"))
    out = out.where(F.col("species").isNotNull() & F.col("landing_year").isNotNull())
    if not backfill:
        out = out.where(F.col("landing_year") >= as_of.year - lookback_years)
    return out


def tidy_price_series(records: DataFrame, position: Sequence[str],
                      source: str) -> DataFrame:
    """Monthly series from a tidy price file: the first row per series and month wins.

    Rows without a month or a value drop.  ``position`` names the columns that
    give the file order.
    """
    rows = records.select(
        F.col("seriesID").alias("series_id"), F.col("seriesName").alias("commodity"),
        F.col("seriesType").alias("series_type"),
        safe_make_date(to_int(F.col("year")), to_int(F.col("monthNumber"))).alias("date"),
        to_number(F.col("value")).alias("value"), *position)
    first = dedup.keep_first(rows.where("date is not null and value is not null"), ["series_id", "date"], position)
    return first.select("series_id", "commodity", "series_type", "date", "value",
                        F.lit(source).alias("source"))


def inflation_rates(records: DataFrame, fetched_at: _dt.datetime = FETCHED_AT) -> DataFrame:
    """Yearly inflation per country; rows without an integer year or a rate drop."""
    out = records.select(
        F.coalesce(F.col("country"), F.lit("")).alias("country"),
        to_int(F.col("year")).alias("rate_year"),
        to_number(F.col("inflation")).alias("inflation"))
    out = out.where(F.col("rate_year").isNotNull() & F.col("inflation").isNotNull())
    return out.select("country", "rate_year", "inflation",
                      safe_make_date(F.col("rate_year"), F.lit(1)).alias("date"),
                      _ts(fetched_at).alias("fetched_at"))


def cpi_observations(records: DataFrame) -> DataFrame:
    """Statistical CSV rows to consumer price index rows with a composite series key."""
    out = records.select(
        F.col("REF_AREA").alias("geo"), F.col("EXPENDITURE").alias("expenditure"),
        _month_start(F.col("TIME_PERIOD")).alias("date"),
        F.col("OBS_VALUE").cast("double").alias("value"),
        F.col("OBS_STATUS").alias("obs_status"))
    out = out.where(F.col("geo").isNotNull() & F.col("date").isNotNull()
                    & F.col("value").isNotNull())
    return out.withColumn("series_id",
                          series_key("geo", F.lit("CPI"), F.lit("IX"), "expenditure"))


# Food-market price layout; columns a source lacks are NULL.
MARKET_FOOD_LAYOUT = (
    ("countryiso3", "string"), ("admin1", "string"), ("admin2", "string"),
    ("market", "string"), ("market_id", "long"), ("latitude", "double"),
    ("longitude", "double"), ("category", "string"), ("commodity", "string"),
    ("commodity_id", "long"), ("unit", "string"), ("priceflag", "string"),
    ("pricetype", "string"), ("currency", "string"), ("date", "date"),
    ("price", "double"), ("usdprice", "double"),
)


def market_food_prices(records: DataFrame) -> DataFrame:
    """Food-market CSV rows in the market-price layout, incomplete rows dropped."""
    present = set(records.columns)
    cols = []
    for name, dtype in MARKET_FOOD_LAYOUT:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif name == "date":
            cols.append(to_date_lenient(F.col(name)).alias(name))
        elif dtype == "double":
            cols.append(to_number(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    out = records.select(*cols)
    return out.where(F.col("countryiso3").isNotNull() & F.col("commodity").isNotNull()
                     & F.col("date").isNotNull() & F.col("price").isNotNull())


# Crowd-sourced price dump columns and their table names; absent ones are NULL.
OPEN_PRICES_LAYOUT = (
    ("id", "id", "long"), ("type", "type", "string"),
    ("product_code", "product_code", "string"), ("product_name", "product_name", "string"),
    ("category_tag", "category", "string"), ("price", "price", "double"),
    ("price_is_discounted", "price_is_discounted", "boolean"),
    ("currency", "currency", "string"), ("price_per", "price_per", "string"),
    ("date", "date", "date"), ("proof_type", "proof_type", "string"),
    ("location_osm_address_country", "location_country", "string"),
    ("location_osm_address_city", "location_city", "string"),
    ("location_osm_tag_value", "location_shop_type", "string"),
    ("owner", "owner", "string"),
)


def open_prices(dump: DataFrame, fetched_at: _dt.datetime = FETCHED_AT) -> DataFrame:
    """Crowd-sourced price dump rows in the table layout; incomplete prices drop."""
    present = set(dump.columns)
    cols = [(F.col(src).try_cast(dtype) if src in present else F.lit(None).cast(dtype))
            .alias(dst) for src, dst, dtype in OPEN_PRICES_LAYOUT]
    out = dump.select(*cols, F.lit("open_prices").alias("source"),
                      _ts(fetched_at).alias("fetched_at"))
    return out.where(F.col("id").isNotNull() & F.col("price").isNotNull()
                     & F.col("currency").isNotNull() & F.col("date").isNotNull())


def electronics_prices(products: DataFrame, fetched_at: _dt.datetime = FETCHED_AT
                       ) -> DataFrame:
    """Retail product records to sale-aware prices, one row per SKU.

    On sale, the price is the sale price even when it is missing (the row
    then drops); otherwise the regular price.  A blank currency means USD.
    """
    out = products.select(
        F.col("sku").cast("long").alias("sku"), F.col("name").alias("product_name"),
        "manufacturer", F.col("class").alias("category"), "department",
        F.col("regularPrice").cast("double").alias("regular_price"),
        sale_price(F.col("onSale"), F.col("salePrice"), F.col("regularPrice"))
         .cast("double").alias("price"),
        F.col("onSale").alias("on_sale"),
        F.coalesce(blank_to_null(F.col("currency")), F.lit("USD")).alias("currency"),
        _ts(fetched_at).alias("fetched_at"))
    out = out.where(F.col("product_name").isNotNull() & F.col("price").isNotNull())
    return dedup.keep_top(out, ["sku"], [dedup.desc("fetched_at", nulls_first=False)])


def trade_rows(records: DataFrame, source: str) -> DataFrame:
    """Trade file rows with normalised headers, a month date and a source; exact repeats drop.

    Every input column is kept (renamed lower-case, spaces to '_' and '/'
    to '_per_').  The date is read from text such as 'Jan 2024' in the first
    column whose name holds date, else month, period or time, or else from
    numbers in the columns year and month.  Rows without a date drop, unless
    the file has no such column.
    """
    from larder.operators.transforms import normalize_headers
    rows = normalize_headers(records, style="trade")
    dated = [c for part in ("date", "month", "period", "time") for c in rows.columns if part in c]
    if dated:
        date = F.try_to_date(F.initcap(F.trim(F.col(f"`{dated[0]}`").cast("string"))), "MMM yyyy")
        if {"year", "month"} <= set(rows.columns):
            date = F.coalesce(date, safe_make_date(to_int(F.col("year")), to_int(F.col("month"))))
        rows = rows.withColumn("date", date).where("date is not null")
    return rows.withColumn("source", F.lit(source)).dropDuplicates()
