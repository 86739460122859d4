"""Parsers for landed API pages: one fetched page per row, body kept as JSON text.

Each parser filters the pages of one feed, parses the body with an explicit
schema (``from_json`` stays in the JVM and in whole-stage codegen) and
explodes the records with their position, so "first in page order" rules
become a deterministic top-1 per key instead of depending on row order.
Bodies that do not parse (HTML error pages, nulls) yield no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import period_code_to_date, to_date_lenient, to_number
from larder.functions.util import blank_to_null
from larder.operators import dedup

# Layout of a statistical series-API response (status plus Results.series[].data[]).
_SERIES_BODY = ("struct<status:string, Results:struct<series:array<struct<"
                "seriesID:string, data:array<struct<year:string, period:string, "
                "value:string>>>>>>")
_FRED_BODY = "struct<observations:array<struct<date:string, value:string>>>"
# Energy API records are read as raw JSON text so absent keys stay visible.
_ENERGY_BODY = "struct<response:struct<data:array<string>>>"
_REPORT_BODY = "struct<results:array<string>>"

# Retail gasoline product codes and their labels.
GAS_PRODUCT_NAMES = {
    "EPMR": "Regular Gasoline",
    "EPMM": "Midgrade Gasoline",
    "EPMP": "Premium Gasoline",
    "EPD2D": "No. 2 Diesel (On-Highway)",
}

_PERIOD_CODE = r"^(M\d{2}|Q\d{1,2}|A\d{2})$"


def ok_pages(pages: DataFrame, *feeds: str) -> DataFrame:
    """Pages of ``feeds`` fetched with HTTP 200."""
    return pages.where(F.col("feed").isin(list(feeds)) & (F.col("http_status") == 200))


def _catalog_for(catalog: DataFrame, table: str | None, columns: dict[str, str]) -> DataFrame:
    cat = catalog if table is None else catalog.where(F.col("table_name") == table)
    cat = cat.select("series_id", *[F.col(src).alias(dst) for src, dst in columns.items()])
    return cat


def series_api_entries(pages: DataFrame) -> DataFrame:
    """Entries of successful series-API pages with their page position.

    Columns: page_id, fetched_at, series_id, period, year, value_text, pos.
    """
    j = F.from_json("body", _SERIES_BODY)
    parsed = pages.select("page_id", "fetched_at", j.alias("j")).where(
        F.col("j.status") == "REQUEST_SUCCEEDED")
    series = parsed.select("page_id", "fetched_at",
                           F.posexplode("j.Results.series").alias("spos", "s"))
    data = series.select("page_id", "fetched_at", "spos",
                         F.col("s.seriesID").alias("series_id"),
                         F.posexplode("s.data").alias("dpos", "d"))
    return data.select("page_id", "fetched_at", "series_id",
                       F.col("d.period").alias("period"), F.col("d.year").alias("year"),
                       F.col("d.value").alias("value_text"),
                       (F.col("spos").cast("long") * (1 << 32) + F.col("dpos")).alias("pos"))


def _exact_period_date(year: Column, period: Column, monthly_only: bool) -> Column:
    return F.when(period.rlike(_PERIOD_CODE), period_code_to_date(year, period, monthly_only))


def _first_in_page(df: DataFrame, key: list[str]) -> DataFrame:
    return dedup.keep_top(df, key, [dedup.asc("pos")]).drop("pos")


def bls_index_rows(pages: DataFrame, catalog: DataFrame, table: str = "bls_cpi") -> DataFrame:
    """Consumer-index observations from series-API pages of ``table``'s catalog series."""
    e = series_api_entries(ok_pages(pages, table))
    e = e.join(_catalog_for(catalog, table, {"name": "name", "unit": "unit"}), "series_id")
    e = e.select("page_id", "series_id", "name", "unit",
                 _exact_period_date(F.col("year"), F.col("period"), False).alias("date"),
                 "period", to_number("value_text").alias("value"), "fetched_at", "pos")
    e = e.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    out = _first_in_page(e, ["page_id", "series_id", "date"])
    return out.select("page_id", "series_id", "name", "unit", "date", "period", "value",
                      "fetched_at")


def bls_avg_rows(pages: DataFrame, catalog: DataFrame,
                 table: str = "bls_avg_prices") -> DataFrame:
    """Average retail prices from series-API pages; monthly periods only."""
    e = series_api_entries(ok_pages(pages, table))
    e = e.join(_catalog_for(catalog, table, {"name": "item", "unit": "unit"}), "series_id")
    e = e.select("page_id", "series_id", "item", "unit",
                 _exact_period_date(F.col("year"), F.col("period"), True).alias("date"),
                 to_number("value_text").alias("price"), "fetched_at", "pos")
    e = e.where(F.col("date").isNotNull() & F.col("price").isNotNull())
    out = _first_in_page(e, ["page_id", "series_id", "date"])
    return out.select("page_id", "series_id", "item", "unit", "date", "price", "fetched_at")


def fred_rows(pages: DataFrame, catalog: DataFrame,
              feed: str = "fred_consumer_prices") -> DataFrame:
    """Observations of reserve-bank series pages; the series is the page's request."""
    p = ok_pages(pages, feed)
    obs = p.select("page_id", "fetched_at", F.col("request").alias("series_id"),
                   F.posexplode(F.from_json("body", _FRED_BODY).getField("observations"))
                    .alias("pos", "o"))
    obs = obs.select("page_id", "series_id",
                     to_date_lenient(F.col("o.date")).alias("date"),
                     to_number(F.col("o.value")).alias("value"), "fetched_at", "pos")
    obs = obs.where(F.col("date").isNotNull() & F.col("value").isNotNull())
    first = _first_in_page(obs, ["page_id", "date"])
    cat = _catalog_for(catalog, None, {"name": "name"})
    return (first.join(cat, "series_id", "left")
                 .select("page_id", "series_id", "name", "date", "value", "fetched_at"))


def _records(pages: DataFrame, schema: str, path: str) -> DataFrame:
    """Raw JSON text of each record under ``path`` of the body, one row per record."""
    arr = F.from_json("body", schema)
    for part in path.split("."):
        arr = arr.getField(part)
    return pages.select("page_id", "fetched_at", F.explode(arr).alias("rec"))


def _field(name: str) -> Column:
    return F.get_json_object("rec", f"$['{name}']")


def gas_retail_rows(pages: DataFrame, feed: str = "eia_gas_retail") -> DataFrame:
    """Weekly retail fuel prices from energy-API pages; repeated records all stay."""
    r = _records(ok_pages(pages, feed), _ENERGY_BODY, "response.data")
    product = _field("product")
    label = None
    for code, name in GAS_PRODUCT_NAMES.items():
        label = (F.when(product == code, F.lit(name)) if label is None
                 else label.when(product == code, F.lit(name)))
    out = r.select("page_id", to_date_lenient(_field("period")).alias("date"),
                   _field("duoarea").alias("duoarea"), product.alias("product"),
                   label.alias("product_name"),
                   to_number(_field("value")).alias("price_usd_gallon"),
                   F.lit("retail").alias("price_type"), F.lit("weekly").alias("frequency"),
                   _field("units").alias("units"), "fetched_at")
    return out.where(F.col("price_usd_gallon").isNotNull())


def electricity_rows(pages: DataFrame, feed: str = "eia_electricity_price") -> DataFrame:
    """Monthly electricity prices by state and sector; repeated records all stay."""
    r = _records(ok_pages(pages, feed), _ENERGY_BODY, "response.data")
    period = _field("period")
    date = F.when(period.rlike(r"^\d{4}-\d{2}$"),
                  F.try_to_date(F.concat(period, F.lit("-01")), "yyyy-MM-dd"))
    out = r.select("page_id", date.alias("date"), _field("stateid").alias("stateid"),
                   _field("sectorid").alias("sectorid"),
                   F.concat(_field("stateid"), F.lit("-"), _field("sectorid")).alias("series_id"),
                   to_number(_field("price")).alias("cents_per_kwh"),
                   _field("price-units").alias("units"), "fetched_at")
    return out.where(F.col("cents_per_kwh").isNotNull())


def market_report_rows(pages: DataFrame,
                       feeds: tuple[str, ...] = ("usda_ams_retail", "usda_ams_wholesale")
                       ) -> DataFrame:
    """Market-news report records as price rows, one table per feed.

    Retail records carry a weighted average price, size and region;
    terminal-market records carry a low and a high price, item size and
    market location.  The presence of the weighted-price key decides.
    """
    p = ok_pages(pages, *feeds)
    r = (p.select("feed", "page_id", "fetched_at",
                  F.explode(F.from_json("body", _REPORT_BODY).getField("results")).alias("rec"))
          .withColumn("keys", F.json_object_keys("rec")))
    weighted = F.array_contains("keys", "wtd_avg_price")
    low, high = to_number(_field("low_price")), to_number(_field("high_price"))
    mean = F.when(low.isNotNull() & high.isNotNull(), (low + high) / 2).otherwise(
        F.coalesce(low, high))
    price = F.when(weighted, to_number(_field("wtd_avg_price"))).otherwise(mean)
    begin = blank_to_null(_field("report_begin_date"))
    date = to_date_lenient(F.coalesce(begin, _field("report_date")), "M/d/yyyy")
    out = r.select(
        F.col("feed").alias("table"), "page_id", _field("slug_name").alias("report"),
        _field("commodity").alias("commodity"), _field("variety").alias("variety"),
        _field("grade").alias("grade"),
        F.when(weighted, _field("size")).otherwise(_field("item_size")).alias("size"),
        _field("package").alias("unit"), _field("organic").alias("organic"),
        _field("origin").alias("origin"),
        F.when(weighted, _field("region")).otherwise(_field("market_location_name"))
         .alias("location"),
        date.alias("date"), price.alias("price"), "fetched_at")
    out = out.where(F.col("commodity").isNotNull() & F.col("date").isNotNull()
                    & F.col("price").isNotNull())
    return out.dropDuplicates()


def product_search_rows(pages: DataFrame, ingest_day) -> DataFrame:
    """Legacy product-search pages to one row per product entry with a numeric price.

    An entry without a currency field is priced in USD; a currency given as null
    stays null.  Rows are dated by the ingest day, since the feed carries no
    observation date.
    """
    entries = pages.select("fetched_at", F.explode(F.from_json(
        "body", "struct<products:array<map<string,string>>>")["products"]).alias("p"))
    out = entries.select(
        F.col("p")["code"].alias("barcode"), F.col("p")["product_name"].alias("product_name"),
        F.col("p")["stores"].alias("retailer"), to_number(F.col("p")["price"]).alias("price"),
        F.when(F.map_contains_key("p", F.lit("currency")), F.col("p")["currency"])
         .otherwise("USD").alias("currency"),
        F.lit(ingest_day).cast("date").alias("date"), "fetched_at")
    return out.where("price is not null")
