"""Retail price tables that arrive as lines of CSV files, and the price index built on them."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.parsing import month_token_to_date, to_number
from larder.functions.text import series_key
from larder.operators import dedup
from larder.operators.transforms import incremental_window
from larder.plans import feeds
from larder.plans.series_store import AS_OF, read_table

FILE = ("archive", "member")


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line; quoted ones may hold commas and doubled quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))).otherwise(f))


def csv_table(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of all files whose header names every one of ``columns``, wherever it stands there.

    ``lines`` holds archive, member, line_no (the header is 1), fetched_at
    and text.  Files with other headers, such as descriptions, are left out.
    """
    header = csv_fields(F.regexp_replace("text", "^\ufeff", ""))
    heads = lines.where("line_no = 1").select(*FILE, header.alias("_header")).dropDuplicates([*FILE])
    places = heads.select(*FILE, *[F.array_position("_header", c).cast("int").alias(f"_at_{c}") for c in columns])
    for c in columns:
        places = places.where(F.col(f"_at_{c}") > 0)
    rows = lines.where("line_no > 1").select(*FILE, "fetched_at", csv_fields(F.col("text")).alias("_fields"))
    return rows.join(places, [*FILE]).select(
        *[F.get("_fields", F.col(f"_at_{c}") - 1).alias(c) for c in columns], "fetched_at")


def retail_price_rows(lines: DataFrame) -> DataFrame:
    """Prices by geography, product and month; rows without month, product or price drop, as do repeats."""
    table = csv_table(lines, ("REF_DATE", "GEO", "Products", "UOM", "VALUE"))
    rows = table.select(
        F.col("GEO").alias("geo"), F.col("Products").alias("item"), F.col("UOM").alias("unit"),
        month_token_to_date("REF_DATE").alias("date"), to_number("VALUE", strip_commas=True).alias("price"),
        series_key("GEO", "Products").alias("series_id"), "fetched_at")
    return rows.where("date is not null and price is not null and item != ''").distinct()


def chained_index(prices: DataFrame) -> DataFrame:
    """Monthly price index per ``geo`` over the items that also had a price the month before.

    The index starts at 100, and again after a month in which no item matches.
    """
    newest = dedup.keep_top(prices.where("price > 0").select("geo", "item", "date", "fetched_at", "price"),
                            ["geo", "item", "date"], [dedup.desc("fetched_at"), dedup.desc("price")])
    by_month = Window.partitionBy("geo", "item").orderBy("date")
    follows = F.lag("date").over(by_month) == F.add_months("date", -1)
    growth = newest.withColumn("growth", F.when(follows, F.ln(F.col("price") / F.lag("price").over(by_month))))
    monthly = growth.groupBy("geo", "date").agg(
        F.count(F.lit(1)).alias("items"), F.count("growth").alias("matched_items"), F.avg("growth").alias("growth"))
    start = F.sum(F.when(F.col("growth").isNull(), 1).otherwise(0)).over(Window.partitionBy("geo").orderBy("date"))
    since_start = F.sum("growth").over(Window.partitionBy("geo", "chain").orderBy("date"))
    return monthly.withColumn("chain", start).select(
        "geo", "date", "items", "matched_items", F.exp("growth").alias("link"),
        (100 * F.exp(F.coalesce(since_start, F.lit(0.0)))).alias("index_value"))


def statcan_prices_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date = AS_OF.date(),
                          backfill: bool = False) -> DataFrame:
    """Retail price tables to a batch of statcan_retail_prices within the recent window."""
    rows = retail_price_rows(read_table(spark, data_dir, "landed_csv_lines"))
    return feeds.land_table(spark, "statcan_retail_prices", incremental_window(rows, as_of, backfill, table="statcan_retail_prices"))


def retail_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retail price index per geography from the whole history of landed tables."""
    return chained_index(statcan_prices_ingest(spark, data_dir, backfill=True))
