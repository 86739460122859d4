"""Price and trade files that arrive as plain lines, several layouts side by side.

A file's first line names its columns, in any case and order.  Each row is
read by those names, so files of one feed may differ in their columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parsing import safe_make_date, to_int, to_number
from larder.functions.text import slugify
from larder.operators import dedup, records
from larder.plans import feeds
from larder.plans.retail_tables import csv_fields
from larder.plans.series_store import new_store, read_table
from larder.sources import landed

PRICE_FEEDS, TRADE_FEEDS = ("ers_fruit_nut_prices", "ers_veg_prices"), ("ers_fruit_nut_trade", "ers_veg_trade")


def column_name(header: Column) -> Column:
    """A header in lower case, spaces as ``_`` and ``/`` as ``_per_``."""
    return F.replace(F.replace(F.lower(F.trim(header)), F.lit(" "), F.lit("_")), F.lit("/"), F.lit("_per_"))


def csv_records(lines: DataFrame) -> DataFrame:
    """(file, feed, label, fetched_at, line_no, names, fields) of every line below a file's header."""
    once = lines.dropDuplicates(["file", "line_no"])
    heads = once.where("line_no = 1").select("file", F.transform(csv_fields(F.regexp_replace("text", "^\ufeff", "")), column_name).alias("names"))
    rows = once.where("line_no > 1 and trim(text) != ''").select("file", "feed", "label", "fetched_at", "line_no", csv_fields(F.col("text")).alias("fields"))
    return rows.join(heads, "file")


def named(name: str) -> Column:
    """The field under a header; null where the file has no such column or the line is short."""
    return F.get("fields", (F.array_position("names", name) - 1).cast("int"))


def tidy_price_rows(files: DataFrame) -> DataFrame:
    """One price per line, from files with a series identifier, a year and a month number."""
    return files.where(F.array_contains("names", "seriesid")).select(
        "file", "line_no", F.nullif(F.trim(named("seriesid")), F.lit("")).alias("series_id"), named("seriesname").alias("commodity"),
        named("seriestype").alias("series_type"), safe_make_date(to_int(named("year")), to_int(named("monthnumber"))).alias("date"),
        to_number(named("value"), strip_commas=True).alias("value"), F.col("feed").alias("source"), "fetched_at")


def wide_price_rows(files: DataFrame) -> DataFrame:
    """One price per month column, such as ``Jan 2024``, from files that start with a category.

    The category's slug identifies the series.  What stands in it behind the last spaced dash or slash is its type.
    """
    category, kind = F.trim(named("category")), r"^(.*\S)\s+[-/]\s+([^-/]+)$"
    cells = F.posexplode(F.arrays_zip("names", "fields")).alias("at", "cell")
    melted = files.where(F.array_contains("names", "category")).select("file", "line_no", category.alias("category"), "feed", "fetched_at", cells)
    date = F.try_to_date(F.initcap(F.replace(F.col("cell.names"), F.lit("_"), F.lit(" "))), "MMM yyyy")
    return melted.select(
        "file", "line_no", F.nullif(slugify(F.col("category")), F.lit("")).alias("series_id"), F.col("category").alias("commodity"),
        F.nullif(F.regexp_extract("category", kind, 2), F.lit("")).alias("series_type"), date.alias("date"),
        to_number(F.col("cell.fields"), strip_commas=True).alias("value"), F.col("feed").alias("source"), "fetched_at")


def first_prices(rows: DataFrame) -> DataFrame:
    """Rows with a series, a month and a value; of a file's repeats of a month the first line counts."""
    whole = rows.dropna(subset=["series_id", "date", "value"])
    return dedup.keep_first(whole, ["file", "series_id", "date"], ["line_no"]).drop("file", "line_no")


def topic_price_rows(lines: DataFrame, catalog: DataFrame, table: str = "bls_avg_prices") -> DataFrame:
    """Monthly prices of padded tab-separated files, each series from the file of its own topic only.

    ``catalog`` gives the topic, name and unit of each series.  A series in
    another topic's file is dropped, and of repeats in a file the first line counts.
    """
    fields = F.split("text", "\t")
    cells = [F.trim(F.get(fields, F.lit(i))).alias(c) for i, c in enumerate(("series_id", "year", "period", "value"))]
    rows = lines.where("line_no > 1").dropDuplicates(["file", "line_no"]).select("file", "line_no", "fetched_at", F.col("label").alias("topic"), *cells)
    month = to_int(F.regexp_extract("period", r"^M(\d{2})$", 1))
    known = catalog.where(F.col("table_name") == table).select("series_id", "topic", F.col("name").alias("item"), "unit")
    priced = rows.join(known, ["series_id", "topic"]).select(
        "file", "line_no", "series_id", "item", "unit", safe_make_date(to_int(F.col("year")), month).alias("date"),
        to_number("value", strip_commas=True).alias("value"), "fetched_at")
    return first_prices(priced).select("series_id", "item", "unit", "date", F.col("value").alias("price"), "fetched_at")


def trade_file_rows(files: DataFrame) -> DataFrame:
    """Trade rows with every column that any file has, a month date and their feed as ``source``; exact repeats drop."""
    names = [r["name"] for r in files.select(F.explode("names").alias("name")).distinct().orderBy("name").collect() if r["name"]]
    numbers = {"amount", "price_per_unit"}
    rows = files.select(*[(to_number(named(n), strip_commas=True) if n in numbers else named(n)).alias(n) for n in names],
                        "fetched_at", F.col("feed").alias("_feed"))
    return records.trade_rows(rows, "").withColumn("source", F.col("_feed")).drop("_feed")


def _lines(spark: SparkSession, data_dir: str, *feeds_: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_file_lines").where(F.col("feed").isin(*feeds_))


def bls_avg_flatfile_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average prices of topic files, appended and validated; rows of API pages only if the files yield none."""
    catalog = read_table(spark, data_dir, "series_catalog")
    files = topic_price_rows(_lines(spark, data_dir, "bls_avg_prices"), catalog)
    api = landed.bls_avg_rows(read_table(spark, data_dir, "landed_pages"), catalog)
    return feeds.land_table(spark, "bls_avg_prices", feeds.bls_avg_preferred(files, api), sort_by=("series_id", "date"))


def crop_price_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fruit, nut and vegetable prices of tidy and of wide files to their two tables."""
    files = csv_records(_lines(spark, data_dir, *PRICE_FEEDS))
    rows = first_prices(tidy_price_rows(files).unionByName(wide_price_rows(files)))
    return feeds.ingest_split(new_store(spark, "crop-prices"), rows, "source", PRICE_FEEDS)


def ers_prices_wide_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fruit, nut and vegetable prices of the wide files alone."""
    rows = first_prices(wide_price_rows(csv_records(_lines(spark, data_dir, *PRICE_FEEDS))))
    return feeds.ingest_split(new_store(spark, "crop-sheets"), rows, "source", PRICE_FEEDS)


def ers_trade_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fruit, nut and vegetable trade files to their two tables."""
    rows = trade_file_rows(csv_records(_lines(spark, data_dir, *TRADE_FEEDS)))
    return feeds.ingest_split(new_store(spark, "crop-trade"), rows, "source", TRADE_FEEDS)
