"""Record pages of drug, seafood and farm-price feeds: usable records to their tables, the others set aside.

Pages hold arrays of records whose fields come and go, change case, and hold
numbers as numbers or as text.  They are parsed as variants, so one reader serves every feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parsing import safe_make_date, to_int, to_number
from larder.plans import feeds
from larder.plans.series_store import new_store, read_table
from larder.session import scratch_path
from larder.sources.store import Store

SEAFOOD, FARM_PRICES, DRUGS = "noaa_seafood_landings", "usda_prices_received", "cms_drug_pricing"
#: Where a page keeps its array of records.
PLACES = ("$.items", "$.data", "$")
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def page_records(pages: DataFrame, body: str = "body") -> DataFrame:
    """The other columns of ``pages``, ``record_no`` from 1 and ``fields``, a map of texts, for every record.

    Bodies that are null, not JSON or without an array of objects have none.
    """
    page = F.try_parse_json(body)
    entries = F.coalesce(*[F.try_variant_get(page, place, "array<variant>") for place in PLACES])
    records = F.filter(F.transform(entries, lambda x: F.try_variant_get(x, "$", "map<string,string>")), lambda x: x.isNotNull())
    others = [c for c in pages.columns if c != body]
    return pages.select(*others, F.posexplode(records).alias("_at", "fields")).select(*others, (F.col("_at") + 1).alias("record_no"), "fields")


def field(name: str | Column) -> Column:
    """A record's field by its lower-case name, whatever its case there; null if it is empty."""
    held = F.filter(F.map_entries("fields"), lambda e: F.lower(e["key"]) == name)
    return F.nullif(F.get(held, F.lit(0))["value"], F.lit(""))


def number(name: str | Column) -> Column:
    return to_number(field(name), strip_commas=True)


def seafood_rows(records: DataFrame) -> DataFrame:
    """Landings of a species in a year, priced by the pound."""
    pounds, year = number("pounds"), to_int(field("year"))
    rows = records.withColumns({"name": field("ts_afs_name"), "date": safe_make_date(year, F.lit(1)), "pounds": pounds, "dollars": number("dollars")})
    rows = rows.withColumn("value", F.when(F.col("pounds") > 0, F.col("dollars") / F.col("pounds")))
    return rows.withColumn("rejected", F.expr("name is null or date is null")).withColumns({
        "species": F.col("name"), "state": field("state_name"), "landing_year": F.year("date"), "price_per_lb": F.col("value")})


def farm_price_rows(records: DataFrame) -> DataFrame:
    """Prices that farms received in a month; without a usable month, January stands for the year."""
    code = to_int(field("begin_code"))
    named = F.nullif(F.array_position(F.array(*map(F.lit, MONTHS)), F.upper(field("reference_period_desc"))), F.lit(0))
    month = F.coalesce(F.when(code.between(1, 12), code), named, F.lit(1))
    rows = records.withColumns({"name": field("commodity_desc"), "value": number("value"), "date": safe_make_date(to_int(field("year")), month)})
    return rows.withColumn("rejected", F.expr("name is null or date is null or value is null")).withColumns({
        "commodity": F.col("name"), "description": field("short_desc"), "unit": field("unit_desc")})


def drug_rows(records: DataFrame) -> DataFrame:
    """Spending on a drug, one row for each year that the record has a total for."""
    years = F.transform(F.map_keys("fields"), lambda k: F.regexp_extract(F.lower(k), r"^tot_spndng_(\d{4})$", 1))
    rows = records.withColumn("_year", F.explode(F.array_distinct(F.filter(years, lambda y: y != ""))))
    rows = rows.withColumns({
        "name": F.coalesce(field("brnd_name"), field("gnrc_name")), "date": safe_make_date(F.col("_year"), F.lit(1)),
        "value": number(F.concat(F.lit("tot_spndng_"), "_year")),
        "avg_spend_per_dosage_unit": number(F.concat(F.lit("avg_spnd_per_dsg_unt_wghtd_"), "_year"))})
    return rows.withColumn("rejected", F.expr("name is null or date is null or (value is null and avg_spend_per_dosage_unit is null)")).withColumns({
        "drug_name": F.col("name"), "brand_name": field("brnd_name"), "generic_name": field("gnrc_name"),
        "manufacturer": field("mftr_name"), "spending_year": F.year("date")}).drop("_year")


READERS = {SEAFOOD: seafood_rows, FARM_PRICES: farm_price_rows, DRUGS: drug_rows}
COMMON = ["table_name", "message_id", "record_no", "date", "name", "value", "rejected", "fetched_at"]


def land_records(store: Store, pages: DataFrame) -> DataFrame:
    """Append usable records to the raw table of each feed and the others to the store's quarantine.

    ``pages`` has message_id, feed, fetched_at and body.  Returns one row per
    record (for drugs, per record and year): table_name, message_id, record_no, date,
    name, value, rejected, fetched_at.  Stored rows also have the table's own columns and
    ``record``, all fields as they came.
    """
    spark, found = store.spark, None
    records = page_records(pages.withColumnRenamed("feed", "table_name"))
    for table, read in READERS.items():
        path = scratch_path(spark, table.replace("_", "-"))
        rows = read(records.where(F.col("table_name") == table)).withColumn("record", F.to_json("fields")).drop("fields", "request")
        rows.write.parquet(path)
        parsed = spark.read.parquet(path)
        feeds.ingest(store, table, parsed.where("not rejected").drop("table_name", "rejected", "name"), sort_by=("date",))
        parsed.where("rejected").select(*COMMON, "record").write.mode("append").partitionBy("table_name").parquet(f"{store.root}/quarantine")
        found = parsed.select(*COMMON) if found is None else found.unionByName(parsed.select(*COMMON))
    return found


def landed_records_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed drug, seafood and farm-price record, and whether it was usable."""
    pages = read_table(spark, data_dir, "landed_messages").where(F.col("feed").isin(*READERS))
    return land_records(new_store(spark, "records"), pages)
