"""Fields that landed records carry, to notice when a provider changes its layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.series_store import read_table

#: Where bodies keep their records; the first path that holds an array counts.
RECORD_PATHS = ("$", "$.response.data", "$.items", "$.data", "$.products", "$.observations", "$.results")


def field_usage(bodies: DataFrame) -> DataFrame:
    """One row per feed and top-level field of its records, with how often it is there and blank.

    ``bodies`` holds feed, fetched_at and body.  Bodies that are null, not
    JSON or without an array of records count for nothing.  Each record also
    yields a nameless entry, by which the feed's records are counted in the same pass.
    """
    json = F.try_parse_json("body")
    found = F.coalesce(*[F.try_variant_get(json, path, "array<variant>") for path in RECORD_PATHS])
    records = bodies.select("feed", "fetched_at", F.explode(found).alias("record")).select(
        "feed", "fetched_at", F.try_variant_get("record", "$", "map<string,variant>").alias("record"))
    fields = F.transform(F.map_entries("record"), lambda e: F.struct(
        e["key"].alias("field"),
        (e["value"].isNull() | F.is_variant_null(e["value"])
         | F.coalesce(F.try_variant_get(e["value"], "$", "string") == "", F.lit(False))).alias("blank")))
    nameless = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(False).alias("blank")))
    entries = records.where("record is not null").select(
        "feed", "fetched_at", F.explode(F.concat(nameless, fields)).alias("e")).select("feed", "fetched_at", "e.*")
    usage = entries.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("blank").alias("blanks"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    total = F.max(F.when(F.col("field").isNull(), F.col("records"))).over(Window.partitionBy("feed"))
    return usage.withColumn("feed_records", total).where("field is not null").select(
        "feed", "field", "feed_records", "records", "blanks", "first_seen", "last_seen")


def field_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of every provider's successful pages and messages."""
    columns = ["feed", "fetched_at", "body"]
    pages = read_table(spark, data_dir, "landed_pages").where("http_status = 200")
    return field_usage(pages.select(*columns).union(read_table(spark, data_dir, "landed_messages").select(*columns)))
