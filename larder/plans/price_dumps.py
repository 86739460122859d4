"""Full dumps of a crowd-sourced price collection, applied as changes.

Each dump holds every price again.  Compared with the dump before, few rows
differ, so only new and corrected prices are appended to the raw table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans import feeds
from larder.plans.series_store import new_store, read_table
from larder.session import scratch_path
from larder.sources.store import Store

TABLE = "openfoodfacts_prices"
DUMP = ("dump", "dumped_at")


def complete_prices(dumps: DataFrame) -> DataFrame:
    """Rows with a price, a currency and a real ISO date, one for each price of a dump."""
    real = F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$") & F.col("date").try_cast("date").isNotNull()
    return dumps.where(F.col("id").isNotNull() & F.col("price").isNotNull() & F.col("currency").isNotNull() & real).dropDuplicates(["dump", "id"])


def dump_changes(dumps: DataFrame) -> DataFrame:
    """(dump, dumped_at, id, change, now, before) wherever a dump differs from the one just before it.

    ``change`` is new, changed or removed; ``now`` and ``before`` are structs
    of all other columns.  Everything in the first dump is new.  A price that misses a
    dump is removed there and new when it returns.
    """
    in_order = dumps.select(*DUMP).distinct().withColumn("no", F.row_number().over(Window.orderBy("dumped_at", "dump"))).cache()
    last = in_order.agg(F.max("no")).first()[0]
    content = F.struct(*[c for c in dumps.columns if c not in (*DUMP, "id")])
    rows = complete_prices(dumps).join(in_order.select("dump", "no"), "dump").select("id", "no", content.alias("now"))
    of_price = Window.partitionBy("id").orderBy("no")
    seen = rows.withColumns({"last_no": F.lag("no").over(of_price), "before": F.lag("now").over(of_price), "next_no": F.lead("no").over(of_price)})
    adjacent = F.coalesce(F.col("last_no") == F.col("no") - 1, F.lit(False))

    def event(no: Column, change: str, now: Column, before: Column) -> Column:
        return F.struct(no.alias("no"), F.lit(change).alias("change"), now.alias("now"), before.alias("before"))

    here, nothing = F.col("no"), F.when(F.lit(False), F.col("now"))
    arrived = F.when(~adjacent, event(here, "new", F.col("now"), nothing)).when(
        ~F.col("now").eqNullSafe(F.col("before")), event(here, "changed", F.col("now"), F.col("before")))
    left = F.when((here < F.lit(last)) & ~F.coalesce(F.col("next_no") == here + 1, F.lit(False)), event(here + 1, "removed", nothing, F.col("now")))
    events = seen.select("id", F.explode(F.array(arrived, left)).alias("e")).where("e is not null").select("id", "e.*")
    return events.join(in_order, "no").select(*DUMP, "id", "change", "now", "before")


def apply_dumps(store: Store, dumps: DataFrame, table: str = TABLE) -> DataFrame:
    """Append the changes of every dump as a batch of ``table`` and make the last dump its current snapshot.

    Returns one row per change: dump, id, change, price, previous_price, country_code, latitude, longitude.
    """
    spark, path = store.spark, scratch_path(store.spark, "dump-changes")
    dump_changes(dumps).write.parquet(path)
    changes = spark.read.parquet(path)
    arrived = changes.where("change != 'removed'").select("id", "now.*", F.col("dumped_at").alias("fetched_at"), F.lit(table).alias("table_name"), F.col("dump").alias("batch_id"))
    store.write_batches(arrived.withColumn("date", F.col("date").cast("date")), sort_by=("date",))
    for batch in store.batch_ids(table):
        feeds.report_checks(table, batch, feeds.validate_batch(store, table, batch))
    newest = dumps.agg(F.max(F.struct("dumped_at", "dump"))["dump"]).first()[0]
    current = complete_prices(dumps.where(F.col("dump") == newest))
    store.write_curated(current.withColumnsRenamed({"dumped_at": "fetched_at", "dump": "batch_id"}).withColumn("date", F.col("date").cast("date")), table)

    known = F.coalesce("now", "before")
    return changes.select("dump", "id", "change", F.col("now.price").alias("price"), F.col("before.price").alias("previous_price"),
                          known["location_osm_address_country_code"].alias("country_code"),
                          known["location_osm_lat"].alias("latitude"), known["location_osm_lon"].alias("longitude"))


def open_prices_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, changed and withdrawn prices of each dump."""
    return apply_dumps(new_store(spark, "open-prices"), read_table(spark, data_dir, "price_dump_rows"))
