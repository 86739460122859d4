"""Analyses over stored prices: spells of unchanged price, what was known when, real prices."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.parsing import utc_wall_clock
from larder.plans import feeds, series_store

SERIES = ("table_name", "series_id")

# Reference SQL of the panel: every series joined with every month.
KNOWN_AT_MONTH_START_SQL = """
WITH sound AS (
  SELECT DISTINCT table_name, series_id, date, value, fetched_at FROM observations
  WHERE date IS NOT NULL AND fetched_at IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
months AS (SELECT unnest(generate_series(DATE '2024-02-01', DATE '2027-01-01', INTERVAL 1 MONTH))::DATE AS as_of),
known AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, series_id, as_of
                               ORDER BY date DESC, fetched_at DESC, value DESC) AS place
  FROM sound JOIN months ON fetched_at::TIMESTAMP < as_of::TIMESTAMP AND date < as_of),
final AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, series_id, date
                               ORDER BY fetched_at DESC, value DESC) AS place FROM sound)
SELECT k.table_name, k.series_id, k.as_of, k.date, k.value, k.fetched_at,
       f.value AS final_value, f.value - k.value AS revision
FROM known k JOIN final f USING (table_name, series_id, date)
WHERE k.place = 1 AND f.place = 1
"""

# Reference SQL of prices in money of the latest month.
REAL_PRICES_SQL = f"""
WITH labelled AS (
  SELECT o.table_name, o.series_id, o.date, o.value, c.name, c.topic
  FROM ({series_store.NEWEST_VERSION_SQL}) o JOIN series_catalog c USING (table_name, series_id)
  WHERE o.date IS NOT NULL AND o.value > 0 AND NOT isnan(o.value)),
deflator AS (SELECT topic, date, median(value) AS cpi FROM labelled WHERE table_name = 'bls_cpi' GROUP BY ALL),
base AS (SELECT topic, arg_max(cpi, date) AS base FROM deflator WHERE date < DATE '2027-01-01' GROUP BY topic)
SELECT series_id, name, topic, date, value AS price, cpi, value * base / cpi AS real_price
FROM labelled JOIN deflator USING (topic, date) JOIN base USING (topic)
WHERE table_name = 'bls_avg_prices'
"""


def price_spells(prices: DataFrame) -> DataFrame:
    """Periods of unchanged price per ``upc`` and ``store_id``, each with the price before.

    ``prices`` holds one price per upc, store_id and fetched_at.  A price that
    returns after another one starts a new spell; a time without fetches ends none.
    """
    item = ["upc", "store_id"]
    by_fetch = Window.partitionBy(*item).orderBy("fetched_at")
    before = F.lag("price").over(by_fetch)
    numbered = prices.withColumn("changed", F.when(before == F.col("price"), 0).otherwise(1)).withColumn(
        "spell", F.sum("changed").over(by_fetch))
    spells = numbered.groupBy(*item, "spell").agg(
        F.min("fetched_at").alias("valid_from"), F.max("fetched_at").alias("last_seen"),
        F.max("price").alias("price"), F.count(F.lit(1)).alias("fetches"))
    by_spell = Window.partitionBy(*item).orderBy("spell")
    linked = spells.withColumn("valid_to", F.lead("valid_from").over(by_spell)).withColumn(
        "previous_price", F.lag("price").over(by_spell))
    change = (F.col("price") - F.col("previous_price")) / F.col("previous_price") * 100
    return linked.select(*item, "valid_from", "valid_to", "last_seen", "price", "fetches", "previous_price",
                         F.when(F.col("previous_price") != 0, change).alias("change_pct"))


def known_by_month(obs: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Latest period of every series as it was known at each month's start, beside its final value.

    A row becomes known at the first month's start after its fetch and its
    period.  Rows are reduced to the best one per series and such month before
    anything is shuffled; the best so far then holds until a better one comes.
    """
    sound = obs.where(F.col("date").isNotNull() & F.col("fetched_at").isNotNull()
                      & F.col("value").isNotNull() & ~F.isnan("value"))
    latest = F.greatest(F.to_date(utc_wall_clock("fetched_at")), F.col("date"))
    since = F.greatest(F.add_months(F.trunc(latest, "month"), 1), F.lit(first))
    news = (sound.withColumn("since", since).where(F.col("since") <= F.lit(last)).groupBy(*SERIES, "since")
            .agg(F.max(F.struct("date", "fetched_at", "value")).alias("best")))
    by_month = Window.partitionBy(*SERIES).orderBy("since")
    held = news.withColumn("best", F.max("best").over(by_month)).withColumn(
        "until", F.coalesce(F.add_months(F.lead("since").over(by_month), -1), F.lit(last)))
    panel = held.select(*SERIES, F.explode(F.expr("sequence(since, until, interval 1 month)")).alias("as_of"), "best.*")
    final = sound.groupBy(*SERIES, "date").agg(F.max(F.struct("fetched_at", "value")).alias("final"))
    return panel.join(final, [*SERIES, "date"]).select(
        *SERIES, "as_of", "date", "value", "fetched_at", F.col("final.value").alias("final_value"),
        (F.col("final.value") - F.col("value")).alias("revision"))


def deflated_prices(labelled: DataFrame, as_of: _dt.date) -> DataFrame:
    """Average prices in money of the latest month before ``as_of``, by the consumer index of their topic.

    ``labelled`` holds observations with their catalog name and topic.  The
    index of a topic and month is the median over its series.
    """
    sound = labelled.where(F.col("date").isNotNull() & (F.col("value") > 0) & ~F.isnan("value"))
    deflator = sound.where("table_name = 'bls_cpi'").groupBy("topic", "date").agg(F.median("value").alias("cpi"))
    base = deflator.where(F.col("date") < F.lit(as_of)).groupBy("topic").agg(F.max_by("cpi", "date").alias("base"))
    prices = sound.where("table_name = 'bls_avg_prices'").withColumnRenamed("value", "price")
    return prices.join(deflator, ["topic", "date"]).join(base, "topic").select(
        "series_id", "name", "topic", "date", "price", "cpi", (F.col("price") * F.col("base") / F.col("cpi")).alias("real_price"))


def store_price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price history of each product in each store as periods of unchanged price."""
    return price_spells(feeds.dedup_snapshot_history(spark, data_dir))


def point_in_time_panel(spark: SparkSession, data_dir: str, first: _dt.date = _dt.date(2024, 2, 1),
                        last: _dt.date = series_store.AS_OF.date()) -> DataFrame:
    """What was known of every series at each month's start, so that analyses use no later restatement."""
    return known_by_month(series_store.observations(spark, data_dir), first, last)


def real_average_prices(spark: SparkSession, data_dir: str, as_of: _dt.date = series_store.AS_OF.date()) -> DataFrame:
    """Average retail prices in money of the latest month."""
    return deflated_prices(series_store.attach_catalog(spark, data_dir), as_of)
