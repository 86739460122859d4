"""Watching prices: values that don't fit their series, blended indices, market crises and weekly baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.parsing import utc_wall_clock
from larder.operators import dedup
from larder.operators.joins import attach_catalog
from larder.plans import feeds, series_store

#: Consumer price indices of several providers, one table each.
INDEX_TABLES = ("bls_cpi", "fred_cpi", "eurostat_hicp", "oecd_cpi")
MARKET_SERIES = ("country", "market", "cpcv2", "price_type", "unit", "currency")

# Reference SQL: curated values with the median of their neighbours.
_EXPECTED_SQL = f"""
SELECT table_name, series_id, date, value, median(value) OVER (
    PARTITION BY table_name, series_id ORDER BY date
    ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING EXCLUDE CURRENT ROW) AS expected
FROM ({series_store.NEWEST_VERSION_SQL}) newest
WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
"""

# Reference SQL of the values that don't fit their series.
SUSPECT_VALUES_SQL = f"""
WITH suspect AS (
  SELECT *, value / expected AS ratio FROM ({_EXPECTED_SQL}) e
  WHERE expected > 0 AND NOT (value / expected BETWEEN 1 / 3.0::DOUBLE AND 3)),
plausible AS (
  SELECT s.table_name, s.series_id, s.date, o.value, row_number() OVER (
    PARTITION BY s.table_name, s.series_id, s.date
    ORDER BY o.fetched_at DESC NULLS FIRST, o.batch_id DESC, o.value DESC) AS place
  FROM suspect s JOIN observations o USING (table_name, series_id, date)
  WHERE o.value / s.expected BETWEEN 1 / 3.0::DOUBLE AND 3)
SELECT s.table_name, s.series_id, s.date, s.value, s.expected, s.ratio, p.value AS replacement
FROM suspect s LEFT JOIN plausible p ON p.place = 1 AND (p.table_name, p.series_id, p.date) = (s.table_name, s.series_id, s.date)
"""

# Reference SQL of the blended index: changes by self-join, then a running product.
BLENDED_INDEX_SQL = f"""
WITH sound AS (
  SELECT e.table_name, e.series_id, e.date, e.value, c.topic
  FROM ({_EXPECTED_SQL}) e JOIN series_catalog c USING (table_name, series_id)
  WHERE e.table_name IN {INDEX_TABLES} AND day(e.date) = 1 AND e.value > 0
    AND NOT coalesce(expected > 0 AND NOT (e.value / expected BETWEEN 1 / 3.0::DOUBLE AND 3), false)),
provider AS (
  SELECT a.topic, a.date, a.table_name, median(a.value / b.value) AS change
  FROM sound a LEFT JOIN sound b
    ON (a.table_name, a.series_id) = (b.table_name, b.series_id) AND b.date = a.date - INTERVAL 1 MONTH
  GROUP BY ALL),
linked AS (
  SELECT topic, date, count(change) AS providers, exp(avg(ln(change))) AS link, max(change) - min(change) AS spread
  FROM provider GROUP BY ALL)
SELECT *, 100 * exp(sum(coalesce(ln(link), 0)) OVER (PARTITION BY topic ORDER BY date)) AS index_value FROM linked
"""

# Reference SQL of market prices against their season, with the months above it counted one by one.
SEASONAL_DEVIATION_SQL = f"""
WITH RECURSIVE monthly AS (
  SELECT {", ".join(MARKET_SERIES)}, date_trunc('month', period_date)::DATE AS month, avg(value) AS price
  FROM ({feeds.MARKET_PRICES_SQL}) m WHERE value > 0 AND NOT isnan(value) GROUP BY ALL),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY {", ".join(MARKET_SERIES)}) AS series FROM monthly),
seasonal AS (
  SELECT n.*, (SELECT avg(o.price) FROM numbered o WHERE o.series = n.series AND month(o.month) = month(n.month)
               AND year(o.month) BETWEEN year(n.month) - 5 AND year(n.month) - 1) AS average,
         (SELECT count(*) FROM numbered o WHERE o.series = n.series AND month(o.month) = month(n.month)
          AND year(o.month) BETWEEN year(n.month) - 5 AND year(n.month) - 1) AS years
  FROM numbered n),
runs AS (
  SELECT series, month, 1 AS length FROM seasonal WHERE price > average
  UNION ALL
  SELECT r.series, s.month, r.length + 1 FROM runs r JOIN seasonal s
    ON s.series = r.series AND s.month = r.month + INTERVAL 1 MONTH AND s.price > s.average)
SELECT {", ".join(MARKET_SERIES)}, s.month, price, average, years, (price - average) / average * 100 AS deviation_pct,
       coalesce((SELECT max(length) FROM runs r WHERE r.series = s.series AND r.month = s.month), 0) AS months_above
FROM seasonal s
"""

# Reference SQL of weekly baskets: every week looks at all fetches before its end.
WEEKLY_BASKET_SQL = f"""
WITH found AS (
  SELECT p.store_id, p.upc, p.price, p.fetched_at, p.page_id, s.match_term AS term,
         date_trunc('week', p.fetched_at::TIMESTAMP)::DATE AS seen
  FROM ({feeds.STORE_PRODUCT_ROWS_SQL}) p JOIN store_product_pages s USING (page_id) WHERE p.price > 0),
weeks AS (
  SELECT store_id, unnest(generate_series(min(seen), (SELECT max(seen) FROM found), INTERVAL 7 DAY))::DATE AS week
  FROM found GROUP BY store_id),
known AS (
  SELECT w.store_id, w.week, f.upc, f.price,
         row_number() OVER (PARTITION BY w.store_id, w.week, f.upc ORDER BY f.fetched_at DESC, f.page_id DESC) AS place
  FROM weeks w JOIN found f ON f.store_id = w.store_id AND f.seen <= w.week),
terms AS (
  SELECT k.store_id, k.week, f.term, min(k.price) AS price FROM known k JOIN found f
    ON f.store_id = k.store_id AND f.upc = k.upc AND f.seen <= k.week WHERE k.place = 1 GROUP BY ALL),
baskets AS (
  SELECT store_id, week, count(*) AS terms, sum(price) AS basket_cost,
         count(*) = (SELECT count(DISTINCT term) FROM found) AS complete FROM terms GROUP BY ALL)
SELECT *, CASE WHEN complete THEN rank() OVER (PARTITION BY week, complete ORDER BY round(basket_cost, 2)) END AS price_rank FROM baskets
"""


def expected_values(curated: DataFrame, around: int = 6) -> DataFrame:
    """Dated values with ``expected``, the median of up to ``around`` values on each side, and their ratio to it."""
    by_date = Window.partitionBy("table_name", "series_id").orderBy("date")
    sides = [F.collect_list("value").over(by_date.rowsBetween(*rows)) for rows in ((-around, -1), (1, around))]
    n = F.size("near")
    middle = (F.try_element_at("near", F.floor((n + 1) / 2).cast("int")) + F.try_element_at("near", F.floor(n / 2).cast("int") + 1)) / 2
    return (curated.where(F.col("date").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
            .withColumn("near", F.array_sort(F.concat(*sides)))
            .withColumn("expected", F.when(n > 0, middle)).drop("near")
            .withColumn("ratio", F.when(F.col("expected") != 0, F.col("value") / F.col("expected"))))


def plausible(ratio: Column, factor: float) -> Column:
    return ratio.between(1 / factor, factor)


def is_suspect(factor: float) -> Column:
    return F.coalesce((F.col("expected") > 0) & ~plausible(F.col("ratio"), factor), F.lit(False))


def suspects(raw: DataFrame, factor: float = 3.0) -> DataFrame:
    """Newest values that are ``factor`` times off their neighbours, with the last plausible report of the same period."""
    key = list(series_store.SERIES_KEY)
    found = expected_values(series_store.compact_rows(raw)).where(is_suspect(factor)).select(
        *key, F.col("value").alias("suspect"), "expected", "ratio")
    reports = raw.select(*key, "value", "fetched_at", "batch_id").join(found, key)
    reports = reports.withColumn("fits", F.coalesce(plausible(F.col("value") / F.col("expected"), factor), F.lit(False)))
    best = dedup.keep_top(reports, key, [dedup.desc("fits"), *dedup.newest_first(reports.columns, key)])
    return best.select(*key, F.col("suspect").alias("value"), "expected", "ratio", F.when(F.col("fits"), F.col("value")).alias("replacement"))


def blended_index(labelled: DataFrame) -> DataFrame:
    """Chained monthly index per topic: the geometric mean of the providers' median changes.

    ``labelled`` holds sound positive values on the first of a month, with their topic.
    """
    by_date = Window.partitionBy("table_name", "series_id").orderBy("date")
    before = F.when(F.lag("date").over(by_date) == F.add_months("date", -1), F.lag("value").over(by_date))
    changes = labelled.withColumn("change", F.col("value") / before)
    providers = changes.groupBy("topic", "date", "table_name").agg(F.median("change").alias("change"))
    links = providers.groupBy("topic", "date").agg(
        F.count("change").alias("providers"), F.exp(F.avg(F.ln("change"))).alias("link"), (F.max("change") - F.min("change")).alias("spread"))
    so_far = F.sum(F.coalesce(F.ln("link"), F.lit(0.0))).over(Window.partitionBy("topic").orderBy("date"))
    return links.withColumn("index_value", 100 * F.exp(so_far))


def seasonal_deviation(prices: DataFrame, years: int = 5) -> DataFrame:
    """Monthly price of every market series against the same month of the ``years`` before.

    ``prices`` holds ``period_date``, ``value`` and the columns of a market
    series.  ``months_above`` counts the months in a row above that average.
    """
    monthly = (prices.where((F.col("value") > 0) & ~F.isnan("value") & F.col("period_date").isNotNull())
               .groupBy(*MARKET_SERIES, F.trunc("period_date", "month").alias("month")).agg(F.avg("value").alias("price")))
    earlier = Window.partitionBy(*MARKET_SERIES, F.month("month")).orderBy(F.year("month")).rangeBetween(-years, -1)
    compared = monthly.select("*", F.avg("price").over(earlier).alias("average"), F.count("price").over(earlier).alias("years"))
    above = F.coalesce(F.col("price") > F.col("average"), F.lit(False))
    number = F.year("month") * 12 + F.month("month")
    # Months in a row share the difference between their number and their place.
    place = F.row_number().over(Window.partitionBy(*MARKET_SERIES, "above").orderBy("month"))
    runs = compared.withColumn("above", above).withColumn("run", number - place)
    length = F.row_number().over(Window.partitionBy(*MARKET_SERIES, "above", "run").orderBy("month")).cast("long")
    return runs.select(*MARKET_SERIES, "month", "price", "average", "years",
                       ((F.col("price") - F.col("average")) / F.col("average") * 100).alias("deviation_pct"),
                       F.when(F.col("above"), length).otherwise(F.lit(0)).cast("long").alias("months_above"))


def basket_costs(found: DataFrame) -> DataFrame:
    """Cost per store and week of one product for every search term, the cheapest known there.

    ``found`` holds positive prices with store_id, upc, term, fetched_at and
    page_id.  A product keeps its last price until it is fetched again.  It is
    reduced to one price a week before its weeks are filled.
    """
    found = found.withColumn("seen", F.to_date(F.date_trunc("week", utc_wall_clock("fetched_at"))))
    last, terms = found.agg(F.max("seen"), F.count_distinct("term")).first()
    item = ["store_id", "upc"]
    weekly = found.groupBy(*item, "seen").agg(F.max(F.struct("fetched_at", "page_id", "price")).alias("newest"))
    following = F.lead("seen").over(Window.partitionBy(*item).orderBy("seen"))
    until = weekly.withColumn("until", F.coalesce(F.date_sub(following, 7), F.lit(last).cast("date")))
    held = until.select(*item, F.col("newest.price").alias("price"), F.explode(F.expr("sequence(seen, until, interval 7 days)")).alias("week"))
    under = found.groupBy(*item, "term").agg(F.min("seen").alias("since"))
    per_term = (held.join(under, item).where(F.col("since") <= F.col("week"))
                .groupBy("store_id", "week", "term").agg(F.min("price").alias("price")))
    baskets = per_term.groupBy("store_id", "week").agg(F.count(F.lit(1)).alias("terms"), F.sum("price").alias("basket_cost"))
    baskets = baskets.withColumn("complete", F.col("terms") == F.lit(terms))
    rank = F.rank().over(Window.partitionBy("week", "complete").orderBy(F.round("basket_cost", 2))).cast("long")
    return baskets.withColumn("price_rank", F.when(F.col("complete"), rank))


def suspect_observations(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Curated values that don't fit their series, such as wrong signs or units."""
    return suspects(series_store.observations(spark, data_dir), factor)


def blended_price_index(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """One monthly consumer price index per topic from several providers, without suspect values."""
    raw = series_store.observations(spark, data_dir).where(F.col("table_name").isin(*INDEX_TABLES))
    sound = expected_values(series_store.compact_rows(raw)).where(
        ~is_suspect(factor) & (F.col("value") > 0) & (F.dayofmonth("date") == 1))
    catalog = series_store.read_table(spark, data_dir, "series_catalog")
    return blended_index(attach_catalog(sound, catalog, ["series_id", "table_name"], ["topic"]))


def market_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food prices of every market against their five-year average for the season, to notice crises early."""
    return seasonal_deviation(feeds.fews_prices_ingest(spark, data_dir))


def weekly_basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a basket of groceries costs at each store each week, and which store is cheapest."""
    pages = series_store.read_table(spark, data_dir, "store_product_pages").select("page_id", F.col("match_term").alias("term"))
    prices = feeds.kroger_products_ingest(spark, data_dir).where((F.col("price") > 0) & ~F.isnan("price"))
    return basket_costs(prices.join(pages, "page_id"))
