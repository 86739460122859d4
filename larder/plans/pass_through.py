"""How producer prices of crops reach consumers: with what delay, and how much of a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.plans.landed_files import csv_records, tidy_price_rows
from larder.plans.series_store import read_table

#: Columns by which a file of monthly price indices is known, in lower case.
INDEX_COLUMNS = ("seriestype", "seriesid", "seriesname", "year", "monthnumber", "value")
PRODUCER, CONSUMER = "Producer Price Index", "Consumer Price Index"


def newest_index_rows(lines: DataFrame) -> DataFrame:
    """(series_id, date, series_type, name, value) of all index files; the file fetched last counts, and its first line."""
    files = csv_records(lines).where(F.forall(F.array(*map(F.lit, INDEX_COLUMNS)), lambda c: F.array_contains("names", c)))
    rows = tidy_price_rows(files).where("series_id is not null and date is not null and value > 0 and not isnan(value)")
    best = F.max(F.struct("fetched_at", "file", (-F.col("line_no")).alias("line"), "series_type", F.col("commodity").alias("name"), "value"))
    return rows.groupBy("series_id", "date").agg(best.alias("best")).select("series_id", "date", "best.series_type", "best.name", "best.value")


def monthly_changes(rows: DataFrame) -> DataFrame:
    """Relative change of every value to that of the calendar month before; months without one drop."""
    by_date = Window.partitionBy("series_id").orderBy("date")
    before = F.when(F.lag("date").over(by_date) == F.add_months("date", -1), F.lag("value").over(by_date))
    return rows.withColumn("change", F.col("value") / before - 1).where("change is not null").drop("value")


def pass_through(changes: DataFrame, lags: int = 12, least_months: int = 24) -> DataFrame:
    """The delay at which consumer changes follow producer changes of the same name best, one row per pair of series.

    Every producer change is set beside the consumer changes of its own month
    and of the ``lags`` months after it.  A lag counts with ``least_months``
    common months in which both series vary; of equal correlations the
    shortest lag wins.  ``pass_through`` is the share of a producer change
    that consumers see, by least squares.
    """
    side = {kind: changes.where(F.col("series_type") == kind) for kind in (PRODUCER, CONSUMER)}
    after = side[PRODUCER].select(
        F.col("series_id").alias("producer_series"), "name", F.col("change").alias("x"), "date", F.explode(F.sequence(F.lit(0), F.lit(lags))).alias("lag"))
    later = side[CONSUMER].select(F.col("series_id").alias("consumer_series"), "name", F.col("change").alias("y"), "date")
    each = after.withColumn("date", F.add_months("date", F.col("lag"))).join(later, ["name", "date"])
    measured = each.groupBy("producer_series", "consumer_series", "name", "lag").agg(
        F.count("*").alias("months"), F.covar_pop("x", "y").alias("both"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    varied = measured.where((F.col("months") >= least_months) & (F.col("vx") > 0) & (F.col("vy") > 0))
    fit = F.struct((F.col("both") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"), (-F.col("lag")).alias("sooner"),
                   "lag", "months", (F.col("both") / F.col("vx")).alias("pass_through"))
    best = varied.groupBy("producer_series", "consumer_series", "name").agg(F.max(fit).alias("best"))
    return best.select("producer_series", "consumer_series", "name", "best.lag", "best.months", "best.correlation", "best.pass_through")


def producer_price_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast and how far producer prices of each crop reach consumers, from the landed index files."""
    return pass_through(monthly_changes(newest_index_rows(read_table(spark, data_dir, "landed_file_lines"))))
