"""Store-wide reports: counts, date ranges, duplication, batch profiles, manifests."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import catalog


def round_half_up_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half up to one decimal, in integer arithmetic.

    Integer arithmetic keeps exact ties (6.25 -> 6.3) independent of binary
    floating point; an empty whole gives 0.
    """
    part, whole = part.cast("long"), whole.cast("long")
    tenths = F.floor((part * 2000 + whole) / (whole * 2))
    return F.when(whole > 0, tenths / 10.0).otherwise(F.lit(0.0))


def duplication_report(raw: DataFrame, key: Sequence[str],
                       table_col: str = "table_name") -> DataFrame:
    """Dry run of compaction: raw rows, distinct keys, rows removed, share removed.

    Counting per key first lets Spark combine on the map side, so a hot key
    never reaches one task whole.  Rows order worst first.
    """
    key = [k for k in key if k != table_col]
    per_key = raw.groupBy(table_col, *key).count()
    out = (per_key.groupBy(table_col)
           .agg(F.sum("count").cast("long").alias("raw_rows"),
                F.count(F.lit(1)).cast("long").alias("curated_rows"))
           .withColumn("removed", F.col("raw_rows") - F.col("curated_rows"))
           .withColumn("pct_removed", round_half_up_pct(F.col("removed"), F.col("raw_rows")))
           .withColumn("mode", F.lit("key")))
    return out.select(table_col, "raw_rows", "curated_rows", "removed", "pct_removed",
                      "mode").orderBy(F.col("pct_removed").desc(), F.col(table_col))


def duplication_gate(report: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """One row: tables whose rounded share removed is above the threshold, and totals."""
    return (report.agg(
                F.count_if(F.col("pct_removed") > threshold_pct).cast("long")
                .alias("failing_tables"),
                F.coalesce(F.sum("removed"), F.lit(0)).cast("long").alias("total_removed"),
                F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("__raw"))
            .select("failing_tables", (F.col("failing_tables") == 0).alias("passed"),
                    "total_removed",
                    round_half_up_pct(F.col("total_removed"), F.col("__raw"))
                    .alias("total_pct")))


def batch_profile(raw: DataFrame, series_col: str = "series_id",
                  date_col: str = "date") -> DataFrame:
    """Per batch: rows, exact distinct non-null series, first and last period."""
    return (raw.groupBy("batch_id", "table_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(series_col).alias("series"),
                 F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))
            .select("batch_id", "table_name", "rows", "series", "min_date", "max_date"))


def category_column(table: Column) -> Column:
    """Category by the first matching table-name prefix."""
    out = None
    for prefix, cat in catalog.CATEGORY_PREFIXES:
        cond = table.startswith(prefix)
        out = F.when(cond, cat) if out is None else out.when(cond, cat)
    return out.otherwise(catalog.DEFAULT_CATEGORY)


def file_manifest(snapshot: DataFrame) -> DataFrame:
    """Rows and bytes per table of files read from disk (``table_name`` column needed).

    Bytes sum each distinct data file once, from the file metadata column.
    """
    per_file = (snapshot.select("table_name", F.col("_metadata.file_path").alias("f"),
                                F.col("_metadata.file_size").alias("s"))
                .groupBy("table_name", "f").agg(F.count(F.lit(1)).alias("rows"),
                                                F.max("s").alias("bytes")))
    return (per_file.groupBy("table_name")
            .agg(F.sum("rows").cast("long").alias("rows"),
                 F.sum("bytes").cast("long").alias("bytes")))


def manifest_with_total(per_table: DataFrame) -> DataFrame:
    """Add categories and a final '_total' row with summed rows and bytes."""
    tables = per_table.select("table_name", "rows", "bytes",
                              category_column(F.col("table_name")).alias("category"))
    total = per_table.agg(F.sum("rows").cast("long").alias("rows"),
                          F.sum("bytes").cast("long").alias("bytes")).select(
        F.lit("_total").alias("table_name"), "rows", "bytes",
        F.lit(None).cast("string").alias("category"))
    return tables.unionByName(total)


def snapshot_regressions(published: DataFrame | None, local_counts: DataFrame) -> DataFrame:
    """Published tables the new snapshot would shrink or drop, with percent change.

    ``local_counts`` holds ``table_name, rows``; tables it lacks count 0.
    Tables only in the local snapshot pass; no published snapshot, no rows.
    """
    if published is None:
        return local_counts.sparkSession.createDataFrame(
            [], "table_name string, published_rows long, local_rows long, pct_change double")
    pub = published.select("table_name", F.col("rows").cast("long").alias("published_rows"))
    loc = local_counts.select("table_name", F.col("rows").cast("long").alias("local_rows"))
    j = pub.join(loc, "table_name", "left").withColumn(
        "local_rows", F.coalesce("local_rows", F.lit(0).cast("long")))
    pct = F.when(F.col("published_rows") == 0, F.lit(0.0)).otherwise(
        (F.col("local_rows") - F.col("published_rows")) * 100.0 / F.col("published_rows"))
    return (j.where(F.col("local_rows") < F.col("published_rows"))
            .select("table_name", "published_rows", "local_rows", pct.alias("pct_change")))


def table_counts(spark: SparkSession, counts: DataFrame,
                 tables: Sequence[str] | None = None) -> DataFrame:
    """Every registered table with its row count (NULL without data) and type 'base'."""
    names = sorted(tables if tables is not None else catalog.CONTRACTS)
    reg = spark.createDataFrame([(t,) for t in names], "table_name string")
    return (reg.join(counts.select("table_name", F.col("rows").cast("long")), "table_name",
                     "left")
            .select("table_name", "rows", F.lit("base").alias("type")))


def date_ranges(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Earliest and latest period per table; tables without any date drop out."""
    return (df.groupBy("table_name")
            .agg(F.min(date_col).alias("min_date"), F.max(date_col).alias("max_date"))
            .where(F.col("min_date").isNotNull()))
