"""Profiles of batches that can be merged later without their rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of a stored profile, next to the batch's row count.
PROFILE = "min_date date, max_date date, series_sketch binary, key_sketch binary"
#: Sketches have 2^14 registers, which gives estimates a standard deviation below 1 percent.
REGISTERS_LOG2 = 14


def profile_columns(columns: Collection[str], series: str = "series_id", date: str = "date") -> list[Column]:
    """Aggregates that make up a batch's profile; nulls for tables without series or dates."""
    if not {series, date} <= set(columns):
        return [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in PROFILE.split(", "))]
    day = F.col(date).cast("date")
    key = F.when(day.isNotNull() & F.col(series).isNotNull(), F.concat_ws("\x1f", series, day))
    return [F.min(day).alias("min_date"), F.max(day).alias("max_date"),
            F.hll_sketch_agg(F.col(series).cast("string"), REGISTERS_LOG2).alias("series_sketch"), F.hll_sketch_agg(key, REGISTERS_LOG2).alias("key_sketch")]


def profile_batches(rows: DataFrame) -> DataFrame:
    """One profile per table and batch; a few kilobytes each, whatever the number of rows."""
    return rows.groupBy("table_name", "batch_id").agg(F.count(F.lit(1)).alias("rows"), *profile_columns(rows.columns))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """Per table: exact rows and periods, estimated numbers of distinct series and of series and dates."""
    return profiles.groupBy("table_name").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("series_sketch")).alias("approx_series"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("approx_keys"), F.min("min_date").alias("min_date"), F.max("max_date").alias("max_date"))
