"""Deduplication: one row per key, chosen by an explicit ordering.

The workhorse is :func:`keep_top`.  It packs the ordering terms and the
payload into one struct and takes ``max`` per key, which Spark plans as a
partial aggregate before the shuffle and a final one after it.  A key that
holds a large share of all rows is therefore reduced on the map side and
never lands whole in one task.  Spark sorts a task's rows for the partial
aggregate, so the rows are first dealt into stretches of bounded size, however
much of a well-compressed file one task reads.  When a payload column is not orderable
(maps, variants) or an ordering term cannot be folded into a maximum, it
falls back to a top-1 window, which Spark plans with a partial
``WindowGroupLimit`` before the shuffle for the same effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.catalog import NON_PAYLOAD

# Columns that version a row, most preferred first.
RECENCY_COLUMNS = ("fetched_at", "filed", "filing_date", "filed_date", "last_refreshed")

# Neighbouring rows that are compared in one task before the shuffle on the key.
STRETCH_ROWS = 1 << 16


@dataclass(frozen=True)
class Order:
    """One ordering term: the winner has the greatest (``desc``) or least value."""

    column: str
    descending: bool = True
    nulls_first: bool = True


def desc(column: str, nulls_first: bool = True) -> Order:
    return Order(column, True, nulls_first)


def asc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, False, nulls_first)


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def _max_terms(o: Order, dt: T.DataType) -> list[Column] | None:
    """Terms whose lexicographic maximum picks the row that ``o`` ranks first."""
    c = F.col(o.column)
    null_flag = c.isNull() if o.nulls_first else c.isNotNull()
    if o.descending:
        return [null_flag, c]
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return [null_flag, -c.cast("long")]
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # Ascending puts NaN last, so a NaN must lose the maximum.
        return [null_flag, ~F.isnan(c), -c]
    if isinstance(dt, T.DateType):
        return [null_flag, -F.unix_date(c)]
    if isinstance(dt, T.TimestampType):
        return [null_flag, -F.unix_micros(c)]
    return None


def _sort_expr(o: Order) -> Column:
    c = F.col(o.column)
    if o.descending:
        return c.desc_nulls_first() if o.nulls_first else c.desc_nulls_last()
    return c.asc_nulls_first() if o.nulls_first else c.asc_nulls_last()


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _in_stretches(df: DataFrame) -> DataFrame:
    """``df`` dealt into tasks by stretches of rows that were read together, numbered as ``__stretch``."""
    stretch = F.floor(F.monotonically_increasing_id() / STRETCH_ROWS)
    return df.withColumn("__stretch", stretch).repartition(_tasks(df), "__stretch")


def _greatest(df: DataFrame, key: Sequence[str], fields: Sequence[Column]) -> DataFrame:
    """``key`` and, as ``__best``, the greatest struct of ``fields`` for each key.

    Spark sorts the rows of a task for this.  Both steps therefore name their number of
    partitions: left to itself, adaptive execution joins partitions by their compressed
    size until there is about one for each core, however many rows that is.
    """
    best = F.max("__best").alias("__best")
    near = _in_stretches(df.select(*key, F.struct(*fields).alias("__best"))).groupBy(*key, "__stretch").agg(best)
    return near.drop("__stretch").repartition(_tasks(df), *key).groupBy(*key).agg(best)


def keep_top(df: DataFrame, key: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """One row per ``key``: the row ranked first by ``order``.

    NULL key values group together.  Columns keep their names and order.
    """
    key = list(key)
    types = {f.name: f.dataType for f in df.schema.fields}
    payload = [c for c in df.columns if c not in key]
    terms: list[Column] = []
    held: dict[str, str] = {}  # columns that an ordering term carries unchanged
    for o in order:
        t = _max_terms(o, types[o.column])
        if t is None:
            terms = None
            break
        terms.extend(t)
        if o.descending:
            held[o.column] = f"__o{len(terms) - 1}"
    if terms is None or not all(_orderable(types[c]) for c in payload):
        return keep_top_window(df, key, order)
    fields = [t.alias(f"__o{i}") for i, t in enumerate(terms)]
    fields += [F.col(c).alias(c) for c in payload if c not in held]
    if not key:
        raise ValueError("keep_top needs at least one key column")
    return _greatest(df, key, fields).select(
        *[F.col(c) if c in key else F.col("__best").getField(held.get(c, c)).alias(c) for c in df.columns])


def keep_top_window(df: DataFrame, key: Sequence[str], order: Sequence[Order]) -> DataFrame:
    """Top-1 window form of :func:`keep_top`, for payloads a maximum cannot carry."""
    w = Window.partitionBy(*key).orderBy(*[_sort_expr(o) for o in order])
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))


def recency_column(columns: Iterable[str]) -> str | None:
    cols = set(columns)
    return next((c for c in RECENCY_COLUMNS if c in cols), None)


def newest_first(columns: Sequence[str], key: Sequence[str]) -> list[Order]:
    """The store's rule for "the most recently fetched version".

    The greatest recency value wins and a NULL recency beats every value;
    ties go to the greatest ``batch_id``, then to the greatest remaining
    payload values with NULL (and NaN) first, so the choice is deterministic.
    """
    recency = recency_column(columns)
    order: list[Order] = []
    if recency:
        order.append(desc(recency, nulls_first=True))
    if "batch_id" in columns:
        order.append(desc("batch_id", nulls_first=False))
    skip = set(key) | {recency, "batch_id", "year", "month"}
    order += [desc(c, nulls_first=True) for c in columns if c not in skip]
    return order


def payload_columns(columns: Sequence[str]) -> list[str]:
    """Columns that make up a row's content for full-row deduplication."""
    return [c for c in columns if c not in NON_PAYLOAD]


def dedup_latest(df: DataFrame, key: Sequence[str] | None) -> DataFrame:
    """One row per natural key, the newest fetch.

    With no key, or when any key column is absent from ``df``, deduplicate on
    all payload columns instead (see :func:`dedup_full_row`).
    """
    if not key or any(k not in df.columns for k in key):
        return dedup_full_row(df)
    return keep_top(df, key, newest_first(df.columns, key))


def dedup_full_row(df: DataFrame) -> DataFrame:
    """One row per distinct payload, keeping the newest fetch of its copies.

    Payload is every column except fetched_at, year, month and batch_id, so
    restated values of one key all survive while re-fetched copies collapse.
    """
    payload = payload_columns(df.columns)
    order = [desc(c, nulls_first=True) for c in RECENCY_COLUMNS if c in df.columns][:1]
    if "batch_id" in df.columns:
        order.append(desc("batch_id", nulls_first=False))
    if not order:
        return df.dropDuplicates(payload) if payload else df
    return keep_top(df, payload, order)


def dedup_mode(df_columns: Sequence[str], key: Sequence[str] | None) -> str:
    """'key' when the natural key applies, else 'full_row'."""
    if key and all(k in df_columns for k in key):
        return "key"
    return "full_row"


def keep_first(df: DataFrame, key: Sequence[str], position: Sequence[str]) -> DataFrame:
    """Within a batch, the first row per key in source order (the least position)."""
    return keep_top(df, key, [asc(p) for p in position])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicate rows removed."""
    return df.distinct()
