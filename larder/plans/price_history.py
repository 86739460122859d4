"""Product price history through the store: raw batches, dedup, curated, load.

A price feed lands as overlapping batches (each re-fetch repeats recent
prices), so the same product and month appears in several batches.  The
history keeps, per product and month, the most recently fetched price,
writes it as a curated snapshot and serves date-range reads from it.
"""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators import dedup
from larder.sources.store import Store

PRICE_TABLE = "product_prices"


def write_price_batches(store: Store, batches: Sequence[tuple[str, DataFrame]]) -> None:
    """Append each (batch_id, rows) pair to the raw layer of the price table."""
    for batch_id, rows in batches:
        store.write_batch(rows, PRICE_TABLE, batch_id)


def compact_prices(store: Store, key: Sequence[str] = ("series_id", "date"),
                   tiebreak: Sequence[str] = ()) -> None:
    """Rebuild the curated price snapshot: newest fetch per key wins.

    Ties on fetched_at go to the greatest ``tiebreak`` columns in order, then
    the greatest price; a batch repeat of a row therefore collapses to one.
    """
    raw = store.scan_raw(PRICE_TABLE).drop("year", "month", "batch_id", "table_name")
    order = [dedup.desc("fetched_at", nulls_first=False)]
    order += [dedup.desc(c, nulls_first=False) for c in tiebreak]
    order.append(dedup.desc("price", nulls_first=False))
    store.write_curated(dedup.keep_top(raw, list(key), order), PRICE_TABLE)


def latest_prices(store: Store, batches: Sequence[tuple[str, DataFrame]],
                  start: _dt.date | str, end: _dt.date | str,
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Write the batches, compact them and load ``start``..``end`` inclusive.

    Each batch carries series_id, date, price, fetched_at and any tiebreak
    columns; the result has one row per series and month.
    """
    write_price_batches(store, batches)
    compact_prices(store, tiebreak=tiebreak)
    cur = store.read_curated(PRICE_TABLE)
    return (cur.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
               .select("series_id", "date", "price", "fetched_at"))
