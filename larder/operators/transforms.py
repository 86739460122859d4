"""Row and column transforms shared by the feed normalisers and store jobs."""

from __future__ import annotations

import datetime as _dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.text import slug_name

# How far back an incremental run re-fetches, per table: ("years", n) keeps
# year(date) >= year(as_of) - n; ("days", n) keeps date >= as_of - n days;
# ("month_of_days", n) keeps dates from the first of the month holding
# as_of - n days.  A "month" here is never calendar arithmetic.
LOOKBACKS: dict[str, tuple[str, int]] = {
    "bls_cpi": ("years", 2), "bls_ppi": ("years", 2), "bls_avg_prices": ("years", 2),
    "usda_ams_retail": ("days", 14), "usda_ams_wholesale": ("days", 14),
    "usda_prices_received": ("years", 5), "usda_prices_paid": ("years", 5),
    "noaa_seafood_landings": ("years", 5),
    "eia_gas_retail": ("days", 90), "eia_gas_spot": ("days", 90),
    "eia_electricity_price": ("days", 90), "eia_natgas_price": ("days", 90),
    "fred_consumer_prices": ("days", 1825), "fred_used_cars": ("days", 1825),
    "fred_cpi": ("days", 1825),
    "fews_net_food_prices": ("days", 3650),
    "wfp_food_prices": ("years", 1),
    "statcan_retail_prices": ("days", 390),
    "eurostat_hicp": ("days", 720), "imf_commodities": ("days", 720),
    "worldbank_pinksheet": ("days", 720),
    "oecd_cpi": ("month_of_days", 720),
    "fao_food_prices": ("years", 3), "fao_meat_prices": ("years", 3),
}


def window_condition(table: str, as_of: _dt.date, date_col: str = "date") -> Column | None:
    """The keep-condition of ``table``'s incremental window, or None for no window."""
    rule = LOOKBACKS.get(table)
    if rule is None:
        return None
    kind, n = rule
    d = F.col(date_col)
    if kind == "years":
        return F.year(d) >= F.lit(as_of.year - n)
    cutoff = as_of - _dt.timedelta(days=n)
    if kind == "month_of_days":
        cutoff = cutoff.replace(day=1)
    return d >= F.lit(cutoff)


def incremental_window(df: DataFrame, as_of: _dt.date, backfill: bool = False,
                       table: str | None = None, table_col: str = "table_name",
                       date_col: str = "date") -> DataFrame:
    """Keep the periods an incremental run re-fetches; everything on a backfill.

    With ``table`` the frame is one table; otherwise each row's table comes
    from ``table_col`` and the rules of all known tables apply at once.
    Rows with a NULL date drop unless backfilling; tables with no window keep
    every row.
    """
    if backfill:
        return df
    if table is not None:
        cond = window_condition(table, as_of, date_col)
        return df.where(F.col(date_col).isNotNull() & (cond if cond is not None else F.lit(True)))
    case = None
    for t in LOOKBACKS:
        cond = window_condition(t, as_of, date_col)
        case = (F.when(F.col(table_col) == t, cond) if case is None
                else case.when(F.col(table_col) == t, cond))
    return df.where(F.col(date_col).isNotNull() & F.coalesce(case.otherwise(True),
                                                             F.lit(False)))


def conform_columns(df: DataFrame, layout: Sequence[tuple[str, object, T.DataType | str]]
                    ) -> DataFrame:
    """Select and rename to a target layout.

    ``layout`` lists ``(output, source, type)``; ``source`` is a column name,
    a Column, or None.  A name absent from ``df`` becomes a typed NULL.
    """
    cols = []
    for out, src, dtype in layout:
        if src is None or (isinstance(src, str) and src not in df.columns):
            cols.append(F.lit(None).cast(dtype).alias(out))
        else:
            c = F.col(src) if isinstance(src, str) else src
            cols.append(c.cast(dtype).alias(out))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, columns: Sequence[str], ignore_absent: bool = False
                    ) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any listed column."""
    cols = [c for c in columns if c in df.columns] if ignore_absent else list(columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in cols:
        cond = F.col(c).isNotNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
        df = df.where(cond)
    return df


def select_series(df: DataFrame, contains: dict[str, str] | None = None,
                  equals: dict[str, object] | None = None,
                  isin: dict[str, Sequence] | None = None) -> DataFrame:
    """Keep wanted rows by case-sensitive substring, equality and membership."""
    for c, s in (contains or {}).items():
        df = df.where(F.col(c).contains(s))
    for c, v in (equals or {}).items():
        df = df.where(F.col(c) == F.lit(v))
    for c, vs in (isin or {}).items():
        df = df.where(F.col(c).isin(list(vs)))
    return df


def header_slug(name: str) -> str:
    return slug_name(name)


def header_trade(name: str) -> str:
    """Lower-case, spaces to '_' and '/' to '_per_'."""
    return name.strip().lower().replace("/", "_per_").replace(" ", "_")


def header_lower(name: str) -> str:
    return name.strip().lower()


def normalize_headers(df: DataFrame, style: str = "slug") -> DataFrame:
    """Rename every column by one header style; colliding names are rejected."""
    fn = {"slug": header_slug, "trade": header_trade, "lower": header_lower}[style]
    names = [fn(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised headers collide: {names}")
    return df.toDF(*names)


def stamp_batch(df: DataFrame, **constants) -> DataFrame:
    """Add constant columns such as fetched_at, source or price_type."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def sort_observations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cluster rows by identifiers and date inside each written file."""
    return df.sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in columns
                                     if c in df.columns])


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of frames aligned by column name; missing columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def prefer_source(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary rows if there are any, else the fallback rows (all or nothing)."""
    return fallback if primary.isEmpty() else primary
