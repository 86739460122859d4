"""Lookups against dimension tables (series catalogs, code labels)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_catalog(df: DataFrame, catalog_df: DataFrame, on: Sequence[str],
                   columns: Sequence[str]) -> DataFrame:
    """Add catalog columns by exact match on ``on``; rows the catalog lacks drop."""
    dim = catalog_df.select(*on, *columns)
    return df.join(dim, list(on), "inner")


def attach_labels(code: Column, labels: dict[str, str]) -> Column:
    """Label of a code from a fixed map; unknown codes give NULL and keep the row."""
    if not labels:
        return F.lit(None).cast("string")
    m = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(m, code)
