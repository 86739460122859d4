"""Small Column helpers shared by the function modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    """A Column from a name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty or whitespace-only text becomes NULL."""
    c = col(c)
    return F.when(F.regexp_replace(c, r"\s+", "") != "", c)
