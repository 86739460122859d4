"""String functions: composite series keys, slugs, blank fall-through."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.util import blank_to_null, col


def series_key(*parts, sep: str = ".") -> Column:
    """Join dimension codes into a series_id.

    A null part becomes an empty segment, so the key keeps its shape and
    distinct codes stay distinct (never the text 'None' or 'nan').
    """
    return F.concat_ws(sep, *[F.coalesce(col(p).cast("string"), F.lit("")) for p in parts])


def slugify(c) -> Column:
    """Lower-case, each run of non-alphanumerics to '_', outer '_' stripped."""
    s = F.regexp_replace(F.lower(col(c)), r"[^a-z0-9]+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def slug_name(name: str) -> str:
    """Python form of :func:`slugify` for header names known on the driver."""
    import re
    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def first_non_blank(*cols) -> Column:
    """The first argument that is neither NULL nor empty text."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def strip_all(c) -> Column:
    """Trim every kind of outer whitespace, tabs included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")
