"""Lenient text-to-number and text-to-date conversions.

Every function returns a Column and yields NULL on junk instead of raising,
so it stays safe under ANSI mode and inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.util import col

_NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# English month names and their three-letter forms, January first.
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December")


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def to_number(c, strip_commas: bool = False) -> Column:
    """Text to double; NULL for empty text, '.', '-', '(D)', 'n/a' and other junk.

    Only plain decimal notation (optional sign, fraction and exponent) is
    accepted, so suffixes such as '1d' that Spark's cast would take are junk,
    and so are 'NaN' and 'Infinity'; an overflowing exponent is NULL too.
    The text is parsed once, so the expression stays small when nested.
    """
    text = col(c).cast("string")
    if strip_commas:
        text = F.regexp_replace(text, ",", "")
    num = F.when(text.rlike(_NUMBER_RE), F.trim(text).try_cast("double"))
    return F.when(F.abs(num) != F.lit(float("inf")), num)


_INT_RE = r"^\s*[+-]?\d{1,9}(\.0*)?\s*$"


def to_int(c) -> Column:
    """Integer-valued text such as '2024' or '2024.0' to int; NULL otherwise."""
    text = col(c).cast("string")
    return F.when(text.rlike(_INT_RE), F.trim(text).try_cast("double").cast("int"))


def to_date_lenient(c, *formats: str) -> Column:
    """Text to date, trying ISO first and then each Spark datetime pattern.

    Typical patterns are 'M/d/yyyy' and 'MMM yyyy'.  NULL when nothing parses.
    """
    text = F.trim(col(c).cast("string"))
    iso = F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), text.try_cast("date"))
    tries = [iso] + [F.try_to_date(text, fmt) for fmt in formats]
    return F.coalesce(*tries)


def safe_make_date(year, month, day=None) -> Column:
    """make_date that yields NULL for impossible or missing parts instead of raising."""
    d = col(day) if day is not None else F.lit(1)
    zero = F.lit(0)
    y = col(year).cast("int")
    ts = F.try_make_timestamp_ntz(y, col(month).cast("int"), d.cast("int"), zero, zero, zero)
    return F.when(y.between(1, 9999), ts.cast("date"))


def period_code_to_date(year, period, monthly_only: bool = False) -> Column:
    """Statistical period code to the first day of its period.

    'M01'..'M12' give that month, 'Q1'..'Q4' (also 'Q01'..'Q04') give month
    3n-2, and 'A01' gives January.  'M13', 'M00', 'Q05' and anything else give
    NULL.  With ``monthly_only`` only the M codes are accepted.
    """
    y = to_int(year)
    p = F.trim(col(period).cast("string"))
    num = F.regexp_extract(p, r"^[MQA](\d{1,2})$", 1)
    n = F.when(num != "", num.cast("int"))
    kind = F.substring(p, 1, 1)
    month = F.when((kind == "M") & n.between(1, 12), n)
    if not monthly_only:
        month = (month
                 .when((kind == "Q") & n.between(1, 4), n * 3 - 2)
                 .when((kind == "A") & (n == 1), F.lit(1)))
    return safe_make_date(y, month)


def month_token_to_date(c) -> Column:
    """'2024-03', '2024-M03', '2024M03' or '2024-03-15' to the first of that month."""
    text = F.trim(col(c).cast("string"))
    m = F.regexp_extract(text, r"^(\d{4})-?M?(\d{1,2})(-\d{1,2})?$", 0)
    year = F.regexp_extract(text, r"^(\d{4})-?M?(\d{1,2})(-\d{1,2})?$", 1)
    month = F.regexp_extract(text, r"^(\d{4})-?M?(\d{1,2})(-\d{1,2})?$", 2)
    return F.when(m != "", safe_make_date(year.cast("int"), month.cast("int")))


def month_name_to_number(c) -> Column:
    """Exact English month name ('January'..'December') to 1..12, else NULL."""
    text = col(c)
    out = None
    for i, name in enumerate(MONTH_NAMES, start=1):
        out = (F.when(text == name, F.lit(i)) if out is None
               else out.when(text == name, F.lit(i)))
    return out


def date_from_parts(year, month=None, clamp_month: bool = False) -> Column:
    """Year plus month (number or English name) to the first of that month.

    Without a month the date is 1 January.  With ``clamp_month`` a missing or
    unparseable month counts as January and numbers are clamped to 1..12.
    """
    y = to_int(year)
    if month is None:
        return safe_make_date(y, F.lit(1))
    m_col = col(month)
    m_num = F.coalesce(to_int(m_col), month_name_to_number(m_col))
    if clamp_month:
        m_num = F.least(F.greatest(F.coalesce(m_num, F.lit(1)), F.lit(1)), F.lit(12))
    return safe_make_date(y, m_num)


def utc_wall_clock(ts) -> Column:
    """A timestamp as its UTC wall-clock time (timestamp_ntz), whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col(ts).cast("timestamp_ntz"))


def ntz_as_utc(ts) -> Column:
    """Interpret a timestamp_ntz as a UTC instant."""
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), col(ts)).cast("timestamp")


def to_timestamp_lenient(c) -> Column:
    """ISO timestamp text (with or without an offset) to a timestamp; NULL on junk."""
    return col(c).cast("string").try_cast("timestamp")
