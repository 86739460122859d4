"""Column functions: lenient parsing, keys and slugs, prices, nested products."""

from larder.functions.parsing import (
    MONTH_NAMES, date_from_parts, month_name_to_number, month_token_to_date,
    nan_to_null, ntz_as_utc, period_code_to_date, safe_make_date, to_date_lenient,
    to_int, to_number, to_timestamp_lenient, utc_wall_clock,
)
from larder.functions.prices import promo_price, range_midpoint, sale_price, unit_price
from larder.functions.products import product_columns
from larder.functions.text import first_non_blank, series_key, slug_name, slugify, strip_all
from larder.functions.util import blank_to_null, col

__all__ = [
    "MONTH_NAMES", "blank_to_null", "col", "date_from_parts", "first_non_blank",
    "month_name_to_number", "month_token_to_date", "nan_to_null", "ntz_as_utc",
    "period_code_to_date", "product_columns", "promo_price", "range_midpoint",
    "safe_make_date", "sale_price", "series_key", "slug_name", "slugify", "strip_all",
    "to_date_lenient", "to_int", "to_number", "to_timestamp_lenient", "unit_price",
    "utc_wall_clock",
]
