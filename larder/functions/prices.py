"""Price arithmetic: promotions, sale prices, range midpoints and unit prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.util import col


def promo_price(promo, regular) -> Column:
    """The promotion price unless it is NULL or zero, else the regular price."""
    return F.coalesce(F.nullif(col(promo), F.lit(0.0)), col(regular))


def sale_price(on_sale, sale, regular) -> Column:
    """The sale price when on sale (even if it is NULL), else the regular price."""
    return F.when(F.coalesce(col(on_sale), F.lit(False)), col(sale)).otherwise(col(regular))


def range_midpoint(low, high) -> Column:
    """Mean of low and high, or whichever one exists."""
    lo, hi = col(low), col(high)
    return F.coalesce((lo + hi) / 2, lo, hi)


def unit_price(amount, quantity) -> Column:
    """Amount over quantity; NULL unless the quantity is positive."""
    return F.when(col(quantity) > 0, col(amount) / col(quantity))
