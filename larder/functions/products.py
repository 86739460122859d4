"""Flattening of nested grocery product records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.prices import promo_price
from larder.functions.util import col

FULFILLMENT_FLAGS = (("inStore", "in_store"), ("curbside", "curbside"),
                     ("delivery", "delivery"), ("shipToHome", "ship_to_home"))


def first_item(products_entry) -> Column:
    """The first entry of a product's ``items`` array, or NULL."""
    return F.get(col(products_entry).getField("items"), 0)


def joined_categories(categories) -> Column:
    """Categories joined with ',', empty text when NULL or empty."""
    return F.coalesce(F.array_join(col(categories), ","), F.lit(""))


def product_columns(p, with_flags: bool = False) -> list[Column]:
    """Columns of one product struct (upc, names, first item's size and prices)."""
    p = col(p)
    item = first_item(p)
    regular = item.getField("price").getField("regular")
    promo = item.getField("price").getField("promo")
    out = [
        p.getField("upc").alias("upc"),
        p.getField("productId").alias("product_id"),
        p.getField("description").alias("product_name"),
        p.getField("brand").alias("brand"),
        joined_categories(p.getField("categories")).alias("category"),
        item.getField("size").alias("size"),
        promo_price(promo, regular).alias("price"),
        regular.alias("regular_price"),
        promo.alias("promo_price"),
    ]
    if with_flags:
        ful = item.getField("fulfillment")
        out += [F.coalesce(ful.getField(src), F.lit(False)).alias(dst)
                for src, dst in FULFILLMENT_FLAGS]
    return out
