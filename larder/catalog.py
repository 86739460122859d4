"""Table catalog: one contract per logical table.

A contract names a table's natural key (for deduplication), the columns a
batch must carry, the columns whose null share is checked, the period-date
column, and inclusive value ranges.  It replaces the separate registries a
price store otherwise keeps in step by hand (key list, quality rules,
category list, path list).

Series tables also live in a single long "observation" layout
(series_id, table_name, date, value, fetched_at, batch_id).  For those,
:meth:`Contract.series_layout` restates the contract with the table's
measure column renamed to ``value`` and its series column to ``series_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Contract:
    """Quality and identity rules of one table."""

    name: str
    key: tuple[str, ...] | None
    required: tuple[str, ...]
    critical: tuple[str, ...]
    date_col: str | None = "date"
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    range_error: bool = False
    measure: str | None = None
    series_col: str | None = None
    produced: bool = True

    def store_layout(self) -> "Contract":
        """What the observation store needs of any table: a series, a period and a value."""
        needed = ("series_id", "date", "value")
        return replace(self, key=("table_name", "series_id", "date"), required=needed,
                       critical=needed, date_col="date", ranges={})

    def series_layout(self) -> "Contract":
        """The contract as it applies to the long observation layout."""

        def rename(col: str) -> str:
            if col == self.measure:
                return "value"
            if col == self.series_col:
                return "series_id"
            return col

        return replace(
            self,
            key=("table_name", "series_id", "date"),
            required=tuple(rename(c) for c in self.required),
            critical=tuple(rename(c) for c in self.critical),
            ranges={rename(c): r for c, r in self.ranges.items()},
        )


def _c(name, key, required, critical, date_col="date", ranges=None,
       range_error=False, measure=None, series_col=None, produced=True):
    return Contract(
        name=name,
        key=tuple(key) if key is not None else None,
        required=tuple(required),
        critical=tuple(critical),
        date_col=date_col,
        ranges=dict(ranges or {}),
        range_error=range_error,
        measure=measure,
        series_col=series_col,
        produced=produced,
    )


_SERIES = ("series_id", "date", "value")
_TRADE_KEY = ("trade_flow", "partner_country", "commodity", "commodity_detail",
              "unit_type", "date")
_TRADE_REQ = ("trade_flow", "partner_country", "commodity", "date", "amount")
_TRADE_CRIT = ("trade_flow", "commodity", "date", "amount")
_ERS_REQ = ("commodity", "series_id", "series_type", "date", "value")
_ERS_CRIT = ("commodity", "series_id", "date", "value")

CONTRACTS: dict[str, Contract] = {c.name: c for c in [
    _c("bls_cpi", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("bls_avg_prices", ("series_id", "date"),
       ("series_id", "item", "date", "price"), ("series_id", "item", "date", "price"),
       ranges={"price": (0, 100_000)}, measure="price", series_col="series_id"),
    _c("bls_ppi", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("usda_ams_wholesale", None, ("commodity", "location", "date", "price"),
       ("commodity", "date", "price"), ranges={"price": (0, 100_000)}),
    _c("usda_ams_retail", None, ("commodity", "unit", "date", "price"),
       ("commodity", "date", "price"), ranges={"price": (0, 100_000)}),
    _c("usda_prices_received", ("commodity", "description", "date"),
       ("commodity", "date", "value"), ("commodity", "date", "value")),
    _c("usda_prices_paid", ("commodity", "description", "date"),
       ("commodity", "date", "value"), ("commodity", "date", "value")),
    _c("noaa_seafood_landings", None,
       ("species", "state", "landing_year", "date", "pounds", "dollars"),
       ("species", "date"), ranges={"price_per_lb": (0, 5_000)}),
    _c("ers_fruit_nut_prices", ("series_id", "date"), _ERS_REQ, _ERS_CRIT,
       ranges={"value": (0, 100_000)}),
    _c("ers_veg_prices", ("series_id", "date"), _ERS_REQ, _ERS_CRIT,
       ranges={"value": (0, 100_000)}),
    _c("ers_fruit_nut_trade", _TRADE_KEY, _TRADE_REQ, _TRADE_CRIT,
       ranges={"amount": (0, 10_000_000)}),
    _c("ers_veg_trade", _TRADE_KEY, _TRADE_REQ, _TRADE_CRIT,
       ranges={"amount": (0, 10_000_000)}),
    _c("eia_gas_retail", ("duoarea", "product", "date"),
       ("duoarea", "product", "date", "price_usd_gallon"),
       ("duoarea", "product", "date", "price_usd_gallon"),
       ranges={"price_usd_gallon": (0, 20)}),
    _c("eia_gas_spot", ("series", "date"), ("series", "date", "price_usd_gallon"),
       ("series", "date", "price_usd_gallon"), ranges={"price_usd_gallon": (0, 20)},
       measure="price_usd_gallon", series_col="series"),
    _c("eia_electricity_price", ("series_id", "date"),
       ("series_id", "date", "cents_per_kwh"), ("series_id", "date", "cents_per_kwh"),
       ranges={"cents_per_kwh": (0, 200)}, measure="cents_per_kwh",
       series_col="series_id"),
    _c("eia_natgas_price", ("series_id", "date"), ("series_id", "date", "price"),
       ("series_id", "date", "price"), ranges={"price": (0, 1_000)},
       measure="price", series_col="series_id"),
    _c("kroger_products", ("upc", "store_id", "fetched_at"),
       ("upc", "product_name", "price", "fetched_at"), ("upc", "product_name", "price"),
       date_col=None, ranges={"price": (0, 100_000)}),
    _c("kroger_catalog", ("upc", "store_id"),
       ("upc", "product_name", "store_id", "price", "fetched_at"),
       ("upc", "product_name", "store_id", "price"), date_col=None,
       ranges={"price": (0, 100_000)}),
    _c("bestbuy_products", ("sku", "fetched_at"),
       ("sku", "product_name", "price", "fetched_at"), ("sku", "product_name", "price"),
       date_col=None, ranges={"price": (0, 100_000)}),
    _c("walmart_products", ("product_id", "fetched_at"),
       ("product_id", "product_name", "price", "fetched_at"), ("product_id", "price"),
       date_col=None, ranges={"price": (0, 100_000)}, produced=False),
    _c("ebay_listings", ("item_id", "fetched_at"),
       ("item_id", "title", "price", "fetched_at"), ("item_id", "price"),
       date_col=None, ranges={"price": (0, 10_000_000)}, produced=False),
    _c("openfoodfacts_prices", ("id",), ("id", "price", "currency", "date", "fetched_at"),
       ("id", "price", "currency", "date"), ranges={"price": (0, 100_000)}),
    _c("cms_drug_pricing", ("brand_name", "generic_name", "manufacturer", "spending_year"),
       ("drug_name", "brand_name", "spending_year", "avg_spend_per_dosage_unit"),
       ("drug_name", "spending_year"), date_col=None,
       ranges={"avg_spend_per_dosage_unit": (0, 100_000)}),
    _c("hospital_prices",
       ("hospital_name", "cms_certification_number", "item_name", "payer"),
       ("hospital_name", "item_name", "price"), ("hospital_name", "item_name"),
       date_col=None, ranges={"price": (0, 100_000_000)}, produced=False),
    _c("eurostat_hicp", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("oecd_cpi", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("statcan_retail_prices", ("item", "geo", "date"), ("item", "date", "price"),
       ("item", "date", "price"), ranges={"price": (0, 100_000)}),
    _c("wfp_food_prices", ("market_id", "commodity_id", "date", "pricetype"),
       ("countryiso3", "commodity", "date", "price", "usdprice"),
       ("countryiso3", "commodity", "date", "price"), ranges={"usdprice": (0, 100_000)}),
    _c("fews_net_food_prices", ("country", "market", "cpcv2", "price_type", "period_date"),
       ("period_date", "country", "market", "product", "price_type", "value"),
       ("period_date", "market", "product", "value"), date_col="period_date",
       ranges={"value": (0, 500_000_000)}, range_error=True),
    _c("fao_food_prices", ("area", "item", "date"), ("area", "item", "date", "value"),
       ("area", "item", "date", "value")),
    _c("fao_meat_prices", ("area", "item", "date"), ("area", "item", "date", "value"),
       ("area", "item", "date", "value"), ranges={"value": (0, 100_000)}),
    _c("worldbank_pinksheet", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("imf_commodities", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("fred_consumer_prices", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("fred_used_cars", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("fred_cpi", ("series_id", "date"), _SERIES, _SERIES, measure="value",
       series_col="series_id"),
    _c("apininja_inflation", ("country", "rate_year"), ("country", "rate_year", "inflation"),
       ("country", "rate_year", "inflation")),
    # Legacy product-search rows carry no id, so they get a table of their own
    # and full-row deduplication.
    _c("product_search_prices", None, ("barcode", "price"), ("barcode", "price")),
]}

# Category of a table for snapshot manifests: first matching name prefix.
CATEGORY_PREFIXES: tuple[tuple[str, str], ...] = (
    ("bls_avg", "retail"), ("kroger", "retail"), ("bestbuy", "retail"),
    ("openfood", "retail"), ("statcan", "retail"), ("wfp", "retail"), ("fews", "retail"),
    ("bls_cpi", "index"), ("bls_ppi", "index"), ("fred", "index"), ("oecd", "index"),
    ("eurostat", "index"),
    ("eia", "energy"),
)
DEFAULT_CATEGORY = "commodity"

# Columns the raw store adds itself; a batch may not carry them.
STORE_COLUMNS = ("year", "month", "batch_id")

# Columns that are never payload in full-row deduplication.
NON_PAYLOAD = ("fetched_at", "year", "month", "batch_id")


def contract(name: str) -> Contract:
    """The contract of ``name``; unknown tables raise ``KeyError``."""
    try:
        return CONTRACTS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}") from None


def is_known(name: str) -> bool:
    return name in CONTRACTS


def category(name: str) -> str:
    for prefix, cat in CATEGORY_PREFIXES:
        if name.startswith(prefix):
            return cat
    return DEFAULT_CATEGORY


def series_tables() -> list[str]:
    """Tables that also exist in the long observation layout."""
    return [c.name for c in CONTRACTS.values() if c.measure is not None]
