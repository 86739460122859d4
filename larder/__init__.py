"""A Spark-native store and toolkit for retail, commodity and price-index data.

Landed feed payloads are normalised into tidy tables, appended as batches to
a partitioned Parquet raw layer, checked against per-table quality
contracts, deduplicated into curated snapshots (newest fetch wins) and
served through DataFrames and Spark SQL.
"""

__version__ = "0.1.0"
