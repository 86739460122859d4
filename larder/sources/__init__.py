"""Readers and writers: the Parquet store and landed payload files."""
