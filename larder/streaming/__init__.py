"""Structured Streaming form of the store refresh."""
