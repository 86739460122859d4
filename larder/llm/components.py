"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import settle


def hang_up(edges: DataFrame, all_neighbours: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself."""
    if all_neighbours:
        edges = edges.select("x", "y").union(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
    least = edges.groupBy("x").agg(F.min("y").alias("m")).withColumn("m", F.least("x", "m"))
    tied = edges.join(least, "x")
    if all_neighbours:
        return tied.where("y > x and y != m").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
    return tied.where("y != m").select(F.col("y").alias("x"), F.col("m").alias("y")).union(
        least.select("x", F.col("m").alias("y"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (x, y); a component is named by its least node.

    Alternates two steps that shorten paths towards the least node until
    nothing changes.  Each node's neighbours are only ever reduced to a minimum, so hubs
    of any degree are harmless.
    """
    edges = settle(links.where("x != y").select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("x", "y"))).first()
        if now == state:
            return edges.select(F.col("x").alias("node"), F.col("y").alias("component")).union(
                edges.select("y", "y").distinct())
        state = now
        edges = settle(hang_up(hang_up(edges, True), False), "links")
