"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltopics.llm.storage import discard, stored


def _pull_neighbours(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.select("node", "low").union(edges.select(F.col("low"), F.col("node")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("low") > F.col("node"))
        .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _pull_up(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("low").alias("least"))
    rest = edges.join(least, "node").where(F.col("low") > F.col("least"))
    return (
        least.select("node", F.col("least").alias("low"))
        .union(rest.select(F.col("low").alias("node"), F.col("least").alias("low")))
        .distinct()
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that links reach.

    Only linked nodes get a row. The two alternating steps are joins and
    aggregations, so neither a large component nor a node with very many links
    is ever held in one task. Every round is stored; the number of rounds grows
    with the logarithm of the longest path.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where("node > low").distinct()
    before = last = None
    while True:
        edges = stored(_pull_up(_pull_neighbours(edges)), "components")
        if last is not None:
            discard(last)
        last = edges
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or not state[0]:
            break
        before = state
    nodes = edges.select("node", F.col("low").alias("component"))
    return nodes.union(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
