"""Connected components of an undirected graph given as a table of edges.

Alternating star contraction: in each round every node hands its larger
neighbours (large star), then its smaller ones (small star), to the smallest
node it knows. Long chains shrink geometrically, so a chain of a thousand nodes
takes about ten rounds. Only edges are moved, never whole neighbourhoods, and
the loop ends when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.session import shared_dir


def _towards_smallest(pairs: DataFrame) -> DataFrame:
    """Edges of ``pairs`` (node, neighbour) moved from the node to its smallest neighbour or itself."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.join(smallest, "a")


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of ``edges``; the component is its smallest node.

    Null ends are ignored; an edge from a node to itself makes the node known.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links, before = links.where("a <> b"), None
    while True:
        both = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = _towards_smallest(large.where("a <> b").distinct()).select(
            F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        links = small.where("a <> b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.withColumnRenamed("a", "node"), "node", "left").select("node", F.coalesce("b", "node").alias("component"))
