"""Connected groups of linked records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.session import cut


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; a component is named by its smallest node.

    In each round every node points to its smallest neighbour (or to itself),
    pointers are followed four steps, and nodes that point to the same node
    become one.  Links between the remaining nodes, and pointers that did not
    reach their end, go into the next round until none is left.  Chains of any
    length are joined whole, in a number of rounds that grows with the
    logarithm of their length.  Null ends and links from a node to itself are
    ignored.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = cut(both.where(F.col("a") != F.col("b")).distinct())
    found = None
    while found is None or not edges.isEmpty():
        nearest = cut(edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")))
        roots = cut(_followed(_followed(nearest)))
        if found is None:
            found = roots.select(F.col("a").alias("node"), F.col("up").alias("component"))
        else:
            found = cut(found.join(roots.withColumnRenamed("a", "component"), "component", "left")
                        .select("node", F.coalesce("up", "component").alias("component")))
        near = edges.join(roots, "a").select(F.col("up").alias("near"), F.col("b").alias("a"))
        between = near.join(roots, "a").select(F.col("near").alias("a"), F.col("up").alias("b"))
        open_ends = _onward(roots).select(F.col("up").alias("a"), F.col("top").alias("b"))
        links = between.unionByName(open_ends).where(F.col("a") != F.col("b"))
        edges = cut(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    return found


def _onward(pointers: DataFrame) -> DataFrame:
    """``up, a, top``: each pointer with where its target points."""
    return pointers.join(pointers.select(F.col("a").alias("up"), F.col("up").alias("top")), "up")


def _followed(pointers: DataFrame) -> DataFrame:
    """Each pointer moved on to where its target points."""
    return _onward(pointers).select("a", F.col("top").alias("up"))
