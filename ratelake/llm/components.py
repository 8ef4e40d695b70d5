"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); component is the smallest node.

    In every round each node joins the one of its neighbours, or itself, that comes first in a
    random order, and the joined nodes become one. A constant share of the nodes goes each time, so
    even long chains take few rounds. A node with very many links is combined before the shuffle.
    """
    edges = links.select("a", "b").where("a <> b")
    edges = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    rounds = []
    while not edges.isEmpty():
        # The first order is that of the plain hash: links to the node of least hash are one round's work.
        seed = [F.lit(len(rounds))] if rounds else []
        rank = [F.struct(F.xxhash64(c, *seed).alias("order"), F.col(c).alias("node")) for c in "ab"]
        nearest = edges.groupBy("a").agg(F.least(F.first(rank[0]), F.min(rank[1])).alias("to"))
        rounds.append(stored(nearest.select(F.col("a").alias("node"), F.col("to.node").alias("root"))))
        at_a, at_b = (rounds[-1].select(F.col("node").alias(c), F.col("root").alias(f"to_{c}")) for c in "ab")
        edges = edges.join(at_a, "a").join(at_b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = stored(edges.where("a <> b").distinct())
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    # From the last round back, each node takes the root of the node that it joined.
    merged = rounds.pop()
    while rounds:
        later = merged.select(F.col("node").alias("root"), F.col("root").alias("later"))
        merged = rounds.pop().join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    merged = stored(merged)
    least = merged.groupBy("root").agg(F.min("node").alias("component"))
    return merged.join(least, "root").select("node", "component")
