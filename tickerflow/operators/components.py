"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.sources.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of the links (a, b); component is its smallest node.

    Randomised contraction: in every round each node joins whichever of itself and its neighbours
    comes first in that round's random order, and the graph shrinks to the chosen nodes. The number
    of nodes falls by a constant factor a round whatever the graph's shape, and a round needs only
    aggregations that combine before the shuffle and joins that can be split at hot nodes.
    Null ends and links from a node to itself are ignored.
    """
    links = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").distinct())
    rounds = []
    while not links.isEmpty():
        turn = F.lit(len(rounds))
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.min_by("b", F.xxhash64("b", turn)).alias("b"))
        first = F.xxhash64("b", turn) < F.xxhash64("a", turn)
        joined = stored(near.select(F.col("a").alias("node"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("head")))
        rounds.append(joined)
        heads_a, heads_b = joined.toDF("a", "head_a"), joined.toDF("b", "head_b")
        links = stored(
            links.join(heads_a, "a").join(heads_b, "b")
            .select(F.least("head_a", "head_b").alias("a"), F.greatest("head_a", "head_b").alias("b"))
            .where("a <> b").distinct()
        )
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    top = rounds.pop()
    while rounds:
        above = top.toDF("head", "top")
        top = rounds.pop().join(above, "head", "left").select("node", F.coalesce("top", "head").alias("head"))
    top = stored(top)
    smallest = top.groupBy("head").agg(F.min("node").alias("component"))
    return top.join(smallest, "head").select("node", "component")
