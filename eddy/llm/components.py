"""Connected components of a graph given as pairs, for graphs of any size.

Alternates two steps that keep connectivity and pull every node towards the
smallest node it can reach: link all larger neighbours of a node to its
smallest one, then all smaller ones.  Long chains shorten by a factor in every
round, and nothing but one count leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import saved


def _star(pairs: DataFrame, larger: bool) -> DataFrame:
    """Rewire each node's larger (or smaller) neighbours to its smallest neighbour.

    ``pairs`` holds (a, b) with a > b.
    """
    both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger:
        both = both.union(pairs.select(F.col("b").alias("u"), F.col("a").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = both.join(low, "u")
    if larger:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = (joined.select(F.explode(F.array("u", "v")).alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(pairs: DataFrame, most_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``pairs`` (columns a and b, longs).

    ``component`` is the smallest node reachable.  Pairs with a null are left
    out; a pair of a node with itself reports that node alone.  Raises if the
    rounds do not suffice, which a graph of 2**60 nodes would need.
    """
    clean = saved(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a is not null and b is not null").distinct(), "links")
    links, before = clean.where("a > b"), None
    for _ in range(most_rounds):
        links = saved(_star(_star(links, larger=True), larger=False), "links")
        # A finished graph is a set of stars, which the steps leave as they are.
        state = links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")),
                          F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == before:
            break
        before = state
    else:
        raise RuntimeError("the components did not settle")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = found.select(F.col("component").alias("node"), "component")
    alone = clean.where("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(roots).union(alone).groupBy("node").agg(F.min("component").alias("component"))
