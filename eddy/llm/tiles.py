"""Compare the members of a group with each other, in tiles of bounded size.

A group is cut into parts.  A tile holds two parts, or one part on its own, so no
task holds more however large the group is, and no pair becomes a row.  Groups of
several parts are compared in two steps:

1. ``home_tiles``: each part on its own.  A few pivots visit all parts, so that
   members which are alike become connected across the parts.
2. ``open_tiles``: the pairs of parts that the first step left open.  Members that are
   already connected fill parts of their own, and these need not meet each other.

A group of many copies therefore costs in proportion to its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIVOTS = 16  # about so many members of a large group visit all of its parts


def _parts(rows: str, part_rows: int):
    return F.ceil(F.col(rows) / F.lit(part_rows)).cast("int")


def home_tiles(members: DataFrame, part_rows: int) -> DataFrame:
    """(member, family, first, last, own) for ``members`` (member, family): one tile per part of a family."""
    sizes = members.groupBy("family").agg(F.count("*").alias("members"))
    every = F.sequence(F.lit(0), F.col("parts") - 1)
    pivot = (F.col("parts") > 1) & (F.pmod(F.xxhash64("member", F.lit("pivot")), F.col("members")) < PIVOTS)
    home = F.pmod(F.xxhash64("member"), F.col("parts")).cast("int")
    return (members.join(sizes, "family").withColumn("parts", _parts("members", part_rows))
            .select("member", "family", F.explode(F.when(pivot, every).otherwise(F.array(home))).alias("part"))
            .select("member", "family", *(F.col("part").cast("long").alias(c) for c in ("first", "last", "own"))))


def open_tiles(members: DataFrame, connected: DataFrame, part_rows: int) -> DataFrame:
    """Like ``home_tiles``, for all pairs of parts whose members the first step did not connect.

    ``connected`` (node, component) tells which members of ``members`` are connected.
    """
    sizes = members.groupBy("family").agg(F.count("*").alias("members")).where(F.col("members") > part_rows)
    placed = (members.join(sizes.select("family"), "family")
              .join(connected, F.col("member") == F.col("node"), "left")
              .select("member", "family", F.coalesce("component", "member").alias("component")))
    # A component that fills a part gets parts of its own; all others of the family share some.
    large = (placed.groupBy("family", "component").agg(F.count("*").alias("rows"))
             .where(F.col("rows") >= part_rows).select("family", "component", F.lit(True).alias("large")))
    placed = (placed.join(large, ["family", "component"], "left")
              .select("member", "family", F.coalesce("large", F.lit(False)).alias("large"),
                      F.when(F.col("large"), F.col("component")).otherwise(0).alias("component")))
    kinds = ["family", "large", "component"]
    counts = placed.groupBy(kinds).agg(F.count("*").alias("rows")).withColumn("parts", _parts("rows", part_rows))
    number = F.xxhash64("large", "component", "part").alias("own")
    placed = (placed.join(counts, kinds)
              .withColumn("part", F.pmod(F.xxhash64("member"), F.col("parts")).cast("int"))
              .select("member", *kinds, number))
    others = (counts.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("family", F.col("large").alias("other_large"), F.col("component").alias("other_component"),
                      number.alias("other")))
    still_open = ~(F.col("large") & F.col("other_large") & (F.col("component") == F.col("other_component")))
    return (placed.join(others, "family").where(still_open)
            .select("member", "family", F.least("own", "other").alias("first"),
                    F.greatest("own", "other").alias("last"), "own"))


def linked_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the smallest index reachable from each index."""
    root = np.where(linked.any(1), -1, np.arange(len(linked)))
    for start in np.flatnonzero(root < 0).tolist():
        if root[start] >= 0:
            continue
        root[start] = start
        reached = np.array([start])
        while len(reached):
            reached = np.flatnonzero(linked[reached].any(0) & (root < 0))
            root[reached] = start
    return root
