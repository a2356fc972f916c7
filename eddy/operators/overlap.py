"""The most similar sets of every set, by the members that they share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.relational import broadcast_if_small, group_first_n
from eddy.operators.routing import deal_large

SETS_PER_TASK = 256  # sets of one member that meet the member's other sets in one task
_SCALE = 10 ** 18


def _meet(left: DataFrame, right: DataFrame, pairs: int) -> DataFrame:
    """(a, b, alike) for every member that a set of ``left`` shares with one of ``right``.

    ``alike`` tells whether both sets have the same most widespread member.  The sets of a widespread
    member are dealt to several tasks, and the members to more tasks the more ``pairs`` they make.
    """
    parts = F.ceil(F.col("spread") / SETS_PER_TASK).cast("int")
    one = left.select("member", F.pmod(F.xxhash64("owner"), parts).cast("int").alias("part"), F.col("owner").alias("a"),
                      F.col("widest").alias("widest_a"))
    other = right.select("member", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.col("owner").alias("b"),
                         F.col("widest").alias("widest_b"))
    met = deal_large(one, pairs, "member", "part").join(deal_large(other, pairs, "member", "part"), ["member", "part"])
    return met.select("a", "b", (F.col("widest_a") == F.col("widest_b")).alias("alike"))


def most_similar_sets(members: DataFrame, owner: str, member: str, top: int) -> DataFrame:
    """(owner, rank, other, shared, similarity): the ``top`` sets most similar to each one.

    ``members`` holds distinct (owner, member) rows without nulls and is read twice.  ``similarity`` is the number of
    shared members by the number of members in either set.  Only sets that share two members or more
    count.  Equal similarities rank by the other owner.

    Two sets that share two members also share one that is not the most widespread member of both.
    So no pairs are made for a member in the sets where it is the most widespread one; whether both
    sets have the same one is added afterwards.
    """
    rows = members.select(F.col(owner).alias("owner"), F.col(member).alias("member"))
    rows = deal_large(rows, members.count(), "member")
    spread = rows.groupBy("member").agg(F.count(F.lit(1)).alias("spread"))
    rows = rows.join(spread, "member").checkpoint()
    sets = rows.groupBy("owner").agg(F.count(F.lit(1)).alias("size"),
                                     F.max(F.struct("spread", "member"))["member"].alias("widest")).checkpoint()
    possible = sets.count() ** 2 // 2
    sets = broadcast_if_small(sets)
    marked = rows.join(sets.select("owner", "widest"), "owner")
    widest, rest = marked.where("member = widest"), marked.where("member <> widest")
    # A row meets at most the other sets of its member.
    made = rest.agg(F.coalesce(F.sum("spread"), F.lit(0)).alias("n")).first()["n"]
    pairs = _meet(rest, rest, made).where("a < b").unionByName(
        _meet(widest, rest, made).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "alike"))
    if possible > made:  # otherwise most pairs are repeated, and each task adds up its own first
        pairs = deal_large(pairs, made, "a", "b")

    def side(name: str) -> DataFrame:
        return sets.select(F.col("owner").alias(name), F.col("size").alias(f"size_{name}"))

    shared = F.count(F.lit(1)) + F.max(F.col("alike").cast("long"))
    counted = (pairs.groupBy("a", "b").agg(shared.alias("shared")).where("shared >= 2")
               .join(side("a"), "a").join(side("b"), "b").withColumn("either", F.col("size_a") + F.col("size_b") - F.col("shared")))
    both = counted.select("shared", "either", F.inline(F.array(
        F.struct(F.col("a").alias("owner"), F.col("b").alias("other")),
        F.struct(F.col("b").alias("owner"), F.col("a").alias("other")))))
    best = group_first_n(both, ["owner"], [_exact(F.col("shared"), F.col("either")).desc(), F.col("other")], top, "rank")
    return best.select(F.col("owner").alias(owner), F.col("rank").cast("int").alias("rank"), "other", "shared",
                       (F.col("shared") / F.col("either")).alias("similarity"))


def _exact(shared: Column, either: Column) -> Column:
    """A whole number that orders fractions up to 1 exactly, as long as their denominators stay below 10**9."""
    return F.floor(shared.cast("decimal(19,0)") * F.lit(_SCALE).cast("decimal(19,0)") / either.cast("decimal(19,0)"))
