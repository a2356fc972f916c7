"""Merkle manifest of a dataset, with a proof for every row found by pointer jumping.

Rows are leaves.  Every group of rows has a tree of its own, and the trees' tops are
the leaves of one more tree, whose top is the root of the dataset.  A node knows the
step towards its parent: its place in the parent's run and the digests beside it.
Joining the nodes with the ancestors they point to doubles the distance covered, so a
proof of ``n`` steps takes about ``log2(n)`` joins.  All hashing runs in Spark's own
functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import saved
from eddy.operators.relational import global_rank
from eddy.operators.scan import bucket_layout, row_number_by_key

RUN = 8  # consecutive nodes that share a parent
_HEX = 64  # characters of a digest
# Ancestors up to this number are sent to all tasks (a few megabytes).  They are few exactly
# when many nodes point to each of them, so a shuffle would meet hot keys.
_FEW_ANCESTORS = 20_000
_ROWS_PER_RANGE = 1 << 14
_STEPS = "array<struct<place:int,beside:binary>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts written one after another, as lower-case hexadecimal text."""
    return F.sha2(F.concat(*[p.cast("binary") for p in parts]), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that no two rows read alike; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    """Digest of a row's values in the given order."""
    return digest(*[field(v) for v in values])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the digests of its proof."""
    def up(below: Column, step: Column) -> Column:
        beside = F.lower(F.hex(step["beside"]))
        cut = step["place"] * _HEX
        return F.sha2(F.concat(F.substring(beside, F.lit(1), cut), below,
                               F.substring(beside, cut + 1, F.length(beside))).cast("binary"), 256)
    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """Digest of all digests of a proof, from the leaf to the root."""
    return F.sha2(F.lower(F.hex(F.aggregate(proof, F.lit(b""), lambda all_, s: F.concat(all_, s["beside"]))))
                  .cast("binary"), 256)


def _runs(nodes: DataFrame, *carried: str) -> DataFrame:
    """Runs of consecutive nodes: (tree, run, digests, members, alone).

    Run 0 has one member only if its tree has no other node at this level: that node is the tree's top.
    """
    members = F.sort_array(F.collect_list(F.struct((F.col("at") % RUN).cast("int").alias("place"), "digest", *carried)))
    return (nodes.groupBy("tree", F.floor(F.col("at") / RUN).alias("run")).agg(members.alias("members"))
            .withColumn("digests", F.array_join(F.col("members.digest"), ""))
            .withColumn("alone", (F.col("run") == 0) & (F.size("members") == 1)))


def _parents(runs: DataFrame) -> DataFrame:
    top = F.col("members")[0]["digest"]
    return runs.select("tree", F.col("run").alias("at"),
                       F.when(F.col("alone"), top).otherwise(F.sha2(F.col("digests").cast("binary"), 256)).alias("digest"))


def _step(place: Column) -> Column:
    """Step from the member at ``place`` to its run's parent; a tree's top passes through unchanged."""
    others = F.concat(F.substring(F.col("digests"), F.lit(1), place * _HEX),
                      F.substring(F.col("digests"), (place + 1) * _HEX + 1, F.length("digests")))
    step = F.array(F.struct(place.alias("place"), F.unhex(others).alias("beside"))).cast(_STEPS)
    return F.when(F.col("alone"), F.array().cast(_STEPS)).otherwise(step)


def _node(tree: Column, level: int, at: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(level).alias("level"), at.alias("at"))


def _levels(count: int) -> int:
    """Levels of runs above ``count`` leaves until one node is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // RUN), levels + 1
    return levels


def with_proofs(rows: DataFrame, group: str, order: str, leaf: str) -> DataFrame:
    """All columns of ``rows`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds each row's digest.  The rows of a ``group`` form a tree in the sequence
    of ``order``, a whole number; groups follow one another by value, bytewise.  ``proof``
    lists the steps from the leaf to the root: the node's place in its run and the digests
    beside it (32 bytes each).

    Rows without a group form a group that comes first.  Rows without an order number come
    last in their group, and rows that share one follow by digest.  An empty table gives an
    empty result.  The names tree, at and digest may not be columns of ``rows``.
    """
    carried = rows.columns
    # One character in front tells null from text and keeps the order.
    keyed = rows.withColumn("tree", F.coalesce(F.concat(F.lit("1"), F.col(group).cast("string")), F.lit("0")))
    keyed = saved(keyed.withColumn("digest", F.col(leaf)), "leaves")
    number = F.col(order)
    placed = row_number_by_key(keyed, ["tree"], [number.asc_nulls_last(), F.col("digest")], number, "at",
                               bucket_layout(keyed, number, _ROWS_PER_RANGE))
    leaves = saved(_runs(placed.withColumn("at", F.col("at") - 1), *[F.col(c).alias(f"row_{c}") for c in carried]),
                   "leaf-runs")
    height = 1 + _levels((leaves.agg(F.max("run")).first()[0] or 0) + 1)

    steps, nodes = [], _parents(leaves)
    no_subroot = F.lit(None).cast("string")
    for level in range(1, height):
        runs = saved(_runs(nodes), "tree-runs")
        steps.append(runs.select("tree", "run", "digests", "alone", F.explode("members").alias("m")).select(
            _node(F.col("tree"), level, F.col("run") * RUN + F.col("m.place")).alias("node"),
            _node(F.col("tree"), level + 1, F.col("run")).alias("up"), _step(F.col("m.place")).alias("steps"),
            no_subroot.alias("subroot")))
        nodes = _parents(runs)
    # The tops of all trees are the leaves of the last tree.
    tops = saved(global_rank(nodes.select("tree", "digest"), ["tree"], "at"), "tree-tops")
    nodes = tops.select(F.lit("").alias("tree"), (F.col("at") - 1).alias("at"), "digest", F.col("tree").alias("name"))
    upper = height
    names = ["name"]
    for _ in range(max(1, _levels(tops.count()))):
        runs = saved(_runs(nodes, *names), "top-runs")
        member = runs.select("tree", "run", "digests", "alone", F.explode("members").alias("m"))
        here = (_node(F.col("m.name"), height, F.lit(0).cast("long")) if names else
                _node(F.col("tree"), upper, F.col("run") * RUN + F.col("m.place")))
        steps.append(member.select(here.alias("node"), _node(F.col("tree"), upper + 1, F.col("run")).alias("up"),
                                   _step(F.col("m.place")).alias("steps"),
                                   (F.col("m.digest") if names else no_subroot).alias("subroot")))
        nodes, names, upper = _parents(runs), [], upper + 1
    root = (nodes.first() or {"digest": None})["digest"]

    paths = _jumped(saved(reduce(DataFrame.unionByName, steps), "steps"), upper)
    members = leaves.join(paths.where(F.col("node.level") == 1).select(
        F.col("node.tree").alias("tree"), F.col("node.at").alias("run"), F.col("steps").alias("above"), "subroot"),
        ["tree", "run"]).select("digests", "alone", "above", "subroot", F.explode("members").alias("m"))
    return members.select(*[F.col("m")[f"row_{c}"].alias(c) for c in carried], "subroot", F.lit(root).alias("root"),
                          F.concat(_step(F.col("m.place")), "above").alias("proof"))


def _jumped(nodes: DataFrame, top: int) -> DataFrame:
    """Every node with all steps to the root at level ``top``.

    Before each join a node's steps reach ``distance`` levels up (or the root); the node it points to has
    the next ones.  After it they reach twice as far.
    """
    distance = 1
    while distance < top - 1:
        # Only nodes that are that far up can be pointed to.
        ancestors = nodes.where(F.col("node.level") > distance).select(
            F.col("node").alias("up"), F.col("up").alias("next_up"), F.col("steps").alias("next_steps"),
            F.col("subroot").alias("next_subroot"))
        if ancestors.limit(_FEW_ANCESTORS + 1).count() <= _FEW_ANCESTORS:
            ancestors = F.broadcast(ancestors)
        nodes = saved(nodes.join(ancestors, "up", "left").select(
            "node", F.coalesce("next_up", "up").alias("up"),
            F.concat("steps", F.coalesce("next_steps", F.array().cast(_STEPS))).alias("steps"),
            F.coalesce("subroot", "next_subroot").alias("subroot")), "jumps")
        distance *= 2
    return nodes
