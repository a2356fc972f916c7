"""Merkle trees and proofs against a plain recursive build (rows made up for the tests)."""

import hashlib

import pytest
from pyspark.sql import functions as F

from eddy.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(digests):
    """(top, proof digests of each leaf from below) of one tree."""
    proofs, owners = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(at, min(at + 8, len(digests))) for at in range(0, len(digests), 8)]
        for run in runs:
            for n in run:
                for leaf in owners[n]:
                    proofs[leaf] += [digests[m] for m in run if m != n]
        owners = [[leaf for n in run for leaf in owners[n]] for run in runs]
        digests = [sha(*[digests[n] for n in run]) for run in runs]
    return digests[0], proofs


def manifest(rows):
    """{leaf: (subroot, root, digest of the proof)}; rows are (id, group, leaf)."""
    groups = {}
    for number, group, leaf in rows:
        groups.setdefault((group is not None, (group or "").encode()), []).append((number is None, number or 0, leaf))
    trees = [(climb([leaf for *_, leaf in sorted(members)]), sorted(members)) for _, members in sorted(groups.items())]
    root, above = climb([top for (top, _), _ in trees])
    return {leaf: (top, root, sha(*below, *beside)) for ((top, proofs), members), beside in zip(trees, above)
            for (*_, leaf), below in zip(members, proofs)}


def sizes_of_groups():
    many = {f"g{i}": 1 + i % 3 for i in range(11)}
    return [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 75, "é": 17, None: 64, "": 2, "Z": 1}, many]


@pytest.mark.parametrize("sizes", sizes_of_groups())
def test_proofs_match_a_recursive_build(spark, sizes):
    rows = [(i * 7 % 101, group, sha(str(group), str(i))) for group, size in sizes.items() for i in range(size)]
    rows += [(None, "en", sha("no id")), (5, "en", sha("repeated id")), (5, "en", sha("again"))] * (len(sizes) > 2)
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumn("other", F.lit("x"))
    wrong = F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(F.col("leaf"))
    got = merkle.with_proofs(df, "lang", "doc_id", "leaf").select(
        "*", merkle.proof_digest(F.col("proof")).alias("digest"), merkle.folded(F.col("leaf"), F.col("proof")).alias("up"),
        merkle.folded(wrong, F.col("proof")).alias("up_wrong")).collect()
    assert {r.leaf: (r.subroot, r.root, r.digest) for r in got} == manifest(rows) and len(got) == len(rows)
    assert all(r.up == r.root and (r.up_wrong == r.root) == (r.doc_id is None or r.doc_id % 2 == 1) for r in got)


def test_row_digests_and_an_empty_table(spark):
    df = spark.createDataFrame([(12, "é|", None)], "a long, b string, c string")
    got = df.select(merkle.row_digest(F.col("a"), F.col("b"), F.col("c"), F.lit("")).alias("d")).first().d
    assert got == sha("2:12", "3:é|", "-", "0:")
    empty = df.where("false").select("a", "b", F.lit("x").alias("leaf"))
    assert merkle.with_proofs(empty, "b", "a", "leaf").count() == 0


def test_many_ancestors_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(merkle, "_FEW_ANCESTORS", 0)
    rows = [(i, "en", sha(str(i))) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    got = merkle.with_proofs(df, "lang", "doc_id", "leaf").select("leaf", "subroot", "root",
                                                                 merkle.proof_digest(F.col("proof")).alias("digest"))
    assert {r.leaf: (r.subroot, r.root, r.digest) for r in got.collect()} == manifest(rows)
