"""A stored document collection that is created, changed in runs, searched and dropped.

It consists of catalog tables: the documents by shard, and the terms of one text field with
how often each document has them.  A search reads the terms it asks for and the documents it
finds, not the texts of the whole collection.  A run of changes stores the collection anew under
the next number and analyses only documents that the run may have changed.  A collection counts
from the moment when its last table is complete, so a run that breaks off changes nothing.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.documents import bulk_apply, with_shard
from eddy.operators.search import B, K1, SCORE_PLACES, query_terms, terms_col

TERM_PARTS = 16  # folders that the terms are dealt to; a search reads those of its terms


class Collection:
    """The collection ``name``, whose documents have an ``_id``, the typed ``fields`` and a routing field."""

    def __init__(self, spark: SparkSession, name: str, fields: dict[str, str], text: str = "name",
                 route: str = "klass", shards: int = 3):
        self.spark, self.name, self.fields = spark, name, fields
        self.text, self.route, self.shards = text, route, shards
        self._stored: list[int] = []  # versions stored by this object

    def _table(self, kind: str, version: int) -> str:
        return f"{self.name}_{kind}_{version}"

    def _versions(self) -> list[int]:
        """Versions that have any table; the last complete one is the collection."""
        names = [t.name for t in self.spark.catalog.listTables(pattern=f"{self.name.lower()}_*")]
        return sorted({int(n.rsplit("_", 1)[1]) for n in names})

    def version(self) -> int:
        """Number of the current version; 0 if the collection does not exist."""
        return max((v for v in self._versions() if self.spark.catalog.tableExists(self._table("terms", v))), default=0)

    def documents(self) -> DataFrame:
        """The documents as stored, with their shard."""
        return self.spark.table(self._table("documents", self.version())).drop("_terms").withColumn(
            "shard", F.col("shard").cast("int"))

    def create(self, docs: DataFrame) -> bool:
        """Store ``docs`` as the collection; False if it exists, which is then left as it is."""
        if self.version():
            return False
        self._store(docs, 1)
        return True

    def change(self, requests: DataFrame) -> None:
        """Apply ordered index, create, update and delete requests to the stored collection."""
        now = self.version()
        columns = ["_id", *self.fields, self.route]
        changed = requests.select(F.col("doc_id").alias("_id")).distinct()
        docs = bulk_apply(self.spark.table(self._table("documents", now)).select(*columns), requests, self.fields, self.route)
        self._store(docs, now + 1, changed)
        if now in self._stored:
            self._drop(now)

    def _store(self, docs: DataFrame, version: int, changed: DataFrame | None = None) -> None:
        self._drop(version)  # what a broken run has left
        self._stored.append(version)
        counted = with_shard(docs, self.shards, self.route).withColumn(
            "_terms", F.when(F.col(self.text).isNotNull(), F.size(terms_col(self.text))))
        counted.write.partitionBy("shard").saveAsTable(self._table("documents", version))
        new = self.spark.table(self._table("documents", version))
        kept = None
        if changed is not None:
            new = new.join(changed, "_id", "left_semi")
            kept = self.spark.table(self._table("terms", version - 1)).join(changed, "_id", "left_anti")
        terms = (new.select("_id", "_terms", F.explode(terms_col(self.text)).alias("term")).groupBy("_id", "_terms", "term")
                 .agg(F.count(F.lit(1)).alias("times")).withColumn("part", self._part(F.col("term"))))
        terms = terms if kept is None else terms.unionByName(kept)
        (terms.repartitionByRange("part", "term", "_id").sortWithinPartitions("part", "term")
         .write.partitionBy("part").saveAsTable(self._table("terms", version)))

    @staticmethod
    def _part(term):
        return F.pmod(F.xxhash64(term), F.lit(TERM_PARTS)).cast("int")

    def search(self, text: str) -> DataFrame:
        """Documents whose text field has any term of ``text``, with their shard and BM25 ``_score``."""
        version, terms = self.version(), query_terms(self.spark, text)
        places = self.spark.table(self._table("terms", version))
        parts = [r.part for r in self.spark.createDataFrame([(t,) for t in terms], "term string").select(
            self._part(F.col("term")).alias("part")).distinct().collect()]
        places = places.where(F.col("part").isin(parts) & F.col("term").isin(terms))
        size = self.spark.table(self._table("documents", version)).agg(F.count("_terms").alias("n"),
                                                                      F.avg("_terms").alias("length")).first()
        having = {r.term: r["count"] for r in places.groupBy("term").count().collect()}  # at most the query's terms
        weight = F.lit(0.0)
        for term, n in having.items():
            weight = F.when(F.col("term") == term, math.log(1 + (size.n - n + 0.5) / (n + 0.5))).otherwise(weight)
        norm = K1 * (1 - B + B * F.col("_terms") / F.lit(size.length or 1.0))
        scores = places.groupBy("_id").agg(
            F.round(F.sum(weight * F.col("times") * (K1 + 1) / (F.col("times") + norm)), SCORE_PLACES).alias("_score"))
        return self.documents().join(scores, "_id")

    def _drop(self, version: int) -> None:
        for kind in ("documents", "terms"):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._table(kind, version)}")

    def drop(self) -> None:
        """Remove the collection; it can be created again."""
        for version in self._versions():
            self._drop(version)
