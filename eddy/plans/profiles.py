"""Profile collection jobs: sharded creation, bulk changes and their report,
put/get/update/delete requests, term buckets and SQL over the collection."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.documents import bulk_apply, bulk_outcomes, with_shard
from eddy.operators.relational import first_n, global_rank
from eddy.session import new_run_folder
from eddy.tables import table

FIELDS = {"name": "string", "tag": "string", "age": "long", "score": "long"}
DOC_COLUMNS = ["_id", "name", "tag", "age", "score", "klass"]
SHARDS = 3


def _profiles(spark, base):
    return table(spark, base, "profiles").select(*DOC_COLUMNS)


def _ops(spark, base):
    return table(spark, base, "profile_ops")


def create_collection(spark: SparkSession, name: str, docs: DataFrame,
                      shards: int = SHARDS) -> bool:
    """Create the collection as a table partitioned by shard; an existing one is left unchanged.

    The catalog owns the table's files and removes them when it is dropped.
    Returns True when the collection was created by this call.
    """
    if spark.catalog.tableExists(name):
        return False
    (with_shard(docs, shards).write.mode("errorifexists").partitionBy("shard")
     .saveAsTable(name))
    return True


def change_collection(spark: SparkSession, name: str, requests: DataFrame, new_name: str) -> bool:
    """Store collection ``name`` with ``requests`` applied in order as ``new_name``.

    The old collection stays readable until it is dropped, and the next batch of
    requests starts from the new one.  Returns False if ``new_name`` exists.
    """
    return create_collection(spark, new_name, bulk_apply(spark.table(name).select(*DOC_COLUMNS), requests, FIELDS))


def drop_collection(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def profile_index_create(spark: SparkSession, base: str) -> DataFrame:
    """Create the three-shard profile collection routed by class (idempotently).

    Creating it a second time changes nothing.  The collection is returned as
    stored, with its shard column.
    """
    name = "eddy_profiles_" + uuid.uuid4().hex[:12]
    create_collection(spark, name, _profiles(spark, base))
    create_collection(spark, name, _profiles(spark, base))
    return spark.table(name).select(*DOC_COLUMNS, F.col("shard").cast("int"))


PROFILE_INDEX_CREATE_SQL = """
SELECT _id, name, tag, age, score, klass,
       CAST(CAST(('0x' || substr(md5(coalesce(klass, _id)), 1, 8)) AS UBIGINT) % 3 AS INTEGER) AS shard
FROM profiles
"""


def profile_bulk_apply(spark: SparkSession, base: str) -> DataFrame:
    """Apply the ordered bulk change batches and write the new collection as a new snapshot."""
    new = bulk_apply(_profiles(spark, base), _ops(spark, base), FIELDS)
    path = new_run_folder(spark, "profile_bulk_apply")
    new.write.parquet(path)
    return spark.read.parquet(path)


def profile_bulk_report(spark: SparkSession, base: str) -> DataFrame:
    """Outcome of every bulk item; a failed item does not stop the others."""
    r = bulk_outcomes(_profiles(spark, base), _ops(spark, base), FIELDS)
    return r.select("op_id", "batch_id", "seq", "doc_id", "action", "outcome")


def profile_put(spark: SparkSession, base: str) -> DataFrame:
    """Insert or fully replace documents from the ``index`` requests."""
    ops = _ops(spark, base).where(F.col("action") == "index")
    return bulk_apply(_profiles(spark, base), ops, FIELDS)


def profile_partial_update(spark: SparkSession, base: str) -> DataFrame:
    """Apply ``update`` requests: given fields overwrite, the rest is kept."""
    ops = _ops(spark, base).where(F.col("action") == "update")
    return bulk_apply(_profiles(spark, base), ops, FIELDS)


def profile_delete(spark: SparkSession, base: str) -> DataFrame:
    """Remove documents named by ``delete`` requests; absent ids are ignored."""
    ids = _ops(spark, base).where(F.col("action") == "delete").select(F.col("doc_id").alias("_id"))
    return _profiles(spark, base).join(ids, "_id", "left_anti")


PROFILE_DELETE_SQL = """
SELECT * FROM profiles WHERE _id NOT IN (SELECT doc_id FROM profile_ops WHERE action = 'delete')
"""


def profile_get(spark: SparkSession, base: str) -> DataFrame:
    """Fetch by id: every requested id with ``found`` and the document's fields."""
    ids = _ops(spark, base).select("doc_id").distinct()
    docs = _profiles(spark, base).withColumnRenamed("_id", "doc_id").withColumn("_found", F.lit(True))
    j = ids.join(docs, "doc_id", "left")
    return j.select("doc_id", F.coalesce("_found", F.lit(False)).alias("found"),
                    "name", "tag", "age", "score", "klass")


PROFILE_GET_SQL = """
SELECT r.doc_id, p._id IS NOT NULL AS found, p.name, p.tag, p.age, p.score, p.klass
FROM (SELECT DISTINCT doc_id FROM profile_ops) r LEFT JOIN profiles p ON p._id = r.doc_id
"""


def profile_get_fields(spark: SparkSession, base: str) -> DataFrame:
    """Fetch only ``name`` and ``age`` of the requested documents that exist."""
    ids = _ops(spark, base).select(F.col("doc_id").alias("_id"))
    return _profiles(spark, base).join(ids, "_id", "left_semi").select("_id", "name", "age")


PROFILE_GET_FIELDS_SQL = """
SELECT _id, name, age FROM profiles WHERE _id IN (SELECT doc_id FROM profile_ops)
"""


def _age_buckets(spark, base, *aggs):
    p = _profiles(spark, base).where(F.col("age").isNotNull())
    g = p.groupBy("age").agg(F.count(F.lit(1)).alias("doc_count"), *aggs)
    ranked = global_rank(g, [F.col("doc_count").desc(), F.col("age")])
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def profile_terms_count(spark: SparkSession, base: str) -> DataFrame:
    """Document count per age, all buckets, ranked by count then age."""
    return _age_buckets(spark, base).select("age", "doc_count", "rank")


PROFILE_TERMS_COUNT_SQL = """
SELECT age, count(*) AS doc_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, age) AS INTEGER) AS rank
FROM profiles WHERE age IS NOT NULL GROUP BY age
"""


def profile_terms_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Per age bucket: count and mean/min/max score, ranked like the count buckets."""
    return _age_buckets(spark, base, F.avg("score").alias("avg_score"), F.min("score").alias("min_score"),
                        F.max("score").alias("max_score")).select(
        "age", "doc_count", "avg_score", "min_score", "max_score", "rank")


PROFILE_TERMS_METRICS_SQL = """
SELECT age, count(*) AS doc_count, avg(score) AS avg_score, min(score) AS min_score, max(score) AS max_score,
       CAST(row_number() OVER (ORDER BY count(*) DESC, age) AS INTEGER) AS rank
FROM profiles WHERE age IS NOT NULL GROUP BY age
"""


def profile_terms_sum(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Score sum for the ``top`` exact names with the most documents."""
    p = _profiles(spark, base).where(F.col("name").isNotNull())
    g = p.groupBy("name").agg(F.count(F.lit(1)).alias("doc_count"),
                              F.coalesce(F.sum("score").cast("double"), F.lit(0.0)).alias("sum_score"))
    best = first_n(g, [F.col("doc_count").desc(), F.col("name")], top)
    ranked = global_rank(best, [F.col("doc_count").desc(), F.col("name")])
    return ranked.select("name", "doc_count", "sum_score", F.col("rank").cast("int").alias("rank"))


PROFILE_TERMS_SUM_SQL = """
SELECT name, count(*) AS doc_count, coalesce(CAST(sum(score) AS DOUBLE), 0.0) AS sum_score,
       CAST(row_number() OVER (ORDER BY count(*) DESC, name) AS INTEGER) AS rank
FROM profiles WHERE name IS NOT NULL GROUP BY name ORDER BY doc_count DESC, name LIMIT 10
"""

# The SQL a user runs against the collection; ``{view}`` is its temporary view.
OLDEST_PROFILES_QUERY = """
SELECT CAST(row_number() OVER (ORDER BY age DESC NULLS LAST, _id) AS INT) AS rank, _id, name, age
FROM (SELECT _id, name, age FROM {view} ORDER BY age DESC NULLS LAST, _id LIMIT 5)
"""


def profile_sql_top(spark: SparkSession, base: str) -> DataFrame:
    """SQL over the collection: the five oldest profiles (NULL ages last, ties by id)."""
    view = "profiles_" + uuid.uuid4().hex[:12]
    _profiles(spark, base).createOrReplaceTempView(view)
    return spark.sql(OLDEST_PROFILES_QUERY.format(view=view))


PROFILE_SQL_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC NULLS LAST, _id) AS INTEGER) AS rank, _id, name, age
FROM (SELECT _id, name, age FROM profiles ORDER BY age DESC NULLS LAST, _id LIMIT 5)
"""
