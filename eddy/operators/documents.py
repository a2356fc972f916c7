"""Document collections as tables: sharded layout and ordered bulk changes.

A collection is a table with a string ``_id`` and typed fields.  Changes come
as a table of requests (index, create, update, delete) ordered per document by
(batch, position).  Requests for one document apply in order and each sees the
effect of the earlier ones; documents are independent of each other.

The bulk apply is set-based:

* whether a document exists before a request is the value written by the last
  earlier request that sets existence (index/create: yes, delete: no), found
  with the skew-safe ordered scan, else whether it was in the collection;
* the final value of every field is the one written by the latest successful
  request that wrote it (the collection itself counts as the earliest write),
  a ``max_by`` per document that aggregates partially before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions import jsonx
from eddy.operators.scan import bucket_layout, prefix

ACTIONS = ("index", "create", "update", "delete")


def shard_of(routing: Column, shards: int) -> Column:
    """Shard number: the first 8 hex digits of MD5(routing) as an unsigned number, mod ``shards``."""
    head = F.conv(F.substring(F.md5(routing.cast("binary")), 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(shards)).cast("int")


def with_shard(docs: DataFrame, shards: int, routing_field: str = "klass") -> DataFrame:
    """Add ``shard``; the routing value is ``routing_field``, else ``_id``."""
    return docs.withColumn("shard", shard_of(F.coalesce(F.col(routing_field), F.col("_id")), shards))


def _typed(v: Column, key: str, kind: str) -> tuple[Column, Column]:
    """(type is acceptable when present, value) for one body field."""
    t = jsonx.json_type(v, key)
    if kind == "string":
        ok = t.isin("STRING", "VOID")
        val = jsonx.string_field(v, key)
    else:
        ok = t.isin("VOID", *jsonx.INTEGER_TYPES)
        val = jsonx.int_field(v, key)
    return ok, val


def parse_requests(ops: DataFrame, fields: dict[str, str], body: str = "body") -> DataFrame:
    """Add ``body_ok`` and, per field, ``<f>__set`` (key present) and ``<f>__val``."""
    v = jsonx.parse(F.col(body))
    out = ops.withColumn("_b", v)
    ok = jsonx.is_object(F.col("_b"))
    for f, kind in fields.items():
        type_ok, val = _typed(F.col("_b"), f, kind)
        present = jsonx.present(F.col("_b"), f)
        ok = ok & (~present | type_ok)
        out = out.withColumn(f"{f}__set", F.coalesce(present, F.lit(False))).withColumn(f"{f}__val", val)
    return out.withColumn("body_ok", F.coalesce(ok, F.lit(False))).drop("_b")


def bulk_outcomes(docs: DataFrame, ops: DataFrame, fields: dict[str, str],
                  order: tuple[str, str] = ("batch_id", "seq")) -> DataFrame:
    """Every request with ``exists_before`` and its ``outcome``:
    created, updated, deleted, not_found or failed."""
    b, s = order
    # Buckets follow (batch, position), so a hot document's requests inside one
    # large batch still spread over several tasks.
    order_num = F.col(b).cast("decimal(38,0)") * F.lit(1 << 32) + F.col(s)
    layout = bucket_layout(ops, order_num)
    req = parse_requests(ops, fields)
    a = F.col("action")
    ok = F.col("body_ok")
    # Existence after a request, when the request sets it.
    sets = (F.when((a.isin("index", "create")) & ok, F.lit(True))
             .when(a == "delete", F.lit(False)))
    req = req.withColumn("_set", F.when(sets.isNotNull(), F.struct(F.col(b), F.col(s), sets.alias("e"))))
    scanned = prefix(req, ["doc_id"], [F.col(b), F.col(s)], order_num, F.col("_set"), "max",
                     "_last_set", inclusive=False, layout=layout)
    initial = docs.select(F.col("_id").alias("doc_id"), F.lit(True).alias("_initial"))
    j = scanned.join(initial, "doc_id", "left")
    exists = F.coalesce(F.col("_last_set.e"), F.col("_initial"), F.lit(False))
    outcome = (F.when(a == "index", F.when(~ok, "failed").when(exists, "updated").otherwise("created"))
                .when(a == "create", F.when(ok & ~exists, "created").otherwise("failed"))
                .when(a == "update", F.when(ok & exists, "updated").otherwise("failed"))
                .when(a == "delete", F.when(exists, "deleted").otherwise("not_found"))
                .otherwise("failed"))
    return (j.withColumn("exists_before", exists).withColumn("outcome", outcome)
             .drop("_set", "_last_set", "_initial"))


def bulk_apply(docs: DataFrame, ops: DataFrame, fields: dict[str, str], route_field: str = "klass",
               order: tuple[str, str] = ("batch_id", "seq")) -> DataFrame:
    """The collection after applying all requests in order (see module notes)."""
    b, s = order
    outcomes = bulk_outcomes(docs, ops, fields, order)
    pos = F.struct(F.lit(1).alias("o"), F.col(b).alias("b"), F.col(s).alias("s"))
    a, out = F.col("action"), F.col("outcome")
    full = a.isin("index", "create") & out.isin("created", "updated")
    patch = (a == "update") & (out == "updated")
    writes = outcomes.select(
        "doc_id", pos.alias("_pos"),
        F.when(out.isin("created", "updated", "deleted"), out != "deleted").alias("_exists"),
        *[F.when(full | (patch & F.col(f"{f}__set")), F.lit(True)).alias(f"{f}__w") for f in fields],
        *[F.col(f"{f}__val").alias(f) for f in fields],
        F.when(full, F.lit(True)).alias(f"{route_field}__w"), F.col(route_field))
    start = docs.select(
        F.col("_id").alias("doc_id"),
        F.struct(F.lit(0).alias("o"), F.lit(None).cast(outcomes.schema[b].dataType).alias("b"),
                 F.lit(None).cast(outcomes.schema[s].dataType).alias("s")).alias("_pos"),
        F.lit(True).alias("_exists"),
        *[F.lit(True).alias(f"{f}__w") for f in fields], *[F.col(f) for f in fields],
        F.lit(True).alias(f"{route_field}__w"), F.col(route_field))
    allw = start.unionByName(writes)

    def latest(col: str, written: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col(written), F.col("_pos")))

    final = allw.groupBy("doc_id").agg(
        F.max_by(F.col("_exists"), F.when(F.col("_exists").isNotNull(), F.col("_pos"))).alias("_alive"),
        *[latest(f, f"{f}__w").alias(f) for f in fields],
        latest(route_field, f"{route_field}__w").alias(route_field))
    return (final.where(F.col("_alive"))
                 .select(F.col("doc_id").alias("_id"), *fields, route_field))
