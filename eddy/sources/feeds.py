"""Message-queue records (topic, partition, offset, time, key, value, headers).

Records may be redelivered: a copy has the same (topic, partition, offset) and
the same bytes.  ``distinct_records`` keeps one of each.  Values are UTF-8
JSON decoded leniently through :mod:`eddy.functions.jsonx`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions import jsonx
from eddy.operators.routing import deal_large

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(feed: DataFrame, redelivery_bound: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are identical rows, and every column a job derives
    from a record is a function of it, so on a batch the copies are removed by
    a hash ``distinct`` over the projected columns (partial aggregation before
    the shuffle, no sort).  A stream keeps state keyed by the record id only.
    Apply it after projecting the needed columns, and filter on derived
    columns after it: the aggregate keeps the filter from being pushed below
    the decoding and evaluated once per condition.

    On a stream the de-duplication state holds every record id seen.  When
    copies are known to arrive within ``redelivery_bound`` (for example
    ``"1 hour"``) of the original's ``msg_time``, pass it to let the state
    forget older ids.
    """
    if feed.isStreaming:
        if redelivery_bound:
            return (feed.withWatermark("msg_time", redelivery_bound)
                    .dropDuplicatesWithinWatermark(RECORD_ID))
        return feed.dropDuplicates(RECORD_ID)
    return feed.distinct()


def distinct_records_where(feed: DataFrame, keep: str, rows: int) -> DataFrame:
    """Distinct records (batch) whose boolean column ``keep`` is true.

    ``keep`` is carried through the de-duplication as an aggregate, so the
    filter runs on its value after the shuffle instead of being pushed below
    the decoding, where each condition would decode the record again.
    ``rows`` is the number of records in ``feed``; many are dealt to as many tasks as they need.
    """
    cols = [c for c in feed.columns if c != keep]
    return (deal_large(feed, rows, *cols).groupBy(*cols).agg(F.max(F.coalesce(F.col(keep), F.lit(False))).alias(keep))
            .where(F.col(keep)).drop(keep))


def with_json(feed: DataFrame, value: str = "value", out: str = "_v") -> DataFrame:
    """Add the parsed value (VARIANT, NULL for text that is not JSON)."""
    return feed.withColumn(out, jsonx.parse(F.col(value).cast("string")))


def is_json_object(v: str = "_v") -> Column:
    return jsonx.is_object(F.col(v))


def headers_map(headers: Column) -> Column:
    """Header list as ``map<string,string>`` (values decoded as UTF-8).

    A repeated key keeps its last value and entries with a NULL key are left
    out; NULL headers stay NULL and an empty list gives an empty map.
    """
    kept = F.filter(
        headers,
        lambda e, i: e["key"].isNotNull() & ~F.exists(
            F.slice(headers, i + 2, F.greatest(F.size(headers), F.lit(1))),
            lambda x: x["key"] == e["key"]))
    entries = F.transform(kept, lambda e: F.struct(e["key"].alias("key"),
                                                   e["value"].cast("string").alias("value")))
    return F.when(headers.isNull(), F.lit(None)).otherwise(
        F.map_from_entries(entries).cast("map<string,string>"))


def start_at_timestamp(records: DataFrame, start_ts: Column) -> DataFrame:
    """Per partition, records from the first offset whose time is at or after ``start_ts``.

    The start offsets form a table with one row per topic partition, joined
    back with a broadcast (its size is the number of partitions).
    """
    starts = (records.where(F.col("msg_time") >= start_ts)
              .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    j = records.join(F.broadcast(starts), ["topic", "partition"], "inner")
    return j.where(F.col("offset") >= F.col("_start")).drop("_start")


def bounded(records: DataFrame, stop_offsets: dict[int, int] | int) -> DataFrame:
    """Records before the stop offset (exclusive) of their partition."""
    if isinstance(stop_offsets, int):
        return records.where(F.col("offset") < stop_offsets)
    stop = F.create_map(*[x for p, o in stop_offsets.items() for x in (F.lit(p), F.lit(o))])
    return records.where(F.col("offset") < F.try_element_at(stop, F.col("partition")))
