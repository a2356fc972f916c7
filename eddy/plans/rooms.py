"""Live-room topic jobs: decoding and ingest, daily figures, hourly gift
leaderboards, viewer estimates, running room metrics and topic reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions import jsonx
from eddy.functions.temporal import utc_date_of_ms, utc_hour_of_ms
from eddy.operators.relational import group_first_n
from eddy.operators.scan import bucket_layout
from eddy.operators.state import running_total
from eddy.session import new_run_folder
from eddy.sources.feeds import bounded, distinct_records, distinct_records_where, start_at_timestamp
from eddy.sources.lines import LAST_MS
from eddy.streaming.runner import batch_folder_writer, read_batches, run_append_to_files, run_available_now
from eddy.streaming.state import carried_running_sum, running_sum_stream
from eddy.tables import spread, table, table_stream


def _feed(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "room_feed")


def _feed_for_decoding(spark: SparkSession, base: str, *cols: str) -> DataFrame:
    """The needed topic columns, spread over all cores before JSON decoding."""
    return spread(_feed(spark, base).select(*cols))


def room_events(feed: DataFrame) -> DataFrame:
    """Decode room messages: ``type``, ``uid``, ``vid`` (strings), ``ts`` (integer ms),
    ``gift_value`` (integer or digit string) and ``is_object``."""
    return jsonx.decode(feed, F.col("value").cast("string"), {
        "is_object": lambda v: jsonx.is_object_text(F.col("value").cast("string"), v),
        "type": lambda v: jsonx.string_field(v, "type"),
        "uid": lambda v: jsonx.string_field(v, "uid"),
        "vid": lambda v: jsonx.string_field(v, "vid"),
        "ts": lambda v: jsonx.int_field(v, "ts"),
        "gift_value": lambda v: jsonx.int_or_digits(v, "value"),
        # The gift value is absent or JSON null, rather than of a wrong type.
        "no_value": lambda v: ~jsonx.present(v, "value") | jsonx.is_null_value(v, "value"),
    })


def _kept(spark: SparkSession, base: str) -> DataFrame:
    """Distinct records that are JSON objects with a string vid and an integer ts."""
    ev = room_events(_feed_for_decoding(spark, base, "topic", "partition", "offset", "value"))
    keep = F.col("is_object") & F.col("vid").isNotNull() & F.col("ts").isNotNull()
    return distinct_records_where(
        ev.select("topic", "partition", "offset", "type", "uid", "vid", "ts", "gift_value", keep.alias("_ok")),
        "_ok", _feed(spark, base).count())


_KEPT_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS s FROM room_feed),
j AS (SELECT *, try_cast(s AS JSON) AS js FROM d),
k AS (SELECT *, json_type(js, '$.type') AS t_type, json_type(js, '$.vid') AS t_vid,
             json_type(js, '$.ts') AS t_ts, json_type(js, '$.value') AS t_val, json_type(js, '$.uid') AS t_uid
      FROM j WHERE json_type(js) = 'OBJECT'),
e AS (SELECT *, CASE WHEN t_type = 'VARCHAR' THEN js ->> '$.type' END AS type,
             CASE WHEN t_uid = 'VARCHAR' THEN js ->> '$.uid' END AS uid,
             js ->> '$.vid' AS vid, CAST(js ->> '$.ts' AS BIGINT) AS ts,
             CASE WHEN t_val IN ('BIGINT', 'UBIGINT') THEN CAST(js ->> '$.value' AS BIGINT)
                  WHEN t_val = 'VARCHAR' AND regexp_full_match(js ->> '$.value', '[0-9]+')
                  THEN try_cast(js ->> '$.value' AS BIGINT) END AS gv
      FROM k WHERE t_vid = 'VARCHAR' AND t_ts IN ('BIGINT', 'UBIGINT'))
"""


def room_daily_kpi(spark: SparkSession, base: str) -> DataFrame:
    """Per room and UTC day: records, likes, follows, gifts, gift value, distinct viewers."""
    k = _kept(spark, base).withColumn("day", utc_date_of_ms(F.col("ts")))
    is_gift = F.col("type") == "gift"
    return k.groupBy("vid", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("type") == "like").alias("likes"),
        F.count_if(F.col("type") == "follow").alias("follows"),
        F.count_if(is_gift).alias("gifts"),
        F.coalesce(F.sum(F.when(is_gift, F.coalesce("gift_value", F.lit(0)))), F.lit(0))
        .cast("long").alias("gift_total"),
        F.count_distinct("uid").alias("viewers"))


ROOM_DAILY_KPI_SQL = _KEPT_SQL + """
SELECT vid, CAST(make_timestamp(ts * 1000) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE type = 'like') AS likes, count(*) FILTER (WHERE type = 'follow') AS follows,
       count(*) FILTER (WHERE type = 'gift') AS gifts,
       CAST(coalesce(sum(CASE WHEN type = 'gift' THEN coalesce(gv, 0) END), 0) AS BIGINT) AS gift_total,
       count(DISTINCT uid) AS viewers
FROM e GROUP BY 1, 2
"""


def room_viewers_approx(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct viewers per room and UTC day.

    A HyperLogLog sketch with 2**lg_k buckets (relative standard error about
    1.04 / 2**(lg_k/2), 0.8 % for the default) is kept per group and partition
    and merged after the shuffle, so memory stays a few kilobytes per group
    whatever the number of viewers.  Small groups are held as exact lists
    inside the sketch, so counts of 0 and 1 (and other small counts) are exact.
    """
    k = _kept(spark, base).withColumn("day", utc_date_of_ms(F.col("ts")))
    return k.groupBy("vid", "day").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)), F.lit(0))
        .cast("double").alias("viewers_est"))


def room_gift_leaderboard_hourly(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Each UTC hour's ``top`` rooms by gift value (ties by room id)."""
    g = (_kept(spark, base).where(F.col("type") == "gift")
         .withColumn("hour_start", utc_hour_of_ms(F.col("ts")))
         .groupBy("hour_start", "vid")
         .agg(F.count(F.lit(1)).alias("gifts"),
              F.sum(F.coalesce("gift_value", F.lit(0))).cast("long").alias("gift_total")))
    ranked = group_first_n(g, ["hour_start"], [F.col("gift_total").desc(), F.col("vid")], top, "rank")
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "vid", "gifts",
                         "gift_total")


ROOM_GIFT_LEADERBOARD_HOURLY_SQL = _KEPT_SQL + """,
g AS (SELECT make_timestamp((ts // 3600000) * 3600000 * 1000) AS hour_start, vid, count(*) AS gifts,
             CAST(sum(coalesce(gv, 0)) AS BIGINT) AS gift_total FROM e WHERE type = 'gift' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hour_start ORDER BY gift_total DESC, vid) AS rank FROM g)
SELECT hour_start, CAST(rank AS INTEGER) AS rank, vid, gifts, gift_total FROM r WHERE rank <= 10
"""


def room_feed_json_fields(spark: SparkSession, base: str) -> DataFrame:
    """Typed fields of room messages, by name (VARIANT) and by JSON path (``$.note``)."""
    feed = _feed_for_decoding(spark, base, "topic", "partition", "offset", "value")
    note = F.get_json_object(F.col("value").cast("string"), "$.note")
    ev = room_events(feed).select("topic", "partition", "offset", "is_object", "type", "uid", "vid",
                                  F.coalesce("gift_value", F.lit(0)).alias("gift_value"), "ts",
                                  F.length(note).alias("note_len"))
    return distinct_records_where(ev, "is_object", _feed(spark, base).count()).select(
        "partition", "offset", "type", "uid", "vid", "gift_value", "ts", "note_len")


ROOM_FEED_JSON_FIELDS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS s FROM room_feed),
j AS (SELECT *, try_cast(s AS JSON) AS js FROM d)
SELECT "partition", "offset",
       CASE WHEN json_type(js, '$.type') = 'VARCHAR' THEN js ->> '$.type' END AS type,
       CASE WHEN json_type(js, '$.uid') = 'VARCHAR' THEN js ->> '$.uid' END AS uid,
       CASE WHEN json_type(js, '$.vid') = 'VARCHAR' THEN js ->> '$.vid' END AS vid,
       coalesce(CASE WHEN json_type(js, '$.value') IN ('BIGINT', 'UBIGINT') THEN CAST(js ->> '$.value' AS BIGINT)
                     WHEN json_type(js, '$.value') = 'VARCHAR' AND regexp_full_match(js ->> '$.value', '[0-9]+')
                     THEN try_cast(js ->> '$.value' AS BIGINT) END, 0) AS gift_value,
       CASE WHEN json_type(js, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(js ->> '$.ts' AS BIGINT) END AS ts,
       CAST(length(js ->> '$.note') AS INTEGER) AS note_len
FROM j WHERE json_type(js) = 'OBJECT'
"""


def _ingest_split(batch: DataFrame) -> DataFrame:
    ev = room_events(batch)
    value_ok = F.col("no_value") | F.col("gift_value").isNotNull()
    valid = (F.col("is_object") & F.col("type").isNotNull() & F.col("uid").isNotNull()
             & F.col("vid").isNotNull() & F.col("ts").between(-LAST_MS, LAST_MS) & value_ok)
    return ev.withColumn("valid", F.coalesce(valid, F.lit(False)))


def ingest_room_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch: valid events partitioned by UTC event day, invalid
    records with their raw value to quarantine.  Overwrites the batch's own
    folders, so a replayed batch is written once."""
    split = _ingest_split(spread(batch)).persist()
    try:
        valid = split.where("valid").select(
            "partition", "offset", "msg_time", "type", "uid", "vid", "gift_value",
            F.timestamp_millis("ts").alias("event_time"),
            utc_date_of_ms(F.col("ts")).alias("event_day"))
        batch_folder_writer(f"{path}/events", ["event_day"])(valid, batch_id)
        bad = split.where(~F.col("valid")).select("topic", "partition", "offset", "value")
        batch_folder_writer(f"{path}/quarantine")(bad, batch_id)
    finally:
        split.unpersist()


def room_feed_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Decode the room topic as a stream into a clean event table partitioned by
    UTC event day; invalid records go to quarantine with their raw value.

    Redelivered copies are dropped by the stream's de-duplication state, and
    the checkpoint plus per-batch folders make a restart write each record once.
    """
    path = new_run_folder(spark, "room_feed_ingest")
    stream = distinct_records(table_stream(spark, base, "room_feed"))
    writer = (stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
              .foreachBatch(lambda b, i: ingest_room_batch(b, path, i)))
    run_available_now(writer)
    return read_batches(spark, f"{path}/events").select(
        "partition", "offset", "msg_time", "type", "uid", "vid", "gift_value", "event_time")


ROOM_FEED_INGEST_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", msg_time, decode(value) AS s FROM room_feed),
j AS (SELECT *, try_cast(s AS JSON) AS js FROM d),
k AS (SELECT *, json_type(js, '$.value') AS t_val, js ->> '$.value' AS sv FROM j
      WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.type') = 'VARCHAR' AND json_type(js, '$.uid') = 'VARCHAR'
        AND json_type(js, '$.vid') = 'VARCHAR' AND json_type(js, '$.ts') IN ('BIGINT', 'UBIGINT'))
SELECT "partition", "offset", msg_time, js ->> '$.type' AS type, js ->> '$.uid' AS uid, js ->> '$.vid' AS vid,
       CASE WHEN t_val IN ('BIGINT', 'UBIGINT') THEN CAST(sv AS BIGINT)
            WHEN t_val = 'VARCHAR' THEN try_cast(sv AS BIGINT) END AS gift_value,
       make_timestamp(CAST(js ->> '$.ts' AS BIGINT) * 1000) AS event_time
FROM k WHERE t_val IS NULL OR t_val = 'NULL' OR t_val IN ('BIGINT', 'UBIGINT')
          OR (t_val = 'VARCHAR' AND regexp_full_match(sv, '[0-9]+') AND try_cast(sv AS BIGINT) IS NOT NULL)
"""


def _metric_increment():
    return F.when(F.col("type") == "gift", F.coalesce("gift_value", F.lit(0))).otherwise(1).cast("long")


def room_metric_running(spark: SparkSession, base: str) -> DataFrame:
    """Stream job: running metric per room and interaction type, one row per record.

    The topic is read as a stream; redelivered copies are dropped by state
    keyed on the record id.  Each micro-batch computes its running totals with
    the skew-safe scan and continues them from a per-key totals table carried
    between batches.  A room's records are ordered by (msg_time, partition,
    offset) within a batch; batches follow arrival order.
    """
    path = new_run_folder(spark, "room_metric_running")
    return room_metrics_of_stream(spark, table_stream(spark, base, "room_feed"), path)


def room_metrics_of_stream(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Run the running room metric over a record stream; rows and carried totals go to ``path``."""
    feed = records.select("topic", "partition", "offset", "msg_time", "value")
    write = batch_folder_writer(f"{path}/rows")

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ev = room_events(spread(batch))
        keep = F.col("is_object") & F.col("vid").isNotNull() & F.col("type").isNotNull()
        # Decoded once and kept: the scan reads the rows more than once.
        rows = ev.where(keep).select("partition", "offset", "msg_time", "vid", "type",
                                     _metric_increment().alias("inc")).persist()
        try:
            out = carried_running_sum(rows, batch_id, path, ["vid", "type"], ["msg_time", "partition", "offset"],
                                      F.unix_micros("msg_time"), "inc", ["partition", "offset", "vid", "type"],
                                      "vid string, type string, total long")
            write(out, batch_id)
        finally:
            rows.unpersist()

    run_available_now(distinct_records(feed).writeStream
                      .option("checkpointLocation", f"{path}/_checkpoint").foreachBatch(run_batch))
    return read_batches(spark, f"{path}/rows").select("partition", "offset", "vid", "type", "total")


def room_metric_running_keyed_state(spark: SparkSession, base: str) -> DataFrame:
    """The same stream job with the totals kept in Spark's keyed state store
    (a stateful processor for groups of rooms and types, RocksDB-backed)."""
    feed = table_stream(spark, base, "room_feed").select("topic", "partition", "offset", "msg_time", "value")
    ev = room_events(distinct_records(feed))
    ev = ev.where(F.col("is_object") & F.col("vid").isNotNull() & F.col("type").isNotNull())
    rows = ev.select("partition", "offset", "msg_time", "vid", "type", _metric_increment().alias("inc"))
    totals = running_sum_stream(rows, ["vid", "type"], ["msg_time", "partition", "offset"], "inc",
                                ["partition", "offset", "vid", "type"],
                                "partition int, offset long, vid string, type string, total long")
    path = new_run_folder(spark, "room_metric_running_keyed_state")
    run_append_to_files(totals, path)
    return spark.read.parquet(f"{path}/data")


def room_metric_running_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch recomputation of the running room metric over the whole topic table.

    Records are ordered by (msg_time, partition, offset).  The totals come from
    the skew-safe scan, so the busiest room is spread over many tasks.
    """
    feed = _feed_for_decoding(spark, base, "topic", "partition", "offset", "msg_time", "value")
    inc = _metric_increment()
    ev = room_events(feed)
    keep = F.col("is_object") & F.col("vid").isNotNull() & F.col("type").isNotNull()
    ev = distinct_records_where(
        ev.select("topic", "partition", "offset", "msg_time", "vid", "type", inc.cast("long").alias("_inc"),
                  keep.alias("_ok")), "_ok", _feed(spark, base).count())
    layout = bucket_layout(_feed(spark, base), F.unix_micros("msg_time"))
    out = running_total(ev, ["vid", "type"],
                        [F.col("msg_time"), F.col("partition"), F.col("offset")],
                        F.unix_micros("msg_time"), F.col("_inc"), layout=layout)
    return out.select("partition", "offset", "vid", "type", "total")


ROOM_METRIC_RUNNING_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", msg_time, decode(value) AS s FROM room_feed),
j AS (SELECT *, try_cast(s AS JSON) AS js FROM d),
k AS (SELECT *, js ->> '$.type' AS type, js ->> '$.vid' AS vid, json_type(js, '$.value') AS t_val,
             js ->> '$.value' AS sv FROM j
      WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.type') = 'VARCHAR' AND json_type(js, '$.vid') = 'VARCHAR'),
i AS (SELECT *, CASE WHEN type = 'gift' THEN coalesce(
                   CASE WHEN t_val IN ('BIGINT', 'UBIGINT') THEN CAST(sv AS BIGINT)
                        WHEN t_val = 'VARCHAR' AND regexp_full_match(sv, '[0-9]+') THEN try_cast(sv AS BIGINT) END, 0)
                 ELSE 1 END AS inc FROM k)
SELECT "partition", "offset", vid, type,
       CAST(sum(inc) OVER (PARTITION BY vid, type ORDER BY msg_time, "partition", "offset"
                           ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM i
"""

# Start time of the timestamp-positioned read.
FEED_START_TIME = "2026-03-05 00:00:00"


def room_feed_start_timestamp(spark: SparkSession, base: str, start: str = FEED_START_TIME) -> DataFrame:
    """Per partition, the records from the first one at or after ``start`` (UTC)."""
    recs = distinct_records(_feed(spark, base).select("topic", "partition", "offset", "msg_time"))
    start_ms = int(dt.datetime.fromisoformat(start).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return start_at_timestamp(recs, F.timestamp_millis(F.lit(start_ms))).select(
        "topic", "partition", "offset", "msg_time")


ROOM_FEED_START_TIMESTAMP_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", msg_time FROM room_feed),
s AS (SELECT topic, "partition", min("offset") AS so FROM d WHERE msg_time >= TIMESTAMPTZ '2026-03-05 00:00:00+00'
      GROUP BY 1, 2)
SELECT d.topic, d."partition", d."offset", d.msg_time FROM d JOIN s USING (topic, "partition")
WHERE d."offset" >= s.so
"""

STOP_OFFSET = 1000


def room_feed_bounded_read(spark: SparkSession, base: str, stop: int = STOP_OFFSET) -> DataFrame:
    """Records from the earliest offsets up to ``stop`` (exclusive) in every partition."""
    recs = _feed(spark, base).select("topic", "partition", "offset", "value")
    return distinct_records(bounded(recs, stop))


ROOM_FEED_BOUNDED_READ_SQL = """
SELECT DISTINCT topic, "partition", "offset", value FROM room_feed WHERE "offset" < 1000
"""


def committed_records(log: DataFrame) -> DataFrame:
    """Records of a topic log that a reader of committed data sees, one per record id.

    A record written in a transaction counts if the producer's next marker in the
    partition is a commit.  Records of aborted and of open transactions and the
    markers themselves are left out; records written outside transactions stay.
    """
    records = distinct_records(log)
    marker = F.when(F.col("record_kind").isin("commit", "abort"), F.col("record_kind"))
    # From the last record to the first, so that each row only looks at the marker seen last.
    later = (Window.partitionBy("topic", "partition", "producer_id").orderBy(F.desc("offset"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    judged = records.withColumn("_end", F.last(marker, ignorenulls=True).over(later))
    return judged.where((F.col("record_kind") == "plain")
                        | ((F.col("record_kind") == "data") & (F.col("_end") == "commit"))).drop("_end")


def room_feed_read_committed(spark: SparkSession, base: str) -> DataFrame:
    """Committed records of the transactional room topic, one per record id.

    A live broker does the same for readers with ``kafka.isolation.level =
    read_committed`` (see :func:`eddy.sources.kafka.reader_options`).
    """
    return committed_records(table(spark, base, "room_tx_feed")).select(
        "topic", "partition", "offset", "msg_time", "key", "value")


ROOM_FEED_READ_COMMITTED_SQL = """
WITH d AS (SELECT DISTINCT * FROM room_tx_feed),
e AS (SELECT r.*, (SELECT arg_min(m.record_kind, m."offset") FROM d m WHERE m.topic = r.topic
        AND m."partition" = r."partition" AND m.producer_id = r.producer_id AND m."offset" > r."offset"
        AND m.record_kind IN ('commit', 'abort')) AS ending FROM d r)
SELECT topic, "partition", "offset", msg_time, key, value FROM e
WHERE record_kind = 'plain' OR (record_kind = 'data' AND ending = 'commit')
"""


def room_interactions_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Interactions per room, type and event-time minute (UTC), from the raw topic.

    The windowed count of the word-count jobs applied to live-room messages:
    distinct JSON-object records with a string room, type and integer time.
    """
    feed = _feed_for_decoding(spark, base, "topic", "partition", "offset", "value")
    ev = room_events(feed)
    keep = F.col("is_object") & F.col("vid").isNotNull() & F.col("type").isNotNull() & F.col("ts").isNotNull()
    kept = distinct_records_where(ev.select("topic", "partition", "offset", "vid", "type", "ts", keep.alias("_ok")),
                                  "_ok", _feed(spark, base).count())
    minute = F.col("ts") - F.pmod(F.col("ts"), F.lit(60_000))
    g = kept.groupBy("vid", "type", minute.alias("_m")).agg(F.count(F.lit(1)).alias("cnt"))
    return g.select("vid", "type", F.timestamp_millis("_m").alias("minute_start"), "cnt")


ROOM_INTERACTIONS_PER_MINUTE_SQL = _KEPT_SQL + """
SELECT vid, type, make_timestamp((ts // 60000) * 60000 * 1000) AS minute_start, count(*) AS cnt
FROM e WHERE type IS NOT NULL GROUP BY 1, 2, 3
"""
