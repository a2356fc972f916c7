"""Live-room audiences: broadcasts put together from activity, rooms with the same viewers, daily peaks,
and activity for outside analysts."""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.temporal import utc_date_of_ms, window_start_ms
from eddy.operators.overlap import most_similar_sets
from eddy.operators.routing import deal_large
from eddy.operators.scan import prefix
from eddy.operators.udfs import per_partition
from eddy.plans.rooms import room_events
from eddy.session import new_run_folder
from eddy.sources.feeds import distinct_records, distinct_records_where
from eddy.sources.shop import distinct_orders
from eddy.streaming.runner import run_update_to_table
from eddy.tables import spread, table, table_stream

IDLE_MS = 1_800_000  # a longer pause ends a broadcast


def room_broadcast_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Every room's broadcasts with their time span, records and viewers; thirty idle minutes end one."""
    path = new_run_folder(spark, "room_broadcast_sessions")
    return broadcasts_of_stream(spark, table_stream(spark, base, "room_feed"), path)


def broadcasts_of_stream(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Broadcasts of a record stream, whatever the order of arrival and the split into batches.

    The stream keeps the first and last time and the number of records per room, viewer and half hour of
    event time.  Two records of one half hour always belong to the same broadcast, so these rows say all
    that is needed.  A batch writes only those it changed, and a busy room is spread over its viewers.
    """
    events = room_events(distinct_records(records.select("topic", "partition", "offset", "value")))
    kept = events.where(F.col("is_object") & F.col("vid").isNotNull() & F.col("ts").isNotNull())
    activity = kept.groupBy("vid", window_start_ms(F.col("ts"), IDLE_MS).alias("slot"), "uid").agg(
        F.min("ts").alias("first_ms"), F.max("ts").alias("last_ms"), F.count(F.lit(1)).alias("events"))
    return broadcasts(run_update_to_table(spark, activity, ["vid", "slot", "uid"], path))


def broadcasts(activity: DataFrame) -> DataFrame:
    """Chain the half hours of every room to broadcasts; a late record can close the gap between two."""
    slots = activity.groupBy("vid", "slot").agg(F.min("first_ms").alias("from_ms"), F.max("last_ms").alias("to_ms"))
    in_order = Window.partitionBy("vid").orderBy("slot")  # one row for each half hour
    pause = F.try_subtract("from_ms", F.lag("to_ms").over(in_order))
    starts = F.when(F.coalesce(pause > IDLE_MS, F.lit(True)), F.col("from_ms"))
    chained = slots.withColumn("starts", starts).select(
        "vid", "slot", F.last("starts", ignorenulls=True).over(in_order).alias("start_ms"))
    return activity.join(chained, ["vid", "slot"]).groupBy("vid", "start_ms").agg(
        F.max("last_ms").alias("end_ms"), F.sum("events").alias("events"), F.count_distinct("uid").alias("viewers"))


VIEWS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS s FROM room_feed),
j AS (SELECT try_cast(s AS JSON) AS js FROM d),
v AS (SELECT js ->> '$.vid' AS vid, CASE WHEN json_type(js, '$.uid') = 'VARCHAR' THEN js ->> '$.uid' END AS uid,
             CASE WHEN json_type(js, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(js ->> '$.ts' AS BIGINT) END AS ts
      FROM j WHERE json_type(js) = 'OBJECT' AND json_type(js, '$.vid') = 'VARCHAR')
"""

ROOM_BROADCAST_SESSIONS_SQL = VIEWS_SQL + """,
p AS (SELECT *, coalesce(ts - lag(ts) OVER w > 1800000, true) AS starts FROM v WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY vid ORDER BY ts)),
n AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY vid ORDER BY ts ROWS UNBOUNDED PRECEDING) AS k
      FROM (SELECT vid, uid, ts, starts FROM p ORDER BY vid, ts, starts DESC))
SELECT vid, min(ts) AS start_ms, max(ts) AS end_ms, count(*) AS events, count(DISTINCT uid) AS viewers
FROM n GROUP BY vid, k
"""


def room_similar_rooms(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """For every room the ten rooms that share most of its viewers; one shared viewer alone does not count."""
    feed = spread(table(spark, base, "room_feed").select("topic", "partition", "offset", "value"))
    keep = F.col("is_object") & F.col("vid").isNotNull() & F.col("uid").isNotNull()
    viewers = distinct_records_where(room_events(feed).select("vid", "uid", keep.alias("_ok")), "_ok",
                                     table(spark, base, "room_feed").count()).checkpoint()
    return most_similar_sets(viewers, "vid", "uid", top).withColumnRenamed("other", "other_vid")


ROOM_SIMILAR_ROOMS_SQL = VIEWS_SQL + """,
u AS (SELECT DISTINCT vid, uid FROM v WHERE uid IS NOT NULL),
n AS (SELECT vid, count(*) AS n FROM u GROUP BY vid),
s AS (SELECT a.vid, b.vid AS other_vid, count(*) AS shared FROM u a JOIN u b USING (uid) WHERE a.vid <> b.vid
      GROUP BY ALL HAVING count(*) >= 2),
r AS (SELECT s.*, shared / (a.n + b.n - shared) AS similarity
      FROM s JOIN n a ON a.vid = s.vid JOIN n b ON b.vid = s.other_vid)
SELECT vid, CAST(row_number() OVER (PARTITION BY vid ORDER BY similarity DESC, other_vid) AS INTEGER) AS rank,
       other_vid, shared, similarity
FROM r QUALIFY rank <= 10
"""


PRESENT_MS = 300_000  # a record shows its viewer for so long
DAY_MS = 86_400_000


def room_visits(spark: SparkSession, base: str) -> DataFrame:
    """(vid, uid, ts) of every distinct record that has all three."""
    feed = spread(table(spark, base, "room_feed").select("topic", "partition", "offset", "value"))
    keep = F.col("is_object") & F.col("vid").isNotNull() & F.col("uid").isNotNull() & F.col("ts").isNotNull()
    events = room_events(feed).select("topic", "partition", "offset", "vid", "uid", "ts", keep.alias("_ok"))
    return distinct_records_where(events, "_ok", table(spark, base, "room_feed").count()).select("vid", "uid", "ts")


def room_peak_audience(spark: SparkSession, base: str) -> DataFrame:
    """Every room's largest number of viewers at one time per UTC day, and the first moment that had it."""
    own = Window.partitionBy("vid", "uid").orderBy("ts")
    rows = table(spark, base, "room_feed").count()
    seen = deal_large(room_visits(spark, base), rows, "vid", "uid").distinct().select(
        "vid", "ts", (F.col("ts") + PRESENT_MS).alias("until"),
        F.coalesce(F.col("ts") - F.lag("ts").over(own) > PRESENT_MS, F.lit(True)).alias("comes"),
        F.coalesce(F.lead("ts").over(own) - F.col("ts") > PRESENT_MS, F.lit(True)).alias("goes"))
    midnight = F.col("until") - F.pmod("until", F.lit(DAY_MS))
    changes = seen.select("vid", F.inline(F.array(
        F.struct(F.col("ts").alias("ms"), F.col("comes").cast("long").alias("change")),
        F.struct(F.col("until").alias("ms"), (-F.col("goes").cast("long")).alias("change")),
        # Whoever is present at midnight counts on both days.
        F.struct(F.greatest("ts", midnight).alias("ms"), F.lit(0).cast("long").alias("change")))))
    moments = deal_large(changes, 3 * rows, "vid", "ms").groupBy("vid", "ms").agg(F.sum("change").alias("change")).checkpoint()
    present = prefix(moments, ["vid"], ["ms"], F.col("ms"), F.col("change"), "sum", "audience").where("audience > 0")
    best = F.max(F.struct("audience", (-F.col("ms")).alias("back")))
    return present.groupBy("vid", utc_date_of_ms(F.col("ms")).alias("day")).agg(best.alias("b")).select(
        "vid", "day", F.col("b.audience").alias("peak"), (-F.col("b.back")).alias("peak_ms"))


ROOM_PEAK_AUDIENCE_SQL = VIEWS_SQL + """,
u AS (SELECT DISTINCT vid, uid, ts FROM v WHERE uid IS NOT NULL AND ts IS NOT NULL),
m AS (SELECT DISTINCT vid, ts AS ms FROM u
      UNION SELECT vid, (ts + 299999) // 86400000 * 86400000 FROM u WHERE (ts + 299999) // 86400000 > ts // 86400000),
c AS (SELECT m.vid, m.ms, count(DISTINCT u.uid) AS n FROM m JOIN u ON u.vid = m.vid AND u.ts <= m.ms AND m.ms < u.ts + 300000
      GROUP BY ALL)
SELECT vid, CAST(make_timestamp(ms // 86400000 * 86400000000) AS DATE) AS day, max(n) AS peak,
       arg_max(ms, (n, -ms)) AS peak_ms FROM c GROUP BY 1, 2
"""

SHARE_KEY = "share-2026"


def with_pseudonyms(rows: DataFrame, member: str, key: str, out: str = "member_ref") -> DataFrame:
    """Replace column ``member`` by its HMAC-SHA256 under ``key``, in hexadecimal digits; null stays null.

    Each partition prepares the keyed hash once and copies it for every member.
    """
    kept = [c for c in rows.columns if c != member]

    def prepare():
        return hmac.new(key.encode(), digestmod=hashlib.sha256)

    def reference(keyed, text: str | None) -> str | None:
        if text is None:
            return None
        own = keyed.copy()
        own.update(text.encode())
        return own.hexdigest()

    def replace(keyed, part: pd.DataFrame) -> pd.DataFrame:
        return part[kept].assign(**{out: pd.Series([reference(keyed, m) for m in part[member]], part.index, dtype=object)})

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*kept).schema.fields]
    return per_partition(rows, prepare, replace, ", ".join([*fields, f"`{out}` string"]))


def member_activity_share(spark: SparkSession, base: str) -> DataFrame:
    """All viewing and buying for outside analysts, stored with keyed pseudonyms in place of member ids."""
    views = room_visits(spark, base).select(F.lit("room").alias("source"), F.col("uid").alias("member"),
                          F.timestamp_millis("ts").alias("event_time"), F.col("vid").alias("item"))
    bought = distinct_orders(table(spark, base, "shop_orders")).select(
        F.lit("order").alias("source"), F.col("user_id").cast("string").alias("member"),
        F.col("order_time").alias("event_time"), F.col("pname").alias("item"))
    path = new_run_folder(spark, "member_activity_share")
    with_pseudonyms(views.unionByName(bought), "member", SHARE_KEY).write.parquet(path)
    return spark.read.parquet(path).select("source", "member_ref", "event_time", "item")
