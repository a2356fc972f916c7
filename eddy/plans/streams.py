"""Jobs over several streams: topic union, order-payment stream join, insert-only
order changelog, merged-input watermarks, buffered delivery and clock stamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions import jsonx
from eddy.operators.changelog import append_only
from eddy.session import new_run_folder
from eddy.sources.shop import distinct_orders
from eddy.streaming.runner import run_append_to_files, run_available_now
from eddy.streaming.sinks import buffered_rows, buffered_writer
from eddy.tables import table, table_stream


def feed_union_all(spark: SparkSession, base: str) -> DataFrame:
    """Merge the room and sign-up topics into one record stream, copies included."""
    cols = ["topic", "partition", "offset", "msg_time"]
    rooms = table_stream(spark, base, "room_feed").select(*cols)
    signups = table_stream(spark, base, "signup_feed").select(*cols)
    path = new_run_folder(spark, "feed_union_all")
    run_append_to_files(rooms.unionByName(signups), path)
    return spark.read.parquet(f"{path}/data")


FEED_UNION_ALL_SQL = """
SELECT topic, "partition", "offset", msg_time FROM room_feed
UNION ALL SELECT topic, "partition", "offset", msg_time FROM signup_feed
"""


def join_orders_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Every (order, payment) pair where ``pid`` is the order id's decimal text.

    On streams this is an unbounded, many-to-many stream-stream join: each side
    is kept in state, so arrival order does not change the pairs.
    """
    o = distinct_orders(orders.select("order_id", "pname"))
    p = payments.select("pay_id", "pid", "pstatus")
    return o.join(p, o.order_id.cast("string") == p.pid, "inner").select(
        "order_id", "pay_id", "pid", "pname", "pstatus")


def order_payment_join(spark: SparkSession, base: str) -> DataFrame:
    """Stream job matching orders and payments in either arrival order."""
    pairs = join_orders_payments(table_stream(spark, base, "shop_orders"),
                                 table_stream(spark, base, "payments"))
    path = new_run_folder(spark, "order_payment_join")
    run_append_to_files(pairs, path)
    return spark.read.parquet(f"{path}/data")


ORDER_PAYMENT_JOIN_SQL = """
SELECT o.order_id, p.pay_id, p.pid, o.pname, p.pstatus
FROM (SELECT DISTINCT order_id, pname FROM shop_orders) o JOIN payments p ON CAST(o.order_id AS VARCHAR) = p.pid
"""


def start_append_only(stream: DataFrame, path: str):
    """Start a stream into an append-only file output.

    Spark checks the plan when the query starts: a result that would update
    earlier rows (an aggregate without a closing watermark) is refused there,
    before any row is written.
    """
    return (stream.writeStream.outputMode("append").format("parquet")
            .option("checkpointLocation", f"{path}/_checkpoint").option("path", f"{path}/data"))


def order_changelog_append(spark: SparkSession, base: str) -> DataFrame:
    """Distinct orders as an insert-only (``+I``) changelog, written append-only."""
    orders = distinct_orders(table_stream(spark, base, "shop_orders"))
    rows = append_only(orders.select("order_id", "user_id", "order_type", "price", "order_time"))
    path = new_run_folder(spark, "order_changelog_append")
    run_available_now(start_append_only(rows, path))
    return spark.read.parquet(f"{path}/data")


ORDER_CHANGELOG_APPEND_SQL = """
SELECT DISTINCT '+I' AS op, order_id, user_id, order_type, price, order_time FROM shop_orders
"""

# Event-time windows of the merged room and chat streams.
MERGED_WINDOW = "1 minute"
MERGED_DELAY = "10 seconds"


def merged_event_windows(rooms: DataFrame, chats: DataFrame) -> DataFrame:
    """Per source and window, the count of events of two merged inputs.

    Each input has its own watermark; the merged watermark is their minimum
    (Spark's default policy), so the slower input holds windows open and a
    window is emitted once, when both inputs have passed its end.
    """
    decoded = jsonx.decode(rooms.select("value"), F.col("value").cast("string"),
                           {"event_time": lambda v: F.timestamp_millis(jsonx.int_field(v, "ts"))})
    r = (decoded.select("event_time").where(F.col("event_time").isNotNull())
         .withWatermark("event_time", MERGED_DELAY).withColumn("source", F.lit("room_feed")))
    c = (chats.select(F.col("sent_time").alias("event_time"))
         .withWatermark("event_time", MERGED_DELAY).withColumn("source", F.lit("chat_lines")))
    merged = r.unionByName(c)
    g = merged.groupBy(F.window("event_time", MERGED_WINDOW).alias("w"), "source").agg(
        F.count(F.lit(1)).alias("cnt"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source", "cnt")


def multi_input_watermark(spark: SparkSession, base: str) -> DataFrame:
    """Windows of the merged room and chat streams, emitted in append mode under
    the minimum of both watermarks."""
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    out = merged_event_windows(table_stream(spark, base, "room_feed"), table_stream(spark, base, "chat_lines"))
    path = new_run_folder(spark, "multi_input_watermark")
    run_append_to_files(out, path)
    return spark.read.parquet(f"{path}/data")


def chat_buffered_sink(spark: SparkSession, base: str, chunk: int = 2) -> DataFrame:
    """Deliver chat lines in chunks of at most ``chunk`` rows per writing task.

    Each chunk is stored as one record, as soon as it is full or its task ends;
    every batch overwrites its own folder, so a restart neither loses nor
    doubles rows.
    """
    lines = table_stream(spark, base, "chat_lines").select("seq", "room_id", "line")
    path = new_run_folder(spark, "chat_buffered_sink")
    writer = (lines.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
              .foreachBatch(buffered_writer(f"{path}/rows", "seq", chunk)))
    run_available_now(writer)
    return buffered_rows(spark, f"{path}/rows").select("seq", "room_id", "line", "chunk_id")


def rows_clock_stamp(spark: SparkSession, base: str) -> DataFrame:
    """Stamp every order row with the clock: once per query and once per row.

    ``query_time`` is fixed for the whole query; ``row_time`` is read from the
    executor's clock as each row is produced; ``local_text`` shows the query
    time in the session zone.
    """
    rows = table(spark, base, "shop_orders").select("order_id", "ingest_seq")
    row_clock = F.timestamp_millis(F.expr("reflect('java.lang.System', 'currentTimeMillis')").cast("long"))
    return rows.select("order_id", "ingest_seq", F.current_timestamp().alias("query_time"),
                       row_clock.alias("row_time"),
                       F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss.SSS").alias("local_text"),
                       F.current_timezone().alias("zone"))
