"""Order jobs: windowed summaries, first/top-N, routing, changelogs and order stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.functions.temporal import local_wall_clock
from eddy.operators import changelog
from eddy.operators.lateness import accept_on_time
from eddy.operators.scan import bucket_layout
from eddy.operators.relational import (first_n, group_first_n, label_rows,
                                       route, select_labelled, write_named_outputs)
from eddy.operators.windows import assign_window, flatten_window
from eddy.session import new_run_folder
from eddy.sources.shop import distinct_orders
from eddy.streaming.runner import batch_folder_writer, read_batches, run_available_now, run_update_to_table
from eddy.streaming.state import carried_running_sum
from eddy.streaming.watermark import run_window_summary
from eddy.tables import table, table_stream


def _orders(spark: SparkSession, base: str) -> DataFrame:
    return distinct_orders(table(spark, base, "shop_orders"))


def _type_summary(orders: DataFrame, window) -> DataFrame:
    g = (orders.where(F.col("order_time").isNotNull())
         .groupBy(window.alias("window"), "order_type")
         .agg(F.count(F.lit(1)).alias("order_cnt"), F.sum("price").alias("price_sum")))
    return flatten_window(g).select("window_start", "window_end", "order_type",
                                    "order_cnt", "price_sum")


def order_type_tumble_summary(spark: SparkSession, base: str) -> DataFrame:
    """Order count and exact price sum per order type in 10 s tumbling windows.

    Windows are half-open and aligned to the Unix epoch; a NULL order type is a
    group of its own and orders without a time are left out.
    """
    return _type_summary(_orders(spark, base), F.window("order_time", "10 seconds"))


def type_summary_stream(spark: SparkSession, orders: DataFrame, path: str, size: str = "10 seconds",
                        slide: str | None = None) -> DataFrame:
    """The tumbling (or, with ``slide``, hopping) type summary over an order stream.

    Repeated order ids are dropped by keyed state; each micro-batch writes the
    windows it changed and the final table keeps each window's newest row.
    """
    timed = distinct_orders(orders).where(F.col("order_time").isNotNull())
    window = F.window("order_time", size, slide) if slide else F.window("order_time", size)
    g = (timed.groupBy(window.alias("window"), "order_type")
         .agg(F.count(F.lit(1)).alias("order_cnt"), F.sum("price").alias("price_sum")))
    flat = flatten_window(g).select("window_start", "window_end", "order_type", "order_cnt", "price_sum")
    return run_update_to_table(spark, flat, ["window_start", "window_end", "order_type"], path)


ORDER_TYPE_TUMBLE_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_type, price, epoch_ms(order_time) AS ms
           FROM shop_orders WHERE order_time IS NOT NULL)
SELECT make_timestamp((ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp((ms // 10000 + 1) * 10000 * 1000) AS window_end,
       order_type, count(*) AS order_cnt, sum(price) AS price_sum
FROM o GROUP BY 1, 2, 3
"""


def order_type_hop_summary(spark: SparkSession, base: str) -> DataFrame:
    """The same summary over 10 s windows that start every 5 s (each order in two)."""
    return _type_summary(_orders(spark, base),
                         F.window("order_time", "10 seconds", "5 seconds"))


ORDER_TYPE_HOP_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_type, price, epoch_ms(order_time) AS ms
           FROM shop_orders WHERE order_time IS NOT NULL),
w AS (SELECT (ms // 5000) * 5000 - k * 5000 AS ws, order_type, price
      FROM o, (VALUES (0), (1)) t(k))
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       order_type, count(*) AS order_cnt, sum(price) AS price_sum
FROM w GROUP BY 1, 2, 3
"""


def order_window_assign(spark: SparkSession, base: str) -> DataFrame:
    """Each timed order with its 10 s window bounds and window time (end - 1 ms)."""
    o = _orders(spark, base).where(F.col("order_time").isNotNull())
    return assign_window(o, "order_time", "10 seconds").select(
        "order_id", "order_type", "price", "order_time", "window_start", "window_end", "window_time")


ORDER_WINDOW_ASSIGN_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_type, price, order_time, epoch_ms(order_time) AS ms
           FROM shop_orders WHERE order_time IS NOT NULL)
SELECT order_id, order_type, price, order_time,
       make_timestamp((ms // 10000) * 10000 * 1000) AS window_start,
       make_timestamp((ms // 10000 + 1) * 10000 * 1000) AS window_end,
       make_timestamp(((ms // 10000 + 1) * 10000 - 1) * 1000) AS window_time
FROM o
"""


def order_first_n(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The first ``n`` orders in arrival (ingest) order."""
    o = _orders(spark, base).select("ingest_seq", "order_id", "user_id", "price")
    return first_n(o, [F.col("ingest_seq"), F.col("order_id")], n)


ORDER_FIRST_N_SQL = """
SELECT DISTINCT ingest_seq, order_id, user_id, price FROM shop_orders
ORDER BY ingest_seq, order_id LIMIT 3
"""


def order_user_first_n(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The first ``n`` orders of every user in arrival order."""
    o = _orders(spark, base)
    ranked = group_first_n(o, ["user_id"], [F.col("ingest_seq"), F.col("order_id")], n)
    return ranked.select("user_id", F.col("n").cast("int").alias("n"), "order_id", "pname")


ORDER_USER_FIRST_N_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, pname, ingest_seq FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq, order_id) AS n FROM o)
SELECT user_id, CAST(n AS INTEGER) AS n, order_id, pname FROM r WHERE n <= 2
"""


def order_user_top_n(spark: SparkSession, base: str, n: int = 2) -> DataFrame:
    """The ``n`` highest-priced orders of every user (NULL prices last, ties by id)."""
    o = _orders(spark, base)
    ranked = group_first_n(o, ["user_id"], [F.col("price").desc_nulls_last(), F.col("order_id")], n)
    return ranked.select("user_id", F.col("n").cast("int").alias("n"), "order_id", "price")


ORDER_USER_TOP_N_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price FROM shop_orders),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY price DESC NULLS LAST, order_id) AS n FROM o)
SELECT user_id, CAST(n AS INTEGER) AS n, order_id, price FROM r WHERE n <= 2
"""


def order_split_select(spark: SparkSession, base: str) -> DataFrame:
    """Label orders ``even``/``odd`` and ``big`` (price over 100), keep ``even`` or ``big``."""
    o = _orders(spark, base)
    even = F.pmod(F.col("order_id"), F.lit(2)) == 0
    labelled = label_rows(o, {"even": even, "odd": ~even,
                              "big": F.coalesce(F.col("price") > 100, F.lit(False))})
    return select_labelled(labelled, ["even", "big"]).select("order_id", "labels")


ORDER_SPLIT_SELECT_SQL = """
WITH o AS (SELECT DISTINCT order_id, price FROM shop_orders),
l AS (SELECT order_id, list_filter([CASE WHEN order_id % 2 = 0 THEN 'even' END,
                                    CASE WHEN order_id % 2 <> 0 THEN 'odd' END,
                                    CASE WHEN price > 100 THEN 'big' END], lambda x: x IS NOT NULL) AS labels
      FROM o)
SELECT order_id, labels FROM l WHERE list_contains(labels, 'even') OR list_contains(labels, 'big')
"""


def _parity_routes() -> dict:
    even = F.pmod(F.col("order_id"), F.lit(2)) == 0
    return {"even": even, "odd": ~even}


def order_side_output(spark: SparkSession, base: str) -> DataFrame:
    """Route every order to the ``even`` or ``odd`` output and deliver both.

    The outputs are written in one pass, each to its own folder, and the
    delivered rows are read back with their output name.
    """
    routed = route(_orders(spark, base).select("order_id"), _parity_routes())
    path = new_run_folder(spark, "order_side_output")
    write_named_outputs(routed, path)
    return spark.read.parquet(path).select("order_id", "output")


ORDER_SIDE_OUTPUT_SQL = """
SELECT DISTINCT order_id, CASE WHEN order_id % 2 = 0 THEN 'even' ELSE 'odd' END AS output
FROM shop_orders
"""


def order_side_output_nested(spark: SparkSession, base: str) -> DataFrame:
    """Route again the even output: ``even_low`` (price <= 5.00) and ``even_high``."""
    routed = route(_orders(spark, base).select("order_id", "price"), _parity_routes())
    even = routed.where(F.col("output") == "even").drop("output")
    again = route(even, {"even_low": F.col("price") <= 5, "even_high": F.col("price") > 5})
    return again.where(F.col("output").isNotNull()).select("order_id", "price", "output")


ORDER_SIDE_OUTPUT_NESTED_SQL = """
WITH o AS (SELECT DISTINCT order_id, price FROM shop_orders WHERE order_id % 2 = 0)
SELECT order_id, price, CASE WHEN price <= 5 THEN 'even_low' ELSE 'even_high' END AS output
FROM o WHERE price IS NOT NULL
"""


def order_time_formats(spark: SparkSession, base: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Order times as local text, date, time and wall clock in ``zone``, epoch
    milliseconds, and with day, day-hour and hour-minute intervals added."""
    o = _orders(spark, base).where(F.col("order_time").isNotNull())
    local = local_wall_clock(spark, F.col("order_time"), zone)
    t = F.col("order_time")
    return o.select(
        "order_id",
        F.date_format(local, "yyyy-MM-dd HH:mm:ss.SSS").alias("local_text"),
        F.to_date(local).alias("local_date"),
        F.date_format(local, "HH:mm:ss").alias("local_time"),
        local.alias("local_ntz"),
        F.unix_millis(t).alias("epoch_ms"),
        (t + F.expr("INTERVAL '1' DAY")).alias("plus_day"),
        (t + F.expr("INTERVAL '1 02' DAY TO HOUR")).alias("plus_day_2h"),
        (t + F.expr("INTERVAL '02:03' HOUR TO MINUTE")).alias("plus_2h3m"),
    )


ORDER_TIME_FORMATS_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_time FROM shop_orders WHERE order_time IS NOT NULL),
l AS (SELECT order_id, order_time, timezone('Asia/Shanghai', order_time) AS lt FROM o)
SELECT order_id, strftime(lt, '%Y-%m-%d %H:%M:%S.%g') AS local_text, CAST(lt AS DATE) AS local_date,
       strftime(lt, '%H:%M:%S') AS local_time, lt AS local_ntz, epoch_ms(order_time) AS epoch_ms,
       order_time + INTERVAL 1 DAY AS plus_day, order_time + INTERVAL 26 HOUR AS plus_day_2h,
       order_time + INTERVAL 123 MINUTE AS plus_2h3m
FROM l
"""


def order_price_array_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per user, the ascending array of non-NULL prices with its size and ends.

    Size and ends are ordinary aggregates; the array is the only collected
    value and is built with partial aggregation.
    """
    o = _orders(spark, base)
    g = o.groupBy("user_id").agg(
        F.sort_array(F.collect_list("price")).alias("prices"),
        F.count("price").cast("int").alias("n"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    return g


ORDER_PRICE_ARRAY_STATS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, price FROM shop_orders)
SELECT user_id, coalesce(list_sort(list(price) FILTER (WHERE price IS NOT NULL)), []) AS prices,
       CAST(count(price) AS INTEGER) AS n, min(price) AS min_price, max(price) AS max_price
FROM o GROUP BY user_id
"""

# Inline lookup of order-type codes and their labels.
ORDER_TYPE_LABELS = [("a", "alpha"), ("b", "beta"), ("c", "gamma"), ("d", "delta"), ("e", "epsilon")]


def order_type_literal_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Order count per label of a small literal code-to-label lookup (exact code match)."""
    lookup = spark.createDataFrame(ORDER_TYPE_LABELS, "code string, label string")
    per_type = (_orders(spark, base).groupBy("order_type")
                .agg(F.count(F.lit(1)).alias("order_cnt")))
    joined = per_type.join(F.broadcast(lookup), per_type.order_type == lookup.code, "inner")
    return joined.groupBy("label").agg(F.sum("order_cnt").cast("long").alias("order_cnt"))


ORDER_TYPE_LITERAL_LOOKUP_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_type FROM shop_orders),
l(code, label) AS (VALUES ('a','alpha'), ('b','beta'), ('c','gamma'), ('d','delta'), ('e','epsilon'))
SELECT label, count(*) AS order_cnt FROM o JOIN l ON o.order_type = l.code GROUP BY label
"""


def order_price_quantiles_approx(spark: SparkSession, base: str,
                                 accuracy: int = 100_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per order type.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; with the default accuracy the rank error is 1e-5 of n.
    """
    o = _orders(spark, base).where(F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = o.groupBy("order_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select("order_type", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def order_payment_status_latest(spark: SparkSession, base: str) -> DataFrame:
    """Per order: number of payments and the status/time of the latest one.

    Payments are first reduced to one row per ``pid`` (a partial aggregate), so
    the join to orders moves one row per order at most.
    """
    o = _orders(spark, base).select("order_id", "user_id")
    p = table(spark, base, "payments")
    per_pid = p.groupBy("pid").agg(
        F.count(F.lit(1)).alias("payments"),
        F.max_by(F.struct("pstatus", "pay_time"), F.struct("pay_time", "pay_id")).alias("last"))
    j = o.join(per_pid, o.order_id.cast("string") == per_pid.pid, "left")
    return j.select("order_id", "user_id", F.coalesce("payments", F.lit(0)).alias("payments"),
                    F.col("last.pstatus").alias("last_status"),
                    F.col("last.pay_time").alias("last_pay_time"))


ORDER_PAYMENT_STATUS_LATEST_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
r AS (SELECT pid, pstatus, pay_time,
             row_number() OVER (PARTITION BY pid ORDER BY pay_time DESC, pay_id DESC) AS rn,
             count(*) OVER (PARTITION BY pid) AS c FROM payments)
SELECT o.order_id, o.user_id, coalesce(r.c, 0) AS payments, r.pstatus AS last_status,
       r.pay_time AS last_pay_time
FROM o LEFT JOIN r ON CAST(o.order_id AS VARCHAR) = r.pid AND r.rn = 1
"""


def _user_positions(spark: SparkSession, base: str) -> DataFrame:
    layout = bucket_layout(table(spark, base, "shop_orders"), F.col("ingest_seq"))
    return changelog.running_count(_orders(spark, base), ["user_id"], "ingest_seq", layout=layout)


def order_count_retract(spark: SparkSession, base: str) -> DataFrame:
    """Orders per user as a retract changelog (+I, then -U/+U pairs)."""
    return changelog.retract(_user_positions(spark, base), ["user_id"], "ingest_seq")


ORDER_COUNT_RETRACT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ingest_seq FROM shop_orders),
k AS (SELECT ingest_seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq) AS k FROM o)
SELECT ingest_seq, '+I' AS op, user_id, k AS cnt FROM k WHERE k = 1
UNION ALL SELECT ingest_seq, '-U', user_id, k - 1 FROM k WHERE k > 1
UNION ALL SELECT ingest_seq, '+U', user_id, k FROM k WHERE k > 1
"""


def order_count_retract_flag(spark: SparkSession, base: str) -> DataFrame:
    """Orders per user as (flag, row) changes: true adds a row, false removes it."""
    return changelog.retract_flags(_user_positions(spark, base), ["user_id"], "ingest_seq")


ORDER_COUNT_RETRACT_FLAG_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ingest_seq FROM shop_orders),
k AS (SELECT ingest_seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq) AS k FROM o)
SELECT ingest_seq, true AS flag, user_id, k AS cnt FROM k
UNION ALL SELECT ingest_seq, false, user_id, k - 1 FROM k WHERE k > 1
"""


def order_count_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Orders per user as an upsert changelog keyed by user (no before-images)."""
    return changelog.upsert(_user_positions(spark, base), ["user_id"], "ingest_seq")


ORDER_COUNT_UPSERT_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, ingest_seq FROM shop_orders),
k AS (SELECT ingest_seq, user_id, row_number() OVER (PARTITION BY user_id ORDER BY ingest_seq) AS k FROM o)
SELECT ingest_seq, CASE WHEN k = 1 THEN '+I' ELSE '+U' END AS op, user_id, k AS cnt FROM k
"""


def order_watermark_summary(spark: SparkSession, base: str, delay_ms: int = 5000,
                            size_ms: int = 10000) -> DataFrame:
    """Stream job: event-time 10 s order summary where late orders are ignored.

    Orders are read as a stream; repeats of an order id are dropped by keyed
    state.  Every micro-batch checks its orders against the watermark carried
    from earlier batches and emits each window once, when it closes.
    """
    path = new_run_folder(spark, "order_watermark_summary")
    return watermark_summary_of_stream(table_stream(spark, base, "shop_orders"), path, delay_ms, size_ms)


def watermark_summary_of_stream(orders: DataFrame, path: str, delay_ms: int = 5000,
                                size_ms: int = 10000) -> DataFrame:
    """Run the watermark summary over an order stream; output and carried state go to ``path``."""
    orders = distinct_orders(orders).where(F.col("order_time").isNotNull())
    rows = orders.select("ingest_seq", "order_type", "price", F.unix_millis("order_time").alias("_ms"))
    out = run_window_summary(rows, path, "ingest_seq", "_ms", "order_type", "price", delay_ms, size_ms,
                             "_ws long, order_type string, cnt long, vsum decimal(20,2)")
    return out.select(F.timestamp_millis("_ws").alias("window_start"),
                      F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"),
                      "order_type", F.col("cnt").alias("order_cnt"), F.col("vsum").alias("price_sum"))


def order_watermark_summary_log(spark: SparkSession, base: str, delay_ms: int = 5000,
                                size_ms: int = 10000) -> DataFrame:
    """Batch form over the whole order log: event-time 10 s summary where late orders are ignored.

    Before each order (in ingest order) the watermark is the largest earlier
    order time minus the delay; an order counts only while its window's end is
    still ahead of the watermark.  Each window's result is therefore final once
    the watermark passes its end.
    """
    o = (_orders(spark, base).where(F.col("order_time").isNotNull())
         .withColumn("_ms", F.unix_millis("order_time")))
    layout = bucket_layout(table(spark, base, "shop_orders"), F.col("ingest_seq"))
    kept = accept_on_time(o, "ingest_seq", "_ms", delay_ms, size_ms, grace_ms=0, layout=layout)
    g = (kept.groupBy("_ws", "order_type")
         .agg(F.count(F.lit(1)).alias("order_cnt"), F.sum("price").alias("price_sum")))
    return g.select(F.timestamp_millis("_ws").alias("window_start"),
                    F.timestamp_millis(F.col("_ws") + size_ms).alias("window_end"),
                    "order_type", "order_cnt", "price_sum")


ORDER_WATERMARK_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_type, price, ingest_seq, epoch_ms(order_time) AS ms
           FROM shop_orders WHERE order_time IS NOT NULL),
w AS (SELECT *, max(ms) OVER (ORDER BY ingest_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000 AS wm,
             (ms // 10000) * 10000 AS ws FROM o)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       order_type, count(*) AS order_cnt, sum(price) AS price_sum
FROM w WHERE wm IS NULL OR wm < ws + 10000 GROUP BY 1, 2, 3
"""


def order_changelog_of_stream(spark: SparkSession, orders: DataFrame, path: str,
                              mode: str = "retract") -> DataFrame:
    """Stream form of the per-user order-count changelog (``retract``, ``flags`` or
    ``upsert``): every micro-batch continues each user's count from the counts
    carried from earlier batches; repeated order ids are dropped by keyed state."""
    write = batch_folder_writer(f"{path}/rows")
    encode = {"retract": changelog.retract, "flags": changelog.retract_flags, "upsert": changelog.upsert}[mode]

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("ingest_seq", "user_id", F.lit(1).cast("long").alias("one")).persist()
        try:
            k = carried_running_sum(rows, batch_id, path, ["user_id"], ["ingest_seq"], F.col("ingest_seq"), "one",
                                    ["ingest_seq", "user_id"], "user_id long, _k long", total="_k")
            write(encode(k, ["user_id"], "ingest_seq"), batch_id)
        finally:
            rows.unpersist()

    run_available_now(distinct_orders(orders).writeStream
                      .option("checkpointLocation", f"{path}/_checkpoint").foreachBatch(run_batch))
    return read_batches(spark, f"{path}/rows").drop("batch_id")
