"""Exact row-by-row watermarks on a stream, carried across micro-batches.

Spark's ``withWatermark`` moves the watermark only between micro-batches.
Here every micro-batch classifies its rows in arrival order against the
largest event time seen so far (earlier batches included), aggregates the
accepted rows per window, and emits a window once, in the batch where the
watermark passes its end.  The carried values — the high-water mark and the
partial results of windows still open — are small tables written per batch
id, so a replayed batch reads the same inputs and overwrites its own output.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.operators.scan import MAX_BUCKETS, ROWS_PER_BUCKET, prefix
from eddy.streaming.runner import run_available_now
from eddy.streaming.state import previous_batch_table
from eddy.tables import spread

HWM_SCHEMA = "hwm long"


def _all_batches(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Tables of all batches, or None if the stream had no batch."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch_id=*")
    except AnalysisException:
        return None


def window_summary_batch(batch: DataFrame, batch_id: int, path: str, seq: str, ms: str, key: str,
                         value: str, delay_ms: int, size_ms: int, partial_schema: str) -> None:
    """Process one micro-batch of a row-by-row watermark window summary."""
    spark = batch.sparkSession
    prev_hwm = previous_batch_table(spark, f"{path}/hwm", batch_id, HWM_SCHEMA)
    first = prev_hwm.first() if prev_hwm is not None else None
    carried = first["hwm"] if first is not None else None
    pending = previous_batch_table(spark, f"{path}/pending", batch_id, partial_schema)

    # One pass for the batch's event-time maximum and the scan's bucket layout.
    stats = batch.agg(F.max(ms).alias("m"), F.min(seq).alias("lo"), F.max(seq).alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    batch_max = stats["m"]
    layout = (0, 1)
    if stats["n"]:
        n_buckets = min(max(-(-stats["n"] // ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        layout = (int(stats["lo"]), max(-(-(int(stats["hi"]) - int(stats["lo"]) + 1) // n_buckets), 1))
    b = prefix(batch, [], [F.col(seq)], F.col(seq), F.col(ms), "max", "_prev", inclusive=False, layout=layout)
    before = F.greatest(F.col("_prev"), F.lit(carried).cast("long")) if carried is not None else F.col("_prev")
    ws = F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))
    accepted = b.where(before.isNull() | (before - delay_ms < ws + size_ms)).withColumn("_ws", ws)
    partial = accepted.groupBy("_ws", key).agg(F.count(F.lit(1)).alias("cnt"), F.sum(value).alias("vsum"))
    if pending is not None:
        partial = partial.unionByName(pending).groupBy("_ws", key).agg(
            F.sum("cnt").alias("cnt"), F.sum("vsum").alias("vsum"))
    hwm = max(x for x in (carried, batch_max) if x is not None) if (carried, batch_max) != (None, None) else None
    # Sums of sums widen decimals; keep the carried table's declared types.
    declared = spark.createDataFrame([], partial_schema).schema
    partial = partial.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields]).persist()
    try:
        closes = (F.col("_ws") + size_ms <= F.lit(hwm - delay_ms)) if hwm is not None else F.lit(False)
        partial.where(closes).write.mode("overwrite").parquet(f"{path}/closed/batch_id={batch_id}")
        partial.where(~closes).write.mode("overwrite").parquet(f"{path}/pending/batch_id={batch_id}")
    finally:
        partial.unpersist()
    spark.createDataFrame([(hwm,)], HWM_SCHEMA).write.mode("overwrite").parquet(f"{path}/hwm/batch_id={batch_id}")


def run_window_summary(stream: DataFrame, path: str, seq: str, ms: str, key: str, value: str,
                       delay_ms: int, size_ms: int, partial_schema: str) -> DataFrame:
    """Run the summary stream to its end; returns emitted windows plus those still
    open when the input ended (flushed at end of input)."""
    spark = stream.sparkSession
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read several times; keep it instead of re-running its source.
        batch = spread(batch).persist()
        try:
            window_summary_batch(batch, batch_id, path, seq, ms, key, value, delay_ms, size_ms, partial_schema)
        finally:
            batch.unpersist()

    writer = (stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
              .foreachBatch(run_batch))
    run_available_now(writer)
    closed = _all_batches(spark, f"{path}/closed", partial_schema)
    last = spark.read.option("basePath", f"{path}/pending").parquet(f"{path}/pending/batch_id=*")
    last_id = last.agg(F.max("batch_id")).first()[0]
    flushed = last.where(F.col("batch_id") == last_id).drop("batch_id")
    return flushed if closed is None else closed.unionByName(flushed)


def late_split_batch(batch: DataFrame, batch_id: int, path: str, key: str, seq: str, ms: str,
                     delay_ms: int, size_ms: int) -> None:
    """One micro-batch of event-time windows with a side output for late rows.

    Rows are judged in arrival order against the watermark carried from earlier
    batches; on-time rows update their window's partial (count, first, last),
    dropped rows go to the side output, and windows whose end the watermark
    has passed are emitted once.
    """
    spark = batch.sparkSession
    partial_schema = f"{key} string, _ws long, cnt long, first_ms long, last_ms long"
    prev_hwm = previous_batch_table(spark, f"{path}/hwm", batch_id, HWM_SCHEMA)
    first = prev_hwm.first() if prev_hwm is not None else None
    carried = first["hwm"] if first is not None else None
    pending = previous_batch_table(spark, f"{path}/pending", batch_id, partial_schema)

    stats = batch.agg(F.max(ms).alias("m"), F.min(seq).alias("lo"), F.max(seq).alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    layout = (0, 1)
    if stats["n"]:
        n_buckets = min(max(-(-stats["n"] // ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        layout = (int(stats["lo"]), max(-(-(int(stats["hi"]) - int(stats["lo"]) + 1) // n_buckets), 1))
    b = prefix(batch, [], [F.col(seq)], F.col(seq), F.col(ms), "max", "_prev", inclusive=False, layout=layout)
    before = F.greatest(F.col("_prev"), F.lit(carried).cast("long")) if carried is not None else F.col("_prev")
    ws = F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))
    judged = b.withColumn("_ws", ws).withColumn(
        "_on_time", before.isNull() | (before - delay_ms < ws + size_ms)).persist()
    try:
        judged.where(~F.col("_on_time")).select(
            seq, key, ms, F.col("_ws").alias("window_start_ms"),
            (F.col("_ws") + size_ms).alias("window_end_ms")).write.mode("overwrite").parquet(
            f"{path}/late/batch_id={batch_id}")
        partial = judged.where("_on_time").groupBy(key, "_ws").agg(
            F.count(F.lit(1)).alias("cnt"), F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"))
        if pending is not None:
            partial = partial.unionByName(pending).groupBy(key, "_ws").agg(
                F.sum("cnt").cast("long").alias("cnt"), F.min("first_ms").alias("first_ms"),
                F.max("last_ms").alias("last_ms"))
        batch_max = stats["m"]
        known = [x for x in (carried, batch_max) if x is not None]
        hwm = max(known) if known else None
        closes = (F.col("_ws") + size_ms <= F.lit(hwm - delay_ms)) if hwm is not None else F.lit(False)
        partial = partial.persist()
        partial.where(closes).write.mode("overwrite").parquet(f"{path}/closed/batch_id={batch_id}")
        partial.where(~closes).write.mode("overwrite").parquet(f"{path}/pending/batch_id={batch_id}")
        partial.unpersist()
        spark.createDataFrame([(hwm,)], HWM_SCHEMA).write.mode("overwrite").parquet(
            f"{path}/hwm/batch_id={batch_id}")
    finally:
        judged.unpersist()


def run_late_split(stream: DataFrame, path: str, key: str, seq: str, ms: str, delay_ms: int,
                   size_ms: int) -> tuple[DataFrame, DataFrame]:
    """Run the stream to its end; returns (window results, late rows).  Windows still
    open when the input ends are flushed with the results."""
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            late_split_batch(batch, batch_id, path, key, seq, ms, delay_ms, size_ms)
        finally:
            batch.unpersist()

    run_available_now(stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
                      .foreachBatch(run_batch))
    schema = f"{key} string, _ws long, cnt long, first_ms long, last_ms long"
    closed = _all_batches(spark, f"{path}/closed", schema)
    last = spark.read.option("basePath", f"{path}/pending").parquet(f"{path}/pending/batch_id=*")
    last_id = last.agg(F.max("batch_id")).first()[0]
    flushed = last.where(F.col("batch_id") == last_id).drop("batch_id")
    windows = flushed if closed is None else closed.unionByName(flushed)
    windows = windows.select(key, F.col("_ws").alias("window_start_ms"),
                             (F.col("_ws") + size_ms).alias("window_end_ms"), "cnt", "first_ms", "last_ms")
    late = spark.read.option("basePath", f"{path}/late").parquet(f"{path}/late/batch_id=*").drop("batch_id")
    return windows, late


WINDOW_STATE_SCHEMA = ("{key} string, _ws long, ocnt long, ofirst long, olast long, "
                       "lcnt long, lfirst long, llast long")


def allowed_lateness_batch(batch: DataFrame, batch_id: int, path: str, key: str, seq: str, ms: str,
                           delay_ms: int, size_ms: int, grace_ms: int) -> None:
    """One micro-batch of windows with allowed lateness.

    Every window keeps its on-time aggregate and its accepted-late aggregate
    (count, first, last) until the watermark passes its end plus the grace.
    Each accepted late row re-fires its window with everything accepted so far;
    the first firing (on-time rows only) is emitted when the window leaves the
    state, or at the end of the input.
    """
    spark = batch.sparkSession
    schema = WINDOW_STATE_SCHEMA.format(key=key)
    prev_hwm = previous_batch_table(spark, f"{path}/hwm", batch_id, HWM_SCHEMA)
    first = prev_hwm.first() if prev_hwm is not None else None
    carried = first["hwm"] if first is not None else None
    state = previous_batch_table(spark, f"{path}/state", batch_id, schema)
    if state is None:
        state = spark.createDataFrame([], schema)

    stats = batch.agg(F.max(ms).alias("m"), F.min(seq).alias("lo"), F.max(seq).alias("hi"),
                      F.count(F.lit(1)).alias("n")).first()
    layout = (0, 1)
    if stats["n"]:
        n_buckets = min(max(-(-stats["n"] // ROWS_PER_BUCKET), 1), MAX_BUCKETS)
        layout = (int(stats["lo"]), max(-(-(int(stats["hi"]) - int(stats["lo"]) + 1) // n_buckets), 1))
    b = prefix(batch, [], [F.col(seq)], F.col(seq), F.col(ms), "max", "_prev", inclusive=False, layout=layout)
    before = F.greatest(F.col("_prev"), F.lit(carried).cast("long")) if carried is not None else F.col("_prev")
    wm = before - delay_ms
    ws = F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))
    judged = (b.withColumn("_ws", ws)
              .withColumn("_st", F.when(wm.isNull() | (wm < ws + size_ms), "on")
                          .when(wm < ws + size_ms + grace_ms, "late")).persist())
    try:
        on = judged.where(F.col("_st") == "on").groupBy(key, "_ws").agg(
            F.count(F.lit(1)).alias("ocnt"), F.min(ms).alias("ofirst"), F.max(ms).alias("olast"))
        late = judged.where(F.col("_st") == "late")
        # All on-time rows of a window arrive before its first late row, so the
        # on-time aggregate is complete when a late row re-fires the window.
        merged_on = state.select(key, "_ws", "ocnt", "ofirst", "olast").unionByName(on).groupBy(key, "_ws").agg(
            F.sum("ocnt").cast("long").alias("ocnt"), F.min("ofirst").alias("ofirst"), F.max("olast").alias("olast"))
        w = Window.partitionBy(key, "_ws").orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
        late_runs = late.select(key, "_ws", seq, F.count(F.lit(1)).over(w).alias("_k"),
                                F.min(ms).over(w).alias("_lmin"), F.max(ms).over(w).alias("_lmax"))
        prior = state.select(key, "_ws", "lcnt", "lfirst", "llast")
        fired = (late_runs.join(prior, [key, "_ws"], "left").join(merged_on, [key, "_ws"], "left")
                 .select(key, "_ws",
                         (F.coalesce("lcnt", F.lit(0)) + F.col("_k")).alias("_kk"),
                         F.coalesce("ocnt", F.lit(0)).alias("_o"),
                         F.least("ofirst", "lfirst", "_lmin").alias("first_ms"),
                         F.greatest("olast", "llast", "_lmax").alias("last_ms")))
        (fired.select(key, F.col("_ws").alias("window_start_ms"), (F.col("_ws") + size_ms).alias("window_end_ms"),
                      (F.col("_kk") - F.when(F.col("_o") == 0, 1).otherwise(0)).cast("int").alias("firing"),
                      (F.col("_o") + F.col("_kk")).alias("cnt"), "first_ms", "last_ms")
         .write.mode("overwrite").parquet(f"{path}/late_firings/batch_id={batch_id}"))
        late_agg = late.groupBy(key, "_ws").agg(F.count(F.lit(1)).alias("lcnt"), F.min(ms).alias("lfirst"),
                                                F.max(ms).alias("llast"))
        merged_late = prior.unionByName(late_agg).groupBy(key, "_ws").agg(
            F.sum("lcnt").cast("long").alias("lcnt"), F.min("lfirst").alias("lfirst"), F.max("llast").alias("llast"))
        new_state = merged_on.join(merged_late, [key, "_ws"], "full").select(
            key, "_ws", F.coalesce("ocnt", F.lit(0)).cast("long").alias("ocnt"), "ofirst", "olast",
            F.coalesce("lcnt", F.lit(0)).cast("long").alias("lcnt"), "lfirst", "llast").persist()
        known = [x for x in (carried, stats["m"]) if x is not None]
        hwm = max(known) if known else None
        gone = (F.col("_ws") + size_ms + grace_ms <= F.lit(hwm - delay_ms)) if hwm is not None else F.lit(False)
        (new_state.where(gone & (F.col("ocnt") > 0))
         .select(key, F.col("_ws").alias("window_start_ms"), (F.col("_ws") + size_ms).alias("window_end_ms"),
                 F.lit(0).alias("firing"), F.col("ocnt").alias("cnt"), F.col("ofirst").alias("first_ms"),
                 F.col("olast").alias("last_ms"))
         .write.mode("overwrite").parquet(f"{path}/first_firings/batch_id={batch_id}"))
        new_state.where(~gone).write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}")
        new_state.unpersist()
        spark.createDataFrame([(hwm,)], HWM_SCHEMA).write.mode("overwrite").parquet(
            f"{path}/hwm/batch_id={batch_id}")
    finally:
        judged.unpersist()


def run_allowed_lateness(stream: DataFrame, path: str, key: str, seq: str, ms: str, delay_ms: int,
                         size_ms: int, grace_ms: int) -> DataFrame:
    """Run the stream to its end; returns every firing (first firings of windows
    still in the state are flushed at the end of the input)."""
    spark = stream.sparkSession

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            allowed_lateness_batch(batch, batch_id, path, key, seq, ms, delay_ms, size_ms, grace_ms)
        finally:
            batch.unpersist()

    run_available_now(stream.writeStream.option("checkpointLocation", f"{path}/_checkpoint")
                      .foreachBatch(run_batch))
    cols = [key, "window_start_ms", "window_end_ms", "firing", "cnt", "first_ms", "last_ms"]

    def batches(name: str) -> DataFrame:
        return spark.read.option("basePath", f"{path}/{name}").parquet(f"{path}/{name}/batch_id=*")

    state = batches("state")
    last_id = state.agg(F.max("batch_id")).first()[0]
    flushed = (state.where((F.col("batch_id") == last_id) & (F.col("ocnt") > 0))
               .select(key, F.col("_ws").alias("window_start_ms"), (F.col("_ws") + size_ms).alias("window_end_ms"),
                       F.lit(0).alias("firing"), F.col("ocnt").alias("cnt"), F.col("ofirst").alias("first_ms"),
                       F.col("olast").alias("last_ms")))
    out = batches("first_firings").select(*cols).unionByName(flushed).unionByName(batches("late_firings").select(*cols))
    return out.select(key, "window_start_ms", "window_end_ms", F.col("firing").cast("int").alias("firing"),
                      F.col("cnt").cast("long").alias("cnt"), "first_ms", "last_ms")
