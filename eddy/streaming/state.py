"""Keyed state for streams whose results depend on every earlier row of a key.

Spark's built-in streaming aggregation emits one row per key and micro-batch;
per-row results (running totals, expiring counts, deltas, count windows) need
state of their own.  Two forms are offered:

* ``RunningSum`` is a stateful processor for ``transformWithStateInPandas``:
  the rows of a group of keys in a micro-batch are gathered, sorted by the ordering
  columns, and each key's total is carried on from RocksDB-backed state.
* The ``carried_*`` functions run inside ``foreachBatch``: each micro-batch is
  processed by the skew-safe batch operators (JVM-side), and a small table per
  key (totals, last value and time, unfinished windows) is written per batch
  id and read by the next batch.  A replayed batch reads the same table and
  overwrites its own output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eddy.operators.relational import group_first_n
from eddy.operators.scan import bucket_layout, prefix, with_previous
from eddy.operators.windows import count_window_sliding, count_window_tumbling

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


KEY_GROUPS = 1024  # groups of keys with one state each; fixed for a stream's checkpoint


class RunningSum(StatefulProcessor):
    """Adds ``total``: every key's running sum of ``value`` in ``order`` order, for one group of keys.

    The totals of all keys of the group are one list in the state store, read and written once per
    micro-batch: a call of user code for each key costs far more than its rows.
    """

    def __init__(self, keys: Sequence[str], key_schema: str, order: Sequence[str], value: str, out: Sequence[str],
                 total: str = "total"):
        self.keys, self.key_schema, self.order = list(keys), key_schema, list(order)
        self.value, self.out, self.total = value, list(out), total

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._state = handle.getListState("running_totals", f"{self.key_schema}, _sum long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="mergesort", ignore_index=True)
        totals = {tuple(r)[:-1]: r[-1] for r in self._state.get()}
        by_key = pdf.groupby(self.keys, sort=False, dropna=False)
        names = list(pdf.loc[by_key.head(1).index, self.keys].itertuples(index=False, name=None))
        start = pd.Series([totals.get(n, 0) for n in names], dtype="int64")
        number = by_key.ngroup()
        pdf[self.total] = by_key[self.value].cumsum().astype("int64") + start.loc[number].to_numpy()
        totals.update(zip(names, (int(t) for t in pdf.loc[by_key.tail(1).index].assign(_n=number).sort_values("_n")[self.total])))
        self._state.put([(*n, t) for n, t in totals.items()])
        yield pdf[self.out + [self.total]]

    def close(self) -> None:
        pass


def running_sum_stream(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                       out: Sequence[str], out_schema: str, total: str = "total") -> DataFrame:
    """Per-row running sums of a keyed stream, kept in RocksDB-backed state."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    key_schema = ", ".join(f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys)
    grouped = df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int")).groupBy("_group")
    return grouped.transformWithStateInPandas(
        RunningSum(keys, key_schema, order, value, out, total), out_schema, "Append", "None")


def previous_batch_table(spark, path: str, batch_id: int, schema: str):
    """The table written by micro-batch ``batch_id - 1``, or None for the first batch.

    Every executed micro-batch writes its table, and batch ids are consecutive
    (also across a restart on the same checkpoint), so only one folder is read
    however long the stream has run.  A missing table means lost state and
    raises, since going on would restart every total.
    """
    if batch_id == 0:
        return None
    return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id - 1}")


# Batches between two that store the totals of all keys; the others store those they changed.
MERGE_EVERY = 16


def carried_totals(spark, path: str, batch_id: int, schema: str, keys: Sequence[str], total: str) -> DataFrame | None:
    """Every key's newest total before micro-batch ``batch_id``, or None for the first batch.

    At most ``MERGE_EVERY`` folders are read however long the stream has run; a missing one raises.
    """
    if batch_id == 0:
        return None
    merged = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
    stored = [previous_batch_table(spark, path, b + 1, schema).withColumn("_batch", F.lit(b))
              for b in range(merged, batch_id)]
    return reduce(DataFrame.unionByName, stored).groupBy(*keys).agg(F.max_by(total, "_batch").alias(total))


def carried_running_sum(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str],
                        order: Sequence[str], order_num, value: str, out: Sequence[str],
                        totals_schema: str, total: str = "total") -> DataFrame:
    """Running sums of one micro-batch, continued from the totals of earlier batches.

    Inside the batch the sums come from the skew-safe scan (JVM-side).  Totals are
    written per batch id, mostly those that the batch changed (see
    :func:`carried_totals`), so a replayed batch reads the same carry and overwrites
    its own output.
    Returns the batch's output rows (not yet written).
    """
    spark = batch.sparkSession
    carried = carried_totals(spark, f"{path}/totals", batch_id, totals_schema, keys, total)
    inside = prefix(batch, list(keys), [F.col(c) for c in order], order_num, F.col(value), "sum", "_in")
    if carried is not None:
        inside = inside.join(carried.withColumnRenamed(total, "_carried"), list(keys), "left")
    else:
        inside = inside.withColumn("_carried", F.lit(0).cast("long"))
    rows = inside.withColumn(total, F.coalesce("_carried", F.lit(0)) + F.col("_in"))
    added = batch.groupBy(*keys).agg(F.sum(value).cast("long").alias(total))
    if carried is None:
        new_totals = added
    else:
        before = carried if batch_id % MERGE_EVERY == 0 else carried.join(added.select(*keys), list(keys), "left_semi")
        new_totals = before.unionByName(added).groupBy(*keys).agg(F.sum(total).cast("long").alias(total))
    new_totals.write.mode("overwrite").parquet(f"{path}/totals/batch_id={batch_id}")
    return rows.select(*out, total)


def carried_ttl_count(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], order: Sequence[str],
                      order_num, ts: str, ttl_seconds: float, out: Sequence[str], state_schema: str,
                      total: str = "total") -> DataFrame:
    """Per-row running counts that restart after ``ttl_seconds`` of idleness, continued
    across micro-batches.

    The carried table holds, per key, the running count and the time of the
    key's last row.  A key's first row in the batch continues that run unless
    the gap to the carried time reaches the TTL.  Returns the batch's rows.
    """
    spark = batch.sparkSession
    keys = list(keys)
    carried = previous_batch_table(spark, f"{path}/state", batch_id, state_schema)
    layout = bucket_layout(batch, order_num)
    rows = with_previous(batch, keys, order, order_num, [ts], "_rn", "_prev_", layout)
    if carried is not None:
        rows = rows.join(carried.select(*keys, F.col(total).alias("_c_total"), F.col("last_ts").alias("_c_ts")),
                         keys, "left")
    else:
        rows = rows.withColumn("_c_total", F.lit(None).cast("long")).withColumn("_c_ts", F.lit(None).cast("timestamp"))
    prev_ts = F.coalesce(F.col("_prev_" + ts), F.col("_c_ts"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev_ts)
    restart = prev_ts.isNull() | (gap >= F.lit(int(ttl_seconds * 1_000_000)))
    marked = rows.withColumn("_start", F.when(restart, F.col("_rn")))
    started = prefix(marked, keys, [F.col(c) for c in order], order_num, F.col("_start"), "max", "_run_start",
                     True, layout)
    counted = started.withColumn(total, F.when(F.col("_run_start").isNull(), F.col("_c_total") + F.col("_rn"))
                                 .otherwise(F.col("_rn") - F.col("_run_start") + 1)).persist()
    try:
        last = counted.groupBy(*keys).agg(F.max_by(F.struct(F.col(total), F.col(ts).alias("last_ts")),
                                                   F.col("_rn")).alias("_s"))
        new_state = last.select(*keys, F.col("_s")[total].alias(total), F.col("_s.last_ts").alias("last_ts"))
        if carried is not None:
            new_state = carried.join(new_state.select(*keys), keys, "left_anti").unionByName(new_state)
        new_state.write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}")
        result = counted.select(*out, total)
        result.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
    finally:
        counted.unpersist()
    return result


def carried_delta_alarms(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], seq: str,
                         value: str, threshold: int, state_schema: str) -> DataFrame:
    """Rows whose value differs from the key's previous value (possibly from an
    earlier micro-batch) by ``threshold`` or more.  The carried table holds each
    key's last value.  Returns the batch's alarm rows with ``prev_<value>``."""
    spark = batch.sparkSession
    keys = list(keys)
    carried = previous_batch_table(spark, f"{path}/state", batch_id, state_schema)
    rows = with_previous(batch, keys, [seq], F.col(seq), [value], "_rn", "_in_prev_")
    if carried is not None:
        rows = rows.join(carried.select(*keys, F.col(value).alias("_c_prev")), keys, "left")
    else:
        rows = rows.withColumn("_c_prev", F.lit(None).cast(batch.schema[value].dataType))
    prev = F.when(F.col("_rn") == 1, F.col("_c_prev")).otherwise(F.col("_in_prev_" + value))
    rows = rows.withColumn("prev_" + value, prev).persist()
    try:
        last = rows.groupBy(*keys).agg(F.max_by(F.col(value), F.col("_rn")).alias(value))
        new_state = last if carried is None else (
            carried.join(last.select(*keys), keys, "left_anti").unionByName(last))
        new_state.write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}")
        alarms = rows.where(F.col("prev_" + value).isNotNull()
                            & (F.abs(F.col(value).cast("long") - F.col("prev_" + value)) >= threshold))
        result = alarms.drop("_rn", "_in_prev_" + value, "_c_prev")
        result.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
    finally:
        rows.unpersist()
    return result


def carried_count_windows(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str], seq: str,
                          value: str, size: int, sliding: bool, row_schema: str) -> DataFrame:
    """Count windows over a keyed stream, continued across micro-batches.

    The carried table holds, per key, the rows a later window still needs (the
    unfinished block of tumbling windows, the last ``size - 1`` rows of sliding
    ones) and, for tumbling windows, the number of blocks already emitted (in a
    row whose ``seq`` is NULL).  Each batch runs the batch operator over the
    carried rows plus the new rows and emits only windows ending on a new row.
    """
    spark = batch.sparkSession
    keys = list(keys)
    state_schema = row_schema + ", done long"
    carried = previous_batch_table(spark, f"{path}/state", batch_id, state_schema)
    new = batch.select(*keys, seq, value).withColumn("_carried", F.lit(False))
    rows = new
    if carried is not None:
        rows = carried.where(F.col(seq).isNotNull()).select(
            *keys, seq, value, F.lit(True).alias("_carried")).unionByName(new)
    rows = rows.persist()
    try:
        if sliding:
            out = count_window_sliding(rows, keys, seq, value, size).where(~F.col("_carried")).drop("_carried")
            tail = group_first_n(rows, keys, [F.col(seq).desc()], size - 1, "_n")
            state = tail.select(*keys, seq, value, F.lit(0).cast("long").alias("done"))
        else:
            done = (carried.groupBy(*keys).agg(F.max("done").alias("done")) if carried is not None
                    else spark.createDataFrame([], ", ".join(
                        f"{f.name} {f.dataType.simpleString()}" for f in batch.schema.fields if f.name in keys)
                        + ", done long"))
            blocks = count_window_tumbling(rows.drop("_carried"), keys, seq, value, size)
            out = (blocks.join(done, keys, "left")
                   .withColumn("window_no", F.col("window_no") + F.coalesce("done", F.lit(0))).drop("done"))
            counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            new_done = (counts.join(done, keys, "full")
                        .select(*keys, (F.coalesce("done", F.lit(0))
                                        + F.floor(F.coalesce("_n", F.lit(0)) / size)).cast("long").alias("done")))
            ranked = group_first_n(rows, keys, [F.col(seq).desc()], size - 1, "_r").join(counts, keys)
            tail = ranked.where(F.col("_r") <= F.pmod(F.col("_n"), F.lit(size))).select(*keys, seq, value)
            markers = new_done.select(*keys, F.lit(None).cast(batch.schema[seq].dataType).alias(seq),
                                      F.lit(None).cast(batch.schema[value].dataType).alias(value), "done")
            state = tail.join(new_done, keys).select(*keys, seq, value, "done").unionByName(markers)
        state.write.mode("overwrite").parquet(f"{path}/state/batch_id={batch_id}")
        out.write.mode("overwrite").parquet(f"{path}/rows/batch_id={batch_id}")
    finally:
        rows.unpersist()
    return out
