"""Streams fed in several micro-batches give the same result as the whole log."""

import os
import time

import pyarrow.parquet as pq
import pytest

from eddy.plans import orders as O
from eddy.session import new_run_folder
from eddy.tables import folder_stream
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import duck


def _split(src, folder, key, parts):
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(src).sort_by(key)
    n = t.num_rows
    for i in range(parts):
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts),
                       os.path.join(folder, f"part-{i:03d}.parquet"))
        stamp = time.time() - 1000 + i
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (stamp, stamp))


def test_watermark_summary_across_batches(spark, base):
    run = new_run_folder(spark, "wm-batches")
    _split(f"{base}/shop_orders.parquet", f"{run}/in", "ingest_seq", 5)
    schema = spark.read.parquet(f"{base}/shop_orders.parquet").schema
    out = O.watermark_summary_of_stream(folder_stream(spark, f"{run}/in", schema), f"{run}/job")
    assert_same_rows(rows_of_spark(out), rows_of_duck(duck(base), O.ORDER_WATERMARK_SUMMARY_SQL))
    batches = [d for d in os.listdir(f"{run}/job/hwm")]
    assert len(batches) >= 5


def test_room_metric_keyed_state_matches_batch(spark, base):
    from eddy.plans import rooms as R
    assert_same_rows(rows_of_spark(R.room_metric_running_keyed_state(spark, base)),
                     rows_of_duck(duck(base), R.ROOM_METRIC_RUNNING_SQL))


def test_room_metric_carried_across_batches(spark, base):
    from eddy.plans import rooms as R
    run = new_run_folder(spark, "metric-batches")
    _split(f"{base}/room_feed.parquet", f"{run}/in", "msg_time", 4)
    schema = spark.read.parquet(f"{base}/room_feed.parquet").schema
    out = R.room_metrics_of_stream(spark, folder_stream(spark, f"{run}/in", schema), f"{run}/job")
    assert_same_rows(rows_of_spark(out), rows_of_duck(duck(base), R.ROOM_METRIC_RUNNING_SQL))
    assert len(os.listdir(f"{run}/job/totals")) >= 4
