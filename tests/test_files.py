"""File-based jobs and resumable streams on small inputs built by the tests."""

import os
import tempfile
from eddy.session import new_run_folder
from eddy.streaming.sinks import relay_exactly_once, relayed
from eddy.tables import folder_stream


def _write_lines(path, lines):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8", newline="") as f:
        for line in lines:
            f.write(line + "\n")


def _stage(spark, folder, lines, start):
    df = spark.createDataFrame([(start + i, line) for i, line in enumerate(lines)], "seq long, line string")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_relay_survives_restart_without_doubles(spark):
    run = new_run_folder(spark, "relay-test")
    schema = "topic string, partition int, offset long, msg_time timestamp, key binary, value binary"
    mk = lambda rows: spark.createDataFrame(rows, schema)
    import datetime as dt
    t = dt.datetime(2026, 3, 2)
    part1 = [("t", 0, 0, t, b"k", b"v0"), ("t", 0, 1, t, b"k", b"v1"), ("t", 0, 1, t, b"k", b"v1")]
    part2 = [("t", 0, 1, t, b"k", b"v1"), ("t", 1, 0, t, None, b"w")]
    mk(part1).coalesce(1).write.parquet(f"{run}/in/p1")
    relay_exactly_once(spark, folder_stream(spark, f"{run}/in", mk([]).schema), f"{run}/out")
    mk(part2).coalesce(1).write.parquet(f"{run}/in/p2")
    relay_exactly_once(spark, folder_stream(spark, f"{run}/in", mk([]).schema), f"{run}/out")
    got = sorted((r.partition, r.offset) for r in relayed(spark, f"{run}/out").collect())
    assert got == [(0, 0), (0, 1), (1, 0)]
