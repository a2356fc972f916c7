"""Watermarks and late data over an event log, evaluated row by row.

A stream engine advances its watermark between micro-batches.  These batch
forms advance it after every row instead, so the result does not depend on
how the input was cut into batches: before each row, the watermark is the
largest event time of all earlier rows minus the delay.  The running maximum
is a skew-safe global scan (no single-partition window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import prefix


def running_max(df: DataFrame, seq: str, ms: str, out: str = "max_ms",
                inclusive: bool = True, layout: tuple[int, int] | None = None) -> DataFrame:
    """Largest ``ms`` over this row (if ``inclusive``) and all earlier rows."""
    return prefix(df, [], [F.col(seq)], F.col(seq), F.col(ms), "max", out, inclusive, layout)


def watermark_trace(df: DataFrame, seq: str, ms: str, delay_ms: int,
                    layout: tuple[int, int] | None = None) -> DataFrame:
    """Each event with the running maximum and the watermark after it."""
    return (running_max(df, seq, ms, "max_ms", True, layout)
            .withColumn("wm_ms", F.col("max_ms") - F.lit(delay_ms)))


def classify(df: DataFrame, seq: str, ms: str, delay_ms: int, size_ms: int,
             grace_ms: int = 0, layout: tuple[int, int] | None = None) -> DataFrame:
    """Add window bounds ``_ws``/``_we``, the watermark ``_wm`` before the row, and
    ``_status``: ``on_time`` (no watermark yet, or it is before the window end),
    ``late`` (within ``grace_ms`` after the end) or ``dropped``."""
    with_wm = running_max(df, seq, ms, "_prev_max", inclusive=False, layout=layout)
    ws = F.col(ms) - F.pmod(F.col(ms), F.lit(size_ms))
    out = (with_wm.withColumn("_wm", F.col("_prev_max") - F.lit(delay_ms))
                  .withColumn("_ws", ws)
                  .withColumn("_we", ws + F.lit(size_ms))
                  .drop("_prev_max"))
    status = (F.when(F.col("_wm").isNull() | (F.col("_wm") < F.col("_we")), "on_time")
               .when(F.col("_wm") < F.col("_we") + F.lit(grace_ms), "late")
               .otherwise("dropped"))
    return out.withColumn("_status", status)


def accept_on_time(df: DataFrame, seq: str, ms: str, delay_ms: int, size_ms: int,
                   grace_ms: int = 0, layout: tuple[int, int] | None = None) -> DataFrame:
    """Rows whose window is still open when they arrive."""
    return classify(df, seq, ms, delay_ms, size_ms, grace_ms, layout).where(F.col("_status") == "on_time")
