"""Time windows (tumbling, sliding) and count windows over keyed, ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import row_number_by_key, with_recent_sum


def tumbling(ts: Column, size: str) -> Column:
    """Epoch-aligned, half-open window struct (``start``, ``end``)."""
    return F.window(ts, size)


def sliding(ts: Column, *, size: str, slide: str) -> Column:
    """Sliding window struct; keyword-only so size and slide cannot be swapped."""
    return F.window(ts, size, slide)


def flatten_window(df: DataFrame, col: str = "window") -> DataFrame:
    """Replace a window struct by ``window_start`` and ``window_end`` columns."""
    rest = [c for c in df.columns if c != col]
    return df.select(F.col(f"{col}.start").alias("window_start"),
                     F.col(f"{col}.end").alias("window_end"), *rest)


def assign_window(df: DataFrame, ts: str, size: str, window_time_lag: str = "1 millisecond") -> DataFrame:
    """Attach window bounds and a window time (end minus ``window_time_lag``) to each row."""
    w = F.window(F.col(ts), size)
    return (df.withColumn("_w", w)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .withColumn("window_time", F.col("_w.end") - F.expr(f"INTERVAL {window_time_lag}"))
              .drop("_w"))


def count_window_tumbling(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                          size: int, layout: tuple[int, int] | None = None) -> DataFrame:
    """Per key, one row per complete block of ``size`` consecutive rows.

    Blocks come from each row's position in its key (a skew-safe scan), so the
    grouping is an ordinary partial aggregate.  An incomplete tail emits nothing.
    """
    ranked = row_number_by_key(df, keys, [F.col(seq)], F.col(seq), out="_rn", layout=layout)
    blocks = ranked.withColumn("window_no", F.floor((F.col("_rn") - 1) / size) + 1)
    out = (blocks.groupBy(*keys, "window_no")
           .agg(F.count(F.lit(1)).alias("_n"), F.max(seq).alias("last_seq"),
                F.sum(value).cast("long").alias("value_sum")))
    return out.where(F.col("_n") == size).drop("_n")


def count_window_sliding(df: DataFrame, keys: Sequence[str], seq: str, value: str,
                         size: int, layout: tuple[int, int] | None = None) -> DataFrame:
    """Per key and row, ``cnt`` and ``value_sum`` of this row and up to ``size - 1`` earlier ones.

    Short prefixes are included.
    """
    return with_recent_sum(df, keys, seq, value, size, layout)


def window_fold(df: DataFrame, keys: Sequence[str], ts: str, size: str, value: str, zero: Column,
                merge) -> DataFrame:
    """Fold each key's window with a binary function, in event-time order.

    For folds that no built-in aggregate states (sums, counts, minima and
    maxima should use ``groupBy().agg``, which combines partially).  The
    window's values are gathered per (key, window) and folded with
    ``aggregate``; a window spans a bounded stretch of time.
    """
    g = (df.groupBy(*keys, F.window(ts, size).alias("window"))
         .agg(F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))).alias("_vals")))
    folded = F.aggregate(F.transform("_vals", lambda x: x["v"]), zero, merge)
    return g.select(*keys, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    folded.alias("value"))
