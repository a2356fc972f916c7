"""Ordered prefix computations that stay parallel when one key is very hot.

A running total per key is usually written as a window partitioned by the key.
When one key holds a third of all rows, that window puts a third of the data
into a single task.  The functions here split every key's rows into ranges of
the ordering column ("buckets"):

1. aggregate each (key, bucket) - a partial aggregate, so hot keys combine
   map-side;
2. carry the aggregates of all earlier buckets of the key forward with a small
   window over that aggregate table;
3. join the carry back on (key, bucket) and finish with a window partitioned by
   (key, bucket), which reuses the join's hash partitioning.

No task ever holds more than one bucket of one key.  The bucket width is chosen
from the data so that the carry table stays small.  Keys must not be NULL.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.routing import deal_large

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKETS = 1 << 14
LAST_BUCKET = 1 << 62

_B = "_scan_bucket"
_V = "_scan_value"
_BV = "_scan_bucket_value"
_CARRY = "_scan_carry"


def bucket_layout(df: DataFrame, order_num: Column,
                  rows_per_bucket: int = ROWS_PER_BUCKET,
                  max_buckets: int = MAX_BUCKETS) -> tuple[int, int]:
    """(lowest value, bucket width) for bucketing ``order_num``.

    One small aggregate over a single column; the result only balances the
    work and never changes an answer.
    """
    return _measured(df, order_num, rows_per_bucket, max_buckets)[0]


def _measured(df: DataFrame, order_num: Column, rows_per_bucket: int = ROWS_PER_BUCKET,
              max_buckets: int = MAX_BUCKETS) -> tuple[tuple[int, int], int]:
    """The layout of :func:`bucket_layout` and the number of rows that it is made for."""
    stats = df.agg(F.min(order_num).alias("lo"), F.max(order_num).alias("hi"),
                   F.count(order_num).alias("n")).first()
    if stats is None or stats["n"] == 0 or stats["lo"] is None:
        return (0, 1), 0
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    n_buckets = min(max(math.ceil(n / rows_per_bucket), 1), max_buckets)
    width = max(math.ceil((hi - lo + 1) / n_buckets), 1)
    return (lo, width), n


def _bucket(order_num: Column, layout: tuple[int, int]) -> Column:
    """Ordering range of a row; rows without an ordering number come last, in a range of their own."""
    lo, width = layout
    return F.coalesce(F.floor((order_num - F.lit(lo)) / F.lit(width)).cast("long"), F.lit(LAST_BUCKET))


def prefix(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str],
           order_num: Column, value: Column | None, how: str, out: str,
           inclusive: bool = True, layout: tuple[int, int] | None = None) -> DataFrame:
    """Add ``out``: the running ``sum``/``count``/``max`` of ``value`` per key.

    ``order_cols`` give a total order inside a key; ``order_num`` is a numeric
    column that never decreases along that order and defines the buckets (rows
    where it is NULL must come last in the order).
    With ``inclusive=False`` the current row is left out (NULL for the first
    row when ``how='max'``, 0 for sums and counts).
    """
    if how not in ("sum", "count", "max"):
        raise ValueError(f"unsupported prefix aggregate: {how}")
    keys = list(keys)
    agg = F.max if how == "max" else F.sum
    val = F.lit(1).cast("long") if how == "count" else value
    layout, rows = (layout, 0) if layout else _measured(df, order_num)
    data = df.withColumn(_B, _bucket(order_num, layout)).withColumn(_V, val)
    per_bucket = data.groupBy(*keys, _B).agg(agg(_V).alias(_BV))
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, agg(_BV).over(earlier).alias(_CARRY))
    if not keys:
        # At most MAX_BUCKETS rows: a bounded broadcast.
        carry = F.broadcast(carry)
    joined = deal_large(data, rows, *keys, _B).join(carry, on=[*keys, _B], how="inner")
    frame_end = 0 if inclusive else -1
    inside = (Window.partitionBy(*keys, _B).orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, frame_end))
    within = agg(F.col(_V)).over(inside)
    if how == "max":
        result = F.greatest(F.col(_CARRY), within)
    else:
        result = F.coalesce(F.col(_CARRY), F.lit(0)) + F.coalesce(within, F.lit(0))
    return joined.withColumn(out, result).drop(_B, _V, _CARRY)


def row_number_by_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str],
                      order_num: Column, out: str = "rn",
                      layout: tuple[int, int] | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row inside its key."""
    return prefix(df, keys, order_cols, order_num, None, "count", out, True, layout)


def with_previous(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], order_num: Column,
                  cols: Sequence[str], rn: str = "rn", prefix_name: str = "prev_",
                  layout: tuple[int, int] | None = None) -> DataFrame:
    """Add each row's 1-based position in its key and ``cols`` of the row before it.

    A range's first row takes the last row of the key's previous range, carried
    like the running values of :func:`prefix`, so the rows are not joined to
    themselves.  ``order_cols`` ascend and hold no NULL.  The first row of a key
    gets NULLs.
    """
    keys = list(keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    data = (df.withColumn(_B, _bucket(order_num, layout or bucket_layout(df, order_num)))
              .withColumn(_V, F.struct(*cols)))
    per_bucket = data.groupBy(*keys, _B).agg(F.max_by(_V, F.struct(*order)).alias("last"),
                                             F.count(F.lit(1)).alias("n"))
    by_range = Window.partitionBy(*keys).orderBy(_B)
    earlier = F.sum("n").over(by_range.rowsBetween(Window.unboundedPreceding, -1))
    carry = per_bucket.select(*keys, _B, F.struct(F.lag("last").over(by_range).alias("last"),
                                                  F.coalesce(earlier, F.lit(0)).alias("n")).alias(_CARRY))
    inside = Window.partitionBy(*keys, _B).orderBy(*order)
    found = data.join(carry, [*keys, _B]).select(
        *df.columns, (F.row_number().over(inside) + F.col(_CARRY)["n"]).alias(rn),
        F.coalesce(F.lag(_V).over(inside), F.col(_CARRY)["last"]).alias(_V))
    return found.select(*df.columns, rn, *[F.col(_V)[c].alias(prefix_name + c) for c in cols])


def with_next(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix_name: str = "next_",
              layout: tuple[int, int] | None = None) -> DataFrame:
    """Add ``cols`` of the row behind each row of its key, carried back from range to range.

    ``order`` is a whole number, unique in a key and not NULL.  The last row of a key gets NULLs.
    """
    back = -F.col(order)
    return with_previous(df, keys, [back], back, cols, "_from_end", prefix_name, layout).drop("_from_end")


def with_recent_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, size: int,
                    layout: tuple[int, int] | None = None) -> DataFrame:
    """Add ``cnt`` and ``value_sum`` of each row and the up to ``size - 1`` rows before it in its key.

    The last values before a range are carried to it in one small array per key and range, so rows are
    not joined to earlier rows.  ``order`` is a whole number, unique in a key and not NULL.
    """
    keys = list(keys)
    data = (df.withColumn(_B, _bucket(F.col(order), layout or bucket_layout(df, F.col(order))))
              .withColumn(_V, F.coalesce(F.col(value).cast("long"), F.lit(0).cast("long"))))
    ends = Window.partitionBy(*keys, _B).orderBy(F.desc(order))
    last = data.select(*keys, _B, F.col(order).alias("_o"), _V, F.row_number().over(ends).alias("_n")).where(F.col("_n") < size)
    tails = last.groupBy(*keys, _B).agg(F.sort_array(F.collect_list(F.struct("_o", _V)))[_V].alias("tail"))
    # No range is empty, so as many ranges as rows are wanted hold enough of them.
    earlier = Window.partitionBy(*keys).orderBy(_B).rowsBetween(-max(size - 1, 1), -1)
    carry = tails.select(*keys, _B, F.reverse(F.flatten(F.collect_list("tail").over(earlier))).alias(_CARRY))
    recent = Window.partitionBy(*keys, _B).orderBy(order).rowsBetween(1 - size, 0)
    counted = data.join(carry, [*keys, _B], "left").select(
        *df.columns, F.coalesce(_CARRY, F.array().cast("array<bigint>")).alias(_CARRY), F.count(F.lit(1)).over(recent).cast("int").alias("cnt"), F.sum(_V).over(recent).alias("value_sum"))
    missing = F.slice(_CARRY, F.lit(1), F.lit(size) - F.col("cnt"))
    return counted.select(*df.columns, (F.col("cnt") + F.size(missing)).alias("cnt"),
                          (F.col("value_sum") + F.aggregate(missing, F.lit(0).cast("long"), lambda a, b: a + b)).alias("value_sum"))
