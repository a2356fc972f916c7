"""Changelog encodings of a grouped count: append, retract, retract flags, upsert.

The batch form numbers each key's rows in arrival order with the skew-safe scan;
the k-th row of a key then yields its changes without any further state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.operators.scan import row_number_by_key


def running_count(df: DataFrame, keys: Sequence[str], seq: str, out: str = "_k",
                  layout: tuple[int, int] | None = None) -> DataFrame:
    """Add ``out``: the row's 1-based position within its key, by ``seq``."""
    return row_number_by_key(df, keys, [F.col(seq)], F.col(seq), out=out, layout=layout)


def append_only(df: DataFrame) -> DataFrame:
    """Every row is an insert."""
    return df.select(F.lit("+I").alias("op"), *df.columns)


def retract(df: DataFrame, keys: Sequence[str], seq: str, k: str = "_k") -> DataFrame:
    """First row ``+I(1)``; the k-th gives ``-U(k-1)`` then ``+U(k)``."""
    first = F.array(F.struct(F.lit("+I").alias("op"), F.col(k).alias("cnt")))
    later = F.array(F.struct(F.lit("-U").alias("op"), (F.col(k) - 1).alias("cnt")),
                    F.struct(F.lit("+U").alias("op"), F.col(k).alias("cnt")))
    changes = F.when(F.col(k) == 1, first).otherwise(later)
    return (df.select(seq, *keys, F.explode(changes).alias("c"))
              .select(seq, F.col("c.op").alias("op"), *keys, F.col("c.cnt").cast("long").alias("cnt")))


def retract_flags(df: DataFrame, keys: Sequence[str], seq: str, k: str = "_k") -> DataFrame:
    """The retract changelog as (flag, row): true adds the row, false removes it."""
    r = retract(df, keys, seq, k)
    return r.select(seq, F.col("op").isin("+I", "+U").alias("flag"), *keys, "cnt")


def upsert(df: DataFrame, keys: Sequence[str], seq: str, k: str = "_k") -> DataFrame:
    """``+I`` for a key's first row, ``+U`` afterwards; no before-images."""
    return df.select(seq, F.when(F.col(k) == 1, "+I").otherwise("+U").alias("op"), *keys,
                     F.col(k).cast("long").alias("cnt"))


def fold(changes: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """Fold a retract or upsert changelog back into the current rows per key."""
    last = changes.where(F.col("op").isin("+I", "+U"))
    return last.groupBy(*keys).agg(F.max_by("cnt", F.col(seq)).alias("cnt"))
