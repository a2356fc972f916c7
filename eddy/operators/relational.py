"""Relational building blocks: size-checked broadcasts, outer joins with a filler,
first/top-N, labels and named outputs, and ranks over a whole result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 64 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring rows and their text size; larger sides shuffle instead."""
    size = df.limit(max_rows + 1).agg(
        F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0)).alias("bytes")
    ).first()
    return F.broadcast(df) if size["rows"] <= max_rows and size["bytes"] <= max_bytes else df


def outer_join_with_lookup(rows: DataFrame, lookup: DataFrame, on: str, how: str, left_fill: set[str],
                           right_fill: set[str], filler: str = "null") -> DataFrame:
    """Right or full outer join of many rows with a lookup table, written with fillers.

    The lookup goes to the rows, so rows are not shuffled on a few hot keys.  Its
    entries that no row uses are found from the distinct keys alone and added.
    """
    small = broadcast_if_small(lookup)
    matched = outer_join_with_filler(rows, small, on, "left" if how == "full" else "inner", left_fill, right_fill,
                                     filler)
    used = rows.select(on).distinct()
    missing = [F.lit(filler if c in left_fill else None).cast(rows.schema[c].dataType).alias(c)
               for c in rows.columns if c != on]
    unused = lookup.join(used, on, "left_anti").select(
        F.col(on), *missing, *[F.col(c) for c in lookup.columns if c != on])
    return matched.unionByName(unused)


def outer_join_with_filler(left: DataFrame, right: DataFrame, on: str, how: str,
                           left_fill: dict[str, str], right_fill: dict[str, str],
                           filler: str = "null") -> DataFrame:
    """Outer equi-join that writes ``filler`` into listed columns of a missing side.

    A presence flag per side tells a missing side from a real NULL value, so
    NULLs that are stored in a matched row stay NULL.
    """
    lp, rp = "_left_present", "_right_present"
    l = left.withColumn(lp, F.lit(True)).alias("l")
    r = right.withColumn(rp, F.lit(True)).alias("r")
    joined = l.join(r, F.col(f"l.{on}") == F.col(f"r.{on}"), how)
    cols = []
    key = (F.coalesce(F.col(f"l.{on}"), F.col(f"r.{on}")) if how == "full"
           else F.col(f"r.{on}") if how == "right" else F.col(f"l.{on}"))
    cols.append(key.alias(on))
    for c in left.columns:
        if c == on:
            continue
        v = F.col(f"l.{c}")
        if c in left_fill:
            v = F.when(F.col(f"l.{lp}").isNull(), F.lit(filler)).otherwise(v)
        cols.append(v.alias(c))
    for c in right.columns:
        if c == on:
            continue
        v = F.col(f"r.{c}")
        if c in right_fill:
            v = F.when(F.col(f"r.{rp}").isNull(), F.lit(filler)).otherwise(v)
        cols.append(v.alias(c))
    return joined.select(*cols)


def first_n(df: DataFrame, order_cols: Sequence[Column | str], n: int) -> DataFrame:
    """First ``n`` rows in a total order: a top-k per partition, then a merge."""
    return df.orderBy(*order_cols).limit(n)


def group_first_n(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str],
                  n: int, out: str = "n") -> DataFrame:
    """First ``n`` rows of every group.

    ``row_number() <= n`` is planned as a group limit that runs before the
    shuffle too, so a hot group sends at most ``n`` rows per input split.
    """
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    return (df.withColumn(out, F.row_number().over(w))
              .where(F.col(out) <= n))


def global_rank(df: DataFrame, order_cols: Sequence[Column | str], out: str = "rank") -> DataFrame:
    """1-based position of every row in a total order over the whole result.

    Rows are dealt to tasks by ranges of the full order, so many rows that share
    the first sort value still spread.  Each task ranks its range and adds the
    number of rows in the ranges before it.  The dealt rows are kept in a
    checkpoint, because a repeated deal could draw the ranges differently.
    """
    dealt = df.repartitionByRange(*order_cols).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task.
    offsets = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    return (dealt.join(F.broadcast(offsets), "_range").withColumn(out, inside + F.col("_before"))
            .select(*df.columns, out))


def label_rows(df: DataFrame, labels: dict[str, Column], out: str = "labels") -> DataFrame:
    """Array of the names whose condition holds, in the given order."""
    entries = [F.when(cond, F.lit(name)) for name, cond in labels.items()]
    return df.withColumn(out, F.array_compact(F.array(*entries)))


def select_labelled(df: DataFrame, wanted: Sequence[str], col: str = "labels") -> DataFrame:
    return df.where(F.arrays_overlap(F.col(col), F.array(*[F.lit(w) for w in wanted])))


def route(df: DataFrame, rules: dict[str, Column], out: str = "output") -> DataFrame:
    """Tag each row with the first named output whose rule holds (NULL if none)."""
    tag = None
    for name, cond in rules.items():
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return df.withColumn(out, tag)


def named_outputs(df: DataFrame, names: Sequence[str], col: str = "output") -> dict[str, DataFrame]:
    """One DataFrame per named output, for callers that consume them separately."""
    return {n: df.where(F.col(col) == n).drop(col) for n in names}


def write_named_outputs(df: DataFrame, path: str, col: str = "output") -> None:
    """Deliver every named output to its own folder in a single pass over the rows."""
    df.where(F.col(col).isNotNull()).write.mode("overwrite").partitionBy(col).parquet(path)
