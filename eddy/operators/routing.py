"""Redistribution operators: by key, pseudo-random, round-robin, merging
neighbours, copy to every task, and a user partition rule.

Each returns the rows with ``part``, the index of the partition holding them,
so placement can be checked or reused downstream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


ROWS_PER_TASK = 1 << 19  # rows that a task groups or sorts at once


def deal_large(df: DataFrame, rows: int, *keys: Column | str) -> DataFrame:
    """Deal rows to tasks by ``keys`` before they are grouped, joined or sorted by them.

    The number of tasks follows ``rows``, the expected number of rows, so a task's memory does not.
    Spark itself merges shuffled partitions by their compressed size, and short rows come to many
    millions in a task.  Few rows are returned as they are.
    """
    spark = df.sparkSession
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return df
    return df.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def _with_part(df: DataFrame, out: str) -> DataFrame:
    return df.withColumn(out, F.spark_partition_id())


def by_key(df: DataFrame, n: int, keys: Sequence[str], out: str = "part") -> DataFrame:
    """Hash-partition on ``keys``: equal keys share a partition."""
    return _with_part(df.repartition(n, *keys), out)


def shuffled(df: DataFrame, n: int, seed: int, out: str = "part") -> DataFrame:
    """Pseudo-random placement from a hash of the whole row and ``seed``.

    The target depends only on the row's content, so a retried task or a rerun
    places every row the same way.
    """
    target = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]), F.lit(n)).cast("int")
    return by_rule(df, n, target, out)


def round_robin(df: DataFrame, n: int, out: str = "part") -> DataFrame:
    """Round-robin over ``n`` partitions (even sizes)."""
    return _with_part(df.repartition(n), out)


def merge_neighbours(df: DataFrame, n: int, out: str = "part") -> DataFrame:
    """Shrink to at most ``n`` partitions by merging whole input partitions (no shuffle)."""
    return _with_part(df.coalesce(n), out)


def by_rule(df: DataFrame, n: int, rule: Column, out: str = "part") -> DataFrame:
    """Place each row in the partition ``rule`` computes (an int in ``[0, n)``)."""
    return _with_part(df.repartitionById(n, rule.cast("int")), out)


def copy_to_tasks(df: DataFrame, n: int, out: str = "task") -> DataFrame:
    """Give every one of ``n`` downstream tasks a full copy of ``df``."""
    return df.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(out), *df.columns)
