"""Seeded synthetic rows for a declared schema.

Every value is a hash of (seed, row number, column), so a retried task or a
rerun produces the same rows, and generation is spread over ``spark.range``
partitions with no driver-side data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class IntField:
    name: str
    low: int
    high: int  # inclusive


@dataclass
class StringField:
    name: str
    length: int


@dataclass
class TimeField:
    name: str


def _hash(seed: int, col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(col), F.col("id"))


def generate(spark: SparkSession, rows: int, fields: list, seed: int = 0,
             partitions: int | None = None) -> DataFrame:
    """``rows`` rows with integer fields in ``[low, high]``, random-looking strings of a
    fixed length, and time fields stamped with the query's clock."""
    base = spark.range(0, rows, 1, partitions) if partitions else spark.range(rows)
    cols = []
    for f in fields:
        if isinstance(f, IntField):
            span = f.high - f.low + 1
            cols.append((F.pmod(_hash(seed, f.name), F.lit(span)) + F.lit(f.low)).alias(f.name))
        elif isinstance(f, StringField):
            text = F.sha2(F.concat_ws(":", F.lit(seed), F.lit(f.name), F.col("id").cast("string")), 512)
            reps = (f.length + 127) // 128
            cols.append(F.substring(F.repeat(text, reps), 1, f.length).alias(f.name))
        elif isinstance(f, TimeField):
            cols.append(F.current_timestamp().alias(f.name))
        else:
            raise TypeError(f"unknown field spec {f!r}")
    return base.select(*cols)


def rate_stream(spark: SparkSession, rows_per_second: int, fields: list, seed: int = 0) -> DataFrame:
    """The same columns on an unbounded stream at ``rows_per_second``."""
    src = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
           .withColumnRenamed("value", "id"))
    out = []
    for f in fields:
        if isinstance(f, IntField):
            out.append((F.pmod(_hash(seed, f.name), F.lit(f.high - f.low + 1)) + F.lit(f.low)).alias(f.name))
        elif isinstance(f, StringField):
            text = F.sha2(F.concat_ws(":", F.lit(seed), F.lit(f.name), F.col("id").cast("string")), 512)
            out.append(F.substring(F.repeat(text, (f.length + 127) // 128), 1, f.length).alias(f.name))
        elif isinstance(f, TimeField):
            out.append(F.col("timestamp").alias(f.name))
    return src.select(*out)
