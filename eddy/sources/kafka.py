"""Kafka reader and writer settings for the same record jobs.

Spark's Kafka connector gives the columns key, value, topic, partition,
offset, timestamp, timestampType and (with ``includeHeaders``) headers; these
are the columns the feed jobs use, with ``timestamp`` named ``msg_time``.  The
connector jar must be on the classpath of the cluster.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def reader_options(servers: str, topics: list[str] | None = None, pattern: str | None = None,
                   starting: str | dict | None = None, starting_timestamp_ms: int | None = None,
                   ending: str | dict | None = None, read_committed: bool = False,
                   include_headers: bool = True) -> dict[str, str]:
    """Options for ``spark.read(Stream).format("kafka")``.

    ``starting``/``ending`` take "earliest"/"latest" or ``{topic: {partition: offset}}``;
    ``starting_timestamp_ms`` starts every partition at its first record at or
    after that time.  ``read_committed`` skips aborted transactional records.
    """
    if bool(topics) == bool(pattern):
        raise ValueError("give either topics or a topic pattern")
    opts = {"kafka.bootstrap.servers": servers,
            "includeHeaders": str(include_headers).lower()}
    if topics:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = pattern
    if starting is not None:
        opts["startingOffsets"] = starting if isinstance(starting, str) else json.dumps(starting)
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(starting_timestamp_ms)
    if ending is not None:
        opts["endingOffsets"] = ending if isinstance(ending, str) else json.dumps(ending)
    if read_committed:
        opts["kafka.isolation.level"] = "read_committed"
    return opts


def read_records(spark: SparkSession, options: dict[str, str], stream: bool = False) -> DataFrame:
    """Records of a topic as a feed table (``timestamp`` renamed to ``msg_time``)."""
    reader = spark.readStream if stream else spark.read
    df = reader.format("kafka").options(**options).load()
    return df.withColumnRenamed("timestamp", "msg_time")


def to_messages(df: DataFrame, value, key=None, topic: str | None = None, partition=None,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape rows as messages: ``value`` and, where given, ``key``, ``topic`` and the ``partition`` to write to.

    Kafka's writer takes these columns.  ``keep`` names columns of ``df`` that a writer needs besides.
    """
    cols = [value.cast("string").alias("value")]
    if key is not None:
        cols.append(key.cast("string").alias("key"))
    if topic is not None:
        cols.append(F.lit(topic).alias("topic"))
    if partition is not None:
        cols.append(partition.cast("int").alias("partition"))
    return df.select(*cols, *keep)


def writer_options(servers: str, topic: str | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": servers}
    if topic:
        opts["topic"] = topic
    return opts
