"""Topics stored as tables: one folder for each partition, with offsets in the order of writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators.scan import row_number_by_key

RECORDS_PER_FILE = 1_000_000


def publish(messages: DataFrame, path: str, order: str) -> None:
    """Write messages (``partition``, ``key``, ``value``) to their partitions in the sequence of ``order``.

    ``order`` is a whole number and becomes no part of the message.  Messages with the same number
    follow by key and value.  Offsets count from 0 in every partition.  A busy partition is written by
    many tasks, each of which holds one range of offsets.
    """
    numbered = row_number_by_key(messages, ["partition"], [F.col(order), F.col("key"), F.col("value")], F.col(order),
                                 "offset").withColumn("offset", F.col("offset") - 1)
    (numbered.select("partition", "offset", "key", "value").repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset").write.option("maxRecordsPerFile", RECORDS_PER_FILE)
     .partitionBy("partition").parquet(path))


def stored_messages(spark: SparkSession, path: str) -> DataFrame:
    """(partition, offset, key, value) of all messages of a stored topic."""
    return spark.read.schema("offset long, key string, value string, partition int").parquet(path).select(
        "partition", "offset", "key", "value")
