"""Running streaming queries to completion with durable progress.

Every query writes its checkpoint below ``spark.checkpoint.dir``.  Sinks are
either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writers that overwrite a folder named by the batch id, so a
replayed batch replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_available_now(writer, timeout_s: int | None = None):
    """Start a configured ``DataStreamWriter`` that processes what is available, then ends.

    It runs as long as it needs unless ``timeout_s`` is given.
    """
    q = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            q.awaitTermination()
        elif not q.awaitTermination(timeout_s):
            raise TimeoutError(f"streaming query {q.name or q.id} did not finish in {timeout_s}s")
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
    finally:
        if q.isActive:
            q.stop()
    return q


def batch_folder_writer(path: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch to ``path/batch_id=<id>``.

    Overwriting the batch's own folder makes a replay after a failure idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        w = batch.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All batches written by :func:`batch_folder_writer` (with a ``batch_id`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", path).parquet(f"{path}/batch_id=*")


def latest_per_key(changes: DataFrame, keys: Sequence[str], version: str = "batch_id") -> DataFrame:
    """Compact an update-mode change stream: the newest row of every key."""
    values = [c for c in changes.columns if c not in keys and c != version]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(version)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_update_to_table(spark: SparkSession, stream: DataFrame, keys: Sequence[str],
                        path: str, timeout_s: int | None = None) -> DataFrame:
    """Run an aggregating stream in update mode and return its final table.

    Each micro-batch appends only the rows it changed; the final table keeps
    the newest version of every key.
    """
    writer = (stream.writeStream.outputMode("update")
              .option("checkpointLocation", f"{path}/_checkpoint")
              .foreachBatch(batch_folder_writer(f"{path}/changes")))
    run_available_now(writer, timeout_s)
    return latest_per_key(read_batches(spark, f"{path}/changes"), keys)


def run_append_to_files(stream: DataFrame, path: str, partition_by: Sequence[str] = (),
                        timeout_s: int | None = None, fmt: str = "parquet") -> None:
    """Run a stream into Spark's exactly-once file sink at ``path/data``."""
    writer = (stream.writeStream.outputMode("append").format(fmt)
              .option("checkpointLocation", f"{path}/_checkpoint")
              .option("path", f"{path}/data"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_available_now(writer, timeout_s)
