"""Sinks for external stores: chunked (buffered) writes and an exactly-once relay."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from eddy.sources.feeds import RECORD_ID, distinct_records
from eddy.streaming.runner import batch_folder_writer, read_batches, run_available_now


def chunk_ids(batch: DataFrame, seq: str, size: int = 2,
              deliver: Callable[[int, pd.DataFrame], None] | None = None) -> DataFrame:
    """Add ``chunk_id``: every task cuts its rows into chunks of ``size``.

    A chunk is closed as soon as it is full and the task's remainder forms a
    last, smaller chunk, so nothing is left buffered when the task ends.  The
    id is the ``seq`` of the chunk's first row, unique across tasks.

    ``deliver(chunk_id, rows)`` is called in the task, once for every chunk, to
    write it to an external store; a row is returned only after its chunk was
    delivered.  A repeated task delivers again, so the store should replace by id.
    """
    schema = StructType(batch.schema.fields + [StructField("chunk_id", LongType())])

    def send(rows: pd.DataFrame) -> None:
        for at in range(0, len(rows) if deliver else 0, size):
            chunk = rows.iloc[at:at + size]
            deliver(int(chunk["chunk_id"].iloc[0]), chunk.drop(columns="chunk_id"))

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending = None
        for pdf in parts:
            if pending is not None:
                pdf = pd.concat([pending, pdf], ignore_index=True)
            full = (len(pdf) // size) * size
            done, pending = pdf.iloc[:full].copy(), pdf.iloc[full:]
            if full:
                first = done[seq].to_numpy()[::size]
                done["chunk_id"] = first.repeat(size)
                send(done)
                yield done
        if pending is not None and len(pending):
            pending = pending.copy()
            pending["chunk_id"] = pending[seq].iloc[0]
            send(pending)
            yield pending

    return batch.mapInPandas(cut, schema)


def chunk_records(batch: DataFrame, seq: str, size: int = 2) -> DataFrame:
    """(chunk_id, rows): one record for each chunk of :func:`chunk_ids`, handed on as soon as it is full.

    A store that takes these records gets a chunk whole or not at all.
    """
    schema = StructType([StructField("chunk_id", LongType()), StructField("rows", ArrayType(batch.schema))])

    def records(rows: list[dict]) -> pd.DataFrame:
        chunks = [rows[at:at + size] for at in range(0, len(rows), size)]
        return pd.DataFrame({"chunk_id": [c[0][seq] for c in chunks], "rows": chunks})

    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[dict] = []
        for part in parts:
            waiting += part.to_dict("records")
            full = len(waiting) // size * size
            if full:
                yield records(waiting[:full])
                waiting = waiting[full:]
        if waiting:
            yield records(waiting)

    return batch.mapInPandas(gather, schema)


def buffered_writer(path: str, seq: str, size: int = 2):
    """``foreachBatch`` function storing rows in chunks, one record each (see
    :func:`chunk_records`); a replayed batch replaces its folder."""
    write = batch_folder_writer(path)
    return lambda batch, batch_id: write(chunk_records(batch, seq, size), batch_id)


def relay_exactly_once(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Copy a record stream so each (topic, partition, offset) lands once.

    Redelivered copies are dropped by the stream's de-duplication state and
    the file sink commits every batch exactly once, so stopping and restarting
    on the same ``path`` neither loses nor doubles a record.
    """
    out = distinct_records(records.select(*RECORD_ID, "msg_time", "key", "value"))
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{path}/_checkpoint").option("path", f"{path}/data"))
    run_available_now(writer)


def relayed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/data")


def buffered_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows of all stored chunks, each with its ``chunk_id``."""
    return read_batches(spark, path).select("chunk_id", F.inline("rows"))


def console_writer(stream: DataFrame, rows: int = 20, mode: str = "append"):
    """Print each micro-batch's rows to the driver's console."""
    return (stream.writeStream.format("console").outputMode(mode)
            .option("numRows", rows).option("truncate", "false"))


def print_rows(df: DataFrame, rows: int = 20) -> None:
    """Print the first rows of a batch result."""
    df.show(rows, truncate=False)
