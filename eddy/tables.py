"""Loading the shop's tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table as a file stream.

    The table may be one file or a folder of part files; files added to the
    folder arrive as new micro-batches.
    """
    schema = spark.read.parquet(table_path(base, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(base, name) + "*")


def folder_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int = 1,
                  only_files: list[str] | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over every Parquet file below ``folder``.

    ``max_bytes_per_trigger`` limits a micro-batch by its size in place of its files.  Large inputs come in many files, and a batch for each
    one would cost more than its rows.

    ``only_files`` restricts the stream to the listed file names (used to
    resume from an exported input position).
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if only_files is not None:
        reader = reader.option("pathGlobFilter", "{" + ",".join(only_files) + "}")
    return reader.parquet(folder)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch input over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) before CPU-heavy per-row work such as JSON decoding.

    Large inputs already arrive in many splits and are returned unchanged; a
    small input stored as one file (one row group reads as one task) gets a
    round-robin redistribution, which is cheap at that size.
    """
    if df.isStreaming:
        return df
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    return df.repartition(target) if splits < target else df
