"""Text line sources: chat lines as words, device lines as readings and timed events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.functions.text import split_words

INTEGER_TEXT = r"^[+-]?[0-9]+$"
LAST_MS = 253_402_300_799_999  # end of the year 9999; later times do not fit dates


def words(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per word occurrence with its 0-based position ``pos`` in the line."""
    return lines.select(*keep, F.posexplode(split_words(F.col(line))).alias("pos", "word"))


def read_text_lines(spark, path: str) -> DataFrame:
    """Lines of text files, split on ``\\n`` only, so a carriage return stays in its line."""
    return spark.read.option("lineSep", "\n").text(path)


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda x: F.trim(x))


def _int_text(c: Column, kind: str) -> Column:
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(kind))


def parse_readings(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``device`` and ``temperature``; rows that are not readings get NULLs.

    A reading has at least two comma-separated fields (blanks trimmed), a
    non-empty device and an integer temperature.  Further fields are ignored.
    """
    f = _fields(F.col(line))
    ok = (F.size(f) >= 2) & (f[0] != "")
    temp = _int_text(f[1], "int")
    return (df.withColumn("device", F.when(ok & temp.isNotNull(), f[0]))
              .withColumn("temperature", F.when(ok, temp)))


def readings(df: DataFrame, line: str = "line") -> DataFrame:
    return parse_readings(df, line).where(F.col("device").isNotNull())


def timed_events(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line has at least three fields, a non-empty key and an integer
    event time (epoch ms) in field three; adds ``device`` and ``event_ms``."""
    f = _fields(F.col(line))
    ms = F.when(F.size(f) >= 3, _int_text(F.try_element_at(f, F.lit(3)), "bigint"))
    key = F.try_element_at(f, F.lit(1))
    return (df.withColumn("device", key).withColumn("event_ms", ms)
              .where((key != "") & F.col("event_ms").isNotNull()))


def parse_strict(df: DataFrame, line: str = "line") -> DataFrame:
    """Exactly three fields: device, integer temperature, integer epoch ms.

    Adds ``device``, ``temperature``, ``event_time`` and ``valid``.
    """
    f = _fields(F.col(line))
    three = F.size(f) == 3
    temp = _int_text(F.try_element_at(f, F.lit(2)), "int")
    ms = _int_text(F.try_element_at(f, F.lit(3)), "bigint")
    valid = three & (F.try_element_at(f, F.lit(1)) != "") & temp.isNotNull() & ms.between(-LAST_MS, LAST_MS)
    valid = F.coalesce(valid, F.lit(False))
    return (df.withColumn("valid", valid)
              .withColumn("device", F.when(valid, F.try_element_at(f, F.lit(1))))
              .withColumn("temperature", F.when(valid, temp))
              .withColumn("event_time", F.when(valid, F.timestamp_millis(ms))))
