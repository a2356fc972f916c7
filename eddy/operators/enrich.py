"""Enrichment of events from versioned lookup snapshots.

A snapshot version is a complete map valid from ``valid_from`` until the next
version.  Events are matched against the version in force when they arrived,
so a key missing from that version drops the event even if another version
has it.  The versions table (one row per version) is small and broadcast after
its size is checked; the per-version maps are joined on (version, key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.operators.relational import broadcast_if_small


def versions(snapshots: DataFrame, version: str = "version", valid_from: str = "valid_from") -> DataFrame:
    """One row per version with its validity range ``[valid_from, valid_to)``."""
    v = snapshots.groupBy(version).agg(F.min(valid_from).alias("valid_from"))
    nxt = F.lead("valid_from").over(Window.orderBy("valid_from", version))
    return v.select(version, "valid_from", nxt.alias("valid_to"))


def version_in_force(events: DataFrame, at: Column, snapshots: DataFrame,
                     version: str = "version") -> DataFrame:
    """Add ``version``: the snapshot version in force at ``at`` (events before the
    first version are dropped).

    Time is cut into as many slots as there are versions, and a version is listed
    in each slot that it reaches into.  An event meets the few versions of its own
    slot, however many there are.
    """
    v = versions(snapshots, version)
    start = F.unix_micros("valid_from")
    known = v.agg(F.min(start).alias("first"), F.max(start).alias("last"), F.count(start).alias("n")).first()
    first, last = known["first"] or 0, known["last"] or 0
    width = (last - first) // max(known["n"], 1) + 1

    def slot(micros: Column) -> Column:
        return F.floor((F.least(micros, F.lit(last)) - first) / width)

    listed = v.withColumn("_slot", F.explode(F.sequence(slot(start), slot(F.unix_micros("valid_to")))))
    inside = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return events.withColumn("_slot", slot(F.unix_micros(at))).join(broadcast_if_small(listed), "_slot").where(
        inside).drop("_slot", "valid_from", "valid_to")


def lookup_in_version(events: DataFrame, snapshots: DataFrame, event_key: str,
                      key: str, value: str, version: str = "version") -> DataFrame:
    """Inner equi-join of events to the map entries of their own version."""
    entries = snapshots.select(version, F.col(key).alias(event_key), value).distinct()
    return events.join(entries, [version, event_key], "inner")
