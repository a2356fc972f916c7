"""Near-duplicate documents by min-max hashing of word shingles.

1. One pass hashes each document's distinct five-word shingles.  Every
   permutation of the hashes yields two signature values, the smallest and the
   largest, so a signature costs half the hash evaluations and varies less.
2. Documents with equal shingle sets form a class at once; only the one with the
   smallest id goes on.
3. Signature values are banded.  Classes that share a band, directly or through
   others, form a family; a family only says who may be linked.
4. The members of a family are compared on their full shingle sets, in tiles of
   bounded size, and only one link per class and tile leaves a task.  Members that are
   connected already are not compared again, so a large group of copies stays cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.components import connected_components
from eddy.llm.tables import saved
from eddy.llm.tiles import home_tiles, linked_roots, open_tiles
from eddy.llm.words import hash_runs, hash_words, in_portions, mix, slices, utf8

SHINGLE_WORDS = 5
# 36 bands of 7 values: two sets that overlap by 0.85 miss every band once in a
# million times, sets that overlap by 0.3 share one once in 130 times.
BANDS, BAND_ROWS = 36, 7
_PERMUTATIONS = BANDS * BAND_ROWS // 2
_FACTORS = mix(np.arange(1, _PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, 1001 + _PERMUTATIONS, dtype=np.uint64))

_U = np.uint64


def shingle_sets(texts: list[bytes], length: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes, bounds = hash_words(texts)
    runs = hash_runs(hashes, length)
    sets = []
    for begin, end in zip(bounds.tolist(), bounds[1:].tolist()):
        if end - begin >= length:
            sets.append(np.unique(runs[begin:end - length + 1]))
        elif end > begin:
            sets.append(hash_runs(np.concatenate([hashes[begin:end], [_U(end - begin)]]), end - begin + 1))
        else:
            sets.append(np.zeros(0, _U))
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One row of band keys per non-empty set, from its min-max signature."""
    values = np.concatenate(sets)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    signature = np.empty((2 * _PERMUTATIONS, len(sets)), _U)
    for k in range(_PERMUTATIONS):
        permuted = values * _FACTORS[k] + _SHIFTS[k]
        signature[2 * k] = np.minimum.reduceat(permuted, begins)
        signature[2 * k + 1] = np.maximum.reduceat(permuted, begins)
    # A band takes values of different permutations.
    bands = signature.reshape(BAND_ROWS, BANDS, len(sets))
    keys = np.broadcast_to(np.arange(BANDS, dtype=_U)[:, None], bands.shape[1:])
    for row in bands:
        keys = mix(keys ^ row) * _U(0x9E3779B97F4A7C15)
    return keys.T


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids, texts = batch.column(0), utf8(batch.column(1))
        for begin, end in in_portions(texts):
            sets = shingle_sets(texts[begin:end])
            full = [i for i, s in enumerate(sets) if len(s)]
            bands: list[bytes | None] = [None] * len(sets)
            if full:
                for i, keys in zip(full, band_keys([sets[i] for i in full])):
                    bands[i] = keys.view(np.int64)
            yield pa.record_batch({
                "doc_id": ids[begin:end],
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                                    for s in sets], pa.binary()),
                "bands": pa.array(bands, pa.list_(pa.int64()))})


def _member_bits(members: DataFrame) -> tuple[np.ndarray, int]:
    """Packed bits with one set for each member's hash, and their number: a filter that misses no member.

    It takes ten bits for each member, up to 32 MB.  Beyond some 25 million members more texts pass that
    are no members, which costs time and changes no result.
    """
    size = 1 << min(28, max(10, (members.count() * 10).bit_length()))
    place = F.pmod(F.xxhash64("member"), F.lit(size))
    words = members.select((place / 32).cast("long").alias("word"), F.expr("1L").alias("one"), (place % 32).cast("int").alias(
        "bit")).groupBy("word").agg(F.bit_or(F.call_function("shiftleft", "one", "bit")).alias("bits")).toArrow()
    bits = np.zeros(size // 32, np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits, size


def _sets(bits):
    """Shingle sets of the texts whose place in the member filter is marked."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            place = batch.column("place").to_numpy()
            marked = bits.value[place >> 5] >> (place & 31).astype(np.uint32) & 1
            batch = batch.take(pa.array(np.flatnonzero(marked)))
            texts = utf8(batch.column("text"))
            for begin, end in in_portions(texts):
                yield pa.record_batch({
                    "member": batch.column("member")[begin:end],
                    "shingles": pa.array([s.tobytes() for s in shingle_sets(texts[begin:end])], pa.binary())})
    return sets


def common_counts(sets: list[np.ndarray], others: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each of ``sets``, the number of values it shares with each of ``others``."""
    values, counts = np.unique(np.concatenate([*sets, *others]), return_counts=True)
    values = values[counts > 1]  # the rest occurs in one set only

    def bits(of: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(of), (len(values) // 64 + 1) * 8), np.uint8)
        for row, s in zip(rows, of):
            flags = np.zeros(len(row) * 8, np.uint8)
            at = np.searchsorted(values, s)
            at[at == len(values)] = 0
            if len(values):
                flags[at[values[at] == s]] = 1
            row[:] = np.packbits(flags)
        return rows.view(_U)

    left, right = bits(sets), bits(others)
    for row in left:
        yield np.bitwise_count(row & right).sum(1, dtype=np.int64)


def _tile_links(percent: int):
    def links(tile: pd.DataFrame) -> pd.DataFrame:
        members, own = tile["member"].to_numpy(), tile["own"].to_numpy()
        sets = [np.frombuffer(s, _U) for s in tile["shingles"]]
        sizes = np.array([len(s) for s in sets])
        rows, columns = np.flatnonzero(own == tile["first"].iloc[0]), np.flatnonzero(own == tile["last"].iloc[0])
        linked = np.zeros((len(tile), len(tile)), bool)
        if len(rows) and len(columns):
            for i, common in zip(rows, common_counts([sets[r] for r in rows], [sets[c] for c in columns])):
                linked[i, columns] = 100 * common >= percent * (sizes[i] + sizes[columns] - common)
        roots = linked_roots(linked | linked.T)
        moved = roots != np.arange(len(tile))
        return pd.DataFrame({"a": members[moved], "b": members[roots[moved]]})
    return links


def _links(texts: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the members of each tile as their shingle sets do."""
    tiles = saved(tiles, "tiles")
    bits, size = _member_bits(tiles.select("member").distinct())
    # Texts that no tile asks for are left out where they are read, so only candidates are shuffled.
    sets = (texts.where("doc_id is not null").select(
        F.col("doc_id").alias("member"), "text", F.pmod(F.xxhash64("doc_id"), F.lit(size)).alias("place"))
        .mapInArrow(_sets(texts.sparkSession.sparkContext.broadcast(bits)), "member long, shingles binary")
        .dropDuplicates(["member"]))
    return (sets.join(tiles, "member").groupBy("family", "first", "last")
            .applyInPandas(_tile_links(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    percent: int = 80, part_rows: int = 256) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Two documents are linked when their distinct shingles overlap by at least
    ``percent`` hundredths (intersection over union); ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that bears it.
    Words are separated by blanks and compared without regard to the case of A-Z.

    Null and blank texts have no shingles and stay alone.  Rows without an id have
    neither component nor links and are kept.  Rows that repeat an id are returned
    as often as they occur; other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = saved(texts.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    named = sketches.where("doc_id is not null and set_id is not null")
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("rep"))
    reps = named.join(classes, [named.set_id == classes.set_id, named.doc_id == classes.rep], "left_semi")

    # A set of n values overlaps another by p hundredths only if n >= p / (100 - p).
    smallest = percent / (100 - percent) if percent < 100 else float("inf")
    banded = (reps.where(F.col("n_shingles") >= smallest)
              .select(F.col("doc_id").alias("rep"), F.explode("bands").alias("band")))
    first = banded.groupBy("band").agg(F.min("rep").alias("first"), F.max("rep").alias("last")).where("first < last")
    families = saved(connected_components(
        banded.join(first, "band").select(F.col("rep").alias("a"), F.col("first").alias("b"))), "families")

    members = families.select(F.col("node").alias("member"), F.col("component").alias("family"))
    near = saved(_links(texts, home_tiles(members, part_rows), percent), "near-links")
    rest = _links(texts, open_tiles(members, connected_components(near), part_rows), percent)
    linked = connected_components(near.union(rest))
    placed = classes.join(linked, classes.rep == linked.node, "left").select(
        "set_id", F.coalesce("component", "rep").alias("component"))
    return (sketches.join(placed, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
