"""Pack documents into as few training sequences as possible.

A grouping genetic algorithm searches over whole sequences.  A child takes
well-filled sequences of one parent into the other, drops the sequences that would
hold a document twice, and puts the displaced documents where they fit best.

The corpus is dealt into blocks.  Several islands evolve each block separately and
then send their best packing to one last round.  Documents of sequences that stay
badly filled move on and are packed with those of many other blocks.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.tables import saved
from eddy.llm.tokens import encoder

Packing = list[list[int]]


def _fit(sizes: list[int], items: list[int], bins: Packing, capacity: int) -> Packing:
    """Put items, largest first, each into the sequence that it fills best."""
    room = [capacity - sum(sizes[i] for i in b) for b in bins]
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some sequence has r tokens left
    for b, r in enumerate(room):
        by_room[r].append(b)
        open_rooms |= 1 << r
    for item in sorted(items, key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = open_rooms >> size
        if fitting:
            r = size + (fitting & -fitting).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_rooms ^= 1 << r
            bins[b].append(item)
        else:
            r, b = capacity, len(bins)
            bins.append([item])
        by_room[r - size].append(b)
        open_rooms |= 1 << (r - size)
    return bins


def _fitness(sizes: list[int], bins: Packing) -> tuple[int, int]:
    """Fewer sequences first, then fuller full ones: larger is better."""
    return -len(bins), sum(sum(sizes[i] for i in b) ** 2 for b in bins)


def evolve(sizes: list[int], capacity: int, seeds: list[Packing], seed: int, generations: int = 12,
           population: int = 4) -> Packing:
    """Best packing found; stops as soon as no packing could have fewer sequences."""
    chance = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    everything = list(range(len(sizes)))
    # Each packing is rated once and kept with its rating.
    people = [(_fitness(sizes, p), p) for p in [*seeds, _fit(sizes, everything, [], capacity)]]
    best = max(people, key=itemgetter(0))[1]
    while len(best) > least and len(people) < population:  # start others from random sequences of the best
        kept = [list(b) for b in best if chance.random() < 0.5]
        placed = {i for b in kept for i in b}
        packing = _fit(sizes, [i for i in everything if i not in placed], kept, capacity)
        people.append((_fitness(sizes, packing), packing))
    people.sort(key=itemgetter(0), reverse=True)
    for _ in range(generations):
        if len(people[0][1]) <= least:
            break
        one, other = (person[1] for person in chance.sample(people, 2))
        injected = [list(b) for b in other if chance.random() < 0.5 and sum(sizes[i] for i in b) >= 0.99 * capacity]
        placed = {i for b in injected for i in b}
        kept = [list(b) for b in one if placed.isdisjoint(b)]
        placed.update(i for b in kept for i in b)
        child = _fit(sizes, [i for i in everything if i not in placed], injected + kept, capacity)
        people = sorted([*people, (_fitness(sizes, child), child)], key=itemgetter(0), reverse=True)[:population]
    return people[0][1]


def _pack_group(capacity: int):
    """Pack one block: ``solution`` and ``bin`` hold earlier packings of its pieces, if any."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["solution", "key"])
        first = rows[rows["solution"] == rows["solution"].iloc[0]]
        keys, sizes = first["key"].tolist(), first["length"].tolist()
        place = {key: i for i, key in enumerate(keys)}
        seeds = []
        if (first["bin"] >= 0).all():
            for _, packing in rows.groupby("solution"):
                bins: dict[int, list[int]] = {}
                for key, b in zip(packing["key"], packing["bin"]):
                    bins.setdefault(b, []).append(place[key])
                seeds.append(list(bins.values()))
        best = evolve(sizes, capacity, seeds, int(first["solution"].iloc[0]) + len(keys))
        out = []
        for b in best:
            sequence, at = min(keys[i] for i in b), 0
            fill = sum(sizes[i] for i in b)
            for i in b:
                out.append((rows["block"].iloc[0], first["solution"].iloc[0], keys[i], sizes[i], sequence, at, fill))
                at += sizes[i]
        return pd.DataFrame(out, columns=["block", "solution", "key", "length", "bin", "offset", "fill"])
    return pack


def _pieces(tokenizer: str, capacity: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for doc_id, ids in zip(part.column(0).to_pylist(),
                                       encoder(tokenizer).encode(part.column(1).to_pylist())):
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = (total % capacity if not piece else 0) or min(capacity, total)
                        rows.append((key, doc_id, piece, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])))
                        key, piece, start = key + 1, piece + 1, start + length
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      names=["key", "doc_id", "piece", "start", "length", "ids_crc32"])
    return cut


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, id_column: str = "doc_id",
                   text_column: str = "text", block_pieces: int = 2048, islands: int = 2,
                   blocks_merged: int = 64) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) for every piece of every document.

    A document is its token ids and an end id.  One of more than ``capacity`` ids is
    cut into pieces of that length, of which the first may be shorter.  Sequences are
    filled from offset 0 without gaps.

    Null texts count as empty and take one token.  Repeated rows are packed each, ids
    may be null, and other columns are ignored.
    """
    pieces = saved(docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        _pieces(tokenizer, capacity),
        "key long, doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    partial = pieces.where(F.col("length") < capacity)
    blocks = max(1, -(-partial.count() // block_pieces))
    packed = "block long, solution long, key long, length long, bin long, offset long, fill long"
    dealt = partial.select(F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), "key", "length",
                           F.lit(-1).cast("long").alias("bin"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(islands - 1).cast("long"))).alias("solution"))
    evolved = dealt.groupBy("block", "solution").applyInPandas(_pack_group(capacity), packed)
    settled = saved(evolved.groupBy("block").applyInPandas(_pack_group(capacity), packed), "packed")
    good = F.col("fill") >= 0.97 * capacity
    merged = (settled.where(~good).withColumn("block", F.floor(F.col("block") / blocks_merged))
              .groupBy("block").applyInPandas(_pack_group(capacity), packed))
    places = settled.where(good).union(merged).select("key", F.col("bin").alias("sequence_id"), "offset")
    whole = pieces.where(F.col("length") == capacity).select("*", F.col("key").alias("sequence_id"),
                                                            F.lit(0).cast("long").alias("offset"))
    return partial.join(places, "key").unionByName(whole).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
