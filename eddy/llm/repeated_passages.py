"""Remove passages that occur more than once anywhere in the corpus.

A passage is a window of 35 consecutive words.  Counting every window of a large
corpus exactly would move more bytes than the corpus has, so a count-min sketch
goes first:

1. Each window is represented by the word run with the smallest hash inside it.
   Two equal windows have the same run at the same place, so the run occurs at
   least as often as the window, and only about one position in ten is such a run.
2. Every partition counts its runs in a sketch; the sketches are merged cell by
   cell, a bounded number at a time.  A cell never shows less than the true count.
3. A second pass emits only the windows whose run may occur twice, and these are
   counted exactly.  No repeated window can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import BLANK_SEPARATED_CASED, hash_runs, hash_words, in_portions, mix, slices, utf8

_U = np.uint64
# Two rows of 2**27 cells, one bit each once merged: 32 MB for a corpus of any size.  A fuller
# sketch lets more windows through to the exact count; it never changes a result.
SKETCH_ROWS, CELL_BITS, BLOCK_BITS = 2, 27, 20
# Each step of the merge drops so many low bits of the partition number, so a task merges at most
# 256 sketches of a block.  The last step drops all bits that are left, 8 for up to 2**24 partitions.
MERGE_STEPS = (8, 8, 31)
_MAP_BYTES = 1 << (BLOCK_BITS - 3)
_SKETCHES = "row int, block int, part int, once binary, twice binary"


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (np.minimum or np.maximum) over every ``width`` neighbouring values."""
    reach, out = 1, values
    while reach * 2 <= width:
        out = pick(out[:-reach], out[reach:])
        reach *= 2
    return pick(out[:len(out) - (width - reach)], out[width - reach:]) if reach < width else out


def windows_and_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """(text, position, hash, hash of its smallest run) of all windows, and the hashes of all such runs."""
    hashes, bounds = hash_words(texts, BLANK_SEPARATED_CASED)
    counts = np.diff(bounds)
    none = np.zeros(0, np.int64)
    if len(hashes) < length:
        return none, none, none.astype(_U), none.astype(_U), none.astype(_U)
    run_length = length // 2 + 1
    choices = length - run_length + 1
    runs = hash_runs(hashes, run_length) | _U(1)
    text = np.repeat(np.arange(len(texts)), counts)
    position = np.arange(len(hashes)) - bounds[:-1][text]
    whole = (position + length <= counts[text])[:len(hashes) - length + 1]
    smallest = _sliding(runs, choices, np.minimum)
    # A run stands for a window if some whole window around it has none smaller.
    around = np.concatenate([np.zeros(choices - 1, _U), np.where(whole, smallest, _U(0)), np.zeros(choices - 1, _U)])
    chosen = runs[_sliding(around, choices, np.maximum) == runs]
    at = np.flatnonzero(whole)
    return text[at], position[at], hash_runs(hashes, length)[at], smallest[at], chosen


def _cells(runs: np.ndarray, row: int) -> np.ndarray:
    return (mix(runs + _U(row)) >> _U(64 - CELL_BITS)).astype(np.int64)


def _packed(cells: np.ndarray) -> bytes:
    """Different cells of a block as a list or, if that is not longer, as a bit map."""
    if 4 * len(cells) < _MAP_BYTES:
        return cells.astype(np.uint32).tobytes()
    flags = np.zeros(1 << BLOCK_BITS, bool)
    flags[cells] = True
    return np.packbits(flags).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    """The cells that ``_packed`` was given, in ascending order."""
    if len(packed) < _MAP_BYTES:
        return np.frombuffer(packed, np.uint32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


def _count_runs(length: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, _U)]
        for batch in slices(batches):
            texts = utf8(batch.column(0))
            found += [windows_and_runs(texts[b:e], length)[-1] for b, e in in_portions(texts)]
        runs, part = np.concatenate(found), TaskContext.get().partitionId()
        for row in range(SKETCH_ROWS):
            cells, counts = np.unique(_cells(runs, row), return_counts=True)
            blocks, begins = np.unique(cells >> BLOCK_BITS, return_index=True)
            for block, begin, end in zip(blocks.tolist(), begins, [*begins[1:], len(cells)]):
                inside = cells[begin:end] & ((1 << BLOCK_BITS) - 1)
                yield pa.record_batch({
                    "row": [row], "block": [block], "part": [part], "once": [_packed(inside)],
                    "twice": [_packed(inside[counts[begin:end] > 1])]},
                    schema=pa.schema([("row", pa.int32()), ("block", pa.int32()), ("part", pa.int32()),
                                      ("once", pa.binary()), ("twice", pa.binary())]))
    return count


def _merge_block(sketches: pd.DataFrame) -> pd.DataFrame:
    """One sketch of a block from several: cells seen at least once, and at least twice."""
    once, twice = np.zeros((2, 1 << BLOCK_BITS), bool)
    for seen, again in zip(sketches["once"], sketches["twice"]):
        at = _unpacked(seen)
        twice[at] |= once[at]
        once[at] = True
        twice[_unpacked(again)] = True
    return sketches[["row", "block", "part"]][:1].assign(
        once=[_packed(np.flatnonzero(once))], twice=[_packed(np.flatnonzero(twice))])


def run_sketch(texts: DataFrame, length: int) -> np.ndarray:
    """Merged sketch of all runs: one bit per cell, set where the count may exceed one."""
    merged = texts.mapInArrow(_count_runs(length), _SKETCHES)
    for bits in MERGE_STEPS:
        merged = (merged.withColumn("part", F.shiftright("part", bits))
                  .groupBy("row", "block", "part").applyInPandas(_merge_block, _SKETCHES))
    sketch = np.zeros((SKETCH_ROWS, 1 << (CELL_BITS - BLOCK_BITS), _MAP_BYTES), np.uint8)
    for r in merged.select("row", "block", "twice").toLocalIterator(prefetchPartitions=True):
        flags = np.zeros(1 << BLOCK_BITS, bool)
        flags[_unpacked(r["twice"])] = True
        sketch[r["row"], r["block"]] = np.packbits(flags)
    return sketch.reshape(SKETCH_ROWS, -1)


def _maybe_repeated(sketch, length: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sketch.value
        for batch in slices(batches):
            keys, texts = batch.column(0).to_numpy(zero_copy_only=False), utf8(batch.column(1))
            for begin, end in in_portions(texts):
                text, position, window, run, _ = windows_and_runs(texts[begin:end], length)
                maybe = np.ones(len(run), bool)
                for row in range(SKETCH_ROWS):
                    cells = _cells(run, row)
                    maybe &= (bits[row][cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
                yield pa.record_batch({"window": window[maybe].view(np.int64), "key": keys[begin:end][text[maybe]],
                                       "at": position[maybe].astype(np.int32)})
    return emit


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, places in zip(utf8(batch.column("text")), batch.column("places")):
                words = text.split()  # bytes split at ASCII blanks only
                n_words.append(len(words))
                if places.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    at = places.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + length, -1)
                    stays = np.cumsum(change[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(stays).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string())})
    return cut


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              length: int = 35) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    Every word goes that lies in a window of ``length`` words which also starts at
    another place, in this text or in any other.  Windows are judged on the texts
    as given.  Words are separated by blanks and compared exactly; kept words are
    joined by one space.

    Null, blank and short texts have no window and lose nothing.  Rows that repeat
    others count as further places, so their windows repeat.  Ids may be null or
    repeated; other columns of ``docs`` are ignored.  Windows are told apart by 64-bit
    hashes.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    keyed = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    sketch = docs.sparkSession.sparkContext.broadcast(run_sketch(texts.select("text"), length))
    windows = keyed.select("key", "text").mapInArrow(
        _maybe_repeated(sketch, length), "window long, key long, at int")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    places = (windows.join(repeated, "window").select("key", "at").groupBy("key")
              .agg(F.collect_set("at").alias("places")))
    return (keyed.join(places, "key", "left").select("doc_id", "text", "places")
            .mapInArrow(_cut(length), "doc_id long, n_words long, n_removed long, kept_text string"))
