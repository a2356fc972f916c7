"""Find benchmark items inside documents.

Windows as long as an item slide over each document.  A window gets a 64-bit
SimHash of its five-word shingles.  Four indexes on 16-bit blocks of the items'
fingerprints return every item within the radius: if two fingerprints differ in
at most ``4 * r + 3`` bits, they differ in at most ``r`` bits in one block.  The
items found are compared with the window on their shingles, weighted by how often
each occurs.

Windows that share too few shingles with the whole benchmark to be similar to any
item are skipped before they are fingerprinted; that changes no result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import ALPHANUMERIC, hash_runs, hash_words, in_portions, mix, slices, utf8

SHINGLE_WORDS = 5
BLOCKS, BLOCK_RADIUS = 4, 4
RADIUS = BLOCKS * BLOCK_RADIUS + BLOCKS - 1
ITEMS_AT_ONCE = 20_000  # most items that are broadcast together, a few megabytes

_U = np.uint64


def _signs(shingles: np.ndarray) -> np.ndarray:
    """Each shingle's 64 votes, +1 or -1."""
    bits = np.unpackbits(mix(shingles).view(np.uint8)).reshape(-1, 64)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(_U).ravel()


class ItemIndex:
    """Fingerprints of benchmark items in blocks, with their weighted shingles."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        self.ids, self.lengths, self.weights, prints = [], [], [], []
        for item_id, text in items:
            hashes, _ = hash_words([(text or "").encode()], ALPHANUMERIC)
            shingles = hash_runs(hashes, SHINGLE_WORDS)
            if len(shingles):
                self.ids.append(item_id)
                self.lengths.append(len(hashes))
                self.weights.append(Counter(shingles.tolist()))
                prints.append(_fingerprints(_signs(shingles).sum(0, keepdims=True))[0])
        self.lengths = np.array(self.lengths, np.int64)
        self.prints = np.array(prints, _U)
        self.blocks = self.prints.view(np.uint16).reshape(-1, BLOCKS) if prints else np.zeros((0, BLOCKS), np.uint16)
        self.known = np.unique(np.array([s for w in self.weights for s in w], _U))
        self.buckets: dict[tuple[int, int], np.ndarray] = {}

    def near(self, fingerprint: np.uint64) -> np.ndarray:
        """Items whose fingerprints lie within the radius."""
        found = []
        for block, value in enumerate(np.array([fingerprint]).view(np.uint16).tolist()):
            bucket = self.buckets.get((block, value))
            if bucket is None:
                apart = np.bitwise_count(self.blocks[:, block] ^ np.uint16(value))
                bucket = self.buckets[block, value] = np.flatnonzero(apart <= BLOCK_RADIUS)
            found.append(bucket)
        items = np.unique(np.concatenate(found))
        return items[np.bitwise_count(self.prints[items] ^ fingerprint) <= RADIUS]

    def leaks(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item id, first word, words, similarity) of each item found in a text given by its shingles."""
        if not len(self.known) or not len(shingles):
            return
        place = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        shared = np.concatenate([[0], np.cumsum(self.known[place] == shingles)])
        if shared[-1] == 0:
            return
        best: dict[int, tuple[float, int, int]] = {}
        votes = None
        for length in np.unique(self.lengths).tolist():
            wanted = length - SHINGLE_WORDS + 1
            size = min(wanted, len(shingles))
            starts = np.flatnonzero(shared[size:] - shared[:-size] >= math.ceil(self.similarity * wanted - 1e-9))
            if not len(starts):
                continue
            if votes is None:
                votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(shingles), 0, dtype=np.int32)])
            for start, fingerprint in zip(starts.tolist(), _fingerprints(votes[starts + size] - votes[starts])):
                for item in self.near(fingerprint).tolist():
                    if self.lengths[item] != length:
                        continue
                    window, weights = Counter(shingles[start:start + size].tolist()), self.weights[item]
                    common = (window & weights).total()
                    found = common / (window.total() + weights.total() - common)
                    if found >= self.similarity and found > best.get(item, (0,))[0]:
                        best[item] = (found, start, size + SHINGLE_WORDS - 1)
        for item, (found, start, words) in best.items():
            yield self.ids[item], start, words, found


def _leaks_of(index: ItemIndex, texts: list[bytes]) -> Iterator[tuple]:
    """(text number, item id, first word, words, similarity) of all items found in the texts."""
    for begin, end in in_portions(texts):
        hashes, bounds = hash_words(texts[begin:end], ALPHANUMERIC)
        runs = hash_runs(hashes, SHINGLE_WORDS)
        for i, (first, last) in enumerate(zip(bounds.tolist(), bounds[1:].tolist()), begin):
            for leak in index.leaks(runs[first:max(first, last - SHINGLE_WORDS + 1)]):
                yield i, *leak


def _item_indexes(items: DataFrame, item_column: str, item_text_column: str, similarity: float) -> Iterator:
    """Broadcast indexes of all items, each of a bounded number of them."""
    wanted = items.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text"))
    slices = max(1, math.ceil(wanted.count() / (ITEMS_AT_ONCE * 0.9)))
    for k in range(slices):
        part = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part], similarity))


def benchmark_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text",
                    similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for each item found in a document.

    An item is found where a window of its length has a weighted Jaccard similarity
    of at least ``similarity`` on five-word shingles; the most similar window is
    reported, the first of equals.  Words are runs of letters and digits; A-Z count
    as a-z and punctuation is ignored.

    Null texts and texts or items of under five words match nothing.  Repeated
    documents and items are reported each; other columns are ignored.  Items are
    broadcast in slices of bounded size, one pass over the documents per slice.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    found = None
    for index in _item_indexes(items, item_column, item_text_column, similarity):
        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                columns = list(zip(*_leaks_of(index.value, utf8(batch.column(1))))) or [()] * 5
                kinds = [pa.int64()] * 4 + [pa.float64()]
                yield pa.record_batch([
                    batch.column(0).take(pa.array(columns[0], pa.int64())),
                    *(pa.array(c, t) for c, t in zip(columns[1:], kinds[1:]))],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"])

        leaks = texts.mapInArrow(
            scan, "doc_id long, item_id long, first_word long, n_words long, similarity double")
        found = leaks if found is None else found.union(leaks)
    return found


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", item_column: str = "item_id",
                  item_text_column: str = "text", similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which ``benchmark_leaks`` finds no item."""
    text = docs.columns.index(text_column)
    for index in _item_indexes(items, item_column, item_text_column, similarity):
        def keep(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[[leak[0] for leak in _leaks_of(index.value, utf8(batch.column(text)))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
