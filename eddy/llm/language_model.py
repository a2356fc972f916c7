"""Language-model scores from word-pair counts in a log-frequency Bloom filter.

Counts are rounded to levels that grow by half.  A word or pair of level ``q`` is entered
in the filter ``q`` times, each time under another number, so its level is found by probing
numbers 1, 2, 3 ... until one is missing.  A false hit can only raise a level, and rarely.

The probability of a word behind another one is smoothed with the word's own::

    P(w | v) = (count(v w) + PRIOR * P(w)) / (count(v) + PRIOR)

All counts that a position needs lie in the filter part of the word before it, or are those
of single words, which every part holds.  So a filter that is too large for a worker is sent
in several parts, and each adds the scores of its own positions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eddy.llm.tables import saved
from eddy.llm.words import hash_words, in_portions, mix, slices, utf8

PRIOR = 300.0  # weight of the single-word probability, in occurrences
END = b"\n"  # no word holds a line end
_U = np.uint64
_LOW = _U(0xFFFFFFFF)
_START_HASH, _END_HASH = _U(0x5BD1E995A4093822), _U(0x299F31D0082EFA98)
_PROBES = 5
_BITS_PER_ENTRY = 7.3  # half of the bits are set then
_PORTION = 1 << 23  # bytes of text counted at a time
_SCORED_TOGETHER = 1 << 22  # bytes of text whose words are looked up together
_GRAMS_PER_BLOCK = 1 << 20
_MOST_FREQUENT = 200_000  # words whose counts go to all tasks


def _level_starts() -> np.ndarray:
    """Smallest count of every level: 1, 2, 3, 5, 8, 12, ... up to 2**62."""
    starts = [1]
    while starts[-1] < 1 << 62:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 3 // 2)))
    return np.array(starts[:-1], np.int64)


LEVEL_STARTS = _level_starts()
# The count that a level stands for: the middle of its range; level 0 is an unseen word or pair.
LEVEL_COUNTS = np.concatenate([[0.0], (LEVEL_STARTS[:-1] + LEVEL_STARTS[1:] - 1) / 2])


def _places(grams: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of entry ``number`` of every word or pair; the probes step from the first by the second."""
    mixed = mix(grams + _U(0x9E3779B97F4A7C15 * number % (1 << 64)))
    return mixed & _LOW, mixed >> _U(32) | _U(1)


def _bit(first: np.ndarray, step: np.ndarray, probe: int, size) -> np.ndarray:
    """Bit of a filter block of ``size`` bits (below 2**32) that one probe looks at."""
    return (first + step * _U(probe) & _LOW) * size >> _U(32)


def _filter_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Bloom filter block of all words and pairs that fall into it."""
    grams = np.concatenate([np.frombuffer(g, _U) for g in rows["grams"]])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"]])
    distinct, at = np.unique(grams, return_inverse=True)
    levels = np.searchsorted(LEVEL_STARTS, np.bincount(at, counts).astype(np.int64), "right")
    size = -(-max(64, int(levels.sum() * _BITS_PER_ENTRY)) // 8) * 8
    bits = np.zeros(size, bool)
    for number in range(1, int(levels.max()) + 1):
        entered = distinct[levels >= number]
        first, step = _places(entered, number)
        for probe in range(_PROBES):
            bits[_bit(first, step, probe, _U(size))] = True
    return pd.DataFrame({"part": rows["part"].iloc[:1], "block": rows["block"].iloc[:1], "bits": [np.packbits(bits).tobytes()]})


def word_pairs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word before, word, text) of every position; a text starts behind a start mark and ends with an end mark."""
    hashes, bounds = hash_words(texts)
    sizes = np.diff(bounds) + 1
    ends = np.cumsum(sizes)
    words = np.insert(hashes, bounds[1:], _END_HASH)
    before = np.concatenate([[_START_HASH], words[:-1]])
    before[ends[:-1]] = _START_HASH
    return before, words, np.repeat(np.arange(len(texts)), sizes)


def _pair(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * _U(0xD6E8FEB86659FD93) + words)


def _part_of(words: np.ndarray, parts: int) -> np.ndarray:
    return (mix(words + _U(77)) >> _U(40)) % _U(parts)


def _block_of(grams: np.ndarray, blocks: int) -> np.ndarray:
    return (grams >> _U(33)) % _U(blocks)


def _count_grams(parts: int, blocks: int):
    """Words and pairs with their counts, one row for each filter block that a portion of text touches."""
    def portion(texts: list[bytes]) -> pa.RecordBatch:
        before, words, _ = word_pairs(texts)
        single, times = np.unique(np.concatenate([words, np.full(len(texts), _START_HASH)]), return_counts=True)
        grams, first, pair_times = np.unique(_pair(before, words), return_index=True, return_counts=True)
        part = np.concatenate([np.repeat(np.arange(parts, dtype=_U), len(single)), _part_of(before[first], parts)])
        grams = np.concatenate([np.tile(single, parts), grams])
        times = np.concatenate([np.tile(times, parts), pair_times]).astype(np.uint32)
        place = part * _U(blocks) + _block_of(grams, blocks)
        order = np.argsort(place, kind="stable")
        grams, times = grams[order], times[order]
        found, begin = np.unique(place[order], return_index=True)
        edges = [*begin.tolist(), len(grams)]
        return pa.record_batch([
            pa.array((found // _U(blocks)).astype(np.int32)), pa.array((found % _U(blocks)).astype(np.int32)),
            pa.array([grams[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
            pa.array([times[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
            ["part", "block", "grams", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _portions(batches):
            yield portion(texts)
    return count


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Texts of many batches in portions of a size that is worth counting together."""
    waiting, size = [], 0
    for batch in slices(batches):
        waiting += utf8(batch.column("text"))
        size += sum(map(len, waiting[-batch.num_rows:])) if batch.num_rows else 0
        if size >= _PORTION:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts in _portions(batches):
        counts = Counter({END: len(texts)})
        for text in texts:
            counts.update(text.lower().split())
        yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                              ["word", "n"])


@dataclass
class LanguageModel:
    """Exact counts of all words, and the stored filter blocks by part."""

    words: DataFrame  # (word, n)
    tokens: int
    vocabulary: int
    filter: DataFrame  # (part, block, bits)
    parts: int
    blocks: int


def fit_language_model(docs: DataFrame, learn_from: Column, most_bytes: int = 256 << 20) -> LanguageModel:
    """Count all words and word pairs of the documents for which ``learn_from`` holds.

    No count is left out.  ``most_bytes`` is about the most that one part of the filter takes;
    the number of parts grows with the text.
    """
    texts = docs.where(learn_from).select("text")
    words = saved(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("vocabulary")).first()
    # At most one pair for each token; pairs seen once take one entry, and frequent ones have few.
    most = (size["tokens"] + size["vocabulary"]) * _BITS_PER_ENTRY / 8
    parts = int(-(-most // most_bytes)) or 1
    blocks = int(-(-2 * size["tokens"] // (parts * _GRAMS_PER_BLOCK))) or 1
    stored = saved(texts.mapInArrow(_count_grams(parts, blocks), "part int, block int, grams binary, counts binary")
                   .groupBy("part", "block").applyInPandas(_filter_block, "part int, block int, bits binary"), "filter")
    return LanguageModel(words, size["tokens"], size["vocabulary"], stored, parts, blocks)


@dataclass
class FilterPart:
    """One part of the filter in a worker's memory."""

    bits: np.ndarray  # packed bits of all blocks
    starts: np.ndarray  # first bit of each block
    sizes: np.ndarray  # bits of each block; 0 for a block without entries

    @classmethod
    def load(cls, model: LanguageModel, part: int) -> FilterPart:
        rows = model.filter.where(F.col("part") == part).select("block", "bits").toArrow()
        blocks, bits = rows["block"].to_numpy(), rows["bits"].to_pylist()
        sizes = np.zeros(model.blocks, np.int64)
        sizes[blocks] = [len(b) * 8 for b in bits]
        by_block = [bits[i] for i in np.argsort(blocks)]
        return cls(np.frombuffer(b"".join(by_block), np.uint8), (np.cumsum(sizes) - sizes).astype(_U), sizes.astype(_U))

    def levels(self, grams: np.ndarray) -> np.ndarray:
        """Level of every word or pair: how many numbers in a row are found for it."""
        found = np.zeros(len(grams), np.int64)
        block = _block_of(grams, len(self.sizes))
        starts, sizes = self.starts[block], self.sizes[block]
        left = np.flatnonzero(sizes)
        for number in range(1, len(LEVEL_COUNTS)):
            first, step = _places(grams[left], number)
            start, size = starts[left], sizes[left]
            for probe in range(_PROBES):
                bit = start + _bit(first, step, probe, size)
                hit = self.bits[bit >> _U(3)] >> (~bit & _U(7)).astype(np.uint8) & 1 != 0
                left, first, step, start, size = left[hit], first[hit], step[hit], start[hit], size[hit]
            if not len(left):
                break
            found[left] = number
        return found


def _pair_scores(texts: list[bytes], table: FilterPart, part: int, parts: int, tokens: int, vocabulary: int) -> np.ndarray:
    """Sum of log10 P(word | word before) over each text's positions that belong to ``part``."""
    before, words, text = word_pairs(texts)
    if parts > 1:
        own = _part_of(before, parts) == part
        before, words, text = before[own], words[own], text[own]
    distinct, at = np.unique(np.concatenate([before, words]), return_inverse=True)
    context, count = LEVEL_COUNTS[table.levels(distinct)][at].reshape(2, -1)
    pairs = np.zeros(len(words))
    seen = np.flatnonzero((context > 0) & (count > 0))  # others can't have been seen together
    distinct, at = np.unique(_pair(before[seen], words[seen]), return_inverse=True)
    pairs[seen] = np.minimum(LEVEL_COUNTS[table.levels(distinct)][at], context[seen])
    alone = (count + 0.5) / (tokens + 0.5 * (vocabulary + 1))
    return np.bincount(text, np.log10((pairs + PRIOR * alone) / (context + PRIOR)), len(texts))


def _scorer(model: LanguageModel, shared, part: int, frequent=None):
    """Scores of one filter part; with ``frequent`` also the exact counts of the most frequent words."""
    parts, tokens, vocabulary = model.parts, model.tokens, model.vocabulary
    all_tokens = tokens + 0.5 * (vocabulary + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            texts = utf8(batch.column("text"))
            scores = pa.array(np.concatenate([np.zeros(0), *(
                _pair_scores(texts[a:b], shared.value, part, parts, tokens, vocabulary) for a, b in in_portions(texts, _SCORED_TOGETHER))]))
            if frequent is None:
                yield pa.record_batch([batch.column(_ROW), scores], [_ROW, "score"])
                continue
            known, sizes, alone, other, times, edges = frequent.value, [], [], [], [], [0]
            for text in texts:
                words = text.lower().split()
                words.append(END)
                counts = np.fromiter(map(known.get, words, repeat(0)), np.int64, len(words))
                seen = counts[counts > 0]
                sizes.append((len(words), len(seen)))
                alone.append(np.log10((seen + 0.5) / all_tokens).sum())
                rest = Counter(compress(words, (counts == 0).tolist()))
                other += rest
                times += rest.values()
                edges.append(len(other))
            sizes = np.array(sizes, np.int64).reshape(-1, 2)
            other = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(other, pa.binary()), pa.array(times, pa.int64())], ["word", "times"]))
            kept = batch.drop_columns(["text"])
            yield pa.record_batch([*kept.columns, scores, pa.array(sizes[:, 0]), pa.array(sizes[:, 1]),
                                   pa.array(alone, pa.float64()), other],
                                  [*kept.schema.names, *_SCORED])
    return score


_ROW = "_row"
_SCORED = ["score", "n_tokens", "n_frequent", "frequent_score", "other"]


def _frequent_words(words: DataFrame) -> tuple[dict[bytes, int], int]:
    """The most frequent words with their counts, all from some count on, and that count."""
    power = F.floor(F.log2("n") * 4)
    sizes = words.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect()  # at most 4 for each doubling
    lowest, total = None, 0
    for row in sizes:
        total += row["count"]
        if total > _MOST_FREQUENT:
            break
        lowest = row["power"]
    if lowest is None:
        return {}, 1 << 62
    found = words.where(power >= lowest).toArrow()
    counts = found["n"].to_pylist()
    return dict(zip(found["word"].to_pylist(), counts)), lowest


def log_probabilities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` but the text, with n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the log10 probability of the whole text by word pairs.  ``base_score`` takes each word
    alone, with exact counts: every token adds log10((c + 0.5) / (N + 0.5 * (V + 1))).  Words lie between
    blanks and A-Z count as a-z; each text has one end token.  A null or empty text has the end token only.
    Repeated rows and rows without an id are scored like all others, and so are all texts if there was
    none to learn from.  Of the outputs' names, columns of ``docs`` give way.
    """
    spark = docs.sparkSession
    outputs = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [f for f in docs.schema.fields if f.name not in ("text", *outputs)]
    names = [f.name for f in kept]
    rows = docs.select(*names, "text", F.monotonically_increasing_id().alias(_ROW))
    if model.parts > 1:  # the texts are read once for each part, so their numbers must not change
        rows = saved(rows, "numbered")
    counts, lowest = _frequent_words(model.words)
    frequent = spark.sparkContext.broadcast(counts)
    first = spark.sparkContext.broadcast(FilterPart.load(model, 0))
    scored = StructType.fromDDL(f"{_ROW} long, score double, n_tokens long, n_frequent long, frequent_score double, "
                                "other array<struct<word:binary,times:long>>")
    found = saved(rows.mapInArrow(_scorer(model, first, 0, frequent), StructType([*kept, *scored])), "frequent-scores")
    sums = found.select(_ROW, "score", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("rest"))
    for part in range(1, model.parts):
        table = spark.sparkContext.broadcast(FilterPart.load(model, part))
        more = saved(rows.select(_ROW, "text").mapInArrow(_scorer(model, table, part), f"{_ROW} long, score double"),
                     "part-scores")
        sums = sums.unionByName(more.select(_ROW, "score", F.lit(0).cast("long").alias("known"), F.lit(0.0).alias("rest")))
        table.unpersist()
    # Counts of the other words are looked up by a join; no word among them is frequent.
    rare = model.words.where(F.floor(F.log2("n") * 4) < lowest)
    other = found.select(_ROW, F.explode("other").alias("o")).select(_ROW, "o.word", "o.times").join(rare, "word", "left")
    count = F.coalesce("n", F.lit(0))
    all_tokens = model.tokens + 0.5 * (model.vocabulary + 1)
    sums = sums.unionByName(other.groupBy(_ROW).agg(
        F.lit(0.0).alias("score"), F.coalesce(F.sum(F.when(count > 0, F.col("times"))), F.lit(0)).alias("known"),
        F.sum(F.col("times") * F.log10((count + 0.5) / all_tokens)).alias("rest")))
    totals = sums.groupBy(_ROW).agg(*[F.sum(c).alias(f"_{c}") for c in ("score", "known", "rest")])
    return found.select(*names, _ROW, "n_tokens", "n_frequent", "frequent_score").join(totals, _ROW).select(
        *names, "n_tokens", (F.col("n_frequent") + F.col("_known")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.col("_rest")).alias("base_score"), F.col("_score").alias("score"))
