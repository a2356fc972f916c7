"""Tell a text's language from its words, falling back to parts of unknown words.

The model holds, per language, the log frequency of each known word and of
character n-grams.  A known word counts with its word frequencies.  An unknown one
is looked up by its n-grams, the longest first, until some length has known ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.words import slices

_ALPHANUMERIC = re.compile(r"[^\W\d_]+")
GRAM_LENGTHS = (5, 4, 3, 2, 1)
UNKNOWN = "und"


def words_of(text: str) -> list[str]:
    """Runs of letters in lower case; signs like ½ and ² count as alphanumeric, but are no letters."""
    found = _ALPHANUMERIC.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    return [part for w in found for part in "".join(c if c.isalpha() else " " for c in w).split()]


def grams(word: str, length: int) -> list[str]:
    """N-grams of a word; ``^`` and ``$`` mark its ends."""
    marked = f"^{word}$" if length > 1 else word
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of words (length 0) and n-grams per language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for t in texts for w in words_of(t))
            counts = {(0, w): n for w, n in words.items()}
            for length in GRAM_LENGTHS:
                parts = Counter()
                for word, n in words.items():
                    for g in grams(word, length):
                        parts[g] += n
                counts |= {(length, g): n for g, n in parts.items()}
            keys = list(counts)
            yield pd.DataFrame({"lang": lang, "length": [k[0] for k in keys], "part": [k[1] for k in keys],
                                "n": list(counts.values())})


class LanguageModel:
    """Log frequencies per language, one table for words and one per n-gram length."""

    def __init__(self, counts: list[tuple[int, str, dict[str, int]]], languages: list[str]):
        self.languages = languages
        place = {lang: i for i, lang in enumerate(languages)}
        self.tables: dict[int, dict[str, np.ndarray]] = {}
        for length in (0, *GRAM_LENGTHS):
            rows = [(part, by_lang) for size, part, by_lang in counts if size == length]
            table = np.zeros((len(rows), len(languages)))
            for row, (_, by_lang) in zip(table, rows):
                for lang, n in by_lang.items():
                    row[place[lang]] = n
            # Half a count for what a language was never seen to use.
            logs = np.log((table + 0.5) / (table.sum(0) + 0.5 * (len(rows) + 1)))
            self.tables[length] = {part: logs[i] for i, (part, _) in enumerate(rows)}
        self._rows: dict[str, int] = {}
        self._scores = np.zeros((1024, len(languages)))

    def word_scores(self, word: str) -> np.ndarray:
        known = self.tables[0].get(word)
        if known is not None:
            return known
        for length in GRAM_LENGTHS:
            table = self.tables[length]
            found = [table[g] for g in grams(word, length) if g in table]
            if found:
                return sum(found) / len(found)
        return np.zeros(len(self.languages))

    def _row(self, word: str) -> int:
        row = self._rows.get(word)
        if row is None:
            row = self._rows[word] = len(self._rows)
            if row == len(self._scores):
                self._scores = np.concatenate([self._scores, np.zeros_like(self._scores)])
            self._scores[row] = self.word_scores(word)
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); equal languages go to the first in alphabetical order."""
        words = words_of(text or "")
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(self._rows) > 1_000_000:
            self._rows.clear()
        rows = np.fromiter(map(self._row, words), np.int64, len(words))
        total = self._scores[rows].sum(0)
        share = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.languages[best], float(share[best] / share.sum())


def fit_languages(docs: DataFrame, allowed: Column, text_column: str = "text", lang_column: str = "lang",
                  most_documents: int = 8_000, most_parts: int = 40_000) -> LanguageModel:
    """Learn from the rows of ``docs`` where ``allowed`` holds and text and language are given.

    At most about ``most_documents`` different texts are used, picked by a hash of the
    text, so that a text copied many times counts once.  The ``most_parts`` most frequent
    words and as many n-grams of each length are kept.
    """
    rows = docs.where(allowed).select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    n = max(1, rows.count())
    # Whole numbers of 62 bits, so that the share of a very large input is not rounded down to nothing.
    picked = rows.where(F.shiftrightunsigned(F.xxhash64("text"), 2) < (min(most_documents, n) << 62) // n).distinct()
    counts = (picked.mapInPandas(_count, "lang string, length int, part string, n long")
              .groupBy("length", "part", "lang").agg(F.sum("n").alias("n"))
              .groupBy("length", "part").agg(F.sum("n").alias("total"), F.map_from_entries(
                  F.collect_list(F.struct("lang", "n"))).alias("by_lang")))
    frequent = Window.partitionBy("length").orderBy(F.desc("total"), "part")
    kept = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= most_parts)
    model = [(r["length"], r["part"], r["by_lang"]) for r in kept.collect()]
    return LanguageModel(model, sorted({lang for _, _, by_lang in model for lang in by_lang}))


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.value.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"doc_id": batch.column(0), "lang_pred": pa.array([f[0] for f in found], pa.string()),
                                   "score": pa.array([f[1] for f in found], pa.float64())})
    return predict


def languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``; the score is a probability.

    A null text and one without a letter give ``und`` and 0, as does a model that
    learned from no rows.  Repeated rows are judged each, ids may be null, and other
    columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        _predict(shared), "doc_id long, lang_pred string, score double")
