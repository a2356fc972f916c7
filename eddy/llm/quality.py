"""Score document quality with a linear-chain conditional random field over lines.

Every line is good or bad.  Its own features and those of the lines around it
speak for one or the other, and transition weights say how likely neighbours
agree.  Forward and backward passes give each line's probability of being good;
weighted by line length, these add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import BLANK_SEPARATED, hash_words, in_portions, slices, utf8

_U = np.uint64
_NEWLINE = ord("\n")
# Byte classes whose share of a line is a feature: capitals, small letters and all beyond ASCII, digits, blanks,
# sentence marks, all other signs.
_CLASS = np.full(256, 5)
_CLASS[[*range(65, 91)]] = 0
_CLASS[[*range(97, 123), *range(128, 256)]] = 1
_CLASS[[*range(48, 58)]] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:'?\"-"]] = 4
OWN_FEATURES = 12


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features of each line, its length in bytes, first line of each text and the end).

    Lines end at newlines; an empty text is one empty line.  The features of the
    previous and the next line of the same text follow a line's own.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(joined == _NEWLINE)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = (ends - starts).astype(float)
    bounds = np.concatenate([[0], np.searchsorted(ends, np.cumsum([len(t) + 1 for t in texts]) - 1) + 1])
    kinds = _CLASS[joined]
    share = np.stack([np.add.reduceat((kinds == k).astype(np.int64), starts) for k in range(6)], 1).astype(float)
    share[:, 3] -= 1  # the newline itself
    share /= np.maximum(size, 1)[:, None]

    lines = bytes(joined).split(b"\n")[:-1]
    words, at = hash_words(lines, BLANK_SEPARATED)
    n_words = np.diff(at)
    line = np.repeat(np.arange(len(lines)), n_words)
    order = np.lexsort((words, line))
    new = np.ones(len(words), bool)
    new[1:] = (words[order][1:] != words[order][:-1]) | (line[order][1:] != line[order][:-1])
    distinct = np.bincount(line[order][new], minlength=len(lines))
    echo = np.zeros(len(words), bool)
    echo[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    echoes = np.bincount(line[echo], minlength=len(lines))
    letters = share[:, 0] + share[:, 1]
    own = np.column_stack([
        share, distinct / np.maximum(n_words, 1), echoes / np.maximum(n_words, 1), np.log1p(size) / 5,
        np.minimum(size / np.maximum(n_words, 1), 30) / 10,
        share[:, 0] / np.maximum(letters, 1e-9) > 0.5, np.minimum(share[:, 5] * 10, 1)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.column_stack([np.ones(len(own)), own, before, after]), size, bounds


def _forward_backward(good: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of equally long chains at once.

    ``good`` is (lines, chains): the log weight of good against bad; ``moves`` the
    log weights of the transitions.  Returns the probability of good per line and the
    expected number of each transition.
    """
    n, chains = good.shape
    weight = np.stack([np.ones_like(good), np.exp(np.clip(good, -30, 30))], -1)
    step = np.exp(moves)
    alpha, beta = np.empty((n, chains, 2)), np.ones((n, chains, 2))
    alpha[0] = weight[0] / weight[0].sum(-1, keepdims=True)
    for t in range(1, n):
        alpha[t] = alpha[t - 1] @ step * weight[t]
        alpha[t] /= alpha[t].sum(-1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(n - 2, -1, -1):
        ahead = weight[t + 1] * beta[t + 1]
        both = alpha[t][:, :, None] * step * ahead[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        beta[t] = ahead @ step.T
        beta[t] /= beta[t].sum(-1, keepdims=True)
    marginal = alpha * beta
    return marginal[..., 1] / marginal.sum(-1), pairs


class QualityModel:
    """Feature and transition weights, and the calibration of the document score."""

    def __init__(self, features: int = 1 + 3 * OWN_FEATURES):
        self.weights = np.zeros(features)
        self.moves = np.zeros((2, 2))
        self.slope, self.offset = 1.0, 0.0

    def fit(self, documents: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 150, chain: int = 12,
            decay: float = 1e-3) -> None:
        """Learn from (features, line lengths, label); every line bears its document's label."""
        groups: dict[int, list[tuple[np.ndarray, int]]] = {}
        for features, _, label in documents:
            for at in range(0, len(features), chain):
                groups.setdefault(len(features[at:at + chain]), []).append((features[at:at + chain], label))
        stacked = [(np.stack([f for f, _ in g], 1), np.array([y for _, y in g], float)) for g in groups.values()]
        total = sum(x.shape[0] * x.shape[1] for x, _ in stacked)
        if not total or len({y for _, _, y in documents}) < 2:
            self.offset = 30.0 if documents and documents[0][2] else -30.0 if documents else 0.0
            return
        parameters = np.concatenate([self.weights, self.moves.ravel()])
        speed, scale = np.zeros_like(parameters), np.zeros_like(parameters)
        for i in range(1, rounds + 1):
            weights, moves = parameters[:-4], parameters[-4:].reshape(2, 2)
            slope = np.zeros_like(parameters)
            for x, y in stacked:
                good, pairs = _forward_backward(x @ weights, moves)
                slope[:-4] += np.einsum("tc,tcf->f", y - good, x)
                seen = np.diag([(1 - y).sum(), y.sum()]) * (len(x) - 1)
                slope[-4:] += (seen - pairs).ravel()
            slope = slope / total - decay * parameters
            speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope ** 2
            parameters = parameters + 0.1 * (speed / (1 - 0.9 ** i)) / (np.sqrt(scale / (1 - 0.99 ** i)) + 1e-8)
        self.weights, self.moves = parameters[:-4], parameters[-4:].reshape(2, 2)
        raw = np.array([self.share_good(f, s) for f, s, _ in documents])
        labels = np.array([y for _, _, y in documents], float)
        # Newton's method for the logistic regression of the label on the share of good lines.
        inputs, calibration, held = np.column_stack([raw, np.ones(len(raw))]), np.zeros(2), np.array([1e-4, 1e-6])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-(inputs @ calibration)))
            slope = inputs.T @ (labels - chance) / len(raw) - held * calibration
            bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs / len(raw) + np.diag(held)
            calibration = calibration + np.linalg.solve(bend, slope)
        self.slope, self.offset = calibration.tolist()

    def share_good(self, features: np.ndarray, sizes: np.ndarray) -> float:
        """Mean probability of good over the lines, weighted by their lengths."""
        return self._share((features @ self.weights).tolist(), sizes)

    def _share(self, good: list[float], sizes: np.ndarray) -> float:
        (bb, bg), (gb, gg) = np.exp(self.moves).tolist()
        odds = [exp(max(-30.0, min(30.0, g))) for g in good]
        ahead, forward = 0.0, []  # probability of good given the lines so far
        for i, w in enumerate(odds):
            g = (ahead * gg + (1 - ahead) * bg) * w if i else w
            b = ahead * gb + (1 - ahead) * bb if i else 1.0
            ahead = g / (g + b)
            forward.append(ahead)
        behind_b = behind_g = 1.0
        sure = [0.0] * len(odds)
        for i in range(len(odds) - 1, -1, -1):
            g, b = forward[i] * behind_g, (1 - forward[i]) * behind_b
            sure[i] = g / (g + b) if g + b else forward[i]
            behind_b, behind_g = (bb * behind_b + bg * odds[i] * behind_g, gb * behind_b + gg * odds[i] * behind_g)
            both = behind_b + behind_g
            behind_b, behind_g = behind_b / both, behind_g / both
        weight = sizes + 1.0
        return float(np.dot(sure, weight) / weight.sum())

    def scores(self, texts: list[bytes]) -> list[float]:
        out = []
        for begin, end in in_portions(texts):
            features, sizes, bounds = line_features(texts[begin:end])
            good = (features @ self.weights).tolist()
            for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
                x = self.slope * self._share(good[first:last], sizes[first:last]) + self.offset
                out.append(1 / (1 + exp(-max(-500.0, min(500.0, x)))))
        return out


def fit_quality(docs: DataFrame, labels: DataFrame, allowed: Column, id_column: str = "doc_id",
                text_column: str = "text", label_column: str = "quality", most_documents: int = 4000) -> QualityModel:
    """Learn from at most ``most_documents`` labelled rows where ``allowed`` holds, picked by a hash of the id."""
    picked = (labels.where(allowed).select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id", "label").limit(most_documents))
    rows = docs.join(F.broadcast(picked), docs[id_column] == picked["id"]).select(
        F.coalesce(docs[text_column], F.lit("")).alias("text"), "label")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = utf8(batch.column(0))
            table, sizes, bounds = line_features(texts)
            parts = [(table[a:b].astype(np.float32).tobytes(), sizes[a:b].tobytes()) for a, b in
                     zip(bounds, bounds[1:])]
            yield pa.record_batch([pa.array([p[0] for p in parts], pa.binary()),
                                   pa.array([p[1] for p in parts], pa.binary()), batch.column(1)],
                                  names=["features", "sizes", "label"])

    model = QualityModel()
    sample = rows.mapInArrow(features, "features binary, sizes binary, label int").collect()
    model.fit([(np.frombuffer(r["features"], np.float32).reshape(-1, len(model.weights)).astype(float),
                np.frombuffer(r["sizes"]), r["label"]) for r in sample])
    return model


def quality_scores(docs: DataFrame, model: QualityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``: the probability that its quality is good.

    Null texts count as empty, and an empty text as one empty line.  Repeated rows
    are scored each, ids may be null, and other columns of ``docs`` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"doc_id": batch.column(0),
                                   "score": pa.array(shared.value.scores(utf8(batch.column(1))), pa.float64())})

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: QualityModel, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``least``."""
    shared, text = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(np.array(shared.value.scores(utf8(batch.column(text)))) >= least, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
