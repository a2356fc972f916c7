"""Whitening against NumPy's eigenvectors (vectors made up for the tests)."""

import math

import numpy as np
import pytest

from eddy.llm.whitening import main_components, whitened_vectors


@pytest.mark.parametrize("size", [1, 2, 5, 40])
def test_components_of_easy_and_hard_matrices(size):
    chance = np.random.default_rng(size)
    data = chance.normal(size=(2 * size + 1, size))
    flat = data * (np.arange(size) < size / 2 + 1)
    twice = np.diag(np.repeat(np.arange(1.0, size + 1), 2)[:size])
    ramp = np.outer(np.arange(1.0, size + 1), np.arange(1.0, size + 1))
    for matrix in (data.T @ data, flat.T @ flat, twice, ramp, np.eye(size), np.zeros((size, size))):
        values, vectors = main_components(matrix, 4)
        largest = max(np.linalg.norm(matrix), 1e-300)
        assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:4], atol=1e-13 * largest)
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-12 * largest
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitening_matches_all_vectors_at_once(spark):
    chance = np.random.default_rng(4)
    vectors = (chance.normal(size=(90, 6)) * [5, 3, 2, 1, 0.5, 0.1]).round(3).tolist()
    vectors += [vectors[0], vectors[1], None, [], [1.0] * 5 + [None], [1.0] * 5 + [math.inf], [math.nan] * 6, [1.0, 2.0]]
    rows = [(None if i == 3 else i, v, i % 3, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int, n string")
    got = whitened_vectors(df).collect()
    usable = {row[0]: np.floor(256 * np.array(row[1])) for row in rows if row[1] and len(row[1]) == 6
              and all(c is not None and math.isfinite(c) for c in row[1])}
    distinct = np.unique(np.array(list(usable.values())), axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert sorted((r.vec_id or -1, r.component) for r in got) == sorted((i or -1, c) for i in usable for c in (1, 2, 3, 4))
    signs = {}
    for r in got:
        x, c = usable[r.vec_id], r.component - 1
        want = (x - sums / n) @ directions[:, c] / math.sqrt(values[c])
        sign = signs.setdefault(c, math.copysign(1, want * r.whitened))
        assert abs(r.whitened * sign - want) < 1e-9
        assert (r.n, r.deviation) == (n, int(((n * x - sums) ** 2).sum()))
        assert abs(r.explained - values[c] / values.sum()) < 1e-12 and r.identity_error < 1e-9
    assert whitened_vectors(df.where("false")).count() == 0 and whitened_vectors(df.where("vec_id in (0, 90)")).count() == 0


def test_deviations_beyond_64_bits_are_null(spark):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 3.0]), (3, [1.0, 1.0])]
    got = whitened_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: r.deviation is None for r in got} == {1: True, 2: True, 3: False}
