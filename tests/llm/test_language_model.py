"""Language-model scores against exact counts (texts made up for the tests)."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eddy.llm import language_model
from eddy.llm.language_model import PRIOR, fit_language_model, log_probabilities


def tokens(text):
    return [*(text or "").encode().lower().split(), b"\n"]


def exact_scores(texts, learned):
    """(tokens, known, all training tokens, score by words, score by pairs) of every text, from exact counts."""
    single, pairs = Counter(), Counter()
    for t in learned:
        single.update(tokens(t) + [b"start"])
        pairs.update(zip([b"start", *tokens(t)], tokens(t)))
    starts = single.pop(b"start", 0)
    n, v = sum(single.values()), len(single)
    found = []
    for t in texts:
        alone = [(single[w] + 0.5) / (n + 0.5 * (v + 1)) for w in tokens(t)]
        both = [(pairs[a, b] + PRIOR * p) / ((starts if a == b"start" else single[a]) + PRIOR)
                for a, b, p in zip([b"start", *tokens(t)], tokens(t), alone)]
        found.append((len(alone), sum(single[w] > 0 for w in tokens(t)), n, sum(map(math.log10, alone)),
                      sum(map(math.log10, both))))
    return found


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(6)
    words = [f"w{i}" for i in range(300)]
    made = []
    for _ in range(400):
        at, text = chance.randrange(300), []
        for _ in range(chance.randrange(1, 60)):
            at = (at * 7 + chance.randrange(3)) % 300  # every word has three likely followers
            text.append(words[at])
        made.append(" ".join(text))
    return [*made, None, "", " \t", "W1 w1 w1 new words", "word " * 3000, made[0], made[0]]


@pytest.mark.parametrize("most_bytes, frequent", [(1 << 28, 200_000), (6000, 40)])
def test_scores_match_exact_counts(spark, texts, monkeypatch, most_bytes, frequent):
    monkeypatch.setattr(language_model, "_MOST_FREQUENT", frequent)
    df = spark.createDataFrame([(i, t, i % 5 != 1, 0.5) for i, t in enumerate(texts)],
                               "doc_id long, text string, learned boolean, score double")
    model = fit_language_model(df, F.col("learned"), most_bytes)
    assert (model.parts > 1) == (most_bytes == 6000)
    got = {r.doc_id: r for r in log_probabilities(df, model).collect()}
    want = exact_scores(texts, [t for i, t in enumerate(texts) if i % 5 != 1])
    assert len(got) == len(texts)
    for i, (size, known, n, base, score) in enumerate(want):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (size, known, n) and abs(r.base_score - base) < 1e-6 * size
        assert abs(r.score - score) < 0.13 * size  # counts are known to a quarter
    held_out = [i for i in got if i % 5 == 1]
    total = sum(want[i][4] for i in held_out)
    assert abs(sum(got[i].score for i in held_out) - total) < 0.03 * abs(total)
    assert sum(got[i].score for i in held_out) > sum(got[i].base_score for i in held_out)


def test_nothing_to_learn_from_and_no_rows(spark, docs, no_docs):
    model = fit_language_model(no_docs, F.lit(True))
    got = log_probabilities(docs, model).collect()
    assert len(got) == docs.count() and all(r.n_known == 0 and r.base_score == 0 for r in got)
    assert log_probabilities(no_docs, fit_language_model(docs, F.lit(True))).count() == 0
