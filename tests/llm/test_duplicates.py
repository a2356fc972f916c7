"""Near duplicates, repeated passages, benchmark items and vectors against brute force (inputs made up for the tests)."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eddy.llm import repeated_passages, vector_dedup
from eddy.llm.components import connected_components
from eddy.llm.decontaminate import benchmark_leaks, without_leaks
from eddy.llm.minhash_dedup import near_duplicates
from eddy.llm.repeated_passages import without_repeated_passages
from eddy.llm.vector_dedup import similar_vectors

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def edited_texts(n, words=60, seed=5):
    """Copies of three texts with some words changed, and short texts."""
    chance = random.Random(seed)
    bases = [[f"w{chance.randrange(500)}" for _ in range(words)] for _ in range(3)]
    texts = []
    for i in range(n):
        text = list(chance.choice(bases))
        for _ in range(chance.randrange(4)):
            text[chance.randrange(words)] = f"v{chance.randrange(50)}"
        texts.append(" ".join(text))
    return [*texts, "one two", "One two", "one  two three", ""]


def test_components(spark):
    chance = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100 + chance.randrange(50), 100 + chance.randrange(50))
                                               for _ in range(40)]
    chance.shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == smallest_reachable({n for link in links for n in link}, links)


def test_near_duplicates_match_all_pairs(spark, docs, no_docs):
    texts = edited_texts(150)
    sets = []
    for t in texts:
        w = BLANKS.findall(t.lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates(rows, percent=85, part_rows=20).collect()
    want = smallest_reachable(range(len(texts)), links)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in want}
    odd = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert odd == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 5, True), (6, 6, True), (7, 7, True),
                   (8, 8, True), (9, 8, False), (10, 10, True), (None, None, True)}
    assert near_duplicates(no_docs).count() == 0


def test_repeated_passages_match_a_full_count(spark, docs, no_docs):
    chance = random.Random(8)
    passage = [f"p{i}" for i in range(12)]
    texts = []
    for _ in range(60):
        t = [f"w{chance.randrange(4)}" for _ in range(chance.randrange(30))]
        at = chance.randrange(len(t) + 1)
        texts.append("\t".join(t[:at] + passage[chance.randrange(4):] * chance.randrange(2) + t[at:]))
    texts += ["a " * 30, "b a " * 9, "", None]
    words = [BLANKS.findall(t or "") for t in texts]
    counts = Counter(tuple(w[i:i + 6]) for w in words for i in range(len(w) - 5))
    want = {}
    for n, w in enumerate(words):
        gone = {j for i in range(len(w) - 5) if counts[tuple(w[i:i + 6])] > 1 for j in range(i, i + 6)}
        want[n] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = without_repeated_passages(rows, length=6).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == want
    assert without_repeated_passages(docs).count() == docs.count() and without_repeated_passages(no_docs).count() == 0


def test_sketches_are_merged_a_bounded_number_at_a_time(spark, monkeypatch):
    merge = repeated_passages._merge_block

    def bounded(sketches):
        assert len(sketches) <= 256
        return merge(sketches)

    monkeypatch.setattr(repeated_passages, "_merge_block", bounded)
    # Only the first and the last partition share a text; they meet in the second step.
    texts = spark.sparkContext.parallelize(range(300), 300).map(lambda i: ("a b c d" if i % 299 == 0 else "e f g h",))
    sketch = repeated_passages.run_sketch(spark.createDataFrame(texts, "text string"), 4)
    runs = [repeated_passages.windows_and_runs([t], 4)[-1] for t in (b"a b c d", b"e f g h", b"i j k l")]
    for row in range(repeated_passages.SKETCH_ROWS):
        cells = [set(repeated_passages._cells(r, row).tolist()) for r in runs]
        assert set(np.flatnonzero(np.unpackbits(sketch[row])).tolist()) == cells[0] | cells[1]
    for step in (3, 1000):  # a bit map and a list
        cells = np.arange(0, 1 << repeated_passages.BLOCK_BITS, step)
        assert (repeated_passages._unpacked(repeated_passages._packed(cells)) == cells).all()


def test_benchmark_items_are_found_whole_and_edited(spark, docs, no_docs):
    item = " ".join(f"word{i}" for i in range(40))
    edited = item.replace("word3 ", "other ")
    half = " ".join(f"word{i}" for i in range(20))
    texts = [f"Some text before. {item.upper()}! And after.", f"x y {edited} z", f"a b {half} c d", "clean", item[:-7]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    got = {r.doc_id: (r.item_id, r.first_word, round(r.similarity, 3)) for r in benchmark_leaks(rows, items).collect()}
    assert got == {0: (7, 3, 1.0), 1: (7, 2, round(32 / 40, 3)), 4: (7, 0, round(35 / 36, 3))}
    assert [r.doc_id for r in without_leaks(rows, items).orderBy("doc_id").collect()] == [2, 3]
    assert benchmark_leaks(docs, items.where("false")).count() == 0 and benchmark_leaks(no_docs, items).count() == 0
    assert without_leaks(docs, items).count() == docs.count()


def test_vectors_match_all_pairs(spark):
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(6, 8))
    vectors = [(centres[i % 6] + chance.normal(size=8) * 0.25).tolist() for i in range(240)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [1.0] * 7 + [None], [1.0] * 7 + [float("nan")], vectors[1]]
    rows = [(i, v, None if i == 246 else i % 2, 1) for i, v in enumerate(vectors)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i in usable for j in usable if j < i and i % 2 == j % 2 and usable[i] @ usable[j] >= 0.93]
    count, want = Counter(n for link in links for n in link), smallest_reachable(range(len(rows)), links)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, kept int")
    for size in (20, 1000):  # many cells in several parts, and one cell
        got = similar_vectors(df, cell_rows=size).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (count[i], want[i]) for i in want}
    assert similar_vectors(df.where("false")).count() == 0


def test_cells_grow_with_the_largest_label(spark, monkeypatch):
    fitted, fit = [], vector_dedup.fit_centres
    monkeypatch.setattr(vector_dedup, "fit_centres", lambda known, cells: fitted.append(cells) or fit(known, cells))
    chance = np.random.default_rng(4)
    rows = [(i, chance.normal(size=4).tolist(), i % 10) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    similar_vectors(df, cell_rows=30)
    similar_vectors(df.withColumn("label", F.lit(1)), cell_rows=30)
    assert fitted == [1, 10]  # every further cell would send all vectors of a label once more


def test_classes_are_joined_across_blocks():
    chance = random.Random(6)
    links = [(chance.randrange(200), chance.randrange(200)) for _ in range(150)]
    root = np.arange(200)
    for at in range(0, 150, 30):
        root = vector_dedup.join_classes(root, *np.array(links[at:at + 30]).T)
    assert dict(enumerate(root.tolist())) == smallest_reachable(range(200), links)
