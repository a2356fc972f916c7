"""Token files, packing and the pipeline: exact round trips (texts made up for the tests)."""

import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from eddy.llm.packing import evolve, pack_documents
from eddy.llm.token_files import WaveletMatrix, read_token_files, token_places, write_token_files
from eddy.llm.tokens import TokenEncoder, tokenizer_file
from eddy.session import new_run_folder

TEXTS = ["a\t  b", " a  b \n\n c", "  x", "x  \n y\r\n", "", None, "  ", "<|endoftext|> x", "É le   \t", "don't, it's"]


@cache
def plain_tokenizer(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(name, text):
    return np.array(plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_stretches_give_the_same_ids(name):
    assert TokenEncoder(tokenizer_file(name)).encode(TEXTS) == [plain_ids(name, t) for t in TEXTS]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_cut_from_their_punctuation_give_the_same_ids(name):
    parts = ["Ship", "ship", "DON'T", "x'", "'s", "Éa", "e\u0301", "J\u030c", "İ", "ŉ", "Σ", "Я", "ß", "漢", "12", "²", "…", "=",
             "\u0338", ".", ",", "$_", "<|endoftext|>", " ", "\n", "\t", "\x1c", "\x85", "\xa0", "\0"]
    texts = [a + b + c for a in parts for b in parts for c in (".", "a", " b", "\u0301")]
    assert TokenEncoder(tokenizer_file(name)).encode(texts) == [plain_ids(name, t) for t in texts]


def test_a_word_is_tokenized_once_whatever_follows_it():
    encoder, asked = TokenEncoder(tokenizer_file("word_bpe_49k.json")), []
    model = encoder._model

    class Watched:
        def tokenize(self, word):
            asked.append(word)
            return model.tokenize(word)

    encoder._model = Watched()
    encoder.encode(["A ship, a\nship. The Ship!", "(the) ship; SHIP"])
    assert sorted(asked) == ["a", "ship", "the"]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 5000])
def test_wavelet_matrix(n):
    values = np.random.default_rng(n).integers(0, 9, n) ** 4
    w = WaveletMatrix.from_bytes(WaveletMatrix.build(values).to_bytes())
    assert w.to_array().tolist() == values.tolist()
    for i in range(0, n, 97):
        assert w[i] == values[i]
    for v in (0, 1, 16, 4096, 5, 1 << 20):
        places = np.flatnonzero(values == v)
        assert w.rank(v) == len(places) and w.rank(v, n // 2) == (places < n // 2).sum()
        assert [w.select(v, k) for k in range(0, len(places), 50)] == places[::50].tolist()
        assert w.places(v).tolist() == places.tolist()


def test_token_files_round_trip(spark, docs, no_docs):
    path = new_run_folder(spark, "token-files")
    name = "word_bpe_49k.json"
    write_token_files(docs, path, tokenizer_file(name), shard_tokens=50)
    got = sorted(map(tuple, read_token_files(spark.read.parquet(path)).collect()), key=lambda r: r[1])
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id, r.text or ""))
    start = 0
    for row, (doc_id, at, n, crc) in zip(rows, got, strict=True):
        ids = plain_ids(name, row.text)
        assert (doc_id, at, n, crc) == (row.doc_id, start, len(ids) // 4, zlib.crc32(ids))
        start += n
    texts = [(r.doc_id, np.frombuffer(plain_ids(name, r.text), "<u4")) for r in rows]
    for token in {2, *texts[-1][1][:3].tolist(), 40_000}:
        want = [(doc_id, int((ids == token).sum()), np.flatnonzero(ids == token).tolist()) for doc_id, ids in texts if token in ids]
        found = token_places(spark.read.parquet(path), token).collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    empty = new_run_folder(spark, "token-files")
    write_token_files(no_docs, empty, tokenizer_file(name))
    assert read_token_files(spark.read.parquet(empty)).count() == token_places(spark.read.parquet(empty), 2).count() == 0


def test_packings_hold_every_item_once():
    chance = np.random.default_rng(4)
    cuts = [[0, *sorted(chance.choice(range(1, 100), 3, replace=False).tolist()), 100] for _ in range(80)]
    sizes = [b - a for c in cuts for a, b in zip(c, c[1:])]  # 80 full sequences exist
    bins = evolve(sizes, 100, [], seed=1)
    assert sorted(i for b in bins for i in b) == list(range(320)) and max(sum(sizes[i] for i in b) for b in bins) <= 100
    assert len(bins) <= 82


def test_packed_documents(spark, docs, no_docs):
    name = "byte_bpe_50k.json"
    rows = pack_documents(docs, tokenizer_file(name), capacity=64, block_pieces=5, blocks_merged=2).toPandas()
    filled = rows.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(g["offset"].tolist() == (g["length"].cumsum() - g["length"]).tolist() for _, g in filled)
    assert filled["length"].sum().max() <= 64
    long = rows[rows.doc_id == 10].sort_values("piece")
    ids = plain_ids(name, next(r.text for r in docs.collect() if r.doc_id == 10))
    assert long["length"].sum() * 4 == len(ids) and (long["length"][1:] == 64).all()
    assert [zlib.crc32(ids[4 * s:4 * (s + n)]) for s, n in zip(long["start"], long["length"])] == long.ids_crc32.tolist()
    assert len(rows[rows.doc_id == 5]) == 1 and pack_documents(no_docs, tokenizer_file(name)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, base, docs):
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, base).columns == docs.columns, name
    kept = corpus_pipeline.without_near_duplicates(spark, docs, base)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10]
    assert corpus_pipeline.run(spark, base).count() > 0


def test_different_documents_with_one_id_stay(spark, base, no_docs):
    texts = [(1, "ships and harbours lie in the north of the country"), (1, "other words about mountains and lakes"),
             (2, "Ships and harbours lie in the north of the country"), (None, "a text without an id"), (None, None)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, rows, base).collect()
    assert len(kept) == 4 and {r.text for r in kept} >= {texts[1][1], texts[3][1], None}
    assert corpus_pipeline.without_near_duplicates(spark, no_docs, base).count() == 0
