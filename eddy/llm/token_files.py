"""Store a tokenized corpus as wavelet matrices, one compressed file per shard.

A wavelet matrix keeps a sequence as one bit-plane per bit of its symbols, the
highest first.  Each plane is ordered by the planes above it, which makes counting
and finding a symbol a walk through the planes with a few bit counts each, without
decoding the sequence.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.tokens import encoder

_BLOCK = 512  # bits between two stored counts
_MAGIC = b"WVM1"


def _narrow(bits: int) -> type:
    """Smallest type for symbols of so many bits; less memory to move makes the planes cheaper."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """A sequence of non-negative integers with rank and select."""

    def __init__(self, length: int, planes: np.ndarray, counts: np.ndarray):
        self.length, self.planes, self.counts = length, planes, counts
        self.zeros = [length - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, values: np.ndarray, bits: int | None = None) -> WaveletMatrix:
        values = np.asarray(values, np.uint32)
        bits = bits or max(1, int(values.max()).bit_length() if len(values) else 1)
        values = values.astype(_narrow(bits))
        blocks = len(values) // _BLOCK + 1
        planes = np.zeros((bits, blocks * _BLOCK // 8), np.uint8)
        for level in range(bits):
            ones = (values & values.dtype.type(1 << (bits - 1 - level))) != 0
            packed = np.packbits(ones)
            planes[level, :len(packed)] = packed
            values = np.concatenate([values[~ones], values[ones]])
        inside = np.bitwise_count(planes.reshape(bits, blocks, -1)).sum(2, dtype=np.int64)
        counts = np.concatenate([np.zeros((bits, 1), np.int64), np.cumsum(inside, 1)], 1)
        return cls(int(len(values)), planes, counts)

    def to_bytes(self) -> bytes:
        head = _MAGIC + struct.pack("<QII", self.length, *self.planes.shape)
        return zstandard.ZstdCompressor(level=1).compress(
            head + self.planes.tobytes() + self.counts.astype("<u4").tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        raw = zstandard.ZstdDecompressor().decompress(data)
        if raw[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix file")
        length, bits, width = struct.unpack_from("<QII", raw, 4)
        planes = np.frombuffer(raw, np.uint8, bits * width, 20).reshape(bits, width)
        counts = np.frombuffer(raw, "<u4", offset=20 + bits * width).reshape(bits, -1).astype(np.int64)
        return cls(length, planes, counts)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // _BLOCK
        row = self.planes[level]
        tail = row[block * _BLOCK // 8:end // 8]
        found = int(self.counts[level][block]) + int(np.bitwise_count(tail).sum())
        return found + (int(row[end // 8]) >> (8 - end % 8)).bit_count() if end % 8 else found

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < self.length:
            raise IndexError(at)
        value = 0
        for level in range(len(self.planes)):
            bit = int(self.planes[level][at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _interval(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` among the first ``end`` symbols lie below the last plane."""
        begin = 0
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones(level, begin), self._ones(level, end)
            if value >> (len(self.planes) - 1 - level) & 1:
                begin, end = self.zeros[level] + ones[0], self.zeros[level] + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs among the first ``end`` symbols."""
        begin, stop = self._interval(value, self.length if end is None else end)
        return stop - begin

    def select(self, value: int, k: int) -> int:
        """Position of occurrence ``k`` of ``value``, counted from 0."""
        begin, end = self._interval(value, self.length)
        if not 0 <= k < end - begin:
            raise IndexError(k)
        at = begin + k
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            wanted = at - self.zeros[level] if bit else at
            low, high = 0, self.length  # smallest prefix with more than ``wanted`` such bits
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at

    def _select_bits(self, level: int, bit: int, wanted: np.ndarray) -> np.ndarray:
        """Positions in a plane of the bits equal to ``bit`` with these numbers, counted from 0."""
        before = self.counts[level]
        if not bit:
            before = np.arange(len(before)) * _BLOCK - before
        blocks = np.searchsorted(before, wanted, "right") - 1
        rows, found = self.planes[level].reshape(-1, _BLOCK // 8), []
        for at in range(0, len(wanted), 4096):
            block = blocks[at:at + 4096]
            seen = np.cumsum(np.unpackbits(rows[block], axis=1) == bit, axis=1, dtype=np.int16)
            left = wanted[at:at + 4096] - before[block]
            found.append(block * _BLOCK + np.argmax(seen > left[:, None], axis=1))
        return np.concatenate(found) if found else wanted

    def places(self, value: int) -> np.ndarray:
        """All positions of ``value``, ascending: one select for each, many at a time."""
        at = np.arange(*self._interval(value, self.length), dtype=np.int64)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select_bits(level, bit, at - self.zeros[level] if bit else at)
        return at

    def to_array(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.length, _narrow(len(self.planes)))
        for level in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            above = np.empty_like(values)
            above[~ones] = values[:self.zeros[level]]
            above[ones] = values[self.zeros[level]:] | values.dtype.type(1 << (len(self.planes) - 1 - level))
            values = above
        return values


def _write(tokenizer: str, shard_tokens: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, size = TaskContext.get().partitionId(), 0, 0
        ids: list = []
        tokens: list[bytes] = []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(tokens), "<u4"))
            return pa.record_batch({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "n_tokens": pa.array([len(matrix)], pa.int64()), "doc_ids": pa.array([ids], pa.list_(pa.int64())),
                "lengths": pa.array([[len(t) // 4 for t in tokens]], pa.list_(pa.int64())),
                "tokens": pa.array([matrix.to_bytes()], pa.binary())})

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                for doc_id, found in zip(piece.column(0).to_pylist(),
                                         encoder(tokenizer).encode(piece.column(1).to_pylist())):
                    ids.append(doc_id)
                    tokens.append(found)
                    size += len(found) // 4
                    if size >= shard_tokens:
                        yield shard()
                        number, size, ids, tokens = number + 1, 0, [], []
        if ids:
            yield shard()
    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id",
                      text_column: str = "text", shard_tokens: int = 1 << 21) -> None:
    """Tokenize all texts in ascending order of id and write them to the new folder ``path``.

    Each document is followed by the end id.  A shard holds whole documents and closes
    at ``shard_tokens``; it is one record with its documents' ids and lengths and one
    compressed wavelet matrix.  Shards are ordered by (part, number).

    Null texts count as empty and leave the end id alone.  Rows without an id come
    first, rows that repeat an id stand together, and other columns are ignored.
    """
    (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_write(tokenizer, shard_tokens), "part int, number int, n_tokens long, doc_ids array<long>, "
                                                  "lengths array<long>, tokens binary")
     .write.parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            at = {name: batch.column(name)[row] for name in batch.schema.names}
            ids = WaveletMatrix.from_bytes(at["tokens"].as_py()).to_array().astype("<u4").tobytes()
            lengths = at["lengths"].values.to_numpy()
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[4 * (end - n):4 * end]) for n, end in zip(lengths.tolist(), ends.tolist())]
            yield pa.record_batch({
                "part": pa.array([at["part"].as_py()] * len(sums), pa.int32()),
                "number": pa.array([at["number"].as_py()] * len(sums), pa.int32()), "doc_id": at["doc_ids"].values,
                "before": pa.array(ends - lengths, pa.int64()), "n_tokens": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64())})


def read_token_files(shards: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    ``start`` counts the tokens of all documents before it.  ``shards`` is the folder
    read as Parquet.
    """
    # One row per shard: a small table however large the corpus.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("first"))
    found = shards.mapInArrow(_read, "part int, number int, doc_id long, before long, n_tokens long, ids_crc32 long")
    return found.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def token_places(shards: DataFrame, token: int) -> DataFrame:
    """(doc_id, n, places) of every document that holds ``token``; places count from the document's start.

    The files are searched by rank and select and not decoded.  ``shards`` is the folder read as Parquet.
    A token that no document holds, or an empty folder, gives no rows; repeated documents have a row each.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = WaveletMatrix.from_bytes(batch.column("tokens")[row].as_py()).places(token)
                lengths = batch.column("lengths")[row].values.to_numpy()
                ends = np.cumsum(lengths)
                owner, first, n = np.unique(np.searchsorted(ends, found, "right"), return_index=True, return_counts=True)
                inside = found - np.repeat((ends - lengths)[owner], n)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_ids")[row].values.take(pa.array(owner)), "n": pa.array(n, pa.int64()),
                    "places": pa.ListArray.from_arrays(pa.array(np.append(first, len(found)), pa.int32()),
                                                       pa.array(inside, pa.int64()))})

    return shards.select("doc_ids", "lengths", "tokens").mapInArrow(find, "doc_id long, n long, places array<long>")
