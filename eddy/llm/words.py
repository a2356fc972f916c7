"""Words of many texts as 64-bit hashes, computed with whole-array operations.

Texts are UTF-8 bytes.  A table of 256 entries says which bytes belong to words
and what each counts as, so one routine serves every word definition whose
separators are ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_PIECE = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def byte_values(separators: Iterable[int]) -> np.ndarray:
    """Value of every byte in a word hash: 0 separates words; A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=_U))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[list(separators)] = 0
    return values


def case_kept(values: np.ndarray) -> np.ndarray:
    """The same table with A-Z told apart from a-z."""
    values = values.copy()
    values[ord("A"):ord("Z") + 1] = mix(np.arange(1000, 1026, dtype=_U))
    return values


# Words between blanks (space, tab to carriage return).
BLANK_SEPARATED = byte_values([0x20, *range(0x09, 0x0E)])
BLANK_SEPARATED_CASED = case_kept(BLANK_SEPARATED)
# Words of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_values([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i below length."""
    inverse = pow(base, -1, 1 << 64)
    return tuple(np.concatenate([[_U(1)], np.cumprod(np.full(length - 1, b, _U))]) for b in (base, inverse))


def _power_tables(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(base, max(_PIECE * 2, 1 << int(length).bit_length()))


def hash_words(texts: Sequence[bytes], values: np.ndarray = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    joined = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    hashes, starts, at = [], [], 0
    while at < len(joined):
        size = _PIECE
        while True:  # cut behind a separator; a word longer than the piece makes it grow
            piece = values[joined[at:at + size]]
            if at + size >= len(joined):
                break
            gaps = np.flatnonzero(piece[-4096:] == 0)
            if len(gaps):
                piece = piece[:len(piece) - len(piece[-4096:]) + gaps[-1] + 1]
                break
            size *= 2
        edges = np.diff(np.concatenate([[False], piece != 0]).astype(np.int8))
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        power, inverse = _power_tables(_BASE, len(piece))
        sums = np.concatenate([[_U(0)], np.cumsum(piece * power[:len(piece)])])
        hashes.append(mix((sums[last] - sums[first]) * inverse[first] + (last - first).astype(_U)))
        starts.append(first + at)
        at += len(piece)
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
    return (np.concatenate(hashes) if hashes else np.zeros(0, _U)), bounds


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by its first word."""
    if len(hashes) < length:
        return np.zeros(0, _U)
    power, inverse = _power_tables(_STEP, len(hashes))
    sums = np.concatenate([[_U(0)], np.cumsum(hashes * power[:len(hashes)])])
    return mix((sums[length:] - sums[:-length]) * inverse[:len(hashes) - length + 1])


def in_portions(texts: Sequence[bytes], most: int = _PIECE) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts with about ``most`` bytes each."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield begin, i + 1
            begin, size = i + 1, 0
    if begin < len(texts):
        yield begin, len(texts)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts are unpacked at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def utf8(column) -> list[bytes]:
    """Texts of an Arrow string column as bytes; null counts as empty."""
    return [b"" if t is None else t for t in column.cast("binary").to_pylist()]
