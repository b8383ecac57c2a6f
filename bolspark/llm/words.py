"""Words of Arrow text batches as numpy arrays of 64-bit hashes.

Hashing every word and every run of words of a whole batch at once costs a
few nanoseconds per character, so operators that compare word sequences work
on these numbers and go back to the text only for what they keep.

A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``; texts are
handled as UTF-8 bytes, so other white space belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is one chunk of its own.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        steps = [np.full(size, b, np.uint64) for b in (_BASE, _BASE_INVERSE)]
        for s in steps:
            s[0] = 1
        _powers[:] = [np.multiply.accumulate(s) for s in steps]
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


class Spans:
    """Hashes of any run of consecutive items of a number sequence."""

    def __init__(self, values: np.ndarray):
        power = _power_tables(len(values) + 1)[0]
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        inverse = _power_tables(len(self.sums))[1]
        return mix((self.sums[stop] - self.sums[start]) * inverse[start] + (stop - start).astype(np.uint64))


class WordChunk:
    """Words of consecutive rows: ``hashes`` of all words, ``first[r] : first[r + 1]`` those of row r."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool):
        data = _LOWER[data] if lower else data
        inside = _IS_WORD[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edge = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edge] = inside[edge]
        ends[edge - 1] = inside[edge - 1]
        self.start, self.stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.hashes = Spans(data.astype(np.uint64) + np.uint64(1)).hashes(self.start, self.stop)
        self.first = np.searchsorted(self.start, offsets)
        self.spans = Spans(self.hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``width`` words that stays in one row."""
        n = np.diff(self.first)
        start = np.arange(max(0, len(self.hashes) - width + 1))
        start = start[np.repeat(self.first[1:], n)[: len(start)] >= start + width]
        return start, self.spans.hashes(start, start + width)


def text_column(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column; null counts as empty."""
    column = pc.fill_null(batch.column(name).cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def word_chunks(batch: pa.RecordBatch, name: str, lower: bool = False) -> Iterator[tuple[int, int, WordChunk]]:
    """The rows ``a : b`` of a batch and their words, about ``CHUNK_BYTES`` of text at a time."""
    if batch.num_rows == 0:
        return
    data, offsets = text_column(batch, name)
    a = 0
    while a < batch.num_rows:
        b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + CHUNK_BYTES, "right")) - 1)
        b = min(b, batch.num_rows)
        yield a, b, WordChunk(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], lower)
        a = b


def list_array(parts: list[np.ndarray]) -> pa.Array:
    """Arrow list<int64> column from one number array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
