"""Words of whole text columns and their 64-bit hashes, for many documents at a time.

A word is a run of bytes other than space and the control characters 9 to 13. The hashes are equal on every
machine and in every run: they depend on the bytes of the words alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; it bounds the memory of a worker, but for a longer single text.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass
class Words:
    """The words of a slice of documents: rows first to first + len(bounds) - 1 of the column.

    bounds[i]:bounds[i + 1] are the words of the slice's i-th document; starts and ends are byte positions in data.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def document_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the hash over all its bits, so that sorting by it is a random order."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hashed(data: np.ndarray, offsets: np.ndarray, first: int, lower: bool) -> Words:
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))[: len(data)]))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True]))[: len(data)])) + 1
    lengths = ends - starts
    if len(starts):
        at = np.cumsum(lengths) - lengths
        place = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
        values = (_BYTE_LOWER if lower else _BYTE)[data[inside]] * powers(int(lengths.max()))[place]
        hashes = mix(np.add.reduceat(values, at))
    else:
        hashes = np.zeros(0, np.uint64)
    return Words(first, np.searchsorted(starts, offsets), hashes, starts, ends, data)


def hashed_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of all texts, a slice of documents at a time; null texts have none. lower: A-Z count as a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        j = min(j, len(texts))
        yield _hashed(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i, lower)
        i = j


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n consecutive items, by the place of the first; built from runs of doubled length."""
    out, done, run, length, base = None, 0, hashes, 1, np.array([_BASE])
    while True:
        if n & length:
            m = len(hashes) - done - length + 1
            if m <= 0:
                return np.zeros(0, np.uint64)
            out = run[:m] if out is None else out[:m] * base + run[done : done + m]
            done += length
        if length * 2 > n:
            return mix(out)
        run = run[:-length] * base + run[length:] if len(run) > length else run[:0]
        base, length = base * base, length * 2


def whole(bounds: np.ndarray, n: int) -> np.ndarray:
    """Which n-grams of ngrams() lie within one document."""
    total = int(bounds[-1])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return room[: max(0, total - n + 1)] >= n
