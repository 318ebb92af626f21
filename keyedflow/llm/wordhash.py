"""Hashes of the words of whole Arrow text columns, computed with numpy.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR.
Every function works on all words of a column at once; texts of any length
are taken in pieces of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 17

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit ``values`` (splitmix64 finaliser); one seed, one function."""
    x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64), 1)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64, from the zeroth on."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """Words of a column: ``hashes`` in order; text ``i`` has those from
    ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never crosses from one text into the next."""
    inside = np.concatenate([[False], ~_SPACE[raw], [False]])
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends


def word_hashes(column: pa.Array, lower: bool = False) -> Words:
    """Hash every word of a string column; ``lower`` folds A-Z to a-z first."""
    raw, offsets = text_bytes(column)
    starts, ends = word_bounds(raw, offsets)
    table = _BYTE_LOWER if lower else _BYTE
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE_BYTES, "right")))
        at = starts[first]
        piece = raw[at:ends[last - 1]]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(table[piece] * _powers(_BASE, len(piece)), out=sums[1:])
        a, b = starts[first:last] - at, ends[first:last] - at
        back = _powers(_BASE_INVERSE, len(piece) + 1)
        out[first:last] = mix((sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64))
        first = last
    return Words(out, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash of each run of ``size`` consecutive entries; entry ``i`` covers ``i`` to ``i + size``.

    The caller leaves out windows that cross from one text into the next.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    step = PIECE_BYTES // 8
    up, back = _powers(_BASE, min(len(hashes), step + size)), _powers(_BASE_INVERSE, min(n, step))
    for at in range(0, n, step):
        part = mix(hashes[at:at + step + size - 1], seed + 2)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        got = len(part) - size + 1
        out[at:at + got] = mix((sums[size:] - sums[:got]) * back[:got], seed + 3)
    return out


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Which words start a window of ``size`` words that ends in the same text."""
    ok = np.zeros(offsets[-1], dtype=bool)
    counts = np.diff(offsets)
    marks = np.zeros(len(ok) + 1, np.int64)
    long = counts >= size
    np.add.at(marks, offsets[:-1][long], 1)
    np.add.at(marks, offsets[1:][long] - size + 1, -1)
    ok[:] = np.cumsum(marks[:-1]) > 0
    return ok


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           megabytes: float = 4) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most so much text, or of one longer text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
                         .astype(np.int64))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + megabytes * 1e6, "right")))
            yield batch.slice(first, last - first)
            first = last
