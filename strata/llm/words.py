"""Splitting Arrow text columns into hashed words with numpy.

Texts are read as one run of UTF-8 bytes per batch. A byte table says which
bytes separate words, so a word never needs a Python object: it is a byte range
and a 64-bit hash. All word patterns used here are classes of ASCII bytes, which
makes byte ranges equal to character ranges.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class Words:
    """Words of a run of texts: byte ranges, and the first word of each text
    (one entry more than there are texts)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and their offsets; a null counts as an empty text."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    if data is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``size`` bytes of text each, or one
    longer text, and at most ``rows`` texts."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        offsets = utf8(batch.column(column))[1]
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            end = min(end, row + rows) if rows else end
            yield batch.slice(row, end - row)
            row = end


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Longest runs of bytes that are no separators, within each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Words(starts, ends, np.searchsorted(starts, offsets))


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _grown_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


_kept: dict = {}


def free_memory() -> None:
    """Lets go of what earlier tasks kept in this Python process, and returns freed
    memory to the system where the C library can."""
    _kept.clear()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def kept(key: str, make: Callable[[], object]) -> object:
    """A large object for all tasks of a Python process; one at a time, so that a
    process that turns to another operator has its memory back."""
    if key not in _kept:
        free_memory()
        _kept[key] = make()
    return _kept[key]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, the same on every machine.

    Ranges are sums of byte codes times powers of an odd number modulo 2**64,
    taken from running totals over blocks of the data.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _grown_powers(high - low + 1)
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:high]] * up[: high - low], out=total[1:])
        at = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[at]) * down[at]
        i = j
    return mix(out)


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words within a text, and for each
    text the first of its windows (one entry more than there are texts)."""
    n = len(values) - width + 1
    counts = np.maximum(np.diff(first) - width + 1, 0)
    edges = np.concatenate([[0], np.cumsum(counts)])
    if n <= 0 or edges[-1] == 0:
        return np.zeros(0, np.uint64), edges
    h = values[:n].copy()
    for k in range(1, width):
        h = h * np.uint64(MULTIPLIER) + values[k : n + k]
    keep = np.repeat(first[:-1] - edges[:-1], counts) + np.arange(edges[-1])
    return mix(h[keep]), edges
