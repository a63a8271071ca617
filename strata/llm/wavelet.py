"""Wavelet matrices: integer sequences as bit-planes with rank and select.

Plane by plane, from the highest bit down, the values whose bit is 0 move before
those whose bit is 1. A value's path through the planes then gives, with one rank
per plane, what stands at a place, how often a value occurs before it, and where
its n-th copy is. All operations work on arrays of places or values.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WVMX"
ONE = np.uint64(1)


class BitPlane:
    """Bits in 64-bit words with running totals of ones."""

    def __init__(self, data: np.ndarray):
        self.data = data
        self.before = np.zeros(len(data) + 1, np.int64)
        np.cumsum(np.bitwise_count(data), out=self.before[1:])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        flat = np.packbits(bits, bitorder="little")
        packed[: len(flat)] = flat
        return cls(packed.view("<u8"))

    def bit(self, at: np.ndarray) -> np.ndarray:
        return ((self.data[at >> 6] >> (at & 63).astype(np.uint64)) & ONE).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        below = (ONE << (at & 63).astype(np.uint64)) - ONE
        return self.before[at >> 6] + np.bitwise_count(self.data[at >> 6] & below)

    def select(self, n: np.ndarray, of_ones: bool) -> np.ndarray:
        """Place of the n-th one or zero, counted from 0."""
        before = self.before if of_ones else 64 * np.arange(len(self.before)) - self.before
        word = np.searchsorted(before, n, "right") - 1
        bits = np.unpackbits(self.data[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == of_ones
        inside = np.cumsum(bits, axis=1, dtype=np.uint8) > (n - before[word])[:, None]
        return 64 * word + inside.argmax(axis=1)

    def all(self, size: int) -> np.ndarray:
        return np.unpackbits(self.data.view(np.uint8), count=size, bitorder="little").view(bool)


class WaveletMatrix:
    """Access, counting and lookup for a sequence of non-negative integers."""

    def __init__(self, size: int, planes: list[BitPlane]):
        self.size, self.planes = size, planes
        end = np.array([size])
        self.zeros = [size - int(p.rank(end)[0]) for p in planes]

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        width = max(1, int(values.max()).bit_length()) if len(values) else 1
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        planes = []
        for shift in range(width - 1, -1, -1):
            ones = ((values >> shift) & 1).astype(bool)
            planes.append(BitPlane.of(ones))
            values = np.concatenate([values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]])
        return cls(len(values), planes)

    def _step(self, level: int, at: np.ndarray, ones: np.ndarray) -> np.ndarray:
        rank = self.planes[level].rank(at)
        return np.where(ones, self.zeros[level] + rank, at - rank)

    def access(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values at the places, and where each ends up below the last plane."""
        values, at = np.zeros(len(at), np.int64), np.asarray(at, np.int64)
        for level, plane in enumerate(self.planes):
            ones = plane.bit(at)
            values = values * 2 + ones
            at = self._step(level, at, ones)
        return values, at

    def below(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Follows places down the planes along the bits of the values."""
        for level in range(len(self.planes)):
            at = self._step(level, at, (values >> (len(self.planes) - 1 - level)) & 1 > 0)
        return at

    def rank(self, values: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each value occurs before its place."""
        known = values < 1 << len(self.planes)
        return np.where(known, self.below(values, at) - self.below(values, np.zeros_like(at)), 0)

    def occurrences(self, value: int) -> np.ndarray:
        """All places of a value, in order."""
        count = int(self.rank(np.array([value]), np.array([self.size]))[0])
        at = self.below(np.array([value]), np.zeros(1, np.int64))[0] + np.arange(count) if count else np.zeros(0, np.int64)
        for level in range(len(self.planes) - 1, -1, -1):
            ones = value >> (len(self.planes) - 1 - level) & 1 > 0
            at = self.planes[level].select(at - self.zeros[level] if ones else at, ones)
        return at

    def values(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            ones, split = self.planes[level].all(self.size), self.zeros[level]
            up = np.empty_like(out)
            up[np.flatnonzero(~ones)] = out[:split]
            up[np.flatnonzero(ones)] = out[split:] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = up
        return out

    def to_bytes(self) -> bytes:
        head = struct.pack("<4sIQ", MAGIC, len(self.planes), self.size)
        return b"".join([head, *(p.data.tobytes() for p in self.planes)])

    @classmethod
    def from_bytes(cls, file: bytes) -> WaveletMatrix:
        magic, width, size = struct.unpack_from("<4sIQ", file)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        data = np.frombuffer(file, "<u8", offset=16).reshape(width, -1)
        return cls(size, [BitPlane(x) for x in data])
