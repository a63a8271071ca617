"""FM-index over a sequence of symbols, for exact phrase search.

The index holds the Burrows-Wheeler transform in a wavelet matrix. A phrase is
searched from its last symbol to its first: each step narrows the range of sorted
suffixes with two ranks. Only every ``SAMPLED``-th suffix keeps its position;
other positions are found by stepping back until a kept one is met.
"""

from __future__ import annotations

import numpy as np

from strata.llm.wavelet import BitPlane, WaveletMatrix

SAMPLED = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by prefix doubling.

    The first sort looks at three symbols at once; later ones only touch suffixes
    that are still tied.
    """
    n = len(symbols)
    padded = np.concatenate([symbols.astype(np.int64) + 1, [0, 0]])
    base = int(padded.max()) + 1
    if base < 1 << 21:
        key, step = (padded[:-2] * base + padded[1:-1]) * base + padded[2:], 3
    else:
        key, step = padded[:-2], 1
    order = np.argsort(key)
    sorted_key = key[order]
    head = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.flatnonzero(head)[np.cumsum(head) - 1]
    tied = np.flatnonzero(~head | ~np.append(head[1:], True))
    while len(tied):
        at = order[tied]
        group = rank[at]
        key = group * (n + 1) + rank[np.minimum(at + step, n)] + 1
        by = np.argsort(key)
        key, at, group = key[by], at[by], group[by]
        order[tied] = at
        head = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = tied[np.flatnonzero(head)[np.cumsum(head) - 1]]
        tied = tied[~head | ~np.append(head[1:], True)]
        step *= 2
    return order


class FMIndex:
    """Search in symbols that are numbered from 0 without gaps."""

    def __init__(self, transform: WaveletMatrix, marked: BitPlane, kept: np.ndarray, smaller: np.ndarray):
        self.transform, self.marked, self.kept = transform, marked, kept
        #: For each symbol, how many symbols are smaller.
        self.smaller = smaller
        known = np.arange(len(smaller))
        self.bottom = transform.below(known, np.zeros_like(known))

    @classmethod
    def of(cls, symbols: np.ndarray) -> FMIndex:
        """The last symbol must occur nowhere else."""
        order = suffix_array(symbols)
        counts = np.bincount(symbols)
        marked = order % SAMPLED == 0
        return cls(WaveletMatrix.of(symbols[order - 1]), BitPlane.of(marked), order[marked], np.cumsum(counts) - counts)

    def ranges(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with the phrases.

        A row of ``phrases`` holds a phrase's symbols in its first ``sizes``
        places; a negative symbol is one that the index doesn't have.
        """
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.transform.size)
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((k < sizes) & (low < high))
            symbol = phrases[live, k]
            low[live[symbol < 0]] = high[live[symbol < 0]] = 0
            live, symbol = live[symbol >= 0], symbol[symbol >= 0]
            shift = self.smaller[symbol] - self.bottom[symbol]
            low[live] = self.transform.below(symbol, low[live]) + shift
            high[live] = self.transform.below(symbol, high[live]) + shift
        return low, high

    def positions(self, suffixes: np.ndarray) -> np.ndarray:
        """Where the suffixes of these ranks begin."""
        out, steps = np.empty(len(suffixes), np.int64), 0
        at, left = suffixes, np.arange(len(suffixes))
        while len(left):
            done = self.marked.bit(at)
            out[left[done]] = self.kept[self.marked.rank(at[done])] + steps
            at, left = at[~done], left[~done]
            symbol, bottom = self.transform.access(at)
            at = bottom - self.bottom[symbol] + self.smaller[symbol]
            steps += 1
        return out

    def to_parts(self) -> dict[str, bytes]:
        return {
            "transform": self.transform.to_bytes(), "marked": self.marked.data.tobytes(),
            "kept": self.kept.astype("<u4").tobytes(), "smaller": self.smaller.astype("<u4").tobytes(),
        }

    @classmethod
    def from_parts(cls, transform: bytes, marked: bytes, kept: bytes, smaller: bytes) -> FMIndex:
        return cls(
            WaveletMatrix.from_bytes(transform), BitPlane(np.frombuffer(marked, "<u8")),
            np.frombuffer(kept, "<u4").astype(np.int64), np.frombuffer(smaller, "<u4").astype(np.int64),
        )
