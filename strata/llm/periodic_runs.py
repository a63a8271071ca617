"""Stretches of text that repeat themselves at once: the same few words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that
no neighbouring word extends. Runs of at least ``LEAST_WORDS`` words and
``LEAST_REPEATS`` periods are found.

The suffixes of a text are sorted, and neighbours in that order are united by the
number of words they have in common, most first, as in Kruskal's algorithm. Each
class of suffixes keeps its start places in ascending order. Two places that become
neighbours when classes join, and lie no further apart than their common words,
seed a run: it begins there unless the word before belongs to it too. At that
moment no equal suffix starts between them, so their distance is the smallest
period, and each run is seeded once at its first word.

Every window of ``WINDOW`` words within such a run occurs in it again. Places whose
window occurs nowhere else in the text are thus classes of their own from start to
end, and are left out before sorting.

Defined results: a text that is null, empty or only white space has no words, no
runs and an empty collapsed text. Repeated rows get equal results; an empty table
gives no rows. Columns named like the added ones are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from strata.llm import words
from strata.llm.fm_index import suffix_array

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Words in a row that occur twice within any run of the least size.
WINDOW = 5
BLOCK = 1_024

ADDED = {"n_words": "long", "runs": "array<struct<start: long, length: long, period: long>>", "collapsed": "string"}


class Places:
    """Places of a text in ascending order, in blocks, so that adding one stays
    cheap in a class of any size."""

    def __init__(self, place: int):
        self.blocks, self.firsts, self.size = [[place]], [place], 1

    def around(self, place: int) -> tuple[int, int]:
        """The nearest places before and after one that is not in the class; -1: none."""
        k = max(bisect_right(self.firsts, place) - 1, 0)
        block = self.blocks[k]
        at = bisect_left(block, place)
        after = block[at] if at < len(block) else self.firsts[k + 1] if k + 1 < len(self.firsts) else -1
        return block[at - 1] if at else -1, after

    def add(self, place: int) -> None:
        k = max(bisect_right(self.firsts, place) - 1, 0)
        block = self.blocks[k]
        insort(block, place)
        if len(block) > 2 * BLOCK:
            self.blocks[k : k + 1] = [block[:BLOCK], block[BLOCK:]]
            self.firsts.insert(k + 1, block[BLOCK])
        self.firsts[k] = self.blocks[k][0]
        self.size += 1

    def join(self, other: Places) -> list[tuple[int, int]]:
        """Takes over all places of another class; returns the new neighbours."""
        added = [x for block in other.blocks for x in block]
        pairs = []
        for k, place in enumerate(added):
            before, after = self.around(place)
            if before >= 0 and (k == 0 or added[k - 1] < before):
                pairs.append((before, place))
            if after >= 0 and (k + 1 == len(added) or added[k + 1] > after):
                pairs.append((place, after))
        for place in added:
            self.add(place)
        return pairs


def common_words(symbols: list[int], order: list[int]) -> list[int]:
    """For each sorted suffix but the first, the symbols it shares with the one before."""
    rank, size = [0] * len(order), len(symbols)
    for k, place in enumerate(order):
        rank[place] = k
    out, n = [0] * size, 0
    for place in range(size):
        if rank[place] == 0:
            n = 0
            continue
        other = order[rank[place] - 1]
        while place + n < size and other + n < size and symbols[place + n] == symbols[other + n]:
            n += 1
        out[rank[place]] = n
        n = max(n - 1, 0)
    return out[1:]


def find_runs(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run in a sequence of numbers, by start."""
    if len(symbols) < LEAST_WORDS:
        return []
    order = suffix_array(symbols).tolist()
    symbols = symbols.tolist()
    common = np.array(common_words(symbols, order))
    link = np.argsort(-common, kind="stable")
    link = link[: np.count_nonzero(common >= WINDOW)]
    parent, classes, found = list(range(len(order))), {}, []

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    for k, shared in zip(link.tolist(), common[link].tolist()):
        a, b = top(k), top(k + 1)
        large, small = (classes.pop(x, None) or Places(order[x]) for x in (a, b))
        if large.size < small.size:
            large, small = small, large
        for i, j in large.join(small):
            period = j - i
            whole = period + shared >= max(LEAST_WORDS, LEAST_REPEATS * period)
            if whole and (i == 0 or symbols[i - 1] != symbols[j - 1]):
                found.append((i, period + shared, period))
        parent[b] = a
        classes[a] = large
    return sorted(found)


def _places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at ``first``."""
    edges = np.cumsum(size)
    return np.repeat(first - edges + size, size) + np.arange(edges[-1] if len(edges) else 0)


def _repeating(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the stretches in which every window occurs again in its text, and
    where in that list each stretch begins (one entry more than there are any)."""
    hashed, edges = words.windows(values, first, WINDOW)
    owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    own = words.mix(hashed + owner.astype(np.uint64) * np.uint64(words.MULTIPLIER))
    again = np.flatnonzero(pd.Series(own).duplicated(keep=False).to_numpy())
    at = again + (first[:-1] - edges[:-1])[owner[again]]
    new = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    size = np.diff(np.append(new, len(at))) + WINDOW - 1
    return _places(at[new], size), np.concatenate([[0], np.cumsum(size)])


def runs_of_texts(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Runs in a list of hashed words whose texts begin at ``first``: rows of
    (place in the list, length, period)."""
    places, edges = _repeating(values, first)
    inner, edges = _repeating(values[places], edges)  # what repeats only elsewhere in the text goes
    places = places[inner]
    stretch = np.repeat(np.arange(len(edges) - 1), np.diff(edges)).astype(np.uint64)
    symbols = pd.factorize(words.mix(values[places] + stretch * np.uint64(words.MULTIPLIER)))[0]
    found = np.array(find_runs(symbols), np.int64).reshape(-1, 3)
    found[:, 0] = places[found[:, 0]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _without_repeats(raw: bytes, runs: np.ndarray) -> bytes:
    """A text's words joined by single spaces, without those that follow a run's first period."""
    parts = raw.split()
    if len(runs):
        dropped = np.zeros(len(parts), bool)
        for start, length, period in runs.tolist():
            dropped[start + period : start + length] = True
        parts = [parts[k] for k in np.flatnonzero(~dropped).tolist()]
    return b" ".join(parts)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``runs`` (by start, then period; places are word numbers from
    0) and ``collapsed``, the text with each run cut down to its first period."""
    keep = [c for c in docs.columns if c not in ADDED]

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words.free_memory()
        for batch in words.chunks(batches, "text"):
            data, offsets = words.utf8(batch.column("text"))
            found = words.split(data, offsets, words.BLANK)
            runs = runs_of_texts(words.hashes(data, found.starts, found.ends), found.first)
            edges = np.searchsorted(runs[:, 0], found.first)
            runs[:, 0] -= np.repeat(found.first[:-1], np.diff(edges))
            raw, ends, cuts = data.tobytes(), offsets.tolist(), edges.tolist()
            left = [_without_repeats(raw[a:b], runs[i:j]) for a, b, i, j in zip(ends, ends[1:], cuts, cuts[1:])]
            listed = pa.ListArray.from_arrays(
                pa.array(edges, pa.int32()),
                pa.StructArray.from_arrays([pa.array(x) for x in runs.T.copy()], ["start", "length", "period"]),
            )
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(found.counts()), listed, pa.array(left, pa.string())],
                [*keep, *ADDED],
            )

    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in ADDED.items()))
    return docs.select(*keep).mapInArrow(collapse, StructType([*docs.select(*keep).schema, *added]))
