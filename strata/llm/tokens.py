"""Token ids of text columns from a public tokenizer file.

The tokenizers handled here drop white space, fold case and never join
characters across it, so equal words always give equal ids. Each distinct word
is encoded once per task and its ids are copied to every place where it stands.
Plain words are also cut where letters, digits and punctuation meet, as the
tokenizer does; anything with an apostrophe, markup or unusual characters goes to
it as it is.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from strata.llm import words

CACHED_WORDS = 1_000_000
#: Words that go to the tokenizer at a time; what it returns takes much more memory.
ENCODED_WORDS = 2_048

LETTER, DIGIT, SIGN, WHOLE = 1, 2, 3, 4
KIND = np.full(256, SIGN, np.uint8)
KIND[words.BLANK] = 0
KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = LETTER
KIND[0x30:0x3A] = DIGIT

#: Bytes whose words are left to the tokenizer: control characters, ' and <, and
#: all of UTF-8 but the two-byte letters from U+00C0 to U+00FF, which begin with C3.
UNUSUAL = np.zeros(256, bool)
UNUSUAL[[*range(0x00, 0x09), *range(0x0E, 0x20), 0x27, 0x3C, 0x7F, *range(0xC0, 0xC3), *range(0xC4, 0x100)]] = True


def tokenizer_text(path: str | None = None) -> str:
    """Contents of a tokenizer file; by default that of lower-case words in the
    folder which TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes runs of texts; remembers the ids of the words it has met."""

    def __init__(self, text: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.start, self.size, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _segments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, words.Words]:
        """The text as it is looked up, and its words."""
        kind, text = KIND[data], words.LOWER[data]
        after = np.flatnonzero(data[:-1] == 0xC3) + 1
        second = data[after]
        text[after] += np.where((second >= 0x80) & (second <= 0x9E) & (second != 0x97), 0x20, 0).astype(np.uint8)
        odd = UNUSUAL[data]
        odd[after[(second == 0x97) | (second == 0xB7)]] = True
        if odd.any():
            blank = words.split(data, offsets, words.BLANK)
            total = np.concatenate([[0], np.cumsum(odd)])
            whole = total[blank.ends] > total[blank.starts]
            step = np.zeros(len(data) + 1, np.int8)
            np.add.at(step, blank.starts[whole], 1)
            np.add.at(step, blank.ends[whole], -1)
            inside = np.cumsum(step[:-1], dtype=np.int8) > 0
            kind[inside] = WHOLE
            text[inside] = data[inside]
        edge = np.ones(len(data) + 1, bool)
        edge[1:-1] = kind[1:] != kind[:-1]
        edge[offsets] = True
        starts = np.flatnonzero(edge[:-1] & (kind > 0))
        ends = np.flatnonzero(edge[1:] & (kind > 0)) + 1
        return text, words.Words(starts, ends, np.searchsorted(starts, offsets))

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        sizes, parts = [], []
        for low in range(0, len(texts), ENCODED_WORDS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[low : low + ENCODED_WORDS], add_special_tokens=False)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
            parts.append(np.fromiter(chain.from_iterable(found), np.int32, int(sizes[-1].sum())))
        size, ids = np.concatenate(sizes), np.concatenate(parts)
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])
        self.size, self.ids = np.concatenate([self.size, size]), np.concatenate([self.ids, ids])
        known = np.concatenate([self.known, keys])
        place = np.concatenate([self.place, np.arange(len(self.place), len(known))])
        order = np.argsort(known, kind="stable")
        self.known, self.place = known[order], place[order]

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and where each begins
        (one entry more than there are texts)."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        if len(data) == 0:
            return np.full(len(offsets) - 1, end_id, np.int32), np.arange(len(offsets))
        text, found = self._segments(data, offsets)
        code, keys = pd.factorize(words.hashes(text, found.starts, found.ends))
        if len(keys):
            at = np.searchsorted(self.known, keys)
            new = np.flatnonzero(np.append(self.known, 0)[at] != keys) if len(self.known) else np.arange(len(keys))
            if len(new):
                first = np.empty(len(keys), np.int64)
                first[code[::-1]] = np.arange(len(code))[::-1]
                raw = text.tobytes()
                spans = zip(found.starts[first[new]].tolist(), found.ends[first[new]].tolist())
                self._learn(keys[new], [raw[a:b].decode() for a, b in spans])
            entry = self.place[np.searchsorted(self.known, keys)]
            sizes, starts = self.size[entry][code], self.start[entry][code]
        else:
            sizes = starts = np.zeros(0, np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        edges = total[found.first]
        ids = self.ids[np.repeat(starts - total[:-1], sizes) + np.arange(total[-1])]
        return np.insert(ids, edges[1:], end_id), edges + np.arange(len(edges))


def encoder(text: str) -> WordEncoder:
    """The encoder that a Python process keeps for a tokenizer."""
    return words.kept(text, lambda: WordEncoder(text))


def shared_tokenizer(spark: SparkSession, path: str | None = None):
    """The tokenizer's file, sent once to every executor."""
    return spark.sparkContext.broadcast(tokenizer_text(path))
