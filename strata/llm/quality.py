"""Quality rules as a short-circuit cascade.

A text is kept if no rule rejects it, in any order; but the order decides the
price. On a sample of texts each rule is timed alone and its rejections counted.
The rules then run by rejections per second, most first, and each only sees the
texts that the earlier ones left. The order can differ from run to run; the verdict
cannot.

Words are what stands between white space. Defined results: a null or empty text has
no words and is rejected as too short. Repeated rows get equal verdicts. An empty
table gives no rows.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words

SAMPLE_ROWS = 2_000

NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True
SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Texts:
    """Counts for a run of texts, each made when it is first asked for."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.offsets = words.utf8(column)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """Marked bytes of each text."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def _per_owner(self, found: words.Words, marks: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[found.first[1:]] - total[found.first[:-1]]

    @cached_property
    def words(self) -> words.Words:
        return words.split(self.data, self.offsets, words.BLANK)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts()

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return words.hashes(self.data, self.words.starts, self.words.ends)

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self.per_text(~words.BLANK[self.data] & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.per_text(SYMBOL[self.data])

    @cached_property
    def lines(self) -> words.Words:
        """Lines that have a word."""
        lines = words.split(self.data, self.offsets, NEWLINE)
        ink = np.concatenate([[0], np.cumsum(~words.BLANK[self.data])])
        full = ink[lines.ends] > ink[lines.starts]
        return words.Words(lines.starts[full], lines.ends[full], np.concatenate([[0], np.cumsum(full)])[lines.first])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        hashed = words.hashes(self.data, self.lines.starts, self.lines.ends)
        own = words.mix(hashed + self.lines.owner().astype(np.uint64) * np.uint64(words.MULTIPLIER))
        return self._per_owner(self.lines, pd.Series(own).duplicated().to_numpy())

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        hashed, edges = words.windows(self.word_hashes, self.words.first, 3)
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        own = words.mix(hashed + owner.astype(np.uint64) * np.uint64(words.MULTIPLIER))
        again = np.flatnonzero(pd.Series(own).duplicated(keep=False).to_numpy())
        start = again + (self.words.first[:-1] - edges[:-1])[owner[again]]
        covered = np.zeros(len(self.words.starts), bool)
        for k in range(3):
            covered[start + k] = True
        return self._per_owner(self.words, covered)

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self.per_text(LETTER[self.data] & ((self.data & 0xC0) != 0x80))

    @cached_property
    def packed_share(self) -> np.ndarray:
        """Size of each text after compression, as a share of its own."""
        raw, edges = self.data.tobytes(), self.offsets.tolist()
        return np.array([len(zlib.compress(raw[a:b], 1)) / max(b - a, 1) for a, b in zip(edges, edges[1:])])


Rule = Callable[[Texts], np.ndarray]

#: Name and test of each rule; a text is rejected where the test is true.
RULES: dict[str, Rule] = {
    "too_short": lambda t: t.n_words < 50,
    "repeated_words": lambda t: 100 * t.n_repeat_words > 50 * t.n_words,
    "repeated_lines": lambda t: 100 * t.n_dup_lines > 60 * t.lines.counts(),
    "symbols": lambda t: 10 * t.n_symbols > t.n_words,
    "word_length": lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 25 * t.n_words),
    "few_letters": lambda t: 2 * t.n_letters < t.word_chars,
    "compressible": lambda t: (t.packed_share < 0.1) & (np.diff(t.offsets) > 0),
}
BASE_RULES = ("too_short", "repeated_words")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def rule_order(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on a sample of the texts."""

    def measure(batches):
        for batch in words.chunks(batches, "text"):
            seconds, rejected = [], []
            for rule in rules.values():
                start = time.perf_counter()
                rejected.append(int(rule(Texts(batch.column("text"))).sum()))
                seconds.append(time.perf_counter() - start)
            yield pa.record_batch([pa.array(list(rules)), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"])

    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    spent = sample.mapInArrow(measure, "rule string, seconds double, rejected long").groupBy("rule").agg(
        (F.sum("rejected") / F.sum("seconds")).alias("worth")
    )
    worth = {r["rule"]: r["worth"] for r in spent.collect()}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def judge(column: pa.Array, order: list[str], rules: dict[str, Rule] = RULES) -> np.ndarray:
    """The rule that rejects each text, or None. A rule sees what is left."""
    verdict, left = np.full(len(column), None, object), np.arange(len(column))
    for name in order:
        if len(left) == 0:
            break
        rejected = rules[name](Texts(column.take(pa.array(left))))
        verdict[left[rejected]] = name
        left = left[~rejected]
    return verdict


def judged(docs: DataFrame, with_counts: bool = False, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Adds ``rejected_by`` to documents: null for those to keep. The base counts
    can be had with it, for all documents; counts that are made are not made twice."""
    order = rule_order(docs, rules)
    counts = COUNTS if with_counts else ()
    keep = [c for c in docs.columns if c not in (*counts, "rejected_by")]

    def run(batches):
        for batch in words.chunks(batches, "text"):
            column, texts = batch.column("text"), Texts(batch.column("text"))
            made = [pa.array(getattr(texts, c), pa.int64()) for c in counts]
            verdict, cascade = np.full(len(column), None, object), order
            if with_counts:
                for name in reversed(BASE_RULES):
                    verdict[rules[name](texts)] = name
                cascade = [x for x in order if x not in BASE_RULES]
            left = np.flatnonzero(pd.isna(verdict))
            verdict[left] = judge(column.take(pa.array(left)), cascade, rules)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), *made, pa.array(verdict, pa.string())], [*keep, *counts, "rejected_by"]
            )

    schema = docs.select(*keep).schema
    for c in counts:
        schema = schema.add(c, "long")
    return docs.select(*keep).mapInArrow(run, schema.add("rejected_by", "string"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs, with_counts=True).select(
        "doc_id", *COUNTS,
        F.coalesce(F.col("rejected_by").isin(*BASE_RULES), F.lit(False)).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )
