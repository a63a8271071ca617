"""Language identification by prediction by partial matching.

For each language, byte counts after contexts of 0 to 3 bytes form a context
tree. A byte seen after the longest known context costs its share there; an
unseen byte pays an escape and is looked up after the next shorter context,
without the bytes that the longer one had already ruled out. A text belongs to
the language that encodes it in the fewest bits. The counts are frozen before
any text is scored.

Training reads labelled rows only, about ``SAMPLE_ROWS`` distinct texts of each
language, chosen by their hash; so the model's size does not grow with the
corpus, and copies take no other text's place. Every text is scored whole.

Defined results: a text that is null or has no letter gets language ``und`` and
score 0, and so does every text when there are no labelled rows. Repeated rows
are scored alike. Ties go to the language that sorts first.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words

SAMPLE_ROWS = 2_000
UNKNOWN = "und"
LETTER_LIKE = re.compile(r"[^\W\d_]")
#: Texts that are counted or scored at a time; each byte takes about 60 more while it is.
CHUNK_BYTES = 1 << 18
DEPTH = 3


def held_out(doc_id: Column, fold: int) -> Column:
    """Whether a document is in one of five folds by the CRC-32 of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == fold, F.lit(False))


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter of any script; fractions and the like are none."""
    return text is not None and any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


def _contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each byte, the one, two and three bytes before it; 0 before a text."""
    before = []
    for k in range(1, DEPTH + 1):
        b = np.concatenate([np.zeros(min(k, len(data)), data.dtype), data[:-k]])
        for j in range(k):
            at = offsets[:-1] + j
            b[at[at < len(data)]] = 0
        before.append(b)
    return before


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words.free_memory()
    for batch in words.chunks(batches, "text", CHUNK_BYTES):
        languages = batch.column("lang").to_pylist()
        for language in sorted(set(languages)):
            rows = batch.filter(pa.array([x == language for x in languages]))
            data, offsets = words.utf8(rows.column("text"))
            data = words.LOWER[data]
            b1, b2, b3 = (x.astype(np.int64) for x in _contexts(data, offsets))
            grams, n = np.unique((b3 << 24) | (b2 << 16) | (b1 << 8) | data, return_counts=True)
            yield pa.record_batch([pa.array([language] * len(grams)), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Counts of four-byte sequences per language, from (text, lang) rows.

    Returns the languages and an array of (language number, sequence, count).
    """
    rows = labelled.select("text", "lang").dropna()
    distinct = rows.select("lang", F.xxhash64("text")).distinct()
    sizes = {r["lang"]: r["n"] for r in distinct.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((0, 3), np.int64)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_rows / n))])
    spread = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    counts = (
        rows.where(spread < share[F.col("lang")]).distinct()
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(sizes)
    number = {k: i for i, k in enumerate(languages)}
    which = np.array([number[x] for x in counts["lang"].to_pylist()], np.int64)
    return languages, np.stack([which, counts["gram"].to_numpy(), counts["n"].to_numpy()], 1)


class ContextTrees:
    """Bits of each byte after its context, for all languages side by side."""

    def __init__(self, languages: int, counts: np.ndarray):
        which, gram, n = counts.T
        symbols = np.unique(gram & 255)
        self.symbol = np.zeros(256, np.int32)  # 0: bytes that training has not seen
        self.symbol[symbols] = np.arange(1, len(symbols) + 1)
        size = self.size = len(symbols) + 1
        last = self.symbol[gram & 255]
        past = [self.symbol[(gram >> s) & 255] for s in (8, 16, 24)]
        place = np.zeros(1, np.int64)
        rows = np.full((1, size, languages), 1 / 256, np.float32)
        context = np.zeros(len(gram), np.int64)
        tables, start = [], 0
        for depth in range(DEPTH + 1):
            if depth:
                context = context + past[depth - 1] * size ** (depth - 1)
            known, number = np.unique(context, return_inverse=True)
            lower = rows[place[known % size ** (depth - 1)]] if depth else rows
            seen = np.zeros((len(known), size, languages), np.float32)
            np.add.at(seen, (number, last, which), n)
            rows = self._blend(seen, lower)
            place = np.zeros(size**depth, np.int32)
            place[known] = np.arange(len(known))
            #: Row of the longest known context within each full-length one.
            self.row = np.tile(self.row, size) if depth else place
            self.row[known] = start + np.arange(len(known))
            tables.append(-np.log2(rows).astype(np.float32))
            start += len(known)
        self.bits = np.concatenate(tables).reshape(-1, languages)

    @staticmethod
    def _blend(seen: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """Shares of the symbols after each context; escapes go to ``lower``."""
        total = seen.sum(1, keepdims=True)
        kinds = (seen > 0).sum(1, keepdims=True)
        left = np.maximum(1 - np.where(seen > 0, lower, 0).sum(1, keepdims=True), 1e-9)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
        return np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * lower / np.where(total > 0, left, 1))

    def cost(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each text takes in each language."""
        out = np.zeros((len(offsets) - 1, self.bits.shape[1]))
        if len(data) == 0:
            return out
        code = self.symbol[words.LOWER[data]]
        b1, b2, b3 = _contexts(code, offsets)
        row = self.row[b1 + self.size * (b2 + self.size * b3)]
        bits = self.bits[row * self.size + code]
        full = np.flatnonzero(np.diff(offsets))
        out[full] = np.add.reduceat(bits, offsets[full], axis=0, dtype=np.float64)
        return out


def predict(
    docs: DataFrame, model: tuple[list[str], np.ndarray], added: tuple[str, str] = ("lang_pred", "score")
) -> DataFrame:
    """Adds the language and its share of the evidence (0 to 1) to documents that have
    a column ``text``, under the given names; columns called so are replaced."""
    languages, counts = model
    trees = ContextTrees(len(languages), counts) if languages else None
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    keep = [c for c in docs.columns if c not in added]

    def score(batches):
        words.free_memory()
        trees = shared.value
        for batch in words.chunks(batches, "text", CHUNK_BYTES):
            column = batch.column("text")
            lettered = np.array([has_letter(x) for x in column.to_pylist()])
            best, share = np.zeros(len(column), np.int64), np.zeros(len(column))
            if trees:
                bits = trees.cost(*words.utf8(column))
                best = bits.argmin(1)
                share = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            known = lettered & bool(languages)
            names = np.array([*languages, UNKNOWN], object)[np.where(known, best, len(languages))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(names, pa.string()), pa.array(np.where(known, share, 0.0))],
                [*keep, *added],
            )

    schema = docs.select(*keep).schema.add(added[0], "string").add(added[1], "double")
    return docs.select(*keep).mapInArrow(score, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"), 0)))
    scored = predict(docs.select("doc_id", held_out(F.col("doc_id"), 0).alias("held_out"), "text"), model)
    return scored.select("doc_id", "held_out", "lang_pred", "score")


def keep_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Documents whose language is recognised; the others go. Columns stay."""
    language, share = "_language", "_share"
    while language in docs.columns or share in docs.columns:
        language, share = f"_{language}", f"_{share}"
    scored = predict(docs, train(docs), (language, share))
    return scored.where((F.col(language) != UNKNOWN) & (F.col(share) >= least_score)).select(*docs.columns)
