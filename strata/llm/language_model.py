"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is that of its class after the two words before it, times the
word's share of its class. The class comes from a maximum-entropy model: the last
word, the word before it (a skip) and both together are hashed to rows of weights.

* Words are counted over the whole training part. A word's class is the frequent word
  that most often came last before it, which tells languages and topics apart. Words
  seen once share a class with unseen ones.
* The weights are trained by distributed updates: each goes over its own share of the
  training texts and sums observed and expected classes for every row in Spark. Their
  difference is the gradient, which moves each weight by a step scaled to how often it
  is used. Together the shares are all training texts.
* Texts are scored in batches: only rows that a batch uses are gathered.

The most frequent words, at most ``VOCABULARY`` of them, go to all executors; counts of
the others are joined.

Words are what stands between white space, without regard to the case of A-Z; each text
ends with one more token. Defined results: a null or empty text is that token alone.
Repeated rows get equal scores. Without training texts every token is unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from strata.llm import words
from strata.llm.language import held_out
from strata.sources.workspace import cut_lineage

VOCABULARY = 1 << 20
ANCHORS = 31
#: The anchors are the most frequent words of all texts. A chunk of texts only names
#: words that make up at least this part of its own.
ANCHOR_SHARE = 1 / 2_000
ROWS = 1 << 14
UPDATES = 3
RATE = 2.0
SMOOTHING = 2.0
#: Tokens that are scored at a time.
BATCH = 1 << 15
END = np.uint64(0x5BD1E995A5A5A5A5)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words of all texts, each text closed by the end token, and where each
    begins (one entry more than there are texts)."""
    data, offsets = words.utf8(column)
    found = words.split(data, offsets, words.BLANK)
    hashed = words.hashes(words.LOWER[data], found.starts, found.ends)
    return np.insert(hashed, found.first[1:], END), found.first + np.arange(len(found.first))


def _frequent(docs: DataFrame) -> np.ndarray:
    """The most frequent words of all texts."""

    def count(batches):
        for batch in words.chunks(batches, "text"):
            code, word = pd.factorize(tokens(batch.column("text"))[0])
            n = np.bincount(code)
            often = n >= ANCHOR_SHARE * len(code)
            yield pa.record_batch([pa.array(word[often].view(np.int64)), pa.array(n[often])], ["word", "n"])

    counts = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "word").limit(ANCHORS)
    return np.sort(np.array([r["word"] for r in top.collect()], np.int64).view(np.uint64))


def _last_anchor(hashed: np.ndarray, first: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """For each token the number of the anchor that came last before it in its text;
    the number of anchors where there is none."""
    if len(anchors) == 0:
        return np.zeros(len(hashed), np.int64)
    number = np.searchsorted(anchors, hashed).clip(max=len(anchors) - 1)
    at = np.where(anchors[number] == hashed, np.arange(len(hashed)), -1)
    before = np.concatenate([[-1], np.maximum.accumulate(at)[:-1]])
    begin = np.repeat(first[:-1], np.diff(first))
    return np.where(before >= begin, number[before], len(anchors))


def count_words(docs: DataFrame, anchors: np.ndarray) -> DataFrame:
    """All words of the texts with their counts and the anchor they follow most."""

    def count(batches):
        table = pd.DataFrame({"word": np.zeros(0, np.uint64), "anchor": np.zeros(0, np.int64), "n": np.zeros(0, np.int64)})
        parts, size = [table], 0
        for batch in words.chunks(batches, "text"):
            hashed, first = tokens(batch.column("text"))
            code, word = pd.factorize(hashed)
            anchor = np.empty(len(word), np.int64)
            anchor[code] = _last_anchor(hashed, first, anchors)
            parts.append(pd.DataFrame({"word": word, "anchor": anchor, "n": np.bincount(code)}))
            size += len(word)
            if size > 2 * VOCABULARY:
                yield _summed(parts)
                parts, size = [table], 0
        yield _summed(parts)

    each = docs.select("text").mapInArrow(count, "word long, anchor int, n long")
    return each.groupBy("word").agg(F.sum("n").alias("n"), F.max_by("anchor", F.struct("n", "anchor")).alias("anchor"))


def _summed(parts: list[pd.DataFrame]) -> pa.RecordBatch:
    """One row per word; its anchor is that of the part with most copies."""
    table = pd.concat(parts).sort_values(["word", "n"], kind="stable")
    word, n = table["word"].to_numpy(), table["n"].to_numpy()
    last = np.flatnonzero(np.append(word[1:] != word[:-1], True)) if len(word) else np.zeros(0, np.int64)
    total = np.diff(np.concatenate([[0], np.cumsum(n)[last]]))
    return pa.record_batch(
        [pa.array(word[last].view(np.int64)), pa.array(table["anchor"].to_numpy()[last], pa.int32()), pa.array(total)], ["word", "anchor", "n"]
    )


class Model:
    """The frequent words with their classes, and the weights of the classes."""

    def __init__(self, word: np.ndarray, n: np.ndarray, anchor: np.ndarray, tokens_seen: int, words_seen: int):
        order = np.argsort(word)
        self.word, self.n, self.group = word[order], n[order], anchor[order]
        self.tokens_seen, self.words_seen = tokens_seen, words_seen
        self.rare = ANCHORS + 1  # the class of rare and unseen words
        self.rare_tokens, self.rare_words = tokens_seen - int(n.sum()), words_seen - len(word)
        mass = np.bincount(self.group, self.n, self.rare + 1)
        self.inside = np.log10(self.n / mass[self.group])
        mass[self.rare] = self.rare_tokens
        self.bias = np.log((mass + 0.5) / (mass + 0.5).sum()).astype(np.float32)
        self.weights = np.zeros((self.rare + 1, ROWS), np.float32)  # by class, so that a class's weights stay in cache

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """Places of the tokens in the vocabulary; -1 for rare ones."""
        code, word = pd.factorize(hashed)
        if len(self.word) == 0:
            return np.full(len(hashed), -1)
        at = np.searchsorted(self.word, word).clip(max=len(self.word) - 1)
        return np.where(self.word[at] == word, at, -1)[code]

    def classes(self, place: np.ndarray) -> np.ndarray:
        return np.where(place < 0, self.rare, self.group[place]) if len(self.word) else np.full(len(place), self.rare)

    def probabilities(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of each class (a row each), for tokens with these rows of weights."""
        score = np.take(self.weights, rows[0], axis=1)
        for row in rows[1:]:
            score += np.take(self.weights, row, axis=1)
        score += self.bias[:, None]
        score -= score.max(0)
        np.exp(score, out=score)
        score /= score.sum(0)
        return score


def features(hashed: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Rows of weights for each token: the last word, the one before, and both."""
    last = np.concatenate([[END], hashed[:-1]])
    last[first[:-1]] = END
    skip = np.concatenate([[END], last[:-1]])
    skip[first[:-1]] = END
    pair = words.mix(last * np.uint64(words.MULTIPLIER) + skip)
    size = np.uint64(ROWS)
    return [(x % size).astype(np.int64) for x in (last, words.mix(skip + np.uint64(1)), pair)]


def _added(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of what all tasks found for a class."""
    total = 0
    for batch in batches:
        for x in batch.column("sums"):
            total = total + np.frombuffer(x.as_buffer(), np.float32).astype(np.float64)
    yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["group", "sums"])


def updated(model: Model, docs: DataFrame) -> Model:
    """The model after one pass over (text) rows."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compare(batches):
        model = shared.value
        observed, expected = np.zeros(model.weights.size), np.zeros(model.weights.shape)
        for batch in words.chunks(batches, "text"):
            hashed, first = tokens(batch.column("text"))
            group, rows = model.classes(model.find(hashed)), features(hashed, first)
            for row in rows:
                observed += np.bincount(group * ROWS + row, minlength=observed.size)
            for low in range(0, len(hashed), BATCH):
                part = [row[low : low + BATCH] for row in rows]
                for group_sums, chances in zip(expected, model.probabilities(part)):
                    for row in part:
                        group_sums += np.bincount(row, chances, ROWS)
        both = np.stack([observed.reshape(expected.shape), expected], 1).astype(np.float32)
        yield pa.record_batch([pa.array(np.arange(len(both)), pa.int32()), pa.array([x.tobytes() for x in both], pa.binary())], ["group", "sums"])

    sums = docs.select("text").mapInArrow(compare, "group int, sums binary").groupBy("group").applyInArrow(_added, "group int, sums binary")
    for row in sums.collect():  # as many rows at any corpus size
        observed, expected = np.frombuffer(row["sums"], np.float32).reshape(2, ROWS)
        prior = SMOOTHING * ANCHORS * np.exp(model.bias[row["group"]])
        # Three rows share each token's step.
        model.weights[row["group"]] += RATE / 3 * (observed - expected) / ((observed + expected) / 2 + prior)
    return model


def train(docs: DataFrame, updates: int = UPDATES) -> tuple[Model, DataFrame]:
    """A model of the (text) rows and the counts of all their words."""
    anchors = _frequent(docs)
    counts = cut_lineage(count_words(docs, anchors))
    seen = counts.agg(F.sum("n"), F.count("*")).first()
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator()
    least, size = 2, 0
    for row in by_count:
        size += row["words"]
        if size > VOCABULARY:
            least = max(least, row["n"] + 1)
            break
    top = counts.where(F.col("n") >= least).toArrow()
    model = Model(*(top[c].to_numpy().view(k) for c, k in (("word", np.uint64), ("n", np.int64), ("anchor", np.int32))), seen[0] or 0, seen[1])
    share = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(updates))
    for k in range(updates):
        model = updated(model, docs.where(share.eqNullSafe(k)))
    return model, counts.where(F.col("n") < least)


def score(docs: DataFrame, model: Model, rare_counts: DataFrame) -> DataFrame:
    """Adds to documents the number of tokens and known ones, and the log10
    probability of the text by word counts alone and by the model. The text itself is
    left out, and columns that have these names already are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    docs = docs.select(F.struct(*keep).alias("document"), "text")
    made = ["n_tokens", "n_frequent", "n_rare", "frequent_base", "frequent_score", "rare_words", "row"]

    def run(batches):
        model, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in words.chunks(batches, "text"):
            hashed, first = tokens(batch.column("text"))
            place, rows = model.find(hashed), features(hashed, first)
            group, chance = model.classes(place), np.empty(len(hashed))
            for low in range(0, len(hashed), BATCH):
                part = slice(low, low + BATCH)
                chosen = model.probabilities([r[part] for r in rows])
                chance[part] = chosen[group[part], np.arange(chosen.shape[1])]
            frequent = place >= 0
            base, inside = np.zeros(len(hashed)), np.zeros(len(hashed))
            base[frequent], inside[frequent] = np.log10(model.n[place[frequent]] + 0.5), model.inside[place[frequent]]
            known = np.add.reduceat(frequent, first[:-1], dtype=np.int64)
            size = np.diff(first)
            edges = np.concatenate([[0], np.cumsum(size - known)])
            values = [
                pa.array(size), pa.array(known), pa.array(size - known), pa.array(np.add.reduceat(base, first[:-1])),
                pa.array(np.add.reduceat(np.log10(np.maximum(chance, 1e-30)) + inside, first[:-1])),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashed[~frequent].view(np.int64))),
                pa.array(np.arange(row, row + len(size))),
            ]
            row += len(size)
            yield pa.RecordBatch.from_arrays([batch.column("document"), *values], ["document", *made])

    schema = docs.select("document").schema
    for name, kind in zip(made, ("long", "long", "long", "double", "double", ArrayType(LongType()), "long")):
        schema = schema.add(name, kind)
    scored = cut_lineage(docs.mapInArrow(run, schema))
    rare = scored.select("row", F.explode("rare_words").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    met = rare.join(rare_counts.select("word", "n"), "word").groupBy("row").agg(
        F.sum("times").alias("n_met"), F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("met_sum")
    )
    joined = scored.join(met, "row", "left").na.fill(0, ["n_met", "met_sum"])
    rare_sum = F.col("met_sum") + (F.col("n_rare") - F.col("n_met")) * float(np.log10(0.5))
    all_size = float(np.log10(model.tokens_seen + 0.5 * (model.words_seen + 1)))
    rare_size = float(np.log10(model.rare_tokens + 0.5 * (model.rare_words + 1)))
    return joined.select(
        "document.*", "n_tokens", (F.col("n_frequent") + F.col("n_met")).alias("n_known"),
        (F.col("frequent_base") + rare_sum - F.col("n_tokens") * all_size).alias("base_score"),
        (F.col("frequent_score") + rare_sum - F.col("n_rare") * rare_size).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them."""
    apart = held_out(F.col("doc_id"), 1)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", apart.alias("held_out"), "text")
    model, rare_counts = train(docs.where("NOT held_out").select("text"))
    scored = score(docs, model, rare_counts)
    return scored.withColumn("train_tokens", F.lit(model.tokens_seen).cast("long")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
