"""Text quality by a convolutional network over bytes, in numpy.

A text is cut into chunks of ``CHUNK`` bytes that overlap by a filter's width, so
every window of ``WIDTH`` bytes lies whole in one of them, from the text's first byte to
its last. Each filter answers every window; of a chunk only its strongest answer
stays. The mean of these over all chunks, weighted and put through a sigmoid, is the
probability that the text is good. As filters see bytes, a filter is a table of 256
weights for each of its places, and an answer is a sum of ``WIDTH`` table rows.

Filters and weights are learned together by gradient descent, on at most about
``SAMPLE_ROWS`` labelled texts, ``SAMPLE_CHUNKS`` chunks spread over each. So what the
driver trains on does not grow with the corpus. Every text is scored whole.

Defined results: a null or empty text has no chunks; it gets the score of a text in
which no filter answers. Without labelled texts every score is 0.5. Repeated rows get
equal scores; an empty table gives no rows. A column ``score`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm import words
from strata.llm.language import held_out

WIDTH = 6
FILTERS = 24
CHUNK = 256
SAMPLE_ROWS = 6_000
SAMPLE_CHUNKS = 4
#: Stands after a text's end; its weights are always 0.
PADDING = 256

STEPS = 800
BATCH = 64
RATE = 0.01


def chunk_rows(data: np.ndarray, offsets: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as rows of bytes, each as long as a chunk and its
    overlap, and for each text the first of its rows (one entry more than there are
    texts). With ``most``, only so many of each text, evenly spread."""
    size = np.diff(offsets)
    whole = -(-size // CHUNK)
    count = np.minimum(whole, most) if most else whole
    first = np.concatenate([[0], np.cumsum(count)])
    owner = np.repeat(np.arange(len(size)), count)
    number = (np.arange(first[-1]) - first[owner]) * whole[owner] // np.maximum(count[owner], 1)
    at = (offsets[owner] + number * CHUNK)[:, None] + np.arange(CHUNK + WIDTH - 1)
    rows = np.full(at.shape, PADDING, np.int16)
    inside = at < offsets[owner + 1][:, None]
    rows[inside] = data[at[inside]]
    return rows, first


class Network:
    """Filters (place, byte, filter), their offsets, and the weights of their answers."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (WIDTH, PADDING + 1, FILTERS)).astype(np.float32)
        self.filters[:, PADDING] = 0
        self.shift = np.zeros(FILTERS, np.float32)
        self.weights = draw.normal(0, 0.3, FILTERS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def parts(self) -> list[np.ndarray]:
        return [self.filters, self.shift, self.weights, self.bias]

    def _answers(self, rows: np.ndarray) -> np.ndarray:
        """(row, place, filter), before the shift."""
        total = self.filters[0][rows[:, :CHUNK]]
        for k in range(1, WIDTH):
            total += self.filters[k][rows[:, k : k + CHUNK]]
        return total

    def strongest(self, rows: np.ndarray, step: int = 64) -> np.ndarray:
        """The strongest answer of each filter in each row; a few rows at a time."""
        out = np.empty((len(rows), FILTERS), np.float32)
        for i in range(0, len(rows), step):
            out[i : i + step] = self._answers(rows[i : i + step]).max(1)
        return np.maximum(out + self.shift, 0)

    def probability(self, answers: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Of each text, from the answers in its rows."""
        return 1 / (1 + np.exp(-np.clip(_means(answers, first) @ self.weights + self.bias, -30, 30)))

    def gradients(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss, for each of :meth:`parts`."""
        every = self._answers(rows)
        place = every.argmax(1)
        answers = np.maximum(np.take_along_axis(every, place[:, None], 1)[:, 0] + self.shift, 0)
        off = (self.probability(answers, first) - labels) / len(labels)
        size = np.diff(first)
        owner = np.repeat(np.arange(len(size)), size)
        back = np.where(answers > 0, (off / np.maximum(size, 1))[owner][:, None] * self.weights, 0)
        filters = np.zeros_like(self.filters)
        row, each = np.arange(len(rows))[:, None], np.arange(FILTERS)
        for k in range(WIDTH):
            np.add.at(filters[k], (rows[row, place + k], each), back)
        filters[:, PADDING] = 0
        return [filters, back.sum(0), _means(answers, first).T @ off, off.sum(keepdims=True)]


def _means(answers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mean of each text's rows; zeros for a text without any."""
    total = np.concatenate([np.zeros((1, answers.shape[1])), np.cumsum(answers, 0, np.float64)])
    return (total[first[1:]] - total[first[:-1]]) / np.maximum(np.diff(first), 1)[:, None]


def fit(rows: np.ndarray, first: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """A network trained on texts given as chunks, with Adam's step sizes."""
    network, draw = Network(seed), np.random.default_rng(seed)
    slope = [np.zeros_like(p) for p in network.parts()]
    spread = [np.zeros_like(p) for p in network.parts()]
    order = np.concatenate([draw.permutation(len(labels)) for _ in range(-(-STEPS * BATCH // len(labels)))])
    for step in range(1, STEPS + 1):
        batch = order[(step - 1) * BATCH : step * BATCH]
        size = np.diff(first)[batch]
        edges = np.concatenate([[0], np.cumsum(size)])
        taken = np.repeat(first[batch] - edges[:-1], size) + np.arange(edges[-1])
        rate = RATE * (1 - step / STEPS) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for part, m, v, g in zip(network.parts(), slope, spread, network.gradients(rows[taken], edges, labels[batch])):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            part -= (rate * m / (np.sqrt(v) + 1e-8)).astype(np.float32)
    return network


def _sampled_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.chunks(batches, "text"):
        rows, first = chunk_rows(*words.utf8(batch.column("text")), SAMPLE_CHUNKS)
        made = [rows[a:b].tobytes() for a, b in zip(first, first[1:])]
        yield pa.record_batch([batch.column("label"), pa.array(made, pa.binary())], ["label", "chunks"])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """A network that tells texts of label 1 from those of label 0.

    ``docs`` has (doc_id, text), ``labels`` (doc_id, label). Labels are drawn by a
    hash of the id before texts are read, so the drawn ones have a known size.
    """
    labels = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna().dropDuplicates(["doc_id"])
    share = min(1.0, sample_rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("label", "text")
    sample = texts.mapInArrow(_sampled_chunks, "label double, chunks binary").distinct().toArrow()
    if sample.num_rows == 0:
        return None
    sample = sample.sort_by([("chunks", "ascending"), ("label", "ascending")])  # in the same order on every run
    parts = [np.frombuffer(x, np.int16).reshape(-1, CHUNK + WIDTH - 1) for x in sample["chunks"].to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(x) for x in parts])])
    return fit(np.concatenate(parts), first, sample["label"].to_numpy())


def score(docs: DataFrame, network: Network | None) -> DataFrame:
    """Adds ``score``, the probability (0 to 1) that a ``text`` is good."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    keep = [c for c in docs.columns if c != "score"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words.free_memory()
        network = shared.value
        for batch in words.chunks(batches, "text"):
            found = np.full(batch.num_rows, 0.5)
            if network:
                rows, first = chunk_rows(*words.utf8(batch.column("text")))
                found = network.probability(network.strongest(rows), first)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(found)], [*keep, "score"])

    return docs.select(*keep).mapInArrow(run, StructType(list(docs.select(*keep).schema)).add("score", "double"))


def document_quality_scores(spark: SparkSession, tables_dir: str, least_score: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 0))
    network = train(docs, labels.select("doc_id", F.col("quality").alias("label")))
    scored = score(docs.withColumn("held_out", held_out(F.col("doc_id"), 0)), network)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= least_score).cast("int").alias("predicted"))
