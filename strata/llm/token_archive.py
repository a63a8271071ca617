"""Token archives: each shard of a corpus as one wavelet matrix of token ids.

Documents are dealt out by ranges of their ids and sorted, so the shards in order
hold the whole corpus in ascending order. A shard's file lets a reader take any
token, count an id or find its places without unpacking the rest.

Defined results: a null or empty text is its end id alone. Repeated rows are
written one by one, ordered by text. Null ids come first. An empty table gives an
archive without shards. Other columns of the documents are not used.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tokens import encoder, shared_tokenizer
from strata.llm.wavelet import WaveletMatrix
from strata.sources.workspace import scratch_dir

END_ID = 2
#: Bytes of text in a shard.
SHARD_BYTES = 2 << 20
SHARD_COLUMNS = "task int, before long, doc_ids array<long>, first array<long>, tokens binary"


def write_archive(docs: DataFrame, path: str, end_id: int = END_ID, tokenizer: str | None = None) -> None:
    """Writes (doc_id, text) rows as shards under ``path``.

    A row of the archive is a shard: its document ids, where each begins, and the
    wavelet matrix of all its tokens. ``before`` counts the tokens that the same
    task wrote into earlier shards.
    """
    shared = shared_tokenizer(docs.sparkSession, tokenizer)

    def encode(batches):
        words_to_ids, task, before = encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in words.chunks(batches, "text", SHARD_BYTES):
            ids, first = words_to_ids.encode(*words.utf8(batch.column("text")), end_id)
            yield pa.RecordBatch.from_pydict(
                {
                    "task": pa.array([task], pa.int32()), "before": pa.array([before]),
                    "doc_ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id")),
                    "first": pa.array([first]), "tokens": pa.array([WaveletMatrix.of(ids).to_bytes()]),
                }
            )
            before += len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SHARD_COLUMNS).write.parquet(path)


def _read_shards(batches):
    for batch in batches:
        for shard in batch.to_pylist():
            ids = np.ascontiguousarray(WaveletMatrix.from_bytes(shard["tokens"]).values(), "<u4")
            raw, first = memoryview(ids).cast("B"), shard["first"]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shard["doc_ids"], pa.int64()), pa.array(np.array(first[:-1]) + shard["start"]),
                    pa.array(np.diff(first)), pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first, first[1:])], pa.int64()),
                ],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of an archive with ``start``, the tokens in all earlier ones."""
    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    ends = shards.groupBy("task").agg(F.max(F.col("before") + F.element_at("first", -1)).alias("n"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    # One row for each task that wrote, whatever the size of the corpus.
    return shards.join(F.broadcast(offsets), "task").withColumn("start", F.col("base") + F.col("before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place, number of tokens and checksum of each document, from its shard."""
    shards = read_shards(spark, path).select("doc_ids", "first", "tokens", "start")
    return shards.mapInArrow(_read_shards, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _search(spark: SparkSession, path: str, find: Callable[[WaveletMatrix, dict], dict], schema: str) -> DataFrame:
    """What ``find`` gets from the wavelet matrix of each shard, as columns."""

    def run(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                yield pa.RecordBatch.from_pydict(find(WaveletMatrix.from_bytes(shard["tokens"]), shard))

    return read_shards(spark, path).select("doc_ids", "first", "tokens", "start").mapInArrow(run, schema)


def tokens_at(spark: SparkSession, path: str, places: Sequence[int]) -> DataFrame:
    """The (place, token_id) at these places of the archive; none beyond its ends."""
    wanted = np.unique(np.array(places, np.int64))

    def find(matrix, shard):
        low, high = np.searchsorted(wanted, [shard["start"], shard["start"] + matrix.size])
        return {"place": wanted[low:high], "token_id": matrix.access(wanted[low:high] - shard["start"])[0]}

    return _search(spark, path, find, "place long, token_id long")


def count_tokens(spark: SparkSession, path: str, token_ids: Sequence[int]) -> DataFrame:
    """How often the archive holds each of these ids: (token_id, n)."""
    wanted = np.unique(np.array(token_ids, np.int64))

    def find(matrix, shard):
        return {"token_id": wanted, "n": matrix.rank(wanted, np.full(len(wanted), matrix.size))}

    return _search(spark, path, find, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Every occurrence of an id: its document, its place in the archive, and its
    ``offset`` in the document."""

    def find(matrix, shard):
        at, first = matrix.occurrences(token_id), np.array(shard["first"])
        row = np.searchsorted(first, at, "right") - 1
        return {"doc_id": pa.array(shard["doc_ids"], pa.int64()).take(pa.array(row)), "place": at + shard["start"], "offset": at - first[row]}

    return _search(spark, path, find, "doc_id long, place long, offset long")


def archived_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all documents as tokens and reads the archive back."""
    path = scratch_dir(spark, "token-archive")
    write_archive(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return read_documents(spark, path)
