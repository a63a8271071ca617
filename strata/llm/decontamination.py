"""Finding and removing benchmark passages in a training corpus.

Every shard of the corpus gets an FM-index over its words. The passages of the
benchmark, ten words each, are searched in all shards at once, their occurrences
located, and overlapping ones merged into spans of words to remove.

Words are runs of letters, digits and all characters outside ASCII, without regard
to the case of A-Z. An item with fewer than ten words is one passage; one without
words has none.

Defined results: a null or empty text has no words and no hits. Repeated rows get
equal results each. An empty benchmark hits nothing; an empty corpus gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.fm_index import FMIndex
from strata.sources.workspace import cut_lineage

PASSAGE = 10
#: Bytes of text in a shard.
SHARD_BYTES = 4 << 20
#: Bytes of benchmark text that are sent to the executors at a time.
BLOCK_BYTES = 16 << 20
INDEX_COLUMNS = (
    "shard long, doc_ids array<long>, text_keys array<long>, first array<long>, vocabulary binary,"
    " transform binary, marked binary, kept binary, smaller binary"
)
HIT_COLUMNS = "shard long, row int, doc_id long, text_key long, n_words long, starts array<long>, ends array<long>, items array<string>"


def _hashed_words(column: pa.Array) -> tuple[np.ndarray, words.Words]:
    data, offsets = words.utf8(column)
    found = words.split(data, offsets, words.NOT_ALPHANUMERIC)
    return words.hashes(words.LOWER[data], found.starts, found.ends), found


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words.free_memory()
    task = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(words.chunks(batches, "text", SHARD_BYTES)):
        hashed, found = _hashed_words(batch.column("text"))
        symbols, vocabulary = pd.factorize(hashed)
        # A closing symbol of its own sorts after all words and ends the last suffix.
        index = FMIndex.of(np.append(symbols, len(vocabulary)))
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": task + number, "doc_ids": batch.column("doc_id").to_pylist(), "text_keys": batch.column("text_key").to_pylist(),
                    "first": found.first, "vocabulary": vocabulary.tobytes(), **index.to_parts(),
                }
            ],
            schema=pa.schema(
                [("shard", pa.int64())]
                + [(x, pa.list_(pa.int64())) for x in ("doc_ids", "text_keys", "first")]
                + [(x, pa.binary()) for x in ("vocabulary", "transform", "marked", "kept", "smaller")]
            ),
        )


def index_shards(docs: DataFrame) -> DataFrame:
    """An FM-index for each ``SHARD_BYTES`` of (doc_id, text) rows."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(_index, INDEX_COLUMNS)


def passages(items: list[tuple[str, str | None]], size: int = PASSAGE) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[str]]:
    """Distinct passages of (item id, text) pairs: their hashed words, their sizes,
    the numbers of the items that hold each, and the items' ids."""
    hashed, found = _hashed_words(pa.array([text for _, text in items], pa.string()))
    rows: dict[bytes, tuple[np.ndarray, set[int]]] = {}
    for item, (a, b) in enumerate(zip(found.first[:-1].tolist(), found.first[1:].tolist())):
        for start in range(a, max(b - size, a) + 1 if b > a else a):
            phrase = hashed[start : min(start + size, b)]
            rows.setdefault(phrase.tobytes(), (phrase, set()))[1].add(item)
    phrases = np.zeros((len(rows), size), np.uint64)
    sizes = np.array([len(x) for x, _ in rows.values()], np.int64)
    for i, (phrase, _) in enumerate(rows.values()):
        phrases[i, : len(phrase)] = phrase
    return phrases, sizes, [np.array(sorted(x)) for _, x in rows.values()], [str(k) for k, _ in items]


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching ranges joined."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else order
    return starts[new], reach[np.append(new[1:] - 1, len(starts) - 1)] if len(starts) else reach


def _hits(shard: dict, phrases: np.ndarray, sizes: np.ndarray, holders: list[np.ndarray], names: list[str]) -> Iterator[dict]:
    """For each document of a shard, the spans and items that were found in it."""
    index = FMIndex.from_parts(*(shard[x] for x in ("transform", "marked", "kept", "smaller")))
    vocabulary = np.frombuffer(shard["vocabulary"], np.uint64)
    symbols = pd.Index(vocabulary).get_indexer(phrases.ravel()).reshape(phrases.shape)
    low, high = index.ranges(symbols, sizes)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    starts = index.positions(np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()))
    first = np.array(shard["first"])
    owner = np.searchsorted(first, starts, "right") - 1
    inside = starts + sizes[phrase] <= first[owner + 1]  # not across two documents
    order = np.flatnonzero(inside)[np.argsort(owner[inside], kind="stable")]
    starts, phrase, owner = starts[order], phrase[order], owner[order]
    edges = np.searchsorted(owner, np.arange(len(first)))
    for i, (doc_id, key) in enumerate(zip(shard["doc_ids"], shard["text_keys"])):
        a, b = edges[i], edges[i + 1]
        spans, items = ([], []), []
        if a < b:
            spans = _merged(starts[a:b] - first[i], starts[a:b] - first[i] + sizes[phrase[a:b]])
            items = sorted({names[x] for p in np.unique(phrase[a:b]) for x in holders[p]})
        yield {
            "shard": shard["shard"], "row": i, "doc_id": doc_id, "text_key": key, "n_words": int(first[i + 1] - first[i]),
            "starts": [int(x) for x in spans[0]], "ends": [int(x) for x in spans[1]], "items": items,
        }


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items in parts of bounded size."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def _search(shared):
    schema = pa.schema(
        [("shard", pa.int64()), ("row", pa.int32()), ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64())]
        + [("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))]
    )

    def search(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(_hits(shard, *shared.value)), schema=schema)

    return search


def _joined_spans(starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    joined = [_merged(np.asarray(a, np.int64), np.asarray(b, np.int64)) for a, b in zip(starts, ends)]
    return pd.DataFrame(joined, columns=["starts", "ends"])


def search_shards(index: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Searches (item_id, text) rows in indexed shards: for each document its
    number of words, the spans of words that were found, and the items' ids.

    A benchmark of more than one block is searched block by block in an index that
    is written once.
    """
    context, blocks = index.sparkSession.sparkContext, _blocks(benchmark)
    first = passages(next(blocks))
    rest = next(blocks, None)
    if rest is None:
        return index.mapInArrow(_search(context.broadcast(first)), HIT_COLUMNS).drop("shard", "row")
    index = cut_lineage(index)
    found = index.mapInArrow(_search(context.broadcast(first)), HIT_COLUMNS)
    for block in chain([rest], blocks):
        found = found.unionByName(index.mapInArrow(_search(context.broadcast(passages(block))), HIT_COLUMNS))
    gathered = found.groupBy("shard", "row", "doc_id", "text_key", "n_words").agg(
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("starts", "ends", "items"))
    )
    spans = gathered.withColumn("spans", F.pandas_udf(_joined_spans, "starts array<long>, ends array<long>")("starts", "ends"))
    return spans.select("doc_id", "text_key", "n_words", "spans.starts", "spans.ends", F.array_distinct("items").alias("items"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of the benchmark, and of
    which items; ``items_sha256`` digests their sorted ids, joined by commas."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = search_shards(index_shards(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.aggregate(F.zip_with("ends", "starts", lambda a, b: a - b), F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def _without_spans(text: str, starts: list[int], ends: list[int]) -> str:
    """The text without the given spans of words."""
    data, offsets = words.utf8(pa.array([text]))
    found = words.split(data, offsets, words.NOT_ALPHANUMERIC)
    kept, at = [], 0
    for a, b in zip(starts, ends):
        kept.append(data[at : found.starts[a]].tobytes())
        at = found.ends[b - 1]
    return b"".join([*kept, data[at:].tobytes()]).decode()


def _cleaned(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([_without_spans(*row) for row in zip(texts, starts, ends)])


def remove_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents without the benchmark's passages; all rows and columns stay, and
    ``n_chars``, if there is one, follows the text."""
    # Written once: both the clean documents and the others are told by it.
    found = cut_lineage(search_shards(index_shards(docs), benchmark).where(F.size("items") > 0))
    # A document is known by its id and text, so repeated ids do not mix.
    spans = found.select("doc_id", "text_key", "starts", "ends").dropDuplicates(["doc_id", "text_key"])
    same = spans["doc_id"].eqNullSafe(docs["doc_id"].cast("long")) & (spans["text_key"] == F.xxhash64(docs["text"]))
    joined = docs.join(spans, same, "left")
    columns = {c: docs[c] for c in docs.columns}
    clean = joined.where(spans["text_key"].isNull()).select(*columns.values())
    columns["text"] = F.pandas_udf(_cleaned, "string")(docs["text"], spans["starts"], spans["ends"]).alias("text")
    cut = joined.where(spans["text_key"].isNotNull()).select(*columns.values())
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(cut)
