"""Near-duplicate documents by one-permutation hashing.

1. A text is the set of its shingles of four or five words, hashed. Texts with equal sets form
   one class, so exact copies cost nothing further.
2. Each class gets a signature in one pass: the smallest hash in each of 128 bins.
   Empty bins copy a bin that a fixed random order of bins finds first for them
   (optimal densification), which keeps agreement an unbiased estimate of similarity.
3. Four bins make a band; classes with an equal band share a bucket. In every bucket
   all members are compared with its first one only, as a star, on full sets.
4. Linked classes are joined to components. Buckets that still hold several
   components may hide a link between two members that are both unlike the first.
   There, and only there, each member outside the bucket's largest component is
   compared with all of other components, in blocks of bounded size. The first one
   is left out, as all have been compared with it.
5. Every document gets the component of its class. Classes that hold a large part of
   all documents are few, and their components are sent to where the documents are.

Two texts at the least similarity miss each other in all 32 bands with a probability
of about one in twenty million.

Defined results: a null or empty text, and one without words, has an empty set and is
linked with nothing. Fewer words than a shingle are one shingle. Rows with the same id
count as one document. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.operators.graph import connected_components
from strata.sources.workspace import cut_lineage

SHINGLE = 4
#: Words of a shingle where documents are dropped: wider ones link fewer texts that
#: differ in single words.
DROPPING_SHINGLE = 5
LEAST_PERCENT = 80
BINS, BAND = 128, 4
#: Shingles are compared by 52 bits of their hash; the rest holds the text's number.
HASH_BITS = 52
#: Texts that can be numbered at a time; one number more marks their end.
TEXTS = (1 << (64 - HASH_BITS)) - 1
#: A class is large if it holds more than this part of all documents.
LARGE_CLASS = 1 / 1000
#: Members of a bucket that are compared with as many others at a time.
BLOCK = 512
#: Shingles that are counted at a time.
COLUMNS = 4096


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text in ascending order, and where each text's
    begin (one entry more than there are texts)."""
    data, offsets = words.utf8(column)
    found = words.split(data, offsets, words.BLANK)
    hashed = words.hashes(words.LOWER[data], found.starts, found.ends)
    shingles, edges = words.windows(hashed, found.first, width)
    owner = np.repeat(np.arange(len(column)), np.diff(edges))
    counts = found.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    few = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        live = counts[short] > k
        few[live] = few[live] * np.uint64(words.MULTIPLIER) + hashed[found.first[short[live]] + k]
    values, owner = np.concatenate([shingles, words.mix(few)]), np.concatenate([owner, short]).astype(np.uint64)
    keys = np.unique((owner << np.uint64(HASH_BITS)) | (values >> np.uint64(64 - HASH_BITS)))
    starts = np.searchsorted(keys, np.arange(len(column) + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
    return keys & np.uint64((1 << HASH_BITS) - 1), starts


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Densified signatures of non-empty sets, one row each."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    place = owner * BINS + (shingles >> np.uint64(HASH_BITS - 7)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else place
    out, full = np.zeros((len(starts) - 1) * BINS, np.uint64), np.zeros((len(starts) - 1) * BINS, bool)
    out[place[first]], full[place[first]] = shingles[first], True
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        bins = (empty % BINS).astype(np.uint64)
        other = words.mix(bins * np.uint64(1_000_003) + np.uint64(attempt)) % np.uint64(BINS)
        source = empty - empty % BINS + other.astype(np.int64)
        found = full[source]
        out[empty[found]] = out[source[found]]
        empty, attempt = empty[~found], attempt + 1
    return out.reshape(-1, BINS)


def _describe(batches, width=SHINGLE):
    words.free_memory()
    for batch in words.chunks(batches, "text", rows=TEXTS):
        shingles, starts = shingle_sets(batch.column("text"), width)
        size = np.diff(starts)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(shingles))])
        keys = words.mix((total[starts[1:]] - total[starts[:-1]]) ^ size.astype(np.uint64)).view(np.int64)
        filled = size > 0
        made = signatures(shingles, np.append(starts[:-1][filled], starts[-1]))
        bands = np.zeros((len(made), BINS // BAND), np.uint64)
        for k in range(BAND):
            bands = bands * np.uint64(words.MULTIPLIER) + made[:, k::BAND]
        bands = words.mix(bands + np.arange(BINS // BAND, dtype=np.uint64)).view(np.int64)
        edges = np.concatenate([[0], np.cumsum(filled)]) * (BINS // BAND)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array(size), pa.array(keys),
                pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(bands.ravel())),
            ],
            ["doc_id", "n_shingles", "set_key", "bands"],
        )


def _full_sets(batches, width=SHINGLE):
    words.free_memory()
    for batch in words.chunks(batches, "text", rows=TEXTS):
        shingles, starts = shingle_sets(batch.column("text"), width)
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(shingles.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["node", "shingles"])


def sets_of(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Shingles of the documents that the (node) rows name."""
    chosen = docs.join(nodes.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
    return chosen.mapInArrow(lambda batches: _full_sets(batches, width), "node long, shingles array<long>").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Those (src, dst) pairs whose full sets are similar enough."""
    ends = pairs.select(F.col("src").alias("node")).unionByName(pairs.select(F.col("dst").alias("node")))
    sets = cut_lineage(sets_of(docs, ends, width))
    common = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("a")), "src")
        .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("b")), "dst")
        .where(100 * common >= LEAST_PERCENT * (F.size("a") + F.size("b") - common))
        .select("src", "dst")
    )


def _similar(table: pa.Table) -> pa.Table:
    """Similar pairs of different components, between the rows that ask and the
    others of a block; one for each asking row and component."""
    asks = table["asks"].to_numpy()
    node, component = table["node"].to_numpy(), table["component"].to_numpy()
    sets = table["shingles"].combine_chunks()
    size = np.diff(sets.offsets.to_numpy())
    owner = np.repeat(np.arange(len(size)), size)
    _, shingle = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    shared = (np.bincount(shingle[asks[owner]], minlength=shingle.max() + 1) > 0) & (np.bincount(shingle[~asks[owner]], minlength=shingle.max() + 1) > 0)
    number = np.where(shared, np.cumsum(shared) - 1, -1)[shingle]
    common = np.zeros((int(asks.sum()), int((~asks).sum())), np.float32)
    row = np.where(asks, np.cumsum(asks), np.cumsum(~asks)) - 1
    for low in range(0, int(shared.sum()), COLUMNS):
        inside = (number >= low) & (number < low + COLUMNS)
        sides = []
        for side, rows in ((asks, common.shape[0]), (~asks, common.shape[1])):
            at = inside & side[owner]
            held = np.zeros((rows, COLUMNS), np.float32)
            held[row[owner[at]], number[at] - low] = 1
            sides.append(held)
        common += sides[0] @ sides[1].T
    union = size[asks][:, None] + size[~asks][None, :] - common
    linked = (100 * common >= LEAST_PERCENT * union) & (component[asks][:, None] != component[~asks][None, :])
    a, b = np.nonzero(linked)
    _, first = np.unique(np.stack([a, component[~asks][b]]), axis=1, return_index=True)
    return pa.table({"src": node[asks][a[first]], "dst": node[~asks][b[first]]})


def hidden_links(members: DataFrame, components: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Links between components that share a bucket but not its first member."""
    known = members.where("node != src").join(components, "node", "left").select("bucket", "node", F.coalesce("component", "node").alias("component"))
    sizes = known.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("key"))
    mixed = (
        sizes.groupBy("bucket")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"), F.count("*").alias("kinds"), F.sum("key").alias("key"))
        .where("kinds > 1")
        .dropDuplicates(["n", "key"])  # buckets with the same members
    )
    rows = known.join(mixed, "bucket").withColumn("minor", F.col("component") != F.col("largest.component"))
    askers, others = F.ceil((F.col("n") - F.col("largest.n")) / BLOCK), F.ceil(F.col("n") / BLOCK)
    own = lambda blocks: F.pmod(F.xxhash64("node"), blocks)
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    asking = rows.where("minor").select("bucket", "node", "component", F.lit(True).alias("asks"), own(askers).alias("i"), every(others).alias("j"))
    asked = rows.select("bucket", "node", "component", F.lit(False).alias("asks"), every(askers).alias("i"), own(others).alias("j"))
    blocks = asking.unionByName(asked)
    return (
        blocks.join(sets_of(docs, rows, width), "node")
        .groupBy("bucket", "i", "j")
        .applyInArrow(_similar, "src long, dst long")
        .distinct()
    )


def _of_documents(described: DataFrame, classes: DataFrame) -> DataFrame:
    """The (doc_id, n_shingles, component_id) of all described documents, by the
    (set_key, component, copies) of their classes."""
    filled, empty = described.where("n_shingles > 0"), described.where("n_shingles = 0")
    large = F.col("copies") > described.count() * LARGE_CLASS
    few = F.broadcast(classes.where(large).drop("copies"))  # at most 1 / LARGE_CLASS rows
    common = filled.join(few, "set_key")
    others = filled.join(few, "set_key", "left_anti").join(classes.where(~large).drop("copies"), "set_key", "left")
    named = common.unionByName(others).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return named.unionByName(empty.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def near_duplicates(docs: DataFrame, width: int = SHINGLE) -> DataFrame:
    """For each (doc_id, text) row its number of shingles of ``width`` words and the
    smallest id that near-duplicate links lead to, its own if there are none."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = cut_lineage(docs.mapInArrow(lambda batches: _describe(batches, width), "doc_id long, n_shingles long, set_key long, bands array<long>"))
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"), F.count("*").alias("copies")
    )
    banded = classes.select("node", "size", F.explode("bands").alias("bucket"))
    stars = banded.groupBy("bucket").agg(F.min(F.struct("node", "size")).alias("first"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(banded.join(stars, "bucket").select("bucket", "node", "size", F.col("first.node").alias("src"), F.col("first.size").alias("src_size")))
    # Sets whose sizes differ too much cannot be similar.
    alike = 100 * F.least("size", "src_size") >= LEAST_PERCENT * F.greatest("size", "src_size")
    spokes = members.where("node != src").where(alike).select("src", F.col("node").alias("dst")).distinct()
    links = cut_lineage(confirmed(spokes, docs, width))
    components = connected_components(links)
    more = cut_lineage(hidden_links(members, components, docs, width))
    joined = components.select(F.col("node").alias("src"), F.col("component").alias("dst")).unionByName(more)
    components = connected_components(joined)
    named = classes.select("set_key", "node", "copies").join(components, "node", "left")
    return _of_documents(described.drop("bands"), named.select("set_key", F.coalesce("component", "node").alias("component"), "copies"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document; the smallest id stays."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies of a document with a smaller id. Of rows with
    the same id one stays; rows without an id, which links cannot name, all stay."""
    kept = near_duplicates(docs, DROPPING_SHINGLE).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    unique = docs.dropDuplicates(["doc_id"]).join(kept, "doc_id", "left_semi").select(*docs.columns)
    return unique.unionByName(docs.where("doc_id IS NULL"))
