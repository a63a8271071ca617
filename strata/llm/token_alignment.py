"""Which tokens of two tokenizers cover the same bytes of a text.

Tokenizer A is a byte-level BPE file, tokenizer B a SentencePiece model. Both see the
text with one space before it. Where a token of A and one of B end at the same byte,
the text is cut; the tokens between two cuts form a group. Tokens whose bytes overlap
are linked.

All texts of a batch are merged in lockstep. One NumPy vector holds a pair of
pointers, into A's and B's tokens, for every lane; a lane is a text, or a stretch of
``LANE_BYTES`` of a long one. Each step links the pairs under the pointers, notes the
cuts, and moves the pointer whose token ends first, or both at a cut. Lanes that reach
their end leave the vector.

``count_links`` adds how common each link is: in how many texts of all an id pair is
linked. Pairs are first counted within blocks of about ``BLOCK_BYTES`` of text, so
that only distinct pairs of blocks are shuffled; each block then gets the counts of
its own pairs back. No table of all pairs is ever held in one place.

Defined results: a text that is null or empty, or that either tokenizer changes (by
collapsing spaces or replacing characters), has no tokens: its counts are 0, its
lists and ``groups`` empty. Strings of special tokens are ordinary text. Repeated rows
count as often as they occur. Columns named like the added ones are replaced.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm import words
from strata.sources.workspace import cut_lineage

#: Bits of an id pair's number that hold the id of B; those of A take the next 16.
BITS_B = 15
LANE_BYTES = 1 << 10
BLOCK_BYTES = 8 << 20
#: Longer texts are left to the slower library, which takes white space of any length.
QUICK_CHARS = 400_000

#: The split pattern that byte-level BPE files of this kind are made for.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ALIGNED = {
    "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string",
    "links": "array<int>", "link_times": "array<int>", "block": "long",
}


def tokenizer_files(byte_level: str | None = None, pieces: str | None = None) -> tuple[str, bytes]:
    """Contents of the two tokenizer files; by default those in the folder which
    TOKENIZER_DIR names."""
    with open(byte_level or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        first = f.read()
    with open(pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return first, f.read()


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable
    Latin-1 for itself, and the other bytes, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


class TokenizerPair:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.patient = Tokenizer.from_str(byte_level)
        self.patient.encode_special_tokens = True
        content, code = json.loads(byte_level), byte_characters()
        special = {t["content"] for t in content.get("added_tokens", [])}
        ranks = {bytes(code[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.quick = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [self._piece(i) for i in range(self.model.get_piece_size())]
        if len(self.bytes_a) > 1 << 16 or len(self.bytes_b) > 1 << BITS_B:
            raise ValueError("vocabularies are too large for id pairs of 31 bits")
        self.sizes = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        #: Ids as text, followed by what may stand after them: one table for both sides.
        self.texts = [f"{i}{end}" for table, ends in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for end in ends for i in range(len(table))]

    def _piece(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by A and by B; none where a tokenizer changes the text."""
        first, second = [], self.model.encode([x or "" for x in texts], num_threads=1)
        for k, text in enumerate(texts):
            whole = " " + text if text else ""
            ids = self.quick.encode_ordinary(whole) if len(whole) < QUICK_CHARS else self.patient.encode(whole, add_special_tokens=False).ids
            raw = whole.encode()
            same = b"".join([self.bytes_b[i] for i in second[k]]) == raw and b"".join([self.bytes_a[i] for i in ids]) == raw
            first.append(ids if same else [])
            if not same:
                second[k] = []
        return first, second


def merge(ends_a: np.ndarray, ends_b: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Links and cuts of texts that lie one after the other.

    ``ends_a`` and ``ends_b`` say at which byte each token ends, ``edges`` where the
    texts begin and the last one ends. Returns the linked tokens of A and of B, and
    the last tokens of A and of B in each group.
    """
    lanes = -(-np.diff(edges) // LANE_BYTES)
    number = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    start = np.repeat(edges[:-1], lanes) + number * LANE_BYTES
    limit = np.minimum(start + LANE_BYTES, np.repeat(edges[1:], lanes))
    a, b = np.searchsorted(ends_a, start, "right"), np.searchsorted(ends_b, start, "right")
    ends_a, ends_b = np.append(ends_a, edges[-1] + 1), np.append(ends_b, edges[-1] + 1)
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        live = np.minimum(end_a, end_b) <= limit
        if not live.all():
            a, b, limit, end_a, end_b = a[live], b[live], limit[live], end_a[live], end_b[live]
        links.append((a, b))
        both = end_a == end_b
        cuts.append((a[both], b[both]))
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
    return tuple(np.concatenate(x) for pairs in (links, cuts) for x in zip(*pairs))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All numbers, and where each list begins (one entry more than there are lists)."""
    edges = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lists), np.int64, len(lists)))])
    return np.fromiter(chain.from_iterable(lists), np.int64, edges[-1]), edges


def _group_texts(pair: TokenizerPair, ids: list[np.ndarray], edges: list[np.ndarray], last: list[np.ndarray]) -> list[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    closes = [np.zeros(len(x), np.int64) for x in ids]
    for side, at in zip(closes, last):
        side[at] = 1
    upto = [np.append(0, np.sort(at) + 1) for at in last]  # tokens of the first groups
    group = [np.cumsum(side) - side for side in closes]
    place = [np.arange(len(ids[0])) + upto[1][group[0]], np.arange(len(ids[1])) + upto[0][group[1] + 1]]
    sizes = [len(x) for x in pair.sizes]
    code = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    code[place[0]] = ids[0] + closes[0] * sizes[0]
    code[place[1]] = ids[1] + closes[1] * sizes[1] + 2 * sizes[0]
    parts, both, texts = code.tolist(), (edges[0] + edges[1]).tolist(), pair.texts
    return ["".join([texts[k] for k in parts[i:j]])[:-1] for i, j in zip(both, both[1:])]


def _aligned(pair: TokenizerPair, column: pa.Array) -> dict[str, pa.Array]:
    """The added columns of a run of texts, without ``block``."""
    lists = pair.encode(column.to_pylist())
    (ids_a, edges_a), (ids_b, edges_b) = map(_flat, lists)
    ends_a, ends_b = np.cumsum(pair.sizes[0][ids_a]), np.cumsum(pair.sizes[1][ids_b])
    edges = np.append(0, ends_a)[edges_a]
    a, b, last_a, last_b = merge(ends_a, ends_b, edges)
    owner = np.searchsorted(edges_a, a, "right") - 1
    keys, times = np.unique((owner << 32) | (ids_a[a] << BITS_B) | ids_b[b], return_counts=True)
    first = pa.array(np.searchsorted(keys >> 32, np.arange(len(column) + 1)), pa.int32())
    n = len(column)
    return {
        "n_a": pa.array(np.diff(edges_a)), "n_b": pa.array(np.diff(edges_b)),
        "n_groups": pa.array(np.bincount(np.searchsorted(edges_a, last_a, "right") - 1, minlength=n)),
        "n_links": pa.array(np.bincount(owner, minlength=n)),
        "groups": pa.array(_group_texts(pair, [ids_a, ids_b], [edges_a, edges_b], [last_a, last_b]), pa.string()),
        "links": pa.ListArray.from_arrays(first, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
        "link_times": pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32))),
    }


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Adds how the tokens of each ``text`` align: numbers of tokens, groups and links,
    the groups' ids as text, and the distinct linked id pairs with how often each is
    linked. A pair is one number: A's id, shifted left by ``BITS_B``, and B's id.
    """
    keep = [c for c in docs.columns if c not in ALIGNED]
    files = docs.sparkSession.sparkContext.broadcast(tokenizer_files(byte_level, pieces))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = words.kept(f"{hash(files.value)} aligned", lambda: TokenizerPair(*files.value))
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in words.chunks(batches, "text"):
            added = _aligned(pair, batch.column("text"))
            added["block"] = pa.array(np.full(batch.num_rows, block))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *(added[c] for c in ALIGNED)], [*keep, *ALIGNED])
            size += pc.sum(pc.binary_length(batch.column("text"))).as_py() or 0
            if size >= BLOCK_BYTES:
                block, size = block + 1, 0

    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in ALIGNED.items()))
    return docs.select(*keep).mapInArrow(run, StructType([*docs.select(*keep).schema, *added]))


def count_links(aligned: DataFrame) -> DataFrame:
    """Replaces the links of aligned texts by ``count_sum``, the number of texts that
    hold each link's id pair, summed over links, and ``n_best``, the links whose pair is
    A's most common one (ties included)."""
    aligned = cut_lineage(aligned)
    of_block = cut_lineage(
        aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("texts"))
    )
    totals = of_block.groupBy("link").agg(F.sum("texts").alias("texts"))
    same_a = Window.partitionBy(F.shiftright("link", BITS_B))  # at most as many rows as B has tokens
    totals = totals.withColumn("best", F.col("texts") == F.max("texts").over(same_a))
    counted = of_block.select("block", "link").join(totals, "link")
    keep = [c for c in aligned.columns if c not in ("links", "link_times", "block", "n_best", "count_sum")]

    def look_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        known, total, best = (counts[c].to_numpy() for c in ("link", "texts", "best"))
        links, times = (pc.list_flatten(texts[c]).to_numpy() for c in ("links", "link_times"))
        at = np.searchsorted(known, links)
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(texts["links"]).to_numpy())]).astype(np.int64)
        sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * best[at], times * total[at])]
        made = [pa.array((x[edges[1:]] - x[edges[:-1]]).astype(np.int64)) for x in sums]
        return pa.Table.from_arrays([*(texts[c] for c in keep), *made], [*keep, "n_best", "count_sum"])

    schema = StructType([*aligned.select(*keep).schema, *StructType.fromDDL("n_best long, count_sum long")])
    return aligned.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(look_up, schema)


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of every document align; ``groups_sha256`` digests the groups."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = align(docs).withColumn("groups_sha256", digest).drop("text", "groups")
    return count_links(aligned).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
