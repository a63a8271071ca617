"""Packing documents into training sequences of a fixed length.

Documents become token ids, each closed by an end id. Those longer than a
sequence are cut into full pieces and a rest. Pieces are then packed by the linear
grouping scheme, which needs only the number of pieces of each length, so the
plan is as small for a large corpus as for a small one:

1. Lengths above an eighth of a sequence are sorted into groups of equal
   cardinality and rounded up to the longest of their group.
2. With so few sizes, the best mix of configurations (multisets of sizes that
   fill a sequence) is found by column generation.
3. Actual lengths take the places of the rounded ones; the last place of a
   configuration takes the longest piece that fits.
4. What is left, and the small pieces, go where they fit best, longest first.

Spark numbers the pieces of each length, and each takes the place that the plan
holds for its number.

Defined results: a null or empty text is a document of one id, the end id.
Repeated rows are packed as separate documents. An empty table gives no rows.
Other columns of the documents are not used.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm import words
from strata.llm.tokens import encoder, shared_tokenizer
from strata.sources.workspace import cut_lineage

SEQUENCE = 2048
END_ID = 0
GROUPS = 48
#: Share of each configuration that is filled; the rest is left to fit freely.
PLANNED = 0.9
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long, task int, place long"


def best_configuration(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each size so that the worth is largest and all fit."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    low = int(sizes.min())
    for room in range(low, capacity + 1):
        fits = np.where(sizes <= room, best[np.maximum(room - sizes, 0)] + worth, -1.0)
        k = int(fits.argmax())
        best[room], taken[room] = (fits[k], k) if fits[k] > best[room - 1] + 1e-12 else (best[room - 1], -1)
    counts, room = np.zeros(len(sizes), np.int64), capacity
    while room >= low:
        if taken[room] < 0:
            room -= 1
        else:
            counts[taken[room]] += 1
            room -= sizes[taken[room]]
    return counts


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations and how many whole sequences use each, from the linear
    relaxation that covers the demand with the fewest sequences."""
    basis = np.diag(capacity // sizes).astype(float)
    amount = demand / np.diag(basis)
    for _ in range(40 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        column = best_configuration(sizes, worth, capacity)
        if column @ worth <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        basis[:, out] = column
    return [(basis[:, i].astype(int), int(amount[i] * PLANNED)) for i in range(len(sizes)) if amount[i] >= 1]


class Plan:
    """Places for pieces, as runs of alike sequences.

    A slot (length, from, to, sequence, offset) says that the pieces of this
    length numbered ``from`` up to ``to`` go, one each, into the sequences from
    ``sequence`` on, at ``offset``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.slots, self.sequences = capacity, [], 0
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (first sequence, count)
        self.used: dict[int, int] = defaultdict(int)

    def put(self, length: int, sequence: int, count: int, room: int) -> int:
        """Adds a piece to each of ``count`` sequences; returns the room left."""
        number = self.used[length]
        self.slots.append((length, number, number + count, sequence, self.capacity - room))
        self.used[length] += count
        return room - length

    def new(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def fit(self, length: int, count: int) -> None:
        """Puts pieces where the least room is left over; else opens sequences."""
        room = length
        while count and room <= self.capacity:
            if not self.open[room]:
                room += 1
                continue
            sequence, there = self.open[room].pop()
            taken = min(there, count)
            if taken < there:
                self.open[room].append((sequence + taken, there - taken))
            self.open[self.put(length, sequence, taken, room)].append((sequence, taken))
            count -= taken
            room = length
        each = self.capacity // length
        for full, copies in ((count // each, each), (1, count % each)):
            if full and copies:
                sequence, room = self.new(full), self.capacity
                for _ in range(copies):
                    room = self.put(length, sequence, full, room)
                self.open[room].append((sequence, full))


def plan_packing(count_of: dict[int, int], capacity: int = SEQUENCE, groups: int = GROUPS) -> Plan:
    """Places for all pieces, from the number of pieces of each length."""
    plan, left = Plan(capacity), dict(count_of)
    large = np.array(sorted((x for x in left if capacity // 8 < x < capacity), reverse=True), np.int64)
    if len(large):
        counts = np.array([left[x] for x in large])
        group = np.minimum((np.cumsum(counts) - 1) * groups // counts.sum(), groups - 1)
        _, first, group = np.unique(group, return_index=True, return_inverse=True)
        sizes, demand = large[first], np.bincount(group, counts)
        members = [[int(x) for x in large[group == g]] for g in range(len(sizes))]
        for chosen, copies in configurations(sizes, demand, capacity):
            places = [g for g, n in enumerate(chosen) for _ in range(n)]
            while copies:
                actual: list[int] = []
                for g in places[:-1]:
                    members[g] = [x for x in members[g] if left[x]]
                    actual += [x for x in members[g] if left[x] > actual.count(x)][:1]
                room = capacity - sum(actual)
                actual += [x for x in range(room, 0, -1) if left.get(x, 0) > actual.count(x)][:1]
                if not actual:
                    break
                run = min(copies, *(left[x] // actual.count(x) for x in actual))
                sequence, room = plan.new(run), capacity
                for length in actual:
                    room = plan.put(length, sequence, run, room)
                    left[length] -= run
                plan.open[room].append((sequence, run))
                copies -= run
    for length in sorted(left, reverse=True):
        plan.fit(length, left[length])
    return plan


def cut_into_pieces(docs: DataFrame, capacity: int, end_id: int, tokenizer: str | None) -> DataFrame:
    """Token ids of the documents in pieces of at most ``capacity``. ``place``
    numbers the pieces of a length within the task that made them."""
    shared = shared_tokenizer(docs.sparkSession, tokenizer)

    def cut(batches):
        words_to_ids, task = encoder(shared.value), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in words.chunks(batches, "text"):
            ids, first = words_to_ids.encode(*words.utf8(batch.column("text")), end_id)
            size = np.diff(first)
            pieces = -(-size // capacity)
            owner = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(size[owner] - start, capacity)
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            place = np.empty(len(length), np.int64)
            place[order] = np.arange(len(order)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=capacity + 1)
            edges = np.concatenate([[0], np.cumsum(length)])
            raw = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32())), pa.array(crc, pa.int64()),
                    pa.array(np.full(len(owner), task), pa.int32()), pa.array(place),
                ],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "place"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_COLUMNS)


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE, end_id: int = END_ID, tokenizer: str | None = None
) -> DataFrame:
    """Packs (doc_id, text) rows: one row per piece with its ids, their CRC-32, and
    its ``sequence_id`` and ``offset``. Sequences are filled without gaps."""
    spark = docs.sparkSession
    pieces = cut_lineage(cut_into_pieces(docs, capacity, end_id, tokenizer))
    by_task = pieces.groupBy("task", "length").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    plan = plan_packing({r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    slots = spark.createDataFrame(
        pa.table(dict(zip(("length", "low", "high", "first", "offset"), np.array(plan.slots, np.int64).reshape(-1, 5).T)))
    )
    number = F.col("before") + F.col("place")
    return (
        pieces.join(before, ["task", "length"])
        .join(F.broadcast(slots), "length")  # as many rows at any corpus size
        .where((number >= F.col("low")) & (number < F.col("high")))
        .select(
            "doc_id", "piece", "start", "length", "ids", "ids_crc32",
            (F.col("first") + number - F.col("low")).alias("sequence_id"), "offset",
        )
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, without the ids."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("ids")
