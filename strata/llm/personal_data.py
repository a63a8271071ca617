"""Finding personal data: fixed formats first, then what stands in the same places.

1. Emails, IP addresses, payment cards and phone numbers are found by their formats.
2. Each find is a seed. The two words before it, on its line, are a lexical pattern;
   numbers, also in groups, and spelled-out addresses (``name at host dot com``)
   that follow such words elsewhere are candidates.
3. Patterns and instances form a graph. A pattern is worth the share of its distinct
   instances that are known to be of one kind, an instance as much as its best
   pattern; a few rounds spread the seeds' worth over the graph.
4. Candidates behind patterns of high confidence are personal data of that kind.

Positions count code points. Defined results: a null or empty text has no finds.
Repeated rows get equal results and count once as instances. An empty table gives no
rows.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import words
from strata.sources.workspace import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: Confidence of a pattern; with one instance added to the total, three seeds and
#: nothing else reach it.
CONFIDENT = 0.75
ROUNDS = 3

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DOT = r"(?:\.| dot | ?[\[({]dot[\])}] ?)"
#: What follows the name in an address that is spelled out.
SPELLED = re.compile(rf"(?: at | ?[\[({{]at[\])}}] ?| ?@ ?)[a-z0-9-]++(?:{DOT}[a-z0-9-]++)+", re.IGNORECASE)
SPELLED_DOT = re.compile(rf"{DOT}$", re.IGNORECASE)
TOP_LEVEL = re.compile(r"[A-Za-z]{2,}$")
#: Tokens that can go on with a number after a space.
GROUP = re.compile(r"[0-9().x-]+")
#: Digits of a candidate; more only within one token.
LEAST_DIGITS, MOST_DIGITS = 3, 19
WORD = re.compile(r"\S+")
EDGES = ".,;:!?()[]{}<>\"'"
#: Characters before a find in which its pattern must stand.
REACH = 60

Span = tuple[str, int, int]


def emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            found.append(("email", start, end))
        at = text.find("@", max(end, at + 1))
    return found


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def known_formats(text: str) -> list[Span]:
    """Finds of all fixed formats, by start and then by kind."""
    found = emails(text)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def pattern_before(text: str, start: int) -> str:
    """The last two words on the line before a place, in lower case."""
    line = text[max(0, start - REACH) : start].rpartition("\n")[2]
    return " ".join(WORD.findall(line.lower())[-2:])


def spelled_addresses(text: str) -> list[tuple[int, int]]:
    """Emails with words or spaces in place of their signs."""
    found, end = [], 0
    for m in SPELLED.finditer(text):
        start = at = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
            dot = SPELLED_DOT.search(text, max(end, start - 7), start) if text[start - 1] not in LOCAL else None
            if dot and dot.start() > end and text[dot.start() - 1] in LOCAL:
                start = dot.start()
        if start < at and TOP_LEVEL.search(text, max(at, m.end() - REACH), m.end()):
            end = m.end()
            found.append((start, end))
    return found


def numbers(text: str) -> list[tuple[int, int]]:
    """Tokens with digits; groups of one number, with a space or a spaced hyphen between
    them, are joined."""
    found, end = [], 0  # start, end and digits
    for m in DIGIT.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = WORD.match(text, m.start()).end()
        digits = len(DIGIT.findall(text, start, end))
        if found:
            first, last, before = found[-1]
            goes_on = text[last:start] in (" ", " - ") and (text[last - 1].isdigit() or text[last - 1] == ")")
            if goes_on and before + digits <= MOST_DIGITS and GROUP.fullmatch(text[start:end].rstrip(EDGES)):
                found[-1] = (first, end, before + digits)
                continue
        found.append((start, end, digits))
    return [(a, b) for a, b, digits in found if digits >= LEAST_DIGITS]


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Numbers and spelled-out addresses that are not part of a find."""

    def apart(spans, taken):
        found, taken = [], iter([*taken, (len(text) + 1, len(text) + 1)])
        low, high = next(taken)
        for a, b in spans:
            while high <= a:
                low, high = next(taken)
            if b <= low:
                found.append((a, b))
        return found

    finds = [(a, b) for _, a, b in known]
    addresses = apart(spelled_addresses(text), finds)
    taken, parts, at = sorted([*finds, *addresses]), [], 0
    for a, b in taken:  # so that no number goes on into a find
        parts += [text[at:a], "_" * (b - max(a, at))]
        at = max(at, b)
    inside = []
    for a, b in numbers("".join([*parts, text[at:]])):
        token = text[a:b]
        start = a + len(token) - len(token.lstrip(EDGES))
        end = start + len(token.strip(EDGES))
        if text[a:start].endswith("(") and ")" in text[start:end]:
            start -= 1
        inside.append((start, end))
    return sorted([*addresses, *apart(inside, taken)])


SPAN = "array<struct<kind: string, start: long, end: long>>"
PLACE = "array<struct<pattern: string, instance: string, kind: string, start: long, end: long>>"


def _scan(batches):
    words.free_memory()
    task, row = TaskContext.get().partitionId() << 40, 0
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    place = pa.struct([("pattern", pa.string()), ("instance", pa.string()), *span])
    for batch in words.chunks(batches, "text"):
        spans, places = [], []
        for text in batch.column("text").to_pylist():
            known = known_formats(text or "")
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in known])
            others = [(None, a, b) for a, b in candidates(text, known)] if text else []
            places.append(
                [{"pattern": p, "instance": text[a:b], "kind": k, "start": a, "end": b} for k, a, b in [*known, *others] if (p := pattern_before(text, a))]
            )
        rows = pa.array(range(task + row, task + row + len(spans)), pa.int64())
        row += len(spans)
        yield pa.RecordBatch.from_arrays(
            [rows, batch.column("doc_id"), batch.column("text_key"), pa.array(spans, pa.list_(span)), pa.array(places, pa.list_(place))],
            ["row", "doc_id", "text_key", "known", "places"],
        )


def confident_patterns(places: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns whose instances are nearly all of one kind: (pattern, kind)."""
    edges = cut_lineage(places.groupBy("pattern", "instance").agg(F.max("kind").alias("seed")))
    seeds = edges.where("seed IS NOT NULL").groupBy("instance").agg(F.max("seed").alias("kind")).withColumn("worth", F.lit(1.0))
    instances = seeds
    for _ in range(rounds):
        sums = edges.join(instances, "instance", "left").groupBy("pattern").agg(
            F.count("*").alias("n"), *(F.sum(F.when(F.col("kind") == k, F.col("worth")).otherwise(0.0)).alias(k) for k in KINDS)
        )
        best = F.greatest(*(F.struct(F.col(k).alias("worth"), F.lit(k).alias("kind")) for k in KINDS))
        patterns = cut_lineage(
            sums.select("pattern", "n", best.alias("best"))
            .select("pattern", F.col("best.kind").alias("kind"), (F.col("best.worth") / (F.col("n") + 1)).alias("worth"))
            .where("worth > 0")
        )
        learned = edges.where("seed IS NULL").join(patterns, "pattern").groupBy("instance").agg(F.max(F.struct("worth", "kind")).alias("best"))
        instances = seeds.unionByName(
            learned.join(seeds, "instance", "left_anti").select("instance", F.col("best.kind").alias("kind"), F.col("best.worth").alias("worth"))
        )
    return patterns.where(F.col("worth") >= CONFIDENT).select("pattern", "kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each (doc_id, text) row the spans of known formats and those that patterns
    add; ``text_key`` is the hash of the text."""
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    scanned = cut_lineage(keyed.mapInArrow(_scan, f"row long, doc_id {kind}, text_key long, known {SPAN}, places {PLACE}"))
    places = scanned.select("row", F.inline("places"))
    added = (
        places.where("kind IS NULL").drop("kind").join(confident_patterns(places), "pattern")
        .groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    )
    return scanned.join(added, "row", "left").select(
        "doc_id", "text_key", "known", F.coalesce("added", F.array().cast(SPAN)).alias("added")
    )


def joined_spans(spans) -> F.Column:
    """Spans as text, ``kind:start:end``, by start and kind."""
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finds in every document: how many of each known format, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined_spans(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.concat("known", "added")).alias("spans"),
    )


def _masked(texts, spans):
    out = []
    for text, found in zip(texts, spans):
        parts, at = [], 0
        for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if span["start"] >= at:
                parts += [text[at : span["start"]], f"[{span['kind'].upper()}]"]
            at = max(at, span["end"])
        out.append("".join([*parts, text[at:]]))
    return out


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with the kind in brackets in place of personal data; all rows and
    columns stay, and ``n_chars``, if there is one, follows the text."""

    names = docs.columns
    place = names.index("text")

    def mask(batches):
        for batch in batches:
            columns = batch.column("document").flatten()
            columns[place] = pa.array(_masked(columns[place].to_pylist(), batch.column("spans").to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    spans = F.concat("known", "added")
    found = find_personal_data(docs).where(F.size(spans) > 0).select("doc_id", "text_key", spans.alias("spans"))
    found = found.dropDuplicates(["doc_id", "text_key"])
    same = found["doc_id"].eqNullSafe(docs["doc_id"]) & (found["text_key"] == F.xxhash64(docs["text"]))
    joined = docs.join(found, same, "left")
    columns = [docs[c] for c in names]
    clean = joined.where(found["text_key"].isNull()).select(*columns)
    hit = joined.where(found["text_key"].isNotNull()).select(F.struct(*columns).alias("document"), found["spans"])
    masked = hit.mapInArrow(mask, docs.schema)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(masked)
