"""Aligned tokens against a plain comparison of byte ranges, on texts made up for the test."""

import random
from collections import Counter

import pytest

from strata.llm import token_alignment


@pytest.fixture(scope="module")
def pair():
    return token_alignment.TokenizerPair(*token_alignment.tokenizer_files())


def ranges(ids, table):
    ends = [0]
    for i in ids:
        ends.append(ends[-1] + len(table[i]))
    return list(zip(ends, ends[1:]))


def plain(pair, text):
    """(A's ids, B's ids, groups, links) of a text."""
    if not text:
        return [], [], "", []
    a, b = pair.patient.encode(" " + text, add_special_tokens=False).ids, pair.model.encode(text)
    if any(b"".join(t[i] for i in ids) != (" " + text).encode() for t, ids in ((pair.bytes_a, a), (pair.bytes_b, b))):
        return [], [], "", []
    ra, rb = ranges(a, pair.bytes_a), ranges(b, pair.bytes_b)
    links = [(x, y) for x, (s, e) in zip(a, ra) for y, (t, f) in zip(b, rb) if s < f and t < e]
    groups, start = [], 0
    for cut in sorted({e for _, e in ra} & {e for _, e in rb}):
        groups.append("|".join(",".join(str(i) for i, (_, e) in zip(ids, r) if start < e <= cut) for ids, r in ((a, ra), (b, rb))))
        start = cut
    return a, b, ";".join(groups), links


def test_links_equal_overlapping_ranges(spark, pair, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 200)
    rng = random.Random(4)
    letters = "aabcdeeinorst  \n.,!'é漢🙂<|endoftext|>09"
    texts = ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "two  spaces", "<|endoftext|></s>", "same", "same", "long words " * 400]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' AS block", "'y' AS n_best")
    aligned = token_alignment.align(docs.repartition(3))
    found = {r["doc_id"]: r for r in token_alignment.count_links(aligned).collect()}
    expected = {i: plain(pair, t) for i, t in enumerate(texts)}
    count, best = Counter(x for _, _, _, links in expected.values() for x in set(links)), Counter()
    for (a, _), n in count.items():
        best[a] = max(best[a], n)
    assert len(found) == len(texts) and sum(bool(a) for a, *_ in expected.values()) > 20
    for i, (a, b, groups, links) in expected.items():
        row = found[i]
        assert (row["n_a"], row["n_b"], row["groups"], row["n_links"]) == (len(a), len(b), groups, len(links))
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["count_sum"] == sum(count[x] for x in links)
        assert row["n_best"] == sum(count[x] == best[x[0]] for x in links)
    assert token_alignment.count_links(token_alignment.align(docs.where("false"))).count() == 0


def test_quick_and_patient_tokenizers_agree(pair):
    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choices("abc XYZ  \n\t'sd.;<|endoftext|>01½éß漢🙂́\x00\x1c\u0085", k=rng.randrange(30)))
        assert pair.quick.encode_ordinary(text) == pair.patient.encode(text, add_special_tokens=False).ids


def test_very_long_white_space_is_encoded(pair):
    first, second = pair.encode([" " * 1_100_000, "\n" * 500_000])
    assert len(first[1]) and len(second[1]) == 500_001
