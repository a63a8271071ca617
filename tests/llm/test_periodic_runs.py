"""Periodic runs against a search of every start and period, on words made up for the test."""

import random

import numpy as np

from strata.llm import periodic_runs, words


def all_runs(w):
    """(start, length, period) by comparing every word with those after it."""
    found = []
    for period in range(1, len(w) // 4 + 1):
        i = 0
        while i + period < len(w):
            j = i
            while j + period < len(w) and w[j] == w[j + period]:
                j += 1
            if j - i + period >= max(6, 4 * period):
                found.append((i, j - i + period, period))
            i = j + 1
    inside = lambda r, s: s[0] <= r[0] and r[0] + r[1] <= s[0] + s[1] and s[2] < r[2] and r[2] % s[2] == 0
    return sorted(r for r in found if not any(inside(r, s) for s in found))


def test_runs_equal_a_full_search():
    rng = random.Random(1)
    for _ in range(400):
        texts = []
        for _ in range(3):
            w = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(60))]
            start, period = rng.randrange(60), rng.randrange(1, 8)
            texts.append([w[min(i, start + (i - start) % period)] if i >= start else w[i] for i in range(len(w))])
        first = np.cumsum([0, *map(len, texts)])
        found = periodic_runs.runs_of_texts(words.mix(np.array(sum(texts, []), np.uint64) + np.uint64(9)), first)
        assert [tuple(r) for r in found.tolist()] == [(s + f, n, p) for w, f in zip(texts, first) for s, n, p in all_runs(w)]


def test_places_stay_ordered_in_blocks(monkeypatch):
    monkeypatch.setattr(periodic_runs, "BLOCK", 2)
    order = random.Random(2).sample(range(100), 100)
    places = periodic_runs.Places(order[0])
    for k, place in enumerate(order[1:], 1):
        before, after = max([x for x in order[:k] if x < place], default=-1), min([x for x in order[:k] if x > place], default=-1)
        assert places.around(place) == (before, after)
        places.add(place)
    assert [x for block in places.blocks for x in block] == list(range(100))


def test_repeats_are_collapsed(spark):
    rows = [
        (1, "so a b\na b  a b a b end"), (1, "so a b\na b  a b a b end"), (2, None), (3, ""), (4, " \n "), (5, "x " * 5),
        (6, "x " * 50_000), (None, "ü ü ü ü ü ü"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'kept' AS block", "1 AS runs")
    found = periodic_runs.collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "block", "n_words", "runs", "collapsed"]
    rows = {r["doc_id"]: (r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()}
    assert rows == {
        1: (10, [(1, 8, 2)], "so a b end"), 2: (0, [], ""), 3: (0, [], ""), 4: (0, [], ""), 5: (5, [], "x x x x x"),
        6: (50_000, [(0, 50_000, 1)], "x"), None: (6, [(0, 6, 1)], "ü"),
    }
    assert periodic_runs.collapse_runs(docs.where("false")).count() == 0
