"""The byte network's arithmetic and its accuracy on texts made up for the test."""

import random

import numpy as np
import pyarrow as pa

from strata.llm import quality_network as network, words


def test_chunks_hold_every_window():
    texts = ["", "abc", "x" * 256, "".join(chr(97 + i % 26) for i in range(1000))]
    rows, first = network.chunk_rows(*words.utf8(pa.array(texts)))
    assert np.diff(first).tolist() == [0, 1, 1, 4]
    windows = {bytes(r[i : i + 6].astype(np.uint8)) for r in rows[first[3] :] for i in range(256) if (r[i : i + 6] < 256).all()}
    assert windows == {texts[3][i : i + 6].encode() for i in range(995)}


def test_gradients_equal_small_steps():
    rng = np.random.default_rng(0)
    rows, first = network.chunk_rows(*words.utf8(pa.array(["some text", "other words here", ""])))
    labels, net = np.array([1.0, 0.0, 1.0]), network.Network(1)
    for part in net.parts():
        part += rng.normal(0, 0.1, part.shape).astype(np.float32)
    net.filters[:, network.PADDING] = 0

    def loss():
        p = net.probability(net.strongest(rows), first)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for part, slope in zip(net.parts(), net.gradients(rows, first, labels)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old, part[at] = part[at], part[at] + 1e-2
        high, part[at] = loss(), old - 1e-2
        low, part[at] = loss(), old
        assert abs((high - low) / 2e-2 - slope[at]) < 2e-3


def test_good_texts_are_told_from_bad_ones(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() + ("$$$" if i % 4 == 0 else "") for _ in range(rng.randrange(20, 200))), int(i % 4 > 0)) for i in range(400)]
    rows += [(900, None, None), (901, "", 1), (902, "x " * 200_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int").selectExpr("*", "'x' AS score")
    known = docs.where("doc_id < 300").select("doc_id", "label")
    found = {r["doc_id"]: r["score"] for r in network.score(docs, network.train(docs, known)).collect()}
    assert len(found) == len(rows) and all(0 <= x <= 1 for x in found.values()) and found[900] == found[901]
    assert np.mean([(found[i] >= 0.5) == (i % 4 > 0) for i in range(300, 400)]) > 0.95
    unlearned = network.score(docs, network.train(docs, known.where("false"))).collect()
    assert {r["score"] for r in unlearned} == {0.5}
    assert network.score(docs.where("false"), None).count() == 0
