"""Record linkage: candidate pairs, estimated weights, and agreement with reviewers."""

import itertools
import random

from pyspark.sql import functions as F
import pytest

from strata.operators.linkage import estimate_weights, match_probability, neighbour_pairs
from strata.plans import parties


def test_pairs_of_a_crowded_key_stay_few_and_connected(spark):
    rows = spark.range(500).selectExpr("id", "array('all', IF(id < 3, 'few', NULL)) AS keys", "id % 7 AS kind")
    pairs = {tuple(r) for r in neighbour_pairs(rows, "id", F.col("keys"), ["kind"], 3).collect()}
    assert len(pairs) <= 500 * 3 + 3 and {(0, 1), (0, 2), (1, 2)} <= pairs and all(a < b for a, b in pairs)
    joined = {0}
    while True:
        more = joined | {x for p in pairs for x in p if joined & set(p)}
        if more == joined:
            break
        joined = more
    assert len(joined) == 500


def test_weights_are_found_without_labels(spark):
    """Made-up pairs: a fifth match and mostly agree; a missing comparison is no evidence."""
    rng = random.Random(1)
    rows = []
    for i in range(4000):
        same = i % 5 == 0
        rows.append((i, same, *(None if rng.random() < 0.2 else int(rng.random() < (0.95 if same else 0.1)) for _ in range(5))))
    pairs = spark.createDataFrame(rows, "id int, same boolean, a int, b int, c int, d int, e int")
    scored = match_probability(pairs, dict.fromkeys("abcde", 2))
    right = scored.filter((F.col("probability") >= 0.5) == F.col("same")).count()
    assert right > 3800
    none = scored.filter(F.coalesce(*"abcde").isNull()).select("probability").distinct().collect()
    assert all(0.1 < r[0] < 0.35 for r in none)
    prior, weights = estimate_weights([(list(p), 1) for p in itertools.product([0, 1], repeat=2)], [2, 2])
    assert all(abs(x) < 50 for w in weights for x in w)
    assert match_probability(pairs.limit(0), {"a": 2}).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_groups_agree_with_reviewers(spark, data_root, folder):
    found = parties.party_match_quality(spark, f"{data_root}/{folder}").first()
    assert found["precision"] > 0.95 and found["recall"] > 0.95 and found["reviewed"] > 100
