"""Probabilistic record linkage: which records describe the same thing, without labels.

Records that share any key are candidates. Of a pair, each field is compared to a level
of agreement. How often matching and other pairs show each level is estimated by
expectation maximisation, from nothing but how often each combination of levels occurs;
that count is bounded by the levels, not by the pairs. The levels of a pair then add up
to the probability that it matches.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import with_positions
from strata.sources.workspace import cut_lineage

ROUNDS = 200


def neighbour_pairs(records: DataFrame, id_col: str, keys: Column, sort_by: list[str], reach: int) -> DataFrame:
    """Distinct pairs (a, b), a < b, of records that share one of their ``keys`` (an array).

    All records of a key are sorted by ``sort_by``, and each is paired with the next
    ``reach``: those most alike. So pairs grow with the records, however many share a
    key, and a long row of equal records is still linked from end to end. Positions are
    global, and no key's records meet in one task.
    """
    keyed = records.select(F.explode(F.array_distinct(F.array_compact(keys))).alias("key"), *sort_by, F.col(id_col).alias("id"))
    placed = cut_lineage(with_positions(keyed, [F.col("key"), *map(F.col, sort_by), F.col("id")]).select("key", "id", "position"))
    after = placed.select("key", F.col("id").alias("other"), F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("step"), "position")
    after = after.select("key", "other", (F.col("position") - F.col("step")).alias("position"))
    met = placed.join(after, ["position", "key"]).filter(F.col("id") != F.col("other"))
    return met.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def estimate_weights(patterns: list[tuple[list[int | None], int]], levels: list[int]) -> tuple[float, list[np.ndarray]]:
    """(log odds of a match among all pairs, log2 weight of each level of each field).

    ``patterns`` holds each combination of levels with its number of pairs; ``levels`` how
    many levels a field has, from 0 for none to the highest for full agreement. A missing
    comparison (None) says nothing.
    """
    counts = np.array([n for _, n in patterns], float)
    shown = [np.array([-1 if p[i] is None else p[i] for p, _ in patterns]) for i in range(len(levels))]
    match = [np.arange(1, n + 1) ** 3 / (np.arange(1, n + 1) ** 3).sum() for n in levels]
    other = [m[::-1] for m in match]
    share = 0.2
    for _ in range(ROUNDS):
        weight = [np.log2(m / u) for m, u in zip(match, other)]
        score = np.log2(share / (1 - share)) + sum(np.where(s < 0, 0, w[s]) for s, w in zip(shown, weight))
        sure = 1 / (1 + np.exp2(-score))
        share = float(np.clip((sure * counts).sum() / counts.sum(), 1e-6, 1 - 1e-6))
        for i, (s, n) in enumerate(zip(shown, levels)):
            for table, part in ((match, sure * counts), (other, (1 - sure) * counts)):
                seen = np.bincount(s[s >= 0], part[s >= 0], n) + 0.1  # no level is impossible
                table[i] = seen / seen.sum()
    return float(np.log2(share / (1 - share))), [np.log2(m / u) for m, u in zip(match, other)]


def match_probability(pairs: DataFrame, fields: dict[str, int]) -> DataFrame:
    """Adds ``probability`` to pairs whose columns ``fields`` hold levels of agreement;
    the values are the numbers of levels."""
    names = list(fields)
    rows = pairs.groupBy(*names).agg(F.count("*").alias("n")).collect()  # combinations of levels, not pairs
    if not rows:
        return pairs.withColumn("probability", F.lit(0.0))
    prior, weights = estimate_weights([([r[f] for f in names], r["n"]) for r in rows], list(fields.values()))
    parts = []
    for name, weight in zip(names, weights):
        worth = F.when(F.col(name).isNull(), 0.0)
        for level, value in enumerate(weight.tolist()):
            worth = worth.when(F.col(name) == level, value)
        parts.append(worth)
    score = reduce(lambda x, y: x + y, parts, F.lit(prior))
    return pairs.withColumn("probability", 1 / (1 + F.pow(F.lit(2.0), -score)))
