"""Lineage and reconciliation of records across layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def trace_rows(candidates: DataFrame, chosen: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``candidates`` equal to some row of ``chosen`` on ``on``.

    Equality is NULL-safe (NULL equals NULL), and the join is a left semi
    join, so a candidate is returned once per copy, never multiplied.
    """
    cond = reduce(lambda a, b: a & b, [candidates[c].eqNullSafe(chosen[c]) for c in on])
    return candidates.join(chosen.select(*on), cond, "left_semi")


def reconcile(source: DataFrame, outcomes: DataFrame, names: list[str]) -> DataFrame:
    """Count records per outcome, plus ``lost`` and ``unexpected``.

    ``outcomes`` holds the source's columns plus ``outcome``. Lost rows are
    source rows in no outcome; unexpected rows are outcome rows matching no
    source row. Copies are counted, so duplicated or dropped ones are caught
    too. Every name in ``names`` appears, with 0 when empty. Both inputs are
    read once: equal rows are grouped and their copies on each side compared.
    """
    record = F.struct(*[F.col(c) for c in source.columns]).alias("record")
    both = source.select(record, F.lit(None).cast("string").alias("outcome"), F.lit(1).alias("side")).unionByName(
        outcomes.select(record, "outcome", F.lit(-1).alias("side"))
    )
    per_record = both.groupBy("record").agg(
        F.sum("side").alias("balance"), *[F.count_if(F.col("outcome") == n).alias(n) for n in names]
    )
    totals = per_record.agg(
        *[F.sum(n).alias(n) for n in names],
        F.sum(F.greatest("balance", F.lit(0))).alias("lost"),
        F.sum(F.greatest(-F.col("balance"), F.lit(0))).alias("unexpected"),
    )
    counts = F.array(*[
        F.struct(F.lit(n).alias("outcome"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("rows"))
        for n in [*names, "lost", "unexpected"]
    ])
    return totals.select(F.inline(counts))
