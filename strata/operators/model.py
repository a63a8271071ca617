"""Silver to gold: dimensional models and per-entity profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def money_total(c: Column | str) -> Column:
    """Exact money sum: DECIMAL(18,2) summed, then given as DOUBLE.

    NULLs are ignored; the result is NULL when there is nothing to sum.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast("decimal(18,2)")).cast("double")


def build_model(
    fact: DataFrame,
    dimensions: list[tuple[DataFrame, list[str]]],
    group_by: list[str],
    measures: list[Column],
) -> DataFrame:
    """Join the fact to dimensions with unique keys (left), then aggregate.

    A fact without a matching dimension row stays, in a NULL group, so gold
    totals equal the fact's totals. Dimension keys must be unique; the caller
    guarantees that (a dimension is a silver table, one row per key).
    """
    joined = fact
    for dim, keys in dimensions:
        joined = joined.join(dim, keys, "left")
    return joined.groupBy(*group_by).agg(*measures)


def entity_profile(
    entities: DataFrame,
    key: str,
    sources: list[DataFrame],
    counts: list[str] = (),
) -> DataFrame:
    """One row per entity, compiled from several sources by exact key.

    Each source must already be aggregated to one row per ``key``; it is then
    left-joined, so no source can multiply another. Columns named in
    ``counts`` become 0 for an entity with no activity; other measures stay
    NULL.
    """
    out = entities
    for src in sources:
        out = out.join(src, key, "left")
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
    return out
