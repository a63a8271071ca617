"""Referential checks: link rows to a parent by key without multiplying them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Prefix of the stand-in join value of NULL keys; real keys never start with
# a NUL character.
NULL_STAND_IN = "\u0000null:"


def _null_key(keys: list[str]):
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def flag_matches(df: DataFrame, parent: DataFrame, keys: list[str], flag: str = "linked") -> DataFrame:
    """Add a boolean ``flag``: true when the row's key occurs in ``parent``.

    The parent side is reduced to its distinct keys before the join, so a key
    with many parent rows never multiplies a row. Rows with a NULL key are
    orphans by definition. For a single text key they are joined on a
    per-row unique stand-in value that no parent key can equal, so they
    spread evenly over the join's partitions instead of piling into one, and
    the input is scanned once. Other keys take a separate pass for NULLs.
    """
    parent_keys = parent.select(*keys).dropna().distinct().withColumn(flag, F.lit(True))
    if len(keys) == 1 and isinstance(df.schema[keys[0]].dataType, StringType):
        key = keys[0]
        stand_in = F.concat(F.lit(NULL_STAND_IN), F.monotonically_increasing_id().cast("string"))
        probe = df.withColumn("_probe", F.coalesce(F.col(key), stand_in))
        joined = probe.join(parent_keys.withColumnRenamed(key, "_probe"), "_probe", "left").drop("_probe")
        return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    nulls = _null_key(keys)
    with_key = df.filter(~nulls).join(parent_keys, keys, "left").withColumn(
        flag, F.coalesce(F.col(flag), F.lit(False))
    )
    without_key = df.filter(nulls).withColumn(flag, F.lit(False))
    return with_key.unionByName(without_key)


def check_references(df: DataFrame, parent: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split into (linked, orphans); a NULL key is an orphan."""
    parent_keys = parent.select(*keys).dropna().distinct()
    nulls = _null_key(keys)
    keyed = df.filter(~nulls)
    linked = keyed.join(parent_keys, keys, "left_semi")
    orphans = keyed.join(parent_keys, keys, "left_anti").unionByName(df.filter(nulls))
    return linked, orphans
