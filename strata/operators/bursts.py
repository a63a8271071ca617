"""Runs of events that follow one another closely, merged from parts.

A part is a stretch (first, last) of one key with its number of errors and the containers
they came from. Parts that overlap, or lie no further apart than the gap, are one burst.
Merging merged parts again gives the same bursts, so they can be built up in any steps:
first per day, which splits a busy key, then across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merged(parts: DataFrame, group: list[str], gap_seconds: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.col("first") > reach + F.make_dt_interval(secs=F.lit(gap_seconds))
    opened = parts.withColumn("new", F.coalesce(new, F.lit(False)).cast("int"))
    numbered = opened.withColumn("burst", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*group, "burst").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("errors").alias("errors"),
        F.array_distinct(F.flatten(F.collect_set("containers"))).alias("containers"),
    ).drop("burst")


def merge_bursts(parts: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """(key, first, last, errors, containers) of each burst; ``containers`` is a set."""
    daily = _merged(parts.withColumn("day", F.to_date("first")), [key, "day"], gap_seconds)
    return _merged(daily.drop("day"), [key], gap_seconds)
