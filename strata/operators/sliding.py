"""Sliding time-window counts per key, with hot keys split by time bucket.

For every row, count the rows of the same key whose time lies in
``(ts - span, ts]`` and the distinct values of a column among them.

A window partitioned by key alone would put a hot key (one subject asked about
a third of the time) into one task. Instead time is cut into buckets as wide
as the span: a row's window can only reach back into its own bucket and the
previous one. Each row is therefore written twice - as the owner of its
bucket and as context for the next bucket - and the window runs per
(key, bucket). Work per task is bounded by two buckets of one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def sliding_window_counts(
    df: DataFrame,
    key: str,
    ts: str,
    distinct_of: str,
    span_seconds: int,
) -> DataFrame:
    """Rows of ``df`` with ``window_count`` and ``window_distinct`` added."""
    span_us = span_seconds * 1_000_000
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), F.col(ts))
    base = df.withColumn("_t", micros).withColumn("_bucket", F.floor(F.col("_t") / F.lit(span_us)))
    owners = base.withColumn("_own", F.lit(True))
    context = base.withColumn("_bucket", F.col("_bucket") + 1).withColumn("_own", F.lit(False))
    w = (
        Window.partitionBy(key, "_bucket")
        .orderBy("_t")
        .rangeBetween(-(span_us - 1), 0)
    )
    counted = owners.unionByName(context).select(
        *df.columns,
        "_own",
        F.count(F.lit(1)).over(w).alias("window_count"),
        F.size(F.collect_set(distinct_of).over(w)).alias("window_distinct"),
    )
    return counted.filter(F.col("_own")).drop("_own")
