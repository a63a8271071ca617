"""Keep the current row per key (B5-style deduplication across batches).

Two forms are offered:

* ``latest_per_key`` is an aggregation: ``min_by`` over a rank struct. It is
  combined map-side before the shuffle, so a key holding a large share of the
  rows is reduced on every mapper first and never lands whole in one task.
* ``split_latest`` returns both the current and the superseded rows, for jobs
  that must write the losers apart. The latter are the input less one copy of
  each current row, again an aggregation.

Orderings are lists of ``(column, "asc"|"desc")``. NULLs always sort last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, StringType, TimestampNTZType, TimestampType

Order = list[tuple[str, str]]

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _ascending_value(c: Column, dtype: DataType, direction: str) -> Column:
    """Map a value to one that sorts ascending in the wanted direction."""
    if direction == "asc":
        return c
    if isinstance(dtype, StringType):
        raise ValueError("descending order on text is not supported in latest_per_key")
    if isinstance(dtype, BooleanType):
        return ~c
    if isinstance(dtype, TimestampNTZType):
        return -F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)
    if isinstance(dtype, TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    return -c


def rank_key(df: DataFrame, order: Order) -> Column:
    """A struct that sorts ascending in the requested order, NULLs last."""
    parts = []
    for i, (name, direction) in enumerate(order):
        c = F.col(name)
        dtype = df.schema[name].dataType
        parts.append(c.isNull().alias(f"n{i}"))
        parts.append(_ascending_value(c, dtype, direction).alias(f"v{i}"))
    return F.struct(*parts)


def latest_per_key(
    df: DataFrame, keys: list[str], order: Order, count_as: str | None = None, sum_of: str | None = None
) -> DataFrame:
    """One row per key: the first row under ``order``; optional row count per key.

    Remaining columns break any leftover tie (ascending), so the choice is
    deterministic. Output columns are the input columns, in input order, plus
    ``count_as``. With ``sum_of``, ``count_as`` is the sum of that column
    instead of a row count (for merging rows that already carry counts).
    """
    payload = [c for c in df.columns if c not in keys and c != sum_of]
    row = F.struct(*[F.col(c) for c in payload])
    named = {n for n, _ in order}
    full_order = list(order) + [
        (c, "asc") for c in payload if c not in named and _orderable(df.schema[c].dataType)
    ]
    aggs = [F.min_by(row, rank_key(df, full_order)).alias("_row")]
    if count_as:
        total = F.sum(sum_of).cast("bigint") if sum_of else F.count(F.lit(1))
        aggs.append(total.alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns if c != sum_of]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def _orderable(dtype: DataType) -> bool:
    return dtype.typeName() not in ("map", "variant")


def window_order(order: Order) -> list[Column]:
    return [
        (F.col(n).asc_nulls_last() if d == "asc" else F.col(n).desc_nulls_last())
        for n, d in order
    ]


def split_latest(df: DataFrame, keys: list[str], order: Order) -> tuple[DataFrame, DataFrame]:
    """(current, superseded): one current row per key, and every other row.

    The current rows come from :func:`latest_per_key`; the superseded rows are
    the input minus one copy of each current row (``exceptAll``, a multiset
    difference). Both steps are aggregations that Spark combines map-side, so
    no task ever holds all rows of one key. Identical copies of the current
    row are superseded, so exactly one copy is kept.
    """
    current = latest_per_key(df, keys, order)
    superseded = df.exceptAll(current.select(*df.columns))
    return current, superseded
