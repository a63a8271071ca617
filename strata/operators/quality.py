"""Data quality measures: per-layer column statistics and column profiles.

Each layer is profiled with a single aggregation over all its columns; the
wide result is unpivoted to one row per column. For exact distinct counts the rows
are unpivoted to (column, value) first, so that what is shuffled is each column's
distinct values and not the whole row once per column. ``approx=True`` switches to
HyperLogLog sketches for tables where an exact count is too costly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def distinct_values(df: DataFrame) -> DataFrame:
    """(column_name, distinct_values) of each column that has a value."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
    values = df.select(F.inline(cells)).filter("value IS NOT NULL").distinct()
    return values.groupBy("column_name").agg(F.count("*").alias("distinct_values"))


def column_stats(df: DataFrame, layer: str, approx: bool = False) -> DataFrame:
    """(layer, column_name, rows, nulls, distinct_values) for every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"n{i}"))
        aggs.append((F.approx_count_distinct(col) if approx else F.lit(None)).cast("bigint").alias(f"d{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    stats = wide.select(F.lit(layer).alias("layer"), F.col("_rows").alias("rows"), F.inline(rows))
    columns = ["layer", "column_name", "rows", "nulls", "distinct_values"]
    return stats.select(*columns) if approx else _with_distinct(stats, df).select(*columns)


def _with_distinct(stats: DataFrame, df: DataFrame) -> DataFrame:
    joined = stats.drop("distinct_values").join(distinct_values(df), "column_name", "left")
    return joined.withColumn("distinct_values", F.coalesce("distinct_values", F.lit(0)).cast("bigint"))


def quality_report(layers: list[tuple[str, DataFrame]], approx: bool = False) -> DataFrame:
    """Rows, NULLs and distinct values per layer and column, for comparing
    layers of one feed."""
    out = None
    for name, df in layers:
        part = column_stats(df, name, approx)
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(df: DataFrame) -> DataFrame:
    """Profile every column: type, rows, nulls, blanks, distinct values,
    smallest and largest value (as text, in the column's own order) and the
    longest text."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        col = F.col(f"`{f.name}`")
        is_text = isinstance(f.dataType, StringType)
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}"),
            (F.count_if(F.trim(col) == "") if is_text else F.lit(0)).alias(f"b{i}"),
            F.min(col).cast("string").alias(f"lo{i}"),
            F.max(col).cast("string").alias(f"hi{i}"),
            (F.max(F.length(col)) if is_text else F.lit(None).cast("int")).alias(f"l{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"b{i}").cast("bigint").alias("blanks"),
                F.col(f"lo{i}").alias("min_value"),
                F.col(f"hi{i}").alias("max_value"),
                F.col(f"l{i}").cast("int").alias("max_length"),
            )
            for i, f in enumerate(fields)
        ]
    )
    stats = wide.select(F.col("_rows").cast("bigint").alias("rows"), F.inline(rows))
    return _with_distinct(stats, df).select(
        "column_name", "data_type", "rows", "nulls", "blanks", "distinct_values", "min_value", "max_value", "max_length",
    )


def missing_share_by(df: DataFrame, group: list[str], fields: list[str], extra: list = ()) -> DataFrame:
    """Per group and field: rows, missing (NULL or blank after trimming) and
    the missing share."""
    aggs = [F.count(F.lit(1)).alias("rows"), *extra]
    for i, f in enumerate(fields):
        c = F.col(f).cast("string")
        aggs.append(F.count_if(c.isNull() | (F.trim(c) == "")).alias(f"_m{i}"))
    wide = df.groupBy(*group).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_m{i}").alias("missing")) for i, f in enumerate(fields)])
    keep = [c for c in wide.columns if not c.startswith("_m")]
    return wide.select(*keep, F.explode(rows).alias("s")).select(
        *keep, "s.field", F.col("s.missing").cast("bigint").alias("missing")
    ).withColumn("missing_share", F.col("missing") / F.col("rows"))
