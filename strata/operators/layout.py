"""Table layout: compaction, partitioning, sorting, statistics and a storage
report that shows where compaction is needed."""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.workspace import cut_lineage

SMALL_FILE_BYTES = 32 * 1024 * 1024


def optimize_layout(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    rows_per_file: int = 1_000_000,
    derive: dict | None = None,
) -> DataFrame:
    """Rewrite table ``source`` as ``target``: partitioned, sorted within files,
    at most ``rows_per_file`` rows per file, with table and column statistics.

    Rows are range-partitioned on the partition and sort columns, so each task
    writes few, large, sorted files, and every file holds one partition value.
    ``derive`` adds computed columns (e.g. a month from a date) before the
    write. When ``target`` equals ``source``, the rewrite goes to a new table
    that is swapped in by rename only after the write succeeded.
    """
    df = spark.table(source)
    for name, expr in (derive or {}).items():
        df = df.withColumn(name, expr)
    ordered = df.repartitionByRange(*[F.col(c) for c in (*partition_by, *sort_by)]).sortWithinPartitions(
        *partition_by, *sort_by
    )
    swap = target.lower() == source.lower()
    out = f"{target}__layout_{uuid.uuid4().hex[:8]}" if swap else target
    (
        ordered.write.format("parquet")
        .mode("errorifexists")
        .partitionBy(*partition_by)
        .option("maxRecordsPerFile", rows_per_file)
        .saveAsTable(out)
    )
    if swap:
        spark.sql(f"DROP TABLE {source}")
        spark.sql(f"ALTER TABLE {out} RENAME TO {target}")
    spark.catalog.recoverPartitions(target)
    spark.sql(f"ANALYZE TABLE {target} COMPUTE STATISTICS FOR ALL COLUMNS")
    spark.catalog.refreshTable(target)
    return spark.table(target)


def _range_number(df: DataFrame, column: str, bits: int, name: str) -> DataFrame:
    """Adds the number of each row's range, of 2**bits ranges with about as many rows each."""
    ranged = df.repartitionByRange(1 << bits, F.col(column)).withColumn(name, F.spark_partition_id())
    return cut_lineage(ranged)  # written once: drawn again, the bounds could differ


def cluster_by_columns(spark: SparkSession, name: str, columns: Sequence[str], files: int = 64) -> DataFrame:
    """Rewrite a table so that a filter on any one of ``columns`` can skip most files.

    Each column's values are numbered by ranges of equal size. The numbers' bits are
    interleaved, highest first, into a place on a curve that fills the space of all
    columns, and rows near one another on it share a file. A file thus spans a small part
    of every column, and its footer says which. Same rows, at least ``files`` files (if
    there are as many rows), none with more than one and a half times the average.
    """
    bits = max(1, -(-(files - 1).bit_length() // len(columns)) + 1)
    table = spark.table(name)
    rows, marks = table, [f"_range_{i}" for i in range(len(columns))]
    for column, mark in zip(columns, marks):
        rows = _range_number(rows, column, bits, mark)
    place = F.lit(0)
    for bit in range(bits - 1, -1, -1):
        for mark in marks:
            place = place * 2 + F.shiftright(mark, bit).bitwiseAND(1)
    count = rows.count()
    spread = rows.repartitionByRange(files + files // 4, place, *map(F.col, columns)).select(*table.columns)
    out = f"{name}__layout_{uuid.uuid4().hex[:8]}"
    most = max(1, 3 * count // (2 * (files + files // 4)))
    spread.write.format("parquet").option("maxRecordsPerFile", most).saveAsTable(out)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"ALTER TABLE {out} RENAME TO {name}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def files_to_read(table: DataFrame, column: str, low: Column, high: Column) -> DataFrame:
    """One row: rows with ``low`` <= column < ``high``, all files, and the files whose
    smallest to largest value overlaps that range, which are those a scan must open."""
    value = F.col(column)
    per_file = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(value).alias("least"), F.max(value).alias("most"), F.count_if((value >= low) & (value < high)).alias("hits")
    )
    return per_file.agg(
        F.coalesce(F.sum("hits"), F.lit(0)).alias("rows"), F.count("*").alias("files_total"),
        F.count_if((F.col("least") < high) & (F.col("most") >= low)).alias("files_to_read"),
    )


def storage_report(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Files, bytes, rows and small files per table.

    Files are found through the hidden ``_metadata`` column of a scan, so only
    files holding at least one row are seen, and no listing runs on the driver.
    """
    parts = []
    for name in tables:
        per_file = (
            spark.table(name)
            .select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("size"))
            .groupBy("f")
            .agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size"))
        )
        parts.append(
            per_file.agg(
                F.count(F.lit(1)).alias("files"),
                F.sum("size").cast("bigint").alias("bytes"),
                F.sum("rows").cast("bigint").alias("rows"),
                F.count_if(F.col("size") < SMALL_FILE_BYTES).alias("small_files"),
            ).withColumn("table_name", F.lit(name))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "files", "bytes", "rows", "small_files",
        (F.col("bytes") / F.col("files")).cast("double").alias("avg_file_bytes"),
    )
