"""Storage jobs: compact silver payments and report on warehouse files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.layout import cluster_by_columns, files_to_read, optimize_layout, storage_report
from strata.plans.bureau import PAYMENT_COLUMNS, Bureau, Feeds
from strata.sources.catalog import Lakehouse, isolated_lakehouse, overwrite_table

MONTH = "due_month"


def compact_payments(spark: SparkSession, lake: Lakehouse, source: str, target: str) -> DataFrame:
    """Rewrite a silver payments table partitioned by due month, sorted by
    provider and contract, in large files with statistics."""
    return optimize_layout(
        spark, source, target,
        partition_by=[MONTH], sort_by=["provider_id", "contract_key"],
        rows_per_file=1_000_000,
        derive={MONTH: F.trunc("due_date", "month")},
    )


def payments_due(spark: SparkSession, name: str, since: dt.date, until: dt.date) -> DataFrame:
    """Payments of a table partitioned by due month that are due from ``since`` up to, but
    not including, ``until``; only the months in between are read."""
    last = until - dt.timedelta(days=1)
    month = F.col(MONTH).between(F.lit(since.replace(day=1)), F.lit(last.replace(day=1)))
    return spark.table(name).filter(month & (F.col("due_date") >= F.lit(since)) & (F.col("due_date") < F.lit(until)))


def optimize_table_layout(spark: SparkSession, tables_dir: str, small_files: int = 64) -> DataFrame:
    """Silver payments written as many small files, then rewritten in place:
    same rows, fewer files, one due month per file, filters prune partitions."""
    lake = isolated_lakehouse(spark, "layout")
    name = lake.table("silver", "payments")
    current = Bureau.from_feeds(Feeds(spark, tables_dir)).payments_current
    current.repartition(small_files).write.format("parquet").saveAsTable(name)
    out = compact_payments(spark, lake, name, name)
    return out.select(*PAYMENT_COLUMNS)


def warehouse_storage_report(spark: SparkSession, tables_dir: str, raw_files: int = 200) -> DataFrame:
    """Files, bytes, rows and small files for raw payments (many files) and
    the compacted silver copy."""
    lake = isolated_lakehouse(spark, "storage")
    raw = lake.table("raw", "payments")
    Feeds(spark, tables_dir).payments_raw.repartition(raw_files).write.format("parquet").saveAsTable(raw)
    silver = lake.table("silver", "payments")
    Bureau.from_feeds(Feeds(spark, tables_dir)).payments_current.write.format("parquet").saveAsTable(silver)
    compact = lake.table("silver", "payments_compact")
    compact_payments(spark, lake, silver, compact)
    report = storage_report(spark, [raw, compact])
    n = len(lake.prefix)
    return report.withColumn("table_name", F.expr(f"substring(table_name, {n + 1})"))


def two_way_table_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw payments laid out for searches by contract as well as by report time, and how
    many files such searches then open: one provider's contracts, and one month's reports."""
    name = isolated_lakehouse(spark, "twoway").table("raw", "payments")
    overwrite_table(Feeds(spark, tables_dir).payments_raw, name)
    table = cluster_by_columns(spark, name, ["contract_ref", "reported_at"])
    day = lambda text: F.lit(text).cast("timestamp_ntz")
    searches = [("contract_ref", F.lit("CT1001-"), F.lit("CT1001.")), ("reported_at", day("2026-03-01"), day("2026-04-01"))]
    first, second = (files_to_read(table, *search).select(F.lit(search[0]).alias("filter_column"), "*") for search in searches)
    return first.unionByName(second)
