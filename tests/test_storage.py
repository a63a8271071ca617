"""Table layout: which files a filter reads, and what the storage report counts."""

import datetime as dt
import re

from pyspark.sql import functions as F

from strata.operators.layout import cluster_by_columns, storage_report
from strata.plans import storage
from strata.plans.bureau import Bureau, Feeds
from strata.sources.catalog import isolated_lakehouse


def test_due_date_range_reads_its_months_only(spark, sf0001):
    lake = isolated_lakehouse(spark, "due")
    name = lake.table("silver", "payments")
    Bureau.from_feeds(Feeds(spark, sf0001)).payments_current.write.saveAsTable(name)
    storage.compact_payments(spark, lake, name, name)
    since, until = dt.date(2025, 3, 10), dt.date(2025, 5, 1)
    due = storage.payments_due(spark, name, since, until)
    plan = due._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*due_month", plan)
    read = due.select(F.col("_metadata.file_path").alias("f")).distinct().collect()
    assert {r["f"].split("due_month=")[1][:7] for r in read} == {"2025-03", "2025-04"}
    plain = spark.table(name).filter((F.col("due_date") >= F.lit(since)) & (F.col("due_date") < F.lit(until)))
    assert due.count() == plain.count() > 0


def test_storage_report_counts_files_bytes_and_rows(spark, tmp_path):
    name = isolated_lakehouse(spark, "report").table("raw", "t")
    spark.range(1000).repartition(7).write.option("path", str(tmp_path / "t")).saveAsTable(name)
    files = list((tmp_path / "t").glob("*.parquet"))
    found = storage_report(spark, [name]).first()
    size = sum(f.stat().st_size for f in files)
    assert (found["files"], found["bytes"], found["rows"], found["small_files"]) == (7, size, 1000, 7)
    assert found["avg_file_bytes"] == size / 7


def test_searches_by_either_column_skip_most_files(spark, sf001):
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    found = {r["filter_column"]: r for r in storage.two_way_table_layout(spark, sf001).collect()}
    month = payments.filter("reported_at >= '2026-03-01' AND reported_at < '2026-04-01'").count()
    refs = payments.filter("contract_ref >= 'CT1001-' AND contract_ref < 'CT1001.'").count()
    assert (found["reported_at"]["rows"], found["contract_ref"]["rows"]) == (month, refs)
    assert all(r["files_total"] >= 64 and r["files_to_read"] <= 0.4 * r["files_total"] for r in found.values())


def test_clustered_table_keeps_its_rows_in_even_files(spark, sf0001):
    name = isolated_lakehouse(spark, "cluster").table("raw", "payments")
    payments = Feeds(spark, sf0001).payments_raw
    payments.write.saveAsTable(name)
    table = cluster_by_columns(spark, name, ["contract_ref", "reported_at"])
    assert table.exceptAll(payments).count() == 0 and payments.exceptAll(table).count() == 0
    sizes = [r["count"] for r in table.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(sizes) >= 64 and max(sizes) <= 2 * sum(sizes) / len(sizes)
