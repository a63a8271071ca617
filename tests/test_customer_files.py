"""Customer files whose layout changes from run to run."""

import pytest
from pyspark.sql import functions as F

from compare import diff, duck
from strata.plans import customers
from strata.sources import drift
from strata.sources.catalog import isolated_lakehouse


def test_layouts_change_across_runs(spark):
    """Made-up files: a member is renamed, one is new, one changes its type twice."""
    lake = isolated_lakehouse(spark, "layouts")

    def land(*lines):
        frame = spark.createDataFrame([(f, line) for f, line in lines], "file_path string, line string")
        count = drift.land_changing_lines(lake, "t", frame, {"called": "name"})
        landed = drift.read_landed(lake, "t")
        return count, dict(landed.dtypes), {tuple(r)[:3] for r in landed.select("name", "size", "_corrupt_record").collect()}

    first = ("a/1", '{"name": "x", "size": 3}')
    count, types, rows = land(first, ("a/1", '{"name": "cut'))
    assert (count, types["size"], rows) == (1, "bigint", {("x", 3, None), (None, None, '{"name": "cut')})
    count, types, rows = land(first, ("a/2", '{"called": "y", "size": 1.5, "new": true}'))
    assert (count, types["size"], types["new"]) == (1, "double", "boolean") and {("x", 3.0, None), ("y", 1.5, None)} < rows
    assert land(first, ("a/2", "ignored"))[0] == 0
    count, types, rows = land(("a/3", '{"called": null, "size": "large"}'), ("a/3", ""), ("a/3", None))
    assert (count, types["size"]) == (1, "string") and {("x", "3", None), ("y", "1.5", None), (None, "large", None)} < rows
    versions = spark.table(lake.table("raw", "t_layouts")).select("version").distinct().count()
    assert versions == 3 and drift.read_landed(lake, "t").count() == 6
    # A run that was stopped before its files were noted is repeated.
    noted = spark.table(lake.table("raw", "t_files")).filter("run < 3").collect()
    spark.sql(f"DROP TABLE {lake.table('raw', 't_files')}")
    spark.createDataFrame(noted, "file_path string, run int").write.saveAsTable(lake.table("raw", "t_files"))
    assert land(("a/3", '{"called": "again", "size": "large"}'))[0] == 1 and drift.read_landed(lake, "t").count() == 4


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_enriched_customers_match_sql(spark, data_root, folder):
    tables, lake = f"{data_root}/{folder}", isolated_lakehouse(spark, "enrich")
    found = customers.enrich_customer_files(spark, tables, lake)
    assert diff(found, duck(tables), customers.ENRICHED_CUSTOMERS_SQL) is None
    apart = spark.table(lake.table("silver", "customers_without_document"))
    lines = spark.read.parquet(f"{tables}/subject_file_lines.parquet")
    assert found.agg(F.sum("records")).first()[0] + apart.count() == lines.count()


def test_files_landed_in_parts_equal_one_landing(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/subject_file_lines.parquet")
    whole = customers.land_customer_files(isolated_lakehouse(spark, "whole"), lines).drop("_layout")
    lake = isolated_lakehouse(spark, "parts")
    for month in ("2025-03-01", "2026-02-01", "2027-01-01"):
        parts = customers.land_customer_files(lake, lines.filter(F.col("received_at") < F.lit(month).cast("timestamp_ntz")))
    parts = parts.select(*whole.columns)
    assert dict(parts.dtypes) == dict(whole.dtypes) and {"occupation", "marketing_consent", "phone", "doc_number"} < set(parts.columns)
    assert parts.exceptAll(whole).count() == 0 and whole.exceptAll(parts).count() == 0
