"""Layer catalog behaviour: bootstrap, staged overwrite, attach, reads."""

import uuid

import pytest
from pyspark.sql import functions as F

from strata.sources.catalog import (
    Lakehouse, attach_table, isolated_lakehouse, list_layers, overwrite_table, read_table, replace_partitions,
)
from strata.sources.workspace import scratch_dir


@pytest.fixture()
def lake(spark):
    lk = Lakehouse(spark, prefix=f"t{uuid.uuid4().hex[:6]}_")
    lk.bootstrap()
    return lk


def test_bootstrap_is_idempotent_and_case_insensitive(spark, lake):
    assert lake.bootstrap() == []
    upper = Lakehouse(spark, prefix=lake.prefix.upper())
    assert upper.bootstrap() == []
    assert sorted(r["layer"] for r in lake.layers().collect()) == ["bronze", "gold", "raw", "silver"]
    assert list_layers(spark, f"{lake.prefix}r*|{lake.prefix.upper()}GOLD").count() == 2
    assert list_layers(spark, "no_such_layer_*").count() == 0


def test_overwrite_from_own_rows_replaces_schema(spark, lake):
    name = lake.table("bronze", "t")
    overwrite_table(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, v string"), name)
    overwrite_table(read_table(spark, name).filter("id = 2").select("v"), name)
    assert read_table(spark, name).columns == ["v"]
    assert read_table(spark, name).count() == 2


def test_failed_overwrite_keeps_old_table(spark, lake):
    name = lake.table("bronze", "keep")
    overwrite_table(spark.createDataFrame([(1,)], "id long"), name)
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("id"))
    with pytest.raises(Exception):
        overwrite_table(bad.select(F.assert_true(F.lit(False)).alias("boom")), name)
    assert read_table(spark, name).count() == 1


def test_missing_layer_fails_and_creates_nothing(spark, lake):
    with pytest.raises(ValueError):
        overwrite_table(spark.createDataFrame([(1,)], "id long"), "no_such_layer_zz.t")
    assert not spark.catalog.databaseExists("no_such_layer_zz")


def test_attach_partitioned_files_and_refuse_existing_name(spark, lake):
    folder = scratch_dir(spark, "attach-test")
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "p long, v string")
    df.write.partitionBy("p").parquet(folder)
    name = lake.table("bronze", "attached")
    got = attach_table(spark, name, folder)
    assert sorted((r["p"], r["v"]) for r in got.collect()) == [(1, "a"), (1, "b"), (2, "c")]
    with pytest.raises(ValueError):
        attach_table(spark, name, folder)


def test_read_missing_column_is_an_error(spark, lake):
    name = lake.table("bronze", "cols")
    overwrite_table(spark.createDataFrame([(1, "a")], "id long, v string"), name)
    assert read_table(spark, name.upper(), ["v", "id"]).columns == ["v", "id"]
    with pytest.raises(Exception):
        read_table(spark, name, ["nope"]).collect()


def test_a_partition_that_loses_its_last_row_is_dropped(spark):
    lake = isolated_lakehouse(spark, "emptied")
    name = lake.table("silver", "moved")
    rows = spark.createDataFrame([(1, "2025-01-01"), (2, "2025-02-01"), (3, "2025-03-01")], "id int, month string")
    rows = rows.selectExpr("id", "CAST(month AS date) AS month")
    overwrite_table(rows, name, partition_by=["month"])
    moved = rows.where("id = 1").selectExpr("id", "DATE'2025-02-01' AS month").unionByName(rows.where("id = 2"))
    replace_partitions(spark, name, moved, rows.where("id < 3").select("month"))
    assert sorted((r["id"], r["month"].month) for r in spark.table(name).collect()) == [(1, 2), (2, 2), (3, 3)]


def test_lost_catalog_is_rebuilt_from_the_folders(spark, tmp_path):
    """A stopped overwrite, a partitioned table and one that is still registered."""
    from strata.sources.catalog import Lakehouse, column_counts, rebuild_catalog

    folders = {layer: str(tmp_path / f"{layer}.db") for layer in ("raw", "silver")}
    rows = spark.sql("SELECT id, id % 3 AS part, DATE'2026-01-01' + CAST(id AS INT) AS day, IF(id > 5, NULL, 'x') AS t FROM range(9)")
    rows.write.parquet(f"{folders['raw']}/plain")
    rows.write.partitionBy("part").parquet(f"{folders['silver']}/parts")
    rows.limit(0).write.partitionBy("day").parquet(f"{folders['silver']}/none")
    rows.write.parquet(f"{folders['silver']}/stopped__staging_0123abcd")
    rows.write.parquet(f"{folders['silver']}/swapped")
    rows.limit(1).write.parquet(f"{folders['silver']}/swapped__layout_0123abcd")
    lake = Lakehouse(spark, prefix="lostcatalog_", locations=folders)
    before = sorted(str(p) for p in tmp_path.rglob("*.parquet"))
    assert {n.split(".")[1] for n in rebuild_catalog(lake, ["raw", "silver"])} >= {"plain", "parts", "stopped", "swapped"}
    assert rebuild_catalog(lake, ["raw", "silver"]) == []
    assert sorted(str(p) for p in tmp_path.rglob("*.parquet")) == before
    for name in ("raw.plain", "silver.parts", "silver.stopped", "silver.swapped"):
        found = {tuple(r) for r in column_counts(spark, f"lostcatalog_{name}").collect()}
        assert found == {("id", "bigint", 9, 9), ("part", "bigint", 9, 9), ("day", "date", 9, 9), ("t", "string", 9, 6)}
