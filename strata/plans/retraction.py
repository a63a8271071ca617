"""Withdrawing faulty deliveries from every layer.

A provider takes back deliveries. Their records go from raw, bronze and silver, the
records that they had replaced come back, payments whose contract is gone become
orphans, and gold follows. Afterwards every table holds what a full rebuild without
those deliveries would, but only the keys that the deliveries touched are worked out
again, from the current and superseded rows that silver keeps, and only the partitions
that hold withdrawn rows are written, where a table has any.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import ntz_literal
from strata.operators.latest import latest_per_key, split_latest
from strata.plans.bureau import (
    BUREAU_SQL, CONTRACT_COLUMNS, CONTRACT_ORDER, PAYMENT_COLUMNS, PAYMENT_ORDER, SUBJECT_COLUMNS, SUBJECT_ORDER,
    VALID_STATUSES, Feeds,
)
from strata.plans.gold import exposure_by_state_product
from strata.plans.medallion import FEED_TABLES, MONTH, build_layers, flag_contracts, refresh_gold_months
from strata.sources.catalog import Lakehouse, append_table, isolated_lakehouse, overwrite_table, replace_partitions
from strata.sources.workspace import cut_lineage

REPORT = "table_name string, record_key string, installment_no int, outcome string"
ID = "delivery_id"


def remove_deliveries(spark: SparkSession, name: str, deliveries: DataFrame) -> None:
    """Remove the deliveries' rows from a table. Of a partitioned table only the
    partitions that hold such rows are written again."""
    table = spark.table(name)
    doomed = table.join(deliveries, ID, "left_semi")
    parts = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    if parts:
        touched = cut_lineage(doomed.select(*parts).distinct())
        left = table.join(touched, parts, "left_semi").join(deliveries, ID, "left_anti")
        replace_partitions(spark, name, left.select(*table.columns), touched)
    elif not doomed.isEmpty():
        overwrite_table(table.join(deliveries, ID, "left_anti").select(*table.columns), name)


def changed_keys(name: str, before: DataFrame, after: DataFrame, key: str, number: str | None = None) -> DataFrame:
    """One row per key of ``before`` that ``after`` lacks ('removed') or holds with
    another value ('changed'); NULL equals NULL."""
    columns = before.columns
    no = F.col(number) if number else F.lit(None)
    keyed = [F.col(key).alias("record_key"), no.cast("int").alias("installment_no"), F.coalesce(no.cast("int"), F.lit(-1)).alias("_no")]
    was = before.select(*keyed, F.struct(*columns).alias("was"))
    now = after.select(keyed[0], keyed[2], F.struct(*columns).alias("now"))
    outcome = F.when(F.col("now").isNull(), "removed").when(~F.col("was").eqNullSafe(F.col("now")), "changed")
    return was.join(now, ["record_key", "_no"], "left").select(
        F.lit(name).alias("table_name"), "record_key", "installment_no", outcome.alias("outcome")
    ).filter("outcome IS NOT NULL")


def _retract_subjects(spark: SparkSession, lake: Lakehouse, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns what changed, and the documents that no subject record names any more."""
    current, losers = lake.table("silver", "subjects"), lake.table("silver", "subjects_superseded")
    stored, superseded = spark.table(current), spark.table(losers)
    valid = stored.select(*SUBJECT_COLUMNS).unionByName(superseded.select(*SUBJECT_COLUMNS))
    keys = cut_lineage(valid.join(gone, ID, "left_semi").select("doc_key").distinct())
    left = cut_lineage(valid.join(keys, "doc_key", "left_semi").join(gone, ID, "left_anti").select(*SUBJECT_COLUMNS))
    now = cut_lineage(latest_per_key(left, ["doc_key"], SUBJECT_ORDER, "n_records"))
    changes = cut_lineage(changed_keys("subjects", stored.join(keys, "doc_key", "left_semi").select(*stored.columns), now, "doc_key"))
    overwrite_table(stored.join(keys, "doc_key", "left_anti").select(*now.columns).unionByName(now), current)
    replaced = left.exceptAll(now.select(*SUBJECT_COLUMNS))
    overwrite_table(superseded.join(keys, "doc_key", "left_anti").select(*superseded.columns).unionByName(replaced), losers)
    return changes, cut_lineage(keys.join(now, "doc_key", "left_anti"))


def _retract_contracts(
    spark: SparkSession, lake: Lakehouse, gone: DataFrame, unknown: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns what changed, the contracts worked out again, and those without any
    revision left. ``unknown`` holds the documents that are no subject any more."""
    current, losers = lake.table("silver", "contracts"), lake.table("silver", "contracts_superseded")
    stored, superseded, bronze = spark.table(current), spark.table(losers), spark.table(lake.table("bronze", "contracts"))
    named = cut_lineage(bronze.join(gone, ID, "left_semi").select("contract_key").dropna().distinct())
    rows = cut_lineage(bronze.join(named, "contract_key", "left_semi").join(gone, ID, "left_anti").select(*CONTRACT_COLUMNS))
    best, replaced = split_latest(rows.filter(F.col("status").isin(*VALID_STATUSES)), ["contract_key"], CONTRACT_ORDER)
    subjects = spark.table(lake.table("silver", "subjects")).select("doc_key")
    unlinked = stored.join(named, "contract_key", "left_anti").join(unknown, "doc_key", "left_semi").filter("linked")
    again = cut_lineage(named.unionByName(unlinked.select("contract_key")).distinct())
    touched = stored.join(again, "contract_key", "left_semi").select(*stored.columns)
    now = cut_lineage(
        flag_contracts(best, subjects).select(*stored.columns)
        .unionByName(unlinked.select(*stored.columns).withColumn("linked", F.lit(False)))
    )
    changes = cut_lineage(changed_keys("contracts", touched, now, "contract_key"))
    overwrite_table(stored.join(again, "contract_key", "left_anti").select(*stored.columns).unionByName(now), current)
    kept = superseded.join(named, "contract_key", "left_anti").select(*superseded.columns)
    overwrite_table(kept.unionByName(replaced.select(*superseded.columns)), losers)
    return changes, named, cut_lineage(named.join(rows, "contract_key", "left_anti"))


def _retract_payments(spark: SparkSession, lake: Lakehouse, gone: DataFrame, lost: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns what changed, and the due months written again. Payments of ``lost``
    contracts become orphans."""
    current, losers, orphans = (lake.table("silver", x) for x in ("payments", "payments_superseded", "payments_orphans"))
    keys = ["contract_key", "_no"]
    number = F.coalesce("installment_no", F.lit(-1)).alias("_no")
    stored, superseded = spark.table(current).select("*", number), spark.table(losers).select("*", number)
    linked = stored.select(*PAYMENT_COLUMNS, "_no").unionByName(superseded.select(*PAYMENT_COLUMNS, "_no"))
    hit = linked.join(gone, ID, "left_semi").select(*keys).unionByName(linked.join(lost, "contract_key", "left_semi").select(*keys))
    hit = cut_lineage(hit.distinct())
    rows = cut_lineage(linked.join(hit, keys, "left_semi").join(gone, ID, "left_anti").select(*PAYMENT_COLUMNS))
    known = rows.join(lost, "contract_key", "left_anti").select(*PAYMENT_COLUMNS)
    ranked = known.withColumn("_has_paid_date", F.col("paid_date").isNotNull())
    now = cut_lineage(latest_per_key(ranked, ["contract_key", "installment_no"], PAYMENT_ORDER).select(*PAYMENT_COLUMNS))
    before = cut_lineage(stored.join(hit, keys, "left_semi").select(*PAYMENT_COLUMNS))
    changes = cut_lineage(changed_keys("payments", before, now, "contract_key", "installment_no"))
    month = F.trunc("due_date", "month").alias(MONTH)
    months = cut_lineage(before.select(month).unionByName(now.select(month)).distinct())
    in_months = stored.join(months, MONTH, "left_semi").join(hit, keys, "left_anti").drop("_no")
    replace_partitions(spark, current, in_months.unionByName(now.select("*", month)), months)
    others = superseded.join(hit, keys, "left_anti").select(*PAYMENT_COLUMNS)
    overwrite_table(others.unionByName(known.exceptAll(now)), losers)
    alone = spark.table(orphans)
    cut_off = rows.join(lost, "contract_key", "left_semi").select(*PAYMENT_COLUMNS)
    left = alone.join(gone, ID, "left_anti").select(*alone.columns)
    overwrite_table(left.unionByName(cut_off, allowMissingColumns=True), orphans)
    return changes, months


def retract(spark: SparkSession, lake: Lakehouse, deliveries: DataFrame) -> DataFrame:
    """Withdraw deliveries (rows with ``delivery_id``) from all layers of a lakehouse.

    Returns, and adds to ``gold.retraction_report``, one row per current record of silver
    that is gone or has changed. The deliveries are noted in ``raw.retracted_deliveries``;
    those noted before are skipped, so a second call changes nothing. A call that was
    stopped midway can be repeated: nothing is noted before all layers are written.
    """
    t, log = lake.table, lake.table("raw", "retracted_deliveries")
    gone = deliveries.select(ID).distinct()
    if spark.catalog.tableExists(log):
        gone = gone.join(spark.table(log), ID, "left_anti")
    gone = cut_lineage(gone.select(ID))
    if gone.isEmpty():
        return spark.createDataFrame([], REPORT)
    subjects, unknown = _retract_subjects(spark, lake, gone)
    contracts, named, lost = _retract_contracts(spark, lake, gone, unknown)
    payments, months = _retract_payments(spark, lake, gone, lost)
    of_contracts = spark.table(t("silver", "payments")).join(named, "contract_key", "left_semi").select(MONTH).distinct()
    refresh_gold_months(spark, lake, cut_lineage(months.unionByName(of_contracts).distinct()))
    overwrite_table(
        exposure_by_state_product(spark.table(t("silver", "contracts")), spark.table(t("silver", "subjects"))),
        t("gold", "exposure_by_state_product"),
    )
    for name in ("subjects_rejects", "contracts_rejects", "payments_rejects"):
        remove_deliveries(spark, t("silver", name), gone)
    for table in ("subject_records", "contracts", "payments"):
        remove_deliveries(spark, t("bronze", table), gone)
        remove_deliveries(spark, t("bronze", f"{table}_rejects"), gone)
    for table in FEED_TABLES.values():
        remove_deliveries(spark, t("raw", table), gone)
    report = cut_lineage(reduce(DataFrame.unionByName, [subjects, contracts, payments]))
    append_table(report, t("gold", "retraction_report"))
    append_table(gone, log)
    return report


def deliveries_of(manifest: DataFrame, provider: int, since: dt.datetime) -> DataFrame:
    """A provider's deliveries received at or after a time."""
    return manifest.filter((F.col("provider_id") == provider) & (F.col("received_at") >= ntz_literal(since))).select(ID).distinct()


def retract_deliveries(
    spark: SparkSession, tables_dir: str, provider: int = 1001, since: dt.datetime = dt.datetime(2026, 7, 1)
) -> DataFrame:
    """Build the layers from the feed tables, raw partitioned by provider, then withdraw
    one provider's deliveries since a time and report the silver records that changed."""
    feeds = Feeds(spark, tables_dir)
    lake = isolated_lakehouse(spark, "retract")
    for table in FEED_TABLES.values():
        rows = feeds.table(table)
        overwrite_table(rows, lake.table("raw", table), partition_by=["provider_id"] if "provider_id" in rows.columns else [])
    build_layers(spark, lake)
    return retract(spark, lake, deliveries_of(feeds.table("deliveries"), provider, since))


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

_GONE = "(SELECT delivery_id FROM deliveries WHERE provider_id = 1001 AND received_at >= TIMESTAMP '2026-07-01 00:00:00')"


def _silver(columns: str, table: str, retracted: bool) -> str:
    text = BUREAU_SQL
    if retracted:
        for feed in ("subject_records", "contracts", "payments"):
            text = text.replace(f"FROM {feed}\n", f"FROM {feed} WHERE delivery_id NOT IN {_GONE}\n")
    return f"({text} SELECT {columns} FROM {table})"


def _difference(name: str, table: str, key: str, number: str) -> str:
    return f"""
SELECT '{name}' AS table_name, b.{key} AS record_key, CAST({number.format('b')} AS INTEGER) AS installment_no,
       CASE WHEN a.{key} IS NULL THEN 'removed' ELSE 'changed' END AS outcome
FROM {_silver('*', table, False)} b LEFT JOIN {_silver('*', table, True)} a
  ON a.{key} = b.{key} AND {number.format('a')} IS NOT DISTINCT FROM {number.format('b')}
WHERE a.{key} IS NULL OR CAST(a AS VARCHAR) <> CAST(b AS VARCHAR)"""


RETRACTION_CHANGES_SQL = " UNION ALL ".join([
    _difference("subjects", "s_current", "doc_key", "NULL"),
    _difference("contracts", "c_silver", "contract_key", "NULL"),
    _difference("payments", "p_current", "contract_key", "{}.installment_no"),
])
