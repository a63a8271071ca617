"""Jobs from raw feeds to bronze and silver.

Each job takes ``(spark, tables_dir)``, reads the delivered feed tables there,
and returns a lazy DataFrame; jobs that publish a layer table also take an
optional :class:`~strata.sources.catalog.Lakehouse` and write to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_key, doc_kind, doc_valid
from strata.operators.validate import FAILED, PASSED
from strata.plans.bureau import (
    BUREAU_SQL,
    CONTRACT_COLUMNS,
    CONTRACT_FIELDS,
    PAYMENT_COLUMNS,
    PAYMENT_FIELDS,
    SUBJECT_COLUMNS,
    SUBJECT_FIELDS,
    Bureau,
    Feeds,
    conformed,
    reject_rows,
)
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table
from strata.sources.workspace import cut_lineage


def _bureau(spark: SparkSession, tables_dir: str, carry_raw: bool = False) -> Bureau:
    return Bureau.from_feeds(Feeds(spark, tables_dir), carry_raw=carry_raw)


def _publish(df: DataFrame, lake: Lakehouse | None, layer: str, table: str, partition_by=()) -> DataFrame:
    if lake is None:
        return df
    name = lake.table(layer, table)
    overwrite_table(df, name, partition_by=partition_by)
    return df.sparkSession.table(name)


# ---------------------------------------------------------------- doc numbers

def normalize_doc_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw document text of any feed mapped to its digits-only
    key, its kind (person: 11 digits, company: 14) and validity."""
    feeds = Feeds(spark, tables_dir)
    values = (
        feeds.table("subject_records").select(F.col("doc_number").alias("raw_value"))
        .unionByName(feeds.table("contracts").select(F.col("doc_number").alias("raw_value")))
        .unionByName(feeds.table("inquiries").select(F.col("doc_number").alias("raw_value")))
        .unionByName(feeds.table("partner_links").select(F.col("company_doc").alias("raw_value")))
        .unionByName(feeds.table("partner_links").select(F.col("partner_doc").alias("raw_value")))
        .dropna()
        .distinct()
    )
    key = doc_key("raw_value")
    return values.select(
        "raw_value",
        key.alias("doc_key"),
        doc_kind(key).alias("doc_kind"),
        F.coalesce(doc_valid(key), F.lit(False)).alias("valid"),
    )


# ---------------------------------------------------------------- conform

def _conform_job(raw: DataFrame, fields, cols, lake, table, publish=True):
    staged = conformed(raw, fields, carry_raw=True)
    typed = staged.filter(F.size("_errors") == 0).select(*cols)
    if not publish:
        return typed
    lake = lakehouse_for(raw.sparkSession, lake, "bronze")
    overwrite_table(reject_rows(staged, raw.columns), lake.table("bronze", f"{table}_rejects"))
    return _publish(typed, lake, "bronze", table)


def conform_subject_records(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """Typed, cleaned subject records, written to bronze; rows whose casts fail
    go to the rejects table with their original text and failed columns."""
    raw = Feeds(spark, tables_dir).subjects_raw
    return _conform_job(raw, SUBJECT_FIELDS, SUBJECT_COLUMNS, lake, "subject_records", publish)


def conform_contracts(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """Typed, cleaned contract revisions (bronze); cast failures go to rejects."""
    raw = Feeds(spark, tables_dir).contracts_raw
    return _conform_job(raw, CONTRACT_FIELDS, CONTRACT_COLUMNS, lake, "contracts", publish)


def conform_payments(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """Typed, cleaned installment reports (bronze); cast failures go to rejects."""
    raw = Feeds(spark, tables_dir).payments_raw
    return _conform_job(raw, PAYMENT_FIELDS, PAYMENT_COLUMNS, lake, "payments", publish)


# ---------------------------------------------------------------- validate

def validate_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conformed subject record with the quality rules it breaks."""
    b = _bureau(spark, tables_dir)
    return b.subjects_checked.select(
        "doc_key", "provider_id", "delivery_id", "updated_at", PASSED, FAILED
    )


def validate_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conformed installment report with the quality rules it breaks."""
    b = _bureau(spark, tables_dir)
    return b.payments_checked.select(
        "contract_key", "installment_no", "reported_at", "delivery_id", PASSED, FAILED
    )


# ---------------------------------------------------------------- link

def link_contracts_to_subjects(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """Every conformed contract revision flagged linked when its doc_key names
    a valid subject; orphans are kept and flagged, never dropped, and are also
    written apart (silver.contracts_orphans)."""
    b = _bureau(spark, tables_dir)
    out = b.contracts_linked.select(
        "contract_key", "revision", "reported_at", "delivery_id", "doc_key", "linked"
    )
    if not publish:
        return out
    lake = lakehouse_for(spark, lake, "link")
    name = lake.table("silver", "contract_links")
    overwrite_table(out, name)
    overwrite_table(spark.table(name).filter(~F.col("linked")), lake.table("silver", "contracts_orphans"))
    return spark.table(name)


def link_payments_to_contracts(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """Every valid installment report flagged linked when its contract is
    known; orphans are also written apart (silver.payments_orphans)."""
    b = _bureau(spark, tables_dir)
    linked = b.payments_linked
    out = linked.select("contract_key", "installment_no", "reported_at", "delivery_id", "linked")
    if not publish:
        return out
    lake = lakehouse_for(spark, lake, "link")
    name = lake.table("silver", "payment_links")
    overwrite_table(linked, name)
    overwrite_table(spark.table(name).filter(~F.col("linked")).drop("linked"), lake.table("silver", "payments_orphans"))
    return spark.table(name).select("contract_key", "installment_no", "reported_at", "delivery_id", "linked")


# ---------------------------------------------------------------- rejects

def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per feed, provider and reason (failed column or rule)."""
    b = _bureau(spark, tables_dir)

    def reasons(df: DataFrame, col: str, feed: str) -> DataFrame:
        return df.select(
            F.lit(feed).alias("feed"), "provider_id", F.explode(col).alias("reason")
        )

    parts = [
        reasons(b.subjects_staged, "_errors", "subjects"),
        reasons(b.contracts_staged, "_errors", "contracts"),
        reasons(b.payments_staged, "_errors", "payments"),
        reasons(b.subjects_checked, FAILED, "subjects"),
        reasons(b.payments_checked, FAILED, "payments"),
    ]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return allr.groupBy("feed", "provider_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- silver

def silver_subjects_current(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """One current record per subject document: the newest valid record wins.
    Written to silver.subjects; superseded records go to
    silver.subjects_superseded."""
    b = _bureau(spark, tables_dir)
    if not publish:
        return b.subjects_current
    lake = lakehouse_for(spark, lake, "silver")
    b.__dict__["subjects_valid"] = cut_lineage(b.subjects_valid)
    overwrite_table(b.subjects_superseded, lake.table("silver", "subjects_superseded"))
    return _publish(b.subjects_current, lake, "silver", "subjects")


def silver_contracts_current(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """One current revision per contract, flagged when its subject is known.
    Written to silver.contracts; superseded revisions go to
    silver.contracts_superseded."""
    b = _bureau(spark, tables_dir)
    if not publish:
        return b.contracts_current
    lake = lakehouse_for(spark, lake, "silver")
    _, superseded = b.contract_revisions_split()
    overwrite_table(superseded, lake.table("silver", "contracts_superseded"))
    return _publish(b.contracts_current, lake, "silver", "contracts")


def silver_payments_current(
    spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None, publish: bool = True
) -> DataFrame:
    """One current report per contract installment, from valid, linked
    reports. Written to silver.payments partitioned by due month; superseded
    and orphan rows go to their own tables."""
    b = _bureau(spark, tables_dir)
    if not publish:
        return b.payments_current
    lake = lakehouse_for(spark, lake, "silver")
    # Current, superseded and orphan rows all come from the linked reports:
    # materialize them once instead of re-deriving them from raw per output.
    b.__dict__["payments_linked"] = cut_lineage(b.payments_linked)
    current = b.payments_current
    _, superseded = b.payments_split()
    overwrite_table(superseded.select(*PAYMENT_COLUMNS), lake.table("silver", "payments_superseded"))
    orphans = b.payments_linked.filter(~F.col("linked")).select(*PAYMENT_COLUMNS)
    overwrite_table(orphans, lake.table("silver", "payments_orphans"))
    # Range-partition on the partition column (then key) so each task writes
    # one or two months: few, large files, and a busy month still spreads over
    # several tasks.
    staged = current.withColumn("due_month", F.trunc("due_date", "month")).repartitionByRange(
        "due_month", "contract_key"
    )
    overwrite_table(staged, lake.table("silver", "payments"), partition_by=["due_month"])
    return spark.table(lake.table("silver", "payments")).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

NORMALIZED_DOC_NUMBERS_SQL = """
WITH v AS (
  SELECT doc_number AS raw_value FROM subject_records UNION SELECT doc_number FROM contracts
  UNION SELECT doc_number FROM inquiries UNION SELECT company_doc FROM partner_links
  UNION SELECT partner_doc FROM partner_links
), k AS (
  SELECT raw_value, NULLIF(regexp_replace(raw_value, '[^0-9]', '', 'g'), '') AS doc_key FROM v WHERE raw_value IS NOT NULL
)
SELECT raw_value, doc_key,
       CASE length(doc_key) WHEN 11 THEN 'person' WHEN 14 THEN 'company' END AS doc_kind,
       COALESCE(length(doc_key) IN (11, 14) AND doc_key <> repeat(substr(doc_key, 1, 1), length(doc_key)), false) AS valid
FROM k
"""

CONFORMED_SUBJECTS_SQL = BUREAU_SQL + """
SELECT doc_key, subject_kind, full_name, birth_date, email, phone, city, state, monthly_income, updated_at,
       provider_id, delivery_id FROM s_typed
"""

CONFORMED_CONTRACTS_SQL = BUREAU_SQL + """
SELECT contract_key, provider_id, doc_key, product, opened_on, credit_limit, status, revision, reported_at,
       delivery_id FROM c_typed
"""

CONFORMED_PAYMENTS_SQL = BUREAU_SQL + """
SELECT contract_key, provider_id, installment_no, due_date, paid_date, amount_due, amount_paid, reported_at,
       delivery_id FROM p_typed
"""

SUBJECT_RULE_CHECKS_SQL = BUREAU_SQL + """
SELECT doc_key, provider_id, delivery_id, updated_at, len(failed_rules) = 0 AS passed, failed_rules FROM s_checked
"""

PAYMENT_RULE_CHECKS_SQL = BUREAU_SQL + """
SELECT contract_key, installment_no, reported_at, delivery_id, len(failed_rules) = 0 AS passed, failed_rules
FROM p_checked
"""

CONTRACT_SUBJECT_LINKS_SQL = BUREAU_SQL + """
SELECT contract_key, revision, reported_at, delivery_id, doc_key,
       doc_key IS NOT NULL AND doc_key IN (SELECT doc_key FROM s_valid) AS linked
FROM c_typed
"""

PAYMENT_CONTRACT_LINKS_SQL = BUREAU_SQL + """
SELECT contract_key, installment_no, reported_at, delivery_id, linked FROM p_linked
"""

REJECT_REASON_COUNTS_SQL = BUREAU_SQL + """
, reasons AS (
  SELECT 'subjects' AS feed, provider_id, unnest(cast_errors) AS reason FROM s_staged
  UNION ALL SELECT 'contracts', provider_id, unnest(cast_errors) FROM c_staged
  UNION ALL SELECT 'payments', provider_id, unnest(cast_errors) FROM p_staged
  UNION ALL SELECT 'subjects', provider_id, unnest(failed_rules) FROM s_checked
  UNION ALL SELECT 'payments', provider_id, unnest(failed_rules) FROM p_checked
)
SELECT feed, provider_id, reason, COUNT(*) AS rows FROM reasons GROUP BY feed, provider_id, reason
"""

CURRENT_SUBJECTS_SQL = BUREAU_SQL + """
SELECT doc_key, subject_kind, full_name, birth_date, email, phone, city, state, monthly_income, updated_at,
       provider_id, delivery_id, n_records FROM s_current
"""

CURRENT_CONTRACTS_SQL = BUREAU_SQL + "SELECT * FROM c_silver"

CURRENT_PAYMENTS_SQL = BUREAU_SQL + """
SELECT contract_key, provider_id, installment_no, due_date, paid_date, amount_due, amount_paid, reported_at,
       delivery_id FROM p_current
"""
