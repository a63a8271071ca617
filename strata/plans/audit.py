"""Audit jobs: quality across layers, record outcomes, lineage.

These jobs make the lakehouse's promises checkable: quality rises from raw to
silver, every raw record ends in exactly one outcome, and any gold row can be
traced back to the raw records behind it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import ntz_literal
from strata.operators.lineage import reconcile, trace_rows
from strata.operators.quality import column_profile as _column_profile
from strata.operators.quality import missing_share_by, quality_report
from strata.operators.sampling import stratified_sample
from strata.plans.bureau import BUREAU_SQL, PAYMENT_COLUMNS, Bureau, Feeds
from strata.plans.gold import payment_performance
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table

OUTCOMES = ["cast_reject", "rule_reject", "orphan", "superseded", "kept"]


def layer_quality_report(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Rows, NULLs and distinct values per column of payments in raw, bronze
    and silver, making the rise in quality measurable."""
    b = Bureau.from_feeds(Feeds(spark, tables_dir))
    report = quality_report(
        [("raw", b.payments_raw), ("bronze", b.payments_bronze.select(*PAYMENT_COLUMNS)), ("silver", b.payments_current)]
    )
    lake = lakehouse_for(spark, lake, "quality")
    name = lake.table("gold", "quality_report")
    overwrite_table(report.withColumn("run_at", ntz_literal(dt.datetime.now())), name)
    return spark.table(name).drop("run_at")


def column_profile(spark: SparkSession, tables_dir: str, table: str = "subject_records") -> DataFrame:
    """Profile every column of a table (here the delivered subject records)."""
    return _column_profile(Feeds(spark, tables_dir).table(table))


def null_rate_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of missing optional subject fields per delivery, to spot feeds
    that degrade."""
    s = Feeds(spark, tables_dir).subjects_raw
    out = missing_share_by(
        s, ["delivery_id"], ["email", "phone", "city", "birth_date", "monthly_income"],
        extra=[F.min("provider_id").alias("provider_id")],
    )
    return out.select("delivery_id", "field", "provider_id", "rows", "missing", "missing_share")


def payment_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw payments row (raw columns) with its single outcome."""
    return Bureau.from_feeds(Feeds(spark, tables_dir), carry_raw=True).payment_outcomes()


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def provider_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per provider: rows rejected by casts or rules, orphaned, superseded, kept.

    Only counts are needed, so each outcome is counted where it arises and
    superseded is derived as linked minus kept (one kept row per key); no
    outcome rows are materialized.
    """
    b = Bureau.from_feeds(Feeds(spark, tables_dir))
    staged = b.payments_staged.select("provider_id", (F.size("_errors") > 0).alias("_cast"))
    checked = b.payments_checked.select("provider_id", (~F.col("passed")).alias("_rule"))
    linked = b.payments_linked.select("provider_id", "linked")
    kept = b.payments_current.groupBy("provider_id").agg(F.count(F.lit(1)).alias("kept"))
    counts = (
        staged.groupBy("provider_id").agg(F.count(F.lit(1)).alias("rows"), F.count_if("_cast").alias("cast_rejects"))
        .join(checked.groupBy("provider_id").agg(F.count_if("_rule").alias("rule_rejects")), "provider_id", "left")
        .join(
            linked.groupBy("provider_id").agg(
                F.count_if(~F.col("linked")).alias("orphans"), F.count_if("linked").alias("_linked")
            ),
            "provider_id", "left",
        )
        .join(kept, "provider_id", "left")
    )
    return counts.select(
        "provider_id", "rows", _zero("cast_rejects").alias("cast_rejects"), _zero("rule_rejects").alias("rule_rejects"),
        _zero("orphans").alias("orphans"), (_zero("_linked") - _zero("kept")).alias("superseded"), _zero("kept").alias("kept"),
        ((F.col("rows") - _zero("kept")) / F.col("rows")).alias("loss_share"),
    )


def reconcile_record_outcomes(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every raw payment row accounted for as kept, rejected or superseded;
    lost and unexpected rows reported (both 0 for a correct run)."""
    raw = Feeds(spark, tables_dir).payments_raw
    out = reconcile(raw, payment_outcomes(spark, tables_dir), OUTCOMES)
    lake = lakehouse_for(spark, lake, "reconcile")
    name = lake.table("gold", "reconciliation")
    overwrite_table(out.withColumn("run_at", ntz_literal(dt.datetime.now())), name)
    return spark.table(name).drop("run_at")


def trace_gold_to_raw(
    spark: SparkSession, tables_dir: str, provider_id: int = 1001, due_month: str = "2025-06-01"
) -> DataFrame:
    """The raw installment records behind chosen gold payment-performance rows.

    Gold rows are chosen by provider and due month (any product). The raw rows
    returned are those whose conformed values became a silver row of those
    groups; identical raw copies are all returned.
    """
    b = Bureau.from_feeds(Feeds(spark, tables_dir), carry_raw=True)
    gold = payment_performance(b.payments_current, b.contracts_current)
    chosen = gold.filter(
        (F.col("provider_id") == provider_id) & (F.col("due_month") == F.lit(due_month).cast("date"))
    )
    model_input = b.payments_current.join(
        b.contracts_current.select("contract_key", "product"), "contract_key", "left"
    ).withColumn("due_month", F.trunc("due_date", "month"))
    silver_rows = model_input.join(
        chosen.select("provider_id", "product", "due_month"),
        [model_input[c].eqNullSafe(chosen[c]) for c in ("provider_id", "product", "due_month")],
        "left_semi",
    ).select(*PAYMENT_COLUMNS)
    raw_cols = b.payments_raw.columns
    candidates = b.payments_known.select(*PAYMENT_COLUMNS, *[f"_raw_{c}" for c in raw_cols])
    behind = trace_rows(candidates, silver_rows, PAYMENT_COLUMNS).select(
        *[F.col(f"_raw_{c}").alias(c) for c in raw_cols]
    )
    return trace_rows(b.payments_raw, behind.distinct(), raw_cols)


def stratified_review_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, minimum: int = 5, seed: int = 20260701
) -> DataFrame:
    """A repeatable random sample of raw installment reports per provider, for
    manual review: min(r, max(minimum, round(fraction x r))) rows each."""
    return stratified_sample(Feeds(spark, tables_dir).payments_raw, ["provider_id"], fraction, minimum, seed)


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

PROVIDER_SCORECARD_SQL = BUREAU_SQL + """
, raw_n AS (SELECT provider_id, COUNT(*) AS n FROM payments GROUP BY ALL),
cast_n AS (SELECT provider_id, COUNT(*) AS n FROM p_staged WHERE len(cast_errors) > 0 GROUP BY ALL),
rule_n AS (SELECT provider_id, COUNT(*) AS n FROM p_checked WHERE len(failed_rules) > 0 GROUP BY ALL),
orphan_n AS (SELECT provider_id, COUNT(*) AS n FROM p_linked WHERE NOT linked GROUP BY ALL),
linked_n AS (SELECT provider_id, COUNT(*) AS n FROM p_linked WHERE linked GROUP BY ALL),
kept_n AS (SELECT provider_id, COUNT(*) AS n FROM p_current GROUP BY ALL)
SELECT r.provider_id, r.n AS rows, COALESCE(c.n, 0) AS cast_rejects, COALESCE(u.n, 0) AS rule_rejects,
       COALESCE(o.n, 0) AS orphans, COALESCE(l.n, 0) - COALESCE(k.n, 0) AS superseded, COALESCE(k.n, 0) AS kept,
       (r.n - COALESCE(k.n, 0)) / r.n AS loss_share
FROM raw_n r LEFT JOIN cast_n c USING (provider_id) LEFT JOIN rule_n u USING (provider_id)
LEFT JOIN orphan_n o USING (provider_id) LEFT JOIN linked_n l USING (provider_id) LEFT JOIN kept_n k USING (provider_id)
"""

NULL_RATE_BY_DELIVERY_SQL = """
WITH f AS (
  SELECT delivery_id, provider_id, 'email' AS field, email AS v FROM subject_records
  UNION ALL SELECT delivery_id, provider_id, 'phone', phone FROM subject_records
  UNION ALL SELECT delivery_id, provider_id, 'city', city FROM subject_records
  UNION ALL SELECT delivery_id, provider_id, 'birth_date', birth_date FROM subject_records
  UNION ALL SELECT delivery_id, provider_id, 'monthly_income', monthly_income FROM subject_records
)
SELECT delivery_id, field, MIN(provider_id) AS provider_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE v IS NULL OR TRIM(v) = '') AS missing,
       COUNT(*) FILTER (WHERE v IS NULL OR TRIM(v) = '') / COUNT(*) AS missing_share
FROM f GROUP BY delivery_id, field
"""


def _column_stats_sql(layer: str, source: str, columns: list[str]) -> str:
    parts = [
        f"SELECT '{layer}' AS layer, '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"COUNT(DISTINCT {c}) AS distinct_values FROM {source}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


LAYER_QUALITY_SQL = BUREAU_SQL + "\n" + "\nUNION ALL\n".join([
    _column_stats_sql("raw", "payments", ["contract_ref", "provider_id", "installment_no", "due_date", "paid_date",
                                          "amount_due", "amount_paid", "reported_at", "delivery_id"]),
    _column_stats_sql("bronze", "p_typed", PAYMENT_COLUMNS),
    _column_stats_sql("silver", "p_current", PAYMENT_COLUMNS),
])

_SUBJECT_TEXT_COLUMNS = ["doc_number", "subject_kind", "full_name", "birth_date", "email", "phone", "city", "state",
                         "monthly_income", "updated_at"]

SUBJECT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{c}' AS column_name, 'string' AS data_type, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {c} IS NULL) AS nulls, "
        f"COUNT(*) FILTER (WHERE TRIM({c}) = '') AS blanks, COUNT(DISTINCT {c}) AS distinct_values, "
        f"MIN({c}) AS min_value, MAX({c}) AS max_value, CAST(MAX(length({c})) AS INTEGER) AS max_length "
        f"FROM subject_records"
        for c in _SUBJECT_TEXT_COLUMNS
    ]
    + [
        f"SELECT '{c}', 'bigint', COUNT(*), COUNT(*) FILTER (WHERE {c} IS NULL), 0, COUNT(DISTINCT {c}), "
        f"CAST(MIN({c}) AS VARCHAR), CAST(MAX({c}) AS VARCHAR), CAST(NULL AS INTEGER) FROM subject_records"
        for c in ("provider_id", "delivery_id")
    ]
)


IDENTITY_FIELDS = ["subject_kind", "full_name", "birth_date"]


def subject_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity attributes that providers report differently for the same
    document: a data-quality signal for disputes and entity resolution.

    Over valid subject records, each identity field is unpivoted to (doc_key,
    field, value); one row per doc_key and field with more than one distinct
    non-null value: distinct_values, and providers (distinct providers that
    sent the document). Names compare after folding case.
    """
    b = Bureau.from_feeds(Feeds(spark, tables_dir))
    valid = b.subjects_valid.select(
        "doc_key", "provider_id",
        F.col("subject_kind").cast("string").alias("subject_kind"),
        F.upper("full_name").alias("full_name"),
        F.col("birth_date").cast("string").alias("birth_date"),
    )
    providers = valid.groupBy("doc_key").agg(F.count_distinct("provider_id").alias("providers"))
    long = valid.unpivot(["doc_key"], IDENTITY_FIELDS, "field", "value")
    conflicts = (
        long.groupBy("doc_key", "field").agg(F.count_distinct("value").alias("distinct_values"))
        .filter(F.col("distinct_values") > 1)
    )
    return conflicts.join(providers, "doc_key").select("doc_key", "field", "distinct_values", "providers")


SUBJECT_CONFLICTS_SQL = BUREAU_SQL + """
, v AS (
  SELECT doc_key, provider_id, subject_kind, upper(full_name) AS full_name, CAST(birth_date AS VARCHAR) AS birth_date
  FROM s_valid
), p AS (SELECT doc_key, COUNT(DISTINCT provider_id) AS providers FROM v GROUP BY ALL),
l AS (
  SELECT doc_key, 'subject_kind' AS field, subject_kind AS value FROM v
  UNION ALL SELECT doc_key, 'full_name', full_name FROM v
  UNION ALL SELECT doc_key, 'birth_date', birth_date FROM v
), c AS (SELECT doc_key, field, COUNT(DISTINCT value) AS distinct_values FROM l GROUP BY ALL HAVING COUNT(DISTINCT value) > 1)
SELECT c.doc_key, c.field, c.distinct_values, p.providers FROM c JOIN p USING (doc_key)
"""
