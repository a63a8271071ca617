"""Gold models and per-entity profiles built from the silver tables.

Every model aggregates each source to the grain it needs before joining
(``entity_profile``), so joins never multiply rows and shuffles carry
pre-aggregated data. Money is summed as DECIMAL(18,2) and given as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_key
from strata.functions.mask import mask_doc, mask_email
from strata.operators.model import entity_profile, money_total
from strata.plans.bureau import BUREAU_SQL, Bureau, Feeds
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table
from strata.sources.workspace import scratch_dir

PROFILE_YEAR = 2026
CURRENT_AFTER = "2026-12-31"


def bureau(spark: SparkSession, tables_dir: str, carry_raw: bool = False) -> Bureau:
    return Bureau.from_feeds(Feeds(spark, tables_dir), carry_raw=carry_raw)


def _publish(df: DataFrame, lake: Lakehouse | None, table: str) -> DataFrame:
    """Overwrite ``gold.<table>`` (in a fresh lakehouse when none is given) and
    return the table as read back."""
    lake = lakehouse_for(df.sparkSession, lake, "gold")
    name = lake.table("gold", table)
    overwrite_table(df, name)
    return df.sparkSession.table(name)


def payment_performance(payments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly installment performance per provider and product."""
    products = contracts.select("contract_key", "product")
    p = payments.join(products, "contract_key", "left")
    return (
        p.withColumn("due_month", F.trunc("due_date", "month"))
        .groupBy("provider_id", "product", "due_month")
        .agg(
            F.count(F.lit(1)).alias("installments"),
            F.count_if(F.col("paid_date") <= F.col("due_date")).alias("paid_on_time"),
            F.count_if(F.col("paid_date") > F.col("due_date")).alias("paid_late"),
            F.count_if(F.col("paid_date").isNull()).alias("unpaid"),
            money_total("amount_due").alias("due_total"),
            money_total("amount_paid").alias("paid_total"),
        )
    )


def gold_payment_performance(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold: installments, on-time, late and unpaid counts and totals per
    provider, product and due month."""
    b = bureau(spark, tables_dir)
    return _publish(payment_performance(b.payments_current, b.contracts_current), lake, "payment_performance")


def exposure_by_state_product(contracts: DataFrame, subjects: DataFrame) -> DataFrame:
    active = contracts.filter(F.col("status") == "active")
    states = subjects.select("doc_key", "state", F.lit(True).alias("_known"))
    j = active.join(states, "doc_key", "left")
    return j.groupBy("state", "product").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct(F.when(F.col("_known"), F.col("doc_key"))).alias("subjects"),
        money_total("credit_limit").alias("total_limit"),
    )


def gold_exposure_by_state_product(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold: active credit exposure by the subject's state and the product."""
    b = bureau(spark, tables_dir)
    return _publish(
        exposure_by_state_product(b.contracts_current, b.subjects_current), lake, "exposure_by_state_product"
    )


def credit_profile(b: Bureau, inquiries: DataFrame) -> DataFrame:
    """One profile row per current subject, compiled from several sources."""
    subjects = b.subjects_current.select("doc_key", "subject_kind", "state")
    contracts = b.contracts_current
    active = F.col("status") == "active"
    contract_stats = contracts.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(active).alias("active_contracts"),
        F.count_distinct("provider_id").alias("providers"),
        money_total(F.when(active, F.col("credit_limit"))).alias("total_limit"),
    )
    owners = contracts.select("contract_key", "doc_key")
    late = F.col("paid_date").isNull() | (F.col("paid_date") > F.col("due_date"))
    days_late = F.datediff("paid_date", "due_date")
    installment_stats = (
        b.payments_current.join(owners, "contract_key")
        .groupBy("doc_key")
        .agg(
            F.count(F.lit(1)).alias("installments"),
            F.count_if(late).alias("late_installments"),
            F.max(days_late).alias("max_days_late"),
        )
    )
    inquiry_stats = (
        inquiries.filter(F.year("asked_at") == PROFILE_YEAR)
        .select(doc_key("doc_number").alias("doc_key"), "inquiry_id")
        .dropna()
        .groupBy("doc_key")
        .agg(F.count_distinct("inquiry_id").alias("inquiries_2026"))
    )
    return entity_profile(
        subjects,
        "doc_key",
        [contract_stats, installment_stats, inquiry_stats],
        counts=["contracts", "active_contracts", "providers", "installments",
                "late_installments", "inquiries_2026"],
    ).select(
        "doc_key", "subject_kind", "state", "contracts", "active_contracts", "providers",
        "total_limit", "installments", "late_installments",
        F.col("max_days_late").cast("int").alias("max_days_late"), "inquiries_2026",
    )


def subject_credit_profile(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold: one bureau profile per subject from contracts, installments and inquiries."""
    b = bureau(spark, tables_dir)
    inquiries = Feeds(spark, tables_dir).table("inquiries")
    return _publish(credit_profile(b, inquiries), lake, "subject_profile")


def current_links(partner_links: DataFrame, after: str = CURRENT_AFTER) -> DataFrame:
    """Registry links still in force after ``after``; repeated rows once."""
    return partner_links.filter(
        F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(after).cast("date"))
    ).dropDuplicates()


def company_profile(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Gold: one row per company with its current partners, declared ownership
    and credit exposure."""
    feeds = Feeds(spark, tables_dir)
    b = bureau(spark, tables_dir)
    companies = b.subjects_current.filter(F.col("subject_kind") == "PJ").select("doc_key", "full_name")
    links = current_links(feeds.table("partner_links"))
    n = F.length("partner_doc")
    partner_stats = (
        links.select(F.col("company_doc").alias("doc_key"), "partner_doc").distinct()
        .groupBy("doc_key")
        .agg(
            F.count(F.lit(1)).alias("partners"),
            F.count_if(n == 11).alias("person_partners"),
            F.count_if(n == 14).alias("company_partners"),
        )
    )
    share_stats = (
        links.filter(F.col("role") == "shareholder")
        .groupBy(F.col("company_doc").alias("doc_key"))
        .agg(F.sum("share_pct").cast("double").alias("share_total"))
    )
    active = F.col("status") == "active"
    contract_stats = b.contracts_current.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("contracts"),
        money_total(F.when(active, F.col("credit_limit"))).alias("total_limit"),
    )
    out = entity_profile(
        companies, "doc_key", [partner_stats, share_stats, contract_stats],
        counts=["partners", "person_partners", "company_partners", "contracts"],
    )
    out = out.select(
        "doc_key", "full_name", "partners", "person_partners", "company_partners",
        "share_total", "contracts", "total_limit",
    )
    return _publish(out, lake, "company_profile")


def masked_profile_export(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Subject profiles for a bureau client, with document and e-mail masked.

    Name, phone, birth date and the full document never leave. With
    ``folder``, the export is also written there as Parquet files.
    """
    b = bureau(spark, tables_dir)
    inquiries = Feeds(spark, tables_dir).table("inquiries")
    profile = credit_profile(b, inquiries)
    emails = b.subjects_current.select("doc_key", "email")
    out = profile.join(emails, "doc_key", "left").select(
        mask_doc("doc_key").alias("masked_doc"),
        mask_email("email").alias("masked_email"),
        "state", "contracts", "active_contracts", "total_limit", "late_installments",
    )
    folder = folder or scratch_dir(spark, "profile-export")
    out.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def marketing_audience_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reachable people (with an e-mail) by state and income band."""
    b = bureau(spark, tables_dir)
    income = F.col("monthly_income")
    band = (
        F.when(income.isNull(), "unknown")
        .when(income < 2000, "under_2000")
        .when(income < 5000, "2000_4999")
        .when(income < 10000, "5000_9999")
        .otherwise("10000_plus")
    )
    return (
        b.subjects_current.filter((F.col("subject_kind") == "PF") & F.col("email").isNotNull())
        .groupBy("state", band.alias("income_band"))
        .agg(F.count(F.lit(1)).alias("people"))
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

PAYMENT_PERFORMANCE_SQL = BUREAU_SQL + """
SELECT p.provider_id, c.product, CAST(date_trunc('month', p.due_date) AS DATE) AS due_month,
       COUNT(*) AS installments,
       COUNT(*) FILTER (WHERE p.paid_date <= p.due_date) AS paid_on_time,
       COUNT(*) FILTER (WHERE p.paid_date > p.due_date) AS paid_late,
       COUNT(*) FILTER (WHERE p.paid_date IS NULL) AS unpaid,
       CAST(SUM(p.amount_due) AS DOUBLE) AS due_total, CAST(SUM(p.amount_paid) AS DOUBLE) AS paid_total
FROM p_current p LEFT JOIN c_silver c ON p.contract_key = c.contract_key
GROUP BY ALL
"""

EXPOSURE_BY_STATE_PRODUCT_SQL = BUREAU_SQL + """
SELECT s.state, c.product, COUNT(*) AS contracts, COUNT(DISTINCT s.doc_key) AS subjects,
       CAST(SUM(c.credit_limit) AS DOUBLE) AS total_limit
FROM c_silver c LEFT JOIN s_current s ON c.doc_key = s.doc_key
WHERE c.status = 'active'
GROUP BY ALL
"""

MARKETING_AUDIENCE_SQL = BUREAU_SQL + """
SELECT state,
       CASE WHEN monthly_income IS NULL THEN 'unknown' WHEN monthly_income < 2000 THEN 'under_2000'
            WHEN monthly_income < 5000 THEN '2000_4999' WHEN monthly_income < 10000 THEN '5000_9999'
            ELSE '10000_plus' END AS income_band,
       COUNT(*) AS people
FROM s_current WHERE subject_kind = 'PF' AND email IS NOT NULL
GROUP BY ALL
"""

_INQUIRY_KEYS_SQL = """
, q AS (SELECT DISTINCT inquiry_id, NULLIF(regexp_replace(doc_number, '[^0-9]', '', 'g'), '') AS doc_key, asked_at FROM inquiries)
"""

SUBJECT_PROFILE_SQL = BUREAU_SQL + _INQUIRY_KEYS_SQL + """
, cs AS (
  SELECT doc_key, COUNT(*) AS contracts, COUNT(*) FILTER (WHERE status = 'active') AS active_contracts,
         COUNT(DISTINCT provider_id) AS providers,
         CAST(SUM(credit_limit) FILTER (WHERE status = 'active') AS DOUBLE) AS total_limit
  FROM c_silver GROUP BY ALL
), ps AS (
  SELECT c.doc_key, COUNT(*) AS installments,
         COUNT(*) FILTER (WHERE p.paid_date IS NULL OR p.paid_date > p.due_date) AS late_installments,
         MAX(date_diff('day', p.due_date, p.paid_date)) AS max_days_late
  FROM p_current p JOIN c_silver c ON p.contract_key = c.contract_key GROUP BY ALL
), qs AS (
  SELECT doc_key, COUNT(DISTINCT inquiry_id) AS inquiries_2026 FROM q
  WHERE year(asked_at) = 2026 AND doc_key IS NOT NULL GROUP BY ALL
)
SELECT s.doc_key, s.subject_kind, s.state, COALESCE(cs.contracts, 0) AS contracts,
       COALESCE(cs.active_contracts, 0) AS active_contracts, COALESCE(cs.providers, 0) AS providers, cs.total_limit,
       COALESCE(ps.installments, 0) AS installments, COALESCE(ps.late_installments, 0) AS late_installments,
       CAST(ps.max_days_late AS INTEGER) AS max_days_late, COALESCE(qs.inquiries_2026, 0) AS inquiries_2026
FROM s_current s LEFT JOIN cs USING (doc_key) LEFT JOIN ps USING (doc_key) LEFT JOIN qs USING (doc_key)
"""

MASKED_PROFILE_SQL = SUBJECT_PROFILE_SQL.replace(
    "SELECT s.doc_key, s.subject_kind, s.state,",
    "SELECT s.doc_key, s.email, s.subject_kind, s.state,",
)
MASKED_PROFILE_SQL = f"""
SELECT CASE WHEN length(doc_key) > 5 THEN substr(doc_key, 1, 3) || repeat('*', length(doc_key) - 5) || substr(doc_key, -2)
            ELSE doc_key END AS masked_doc,
       CASE WHEN email IS NOT NULL THEN substr(email, 1, 1) || '***@' || substr(email, strpos(email, '@') + 1) END AS masked_email,
       state, contracts, active_contracts, total_limit, late_installments
FROM ({MASKED_PROFILE_SQL})
"""

COMPANY_PROFILE_SQL = BUREAU_SQL + """
, links AS (SELECT DISTINCT * FROM partner_links WHERE valid_to IS NULL OR valid_to > DATE '2026-12-31'),
pl AS (
  SELECT company_doc AS doc_key, COUNT(DISTINCT partner_doc) AS partners,
         COUNT(DISTINCT partner_doc) FILTER (WHERE length(partner_doc) = 11) AS person_partners,
         COUNT(DISTINCT partner_doc) FILTER (WHERE length(partner_doc) = 14) AS company_partners
  FROM links GROUP BY ALL
), sh AS (
  SELECT company_doc AS doc_key, CAST(SUM(share_pct) AS DOUBLE) AS share_total FROM links WHERE role = 'shareholder' GROUP BY ALL
), cs AS (
  SELECT doc_key, COUNT(*) AS contracts, CAST(SUM(credit_limit) FILTER (WHERE status = 'active') AS DOUBLE) AS total_limit
  FROM c_silver GROUP BY ALL
)
SELECT s.doc_key, s.full_name, COALESCE(pl.partners, 0) AS partners, COALESCE(pl.person_partners, 0) AS person_partners,
       COALESCE(pl.company_partners, 0) AS company_partners, sh.share_total, COALESCE(cs.contracts, 0) AS contracts,
       cs.total_limit
FROM s_current s LEFT JOIN pl USING (doc_key) LEFT JOIN sh USING (doc_key) LEFT JOIN cs USING (doc_key)
WHERE s.subject_kind = 'PJ'
"""
