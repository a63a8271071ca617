"""Providers' customer files, whatever their layout, and what the bureau knows of each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_key, doc_valid
from strata.plans.bureau import Feeds
from strata.plans.gold import SUBJECT_PROFILE_SQL, subject_credit_profile
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table
from strata.sources.drift import land_changing_lines, read_landed
from strata.sources.workspace import cut_lineage

TABLE = "customer_files"
#: Later names of members, and the columns they belong to.
MEMBER_NAMES = {"name": "full_name", "mobile": "phone", "tax_id": "doc_number"}
KNOWN = ["contracts", "active_contracts", "providers", "total_limit", "late_installments"]


def land_customer_files(lake: Lakehouse, lines: DataFrame) -> DataFrame:
    """Land the customer files among (file_path, line) rows that are new, and return all
    landed rows under one schema."""
    land_changing_lines(lake, TABLE, lines, MEMBER_NAMES)
    return read_landed(lake, TABLE)


def enrich_customers(customers: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per provider and document with the bureau's figures, rows without a valid
    document). The provider is the second part of the file's path."""
    keyed = customers.withColumn("doc_key", doc_key("doc_number"))
    valid = F.coalesce(doc_valid("doc_key"), F.lit(False))
    provider = F.element_at(F.split("_source_file", "/"), 2).alias("provider")
    counted = keyed.filter(valid).groupBy(provider, "doc_key").agg(F.count("*").alias("records"))
    known = profiles.select("doc_key", F.lit(True).alias("known"), *KNOWN)
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c != "total_limit" else F.col(c) for c in KNOWN]
    enriched = counted.join(known, "doc_key", "left").select(
        "provider", "doc_key", "records", F.coalesce("known", F.lit(False)).alias("known"), *zero
    )
    return enriched, keyed.filter(~valid).drop("doc_key")


def enrich_customer_files(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Land the customer files and tell for each customer what the bureau knows
    (gold.enriched_customers); rows without a valid document, damaged lines included, go
    to silver.customers_without_document."""
    lake = lakehouse_for(spark, lake, "customers")
    customers = land_customer_files(lake, Feeds(spark, tables_dir).table("subject_file_lines"))
    if "doc_number" not in customers.columns:  # no file has any document
        customers = customers.withColumn("doc_number", F.lit(None).cast("string"))
    enriched, others = enrich_customers(customers, subject_credit_profile(spark, tables_dir, lake))
    overwrite_table(cut_lineage(others), lake.table("silver", "customers_without_document"))
    overwrite_table(enriched, lake.table("gold", "enriched_customers"))
    return spark.table(lake.table("gold", "enriched_customers"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

ENRICHED_CUSTOMERS_SQL = f"""
WITH l AS (
  SELECT split_part(file_path, '/', 2) AS provider, NULLIF(regexp_replace(
           CASE WHEN json_valid(line) THEN COALESCE(line::JSON ->> 'doc_number', line::JSON ->> 'tax_id') END, '[^0-9]', '', 'g'), '') AS doc_key
  FROM subject_file_lines
), c AS (
  SELECT provider, doc_key, COUNT(*) AS records FROM l
  WHERE length(doc_key) IN (11, 14) AND doc_key <> repeat(substr(doc_key, 1, 1), length(doc_key)) GROUP BY ALL
)
SELECT provider, c.doc_key, records, p.doc_key IS NOT NULL AS known, COALESCE(p.contracts, 0) AS contracts,
       COALESCE(p.active_contracts, 0) AS active_contracts, COALESCE(p.providers, 0) AS providers, p.total_limit,
       COALESCE(p.late_installments, 0) AS late_installments
FROM c LEFT JOIN ({SUBJECT_PROFILE_SQL}) p USING (doc_key)
"""
