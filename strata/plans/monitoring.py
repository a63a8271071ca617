"""Portfolio monitoring: what happens to a provider's customers elsewhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import doc_valid
from strata.operators.holding import holder_changes, holders_at
from strata.operators.latest import latest_per_key
from strata.plans.bureau import BUREAU_SQL, Bureau, Feeds
from strata.sources.catalog import Lakehouse, lakehouse_for, overwrite_table
from strata.sources.workspace import cut_lineage

TIES = [("delivery_id", "desc"), ("status", "asc"), ("doc_key", "asc"), ("provider_id", "asc")]


def contract_events(contracts: DataFrame) -> DataFrame:
    """When each contract was first reported, and when first as written off, with the
    provider and the subject named then. Events without a valid document are left out."""
    first = [("reported_at", "asc"), ("revision", "desc"), *TIES]
    kinds = {"contract_added": contracts, "written_off": contracts.filter(F.col("status") == "written_off")}
    added, lost = (
        latest_per_key(rows, ["contract_key"], first).select(
            "provider_id", "doc_key", F.lit(kind).alias("event"), F.col("reported_at").alias("event_at"), "contract_key"
        )
        for kind, rows in kinds.items()
    )
    return added.unionByName(lost).filter(doc_valid("doc_key"))


def portfolio_monitoring_events(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Tell each provider with an active contract of a subject when that subject takes a
    contract, or has one written off, at another provider (gold.portfolio_events).

    A provider's contracts count as known just before the event: of the revisions
    reported by then, the highest decides.
    """
    rows = Bureau(contracts=Feeds(spark, tables_dir).contracts_raw).contracts_status_valid
    contracts = cut_lineage(
        rows.select("contract_key", "provider_id", "doc_key", "status", "revision", "reported_at", "delivery_id")
        .filter(F.col("contract_key").isNotNull())
    )
    best = [("revision", "desc"), ("reported_at", "desc"), *TIES]
    changes = holder_changes(contracts, "contract_key", "reported_at", best, "provider_id", "doc_key", F.col("status") == "active")
    told = holders_at(contract_events(contracts), cut_lineage(changes), "doc_key", "provider_id", "event_at", "reported_at")
    events = told.filter(F.col("holder") != F.coalesce("provider_id", F.lit(-1))).select(
        F.col("holder").alias("provider_id"), "doc_key", "event", "event_at", "contract_key"
    )
    lake = lakehouse_for(spark, lake, "monitoring")
    overwrite_table(events, lake.table("gold", "portfolio_events"))
    return spark.table(lake.table("gold", "portfolio_events"))


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

PORTFOLIO_EVENTS_SQL = BUREAU_SQL + """
, v AS (SELECT * FROM c_typed WHERE status IN ('active', 'closed', 'written_off') AND contract_key IS NOT NULL),
first_rows AS (
  SELECT * FROM (
    SELECT *, 'contract_added' AS event, ROW_NUMBER() OVER (PARTITION BY contract_key ORDER BY reported_at,
      revision DESC NULLS LAST, delivery_id DESC NULLS LAST, status, doc_key NULLS LAST, provider_id NULLS LAST) AS rn FROM v
    UNION ALL
    SELECT *, 'written_off' AS event, ROW_NUMBER() OVER (PARTITION BY contract_key ORDER BY reported_at,
      revision DESC NULLS LAST, delivery_id DESC NULLS LAST, status, doc_key NULLS LAST, provider_id NULLS LAST) AS rn
    FROM v WHERE status = 'written_off')
  WHERE rn = 1 AND length(doc_key) IN (11, 14) AND doc_key <> repeat(substr(doc_key, 1, 1), length(doc_key))
), watched AS (  -- contracts that any revision ties to the event's subject
  SELECT DISTINCT e.contract_key AS event_contract, e.event, e.reported_at AS event_at, e.provider_id AS event_provider,
         e.doc_key AS event_doc, v.contract_key
  FROM first_rows e JOIN v ON v.doc_key = e.doc_key
), known AS (
  SELECT w.*, v.provider_id, v.doc_key, v.status, ROW_NUMBER() OVER (PARTITION BY event_contract, event, w.contract_key
         ORDER BY v.revision DESC NULLS LAST, v.reported_at DESC, v.delivery_id DESC NULLS LAST, v.status,
         v.doc_key NULLS LAST, v.provider_id NULLS LAST) AS rn
  FROM watched w JOIN v ON v.contract_key = w.contract_key AND v.reported_at < w.event_at
)
SELECT DISTINCT provider_id, event_doc AS doc_key, event, event_at, event_contract AS contract_key
FROM known WHERE rn = 1 AND status = 'active' AND doc_key = event_doc AND provider_id IS DISTINCT FROM event_provider
"""
