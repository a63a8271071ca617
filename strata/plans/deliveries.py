"""Delivery monitoring: manifests, re-deliveries, freshness, lateness, copies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import ntz_literal, parse_date
from strata.plans.bureau import Feeds

# Feed name of the manifest mapped to the table holding its records.
FEED_TABLES = {
    "subjects": "subject_records",
    "contracts": "contracts",
    "payments": "payments",
    "partners": "partner_links",
}


def unique_deliveries(feeds: Feeds) -> DataFrame:
    """The manifest with exactly repeated entries collapsed to one."""
    return feeds.table("deliveries").dropDuplicates()


def landed_rows(feeds: Feeds) -> DataFrame:
    """(feed, delivery_id, landed_rows) over the four feed tables.

    Each table is counted per delivery before the union, so only one small
    row per delivery and feed is shuffled.
    """
    parts = [
        feeds.table(table).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("landed_rows"))
        .withColumn("feed", F.lit(feed))
        for feed, table in FEED_TABLES.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery's declared row count against the records that arrived."""
    feeds = Feeds(spark, tables_dir)
    manifest = unique_deliveries(feeds).select("delivery_id", "provider_id", "feed", "declared_rows")
    joined = manifest.join(landed_rows(feeds), ["feed", "delivery_id"], "left")
    landed = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(landed == 0, "missing")
        .when(F.col("declared_rows").isNull(), "unknown")
        .when(landed < F.col("declared_rows"), "short")
        .when(landed > F.col("declared_rows"), "excess")
        .otherwise("ok")
    )
    return joined.select(
        "delivery_id", "provider_id", "feed", "declared_rows",
        landed.alias("landed_rows"), status.alias("status"),
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered under more than one delivery id, and the one that counts
    (earliest received, ties to the smaller id)."""
    d = unique_deliveries(Feeds(spark, tables_dir))
    first = F.min_by(F.struct("delivery_id", "provider_id"), F.struct("received_at", "delivery_id"))
    return (
        d.groupBy("file_path")
        .agg(
            F.count_distinct("delivery_id").alias("n_deliveries"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            first.alias("kept"),
        )
        .filter(F.col("n_deliveries") >= 2)
        .select(
            "file_path",
            F.col("kept.provider_id").alias("provider_id"),
            "n_deliveries", "first_received", "last_received",
            F.col("kept.delivery_id").alias("kept_delivery_id"),
        )
    )


def provider_feed_freshness(
    spark: SparkSession, tables_dir: str, as_of: dt.datetime = dt.datetime(2027, 1, 1)
) -> DataFrame:
    """Latest delivery per provider and feed, and its age in whole days at ``as_of``."""
    feeds = Feeds(spark, tables_dir)
    as_of_lit = ntz_literal(as_of)
    d = feeds.table("deliveries").filter(F.col("received_at") <= as_of_lit)
    agg = d.groupBy("provider_id", "feed").agg(
        F.max("received_at").alias("last_received"),
        F.count_distinct("delivery_id").alias("deliveries"),
    )
    providers = feeds.table("providers").select("provider_id", "provider_code")
    age_s = F.timestamp_diff("SECOND", F.col("last_received"), as_of_lit)
    return agg.join(providers, "provider_id", "left").select(
        "provider_id", "provider_code", "feed", "last_received", "deliveries",
        F.floor(age_s / 86400).cast("int").alias("days_stale"),
    )


def late_reported_payments(spark: SparkSession, tables_dir: str, grace_days: int = 30) -> DataFrame:
    """Installment reports arriving more than ``grace_days`` after their due
    month ends, per provider and due month."""
    p = Feeds(spark, tables_dir).payments_raw
    due = parse_date(F.trim("due_date"))
    month = F.trunc(due, "month")
    next_month = F.add_months(month, 1)
    limit = F.date_add(next_month, grace_days).cast("timestamp_ntz")
    return (
        p.select("provider_id", month.alias("due_month"), (F.col("reported_at") > limit).alias("late"))
        .filter(F.col("due_month").isNotNull())
        .groupBy("provider_id", "due_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows"))
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical repeated records per feed table and delivery.

    Rows are grouped on every column (NULL equals NULL in grouping), so the
    count of one group is its number of copies; only groups are shuffled.
    """
    feeds = Feeds(spark, tables_dir)
    parts = []
    for table in ("subject_records", "contracts", "payments", "partner_links"):
        df = feeds.table(table)
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            copies.groupBy("delivery_id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("table_name", F.lit(table))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name", "delivery_id", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("extra_copies"),
    ).filter(F.col("extra_copies") > 0)


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

DELIVERY_MANIFEST_SQL = """
WITH m AS (SELECT DISTINCT * FROM deliveries),
landed AS (
  SELECT 'subjects' AS feed, delivery_id, COUNT(*) AS n FROM subject_records GROUP BY ALL
  UNION ALL SELECT 'contracts', delivery_id, COUNT(*) FROM contracts GROUP BY ALL
  UNION ALL SELECT 'payments', delivery_id, COUNT(*) FROM payments GROUP BY ALL
  UNION ALL SELECT 'partners', delivery_id, COUNT(*) FROM partner_links GROUP BY ALL
)
SELECT m.delivery_id, m.provider_id, m.feed, m.declared_rows, COALESCE(l.n, 0) AS landed_rows,
       CASE WHEN COALESCE(l.n, 0) = 0 THEN 'missing' WHEN m.declared_rows IS NULL THEN 'unknown'
            WHEN COALESCE(l.n, 0) < m.declared_rows THEN 'short' WHEN COALESCE(l.n, 0) > m.declared_rows THEN 'excess'
            ELSE 'ok' END AS status
FROM m LEFT JOIN landed l ON l.feed = m.feed AND l.delivery_id = m.delivery_id
"""

REDELIVERED_FILES_SQL = """
WITH m AS (SELECT DISTINCT * FROM deliveries),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY file_path ORDER BY received_at, delivery_id) AS rn,
         COUNT(DISTINCT delivery_id) OVER (PARTITION BY file_path) AS n_deliveries,
         MIN(received_at) OVER (PARTITION BY file_path) AS first_received,
         MAX(received_at) OVER (PARTITION BY file_path) AS last_received
  FROM m
)
SELECT file_path, provider_id, n_deliveries, first_received, last_received, delivery_id AS kept_delivery_id
FROM ranked WHERE rn = 1 AND n_deliveries >= 2
"""

FEED_FRESHNESS_SQL = """
SELECT d.provider_id, p.provider_code, d.feed, MAX(d.received_at) AS last_received,
       COUNT(DISTINCT d.delivery_id) AS deliveries,
       CAST(floor(date_diff('second', MAX(d.received_at), TIMESTAMP '2027-01-01 00:00:00') / 86400) AS INTEGER) AS days_stale
FROM deliveries d LEFT JOIN providers p ON d.provider_id = p.provider_id
WHERE d.received_at <= TIMESTAMP '2027-01-01 00:00:00'
GROUP BY d.provider_id, p.provider_code, d.feed
"""

LATE_REPORTED_PAYMENTS_SQL = """
WITH t AS (
  SELECT provider_id, reported_at,
         CASE WHEN regexp_full_match(TRIM(due_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(TRIM(due_date), '%Y-%m-%d') AS DATE) END AS due
  FROM payments
)
SELECT provider_id, CAST(date_trunc('month', due) AS DATE) AS due_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE reported_at > CAST(date_trunc('month', due) AS DATE) + INTERVAL 1 MONTH + INTERVAL 30 DAY) AS late_rows,
       COUNT(*) FILTER (WHERE reported_at > CAST(date_trunc('month', due) AS DATE) + INTERVAL 1 MONTH + INTERVAL 30 DAY) / COUNT(*) AS late_share
FROM t WHERE due IS NOT NULL GROUP BY ALL
"""

EXACT_DUPLICATES_SQL = """
WITH g AS (
  SELECT 'subject_records' AS table_name, delivery_id, COUNT(*) AS n FROM subject_records GROUP BY ALL
  UNION ALL SELECT 'contracts', delivery_id, COUNT(*) FROM contracts GROUP BY ALL
  UNION ALL SELECT 'payments', delivery_id, COUNT(*) FROM payments GROUP BY ALL
  UNION ALL SELECT 'partner_links', delivery_id, COUNT(*) FROM partner_links GROUP BY ALL
), d AS (
  SELECT 'subject_records' AS table_name, delivery_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM subject_records) GROUP BY ALL
  UNION ALL SELECT 'contracts', delivery_id, COUNT(*) FROM (SELECT DISTINCT * FROM contracts) GROUP BY ALL
  UNION ALL SELECT 'payments', delivery_id, COUNT(*) FROM (SELECT DISTINCT * FROM payments) GROUP BY ALL
  UNION ALL SELECT 'partner_links', delivery_id, COUNT(*) FROM (SELECT DISTINCT * FROM partner_links) GROUP BY ALL
)
SELECT g.table_name, g.delivery_id, CAST(g.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
       CAST(g.n - d.n AS BIGINT) AS extra_copies
FROM g JOIN d ON g.table_name = d.table_name AND g.delivery_id IS NOT DISTINCT FROM d.delivery_id
WHERE g.n > d.n
"""
