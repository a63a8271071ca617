"""Credit analytics over silver: delinquency, roll rates, vintages, exposure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.model import money_total
from strata.plans.bureau import BUREAU_SQL, Bureau, Feeds

DATA_END = dt.date(2027, 1, 1)
BUCKETS = ["current", "1-30", "31-60", "61-90", "90+"]


def _bureau(spark: SparkSession, tables_dir: str) -> Bureau:
    return Bureau.from_feeds(Feeds(spark, tables_dir))


def bucket_of(days: F.Column) -> F.Column:
    """Delinquency bucket of a days-past-due value (NULL stays NULL)."""
    return (
        F.when(days.isNull(), None)
        .when(days == 0, "current")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("90+")
    )


def bucket_rank(bucket: F.Column) -> F.Column:
    return F.array_position(F.array(*[F.lit(b) for b in BUCKETS]), bucket).cast("int")


def days_past_due(payments: DataFrame, as_of: dt.date = DATA_END) -> DataFrame:
    """Add ``days_past_due`` (floored at 0) and ``bucket`` to installments."""
    end = F.coalesce(F.col("paid_date"), F.lit(as_of))
    days = F.greatest(F.datediff(end, F.col("due_date")), F.lit(0))
    days = F.when(F.col("due_date").isNotNull(), days).cast("int")
    return payments.withColumn("days_past_due", days).withColumn("bucket", bucket_of(F.col("days_past_due")))


def installment_days_past_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days past due and delinquency bucket of every current installment."""
    p = days_past_due(_bureau(spark, tables_dir).payments_current)
    return p.select(
        "contract_key", "installment_no", "provider_id", "due_date", "paid_date", "days_past_due", "bucket"
    )


def delinquency_buckets_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Installments and amounts due per provider, due month and bucket."""
    p = days_past_due(_bureau(spark, tables_dir).payments_current)
    return (
        p.filter(F.col("bucket").isNotNull())
        .groupBy("provider_id", F.trunc("due_date", "month").alias("due_month"), "bucket")
        .agg(F.count(F.lit(1)).alias("installments"), money_total("amount_due").alias("amount_due_total"))
    )


def roll_rate_matrix(
    spark: SparkSession, tables_dir: str, first: str = "2025-01-01", last: str = "2026-11-01"
) -> DataFrame:
    """Month-to-month transitions of contracts between delinquency buckets.

    A contract's state in a month is its worst bucket among installments due
    that month. The transition pairs month m with m+1 by an equi-join on
    (contract, month), so no window has to hold a whole contract history.
    """
    p = days_past_due(_bureau(spark, tables_dir).payments_current).filter(F.col("bucket").isNotNull())
    state = p.groupBy("contract_key", F.trunc("due_date", "month").alias("month")).agg(
        F.max(bucket_rank(F.col("bucket"))).alias("state")
    )
    start = state.filter(F.col("month").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    nxt = state.select("contract_key", F.add_months("month", -1).alias("month"), F.col("state").alias("to_state"))
    trans = start.join(nxt, ["contract_key", "month"])
    counts = trans.groupBy("state", "to_state").agg(F.count(F.lit(1)).alias("transitions"))
    w = Window.partitionBy("state")
    names = F.array(*[F.lit(b) for b in BUCKETS])
    return counts.select(
        F.element_at(names, F.col("state")).alias("from_bucket"),
        F.element_at(names, F.col("to_state")).alias("to_bucket"),
        "transitions",
        (F.col("transitions") / F.sum("transitions").over(w)).alias("share"),
    )


def vintage_default_curves(
    spark: SparkSession, tables_dir: str, last_month: str = "2026-12-01"
) -> DataFrame:
    """Cumulative share of contracts reaching 90+ days past due by opening
    month (vintage) and months on book."""
    b = _bureau(spark, tables_dir)
    contracts = (
        b.contracts_current.filter(F.year("opened_on").isin(2025, 2026))
        .select("contract_key", F.trunc("opened_on", "month").alias("vintage"))
    )
    p = days_past_due(b.payments_current)
    defaults = (
        p.filter(F.col("days_past_due") > 90)
        .groupBy("contract_key")
        .agg(F.min(F.trunc("due_date", "month")).alias("default_month"))
    )
    cohort = contracts.join(defaults, "contract_key", "left")
    end = F.lit(last_month).cast("date")
    sizes = cohort.groupBy("vintage").agg(F.count(F.lit(1)).alias("contracts"))
    # Defaults per vintage and default month: at most vintages x months rows.
    by_month = (
        cohort.filter(F.col("default_month").isNotNull())
        .groupBy("vintage", "default_month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Months on book 1..k per vintage while vintage + k months <= the last month.
    k_max = F.months_between(end, F.col("vintage")).cast("int")
    grid = sizes.withColumn(
        "months_on_book", F.explode(F.sequence(F.lit(1), F.greatest(k_max, F.lit(1))))
    ).filter(F.add_months("vintage", F.col("months_on_book")) <= end)
    horizon = F.add_months(grid["vintage"], grid["months_on_book"])
    reached = grid.join(
        by_month,
        (grid["vintage"] == by_month["vintage"]) & (by_month["default_month"] <= horizon),
        "left",
    )
    out = reached.groupBy(grid["vintage"], grid["months_on_book"], grid["contracts"]).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("defaulted")
    )
    return out.select(
        F.col("vintage"), F.col("months_on_book").cast("int").alias("months_on_book"),
        "contracts", "defaulted",
        (F.col("defaulted") / F.col("contracts")).alias("default_rate"),
    )


def exposure_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active credit limits by provider kind and product, with subtotals per
    kind and a grand total (ROLLUP)."""
    b = _bureau(spark, tables_dir)
    kinds = Feeds(spark, tables_dir).table("providers").select("provider_id", "kind")
    active = b.contracts_current.filter(F.col("status") == "active").join(kinds, "provider_id")
    out = active.rollup("kind", "product").agg(
        F.grouping_id().alias("grouping_level"),
        F.count(F.lit(1)).alias("contracts"),
        money_total("credit_limit").alias("total_limit"),
    )
    return out.select(
        "kind", "product",
        F.when(F.col("grouping_level") == 3, 2).otherwise(F.col("grouping_level")).cast("int").alias("grouping_level"),
        "contracts", "total_limit",
    )


def share_of_wallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each subject's active credit limit is spread over providers."""
    b = _bureau(spark, tables_dir)
    active = b.contracts_current.filter(
        (F.col("status") == "active") & F.col("doc_key").isNotNull() & F.col("credit_limit").isNotNull()
    )
    per_provider = active.groupBy("doc_key", "provider_id").agg(F.sum("credit_limit").alias("limit"))
    top = F.min_by("provider_id", F.struct((-F.col("limit")).alias("l"), F.col("provider_id")))
    agg = per_provider.groupBy("doc_key").agg(
        F.count(F.lit(1)).alias("providers"),
        F.sum("limit").alias("total"),
        top.alias("top_provider_id"),
        F.max("limit").alias("top_limit"),
    )
    return agg.select(
        "doc_key", "providers", F.col("total").cast("double").alias("total_limit"), "top_provider_id",
        F.when(
            F.col("total") != 0, F.col("top_limit").cast("double") / F.col("total").cast("double")
        ).alias("top_share"),
    )


def approx_days_late_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of days past due of paid installments per
    provider, with a mergeable quantile sketch (``percentile_approx``).
    The rank error is at most 1/accuracy of n."""
    p = days_past_due(_bureau(spark, tables_dir).payments_current).filter(F.col("paid_date").isNotNull())
    q = F.percentile_approx("days_past_due", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("provider_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "provider_id", "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

_DPD_SQL = BUREAU_SQL + """
, dpd AS (
  SELECT *, CASE WHEN due_date IS NOT NULL THEN
              GREATEST(date_diff('day', due_date, COALESCE(paid_date, DATE '2027-01-01')), 0) END AS days_past_due
  FROM p_current
), bucketed AS (
  SELECT *, CASE WHEN days_past_due IS NULL THEN NULL WHEN days_past_due = 0 THEN 'current'
                 WHEN days_past_due <= 30 THEN '1-30' WHEN days_past_due <= 60 THEN '31-60'
                 WHEN days_past_due <= 90 THEN '61-90' ELSE '90+' END AS bucket
  FROM dpd
)
"""

INSTALLMENT_DAYS_PAST_DUE_SQL = _DPD_SQL + """
SELECT contract_key, installment_no, provider_id, due_date, paid_date, CAST(days_past_due AS INTEGER) AS days_past_due,
       bucket FROM bucketed
"""

DELINQUENCY_BUCKETS_SQL = _DPD_SQL + """
SELECT provider_id, CAST(date_trunc('month', due_date) AS DATE) AS due_month, bucket, COUNT(*) AS installments,
       CAST(SUM(amount_due) AS DOUBLE) AS amount_due_total
FROM bucketed WHERE bucket IS NOT NULL GROUP BY ALL
"""

EXPOSURE_ROLLUP_SQL = BUREAU_SQL + """
SELECT p.kind, c.product,
       CASE GROUPING(p.kind, c.product) WHEN 3 THEN 2 ELSE GROUPING(p.kind, c.product) END AS grouping_level,
       COUNT(*) AS contracts, CAST(SUM(c.credit_limit) AS DOUBLE) AS total_limit
FROM c_silver c JOIN providers p ON c.provider_id = p.provider_id
WHERE c.status = 'active'
GROUP BY ROLLUP (p.kind, c.product)
"""

SHARE_OF_WALLET_SQL = BUREAU_SQL + """
, per AS (
  SELECT doc_key, provider_id, SUM(credit_limit) AS lim FROM c_silver
  WHERE status = 'active' AND doc_key IS NOT NULL AND credit_limit IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY doc_key ORDER BY lim DESC, provider_id ASC) AS rn,
         SUM(lim) OVER (PARTITION BY doc_key) AS total, COUNT(*) OVER (PARTITION BY doc_key) AS providers
  FROM per
)
SELECT doc_key, providers, CAST(total AS DOUBLE) AS total_limit, provider_id AS top_provider_id,
       CASE WHEN total <> 0 THEN CAST(lim AS DOUBLE) / CAST(total AS DOUBLE) END AS top_share
FROM ranked WHERE rn = 1
"""

ROLL_RATES_SQL = _DPD_SQL + """
, st AS (
  SELECT contract_key, CAST(date_trunc('month', due_date) AS DATE) AS month,
         MAX(list_position(['current', '1-30', '31-60', '61-90', '90+'], bucket)) AS state
  FROM bucketed WHERE bucket IS NOT NULL GROUP BY ALL
), tr AS (
  SELECT a.state AS f, b.state AS t, COUNT(*) AS transitions
  FROM st a JOIN st b ON a.contract_key = b.contract_key AND b.month = a.month + INTERVAL 1 MONTH
  WHERE a.month BETWEEN DATE '2025-01-01' AND DATE '2026-11-01'
  GROUP BY ALL
)
SELECT ['current', '1-30', '31-60', '61-90', '90+'][f] AS from_bucket, ['current', '1-30', '31-60', '61-90', '90+'][t] AS to_bucket,
       transitions, transitions / SUM(transitions) OVER (PARTITION BY f) AS share
FROM tr
"""

VINTAGE_CURVES_SQL = _DPD_SQL + """
, c AS (
  SELECT contract_key, CAST(date_trunc('month', opened_on) AS DATE) AS vintage FROM c_silver
  WHERE year(opened_on) IN (2025, 2026)
), d AS (
  SELECT contract_key, MIN(CAST(date_trunc('month', due_date) AS DATE)) AS default_month
  FROM bucketed WHERE days_past_due > 90 GROUP BY ALL
), cohort AS (SELECT c.vintage, d.default_month FROM c LEFT JOIN d USING (contract_key)),
k AS (SELECT range AS k FROM range(1, 40))
SELECT vintage, CAST(k AS INTEGER) AS months_on_book, COUNT(*) AS contracts,
       COUNT(*) FILTER (WHERE default_month <= vintage + to_months(CAST(k AS INTEGER))) AS defaulted,
       COUNT(*) FILTER (WHERE default_month <= vintage + to_months(CAST(k AS INTEGER))) / COUNT(*) AS default_rate
FROM cohort CROSS JOIN k
WHERE vintage + to_months(CAST(k AS INTEGER)) <= DATE '2026-12-01'
GROUP BY ALL
"""
