"""Small quality summaries per delivery, from which reports over any deliveries are made.

A summary holds exact counts and two sketches, one for distinct contracts and one for the
spread of amounts. Sketches of several deliveries merge into the sketch of all their rows,
so a report reads one short row per delivery and never the payments again. Its errors stay
within about 3% for distinct contracts and 0.5% of the rank for quantiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.bureau import Bureau, Feeds
from strata.sources.catalog import Lakehouse, append_table, lakehouse_for
from strata.sources.workspace import cut_lineage

#: Size of the sketches: 2 to this power of registers, and values kept per level.
DISTINCT_BITS = 14
QUANTILE_SIZE = 600


def delivery_summaries(payments: DataFrame) -> DataFrame:
    """One summary per provider and delivery of conformed payments."""
    return payments.groupBy("provider_id", "delivery_id").agg(
        F.count("*").alias("rows"), F.count_if(F.col("paid_date").isNull()).alias("unpaid"), F.count("amount_due").alias("amounts"),
        F.hll_sketch_agg("contract_key", DISTINCT_BITS).alias("contracts"),
        F.kll_sketch_agg_double(F.col("amount_due").cast("double"), QUANTILE_SIZE).alias("spread"),
    )


def add_summaries(lake: Lakehouse, payments: DataFrame) -> DataFrame:
    """Store the summaries of deliveries that ``silver.delivery_summaries`` lacks, and
    return the table. Rows of deliveries that it has are not aggregated again."""
    name = lake.table("silver", "delivery_summaries")
    if lake.spark.catalog.tableExists(name):
        known = lake.spark.table(name).select("provider_id", "delivery_id")
        payments = payments.join(known, ["provider_id", "delivery_id"], "left_anti")
    append_table(cut_lineage(delivery_summaries(payments)), name)
    return lake.spark.table(name)


def summary_report(summaries: DataFrame) -> DataFrame:
    """Per provider, and in a row without provider for all, what the summaries tell."""
    amounts = F.sum("amounts")

    def quantile(share: float) -> Column:
        return F.when(amounts > 0, F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("spread"), F.lit(share)))

    measures = [
        F.count_distinct("delivery_id").alias("deliveries"), F.sum("rows").alias("rows"), F.sum("unpaid").alias("unpaid"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("contracts")), F.lit(0)).cast("double").alias("approx_contracts"),
        quantile(0.5).alias("p50_amount"), quantile(0.95).alias("p95_amount"),
    ]
    total = summaries.agg(*measures).filter("deliveries > 0").select(F.lit(None).cast("bigint").alias("provider_id"), "*")
    return summaries.groupBy("provider_id").agg(*measures).unionByName(total)


def delivery_quality_summaries(spark: SparkSession, tables_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Summarise every delivery of payments and report per provider from the summaries."""
    lake = lakehouse_for(spark, lake, "summaries")
    return summary_report(add_summaries(lake, Bureau(payments=Feeds(spark, tables_dir).payments_raw).payments_bronze))
