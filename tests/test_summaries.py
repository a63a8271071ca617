"""Reports from stored summaries against exact figures over the rows."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from strata.plans import summaries
from strata.plans.bureau import Bureau, Feeds
from strata.sources.catalog import isolated_lakehouse


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_stays_within_its_errors(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    rows = Bureau(payments=Feeds(spark, tables).payments_raw).payments_bronze.select(
        "provider_id", "delivery_id", "contract_key", "paid_date", "amount_due").toPandas()
    found = {r["provider_id"]: r for r in summaries.delivery_quality_summaries(spark, tables).collect()}
    assert set(found) == {None, *rows["provider_id"]}
    for provider, report in found.items():
        part = rows if provider is None else rows[rows["provider_id"] == provider]
        exact = (part["delivery_id"].nunique(), len(part), part["paid_date"].isna().sum())
        assert (report["deliveries"], report["rows"], report["unpaid"]) == exact
        distinct = part["contract_key"].nunique()
        assert abs(report["approx_contracts"] - distinct) <= max(0.05 * distinct, 1)
        amounts = sorted(map(float, part["amount_due"].dropna()))
        for share, value in ((0.5, report["p50_amount"]), (0.95, report["p95_amount"])):
            low, high, wanted = bisect_left(amounts, value), bisect_right(amounts, value), share * len(amounts)
            assert low - max(0.01 * len(amounts), 1) <= wanted <= high + max(0.01 * len(amounts), 1)


def test_later_deliveries_add_to_the_summaries(spark, data_root):
    payments = Bureau(payments=Feeds(spark, f"{data_root}/sf0.001").payments_raw).payments_bronze
    exact = ["provider_id", "deliveries", "rows", "unpaid"]
    whole = summaries.summary_report(summaries.add_summaries(isolated_lakehouse(spark, "whole"), payments)).select(*exact)
    lake = isolated_lakehouse(spark, "parts")
    for part in (payments.filter(F.col("delivery_id") % 2 == 0), payments, payments):
        stored = summaries.add_summaries(lake, part)
    assert sorted(map(str, summaries.summary_report(stored).select(*exact).collect())) == sorted(map(str, whole.collect()))
    none = summaries.delivery_summaries(payments.withColumn("amount_due", F.lit(None).cast("decimal(18,2)")))
    assert {r["p50_amount"] for r in summaries.summary_report(none).collect()} == {None}
    assert summaries.summary_report(none.limit(0)).count() == 0
