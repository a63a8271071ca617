"""Withdrawn deliveries: the layers afterwards equal a full rebuild without them."""

import datetime as dt

import pytest

from compare import diff, duck
from strata.plans import medallion, retraction
from strata.plans.bureau import Feeds
from strata.sources.catalog import isolated_lakehouse, overwrite_table

LAYERS = {
    "raw": list(medallion.FEED_TABLES.values()),
    "bronze": [x + y for x in ("subject_records", "contracts", "payments") for y in ("", "_rejects")],
    "silver": ["payments_orphans", *(x + y for x in ("subjects", "contracts", "payments") for y in ("", "_rejects", "_superseded"))],
    "gold": ["payment_performance", "exposure_by_state_product"],
}


def built(spark, feeds, without=None):
    lake = isolated_lakehouse(spark, "retracttest")
    for table in medallion.FEED_TABLES.values():
        rows = feeds.table(table)
        rows = rows.join(without, "delivery_id", "left_anti").select(*rows.columns) if without else rows
        overwrite_table(rows, lake.table("raw", table), partition_by=["provider_id"] if table == "payments" else [])
    medallion.build_layers(spark, lake)
    return lake


@pytest.mark.parametrize("folder,provider,since", [
    ("odd", 1001, dt.datetime(2026, 7, 1)), ("sf0.001", 1001, dt.datetime(2025, 1, 1)),
])
def test_layers_equal_a_rebuild_without_the_deliveries(spark, data_root, folder, provider, since):
    feeds = Feeds(spark, f"{data_root}/{folder}")
    gone = retraction.deliveries_of(feeds.table("deliveries"), provider, since)
    assert not gone.isEmpty()
    lake, rebuilt = built(spark, feeds), built(spark, feeds, gone)
    report = retraction.retract(spark, lake, gone)
    assert {r["outcome"] for r in report.select("outcome").distinct().collect()} == {"removed", "changed"}
    assert retraction.retract(spark, lake, gone).count() == 0
    different = []
    for layer, tables in LAYERS.items():
        for table in tables:
            x, y = (spark.table(one.table(layer, table)) for one in (lake, rebuilt))
            if x.exceptAll(y.select(*x.columns)).count() or y.select(*x.columns).exceptAll(x).count():
                different.append(f"{layer}.{table}")
    assert different == []


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_report_matches_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    assert diff(retraction.retract_deliveries(spark, tables), duck(tables), retraction.RETRACTION_CHANGES_SQL) is None
