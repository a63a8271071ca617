"""Job-level laws on the sf0.001 and odd tables."""

import datetime as dt
import math

from pyspark.sql import functions as F
from strata.plans import audit, credit, gold, medallion, ownership, refine
from strata.plans.bureau import Bureau, Feeds
from strata.sources.catalog import isolated_lakehouse, overwrite_table
from strata.sources.workspace import cut_lineage


def test_every_raw_payment_has_one_outcome(spark, odd):
    got = {r["outcome"]: r["rows"] for r in audit.reconcile_record_outcomes(spark, odd).collect()}
    raw = spark.read.parquet(f"{odd}/payments.parquet").count()
    assert got["lost"] == 0 and got["unexpected"] == 0
    assert sum(got[k] for k in audit.OUTCOMES) == raw


def test_gold_totals_equal_silver_totals(spark, sf0001):
    g = gold.gold_payment_performance(spark, sf0001).agg(F.sum("installments"), F.sum("due_total")).first()
    s = refine.silver_payments_current(spark, sf0001).agg(F.count("*"), F.sum("amount_due")).first()
    assert g[0] == s[0] and math.isclose(g[1], float(s[1]), rel_tol=1e-12)


def test_silver_does_not_depend_on_partitioning(spark, odd):
    feeds = Feeds(spark, odd)
    a = Bureau.from_feeds(feeds).payments_current
    b = Bureau(feeds.subjects_raw, feeds.contracts_raw.repartition(7), feeds.payments_raw.repartition(5)).payments_current
    assert sorted(a.collect()) == sorted(b.collect())


def test_trace_returns_raw_rows_behind_gold(spark, sf0001):
    traced = audit.trace_gold_to_raw(spark, sf0001)
    b = Bureau(contracts=Feeds(spark, sf0001).contracts_raw, payments=traced)
    chosen = gold.gold_payment_performance(spark, sf0001).filter(
        (F.col("provider_id") == 1001) & (F.col("due_month") == F.lit("2025-06-01").cast("date"))
    )
    n = b.payments_valid.select(*[c for c in b.payments_valid.columns]).distinct().count()
    assert n == chosen.agg(F.sum("installments")).first()[0]


def test_quantile_ranks_within_one_percent(spark, sf001):
    dpd = credit.installment_days_past_due(spark, sf001).filter("paid_date IS NOT NULL")
    values = {}
    for r in dpd.select("provider_id", "days_past_due").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in credit.approx_days_late_quantiles(spark, sf001).collect():
        v = sorted(values[r["provider_id"]])
        n = len(v)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_corporate_groups_are_symmetric_components(spark, odd):
    out = ownership.corporate_groups(spark, odd).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["group_id"], set()).add(r["company_doc"])
    for gid, members in groups.items():
        assert gid == min(members)
        assert all(r["group_size"] == len(groups[r["group_id"]]) for r in out if r["group_id"] == gid)


def test_stratified_sample_sizes_per_provider(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/payments.parquet")
    sample = audit.stratified_review_sample(spark, sf0001)
    sizes = {r["provider_id"]: r["count"] for r in raw.groupBy("provider_id").count().collect()}
    got = {r["provider_id"]: r["count"] for r in sample.groupBy("provider_id").count().collect()}
    want = {p: min(r, max(5, math.floor(0.01 * r + 0.5))) for p, r in sizes.items()}
    assert got == want
    assert sample.exceptAll(raw).count() == 0
    assert sorted(sample.collect()) == sorted(audit.stratified_review_sample(spark, sf0001).collect())


def test_erasure_removes_every_matching_row(spark, sf0001):
    from strata.plans import medallion

    feeds = Feeds(spark, sf0001)
    key = medallion.subject_with_most_contracts(Bureau.from_feeds(feeds))
    got = {r["table_name"]: r["rows_removed"] for r in medallion.subject_erasure(spark, sf0001).collect()}

    def digits(c):
        return F.regexp_replace(F.col(c), "[^0-9]", "")

    contracts = feeds.table("contracts").filter(digits("doc_number") == key)
    refs = contracts.select(F.upper(F.trim("contract_ref")).alias("r")).distinct()
    want = {
        "subject_records": feeds.table("subject_records").filter(digits("doc_number") == key).count(),
        "contracts": contracts.count(),
        "payments": feeds.table("payments").join(refs, F.upper(F.trim("contract_ref")) == F.col("r"), "left_semi").count(),
        "partner_links": feeds.table("partner_links").filter(
            (digits("company_doc") == key) | (digits("partner_doc") == key)).count(),
        "inquiries": feeds.table("inquiries").filter(digits("doc_number") == key).count(),
    }
    assert got == want and want["contracts"] > 0


def test_erasure_leaves_what_a_full_build_gives_without_one(spark, sf0001, monkeypatch):
    """Also where a revision of an erased contract names another document."""
    lake, feeds = isolated_lakehouse(spark, "erased"), Feeds(spark, sf0001)
    key = medallion.subject_with_most_contracts(Bureau.from_feeds(feeds))
    for table in (*medallion.FEED_TABLES.values(), "inquiries"):
        rows = feeds.table(table)
        if table == "contracts":
            mine = F.regexp_replace("doc_number", "[^0-9]", "") == key
            other = rows.filter(~mine).agg(F.min("doc_number")).first()[0]
            rows = rows.unionByName(rows.filter(mine).withColumn("doc_number", F.lit(other)))
        overwrite_table(rows, lake.table("raw", table))
    medallion.build_layers(spark, lake)
    with monkeypatch.context() as m:
        m.setattr(medallion, "build_layers", None)
        medallion.erase_subject(spark, lake, key)
    names = [lake.table(layer, r.name) for layer in ("bronze", "silver", "gold")
             for r in spark.catalog.listTables(lake.layer(layer)) if r.name != "erasure_log"]
    erased = {name: cut_lineage(spark.table(name)) for name in names}
    medallion.build_layers(spark, lake)
    for name, rows in erased.items():
        full = spark.table(name)
        assert rows.columns == full.columns
        cents = [F.round(c, 2).alias(c) if kind == "double" else F.col(c) for c, kind in full.dtypes]
        rows, full = rows.select(*cents), full.select(*cents)
        assert rows.exceptAll(full).isEmpty() and full.exceptAll(rows).isEmpty(), name


def test_superseded_rows_come_from_the_written_current_ones(spark, sf0001, monkeypatch):
    """Current payments are worked out once, not again for the rows that they replace."""
    lake, feeds, read = isolated_lakehouse(spark, "superseded"), Feeds(spark, sf0001), {}
    for table in medallion.FEED_TABLES.values():
        overwrite_table(feeds.table(table), lake.table("raw", table))

    def write(df, name, **how):
        read[name] = df.inputFiles()
        overwrite_table(df, name, **how)

    monkeypatch.setattr(medallion, "overwrite_table", write)
    medallion.build_layers(spark, lake)
    files = read[lake.table("silver", "payments_superseded")]
    assert any(f"/{medallion.MONTH}=" in f for f in files)
