"""End-to-end layer builds: full refresh, incremental refresh, upserts,
partition backfills and erasure.

The layer builder reads the raw tables of a :class:`Lakehouse`, conforms,
validates and links their records, writes bronze (typed rows and cast
rejects), silver (current rows, rule rejects, orphans and superseded rows)
and gold, and returns the outcome counts that account for every raw row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.latest import latest_per_key, split_latest
from strata.operators.references import flag_matches
from strata.operators.validate import FAILED, PASSED
from strata.functions.parse import ntz_literal, parse_date
from strata.plans.bureau import (
    BOTH_DATES,
    CONTRACT_COLUMNS,
    CONTRACT_FIELDS,
    CONTRACT_ORDER,
    CONTRACT_RAW,
    PAYMENT_COLUMNS,
    PAYMENT_FIELDS,
    PAYMENT_ORDER,
    PAYMENT_RAW,
    SUBJECT_COLUMNS,
    SUBJECT_FIELDS,
    SUBJECT_ORDER,
    SUBJECT_RAW,
    VALID_STATUSES,
    Bureau,
    Feeds,
    reject_rows,
)
from strata.plans.gold import exposure_by_state_product, payment_performance
from strata.sources.catalog import Lakehouse, append_table, isolated_lakehouse, overwrite_table, replace_partitions
from strata.sources.delivered import CORRUPT, land_feed, record_landing
from strata.sources.workspace import cut_lineage

FEED_TABLES = {"subjects": "subject_records", "contracts": "contracts", "payments": "payments",
               "partners": "partner_links"}
OUTCOMES = ["cast_reject", "rule_reject", "orphan", "superseded", "kept"]
MONTH = "due_month"


def feed_schemas(feeds: Feeds) -> dict[str, StructType]:
    """Declared schema of each feed: the schema its providers deliver."""
    return {feed: feeds.table(table).schema for feed, table in FEED_TABLES.items()}


def land_deliveries(
    spark: SparkSession, lake: Lakehouse, manifest: DataFrame, providers: DataFrame,
    landing_root: str, schemas: dict[str, StructType],
) -> dict[str, int]:
    """Land every new delivery of every feed and record it; returns deliveries
    landed per feed."""
    landed = {
        feed: land_feed(spark, lake, feed, FEED_TABLES[feed], schemas[feed], manifest, providers, landing_root)
        for feed in FEED_TABLES
    }
    record_landing(spark, lake, manifest, FEED_TABLES)
    return landed


def _raw(spark: SparkSession, lake: Lakehouse, table: str, cols: list[str]) -> DataFrame:
    df = spark.table(lake.table("raw", table))
    keep = cols + ([CORRUPT] if CORRUPT in df.columns else [])
    return df.select(*keep)


def _count(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).agg(F.count(F.lit(1)).alias("rows"))


def build_layers(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Rebuild bronze, silver and gold from the lakehouse's raw tables and
    return (feed, outcome, rows) for subjects, contracts and payments."""
    b = Bureau(
        _raw(spark, lake, "subject_records", SUBJECT_RAW),
        _raw(spark, lake, "contracts", CONTRACT_RAW),
        _raw(spark, lake, "payments", PAYMENT_RAW),
        carry_raw=True,
    )
    t = lake.table
    # bronze: typed rows and cast rejects (with their original text)
    raw_cols = {"subjects": SUBJECT_RAW, "contracts": CONTRACT_RAW, "payments": PAYMENT_RAW}
    staged = {"subjects": b.subjects_staged, "contracts": b.contracts_staged, "payments": b.payments_staged}
    for feed, df in staged.items():
        keep = raw_cols[feed] + ([CORRUPT] if f"_raw_{CORRUPT}" in df.columns else [])
        overwrite_table(reject_rows(df, keep), t("bronze", f"{FEED_TABLES[feed]}_rejects"))
    overwrite_table(b.subjects_bronze.select(*SUBJECT_COLUMNS), t("bronze", "subject_records"))
    overwrite_table(b.contracts_bronze.select(*CONTRACT_COLUMNS), t("bronze", "contracts"))
    overwrite_table(b.payments_bronze.select(*PAYMENT_COLUMNS), t("bronze", "payments"))
    # Later steps start from bronze as written, not from raw again.
    bronze = Bureau.from_bronze(
        spark.table(t("bronze", "subject_records")),
        spark.table(t("bronze", "contracts")),
        spark.table(t("bronze", "payments")),
    )
    # silver: subjects
    overwrite_table(
        bronze.subjects_checked.filter(~F.col(PASSED)).drop(PASSED), t("silver", "subjects_rejects")
    )
    overwrite_table(bronze.subjects_current, t("silver", "subjects"))
    silver_subjects = spark.table(t("silver", "subjects"))
    # Superseded rows are the valid ones less the current ones, as written.
    valid = bronze.subjects_valid.select(*SUBJECT_COLUMNS)
    overwrite_table(valid.exceptAll(silver_subjects.select(*SUBJECT_COLUMNS)), t("silver", "subjects_superseded"))
    # silver: contracts (invalid status is a rule reject; orphans stay, flagged)
    overwrite_table(
        bronze.contracts_bronze.filter(~F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))),
        t("silver", "contracts_rejects"),
    )
    revisions = bronze.contracts_status_valid.select(*CONTRACT_COLUMNS)
    current = cut_lineage(latest_per_key(revisions, ["contract_key"], CONTRACT_ORDER))
    overwrite_table(revisions.exceptAll(current), t("silver", "contracts_superseded"))
    overwrite_table(flag_contracts(current, silver_subjects.select("doc_key")), t("silver", "contracts"))
    # silver: payments
    overwrite_table(
        bronze.payments_checked.filter(~F.col(PASSED)).drop(PASSED), t("silver", "payments_rejects")
    )
    bronze.__dict__["payments_linked"] = cut_lineage(bronze.payments_linked)  # linked once for the tables below
    overwrite_table(
        bronze.payments_linked.filter(~F.col("linked")).drop("linked"), t("silver", "payments_orphans")
    )
    overwrite_table(
        bronze.payments_current.withColumn(MONTH, F.trunc("due_date", "month")),
        t("silver", "payments"), partition_by=[MONTH],
    )
    silver_contracts = spark.table(t("silver", "contracts"))
    silver_payments = spark.table(t("silver", "payments")).select(*PAYMENT_COLUMNS)
    overwrite_table(
        bronze.payments_known.select(*PAYMENT_COLUMNS).exceptAll(silver_payments), t("silver", "payments_superseded")
    )
    # gold
    overwrite_table(
        payment_performance(silver_payments, silver_contracts), t("gold", "payment_performance"), partition_by=[MONTH]
    )
    overwrite_table(
        exposure_by_state_product(silver_contracts, silver_subjects), t("gold", "exposure_by_state_product")
    )
    return outcome_counts(spark, lake)


def outcome_counts(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """(feed, outcome, rows) from the written layer tables."""
    t = lake.table

    def rows(feed: str, outcome: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed).alias("feed"), F.lit(outcome).alias("outcome"), "rows"
        )

    parts = [
        rows("subjects", "cast_reject", spark.table(t("bronze", "subject_records_rejects"))),
        rows("subjects", "rule_reject", spark.table(t("silver", "subjects_rejects"))),
        rows("subjects", "orphan", spark.table(t("silver", "subjects")).limit(0)),
        rows("subjects", "superseded", spark.table(t("silver", "subjects_superseded"))),
        rows("subjects", "kept", spark.table(t("silver", "subjects"))),
        rows("contracts", "cast_reject", spark.table(t("bronze", "contracts_rejects"))),
        rows("contracts", "rule_reject", spark.table(t("silver", "contracts_rejects"))),
        rows("contracts", "orphan", spark.table(t("silver", "contracts")).limit(0)),
        rows("contracts", "superseded", spark.table(t("silver", "contracts_superseded"))),
        rows("contracts", "kept", spark.table(t("silver", "contracts"))),
        rows("payments", "cast_reject", spark.table(t("bronze", "payments_rejects"))),
        rows("payments", "rule_reject", spark.table(t("silver", "payments_rejects"))),
        rows("payments", "orphan", spark.table(t("silver", "payments_orphans"))),
        rows("payments", "superseded", spark.table(t("silver", "payments_superseded"))),
        rows("payments", "kept", spark.table(t("silver", "payments"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "outcome", F.col("rows").cast("bigint").alias("rows"))


def full_refresh(
    spark: SparkSession, lake: Lakehouse, manifest: DataFrame, providers: DataFrame,
    landing_root: str, schemas: dict[str, StructType],
) -> DataFrame:
    """Land every delivered file, then rebuild every layer. Returns the
    outcome counts. A rerun on the same files lands nothing and rebuilds the
    same tables."""
    land_deliveries(spark, lake, manifest, providers, landing_root, schemas)
    out = build_layers(spark, lake)
    return cut_lineage(out)


# ---------------------------------------------------------------- upserts

def upsert_current(
    spark: SparkSession, table: str, batch_current: DataFrame, keys: list[str], order, count_col: str
) -> None:
    """Merge a batch into a current-row table keyed by ``keys``.

    ``batch_current`` holds one candidate row per key with its record count.
    The merged row of a key is the best of the stored row and the batch row,
    with counts added; keys absent from the batch are left as they are.
    """
    stored = spark.table(table)
    touched = batch_current.select(*keys)
    old = stored.join(touched, keys, "left_semi")
    untouched = stored.join(touched, keys, "left_anti")
    merged = latest_per_key(
        old.unionByName(batch_current.select(*stored.columns)), keys, order, count_col, sum_of=count_col
    )
    result = cut_lineage(untouched.unionByName(merged.select(*stored.columns)))
    overwrite_table(result, table)


def apply_subject_batch(spark: SparkSession, lake: Lakehouse, batch_raw: DataFrame) -> int:
    """Upsert a batch of raw subject records into ``silver.subjects``.

    Deliveries already applied (kept in ``silver.subjects_batches``) are
    skipped, so applying the same batch twice changes nothing. Returns the
    number of newly applied deliveries.
    """
    log = lake.table("silver", "subjects_batches")
    if spark.catalog.tableExists(log):
        batch_raw = batch_raw.join(spark.table(log), "delivery_id", "left_anti")
    batch_raw = cut_lineage(batch_raw)
    ids = batch_raw.select("delivery_id").distinct()
    n = ids.count()
    if n == 0:
        return 0
    b = Bureau(subjects=batch_raw)
    upsert_current(spark, lake.table("silver", "subjects"), b.subjects_current, ["doc_key"], SUBJECT_ORDER, "n_records")
    applied = ids if not spark.catalog.tableExists(log) else spark.table(log).unionByName(ids)
    overwrite_table(cut_lineage(applied.distinct()), log)
    return n


def upsert_subjects_batch(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 12, 22)) -> DataFrame:
    """Build silver subjects from deliveries received before ``cutoff``, then
    upsert the remaining records as a batch (twice: the rerun is a no-op)."""
    feeds = Feeds(spark, tables_dir)
    lake = isolated_lakehouse(spark, "upsert")
    early_ids = (
        feeds.table("deliveries").dropDuplicates(["delivery_id"])
        .filter(F.col("received_at") < ntz_literal(cutoff)).select("delivery_id")
    )
    raw = feeds.subjects_raw
    early = raw.join(early_ids, "delivery_id", "left_semi").select(*raw.columns)
    batch = raw.join(early_ids, "delivery_id", "left_anti").select(*raw.columns)
    overwrite_table(Bureau(subjects=early).subjects_current, lake.table("silver", "subjects"))
    overwrite_table(early.select("delivery_id").distinct(), lake.table("silver", "subjects_batches"))
    apply_subject_batch(spark, lake, batch)
    apply_subject_batch(spark, lake, batch)
    return spark.table(lake.table("silver", "subjects"))


# ---------------------------------------------------------------- partitions

def backfill_month(spark: SparkSession, table: str, payments_raw: DataFrame, contracts_raw: DataFrame,
                   month: str) -> None:
    """Recompute one due month of a month-partitioned silver payments table
    from raw and replace only that month's partition."""
    current = Bureau(contracts=contracts_raw, payments=payments_raw).payments_current
    month_rows = current.filter(F.trunc("due_date", "month") == F.lit(month).cast("date")).withColumn(
        MONTH, F.trunc("due_date", "month")
    )
    replace_partitions(spark, table, month_rows)


def backfill_payment_month(spark: SparkSession, tables_dir: str, month: str = "2025-06-01",
                           late_provider: int = 1001) -> DataFrame:
    """Silver payments built without one provider's month (it arrives late),
    then that month rebuilt from all raw rows; other months keep their files."""
    feeds = Feeds(spark, tables_dir)
    lake = isolated_lakehouse(spark, "backfill")
    name = lake.table("silver", "payments")
    raw = feeds.payments_raw
    due_month = F.trunc(parse_date(F.trim("due_date"), BOTH_DATES), "month")
    late = (F.col("provider_id") == late_provider) & (due_month == F.lit(month).cast("date"))
    early = raw.filter(~F.coalesce(late, F.lit(False)))
    initial = Bureau(contracts=feeds.contracts_raw, payments=early).payments_current
    overwrite_table(initial.withColumn(MONTH, F.trunc("due_date", "month")), name, partition_by=[MONTH])
    for _ in range(2):
        backfill_month(spark, name, raw, feeds.contracts_raw, month)
    return spark.table(name).select(*PAYMENT_COLUMNS)


# ---------------------------------------------------------------- erasure

def _digits(c: str) -> F.Column:
    return F.regexp_replace(F.col(c), "[^0-9]", "")


def _erase_rows(name: str, gone: DataFrame, left: DataFrame) -> int:
    """Write a table again as ``left`` if it holds rows to erase; returns their number."""
    n = gone.count()
    if n:
        overwrite_table(left, name)
    return n


def _erase_where(spark: SparkSession, name: str, condition: F.Column) -> int:
    table, matches = spark.table(name), F.coalesce(condition, F.lit(False))
    return _erase_rows(name, table.filter(matches), table.filter(~matches))


def _erase_refs(spark: SparkSession, name: str, refs: DataFrame, column: str = "contract_key") -> int:
    """Erase the rows of the given contracts."""
    table = spark.table(name)
    tagged = table.withColumn("_ref", F.upper(F.trim(column)))
    gone, left = (tagged.join(refs, "_ref", how).select(*table.columns) for how in ("left_semi", "left_anti"))
    return _erase_rows(name, gone, left)


def _erase_from_layers(spark: SparkSession, lake: Lakehouse, key: str, refs: DataFrame) -> None:
    """Erase a document and its contracts' payments from bronze and silver, and bring
    gold up to date. Only keys that the document touches are worked out again."""
    t = lake.table
    _erase_where(spark, t("bronze", "subject_records_rejects"), _digits("doc_number") == key)
    _erase_where(spark, t("bronze", "contracts_rejects"), _digits("doc_number") == key)
    _erase_refs(spark, t("bronze", "payments_rejects"), refs, "contract_ref")
    for name in (t("bronze", "subject_records"), t("bronze", "contracts"), t("silver", "subjects"),
                 t("silver", "subjects_rejects"), t("silver", "subjects_superseded"), t("silver", "contracts_rejects")):
        _erase_where(spark, name, F.col("doc_key") == key)
    # Revisions of these contracts that name another document stay.
    keys = refs.withColumnRenamed("_ref", "contract_key")
    revisions = cut_lineage(
        spark.table(t("bronze", "contracts")).filter(F.col("status").isin(*VALID_STATUSES))
        .join(keys, "contract_key", "left_semi").select(*CONTRACT_COLUMNS)
    )
    best, replaced = split_latest(revisions, ["contract_key"], CONTRACT_ORDER)
    best = flag_contracts(best, spark.table(t("silver", "subjects")).select("doc_key"))
    for name, rows in ((t("silver", "contracts"), best), (t("silver", "contracts_superseded"), replaced)):
        stored = spark.table(name)
        others = stored.join(keys, "contract_key", "left_anti").select(*stored.columns)
        overwrite_table(others.unionByName(rows), name)
    for name in (t("bronze", "payments"), t("silver", "payments_rejects"), t("silver", "payments_orphans"),
                 t("silver", "payments_superseded")):
        _erase_refs(spark, name, refs)
    payments = spark.table(t("silver", "payments"))
    months = cut_lineage(payments.join(keys, "contract_key", "left_semi").select(MONTH).distinct())
    left = payments.join(months, MONTH, "left_semi").join(keys, "contract_key", "left_anti")
    replace_partitions(spark, t("silver", "payments"), left, months)
    refresh_gold_months(spark, lake, months)
    overwrite_table(
        exposure_by_state_product(spark.table(t("silver", "contracts")), spark.table(t("silver", "subjects"))),
        t("gold", "exposure_by_state_product"),
    )


def erase_subject(spark: SparkSession, lake: Lakehouse, key: str) -> DataFrame:
    """Remove every record of one document key from all layers, bring gold up to date
    without it, and log the erasure (key and time).

    Returns (table_name, rows_removed) per raw table.
    """
    t = lake.table
    refs = cut_lineage(
        spark.table(t("raw", "contracts")).filter(_digits("doc_number") == key)
        .select(F.upper(F.trim("contract_ref")).alias("_ref")).distinct()
    )
    conditions = {
        "subject_records": _digits("doc_number") == key,
        "contracts": _digits("doc_number") == key,
        "partner_links": (_digits("company_doc") == key) | (_digits("partner_doc") == key),
        "inquiries": _digits("doc_number") == key,
    }
    removed = []
    for table in ("subject_records", "contracts", "payments", "partner_links", "inquiries"):
        name = t("raw", table)
        n = _erase_refs(spark, name, refs, "contract_ref") if table == "payments" else _erase_where(spark, name, conditions[table])
        removed.append((table, n))
    if refs.filter("_ref IS NULL OR _ref = ''").isEmpty():
        _erase_from_layers(spark, lake, key, refs)
    else:  # contracts without a reference cannot be told apart after raw
        build_layers(spark, lake)
    log = t("gold", "erasure_log")
    entry = spark.createDataFrame([(key, dt.datetime.now())], "doc_key string, erased_at timestamp_ntz")
    if spark.catalog.tableExists(log):
        entry = cut_lineage(spark.table(log).unionByName(entry))
    overwrite_table(entry, log)
    return spark.createDataFrame(removed, "table_name string, rows_removed bigint")


def subject_with_most_contracts(b: Bureau) -> str | None:
    """The current subject with the most silver contracts (ties: smallest key)."""
    counts = b.contracts_current.groupBy("doc_key").agg(F.count(F.lit(1)).alias("n"))
    top = b.subjects_current.select("doc_key").join(counts, "doc_key").orderBy(
        F.col("n").desc(), F.col("doc_key").asc()
    ).limit(1).collect()
    return top[0]["doc_key"] if top else None


def subject_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the layers from the feed tables, then erase the subject with the
    most contracts from all of them and report the rows removed."""
    feeds = Feeds(spark, tables_dir)
    lake = isolated_lakehouse(spark, "erasure")
    for table in ("subject_records", "contracts", "payments", "partner_links", "inquiries"):
        overwrite_table(feeds.table(table), lake.table("raw", table))
    build_layers(spark, lake)
    written = Bureau()
    for current in ("subjects", "contracts"):
        written.__dict__[f"{current}_current"] = spark.table(lake.table("silver", current))
    key = subject_with_most_contracts(written)
    return erase_subject(spark, lake, key)


# ---------------------------------------------------------------- incremental

def _append(spark: SparkSession, df: DataFrame, name: str) -> None:
    append_table(df.select(*spark.table(name).columns), name)


def _upsert_and_keep_losers(
    spark: SparkSession, table: str, losers: str, rows: DataFrame, current: DataFrame, key: str, order, count_col: str
) -> None:
    """Merge valid rows into a current-row table, and append to ``losers`` the stored
    and new rows that are not the current one of their key afterwards."""
    columns = spark.table(losers).columns
    touched = rows.select(key).distinct()
    candidates = cut_lineage(
        spark.table(table).join(touched, key, "left_semi").select(*columns).unionByName(rows.select(*columns))
    )
    upsert_current(spark, table, current, [key], order, count_col)
    _append(spark, candidates.exceptAll(spark.table(table).join(touched, key, "left_semi").select(*columns)), losers)


def _processed(spark: SparkSession, lake: Lakehouse) -> DataFrame | None:
    name = lake.table("silver", "processed_batches")
    return spark.table(name) if spark.catalog.tableExists(name) else None


def incremental_refresh_layers(spark: SparkSession, lake: Lakehouse) -> int:
    """Bring bronze, silver and gold up to date with raw batches not yet
    processed, without reprocessing older ones. Returns the number of new
    batches processed (0 means nothing changed).

    * bronze tables get the new batches' rows appended;
    * silver subjects and contracts are merged by key (best row wins, record
      counts added); the contracts' link flag is re-derived from the subjects;
    * payments of the new batches, together with earlier orphans, are linked
      to all known contracts; linked rows are merged into the month-partitioned
      silver payments, replacing only the months they touch;
    * rejected and superseded rows are appended to their tables;
    * gold payment performance is recomputed for the touched months only, and the
      exposure model, which contracts of any age change, from silver.
    """
    t = lake.table
    done = _processed(spark, lake)
    raw = {feed: spark.table(t("raw", table)) for feed, table in FEED_TABLES.items()
           if spark.catalog.tableExists(t("raw", table))}
    new_ids = None
    for df in raw.values():
        ids = df.select(F.col("_batch_id").alias("delivery_id")).distinct()
        new_ids = ids if new_ids is None else new_ids.unionByName(ids)
    new_ids = new_ids.distinct()
    if done is not None:
        new_ids = new_ids.join(done, "delivery_id", "left_anti")
    new_ids = cut_lineage(new_ids)
    if new_ids.count() == 0:
        return 0
    fresh = {feed: df.join(new_ids.withColumnRenamed("delivery_id", "_batch_id"), "_batch_id", "left_semi")
             for feed, df in raw.items()}
    cols = {"subjects": SUBJECT_RAW, "contracts": CONTRACT_RAW, "payments": PAYMENT_RAW}
    b = Bureau(
        *[fresh[f].select(*cols[f], *([CORRUPT] if CORRUPT in fresh[f].columns else [])) for f in
          ("subjects", "contracts", "payments")],
        carry_raw=True,
    )
    for staged in ("subjects_staged", "contracts_staged", "payments_staged"):
        b.__dict__[staged] = cut_lineage(getattr(b, staged))  # parsed once for all tables below
    # bronze
    for feed, staged in (("subjects", b.subjects_staged), ("contracts", b.contracts_staged),
                         ("payments", b.payments_staged)):
        keep = cols[feed] + ([CORRUPT] if f"_raw_{CORRUPT}" in staged.columns else [])
        _append(spark, reject_rows(staged, keep), t("bronze", f"{FEED_TABLES[feed]}_rejects"))
    _append(spark, b.subjects_bronze, t("bronze", "subject_records"))
    _append(spark, b.contracts_bronze, t("bronze", "contracts"))
    _append(spark, b.payments_bronze, t("bronze", "payments"))
    # rule rejects
    _append(spark, b.subjects_checked.filter(~F.col(PASSED)), t("silver", "subjects_rejects"))
    valid_status = F.coalesce(F.col("status").isin(*VALID_STATUSES), F.lit(False))
    _append(spark, b.contracts_bronze.filter(~valid_status), t("silver", "contracts_rejects"))
    _append(spark, b.payments_checked.filter(~F.col(PASSED)), t("silver", "payments_rejects"))
    # silver subjects
    _upsert_and_keep_losers(
        spark, t("silver", "subjects"), t("silver", "subjects_superseded"), b.subjects_valid, b.subjects_current,
        "doc_key", SUBJECT_ORDER, "n_records",
    )
    # silver contracts: merged rows kept with their delivery id, link flag re-derived
    state = t("silver", "contracts_state")
    new_contracts = latest_per_key(
        b.contracts_status_valid.select(*CONTRACT_COLUMNS), ["contract_key"], CONTRACT_ORDER
    ).withColumn("_n", F.lit(1))
    before_products = cut_lineage(spark.table(state).select("contract_key", F.col("product").alias("_old")))
    _upsert_and_keep_losers(
        spark, state, t("silver", "contracts_superseded"), b.contracts_status_valid, new_contracts,
        "contract_key", CONTRACT_ORDER, "_n",
    )
    subjects_keys = spark.table(t("silver", "subjects")).select("doc_key")
    contracts_now = flag_contracts(spark.table(state).drop("_n"), subjects_keys)
    overwrite_table(cut_lineage(contracts_now), t("silver", "contracts"))
    changed_contracts = (
        spark.table(state).select("contract_key", "product")
        .join(before_products, "contract_key", "left")
        .filter(~F.col("product").eqNullSafe(F.col("_old")))
        .select("contract_key")
    )
    # silver payments: new valid rows plus earlier orphans, linked to all contracts
    known = spark.table(t("bronze", "contracts")).select("contract_key")
    orphans_name = t("silver", "payments_orphans")
    candidates = b.payments_valid.select(*PAYMENT_COLUMNS).unionByName(
        spark.table(orphans_name).select(*PAYMENT_COLUMNS)
    )
    linked = cut_lineage(Bureau.link_payments(candidates, known))
    overwrite_table(linked.filter(~F.col("linked")).drop("linked"), orphans_name)
    incoming = linked.filter(F.col("linked")).drop("linked")
    silver_payments = t("silver", "payments")
    months = merge_payments(spark, silver_payments, incoming, t("silver", "payments_superseded"))
    # gold: recompute the touched months
    product_months = (
        spark.table(silver_payments).join(changed_contracts, "contract_key", "left_semi").select(MONTH).distinct()
    )
    touched = cut_lineage(months.unionByName(product_months).distinct())
    refresh_gold_months(spark, lake, touched)
    overwrite_table(
        exposure_by_state_product(spark.table(t("silver", "contracts")), spark.table(t("silver", "subjects"))),
        t("gold", "exposure_by_state_product"),
    )
    done_rows = new_ids if done is None else done.unionByName(new_ids)
    overwrite_table(cut_lineage(done_rows.distinct()), t("silver", "processed_batches"))
    return 1


def flag_contracts(state: DataFrame, subject_keys: DataFrame) -> DataFrame:
    linked = flag_matches(state, subject_keys, ["doc_key"], "linked")
    return linked.select(*[c for c in CONTRACT_COLUMNS if c != "delivery_id"], "linked")


def merge_payments(spark: SparkSession, table: str, incoming: DataFrame, losers: str) -> DataFrame:
    """Merge linked payment rows into the month-partitioned silver table and append
    the rows they replace, or that lose to stored ones, to ``losers``; returns the
    months rewritten. Only those months' partitions change. ``incoming`` is read several
    times, so it should come from files."""
    keys = ["contract_key", "installment_no"]
    incoming = incoming.withColumn(MONTH, F.trunc("due_date", "month"))
    stored = spark.table(table)
    hit = stored.join(incoming.select(*keys).distinct(), keys, "left_semi")
    months = cut_lineage(incoming.select(MONTH).unionByName(hit.select(MONTH)).distinct())
    in_months = stored.join(months, MONTH, "left_semi")
    untouched = in_months.join(incoming.select(*keys).distinct(), keys, "left_anti")
    candidates = hit.unionByName(incoming.select(*stored.columns))
    ranked = candidates.withColumn("_has_paid_date", F.col("paid_date").isNotNull())
    merged = cut_lineage(latest_per_key(ranked.drop(MONTH), keys, PAYMENT_ORDER).drop("_has_paid_date").withColumn(
        MONTH, F.trunc("due_date", "month")
    ))
    _append(spark, candidates.select(*PAYMENT_COLUMNS).exceptAll(merged.select(*PAYMENT_COLUMNS)), losers)
    replace_partitions(spark, table, untouched.unionByName(merged.select(*stored.columns)), months)
    return months


def refresh_gold_months(spark: SparkSession, lake: Lakehouse, months: DataFrame) -> None:
    """Recompute gold payment performance for the given due months."""
    t = lake.table
    payments = spark.table(t("silver", "payments")).join(months, MONTH, "left_semi").select(*PAYMENT_COLUMNS)
    rows = payment_performance(payments, spark.table(t("silver", "contracts")))
    replace_partitions(spark, t("gold", "payment_performance"), rows, months)


def start_incremental(spark: SparkSession, lake: Lakehouse) -> None:
    """Note, after a full build, what incremental refreshes start from: the current
    contracts with their deliveries, and the batches already processed."""
    state = Bureau.from_bronze(
        spark.table(lake.table("bronze", "subject_records")),
        spark.table(lake.table("bronze", "contracts")),
        spark.table(lake.table("bronze", "payments")),
    )
    current = latest_per_key(
        state.contracts_status_valid.select(*CONTRACT_COLUMNS), ["contract_key"], CONTRACT_ORDER
    ).withColumn("_n", F.lit(1))
    overwrite_table(current, lake.table("silver", "contracts_state"))
    ids = None
    for table in FEED_TABLES.values():
        name = lake.table("raw", table)
        if spark.catalog.tableExists(name):
            part = spark.table(name).select(F.col("_batch_id").alias("delivery_id")).distinct()
            ids = part if ids is None else ids.unionByName(part)
    overwrite_table(cut_lineage(ids.distinct()), lake.table("silver", "processed_batches"))
