"""The credit bureau's feeds from raw to silver.

Providers deliver four feeds: subject records (people and companies),
contracts (tradelines, one row per revision), payments (installment reports)
and partner links (company registry). This module holds the domain rules:

* conform: trim, blank to NULL, type; rows whose non-blank values fail their
  casts are rejected with their original text and the failed column names;
* validate: named quality rules, every broken rule listed;
* link: rows whose parent key is unknown are orphans (flagged, never dropped);
* current: one row per business key in silver.

Every function is lazy and returns DataFrames. Raw text columns can be carried
through all steps (``carry_raw=True``) so that each raw row's outcome can be
reconciled against the raw table as a multiset.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.docs import all_same_char, doc_key, phone_digits
from strata.functions.parse import parse_date, parse_decimal, parse_int, parse_timestamp
from strata.functions.text import collapse_spaces
from strata.operators.conform import ERRORS, Field, with_cast_errors
from strata.operators.latest import latest_per_key, split_latest
from strata.operators.references import flag_matches
from strata.operators.validate import FAILED, PASSED, apply_rules
from strata.sources.workspace import cut_lineage

BOTH_DATES = ("yyyy-MM-dd", "dd/MM/yyyy")
VALID_STATUSES = ("active", "closed", "written_off")

# Raw column lists of the delivered feeds, in delivery order.
SUBJECT_RAW = [
    "doc_number", "subject_kind", "full_name", "birth_date", "email", "phone", "city",
    "state", "monthly_income", "updated_at", "provider_id", "delivery_id",
]
CONTRACT_RAW = [
    "contract_ref", "provider_id", "doc_number", "product", "opened_on", "credit_limit",
    "status", "revision", "reported_at", "delivery_id",
]
PAYMENT_RAW = [
    "contract_ref", "provider_id", "installment_no", "due_date", "paid_date", "amount_due",
    "amount_paid", "reported_at", "delivery_id",
]
PARTNER_RAW = [
    "company_doc", "partner_doc", "role", "share_pct", "valid_from", "valid_to", "delivery_id",
]

SUBJECT_FIELDS = [
    Field("doc_key", "doc_number", doc_key),
    Field("subject_kind", "subject_kind", F.upper),
    Field("full_name", "full_name", lambda c: collapse_spaces(c)),
    Field("birth_date", "birth_date", lambda c: parse_date(c, BOTH_DATES), checked=True),
    Field("email", "email", F.lower),
    Field("phone", "phone", phone_digits),
    Field("city", "city"),
    Field("state", "state", F.upper),
    Field("monthly_income", "monthly_income", parse_decimal, checked=True),
    Field("updated_at", "updated_at", parse_timestamp, checked=True),
    Field("provider_id", "provider_id", clean_text=False),
    Field("delivery_id", "delivery_id", clean_text=False),
]

CONTRACT_FIELDS = [
    Field("contract_key", "contract_ref", F.upper),
    Field("provider_id", "provider_id", clean_text=False),
    Field("doc_key", "doc_number", doc_key),
    Field("product", "product", F.lower),
    Field("opened_on", "opened_on", lambda c: parse_date(c), checked=True),
    Field("credit_limit", "credit_limit", parse_decimal, checked=True),
    Field("status", "status", F.lower),
    Field("revision", "revision", parse_int, checked=True),
    Field("reported_at", "reported_at", clean_text=False),
    Field("delivery_id", "delivery_id", clean_text=False),
]

PAYMENT_FIELDS = [
    Field("contract_key", "contract_ref", F.upper),
    Field("provider_id", "provider_id", clean_text=False),
    Field("installment_no", "installment_no", parse_int, checked=True),
    Field("due_date", "due_date", lambda c: parse_date(c, BOTH_DATES), checked=True),
    Field("paid_date", "paid_date", lambda c: parse_date(c, BOTH_DATES), checked=True),
    Field("amount_due", "amount_due", parse_decimal, checked=True),
    Field("amount_paid", "amount_paid", parse_decimal, checked=True),
    Field("reported_at", "reported_at", clean_text=False),
    Field("delivery_id", "delivery_id", clean_text=False),
]

SUBJECT_COLUMNS = [f.name for f in SUBJECT_FIELDS]
CONTRACT_COLUMNS = [f.name for f in CONTRACT_FIELDS]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_FIELDS]

# Named quality rules, in the order they are reported.
def subject_rules() -> list[tuple[str, Column]]:
    key = F.col("doc_key")
    n = F.length(key)
    kind = F.col("subject_kind")
    return [
        ("doc_valid", n.isin(11, 14) & ~all_same_char(key)),
        ("kind_matches_doc", ((kind == "PF") & (n == 11)) | ((kind == "PJ") & (n == 14))),
        ("name_present", F.col("full_name").isNotNull()),
        ("income_not_negative", F.col("monthly_income").isNull() | (F.col("monthly_income") >= 0)),
    ]


def payment_rules() -> list[tuple[str, Column]]:
    paid = F.col("amount_paid")
    return [
        ("due_present", F.col("due_date").isNotNull()),
        ("amount_due_positive", F.col("amount_due") > 0),
        ("paid_not_negative", paid.isNull() | (paid >= 0)),
        ("paid_has_date", paid.isNull() | (paid == 0) | F.col("paid_date").isNotNull()),
    ]


# Orderings that pick the current row per key.
SUBJECT_ORDER = [
    ("updated_at", "desc"), ("delivery_id", "desc"), ("provider_id", "desc"), ("full_name", "asc"),
]
CONTRACT_ORDER = [
    ("revision", "desc"), ("reported_at", "desc"), ("delivery_id", "desc"), ("credit_limit", "desc"),
]
PAYMENT_ORDER = [
    ("reported_at", "desc"), ("delivery_id", "desc"), ("_has_paid_date", "desc"), ("amount_paid", "desc"),
]


def raw_columns(cols: list[str]) -> list[str]:
    return [f"_raw_{c}" for c in cols]


CORRUPT = "_corrupt_record"


def conformed(raw: DataFrame, fields: list[Field], carry_raw: bool = False) -> DataFrame:
    """Typed columns plus ``_errors``; with ``carry_raw`` also ``_raw_<col>``.

    When the raw frame was landed from text files it has ``_corrupt_record``;
    a line that could not be parsed is rejected under that name.
    """
    staged = with_cast_errors(
        raw, fields, keep=raw.columns if carry_raw else ([CORRUPT] if CORRUPT in raw.columns else None)
    )
    if CORRUPT in raw.columns:
        col = F.col(f"_raw_{CORRUPT}")
        staged = staged.withColumn(
            ERRORS, F.when(col.isNotNull(), F.array_append(F.col(ERRORS), F.lit(CORRUPT))).otherwise(F.col(ERRORS))
        )
        if not carry_raw:
            staged = staged.drop(f"_raw_{CORRUPT}")
    return staged


def accepted(df: DataFrame) -> DataFrame:
    return df.filter(F.size(F.col(ERRORS)) == 0).drop(ERRORS)


def rejected(df: DataFrame) -> DataFrame:
    return df.filter(F.size(F.col(ERRORS)) > 0)


def reject_rows(staged: DataFrame, raw_cols: list[str]) -> DataFrame:
    """Rejected rows with their original text and the failed column names."""
    return rejected(staged).select(
        *[F.col(f"_raw_{c}").alias(c) for c in raw_cols], F.col(ERRORS).alias("failed_columns")
    )


@dataclass
class Feeds:
    """Lazy access to a folder of delivered feed tables (one Parquet each)."""

    spark: SparkSession
    tables_dir: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir.rstrip('/')}/{name}.parquet")

    # ---- raw
    @property
    def subjects_raw(self) -> DataFrame:
        return self.table("subject_records")

    @property
    def contracts_raw(self) -> DataFrame:
        return self.table("contracts")

    @property
    def payments_raw(self) -> DataFrame:
        return self.table("payments")


class Bureau:
    """The layered bureau model over raw feed frames.

    Each property builds a lazy plan; nothing runs until an action.
    ``carry_raw`` keeps the raw text columns on every row, for reconciliation
    and lineage.
    """

    def __init__(
        self,
        subjects: DataFrame | None = None,
        contracts: DataFrame | None = None,
        payments: DataFrame | None = None,
        carry_raw: bool = False,
    ):
        self.subjects_raw = subjects
        self.contracts_raw = contracts
        self.payments_raw = payments
        self.carry_raw = carry_raw

    @classmethod
    def from_feeds(cls, feeds: Feeds, carry_raw: bool = False) -> "Bureau":
        return cls(feeds.subjects_raw, feeds.contracts_raw, feeds.payments_raw, carry_raw)

    @classmethod
    def from_bronze(cls, subjects: DataFrame, contracts: DataFrame, payments: DataFrame) -> "Bureau":
        """A model whose bronze frames are given (e.g. read back from the
        bronze tables), so silver steps do not recompute raw to bronze."""
        b = cls()
        for name, df in (("subjects_bronze", subjects), ("contracts_bronze", contracts),
                         ("payments_bronze", payments)):
            b.__dict__[name] = df
        return b

    # ---------------------------------------------------------------- subjects
    @cached_property
    def subjects_staged(self) -> DataFrame:
        return conformed(self.subjects_raw, SUBJECT_FIELDS, self.carry_raw)

    @cached_property
    def subjects_bronze(self) -> DataFrame:
        return accepted(self.subjects_staged)

    @cached_property
    def subjects_checked(self) -> DataFrame:
        return apply_rules(self.subjects_bronze, subject_rules())

    @cached_property
    def subjects_valid(self) -> DataFrame:
        return self.subjects_checked.filter(F.col(PASSED)).drop(FAILED, PASSED)

    @cached_property
    def valid_subject_keys(self) -> DataFrame:
        return self.subjects_valid.select("doc_key")

    @cached_property
    def subjects_superseded(self) -> DataFrame:
        """Valid subject records that are not the current one of their key."""
        _, superseded = split_latest(self.subjects_valid.select(*SUBJECT_COLUMNS), ["doc_key"], SUBJECT_ORDER)
        return superseded

    @cached_property
    def subjects_current(self) -> DataFrame:
        """silver.subjects: the newest valid record per doc_key, with n_records."""
        return latest_per_key(
            self.subjects_valid.select(*SUBJECT_COLUMNS), ["doc_key"], SUBJECT_ORDER, "n_records"
        )

    # ---------------------------------------------------------------- contracts
    @cached_property
    def contracts_staged(self) -> DataFrame:
        return conformed(self.contracts_raw, CONTRACT_FIELDS, self.carry_raw)

    @cached_property
    def contracts_bronze(self) -> DataFrame:
        return accepted(self.contracts_staged)

    @cached_property
    def contracts_linked(self) -> DataFrame:
        """Every conformed contract row with ``linked`` (its doc_key names a
        valid subject)."""
        return flag_matches(self.contracts_bronze, self.valid_subject_keys, ["doc_key"], "linked")

    @cached_property
    def contracts_status_valid(self) -> DataFrame:
        return self.contracts_bronze.filter(F.col("status").isin(*VALID_STATUSES))

    @cached_property
    def contracts_current(self) -> DataFrame:
        """silver.contracts: highest revision per contract_key, with ``linked``."""
        cols = [c for c in CONTRACT_COLUMNS]
        current = latest_per_key(
            self.contracts_status_valid.select(*cols), ["contract_key"], CONTRACT_ORDER
        )
        linked = flag_matches(current, self.valid_subject_keys, ["doc_key"], "linked")
        return linked.select(*[c for c in cols if c != "delivery_id"], "linked")

    def contract_revisions_split(self) -> tuple[DataFrame, DataFrame]:
        """(current, superseded) revisions, for writing the losers apart."""
        return split_latest(self.contracts_status_valid, ["contract_key"], CONTRACT_ORDER)

    # ---------------------------------------------------------------- payments
    @cached_property
    def payments_staged(self) -> DataFrame:
        return conformed(self.payments_raw, PAYMENT_FIELDS, self.carry_raw)

    @cached_property
    def payments_bronze(self) -> DataFrame:
        return accepted(self.payments_staged)

    @cached_property
    def payments_checked(self) -> DataFrame:
        return apply_rules(self.payments_bronze, payment_rules())

    @cached_property
    def payments_valid(self) -> DataFrame:
        return self.payments_checked.filter(F.col(PASSED)).drop(FAILED, PASSED)

    @cached_property
    def payments_linked(self) -> DataFrame:
        """Valid payment rows with ``linked`` (contract_key of a conformed contract)."""
        return flag_matches(
            self.payments_valid, self.contracts_bronze.select("contract_key"), ["contract_key"], "linked"
        )

    @staticmethod
    def link_payments(payments: DataFrame, contract_keys: DataFrame) -> DataFrame:
        """Payment rows with ``linked``: their contract_key is a known contract."""
        return flag_matches(payments, contract_keys.select("contract_key"), ["contract_key"], "linked")

    @cached_property
    def payments_known(self) -> DataFrame:
        return self.payments_linked.filter(F.col("linked")).drop("linked")

    @cached_property
    def payments_current(self) -> DataFrame:
        """silver.payments: latest report per contract_key and installment_no."""
        ranked = self.payments_known.select(*PAYMENT_COLUMNS).withColumn(
            "_has_paid_date", F.col("paid_date").isNotNull()
        )
        current = latest_per_key(ranked, ["contract_key", "installment_no"], PAYMENT_ORDER)
        return current.select(*PAYMENT_COLUMNS)

    def payments_split(self) -> tuple[DataFrame, DataFrame]:
        """(current, superseded) linked payment rows, all columns carried."""
        ranked = self.payments_known.withColumn("_has_paid_date", F.col("paid_date").isNotNull())
        cur, sup = split_latest(ranked, ["contract_key", "installment_no"], PAYMENT_ORDER)
        return cur.drop("_has_paid_date"), sup.drop("_has_paid_date")

    def payment_outcomes(self) -> DataFrame:
        """Every raw payments row with exactly one outcome.

        Returns the raw columns plus ``outcome``: cast_reject, rule_reject,
        orphan, superseded or kept. Requires ``carry_raw``.
        """
        if not self.carry_raw:
            raise ValueError("payment_outcomes needs carry_raw=True")
        raw = [f"_raw_{c}" for c in self.payments_raw.columns]
        # Five outcome branches read the conformed rows: materialize them once
        # in the shared checkpoint folder instead of re-parsing raw five times.
        self.__dict__["payments_staged"] = cut_lineage(self.payments_staged)

        def tag(df: DataFrame, outcome: str) -> DataFrame:
            return df.select(*[F.col(r).alias(r[5:]) for r in raw], F.lit(outcome).alias("outcome"))

        cast = tag(rejected(self.payments_staged), "cast_reject")
        rule = tag(self.payments_checked.filter(~F.col(PASSED)), "rule_reject")
        orphan = tag(self.payments_linked.filter(~F.col("linked")), "orphan")
        kept, superseded = self.payments_split()
        return (
            cast.unionByName(rule)
            .unionByName(orphan)
            .unionByName(tag(superseded, "superseded"))
            .unionByName(tag(kept, "kept"))
        )


# ---------------------------------------------------------------- equivalent SQL
# DuckDB text of the same conform, validate, link and current-row rules, over
# the delivered tables registered as views. Each job's equivalent SQL, which
# tests compare with the job's result, is built from these expressions.

def _iso(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END"


def _dmy(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END"


def _dec(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({c} AS DECIMAL(18,2)) END"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"


def _ts(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _digits(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '[^0-9]', '', 'g'), '')"


def _clean(c: str) -> str:
    return f"NULLIF(TRIM({c}), '')"


def _failures(checks: list[tuple[str, str]]) -> str:
    items = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in checks)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


SUBJECTS_TYPED_SQL = f"""
s_clean AS (
  SELECT {_clean('doc_number')} AS doc_number, {_clean('subject_kind')} AS subject_kind,
         {_clean('full_name')} AS full_name, {_clean('birth_date')} AS birth_date,
         {_clean('email')} AS email, {_clean('phone')} AS phone, {_clean('city')} AS city,
         {_clean('state')} AS state, {_clean('monthly_income')} AS monthly_income,
         {_clean('updated_at')} AS updated_at, provider_id, delivery_id
  FROM subject_records
), s_staged AS (
  SELECT {_digits('doc_number')} AS doc_key, UPPER(subject_kind) AS subject_kind,
         regexp_replace(full_name, '\\s+', ' ', 'g') AS full_name,
         COALESCE({_iso('birth_date')}, {_dmy('birth_date')}) AS birth_date,
         LOWER(email) AS email,
         CASE WHEN length({_digits('phone')}) IN (12, 13) AND starts_with({_digits('phone')}, '55')
              THEN substr({_digits('phone')}, 3) ELSE {_digits('phone')} END AS phone,
         city, UPPER(state) AS state, {_dec('monthly_income')} AS monthly_income,
         {_ts('updated_at')} AS updated_at, provider_id, delivery_id,
         {_failures([
             ('birth_date', f"birth_date IS NOT NULL AND COALESCE({_iso('birth_date')}, {_dmy('birth_date')}) IS NULL"),
             ('monthly_income', f"monthly_income IS NOT NULL AND {_dec('monthly_income')} IS NULL"),
             ('updated_at', f"updated_at IS NOT NULL AND {_ts('updated_at')} IS NULL"),
         ])} AS cast_errors
  FROM s_clean
), s_typed AS (
  SELECT * EXCLUDE (cast_errors) FROM s_staged WHERE len(cast_errors) = 0
), s_checked AS (
  SELECT *, {_failures([
      ('doc_valid', "NOT COALESCE(length(doc_key) IN (11, 14) AND doc_key <> repeat(substr(doc_key, 1, 1), length(doc_key)), false)"),
      ('kind_matches_doc', "NOT COALESCE((subject_kind = 'PF' AND length(doc_key) = 11) OR (subject_kind = 'PJ' AND length(doc_key) = 14), false)"),
      ('name_present', "NOT COALESCE(full_name IS NOT NULL, false)"),
      ('income_not_negative', "NOT COALESCE(monthly_income IS NULL OR monthly_income >= 0, false)"),
  ])} AS failed_rules
  FROM s_typed
), s_valid AS (
  SELECT * EXCLUDE (failed_rules) FROM s_checked WHERE len(failed_rules) = 0
), s_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY doc_key) AS n_records,
           ROW_NUMBER() OVER (PARTITION BY doc_key ORDER BY updated_at DESC NULLS LAST, delivery_id DESC NULLS LAST,
             provider_id DESC NULLS LAST, full_name ASC NULLS LAST, subject_kind ASC NULLS LAST,
             birth_date ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST, city ASC NULLS LAST,
             state ASC NULLS LAST, monthly_income ASC NULLS LAST) AS rn
    FROM s_valid) WHERE rn = 1
)"""

CONTRACTS_TYPED_SQL = f"""
c_clean AS (
  SELECT {_clean('contract_ref')} AS contract_ref, provider_id, {_clean('doc_number')} AS doc_number,
         {_clean('product')} AS product, {_clean('opened_on')} AS opened_on,
         {_clean('credit_limit')} AS credit_limit, {_clean('status')} AS status,
         {_clean('revision')} AS revision, reported_at, delivery_id
  FROM contracts
), c_staged AS (
  SELECT UPPER(contract_ref) AS contract_key, provider_id, {_digits('doc_number')} AS doc_key,
         LOWER(product) AS product, {_iso('opened_on')} AS opened_on, {_dec('credit_limit')} AS credit_limit,
         LOWER(status) AS status, {_int('revision')} AS revision, reported_at, delivery_id,
         {_failures([
             ('opened_on', f"opened_on IS NOT NULL AND {_iso('opened_on')} IS NULL"),
             ('credit_limit', f"credit_limit IS NOT NULL AND {_dec('credit_limit')} IS NULL"),
             ('revision', f"revision IS NOT NULL AND {_int('revision')} IS NULL"),
         ])} AS cast_errors
  FROM c_clean
), c_typed AS (
  SELECT * EXCLUDE (cast_errors) FROM c_staged WHERE len(cast_errors) = 0
), c_current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contract_key ORDER BY revision DESC NULLS LAST,
             reported_at DESC NULLS LAST, delivery_id DESC NULLS LAST, credit_limit DESC NULLS LAST,
             provider_id ASC NULLS LAST, doc_key ASC NULLS LAST, product ASC NULLS LAST,
             opened_on ASC NULLS LAST, status ASC NULLS LAST) AS rn
    FROM c_typed WHERE status IN ('active', 'closed', 'written_off')) WHERE rn = 1
), c_silver AS (
  SELECT contract_key, provider_id, doc_key, product, opened_on, credit_limit, status, revision, reported_at,
         doc_key IS NOT NULL AND doc_key IN (SELECT doc_key FROM s_valid) AS linked
  FROM c_current
)"""

PAYMENTS_TYPED_SQL = f"""
p_clean AS (
  SELECT {_clean('contract_ref')} AS contract_ref, provider_id, {_clean('installment_no')} AS installment_no,
         {_clean('due_date')} AS due_date, {_clean('paid_date')} AS paid_date,
         {_clean('amount_due')} AS amount_due, {_clean('amount_paid')} AS amount_paid, reported_at, delivery_id
  FROM payments
), p_staged AS (
  SELECT UPPER(contract_ref) AS contract_key, provider_id, {_int('installment_no')} AS installment_no,
         COALESCE({_iso('due_date')}, {_dmy('due_date')}) AS due_date,
         COALESCE({_iso('paid_date')}, {_dmy('paid_date')}) AS paid_date,
         {_dec('amount_due')} AS amount_due, {_dec('amount_paid')} AS amount_paid, reported_at, delivery_id,
         {_failures([
             ('installment_no', f"installment_no IS NOT NULL AND {_int('installment_no')} IS NULL"),
             ('due_date', f"due_date IS NOT NULL AND COALESCE({_iso('due_date')}, {_dmy('due_date')}) IS NULL"),
             ('paid_date', f"paid_date IS NOT NULL AND COALESCE({_iso('paid_date')}, {_dmy('paid_date')}) IS NULL"),
             ('amount_due', f"amount_due IS NOT NULL AND {_dec('amount_due')} IS NULL"),
             ('amount_paid', f"amount_paid IS NOT NULL AND {_dec('amount_paid')} IS NULL"),
         ])} AS cast_errors
  FROM p_clean
), p_typed AS (
  SELECT * EXCLUDE (cast_errors) FROM p_staged WHERE len(cast_errors) = 0
), p_checked AS (
  SELECT *, {_failures([
      ('due_present', "NOT COALESCE(due_date IS NOT NULL, false)"),
      ('amount_due_positive', "NOT COALESCE(amount_due > 0, false)"),
      ('paid_not_negative', "NOT COALESCE(amount_paid IS NULL OR amount_paid >= 0, false)"),
      ('paid_has_date', "NOT COALESCE(amount_paid IS NULL OR amount_paid = 0 OR paid_date IS NOT NULL, false)"),
  ])} AS failed_rules
  FROM p_typed
), p_valid AS (
  SELECT * EXCLUDE (failed_rules) FROM p_checked WHERE len(failed_rules) = 0
), p_linked AS (
  SELECT *, contract_key IS NOT NULL AND contract_key IN (SELECT contract_key FROM c_typed) AS linked FROM p_valid
), p_current AS (
  SELECT * EXCLUDE (rn, linked) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY contract_key, installment_no ORDER BY reported_at DESC NULLS LAST,
             delivery_id DESC NULLS LAST, (paid_date IS NOT NULL) DESC, amount_paid DESC NULLS LAST,
             provider_id ASC NULLS LAST, due_date ASC NULLS LAST, paid_date ASC NULLS LAST,
             amount_due ASC NULLS LAST) AS rn
    FROM p_linked WHERE linked) WHERE rn = 1
)"""

BUREAU_SQL = f"WITH {SUBJECTS_TYPED_SQL.strip()},\n{CONTRACTS_TYPED_SQL.strip()},\n{PAYMENTS_TYPED_SQL.strip()}\n"
