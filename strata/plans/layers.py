"""Jobs on the layer catalog: bootstrap, round trips, SQL and previews.

Each job runs in a lakehouse of its own (prefixed layer names under a fresh
storage folder), so repeated or concurrent runs never touch each other's
tables. ``bootstrap_layers`` and ``list_layers`` work on the plain layer names
as a platform start-up does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.bureau import Feeds
from strata.sources.catalog import (
    LAYERS,
    Lakehouse,
    from_rows,
    isolated_lakehouse,
    list_layers as _list_layers,
    overwrite_table,
    preview,
    read_table,
    run_sql,
)

SMOKE_ROWS = [(1, "Nome_1"), (2, "Nome_2"), (3, "Nome_3")]
SMOKE_COLUMNS = ["id", "nome"]
SMOKE_TABLE = "teste_simples"

# Rows and amount due per provider of a given kind; amount_due is read as a
# plain decimal with a point, anything else is left out.
PROVIDER_DUE_SQL = """
SELECT p.provider_id,
       p.provider_name,
       COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN TRIM(y.amount_due) RLIKE '^-?[0-9]+(\\\\.[0-9]{1,2})?$'
                     THEN TRY_CAST(TRIM(y.amount_due) AS DECIMAL(18,2)) END) AS DOUBLE) AS due_total
FROM IDENTIFIER(:payments) AS y
JOIN IDENTIFIER(:providers) AS p ON y.provider_id = p.provider_id
WHERE p.kind = :kind
GROUP BY p.provider_id, p.provider_name
"""


def bootstrap_layers(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    """Create raw, bronze, silver and gold once the catalog answers, changing
    nothing that exists, and list them (prefix removed).

    The providers table is saved into raw first and read back afterwards, to
    show that existing tables survive a second bootstrap.
    """
    lake = Lakehouse(spark, prefix=prefix if prefix is not None else isolated_lakehouse(spark, "boot").prefix)
    lake.bootstrap()
    providers = Feeds(spark, tables_dir).table("providers")
    name = lake.table("raw", "providers")
    if not spark.catalog.tableExists(name):
        overwrite_table(providers, name)
    created_again = lake.bootstrap()
    if created_again:
        raise RuntimeError(f"a second bootstrap created {created_again}")
    return lake.layers()


def list_layers(spark: SparkSession, tables_dir: str, pattern: str = "raw|bronze|silver|gold") -> DataFrame:
    """The start-up readiness probe: bootstrap the plain layer names, then list
    the namespaces matching ``pattern`` (``*`` wildcard, ``|`` alternatives). A table
    saved in raw is not listed."""
    lake = Lakehouse(spark)
    lake.bootstrap()
    if not spark.catalog.tableExists(lake.table("raw", "providers")):
        overwrite_table(Feeds(spark, tables_dir).table("providers"), lake.table("raw", "providers"))
    return _list_layers(spark, pattern)


def smoke_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three-row smoke table into bronze by overwrite, twice, and read
    it back; another bronze table stays untouched."""
    lake = isolated_lakehouse(spark, "smoke")
    overwrite_table(Feeds(spark, tables_dir).table("providers"), lake.table("bronze", "providers"))
    name = lake.table("bronze", SMOKE_TABLE)
    for _ in range(2):
        from_rows(spark, SMOKE_ROWS, SMOKE_COLUMNS).write.mode("overwrite").format("parquet").saveAsTable(name)
    return read_table(spark, name)


def example_raw_select(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The documented example: land payments in raw, then ``SELECT *`` and
    return its first ``n`` rows (which rows is not defined)."""
    lake = isolated_lakehouse(spark, "example")
    name = lake.table("raw", "payments")
    overwrite_table(Feeds(spark, tables_dir).payments_raw, name)
    return preview(run_sql(spark, f"SELECT * FROM {name}"), n)


def seed_table(spark: SparkSession, rows, columns) -> DataFrame:
    """A lookup table from literal rows; types inferred (int to bigint, str to
    string, bool to boolean, datetime to timestamp_ntz)."""
    return from_rows(spark, rows, columns)


def overwrite_layer_table(spark: SparkSession, tables_dir: str, provider_id: int = 1001) -> DataFrame:
    """Replace a layer table with a subset of its own rows and columns, staged
    so that the old table survives a failed write."""
    lake = isolated_lakehouse(spark, "overwrite")
    name = lake.table("bronze", "payments_copy")
    overwrite_table(Feeds(spark, tables_dir).payments_raw, name)
    subset = read_table(spark, name).filter(F.col("provider_id") == provider_id).select(
        "contract_ref", "provider_id", "installment_no", "reported_at"
    )
    overwrite_table(subset, name)
    return read_table(spark, name)


def read_layer_table(spark: SparkSession, tables_dir: str, columns=("status", "contract_ref")) -> DataFrame:
    """Read a table by its layer-qualified name (any case), some columns in order."""
    lake = isolated_lakehouse(spark, "read")
    overwrite_table(Feeds(spark, tables_dir).contracts_raw, lake.table("bronze", "contracts"))
    return read_table(spark, lake.table("BRONZE", "Contracts").upper(), list(columns))


def run_layer_sql(spark: SparkSession, tables_dir: str, kind: str = "bank") -> DataFrame:
    """Parameterised SQL over layer tables: rows and amount due per provider of
    a given kind."""
    lake = isolated_lakehouse(spark, "sql")
    feeds = Feeds(spark, tables_dir)
    overwrite_table(feeds.payments_raw, lake.table("bronze", "payments"))
    overwrite_table(feeds.table("providers"), lake.table("bronze", "providers"))
    return run_sql(
        spark,
        PROVIDER_DUE_SQL,
        {"payments": lake.table("bronze", "payments"), "providers": lake.table("bronze", "providers"), "kind": kind},
    )


def ordered_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` inquiries by id, then received time: a preview that
    repeats exactly from run to run (planned as a top-k, not a full sort)."""
    q = Feeds(spark, tables_dir).table("inquiries")
    return preview(q, n, [F.col("inquiry_id").asc(), F.col("received_at").asc()])


# ---------------------------------------------------------------- equivalent SQL (DuckDB), checked by tests

LAYER_NAMES_SQL = "SELECT * FROM (VALUES ('raw'), ('bronze'), ('silver'), ('gold')) AS t(namespace)"

BOOTSTRAPPED_LAYERS_SQL = "SELECT * FROM (VALUES ('raw'), ('bronze'), ('silver'), ('gold')) AS t(layer)"

SMOKE_ROWS_SQL = (
    "SELECT CAST(id AS BIGINT) AS id, nome FROM (VALUES (1, 'Nome_1'), (2, 'Nome_2'), (3, 'Nome_3')) AS t(id, nome)"
)

OVERWRITTEN_PAYMENTS_SQL = """
SELECT contract_ref, provider_id, installment_no, reported_at FROM payments WHERE provider_id = 1001
"""

CONTRACT_STATUS_COLUMNS_SQL = "SELECT status, contract_ref FROM contracts"

PROVIDER_DUE_TOTALS_SQL = """
SELECT p.provider_id, p.provider_name, COUNT(*) AS n_rows,
       CAST(SUM(CASE WHEN regexp_full_match(TRIM(y.amount_due), '-?[0-9]+(\\.[0-9]{1,2})?')
                     THEN TRY_CAST(TRIM(y.amount_due) AS DECIMAL(18,2)) END) AS DOUBLE) AS due_total
FROM payments y JOIN providers p ON y.provider_id = p.provider_id
WHERE p.kind = 'bank'
GROUP BY p.provider_id, p.provider_name
"""

FIRST_INQUIRIES_SQL = "SELECT * FROM inquiries ORDER BY inquiry_id, received_at LIMIT 20"

PROVIDER_SEED_SQL = "SELECT * FROM providers"

ATTACHED_PAYMENTS_SQL = "SELECT * FROM payments"
