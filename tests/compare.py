"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "providers", "deliveries", "subject_records", "contracts", "payments", "partner_links", "inquiries",
    "default_flags", "container_logs", "event_log_lines", "subject_file_lines", "party_records", "match_reviews",
]


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return (2, "nan")
        return (2, f"{f:.6g}")
    if isinstance(v, dt.datetime):
        return (3, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (4, repr([_norm(x) for x in v]))
    return (5, str(v))


def rows_key(rows) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, con, sql: str) -> str | None:
    """None when equal, else a short description of the first difference."""
    left = rows_key(spark_rows(spark_df))
    right = rows_key(con.execute(sql).fetchall())
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        if a != b:
            return f"first difference: {a} != {b}"
    return None
