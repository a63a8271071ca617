"""Masking of personal data for exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col


def mask_doc(c: Column | str, keep_head: int = 3, keep_tail: int = 2) -> Column:
    """Keep the first and last digits of a key; every other character becomes '*'."""
    c = _col(c)
    n = F.length(c)
    middle = F.greatest(n - F.lit(keep_head + keep_tail), F.lit(0))
    return F.when(
        n > keep_head + keep_tail,
        F.concat(
            F.substring(c, 1, keep_head),
            F.repeat(F.lit("*"), middle),
            F.substring(c, -keep_tail, keep_tail),
        ),
    ).otherwise(c)


def mask_email(c: Column | str) -> Column:
    """First character of the local part, then '***@', then the domain; a text
    without an @ has no domain to show."""
    c = _col(c)
    at = F.instr(c, "@")
    return F.when(
        c.isNotNull(),
        F.concat(F.substring(c, 1, 1), F.lit("***@"), F.when(at > 0, F.substring(c, at + 1, F.length(c))).otherwise("")),
    )
