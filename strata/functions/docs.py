"""Document numbers of people (11 digits) and companies (14 digits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col, digits_only

PERSON_DIGITS = 11
COMPANY_DIGITS = 14


def doc_key(c: Column | str) -> Column:
    """Digits-only key of a document text; NULL when no digit remains."""
    return digits_only(c)


def all_same_char(c: Column | str) -> Column:
    """True when every character of the text equals the first one."""
    c = _col(c)
    return c == F.repeat(F.substring(c, 1, 1), F.length(c))


def doc_kind(key: Column | str) -> Column:
    """'person' for 11 digits, 'company' for 14, else NULL."""
    key = _col(key)
    n = F.length(key)
    return (
        F.when(n == PERSON_DIGITS, F.lit("person"))
        .when(n == COMPANY_DIGITS, F.lit("company"))
    )


def doc_valid(key: Column | str) -> Column:
    """A key of a known kind whose digits are not all the same digit.

    NULL keys give NULL; callers that need a boolean wrap it in coalesce.
    """
    key = _col(key)
    return doc_kind(key).isNotNull() & ~all_same_char(key)


def phone_digits(c: Column | str) -> Column:
    """Digits of a phone number; a leading country code 55 is dropped from
    numbers of 12 or 13 digits."""
    d = digits_only(c)
    n = F.length(d)
    return F.when(n.isin(12, 13) & d.startswith("55"), F.substring(d, 3, 100)).otherwise(d)
