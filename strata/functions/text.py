"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """NULL for a value that is empty after trimming spaces, else the value."""
    c = _col(c)
    return F.when(F.trim(c) != F.lit(""), c)


def clean(c: Column | str) -> Column:
    """Trim surrounding spaces; a blank value becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def collapse_spaces(c: Column | str) -> Column:
    """Collapse every run of white space to one space (after trimming)."""
    return F.regexp_replace(clean(c), r"\s+", " ")


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9; NULL when none remain."""
    return F.nullif(F.regexp_replace(_col(c), "[^0-9]", ""), F.lit(""))
