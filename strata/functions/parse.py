"""Strict parsers from delivered text to typed values.

A parser returns NULL when the text does not have the expected shape, so the
caller can tell a failed cast (non-blank text, NULL result) from a missing value
(blank text). Shapes are checked with a regular expression first, then the value
is converted by Spark's own strict parser, which rejects impossible calendar
days such as 2024-02-30. ANSI mode can stay on: nothing here throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import _col

# Text shapes accepted by the parsers.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?$"
PLAIN_INT = r"^[0-9]+$"
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"

DATE_FORMATS = {"yyyy-MM-dd": ISO_DATE, "dd/MM/yyyy": DMY_DATE}


def parse_date(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """Parse text to a DATE using the first matching format; NULL otherwise.

    Text of the right shape is cast in ISO order, which is many times faster than
    parsing by a pattern. A line end is not part of a date, hence the length.
    """
    c = _col(c)
    out = None
    for fmt in formats:
        iso = c if fmt == "yyyy-MM-dd" else F.concat_ws("-", c.substr(7, 4), c.substr(4, 2), c.substr(1, 2))
        fits = c.rlike(DATE_FORMATS[fmt]) & (F.length(c) == 10)
        candidate = F.when(fits, iso.try_cast("date"))
        out = candidate if out is None else F.coalesce(out, candidate)
    return out


def is_real_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """True when the text is a real calendar day in the given format."""
    return parse_date(c, (fmt,)).isNotNull()


def parse_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; NULL when invalid.

    The date part must be a real day and the clock part a real time, so the
    final conversion never fails.
    """
    c = _col(c)
    day = F.substring(c, 1, 10)
    clock = F.substring(c, 12, 8)
    ok = (
        (F.length(c) == 19)
        & (F.substring(c, 11, 1) == F.lit(" "))
        & parse_date(day).isNotNull()
        & clock.rlike(TIME_OF_DAY)
    )
    return F.when(ok, F.to_timestamp_ntz(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Optional minus, digits, optional point and one or two digits, as DECIMAL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def parse_int(c: Column | str) -> Column:
    """Digits only, as INT; NULL when the text is not all digits or too large."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INT), c.try_cast("int"))


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, independent of the
    session time zone (a plain ``lit(datetime)`` is a TIMESTAMP in the
    session zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
