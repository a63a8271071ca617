"""Raw to bronze: rename, trim, cast, and reject rows whose casts fail."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import clean

ERRORS = "_errors"


@dataclass(frozen=True)
class Field:
    """One output column of a conform step.

    ``source`` names the raw column; ``convert`` maps the cleaned text (trimmed,
    blank as NULL) to the typed value. When ``checked`` is true, a non-blank
    value whose conversion gives NULL is a cast failure and rejects the row.
    ``clean_text`` is false for columns that are not text (kept as they are).
    """

    name: str
    source: str
    convert: Callable[[Column], Column] | None = None
    checked: bool = False
    clean_text: bool = True

    def cleaned(self) -> Column:
        c = F.col(self.source)
        return clean(c) if self.clean_text else c

    def value(self) -> Column:
        c = self.cleaned()
        return self.convert(c) if self.convert is not None else c


def with_cast_errors(df: DataFrame, fields: list[Field], keep: list[str] | None = None) -> DataFrame:
    """Typed columns plus ``_errors`` (names of failed columns, in field order).

    ``keep`` lists raw columns carried alongside (as ``_raw_<col>``), e.g. to
    write rejects with their original text. The work is staged in three
    projections - clean, convert, check - so each cleaned and converted value
    is computed once and referenced by name afterwards; no shuffle.
    """
    carried = [F.col(f"`{c}`").alias(f"_raw_{c}") for c in (keep or [])]
    carried_names = [f"_raw_{c}" for c in (keep or [])]
    cleaned = df.select(
        *[f.cleaned().alias(f"_c{i}") for i, f in enumerate(fields)], *carried
    )
    typed = cleaned.select(
        *[
            (f.convert(F.col(f"_c{i}")) if f.convert is not None else F.col(f"_c{i}")).alias(f.name)
            for i, f in enumerate(fields)
        ],
        *[F.col(f"_c{i}") for i, f in enumerate(fields) if f.checked],
        *carried_names,
    )
    checks = [
        F.when(F.col(f"_c{i}").isNotNull() & F.col(f.name).isNull(), F.lit(f.name))
        for i, f in enumerate(fields)
        if f.checked
    ]
    errors = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return typed.select(*[f.name for f in fields], *carried_names, errors.alias(ERRORS))


def conform(df: DataFrame, fields: list[Field]) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (typed, rejects).

    ``typed`` has exactly the fields' columns. ``rejects`` keeps every original
    column with its original text plus ``_errors``, the failed column names.
    Both come from one scan; save the input first when both are consumed.
    """
    raw_cols = df.columns
    staged = with_cast_errors(df, fields, keep=raw_cols)
    ok = F.size(F.col(ERRORS)) == 0
    typed = staged.filter(ok).select(*[f.name for f in fields])
    rejects = staged.filter(~ok).select(
        *[F.col(f"_raw_{c}").alias(c) for c in raw_cols], F.col(ERRORS)
    )
    return typed, rejects
