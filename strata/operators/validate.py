"""Named quality rules: every row learns which rules it breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAILED = "failed_rules"
PASSED = "passed"


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of broken rules, in rule order. NULL counts as broken."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(rule, F.lit(False)), F.lit(name)) for name, rule in rules])
    )


def apply_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Add ``failed_rules`` and ``passed`` columns; rows are neither dropped nor added."""
    return df.withColumn(FAILED, failed_rules(rules)).withColumn(
        PASSED, F.size(F.col(FAILED)) == 0
    )


def validate(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split into (passed rows with the input columns, rejects with ``failed_rules``)."""
    checked = apply_rules(df, rules)
    passed = checked.filter(F.col(PASSED)).drop(FAILED, PASSED)
    rejects = checked.filter(~F.col(PASSED)).drop(PASSED)
    return passed, rejects
