"""Validity rules: a row is kept only when no rule fails."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named condition a valid row satisfies. A NULL outcome counts as failed."""

    name: str
    condition: Column

    def fails(self) -> Column:
        return ~F.coalesce(self.condition, F.lit(False))


def first_failing_rule(rules: Sequence[Rule]) -> Column:
    """Name of the first rule the row fails, in list order; NULL when all pass."""
    if not rules:
        return F.lit(None).cast("string")
    expr = F.when(rules[0].fails(), F.lit(rules[0].name))
    for r in rules[1:]:
        expr = expr.when(r.fails(), F.lit(r.name))
    return expr


def filter_valid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule."""
    if not rules:
        return df
    keep = F.lit(True)
    for r in rules:
        keep = keep & F.coalesce(r.condition, F.lit(False))
    return df.where(keep)
