"""Data tests that return the failing rows, plus a gate that raises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(RuntimeError):
    """A data check did not pass; the message names the check."""


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """(value, occurrences) for non-NULL values occurring more than once.
    Aggregates partially before the shuffle, so a hot value costs one row per task."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where("occurrences > 1")
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row with equal ``field``."""
    parents = parent.select(F.col(field).alias("_parent_key")).where("_parent_key IS NOT NULL").distinct()
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def raise_if_failed(passed: bool, check_name: str, detail: str = "") -> None:
    """Stop the run when a gate did not pass."""
    if not passed:
        raise CheckFailed(f"check {check_name} failed" + (f": {detail}" if detail else ""))


def count_unmatched(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """One row, ``failures``: how many child rows `check_relationship` returns. Rows are
    counted per value first, so a value in many rows is looked up once."""
    counted = child.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    unmatched = check_relationship(counted, column, parent, field)
    return unmatched.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failures"))
