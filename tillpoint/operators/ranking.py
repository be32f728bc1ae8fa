"""Top-n reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, ordering: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``ordering`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps its
    own best n and only those reach the final merge, so at most n rows per task
    move. Ranks are numbered over the n survivors only."""
    best = df.orderBy(*ordering).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*ordering)).cast("int"))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[Column | str] | None = None, label: str | None = None) -> DataFrame:
    """A few rows to look at: the first ``n`` by ``order_by`` (deterministic),
    or any ``n`` rows without it; ``label`` adds a ``table_name`` column."""
    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    return rows.select(F.lit(label).alias("table_name"), *df.columns) if label is not None else rows
