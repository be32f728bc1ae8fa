"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the greatest ``order_by`` values, NULL lowest.

    Ties go to the row greatest in ``tie_break`` (default: every other column
    in frame order), compared left to right with NULL lowest, so the choice is
    deterministic; exact repeats collapse into one row.

    Planned as a window ``row_number() = 1``, which Spark turns into a
    WindowGroupLimit that also trims each key to one row before the shuffle.
    """
    keys, order_by = list(keys), list(order_by)
    if tie_break is None:
        tie_break = [c for c in df.columns if c not in keys and c not in order_by]
    ordering = [F.col(c).desc_nulls_last() for c in [*order_by, *tie_break]]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def first_per_key(df: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``arrival`` order (ascending, NULL first).
    NULL keys form one group, as in ``dropDuplicates``. Same plan shape as
    ``latest_per_key``: each task keeps one row per key before the shuffle."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in arrival])
    return df.withColumn("_arrival_rank", F.row_number().over(w)).where("_arrival_rank = 1").drop("_arrival_rank")
