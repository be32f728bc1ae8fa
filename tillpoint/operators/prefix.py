"""Running maximum over a global order without a single-task sort.

A plain ``max().over(Window.orderBy(...))`` would pull every row into one
task. Instead rows are grouped into fixed time buckets of the ordering column:
each row takes the running maximum inside its fine bucket (one small sort per
bucket), each fine bucket takes the maximum of the fine buckets before it
inside its coarse bucket, and only the per-coarse-bucket maxima (one row per
coarse bucket, bounded by the time span rather than the row count) are
ordered globally. Group sizes are bounded by arrival rate times bucket width,
never by table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame,
    value: str,
    order_time: str,
    tie_break: Sequence[str] = (),
    out: str = "max_before",
    fine_seconds: int = 1,
    coarse_seconds: int = 3600,
) -> DataFrame:
    """Add ``out``: the greatest non-NULL ``value`` over rows strictly before
    each row in (``order_time``, *``tie_break``) order; NULL if there is none.

    ``order_time`` must be a non-NULL timestamp; ``coarse_seconds`` must be a
    multiple of ``fine_seconds``."""
    if coarse_seconds % fine_seconds:
        raise ValueError("coarse_seconds must be a multiple of fine_seconds")
    per_coarse = coarse_seconds // fine_seconds
    fine_us = fine_seconds * 1_000_000
    rows = df.withColumn("_fine", F.floor(F.unix_micros(F.col(order_time)) / F.lit(fine_us))).withColumn(
        "_coarse", F.floor(F.col("_fine") / F.lit(per_coarse))
    )

    ordering = [F.col(order_time), *[F.col(c) for c in tie_break]]
    within_fine = Window.partitionBy("_fine").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_within", F.max(value).over(within_fine))

    fine = rows.groupBy("_coarse", "_fine").agg(F.max(value).alias("_fine_max"))
    before_fine = Window.partitionBy("_coarse").orderBy("_fine").rowsBetween(Window.unboundedPreceding, -1)
    fine = fine.withColumn("_before_in_coarse", F.max("_fine_max").over(before_fine))

    coarse = fine.groupBy("_coarse").agg(F.max("_fine_max").alias("_coarse_max"))
    before_coarse = Window.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, -1)
    coarse = coarse.select("_coarse", F.max("_coarse_max").over(before_coarse).alias("_before_coarse"))

    fine = fine.join(coarse, "_coarse").select(
        "_fine", F.greatest("_before_in_coarse", "_before_coarse").alias("_before_fine")
    )
    return (
        rows.join(fine, "_fine")
        .withColumn(out, F.greatest("_within", "_before_fine"))
        .drop("_fine", "_coarse", "_within", "_before_fine")
    )
