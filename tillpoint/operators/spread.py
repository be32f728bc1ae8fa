"""Joins to a lookup table that keep keys with very many rows out of a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col
ROWS_PER_TASK = 1_000_000


def hot_keys(rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keys with more than ``rows_per_task`` rows, each with the number of ``parts`` to
    split them into. There is at most one such key for every ``rows_per_task`` rows."""
    counted = rows.where(c(key).isNotNull()).groupBy(c(key).alias("hot_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return counted.where(c("_rows") > rows_per_task).select("hot_key", F.ceil(c("_rows") / rows_per_task).cast("int").alias("parts"))


def left_join_spread(rows: DataFrame, lookup: DataFrame, key: str, lookup_key: str, spread_by: str, hot: DataFrame) -> DataFrame:
    """``rows`` left-joined to ``lookup``, with the rows of each key in ``hot`` dealt to
    several tasks by a hash of ``spread_by``.

    The lookup rows of a hot key are copied once for each part, so the result is that of
    the plain join, also if ``hot`` was counted on slightly different rows. ``hot`` is
    broadcast; `hot_keys` bounds its size. Rows with a NULL key are spread like others."""
    parts = F.broadcast(hot)
    dealt = rows.join(parts, c(key) == c("hot_key"), "left")
    dealt = dealt.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.coalesce("parts", F.lit(1))).cast("int")).drop("hot_key", "parts")
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("_copy")
    copied = lookup.join(parts, c(lookup_key) == c("hot_key"), "left").select(*lookup.columns, copies)
    return dealt.join(copied, (c(key) == c(lookup_key)) & (c("_part") == c("_copy")), "left").drop("_part", "_copy")
