"""Comparing two large tables by digests, and by rows only where those differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col
BUCKETS = 4096


def _row_hash(columns: list[str], seed: int) -> Column:
    """A hash of a whole row. Hashing skips NULLs, so which columns are NULL counts too."""
    return F.xxhash64(F.lit(seed), *[c(x) for x in columns], *[c(x).isNull() for x in columns])


def table_digest(df: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, rows, digest): equal for tables with the same rows in any order, repeats
    counted. Rows fall into buckets by their hash; each task sums its own rows first, so
    only digests are shuffled. Keep it with a table to compare later versions with."""
    first, second = _row_hash(df.columns, 1), _row_hash(df.columns, 2)
    total = lambda x: F.sum(x.cast("decimal(20,0)"))
    return df.groupBy(F.pmod(first, F.lit(buckets)).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.struct(total(first), total(second)).alias("digest")
    )


def rows_differing(first: DataFrame, second: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """The rows that one table holds more often than the other, with ``only_first`` and
    ``only_second``: how many more times. Both tables have the same columns.

    Rows are compared only in buckets whose digests differ, so equal tables are read and
    summed but never shuffled."""
    second = second.select(first.columns)
    a, b = (table_digest(t, buckets).select("bucket", c("digest").alias(name)) for t, name in ((first, "_a"), (second, "_b")))
    # At most one row for each bucket, so small enough to broadcast.
    suspect = F.broadcast(a.join(b, "bucket", "full").where(~c("_a").eqNullSafe(c("_b"))).select("bucket"))
    bucket = F.pmod(_row_hash(first.columns, 1), F.lit(buckets))
    sides = [t.withColumn("bucket", bucket).join(suspect, "bucket", "left_semi").withColumn("_side", F.lit(n)) for t, n in ((first, 1), (second, -1))]
    counted = sides[0].unionByName(sides[1]).groupBy(*first.columns).agg(F.sum("_side").alias("_more")).where("_more <> 0")
    more = lambda x: F.greatest(x, F.lit(0)).cast("bigint")
    return counted.select(*first.columns, more(c("_more")).alias("only_first"), more(-c("_more")).alias("only_second"))
