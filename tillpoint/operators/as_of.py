"""As-of joins: for each row, the version of its key that was in force at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.latest import latest_per_key

c = F.col


def with_periods(versions: DataFrame, key: str, stamp: str) -> DataFrame:
    """One row per key and stamp with the period it was in force: from ``in_force_from``
    (included) until ``in_force_until`` (excluded).

    The oldest version of a key has no start, as it also answers for earlier times, and
    the newest has no end. A NULL stamp is older than any other. Of versions with equal
    stamps the one greatest in the remaining columns, left to right, counts."""
    single = latest_per_key(versions.where(c(key).isNotNull()), [key, stamp], [])
    in_order = Window.partitionBy(key).orderBy(c(stamp).asc_nulls_first())
    oldest = F.row_number().over(in_order) == 1
    return single.select(
        "*",
        F.when(~oldest, c(stamp)).alias("in_force_from"),
        F.lead(stamp).over(in_order).alias("in_force_until"),
    )


def _day(time: Column) -> Column:
    """The day of a timestamp or date, as a number; the same for a missing time."""
    days = F.floor(F.unix_micros(time.cast("timestamp")) / F.lit(86_400_000_000))
    return F.coalesce(days, F.lit(-(2**31)).cast("bigint"))


def as_of_join(rows: DataFrame, history: DataFrame, key: str, time: str, values: Sequence[str]) -> DataFrame:
    """``rows`` with ``values`` of the version in force at ``time``, from a history made
    by `with_periods`; NULL where the key has no version. ``time`` has the type of the
    history's stamps; a NULL time takes the oldest version. The number of rows stays.

    Rows and versions are merged in order of time within each key and day, so the work
    grows with their sum, not with their product, and a key with very many rows is
    spread over its days. The last version of earlier days is looked up by key and day;
    that table has one row for each key and day that occur at all."""
    found, columns = F.struct(*[c(v) for v in values]), rows.columns
    given = rows.select(
        c(key).alias("_key"),
        _day(c(time)).alias("_day"),
        c(time).alias("_time"),
        F.lit(1).alias("_is_row"),
        F.struct(*[c(x) for x in columns]).alias("_row"),
    )
    versions = history.select(
        c(key).cast(rows.schema[key].dataType).alias("_key"),
        _day(c("in_force_from")).alias("_day"),
        c("in_force_from").alias("_time"),
        F.lit(0).alias("_is_row"),
        found.alias("_version"),
    )
    merged = given.unionByName(versions, allowMissingColumns=True)
    in_day = Window.partitionBy("_key", "_day").orderBy(c("_time").asc_nulls_first(), "_is_row")
    upto_now = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = merged.withColumn("_same_day", F.last("_version", ignorenulls=True).over(upto_now)).where("_is_row = 1")

    last = F.max_by("_version", F.coalesce(F.unix_micros(c("_time").cast("timestamp")), F.lit(-(2**63)).cast("bigint")))
    days = versions.groupBy("_key", "_day").agg(last.alias("_last"))
    days = given.select("_key", "_day").distinct().join(days, ["_key", "_day"], "full")
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_key", "_day", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    version = F.coalesce("_same_day", "_earlier")
    return same_day.join(days, ["_key", "_day"], "left").select(
        *[c(f"_row.{x}").alias(x) for x in columns], *[version.getField(v).alias(v) for v in values]
    )
