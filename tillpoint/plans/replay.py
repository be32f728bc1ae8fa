"""Silver history replay and its equivalence with one full cleaning pass.

Applying each landing day's cleaned batch in ingest-date order with the
newer-version merge has a closed form, so the whole history replays in one
distributed pass instead of one job per day:

* a key whose first landed version has a NULL stamp never changes;
* otherwise the key ends on the version with the greatest non-NULL stamp,
  the earliest landed among versions tied on that stamp.

``apply_day`` is the nightly step itself (one day's batch merged into the
target); replaying it day by day gives exactly ``replay_by_ingest_date``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators import filter_valid, latest_per_key, upsert_if_newer
from tillpoint.plans.bronze import KeyedSource, parse_rescued

c = F.col


def _typed_with_day(bronze: DataFrame, source: KeyedSource, day: str) -> DataFrame:
    return parse_rescued(bronze, source.id_fields).select(*source.columns(), c(day).alias("_day"))


def daily_batches(bronze: DataFrame, source: KeyedSource, day: str = "ingest_date") -> DataFrame:
    """Each landing day's cleaned batch: valid rows, then the newest version
    per (key, day), with the day kept as ``_day``."""
    valid = filter_valid(_typed_with_day(bronze, source, day), source.rules())
    columns = [x for x in valid.columns if x != "_day"]
    tie_break = [x for x in columns if x not in (source.key, source.version)]
    return latest_per_key(valid, [source.key, "_day"], [source.version], tie_break=tie_break)


def replay_by_ingest_date(bronze: DataFrame, source: KeyedSource, day: str = "ingest_date") -> DataFrame:
    """Final silver table after merging every day's batch in day order."""
    per_day = daily_batches(bronze, source, day)
    columns = [x for x in per_day.columns if x != "_day"]

    by_key = Window.partitionBy(source.key)
    first_day = per_day.withColumn("_first_day", F.min("_day").over(by_key))
    flagged = first_day.withColumn(
        "_frozen",
        F.max(F.when((c("_day") == c("_first_day")) & c(source.version).isNull(), F.lit(1)).otherwise(F.lit(0))).over(by_key),
    )
    ranked = flagged.withColumn(
        "_pick",
        F.row_number().over(
            by_key.orderBy(
                F.when(c("_frozen") == 1, c("_day") == c("_first_day")).otherwise(F.lit(True)).desc(),
                c(source.version).desc_nulls_last(),
                c("_day").asc(),
            )
        ),
    )
    return ranked.where("_pick = 1").select(*columns)


def apply_day(target: DataFrame, day_batch: DataFrame, source: KeyedSource) -> DataFrame:
    """One nightly step: merge a day's cleaned batch into the target."""
    return upsert_if_newer(target, day_batch.select(*target.columns), [source.key], source.version)


def keys_differing(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """One row (keys, keys_differing): distinct keys on the right, and keys whose
    whole row differs between the two (NULLs equal NULLs, missing side differs)."""
    columns = [x for x in left.columns]
    l, r = left.alias("l"), right.alias("r")
    same = reduce(lambda a, b: a & b, [c(f"l.{x}").eqNullSafe(c(f"r.{x}")) for x in columns])
    joined = l.join(r, c(f"l.{key}") == c(f"r.{key}"), "full")
    return joined.agg(
        F.count_distinct(c(f"r.{key}")).cast("bigint").alias("keys"),
        F.count_if(~same).cast("bigint").alias("keys_differing"),
    )
