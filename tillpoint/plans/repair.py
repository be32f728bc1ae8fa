"""Silver rows that incremental loads missed, because a change landed late with a stamp
at or before the stored mark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col


def missed_rows(kept: DataFrame, truth: DataFrame, key: str, version: str, replaced_if_newer: bool = True) -> DataFrame:
    """The rows of ``truth`` whose key ``kept`` lacks ('missing') or, unless rows of the
    table never change, holds with an earlier stamp ('outdated'; NULL is the earliest),
    with that ``problem``."""
    known = kept.select(c(key).alias("_key"), c(version).alias("_stamp"))
    missing = c("_key").isNull()
    later = c(version).isNotNull() & F.coalesce(c(version) > c("_stamp"), F.lit(True))
    problem = F.when(missing, F.lit("missing"))
    if replaced_if_newer:
        problem = problem.when(later, F.lit("outdated"))
    joined = truth.join(known, c(key) == c("_key"), "left").withColumn("problem", problem)
    return joined.where("problem IS NOT NULL").select(*truth.columns, "problem")


def mended(kept: DataFrame, missed: DataFrame, key: str) -> DataFrame:
    """``kept`` with the ``missed`` rows inserted or put in place of outdated ones."""
    untouched = kept.join(missed.select(key), key, "left_anti").select(kept.columns)
    return untouched.unionByName(missed.select(kept.columns))
