"""Hourly stream operations: freshness gate, compaction, daily summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime
from tillpoint.operators import raise_if_failed

c = F.col
FRESHNESS_CHECK = "freshness_gate"


def freshness(events: DataFrame, now: str | dt.datetime, max_age: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """One row: newest event time, the cutoff now − max_age, and whether the
    newest event is at or after the cutoff (future events pass; no events fail)."""
    cutoff = to_utc_datetime(now) - max_age
    return events.agg(F.max("event_ts").alias("newest_event_ts")).select(
        "newest_event_ts",
        F.lit(cutoff).alias("cutoff"),
        F.coalesce(c("newest_event_ts") >= F.lit(cutoff), F.lit(False)).alias("passed"),
    )


def freshness_gate(events: DataFrame, now: str | dt.datetime, max_age: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """``freshness`` that raises ``CheckFailed`` naming the check when stale.
    Only the one result row reaches the driver."""
    result = freshness(events, now, max_age)
    row = result.first()
    raise_if_failed(bool(row["passed"]), FRESHNESS_CHECK, f"newest event {row['newest_event_ts']} is before {row['cutoff']}")
    return result
