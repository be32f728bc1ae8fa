"""The ingest control table: one row per source table with its load mark."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime


def next_control(control: DataFrame, run_start_at: str | dt.datetime, failed_tables: Iterable[str] = ()) -> DataFrame:
    """The control table after a load: incremental tables that loaded move
    their mark to the run start (not the largest stamp seen); full tables
    and failed tables keep theirs."""
    failed = list(failed_tables)
    moved = F.col("load_type") == F.lit("incremental")
    if failed:
        moved = moved & ~F.col("table_name").isin(failed)
    return control.select(
        "table_name",
        "source_schema",
        "load_type",
        "watermark_column",
        F.when(moved, F.lit(to_utc_datetime(run_start_at))).otherwise(F.col("last_loaded_at")).alias("last_loaded_at"),
    )
