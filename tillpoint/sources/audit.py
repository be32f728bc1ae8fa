"""An append-only audit log of table loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tillpoint.sources.tables import read_or_empty

AUDIT_SCHEMA = StructType(
    [
        StructField("audit_id", LongType()),
        StructField("run_id", StringType()),
        StructField("pipeline_name", StringType()),
        StructField("table_name", StringType()),
        StructField("run_start_at", TimestampType()),
        StructField("run_end_at", TimestampType()),
        StructField("row_count", LongType()),
        StructField("status", StringType()),
        StructField("error_message", StringType()),
    ]
)


class LoadFailed(RuntimeError):
    """A table load failed; its 'Failed' audit row is already written."""


def _append(spark: SparkSession, audit_path: str, row: tuple) -> None:
    spark.createDataFrame([row], AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(audit_path)


def _next_id(spark: SparkSession, audit_path: str) -> int:
    last = read_or_empty(spark, audit_path, AUDIT_SCHEMA).agg(F.max("audit_id")).first()[0]
    return (last or 0) + 1


def log_failed_load(
    spark: SparkSession, audit_path: str, run_id: str, pipeline_name: str, table_name: str, error: BaseException
) -> None:
    """Record a load that failed before its write began ('Started', then 'Failed')."""
    started = dt.datetime.now(dt.timezone.utc)
    first_id = _next_id(spark, audit_path)
    _append(spark, audit_path, (first_id, run_id, pipeline_name, table_name, started, None, None, "Started", None))
    ended = max(dt.datetime.now(dt.timezone.utc), started)
    _append(spark, audit_path, (first_id + 1, run_id, pipeline_name, table_name, started, ended, None, "Failed", str(error)))


def audit_rows(spark: SparkSession, audit_path: str, run_id: str, table_name: str) -> DataFrame:
    """What the audit table says about one table's load in one run."""
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
    return audit.where((F.col("run_id") == run_id) & (F.col("table_name") == table_name))


def audited_load(
    df: DataFrame,
    target_path: str,
    audit_path: str,
    run_id: str,
    pipeline_name: str,
    table_name: str,
    mode: str = "overwrite",
) -> DataFrame:
    """Write ``df`` to ``target_path`` and log it: a 'Started' row first, then
    'Succeeded' with the row count or 'Failed' with the error text.

    The count is observed while the write runs, not by a second scan. Audit
    rows are only ever appended. A failed write is logged and raised as
    ``LoadFailed``.
    Returns this run's audit rows for the table."""
    spark = df.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    first_id = _next_id(spark, audit_path)
    _append(spark, audit_path, (first_id, run_id, pipeline_name, table_name, started, None, None, "Started", None))
    observed = Observation(f"load_{table_name}_{first_id}")
    try:
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(target_path)
        rows = int(observed.get["rows"])
    except Exception as err:
        ended = dt.datetime.now(dt.timezone.utc)
        _append(spark, audit_path, (first_id + 1, run_id, pipeline_name, table_name, started, ended, None, "Failed", str(err)))
        raise LoadFailed(f"load of {table_name} failed: {err}") from err
    ended = max(dt.datetime.now(dt.timezone.utc), started)
    _append(spark, audit_path, (first_id + 1, run_id, pipeline_name, table_name, started, ended, rows, "Succeeded", None))
    return audit_rows(spark, audit_path, run_id, table_name)
