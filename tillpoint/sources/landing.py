"""Landing extracts, replacing tables and compacting small files."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime


def landing_path(root: str, table: str, ingest_date: str | dt.date, run_time: dt.datetime | str | None = None) -> str:
    """``root/table/ingest_date=yyyy-MM-dd[/run=HHmmss]``."""
    day = ingest_date if isinstance(ingest_date, str) else ingest_date.isoformat()
    path = f"{root.rstrip('/')}/{table}/ingest_date={day}"
    if run_time is not None:
        path += f"/run={to_utc_datetime(run_time):%H%M%S}"
    return path


def land_partition(
    df: DataFrame,
    root: str,
    table: str,
    ingest_date: str | dt.date,
    run_time: dt.datetime | str | None = None,
) -> DataFrame:
    """Write an extract to its own day (and run) folder and read it back.

    The folder is overwritten explicitly, so a retry replaces only its own
    output, also when the new extract is empty; other days and runs are left
    alone. Read back with the extract's schema so an empty landing still reads."""
    path = landing_path(root, table, ingest_date, run_time)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _normal_path(p: str) -> str:
    """A path without the local-file scheme, so 'file:///a' and '/a' compare equal."""
    p = p.rstrip("/")
    if p.startswith("file:"):
        p = "/" + p[len("file:"):].lstrip("/")
    return p


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written table.
    Refuses to overwrite a table the frame itself reads."""
    folder = _normal_path(path) + "/"
    if any(_normal_path(f).startswith(folder) for f in df.inputFiles()):
        raise ValueError(f"refusing to overwrite {path}: the frame reads from it")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """(bytes, files) of the Parquet files under ``path``, from the file
    listing only (the binary-file source reads no content when only the
    length is selected)."""
    row = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"))
        .first()
    )
    return int(row["bytes"] or 0), int(row["files"] or 0)


def new_file_count(spark: SparkSession, source_path: str, copy_path: str, target_file_bytes: int = 256 * 1024 * 1024) -> int:
    """How many files of about ``target_file_bytes`` hold what a table has and its
    compacted copy has not yet, going by the size of both."""
    try:
        copied, _ = folder_size(spark, copy_path)
    except AnalysisException:  # no copy yet
        copied = 0
    return max(1, math.ceil((folder_size(spark, source_path)[0] - copied) / target_file_bytes))


def compact_table(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    target_file_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Rewrite a table's small files into files of about ``target_file_bytes``,
    rows unchanged, to a separate folder.

    The source is read as a table (a streaming sink through its own log, so
    uncommitted files are ignored) and is never modified, which keeps a
    streaming sink valid for the stream that writes it."""
    size, _ = folder_size(spark, source_path)
    files = max(1, math.ceil(size / target_file_bytes))
    df = spark.read.parquet(source_path)
    df.repartition(files).write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)
