"""Reading tables by name from a folder of Parquet tables or flat files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root`` (``root/name.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_flat_file(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """A flat file as all-text columns.

    CSV files are read with a header and every column as a string (empty fields
    are NULL; nothing is inferred). A quoted field may hold commas, line breaks and
    doubled quotes. ``columns`` picks columns by their header names, in that order.
    Any other path is read as a Parquet table of text columns, the form a flat file
    takes once landed."""
    if path.lower().endswith((".csv", ".csv.gz")):
        reader = spark.read.option("header", True).option("inferSchema", False)
        rows = reader.option("escape", '"').option("multiLine", True).csv(path)
        return rows.select(*(f"`{name}`" for name in columns)) if columns else rows
    return spark.read.parquet(path)


def read_or_empty(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when the
    path is None or does not exist yet (a merge target before its first run)."""
    if path is None:
        return spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err).lower():
            return spark.createDataFrame([], schema)
        raise
