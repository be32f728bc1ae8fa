"""Extracts from a source table: full, incremental and column-mapped copies."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime

NEVER_LOADED = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A database table over JDBC. With a numeric ``partition_column`` and
    bounds the read is split into ``num_partitions`` parallel range queries;
    filters applied afterwards are pushed into the SQL the database runs."""
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})


def full_extract(source: DataFrame) -> DataFrame:
    """Every row and column of the source, unchanged."""
    return source.select(*source.columns)


def incremental_extract(
    source: DataFrame,
    column: str,
    since: str | dt.datetime = NEVER_LOADED,
    lookback: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Rows with ``column`` strictly greater than the mark, no upper bound.

    NULL stamps are never selected. ``lookback`` re-reads a margin before the
    mark for rows committed late with older stamps; the keyed merges make the
    re-read harmless. The comparison is pushed to the Parquet or JDBC scan."""
    mark = to_utc_datetime(since) - lookback
    return source.where(F.col(column) > F.lit(mark))


def map_columns(source: DataFrame, mapping: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Copy through an explicit (source column, sink column, sink type) mapping.
    Unmapped columns are dropped; a value that does not fit its type is NULL."""
    return source.select(*[F.col(src).try_cast(kind).alias(dst) for src, dst, kind in mapping])


# The optional mapped copy of products: each column keeps its name.
PRODUCT_MAPPING = (
    ("product_id", "product_id", "int"),
    ("product_name", "product_name", "string"),
    ("category", "category", "string"),
    ("unit_price", "unit_price", "decimal(10,2)"),
    ("updated_at", "updated_at", "timestamp"),
)
