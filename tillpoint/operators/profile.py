"""Table profiles: row counts, NULL counts and surplus keys in one scan each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, total_rows, null_count) for every column.

    One aggregate over the table computes all counts together; the wide row is
    then unpivoted, so the cost is one scan whatever the column count."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(df.columns))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, null_count)"),
        F.col("_total").alias("total_rows"),
    ).select(
        "table_name",
        "column_name",
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )


def duplicate_key_count(df: DataFrame, key: Column | str) -> DataFrame:
    """One row (total_rows, duplicate_keys): rows minus distinct non-NULL keys,
    so NULL keys count as duplicates (keys 1, 1, NULL give 2)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count(F.lit(1)) - F.count_distinct(k)).alias("duplicate_keys"),
    )
