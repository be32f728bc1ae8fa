"""Keyed tables stored in fixed key blocks, merged by rewriting only the
blocks a batch touches.

A block is ``floor(key / block_size)``, so it never changes for a key. When
keys grow over time (order, item and payment ids), a night's changes land in
the newest blocks, and the merge reads and rewrites only those; the rest of
the table is never scanned. The merged blocks are first written to a staging
folder, and only then swapped into the table with a dynamic partition
overwrite, so no write reads the files it replaces. A rerun after a failure
is safe because both merges are idempotent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import insert_if_absent, upsert_if_newer
from tillpoint.sources.tables import read_or_empty

BLOCK = "key_block"


def key_block(key: str, block_size: int) -> Column:
    return F.floor(F.col(key) / F.lit(block_size)).cast("bigint")


def merge_touched_blocks(
    spark: SparkSession,
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    version: str | None,
    block_size: int,
    staging_path: str,
) -> DataFrame:
    """Merge ``batch`` into the block-stored table at ``table_path``: the
    newer-version upsert when ``version`` is given, else insert-if-absent.
    Returns the table without its block column."""
    key = keys[0]
    blocked = batch.withColumn(BLOCK, key_block(key, block_size))
    touched = [r[0] for r in blocked.select(BLOCK).distinct().collect()]
    if not touched:
        return read_or_empty(spark, table_path, blocked.schema).drop(BLOCK)
    target = read_or_empty(spark, table_path, blocked.schema).where(F.col(BLOCK).isin(touched))
    if version is None:
        merged = insert_if_absent(target, blocked, keys)
    else:
        merged = upsert_if_newer(target, blocked, keys, version)
    merged.write.mode("overwrite").partitionBy(BLOCK).parquet(staging_path)
    (
        spark.read.schema(blocked.schema)
        .parquet(staging_path)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BLOCK)
        .parquet(table_path)
    )
    return spark.read.schema(blocked.schema).parquet(table_path).drop(BLOCK)
