"""Keyed merges that make reloading the same data harmless."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_if_newer(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Merge ``source`` into ``target`` by key, never deleting.

    New keys are inserted. An existing key takes the whole source row only when
    both versions are non-NULL and the source's is strictly greater; equal,
    older or NULL versions keep the whole target row. Whole rows are chosen, so
    a newer row with a NULL column really sets that column to NULL.

    Both inputs must hold one row per key (apply ``latest_per_key`` first).
    Planned as one full outer equi-join: both sides shuffle on the key once.
    """
    keys = list(keys)
    columns = target.columns
    missing = set(columns) ^ set(source.columns)
    if missing:
        raise ValueError(f"target and source columns differ: {sorted(missing)}")
    t, s = target.alias("t"), source.alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    joined = t.join(s, cond, "full")
    k0 = keys[0]
    source_newer = (
        F.col(f"t.{version}").isNotNull()
        & F.col(f"s.{version}").isNotNull()
        & (F.col(f"s.{version}") > F.col(f"t.{version}"))
    )
    take_source = F.col(f"s.{k0}").isNotNull() & (F.col(f"t.{k0}").isNull() | source_newer)
    return joined.select(
        [F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in columns]
    )


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every target row unchanged, plus source rows whose key the target lacks."""
    keys = list(keys)
    new_rows = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new_rows.select(*target.columns))


def _whole(alias: str, columns: Sequence[str]):
    return F.struct(*[F.col(f"{alias}.{c}").alias(c) for c in columns])


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What changed between two snapshots of a table with one row per key: the keys, and
    the whole row ``before`` and ``after``. ``before`` is NULL for a new key, ``after``
    for one that is gone. Rows are equal if all columns are, NULL equal to NULL."""
    keys, columns = list(keys), after.columns
    b, a = before.select(*columns).alias("b"), after.alias("a")
    joined = b.join(a, [F.col(f"b.{k}") == F.col(f"a.{k}") for k in keys], "full")
    return joined.select(
        *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys],
        F.when(F.col(f"b.{keys[0]}").isNotNull(), _whole("b", columns)).alias("before"),
        F.when(F.col(f"a.{keys[0]}").isNotNull(), _whole("a", columns)).alias("after"),
    ).where(~F.col("before").eqNullSafe(F.col("after")))


def merge_changes(target: DataFrame, source: DataFrame, keys: Sequence[str], version: str | None) -> DataFrame:
    """What merging ``source`` into ``target`` changes, in the form of `row_changes`:
    the rows that `upsert_if_newer` (or, without ``version``, `insert_if_absent`)
    inserts or overwrites. Only keys of ``source`` are looked up, so a small batch
    gives a small result whatever the size of the table."""
    keys, columns = list(keys), target.columns
    s, t = source.select(*columns).alias("s"), target.alias("t")
    joined = s.join(t, [F.col(f"s.{k}") == F.col(f"t.{k}") for k in keys], "left")
    new = F.col(f"t.{keys[0]}").isNull()
    taken = new if version is None else new | F.coalesce(F.col(f"s.{version}") > F.col(f"t.{version}"), F.lit(False))
    return joined.where(taken).select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        F.when(~new, _whole("t", columns)).alias("before"),
        _whole("s", columns).alias("after"),
    )
