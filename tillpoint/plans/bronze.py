"""The five keyed source tables as landed (bronze), and what each needs.

Bronze rows carry their ids mostly as text inside the JSON side column
``_rescued_data``; ``recover`` parses it once per row and prefers an integer
found there over the typed column."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import integer_from_text, recovered_id, with_rescued_fields
from tillpoint.operators import Rule

RESCUED = "_rescued_data"


@dataclass(frozen=True)
class KeyedSource:
    """How one bronze table becomes its silver table."""

    bronze: str
    silver: str
    key: str
    version: str
    id_fields: tuple[str, ...]
    columns: Callable[[bool], list[Column]]
    rules: Callable[[], list[Rule]]


def parse_rescued(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Add ``_json_<field>``: the side column's fields as text, parsed once."""
    return with_rescued_fields(df, RESCUED, fields)


def recovered(field: str, fallback: bool = True) -> Column:
    """A recovered id column; needs ``parse_rescued`` first. Without
    ``fallback`` only the JSON side column counts."""
    return recovered_id(F.col(f"_json_{field}"), field, fallback).alias(field)


def rescued_id_report(df: DataFrame, table_name: str, fields: tuple[str, ...]) -> DataFrame:
    """Per id field: rows, how many ids come from the JSON side column, how
    many only from the typed column, how many stay missing, and how many rows
    carry two different values. One aggregate per table."""
    parsed = parse_rescued(df, fields)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        from_json = integer_from_text(F.col(f"_json_{f}"))
        typed = F.col(f).cast("bigint")
        aggs += [
            F.count_if(from_json.isNotNull()).alias(f"j{i}"),
            F.count_if(from_json.isNull() & typed.isNotNull()).alias(f"t{i}"),
            F.count_if(from_json.isNotNull() & typed.isNotNull() & (from_json != typed)).alias(f"c{i}"),
        ]
    wide = parsed.agg(*aggs)
    triples = ", ".join(f"'{f}', j{i}, t{i}, c{i}" for i, f in enumerate(fields))
    return wide.select(
        F.lit(table_name).alias("table_name"),
        F.expr(f"stack({len(fields)}, {triples}) as (field, via_json, via_typed, conflicting)"),
        "rows",
    ).select(
        "table_name",
        "field",
        F.col("rows").cast("bigint"),
        F.col("via_json").cast("bigint"),
        F.col("via_typed").cast("bigint"),
        (F.col("rows") - F.col("via_json") - F.col("via_typed")).cast("bigint").alias("missing"),
        F.col("conflicting").cast("bigint"),
    )


def landing_latency(df: DataFrame, table_name: str, version: str, day: str = "ingest_date") -> DataFrame:
    """(table_name, lag_days, rows): how many days after its change stamp (UTC
    date) each bronze row landed; NULL stamps form a NULL lag. Sizes the
    look-back margin an incremental extract needs."""
    stamp_day = F.date_from_unix_date(F.floor(F.unix_micros(F.col(version)) / F.lit(86_400_000_000)).cast("int"))
    return (
        df.groupBy(F.datediff(F.col(day), stamp_day).alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table_name).alias("table_name"), "lag_days", "rows")
    )
