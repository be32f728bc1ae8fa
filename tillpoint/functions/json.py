"""JSON side columns: single-pass field extraction and id recovery."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.typed import integer_from_text


def with_rescued_fields(df: DataFrame, column: str, fields: Iterable[str], prefix: str = "_json_") -> DataFrame:
    """Add ``<prefix><field>`` text columns holding each named field of a JSON
    side column, parsed in a single pass per row.

    ``json_tuple`` is a generator, so filters on the extracted fields stay
    above it and the JSON is never re-parsed per field or per predicate. A
    JSON number arrives as its digits and a JSON string as its content, so
    both spellings of an id ('42' and 42) give the same text."""
    fields = list(fields)
    return df.select("*", F.json_tuple(F.col(column), *fields).alias(*[f"{prefix}{f}" for f in fields]))


def recovered_id(json_text: Column, typed: Column | str, fallback: bool = True) -> Column:
    """The integer in a rescued JSON field, else the typed column.

    Only integer text counts ('42x' does not). With ``fallback=False`` only the
    JSON value is used."""
    from_json_value = integer_from_text(json_text)
    if not fallback:
        return from_json_value
    t = F.col(typed) if isinstance(typed, str) else typed
    return F.coalesce(from_json_value, t.cast("bigint"))
