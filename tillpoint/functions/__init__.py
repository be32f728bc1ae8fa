"""Column expressions shared by the operators: all built-in Spark functions."""

from tillpoint.functions.json import recovered_id, with_rescued_fields
from tillpoint.functions.text import title_case, trimmed
from tillpoint.functions.typed import (
    date_from_text,
    decimal_from_text,
    integer_from_text,
    iso_instant,
    to_utc_datetime,
    utc_date,
)

__all__ = [
    "date_from_text",
    "decimal_from_text",
    "integer_from_text",
    "iso_instant",
    "recovered_id",
    "title_case",
    "to_utc_datetime",
    "trimmed",
    "utc_date",
    "with_rescued_fields",
]
