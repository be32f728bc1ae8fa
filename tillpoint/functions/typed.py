"""Typing text at the input boundary.

Every parser returns NULL for text that does not have the expected form, so
profiles and validity rules see a NULL rather than the job failing on one bad
value (Spark runs with ANSI casts by default)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO-8601 date-time with optional seconds and fraction, and a Z, +hh:mm or +hhmm offset.
ISO_INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_from_text(c: Column | str, type_name: str = "bigint") -> Column:
    """Integer from digit text with an optional sign; anything else, or an
    out-of-range value, is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(type_name))


def decimal_from_text(c: Column | str, precision: int, scale: int) -> Column:
    """Decimal from plain decimal text ('1234.50'); '1,234.50' or 'n/a' is NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(f"decimal({precision},{scale})"))


def date_from_text(c: Column | str) -> Column:
    """Date from 'yyyy-MM-dd' text; other layouts and impossible dates are NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def iso_instant(c: Column | str) -> Column:
    """Instant from ISO-8601 text that carries Z or an offset; local times
    without a zone and other layouts are NULL."""
    c = _col(c)
    with_seconds = F.when(F.substring(c, 17, 1) == ":", c).otherwise(F.concat(F.substring(c, 1, 16), F.lit(":00"), F.substring(c, 17, 6)))
    return F.when(c.rlike(ISO_INSTANT_TEXT), with_seconds.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def to_utc_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A parameter as an aware UTC datetime; naive values are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
