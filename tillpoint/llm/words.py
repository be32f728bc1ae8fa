"""Words of a text as Spark sees them: runs of anything but ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"


def split_words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def count_words(text: Column) -> Column:
    """The number of words of a text, as long; 0 for a null text."""
    return F.size(split_words(text)).cast("bigint")
