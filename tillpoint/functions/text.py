"""Text tidying."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(c: Column | str) -> Column:
    """Leading and trailing spaces removed; NULL stays NULL."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def title_case(c: Column | str) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and
    lower-case the rest. Hyphens and apostrophes do not start a word, which is
    exactly how Spark's ``initcap`` splits."""
    return F.initcap(trimmed(c))
