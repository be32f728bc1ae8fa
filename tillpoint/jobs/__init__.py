"""Runnable jobs: each takes a Spark session and the folder holding the
source tables (``<folder>/<table>.parquet``) plus keyword parameters, and
returns the job's result as a DataFrame. Jobs that write tables put them
under a fresh folder of the session's shared scratch root and return what
they wrote, read back."""

from __future__ import annotations

def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what jobs return, over the source
    tables registered as views under their own names."""
    from tillpoint.jobs.reference import statements

    return statements()
