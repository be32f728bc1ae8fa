"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{folder}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(v):
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6)) if v.is_finite() else ("n", str(v))
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (int, float)):
        return ("n", round(float(v), 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v))
    return v


def rows(records) -> Counter:
    return Counter(tuple(normal(x) for x in r) for r in records)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple) and a[:1] == b[:1] == ("n",):
        x, y = a[1], b[1]
        if isinstance(x, float) and isinstance(y, float):
            return abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y)) + 1e-6
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that agree up to float rounding."""
    missing, extra = Counter(missing), Counter(extra)
    for m in list(missing.elements()):
        for e in extra:
            if extra[e] and len(e) == len(m) and all(_close(a, b) for a, b in zip(m, e)):
                missing[m] -= 1
                extra[e] -= 1
                break
    return +missing, +extra


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, columns: list[str] | None = None) -> None:
    cols = columns or spark_df.columns
    got = rows(spark_df.select(*cols).collect())
    rel = con.sql(sql)
    names = rel.columns
    expected = rows([tuple(r[names.index(c)] for c in cols) for r in rel.fetchall()])
    missing, extra = expected - got, got - expected
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}"
    )
