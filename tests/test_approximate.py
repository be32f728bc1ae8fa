"""Approximate reports against exact brute-force answers."""

import math

from tests.compare import duck
from tillpoint.jobs import batch
from tillpoint.jobs.reference import CLEAN_ORDERS_SQL, FACT_SALES_SQL


def test_distinct_buyers_are_exact(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.year, r.month): r.buyers for r in batch.approx_distinct_buyers_by_month(spark, folder).collect()}
    con = duck(folder)
    exact = {
        (y, m): n
        for y, m, n in con.sql(
            f"SELECT year(order_date), month(order_date), count(DISTINCT customer_id) FROM ({FACT_SALES_SQL}) "
            "WHERE (status IS NULL OR status <> 'Cancelled') AND order_date IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    assert got == exact


def test_order_value_quantile_ranks_within_one_percent(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.year, r.month): r for r in batch.approx_order_value_quantiles(spark, folder).collect()}
    con = duck(folder)
    amounts = {}
    for y, m, a in con.sql(
        f"SELECT year(order_date), month(order_date), order_amount FROM ({CLEAN_ORDERS_SQL}) "
        "WHERE order_date IS NOT NULL AND order_amount IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')"
    ).fetchall():
        amounts.setdefault((y, m), []).append(a)
    assert set(got) == set(amounts)
    for month, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.orders == n
        for q, v in ((0.5, row.p50_amount), (0.9, row.p90_amount)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
