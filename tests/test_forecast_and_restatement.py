"""Demand forecasts and restated revenue, on a few handmade rows."""

import datetime as dt
from decimal import Decimal

from tillpoint.plans.forecast import demand_forecast
from tillpoint.plans.restatement import revenue_restatement

NEWEST = dt.date(2025, 12, 31)


def forecast(spark, sales):
    """Forecasts from (product, periods before the newest, units)."""
    rows = [(p, NEWEST - dt.timedelta(days=28 * k), n) for p, k, n in sales]
    daily = spark.createDataFrame(rows, "product_id bigint, order_date date, units bigint")
    return {r.product_id: tuple(r)[1:] for r in demand_forecast(daily).collect()}


def test_forecast_is_the_median_since_the_first_sale(spark):
    earlier = [(1, 1, 4), (1, 2, 900), (1, 4, 2), (2, 30, 8)]
    found = forecast(spark, [*earlier, (1, 0, 6), (3, 0, 5)])
    assert found == {1: (4.0, 3.0, 6, 4), 2: (0.0, 0.0, 0, 0), 3: (5.0, 0.0, 5, 0)}
    changed = forecast(spark, [*earlier, (1, 0, 70), (4, 0, 1000)])
    assert [changed[p][1] for p in (1, 2, 4)] == [3.0, 0.0, 0.0]


def test_revenue_is_restated_by_later_reports(spark):
    day = lambda month: dt.date(2025, month, 15)
    stamp = lambda month: dt.datetime(2025, month, 15, tzinfo=dt.timezone.utc)
    order = lambda key, status, landed: (key, 1, "2025-01-10", status, "0", stamp(1), stamp(landed), None, day(landed))
    item = lambda key, of, price, landed: (key, of, 1, 2, price, stamp(landed), None, day(landed))
    orders = [order(1, "placed", 1), order(1, "placed", 1), order(2, "placed", 2), order(2, "cancelled", 5), order(3, None, 6)]
    items = [item(10, 1, "5.00", 1), item(11, 1, "1.50", 2), item(12, 2, "20.00", 1), item(10, 1, "4.00", 6)]
    raw_orders = spark.createDataFrame(
        orders,
        "order_id bigint, customer_id bigint, order_date string, status string, order_amount string, "
        "created_at timestamp, updated_at timestamp, _rescued_data string, ingest_date date",
    )
    raw_items = spark.createDataFrame(
        items,
        "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, item_price string, "
        "created_at timestamp, _rescued_data string, ingest_date date",
    )
    found = [tuple(r) for r in revenue_restatement(raw_orders, raw_items).orderBy("report_month").collect()]
    january = dt.date(2025, 1, 1)
    reports = [(1, "10.00", None), (2, "53.00", "43.00"), (5, "13.00", "-40.00"), (6, "11.00", "-2.00")]
    assert found == [(january, dt.date(2025, m, 1), Decimal(g), r and Decimal(r)) for m, g, r in reports]
