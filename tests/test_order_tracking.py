"""Following orders through a stream that arrives in parts. The events are made up."""

import datetime as dt

from tillpoint.jobs.stream import StreamTables, run_order_tracking
from tillpoint.streaming.events import EVENT_SCHEMA
from tillpoint.streaming.tracking import tracked_orders

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def event(name, kind, hours, order=1, amount=None, city="Pune"):
    ts = None if hours is None else START + dt.timedelta(hours=hours)
    return (name, kind, ts, order, 7, city, 3, 1, amount, None)


def arrive(spark, tables, events):
    """Append events to silver and follow the orders; returns the hours of each order."""
    spark.createDataFrame(events, EVENT_SCHEMA).write.mode("append").parquet(tables.silver)
    run_order_tracking(spark, tables)
    hours = lambda ts: None if ts is None else (ts.astimezone(dt.timezone.utc) - START).total_seconds() / 3600
    rows = tracked_orders(spark, tables.order_tracking).collect()
    return sorted((r.order_id, *map(hours, (r.placed_at, r.paid_at, r.shipped_at, r.cancelled_at)), r.refund_due) for r in rows)


def test_orders_are_followed_across_arrivals(spark, tmp_path):
    tables = StreamTables(str(tmp_path))
    first = [
        event("a", "order_placed", 0),
        event("b", "payment_received", 1, amount=10.0),
        event("c", "payment_received", 2, order=2, amount=5.0),
        event("d", "order_shipped", 25),
        event("e", "order_placed", 0, order=3, city=None),
        event(None, "order_cancelled", 1),
        event("f", "order_cancelled", None),
    ]
    assert arrive(spark, tables, first) == [(1, 0, 1, None, None, 0)]
    # The cancelled order is paid back; order 2 turns out to have been placed before its payment.
    second = [event("g", "order_cancelled", 3), event("h", "payment_received", 4, amount=2.5), event("i", "order_placed", 2, order=2)]
    assert arrive(spark, tables, second) == [(1, 0, 1, None, 3, 12.5), (2, 2, 2, None, None, 0)]
    # The producer has used the id again in between: later events move to the new order.
    third = [event("j", "order_placed", 3)]
    expected = [(1, 0, 1, None, None, 0), (1, 3, 4, 25, 3, 2.5), (2, 2, 2, None, None, 0)]
    assert arrive(spark, tables, third) == expected


def test_a_restart_repeats_no_order(spark, tmp_path):
    tables = StreamTables(str(tmp_path))
    arrive(spark, tables, [event("a", "order_placed", 0), event("b", "order_shipped", 24)])
    run_order_tracking(spark, tables)
    assert spark.read.parquet(tables.order_tracking).count() == 1
