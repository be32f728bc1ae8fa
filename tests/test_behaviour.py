"""How customers order, on a few handmade rows."""

import datetime as dt

from pyspark.sql import functions as F

from tillpoint.plans import behaviour

day = dt.date(2024, 1, 1)


def after(days):
    return day + dt.timedelta(days=days)


def test_repeat_rates(spark):
    orders = [(1, 0, None), (1, 20, "Placed"), (2, 3, "Placed"), (2, 10, "Cancelled"), (2, 80, "Returned"), (3, 40, "Placed"), (None, 1, "Placed")]
    df = spark.createDataFrame([(c, after(d), s) for c, d, s in orders], "customer_id bigint, order_date date, status string")
    found = {r.cohort_month: tuple(r)[1:] for r in behaviour.repeat_rate_by_cohort(df).collect()}
    assert found == {day: (2, 0.5, 0.5, 1.0), dt.date(2024, 2, 1): (1, 0.0, 0.0, 0.0)}


def test_fulfilment_times_use_utc_months(spark):
    at = lambda hour: dt.datetime(2024, 1, 31, 20, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hour)
    rows = [(1, "Placed", 0, 0), (1, "Shipped", 0, 5), (1, "Delivered", 0, 30), (2, "Placed", 1, 1), (2, "Shipped", 1, 8), (3, "Placed", 5, 5)]
    df = spark.createDataFrame([(o, s, at(c), at(u)) for o, s, c, u in rows], "order_id bigint, status string, created_at timestamp, updated_at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    for zone in ("UTC", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        found = {str(r.order_month): tuple(r)[1:] for r in behaviour.fulfilment_times(df).collect()}
        spark.conf.set("spark.sql.session.timeZone", before)
        assert found == {"2024-01-01": (2, 2, 1, 6.0, 30.0), "2024-02-01": (1, 0, 0, None, None)}


def test_products_bought_together(spark):
    items = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 3), (4, 1), (5, 1), (5, 2)], "order_id bigint, product_id bigint")
    orders = spark.createDataFrame([(1, None), (2, "Placed"), (3, "Placed"), (4, "Placed"), (5, "Cancelled")], "order_id bigint, status string")
    assert [tuple(r) for r in behaviour.bought_together(items, orders).collect()] == [(1, 2, 2, 2 * 4 / (3 * 2))]


def test_accounts_connected_by_past_addresses_are_one_person(spark):
    """Made-up addresses: 1, 5 and 7 are connected through an older address of 5."""
    rows = [(5, "a@x"), (5, " B@x "), (1, "b@X"), (7, "a@x"), (7, "a@x"), (2, ""), (3, " "), (4, None), (None, "a@x"), (9, "own@x")]
    rows += [(k, "shared@x") for k in range(100, 160)]
    df = spark.createDataFrame(rows, "customer_id bigint, email string").withColumn("city", F.lit("x"))
    found = {r.customer_id: (r.person_id, r.accounts) for r in behaviour.same_person(df).collect()}
    alone = {k: (k, 1) for k in (2, 3, 4, 9)}
    assert found == alone | dict.fromkeys((1, 5, 7), (1, 3)) | dict.fromkeys(range(100, 160), (100, 60))
