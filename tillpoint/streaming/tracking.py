"""Orders followed through the event stream, from placement to payment, shipping or
cancellation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import latest_per_key
from tillpoint.streaming.events import PAYMENT

c = F.col
PLACED, SHIPPED, CANCELLED = "order_placed", "order_shipped", "order_cancelled"
# Producers restart their order ids, so it takes these and the placement time to name an order.
ORDER_KEY = ("order_id", "customer_id", "city", "product_id")
MAX_AGE = dt.timedelta(hours=24)
TRACKED_SCHEMA = (
    "order_id int, customer_id int, city string, product_id int, placed_at timestamp, "
    "paid_at timestamp, shipped_at timestamp, cancelled_at timestamp, refund_due double, batch bigint"
)


def _orders(events: Column, max_age: dt.timedelta) -> Column:
    """The orders among the events of one key, as an array. Each event belongs to the
    latest order placed at or before it, unless that is longer ago than ``max_age``."""
    of_type = lambda rows, name: F.filter(rows, lambda e: e["event_type"] == name)
    placed = F.array_sort(F.array_distinct(of_type(events, PLACED)["event_ts"]))

    def order(at: Column, position: Column) -> Column:
        following = F.get(placed, position + 1)
        mine = F.filter(
            events,
            lambda e: (e["event_ts"] >= at) & (e["event_ts"] <= at + F.lit(max_age)) & (following.isNull() | (e["event_ts"] < following)),
        )
        first = lambda name: F.array_min(of_type(mine, name)["event_ts"])
        # Sorted, so that the sum does not depend on the order of arrival.
        amounts = F.array_sort(F.transform(of_type(mine, PAYMENT), lambda e: F.coalesce(e["order_amount"], F.lit(0.0))))
        paid = F.aggregate(amounts, F.lit(0.0), lambda total, amount: total + amount)
        return F.struct(
            at.alias("placed_at"),
            first(PAYMENT).alias("paid_at"),
            first(SHIPPED).alias("shipped_at"),
            first(CANCELLED).alias("cancelled_at"),
            F.when(first(CANCELLED).isNotNull(), paid).otherwise(0.0).alias("refund_due"),
        )

    return F.transform(placed, order)


def order_tracking_stream(silver: DataFrame, max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """One row per order, given anew whenever an event of its key arrives (update mode).

    ``refund_due`` is what was paid for a cancelled order. Events may arrive in any order.
    Rows without an id, a time or a part of the key are ignored. The state keeps the few
    events of each key for good, as an event may come at any time later."""
    known = silver.dropna(subset=["event_id", "event_ts", *ORDER_KEY])
    event = F.struct("event_ts", "event_type", "order_amount")
    keys = known.groupBy(*ORDER_KEY).agg(F.collect_list(event).alias("_events"))
    return keys.select(*ORDER_KEY, F.inline(_orders(c("_events"), max_age)))


def write_updates(updates: DataFrame, target: str, checkpoint: str) -> None:
    """Write everything that changed since the last run and stop. Each batch has its own
    folder below ``target``, which a batch repeated after a failure writes over."""

    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{target}/batch={batch}")

    query = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    query.trigger(availableNow=True).start().awaitTermination()


def tracked_orders(spark: SparkSession, target: str) -> DataFrame:
    """The newest row of each order among the written updates."""
    updates = spark.read.schema(TRACKED_SCHEMA).parquet(target)
    return latest_per_key(updates, [*ORDER_KEY, "placed_at"], ["batch"]).drop("batch")
