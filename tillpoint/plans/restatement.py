"""How reported revenue of a month changes in later month-end reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.plans import replay, silver
from tillpoint.plans.bronze import KeyedSource

c = F.col


def _landed_month() -> Column:
    return F.trunc("ingest_date", "month")


def _known_versions(bronze: DataFrame, source: KeyedSource) -> DataFrame:
    """The version of each key that month-end reports show, with the first report that
    shows it (``_from``) and the first that no longer does (``_until``, NULL if none).

    Only the newest version landed in a month can be shown, so each key has at most one
    row a month, and the newest of all months so far is a running maximum."""
    monthly = replay.daily_batches(bronze.withColumn("_month", _landed_month()), source, "_month").where("_day IS NOT NULL")
    columns = [x for x in monthly.columns if x != "_day"]
    # Structs compare field by field with NULL lowest, as cleaning ranks versions.
    newest_first = [source.version, *[x for x in columns if x != source.version]]
    by_month = Window.partitionBy(source.key).orderBy("_day")
    shown = monthly.select(
        source.key,
        c("_day").alias("_from"),
        F.lead("_day").over(by_month).alias("_until"),
        F.max(F.struct(*newest_first)).over(by_month).alias("_shown"),
    )
    return shown.select("_from", "_until", *[c(f"_shown.{x}").alias(x) for x in columns])


def revenue_restatement(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """Revenue of each order month as every month-end report since its first sale gave it,
    and the change from the report before (NULL in the first).

    A report knows the rows landed by its month's end; there is one for each month in which
    rows landed. Cancelled and undated orders do not count. A sale adds its revenue to the
    first report that knows it and takes it off where an order or item is replaced, so the
    work does not grow with the number of reports. Rows without a landing day are unknown
    to all reports."""
    orders = _known_versions(raw_orders, silver.ORDERS)
    orders = orders.where("order_date IS NOT NULL AND (status IS NULL OR status <> 'Cancelled')")
    orders = orders.select("order_id", F.trunc("order_date", "month").alias("order_month"), "_from", "_until")
    items = _known_versions(raw_items, silver.ORDER_ITEMS).select(
        "order_id", (c("quantity") * c("item_price")).alias("_revenue"), c("_from").alias("_item_from"), c("_until").alias("_item_until")
    )
    start, end = F.greatest("_from", "_item_from"), F.least("_until", "_item_until")
    sales = items.join(orders, "order_id").select("order_month", "_revenue", start.alias("_start"), end.alias("_end"))
    sales = sales.where("_end IS NULL OR _start < _end")
    steps = F.array(
        F.struct(c("_start").alias("report_month"), c("_revenue").alias("change")),
        F.struct(c("_end").alias("report_month"), (-c("_revenue")).alias("change")),
    )
    changes = (
        sales.select("order_month", F.inline(steps))
        .where("report_month IS NOT NULL")
        .groupBy("order_month", "report_month")
        .agg(F.sum("change").cast("decimal(24,2)").alias("restated"))
    )

    landed = reduce(DataFrame.union, [t.select(_landed_month().alias("report_month")) for t in (raw_orders, raw_items)])
    landed = landed.where("report_month IS NOT NULL").distinct()
    last = landed.agg(F.max("report_month")).scalar()
    months = F.explode(F.sequence(c("first"), last, F.expr("INTERVAL 1 MONTH"))).alias("report_month")
    reports = changes.groupBy("order_month").agg(F.min("report_month").alias("first")).select("order_month", "first", months)
    in_order = Window.partitionBy("order_month").orderBy("report_month")
    change = F.coalesce("restated", F.lit(0).cast("decimal(24,2)"))
    return (
        reports.join(landed, "report_month", "left_semi")
        .join(changes, ["order_month", "report_month"], "left")
        .select(
            "order_month",
            "report_month",
            F.sum(change).over(in_order).cast("decimal(24,2)").alias("gross_revenue"),
            F.when(c("report_month") > c("first"), change).alias("restated"),
        )
    )
