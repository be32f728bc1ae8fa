"""How customers order and how orders are served: repeat rates, fulfilment times,
products bought together and accounts of the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import utc_date
from tillpoint.operators import connected_components, median_per_group

c = F.col
MICROS_PER_HOUR = 3_600_000_000


def _not_cancelled(orders: DataFrame) -> DataFrame:
    return orders.where(c("status").isNull() | (c("status") != "Cancelled"))


def repeat_rate_by_cohort(orders: DataFrame, days: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of first order: customers, and the share whose second order came
    within so many days of the first. Cancelled orders do not count."""
    dated = _not_cancelled(orders).where("customer_id IS NOT NULL AND order_date IS NOT NULL")
    nth = F.row_number().over(Window.partitionBy("customer_id").orderBy("order_date"))
    first_two = dated.select("customer_id", "order_date").withColumn("nth", nth).where("nth <= 2")
    customers = first_two.groupBy("customer_id").agg(
        F.min("order_date").alias("first"), F.max(F.when(c("nth") == 2, c("order_date"))).alias("second")
    )
    gap = F.date_diff("second", "first")
    rates = [F.avg(F.coalesce(gap <= n, F.lit(False)).cast("int")).alias(f"repeat_rate_{n}d") for n in days]
    month = F.trunc("first", "month").alias("cohort_month")
    return customers.groupBy(month).agg(F.count(F.lit(1)).alias("customers"), *rates)


def fulfilment_times(versions: DataFrame) -> DataFrame:
    """Per month of creation: orders, how many were shipped and delivered, and the
    median hours until then. ``versions`` holds every landed version of the orders, as
    the newest one no longer tells when an earlier status was reached."""

    def reached(status: str):
        return F.min(F.when(c("status") == status, c("updated_at")))

    orders = (
        versions.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(F.min("created_at").alias("created"), reached("Shipped").alias("shipped"), reached("Delivered").alias("delivered"))
    )
    orders = orders.select(
        F.trunc(utc_date("created"), "month").alias("order_month"),
        *[(F.unix_micros(x) - F.unix_micros("created")).alias(x) for x in ("shipped", "delivered")],
    )
    result = orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("shipped").alias("shipped_orders"),
        F.count("delivered").alias("delivered_orders"),
    )
    for value, name in (("shipped", "median_hours_to_ship"), ("delivered", "median_hours_to_deliver")):
        median = median_per_group(orders, "order_month", value, MICROS_PER_HOUR)
        median = median.select("order_month", (c("median") / MICROS_PER_HOUR).alias(name))
        result = result.join(median, "order_month", "left")
    return result


def bought_together(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per pair of products in the same order: orders with both, and how many times
    more that is than if products were bought independently (``lift``)."""
    kept = _not_cancelled(orders).select("order_id")
    baskets = items.select("order_id", "product_id").distinct().join(kept, "order_id", "left_semi")
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    by_chance = c("n_a").cast("double") * c("n_b")
    return (
        pairs.join(sold.toDF("product_a", "n_a"), "product_a")
        .join(sold.toDF("product_b", "n_b"), "product_b")
        .select("product_a", "product_b", "orders_together", (c("orders_together") * all_orders / by_chance).alias("lift"))
    )


def same_person(versions: DataFrame) -> DataFrame:
    """Per customer: the smallest customer id of the same person, and how many accounts
    that person has. Accounts are one person's if a chain of shared email addresses, past
    ones included, connects them; case and outer spaces do not matter.

    ``versions`` holds every landed version of the customers. Each account is linked to the
    smallest one with the same address, not to all, so an address that very many share
    costs one link for each of them."""
    known = versions.where("customer_id IS NOT NULL").select("customer_id", F.lower(F.trim("email")).alias("email"))
    named = known.where("email != ''").distinct()
    smallest = named.groupBy("email").agg(F.min("customer_id").alias("smallest"), F.count("*").alias("accounts"))
    shared = named.join(smallest.where("accounts > 1"), "email")
    persons = connected_components(shared.select(c("customer_id").alias("a"), c("smallest").alias("b")))
    people = known.select("customer_id").distinct().join(persons, c("customer_id") == c("node"), "left")
    people = people.select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count("*").alias("accounts")), "person_id").select("customer_id", "person_id", "accounts")
