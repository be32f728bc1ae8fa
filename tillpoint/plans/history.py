"""Sales valued with what was known when they were ordered: the customer's city and the
supplier's price of that time, from the history of both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import utc_date
from tillpoint.operators import as_of_join, filter_valid, with_periods
from tillpoint.plans import gold, silver

c = F.col


def customer_history(bronze: DataFrame) -> DataFrame:
    """Every version of each customer, cleaned, with the period it was in force."""
    versions = filter_valid(silver.typed_rows(bronze, silver.CUSTOMERS), silver.CUSTOMERS.rules())
    return with_periods(versions, "customer_id", "updated_at")


def price_history(prices: DataFrame) -> DataFrame:
    """Every supplier price of each product with the days it was in force."""
    return with_periods(prices, "product_id", "effective_date")


def sales_at_order_time(items: DataFrame, orders: DataFrame, customers: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per item of a known order, with the city and the supplier cost in force
    when the order was created. ``customers`` and ``prices`` are the two histories."""
    placed = orders.select("order_id", "customer_id", "created_at")
    placed = as_of_join(placed, customers, "customer_id", "created_at", ["city"])
    placed = placed.withColumn("_ordered_on", utc_date("created_at")).drop("created_at")
    sales = items.select("order_item_id", "order_id", "product_id", "quantity", "item_price").join(placed, "order_id")
    sales = as_of_join(sales, prices, "product_id", "_ordered_on", ["supplier_cost"])
    revenue = (c("quantity") * c("item_price")).cast("decimal(14,2)")
    names = ["order_item_id", "order_id", "customer_id", "product_id", "city", "supplier_cost", "gross_revenue"]
    return sales.withColumn("gross_revenue", revenue).select(*names, gold.gross_profit().alias("gross_profit"))
