"""Dashboard reports over the gold facts.

Reports exclude cancelled orders by default (the facts keep them); a NULL
status is kept, and returns stay in. Every report is a grouped aggregate
that Spark pre-aggregates before its shuffle, so a best-selling product or a
bulk-buying customer costs one partial row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators import top_n

c = F.col
EXCLUDED_STATUSES = ("Cancelled",)


def keep_statuses(fact: DataFrame, exclude_statuses: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Rows whose status is not in ``exclude_statuses`` (exact match); NULL kept."""
    if not exclude_statuses:
        return fact
    return fact.where(c("status").isNull() | ~c("status").isin(list(exclude_statuses)))


def cost_of_goods(fact_qty: str = "quantity", cost: str = "supplier_cost") -> Column:
    """Sum of quantity × supplier cost over rows that have a cost."""
    return F.sum(F.when(c(cost).isNotNull(), c(fact_qty) * c(cost)))


def sales_kpis(fact: DataFrame, exclude_statuses: Sequence[str] = EXCLUDED_STATUSES, by: Sequence[str] = ()) -> DataFrame:
    """Line count, revenue, cost of units sold, profit and rows with a cost,
    overall or per ``by`` columns."""
    aggs = [
        F.count(F.lit(1)).alias("line_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        cost_of_goods().alias("cost_of_goods"),
        F.sum("gross_profit").alias("gross_profit"),
        F.count("supplier_cost").alias("rows_with_cost"),
    ]
    kept = keep_statuses(fact, exclude_statuses)
    return kept.groupBy(*by).agg(*aggs) if by else kept.agg(*aggs)


def sales_kpis_by_status(fact: DataFrame) -> DataFrame:
    """Lines, distinct orders, revenue and profit per status, every status."""
    return fact.groupBy("status").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )


def customer_performance(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer in the kept fact rows (NULL and unknown customers too):
    current city, distinct orders, lines, revenue and profit."""
    per_customer = keep_statuses(fact).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
    )
    cities = customers.select(c("customer_id").alias("d_customer_id"), "city")
    return per_customer.join(cities, c("customer_id") == c("d_customer_id"), "left").select(
        "customer_id", "city", "order_count", "line_count", "gross_revenue", "gross_profit"
    )


def product_profitability(fact: DataFrame) -> DataFrame:
    """Per product: units, revenue, cost, profit, and rows lacking a cost."""
    return keep_statuses(fact).groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum("gross_revenue").alias("gross_revenue"),
        cost_of_goods().alias("cost_of_goods"),
        F.sum("gross_profit").alias("gross_profit"),
        F.count_if(c("supplier_cost").isNull()).cast("bigint").alias("rows_without_cost"),
    )


TREND_GRAINS = {"month": ("year", "month"), "quarter": ("year", "quarter"), "year": ("year",)}


def revenue_trend(fact: DataFrame, dates: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue and lines per calendar period (``month``, ``quarter`` or
    ``year``); dates outside the calendar drop out. The calendar join is on a
    small dimension bounded by its date range."""
    keys = TREND_GRAINS[grain]
    cal = dates.select("date_day", *keys)
    return (
        keep_statuses(fact)
        .join(cal, c("order_date") == c("date_day"), "inner")
        .groupBy(*keys)
        .agg(F.sum("gross_revenue").alias("gross_revenue"), F.count(F.lit(1)).alias("line_count"))
    )


def monthly_revenue_trend(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and lines per calendar month."""
    return revenue_trend(fact, dates, "month")


def revenue_by_category(enriched: DataFrame) -> DataFrame:
    """Revenue and units per product category as stored (NULL for unknown products)."""
    return keep_statuses(enriched).groupBy("category").agg(
        F.sum("gross_revenue").alias("gross_revenue"), F.sum("quantity").alias("units")
    )


def revenue_trend_by_category_month(enriched: DataFrame) -> DataFrame:
    """Revenue and units per category and calendar month of order date."""
    return (
        keep_statuses(enriched)
        .where(c("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("gross_revenue").alias("gross_revenue"), F.sum("quantity").alias("units"))
    )


def top_products(fact: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The n products with the highest revenue, ties by id."""
    per_product = keep_statuses(fact).groupBy("product_id").agg(F.sum("gross_revenue").alias("gross_revenue"))
    best = top_n(per_product, n, [c("gross_revenue").desc(), c("product_id").asc()])
    names = products.select(c("product_id").alias("p_product_id"), "product_name")
    return best.join(names, c("product_id") == c("p_product_id"), "left").select(
        "rank", "product_id", "product_name", "gross_revenue"
    )


def top_cities(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n cities with the highest revenue over known customers, ties by name."""
    cities = customers.select(c("customer_id").alias("d_customer_id"), "city")
    # Summed per customer first, so a bulk buyer's sales are one row in the join.
    per_customer = keep_statuses(fact).groupBy("customer_id").agg(F.sum("gross_revenue").alias("gross_revenue"))
    per_city = (
        per_customer.join(cities, c("customer_id") == c("d_customer_id"), "inner")
        .groupBy("city")
        .agg(F.sum("gross_revenue").cast(per_customer.schema["gross_revenue"].dataType).alias("gross_revenue"))
    )
    return top_n(per_city, n, [c("gross_revenue").desc(), c("city").asc()]).select("rank", "city", "gross_revenue")


def marketing_spend_by_channel_month(spend_fact: DataFrame) -> DataFrame:
    """Spend, clicks and cost per click per channel and month."""
    return (
        spend_fact.where(c("spend_date").isNotNull())
        .groupBy("channel", F.year("spend_date").alias("year"), F.month("spend_date").alias("month"))
        .agg(F.sum("spend_amount").alias("spend"), F.sum("clicks").alias("clicks"))
        .withColumn("cost_per_click", (c("spend") / F.nullif(c("clicks"), F.lit(0))).cast("double"))
    )


def monthly_spend_vs_revenue(spend_fact: DataFrame, fact: DataFrame) -> DataFrame:
    """Spend and revenue per month, each aggregated alone before the months
    are matched, so no sales row is ever multiplied by spend rows."""
    spend = (
        spend_fact.where(c("spend_date").isNotNull())
        .groupBy(F.year("spend_date").alias("year"), F.month("spend_date").alias("month"))
        .agg(F.sum("spend_amount").alias("spend"))
    )
    revenue = (
        keep_statuses(fact)
        .where(c("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.sum("gross_revenue").alias("revenue"))
    )
    return spend.join(revenue, ["year", "month"], "full").select(
        "year",
        "month",
        "spend",
        "revenue",
        (c("revenue") / F.nullif(c("spend"), F.lit(0))).cast("double").alias("revenue_per_spend"),
    )


def returns_report(fact: DataFrame) -> DataFrame:
    """Per product with returns: returned units and revenue against all
    non-cancelled units."""
    returned = c("status") == F.lit("Returned")
    sold = c("status").isNull() | (c("status") != F.lit("Cancelled"))
    return (
        fact.groupBy("product_id")
        .agg(
            F.sum(F.when(returned, c("quantity"))).alias("returned_units"),
            F.sum(F.when(returned, c("gross_revenue"))).alias("returned_revenue"),
            F.sum(F.when(sold, c("quantity"))).alias("sold_units"),
            F.count_if(returned).alias("_returned_rows"),
        )
        .where("_returned_rows > 0")
        .select(
            "product_id",
            "returned_units",
            "returned_revenue",
            "sold_units",
            (c("returned_units") / c("sold_units")).cast("double").alias("return_rate"),
        )
    )


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments, amount and distinct orders per stored payment method."""
    return payments.groupBy("method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
        F.count_distinct("order_id").alias("orders"),
    )


def reconcile_sales(fact: DataFrame) -> DataFrame:
    """Cost completeness and totals; the difference revenue − cost − profit
    equals the revenue of rows without a cost."""
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count("supplier_cost").alias("rows_with_cost"),
        F.sum("gross_revenue").alias("gross_revenue"),
        cost_of_goods().alias("cost_of_goods"),
        F.sum("gross_profit").alias("gross_profit"),
    ).select(
        "fact_rows",
        "rows_with_cost",
        (c("rows_with_cost") / F.nullif(c("fact_rows"), F.lit(0))).cast("double").alias("cost_completeness"),
        "gross_revenue",
        "cost_of_goods",
        "gross_profit",
        (
            F.coalesce(c("gross_revenue"), F.lit(0))
            - F.coalesce(c("cost_of_goods"), F.lit(0))
            - F.coalesce(c("gross_profit"), F.lit(0))
        )
        .cast("decimal(38,2)")
        .alias("difference"),
    )


def approx_distinct_buyers_by_month(fact: DataFrame) -> DataFrame:
    """Distinct buying customers per month of order date.

    The count is exact for every month, which meets any error bound. Spark removes
    repeated (month, customer) pairs in each task before it shuffles them."""
    return (
        keep_statuses(fact)
        .where(c("order_date").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact order count and approximate median and 90th percentile of order
    amount per month (Greenwald-Khanna sketch; rank error about 1/accuracy)."""
    kept = keep_statuses(orders).where(c("order_date").isNotNull() & c("order_amount").isNotNull())
    q = F.percentile_approx("order_amount", [0.5, 0.9], accuracy)
    return (
        kept.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "year",
            "month",
            "orders",
            c("_q")[0].cast("decimal(12,2)").alias("p50_amount"),
            c("_q")[1].cast("decimal(12,2)").alias("p90_amount"),
        )
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order status: orders, orders with and without a payment, orders whose
    payments do not add up to the order amount, and both amount totals.

    Payments are summed per order before the join, so the join sees one row
    per order on each side and an order with many payments multiplies nothing."""
    paid = payments.groupBy("order_id").agg(F.sum("amount").alias("paid_amount"), F.count(F.lit(1)).alias("payments"))
    joined = orders.select("order_id", "status", "order_amount").join(paid, "order_id", "left")
    has_payment = c("payments").isNotNull()
    mismatch = has_payment & ~c("paid_amount").eqNullSafe(c("order_amount"))
    return joined.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(has_payment).cast("bigint").alias("orders_paid"),
        F.count_if(~has_payment).cast("bigint").alias("orders_unpaid"),
        F.count_if(mismatch).cast("bigint").alias("amount_mismatches"),
        F.sum("order_amount").alias("order_amount"),
        F.sum("paid_amount").alias("paid_amount"),
    )
