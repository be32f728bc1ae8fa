"""Gold star schema: the enriched sales model, three dimensions, two facts.

Sales and marketing are separate facts and are never joined by date, which
would multiply sales rows. All joins are single-column equi-joins; Spark
chooses broadcast or sort-merge from measured sizes (and AQE re-plans at run
time), so no side is forced into a broadcast as it grows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators.spread import left_join_spread

c = F.col

# Column lists that fix each staging view's shape and order.
STAGING_COLUMNS = {
    "customers": ["customer_id", "customer_name", "email", "city", "signup_date", "updated_at"],
    "products": ["product_id", "product_name", "category", "unit_price", "updated_at"],
    "orders": ["order_id", "customer_id", "order_date", "status", "order_amount", "created_at", "updated_at"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "item_price", "created_at"],
    "payments": ["payment_id", "order_id", "amount", "method", "paid_at", "updated_at"],
    "marketing_spend": ["spend_date", "channel", "campaign", "spend_amount", "clicks"],
    "supplier_price_list": ["product_id", "product_name", "supplier_name", "supplier_cost", "effective_date"],
}

CALENDAR_START = dt.date(2024, 1, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def stage(df: DataFrame, entity: str) -> DataFrame:
    """Pass-through staging view with the entity's fixed column list."""
    return df.select(*STAGING_COLUMNS[entity])


def sales_lines(items: DataFrame, orders: DataFrame, prices: DataFrame, hot_products: DataFrame | None = None) -> DataFrame:
    """Order-item grain without product attributes: items inner-join their
    order and left-join every price line of their product, with gross revenue.
    This is all the sales fact needs, so the fact skips the product join.
    The sales of ``hot_products`` (`hot_keys`) are split over several tasks."""
    o = orders.select("order_id", "customer_id", "order_date", "status")
    s = prices.where(c("product_id").isNotNull()).select(
        c("product_id").cast("bigint").alias("s_product_id"), "supplier_name", "supplier_cost"
    )
    i = items.select("order_item_id", "order_id", "product_id", "quantity", "item_price")
    sold = i.join(o, "order_id", "inner")
    if hot_products is None:
        priced = sold.join(s, c("product_id") == c("s_product_id"), "left")
    else:
        priced = left_join_spread(sold, s, "product_id", "s_product_id", "order_item_id", hot_products)
    return priced.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "status",
        "quantity",
        "item_price",
        (c("quantity") * c("item_price")).cast("decimal(14,2)").alias("gross_revenue"),
        "supplier_name",
        "supplier_cost",
    )


def sales_enriched(items: DataFrame, orders: DataFrame, products: DataFrame, prices: DataFrame) -> DataFrame:
    """Order-item grain: items inner-join their order, then left-join the
    product and every price line of the product. No status filter; a product
    with two price lines yields two rows per item. Products hold one row per
    id, so their join never changes the row count."""
    p = products.select(c("product_id").alias("p_product_id"), "product_name", "category", "unit_price")
    return (
        sales_lines(items, orders, prices)
        .join(p, c("product_id") == c("p_product_id"), "left")
        .select(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "status",
            "quantity",
            "item_price",
            "gross_revenue",
            "product_name",
            "category",
            "unit_price",
            "supplier_name",
            "supplier_cost",
        )
    )


def gross_profit() -> Column:
    """Revenue less the supplier cost of the units sold; NULL without a cost."""
    profit = (c("gross_revenue") - c("quantity") * c("supplier_cost")).cast("decimal(14,2)")
    return F.when(c("supplier_cost").isNotNull(), profit)


def fact_sales(enriched: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per sales row (``sales_lines`` or
    ``sales_enriched``); every status kept.
    Profit and margin are NULL without a cost; margin is NULL at zero revenue."""
    return (
        enriched.select(
            "order_item_id",
            "order_id",
            "customer_id",
            "product_id",
            "order_date",
            "status",
            "quantity",
            "item_price",
            "gross_revenue",
            "supplier_cost",
            gross_profit().alias("gross_profit"),
        )
        .withColumn(
            "gross_margin_pct",
            (F.lit(100).cast("decimal(3,0)") * c("gross_profit") / F.nullif(c("gross_revenue"), F.lit(0))).cast(
                "decimal(10,2)"
            ),
        )
    )


def dim_product(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Products with their supplier cost and unit margin, one row per price line."""
    s = prices.where(c("product_id").isNotNull()).select(
        c("product_id").cast("bigint").alias("s_product_id"), "supplier_cost"
    )
    return products.join(s, c("product_id") == c("s_product_id"), "left").select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "supplier_cost",
        (c("unit_price") - c("supplier_cost")).cast("decimal(19,2)").alias("unit_margin"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """The six current customer attributes."""
    return customers.select(*STAGING_COLUMNS["customers"])


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.
    Day of week counts Sunday as 1."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    d = c("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    )


def fact_marketing_spend(spend: DataFrame) -> DataFrame:
    """One row per typed spend line, amount narrowed to the mart's precision."""
    return spend.select(
        "spend_date",
        "channel",
        "campaign",
        c("spend_amount").cast("decimal(14,2)").alias("spend_amount"),
        "clicks",
    )
