"""Source tables by name, and the silver and gold layers built from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.plans import gold, silver
from tillpoint.sources import read_table

BRONZE_TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments")
FLAT_FILES = ("marketing_spend", "supplier_price_list")
EVENT_RECORDS = "order_events"
CONTROL_TABLE = "etl_control"
SILVER_TABLES = ("customers", "products", "orders", "order_items", "payments", "marketing_spend", "supplier_price_list")


def bronze(spark: SparkSession, source_dir: str, table: str, until: dt.date | None = None) -> DataFrame:
    """A bronze table, or only what had landed by the day ``until``."""
    rows = read_table(spark, source_dir, table)
    return rows.where(F.col("ingest_date") <= F.lit(until)) if until else rows


def silver_layer(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Every silver table cleaned from the whole bronze history (lazy)."""

    def b(name: str) -> DataFrame:
        return bronze(spark, source_dir, name)

    return {
        "customers": silver.clean_customers(b("raw_customers")),
        "products": silver.clean_products(b("raw_products")),
        "orders": silver.clean_orders(b("raw_orders")),
        "order_items": silver.clean_order_items(b("raw_order_items")),
        "payments": silver.clean_payments(b("raw_payments")),
        "marketing_spend": silver.clean_marketing_spend(b("marketing_spend")),
        "supplier_price_list": silver.clean_supplier_prices(b("supplier_price_list")),
    }


def gold_layer(spark: SparkSession, s: dict[str, DataFrame], hot_products: DataFrame | None = None) -> dict[str, DataFrame]:
    """Staging views, the enriched model and the five marts over silver (lazy).
    ``hot_products`` are split over several tasks in the sales fact."""
    staged = {name: gold.stage(df, name) for name, df in s.items()}
    enriched = gold.sales_enriched(
        staged["order_items"], staged["orders"], staged["products"], staged["supplier_price_list"]
    )
    return {
        "sales_enriched": enriched,
        "fact_sales": gold.fact_sales(
            gold.sales_lines(staged["order_items"], staged["orders"], staged["supplier_price_list"], hot_products)
        ),
        "dim_customer": gold.dim_customer(staged["customers"]),
        "dim_product": gold.dim_product(staged["products"], staged["supplier_price_list"]),
        "dim_date": gold.dim_date(spark),
        "fact_marketing_spend": gold.fact_marketing_spend(staged["marketing_spend"]),
    }


def marts(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return gold_layer(spark, silver_layer(spark, source_dir))
