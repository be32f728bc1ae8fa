"""Silver cleaning: cast, then filter, then keep the newest version per key.

Each keyed source is declared once (typed columns and validity rules), and
the cleaners, the reject report and the quarantine all derive from that one
declaration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import (
    date_from_text,
    decimal_from_text,
    integer_from_text,
    title_case,
    trimmed,
)
from tillpoint.operators import Rule, filter_valid, first_failing_rule, latest_per_key
from tillpoint.plans.bronze import KeyedSource, parse_rescued, recovered

c = F.col


def _customer_columns(fallback: bool = True):
    return [
        recovered("customer_id", fallback),
        trimmed("customer_name").alias("customer_name"),
        F.lower(trimmed("email")).alias("email"),
        title_case("city").alias("city"),
        date_from_text("signup_date").alias("signup_date"),
        c("updated_at"),
    ]


def _product_columns(fallback: bool = True):
    return [
        recovered("product_id", fallback),
        trimmed("product_name").alias("product_name"),
        trimmed("category").alias("category"),
        c("unit_price").try_cast("decimal(10,2)").alias("unit_price"),
        c("updated_at"),
    ]


def _order_columns(fallback: bool = True):
    return [
        recovered("order_id", fallback),
        recovered("customer_id", fallback),
        date_from_text("order_date").alias("order_date"),
        title_case("status").alias("status"),
        c("order_amount").try_cast("decimal(12,2)").alias("order_amount"),
        c("created_at"),
        c("updated_at"),
    ]


def _order_item_columns(fallback: bool = True):
    return [
        recovered("order_item_id", fallback),
        recovered("order_id", fallback),
        recovered("product_id", fallback),
        recovered("quantity", fallback),
        c("item_price").try_cast("decimal(10,2)").alias("item_price"),
        c("created_at"),
    ]


def _payment_columns(fallback: bool = True):
    return [
        recovered("payment_id", fallback),
        recovered("order_id", fallback),
        c("amount").try_cast("decimal(12,2)").alias("amount"),
        trimmed("method").alias("method"),
        c("paid_at"),
        c("updated_at"),
    ]


# Rule names, in the order a rejected row is attributed to its first failure.
REJECT_RULE_ORDER = ("missing_id", "missing_text", "missing_value", "bad_quantity", "negative_value")


def _customer_rules():
    return [Rule("missing_id", c("customer_id").isNotNull())]


def _product_rules():
    return [
        Rule("missing_id", c("product_id").isNotNull()),
        Rule("missing_text", c("product_name").isNotNull() & c("category").isNotNull()),
        Rule("missing_value", c("unit_price").isNotNull()),
        Rule("negative_value", c("unit_price") >= 0),
    ]


def _order_rules():
    return [Rule("missing_id", c("order_id").isNotNull())]


def _order_item_rules():
    return [
        Rule("missing_id", c("order_item_id").isNotNull() & c("order_id").isNotNull() & c("product_id").isNotNull()),
        Rule("missing_value", c("item_price").isNotNull()),
        Rule("bad_quantity", c("quantity").isNotNull() & (c("quantity") > 0)),
        Rule("negative_value", c("item_price") >= 0),
    ]


def _payment_rules():
    return [
        Rule("missing_id", c("payment_id").isNotNull() & c("order_id").isNotNull()),
        Rule("missing_text", c("method").isNotNull()),
        Rule("missing_value", c("amount").isNotNull()),
        Rule("negative_value", c("amount") >= 0),
    ]


CUSTOMERS = KeyedSource("raw_customers", "customers", "customer_id", "updated_at", ("customer_id",), _customer_columns, _customer_rules)
PRODUCTS = KeyedSource("raw_products", "products", "product_id", "updated_at", ("product_id",), _product_columns, _product_rules)
ORDERS = KeyedSource("raw_orders", "orders", "order_id", "updated_at", ("order_id", "customer_id"), _order_columns, _order_rules)
ORDER_ITEMS = KeyedSource(
    "raw_order_items",
    "order_items",
    "order_item_id",
    "created_at",
    ("order_item_id", "order_id", "product_id", "quantity"),
    _order_item_columns,
    _order_item_rules,
)
PAYMENTS = KeyedSource("raw_payments", "payments", "payment_id", "updated_at", ("payment_id", "order_id"), _payment_columns, _payment_rules)

KEYED_SOURCES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS)


def typed_rows(bronze: DataFrame, source: KeyedSource, keep_original: bool = False, fallback: bool = True) -> DataFrame:
    """Every bronze row cast and tidied, nothing dropped. Ids come from the
    JSON side column, else (with ``fallback``) from the typed column. With
    ``keep_original`` the untouched bronze row rides along as ``_original``."""
    original = [F.struct(*[c(x) for x in bronze.columns]).alias("_original")] if keep_original else []
    return parse_rescued(bronze, source.id_fields).select(*source.columns(fallback), *original)


def clean_keyed(bronze: DataFrame, source: KeyedSource, fallback: bool = True) -> DataFrame:
    """Cast, keep valid rows, then the newest version per key (ties broken on
    the remaining columns left to right, NULL lowest). ``fallback=False``
    recovers ids from the JSON side column only, dropping rows whose id is
    only typed."""
    valid = filter_valid(typed_rows(bronze, source, fallback=fallback), source.rules())
    return latest_per_key(valid, [source.key], [source.version])


def clean_customers(bronze: DataFrame) -> DataFrame:
    return clean_keyed(bronze, CUSTOMERS)


def clean_products(bronze: DataFrame) -> DataFrame:
    return clean_keyed(bronze, PRODUCTS)


def clean_orders(bronze: DataFrame) -> DataFrame:
    return clean_keyed(bronze, ORDERS)


def clean_order_items(bronze: DataFrame) -> DataFrame:
    return clean_keyed(bronze, ORDER_ITEMS)


def clean_payments(bronze: DataFrame) -> DataFrame:
    return clean_keyed(bronze, PAYMENTS)


def rejected_rows(bronze: DataFrame, source: KeyedSource) -> DataFrame:
    """Quarantine rows: (table_name, rule, original bronze columns...) for every
    bronze row the cleaner drops by a validity rule, under its first failing
    rule. Rows that only lost to a newer version are not rejects."""
    typed = typed_rows(bronze, source, keep_original=True)
    return (
        typed.select(first_failing_rule(source.rules()).alias("rule"), "_original")
        .where("rule IS NOT NULL")
        .select(F.lit(source.bronze).alias("table_name"), "rule", "_original.*")
    )


def reject_counts(quarantine: DataFrame) -> DataFrame:
    """(table_name, rule, rejected) from a quarantine frame."""
    return quarantine.groupBy("table_name", "rule").agg(F.count(F.lit(1)).cast("bigint").alias("rejected"))


def clean_marketing_spend(raw: DataFrame) -> DataFrame:
    """Type the spend flat file; every line kept, nothing merged."""
    return raw.select(
        date_from_text("spend_date").alias("spend_date"),
        trimmed("channel").alias("channel"),
        trimmed("campaign").alias("campaign"),
        decimal_from_text("spend_amount", 18, 2).alias("spend_amount"),
        integer_from_text("clicks", "int").alias("clicks"),
    )


def clean_supplier_prices(raw: DataFrame) -> DataFrame:
    """Type the supplier price flat file; every line kept, nothing merged."""
    return raw.select(
        integer_from_text("product_id", "int").alias("product_id"),
        trimmed("product_name").alias("product_name"),
        trimmed("supplier_name").alias("supplier_name"),
        decimal_from_text("supplier_cost", 18, 2).alias("supplier_cost"),
        date_from_text("effective_date").alias("effective_date"),
    )


def current_supplier_prices(prices: DataFrame, as_of=None) -> DataFrame:
    """One price per product from typed price lines: the latest effective date
    (NULL lowest) on or before ``as_of`` when given; undated lines always
    qualify. Ties fall to the remaining columns, so repeats count once."""
    rows = prices.where(c("product_id").isNotNull())
    if as_of is not None:
        rows = rows.where(c("effective_date").isNull() | (c("effective_date") <= F.lit(as_of).cast("date")))
    return latest_per_key(rows, ["product_id"], ["effective_date"])
