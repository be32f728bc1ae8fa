"""Declared data tests over the marts and the source constraints over silver.

Row-level rules for one table are fused into a single aggregate, so each
table is scanned once however many rules it has; uniqueness and
relationship tests are grouped aggregates and anti-joins."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators import CheckFailed, check_relationship, check_unique, count_unmatched

c = F.col

# Mart tests: (table, column) pairs.
NOT_NULL_TESTS = (
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_date", "date_day"),
    ("fact_sales", "order_item_id"),
    ("fact_sales", "order_id"),
    ("fact_sales", "customer_id"),
    ("fact_sales", "product_id"),
    ("fact_sales", "order_date"),
    ("fact_marketing_spend", "spend_date"),
    ("fact_marketing_spend", "spend_amount"),
)
UNIQUE_TESTS = (
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    ("dim_date", "date_day"),
    ("fact_sales", "order_item_id"),
)
# (child table, child column, parent table, parent column)
RELATIONSHIP_TESTS = (
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "order_date", "dim_date", "date_day"),
    ("fact_marketing_spend", "spend_date", "dim_date", "date_day"),
)


def as_text(col: Column) -> Column:
    """A value as text; dates become 'yyyy-MM-dd'."""
    return col.cast("string")


def relationship_name(child: str, column: str, parent: str, field: str) -> str:
    return f"{child}.{column} -> {parent}.{field}"


def not_null_failures(marts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_ref) per mart row and NULL tested column;
    row_ref joins the row's first two columns with '|' ('NULL' for NULL). Each mart is
    read once, however many of its columns are tested."""
    parts = []
    for table in dict.fromkeys(t for t, _ in NOT_NULL_TESTS):
        df = marts[table]
        first_two = [F.coalesce(as_text(c(x)), F.lit("NULL")) for x in df.columns[:2]]
        missing = F.array_compact(F.array(*[F.when(c(x).isNull(), F.lit(x)) for t, x in NOT_NULL_TESTS if t == table]))
        parts.append(
            df.select(F.lit(table).alias("table_name"), F.explode(missing).alias("column_name"), F.concat_ws("|", *first_two).alias("row_ref"))
        )
    return reduce(DataFrame.unionByName, parts)


def unique_failures(marts: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, occurrences) per repeated key value."""
    parts = [
        check_unique(marts[table], column).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            as_text(c("value")).alias("value"),
            c("occurrences").cast("bigint").alias("occurrences"),
        )
        for table, column in UNIQUE_TESTS
    ]
    return reduce(DataFrame.unionByName, parts)


def relationship_failures(marts: dict[str, DataFrame]) -> DataFrame:
    """(relationship, value, rows) per orphan child value."""
    parts = []
    for child, column, parent, field in RELATIONSHIP_TESTS:
        orphans = check_relationship(marts[child], column, marts[parent], field)
        parts.append(
            orphans.groupBy(as_text(c(column)).alias("value"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
            .select(F.lit(relationship_name(child, column, parent, field)).alias("relationship"), "value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


def mart_tests(marts: dict[str, DataFrame]) -> DataFrame:
    """(test_name, failures, passed) for the eighteen declared mart tests.
    The not-null tests of one mart share a single aggregate."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, column in NOT_NULL_TESTS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        wide = marts[table].agg(*[F.count_if(c(col).isNull()).alias(f"n{i}") for i, col in enumerate(columns)])
        pairs = ", ".join(f"'not_null_{table}_{col}', n{i}" for i, col in enumerate(columns))
        parts.append(
            wide.select(F.expr(f"stack({len(columns)}, {pairs}) as (test_name, failures)")).select(
                "test_name", c("failures").cast("bigint").alias("failures")
            )
        )
    for table, column in UNIQUE_TESTS:
        parts.append(
            check_unique(marts[table], column)
            .agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
            .select(F.lit(f"unique_{table}_{column}").alias("test_name"), "failures")
        )
    for child, column, parent, field in RELATIONSHIP_TESTS:
        parts.append(
            count_unmatched(marts[child], column, marts[parent], field)
            .select(F.lit(f"relationships_{child}_{column}").alias("test_name"), "failures")
        )
    return reduce(DataFrame.unionByName, parts).withColumn("passed", c("failures") == 0)


# Source database constraints, restated over silver.
LENGTH_LIMITS = {
    "customers": {"customer_name": 100, "email": 150, "city": 60},
    "products": {"product_name": 120, "category": 60},
    "orders": {"status": 20},
    "payments": {"method": 20},
}
RANGE_RULES = {
    "products": lambda: c("unit_price") >= 0,
    "order_items": lambda: (c("item_price") >= 0) & (c("quantity") > 0),
    "payments": lambda: c("amount") >= 0,
}
# Allowed values as the source declares them, exact case.
ORDER_STATUSES = ("Placed", "Shipped", "Delivered", "Cancelled", "Returned")
PAYMENT_METHODS = ("UPI", "Credit Card", "Debit Card", "Net Banking", "Wallet", "COD")
ALLOWED_VALUES = {"orders": ("status", ORDER_STATUSES), "payments": ("method", PAYMENT_METHODS)}
# (child table, column, parent table, parent column)
FOREIGN_KEYS = (
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("payments", "order_id", "orders", "order_id"),
)
CONSTRAINED_TABLES = ("customers", "products", "orders", "order_items", "payments")


@dataclass(frozen=True)
class _RowRule:
    name: str
    violated: Column


def _row_rules(table: str, df: DataFrame) -> list[_RowRule]:
    rules = [_RowRule("not_null", reduce(lambda a, b: a | b, [c(x).isNull() for x in df.columns]))]
    if table in LENGTH_LIMITS:
        over = [F.coalesce(F.char_length(c(col)) > limit, F.lit(False)) for col, limit in LENGTH_LIMITS[table].items()]
        rules.append(_RowRule("length", reduce(lambda a, b: a | b, over)))
    if table in RANGE_RULES:
        rules.append(_RowRule("range", ~F.coalesce(RANGE_RULES[table](), F.lit(True))))
    if table in ALLOWED_VALUES:
        col, values = ALLOWED_VALUES[table]
        rules.append(_RowRule("allowed", ~F.coalesce(c(col).isin(list(values)), F.lit(True))))
    return rules


def source_constraint_check(silver: dict[str, DataFrame]) -> DataFrame:
    """(rule, failures, passed) per '<table>.<rule>' source constraint.

    A NULL value fails only the not-null rule; range, length and allowed-value
    rules judge the values that are present."""
    parts = []
    for table in CONSTRAINED_TABLES:
        df = silver[table]
        rules = _row_rules(table, df)
        wide = df.agg(*[F.count_if(r.violated).alias(f"r{i}") for i, r in enumerate(rules)])
        pairs = ", ".join(f"'{table}.{r.name}', r{i}" for i, r in enumerate(rules))
        parts.append(wide.select(F.expr(f"stack({len(rules)}, {pairs}) as (rule, failures)")))
    customers = silver["customers"]
    dup_emails = check_unique(customers, "email")
    parts.append(
        customers.join(dup_emails.select(c("value").alias("email")), "email", "left_semi")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("customers.email_unique").alias("rule"), "failures")
    )
    for child, column, parent, field in FOREIGN_KEYS:
        parts.append(
            count_unmatched(silver[child], column, silver[parent], field)
            .select(F.lit(f"{child}.fk_{column}").alias("rule"), "failures")
        )
    return reduce(DataFrame.unionByName, parts).select(
        "rule", c("failures").cast("bigint").alias("failures"), (c("failures") == 0).alias("passed")
    )


def gate(results: DataFrame, name_column: str, check_name: str) -> DataFrame:
    """Raise when any result row has passed = false; return the results otherwise.
    Only the failing rule names reach the driver."""
    failing = [r[0] for r in results.where(~c("passed")).select(name_column).collect()]
    if failing:
        raise CheckFailed(f"check {check_name} failed: {', '.join(sorted(failing))}")
    return results
