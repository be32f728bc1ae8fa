"""Joins that split hot keys, and comparing tables by digests."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows
from tillpoint.operators import hot_keys, left_join_spread, rows_differing, table_digest
from tillpoint.plans import gold


@pytest.fixture
def shuffled_joins(spark):
    """Joins as they run on tables too large to broadcast."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_no_task_holds_a_whole_hot_product(spark, shuffled_joins):
    """Product 0 has half of all sales; product 1 has two price lines, product 2 none."""
    product = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 199).cast("bigint")
    items = spark.range(40_000).select(
        F.col("id").alias("order_item_id"), (F.col("id") / 4).cast("bigint").alias("order_id"), product.alias("product_id"),
        F.lit(1).alias("quantity"), F.lit("2.00").cast("decimal(10,2)").alias("item_price"),
    )
    orders = spark.range(10_000).selectExpr("id AS order_id", "id AS customer_id", "DATE'2024-01-01' AS order_date", "'Placed' AS status")
    prices = [(k, "s", 1.0) for k in range(199) if k != 2] + [(1, "t", 2.0), (None, "u", 3.0)]
    prices = spark.createDataFrame(prices, "product_id int, supplier_name string, supplier_cost double")
    hot = hot_keys(items, "product_id", rows_per_task=500)
    assert [r.hot_key for r in hot.collect()] == [0]

    spread = gold.sales_lines(items, orders, prices, hot)
    sizes = sorted(r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect())
    assert sizes[-1] < 2 * sizes[len(sizes) // 2]
    assert rows(spread.collect()) == rows(gold.sales_lines(items, orders, prices).collect())


def test_spread_join_keeps_null_keys(spark):
    left = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 6)], "id int, k int")
    lookup = spark.createDataFrame([(5, "a"), (5, "b"), (None, "c")], "key int, v string")
    joined = left_join_spread(left, lookup, "k", "key", "id", hot_keys(left, "k", rows_per_task=1))
    assert sorted((r.id, r.v or "") for r in joined.collect()) == [(1, "a"), (1, "b"), (2, "a"), (2, "b"), (3, ""), (4, "")]


ROWS = st.lists(st.tuples(st.sampled_from([None, 0, 1, 2]), st.sampled_from([None, "", "x"])), max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS, ROWS)
def test_every_difference_is_found(spark, a, b):
    first, second = (spark.createDataFrame(x, "k int, v string") for x in (a, b))
    found = {(r.k, r.v): (r.only_first, r.only_second) for r in rows_differing(first, second, buckets=3).collect()}
    more = {row: a.count(row) - b.count(row) for row in {*a, *b}}
    assert found == {row: (max(n, 0), max(-n, 0)) for row, n in more.items() if n}


def test_digest_ignores_order_but_not_the_place_of_nulls(spark):
    digest = lambda data: sorted(table_digest(spark.createDataFrame(data, "a int, b int"), 1).collect())
    assert digest([(1, 2), (3, None)]) == digest([(3, None), (1, 2)])
    assert digest([(3, None)]) != digest([(None, 3)])
    assert digest([(1, 2)]) != digest([(1, 2), (1, 2)])
