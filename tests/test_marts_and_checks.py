"""Star schema, reports and data checks on small handmade rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tillpoint.operators import CheckFailed, duplicate_key_count
from tillpoint.plans import gold, quality, reports
from tillpoint.streaming.operations import freshness, freshness_gate

D = dt.date(2025, 3, 1)


def _frames(spark):
    items = spark.createDataFrame(
        [(1, 10, 100, 3, Decimal("10.00")), (2, 10, 200, 1, Decimal("0.00")), (3, 99, 100, 1, Decimal("1.00")), (4, 11, 300, 2, Decimal("5.00"))],
        "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, item_price decimal(10,2)",
    )
    orders = spark.createDataFrame([(10, 1, D, "Delivered"), (11, 2, D, "Cancelled")], "order_id bigint, customer_id bigint, order_date date, status string")
    products = spark.createDataFrame(
        [(100, "Kiro", "Audio", Decimal("12.00")), (200, "Nova", "audio", Decimal("3.00"))],
        "product_id bigint, product_name string, category string, unit_price decimal(10,2)",
    )
    prices = spark.createDataFrame(
        [(100, "Kiro", "S", Decimal("6.50"), D), (300, "X", "S", Decimal("1.00"), D), (300, "X", "S", Decimal("2.00"), D), (None, "Y", "S", Decimal("1.00"), D)],
        "product_id int, product_name string, supplier_name string, supplier_cost decimal(18,2), effective_date date",
    )
    return items, orders, products, prices


def test_sales_enriched_joins(spark):
    enriched = gold.sales_enriched(*_frames(spark))
    rows = enriched.collect()
    assert sorted(r.order_item_id for r in rows) == [1, 2, 4, 4]
    unknown = [r for r in rows if r.order_item_id == 4]
    assert all(r.product_name is None for r in unknown)
    assert [f.dataType.simpleString() for f in enriched.schema.fields if f.name == "gross_revenue"] == ["decimal(14,2)"]


def test_fact_sales_profit_and_margin(spark):
    fact = {r.order_item_id: r for r in gold.fact_sales(gold.sales_enriched(*_frames(spark))).collect()}
    r = fact[1]
    assert (r.gross_revenue, r.gross_profit, r.gross_margin_pct) == (Decimal("30.00"), Decimal("10.50"), Decimal("35.00"))
    assert fact[2].gross_profit is None and fact[2].gross_margin_pct is None


def test_margin_rounds_half_away_from_zero(spark):
    enriched = spark.createDataFrame(
        [(1, 1, 1, 1, D, "Placed", 1, Decimal("3.00"), Decimal("3.00"), Decimal("1.00")), (2, 1, 1, 1, D, "Placed", 1, Decimal("8.00"), Decimal("8.00"), Decimal("8.02"))],
        "order_item_id bigint, order_id bigint, customer_id bigint, product_id bigint, order_date date, status string, quantity bigint, item_price decimal(10,2), gross_revenue decimal(14,2), supplier_cost decimal(18,2)",
    )
    got = {r.order_item_id: r.gross_margin_pct for r in gold.fact_sales(enriched).collect()}
    assert got == {1: Decimal("66.67"), 2: Decimal("-0.25")}


def test_dim_date_calendar(spark):
    dates = gold.dim_date(spark)
    assert dates.count() == 1096
    first = dates.orderBy("date_day").first()
    assert (first.day_of_week, first.day_name, first.month_name, first.quarter) == (2, "Monday", "January", 1)
    sunday = dates.where("date_day = DATE'2024-01-07'").first()
    assert sunday.day_of_week == 1


def test_reports_exclude_cancelled_and_keep_null_status(spark):
    fact = gold.fact_sales(gold.sales_enriched(*_frames(spark)))
    kpi = reports.sales_kpis(fact).collect()[0]
    assert kpi.line_count == 2 and kpi.gross_revenue == Decimal("30.00")
    assert kpi.cost_of_goods == Decimal("19.50") and kpi.rows_with_cost == 1
    rec = reports.reconcile_sales(fact).collect()[0]
    assert rec.difference == rec.gross_revenue - rec.cost_of_goods - rec.gross_profit


def test_top_n_ranks_and_ties(spark):
    from tillpoint.operators import top_n
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(3, 5), (1, 5), (2, 9), (4, 1)], "id int, v int")
    got = [(r.rank, r.id) for r in top_n(df, 3, [F.col("v").desc(), F.col("id").asc()]).collect()]
    assert got == [(1, 2), (2, 1), (3, 3)]


def test_duplicate_keys_count_nulls(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "k int")
    r = duplicate_key_count(df, "k").collect()[0]
    assert (r.total_rows, r.duplicate_keys) == (3, 2)


def test_mart_tests_pass_on_clean_marts_and_fail_on_faults(spark):
    # Made-up customers, products and spend lines for the test.
    items, orders, products, prices = _frames(spark)
    enriched = gold.sales_enriched(items, orders, products, prices)
    customers = spark.createDataFrame([(1, "A", "a@x", "Pune", D, None)], "customer_id bigint, customer_name string, email string, city string, signup_date date, updated_at timestamp")
    spend = spark.createDataFrame([(D, "Search", "c", Decimal("1.00"), 1), (None, "Search", "c", None, 1)], "spend_date date, channel string, campaign string, spend_amount decimal(14,2), clicks int")
    marts = {
        "fact_sales": gold.fact_sales(enriched),
        "dim_customer": gold.dim_customer(customers),
        "dim_product": gold.dim_product(products, prices),
        "dim_date": gold.dim_date(spark),
        "fact_marketing_spend": spend,
    }
    results = {r.test_name: r.failures for r in quality.mart_tests(marts).collect()}
    ids = [r.order_item_id for r in marts["fact_sales"].collect()]
    expected_repeats = len({i for i in ids if ids.count(i) > 1})
    assert len(results) == 18
    assert results["not_null_fact_marketing_spend_spend_date"] == 1
    assert results["relationships_fact_sales_product_id"] == 2  # items 4 (product 300) twice
    assert results["unique_fact_sales_order_item_id"] == expected_repeats
    assert results["relationships_fact_sales_customer_id"] == 2
    refs = quality.not_null_failures(marts).collect()
    assert [(r.table_name, r.column_name, r.row_ref) for r in refs] == [
        ("fact_marketing_spend", "spend_date", "NULL|Search"),
        ("fact_marketing_spend", "spend_amount", "NULL|Search"),
    ]
    with pytest.raises(CheckFailed, match="mart_tests"):
        quality.gate(quality.mart_tests(marts), "test_name", "mart_tests")


def test_freshness_gate_edges(spark):
    now = dt.datetime(2025, 12, 1, 12, 0, tzinfo=dt.timezone.utc)
    ev = spark.createDataFrame([(now - dt.timedelta(hours=2),)], "event_ts timestamp")
    assert freshness(ev, now).first().passed
    old = spark.createDataFrame([(now - dt.timedelta(hours=2, microseconds=1),)], "event_ts timestamp")
    assert not freshness(old, now).first().passed
    empty = spark.createDataFrame([], "event_ts timestamp")
    with pytest.raises(CheckFailed, match="freshness_gate"):
        freshness_gate(empty, now)
    future = spark.createDataFrame([(now + dt.timedelta(hours=5),)], "event_ts timestamp")
    assert freshness_gate(future, now).first().passed


def test_source_constraints(spark):
    # Made-up silver rows, each breaking one declared constraint.
    s = {
        "customers": spark.createDataFrame([(1, "A", "a@x", "Pune", D, None), (2, "B" * 101, "a@x", "Goa", D, None)], "customer_id bigint, customer_name string, email string, city string, signup_date date, updated_at timestamp"),
        "products": spark.createDataFrame([(1, "p", "c", Decimal("1.00"), None)], "product_id bigint, product_name string, category string, unit_price decimal(10,2), updated_at timestamp"),
        "orders": spark.createDataFrame([(1, 3, D, "Shipped", Decimal("1.00"), None, None), (2, 1, D, "shipped", Decimal("1.00"), None, None)], "order_id bigint, customer_id bigint, order_date date, status string, order_amount decimal(12,2), created_at timestamp, updated_at timestamp"),
        "order_items": spark.createDataFrame([(1, 1, 9, 1, Decimal("1.00"), None)], "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, item_price decimal(10,2), created_at timestamp"),
        "payments": spark.createDataFrame([(1, 5, Decimal("1.00"), "COD", None, None)], "payment_id bigint, order_id bigint, amount decimal(12,2), method string, paid_at timestamp, updated_at timestamp"),
    }
    got = {r.rule: r.failures for r in quality.source_constraint_check(s).collect()}
    assert got["customers.email_unique"] == 2
    assert got["customers.length"] == 1
    assert got["orders.allowed"] == 1
    assert got["orders.fk_customer_id"] == 1
    assert got["order_items.fk_product_id"] == 1
    assert got["payments.fk_order_id"] == 1
    assert got["customers.not_null"] == 2


def test_preview_orders_and_labels(spark):
    from pyspark.sql import functions as F

    from tillpoint.operators import preview

    df = spark.createDataFrame([(3,), (1,), (2,)], "id int")
    rows = preview(df, 2, [F.col("id")], label="t").collect()
    assert [(r.table_name, r.id) for r in rows] == [("t", 1), ("t", 2)]
    assert preview(df, 5).count() == 3


def test_revenue_trend_grains(spark):
    fact = gold.fact_sales(gold.sales_enriched(*_frames(spark)))
    dates = gold.dim_date(spark)
    month = reports.revenue_trend(fact, dates, "month").collect()
    quarter = reports.revenue_trend(fact, dates, "quarter").collect()
    year = reports.revenue_trend(fact, dates, "year").collect()
    assert [(r.year, r.month) for r in month] == [(2025, 3)]
    assert [(r.year, r.quarter, r.gross_revenue) for r in quarter] == [(2025, 1, Decimal("30.00"))]
    assert [(r.year, r.line_count) for r in year] == [(2025, 2)]


def test_null_status_fails_only_the_not_null_rule(spark):
    rules = quality._row_rules("orders", df := spark.createDataFrame([(None,), ("Placed",), ("Lost",)], "status string"))
    failures = {r.name: df.where(r.violated).count() for r in rules}
    assert failures == {"not_null": 1, "length": 0, "allowed": 1}
