"""Silver cleaning rules on small handmade bronze rows."""

import datetime as dt
from decimal import Decimal

from tillpoint.plans import silver
from tillpoint.plans.bronze import rescued_id_report

T0 = dt.datetime(2025, 1, 1, 10, 0, tzinfo=dt.timezone.utc)

CUSTOMER_SCHEMA = (
    "customer_id bigint, customer_name string, email string, city string, signup_date string, "
    "updated_at timestamp, _rescued_data string, ingest_date date"
)


def customers(spark, rows):
    """Bronze customer rows; names, emails and cities in these tests are made up."""
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_customer_text_is_tidied(spark):
    df = customers(spark, [(None, "  Asha  ", " A@X.COM ", " nEW dELHI ", "2024-03-05", T0, '{"customer_id":"7"}', dt.date(2025, 1, 2))])
    row = silver.clean_customers(df).collect()[0]
    assert row.customer_id == 7
    assert (row.customer_name, row.email, row.city) == ("Asha", "a@x.com", "New Delhi")
    assert row.signup_date == dt.date(2024, 3, 5)


def test_title_case_keeps_hyphen_and_apostrophe_words(spark):
    df = customers(spark, [(1, "n", "e", "hollin-on-tyde", None, T0, None, dt.date(2025, 1, 2)), (2, "n", "e", "o'brien  bay", None, T0, None, dt.date(2025, 1, 2))])
    cities = {r.customer_id: r.city for r in silver.clean_customers(df).collect()}
    assert cities == {1: "Hollin-on-tyde", 2: "O'brien  Bay"}


def test_other_date_layouts_are_null(spark):
    df = customers(spark, [(i, "n", "e", "c", s, T0, None, dt.date(2025, 1, 2)) for i, s in enumerate(["05/01/2025", "2025/01/05", "2025-02-30", "2025-1-5"], 1)])
    assert all(r.signup_date is None for r in silver.clean_customers(df).collect())


def test_json_id_wins_and_junk_falls_back(spark):
    rows = [
        (5, "a", "e", "c", None, T0, '{"customer_id":42}', dt.date(2025, 1, 2)),
        (6, "b", "e", "c", None, T0, '{"customer_id":"43x"}', dt.date(2025, 1, 2)),
        (None, "c", "e", "c", None, T0, '{"customer_id":"-9"}', dt.date(2025, 1, 2)),
        (None, "d", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
    ]
    ids = sorted(r.customer_id for r in silver.clean_customers(customers(spark, rows)).collect())
    assert ids == [-9, 6, 42]


def test_rescued_report_counts_each_source(spark):
    rows = [
        (5, "a", "e", "c", None, T0, '{"customer_id":42}', dt.date(2025, 1, 2)),
        (6, "b", "e", "c", None, T0, '{"customer_id":"43x"}', dt.date(2025, 1, 2)),
        (None, "c", "e", "c", None, T0, '{"customer_id":"9"}', dt.date(2025, 1, 2)),
        (None, "d", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
    ]
    r = rescued_id_report(customers(spark, rows), "raw_customers", ("customer_id",)).collect()[0]
    assert (r.rows, r.via_json, r.via_typed, r.missing, r.conflicting) == (4, 2, 1, 1, 1)


def test_newest_version_wins_null_stamp_lowest_ties_deterministic(spark):
    rows = [
        (1, "old", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
        (1, "new", "e", "c", None, T0 + dt.timedelta(hours=1), None, dt.date(2025, 1, 3)),
        (1, "nul", "e", "c", None, None, None, dt.date(2025, 1, 4)),
        (2, "bbb", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
        (2, "aaa", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
        (2, "bbb", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
    ]
    names = {r.customer_id: r.customer_name for r in silver.clean_customers(customers(spark, rows)).collect()}
    assert names == {1: "new", 2: "bbb"}


ITEM_SCHEMA = "order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, item_price decimal(10,2), created_at timestamp, _rescued_data string, ingest_date date"


def test_item_rules_keep_only_positive_quantity_and_non_negative_price(spark):
    d = dt.date(2025, 1, 2)
    rows = [
        (1, 1, 1, 0, Decimal("5.00"), T0, None, d),
        (2, 1, 1, 1, Decimal("-1.00"), T0, None, d),
        (3, 1, 1, 1, None, T0, None, d),
        (4, 1, 1, 1, Decimal("0.00"), T0, None, d),
    ]
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    assert [r.order_item_id for r in silver.clean_order_items(df).collect()] == [4]
    rejects = {(r.rule): r.rejected for r in silver.reject_counts(silver.rejected_rows(df, silver.ORDER_ITEMS)).collect()}
    assert rejects == {"bad_quantity": 1, "negative_value": 1, "missing_value": 1}


PAYMENT_SCHEMA = "payment_id bigint, order_id bigint, amount decimal(12,2), method string, paid_at timestamp, updated_at timestamp, _rescued_data string, ingest_date date"


def test_invalid_newest_payment_lets_older_valid_win(spark):
    d = dt.date(2025, 1, 2)
    rows = [
        (1, 9, Decimal("10.00"), " UPI ", T0, T0, None, d),
        (1, 9, Decimal("-1.00"), "UPI", T0, T0 + dt.timedelta(hours=1), None, d),
    ]
    row = silver.clean_payments(spark.createDataFrame(rows, PAYMENT_SCHEMA)).collect()[0]
    assert (row.amount, row.method) == (Decimal("10.00"), "UPI")


def test_order_status_normalised_and_null_kept(spark):
    schema = "order_id bigint, customer_id bigint, order_date string, status string, order_amount decimal(12,2), created_at timestamp, updated_at timestamp, _rescued_data string, ingest_date date"
    d = dt.date(2025, 1, 2)
    rows = [
        (1, 3, "2025-01-01", "  sHiPpEd", Decimal("1.00"), T0, T0, None, d),
        (2, None, "2025/01/01", None, None, T0, T0, '{"order_id":2,"customer_id":"77"}', d),
    ]
    got = {r.order_id: r for r in silver.clean_orders(spark.createDataFrame(rows, schema)).collect()}
    assert got[1].status == "Shipped" and got[1].order_date == dt.date(2025, 1, 1)
    assert got[2].status is None and got[2].order_date is None and got[2].customer_id == 77


def test_flat_files_type_every_line(spark):
    spend = spark.createDataFrame(
        [("2024-05-05", " Search ", "c1", "1,234.50", "10"), ("TBD", "social", "c2", "n/a", "unknown"), ("2024-05-05", " Search ", "c1", "1,234.50", "10")],
        "spend_date string, channel string, campaign string, spend_amount string, clicks string",
    )
    rows = silver.clean_marketing_spend(spend).collect()
    assert len(rows) == 3
    assert rows[0].channel == "Search" and rows[0].spend_amount is None and rows[0].clicks == 10
    assert rows[1].spend_date is None and rows[1].clicks is None
    prices = spark.createDataFrame(
        [("3", " Kiro ", "S1", "945.72", "2024-02-14"), ("P-9", "x", "S1", "0.00", "2024-01-01")],
        "product_id string, product_name string, supplier_name string, supplier_cost string, effective_date string",
    )
    out = silver.clean_supplier_prices(prices).collect()
    assert out[0].product_id == 3 and out[0].product_name == "Kiro" and out[0].supplier_cost == Decimal("945.72")
    assert out[1].product_id is None


def test_current_supplier_price_picks_latest_effective(spark):
    prices = spark.createDataFrame(
        [(1, "p", "s", Decimal("5.00"), dt.date(2024, 1, 1)), (1, "p", "s", Decimal("6.00"), dt.date(2024, 6, 1)), (1, "p", "s", Decimal("6.00"), dt.date(2024, 6, 1)), (None, "q", "s", Decimal("1.00"), None)],
        "product_id int, product_name string, supplier_name string, supplier_cost decimal(18,2), effective_date date",
    )
    assert [r.supplier_cost for r in silver.current_supplier_prices(prices).collect()] == [Decimal("6.00")]
    assert [r.supplier_cost for r in silver.current_supplier_prices(prices, dt.date(2024, 3, 1)).collect()] == [Decimal("5.00")]


def test_json_only_recovery_drops_typed_only_ids(spark):
    rows = [
        (5, "a", "e", "c", None, T0, '{"customer_id":42}', dt.date(2025, 1, 2)),
        (6, "b", "e", "c", None, T0, None, dt.date(2025, 1, 2)),
    ]
    ids = [r.customer_id for r in silver.clean_keyed(customers(spark, rows), silver.CUSTOMERS, fallback=False).collect()]
    assert ids == [42]


def test_quarantine_keeps_original_rows_with_their_rule(spark):
    d = dt.date(2025, 1, 2)
    rows = [
        (None, None, None, 2, Decimal("1.00"), T0, '{"order_item_id":"9x"}', d),
        (1, 1, 1, 0, None, T0, None, d),
        (2, 1, 1, 1, Decimal("1.00"), T0, None, d),
    ]
    df = spark.createDataFrame(rows, ITEM_SCHEMA)
    quarantine = silver.rejected_rows(df, silver.ORDER_ITEMS)
    assert quarantine.columns == ["table_name", "rule", *df.columns]
    got = sorted((r.rule, r._rescued_data, r.item_price) for r in quarantine.collect())
    assert got == [("missing_id", '{"order_item_id":"9x"}', Decimal("1.00")), ("missing_value", None, None)]
