"""Reference SQL in DuckDB's dialect, stating what the jobs return.

Each constant is the whole result of one job over the source tables, which
are registered as views under their own names (``raw_orders``, ...). They
restate the rules independently of the Spark code, so the test-suite can
compare the two. Fragments shared by several statements are built once below.
"""

from __future__ import annotations


def _json_text(field: str) -> str:
    return f"json_extract_string(_rescued_data, '$.{field}')"


def _recover(field: str) -> str:
    text = _json_text(field)
    return f"coalesce(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS BIGINT) END, CAST({field} AS BIGINT))"


def _title(x: str) -> str:
    return f"array_to_string(list_transform(string_split(trim({x}), ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')"


def _date(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END"


def _decimal(x: str, p: int, s: int) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({x} AS DECIMAL({p},{s})) END"


def _integer(x: str, kind: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {kind}) END"


def _latest(key: str, order: list[str]) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in order)}) = 1"


TYPED_CUSTOMERS = f"""SELECT {_recover('customer_id')} AS customer_id, trim(customer_name) AS customer_name,
  lower(trim(email)) AS email, {_title('city')} AS city, {_date('signup_date')} AS signup_date, updated_at
  FROM raw_customers"""
TYPED_PRODUCTS = f"""SELECT {_recover('product_id')} AS product_id, trim(product_name) AS product_name,
  trim(category) AS category, CAST(unit_price AS DECIMAL(10,2)) AS unit_price, updated_at FROM raw_products"""
TYPED_ORDERS = f"""SELECT {_recover('order_id')} AS order_id, {_recover('customer_id')} AS customer_id,
  {_date('order_date')} AS order_date, {_title('status')} AS status,
  CAST(order_amount AS DECIMAL(12,2)) AS order_amount, created_at, updated_at FROM raw_orders"""
TYPED_ORDER_ITEMS = f"""SELECT {_recover('order_item_id')} AS order_item_id, {_recover('order_id')} AS order_id,
  {_recover('product_id')} AS product_id, {_recover('quantity')} AS quantity,
  CAST(item_price AS DECIMAL(10,2)) AS item_price, created_at FROM raw_order_items"""
TYPED_PAYMENTS = f"""SELECT {_recover('payment_id')} AS payment_id, {_recover('order_id')} AS order_id,
  CAST(amount AS DECIMAL(12,2)) AS amount, trim(method) AS method, paid_at, updated_at FROM raw_payments"""

CLEAN_CUSTOMERS_SQL = f"""SELECT * FROM ({TYPED_CUSTOMERS}) WHERE customer_id IS NOT NULL
{_latest('customer_id', ['updated_at', 'customer_name', 'email', 'city', 'signup_date'])}"""
CLEAN_PRODUCTS_SQL = f"""SELECT * FROM ({TYPED_PRODUCTS})
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND unit_price IS NOT NULL AND unit_price >= 0
{_latest('product_id', ['updated_at', 'product_name', 'category', 'unit_price'])}"""
CLEAN_ORDERS_SQL = f"""SELECT * FROM ({TYPED_ORDERS}) WHERE order_id IS NOT NULL
{_latest('order_id', ['updated_at', 'customer_id', 'order_date', 'status', 'order_amount', 'created_at'])}"""
CLEAN_ORDER_ITEMS_SQL = f"""SELECT * FROM ({TYPED_ORDER_ITEMS})
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity IS NOT NULL AND quantity > 0 AND item_price IS NOT NULL AND item_price >= 0
{_latest('order_item_id', ['created_at', 'order_id', 'product_id', 'quantity', 'item_price'])}"""
CLEAN_PAYMENTS_SQL = f"""SELECT * FROM ({TYPED_PAYMENTS})
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND method IS NOT NULL AND amount IS NOT NULL AND amount >= 0
{_latest('payment_id', ['updated_at', 'order_id', 'amount', 'method', 'paid_at'])}"""
CLEAN_MARKETING_SPEND_SQL = f"""SELECT {_date('spend_date')} AS spend_date, trim(channel) AS channel, trim(campaign) AS campaign,
  {_decimal('spend_amount', 18, 2)} AS spend_amount, {_integer('clicks', 'INTEGER')} AS clicks FROM marketing_spend"""
CLEAN_SUPPLIER_PRICES_SQL = f"""SELECT {_integer('product_id', 'INTEGER')} AS product_id, trim(product_name) AS product_name,
  trim(supplier_name) AS supplier_name, {_decimal('supplier_cost', 18, 2)} AS supplier_cost,
  {_date('effective_date')} AS effective_date FROM supplier_price_list"""
CURRENT_SUPPLIER_PRICES_SQL = f"""SELECT * FROM ({CLEAN_SUPPLIER_PRICES_SQL}) WHERE product_id IS NOT NULL
{_latest('product_id', ['effective_date', 'product_name', 'supplier_name', 'supplier_cost'])}"""

SALES_ENRICHED_SQL = f"""WITH items AS ({CLEAN_ORDER_ITEMS_SQL}), orders_c AS ({CLEAN_ORDERS_SQL}),
products_c AS ({CLEAN_PRODUCTS_SQL}), prices AS ({CLEAN_SUPPLIER_PRICES_SQL})
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, o.status, i.quantity, i.item_price,
  CAST(i.quantity * i.item_price AS DECIMAL(14,2)) AS gross_revenue, p.product_name, p.category, p.unit_price,
  s.supplier_name, s.supplier_cost
FROM items i JOIN orders_c o ON o.order_id = i.order_id
LEFT JOIN products_c p ON p.product_id = i.product_id
LEFT JOIN prices s ON CAST(s.product_id AS BIGINT) = i.product_id"""

# Margin rounded half away from zero with integer cents, so no float enters.
FACT_SALES_SQL = f"""WITH e AS ({SALES_ENRICHED_SQL}), f AS (
  SELECT order_item_id, order_id, customer_id, product_id, order_date, status, quantity, item_price, gross_revenue, supplier_cost,
    CASE WHEN supplier_cost IS NOT NULL THEN CAST(gross_revenue - quantity * supplier_cost AS DECIMAL(14,2)) END AS gross_profit
  FROM e)
SELECT *, CASE WHEN gross_profit IS NOT NULL AND gross_revenue <> 0 THEN CAST(CAST(
    sign(CAST(gross_profit * 100 AS BIGINT)) * sign(CAST(gross_revenue * 100 AS BIGINT))
    * ((abs(CAST(gross_profit * 100 AS HUGEINT)) * 20000 + abs(CAST(gross_revenue * 100 AS HUGEINT)))
       // (2 * abs(CAST(gross_revenue * 100 AS HUGEINT))))
  AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) END AS gross_margin_pct
FROM f"""

DIM_PRODUCT_SQL = f"""WITH p AS ({CLEAN_PRODUCTS_SQL}), s AS ({CLEAN_SUPPLIER_PRICES_SQL})
SELECT p.product_id, p.product_name, p.category, p.unit_price, s.supplier_cost,
  CAST(p.unit_price - s.supplier_cost AS DECIMAL(19,2)) AS unit_margin
FROM p LEFT JOIN s ON CAST(s.product_id AS BIGINT) = p.product_id"""
DIM_CUSTOMER_SQL = CLEAN_CUSTOMERS_SQL
FACT_MARKETING_SPEND_SQL = f"""SELECT spend_date, channel, campaign, CAST(spend_amount AS DECIMAL(14,2)) AS spend_amount, clicks
FROM ({CLEAN_MARKETING_SPEND_SQL})"""

KEPT = "(status IS NULL OR status <> 'Cancelled')"
COST = "sum(CASE WHEN supplier_cost IS NOT NULL THEN quantity * supplier_cost END)"

SALES_KPIS_SQL = f"""SELECT count(*) AS line_count, sum(gross_revenue) AS gross_revenue, {COST} AS cost_of_goods,
  sum(gross_profit) AS gross_profit, count(supplier_cost) AS rows_with_cost FROM ({FACT_SALES_SQL}) WHERE {KEPT}"""
SALES_KPIS_BY_STATUS_SQL = f"""SELECT status, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
  sum(gross_revenue) AS gross_revenue, sum(gross_profit) AS gross_profit FROM ({FACT_SALES_SQL}) GROUP BY status"""
RECONCILE_SALES_SQL = f"""SELECT count(*) AS fact_rows, count(supplier_cost) AS rows_with_cost,
  count(supplier_cost) / count(*) AS cost_completeness, sum(gross_revenue) AS gross_revenue, {COST} AS cost_of_goods,
  sum(gross_profit) AS gross_profit,
  coalesce(sum(gross_revenue), 0) - coalesce({COST}, 0) - coalesce(sum(gross_profit), 0) AS difference
FROM ({FACT_SALES_SQL})"""
MONTHLY_REVENUE_TREND_SQL = f"""SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  sum(gross_revenue) AS gross_revenue, count(*) AS line_count
FROM ({FACT_SALES_SQL}) WHERE {KEPT} AND order_date BETWEEN DATE '2024-01-01' AND DATE '2026-12-31' GROUP BY ALL"""
REVENUE_BY_CATEGORY_SQL = f"""SELECT category, sum(gross_revenue) AS gross_revenue, sum(quantity) AS units
FROM ({SALES_ENRICHED_SQL}) WHERE {KEPT} GROUP BY category"""
REVENUE_TREND_BY_CATEGORY_MONTH_SQL = f"""SELECT category, CAST(year(order_date) AS INTEGER) AS year,
  CAST(month(order_date) AS INTEGER) AS month, sum(gross_revenue) AS gross_revenue, sum(quantity) AS units
FROM ({SALES_ENRICHED_SQL}) WHERE {KEPT} AND order_date IS NOT NULL GROUP BY ALL"""
CUSTOMER_PERFORMANCE_SQL = f"""WITH f AS ({FACT_SALES_SQL}), d AS ({CLEAN_CUSTOMERS_SQL}),
agg AS (SELECT customer_id, count(DISTINCT order_id) AS order_count, count(*) AS line_count,
  sum(gross_revenue) AS gross_revenue, sum(gross_profit) AS gross_profit FROM f WHERE {KEPT} GROUP BY customer_id)
SELECT agg.customer_id, d.city, order_count, line_count, gross_revenue, gross_profit
FROM agg LEFT JOIN d ON d.customer_id = agg.customer_id"""
PRODUCT_PROFITABILITY_SQL = f"""SELECT product_id, sum(quantity) AS units, sum(gross_revenue) AS gross_revenue,
  {COST} AS cost_of_goods, sum(gross_profit) AS gross_profit, count(*) FILTER (WHERE supplier_cost IS NULL) AS rows_without_cost
FROM ({FACT_SALES_SQL}) WHERE {KEPT} GROUP BY product_id"""
TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH r AS (SELECT product_id, sum(gross_revenue) AS gross_revenue
  FROM ({FACT_SALES_SQL}) WHERE {KEPT} GROUP BY product_id),
ranked AS (SELECT CAST(row_number() OVER (ORDER BY gross_revenue DESC, product_id ASC) AS INTEGER) AS rank, * FROM r)
SELECT rank, ranked.product_id, p.product_name, ranked.gross_revenue
FROM ranked LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.product_id = ranked.product_id WHERE rank <= 10"""
TOP_CITIES_BY_REVENUE_SQL = f"""WITH r AS (SELECT d.city, sum(f.gross_revenue) AS gross_revenue
  FROM ({FACT_SALES_SQL}) f JOIN ({CLEAN_CUSTOMERS_SQL}) d ON d.customer_id = f.customer_id
  WHERE (f.status IS NULL OR f.status <> 'Cancelled') GROUP BY d.city)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY gross_revenue DESC, city ASC) AS INTEGER) AS rank, city, gross_revenue FROM r)
WHERE rank <= 10"""
MARKETING_SPEND_BY_CHANNEL_MONTH_SQL = f"""SELECT channel, CAST(year(spend_date) AS INTEGER) AS year, CAST(month(spend_date) AS INTEGER) AS month,
  sum(spend_amount) AS spend, sum(clicks) AS clicks,
  CASE WHEN sum(clicks) <> 0 THEN CAST(sum(spend_amount) AS DOUBLE) / sum(clicks) END AS cost_per_click
FROM ({FACT_MARKETING_SPEND_SQL}) WHERE spend_date IS NOT NULL GROUP BY ALL"""
MONTHLY_SPEND_VS_REVENUE_SQL = f"""WITH s AS (SELECT CAST(year(spend_date) AS INTEGER) AS year, CAST(month(spend_date) AS INTEGER) AS month,
  sum(spend_amount) AS spend FROM ({FACT_MARKETING_SPEND_SQL}) WHERE spend_date IS NOT NULL GROUP BY ALL),
r AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  sum(gross_revenue) AS revenue FROM ({FACT_SALES_SQL}) WHERE {KEPT} AND order_date IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.year, r.year) AS year, coalesce(s.month, r.month) AS month, spend, revenue,
  CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS revenue_per_spend
FROM s FULL JOIN r ON s.year = r.year AND s.month = r.month"""
RETURNS_REPORT_SQL = f"""SELECT product_id,
  sum(quantity) FILTER (WHERE status = 'Returned') AS returned_units,
  sum(gross_revenue) FILTER (WHERE status = 'Returned') AS returned_revenue,
  sum(quantity) FILTER (WHERE {KEPT}) AS sold_units,
  CAST(sum(quantity) FILTER (WHERE status = 'Returned') AS DOUBLE) / sum(quantity) FILTER (WHERE {KEPT}) AS return_rate
FROM ({FACT_SALES_SQL}) GROUP BY product_id HAVING count(*) FILTER (WHERE status = 'Returned') > 0"""
PAYMENT_METHOD_MIX_SQL = f"""SELECT method, count(*) AS payments, sum(amount) AS amount, count(DISTINCT order_id) AS orders
FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY method"""

FULL_EXTRACT_SQL = "SELECT * FROM raw_customers"
INCREMENTAL_EXTRACT_SQL = "SELECT * FROM raw_orders WHERE updated_at > TIMESTAMPTZ '2025-12-01 02:00:00+00'"
MAP_SOURCE_COLUMNS_SQL = """SELECT TRY_CAST(product_id AS INTEGER) AS product_id, product_name, category,
  CAST(unit_price AS DECIMAL(10,2)) AS unit_price, updated_at FROM raw_products"""


def _dup_counts(layer: str, table: str, key: str, body: str) -> str:
    return f"SELECT '{layer}' AS layer, '{table}' AS table_name, count(*) AS total_rows, count(*) - count(DISTINCT {key}) AS duplicate_keys FROM ({body})"


DUPLICATE_KEY_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _dup_counts("bronze", "customers", "customer_id", TYPED_CUSTOMERS),
        _dup_counts("bronze", "products", "product_id", TYPED_PRODUCTS),
        _dup_counts("bronze", "orders", "order_id", TYPED_ORDERS),
        _dup_counts("bronze", "order_items", "order_item_id", TYPED_ORDER_ITEMS),
        _dup_counts("bronze", "payments", "payment_id", TYPED_PAYMENTS),
        _dup_counts("silver", "customers", "customer_id", CLEAN_CUSTOMERS_SQL),
        _dup_counts("silver", "products", "product_id", CLEAN_PRODUCTS_SQL),
        _dup_counts("silver", "orders", "order_id", CLEAN_ORDERS_SQL),
        _dup_counts("silver", "order_items", "order_item_id", CLEAN_ORDER_ITEMS_SQL),
        _dup_counts("silver", "payments", "payment_id", CLEAN_PAYMENTS_SQL),
    ]
)


def _rescued_report(table: str, field: str) -> str:
    text = _json_text(field)
    ok = f"(regexp_full_match({text}, '[+-]?[0-9]+') AND TRY_CAST({text} AS BIGINT) IS NOT NULL)"
    typed = f"CAST({field} AS BIGINT)"
    return f"""SELECT '{table}' AS table_name, '{field}' AS field, count(*) AS rows,
  count(*) FILTER (WHERE coalesce({ok}, false)) AS via_json,
  count(*) FILTER (WHERE NOT coalesce({ok}, false) AND {typed} IS NOT NULL) AS via_typed,
  count(*) FILTER (WHERE NOT coalesce({ok}, false) AND {typed} IS NULL) AS missing,
  count(*) FILTER (WHERE coalesce({ok}, false) AND {typed} IS NOT NULL AND TRY_CAST({text} AS BIGINT) <> {typed}) AS conflicting
FROM {table}"""


RECOVER_RESCUED_IDS_SQL = "\nUNION ALL\n".join(
    _rescued_report(t, f)
    for t, fields in (
        ("raw_customers", ["customer_id"]),
        ("raw_products", ["product_id"]),
        ("raw_orders", ["order_id", "customer_id"]),
        ("raw_order_items", ["order_item_id", "order_id", "product_id", "quantity"]),
        ("raw_payments", ["payment_id", "order_id"]),
    )
    for f in fields
)

CLEANING_REJECTS_SQL = f"""SELECT table_name, rule, count(*) AS rejected FROM (
  SELECT 'raw_customers' AS table_name, CASE WHEN customer_id IS NULL THEN 'missing_id' END AS rule FROM ({TYPED_CUSTOMERS})
  UNION ALL
  SELECT 'raw_products', CASE WHEN product_id IS NULL THEN 'missing_id'
    WHEN product_name IS NULL OR category IS NULL THEN 'missing_text' WHEN unit_price IS NULL THEN 'missing_value'
    WHEN unit_price < 0 THEN 'negative_value' END FROM ({TYPED_PRODUCTS})
  UNION ALL
  SELECT 'raw_orders', CASE WHEN order_id IS NULL THEN 'missing_id' END FROM ({TYPED_ORDERS})
  UNION ALL
  SELECT 'raw_order_items', CASE WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL THEN 'missing_id'
    WHEN item_price IS NULL THEN 'missing_value' WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN item_price < 0 THEN 'negative_value' END FROM ({TYPED_ORDER_ITEMS})
  UNION ALL
  SELECT 'raw_payments', CASE WHEN payment_id IS NULL OR order_id IS NULL THEN 'missing_id'
    WHEN method IS NULL THEN 'missing_text' WHEN amount IS NULL THEN 'missing_value'
    WHEN amount < 0 THEN 'negative_value' END FROM ({TYPED_PAYMENTS})
) WHERE rule IS NOT NULL GROUP BY ALL"""

# Order events: JSON kinds decide which values count.
_TEXT_FIELDS = ("event_id", "event_type", "city", "payment_method")
_INT_FIELDS = ("order_id", "customer_id", "product_id", "quantity")
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})'"


def _event_field(name: str) -> str:
    kind = f"json_type(v, '$.{name}')"
    if name in _TEXT_FIELDS:
        return f"CASE WHEN {kind} = 'VARCHAR' THEN json_extract_string(v, '$.{name}') END AS {name}"
    if name in _INT_FIELDS:
        return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(v, '$.{name}') AS INTEGER) END AS {name}"
    return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(v, '$.{name}') AS DOUBLE) END AS {name}"


_TS_TEXT = "CASE WHEN json_type(v, '$.event_ts') = 'VARCHAR' THEN json_extract_string(v, '$.event_ts') END"
PARSED_EVENT_COLUMNS = ", ".join(
    [
        _event_field("event_id"),
        _event_field("event_type"),
        f"CASE WHEN regexp_full_match({_TS_TEXT}, {_ISO}) THEN CAST(TRY_CAST({_TS_TEXT} AS TIMESTAMPTZ) AS TIMESTAMPTZ) END AS event_ts",
        _event_field("order_id"),
        _event_field("customer_id"),
        _event_field("city"),
        _event_field("product_id"),
        _event_field("quantity"),
        _event_field("order_amount"),
        _event_field("payment_method"),
    ]
)
DECODED_EVENTS = """SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN CAST(txt AS JSON) END AS v
FROM (SELECT *, decode(value) AS txt FROM order_events)"""
PARSE_ORDER_EVENTS_SQL = f"SELECT {PARSED_EVENT_COLUMNS} FROM ({DECODED_EVENTS})"
SILVER_EVENTS = f"""SELECT * EXCLUDE (_n, "timestamp", "partition", "offset") FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY "timestamp", "partition", "offset") AS _n
  FROM (SELECT "timestamp", "partition", "offset", {PARSED_EVENT_COLUMNS} FROM ({DECODED_EVENTS}))) WHERE _n = 1"""
EVENT_TYPE_COUNTS_SQL = f"SELECT event_type, count(*) AS events FROM ({SILVER_EVENTS}) GROUP BY event_type"
EVENT_TIME_SPAN_SQL = f"SELECT min(event_ts) AS first_event, max(event_ts) AS latest_event, count(*) AS total_events FROM ({SILVER_EVENTS})"
DUPLICATE_EVENT_IDS_SQL = f"""SELECT event_id, count(*) AS copies, count(DISTINCT txt) AS distinct_values,
  min("timestamp") AS first_received, max("timestamp") AS last_received
FROM (SELECT txt, "timestamp", {_event_field('event_id')} FROM ({DECODED_EVENTS}))
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""
LATE_EVENT_REPORT_SQL = f"""WITH p AS (SELECT topic, "partition", "offset", "timestamp", {PARSED_EVENT_COLUMNS} FROM ({DECODED_EVENTS})),
m AS (SELECT *, max(event_ts) OVER (ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM p)
SELECT topic, "partition", "offset", event_id, event_type, event_ts,
  (epoch_us(mx) - epoch_us(event_ts)) / 1000000.0 AS lag_seconds
FROM m WHERE event_ts IS NOT NULL AND mx IS NOT NULL AND event_ts <= mx - INTERVAL 10 MINUTE"""
REVENUE_WINDOWS_SNAPSHOT_SQL = f"""WITH pay AS (SELECT * FROM ({SILVER_EVENTS}) WHERE event_type = 'payment_received' AND event_ts IS NOT NULL),
w AS (SELECT to_timestamp(floor(epoch_us(event_ts) / 300000000) * 300) AS window_start, count(*) AS orders_paid,
  sum(order_amount) AS revenue FROM pay GROUP BY 1),
latest AS (SELECT date_trunc('millisecond', max(event_ts)) AS m FROM pay)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, orders_paid, revenue,
  window_start + INTERVAL 5 MINUTE <= (SELECT m FROM latest) - INTERVAL 10 MINUTE AS closed FROM w"""
LATEST_REVENUE_WINDOWS_SQL = f"""SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY window_start DESC) AS INTEGER) AS rank,
  window_start, window_end, orders_paid, revenue FROM ({REVENUE_WINDOWS_SNAPSHOT_SQL}) WHERE closed) WHERE rank <= 12"""


def _wrong_kind(name: str) -> str:
    kind = f"json_type(v, '$.{name}')"
    allowed = "'VARCHAR'" if name in _TEXT_FIELDS + ("event_ts",) else "'BIGINT', 'UBIGINT'" if name in _INT_FIELDS else "'BIGINT', 'UBIGINT', 'DOUBLE'"
    return f"({kind} IS NOT NULL AND {kind} NOT IN ('NULL', {allowed}))"


_EVENT_NAMES = ("event_id", "event_type", "event_ts", "order_id", "customer_id", "city", "product_id", "quantity", "order_amount", "payment_method")
MALFORMED_EVENT_REPORT_SQL = f"""SELECT topic, "partition", "offset", reason, txt AS value FROM (
  SELECT *, CASE
    WHEN v IS NULL THEN 'invalid_json'
    WHEN json_type(v, '$.event_id') IS NULL OR json_type(v, '$.event_id') = 'NULL' THEN 'missing_event_id'
    WHEN NOT coalesce(regexp_full_match({_TS_TEXT}, {_ISO}) AND TRY_CAST({_TS_TEXT} AS TIMESTAMPTZ) IS NOT NULL, false) THEN 'bad_event_ts'
    WHEN {' OR '.join(_wrong_kind(n) for n in _EVENT_NAMES)} THEN 'wrong_type'
    WHEN NOT coalesce(json_type(v, '$.event_type') = 'VARCHAR'
      AND json_extract_string(v, '$.event_type') IN ('order_placed', 'payment_received', 'order_shipped', 'order_cancelled'), false)
      THEN 'unknown_event_type'
  END AS reason FROM ({DECODED_EVENTS})
) WHERE reason IS NOT NULL"""


ORDER_PAYMENT_RECONCILIATION_SQL = f"""WITH o AS ({CLEAN_ORDERS_SQL}),
p AS (SELECT order_id, sum(amount) AS paid_amount, count(*) AS payments FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY order_id)
SELECT o.status, count(*) AS orders, count(*) FILTER (WHERE p.payments IS NOT NULL) AS orders_paid,
  count(*) FILTER (WHERE p.payments IS NULL) AS orders_unpaid,
  count(*) FILTER (WHERE p.payments IS NOT NULL AND p.paid_amount IS DISTINCT FROM o.order_amount) AS amount_mismatches,
  sum(o.order_amount) AS order_amount, sum(p.paid_amount) AS paid_amount
FROM o LEFT JOIN p ON p.order_id = o.order_id GROUP BY o.status"""
EVENT_FUNNEL_DAILY_SQL = f"""SELECT CAST(event_ts AS DATE) AS event_date,
  count(*) FILTER (WHERE event_type = 'order_placed') AS placed, count(*) FILTER (WHERE event_type = 'payment_received') AS paid,
  count(*) FILTER (WHERE event_type = 'order_shipped') AS shipped, count(*) FILTER (WHERE event_type = 'order_cancelled') AS cancelled,
  CAST(count(*) FILTER (WHERE event_type = 'payment_received') AS DOUBLE) / nullif(count(*) FILTER (WHERE event_type = 'order_placed'), 0) AS paid_rate,
  CAST(count(*) FILTER (WHERE event_type = 'order_cancelled') AS DOUBLE) / nullif(count(*) FILTER (WHERE event_type = 'order_placed'), 0) AS cancel_rate
FROM ({SILVER_EVENTS}) GROUP BY 1"""
LANDING_LATENCY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(ingest_date - CAST({v} AS DATE) AS INTEGER) AS lag_days, count(*) AS rows FROM {t} GROUP BY 2"
    for t, v in (
        ("raw_customers", "updated_at"),
        ("raw_products", "updated_at"),
        ("raw_orders", "updated_at"),
        ("raw_order_items", "created_at"),
        ("raw_payments", "updated_at"),
    )
)

# Column lists of the bronze tables and of the silver tables, for profiles.
BRONZE_COLUMNS = {
    "raw_customers": ["customer_id", "customer_name", "email", "city", "signup_date", "updated_at", "_rescued_data", "ingest_date"],
    "raw_products": ["product_id", "product_name", "category", "unit_price", "updated_at", "_rescued_data", "ingest_date"],
    "raw_orders": ["order_id", "customer_id", "order_date", "status", "order_amount", "created_at", "updated_at", "_rescued_data", "ingest_date"],
    "raw_order_items": ["order_item_id", "order_id", "product_id", "quantity", "item_price", "created_at", "_rescued_data", "ingest_date"],
    "raw_payments": ["payment_id", "order_id", "amount", "method", "paid_at", "updated_at", "_rescued_data", "ingest_date"],
}
SILVER_SQL = {
    "customers": CLEAN_CUSTOMERS_SQL,
    "products": CLEAN_PRODUCTS_SQL,
    "orders": CLEAN_ORDERS_SQL,
    "order_items": CLEAN_ORDER_ITEMS_SQL,
    "payments": CLEAN_PAYMENTS_SQL,
    "marketing_spend": CLEAN_MARKETING_SPEND_SQL,
    "supplier_price_list": CLEAN_SUPPLIER_PRICES_SQL,
}
SILVER_COLUMNS = {
    "customers": ["customer_id", "customer_name", "email", "city", "signup_date", "updated_at"],
    "products": ["product_id", "product_name", "category", "unit_price", "updated_at"],
    "orders": ["order_id", "customer_id", "order_date", "status", "order_amount", "created_at", "updated_at"],
    "order_items": ["order_item_id", "order_id", "product_id", "quantity", "item_price", "created_at"],
    "payments": ["payment_id", "order_id", "amount", "method", "paid_at", "updated_at"],
    "marketing_spend": ["spend_date", "channel", "campaign", "spend_amount", "clicks"],
    "supplier_price_list": ["product_id", "product_name", "supplier_name", "supplier_cost", "effective_date"],
}


def _profile(name: str, body: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{col}' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE \"{col}\" IS NULL) AS null_count FROM ({body})"
        for col in columns
    )


BRONZE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t, f"SELECT * FROM {t}", cols) for t, cols in BRONZE_COLUMNS.items())
SILVER_NULL_PROFILE_SQL = "\nUNION ALL\n".join(_profile(t, SILVER_SQL[t], cols) for t, cols in SILVER_COLUMNS.items())

SILVER_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
    "marketing_spend": None,
    "supplier_price_list": "product_id",
}
BRONZE_TO_SILVER_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    + (f"count(*) - count(DISTINCT {k})" if k else "CAST(NULL AS BIGINT)")
    + f" AS duplicate_keys FROM ({SILVER_SQL[t]})"
    for t, k in SILVER_KEYS.items()
)

DIM_DATE = """SELECT CAST(d AS DATE) AS date_day, CAST(year(d) AS INTEGER) AS year FROM range(DATE '2024-01-01', DATE '2027-01-01', INTERVAL 1 DAY) t(d)"""
MARTS = {
    "fact_sales": FACT_SALES_SQL,
    "fact_marketing_spend": FACT_MARKETING_SPEND_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_date": DIM_DATE,
}
# Each mart defined once, then referred to by name.
WITH_MARTS = "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in MARTS.items()) + "\n"
_NOT_NULL = [
    ("dim_customer", "customer_id", "customer_name"),
    ("dim_product", "product_id", "product_name"),
    ("dim_date", "date_day", "year"),
    ("fact_sales", "order_item_id", "order_id"),
    ("fact_sales", "order_id", None),
    ("fact_sales", "customer_id", None),
    ("fact_sales", "product_id", None),
    ("fact_sales", "order_date", None),
    ("fact_marketing_spend", "spend_date", "channel"),
    ("fact_marketing_spend", "spend_amount", None),
]
_FIRST_TWO = {
    "dim_customer": ("customer_id", "customer_name"),
    "dim_product": ("product_id", "product_name"),
    "dim_date": ("date_day", "year"),
    "fact_sales": ("order_item_id", "order_id"),
    "fact_marketing_spend": ("spend_date", "channel"),
}


def _ref(table: str) -> str:
    a, b = _FIRST_TWO[table]
    return f"coalesce(CAST({a} AS VARCHAR), 'NULL') || '|' || coalesce(CAST({b} AS VARCHAR), 'NULL')"


CHECK_NOT_NULL_MARTS_SQL = WITH_MARTS + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, {_ref(t)} AS row_ref FROM {t} WHERE {col} IS NULL"
    for t, col, _ in _NOT_NULL
)
_UNIQUE = [("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_date", "date_day"), ("fact_sales", "order_item_id")]
CHECK_UNIQUE_MARTS_SQL = WITH_MARTS + "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {t} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
    for t, col in _UNIQUE
)
_RELATIONSHIPS = [
    ("fact_sales", "customer_id", "dim_customer", "customer_id"),
    ("fact_sales", "product_id", "dim_product", "product_id"),
    ("fact_sales", "order_date", "dim_date", "date_day"),
    ("fact_marketing_spend", "spend_date", "dim_date", "date_day"),
]
CHECK_RELATIONSHIPS_MARTS_SQL = WITH_MARTS + "\nUNION ALL\n".join(
    f"SELECT '{c}.{col} -> {p}.{f}' AS relationship, CAST({col} AS VARCHAR) AS value, count(*) AS rows FROM {c} "
    f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL) GROUP BY {col}"
    for c, col, p, f in _RELATIONSHIPS
)
_TESTS = "\nUNION ALL\n".join(
    [f"SELECT 'not_null_{t}_{col}' AS test_name, count(*) FILTER (WHERE {col} IS NULL) AS failures FROM {t}" for t, col, _ in _NOT_NULL]
    + [
        f"SELECT 'unique_{t}_{col}', count(*) FROM (SELECT count(*) AS n FROM {t} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1)"
        for t, col in _UNIQUE
    ]
    + [
        f"SELECT 'relationships_{c}_{col}', count(*) FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL)"
        for c, col, p, f in _RELATIONSHIPS
    ]
)
GOLD_STAR_SCHEMA_BUILD_SQL = WITH_MARTS + f"SELECT test_name, failures, failures = 0 AS passed FROM ({_TESTS})"

_LENGTHS = {
    "customers": {"customer_name": 100, "email": 150, "city": 60},
    "products": {"product_name": 120, "category": 60},
    "orders": {"status": 20},
    "payments": {"method": 20},
}
_RANGES = {"products": "unit_price >= 0", "order_items": "item_price >= 0 AND quantity > 0", "payments": "amount >= 0"}
_ALLOWED = {
    "orders": "status IN ('Placed', 'Shipped', 'Delivered', 'Cancelled', 'Returned')",
    "payments": "method IN ('UPI', 'Credit Card', 'Debit Card', 'Net Banking', 'Wallet', 'COD')",
}
_FKS = [("orders", "customer_id", "customers", "customer_id"), ("order_items", "order_id", "orders", "order_id"),
        ("order_items", "product_id", "products", "product_id"), ("payments", "order_id", "orders", "order_id")]


def _constraints() -> str:
    parts = []
    for t in ("customers", "products", "orders", "order_items", "payments"):
        body = SILVER_SQL[t]
        any_null = " OR ".join(f"{c} IS NULL" for c in SILVER_COLUMNS[t])
        parts.append(f"SELECT '{t}.not_null' AS rule, count(*) FILTER (WHERE {any_null}) AS failures FROM ({body})")
        if t in _LENGTHS:
            over = " OR ".join(f"length({c}) > {n}" for c, n in _LENGTHS[t].items())
            parts.append(f"SELECT '{t}.length', count(*) FILTER (WHERE coalesce({over}, false)) FROM ({body})")
        if t in _RANGES:
            parts.append(f"SELECT '{t}.range', count(*) FILTER (WHERE NOT coalesce({_RANGES[t]}, true)) FROM ({body})")
        if t in _ALLOWED:
            parts.append(f"SELECT '{t}.allowed', count(*) FILTER (WHERE NOT coalesce({_ALLOWED[t]}, true)) FROM ({body})")
    parts.append(
        f"SELECT 'customers.email_unique', count(*) FROM ({CLEAN_CUSTOMERS_SQL}) WHERE email IN "
        f"(SELECT email FROM ({CLEAN_CUSTOMERS_SQL}) WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)"
    )
    for c, col, p, f in _FKS:
        parts.append(
            f"SELECT '{c}.fk_{col}', count(*) FROM ({SILVER_SQL[c]}) WHERE {col} IS NOT NULL "
            f"AND {col} NOT IN (SELECT {f} FROM ({SILVER_SQL[p]}) WHERE {f} IS NOT NULL)"
        )
    return "SELECT rule, failures, failures = 0 AS passed FROM (" + "\nUNION ALL\n".join(parts) + ")"


SOURCE_CONSTRAINT_CHECK_SQL = _constraints()


def _split(sql: str, table: str, before: bool) -> str:
    op = "<" if before else ">="
    return sql.replace(f"FROM {table}", f"FROM (SELECT * FROM {table} WHERE ingest_date {op} DATE '2025-12-01')")


def _upsert(sql: str, table: str, key: str, columns: list[str]) -> str:
    t, s = _split(sql, table, True), _split(sql, table, False)
    take = "s.{k} IS NOT NULL AND (t.{k} IS NULL OR (t.updated_at IS NOT NULL AND s.updated_at IS NOT NULL AND s.updated_at > t.updated_at))".format(k=key)
    cols = ", ".join(f"CASE WHEN {take} THEN s.{c} ELSE t.{c} END AS {c}" for c in columns)
    return f"SELECT {cols} FROM ({t}) t FULL JOIN ({s}) s ON t.{key} = s.{key}"


UPSERT_ORDERS_IF_NEWER_SQL = _upsert(CLEAN_ORDERS_SQL, "raw_orders", "order_id", SILVER_COLUMNS["orders"])
UPSERT_PAYMENTS_IF_NEWER_SQL = _upsert(CLEAN_PAYMENTS_SQL, "raw_payments", "payment_id", SILVER_COLUMNS["payments"])
INSERT_NEW_ORDER_ITEMS_SQL = f"""WITH t AS ({_split(CLEAN_ORDER_ITEMS_SQL, "raw_order_items", True)}),
s AS ({_split(CLEAN_ORDER_ITEMS_SQL, "raw_order_items", False)})
SELECT * FROM t UNION ALL SELECT * FROM s WHERE order_item_id NOT IN (SELECT order_item_id FROM t)"""


ORDER_EVENT_STREAM_BRONZE_SQL = """SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp" FROM order_events"""
LAND_INGEST_PARTITION_SQL = "SELECT * FROM raw_order_items WHERE created_at > TIMESTAMPTZ '2025-12-01 02:00:00+00'"
NIGHTLY_BATCH_END_TO_END_SQL = WITH_MARTS + f"""SELECT count(*) AS fact_rows, sum(gross_revenue) AS gross_revenue, {COST} AS cost_of_goods,
  sum(gross_profit) AS gross_profit, (SELECT count(*) FROM ({_TESTS}) WHERE failures > 0) AS tests_failed
FROM fact_sales"""
# The freshness clock defaults to the event log's newest event time.
FRESHNESS_GATE_SQL = f"""SELECT max(event_ts) AS newest_event_ts, max(event_ts) - INTERVAL 2 HOUR AS cutoff,
  coalesce(max(event_ts) >= max(event_ts) - INTERVAL 2 HOUR, false) AS passed FROM ({SILVER_EVENTS})"""

# Replaying landing days in order, stated per key: the first landed day's
# version stays when its stamp is NULL, else the greatest stamp, earliest day.
_ORDER_DAYS = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, ingest_date
    ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, status DESC NULLS LAST,
      order_amount DESC NULLS LAST, created_at DESC NULLS LAST) AS _n
  FROM ({TYPED_ORDERS.replace("FROM raw_orders", ", ingest_date FROM raw_orders")}) WHERE order_id IS NOT NULL) WHERE _n = 1"""


def _replay(days: str, key: str, columns: list[str]) -> str:
    cols = ", ".join(columns)
    return f"""SELECT {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY
    CASE WHEN frozen THEN ingest_date = first_day ELSE true END DESC, updated_at DESC NULLS LAST, ingest_date ASC) AS _pick
  FROM (SELECT *, bool_or(ingest_date = first_day AND updated_at IS NULL) OVER (PARTITION BY {key}) AS frozen
    FROM (SELECT *, min(ingest_date) OVER (PARTITION BY {key}) AS first_day FROM ({days})))) WHERE _pick = 1"""


SILVER_REPLAY_BY_INGEST_DATE_SQL = _replay(_ORDER_DAYS, "order_id", SILVER_COLUMNS["orders"])
_PAYMENT_DAYS = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payment_id, ingest_date
    ORDER BY updated_at DESC NULLS LAST, order_id DESC NULLS LAST, amount DESC NULLS LAST, method DESC NULLS LAST,
      paid_at DESC NULLS LAST) AS _n
  FROM ({TYPED_PAYMENTS.replace("FROM raw_payments", ", ingest_date FROM raw_payments")})
  WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND method IS NOT NULL AND amount IS NOT NULL AND amount >= 0) WHERE _n = 1"""


def _differing(table: str, replayed: str, full: str, key: str, columns: list[str]) -> str:
    same = " AND ".join(f"r.{c} IS NOT DISTINCT FROM f.{c}" for c in columns)
    return f"""SELECT '{table}' AS table_name, count(DISTINCT f.{key}) AS keys,
  count(*) FILTER (WHERE NOT coalesce({same}, false)) AS keys_differing
FROM ({replayed}) r FULL JOIN ({full}) f ON r.{key} = f.{key}"""


INCREMENTAL_FULL_EQUIVALENCE_SQL = (
    _differing("orders", SILVER_REPLAY_BY_INGEST_DATE_SQL, CLEAN_ORDERS_SQL, "order_id", SILVER_COLUMNS["orders"])
    + "\nUNION ALL\n"
    + _differing("payments", _replay(_PAYMENT_DAYS, "payment_id", SILVER_COLUMNS["payments"]), CLEAN_PAYMENTS_SQL, "payment_id", SILVER_COLUMNS["payments"])
)


CUSTOMER_REPEAT_RATE_BY_COHORT_SQL = f"""WITH o AS (SELECT customer_id, order_date FROM ({CLEAN_ORDERS_SQL})
  WHERE {KEPT} AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first FROM o GROUP BY ALL),
n AS (SELECT customer_id, first, count(*) FILTER (order_date <= first + 30) AS n30, count(*) FILTER (order_date <= first + 60) AS n60,
  count(*) FILTER (order_date <= first + 90) AS n90 FROM o JOIN f USING (customer_id) GROUP BY ALL)
SELECT CAST(date_trunc('month', first) AS DATE) AS cohort_month, count(*) AS customers, avg(CAST(n30 > 1 AS INT)) AS repeat_rate_30d,
  avg(CAST(n60 > 1 AS INT)) AS repeat_rate_60d, avg(CAST(n90 > 1 AS INT)) AS repeat_rate_90d FROM n GROUP BY ALL"""
ORDER_FULFILMENT_TIMES_SQL = f"""WITH o AS (SELECT order_id, min(created_at) AS created,
  min(updated_at) FILTER (status = 'Shipped') AS shipped, min(updated_at) FILTER (status = 'Delivered') AS delivered
  FROM ({TYPED_ORDERS}) WHERE order_id IS NOT NULL GROUP BY ALL)
SELECT CAST(date_trunc('month', created) AS DATE) AS order_month, count(*) AS orders, count(shipped) AS shipped_orders,
  count(delivered) AS delivered_orders, median((epoch_us(shipped) - epoch_us(created)) / 3.6e9) AS median_hours_to_ship,
  median((epoch_us(delivered) - epoch_us(created)) / 3.6e9) AS median_hours_to_deliver FROM o GROUP BY ALL"""
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH b AS (SELECT DISTINCT order_id, product_id FROM ({CLEAN_ORDER_ITEMS_SQL})
  WHERE order_id IN (SELECT order_id FROM ({CLEAN_ORDERS_SQL}) WHERE {KEPT})),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY ALL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
  orders_together * (SELECT count(DISTINCT order_id) FROM b) / (CAST(na.n AS DOUBLE) * nb.n) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b"""


def _at_month_end(cleaned: str, table: str, key: str) -> str:
    """A cleaned table as each month-end report knows it."""
    known = f"(SELECT * FROM report_months JOIN {table} ON date_trunc('month', ingest_date) <= report_month)"
    rows = cleaned.replace(f"FROM {table}", f", report_month FROM {known}")
    return rows.replace(f"PARTITION BY {key}", f"PARTITION BY report_month, {key}")


REVENUE_RESTATEMENT_BY_MONTH_SQL = f"""WITH report_months AS (SELECT DISTINCT CAST(date_trunc('month', ingest_date) AS DATE) AS report_month
  FROM (SELECT ingest_date FROM raw_orders UNION ALL SELECT ingest_date FROM raw_order_items) WHERE ingest_date IS NOT NULL),
s AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, report_month, sum(quantity * item_price) AS revenue
  FROM ({_at_month_end(CLEAN_ORDER_ITEMS_SQL, 'raw_order_items', 'order_item_id')})
  JOIN ({_at_month_end(CLEAN_ORDERS_SQL, 'raw_orders', 'order_id')}) USING (report_month, order_id)
  WHERE {KEPT} AND order_date IS NOT NULL GROUP BY ALL),
g AS (SELECT order_month, m.report_month, coalesce(revenue, 0) AS gross_revenue
  FROM (SELECT order_month, min(report_month) AS first FROM s GROUP BY ALL) f
  JOIN report_months m ON m.report_month >= first LEFT JOIN s USING (order_month, report_month))
SELECT *, gross_revenue - lag(gross_revenue) OVER (PARTITION BY order_month ORDER BY report_month) AS restated FROM g"""
PRODUCT_DEMAND_FORECAST_SQL = f"""WITH s AS (SELECT product_id, quantity, order_date FROM ({CLEAN_ORDER_ITEMS_SQL})
  JOIN ({CLEAN_ORDERS_SQL}) USING (order_id) WHERE {KEPT} AND order_date IS NOT NULL),
p AS (SELECT product_id, quantity, ((SELECT max(order_date) FROM s) - order_date) // 28 AS period FROM s),
u AS (SELECT product_id, k AS period, coalesce(sum(quantity) FILTER (period = k), 0) AS units
  FROM p, range(14) r(k) GROUP BY product_id, k HAVING max(period) >= k)
SELECT product_id, median(units) FILTER (period < 13) AS forecast_units, coalesce(median(units) FILTER (period > 0), 0) AS backtest_units,
  sum(units) FILTER (period = 0) AS actual_units, coalesce(sum(units) FILTER (period = 1), 0) AS previous_units FROM u GROUP BY ALL"""
LIVE_ORDER_TRACKING_SQL = f"""WITH e AS (SELECT * FROM ({SILVER_EVENTS}) WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
  AND order_id IS NOT NULL AND customer_id IS NOT NULL AND city IS NOT NULL AND product_id IS NOT NULL),
o AS (SELECT *, max(event_ts) FILTER (event_type = 'order_placed') OVER (PARTITION BY order_id, customer_id, city, product_id
  ORDER BY event_ts RANGE UNBOUNDED PRECEDING) AS placed_at FROM e)
SELECT order_id, customer_id, city, product_id, placed_at, min(event_ts) FILTER (event_type = 'payment_received') AS paid_at,
  min(event_ts) FILTER (event_type = 'order_shipped') AS shipped_at, min(event_ts) FILTER (event_type = 'order_cancelled') AS cancelled_at,
  CASE WHEN cancelled_at IS NULL THEN 0 ELSE coalesce(sum(order_amount) FILTER (event_type = 'payment_received'), 0) END AS refund_due
FROM o WHERE event_ts <= placed_at + INTERVAL 24 HOUR GROUP BY ALL"""


def statements() -> dict[str, str]:
    """Job name → reference SQL."""
    return {
        name[: -len("_SQL")].lower(): text
        for name, text in globals().items()
        if name.endswith("_SQL") and isinstance(text, str)
    }
