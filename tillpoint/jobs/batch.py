"""Batch jobs over the source tables: bronze reports, silver cleaning and
merges, gold marts, data tests and dashboard reports."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime
from tillpoint.jobs.inputs import BRONZE_TABLES, bronze, gold_layer, marts, silver_layer
from tillpoint.operators import duplicate_key_count, insert_if_absent, null_profile, upsert_if_newer
from tillpoint.plans import behaviour, forecast, history, quality, replay, reports, restatement, silver
from tillpoint.plans.bronze import landing_latency, rescued_id_report
from tillpoint.session import new_run_dir
from tillpoint.sources import (
    audited_load,
    full_extract as copy_all,
    incremental_extract as extract_since,
    land_partition,
    map_columns,
    next_control,
    read_table,
    replace_table,
)
from tillpoint.sources.audit import LoadFailed, audit_rows
from tillpoint.sources.extract import PRODUCT_MAPPING

c = F.col
SOURCES_BY_BRONZE = {s.bronze: s for s in silver.KEYED_SOURCES}
DEFAULT_SPLIT = dt.date(2025, 12, 1)
DEFAULT_MARK = "2025-12-01 02:00:00"


# ---------------------------------------------------------------- bronze ---


def recover_rescued_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per bronze table and id field: ids from the JSON side column, from the
    typed column only, still missing, and conflicting."""
    parts = [
        rescued_id_report(bronze(spark, source_dir, s.bronze), s.bronze, s.id_fields) for s in silver.KEYED_SOURCES
    ]
    return reduce(DataFrame.unionByName, parts)


def landing_latency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per bronze table by days between change stamp and landing."""
    parts = [landing_latency(bronze(spark, source_dir, s.bronze), s.bronze, s.version) for s in silver.KEYED_SOURCES]
    return reduce(DataFrame.unionByName, parts)


def bronze_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULL counts per column of every bronze table."""
    parts = [null_profile(bronze(spark, source_dir, t), t) for t in BRONZE_TABLES]
    return reduce(DataFrame.unionByName, parts)


def cleaning_rejects(spark: SparkSession, source_dir: str, quarantine_root: str | None = None) -> DataFrame:
    """Rows silver cleaning drops, per table and first failing rule. The
    rejected rows themselves are written to a quarantine table per bronze
    table (rule plus original columns), and the counts are read from it."""
    root = quarantine_root or new_run_dir(spark, "quarantine")
    counts = []
    for s in silver.KEYED_SOURCES:
        rows = silver.rejected_rows(bronze(spark, source_dir, s.bronze), s)
        written = replace_table(rows, f"{root}/{s.bronze}")
        counts.append(silver.reject_counts(written))
    return reduce(DataFrame.unionByName, counts)


# ---------------------------------------------------------------- silver ---


def _replace(spark: SparkSession, df: DataFrame, table: str, root: str | None) -> DataFrame:
    """Replace the table below ``root``; without one it goes to a new folder."""
    return replace_table(df, f"{root or new_run_dir(spark, 'silver')}/{table}")


def clean_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver customers, replaced in full."""
    return _replace(spark, silver.clean_customers(bronze(spark, source_dir, "raw_customers")), "customers", root)


def clean_products(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver products, replaced in full."""
    return _replace(spark, silver.clean_products(bronze(spark, source_dir, "raw_products")), "products", root)


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order batch (newest valid version per order)."""
    return silver.clean_orders(bronze(spark, source_dir, "raw_orders"))


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order-item batch (newest valid version per item)."""
    return silver.clean_order_items(bronze(spark, source_dir, "raw_order_items"))


def clean_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payment batch (newest valid version per payment)."""
    return silver.clean_payments(bronze(spark, source_dir, "raw_payments"))


def clean_marketing_spend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Typed marketing spend, every line kept, replaced in full."""
    return _replace(spark, silver.clean_marketing_spend(read_table(spark, source_dir, "marketing_spend")), "marketing_spend", root)


def clean_supplier_prices(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Typed supplier price list, every line kept, replaced in full."""
    raw = read_table(spark, source_dir, "supplier_price_list")
    return _replace(spark, silver.clean_supplier_prices(raw), "supplier_price_list", root)


def current_supplier_prices(spark: SparkSession, source_dir: str, as_of: str | dt.date | None = None) -> DataFrame:
    """One current price per product from the price-list history."""
    prices = silver.clean_supplier_prices(read_table(spark, source_dir, "supplier_price_list"))
    return silver.current_supplier_prices(prices, as_of)


def silver_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULL counts per column of every silver table."""
    parts = [null_profile(df, name) for name, df in silver_layer(spark, source_dir).items()]
    return reduce(DataFrame.unionByName, parts)


def duplicate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus key rows per keyed table, in bronze (recovered ids) and silver."""
    s = silver_layer(spark, source_dir)
    parts = []
    for src in silver.KEYED_SOURCES:
        typed = silver.typed_rows(bronze(spark, source_dir, src.bronze), src)
        for layer, df in (("bronze", typed), ("silver", s[src.silver])):
            parts.append(
                duplicate_key_count(df, src.key).select(
                    F.lit(layer).alias("layer"),
                    F.lit(src.silver).alias("table_name"),
                    c("total_rows").cast("bigint"),
                    c("duplicate_keys").cast("bigint"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _split_merge(spark: SparkSession, source_dir: str, table: str, split_date, insert_only: bool) -> DataFrame:
    """Merge the cleaned batch landed on or after ``split_date`` into the silver
    table built from everything landed before it. The target is written first,
    and the merge result goes to a new folder, so no job overwrites its input."""
    src = SOURCES_BY_BRONZE[table]
    raw = bronze(spark, source_dir, table)
    split = F.lit(split_date if isinstance(split_date, dt.date) else dt.date.fromisoformat(split_date))
    run = new_run_dir(spark, f"merge-{src.silver}")
    before = silver.clean_keyed(raw.where(c("ingest_date") < split), src)
    target = replace_table(before, f"{run}/target")
    batch = silver.clean_keyed(raw.where(c("ingest_date") >= split), src)
    if insert_only:
        merged = insert_if_absent(target, batch, [src.key])
    else:
        merged = upsert_if_newer(target, batch, [src.key], src.version)
    return replace_table(merged, f"{run}/merged")


def upsert_orders_if_newer(spark: SparkSession, source_dir: str, split_date=DEFAULT_SPLIT) -> DataFrame:
    """Silver orders after merging the later batch with the newer-version rule."""
    return _split_merge(spark, source_dir, "raw_orders", split_date, insert_only=False)


def upsert_payments_if_newer(spark: SparkSession, source_dir: str, split_date=DEFAULT_SPLIT) -> DataFrame:
    """Silver payments after merging the later batch with the newer-version rule."""
    return _split_merge(spark, source_dir, "raw_payments", split_date, insert_only=False)


def insert_new_order_items(spark: SparkSession, source_dir: str, split_date=DEFAULT_SPLIT) -> DataFrame:
    """Silver order items after inserting only unseen item ids from the later batch."""
    return _split_merge(spark, source_dir, "raw_order_items", split_date, insert_only=True)


def silver_replay_by_ingest_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver orders rebuilt by applying every landing day's batch in order."""
    return replay.replay_by_ingest_date(bronze(spark, source_dir, "raw_orders"), silver.ORDERS)


def incremental_full_equivalence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys whose day-by-day replay differs from one full cleaning pass."""
    parts = []
    for table, src in (("orders", silver.ORDERS), ("payments", silver.PAYMENTS)):
        raw = bronze(spark, source_dir, src.bronze)
        replayed = replay.replay_by_ingest_date(raw, src)
        full = silver.clean_keyed(raw, src)
        parts.append(replay.keys_differing(replayed, full, src.key).select(F.lit(table).alias("table_name"), "keys", "keys_differing"))
    return reduce(DataFrame.unionByName, parts)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments, amount and orders per stored payment method."""
    return reports.payment_method_mix(silver.clean_payments(bronze(spark, source_dir, "raw_payments")))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order status: paid and unpaid orders and payment-amount mismatches."""
    s = silver_layer(spark, source_dir)
    return reports.order_payment_reconciliation(s["orders"], s["payments"])


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile order amount per month."""
    return reports.approx_order_value_quantiles(silver.clean_orders(bronze(spark, source_dir, "raw_orders")))


def source_constraint_check(spark: SparkSession, source_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Silver against the source database's constraints; optionally a gate."""
    results = quality.source_constraint_check(silver_layer(spark, source_dir))
    return quality.gate(results, "rule", "source_constraint_check") if fail_on_error else results


# ---------------------------------------------------------------- ingest ---


def full_extract(spark: SparkSession, source_dir: str, table: str = "raw_customers") -> DataFrame:
    """Every row and column of a source table."""
    return copy_all(read_table(spark, source_dir, table))


def incremental_extract(
    spark: SparkSession, source_dir: str, table: str = "raw_orders", column: str = "updated_at", since=DEFAULT_MARK
) -> DataFrame:
    """Source rows changed strictly after the mark."""
    return extract_since(read_table(spark, source_dir, table), column, since)


def land_ingest_partition(
    spark: SparkSession,
    source_dir: str,
    table: str = "raw_order_items",
    column: str = "created_at",
    since=DEFAULT_MARK,
    ingest_date: str | dt.date | None = None,
    run_time: str | dt.datetime | None = None,
    root: str | None = None,
) -> DataFrame:
    """Land an incremental extract under table/ingest_date=D/run=HHmmss and
    return the landed folder read back."""
    now = dt.datetime.now(dt.timezone.utc)
    run_time = to_utc_datetime(run_time) if run_time is not None else now
    day = ingest_date or run_time.date()
    extract = extract_since(read_table(spark, source_dir, table), column, since)
    return land_partition(extract, root or new_run_dir(spark, "landing"), table, day, run_time)


def map_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products copied through the explicit column and type mapping."""
    return map_columns(read_table(spark, source_dir, "raw_products"), PRODUCT_MAPPING)


def audited_table_load(
    spark: SparkSession,
    source_dir: str,
    run_id: str | None = None,
    pipeline_name: str = "nightly_source_ingest",
    table_name: str = "payments",
    root: str | None = None,
) -> DataFrame:
    """Load all raw payments and return this run's audit rows, also if the load failed."""
    import uuid

    root = root or new_run_dir(spark, "audited-load")
    run_id = run_id or str(uuid.uuid4())
    df = read_table(spark, source_dir, "raw_payments")
    audit = f"{root}/pipeline_audit"
    try:
        return audited_load(df, f"{root}/raw/{table_name}", audit, run_id, pipeline_name, table_name)
    except LoadFailed:  # the audit table has the error text
        return audit_rows(spark, audit, run_id, table_name)


def control_mark_update(
    spark: SparkSession, source_dir: str, run_start_at: str | dt.datetime | None = None, failed_tables=()
) -> DataFrame:
    """The control table after a load that started at ``run_start_at``, as written."""
    start = run_start_at or dt.datetime.now(dt.timezone.utc)
    updated = next_control(read_table(spark, source_dir, "etl_control"), start, failed_tables)
    return replace_table(updated, f"{new_run_dir(spark, 'control')}/etl_control")


# ------------------------------------------------------------------ gold ---


def _gold_replace(spark: SparkSession, df: DataFrame, table: str, root: str | None) -> DataFrame:
    return replace_table(df, f"{root or new_run_dir(spark, 'gold')}/{table}")


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enriched sales model at order-item grain."""
    return marts(spark, source_dir)["sales_enriched"]


def fact_sales(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The sales fact, replaced in full."""
    return _gold_replace(spark, marts(spark, source_dir)["fact_sales"], "fact_sales", root)


def dim_product(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The product dimension, replaced in full."""
    return _gold_replace(spark, marts(spark, source_dir)["dim_product"], "dim_product", root)


def dim_customer(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The customer dimension, replaced in full."""
    return _gold_replace(spark, marts(spark, source_dir)["dim_customer"], "dim_customer", root)


def fact_marketing_spend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The marketing spend fact, replaced in full."""
    return _gold_replace(spark, marts(spark, source_dir)["fact_marketing_spend"], "fact_marketing_spend", root)


def check_not_null_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mart rows breaking a not-null test, with the column named."""
    return quality.not_null_failures(marts(spark, source_dir))


def check_unique_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values repeated in a mart key declared unique."""
    return quality.unique_failures(marts(spark, source_dir))


def check_relationships_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan fact values per declared relationship."""
    return quality.relationship_failures(marts(spark, source_dir))


# --------------------------------------------------------------- reports ---


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.reconcile_sales(marts(spark, source_dir)["fact_sales"])


def sales_kpis(spark: SparkSession, source_dir: str, exclude_statuses=reports.EXCLUDED_STATUSES) -> DataFrame:
    return reports.sales_kpis(marts(spark, source_dir)["fact_sales"], exclude_statuses)


def sales_kpis_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_kpis_by_status(marts(spark, source_dir)["fact_sales"])


def customer_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return reports.customer_performance(m["fact_sales"], m["dim_customer"])


def product_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_profitability(marts(spark, source_dir)["fact_sales"])


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return reports.monthly_revenue_trend(m["fact_sales"], m["dim_date"])


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_category(marts(spark, source_dir)["sales_enriched"])


def revenue_trend_by_category_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_trend_by_category_month(marts(spark, source_dir)["sales_enriched"])


def top_products_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    s = silver_layer(spark, source_dir)
    return reports.top_products(gold_layer(spark, s)["fact_sales"], s["products"], n)


def top_cities_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    m = marts(spark, source_dir)
    return reports.top_cities(m["fact_sales"], m["dim_customer"], n)


def marketing_spend_by_channel_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.marketing_spend_by_channel_month(marts(spark, source_dir)["fact_marketing_spend"])


def monthly_spend_vs_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    m = marts(spark, source_dir)
    return reports.monthly_spend_vs_revenue(m["fact_marketing_spend"], m["fact_sales"])


def returns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.returns_report(marts(spark, source_dir)["fact_sales"])


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_distinct_buyers_by_month(marts(spark, source_dir)["fact_sales"])


def customer_repeat_rate_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of first order, the share of customers who order again within 30, 60
    and 90 days."""
    return behaviour.repeat_rate_by_cohort(silver.clean_orders(bronze(spark, source_dir, "raw_orders")))


def order_fulfilment_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, the median hours until orders are shipped and delivered."""
    return behaviour.fulfilment_times(silver.typed_rows(bronze(spark, source_dir, "raw_orders"), silver.ORDERS))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    s = silver_layer(spark, source_dir)
    return behaviour.bought_together(s["order_items"], s["orders"])


def sales_at_order_time(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Sales with the customer's city and the supplier cost in force when they were
    ordered. Both histories are written with the period of each version."""
    root = root or new_run_dir(spark, "history")
    prices = silver.clean_supplier_prices(read_table(spark, source_dir, "supplier_price_list"))
    return history.sales_at_order_time(
        silver.clean_order_items(bronze(spark, source_dir, "raw_order_items")),
        silver.clean_orders(bronze(spark, source_dir, "raw_orders")),
        replace_table(history.customer_history(bronze(spark, source_dir, "raw_customers")), f"{root}/customer_history"),
        replace_table(history.price_history(prices), f"{root}/supplier_price_history"),
    )


def same_person_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer accounts that belong to one person, as they have shared an email address."""
    return behaviour.same_person(silver.typed_rows(bronze(spark, source_dir, "raw_customers"), silver.CUSTOMERS))


def revenue_restatement_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each month's revenue still changed in later month-end reports."""
    return restatement.revenue_restatement(bronze(spark, source_dir, "raw_orders"), bronze(spark, source_dir, "raw_order_items"))


def product_demand_forecast(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Units each product will sell in the next four weeks, with a test on the latest four.
    Daily units are written first, so that the sales are joined once."""
    items = silver.clean_order_items(bronze(spark, source_dir, "raw_order_items"))
    daily = forecast.daily_units(items, silver.clean_orders(bronze(spark, source_dir, "raw_orders")))
    return forecast.demand_forecast(replace_table(daily, f"{root or new_run_dir(spark, 'demand')}/daily_units"))
