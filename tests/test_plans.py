"""Physical plans keep to Spark's fast paths: no Python UDFs, no cartesian
products, filters pushed into the scan, one JSON parse per bronze row."""

import contextlib
import io

import pytest

from tillpoint.jobs import batch, stream

LAZY_JOBS = [
    batch.recover_rescued_ids,
    batch.bronze_null_profile,
    batch.clean_orders,
    batch.clean_order_items,
    batch.clean_payments,
    batch.current_supplier_prices,
    batch.silver_null_profile,
    batch.duplicate_key_counts,
    batch.silver_replay_by_ingest_date,
    batch.incremental_full_equivalence,
    batch.payment_method_mix,
    batch.approx_order_value_quantiles,
    batch.source_constraint_check,
    batch.incremental_extract,
    batch.map_source_columns,
    batch.sales_enriched,
    batch.check_not_null_marts,
    batch.check_unique_marts,
    batch.check_relationships_marts,
    batch.reconcile_sales,
    batch.sales_kpis,
    batch.sales_kpis_by_status,
    batch.customer_performance,
    batch.product_profitability,
    batch.monthly_revenue_trend,
    batch.revenue_by_category,
    batch.revenue_trend_by_category_month,
    batch.top_products_by_revenue,
    batch.top_cities_by_revenue,
    batch.marketing_spend_by_channel_month,
    batch.monthly_spend_vs_revenue,
    batch.returns_report,
    batch.approx_distinct_buyers_by_month,
    batch.revenue_restatement_by_month,
    batch.product_demand_forecast,
    stream.parse_order_events,
    stream.late_event_report,
    stream.malformed_event_report,
    stream.duplicate_event_ids,
    stream.event_type_counts,
    stream.event_time_span,
    stream.revenue_windows_snapshot,
    stream.latest_revenue_windows,
]


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def test_incremental_filter_reaches_the_scan(spark, data_root):
    text = plan(batch.incremental_extract(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at," in text


def test_json_side_column_parsed_once_per_table(spark, data_root):
    text = plan(batch.clean_order_items(spark, f"{data_root}/sf0.001"))
    assert "from_json" not in text
    assert text.count("Arguments: json_tuple(") == 1


def test_newest_version_is_trimmed_before_the_shuffle(spark, data_root):
    text = plan(batch.clean_orders(spark, f"{data_root}/sf0.001"))
    tree = text.split("\n\n")[0]
    exchange = tree.index("Exchange")
    assert "WindowGroupLimit" in tree[exchange:], "a partial limit should sit below the exchange"


def test_reports_prune_unused_tables(spark, data_root):
    text = plan(batch.monthly_revenue_trend(spark, f"{data_root}/sf0.001"))
    assert "raw_payments" not in text and "raw_customers" not in text and "marketing_spend" not in text
