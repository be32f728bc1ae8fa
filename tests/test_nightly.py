"""The nightly sequence: ingest by control table, silver refresh, gold, rerun."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillpoint.jobs import nightly
from tillpoint.sources.audit import LoadFailed

RUN = dt.datetime(2026, 1, 3, 2, 30, 15, tzinfo=dt.timezone.utc)
TABLES = ("raw_customers", "raw_products", "raw_orders", "raw_order_items", "raw_payments", "marketing_spend", "supplier_price_list")


def _source(spark, data_root, tmp_path, extra_control=()):
    """A source folder: the smallest tables, plus control rows added by the test."""
    folder = str(tmp_path / "source")
    for name in TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    control = spark.read.parquet(f"{data_root}/sf0.001/etl_control.parquet")
    if extra_control:
        control = control.unionByName(spark.createDataFrame(list(extra_control), control.schema))
    control.write.parquet(f"{folder}/etl_control.parquet")
    return folder


def test_ingest_lands_each_table_and_moves_only_loaded_incremental_marks(spark, data_root, tmp_path):
    old = dt.datetime(1900, 1, 1)
    folder = _source(spark, data_root, tmp_path, [("returns", "dbo", "incremental", "updated_at", old)])
    run = nightly.NightlyRun(str(tmp_path / "run"))
    out = {r.table_name: r for r in nightly.source_ingest(spark, folder, run, RUN, "run-1").collect()}
    assert out["returns"].status == "Failed" and out["returns"].new_last_loaded_at == old
    assert out["customers"].status == "Succeeded" and out["customers"].load_type == "full"
    raw_orders = spark.read.parquet(f"{folder}/raw_orders.parquet")
    mark = dt.datetime(2025, 12, 1, 2, 0, tzinfo=dt.timezone.utc)
    assert out["orders"].rows_landed == raw_orders.where(F.col("updated_at") > F.lit(mark)).count()
    assert out["orders"].new_last_loaded_at == RUN.replace(tzinfo=None)
    assert out["customers"].rows_landed == spark.read.parquet(f"{folder}/raw_customers.parquet").count()
    landed = spark.read.parquet(f"{run.landing}/raw_orders/ingest_date=2026-01-03/run=023015")
    assert landed.count() == out["orders"].rows_landed
    audit = spark.read.parquet(run.audit)
    assert audit.where("status = 'Failed'").select("table_name").collect()[0][0] == "returns"
    assert audit.where("status = 'Started'").count() == 6
    control = {r.table_name: r.last_loaded_at for r in spark.read.parquet(run.control).collect()}
    assert control["returns"] == old and control["orders"] == RUN.replace(tzinfo=None)


def test_marks_carry_over_to_the_next_night_but_not_to_a_retry(spark, data_root, tmp_path):
    folder = _source(spark, data_root, tmp_path)
    run = nightly.NightlyRun(str(tmp_path / "run"))

    def landed(start):
        return {r.table_name: r.rows_landed for r in nightly.source_ingest(spark, folder, run, start, str(start)).collect()}

    first = landed(RUN)
    assert first["orders"] > 0 and landed(RUN) == first
    new = spark.read.parquet(f"{folder}/raw_orders.parquet").limit(3).withColumn("updated_at", F.lit(RUN + dt.timedelta(hours=5)))
    new.write.mode("append").parquet(f"{folder}/raw_orders.parquet")
    second = landed(RUN + dt.timedelta(days=1))
    assert second["orders"] == 3 and second["customers"] == first["customers"]


def test_a_failed_load_stops_the_batch_before_silver(spark, data_root, tmp_path):
    old = dt.datetime(1900, 1, 1)
    folder = _source(spark, data_root, tmp_path, [("returns", "dbo", "incremental", "updated_at", old)])
    run = nightly.NightlyRun(str(tmp_path / "run"))
    with pytest.raises(LoadFailed, match="returns"):
        nightly.nightly_batch(spark, folder, run, RUN)
    assert spark.read.parquet(run.control).count() == 6
    assert not (tmp_path / "run" / "silver").exists()


@pytest.mark.parametrize("block_size", [None, 500])
def test_the_second_night_merges_only_what_it_landed(spark, data_root, tmp_path, block_size):
    folder = _source(spark, data_root, tmp_path)
    first = nightly.NightlyRun(str(tmp_path / "first"))
    nightly.nightly_batch(spark, folder, first, RUN, block_size=block_size).collect()
    before = {r.order_id: r.status for r in nightly.read_silver(spark, first)["orders"].collect()}
    known, unseen = min(before), max(before) + 1

    # Made up for the test: a change and a new order after the mark, and an order stamped
    # before it, which the extract must not land.
    row = spark.read.parquet(f"{folder}/raw_orders.parquet").limit(1).withColumn("_rescued_data", F.lit(None).cast("string"))
    late, early = RUN + dt.timedelta(hours=5), RUN - dt.timedelta(days=3)
    for order_id, stamp in ((known, late), (unseen, late), (unseen + 1, early)):
        made = row.withColumn("order_id", F.lit(order_id).cast(row.schema["order_id"].dataType))
        made.withColumn("status", F.lit("Changed")).withColumn("updated_at", F.lit(stamp)).write.mode("append").parquet(f"{folder}/raw_orders.parquet")

    second = first if block_size else nightly.NightlyRun(str(tmp_path / "second"))
    previous = None if block_size else first
    for _ in range(2):  # the second time is a retry
        nightly.nightly_batch(spark, folder, second, RUN + dt.timedelta(days=1), previous, block_size).collect()
        after = {r.order_id: r.status for r in nightly.read_silver(spark, second)["orders"].collect()}
        assert after == before | {known: "Changed", unseen: "Changed"}


def test_rerun_changes_nothing(spark, data_root):
    rows = {r.metric: r for r in nightly.compare_runs(spark, f"{data_root}/sf0.001", RUN).collect()}
    assert set(rows) == {"fact_rows", "gross_revenue", "cost_of_goods", "gross_profit", "rows_differing"}
    assert all(r.equal for r in rows.values())
    assert rows["rows_differing"].first_value == 0 and rows["fact_rows"].first_value > 0


def test_block_stored_silver_matches_snapshots(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    snapshot = nightly.NightlyRun(str(tmp_path / "snapshot"))
    nightly.silver_refresh(spark, folder, snapshot).collect()
    blocked = nightly.NightlyRun(str(tmp_path / "blocked"))
    nightly.silver_refresh(spark, folder, blocked, block_size=500).collect()
    counts = {r.table_name: (r.row_count, r.duplicate_keys) for r in nightly.silver_refresh(spark, folder, blocked, block_size=500).collect()}
    a, b = nightly.read_silver(spark, snapshot), nightly.read_silver(spark, blocked)
    for name in ("orders", "payments", "order_items"):
        assert sorted(a[name].collect()) == sorted(b[name].select(*a[name].columns).collect())
        assert counts[name] == (a[name].count(), 0)
