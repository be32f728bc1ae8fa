"""Extracts, landing, replace, compaction, audit and the control table."""

import datetime as dt
import glob

import pytest

from tillpoint.jobs import batch
from tillpoint.sources import (
    audited_load,
    compact_table,
    incremental_extract,
    land_partition,
    next_control,
    read_flat_file,
    replace_table,
)

MARK = dt.datetime(2025, 12, 1, 2, 0, tzinfo=dt.timezone.utc)


def test_incremental_extract_is_strict_and_pushed_down(spark, tmp_path):
    rows = [(1, MARK - dt.timedelta(seconds=1)), (2, MARK), (3, MARK + dt.timedelta(seconds=1)), (4, None)]
    path = str(tmp_path / "src")
    spark.createDataFrame(rows, "id int, updated_at timestamp").write.parquet(path)
    out = incremental_extract(spark.read.parquet(path), "updated_at", MARK)
    assert [r.id for r in out.collect()] == [3]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThan(updated_at" in plan


def test_landing_retry_replaces_only_its_folder(spark, tmp_path):
    root = str(tmp_path / "landing")
    df = spark.createDataFrame([(1,), (1,)], "id int")
    run = dt.datetime(2025, 12, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    assert land_partition(df, root, "t", "2025-12-02", run).count() == 2
    land_partition(df, root, "t", "2025-12-01").count()
    assert land_partition(df.limit(0), root, "t", "2025-12-02", run).count() == 0
    assert glob.glob(f"{root}/t/ingest_date=2025-12-02/run=030405")
    assert spark.read.parquet(f"{root}/t/ingest_date=2025-12-01").count() == 2


def test_replace_table_refuses_its_own_input(spark, tmp_path):
    path = str(tmp_path / "tbl")
    spark.range(3).write.parquet(path)
    with pytest.raises(ValueError):
        replace_table(spark.read.parquet(path), path)


def test_compaction_keeps_rows_and_reduces_files(spark, tmp_path):
    src, dst = str(tmp_path / "small"), str(tmp_path / "big")
    spark.range(0, 1000, 1, 16).write.parquet(src)
    out = compact_table(spark, src, dst)
    assert sorted(r.id for r in out.collect()) == list(range(1000))
    assert len(glob.glob(f"{dst}/*.parquet")) < len(glob.glob(f"{src}/*.parquet"))


def test_audited_load_appends_started_and_succeeded(spark, tmp_path):
    df = spark.range(5)
    audit = str(tmp_path / "audit")
    first = audited_load(df, str(tmp_path / "t1"), audit, "r1", "p", "t").orderBy("audit_id").collect()
    assert [(r.status, r.row_count) for r in first] == [("Started", None), ("Succeeded", 5)]
    assert first[0].run_start_at == first[1].run_start_at and first[1].run_end_at >= first[1].run_start_at
    audited_load(df, str(tmp_path / "t2"), audit, "r2", "p", "t").collect()
    ids = [r.audit_id for r in spark.read.parquet(audit).orderBy("audit_id").collect()]
    assert ids == [1, 2, 3, 4]


def test_failed_load_is_logged(spark, tmp_path):
    from pyspark.sql import functions as F

    bad = spark.range(3).select(F.assert_true(F.col("id") < 1, "boom" * 2500).alias("x"))
    audit = str(tmp_path / "audit")
    from tillpoint.sources.audit import LoadFailed

    with pytest.raises(LoadFailed):
        audited_load(bad, str(tmp_path / "t"), audit, "r", "p", "t")
    rows = spark.read.parquet(audit).orderBy("audit_id").collect()
    assert [r.status for r in rows] == ["Started", "Failed"] and "boom" * 2500 in rows[1].error_message


def test_control_marks(spark):
    control = spark.createDataFrame(
        [("orders", "dbo", "incremental", "updated_at", MARK), ("customers", "dbo", "full", None, MARK), ("payments", "dbo", "incremental", "updated_at", MARK)],
        "table_name string, source_schema string, load_type string, watermark_column string, last_loaded_at timestamp",
    )
    start = MARK + dt.timedelta(days=1)
    got = {r.table_name: r.last_loaded_at for r in next_control(control, start, ["payments"]).collect()}
    assert got["orders"] == start.replace(tzinfo=None) and got["customers"] == MARK.replace(tzinfo=None)
    assert got["payments"] == MARK.replace(tzinfo=None)


def test_flat_file_csv_reads_text_with_header(spark, tmp_path):
    path = tmp_path / "spend.csv"
    path.write_text("spend_date,channel,spend_amount\n2024-01-01, Search ,\"1,234.50\"\n2024-01-02,,12.00\n")
    rows = read_flat_file(spark, str(path)).collect()
    assert rows[0].spend_amount == "1,234.50" and rows[1].channel is None
    assert all(f.dataType.simpleString() == "string" for f in read_flat_file(spark, str(path)).schema.fields)


def test_csv_keeps_quoted_text_and_matches_columns_by_name(spark, tmp_path):
    path = tmp_path / "spend.csv"
    path.write_text('channel,campaign\nSearch,"The ""Big"" sale, part 2"\nMail,"two\nlines"\n')
    rows = read_flat_file(spark, str(path), ["campaign", "channel"]).collect()
    assert [tuple(r) for r in rows] == [('The "Big" sale, part 2', "Search"), ("two\nlines", "Mail")]


def test_lookback_rereads_a_margin_before_the_mark(spark):
    rows = [(1, MARK - dt.timedelta(minutes=30)), (2, MARK - dt.timedelta(hours=2)), (3, MARK + dt.timedelta(seconds=1))]
    df = spark.createDataFrame(rows, "id int, updated_at timestamp")
    got = incremental_extract(df, "updated_at", MARK, lookback=dt.timedelta(hours=1))
    assert sorted(r.id for r in got.collect()) == [1, 3]


def test_column_mapping_nulls_values_that_do_not_fit(spark):
    from decimal import Decimal

    from tillpoint.sources import map_columns

    df = spark.createDataFrame([(3_000_000_000, "a", Decimal("12345678901.00")), (7, "b", Decimal("1.50"))], "id bigint, name string, price decimal(20,2)")
    out = map_columns(df, [("id", "product_id", "int"), ("price", "unit_price", "decimal(10,2)")]).collect()
    assert out[0].product_id is None and out[0].unit_price is None
    assert (out[1].product_id, out[1].unit_price) == (7, Decimal("1.50"))
    assert list(out[0].asDict()) == ["product_id", "unit_price"]


def test_keyed_write_keeps_each_key_in_one_file(spark, tmp_path):
    from tillpoint.streaming.events import write_keyed

    records = spark.createDataFrame([(str(k % 5), f"v{k}") for k in range(100)], "key string, value string")
    path = str(tmp_path / "keyed")
    write_keyed(records, path, 4)
    from pyspark.sql import functions as F

    per_file = spark.read.parquet(path).withColumn("f", F.input_file_name())
    files_per_key = {r.key: r.n for r in per_file.groupBy("key").agg(F.countDistinct("f").alias("n")).collect()}
    assert files_per_key == {str(k): 1 for k in range(5)}


def test_a_failed_payment_load_returns_its_audit_rows(spark, data_root, tmp_path):
    (tmp_path / "raw").write_text("a file where the load needs a folder")
    rows = batch.audited_table_load(spark, f"{data_root}/sf0.001", run_id="r", root=str(tmp_path)).orderBy("audit_id").collect()
    assert [r.status for r in rows] == ["Started", "Failed"] and rows[1].error_message


def test_a_cleaned_table_replaces_the_one_before(spark, data_root, tmp_path):
    from tillpoint.jobs import batch

    for _ in range(2):
        cleaned = batch.clean_products(spark, f"{data_root}/sf0.001", root=str(tmp_path))
        assert [x.name for x in tmp_path.iterdir()] == ["products"]
    assert spark.read.parquet(str(tmp_path / "products")).count() == cleaned.count() > 0
