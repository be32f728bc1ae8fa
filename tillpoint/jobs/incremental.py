"""Two nights in a row, and what follows from the second one's changes: a sales fact
that is brought up to date instead of rebuilt, and silver rows that the incremental
loads missed.

The first night sees the sources as they were on its day and builds silver from all of
it. The second reads the marks that the first one left, lands only newer rows and
merges those."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime
from tillpoint.jobs.inputs import bronze
from tillpoint.jobs.nightly import REPLACED_TABLES, SILVER_KEYS, NightlyRun, load_silver, nightly_batch, read_silver
from tillpoint.operators import row_changes
from tillpoint.plans import gold, repair, silver
from tillpoint.session import new_run_dir
from tillpoint.sources import read_table, replace_table

c = F.col
FIRST_RUN = "2025-12-01 02:00:00"
SECOND_RUN = "2026-03-01 02:00:00"


def _two_nights(spark: SparkSession, source_dir: str, root: str | None, first_run, second_run, night) -> tuple[NightlyRun, NightlyRun]:
    """Run ``night`` (a whole batch or only up to silver) twice, below one folder."""
    root = root or new_run_dir(spark, "two-nights")
    first, second = NightlyRun(f"{root}/first"), NightlyRun(f"{root}/second")
    first_start = to_utc_datetime(first_run)
    for done in (
        night(spark, source_dir, first, first_start, until=first_start.date()),
        night(spark, source_dir, second, to_utc_datetime(second_run), previous=first),
    ):
        if done is not None:
            done.collect()
    return first, second


def _skipped(spark: SparkSession, source_dir: str, control: DataFrame, first_day: dt.date, mark: dt.datetime) -> DataFrame:
    """(table_name, rows_skipped): rows that landed after ``first_day`` but that an
    incremental extract from ``mark`` leaves out. The control table's few rows are read
    to know the sources."""
    counts = []
    for row in control.select("table_name", "load_type", "watermark_column").collect():
        late = bronze(spark, source_dir, f"raw_{row['table_name']}").where(c("ingest_date") > F.lit(first_day))
        taken = F.lit(True) if row["load_type"] != "incremental" else F.coalesce(c(row["watermark_column"]) > F.lit(mark), F.lit(False))
        counts.append(late.agg(F.count_if(~taken).alias("rows_skipped")).withColumn("table_name", F.lit(row["table_name"])))
    return reduce(DataFrame.unionByName, counts)


def two_night_incremental_batch(
    spark: SparkSession, source_dir: str, first_run=FIRST_RUN, second_run=SECOND_RUN, root: str | None = None
) -> DataFrame:
    """Run the whole nightly batch on two nights and say, for each source table, what
    the second one landed, skipped, added and changed. Below the same ``root``, a retry
    lands the same rows and leaves silver and gold as they are."""
    first, second = _two_nights(spark, source_dir, root, first_run, second_run, nightly_batch)
    before, after = read_silver(spark, first), read_silver(spark, second)
    changed = []
    for source in silver.KEYED_SOURCES:
        name = source.silver
        if name in REPLACED_TABLES:
            changes = row_changes(before[name], after[name], [SILVER_KEYS[name]])
        else:
            changes = spark.read.parquet(f"{second.changes}/{name}")
        added = F.count_if(c("before").isNull()).alias("keys_added")
        mended = F.count_if(c("before").isNotNull() & c("after").isNotNull()).alias("keys_changed")
        changed.append(changes.agg(added, mended).withColumn("table_name", F.lit(name)))
    control = spark.read.parquet(second.control)
    mark = to_utc_datetime(first_run)
    landed = spark.read.parquet(second.audit).where("status = 'Succeeded'")
    landed = landed.groupBy("table_name").agg(F.max_by("row_count", "run_start_at").alias("rows_landed"))
    return (
        control.join(landed, "table_name")
        .join(_skipped(spark, source_dir, control, mark.date(), mark), "table_name")
        .join(reduce(DataFrame.unionByName, changed), "table_name")
        .select("table_name", "rows_landed", "rows_skipped", "keys_added", "keys_changed", "last_loaded_at")
    )


def incremental_gold_refresh(
    spark: SparkSession, source_dir: str, first_run=FIRST_RUN, second_run=SECOND_RUN, root: str | None = None
) -> DataFrame:
    """Bring the first night's sales fact up to date with what the second night's merges
    changed, and return the fact rows removed and added. Both the fact and the changes
    are written to the second night's gold folder."""
    first, second = _two_nights(spark, source_dir, root, first_run, second_run, load_silver)
    prices = silver.clean_supplier_prices(read_table(spark, source_dir, "supplier_price_list"))
    old, new = read_silver(spark, first), read_silver(spark, second)
    fact = replace_table(gold.fact_sales(gold.sales_lines(old["order_items"], old["orders"], prices)), f"{first.gold}/fact_sales")

    def changed(table: str) -> DataFrame:
        return spark.read.parquet(f"{second.changes}/{table}").select("after.order_id")

    touched = replace_table(changed("orders").union(changed("order_items")).distinct(), f"{second.gold}/touched_orders")
    items, orders = (new[t].join(touched, "order_id", "left_semi") for t in ("order_items", "orders"))
    rebuilt = replace_table(gold.fact_sales(gold.sales_lines(items, orders, prices)), f"{second.gold}/rebuilt_sales")
    replace_table(fact.join(touched, "order_id", "left_anti").select(fact.columns).unionByName(rebuilt), f"{second.gold}/fact_sales")

    replaced = fact.join(touched, "order_id", "left_semi").select(fact.columns)
    removed = replaced.exceptAll(rebuilt).select(F.lit("removed").alias("change"), "*")
    added = rebuilt.exceptAll(replaced).select(F.lit("added").alias("change"), "*")
    return replace_table(removed.unionByName(added), f"{second.gold}/fact_sales_changes")


def repair_missed_changes(
    spark: SparkSession, source_dir: str, first_run=FIRST_RUN, second_run=SECOND_RUN, root: str | None = None
) -> DataFrame:
    """Compare silver after two incremental nights with a cleaning of all history, write
    mended orders, order items and payments below ``silver_mended``, and return the keys
    that were missing or outdated."""
    _, second = _two_nights(spark, source_dir, root, first_run, second_run, load_silver)
    kept, found = read_silver(spark, second), []
    for source in (silver.ORDERS, silver.ORDER_ITEMS, silver.PAYMENTS):
        truth = silver.clean_keyed(bronze(spark, source_dir, source.bronze), source)
        path = f"{second.root}/silver_mended/{source.silver}"
        replaced_if_newer = source is not silver.ORDER_ITEMS
        missed = repair.missed_rows(kept[source.silver], truth, source.key, source.version, replaced_if_newer)
        missed = replace_table(missed, f"{path}_missed")
        replace_table(repair.mended(kept[source.silver], missed, source.key), path)
        found.append(
            missed.select(
                F.lit(source.silver).alias("table_name"),
                c(source.key).alias("key_value"),
                "problem",
                c(source.version).alias("source_stamp"),
            )
        )
    return reduce(DataFrame.unionByName, found)
