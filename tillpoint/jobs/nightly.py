"""The nightly batch: ingest by control table, silver refresh, gold build
with tests, reports, and the rerun comparison.

Every run writes complete new table folders under its own root and reads
the previous run's silver only as merge targets, so a job never overwrites
its own input and a rerun is safe."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillpoint.functions import to_utc_datetime
from tillpoint.jobs.inputs import BRONZE_TABLES, CONTROL_TABLE, SILVER_TABLES, bronze, gold_layer
from tillpoint.operators import (
    duplicate_key_count,
    hot_keys,
    insert_if_absent,
    merge_changes,
    null_profile,
    rows_differing,
    upsert_if_newer,
)
from tillpoint.plans import quality, reports, silver
from tillpoint.session import new_run_dir
from tillpoint.sources import (
    audited_load,
    full_extract,
    incremental_extract,
    landing_path,
    next_control,
    read_or_empty,
    read_table,
    replace_table,
)
from tillpoint.sources.audit import LoadFailed, log_failed_load
from tillpoint.sources.blocks import BLOCK, merge_touched_blocks

c = F.col
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
# Silver tables that each night replaces; the other keyed ones are merged.
REPLACED_TABLES = ("customers", "products")
# Keys of the silver tables; marketing spend has none.
SILVER_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
    "payments": "payment_id",
    "marketing_spend": None,
    "supplier_price_list": "product_id",
}


@dataclass(frozen=True)
class NightlyRun:
    """Folders of one nightly run."""

    root: str

    @property
    def landing(self) -> str:
        return f"{self.root}/landing"

    @property
    def audit(self) -> str:
        return f"{self.root}/pipeline_audit"

    @property
    def control(self) -> str:
        return f"{self.root}/etl_control"

    @property
    def marks(self) -> str:
        """The load marks that each run left for the tables it loaded, appended with its start."""
        return f"{self.root}/etl_control_history"

    @property
    def merged(self) -> str:
        """The starts of the runs whose rows have reached silver."""
        return f"{self.root}/silver_history"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def changes(self) -> str:
        """What the run's merges changed in silver, one folder per table."""
        return f"{self.root}/silver_changes"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"


def _micros(moment: dt.datetime) -> int:
    return (moment - EPOCH) // dt.timedelta(microseconds=1)


def _micros_to_datetime(micros: int | None) -> dt.datetime | None:
    return None if micros is None else EPOCH + dt.timedelta(microseconds=int(micros))


MARKS_SCHEMA = StructType().add("table_name", "string").add("last_loaded_at", "timestamp").add("run_start", LongType())
MERGED_SCHEMA = StructType().add("run_start", LongType())


def control_before(
    spark: SparkSession, source_dir: str, run: NightlyRun, run_start_at: dt.datetime, previous: NightlyRun | None = None
) -> DataFrame:
    """The control table with the marks of the last load of each table that started
    earlier, on this root or the previous one. A retry with the same start therefore
    lands the same rows again."""
    control = read_table(spark, source_dir, CONTROL_TABLE)
    history = read_or_empty(spark, run.marks, MARKS_SCHEMA)
    if previous:
        history = history.unionByName(read_or_empty(spark, previous.marks, MARKS_SCHEMA))
    earlier = history.where(c("run_start") < _micros(run_start_at))
    last = earlier.groupBy("table_name").agg(F.max(F.struct("run_start", "last_loaded_at")).alias("_last"))
    marked = control.join(last, "table_name", "left")
    mark = F.coalesce("_last.last_loaded_at", "last_loaded_at")
    return marked.withColumn("last_loaded_at", mark).select(control.columns)


def rows_to_merge(
    spark: SparkSession, source_dir: str, run: NightlyRun, run_start_at: dt.datetime, earlier: NightlyRun
) -> dict[str, DataFrame] | None:
    """Per bronze table the landed rows that are not in ``earlier``'s silver yet: this
    run's, and those of runs that stopped before silver. None if no earlier run has
    built silver there, so all history is needed.

    Only the starts of runs since then reach the driver."""
    start = _micros(run_start_at)
    last = read_or_empty(spark, earlier.merged, MERGED_SCHEMA).where(c("run_start") <= start)
    # A retry merges again what its first attempt merged.
    last_merged = last.agg(F.max(F.when(c("run_start") < start, c("run_start"))), F.count("run_start")).first()
    if not last_merged[1]:
        return None
    landed: dict[str, list[str]] = {}
    for folder in dict.fromkeys((earlier, run)):
        loads = read_or_empty(spark, folder.marks, MARKS_SCHEMA).where(c("run_start").between((last_merged[0] or start - 1) + 1, start))
        for row in loads.select("table_name", "run_start").distinct().orderBy("run_start").collect():
            at = _micros_to_datetime(row["run_start"])
            table = f"raw_{row['table_name']}"
            landed.setdefault(table, []).append(landing_path(folder.landing, table, at.date(), at))
    replaced = {s.bronze for s in silver.KEYED_SOURCES if s.silver in REPLACED_TABLES}
    rows = {}
    for table in BRONZE_TABLES:
        paths = landed.get(table, [])
        if paths:
            rows[table] = spark.read.parquet(*(paths[-1:] if table in replaced else paths))
        elif table not in replaced:
            rows[table] = bronze(spark, source_dir, table).where(F.lit(False))
    return rows


def source_ingest(
    spark: SparkSession,
    source_dir: str,
    run: NightlyRun,
    run_start_at: dt.datetime,
    run_id: str,
    pipeline_name: str = "nightly_source_ingest",
    previous: NightlyRun | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Land every control-table source for the run, full or incremental,
    audit each load, and persist the advanced control table afterwards. With
    ``until``, the sources are read as they were on that day.

    Only the control rows (one per source table) reach the driver."""
    control = control_before(spark, source_dir, run, run_start_at, previous)
    plan = control.select("table_name", "load_type", "watermark_column", F.unix_micros("last_loaded_at").alias("mark")).collect()
    results, failed = [], []
    for row in plan:
        table = row["table_name"]
        try:
            source = bronze(spark, source_dir, f"raw_{table}", until)
            if row["load_type"] == "incremental":
                extract = incremental_extract(source, row["watermark_column"], _micros_to_datetime(row["mark"]))
            else:
                extract = full_extract(source)
            target = landing_path(run.landing, f"raw_{table}", run_start_at.date(), run_start_at)
            audit = audited_load(extract, target, run.audit, run_id, pipeline_name, table)
            landed = audit.where(c("status") == "Succeeded").select("row_count").first()[0]
            results.append((table, int(landed), "Succeeded"))
        except LoadFailed:  # already in the audit table; the mark stays
            failed.append(table)
            results.append((table, None, "Failed"))
        except Exception as err:  # the source could not be read; the mark stays
            log_failed_load(spark, run.audit, run_id, pipeline_name, table, err)
            failed.append(table)
            results.append((table, None, "Failed"))
    new_control = replace_table(next_control(control, run_start_at, failed), run.control)
    run_start = F.lit(_micros(run_start_at)).cast("bigint").alias("run_start")
    loaded = new_control.where(~c("table_name").isin(failed)) if failed else new_control
    loaded.select("table_name", "last_loaded_at", run_start).write.mode("append").parquet(run.marks)
    outcome = spark.createDataFrame(
        results,
        StructType([StructField("table_name", StringType()), StructField("rows_landed", LongType()), StructField("status", StringType())]),
    )
    return outcome.join(new_control, "table_name").select(
        "table_name", "load_type", "rows_landed", c("last_loaded_at").alias("new_last_loaded_at"), "status"
    )


def _table_counts(df: DataFrame, name: str, key: str | None) -> DataFrame:
    if key is None:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), c("row_count").cast("bigint"), F.lit(None).cast("bigint").alias("duplicate_keys")
        )
    return duplicate_key_count(df, key).select(
        F.lit(name).alias("table_name"), c("total_rows").cast("bigint").alias("row_count"), c("duplicate_keys").cast("bigint")
    )


def _profiles(tables: dict[str, DataFrame], keyed: dict[str, DataFrame], keys: dict[str, str | None], path: str) -> None:
    """Write the null profile of ``tables`` and the duplicate-key counts of ``keyed``."""
    nulls = reduce(DataFrame.unionByName, [null_profile(df, name) for name, df in tables.items()])
    nulls.write.mode("overwrite").parquet(f"{path}/null_profile")
    dups = reduce(DataFrame.unionByName, [_table_counts(df, name, keys.get(name)) for name, df in keyed.items()])
    dups.write.mode("overwrite").parquet(f"{path}/duplicate_keys")


def silver_refresh(
    spark: SparkSession,
    source_dir: str,
    run: NightlyRun,
    previous: NightlyRun | None = None,
    block_size: int | None = None,
    landed: dict[str, DataFrame] | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Profile bronze, clean all sources, replace customers, products and the
    flat files, merge orders and payments if newer and insert new order items
    into the previous silver (empty when there is none), then profile silver.
    Returns (table_name, row_count, duplicate_keys) per silver table.

    With ``block_size`` the three merged tables live in ``run.silver`` itself,
    stored in key blocks: pass the same run root every night and each merge
    rewrites only the blocks its batch touches. With ``landed`` only those bronze
    rows are profiled, cleaned and merged, instead of all history (``until`` a day);
    what merging them into ``previous`` changes is written to ``run.changes``."""
    raw = {t: bronze(spark, source_dir, t, until) for t in BRONZE_TABLES} | (landed or {})
    bronze_keys = {s.bronze: s.key for s in silver.KEYED_SOURCES}
    _profiles(
        raw,
        {s.bronze: silver.typed_rows(raw[s.bronze], s) for s in silver.KEYED_SOURCES},
        bronze_keys,
        f"{run.root}/profiles/bronze",
    )
    written: dict[str, DataFrame] = {}
    for s in silver.KEYED_SOURCES:
        cleaned = silver.clean_keyed(raw[s.bronze], s)
        if s.silver in REPLACED_TABLES:
            written[s.silver] = replace_table(cleaned, f"{run.silver}/{s.silver}")
            continue
        version = None if s.silver == "order_items" else s.version
        if block_size:
            staging = f"{run.root}/_staging/{s.silver}-{uuid.uuid4().hex[:12]}"
            written[s.silver] = merge_touched_blocks(
                spark, f"{run.silver}/{s.silver}", cleaned, [s.key], version, block_size, staging
            )
            continue
        prior = f"{previous.silver}/{s.silver}" if previous else None
        target = read_or_empty(spark, prior, cleaned.schema)
        if landed is not None:
            replace_table(merge_changes(target, cleaned, [s.key], version), f"{run.changes}/{s.silver}")
        if version is None:
            result = insert_if_absent(target, cleaned, [s.key])
        else:
            result = upsert_if_newer(target, cleaned, [s.key], version)
        written[s.silver] = replace_table(result, f"{run.silver}/{s.silver}")
    written["marketing_spend"] = replace_table(
        silver.clean_marketing_spend(read_table(spark, source_dir, "marketing_spend")), f"{run.silver}/marketing_spend"
    )
    written["supplier_price_list"] = replace_table(
        silver.clean_supplier_prices(read_table(spark, source_dir, "supplier_price_list")), f"{run.silver}/supplier_price_list"
    )
    _profiles(written, written, SILVER_KEYS, f"{run.root}/profiles/silver")
    return spark.read.parquet(f"{run.root}/profiles/silver/duplicate_keys")


def read_silver(spark: SparkSession, run: NightlyRun) -> dict[str, DataFrame]:
    """The silver tables of a run, without the storage-only key-block column."""
    tables = {name: spark.read.parquet(f"{run.silver}/{name}") for name in SILVER_TABLES}
    return {name: df.drop(BLOCK) if BLOCK in df.columns else df for name, df in tables.items()}


GOLD_TABLES = ("dim_customer", "dim_product", "dim_date", "fact_sales", "fact_marketing_spend")


def gold_build(spark: SparkSession, run: NightlyRun) -> DataFrame:
    """Stage silver as views, write the three dimensions and two facts, then
    run the eighteen mart tests on the written tables."""
    silver_tables = read_silver(spark, run)
    hot = hot_keys(silver_tables["order_items"], "product_id")
    layer = gold_layer(spark, silver_tables, None if hot.isEmpty() else hot)
    for name in ("sales_enriched",):
        layer[name].createOrReplaceTempView(name)
    written = {name: replace_table(layer[name], f"{run.gold}/{name}") for name in GOLD_TABLES}
    tests = quality.mart_tests(written)
    return replace_table(tests, f"{run.gold}/_tests")


def write_reports(spark: SparkSession, run: NightlyRun) -> dict[str, DataFrame]:
    """The dashboard reports over the written marts."""
    g = {name: spark.read.parquet(f"{run.gold}/{name}") for name in GOLD_TABLES}
    s = read_silver(spark, run)
    fact = g["fact_sales"]
    # Summed per product first, so a best seller's rows do not meet in the join.
    per_product = fact.groupBy("product_id", "status").agg(
        F.sum("gross_revenue").alias("gross_revenue"), F.sum("quantity").alias("quantity")
    )
    out = {
        "sales_kpis": reports.sales_kpis(fact),
        "sales_kpis_by_status": reports.sales_kpis_by_status(fact),
        "monthly_revenue_trend": reports.monthly_revenue_trend(fact, g["dim_date"]),
        "customer_performance": reports.customer_performance(fact, g["dim_customer"]),
        "product_profitability": reports.product_profitability(fact),
        "revenue_by_category": reports.revenue_by_category(
            per_product.join(s["products"].select("product_id", "category"), "product_id", "left")
        ),
        "top_products_by_revenue": reports.top_products(fact, s["products"]),
        "top_cities_by_revenue": reports.top_cities(fact, g["dim_customer"]),
        "marketing_spend_by_channel_month": reports.marketing_spend_by_channel_month(g["fact_marketing_spend"]),
        "returns_report": reports.returns_report(fact),
        "reconcile_sales": reports.reconcile_sales(fact),
    }
    return {name: replace_table(df, f"{run.gold}/reports/{name}") for name, df in out.items()}


def fact_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("gross_revenue").alias("gross_revenue"),
        reports.cost_of_goods().alias("cost_of_goods"),
        F.sum("gross_profit").alias("gross_profit"),
    )


def load_silver(
    spark: SparkSession,
    source_dir: str,
    run: NightlyRun,
    run_start_at: dt.datetime,
    previous: NightlyRun | None = None,
    block_size: int | None = None,
    until: dt.date | None = None,
) -> None:
    """The first half of a night: ingest, then silver if every load succeeded.

    Where an earlier run has built silver (``previous``, or this root when stored in
    blocks), only the rows landed since are cleaned and merged into it."""
    run_id = str(uuid.uuid4())
    loads = source_ingest(spark, source_dir, run, run_start_at, run_id, previous=previous, until=until).collect()
    if failed := sorted(row["table_name"] for row in loads if row["status"] == "Failed"):
        raise LoadFailed(f"nightly ingest failed for {', '.join(failed)}; nothing was built")
    earlier = run if block_size else previous
    landed = rows_to_merge(spark, source_dir, run, run_start_at, earlier) if earlier else None
    silver_refresh(spark, source_dir, run, previous, block_size, landed, until).collect()
    spark.createDataFrame([(_micros(run_start_at),)], MERGED_SCHEMA).write.mode("append").parquet(run.merged)


def nightly_batch(
    spark: SparkSession,
    source_dir: str,
    run: NightlyRun,
    run_start_at: dt.datetime,
    previous: NightlyRun | None = None,
    block_size: int | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Ingest, silver, gold with tests, then reports; each step runs only after
    the previous one succeeded. Returns the headline row over the fact."""
    load_silver(spark, source_dir, run, run_start_at, previous, block_size, until)
    tests = gold_build(spark, run)
    write_reports(spark, run)
    tests_failed = tests.where(~c("passed")).count()
    fact = spark.read.parquet(f"{run.gold}/fact_sales")
    return fact_totals(fact).withColumn("tests_failed", F.lit(tests_failed).cast("bigint"))


def _run_start(run_start_at) -> dt.datetime:
    return to_utc_datetime(run_start_at) if run_start_at is not None else dt.datetime.now(dt.timezone.utc)


def nightly_source_ingest(spark: SparkSession, source_dir: str, run_start_at=None, root: str | None = None) -> DataFrame:
    """Land every control-table source for the run day and advance the marks."""
    run = NightlyRun(root or new_run_dir(spark, "nightly"))
    return source_ingest(spark, source_dir, run, _run_start(run_start_at), str(uuid.uuid4()))


def bronze_to_silver_refresh(
    spark: SparkSession, source_dir: str, root: str | None = None, previous: str | None = None, block_size: int | None = None
) -> DataFrame:
    """The silver refresh into empty (or ``previous``) silver targets, or into
    block-stored silver under ``root`` when ``block_size`` is given."""
    run = NightlyRun(root or new_run_dir(spark, "nightly"))
    return silver_refresh(spark, source_dir, run, NightlyRun(previous) if previous else None, block_size)


def gold_star_schema_build(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver refresh, then the star schema and its eighteen tests."""
    run = NightlyRun(root or new_run_dir(spark, "nightly"))
    silver_refresh(spark, source_dir, run).collect()
    return gold_build(spark, run)


def nightly_batch_end_to_end(
    spark: SparkSession,
    source_dir: str,
    run_start_at=None,
    root: str | None = None,
    previous: str | None = None,
    block_size: int | None = None,
) -> DataFrame:
    """The whole nightly batch; returns the headline figures of the fact."""
    run = NightlyRun(root or new_run_dir(spark, "nightly"))
    prior = NightlyRun(previous) if previous else None
    return nightly_batch(spark, source_dir, run, _run_start(run_start_at), prior, block_size)


COMPARED_METRICS = ("fact_rows", "gross_revenue", "cost_of_goods", "gross_profit")


def compare_runs(spark: SparkSession, source_dir: str, run_start_at=None) -> DataFrame:
    """Run the nightly batch twice with the same inputs, the second over the
    first's silver, and compare the two sales facts: totals, and rows found in
    only one of them (repeats counted)."""
    start = _run_start(run_start_at)
    first, second = NightlyRun(new_run_dir(spark, "nightly")), NightlyRun(new_run_dir(spark, "nightly"))
    nightly_batch(spark, source_dir, first, start).collect()
    nightly_batch(spark, source_dir, second, start, previous=first).collect()
    a = spark.read.parquet(f"{first.gold}/fact_sales")
    b = spark.read.parquet(f"{second.gold}/fact_sales")
    ta, tb = fact_totals(a).first(), fact_totals(b).first()
    only_a, only_b = rows_differing(a, b).agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in ("only_first", "only_second")]).first()
    rows = [(m, ta[m], tb[m]) for m in COMPARED_METRICS] + [("rows_differing", only_a, only_b)]
    schema = "metric string, first_value decimal(38,2), second_value decimal(38,2)"
    from decimal import Decimal

    data = [(m, None if x is None else Decimal(x), None if y is None else Decimal(y)) for m, x, y in rows]
    return spark.createDataFrame(data, schema).withColumn(
        "equal", F.coalesce(c("first_value") == c("second_value"), c("first_value").isNull() & c("second_value").isNull())
    )
