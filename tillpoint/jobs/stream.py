"""Stream jobs over the broker's order-event records, and the batch reports
that read the same events."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.functions import to_utc_datetime
from tillpoint.jobs.inputs import EVENT_RECORDS
from tillpoint.session import new_run_dir
from tillpoint.sources import new_file_count, read_table, replace_table
from tillpoint.streaming import layers, operations, tracking
from tillpoint.streaming import reports as event_reports
from tillpoint.streaming.events import EVENT_SCHEMA, RECORD_SCHEMA, encode_events, newest_event, parse_events, silver_events, write_keyed

c = F.col


@dataclass(frozen=True)
class StreamTables:
    """Where one deployment of the three layers keeps its tables and checkpoints."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/order_events"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/order_events"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold/revenue_windows"

    @property
    def revenue_changes(self) -> str:
        return f"{self.root}/gold/revenue_changes"

    @property
    def order_tracking(self) -> str:
        return f"{self.root}/gold/order_tracking"

    def checkpoint(self, layer: str) -> str:
        return f"{self.root}/_checkpoints/{layer}"


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EVENT_RECORDS)


def _record_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The record table as a stream, whether it is one file or a folder of files. Written
    as a pattern, as a stream accepts a single file only where a pattern matches it."""
    return layers.record_file_stream(spark, f"{source_dir.rstrip('/')}/{EVENT_RECORDS}.parque[t]", RECORD_SCHEMA)


def run_bronze(spark: SparkSession, source_dir: str, tables: StreamTables) -> None:
    layers.stream_append(layers.bronze_stream(_record_stream(spark, source_dir)), tables.bronze, tables.checkpoint("bronze"))


def _bronze_schema(spark: SparkSession, tables: StreamTables):
    return spark.read.parquet(tables.bronze).schema


def run_silver(spark: SparkSession, tables: StreamTables, bounded: bool = False, target: str | None = None) -> None:
    bronze = layers.stream_from_table(spark, tables.bronze, _bronze_schema(spark, tables))
    layer = "silver_bounded" if bounded else "silver"
    layers.stream_append(layers.silver_stream(bronze, bounded=bounded), target or tables.silver, tables.checkpoint(layer))


def run_gold(spark: SparkSession, tables: StreamTables) -> None:
    silver = layers.stream_from_table(spark, tables.silver, EVENT_SCHEMA)
    layers.stream_append(layers.gold_stream(silver), tables.gold, tables.checkpoint("gold"))


def run_revenue_changes(spark: SparkSession, tables: StreamTables) -> None:
    """Run it after the gold layer, not beside it: the hour before a window is looked up
    in the gold table as it is when this run starts."""
    windows = layers.stream_from_table(spark, tables.gold, layers.WINDOW_SCHEMA)
    known = spark.read.schema(layers.WINDOW_SCHEMA).parquet(tables.gold)
    changes = layers.revenue_change_stream(windows, known)
    layers.stream_append(changes, tables.revenue_changes, tables.checkpoint("revenue_changes"))


def run_order_tracking(spark: SparkSession, tables: StreamTables, max_age: dt.timedelta = tracking.MAX_AGE) -> None:
    silver = layers.stream_from_table(spark, tables.silver, EVENT_SCHEMA)
    updates = tracking.order_tracking_stream(silver, max_age)
    tracking.write_updates(updates, tables.order_tracking, tables.checkpoint("order_tracking"))


def run_all_layers(spark: SparkSession, source_dir: str, tables: StreamTables) -> None:
    """Bronze, then silver, then gold, each until its input is exhausted."""
    run_bronze(spark, source_dir, tables)
    run_silver(spark, tables)
    run_gold(spark, tables)


def _tables(spark: SparkSession, root: str | None) -> StreamTables:
    return StreamTables(root or new_run_dir(spark, "order-event-stream"))


def order_event_stream_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Broker records appended to the bronze event table."""
    tables = _tables(spark, root)
    run_bronze(spark, source_dir, tables)
    return spark.read.parquet(tables.bronze)


def order_event_stream_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Bronze records parsed and de-duplicated into the silver event table."""
    tables = _tables(spark, root)
    run_bronze(spark, source_dir, tables)
    run_silver(spark, tables)
    return spark.read.parquet(tables.silver)


def order_event_stream_gold(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Closed 5-minute payment revenue windows in the gold table."""
    tables = _tables(spark, root)
    run_all_layers(spark, source_dir, tables)
    return spark.read.parquet(tables.gold)


def order_event_stream_end_to_end(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The three layers in sequence, each resumable from its checkpoint."""
    tables = _tables(spark, root)
    run_all_layers(spark, source_dir, tables)
    return spark.read.parquet(tables.gold)


def live_revenue_change(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Each closed revenue window against the average of the hour before it."""
    tables = _tables(spark, root)
    run_all_layers(spark, source_dir, tables)
    run_revenue_changes(spark, tables)
    return spark.read.parquet(tables.revenue_changes)


def live_order_tracking(
    spark: SparkSession, source_dir: str, root: str | None = None, max_age: dt.timedelta = tracking.MAX_AGE
) -> DataFrame:
    """Each order with the times of its payment, shipping and cancellation, and the refund due."""
    tables = _tables(spark, root)
    run_bronze(spark, source_dir, tables)
    run_silver(spark, tables)
    run_order_tracking(spark, tables, max_age)
    return tracking.tracked_orders(spark, tables.order_tracking)


def stream_dedup_within_watermark(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver events de-duplicated with state bounded by the watermark."""
    tables = _tables(spark, root)
    run_bronze(spark, source_dir, tables)
    target = f"{tables.root}/silver/order_events_bounded"
    run_silver(spark, tables, bounded=True, target=target)
    return spark.read.parquet(target)


def compact_new(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Add the rows that arrived in silver and gold since the last run to their compacted
    copies; returns the compacted silver table."""
    copies = []
    for path, name, schema in ((tables.silver, "order_events", EVENT_SCHEMA), (tables.gold, "revenue_windows", layers.WINDOW_SCHEMA)):
        target = f"{tables.root}/compacted/{name}"
        rows = layers.stream_from_table(spark, path, schema)
        files = new_file_count(spark, path, target)
        layers.stream_append(rows.coalesce(files), target, tables.checkpoint(f"compacted_{name}"))
        copies.append(spark.read.schema(schema).parquet(target))
    return copies[0]


def compact_event_tables(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream all layers, then write compacted copies of silver and gold apart
    from the streaming sinks; returns the compacted silver table."""
    tables = _tables(spark, root)
    run_all_layers(spark, source_dir, tables)
    return compact_new(spark, tables)


def replay_clock(events: DataFrame) -> dt.datetime | None:
    """The clock for replaying a recorded event log: its newest event time.
    Scheduled runs pass their logical run time as ``now`` instead."""
    micros = events.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=int(micros))


def _clock(now, events: DataFrame) -> dt.datetime:
    if now is not None:
        return to_utc_datetime(now)
    return replay_clock(events) or dt.datetime.now(dt.timezone.utc)


def hourly_stream_operations(
    spark: SparkSession, source_dir: str, now: str | dt.datetime | None = None, root: str | None = None
) -> DataFrame:
    """Gate on silver freshness, compact silver and gold, then replace the
    daily event summary. A stale silver table stops the run at the gate. Scheduled runs
    must pass ``now``, as for `freshness_gate`.

    With the same ``root``, each run adds only what has arrived since the last one to the
    compacted tables."""
    tables = _tables(spark, root)
    run_all_layers(spark, source_dir, tables)
    silver = spark.read.parquet(tables.silver)
    operations.freshness_gate(silver, _clock(now, silver))
    silver = compact_new(spark, tables)
    return replace_table(event_reports.daily_summary(silver), f"{tables.root}/gold/daily_summary")


def freshness_gate(
    spark: SparkSession, source_dir: str, now: str | dt.datetime | None = None, max_age: dt.timedelta = dt.timedelta(hours=2)
) -> DataFrame:
    """Whether silver events are fresh at ``now``; raises when they are not. Scheduled runs
    must pass ``now``: by default it is the newest event time, for replaying a recorded log,
    and then the gate cannot fail."""
    events = newest_event(_records(spark, source_dir))
    return operations.freshness_gate(events, _clock(now, events), max_age)


def parse_order_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every broker record parsed into the ten event fields."""
    from tillpoint.streaming.events import decode_records

    return parse_events(decode_records(_records(spark, source_dir)))


def late_event_report(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Events that a stream would drop as late. The parsed times are written first, so that
    each record is parsed once."""
    times = event_reports.event_times(_records(spark, source_dir))
    return event_reports.late_among(replace_table(times, f"{root or new_run_dir(spark, 'late-events')}/event_times"))


def correct_live_revenue(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The revenue windows that miss late payments, with their old and new figures. A mended
    copy of all windows is written beside the stream's own table; it is made anew from both
    each time, so a second run corrects nothing twice."""
    tables = _tables(spark, root)
    run_all_layers(spark, source_dir, tables)
    times = replace_table(event_reports.event_times(_records(spark, source_dir)), f"{tables.root}/event_times")
    missed = replace_table(event_reports.missed_revenue(times), f"{tables.root}/gold/revenue_corrections")
    live = spark.read.schema(layers.WINDOW_SCHEMA).parquet(tables.gold)
    right = live.join(missed.select("window_start"), "window_start", "left_anti").select(live.columns)
    replace_table(right.unionByName(missed.select(live.columns)), f"{tables.root}/gold/revenue_windows_mended")
    return missed


def malformed_event_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_reports.malformed_events(_records(spark, source_dir))


def duplicate_event_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_reports.duplicate_event_ids(_records(spark, source_dir))


def event_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_reports.event_type_counts(silver_events(_records(spark, source_dir)))


def event_time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_reports.event_time_span(silver_events(_records(spark, source_dir)))


def event_funnel_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_reports.event_funnel_daily(silver_events(_records(spark, source_dir)))


def revenue_windows_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return event_reports.revenue_windows_snapshot(silver_events(_records(spark, source_dir)))


def latest_revenue_windows(spark: SparkSession, source_dir: str, n: int = 12) -> DataFrame:
    gold = event_reports.closed_windows(silver_events(_records(spark, source_dir)))
    return event_reports.latest_windows(gold, n)


def encode_order_events(spark: SparkSession, source_dir: str, root: str | None = None, partitions: int | None = None) -> DataFrame:
    """Silver events encoded as keyed records and written so each order's
    records share one partition; returns the written records."""
    path = f"{root or new_run_dir(spark, 'encoded-events')}/order_events"
    write_keyed(encode_events(silver_events(_records(spark, source_dir))), path, partitions)
    return spark.read.parquet(path)
