"""Streaming layers across runs on one checkpoint, and the event reports."""

import datetime as dt
import json
import random

import pytest

from tillpoint.jobs import stream
from tillpoint.operators import running_max_before
from tillpoint.streaming.events import EVENT_COLUMNS, encode_events, parse_events, silver_events

BRONZE_SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
UTC = dt.timezone.utc
DAY = dt.datetime(2024, 1, 1, tzinfo=UTC)


def at(hh, mm):
    return DAY.replace(hour=hh, minute=mm)


def iso(t):
    return None if t is None else t.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def value(event_id, t, event_type="order_placed", amount=10.0):
    return json.dumps({"event_id": event_id, "event_type": event_type, "event_ts": iso(t), "order_id": 7, "customer_id": 3,
                       "city": "Pune", "product_id": 2, "quantity": 2, "order_amount": amount, "payment_method": None})


class Feed:
    """Appends one file of records per run to a folder a stream reads."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.offset = spark, folder, 0

    def add(self, values):
        rows = []
        for v in values:
            rows.append(("7", v, "orders", 0, self.offset, DAY + dt.timedelta(seconds=self.offset)))
            self.offset += 1
        self.spark.createDataFrame(rows, BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)


def _records(spark, values):
    rows = [(b"7", None if v is None else v.encode(), "orders", 0, i, DAY + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def test_parse_typing_rules(spark):
    # Made-up event values for the test, including deliberately broken JSON.
    values = [
        value("e1", at(10, 0)),
        '{"event_id": "e2", "event_ts": "2024-01-01T10:00:00.123+05:30", "quantity": "2", "city": 42, "extra": 1}',
        '{"event_id": "e3", "event_ts": "01/01/2024 10:00"',
        '{"event_id": "e4", "event_ts": "01/01/2024 10:00", "order_amount": 150}',
    ]
    rows = parse_events(_records(spark, values).selectExpr("cast(value as string) as value")).collect()
    assert rows[0].event_ts == dt.datetime(2024, 1, 1, 10, 0) and rows[0].order_amount == 10.0
    assert rows[1].event_ts == dt.datetime(2024, 1, 1, 4, 30, 0, 123000)
    assert rows[1].quantity is None and rows[1].city is None
    assert all(getattr(rows[2], c) is None for c in EVENT_COLUMNS)
    assert rows[3].event_ts is None and rows[3].order_amount == 150.0


def test_encode_then_parse_gives_back_the_events(spark, data_root):
    records = spark.read.parquet(f"{data_root}/sf0.001/order_events.parquet")
    silver = silver_events(records)
    encoded = encode_events(silver)
    back = parse_events(encoded).select(*EVENT_COLUMNS)
    assert sorted(back.collect(), key=str) == sorted(silver.collect(), key=str)
    sample = json.loads(encoded.where("value LIKE '%order_placed%'").first().value)
    assert list(sample) == EVENT_COLUMNS and sample["payment_method"] is None
    assert sample["event_ts"].endswith("Z") and len(sample["event_ts"]) == 24


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_max_before_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for i in range(300):
        t = DAY + dt.timedelta(seconds=rnd.randint(0, 400), microseconds=rnd.choice([0, 5]))
        v = None if rnd.random() < 0.1 else rnd.randint(0, 1000)
        rows.append((t, rnd.randint(0, 2), i, v))
    df = spark.createDataFrame(rows, "t timestamp, p int, o bigint, v int")
    got = {r.o: r.max_before for r in running_max_before(df, "v", "t", ("p", "o"), fine_seconds=1, coarse_seconds=60).collect()}
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    best, expected = None, {}
    for t, p, o, v in ordered:
        expected[o] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


def test_records_stream_from_a_file_or_a_folder(spark, data_root, tmp_path):
    """The record table may be one Parquet file or a folder of them; files added to the
    folder later are read once."""
    records = spark.read.parquet(f"{data_root}/sf0.001/order_events.parquet")
    folder, root = str(tmp_path / "source"), str(tmp_path / "tables")
    records.where("offset % 2 = 0").repartition(3).write.parquet(f"{folder}/order_events.parquet")
    half = stream.order_event_stream_bronze(spark, folder, root).count()
    assert half == records.where("offset % 2 = 0").count()
    records.where("offset % 2 = 1").repartition(2).write.mode("append").parquet(f"{folder}/order_events.parquet")
    for _ in range(2):  # the second run finds nothing new
        found = stream.order_event_stream_bronze(spark, folder, root)
        single = stream.order_event_stream_bronze(spark, f"{data_root}/sf0.001")
        assert sorted(found.collect()) == sorted(single.collect())


def test_compaction_adds_only_what_is_new(spark, data_root, tmp_path):
    folder, root = str(tmp_path / "source"), str(tmp_path / "tables")
    records = spark.read.parquet(f"{data_root}/sf0.001/order_events.parquet")
    files = lambda: {f.name for f in (tmp_path / "tables/compacted/order_events").glob("*.parquet")}
    written = set()
    for part in (0, 1):
        records.where(f"offset % 2 = {part}").repartition(4).write.mode("append").parquet(f"{folder}/order_events.parquet")
        compacted = stream.compact_event_tables(spark, folder, root)
        silver = spark.read.parquet(f"{root}/silver/order_events")
        assert sorted(map(str, compacted.collect())) == sorted(map(str, silver.collect()))
        assert written < files() and len(files()) <= part + 1
        written = files()
    stream.compact_event_tables(spark, folder, root)
    assert files() == written  # nothing new, nothing written
