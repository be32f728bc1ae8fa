"""Keyed merges: newer-version upsert, insert-only, and the replay closed form."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillpoint.operators import insert_if_absent, upsert_if_newer
from tillpoint.plans import replay, silver

T = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "id bigint, status string, v timestamp"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_upsert_cases(spark):
    h = dt.timedelta(hours=1)
    target = frame(spark, [(1, "old", T), (2, "old", T), (3, "old", T), (4, "old", T), (5, "old", None), (6, "old", T)])
    source = frame(spark, [(1, "new", T + h), (2, "new", T), (3, "new", T - h), (4, "new", None), (5, "new", T), (7, "new", T), (6, None, T + h)])
    got = {r.id: r.status for r in upsert_if_newer(target, source, ["id"], "v").collect()}
    assert got == {1: "new", 2: "old", 3: "old", 4: "old", 5: "old", 6: None, 7: "new"}


def test_upsert_twice_equals_once(spark):
    target = frame(spark, [(1, "a", T), (2, "b", T)])
    source = frame(spark, [(1, "c", T + dt.timedelta(1)), (3, "d", None)])
    once = upsert_if_newer(target, source, ["id"], "v")
    twice = upsert_if_newer(once, source, ["id"], "v")
    assert sorted(once.collect()) == sorted(twice.collect())


def test_insert_if_absent_keeps_existing_rows(spark):
    target = frame(spark, [(1, "a", T)])
    source = frame(spark, [(1, "changed", T + dt.timedelta(1)), (2, "b", T)])
    once = insert_if_absent(target, source, ["id"])
    assert sorted((r.id, r.status) for r in once.collect()) == [(1, "a"), (2, "b")]
    assert once.count() == insert_if_absent(once, source, ["id"]).count()


def test_missing_target_is_empty(spark, tmp_path):
    from tillpoint.sources import read_or_empty

    source = frame(spark, [(1, "a", T)])
    target = read_or_empty(spark, str(tmp_path / "absent"), source.schema)
    assert upsert_if_newer(target, source, ["id"], "v").count() == 1


ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date string, status string, order_amount decimal(12,2), created_at timestamp, updated_at timestamp, _rescued_data string, ingest_date date"

versions = st.lists(
    st.tuples(
        st.integers(1, 4),
        st.integers(0, 5),
        st.sampled_from(["placed", "Shipped", None]),
        st.one_of(st.none(), st.integers(0, 3)),
    ),
    min_size=1,
    max_size=14,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=versions)
def test_replay_closed_form_equals_day_by_day_merges(spark, rows):
    """Brute force: merge each day's batch in order and compare."""
    data = [
        (key, 1, "2025-01-01", status, None, T, None if stamp is None else T + dt.timedelta(hours=stamp), None, dt.date(2025, 1, 1) + dt.timedelta(days=day))
        for key, day, status, stamp in rows
    ]
    bronze = spark.createDataFrame(data, ORDER_SCHEMA)
    batches = replay.daily_batches(bronze, silver.ORDERS)
    columns = [c for c in batches.columns if c != "_day"]
    target = spark.createDataFrame([], batches.select(*columns).schema)
    for (day,) in sorted(batches.select("_day").distinct().collect()):
        target = replay.apply_day(target, batches.where(batches._day == day).select(*columns), silver.ORDERS)
        target = spark.createDataFrame(target.collect(), target.schema)
    expected = sorted(target.collect())
    got = sorted(replay.replay_by_ingest_date(bronze, silver.ORDERS).collect())
    assert got == expected


def test_keys_differing_counts_whole_rows(spark):
    a = frame(spark, [(1, "a", T), (2, None, T)])
    b = frame(spark, [(1, "a", T), (2, "x", T)])
    r = replay.keys_differing(a, b, "id").collect()[0]
    assert (r.keys, r.keys_differing) == (2, 1)


def test_block_merge_rewrites_only_touched_blocks(spark, tmp_path):
    import glob
    import os

    from tillpoint.sources.blocks import merge_touched_blocks

    h = dt.timedelta(hours=1)
    table, staging = str(tmp_path / "orders"), str(tmp_path / "staging")
    first = frame(spark, [(1, "a", T), (2, "b", T), (150, "c", T), (151, "d", None)])
    merge_touched_blocks(spark, table, first, ["id"], "v", 100, staging + "1").collect()
    untouched = sorted(glob.glob(f"{table}/key_block=0/*.parquet"))
    stamps = [os.path.getmtime(f) for f in untouched]
    batch = frame(spark, [(150, "c2", T + h), (151, "d2", T + h), (160, "e", T)])
    got = merge_touched_blocks(spark, table, batch, ["id"], "v", 100, staging + "2")
    expected = upsert_if_newer(first, batch, ["id"], "v")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert sorted(glob.glob(f"{table}/key_block=0/*.parquet")) == untouched
    assert [os.path.getmtime(f) for f in untouched] == stamps
    again = merge_touched_blocks(spark, table, batch, ["id"], "v", 100, staging + "3")
    assert sorted(again.collect()) == sorted(expected.collect())
    inserted = merge_touched_blocks(spark, table, frame(spark, [(2, "zz", T + h), (300, "f", T)]), ["id"], None, 100, staging + "4")
    assert sorted((r.id, r.status) for r in inserted.collect()) == [(1, "a"), (2, "b"), (150, "c2"), (151, "d"), (160, "e"), (300, "f")]


distinct_versions = st.lists(st.tuples(st.integers(1, 5), st.integers(0, 3)), min_size=1, max_size=12, unique_by=lambda r: r)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=distinct_versions, order=st.randoms(use_true_random=False))
def test_incremental_merges_equal_one_full_load_with_distinct_stamps(spark, rows, order):
    """Every version of a key has its own stamp; landing days are shuffled."""
    stamps = list(range(len(rows)))
    order.shuffle(stamps)
    data = [
        (key, 1, "2025-01-01", f"s{i}", None, T, T + dt.timedelta(hours=stamps[i]), None, dt.date(2025, 1, 1) + dt.timedelta(days=day))
        for i, (key, day) in enumerate(rows)
    ]
    bronze = spark.createDataFrame(data, ORDER_SCHEMA)
    full = sorted(silver.clean_orders(bronze).collect())
    replayed = sorted(replay.replay_by_ingest_date(bronze, silver.ORDERS).collect())
    assert replayed == full
