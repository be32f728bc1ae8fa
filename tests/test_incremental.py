"""Histories, change feeds and the jobs of two nights in a row."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillpoint.jobs import incremental
from tillpoint.jobs.inputs import bronze
from tillpoint.jobs.nightly import NightlyRun, read_silver
from tillpoint.operators import as_of_join, insert_if_absent, merge_changes, row_changes, upsert_if_newer, with_periods
from tillpoint.plans import gold, repair, silver
from tillpoint.sources import read_table

START = dt.datetime(2025, 3, 1)


def _stamp(rng, nulls=0.1):
    return None if rng.random() < nulls else START + dt.timedelta(hours=rng.randrange(200))


def test_as_of_join_equals_a_plain_loop(spark):
    """Versions and rows made up with NULL and tied stamps, unknown and NULL keys."""
    rng = random.Random(4)
    versions = [(rng.choice((1, 1, 1, 2, 3, None)), _stamp(rng), rng.choice(("a", "b", "c", None))) for _ in range(150)]
    rows = [(i, rng.choice((1, 1, 1, 2, 3, 4, None)), _stamp(rng)) for i in range(400)]
    history = with_periods(spark.createDataFrame(versions, "k bigint, stamp timestamp, city string"), "k", "stamp")
    joined = as_of_join(spark.createDataFrame(rows, "id int, k bigint, at timestamp").repartition(5), history, "k", "at", ["city"])
    oldest = dt.datetime.min

    def expected(key, at):
        own = sorted((v[1] or oldest, v[2] or "") for v in versions if v[0] == key and key is not None)
        if not own:
            return None
        known = [v for v in own if v[0] <= (at or oldest)] or [v for v in own if v[0] == own[0][0]]
        return known[-1][1] or None

    found = {r.id: r.city for r in joined.collect()}
    assert found == {i: expected(key, at) for i, key, at in rows}
    periods = sorted(history.where("k = 1").collect(), key=lambda r: r.in_force_from or oldest)
    assert periods[0].in_force_from is None and periods[-1].in_force_until is None
    assert all(a.in_force_until == b.in_force_from for a, b in zip(periods, periods[1:]))


def test_changes_tell_what_a_merge_did(spark):
    rng = random.Random(6)
    schema = "k int, v timestamp, x string"
    table = lambda keys: spark.createDataFrame([(k, _stamp(rng, 0.3), rng.choice("ab")) for k in keys], schema)
    target, batch = table(range(60)).cache(), table(range(40, 90)).cache()
    for version, merged in (("v", upsert_if_newer(target, batch, ["k"], "v")), (None, insert_if_absent(target, batch, ["k"]))):
        # An overwritten row always differs, as its stamp does.
        assert Counter(merge_changes(target, batch, ["k"], version).collect()) == Counter(row_changes(target, merged, ["k"]).collect())
    gone = row_changes(target, target.where("k > 2"), ["k"]).collect()
    assert sorted(r.k for r in gone) == [0, 1, 2] and all(r.after is None for r in gone)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def nights(spark, folder, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("nights"))
    rows = incremental.two_night_incremental_batch(spark, folder, root=root).collect()
    return root, {r.table_name: r for r in rows}


def test_the_second_night_counts_what_it_did(spark, folder, nights):
    root, found = nights
    first, mark = dt.date(2025, 12, 1), dt.datetime(2025, 12, 1, 2)
    assert set(found) == {"customers", "products", "orders", "order_items", "payments"}
    for source in silver.KEYED_SOURCES:
        name, incremental_load = source.silver, source.silver not in ("customers", "products")
        rows = bronze(spark, folder, source.bronze)
        landed = rows.where(F.col(source.version) > F.lit(mark)) if incremental_load else rows
        before = {r[source.key]: r for r in silver.clean_keyed(rows.where(F.col("ingest_date") <= F.lit(first)), source).collect()}
        batch = {r[source.key]: r for r in silver.clean_keyed(landed, source).collect()}
        if not incremental_load:
            changed = sum(r != before[k] for k, r in batch.items() if k in before)
        elif name == "order_items":
            changed = 0
        else:
            stamp = lambda r: r.updated_at
            changed = sum(bool(stamp(before[k]) and stamp(r) and stamp(r) > stamp(before[k])) for k, r in batch.items() if k in before)
        late = rows.where(F.col("ingest_date") > F.lit(first))
        skipped = late.where(~F.coalesce(F.col(source.version) > F.lit(mark), F.lit(False))).count() if incremental_load else 0
        row = found[name]
        assert (row.rows_landed, row.rows_skipped) == (landed.count(), skipped), name
        assert (row.keys_added, row.keys_changed) == (len(batch.keys() - before.keys()), changed), name
        assert row.last_loaded_at == (dt.datetime(2026, 3, 1, 2) if incremental_load else dt.datetime(1900, 1, 1))


def test_a_retry_of_both_nights_changes_nothing(spark, folder, nights):
    root, found = nights
    second = NightlyRun(f"{root}/second")
    state = lambda: {n: sorted(map(str, df.collect())) for n, df in read_silver(spark, second).items()} | {
        "fact": sorted(map(str, spark.read.parquet(f"{second.gold}/fact_sales").collect()))
    }
    before = state()
    again = {r.table_name: r for r in incremental.two_night_incremental_batch(spark, folder, root=root).collect()}
    assert again == found and state() == before


def test_the_refreshed_fact_equals_a_full_rebuild(spark, folder, tmp_path):
    changes = Counter(incremental.incremental_gold_refresh(spark, folder, root=str(tmp_path)).collect())
    prices = silver.clean_supplier_prices(read_table(spark, folder, "supplier_price_list"))
    facts = []
    for night in ("first", "second"):
        s = read_silver(spark, NightlyRun(f"{tmp_path}/{night}"))
        facts.append(Counter(map(tuple, gold.fact_sales(gold.sales_lines(s["order_items"], s["orders"], prices)).collect())))
    before, after = facts
    expected = Counter({("removed", *row): n for row, n in (before - after).items()})
    assert changes == expected + Counter({("added", *row): n for row, n in (after - before).items()})
    written = spark.read.parquet(f"{tmp_path}/second/gold/fact_sales")
    assert Counter(map(tuple, written.collect())) == after


def test_repair_leaves_nothing_to_repair(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"  # the smallest tables miss nothing
    found = incremental.repair_missed_changes(spark, folder, root=str(tmp_path)).collect()
    assert found and {r.problem for r in found} <= {"missing", "outdated"}
    for source in (silver.ORDERS, silver.ORDER_ITEMS, silver.PAYMENTS):
        truth = silver.clean_keyed(bronze(spark, folder, source.bronze), source)
        mended = spark.read.parquet(f"{tmp_path}/second/silver_mended/{source.silver}")
        assert repair.missed_rows(mended, truth, source.key, source.version, source is not silver.ORDER_ITEMS).count() == 0
        assert mended.count() == truth.count()
