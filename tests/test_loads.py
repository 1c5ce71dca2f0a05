"""Keyed merges, cursor loads and shard consolidation: replay-safe and order-free."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from regiostat.operators.indicators import INDICATOR_KEY
from regiostat.operators.merge import KeyedStore, ShardedLoad, latest_of_few, latest_per_key, may_share_key, replay_cursor_loads
from regiostat.plans import build
from regiostat.plans.indicators import IndicatorCursorLoad
from regiostat.schemas import schema_of
from regiostat.session import OPEN_FILES_CONF, new_table_path, unsorted_writes
from regiostat.sources.landed import read_landed

COLS = ["table_name", "tab", "cat01", "area", "time", "unit", "value", "load_id", "row_id"]


def _rows(spark, rows):
    """Landed indicator rows: (time, value, load_id, row_id) of one table and item."""
    full = [("t", None, "001", "A1101", "00000", time, "人", value, None, None, None, None,
             load, row, None) for time, value, load, row in rows]
    return spark.createDataFrame(full, schema_of("stat_obs"))


def _values(df):
    return sorted((r.time, r.value) for r in df.collect())


def test_cursor_load_and_full_merge(spark):
    target = [("2019100000", "1", 1, "r1"), ("2020100000", "2", 1, "r2")]
    source = [("2019100000", "9", 2, "r3"), ("2020100000", "3", 2, "r4"),
              ("2021100000", "4", 2, "r5")]
    path = new_table_path(spark, "test_cursor")
    loader = IndicatorCursorLoad(spark, path)
    loader.load(_rows(spark, target), "20240101")
    once = loader.load(_rows(spark, source), "20240102")
    assert _values(once) == [("2019100000", "1"), ("2020100000", "3"), ("2021100000", "4")]
    again = loader.load(_rows(spark, source), "20240102")
    assert _values(again) == _values(once)
    replay = replay_cursor_loads(_rows(spark, target + source).select(*COLS), INDICATOR_KEY)
    assert _values(replay) == _values(once)

    full = KeyedStore(spark, new_table_path(spark, "test_full"), INDICATOR_KEY,
                      schema=schema_of("stat_obs"))
    full.merge(_rows(spark, target), "a")
    merged = full.merge(_rows(spark, source), "b")
    assert _values(merged) == [("2019100000", "9"), ("2020100000", "3"), ("2021100000", "4")]
    assert _values(full.merge(_rows(spark, target), "c")) == _values(merged)


def test_replayed_cursor_equals_daily_loads(spark, sf0001):
    landed = read_landed(spark, sf0001, "stat_obs")
    loads = sorted(r.load_id for r in landed.select("load_id").distinct().collect())[:6]
    subset = landed.filter(F.col("load_id").isin(loads))
    loader = IndicatorCursorLoad(spark, new_table_path(spark, "test_daily"))
    for load in loads:
        store = loader.load(subset.filter(F.col("load_id") == load), str(load))
    daily = sorted(tuple(r) for r in store.select(*COLS).collect())
    replay = sorted(tuple(r) for r in replay_cursor_loads(subset.select(*COLS), INDICATOR_KEY)
                    .collect())
    assert daily == replay


def test_merge_is_order_and_partition_independent(spark, sf001):
    landed = read_landed(spark, sf001, "stat_obs")
    base = sorted(tuple(r) for r in latest_per_key(landed, INDICATOR_KEY).collect())
    shuffled = landed.repartition(13, F.rand(seed=7)).orderBy(F.rand(seed=3))
    assert sorted(tuple(r) for r in latest_per_key(shuffled, INDICATOR_KEY).collect()) == base
    doubled = landed.unionByName(landed)
    assert sorted(tuple(r) for r in latest_per_key(doubled, INDICATOR_KEY).collect()) == base


def test_store_skips_committed_batches_and_ignores_null_keys(spark):
    store = KeyedStore(spark, new_table_path(spark, "test_store"), INDICATOR_KEY,
                       schema=schema_of("stat_obs"))
    rows = _rows(spark, [("2020100000", "1", 1, "a"), (None, "5", 1, "b")])
    first = store.merge(rows, "x")
    assert first.count() == 1
    second = store.merge(_rows(spark, [("2020100000", "7", 9, "c")]), "x")
    assert _values(second) == [("2020100000", "1")]
    assert store.committed_batches() == {"x"}
    assert [r.value for r in store.set_aside("x").collect()] == ["5"]


def test_sharded_load_skips_loaded_shards(spark, sf001):
    landed = read_landed(spark, sf001, "census_obs")
    keys = ("topic", "cat01", "cat02", "area")
    loader = ShardedLoad(spark, new_table_path(spark, f"test_shards_{uuid.uuid4().hex}"), keys,
                         partition_by=("topic",), schema=schema_of("census_obs"))
    shards = sorted(r.stats_data_id for r in landed.select("stats_data_id").distinct().collect())
    half = landed.filter(F.col("stats_data_id").isin(shards[: len(shards) // 2]))
    loader.load(half)
    commits = len(loader.store.committed_batches())
    store = loader.load(landed)
    assert len(loader.store.committed_batches()) == commits + 1
    again = loader.load(landed)
    assert len(loader.store.committed_batches()) == commits + 1
    expected = sorted(tuple(r) for r in latest_per_key(landed, keys).select(*landed.columns)
                      .collect())
    assert sorted(tuple(r) for r in store.select(*landed.columns).collect()) == expected
    assert again.count() == store.count()


def test_merge_rewrites_only_touched_partitions(spark):
    def rows(table, time, value, load):
        return (table, None, "001", "A1101", "00000", time, "人", value, None, None, None, None,
                load, f"r{load}{table}{time}", None)

    store = KeyedStore(spark, new_table_path(spark, "test_partitions"), INDICATOR_KEY,
                       partition_by=("table_name",), schema=schema_of("stat_obs"))
    store.merge(spark.createDataFrame([rows("a", "2019", "1", 1), rows("b", "2019", "2", 1)],
                                      schema_of("stat_obs")), "1")
    before = store.latest_versions()
    merged = store.merge(spark.createDataFrame([rows("a", "2019", "5", 2), rows("a", "2020", "6", 2)],
                                               schema_of("stat_obs")), "2")
    after = store.latest_versions()
    assert after[("b",)] == before[("b",)]
    assert after[("a",)] != before[("a",)]
    assert sorted((r.table_name, r.time, r.value) for r in merged.collect()) == [
        ("a", "2019", "5"), ("a", "2020", "6"), ("b", "2019", "2")]


def test_publishing_again_replaces_the_snapshot(spark):
    first = build.publish(spark, spark.range(5), "test_snapshot")
    assert build.current_table(spark, "test_snapshot").count() == 5
    build.publish(spark, spark.range(100, 103), "test_snapshot")
    assert sorted(r.id for r in build.current_table(spark, "test_snapshot").collect()) == [100, 101, 102]
    assert first.count() == 5


def test_rows_are_dealt_before_they_are_sorted(spark):
    """No task sorts a whole split of a landed file to combine the few rows that share a key."""
    plan = latest_per_key(_rows(spark, [("2020100000", "1", 1, "a")]), INDICATOR_KEY)._jdf.queryExecution().executedPlan().toString()
    above, dealt, below = plan.partition("Exchange hashpartitioning")
    assert dealt and "Aggregate" in above and "Aggregate" not in below and "Sort" not in below


def test_a_store_moves_only_rows_that_may_share_a_key(spark):
    once = [(f"{k:010d}", "1", 1, f"a{k}") for k in range(20_000)]
    again = [(f"{k:010d}", "2", 2, f"b{k}") for k in range(0, 20_000, 400)]
    landed = _rows(spark, once + again)
    moved = {r.row_id for r in landed.filter(may_share_key(landed, INDICATOR_KEY)).collect()}
    assert {f"{x}{k}" for k in range(0, 20_000, 400) for x in "ab"} <= moved and len(moved) < 200
    assert sorted(map(tuple, latest_of_few(landed, INDICATOR_KEY).collect()), key=repr) == sorted(
        map(tuple, latest_per_key(landed, INDICATOR_KEY).collect()), key=repr)


def test_merging_into_a_store_shuffles_no_wide_rows_without_need(spark):
    """The rows that a merge writes come from a scan, but for those that may share a key."""
    plan = latest_of_few(_rows(spark, [("2020100000", "1", 1, "a")]), INDICATOR_KEY)._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Repartition" not in plan.children().head().toString().split("Subquery")[0]


def test_unsorted_writes_leave_the_setting_as_it_was(spark):
    before = spark.conf.get(OPEN_FILES_CONF)
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert spark.conf.get(OPEN_FILES_CONF) != before
    assert spark.conf.get(OPEN_FILES_CONF) == before
