"""The daily refresh runs every step once, stops on a failure and resumes from it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiostat.operators.merge import KeyedStore
from regiostat.plans import census, indicators, spatial
from regiostat.plans.catalog import members_merge_load
from regiostat.plans.refresh import DailyRefresh, daily_refresh
from regiostat.schemas import schema_of
from regiostat.session import new_table_path
from tests.helpers import rows_of_spark


class FailingOnce(DailyRefresh):
    """A refresh whose series-coverage build fails, as a lost job would."""

    def steps(self):
        out = []
        for name, kind, fn in super().steps():
            if name == "series_coverage":
                def boom():
                    raise RuntimeError("coverage build interrupted")
                fn = boom
            out.append((name, kind, fn))
        return out


def test_refresh_stops_on_failure_and_resumes(spark, sf0001):
    home = new_table_path(spark, "test_refresh")
    with pytest.raises(RuntimeError, match="interrupted"):
        FailingOnce(spark, sf0001, home, "day1").run()
    partial = {r.step: r.status for r in DailyRefresh(spark, sf0001, home, "day1").log().collect()}
    assert partial["series_coverage"] == "failed"
    assert "stats_catalog" not in partial

    log = DailyRefresh(spark, sf0001, home, "day1").run()
    rows = log.collect()
    names = [name for name, _, _ in DailyRefresh(spark, sf0001, home, "day1").steps()]
    done = [r for r in rows if r.status != "failed"]
    assert sorted(r.step for r in done) == sorted(names)
    assert {r.status for r in rows if r.kind != "check"} <= {"done", "failed"}

    again = DailyRefresh(spark, sf0001, home, "day1").run()
    assert again.count() == len(rows)

    marts = DailyRefresh(spark, sf0001, home, "day1").table("indicator_marts")
    expected = indicators.indicator_marts_build(spark, sf0001)
    cols = expected.columns
    assert sorted(rows_of_spark(marts.select(*cols)), key=repr) == sorted(
        rows_of_spark(expected), key=repr)
    checks = {r.step: r.rows for r in rows if r.kind == "check"}
    assert checks["check_no_fanout"] == 0
    assert marts.filter(F.col("table_name").isNull()).count() == 0


def test_cursor_loads_resume_and_catch_up(spark, sf0001):
    landed = spark.read.schema(schema_of("stat_obs")).parquet(f"{sf0001}/stat_obs.parquet")
    loads = sorted(r.load_id for r in landed.select("load_id").distinct().collect())[:4]
    upto = [landed.filter(F.col("load_id") <= x) for x in loads]
    daily = indicators.IndicatorCursorLoad(spark, new_table_path(spark, "daily"))
    for part in upto:
        daily.load_new(part)
    # Another reader of the same folder, as after a stop that followed a commit, knows all of it.
    late = indicators.IndicatorCursorLoad(spark, new_table_path(spark, "late"))
    late.load_new(upto[0])
    late = indicators.IndicatorCursorLoad(spark, late.path)
    late.load_new(upto[3])
    assert sorted(rows_of_spark(late.store.current()), key=repr) == sorted(rows_of_spark(daily.store.current()), key=repr)
    assert late.store.cursors() == daily.store.cursors()


@pytest.mark.parametrize("job, table, load", [
    (indicators.indicator_merge_load, "stat_obs", "load_id"), (members_merge_load, "table_members", "fetched_at")])
def test_loads_go_on_from_a_store(spark, sf0001, job, table, load):
    """A second delivery is merged into what the first left, and a third run has nothing to do."""
    landed = spark.read.parquet(f"{sf0001}/{table}.parquet")
    last = landed.agg(F.max(load)).first()[0]
    root, store = new_table_path(spark, "landing_again"), new_table_path(spark, "kept_store")
    landed.filter(F.col(load) < last).write.parquet(f"{root}/{table}.parquet")
    job(spark, root, store=store)
    landed.filter(F.col(load) == last).write.mode("append").parquet(f"{root}/{table}.parquet")
    merged = job(spark, root, store=store)
    assert sorted(rows_of_spark(merged), key=repr) == sorted(rows_of_spark(job(spark, sf0001)), key=repr)
    job(spark, root, store=store)
    assert len(KeyedStore(spark, store, ()).committed_batches()) == 2


def test_registered_loads_skip_what_a_store_holds(spark, sf0001):
    for job in (indicators.indicator_cursor_load, census.census_shard_load, spatial.grid_population_load):
        store = new_table_path(spark, "resumed")
        first = sorted(rows_of_spark(job(spark, sf0001, store=store)), key=repr)
        commits = KeyedStore(spark, f"{store}/store", ()).committed_batches()
        assert sorted(rows_of_spark(job(spark, sf0001, store=store)), key=repr) == first
        assert KeyedStore(spark, f"{store}/store", ()).committed_batches() == commits
