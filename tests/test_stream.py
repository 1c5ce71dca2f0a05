"""The streaming refresh resumes from its checkpoint and ends equal to the batch merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from regiostat.operators.indicators import INDICATOR_KEY
from regiostat.operators.merge import latest_per_key
from regiostat.session import new_table_path
from regiostat.sources.landed import read_landed
from regiostat.streaming.refresh import STREAM_COLUMNS, refreshed_store


def test_stream_restart_equals_batch(spark, sf001):
    landed = read_landed(spark, sf001, "stat_obs")
    loads = sorted(r.load_id for r in landed.select("load_id").distinct().collect())
    cut = loads[len(loads) // 2]
    landing = new_table_path(spark, "test_landing")
    base = new_table_path(spark, "test_stream")
    store, checkpoint = f"{base}/store", f"{base}/checkpoint"

    landed.filter(F.col("load_id") <= cut).repartition(6, "load_id").write.parquet(landing)
    first = refreshed_store(spark, landing, store, checkpoint, max_files_per_trigger=2)
    assert first.count() > 0

    # New files land after the first run stopped; the restarted stream takes only those.
    landed.filter(F.col("load_id") > cut).repartition(6, "load_id").write.mode("append") \
        .parquet(landing)
    final = refreshed_store(spark, landing, store, checkpoint, max_files_per_trigger=2)
    again = refreshed_store(spark, landing, store, checkpoint, max_files_per_trigger=2)

    expected = sorted(tuple(r) for r in latest_per_key(landed, INDICATOR_KEY)
                      .select(*STREAM_COLUMNS).collect())
    assert sorted(tuple(r) for r in final.collect()) == expected
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_new_checkpoint_on_an_old_store_loses_nothing(spark, sf0001):
    landed = read_landed(spark, sf0001, "stat_obs").orderBy("row_id").limit(60)
    half = landed.orderBy("row_id").limit(30)
    base = new_table_path(spark, "test_checkpoints")
    half.coalesce(1).write.parquet(f"{base}/one")
    landed.exceptAll(half).coalesce(1).write.parquet(f"{base}/two")
    refreshed_store(spark, f"{base}/one", f"{base}/store", f"{base}/first")
    final = refreshed_store(spark, f"{base}/two", f"{base}/store", f"{base}/second")
    expected = latest_per_key(landed, INDICATOR_KEY).select(*STREAM_COLUMNS)
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))
