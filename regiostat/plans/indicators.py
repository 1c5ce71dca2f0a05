"""Indicator jobs: merge, label, cover and query the 22 indicator tables.

Every job reads the landed cube, merges it to one row per key, labels it with
the unique item lookup and then answers its question.  The SQL constants state
the same results in DuckDB over the landed tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators import indicators as ind
from regiostat.operators.comparison import per_resident
from regiostat.operators.comparison import suspect_values as suspects
from regiostat.operators.history import value_history
from regiostat.operators.merge import (
    KeyedStore,
    batch_name,
    loads_not_in,
    rows_past_cursors,
)
from regiostat.plans import build
from regiostat.plans.published import indicator_records, publish_names
from regiostat.schemas import schema_of
from regiostat.session import new_table_path, store_root
from regiostat.sources.landed import read_landed

# ---------------------------------------------------------------------------
# Reference SQL: the labelled indicator mart, as DuckDB common table expressions.


INDICATOR_CURSOR_LOAD_SQL = r"""
WITH per_load AS (
  SELECT table_name, load_id, max(time) AS m FROM stat_obs GROUP BY table_name, load_id
),
cur AS (
  SELECT table_name, load_id,
         COALESCE(max(m) OVER (PARTITION BY table_name ORDER BY load_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  '0000000000') AS cursor
  FROM per_load
)
SELECT o.table_name, o.tab, o.cat01, o.area, o.time, o.unit, o.value, o.load_id, o.row_id
FROM stat_obs o JOIN cur USING (table_name, load_id)
WHERE o.time >= cur.cursor AND o.tab IS NOT NULL AND o.cat01 IS NOT NULL
  AND o.area IS NOT NULL AND o.time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.table_name, o.tab, o.cat01, o.area, o.time
                           ORDER BY o.load_id DESC, o.row_id DESC) = 1
"""

# ---------------------------------------------------------------------------
# Jobs


def indicator_merge_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge landed indicator rows into the keyed indicator store.

    The store is partitioned by table_name.  Landed rows with a NULL key column
    are set aside; the rest are merged with "greatest load, then greatest row
    id" per key, which is why replaying any load changes nothing.  With a
    ``store`` folder only loads that it doesn't hold yet are merged; without one
    the job starts afresh.
    """
    keyed = KeyedStore(spark, store or new_table_path(spark, "indicator_store"), keys=ind.INDICATOR_KEY,
                       partition_by=("table_name",), schema=schema_of("stat_obs"))
    return keyed.merge_new_loads(read_landed(spark, root, "stat_obs"))


CURSOR_STORE_COLUMNS = ("table_name", "tab", "cat01", "area", "time", "unit", "value", "load_id", "row_id")


def indicator_cursor_load(spark: SparkSession, root: str, store: str | None = None,
                          full_reload: bool = False) -> DataFrame:
    """The indicator store after its daily loads with the period cursor.

    Rows below their table's cursor (the greatest period stored before that
    load) are skipped, so late rows and revisions of older periods are lost, as
    the scheduled incremental load does; ``full_reload`` takes them all.  With a
    ``store`` folder the job goes on where the last run ended; without one it
    starts afresh.
    """
    loader = IndicatorCursorLoad(spark, store or new_table_path(spark, "indicator_cursor_store"))
    loader.load_new(read_landed(spark, root, "stat_obs"), full_reload)
    return loader.store.current().select(*CURSOR_STORE_COLUMNS)


class IndicatorCursorLoad:
    """The scheduled incremental load into a persisted store.

    The per-table cursors are part of each commit, so the next run starts from
    them; ``full_reload`` ignores them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.store = KeyedStore(
            spark, f"{self.path}/store", keys=ind.INDICATOR_KEY,
            partition_by=("table_name",), schema=schema_of("stat_obs"),
        )

    def load(self, batch: DataFrame, batch_id: str, full_reload: bool = False, loads=()) -> DataFrame:
        """Apply landed loads in ascending order, each from its cursors on (all rows for a full reload)."""
        stored = self.store.cursors()
        applied = batch if full_reload else rows_past_cursors(batch, stored)
        # One row a table: the indicator tables are a few dozen.
        newest = {r.table_name: r.m for r in batch.groupBy("table_name").agg(F.max("time").alias("m")).collect() if r.m}
        cursors = stored | {t: max(m, stored.get(t, "")) for t, m in newest.items() if t is not None}
        return self.store.merge(applied, batch_id, loads, cursors)

    def load_new(self, landed: DataFrame, full_reload: bool = False) -> DataFrame:
        """Apply the loads that no commit names yet; a full reload takes every load again."""
        merged = self.store.merged_loads()
        new = loads_not_in(landed, set() if full_reload else merged)
        if not new:
            return self.store.current()
        name = batch_name(new) + (f"-full-{len(self.store.committed_batches())}" if full_reload else "")
        return self.load(landed.filter(F.col("load_id").isin(new)), name, full_reload, new)


def indicator_history_build(spark: SparkSession, root: str) -> DataFrame:
    """Every published value of each observation with the loads between which it held, written as a table."""
    history = value_history(read_landed(spark, root, "stat_obs"))
    return build.publish(spark, history, "indicator_history", ("table_name",))


def indicator_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """The 22 labelled indicator tables, written as one stacked table and each published by its name."""
    marts = build.publish(spark, build.indicator_mart(spark, root), "indicator_marts", ("table_name",))
    publish_names(spark, store_root(spark), indicator_records(build.current_path(spark, "indicator_marts"), marts))
    return marts


def item_lookup_build(spark: SparkSession, root: str) -> DataFrame:
    """The item lookup, unique per item code, written as a table."""
    return build.publish(spark, build.item_lookup(spark, root), "item_lookup")


def series_coverage_build(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator table and item: first year, last year and years with a value."""
    return build.publish(spark, build.series_coverage(spark, root), "series_coverage")


def sparse_series(spark: SparkSession, root: str) -> DataFrame:
    """Coverage rows flagged for gaps and for a five-yearly rhythm."""
    return ind.flag_sparse_series(build.series_coverage(spark, root))


def check_coverage_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Coverage rows with missing or inverted year bounds or no years."""
    return ind.coverage_bound_violations(build.series_coverage(spark, root))


def latest_year_ranking(spark: SparkSession, root: str, table: str = "a_pref_population",
                        item: str = "A1101", k: int = 10) -> DataFrame:
    """Top prefectures by one indicator in its latest year, without the national row."""
    rows = ind.rows_of(build.indicator_mart(spark, root), table, item)
    return ind.latest_year_ranking(rows, k)


def indicator_trend(spark: SparkSession, root: str, table: str = "a_pref_population",
                    item: str = "A1101") -> DataFrame:
    """One indicator's national series by year beside its sum over prefectures."""
    rows = ind.rows_of(build.indicator_mart(spark, root), table, item)
    return ind.indicator_trend(rows)


def area_latest_year(spark: SparkSession, root: str, table: str = "a_municipal_population",
                     item: str = "A1101") -> DataFrame:
    """Per area, the last year in which the indicator has a value there."""
    rows = ind.rows_of(build.indicator_mart(spark, root), table, item)
    return ind.area_latest_year(rows)


def item_hierarchy_slice(spark: SparkSession, root: str, table_name: str = "a_pref_population",
                         parent: str | None = None) -> DataFrame:
    """Top-level items of a table, or the sub-items of one parent."""
    rows = ind.rows_of(build.indicator_mart(spark, root), table_name)
    return ind.item_hierarchy_slice(rows, parent)


def hierarchy_additivity(spark: SparkSession, root: str) -> DataFrame:
    """Parent values against the sums of their sub-items, classified."""
    return ind.hierarchy_additivity(build.indicator_mart(spark, root))


def check_no_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Indicator tables whose row count changed when labels were joined on."""
    current = build.current_indicators(spark, root)
    mart = ind.indicator_mart(ind.stage_indicators(current), build.item_lookup(spark, root))
    return ind.fanout_report(current, mart)


def per_resident_build(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator except rates per 1,000 residents, written as a table."""
    return build.publish(spark, per_resident(build.indicator_mart(spark, root)), "indicators_per_resident", ("table_name",))


def suspect_values(spark: SparkSession, root: str) -> DataFrame:
    """Indicator values that jump unlike those of other areas."""
    return suspects(build.indicator_mart(spark, root))
