"""Catalog jobs: the staged listing, member store, catalogs, searches and discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators import catalog as cat
from regiostat.operators.indicators import INDICATOR_TABLE_IDS
from regiostat.operators.merge import KeyedStore
from regiostat.plans import build
from regiostat.schemas import schema_of
from regiostat.session import new_table_path
from regiostat.sources.landed import read_landed

# ---------------------------------------------------------------------------
# Reference SQL


MEMBERS_CURRENT_CTE = """
members_current AS (
  SELECT * FROM table_members
  WHERE stats_data_id IS NOT NULL AND class_id IS NOT NULL AND item_code IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY stats_data_id, class_id, item_code
    ORDER BY fetched_at DESC NULLS LAST, item_name DESC NULLS LAST, unit DESC NULLS LAST,
             level DESC NULLS LAST, parent_code DESC NULLS LAST, add_inf DESC NULLS LAST,
             class_name DESC NULLS LAST, class_description DESC NULLS LAST) = 1
)
"""

MEMBERS_MERGE_SQL = "WITH " + MEMBERS_CURRENT_CTE + "SELECT * FROM members_current"


DISCOVER_SMALL_AREA_TABLES_SQL = """
WITH t AS (
  SELECT aid, COALESCE(title, title__x) AS title FROM table_list
  WHERE search_kind = 2 AND stat_name__acode = '00200521' AND small_area = 1
),
p(topic, prefix) AS (VALUES
  ('age', '年齢（５歳階級、４区分）別、男女別人口'),
  ('household', '世帯の家族類型別一般世帯数'),
  ('industry', '産業（大分類）別及び従業上の地位別就業者数'),
  ('housing', '住宅の所有の関係別一般世帯数'))
SELECT DISTINCT p.topic, t.aid AS stats_data_id FROM t JOIN p ON starts_with(t.title, p.prefix)
"""

DISCOVER_GRID_TABLES_SQL = """
WITH s(source, code, survey, tname) AS (VALUES
  ('population', '00200521', '令和２年国勢調査 世界測地系(1KMメッシュ)', '人口及び世帯'),
  ('establishment', '00200553', '平成２８年経済センサス活動調査 世界測地系(1KMメッシュ)',
   '産業（大分類）別事業所数及び従業者数'))
SELECT DISTINCT s.source, t.aid AS stats_data_id
FROM table_list t JOIN s ON t.stat_name__acode = s.code AND t.statistics_name = s.survey
  AND t.title_spec__table_name = s.tname
WHERE t.search_kind = 2
"""

REFRESH_WORKLIST_SQL = """
SELECT DISTINCT aid AS stats_data_id FROM table_list
WHERE search_kind = 1
  AND TRY_CAST(try_strptime(updated_date, '%Y-%m-%d') AS DATE)
      BETWEEN DATE '2025-06-30' - INTERVAL 3 DAY AND DATE '2025-06-30'
"""


# ---------------------------------------------------------------------------
# Jobs


def table_list_stage(spark: SparkSession, root: str) -> DataFrame:
    """The main listing in 25 named columns, replacing the previous snapshot whole."""
    return build.publish(spark, build.staged_table_list(spark, root), "table_list_stage")


def members_merge_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge fetched dimension members into the keyed member store, latest fetch winning.

    With a ``store`` folder only fetches that it doesn't hold yet are merged;
    without one the job starts afresh.
    """
    keyed = KeyedStore(spark, store or new_table_path(spark, "member_store"), keys=cat.MEMBER_KEY,
                       order=cat.MEMBER_ORDER, schema=schema_of("table_members"))
    return keyed.merge_new_loads(read_landed(spark, root, "table_members"), "fetched_at")


def stats_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed table with its axis names, written as a table."""
    catalog = cat.stats_catalog(build.staged_table_list(spark, root), build.members(spark, root))
    stored = build.publish(spark, catalog, "stats_catalog")
    return stored.orderBy("main_category", "sub_category", "stat_name", "stats_data_id")


def item_catalog_build(spark: SparkSession, root: str) -> DataFrame:
    """Members of the indicator system's tables with each table's title."""
    return build.item_catalog(spark, root)


def title_index_build(spark: SparkSession, root: str) -> DataFrame:
    """The index from characters to table titles and indicator names, written sorted so that a search reads little of it."""
    catalog = cat.title_index(build.staged_table_list(spark, root), "title").withColumn("kind", F.lit("table"))
    items = cat.title_index(build.item_catalog(spark, root), "item_name").withColumn("kind", F.lit("indicator"))
    index = catalog.union(items).select("kind", "gram", "title")
    return build.publish(spark, index.repartitionByRange("kind", "gram").sortWithinPartitions("kind", "gram"), "title_index")


def catalog_search(spark: SparkSession, root: str, text: str = "数", axis: str | None = None,
                   k: int = 20) -> DataFrame:
    """Listed tables whose title contains the text, optionally having an axis."""
    catalog = cat.stats_catalog(build.staged_table_list(spark, root), build.members(spark, root))
    return cat.catalog_search(catalog, text, axis, k)


def indicator_search(spark: SparkSession, root: str, text: str = "人口", k: int = 20) -> DataFrame:
    """Indicator codes whose names contain the text, without derived definitions."""
    return cat.indicator_search(build.item_catalog(spark, root), text, k)


def items_per_table(spark: SparkSession, root: str) -> DataFrame:
    """Number of non-derived indicators per indicator-system table."""
    return cat.items_per_table(build.item_catalog(spark, root))


def discover_small_area_tables(spark: SparkSession, root: str) -> DataFrame:
    """Small-area census table ids per topic, found by title prefix."""
    return cat.discover_small_area_tables(read_landed(spark, root, "table_list"))


def discover_grid_tables(spark: SparkSession, root: str) -> DataFrame:
    """Resident and workplace grid table ids; a source without a table fails."""
    found = cat.discover_grid_tables(read_landed(spark, root, "table_list"))
    return cat.require_every_source(found)


def refresh_worklist(spark: SparkSession, root: str, as_of: str = "2025-06-30", days: int = 3,
                     full: bool = False) -> DataFrame:
    """Tables whose metadata must be fetched again (recently updated, or all)."""
    return cat.refresh_worklist(build.staged_table_list(spark, root), as_of, days, full)


def check_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Category pairs of listed tables that the subject taxonomy does not contain."""
    seed = read_landed(spark, root, "field_seed")
    return cat.taxonomy_gaps(build.staged_table_list(spark, root), seed)


def check_catalog_complete(spark: SparkSession, root: str,
                           expected_ids=INDICATOR_TABLE_IDS) -> DataFrame:
    """Expected indicator tables that are listed but have no items."""
    return cat.catalog_gaps(
        build.staged_table_list(spark, root), build.item_catalog(spark, root), expected_ids
    )
