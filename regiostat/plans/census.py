"""Census jobs: consolidate the small-area shards, publish the marts and query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.operators import census as cen
from regiostat.operators.merge import ShardedLoad
from regiostat.operators.area_types import small_area_shares, small_area_types
from regiostat.plans import build
from regiostat.plans.areas import municipalities
from regiostat.plans.published import census_records, publish_names
from regiostat.schemas import schema_of
from regiostat.session import new_table_path, store_root
from regiostat.sources.landed import read_landed

# ---------------------------------------------------------------------------
# Reference SQL

CENSUS_MART_CTES = r"""
current_census AS (
  SELECT topic, cat01, cat02, area, stats_data_id, unit, value, cat01_metadata, cat02_metadata,
         area_metadata, load_id
  FROM census_obs
  WHERE topic IS NOT NULL AND cat01 IS NOT NULL AND cat02 IS NOT NULL AND area IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, cat01, cat02, area
                             ORDER BY load_id DESC, row_id DESC) = 1
),
census_marts AS (
  SELECT topic, area, json_extract_string(area_metadata, '$.name') AS area_name,
    CASE length(area) WHEN 5 THEN 'municipality' WHEN 9 THEN 'small_area'
                      WHEN 11 THEN 'small_area_detail' END AS area_level,
    cat01, json_extract_string(cat01_metadata, '$.name') AS category_name, cat02,
    json_extract_string(cat02_metadata, '$.name') AS secrecy, unit,
    CASE WHEN regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(value AS DOUBLE) END AS value
  FROM current_census
)
"""

CENSUS_SHARD_LOAD_SQL = "WITH " + CENSUS_MART_CTES + "SELECT * FROM current_census"

CENSUS_MARTS_SQL = "WITH " + CENSUS_MART_CTES + "SELECT * FROM census_marts"

CATEGORY_SHARE_SQL = "WITH " + CENSUS_MART_CTES + """,
a AS (
  SELECT area, max(area_name) FILTER (WHERE cat01 = '0010') AS area_name,
    sum(value) FILTER (WHERE cat01 = '0010') AS t, sum(value) FILTER (WHERE cat01 = '0190') AS p
  FROM census_marts
  WHERE topic = 'age' AND area_level = 'small_area' AND starts_with(area, '01')
  GROUP BY area
)
SELECT area, area_name, t AS population,
  CAST((CAST(p AS BIGINT) * 2000 + CAST(t AS BIGINT)) // (2 * CAST(t AS BIGINT)) AS DOUBLE) / 10
    AS pct
FROM a WHERE t >= 500 ORDER BY pct DESC NULLS LAST, area LIMIT 10
"""

TOP_SMALL_AREAS_SQL = "WITH " + CENSUS_MART_CTES + """
SELECT area, area_name, cat02, value FROM census_marts
WHERE topic = 'age' AND cat01 = '0010' AND area_level = 'small_area'
  AND starts_with(area, '01') AND value IS NOT NULL
ORDER BY value DESC, area, cat02 LIMIT 10
"""

SUPPRESSION_SUMMARY_SQL = "WITH " + CENSUS_MART_CTES + """
SELECT CAST(count(*) FILTER (WHERE cat02 = '3') AS BIGINT) AS hidden,
       CAST(count(*) AS BIGINT) AS total
FROM census_marts WHERE topic = 'age' AND cat01 = '0010' AND area_level = 'small_area'
"""

CENSUS_LEVEL_ADDITIVITY_SQL = "WITH " + CENSUS_MART_CTES + """,
mu AS (SELECT topic, cat01, area, sum(value) AS municipality_value FROM census_marts
       WHERE length(area) = 5 GROUP BY ALL),
sa AS (SELECT topic, cat01, substr(area, 1, 5) AS area, sum(value) AS small_area_sum
       FROM census_marts WHERE length(area) = 9 GROUP BY ALL)
SELECT COALESCE(mu.topic, sa.topic) AS topic, COALESCE(mu.cat01, sa.cat01) AS cat01,
       COALESCE(mu.area, sa.area) AS area, municipality_value, small_area_sum,
       municipality_value - small_area_sum AS diff
FROM mu FULL JOIN sa ON mu.topic = sa.topic AND mu.cat01 = sa.cat01 AND mu.area = sa.area
"""

CHECK_AREA_LEVELS_SQL = "WITH " + CENSUS_MART_CTES + """
SELECT topic, cat01, cat02, area FROM census_marts WHERE area_level IS NULL
"""


# ---------------------------------------------------------------------------
# Jobs


def census_marts(spark: SparkSession, root: str) -> DataFrame:
    return cen.census_marts(cen.current_census(read_landed(spark, root, "census_obs")))


def census_shard_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-prefecture shards consolidated into one keyed table per topic.

    The store is partitioned by topic.  With a ``store`` folder, shards (table id
    and load) that an earlier run merged are skipped; without one it starts afresh.
    """
    loader = ShardedLoad(
        spark, store or new_table_path(spark, "census_small_area"), keys=cen.CENSUS_KEY,
        partition_by=("topic",), schema=schema_of("census_obs"),
    )
    merged = loader.load(read_landed(spark, root, "census_obs"))
    return merged.select(*cen.CURRENT_CENSUS_COLUMNS)


def census_marts_build(spark: SparkSession, root: str) -> DataFrame:
    """The four labelled census tables, written as one and published as ``census_small_area_<topic>``."""
    marts = build.publish(spark, census_marts(spark, root), "census_marts", ("topic",))
    columns = {topic: cen.topic_columns(topic) for topic in cen.CENSUS_TOPICS}
    publish_names(spark, store_root(spark), census_records(build.current_path(spark, "census_marts"), marts, columns))
    return marts


def category_share(spark: SparkSession, root: str, part: str = "0190", total: str = "0010",
                   min_base: float = 500, prefix: str = "01", k: int = 10) -> DataFrame:
    """Small areas ranked by the share of one category in their total."""
    return cen.category_share(census_marts(spark, root), part, total, min_base, prefix, k)


def top_small_areas(spark: SparkSession, root: str, prefix: str = "01", k: int = 10) -> DataFrame:
    """The most populous small areas within an area-code prefix."""
    return cen.top_small_areas(census_marts(spark, root), prefix, k)


def suppression_summary(spark: SparkSession, root: str) -> DataFrame:
    """Suppressed small-area rows against all rows at the small-area level."""
    return cen.suppression_summary(census_marts(spark, root))


def census_level_additivity(spark: SparkSession, root: str) -> DataFrame:
    """Municipality values against the sums of their small areas."""
    return cen.level_additivity(census_marts(spark, root))


def check_area_levels(spark: SparkSession, root: str) -> DataFrame:
    """Census rows whose area code length maps to no area level."""
    return cen.unknown_area_levels(census_marts(spark, root))


def prefix_rollup(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Small-area population summed to named municipalities (top k)."""
    return cen.prefix_rollup(census_marts(spark, root), municipalities(spark, root), k)


def household_share(spark: SparkSession, root: str, part: str = "0050", total: str = "0010") -> DataFrame:
    """Couples with children, or another family type, among the households of every small area."""
    return cen.household_share(census_marts(spark, root), part, total)


def small_area_types_build(spark: SparkSession, root: str, types: int = 8) -> DataFrame:
    """Small areas grouped into types of similar make-up; types and their mean profiles are written as tables."""
    shares = build.publish(spark, small_area_shares(census_marts(spark, root)), "small_area_shares")
    areas, means = small_area_types(shares, types)
    build.publish(spark, means, "small_area_type_profiles")
    return build.publish(spark, areas, "small_area_types")
