"""Spatial jobs: boundaries, grid cells, cell centres and cell-to-area assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.geo import geometry_wkt as wkt_of
from regiostat.functions.text import share_pct
from regiostat.operators import spatial as sp
from regiostat.operators.census import small_area_profiles
from regiostat.operators.gridding import cell_shares, spread_over_cells
from regiostat.operators.merge import ShardedLoad
from regiostat.operators.outlines import municipal_outlines
from regiostat.plans import build
from regiostat.plans.census import CENSUS_MART_CTES, census_marts
from regiostat.schemas import schema_of
from regiostat.session import new_table_path
from regiostat.sources.landed import read_landed

# Number of first-level blocks the grid boundary and the two grid surveys cover.
GRID_BLOCKS = 176
POPULATION_BLOCKS = 151
ESTABLISHMENT_BLOCKS = 149

# ---------------------------------------------------------------------------
# Reference SQL

BOUNDARY_CTE = """
boundary AS (
  SELECT key_code, pref AS prefecture_code, pref_name AS prefecture_name, city AS city_code,
         city_name, s_name AS area_name, kigo_e, kigo_d, kigo_i, jinko, setai, x_code, y_code,
         area AS area_m2, geom AS geometry
  FROM area_polygons
  WHERE geom IS NOT NULL AND hcode = 8101 AND (kigo_e IS NULL OR kigo_e = 'E1')
)
"""

GRID_CELLS_CTES = """
pop AS (
  SELECT * FROM mesh_pop_obs
  WHERE cat01 IS NOT NULL AND cat02 IS NOT NULL AND area IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cat01, cat02, area ORDER BY load_id DESC, row_id DESC) = 1
),
est AS (
  SELECT * FROM mesh_est_obs
  WHERE cat01 IS NOT NULL AND area IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cat01, area ORDER BY load_id DESC, row_id DESC) = 1
),
cells AS (SELECT area AS mesh_code FROM pop UNION SELECT area FROM est),
centroids AS (
  SELECT mesh_code,
    100.0 + CAST(substr(mesh_code, 3, 2) AS DOUBLE)
      + (CAST(substr(mesh_code, 6, 1) AS DOUBLE) + CAST(substr(mesh_code, 8, 1) AS DOUBLE) / 10.0
         + 0.05) / 8.0 AS lon,
    (CAST(substr(mesh_code, 1, 2) AS DOUBLE)
      + (CAST(substr(mesh_code, 5, 1) AS DOUBLE) + CAST(substr(mesh_code, 7, 1) AS DOUBLE) / 10.0
         + 0.05) / 8.0) / 1.5 AS lat
  FROM cells
)
"""

# Brute force over every polygon edge: a centre is covered when it lies on an
# edge or an eastward ray from it crosses an odd number of edges of the part.
ASSIGNMENT_CTES = BOUNDARY_CTE + "," + GRID_CELLS_CTES + """,
parts AS (
  SELECT key_code, prefecture_code || city_code AS city_code, unnest(geometry) AS rings,
         unnest(range(1, len(geometry) + 1)) AS part_no
  FROM boundary WHERE length(key_code) IN (9, 11)
),
rings AS (SELECT key_code, city_code, part_no, unnest(rings) AS ring FROM parts),
ring_edges AS (
  SELECT key_code, city_code, part_no, ring, unnest(range(1, len(ring))) AS i
  FROM rings WHERE len(ring) >= 2
),
edges AS (
  SELECT key_code, city_code, part_no, ring[i].x AS x1, ring[i].y AS y1,
         ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM ring_edges
),
boxes AS (
  SELECT key_code, city_code, part_no, min(least(x1, x2)) AS minx, max(greatest(x1, x2)) AS maxx,
         min(least(y1, y2)) AS miny, max(greatest(y1, y2)) AS maxy
  FROM edges GROUP BY ALL
),
tested AS (
  SELECT c.mesh_code, b.key_code, b.part_no, b.city_code,
    bool_or((c.lon - e.x1) * (e.y2 - e.y1) = (c.lat - e.y1) * (e.x2 - e.x1)
            AND c.lon BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
            AND c.lat BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge,
    sum(CASE WHEN (e.y1 > c.lat) <> (e.y2 > c.lat)
              AND c.lon < e.x1 + (c.lat - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
             THEN 1 ELSE 0 END) AS crossings
  FROM centroids c
  JOIN boxes b ON c.lon BETWEEN b.minx AND b.maxx AND c.lat BETWEEN b.miny AND b.maxy
  JOIN edges e ON e.key_code = b.key_code AND e.part_no = b.part_no
  GROUP BY ALL
),
assignment AS (
  SELECT mesh_code, min(city_code) AS city_code FROM tested
  WHERE on_edge OR crossings % 2 = 1 GROUP BY mesh_code
)
"""

BOUNDARY_SMALL_AREA_SQL = "WITH " + BOUNDARY_CTE + "SELECT * FROM boundary"

GRID_BOUNDARY_SQL = """
SELECT key_code AS mesh_code, mesh1_id AS mesh1_code, mesh2_id AS mesh2_code,
       mesh3_id AS mesh3_code, geom AS geometry
FROM mesh_polygons WHERE geom IS NOT NULL
"""

_NUM = "regexp_replace(CAST({} AS VARCHAR), '\\.0$', '')"
WKT_CTE = """
wkt AS (
  SELECT key_code, kigo_e, area_name,
    CASE WHEN len(geometry) = 1 THEN 'POLYGON ' ELSE 'MULTIPOLYGON (' END
    || array_to_string(list_transform(geometry, lambda pt: '(' || array_to_string(
         list_transform(pt, lambda r: '(' || array_to_string(
           list_transform(r, lambda p: """ + _NUM.format("p.x") + " || ' ' || " + _NUM.format("p.y") + """),
           ', ') || ')'), ', ') || ')'), ', ')
    || CASE WHEN len(geometry) = 1 THEN '' ELSE ')' END AS wkt
  FROM boundary
)
"""

GEOMETRY_WKT_SQL = "WITH " + BOUNDARY_CTE + "," + WKT_CTE + "SELECT key_code, kigo_e, wkt FROM wkt"

BOUNDARY_MEASURES_SQL = "WITH " + BOUNDARY_CTE + """
SELECT prefecture_code, prefecture_name, city_code, city_name,
       CAST(sum(jinko) AS BIGINT) AS population, CAST(sum(setai) AS BIGINT) AS households,
       sum(area_m2) AS area_m2, CAST(count(*) AS BIGINT) AS polygons
FROM boundary GROUP BY ALL
"""

LEAF_CHOROPLETH_SQL = "WITH " + BOUNDARY_CTE + "," + WKT_CTE + "," + CENSUS_MART_CTES + """,
poly AS (SELECT key_code, area_name, wkt FROM wkt WHERE starts_with(key_code, '01')),
s AS (
  SELECT area, sum(value) FILTER (WHERE cat01 = '0010') AS t,
         sum(value) FILTER (WHERE cat01 = '0190') AS p
  FROM census_marts WHERE topic = 'age' GROUP BY area
)
SELECT poly.key_code, poly.area_name,
  CAST((CAST(p AS BIGINT) * 2000 + CAST(t AS BIGINT)) // (2 * CAST(t AS BIGINT)) AS DOUBLE) / 10
    AS pct,
  t AS population, poly.wkt
FROM poly JOIN s ON s.area = poly.key_code
WHERE t >= 500 ORDER BY pct DESC NULLS LAST, key_code LIMIT 20
"""

CITY_SMALL_AREAS_SQL = "WITH " + BOUNDARY_CTE + """,
city AS (SELECT prefecture_code, city_code FROM boundary
         WHERE prefecture_code IS NOT NULL AND city_code IS NOT NULL
         ORDER BY prefecture_code, city_code LIMIT 1)
SELECT key_code, area_name, jinko, setai, x_code, y_code
FROM boundary b JOIN city USING (prefecture_code, city_code)
ORDER BY jinko DESC, key_code LIMIT 20
"""

CELL_UNIVERSE_SQL = "WITH " + GRID_CELLS_CTES + "SELECT mesh_code FROM cells"

CELL_CENTROID_SQL = "WITH " + GRID_CELLS_CTES + "SELECT * FROM centroids"

CELL_AREA_ASSIGNMENT_SQL = "WITH " + ASSIGNMENT_CTES + "SELECT * FROM assignment"

GRID_POPULATION_LOAD_SQL = "WITH " + GRID_CELLS_CTES + """
SELECT cat01, cat02, area, stats_data_id, unit, value, load_id FROM pop
"""

GRID_ESTABLISHMENT_LOAD_SQL = "WITH " + GRID_CELLS_CTES + """
SELECT cat01, area, stats_data_id, unit, value, load_id FROM est
"""

CHECK_GRID_BLOCKS_SQL = """
SELECT * FROM (SELECT CAST(count(DISTINCT mesh1_id) AS BIGINT) AS blocks,
                      CAST(176 AS BIGINT) AS expected
               FROM mesh_polygons WHERE geom IS NOT NULL)
WHERE blocks <> expected
"""

CHECK_CELLS_HAVE_BOUNDARY_SQL = "WITH " + GRID_CELLS_CTES + """
SELECT mesh_code FROM cells
WHERE mesh_code NOT IN (SELECT key_code FROM mesh_polygons WHERE geom IS NOT NULL)
"""

CHECK_SHARD_COVERAGE_SQL = "WITH " + GRID_CELLS_CTES + """
SELECT * FROM (
  SELECT 'raw_mesh_population' AS model, CAST(count(DISTINCT substr(area, 1, 4)) AS BIGINT)
         AS mesh1_blocks, CAST(151 AS BIGINT) AS expected FROM pop
  UNION ALL
  SELECT 'raw_mesh_establishment', CAST(count(DISTINCT substr(area, 1, 4)) AS BIGINT),
         CAST(149 AS BIGINT) FROM est)
WHERE mesh1_blocks <> expected
"""

# ---------------------------------------------------------------------------
# Jobs


def boundary(spark: SparkSession, root: str) -> DataFrame:
    return sp.boundary_small_areas(read_landed(spark, root, "area_polygons"))


def grid(spark: SparkSession, root: str, blocks: Sequence[str] | None = None) -> DataFrame:
    return sp.grid_boundary(read_landed(spark, root, "mesh_polygons"), blocks)


def population_grid(spark: SparkSession, root: str) -> DataFrame:
    return sp.current_population_grid(read_landed(spark, root, "mesh_pop_obs"))


def establishment_grid(spark: SparkSession, root: str) -> DataFrame:
    return sp.current_establishment_grid(read_landed(spark, root, "mesh_est_obs"))


def cells(spark: SparkSession, root: str) -> DataFrame:
    return sp.cell_universe(population_grid(spark, root), establishment_grid(spark, root))


def assignment(spark: SparkSession, root: str) -> DataFrame:
    return sp.assign_cells(sp.cell_centroids(cells(spark, root)), boundary(spark, root))


def boundary_small_area_build(spark: SparkSession, root: str) -> DataFrame:
    """The main land polygon of every small area with its attributes."""
    return boundary(spark, root)


def grid_boundary_build(spark: SparkSession, root: str,
                        blocks: Sequence[str] | None = None) -> DataFrame:
    """The 1 km grid cell polygons with their code parts."""
    return grid(spark, root, blocks)


def geometry_wkt(spark: SparkSession, root: str) -> DataFrame:
    """Every published small-area polygon as well-known text."""
    return sp.with_wkt(boundary(spark, root))


def boundary_measures(spark: SparkSession, root: str,
                      dims: Sequence[str] = ("prefecture_code", "prefecture_name", "city_code",
                                             "city_name")) -> DataFrame:
    """Population, households, land area and polygon count of small areas by dimensions."""
    return sp.boundary_measures(boundary(spark, root), dims)


def boundary_totals(spark: SparkSession, root: str) -> DataFrame:
    """Population, households, land area and polygons of every municipality, prefecture and the nation."""
    return sp.boundary_totals(boundary(spark, root))


def leaf_choropleth(spark: SparkSession, root: str, part: str = "0190", total: str = "0010",
                    min_base: float = 500, prefix: str = "01", k: int = 20) -> DataFrame:
    """The ageing rate of each leaf small area beside its polygon as WKT, top k."""
    b = boundary(spark, root).filter(F.col("key_code").startswith(prefix))
    polys = b.select("key_code", "area_name", "geometry")
    marts = census_marts(spark, root).filter(
        (F.col("topic") == "age") & F.col("cat01").isin(part, total)
        & F.col("area").startswith(prefix)
    )
    sums = marts.groupBy("area").agg(
        F.sum(F.when(F.col("cat01") == total, F.col("value"))).alias("population"),
        F.sum(F.when(F.col("cat01") == part, F.col("value"))).alias("_p"),
    )
    joined = polys.join(sums, polys["key_code"] == sums["area"], "inner").filter(
        F.col("population") >= min_base
    )
    out = joined.select(
        "key_code", "area_name", share_pct("_p", "population").alias("pct"), "population", "geometry"
    ).orderBy(F.desc_nulls_last("pct"), "key_code").limit(k)
    return out.select("key_code", "area_name", "pct", "population", wkt_of("geometry").alias("wkt"))


def city_small_areas(spark: SparkSession, root: str, prefecture_code: str | None = None,
                     city_code: str | None = None, k: int = 20) -> DataFrame:
    """The most populous small areas of one municipality, with households and label point.

    Without a municipality, the one with the smallest prefecture and city code.
    """
    return sp.city_small_areas(boundary(spark, root), prefecture_code, city_code, k)


def cell_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every 1 km cell that either grid survey reports."""
    return cells(spark, root)


def cell_centroid(spark: SparkSession, root: str) -> DataFrame:
    """The centre of every reported 1 km cell, from its code."""
    return sp.cell_centroids(cells(spark, root))


def cell_area_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Every reported cell assigned to the municipality whose polygon covers its centre."""
    return assignment(spark, root)


def grid_population_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Resident grid shards (one per block and load) merged into one keyed cell table.

    Blocks that an earlier run merged into the ``store`` folder are skipped.
    """
    loader = ShardedLoad(spark, store or new_table_path(spark, "mesh_population"),
                         keys=sp.POPULATION_GRID_KEY, schema=schema_of("mesh_pop_obs"))
    return loader.load(read_landed(spark, root, "mesh_pop_obs")).select(
        *sp.POPULATION_GRID_COLUMNS
    )


def grid_establishment_load(spark: SparkSession, root: str) -> DataFrame:
    """Workplace grid shards merged into one keyed cell table."""
    loader = ShardedLoad(spark, new_table_path(spark, "mesh_establishment"),
                         keys=sp.ESTABLISHMENT_GRID_KEY, schema=schema_of("mesh_est_obs"))
    return loader.load(read_landed(spark, root, "mesh_est_obs")).select(
        *sp.ESTABLISHMENT_GRID_COLUMNS
    )


def check_grid_blocks(spark: SparkSession, root: str, expected: int = GRID_BLOCKS) -> DataFrame:
    """A row when the grid boundary does not cover the expected number of blocks."""
    return sp.grid_block_mismatch(grid(spark, root), expected)


def check_cells_have_boundary(spark: SparkSession, root: str) -> DataFrame:
    """Statistic cells that have no grid polygon."""
    return cells(spark, root).join(grid(spark, root).select("mesh_code"), "mesh_code",
                                   "left_anti")


def check_shard_coverage(spark: SparkSession, root: str, population: int = POPULATION_BLOCKS,
                         establishments: int = ESTABLISHMENT_BLOCKS) -> DataFrame:
    """Grid sources whose number of first-level blocks differs from the expected count."""
    return sp.source_block_mismatch(population_grid(spark, root), establishment_grid(spark, root),
                                    population, establishments)


def population_density(spark: SparkSession, root: str) -> DataFrame:
    """People per square kilometre by small area and municipality."""
    return sp.population_density(boundary_small_area_build(spark, root))


def municipal_outlines_build(spark: SparkSession, root: str) -> DataFrame:
    """One outline per municipality, dissolved from the published small areas and written as a table."""
    return build.publish(spark, municipal_outlines(boundary(spark, root)), "municipal_outlines")


def small_area_profile_build(spark: SparkSession, root: str) -> DataFrame:
    """Population, density, age, households, tenure and main industry of every mapped small area, written as a table."""
    return build.publish(spark, small_area_profiles(census_marts(spark, root), boundary(spark, root)), "small_area_profiles")


def census_on_grid_build(spark: SparkSession, root: str) -> DataFrame:
    """Every small-area census figure spread over the 1 km grid by shared area and written as a table."""
    mapped = boundary(spark, root).filter(F.length("key_code") > 2).select(F.col("key_code").alias("key"), "geometry")
    figures = census_marts(spark, root).filter("value is not null").groupBy(F.col("area").alias("key"), "topic", "cat01").agg(F.sum("value").alias("value"))
    return build.publish(spark, spread_over_cells(figures, cell_shares(mapped)), "census_on_grid", ("topic",))
