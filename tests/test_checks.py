"""Data-quality checks: nothing on clean input, exactly the planted fault otherwise."""

from __future__ import annotations

from pyspark.sql import functions as F

from regiostat.operators import catalog as cat
from regiostat.operators import census as cen
from regiostat.operators import spatial as sp
from regiostat.plans import catalog as catalog_jobs
from regiostat.plans import census as census_jobs
from regiostat.plans import spatial as spatial_jobs
from regiostat.sources.landed import read_landed


def test_area_levels_report_a_seven_digit_area(spark, sf001):
    marts = census_jobs.census_marts(spark, sf001)
    assert cen.unknown_area_levels(marts).count() == 0
    bad = marts.limit(1).withColumn("area", F.lit("0110100")).withColumn(
        "area_level", cen.area_level(F.lit("0110100")))
    got = [r.area for r in cen.unknown_area_levels(marts.unionByName(bad)).collect()]
    assert got == ["0110100"]


def test_catalog_gap_when_members_are_removed(spark, sf001):
    staged = catalog_jobs.build.staged_table_list(spark, sf001)
    items = catalog_jobs.build.item_catalog(spark, sf001)
    expected = ("0000010101", "0000010102")
    assert cat.catalog_gaps(staged, items, expected).count() == 0
    listed = {r.id for r in staged.filter(F.col("id").isin(*expected)).collect()}
    assert listed, "the expected tables are listed"
    victim = sorted(listed)[0]
    gaps = cat.catalog_gaps(staged, items.filter(F.col("stats_data_id") != victim), expected)
    assert [r.id for r in gaps.collect()] == [victim]


def test_grid_blocks_and_shard_coverage(spark, sf001):
    grid = spatial_jobs.grid(spark, sf001)
    blocks = sorted(r.mesh1_code for r in grid.select("mesh1_code").distinct().collect())
    assert spatial_jobs.check_grid_blocks(spark, sf001, expected=len(blocks)).count() == 0
    # Removing one block while the full count is expected reports it.
    fewer = grid.filter(F.col("mesh1_code") != blocks[-1])
    got = [tuple(r) for r in sp.grid_block_mismatch(fewer, len(blocks)).collect()]
    assert got == [(len(blocks) - 1, len(blocks))]
    pop = spatial_jobs.population_grid(spark, sf001)
    est = spatial_jobs.establishment_grid(spark, sf001)
    n_pop = pop.select(F.substring("area", 1, 4)).distinct().count()
    n_est = est.select(F.substring("area", 1, 4)).distinct().count()
    assert spatial_jobs.check_shard_coverage(spark, sf001, n_pop, n_est).count() == 0
    got = {r.model: r.mesh1_blocks
           for r in spatial_jobs.check_shard_coverage(spark, sf001, n_pop + 1, n_est).collect()}
    assert got == {"raw_mesh_population": n_pop}


def test_cells_without_polygon(spark, sf001):
    cells = spatial_jobs.cells(spark, sf001)
    grid = spatial_jobs.grid(spark, sf001)
    clean = cells.join(grid.select("mesh_code"), "mesh_code", "left_anti")
    baseline = {r.mesh_code for r in clean.collect()}
    victim = grid.join(cells, "mesh_code").orderBy("mesh_code").first().mesh_code
    holed = grid.filter(F.col("mesh_code") != victim)
    got = {r.mesh_code for r in cells.join(holed.select("mesh_code"), "mesh_code", "left_anti")
           .collect()}
    assert got == baseline | {victim}


def test_taxonomy_gaps_include_unknown_and_null_codes(spark, sf001):
    seed = read_landed(spark, sf001, "field_seed")
    known = seed.select(F.col("main_category_code"), F.col("main_category"),
                        F.col("sub_category_code"), F.col("sub_category"))
    assert cat.taxonomy_gaps(known, seed).count() == 0
    # A made-up unknown pair and a pair with a NULL code.
    extra = spark.createDataFrame(
        [("99", "不明", "9999", "不明統計"), (None, "空", "0101", "空統計")],
        "main_category_code STRING, main_category STRING, sub_category_code STRING, "
        "sub_category STRING")
    got = sorted((r.main_category_code or "", r.sub_category_code)
                 for r in cat.taxonomy_gaps(known.unionByName(extra), seed).collect())
    assert got == [("", "0101"), ("99", "9999")]


def test_boundary_measures_group_nulls(spark):
    from regiostat.schemas import GEOMETRY

    rows = [("a", "01", "甲", "101", "市", 10, 4, 1.5), ("b", "01", "甲", "101", "市", 5, 2, 0.5),
            ("c", "01", "甲", None, None, 1, 1, 1.0)]
    df = spark.createDataFrame(
        [(k, p, pn, c, cn, None, None, None, None, j, s, 0.0, 0.0, a, None)
         for k, p, pn, c, cn, j, s, a in rows],
        "key_code STRING, prefecture_code STRING, prefecture_name STRING, city_code STRING, "
        "city_name STRING, area_name STRING, kigo_e STRING, kigo_d STRING, kigo_i STRING, "
        "jinko BIGINT, setai BIGINT, x_code DOUBLE, y_code DOUBLE, area_m2 DOUBLE, geometry "
        + GEOMETRY.simpleString())
    got = sorted((r.city_code or "", r.population, r.households, r.area_m2, r.polygons)
                 for r in sp.boundary_measures(df).collect())
    assert got == [("", 1, 1, 1.0, 1), ("101", 15, 6, 2.0, 2)]
