"""Cases made up by hand whose right results are known exactly."""

from __future__ import annotations

import datetime

from regiostat.functions.text import share_pct
from regiostat.operators.allocation import allocate
from regiostat.operators.areas import code_crosswalk, series_across_mergers
from regiostat.operators.census import household_share
from regiostat.operators.spatial import population_density
from regiostat.sources.payloads import cube_rows


def test_half_of_an_estimate_rounds_up(spark):
    cells = spark.createDataFrame(
        [("m1", "01100", 637.0, 0.0, 0.0), ("m2", "01100", 507.0, 0.0, 0.0)],
        "mesh_code string, city_code string, nighttime_population double, employees double, establishments double")
    controls = spark.createDataFrame([("01100", 4620.0, 0.0)], "city_code string, staying double, commuting_in double")
    got = {r.mesh_code: r.estimate for r in allocate(cells, controls).collect()}
    assert got["m1"] == 2572.5


def test_shares_round_alike_at_every_size(spark):
    rows = [(1.0, 8.0), (1e13 + 1, 8e13 + 8), (-1.0, 8.0), (1.0, 2000.0), (1.0, 0.0), (None, 3.0)]
    got = [r.s for r in spark.createDataFrame(rows, "p double, t double").select(share_pct("p", "t").alias("s")).collect()]
    assert got == [12.5, 12.5, -12.5, 0.1, None, None]


def test_long_chain_of_code_changes(spark):
    day = datetime.date(2020, 1, 1)
    rows = [(f"{k:05d}", f"{k + 1:05d}", False, day) for k in range(70)]
    changes = spark.createDataFrame(rows, "old_code string, new_code string, is_code_deleted boolean, effective_date date")
    got = {r.old_code: (r.final_code, r.steps, r.status) for r in code_crosswalk(changes, "2025-12-31").collect()}
    assert got["00000"] == ("00070", 70, "resolved") and len(got) == 70


def test_response_with_one_observation(spark):
    value = '{"@tab": "1", "@cat01": "A", "@area": "01000", "@time": "2020100000", "@unit": "x", "$": "5"}'
    body = ('{"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {"CLASS_INF": {"CLASS_OBJ": '
            '[{"@id": "tab", "@name": "t", "CLASS": {"@code": "1", "@name": "one"}}]}, "DATA_INF": {"VALUE": %s}}}}')
    for text in (value, f"[{value}]"):
        rows = cube_rows(spark.createDataFrame([(body % text,)], "body string")).collect()
        assert [(r.area, r.value) for r in rows] == [("01000", "5")]


def test_series_continue_under_the_successor(spark):
    facts = spark.createDataFrame([("1", 2000, 3.0), ("2", 2000, 4.0), ("2", 2001, None), ("3", 2001, 9.0), ("4", 2000, 1.0), ("5", 2000, 2.0)],
                                  "area string, year int, value double")
    walks = spark.createDataFrame([("1", "3", "resolved"), ("2", "3", "resolved"), ("4", None, "split")], "old_code string, final_code string, status string")
    got = {tuple(r) for r in series_across_mergers(facts, walks, spark.createDataFrame([("3",)], "area_code string")).collect()}
    assert got == {("3", 2000, 7.0, 2, 2, "current"), ("3", 2001, 9.0, 2, 1, "current"), ("4", 2000, 1.0, 1, 1, "split"), ("5", 2000, 2.0, 1, 1, "unlisted")}


def test_density_of_a_municipality_comes_from_its_sums(spark):
    rows = [("01", "001", "City", "010010001", "A", 100, 1e6), ("01", "001", "City", "010010002", "B", 0, 3e6), ("01", "001", "City", "01", None, 0, 0.0)]
    boundary = spark.createDataFrame(rows, "prefecture_code string, city_code string, city_name string, key_code string, area_name string, jinko long, area_m2 double")
    got = {(r.level, r.area): r.density for r in population_density(boundary).collect()}
    assert got == {("small_area", "010010001"): 100.0, ("small_area", "010010002"): 0.0, ("municipality", "01001"): 25.0}


def test_share_of_a_family_type(spark):
    rows = [("household", "small_area", "a", "A", "0010", 8.0), ("household", "small_area", "a", "A", "0050", 1.0), ("household", "small_area", "b", "B", "0010", 0.0),
            ("household", "small_area", "c", "C", "0050", 2.0), ("age", "small_area", "a", "A", "0010", 99.0)]
    marts = spark.createDataFrame(rows, "topic string, area_level string, area string, area_name string, cat01 string, value double")
    assert {(r.area, r.households, r.pct) for r in household_share(marts).collect()} == {("a", 8.0, 12.5), ("b", 0.0, None)}
