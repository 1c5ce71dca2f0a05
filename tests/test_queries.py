"""Small hand-made cases, with NULLs and ties, for the jobs that list, search, count and rank."""

from __future__ import annotations

import pytest

from regiostat.operators import allocation as al
from regiostat.operators import catalog as cat
from regiostat.operators import census as cen
from regiostat.operators import indicators as ind
from regiostat.operators import spatial as sp
from regiostat.plans import daytime
from regiostat.schemas import schema_of

MART = ("table_name string, cat01 string, item_name string, cat01_parent string, area string, area_name string, "
        "time_name string, year int, unit string, value double")
MEMBER = "stats_data_id string, class_id string, class_name string, class_description string, item_code string, item_name string, level string, unit string, parent_code string, add_inf string"
CITY = "area_code string, pref_name string, municipality_name string, area_kind string, is_municipality boolean, municipality_code string"


def tuples(df):
    return [tuple(r) for r in df.collect()]


def mart_of(spark, rows, table="a_municipal_population"):
    """Rows (area, area_name, year, value) of one indicator."""
    return spark.createDataFrame([(table, "A1101", "総人口", None, a, n, None, y, "人", v) for a, n, y, v in rows], MART)


def listing(spark, *rows):
    names = schema_of("table_list").fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema_of("table_list"))


def test_listing_takes_the_first_title_and_joins_sub_categories(spark):
    sub = "statistics_name_spec__tabulation_sub_category"
    rows = cat.stage_table_list(listing(
        spark, {"aid": "1", "search_kind": 1, "title": "", "title__x": "x", "title_spec__table_name": "t", f"{sub}1": "a", f"{sub}2": "", f"{sub}4": "d"},
        {"aid": "2", "search_kind": 1, "title": "own", "title__x": "x"}, {"aid": "3", "search_kind": 1, "title_spec__table_name": "t", "title_spec__table_sub_category2": "b"},
        {"aid": "4", "search_kind": 2, "title": "other listing"}, {"aid": "2", "search_kind": 1, "title": "own", "title__x": "x"}))
    assert len(rows.columns) == 25
    assert sorted(tuples(rows.select("id", "title", "tabulation_sub_category", "table_sub_category"))) == [
        ("1", "x", "a > d", ""), ("2", "own", "", ""), ("2", "own", "", ""), ("3", "t", "", "b")]


def member(table, class_id, class_name, code="1", name="x", unit=None):
    return (table, class_id, class_name, "", code, name, "", unit, "", "")


def test_axis_names_are_ordered_by_their_smallest_class(spark):
    members = spark.createDataFrame([
        member("1", "cat02", "sex"), member("1", "cat01", "age"), member("1", "cat03", "age"), member("1", "tab", "table"), member("1", "area", "area"), member("1", "time", "time"),
        member("2", "area", "area")], MEMBER)
    assert tuples(cat.class_name_lists(members)) == [("1", ["age", "sex", "table"])]


def test_catalogs(spark):
    staged = cat.stage_table_list(listing(
        spark, {"aid": "2", "search_kind": 1, "title": "b", "stat_name__acode": ind.INDICATOR_SURVEY, "main_category__x": "z"}, {"aid": "1", "search_kind": 1, "title": "a", "stat_name__acode": ind.INDICATOR_SURVEY, "main_category__x": "z"},
        {"aid": "1", "search_kind": 1, "title": "a", "stat_name__acode": ind.INDICATOR_SURVEY, "main_category__x": "z"}, {"aid": "3", "search_kind": 1, "title": "c", "stat_name__acode": "other", "main_category__x": "k"}))
    members = spark.createDataFrame([member("1", "cat01", "item", "A1"), member("1", "tab", "table"), member("3", "cat01", "item", "B1")], MEMBER)
    assert tuples(cat.stats_catalog(staged, members).select("stats_data_id", "class_names")) == [("3", ["item"]), ("1", ["item", "table"]), ("2", None)]
    assert tuples(cat.item_catalog(staged, members).select("table_title", "stats_data_id", "item_code")) == [("a", "1", "A1")]


def test_catalog_search(spark):
    catalog = spark.createDataFrame([("3", "s", "人口 a", None), ("1", "t", "人口 b", ["age"]), ("1", "s", "総人口", ["sex", "age"]), ("2", "s", "面積", ["age"]), ("4", "s", None, ["age"])],
                                    "stats_data_id string, stat_name string, table_title string, class_names array<string>").selectExpr("*", "'' gov_org_name", "'' collect_area", "'' cycle")
    assert [r[:3] for r in tuples(cat.catalog_search(catalog, "人口"))] == [("1", "s", "総人口"), ("1", "t", "人口 b"), ("3", "s", "人口 a")]
    assert [r[0] for r in tuples(cat.catalog_search(catalog, "人口", "age", k=1))] == ["1"]
    assert [r[0] for r in tuples(cat.catalog_search(catalog, "", "sex"))] == ["1"]


def test_indicator_search_and_items_per_table(spark):
    items = spark.createDataFrame([("t", "A2", "人口 B", None), ("t", "A1", "人口", "人"), ("t", "A1", "人口", "人"), ("s", "A1", "人口", "人"), ("t", "#A1", "人口比", "%"), ("u", "#B", "x", None), ("t", "A3", None, None)],
                                  "table_title string, item_code string, item_name string, unit string")
    assert tuples(cat.indicator_search(items, "人口")) == [("s", "A1", "人口", "人"), ("t", "A1", "人口", "人"), ("t", "A2", "人口 B", None)]
    assert tuples(cat.indicator_search(items, "人口", k=1)) == [("s", "A1", "人口", "人")]
    assert sorted(tuples(cat.items_per_table(items))) == [("s", 1), ("t", 3)]


@pytest.mark.parametrize("text", ["人", "人口", "総人口", "口口", "aba", "ab ab", "", "%", "ｱ", "x"])
def test_index_finds_the_titles_that_a_scan_finds(spark, text):
    titles = ["人口", "総人口", "人 口", "口人口口", "ababa", "ab ab", "a%b", "ba", "ｱア", None, "", "人口"]
    rows = spark.createDataFrame([(t,) for t in titles], "name string")
    found = [r.title for r in cat.titles_with(cat.title_index(rows, "name"), text).collect()]
    assert sorted(found) == sorted({t for t in titles if t and text in t})


def test_item_slices(spark):
    rows = spark.createDataFrame([("t", c, n, p, "01000", None, None, None, None, None) for c, n, p in (
        ("A1", "a", None), ("A1", "a", None), ("A1", "b", None), ("A101", "c", "A1"), ("A102", None, "A1"), ("B1", "d", "B"))], MART)
    assert sorted(tuples(ind.item_hierarchy_slice(rows))) == [("A1", "a"), ("A1", "b")]
    assert sorted(tuples(ind.item_hierarchy_slice(rows, "A1"))) == [("A101", "c"), ("A102", None)]


def test_trend_and_latest_years(spark):
    rows = mart_of(spark, [("00000", "全国", 2020, 9.0), ("00000", "全国", 2020, 8.0), ("01000", "a", 2020, 2.0), ("02000", None, 2020, 3.0), ("03000", "c", 2020, None),
                           ("00000", "全国", 2021, None), ("01000", "a", 2022, 4.0), ("01000", "a", None, 5.0), ("03000", "c", None, 5.0)])
    assert sorted(tuples(ind.indicator_trend(rows))) == [(2020, 9.0, 5.0), (2021, None, None), (2022, None, 4.0)]
    assert sorted(tuples(ind.area_latest_year(rows))) == [("00000", 2020), ("01000", 2022), ("02000", 2020)]


def test_cell_totals(spark):
    people = spark.createDataFrame([("0010", "1", "c1", "5"), ("0010", "3", "c1", "2"), ("0010", "1", "c2", "*"), ("0020", "1", "c1", "90"), ("0010", "1", "gone", "1")], "cat01 string, cat02 string, area string, value string")
    work = spark.createDataFrame([("0200", "c1", "7"), ("0010", "c1", "1,234"), ("0010", "c3", "3"), ("0300", "c3", "9")], "cat01 string, area string, value string")
    cells = spark.createDataFrame([("c1",), ("c2",), ("c3",)], "mesh_code string")
    assert sorted(tuples(al.cell_totals(people, work, cells))) == [("c1", 7.0, 7.0, None), ("c2", None, None, None), ("c3", None, None, 3.0)]


CITIES = [("01000", "甲", None, "prefecture", False, None), ("01100", "甲", "市", "designated_city", True, "01100"), ("01101", "甲", "市", "ward", False, "01100"),
          ("01102", "甲", "市", "ward", False, "01100"), ("01201", "甲", "町", "municipality", True, "01201"), ("02201", "乙", "町", "municipality", True, "02201"), ("02202", "乙", "町", "municipality", True, None)]


def test_small_areas_roll_up_by_prefix(spark):
    rows = [("age", "small_area", "0010", "011010001", 5.0), ("age", "small_area", "0010", "011010002", None), ("age", "small_area", "0010", "022010001", 3.0), ("age", "small_area", "0010", "022020001", 2.0),
            ("age", "small_area_detail", "0010", "01101000101", 5.0), ("age", "small_area", "0020", "011010001", 70.0), ("housing", "small_area", "0010", "011010001", 70.0), ("age", "small_area", "0010", "990010001", 70.0)]
    marts = spark.createDataFrame(rows, "topic string, area_level string, cat01 string, area string, value double")
    cities = spark.createDataFrame(CITIES, CITY)
    assert tuples(cen.prefix_rollup(marts, cities)) == [("乙", "町", 5.0), ("甲", "市", 5.0)]  # namesakes of a prefecture merge
    assert tuples(cen.prefix_rollup(marts, cities, by_code=True)) == [("甲", "市", 5.0), ("乙", "町", 3.0), ("乙", "町", 2.0)]
    assert tuples(cen.prefix_rollup(marts, cities, k=1)) == [("乙", "町", 5.0)]


def test_day_and_night_extremes_and_the_map_of_one_city(spark, monkeypatch):
    cells = [("c1", "01101", 100, 300, 300.0, 200), ("c2", "01101", 99, 990, 1000.0, 891), ("c3", None, 200, 600, 300.0, 400), ("c4", "01102", 500, 100, 20.0, -400), ("c5", "01102", 600, 200, 33.3, -400), ("c6", "01102", 0, 5, None, 5)]
    estimate = spark.createDataFrame(cells, "mesh_code string, city_code string, nighttime_population long, daytime_population long, daytime_ratio double, daytime_night_diff long")
    monkeypatch.setattr(daytime, "_estimates", lambda *_: estimate)
    monkeypatch.setattr(daytime.sj, "grid", lambda *_: spark.createDataFrame([("c1", "square 1"), ("c4", "square 4"), ("c9", "square 9")], "mesh_code string, geometry string"))
    assert [r[0] for r in tuples(daytime.day_night_ratio_top(spark, ""))] == ["c1", "c3", "c5", "c4"]
    assert [r[0] for r in tuples(daytime.day_night_diff_bottom(spark, "", k=3))] == ["c4", "c5", "c6"]
    assert tuples(daytime.grid_choropleth(spark, "")) == [("c1", "square 1", 300, 100, 300.0)]  # the smallest code, cells with a polygon
    assert tuples(daytime.grid_choropleth(spark, "", city="01102")) == [("c4", "square 4", 100, 500, 20.0)]


def test_totals_of_every_level(spark):
    rows = [("01", "101", 1, 2, 3.0), ("01", "101", 10, None, 3.0), ("01", None, 100, 2, None), (None, "101", 1000, 2, 3.0), (None, None, 5, 2, 3.0)]
    boundary = spark.createDataFrame(rows, "prefecture_code string, city_code string, jinko long, setai long, area_m2 double")
    got = {r[:4] for r in tuples(sp.boundary_totals(boundary))}
    assert got == {("municipality", "01", "101", 11), ("municipality", "01", None, 100), ("municipality", None, "101", 1000), ("municipality", None, None, 5),
                   ("prefecture", "01", None, 111), ("prefecture", None, None, 1005), ("nation", None, None, 1116)}
