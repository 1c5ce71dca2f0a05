"""Figures that combine published tables: constant prices and small-area profiles."""

from __future__ import annotations

from regiostat.operators.census import small_area_profiles
from regiostat.plans import spatial

MART = "table_name string, cat01 string, item_name string, area string, area_name string, year int, unit string, value double"
INDEX = "tab string, cat01 string, area_name string, time string, time_name string, value double"


def test_profiles(spark):
    figures = [
        ("age", "0010", "1", 100.0), ("age", "0190", "1", 20.0), ("age", "0190", "2", 5.0), ("age", "0190", "3", 70.0), ("household", "0010", "1", 0.0), ("household", "0050", "1", 3.0),
        ("housing", "0010", "1", 40.0), ("industry", "0010", "1", 900.0), ("industry", "0030", "1", 8.0), ("industry", "0020", "1", 8.0), ("industry", "0040", "3", 50.0)]
    marts = spark.createDataFrame([("01101001", *f) for f in figures] + [("01101002", "industry", "0020", "1", 0.0), ("01101002", "age", "0010", "1", None), ("elsewhere", "age", "0010", "1", 5.0)],
                                  "area string, topic string, cat01 string, cat02 string, value double")
    boundary = spark.createDataFrame([("01101001", 1e6), ("01101001", 3e6), ("01101002", 0.0), ("01101003", None), ("01", 5.0)], "key_code string, area_m2 double")
    got = {r.key_code: tuple(r)[1:] for r in small_area_profiles(marts, boundary).collect()}
    assert got == {"01101001": (100.0, 25.0, 25.0, None, None, "0020"), "01101002": (None,) * 6, "01101003": (None,) * 6}


def test_every_mapped_small_area_has_one_profile(spark, sf001):
    keys = {r.key_code for r in spatial.boundary_small_area_build(spark, sf001).collect() if len(r.key_code) > 2}
    rows = spatial.small_area_profile_build(spark, sf001).collect()
    assert len(rows) == len(keys) and {r.key_code for r in rows} == keys
    assert any(r.pct_65plus and r.pct_owned and r.top_industry for r in rows)
