"""Types of small areas: their profiles, and the laws that every grouping keeps."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from regiostat.operators.area_types import small_area_shares, small_area_types
from regiostat.plans import build, census

MART = "area string, area_level string, topic string, cat01 string, cat02 string, value double"


def test_shares(spark):
    rows = [("a", t, "0010", "1", 10.0) for t in ("age", "household", "industry", "housing")]
    rows += [("a", "age", "0020", "1", 2.0), ("a", "age", "0020", "2", 3.0), ("a", "age", "0030", "3", 9.0), ("a", "housing", "0020", "1", None)]
    rows += [("b", t, "0010", "1", 10.0) for t in ("age", "household", "industry")] + [("b", "housing", "0010", "1", 0.0), ("b", "age", "0020", "1", 1.0)]
    marts = spark.createDataFrame([(a, "small_area", *r) for a, *r in rows] + [("c", "municipality", "age", "0010", "1", 5.0)], MART)
    got = {(r.area, r.topic, r.cat01): r.share for r in small_area_shares(marts).collect() if r.cat01 != "0010"}
    assert got == {("a", "age", "0020"): 0.5, ("a", "housing", "0020"): 0.0}


def test_fewer_profiles_than_types(spark):
    shares = spark.createDataFrame([(f"{k}", "age", "0020", float(k % 3)) for k in range(12)], "area string, topic string, cat01 string, share double")
    areas, means = small_area_types(shares, 8)
    rows = areas.collect()
    assert {r.type for r in rows} == {1, 2, 3} and all(r.distance == 0 for r in rows)
    assert sorted(r.share for r in means.collect()) == [0.0, 1.0, 2.0]
    assert small_area_types(shares.limit(0))[0].count() == 0


def test_laws_on_given_areas(spark, sf001):
    rows = census.small_area_types_build(spark, sf001).collect()
    own = defaultdict(dict)
    for r in build.current_table(spark, "small_area_shares").collect():
        own[r.area][r.topic, r.cat01] = r.share
    means = defaultdict(dict)
    for r in build.current_table(spark, "small_area_type_profiles").collect():
        means[r.type][r.topic, r.cat01] = r.share
    assert len(rows) == len(own) and {r.type for r in rows} == set(range(1, 9)) == set(means)

    def apart(a, b):
        return math.sqrt(sum((a.get(k, 0) - b.get(k, 0)) ** 2 for k in a.keys() | b.keys()))

    nearest = 0
    for r in rows:
        assert r.distance == pytest.approx(apart(own[r.area], means[r.type]), abs=1e-9)
        nearest += r.distance <= min(apart(own[r.area], m) for m in means.values()) + 1e-9
    assert nearest >= 0.99 * len(rows)


def test_shares_are_worked_out_once(spark):
    """Fitting takes many steps, which start from stored profiles."""
    seen = spark.sparkContext.accumulator(0)

    def share(k: int) -> float:
        seen.add(1)
        return float(k % 5)

    rows = spark.range(60).select(F.col("id").cast("string").alias("area"), F.lit("age").alias("topic"), F.lit("0020").alias("cat01"),
                                  F.udf(share, "double")("id").alias("share"))
    areas, _ = small_area_types(rows, 3)
    assert areas.count() == 60 and seen.value <= 2 * 60


def test_missing_categories_are_zeros(spark):
    """Areas that lack a category, the first or the last, keep the others in their places."""
    rows = [("a", "age", "0020", 1.0), ("b", "age", "0030", 1.0), ("c", "housing", "0020", 1.0), ("c", "age", "0020", 0.5)]
    areas, means = small_area_types(spark.createDataFrame(rows, "area string, topic string, cat01 string, share double"), 3)
    kind = {r.area: r.type for r in areas.collect()}
    got = {(r.type, r.topic, r.cat01): r.share for r in means.collect() if r.share}
    assert got == {(kind[a], topic, cat01): share for a, topic, cat01, share in rows}
