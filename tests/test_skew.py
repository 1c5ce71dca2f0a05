"""Results stay exact when one key holds a third of all rows (made-up skewed inputs)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from regiostat.operators import allocation as al
from regiostat.operators import census as cen
from regiostat.operators.indicators import INDICATOR_KEY
from regiostat.operators.merge import latest_per_key
from regiostat.schemas import schema_of


def test_merge_with_one_hot_key(spark):
    hot = [("t", None, "1", "A", "00000", "2020", "人", str(i), None, None, None, None,
            i % 50, f"r{i:05d}", None) for i in range(3000)]
    cold = [("t", None, "1", "A", f"{i:05d}", "2020", "人", "1", None, None, None, None, 1,
             f"c{i:05d}", None) for i in range(1, 6001)]
    landed = spark.createDataFrame(hot + cold, schema_of("stat_obs")).repartition(16)
    merged = latest_per_key(landed, INDICATOR_KEY)
    assert merged.count() == 6001
    top = merged.filter(F.col("area") == "00000").collect()[0]
    best = max(hot, key=lambda r: (r[12], r[13]))
    assert (top.load_id, top.row_id, top.value) == (best[12], best[13], best[7])


def test_allocation_with_one_hot_city(spark):
    cells = [(f"h{i}", "HOT", float(i % 7 + 1), float(i % 3), 1.0) for i in range(3000)]
    cells += [(f"c{i}", f"C{i % 100:03d}", 5.0, 1.0, 1.0) for i in range(6000)]
    df = spark.createDataFrame(cells, "mesh_code STRING, city_code STRING, "
                               "nighttime_population DOUBLE, employees DOUBLE, "
                               "establishments DOUBLE").repartition(16)
    controls = spark.createDataFrame(
        [("HOT", 1000.0, 500.0)] + [(f"C{i:03d}", 100.0, 30.0) for i in range(100)],
        "city_code STRING, staying DOUBLE, commuting_in DOUBLE")
    sums = {r.city_code: r.s for r in al.allocate(df, controls).groupBy("city_code")
            .agg(F.sum("estimate").alias("s")).collect()}
    assert sums["HOT"] == pytest.approx(1500.0)
    assert all(sums[f"C{i:03d}"] == pytest.approx(130.0) for i in range(100))


def test_level_additivity_with_one_hot_municipality(spark):
    rows = [("age", "0010", "1", f"01101{i:04d}", 1.0) for i in range(3000)]
    rows += [("age", "0010", "1", "01101", 3000.0)]
    rows += [("age", "0010", "1", f"0{i % 9 + 2}1010001", 2.0) for i in range(6000)]
    marts = spark.createDataFrame(rows, "topic STRING, cat01 STRING, cat02 STRING, area STRING, "
                                  "value DOUBLE").repartition(16)
    got = {r.area: (r.municipality_value, r.small_area_sum, r.diff)
           for r in cen.level_additivity(marts).collect()}
    assert got["01101"] == (3000.0, 3000.0, 0.0)
