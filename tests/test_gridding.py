"""Areas that polygons share with grid cells, and figures spread by them."""

from __future__ import annotations

import random

import pytest

from regiostat.operators.gridding import cell_shares, spread_over_cells
from regiostat.plans import census, spatial
from regiostat.schemas import GEOMETRY


def degrees(ring):
    """Points in cells east and north of the grid's origin, as longitude and latitude."""
    return [{"x": 100 + x / 80, "y": y / 120} for x, y in ring]


def clipped_area(ring, column, row):
    """The area of a convex ring inside one cell, cut off side by side."""
    points = ring[:-1]
    for axis, bound, sign in ((0, column, 1), (0, column + 1, -1), (1, row, 1), (1, row + 1, -1)):
        out = []
        for a, b in zip(points, points[1:] + points[:1]):
            da, db = sign * (a[axis] - bound), sign * (b[axis] - bound)
            if da >= 0:
                out.append(a)
            if da * db < 0:
                out.append(tuple(p + (q - p) * da / (da - db) for p, q in zip(a, b)))
        points = out
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(points, points[1:] + points[:1]))) / 2


def code(column, row):
    return f"{row // 80:02}{column // 80:02}{row % 80 // 10}{column % 80 // 10}{row % 10}{column % 10}"


def shares_of(spark, rows):
    return {(r.key, r.mesh_code): r.share for r in cell_shares(spark.createDataFrame(rows, "key string, geometry " + GEOMETRY.simpleString())).collect()}


def test_triangles_against_clipping(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for k in range(25):
        size = rng.choice([0.3, 2, 6])
        x, y = 3197 + rng.random() * 5, 4278 + rng.random() * 4
        ring = [(x + rng.random() * size, y + rng.random() * size) for _ in range(3)]
        ring.append(ring[0])
        rows.append((f"{k % 20}", [[degrees(ring)]]))  # some keys have two
        for column in range(3196, 3212):
            for row in range(4277, 4292):
                if (area := clipped_area(ring, column, row)) > 1e-9:
                    want[f"{k % 20}", code(column, row)] = want.get((f"{k % 20}", code(column, row)), 0) + area
    got = shares_of(spark, rows)
    assert {k for k, v in got.items() if v > 1e-7} == {k for k, v in want.items() if v > 1e-7}
    assert all(got.get(k, 0) == pytest.approx(v, abs=1e-7) for k, v in want.items())


def test_holes_and_cell_borders(spark):
    outer = [(0, 4000), (5, 4000), (5, 4005), (0, 4005), (0, 4000)]
    hole = [(1, 4001), (3.5, 4001), (3.5, 4002), (1, 4002), (1, 4001)]
    got = shares_of(spark, [("a", [[degrees(outer), degrees(hole)]]), ("b", [])])
    want = {("a", code(x, y)): 1 for x in range(5) for y in range(4000, 4005)}
    want = {k: v for k, v in want.items() if k[1] not in (code(1, 4001), code(2, 4001))} | {("a", code(3, 4001)): 0.5}
    assert got == pytest.approx(want)


def test_figures_are_dealt_whole(spark):
    shares = spark.createDataFrame([("a", "1", 0.5), ("a", "2", 1.5), ("b", "2", 0.1)], "key string, mesh_code string, share double")
    figures = spark.createDataFrame([("a", "age", "0010", 8.0), ("b", "age", "0010", 3.0), ("b", "age", "0020", 0.0), ("c", "age", "0010", 9.0)], "key string, topic string, cat01 string, value double")
    assert {tuple(r) for r in spread_over_cells(figures, shares).collect()} == {("1", "age", "0010", 2.0), ("2", "age", "0010", 9.0), ("2", "age", "0020", 0.0)}


def test_nothing_of_the_census_is_lost(spark, sf001):
    keys = spatial.boundary_small_area_build(spark, sf001).filter("length(key_code) > 2").selectExpr("key_code area").distinct()
    whole = {(r.topic, r.cat01): r.value for r in census.census_marts_build(spark, sf001).join(keys, "area", "left_semi").groupBy("topic", "cat01").agg({"value": "sum"}).toDF("topic", "cat01", "value").collect() if r.value is not None}
    dealt = {(r.topic, r.cat01): r.value for r in spatial.census_on_grid_build(spark, sf001).groupBy("topic", "cat01").agg({"value": "sum"}).toDF("topic", "cat01", "value").collect()}
    assert dealt == pytest.approx(whole)


def test_a_ring_is_turned_once(spark):
    """Cutting polygons into cells takes work in proportion to their points."""
    square = degrees([(0, 4000), (2, 4000), (2, 4002), (0, 4002), (0, 4000)])
    shares = cell_shares(spark.createDataFrame([("a", [[square]])], "key string, geometry " + GEOMETRY.simpleString()))
    above, edges, below = shares._jdf.queryExecution().optimizedPlan().toString().rpartition("Generate inline")
    assert edges and "aggregate(" not in above and "aggregate(" in below


def test_figures_travel_packed(spark):
    """Figures are taken apart only where their cell is summed up: nothing is shuffled after that."""
    shares = spark.createDataFrame([("a", "1", 0.5)], "key string, mesh_code string, share double")
    figures = spark.createDataFrame([("a", "age", "0010", 8.0)], "key string, topic string, cat01 string, value double")
    plan = spread_over_cells(figures, shares)._jdf.queryExecution().executedPlan().toString()
    above, apart, below = plan.partition("Generate inline")
    assert apart and "Exchange" not in above and "Exchange hashpartitioning(mesh_code" in below
