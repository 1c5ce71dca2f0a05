"""Cell centres, point-in-polygon assignment, WKT and the daytime allocation."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from regiostat.functions.geo import geometry_wkt
from regiostat.operators import allocation as al
from regiostat.operators import spatial as sp
from regiostat.schemas import GEOMETRY


def test_cell_centres(spark):
    cells = spark.createDataFrame([("53390000",), ("53394611",), ("30367799",)], "mesh_code STRING")
    got = {r.mesh_code: (r.lon, r.lat) for r in sp.cell_centroids(cells).collect()}
    assert got["53390000"] == pytest.approx((139.00625, 35.3375), abs=1e-12)
    assert got["53394611"] == pytest.approx((139.76875, 35.679166666666), abs=1e-9)
    assert got["30367799"] == pytest.approx((136.99375, 20.6625), abs=1e-12)


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"x": x0, "y": y0}, {"x": x1, "y": y0}, {"x": x1, "y": y1}, {"x": x0, "y": y1},
            {"x": x0, "y": y0}]


def _boundary(spark, rows):
    """Published small areas: (key_code, prefecture_code, city_code, geometry)."""
    return spark.createDataFrame(
        rows, "key_code STRING, prefecture_code STRING, city_code STRING, geometry "
        + GEOMETRY.simpleString())


POLYGONS = [
    # City 01101: the square (0,0)-(4,4) with the hole (1,1)-(2,2), in reverse orientation.
    ("011010010", "01", "101", [[_square(0, 0, 4, 4), list(reversed(_square(1, 1, 2, 2)))]]),
    # City 01102: a triangle and a separate square.
    ("01102001001", "01", "102", [[[{"x": 4.0, "y": 0.0}, {"x": 8.0, "y": 0.0},
                                    {"x": 4.0, "y": 4.0}, {"x": 4.0, "y": 0.0}]],
                                  [_square(10, 0, 11, 1)]]),
    # A two-digit key never assigns.
    ("01", "01", "999", [[_square(0, 0, 20, 20)]]),
]

POINTS = [
    ("p_interior", 3.0, 3.0, "01101"),
    ("p_hole", 1.5, 1.5, None),
    ("p_hole_edge", 1.0, 1.5, "01101"),
    ("p_ray_on_edge", 0.5, 1.0, "01101"),
    ("p_shared_edge", 4.0, 2.0, "01101"),
    ("p_vertex", 8.0, 0.0, "01102"),
    ("p_box_only", 7.0, 3.0, None),
    ("p_second_part", 10.5, 0.5, "01102"),
]


@pytest.mark.parametrize("tile_cells", [1, 7])
def test_point_in_polygon_cases(spark, tile_cells):
    boundary = _boundary(spark, POLYGONS)
    centroids = spark.createDataFrame([(n, x, y) for n, x, y, _ in POINTS],
                                      "mesh_code STRING, lon DOUBLE, lat DOUBLE")
    got = {r.mesh_code: r.city_code
           for r in sp.assign_cells(centroids, boundary, tile_cells).collect()}
    assert got == {n: c for n, _, _, c in POINTS if c is not None}


def test_assignment_plan_has_no_nested_loop(spark, capsys):
    boundary = _boundary(spark, POLYGONS)
    centroids = spark.createDataFrame([(n, x, y) for n, x, y, _ in POINTS],
                                      "mesh_code STRING, lon DOUBLE, lat DOUBLE")
    sp.assign_cells(centroids, boundary).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_wkt_text(spark):
    df = _boundary(spark, [
        ("a", "01", "001", [[_square(0, 0, 1.5, 1e-5)]]),
        ("b", "01", "001", [[_square(0, 0, 1, 1)], [_square(139.00625, 35.3375, 2e7, 36)]]),
    ])
    got = {r.key_code: r.wkt for r in df.select("key_code", geometry_wkt("geometry")
                                                 .alias("wkt")).collect()}
    assert got["a"] == "POLYGON ((0 0, 1.5 0, 1.5 0.00001, 0 0.00001, 0 0))"
    assert got["b"] == ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((139.00625 35.3375, "
                        "20000000 35.3375, 20000000 36, 139.00625 36, 139.00625 35.3375)))")


def test_boundary_filters_water_exclaves_and_missing_geometry(spark):
    cols = ("key_code STRING, pref STRING, pref_name STRING, city STRING, city_name STRING, "
            "s_name STRING, hcode INT, kigo_e STRING, kigo_d STRING, kigo_i STRING, "
            "area_max_f STRING, jinko BIGINT, setai BIGINT, x_code DOUBLE, y_code DOUBLE, "
            "area DOUBLE, geom " + GEOMETRY.simpleString())
    geom = [[_square(0, 0, 1, 1)]]

    def row(key, hcode, kigo_e, g=geom):
        return (key, "01", "甲", "101", "市", "町", hcode, kigo_e, None, None, None, 10, 5,
                0.5, 0.5, 1.0, g)

    raw = spark.createDataFrame([row("a", 8101, None), row("b", 8101, "E1"),
                                 row("c", 8101, "E2"), row("d", 8154, None),
                                 row("e", 8101, None, None)], cols)
    assert sorted(r.key_code for r in sp.boundary_small_areas(raw).collect()) == ["a", "b"]


CONTROL = {
    # city: A1101, A6101..A6106, A6107
    "A": (100, 45, 30, 15, 5, 100, 20, 200),
    "B": (40, 10, 20, 10, 0, 50, 0, 80),
    "C": (30, 20, 10, 0, 0, 20, 0, 50),
    "D": (7, 7, 0, None, 0, 9, 0, None),
}


def _mart(spark):
    codes = list(al.CONTROL_ITEMS) + [al.DAYTIME_TOTAL]
    rows = [(al.CONTROL_TABLE, code, city, 2020, None if v is None else float(v))
            for city, vals in CONTROL.items() for code, v in zip(codes, vals)]
    return spark.createDataFrame(
        rows, "table_name STRING, cat01 STRING, area STRING, year INT, value DOUBLE")


CELLS = [
    ("a1", "A", 60.0, 10.0, 67.5, 68, 112.5, 8),
    ("a2", "A", 40.0, 0.0, 20.0, 20, 50.0, -20),
    ("a3", "A", 0.0, 30.0, 112.5, 113, None, 113),
    ("b1", "B", 30.0, 0.0, 60.0, 60, 200.0, 30),
    ("b2", "B", 10.0, 0.0, 20.0, 20, 200.0, 10),
    ("c1", "C", 0.0, 5.0, 30.0, 30, None, 30),
    ("d1", "D", 7.0, 9.0, 7.0, 7, 100.0, 0),
    ("x1", None, 3.0, 8.0, 3.0, 3, 100.0, 0),
]


def test_control_totals(spark):
    got = {r.city_code: (r.staying, r.commuting_in)
           for r in al.control_totals(_mart(spark)).collect()}
    assert got == {"A": (50.0, 150.0), "B": (10.0, 70.0), "C": (20.0, 30.0)}


def test_allocation_fallbacks_and_rounding(spark):
    cells = spark.createDataFrame(
        [(m, c, n, e, 1.0) for m, c, n, e, *_ in CELLS],
        "mesh_code STRING, city_code STRING, nighttime_population DOUBLE, employees DOUBLE, "
        "establishments DOUBLE")
    allocated = al.allocate(cells, al.control_totals(_mart(spark)))
    est = {r.mesh_code: r.estimate for r in allocated.collect()}
    assert est == pytest.approx({m: d for m, _, _, _, d, *_ in CELLS})
    day = {r.mesh_code: (r.daytime_population, r.daytime_ratio, r.daytime_night_diff)
           for r in al.daytime_mart(allocated).collect()}
    assert day == {m: (dp, ratio, diff) for m, _, _, _, _, dp, ratio, diff in CELLS}
    misses = al.allocation_misses(al.daytime_mart(allocated), _mart(spark)).collect()
    assert [(r.city_code, r.meshes, r.estimated, r.official) for r in misses] == [
        ("C", 1, 30, 50.0)]


def test_allocation_conserves_city_totals(spark, sf001):
    from regiostat.plans import daytime

    est = daytime.daytime_population_build(spark, sf001)
    assert est.count() == est.select("mesh_code").distinct().count()
    controls = daytime.control_totals(spark, sf001)
    combined = daytime.combine_cell_measures(spark, sf001)
    raw = al.allocate(combined, controls).filter(F.col("city_code").isNotNull())
    sums = raw.groupBy("city_code").agg(F.sum("estimate").alias("s"),
                                        F.sum("nighttime_population").alias("n"))
    joined = sums.join(controls, "city_code").filter(F.col("n") > 0).collect()
    assert joined
    for r in joined:
        assert r.s == pytest.approx(r.staying + r.commuting_in, rel=1e-9, abs=1e-6)


def test_trade_areas_against_every_pair_of_cells(spark):
    """Cells on both sides of block borders, some of them missing; figures are made up for the test."""
    rng = random.Random(4)
    codes = [f"{pp}{uu}{q}{v}{r}{w}" for pp, q in ((53, 6), (53, 7), (54, 0)) for uu, v in ((39, 7), (40, 0)) for r in range(10) for w in range(10) if rng.random() < 0.6]
    rows = [(c, rng.randrange(90), None if rng.random() < 0.1 else rng.randrange(90), rng.randrange(9), 1) for c in codes]
    cells = spark.createDataFrame(rows, "mesh_code string, nighttime_population long, daytime_population long, employees long, establishments long").repartition(5)

    def place(c):
        pp, uu, q, v, r, w = int(c[:2]), int(c[2:4]), *map(int, c[4:])
        return 80 * pp + 10 * q + r, 80 * uu + 10 * v + w

    for reach in (0, 1, 2):
        want = {}
        for a in rows:
            near = [b for b in rows if all(abs(i - j) <= reach for i, j in zip(place(a[0]), place(b[0])))]
            want[a[0]] = (*(sum(b[k] or 0 for b in near) for k in range(1, 5)), len(near))
        got = al.trade_areas(cells, reach).collect()
        assert len(got) == len(rows) and {r.mesh_code: tuple(r)[1:] for r in got} == want


def test_trade_areas_of_the_daytime_estimate(spark, sf001):
    from regiostat.plans import daytime

    own = {r.mesh_code: (r.nighttime_population, r.daytime_population, r.employees, r.establishments, 1) for r in daytime.daytime_population_build(spark, sf001).collect()}
    assert {r.mesh_code: tuple(r)[1:] for r in daytime.trade_area_population(spark, sf001, reach=0).collect()} == own
