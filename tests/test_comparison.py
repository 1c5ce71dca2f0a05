"""Figures per resident, suspect values and urbanisation against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from statistics import mean, median

import pytest

from regiostat.operators.comparison import per_resident, suspect_values
from regiostat.operators.components import components
from regiostat.operators.urban import urbanisation
from regiostat.plans import daytime, indicators
from tests.helpers import rows_of_spark

MART = "table_name string, cat01 string, item_name string, area string, area_name string, time_name string, year int, unit string, value double"


def mart_of(spark, rows):
    """Rows (table, item, area, year, unit, value)."""
    return spark.createDataFrame([(t, i, "", a, "", str(y), y, u, v) for t, i, a, y, u, v in rows], MART)


def test_population_of_other_years(spark):
    people = [("a_municipal_population", "A1101", "x", y, "人", v) for y, v in ((2010, 100.0), (2015, 200.0), (2015, 150.0), (2020, None), (2025, 0.0))]
    people += [("a_pref_population", "A1101", "x", 2015, "人", 5000.0)]
    asked = [("c_municipal_economy", "C1", "x", y, u, 10.0) for y, u in (
        (2000, None), (2010, "円"), (2012, "円"), (2015, "円"), (2020, "円"), (2025, "円"), (2030, "円"), (None, "円"), (2015, "%"), (2015, "１人当たり円"), (2015, "％"))]
    asked += [("c_pref_economy", "C1", "x", 1990, "円", 10.0), ("c_municipal_economy", "C1", "y", 2015, "円", 10.0), ("c_municipal_economy", "C1", "x", 2015, "円", None)]
    got = {(r.table_name[2], r.area, r.year, r.unit, r.value): (r.population, r.estimated, r.per_1000) for r in per_resident(mart_of(spark, people + asked)).collect() if r.cat01 == "C1"}
    assert got == {
        ("m", "x", 2000, None, 10.0): (100.0, True, 100.0), ("m", "x", 2010, "円", 10.0): (100.0, False, 100.0), ("m", "x", 2012, "円", 10.0): (140.0, True, 10000 / 140),
        ("m", "x", 2015, "円", 10.0): (200.0, False, 50.0), ("m", "x", 2020, "円", 10.0): (100.0, True, 100.0), ("m", "x", 2025, "円", 10.0): (0.0, False, None),
        ("m", "x", 2030, "円", 10.0): (0.0, True, None), ("m", "x", None, "円", 10.0): (None, None, None), ("p", "x", 1990, "円", 10.0): (5000.0, True, 2.0),
        ("m", "y", 2015, "円", 10.0): (None, None, None), ("m", "x", 2015, "円", None): (200.0, False, None)}


def test_no_row_but_rates_is_lost(spark, sf0001):
    mart = indicators.indicator_marts_build(spark, sf0001)
    kept = mart.filter("unit is null or not (contains(unit, '%') or contains(unit, '％') or contains(unit, '当たり'))")
    own = ["table_name", "cat01", "area", "time_name", "year", "unit", "value"]
    built = indicators.per_resident_build(spark, sf0001)
    assert sorted(rows_of_spark(built.select(*own)), key=repr) == sorted(rows_of_spark(kept.select(*own)), key=repr)
    assert built.filter("per_1000 > 0").count() > 0


def suspects(rows):
    """Every series, year pair and group of peers in turn."""
    series = defaultdict(dict)
    for t, i, a, y, _, v in rows:
        if y is not None and v is not None and v > 0:
            series[t, i, a][y] = max(v, series[t, i, a].get(y, 0))
    changes = defaultdict(list)
    for (t, i, a), own in series.items():
        years = sorted(own)
        for y0, y in zip(years, years[1:]):
            changes[t, i, y0, y].append((a, own[y], own[y0], math.log(own[y] / own[y0])))
    out = {}
    for (t, i, y0, y), peers in changes.items():
        if len(peers) >= 10:
            typical = median(c for *_, c in peers)
            apart = [0 if abs(c - typical) < 1e-9 else abs(c - typical) for *_, c in peers]
            spread = 1.4826 * median(apart) or 1.2533 * mean(apart)
            out |= {(t, i, a, y): (v, y0, v0, d / spread) for (a, v, v0, _), d in zip(peers, apart) if spread and d / spread > 3.5}
    return out


def test_suspect_values(spark):
    rng = random.Random(2)
    rows = [("t", item, f"{a:05}", y, "人", round(1000 * (1 + a) * 1.02 ** (y - 2000) * (rng.uniform(0.9, 1.1) if item != "steady" else 1), 3))
            for item in ("A", "B", "steady") for a in range(13) for y in (2000, 2005, 2010) if item == "steady" or rng.random() < 0.95]
    rows += [("t", "few", f"{a:05}", y, "人", 10.0 ** (y - 2000) if a == 3 else 5.0) for a in range(9) for y in (2000, 2001)]
    # Errors made up for the test: a unit a thousand times too large, zeros, NULLs and repeated rows.
    rows = [(t, i, a, y, u, v * 1000 if (i, a, y) in {("A", "00004", 2005), ("steady", "00002", 2010)} else v) for t, i, a, y, u, v in rows]
    rows += [("t", "A", "00001", 2006, "人", 0.0), ("t", "A", "00001", 2007, "人", None), ("t", "A", "00001", None, "人", 5.0), *rows[:20]]
    found = suspect_values(mart_of(spark, rows)).collect()
    got = {(r.table_name, r.cat01, r.area, r.year): (r.value, r.previous_year, r.previous_value, r.score) for r in found}
    want = suspects(rows)
    assert len(found) == len(got) and set(got) == set(want) and {("t", "A", "00004", 2005), ("t", "steady", "00002", 2010)} <= set(want)
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6)


def classes(rows):
    def place(c):
        pp, uu, q, v, r, w = int(c[:2]), int(c[2:4]), *map(int, c[4:])
        return 80 * pp + 10 * q + r, 80 * uu + 10 * v + w

    people = {place(c): n for c, _, n in rows}

    def members(dense, whole, corners):
        left, out = {p for p, n in people.items() if n >= dense}, set()
        while left:
            group, edge = set(), [left.pop()]
            while edge:
                y, x = edge.pop()
                group.add((y, x))
                near = {(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1) if corners or not i * j} & left
                left -= near
                edge += near
            if sum(people[p] for p in group) >= whole:
                out |= group
        return out

    centre, cluster = members(1500, 50_000, False), members(300, 5000, True)
    sums = defaultdict(lambda: [0.0, 0.0, 0.0])
    for c, city, n in rows:
        if city:
            for k, inside in enumerate((True, place(c) in centre, place(c) in cluster)):
                sums[city][k] += n * inside
    return {city: (r, a, b, None if not r else "city" if a >= r / 2 else "town" if b >= r / 2 else "rural") for city, (r, a, b) in sums.items()}


def test_urbanisation(spark):
    rng = random.Random(6)
    rows = []
    for pp, q in ((53, 7), (54, 0)):  # on both sides of a block's border
        for v, r, w in ((v, r, w) for v in range(4) for r in range(10) for w in range(10)):
            if rng.random() < 0.9:
                people = rng.choice([0, 200, 300, 400, 1499]) if v else rng.choice([1500, 2600, 1499])
                rows.append((f"{pp}39{q}{v}{r}{w}", None if rng.random() < 0.05 else f"{pp}{v}{r // 4}", float(people)))
    rows += [("60000000", "empty", 0.0), ("60000077", "alone", 60_000.0), ("60100000", "small", 1600.0)]
    got = {tuple(r)[0]: tuple(r)[1:] for r in urbanisation(spark.createDataFrame(rows, "mesh_code string, city_code string, nighttime_population double")).collect()}
    assert got == classes(rows)
    assert {r[3] for r in got.values()} == {"city", "town", "rural", None}


def test_urbanisation_of_given_cells(spark, sf001):
    rows = [(r.mesh_code, r.city_code, r.nighttime_population) for r in daytime.combine_cell_measures(spark, sf001).collect()]
    assert {tuple(r)[0]: tuple(r)[1:] for r in daytime.municipal_urbanisation(spark, sf001).collect()} == classes(rows)


def test_components_of_nothing_and_of_a_star(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert {tuple(r) for r in components(spark.range(1, 50).selectExpr("id a", "cast(0 as long) b")).collect()} == {(k, 0) for k in range(1, 50)}
