"""Municipal outlines: which points they hold, their parts, holes and length."""

from __future__ import annotations

import random

import pytest

from regiostat.operators.outlines import directed_edges, municipal_outlines
from regiostat.plans import spatial
from regiostat.schemas import GEOMETRY


def ring(*points):
    return [{"x": float(x), "y": float(y)} for x, y in points]


def cell(x, y, back=False):
    """A unit square, run through in either direction."""
    corners = [(x, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)]
    return [[ring(*(corners[::-1] if back else corners))]]


def outline_of(spark, shapes, people=1):
    rows = [("01", "101", people, shape) for shape in shapes]
    schema = "prefecture_code string, city_code string, jinko long, geometry " + GEOMETRY.simpleString()
    return municipal_outlines(spark.createDataFrame(rows, schema)).first()


def holds(geometry, x, y):
    """Inside the outer ring of a part and in none of its holes."""
    def inside(ring):
        edges = zip(ring, ring[1:])
        return sum((a.y > y) != (b.y > y) and x < a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y) for a, b in edges) % 2 == 1

    return sum(inside(part[0]) and not any(inside(hole) for hole in part[1:]) for part in geometry)


@pytest.mark.parametrize("seed", range(6))
def test_cells_in_any_arrangement(spark, seed):
    """Random unit squares touch along edges and in corners, and leave gaps with islands."""
    rng = random.Random(seed)
    cells = {(x, y) for x in range(9) for y in range(9) if rng.random() < (0.35, 0.5, 0.8)[seed % 3]}
    got = outline_of(spark, [cell(x, y, rng.random() < 0.5) for x, y in sorted(cells)])
    for x in range(-1, 10):
        for y in range(-1, 10):
            assert holds(got.geometry, x + 0.4, y + 0.6) == ((x, y) in cells)
    sides = sum((x + dx, y + dy) not in cells for x, y in cells for dx, dy in ((0, 1), (1, 0), (0, -1), (-1, 0)))
    assert got.border_length == pytest.approx(sides) and got.population == len(cells)
    for part in got.geometry:
        for own in part:
            assert own[0] == own[-1] and len({(p.x, p.y) for p in own}) == len(own) - 1


def test_parts_and_holes(spark):
    block = [cell(x, y) for x in range(5) for y in range(5) if (x, y) not in {(1, 1), (3, 3)}]
    got = outline_of(spark, [*block, cell(9, 9)])
    assert sorted(len(part) for part in got.geometry) == [1, 3]
    assert sorted(len(own) for part in got.geometry for own in part) == [5, 5, 5, 21]  # border points inside a straight line stay


def test_given_holes_copies_and_empty_shapes(spark):
    holed = [[ring((0, 0), (4, 0), (4, 4), (0, 4), (0, 0)), ring((1, 1), (2, 1), (2, 2), (1, 2), (1, 1))]]
    got = outline_of(spark, [holed, holed], people=5)
    assert (len(got.geometry), len(got.geometry[0]), got.border_length, got.population) == (1, 2, 20.0, 10)
    filled = outline_of(spark, [holed, cell(1, 1)])
    assert (len(filled.geometry[0]), filled.border_length) == (1, 16.0)
    assert (lambda r: (r.geometry, r.border_length, r.population))(outline_of(spark, [[]], people=None)) == ([], 0.0, None)


def test_random_points_on_given_polygons(spark, sf001):
    areas = spatial.boundary_small_area_build(spark, sf001).collect()
    outlines = {r.area: r for r in spatial.municipal_outlines_build(spark, sf001).collect()}
    assert set(outlines) == {r.prefecture_code + r.city_code for r in areas}
    rng = random.Random(5)
    inner = 0
    for area, outline in sorted(outlines.items())[:12]:
        own = {str(r.geometry): r.geometry for r in areas if r.prefecture_code + r.city_code == area}
        points = [p for shape in own.values() for part in shape for p in part[0]]
        assert {(p.x, p.y) for part in outline.geometry for r in part for p in r} <= {(p.x, p.y) for s in own.values() for part in s for r in part for p in r}
        for _ in range(60):
            x, y = (rng.uniform(min(v), max(v)) for v in ([p.x for p in points], [p.y for p in points]))
            want = any(holds(shape, x, y) for shape in own.values())
            inner += want
            assert holds(outline.geometry, x, y) == want
    assert inner > 100


def test_a_ring_is_turned_once(spark):
    """The work for a ring's direction grows with its points, not with their square."""
    shapes = spark.createDataFrame([("a", cell(0, 0))], "area string, geometry " + GEOMETRY.simpleString())
    plan = directed_edges(shapes)._jdf.queryExecution().optimizedPlan().toString()
    above, inline, below = plan.partition("Generate inline")
    assert inline and "aggregate(" not in above and "aggregate(" in below
