"""Municipal outlines dissolved from small-area polygons.

Neighbouring small areas share their border points, so a border inside a
municipality appears twice, once in each direction when every ring keeps its
inside on the left.  Such pairs cancel in a grouped sum that Spark spreads over
all edges; only what is left, the outline, is gathered by municipality and
linked into rings.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.schemas import GEOMETRY

Point = tuple[float, float]
Ring = list[Point]


def directed_edges(polygons: DataFrame) -> DataFrame:
    """``area``, the lesser and greater end of every edge, and ``turn``: 1 if the inside lies on the left of the way from ``low`` to ``high``, else -1.

    The first ring of a part is its outer one; rings may run either way.
    """
    rings = polygons.select("area", F.explode("geometry").alias("part")).select("area", F.posexplode("part").alias("place", "ring"))
    edges = rings.filter(F.size("ring") > 3).withColumn("edges", F.expr(
        "zip_with(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1), (a, b) -> struct(a, b))"))
    # Twice the area between the first point and each edge; measured from there, small rings keep their digits.
    turning = F.expr("""aggregate(edges, 0D, (s, e) -> s + (e.a.x - ring[0].x) * (e.b.y - ring[0].y) - (e.b.x - ring[0].x) * (e.a.y - ring[0].y))""")
    left = F.when((turning > 0) == (F.col("place") == 0), 1).otherwise(-1)
    # Turned once a ring: beside the generator, it would be worked out again for every edge.
    ways = edges.withColumn("left", left).select("area", "left", F.inline("edges"))
    return ways.select("area", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"),
                       F.when(F.col("a") < F.col("b"), F.col("left")).otherwise(-F.col("left")).alias("turn")).filter("low != high")


def _turned(start: Point, middle: Point, end: Point) -> float:
    """The clockwise angle from the way back to ``start`` to the way on to ``end``."""
    back, on = (math.atan2(p[1] - middle[1], p[0] - middle[0]) for p in (start, end))
    return (back - on) % (2 * math.pi) or 2 * math.pi


def link_rings(edges: list[tuple[Point, Point]]) -> list[Ring]:
    """Closed rings, none touching itself, of edges that have the inside on their left."""
    exits = defaultdict(list)
    for k, (start, _) in enumerate(edges):
        exits[start].append(k)
    follows = {}
    for k, (start, end) in enumerate(edges):
        # Where outlines touch in a point, the next edge is the one that bounds the same piece of inside.
        on = exits[end]
        pick = 0 if len(on) == 1 else min(range(len(on)), key=lambda i: _turned(start, end, edges[on[i]][1]))
        follows[k] = on.pop(pick)
    rings = []
    while follows:
        k = next(iter(follows))
        path, place = [], {}
        while k is not None:
            following = follows.pop(k, None)
            point = edges[k][0]
            if point in place:
                first = place[point]
                rings.append([*path[first:], point])
                for p in path[first + 1:]:
                    del place[p]
                del path[first + 1:]
            else:
                place[point] = len(path)
                path.append(point)
            k = following
        if len(path) > 1:
            rings.append([*path, path[0]])
    return rings


def _area(ring: Ring) -> float:
    (x, y), pairs = ring[0], zip(ring, ring[1:])
    return sum((a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y) for a, b in pairs) / 2


def _holds(ring: Ring, point: Point) -> bool:
    x, y = point
    return sum((a[1] > y) != (b[1] > y) and x < a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:])) % 2 == 1


def nest_rings(rings: list[Ring]) -> list[list[Ring]]:
    """Parts: each outer ring and the holes that lie in no smaller outer ring."""
    sized = sorted(((_area(ring), ring) for ring in rings), key=lambda r: abs(r[0]))
    parts = [[ring] for size, ring in sized if size > 0]
    corners = np.array([[f(p[axis] for p in part[0]) for f in (min, max) for axis in (0, 1)] for part in parts]).reshape(-1, 4)
    for size, hole in sized:
        if size <= 0:
            # Halfway along an edge, since corners may touch other rings.
            middle = ((hole[0][0] + hole[1][0]) / 2, (hole[0][1] + hole[1][1]) / 2)
            around = np.flatnonzero(((corners[:, :2] <= middle) & (corners[:, 2:] >= middle)).all(axis=1))
            part = next((parts[k] for k in around if _holds(parts[k][0], middle)), None)
            if part is not None:
                part.append(hole)
    return parts


def municipal_outlines(boundary: DataFrame) -> DataFrame:
    """One outline per municipality (prefecture and city code) of the published small areas.

    The outline holds a point exactly when one of the small areas does: inner
    borders vanish, gaps stay as holes, and separate pieces are separate parts.
    Polygons that are equal count once in ``geometry`` and ``border_length`` (in
    degrees); ``population`` adds up every row.  A municipality without any
    ring has an empty outline; rows with a NULL code are left out.
    """
    rows = boundary.select(F.concat("prefecture_code", "city_code").alias("area"), "jinko", "geometry").filter("area is not null")
    edges = directed_edges(rows.select("area", "geometry").dropDuplicates())
    border = edges.groupBy("area", "low", "high").agg(F.sum("turn").alias("turn")).filter("turn != 0")

    def link(group: pa.Table) -> pa.Table:
        ends = [[(p["x"], p["y"]) for p in group.column(c).to_pylist()] for c in ("low", "high")]
        edges = [way for low, high, turn in zip(*ends, group.column("turn").to_pylist()) for way in [(low, high) if turn > 0 else (high, low)] * abs(turn)]
        parts = nest_rings(link_rings(edges))
        length = math.fsum(math.dist(a, b) for part in parts for ring in part for a, b in zip(ring, ring[1:]))
        shape = [[[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts]
        return pa.table([group.column("area").slice(0, 1), pa.array([length]), pa.array([shape], pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))))],
                        ["area", "border_length", "geometry"])

    shape = GEOMETRY.simpleString()
    found = border.groupBy("area").applyInArrow(link, f"area string, border_length double, geometry {shape}")
    people = rows.groupBy("area").agg(F.sum("jinko").alias("population"))
    return people.join(found, "area", "left").select(
        "area", "population", F.coalesce("border_length", F.lit(0.0)).alias("border_length"), F.coalesce("geometry", F.array().cast(shape)).alias("geometry"))
