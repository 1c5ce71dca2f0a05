"""Column expressions for 1 km grid codes, polygon tests and well-known text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A first-level cell spans 1 degree of longitude and 2/3 of latitude; a 1 km
# (third-level) cell is 1/80 degree of longitude by 1/120 of latitude.
CELLS_PER_DEGREE_LON = 80
CELLS_PER_DEGREE_LAT = 120


def _digit(code: Column, pos: int, length: int = 1) -> Column:
    return F.substring(code, pos, length).cast("double")


def cell_lon(code) -> Column:
    """Longitude of the centre of an 8-digit cell code ``pp uu q v r w``."""
    c = F.col(code) if isinstance(code, str) else code
    return F.lit(100.0) + _digit(c, 3, 2) + (
        _digit(c, 6) + _digit(c, 8) / F.lit(10.0) + F.lit(0.05)
    ) / F.lit(8.0)


def cell_lat(code) -> Column:
    """Latitude of the centre of an 8-digit cell code ``pp uu q v r w``."""
    c = F.col(code) if isinstance(code, str) else code
    return (
        _digit(c, 1, 2) + (_digit(c, 5) + _digit(c, 7) / F.lit(10.0) + F.lit(0.05)) / F.lit(8.0)
    ) / F.lit(1.5)


def cell_row(code: str) -> Column:
    """How many cells an 8-digit cell code lies north of the grid's origin."""
    return F.expr(f"80 * int(substr({code}, 1, 2)) + 10 * int(substr({code}, 5, 1)) + int(substr({code}, 7, 1))")


def cell_column(code: str) -> Column:
    """How many cells an 8-digit cell code lies east of the grid's origin."""
    return F.expr(f"80 * int(substr({code}, 3, 2)) + 10 * int(substr({code}, 6, 1)) + int(substr({code}, 8, 1))")


def cell_code(row: str, column: str) -> Column:
    """The 8-digit code of the cell in a row and column, as :func:`cell_row` and :func:`cell_column` count them."""
    parts = [f"lpad({row} div 80, 2, '0')", f"lpad({column} div 80, 2, '0')", f"{row} % 80 div 10", f"{column} % 80 div 10", f"{row} % 10", f"{column} % 10"]
    return F.expr(f"concat({', '.join(parts)})")


def ring_edges(rings: str) -> Column:
    """All edges of all rings of one polygon part, as (x1, y1, x2, y2) structs.

    Rings are closed, so consecutive points give every edge; rings with fewer
    than two points have none.
    """
    return F.expr(
        f"""flatten(transform(filter({rings}, r -> size(r) >= 2),
             r -> zip_with(slice(r, 1, size(r) - 1), slice(r, 2, size(r) - 1),
                   (a, b) -> named_struct('x1', a.x, 'y1', a.y, 'x2', b.x, 'y2', b.y))))"""
    )


def covers_point(edges: str, px: str, py: str) -> Column:
    """Whether a polygon part (given by its edges) contains the point or has it on an edge.

    One pass over the edges: a point on an edge (vertices included) is
    covered; otherwise the even-odd rule counts edges crossed by a ray to the
    east, so holes are excluded and their edges included.
    """
    return F.expr(
        f"""aggregate({edges}, 0, (acc, e) ->
              CASE WHEN acc < 0 THEN acc
                   WHEN ({px} - e.x1) * (e.y2 - e.y1) = ({py} - e.y1) * (e.x2 - e.x1)
                        AND {px} BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                        AND {py} BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)
                     THEN -1
                   WHEN (e.y1 > {py}) <> (e.y2 > {py})
                        AND {px} < e.x1 + ({py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1)
                     THEN acc + 1
                   ELSE acc END,
              acc -> acc < 0 OR acc % 2 = 1)"""
    )


def _plain_number(x: str) -> str:
    """SQL for the shortest plain decimal that reads back to the same double.

    Spark's double-to-text gives the shortest digits but switches to
    scientific notation for very small or large magnitudes, and writes whole
    numbers with '.0'; both are rewritten to plain decimals.
    """
    s = f"cast({x} as string)"
    mant = f"regexp_extract({s}, '^(-?)([0-9]+)\\\\.([0-9]+)E(-?[0-9]+)$', {{}})"
    sign, ip, fp, ex = (mant.format(i) for i in (1, 2, 3, 4))
    digits = f"concat({ip}, regexp_replace({fp}, '0+$', ''))"
    point = f"(length({ip}) + cast({ex} as int))"
    sci = (
        f"concat({sign}, CASE WHEN {point} <= 0 "
        f"THEN concat('0.', repeat('0', -{point}), {digits}) "
        f"WHEN {point} >= length({digits}) "
        f"THEN concat({digits}, repeat('0', {point} - length({digits}))) "
        f"ELSE concat(substring({digits}, 1, {point}), '.', substring({digits}, {point} + 1)) END)"
    )
    return (
        f"CASE WHEN {s} LIKE '%E%' THEN {sci} "
        f"WHEN {s} LIKE '%.0' THEN substring({s}, 1, length({s}) - 2) ELSE {s} END"
    )


def geometry_wkt(geometry: str) -> Column:
    """Polygons as WKT: POLYGON for one part, MULTIPOLYGON for several, points in order."""
    ring = f"concat('(', array_join(transform(r, p -> concat({_plain_number('p.x')}, ' ', " \
           f"{_plain_number('p.y')})), ', '), ')')"
    part = f"concat('(', array_join(transform(pt, r -> {ring}), ', '), ')')"
    return F.expr(
        f"""CASE WHEN {geometry} IS NULL THEN NULL
                 WHEN size({geometry}) = 1
                   THEN concat('POLYGON ', element_at(transform({geometry}, pt -> {part}), 1))
                 ELSE concat('MULTIPOLYGON (',
                             array_join(transform({geometry}, pt -> {part}), ', '), ')') END"""
    )
