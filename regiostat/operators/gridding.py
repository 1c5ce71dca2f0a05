"""Small-area figures on the 1 km grid, spread by the area that polygons share with its cells.

The shared areas come from the polygons' edges alone, without cutting out any
shape: within a row of cells, an edge adds the area between itself and the
row's east end, and opposite edges take it away again.  Edges are cut at cell
borders, summed up by cell, and carried east along the row in a running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.geo import CELLS_PER_DEGREE_LAT, CELLS_PER_DEGREE_LON, cell_code
from regiostat.operators.outlines import directed_edges

#: Parts of a cell below this are rounding, not area.
LEAST_SHARE = 1e-9


def cell_shares(polygons: DataFrame) -> DataFrame:
    """For each ``key`` the cells that its polygons (``geometry``) touch, and the ``share`` of each cell that they cover.

    Holes cover nothing; several polygons of a key are added up.
    """
    edges = directed_edges(polygons.select(F.col("key").alias("area"), "geometry")).selectExpr(
        "area AS key", "turn", *[f"(({end}.x) - 100) * {CELLS_PER_DEGREE_LON} AS x{k}" for k, end in enumerate(("low", "high"))],
        *[f"({end}.y) * {CELLS_PER_DEGREE_LAT} AS y{k}" for k, end in enumerate(("low", "high"))])
    crossed = [f"""CASE WHEN floor({c}0) != floor({c}1) THEN transform(sequence(least(floor({c}0), floor({c}1)) + 1, greatest(floor({c}0), floor({c}1))),
                   k -> (k - {c}0) / ({c}1 - {c}0)) ELSE array() END""" for c in "xy"]
    cuts = edges.withColumn("cuts", F.expr(f"array_sort(concat(array(0D, 1D), {', '.join(crossed)}))"))
    pieces = cuts.select("key", "turn", "x0", "x1", "y0", "y1", F.explode(F.expr(
        "zip_with(slice(cuts, 1, size(cuts) - 1), slice(cuts, 2, size(cuts) - 1), (a, b) -> struct((a + b) / 2 AS middle, b - a AS length))")).alias("piece"))
    placed = pieces.selectExpr("key", "x0 + piece.middle * (x1 - x0) AS x", "floor(y0 + piece.middle * (y1 - y0)) AS row", "-turn * piece.length * (y1 - y0) AS rise")
    cells = placed.groupBy("key", "row", F.floor("x").alias("column")).agg(F.sum("rise").alias("rise"), F.sum(F.col("rise") * (F.floor("x") + 1 - F.col("x"))).alias("own"))
    # As many cells as a small area's border crosses in one row.
    along = Window.partitionBy("key", "row").orderBy("column")
    east = F.sum("rise").over(along)
    runs = cells.select("key", "row", "column", (F.col("own") + east - F.col("rise")).alias("own"), east.alias("east"), F.lead("column").over(along).alias("next"))
    inner = F.when(F.col("next") > F.col("column") + 1, F.transform(F.sequence(F.col("column") + 1, F.col("next") - 1), lambda c: F.struct(c.alias("column"), F.col("east").alias("share"))))
    shares = runs.select("key", "row", F.inline(F.concat(F.array(F.struct("column", F.col("own").alias("share"))), F.coalesce(inner, F.array().cast("array<struct<column: bigint, share: double>>")))))
    return shares.filter(F.col("share") > LEAST_SHARE).select("key", cell_code("row", "column").alias("mesh_code"), "share")


def spread_over_cells(figures: DataFrame, shares: DataFrame) -> DataFrame:
    """Figures (``key``, ``topic``, ``cat01``, ``value``) dealt to cells in proportion to their shares and summed up by cell.

    A topic's figures of a key travel to each cell as one row and are taken apart
    there, so that a task holds only the sums of its own cells.
    """
    whole = shares.groupBy("key").agg(F.sum("share").alias("whole"))
    packed = figures.groupBy("key", "topic").agg(F.collect_list(F.struct("cat01", "value")).alias("figures"))
    there = packed.join(shares.join(whole, "key"), "key").select("mesh_code", "topic", "share", "whole", "figures").repartition("mesh_code")
    dealt = there.select("mesh_code", "topic", "share", "whole", F.inline("figures"))
    return dealt.groupBy("mesh_code", "topic", "cat01").agg(F.sum(F.col("value") * F.col("share") / F.col("whole")).alias("value"))
