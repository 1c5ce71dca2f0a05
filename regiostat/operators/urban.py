"""Cities, towns and rural municipalities by where their people live on the 1 km grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.geo import cell_column, cell_row
from regiostat.operators.components import components

#: People that a cell and a whole group need, and whether cells may touch in a corner.
CENTRES = (1_500, 50_000, False)
CLUSTERS = (300, 5_000, True)
#: More than any row of the grid has cells.
WIDTH = 100_000


def contiguous_cells(cells: DataFrame, dense: float, whole: float, corners: bool) -> DataFrame:
    """``place`` of the cells (``place``, ``people``) that belong to a contiguous group of dense ones with enough people together."""
    full = cells.filter(F.col("people") >= dense).select("place", "people")
    # Each cell looks east and north; its other neighbours look at it.
    steps = [1, WIDTH, *([WIDTH - 1, WIDTH + 1] if corners else [])]
    beside = full.select(F.col("place").alias("a"), F.explode(F.array(*[F.col("place") + s for s in steps])).alias("b"))
    groups = components(beside.join(full.select(F.col("place").alias("b")), "b", "left_semi"))
    grouped = full.join(groups, F.col("place") == F.col("id"), "left").select("place", "people", F.coalesce("component", "place").alias("group"))
    large = grouped.groupBy("group").agg(F.sum("people").alias("together")).filter(F.col("together") >= whole)
    return grouped.join(large, "group", "left_semi").select("place")


def urbanisation(measures: DataFrame) -> DataFrame:
    """Each municipality's class by its share of people in urban centres and clusters.

    ``measures`` has ``mesh_code``, ``city_code`` and ``nighttime_population``;
    groups of cells run across municipalities and grid blocks, and cells without
    a municipality belong to them as well.  A municipality without residents has
    no class.
    """
    cells = measures.select("city_code", F.col("nighttime_population").alias("people"), (cell_row("mesh_code") * F.lit(WIDTH).cast("long") + cell_column("mesh_code")).alias("place"))
    for name, group in (("centre", CENTRES), ("cluster", CLUSTERS)):
        cells = cells.join(contiguous_cells(cells, *group).withColumn(name, F.lit(True)), "place", "left")
    sums = cells.filter("city_code is not null").groupBy("city_code").agg(
        F.sum("people").alias("residents"), *[F.sum(F.when(F.col(c), F.col("people")).otherwise(0.0)).alias(f"{c}_residents") for c in ("centre", "cluster")])
    kind = F.when(2 * F.col("centre_residents") >= F.col("residents"), "city").when(2 * F.col("cluster_residents") >= F.col("residents"), "town").otherwise("rural")
    return sums.withColumn("urban_class", F.when(F.col("residents") != 0, kind))
