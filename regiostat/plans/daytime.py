"""Daytime population jobs: cell totals, control totals, the estimate and its uses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators import allocation as al
from regiostat.operators import spatial as sp
from regiostat.operators.urban import urbanisation
from regiostat.plans import build
from regiostat.plans import spatial as sj
from regiostat.session import new_table_path

log = logging.getLogger(__name__)


def _grid_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current resident and workplace grid rows and the cells they report.

    Built once per job and shared, so the plan holds one copy of each merge
    and Spark reuses its exchange wherever it is read again.
    """
    pop = sj.population_grid(spark, root)
    est = sj.establishment_grid(spark, root)
    return pop, est, sp.cell_universe(pop, est)


def _totals(spark: SparkSession, root: str) -> DataFrame:
    pop, est, cells = _grid_inputs(spark, root)
    return al.cell_totals(pop, est, cells)


def _combined(spark: SparkSession, root: str) -> DataFrame:
    pop, est, cells = _grid_inputs(spark, root)
    assignment = sp.assign_cells(sp.cell_centroids(cells), sj.boundary(spark, root))
    return al.combine_cell_measures(al.cell_totals(pop, est, cells), assignment)


def _controls(spark: SparkSession, root: str, mart: DataFrame | None = None) -> DataFrame:
    return al.control_totals(build.indicator_mart(spark, root) if mart is None else mart)


def _estimates(spark: SparkSession, root: str, mart: DataFrame | None = None) -> DataFrame:
    return al.daytime_mart(al.allocate(_combined(spark, root), _controls(spark, root, mart)))


def cell_totals(spark: SparkSession, root: str) -> DataFrame:
    """Residents, employees and establishments per reported cell."""
    return _totals(spark, root)


def combine_cell_measures(spark: SparkSession, root: str) -> DataFrame:
    """Cell totals (zeros for missing measures) with each cell's municipality."""
    return _combined(spark, root)


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per municipality, 2020 staying and commuting-in population."""
    return _controls(spark, root)


def daytime_population_build(spark: SparkSession, root: str) -> DataFrame:
    """Daytime population per 1 km cell, written as a published table and checked.

    After writing, the allocation check runs on the stored table; cities whose
    cell sums miss the published total are logged and written beside it.
    """
    mart = build.indicator_mart(spark, root)
    stored = build.publish(spark, _estimates(spark, root, mart), "daytime_population_mesh_1km")
    misses = build.publish(spark, al.allocation_misses(stored, mart),
                           "daytime_population_mesh_1km_checks")
    n = misses.count()
    if n:
        log.warning("%d municipalities miss their published daytime total", n)
    return stored


def check_allocation_totals(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities whose cell estimates miss the published daytime total."""
    mart = build.indicator_mart(spark, root)
    return al.allocation_misses(_estimates(spark, root, mart), mart)


def grid_choropleth(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """One municipality's cell estimates with their cell polygons (default: smallest code)."""
    est = _estimates(spark, root)
    if city is None:
        # Read twice below, so it is written rather than estimated twice.
        place = new_table_path(spark, "cell_estimates")
        est.write.parquet(place)
        est = spark.read.parquet(place)
        chosen = est.agg(F.min("city_code").alias("_city"))
        rows = est.join(F.broadcast(chosen), F.col("city_code") == F.col("_city"), "inner")
    else:
        rows = est.filter(F.col("city_code") == city)
    g = sj.grid(spark, root).select("mesh_code", "geometry")
    return rows.join(g, "mesh_code", "inner").select(
        "mesh_code", "geometry", "daytime_population", "nighttime_population", "daytime_ratio"
    )


def day_night_ratio_top(spark: SparkSession, root: str, min_night: int = 100,
                        k: int = 20) -> DataFrame:
    """Cells where daytime population most exceeds residents, among populated cells."""
    est = _estimates(spark, root).filter(
        (F.col("nighttime_population") >= min_night) & F.col("daytime_ratio").isNotNull()
    )
    return est.orderBy(F.desc("daytime_ratio"), "mesh_code").limit(k).select(
        "mesh_code", "city_code", "nighttime_population", "daytime_population", "daytime_ratio"
    )


def day_night_diff_bottom(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Residential cells that empty out most during the day."""
    return _estimates(spark, root).orderBy("daytime_night_diff", "mesh_code").limit(k).select(
        "mesh_code", "city_code", "nighttime_population", "daytime_population",
        "daytime_night_diff",
    )


def trade_area_population(spark: SparkSession, root: str, reach: int = 2) -> DataFrame:
    """Residents, daytime population and jobs within ``reach`` cells of every 1 km cell."""
    return al.trade_areas(_estimates(spark, root), reach)


def municipal_urbanisation(spark: SparkSession, root: str) -> DataFrame:
    """Every municipality classed as city, town or rural by its people in contiguous dense cells."""
    place = new_table_path(spark, "cell_measures")
    _combined(spark, root).write.parquet(place)  # read several times
    return urbanisation(spark.read.parquet(place))
