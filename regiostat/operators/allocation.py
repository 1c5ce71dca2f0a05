"""Daytime population per 1 km cell: cell totals, control totals and allocation.

Each municipality's published daytime population is split into people who
stay (spread over cells by residents) and people who commute in (spread by
employees, or by residents where the city has no employees).  City sums are
computed by an aggregation and joined back rather than by a window over the
city, so a city holding a large share of all cells is still combined
map-side and never sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.geo import cell_column, cell_row
from regiostat.functions.text import plain_number, round1

RESIDENTS = "0010"
EMPLOYEES = "0200"
ESTABLISHMENTS = "0010"

# Indicators of the published daytime breakdown (municipal population table, 2020):
# residents, neither working nor studying, working or studying in their own
# city, outflow to the same / other prefecture, inflow from the same / other
# prefecture, and the published daytime total.
CONTROL_ITEMS = ("A1101", "A6101", "A6102", "A6103", "A6104", "A6105", "A6106")
DAYTIME_TOTAL = "A6107"
CONTROL_TABLE = "a_municipal_population"
CONTROL_YEAR = 2020


def cell_totals(population: DataFrame, establishments: DataFrame,
                cells: DataFrame) -> DataFrame:
    """Residents, employees and establishments per cell of ``cells``.

    Residents sum the total category over every secrecy flag (suppressed
    cells hold real values).  Markers are skipped; a measure with no numeric
    row is NULL.
    """
    night = population.filter(F.col("cat01") == RESIDENTS).groupBy(
        F.col("area").alias("mesh_code")
    ).agg(F.sum(plain_number("value")).alias("nighttime_population"))
    v = plain_number("value")
    work = establishments.filter(F.col("cat01").isin(EMPLOYEES, ESTABLISHMENTS)).groupBy(
        F.col("area").alias("mesh_code")
    ).agg(
        F.sum(F.when(F.col("cat01") == EMPLOYEES, v)).alias("employees"),
        F.sum(F.when(F.col("cat01") == ESTABLISHMENTS, v)).alias("establishments"),
    )
    return (
        cells.select("mesh_code")
        .join(night, "mesh_code", "left")
        .join(work, "mesh_code", "left")
        .select("mesh_code", "nighttime_population", "employees", "establishments")
    )


def combine_cell_measures(totals: DataFrame, assignment: DataFrame) -> DataFrame:
    """Cell totals with NULLs as 0 and each cell's municipality (NULL if unassigned)."""
    return totals.join(assignment, "mesh_code", "left").select(
        "mesh_code",
        "city_code",
        F.coalesce("nighttime_population", F.lit(0.0)).alias("nighttime_population"),
        F.coalesce("employees", F.lit(0.0)).alias("employees"),
        F.coalesce("establishments", F.lit(0.0)).alias("establishments"),
    )


def control_totals(mart: DataFrame, table: str = CONTROL_TABLE,
                   year: int = CONTROL_YEAR) -> DataFrame:
    """Per municipality, staying and commuting-in population from the daytime breakdown.

    Each indicator takes its greatest non-NULL value; a city missing any of
    the seven is left out.
    """
    rows = mart.filter(
        (F.col("table_name") == table) & (F.col("year") == year)
        & F.col("cat01").isin(*CONTROL_ITEMS) & F.col("value").isNotNull()
    )
    wide = rows.groupBy("area").pivot("cat01", list(CONTROL_ITEMS)).agg(F.max("value"))
    wide = wide.dropna(subset=list(CONTROL_ITEMS))
    c = {k: F.col(k) for k in CONTROL_ITEMS}
    staying = c["A6101"] + (c["A1101"] - (c["A6101"] + c["A6102"] + c["A6103"] + c["A6104"]))
    commuting = c["A6102"] + c["A6105"] + c["A6106"]
    return wide.select(
        F.col("area").alias("city_code"), staying.alias("staying"),
        commuting.alias("commuting_in"),
    )


def allocate(cells: DataFrame, controls: DataFrame) -> DataFrame:
    """Unrounded daytime estimate per cell (column ``estimate``).

    Staying people follow resident shares; commuters follow employee shares,
    or resident shares in a city without employees.  A zero resident total
    gives 0; an unassigned cell or a city without a control row keeps its
    residents.
    """
    city_sums = cells.filter(F.col("city_code").isNotNull()).groupBy("city_code").agg(
        F.sum("nighttime_population").alias("_N"), F.sum("employees").alias("_E")
    )
    # Both per-city tables are keyed by five-digit municipality codes, so they
    # hold fewer than 100,000 rows and are broadcast to the cells.
    per_city = city_sums.join(controls, "city_code", "inner")
    joined = cells.join(F.broadcast(per_city), "city_code", "left")
    n, e = F.col("nighttime_population"), F.col("employees")
    big_n, big_e = F.col("_N"), F.col("_E")

    # Multiplied first and then divided, so that exact halves stay exact.
    def by_night(total: str) -> Column:
        return F.when(big_n > 0, F.col(total) * n / big_n).otherwise(F.lit(0.0))

    stay = by_night("staying")
    commute = F.when(big_e > 0, F.col("commuting_in") * e / big_e).otherwise(by_night("commuting_in"))
    estimate = F.when(F.col("staying").isNull(), n).otherwise(stay + commute)
    return joined.select(
        "mesh_code", "city_code", "nighttime_population", "employees", "establishments",
        estimate.alias("estimate"),
    )


DAYTIME_COLUMNS = (
    "mesh_code", "city_code", "nighttime_population", "daytime_population", "daytime_ratio",
    "daytime_night_diff", "employees", "establishments",
)


def daytime_mart(allocated: DataFrame) -> DataFrame:
    """Rounded counts; the ratio from the unrounded estimate; the difference from the rounded."""
    day = F.round("estimate").cast("long")
    night = F.round("nighttime_population").cast("long")
    ratio = F.when(
        F.col("nighttime_population") != 0,
        round1(F.col("estimate") * 100 / F.col("nighttime_population")),
    )
    return allocated.select(
        "mesh_code", "city_code",
        night.alias("nighttime_population"),
        day.alias("daytime_population"),
        ratio.alias("daytime_ratio"),
        (day - night).alias("daytime_night_diff"),
        F.round("employees").cast("long").alias("employees"),
        F.round("establishments").cast("long").alias("establishments"),
    )


def allocation_misses(estimates: DataFrame, mart: DataFrame, table: str = CONTROL_TABLE,
                      year: int = CONTROL_YEAR) -> DataFrame:
    """Cities whose summed cell estimates miss the published daytime total.

    The tolerance is half a person per cell plus one.  Cities without cells
    or without a published total are not compared.
    """
    est = estimates.filter(F.col("city_code").isNotNull()).groupBy("city_code").agg(
        F.count(F.lit(1)).alias("meshes"), F.sum("daytime_population").alias("estimated")
    )
    official = mart.filter(
        (F.col("table_name") == table) & (F.col("year") == year)
        & (F.col("cat01") == DAYTIME_TOTAL) & F.col("value").isNotNull()
    ).groupBy(F.col("area").alias("city_code")).agg(F.max("value").alias("official"))
    j = est.join(official, "city_code", "inner")
    return j.filter(
        F.abs(F.col("estimated") - F.col("official")) > F.col("meshes") * 0.5 + 1
    ).select("city_code", "meshes", "estimated", "official")


TRADE_AREA_SUMS = {"residents": "nighttime_population", "daytime_population": "daytime_population",
                   "employees": "employees", "establishments": "establishments"}


def trade_areas(estimates: DataFrame, reach: int = 2) -> DataFrame:
    """Sums over the cells around every cell of a daytime estimate, itself included.

    A cell's surroundings reach ``reach`` cells in each direction, across blocks
    and municipalities; missing cells and NULL figures add nothing.  Sums run
    along rows first, where each cell adds to the places within reach whether
    they hold a cell or not, and then along columns, so no cell meets its
    neighbours one by one.
    """
    sums = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(name) for name, c in TRADE_AREA_SUMS.items()]
    cells = estimates.select("mesh_code", cell_row("mesh_code").alias("row"), cell_column("mesh_code").alias("column"), *sums, F.lit(1).cast("long").alias("cells"))
    names = [*TRADE_AREA_SUMS, "cells"]
    spread = cells.select("*", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("step"))
    along = spread.groupBy("row", (F.col("column") + F.col("step")).alias("column")).agg(
        F.max(F.when(F.col("step") == 0, F.col("mesh_code"))).alias("mesh_code"), *(F.sum(c).alias(c) for c in names))
    # A column of the grid has some thousand rows at most, from one pole to the other.
    near = Window.partitionBy("column").orderBy("row").rangeBetween(-reach, reach)
    return along.select("mesh_code", *(F.sum(c).over(near).alias(c) for c in names)).filter("mesh_code is not null")
