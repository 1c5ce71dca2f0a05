"""Boundaries, 1 km grid cells and the assignment of cells to areas.

Geometry is kept as nested arrays (parts -> rings -> points {x lon, y lat}).
The cell-to-polygon assignment is a spatial join without an equality key,
which Spark would plan as a nested loop; here it is an equi-join on grid
tiles followed by an exact point-in-polygon test, so every cell meets only
the polygon parts whose bounding box covers its tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiostat.functions.geo import (
    CELLS_PER_DEGREE_LAT,
    CELLS_PER_DEGREE_LON,
    cell_lat,
    cell_lon,
    covers_point,
    geometry_wkt,
    ring_edges,
)
from regiostat.operators.merge import keys_present, latest_per_key

LAND = 8101
MAIN_POLYGON_FLAGS = ("E1",)

BOUNDARY_COLUMNS = (
    "key_code", "prefecture_code", "prefecture_name", "city_code", "city_name", "area_name",
    "kigo_e", "kigo_d", "kigo_i", "jinko", "setai", "x_code", "y_code", "area_m2", "geometry",
)


def boundary_small_areas(polygons: DataFrame) -> DataFrame:
    """The main land polygon of every small area, with its attributes renamed.

    Rows without geometry, water rows and exclaves (kigo_e other than E1) are
    dropped.
    """
    kept = polygons.filter(
        F.col("geom").isNotNull()
        & (F.col("hcode") == LAND)
        & (F.col("kigo_e").isNull() | F.col("kigo_e").isin(*MAIN_POLYGON_FLAGS))
    )
    return kept.select(
        "key_code",
        F.col("pref").alias("prefecture_code"),
        F.col("pref_name").alias("prefecture_name"),
        F.col("city").alias("city_code"),
        "city_name",
        F.col("s_name").alias("area_name"),
        "kigo_e", "kigo_d", "kigo_i", "jinko", "setai", "x_code", "y_code",
        F.col("area").alias("area_m2"),
        F.col("geom").alias("geometry"),
    )


def grid_boundary(cells: DataFrame, blocks: Sequence[str] | None = None) -> DataFrame:
    """1 km cell polygons with their code parts; optionally only some first-level blocks."""
    out = cells.filter(F.col("geom").isNotNull()).select(
        F.col("key_code").alias("mesh_code"),
        F.col("mesh1_id").alias("mesh1_code"),
        F.col("mesh2_id").alias("mesh2_code"),
        F.col("mesh3_id").alias("mesh3_code"),
        F.col("geom").alias("geometry"),
    )
    return out if blocks is None else out.filter(F.col("mesh1_code").isin(*blocks))


def grid_block_mismatch(grid: DataFrame, expected: int) -> DataFrame:
    """One row (blocks, expected) when the grid covers another number of first-level blocks."""
    return grid.agg(F.countDistinct("mesh1_code").alias("blocks")).select(
        "blocks", F.lit(expected).cast("long").alias("expected")
    ).filter(F.col("blocks") != F.col("expected"))


def source_block_mismatch(population: DataFrame, establishments: DataFrame, population_blocks: int,
                          establishment_blocks: int) -> DataFrame:
    """Grid sources whose number of first-level blocks differs from the expected count."""
    def blocks(df: DataFrame, model: str, expected: int) -> DataFrame:
        return df.agg(F.countDistinct(F.substring("area", 1, 4)).alias("mesh1_blocks")).select(
            F.lit(model).alias("model"), "mesh1_blocks",
            F.lit(expected).cast("long").alias("expected"),
        )

    return blocks(population, "raw_mesh_population", population_blocks).unionByName(
        blocks(establishments, "raw_mesh_establishment", establishment_blocks)
    ).filter(F.col("mesh1_blocks") != F.col("expected"))


def city_small_areas(boundary: DataFrame, prefecture_code: str | None = None,
                     city_code: str | None = None, k: int = 20) -> DataFrame:
    """The ``k`` most populous published small areas of one municipality.

    Without a municipality, the one with the smallest prefecture and city code
    (found by a one-row aggregate joined back, not on the driver).
    """
    if prefecture_code is not None and city_code is not None:
        rows = boundary.filter(
            (F.col("prefecture_code") == prefecture_code) & (F.col("city_code") == city_code)
        )
    else:
        first = boundary.filter(
            F.col("prefecture_code").isNotNull() & F.col("city_code").isNotNull()
        ).agg(F.min(F.struct("prefecture_code", "city_code")).alias("_c")).select(
            F.col("_c.prefecture_code").alias("_p"), F.col("_c.city_code").alias("_k")
        )
        rows = boundary.join(
            F.broadcast(first),
            (F.col("prefecture_code") == F.col("_p")) & (F.col("city_code") == F.col("_k")),
        )
    return rows.select("key_code", "area_name", "jinko", "setai", "x_code", "y_code").orderBy(
        F.desc("jinko"), "key_code"
    ).limit(k)


def with_wkt(boundary: DataFrame) -> DataFrame:
    """Published small-area polygons as well-known text."""
    return boundary.select("key_code", "kigo_e", geometry_wkt("geometry").alias("wkt"))


def boundary_measures(boundary: DataFrame,
                      dims: Sequence[str] = ("prefecture_code", "prefecture_name", "city_code",
                                             "city_name")) -> DataFrame:
    """Population, households, land area and polygon count by the chosen dimensions."""
    return boundary.groupBy(*dims).agg(
        F.sum("jinko").alias("population"),
        F.sum("setai").alias("households"),
        F.sum("area_m2").alias("area_m2"),
        F.count(F.lit(1)).alias("polygons"),
    )


def boundary_totals(boundary: DataFrame) -> DataFrame:
    """The measures of every municipality, prefecture and of the nation from one pass over the small areas.

    ``level`` tells what a row adds up, so a NULL code is a small area without
    one and never a total.
    """
    codes = [F.col("prefecture_code"), F.col("city_code")]
    sums = boundary.groupingSets([codes, codes[:1], []], *codes).agg(
        F.grouping_id().alias("_level"), F.sum("jinko").alias("population"), F.sum("setai").alias("households"),
        F.sum("area_m2").alias("area_m2"), F.count("*").alias("polygons"))
    level = F.when(F.col("_level") == 0, "municipality").when(F.col("_level") == 1, "prefecture").otherwise("nation")
    return sums.select(level.alias("level"), "prefecture_code", "city_code", "population", "households", "area_m2", "polygons")


# ---------------------------------------------------------------------------
# Grid statistics

POPULATION_GRID_KEY = ("cat01", "cat02", "area")
ESTABLISHMENT_GRID_KEY = ("cat01", "area")
POPULATION_GRID_COLUMNS = ("cat01", "cat02", "area", "stats_data_id", "unit", "value", "load_id")
ESTABLISHMENT_GRID_COLUMNS = ("cat01", "area", "stats_data_id", "unit", "value", "load_id")


def current_population_grid(landed: DataFrame) -> DataFrame:
    """Resident grid rows, one per (cat01, cat02, cell): the latest delivery."""
    return latest_per_key(keys_present(landed, POPULATION_GRID_KEY), POPULATION_GRID_KEY, columns=POPULATION_GRID_COLUMNS).select(
        *POPULATION_GRID_COLUMNS
    )


def current_establishment_grid(landed: DataFrame) -> DataFrame:
    """Workplace grid rows, one per (cat01, cell): the latest delivery."""
    return latest_per_key(
        keys_present(landed, ESTABLISHMENT_GRID_KEY), ESTABLISHMENT_GRID_KEY, columns=ESTABLISHMENT_GRID_COLUMNS
    ).select(*ESTABLISHMENT_GRID_COLUMNS)


def cell_universe(population: DataFrame, establishments: DataFrame) -> DataFrame:
    """Every cell code either grid survey reports."""
    return (
        population.select(F.col("area").alias("mesh_code"))
        .union(establishments.select(F.col("area").alias("mesh_code")))
        .distinct()
    )


def cell_centroids(cells: DataFrame) -> DataFrame:
    """Longitude and latitude of each cell's centre, computed from its code."""
    return cells.select("mesh_code", cell_lon("mesh_code").alias("lon"),
                        cell_lat("mesh_code").alias("lat"))


def assign_cells(centroids: DataFrame, boundary: DataFrame, tile_cells: int = 1) -> DataFrame:
    """The municipality (prefecture + city code) whose polygon covers each cell centre.

    Polygons are the published small areas with 9- or 11-character keys.  Each
    polygon part is cut into grid tiles of ``tile_cells`` x ``tile_cells`` 1 km
    cells over its bounding box; each centre falls in exactly one tile.  The
    tile equi-join and a bounding-box filter give candidate (cell, part) pairs.
    A part's edges are stored by row of tiles, and a cell only meets those that
    cross its row: the others can't decide whether the part holds it.  With several covering polygons the smallest
    code wins; cells covered by none are absent.
    """
    tx = CELLS_PER_DEGREE_LON / tile_cells
    ty = CELLS_PER_DEGREE_LAT / tile_cells
    polys = boundary.filter(F.length("key_code").isin(9, 11)).select(
        "key_code",
        F.concat("prefecture_code", "city_code").alias("city_code"),
        F.posexplode("geometry").alias("part_no", "rings"),
    )
    pts = F.flatten("rings")
    parts = polys.select(
        "key_code", "city_code", "part_no",
        F.xxhash64("rings").alias("part_hash"),
        F.array_min(F.transform(pts, lambda p: p["x"])).alias("minx"),
        F.array_max(F.transform(pts, lambda p: p["x"])).alias("maxx"),
        F.array_min(F.transform(pts, lambda p: p["y"])).alias("miny"),
        F.array_max(F.transform(pts, lambda p: p["y"])).alias("maxy"),
        ring_edges("rings").alias("edges"),
    ).filter(F.col("minx").isNotNull())
    part_key = ["key_code", "part_no", "part_hash"]
    tiles = parts.select(
        *part_key, "city_code", "minx", "maxx", "miny", "maxy",
        F.explode(F.sequence(F.floor(F.col("minx") * tx), F.floor(F.col("maxx") * tx))).alias(
            "tile_x"
        ),
    ).select(
        "*",
        F.explode(F.sequence(F.floor(F.col("miny") * ty), F.floor(F.col("maxy") * ty))).alias(
            "tile_y"
        ),
    )
    cells = centroids.select(
        "mesh_code", "lon", "lat",
        F.floor(F.col("lon") * tx).alias("tile_x"),
        F.floor(F.col("lat") * ty).alias("tile_y"),
    )
    candidates = cells.join(tiles, ["tile_x", "tile_y"], "inner").filter(
        F.col("lon").between(F.col("minx"), F.col("maxx"))
        & F.col("lat").between(F.col("miny"), F.col("maxy"))
    ).select("mesh_code", "lon", "lat", "city_code", *part_key, "tile_y")
    rows = parts.select(*part_key, "edges", F.explode(F.sequence(F.floor(F.col("miny") * ty), F.floor(F.col("maxy") * ty))).alias("tile_y"))
    crossing = F.filter("edges", lambda e: (F.floor(F.least(e["y1"], e["y2"]) * ty) <= F.col("tile_y")) & (F.floor(F.greatest(e["y1"], e["y2"]) * ty) >= F.col("tile_y")))
    edges = rows.select(*part_key, "tile_y", crossing.alias("edges"))
    tested = candidates.join(edges, [*part_key, "tile_y"], "inner").filter(covers_point("edges", "lon", "lat"))
    return tested.groupBy("mesh_code").agg(F.min("city_code").alias("city_code"))


def population_density(boundary: DataFrame) -> DataFrame:
    """People per square kilometre of every small area and, from its own sums, of every municipality."""
    def level(rows: DataFrame, name: str, area: Column, label: str) -> DataFrame:
        sums = rows.groupBy(area.alias("area")).agg(
            F.min(label).alias("area_name"), F.sum("jinko").alias("population"), (F.sum("area_m2") / 1_000_000).alias("area_km2"))
        density = F.when(F.col("area_km2") > 0, F.col("population") / F.col("area_km2"))
        return sums.select(F.lit(name).alias("level"), "*", density.alias("density"))

    return level(boundary.filter(F.length("key_code") > 2), "small_area", F.col("key_code"), "area_name").union(
        level(boundary, "municipality", F.concat("prefecture_code", "city_code"), "city_name"))
