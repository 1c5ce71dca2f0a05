"""Declared schemas of every landed table.

Codes are strings so that leading zeros survive; nothing is inferred.
"""

from functools import lru_cache

from pyspark.sql import types as T

GEOMETRY = T.ArrayType(
    T.ArrayType(
        T.ArrayType(
            T.StructType(
                [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())]
            )
        )
    )
)

_LOAD_COLUMNS = "load_id BIGINT, row_id STRING, landed_at TIMESTAMP_NTZ"

_DDL = {
    "stat_obs": (
        "table_name STRING, stats_data_id STRING, tab STRING, cat01 STRING, area STRING, "
        "time STRING, unit STRING, value STRING, tab_metadata STRING, cat01_metadata STRING, "
        "area_metadata STRING, time_metadata STRING, " + _LOAD_COLUMNS
    ),
    "price_obs": (
        "tab STRING, cat01 STRING, area STRING, time STRING, unit STRING, value STRING, "
        "tab_metadata STRING, cat01_metadata STRING, area_metadata STRING, "
        "time_metadata STRING, " + _LOAD_COLUMNS
    ),
    "municipal_report_obs": (
        "tab STRING, cat01 STRING, area STRING, time STRING, unit STRING, value STRING, "
        "tab_metadata STRING, cat01_metadata STRING, area_metadata STRING, "
        "time_metadata STRING, " + _LOAD_COLUMNS
    ),
    "census_obs": (
        "stats_data_id STRING, topic STRING, cat01 STRING, cat02 STRING, area STRING, "
        "unit STRING, value STRING, cat01_metadata STRING, cat02_metadata STRING, "
        "area_metadata STRING, " + _LOAD_COLUMNS
    ),
    "mesh_pop_obs": (
        "stats_data_id STRING, cat01 STRING, cat02 STRING, area STRING, unit STRING, "
        "value STRING, cat01_metadata STRING, cat02_metadata STRING, area_metadata STRING, "
        + _LOAD_COLUMNS
    ),
    "mesh_est_obs": (
        "stats_data_id STRING, cat01 STRING, area STRING, unit STRING, value STRING, "
        "cat01_metadata STRING, area_metadata STRING, " + _LOAD_COLUMNS
    ),
    "area_code_rows": (
        "ken_code STRING, sityouson_code STRING, tiiki_code STRING, ken_name STRING, "
        "sityouson_name1 STRING, sityouson_name2 STRING, sityouson_name3 STRING, "
        "yomigana STRING"
    ),
    "change_sheet_rows": (
        "file STRING, row_no BIGINT, c0 STRING, c1 STRING, c2 STRING, c3 STRING, c4 STRING"
    ),
    "table_list": (
        "aid STRING, stat_name__acode STRING, stat_name__x STRING, gov_org__acode STRING, "
        "gov_org__x STRING, statistics_name STRING, title STRING, title__x STRING, "
        "title__ano STRING, cycle STRING, survey_date STRING, open_date STRING, "
        "small_area INT, main_category__acode STRING, main_category__x STRING, "
        "sub_category__acode STRING, sub_category__x STRING, collect_area STRING, "
        "overall_total_number BIGINT, updated_date STRING, "
        "statistics_name_spec__tabulation_category STRING, "
        "statistics_name_spec__tabulation_sub_category1 STRING, "
        "statistics_name_spec__tabulation_sub_category2 STRING, "
        "statistics_name_spec__tabulation_sub_category3 STRING, "
        "statistics_name_spec__tabulation_sub_category4 STRING, "
        "statistics_name_spec__tabulation_sub_category5 STRING, "
        "title_spec__table_category STRING, title_spec__table_name STRING, "
        "title_spec__table_explanation STRING, title_spec__table_sub_category1 STRING, "
        "title_spec__table_sub_category2 STRING, title_spec__table_sub_category3 STRING, "
        "search_kind INT, fetched_at TIMESTAMP_NTZ"
    ),
    "table_members": (
        "stats_data_id STRING, class_id STRING, class_name STRING, class_description STRING, "
        "item_code STRING, item_name STRING, level STRING, unit STRING, parent_code STRING, "
        "add_inf STRING, fetched_at TIMESTAMP_NTZ"
    ),
    "field_seed": (
        "main_category_code STRING, main_category STRING, sub_category_code STRING, "
        "sub_category STRING"
    ),
    "pages": "page_id BIGINT, url STRING, html STRING",
}


@lru_cache(maxsize=None)
def schema_of(name: str) -> T.StructType:
    """The declared schema of a landed table (parsed once per process)."""
    if name == "area_polygons":
        return T.StructType(
            T.StructType.fromDDL(
                "key_code STRING, pref STRING, pref_name STRING, city STRING, "
                "city_name STRING, s_name STRING, hcode INT, kigo_e STRING, kigo_d STRING, "
                "kigo_i STRING, area_max_f STRING, jinko BIGINT, setai BIGINT, "
                "x_code DOUBLE, y_code DOUBLE, area DOUBLE"
            ).fields
            + [T.StructField("geom", GEOMETRY)]
        )
    if name == "mesh_polygons":
        return T.StructType(
            T.StructType.fromDDL(
                "key_code STRING, mesh1_id STRING, mesh2_id STRING, mesh3_id STRING"
            ).fields
            + [T.StructField("geom", GEOMETRY)]
        )
    return T.StructType.fromDDL(_DDL[name])


LANDED_TABLES = tuple(_DDL) + ("area_polygons", "mesh_polygons")
