"""Landed statistics-API responses flattened into rows.

Responses arrive as JSON text, one row per fetched page.  They are parsed
with declared schemas by ``from_json`` on the executors.  Fields that the API
sends either as one object or as a list of objects (table entries, class
members) and text that is either a string or ``{"$": ...}`` are read as raw
JSON text first and parsed a second time, because ``from_json`` only wraps a
lone object into an array at the top level.  The repeated table-info block of
data responses is left out of the schema, so it is never materialised.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Result status codes that carry data: 0 normal, 2 normal with a warning.
OK_STATUSES = (0, 2)

# Schemas are kept as DDL text and parsed when a job is planned, on the driver.
_CLASS_MEMBER = (
    "`@code` STRING, `@name` STRING, `@level` STRING, `@unit` STRING, "
    "`@parentCode` STRING, `@addInf` STRING"
)
_CLASS_OBJ_ENTRY = "`@id` STRING, `@name` STRING, `@description` STRING, CLASS STRING"


@lru_cache(maxsize=None)
def _struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


def as_object_list(raw: Column, element: str | T.DataType) -> Column:
    """Parse JSON text that holds either one object or a list of them into an array.

    ``element`` is the DDL of one object, or its type.
    """
    schema = _struct(element) if isinstance(element, str) else element
    return F.when(raw.isNull(), F.lit(None)).when(
        F.ltrim(raw).startswith("["), F.from_json(raw, T.ArrayType(schema))
    ).otherwise(F.array(F.from_json(raw, schema)))


# ---------------------------------------------------------------------------
# Data responses: one row per observation


_DATA_SCHEMA = (
    "GET_STATS_DATA STRUCT<RESULT: STRUCT<STATUS: INT, ERROR_MSG: STRING>, "
    "STATISTICAL_DATA: STRUCT<CLASS_INF: STRUCT<CLASS_OBJ: STRING>, DATA_INF: STRUCT<VALUE: STRING>>>"
)

CUBE_DIMENSIONS = ("tab", "cat01", "area", "time")


def _member_json(m: Column) -> Column:
    """A class member as the metadata JSON kept beside each observation."""
    return F.to_json(
        F.struct(
            m["@code"].alias("code"), m["@name"].alias("name"), m["@level"].alias("level"),
            m["@unit"].alias("unit"), m["@parentCode"].alias("parentCode"),
        )
    )


def cube_rows(responses: DataFrame, dimensions=CUBE_DIMENSIONS) -> DataFrame:
    """One row per observation, with each dimension's member metadata attached.

    ``responses`` has the envelope columns (kept as they are) and ``body``.
    A response whose status is not a success fails the job.
    """
    envelope = [c for c in responses.columns if c != "body"]
    parsed = responses.select(*envelope, F.from_json("body", _struct(_DATA_SCHEMA))["GET_STATS_DATA"]
                              .alias("r"))
    status = F.col("r.RESULT.STATUS")
    parsed = parsed.withColumn(
        "_ok",
        F.when(status.isin(*OK_STATUSES), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("statistics API error status "),
                                   F.coalesce(status.cast("string"), F.lit("NULL"))))
        ),
    )
    classes = F.from_json(F.col("r.STATISTICAL_DATA.CLASS_INF.CLASS_OBJ"),
                          T.ArrayType(_struct(_CLASS_OBJ_ENTRY)))
    with_classes = parsed.select(
        *envelope, "_ok", classes.alias("_classes"),
        # A response with a single observation holds an object instead of a list.
        as_object_list(F.col("r.STATISTICAL_DATA.DATA_INF.VALUE"), T.MapType(T.StringType(), T.StringType())).alias("_values"),
    )
    # Per dimension, a code -> metadata map built once per response page (as a
    # column, so it is evaluated once, not once per observation); the lookups
    # run inside the array transform, so the maps are not copied onto every
    # exploded observation.
    lookups = []
    for dim in dimensions:
        members = F.flatten(F.transform(
            F.filter("_classes", lambda c: c["@id"] == dim),
            lambda c: as_object_list(c["CLASS"], _CLASS_MEMBER),
        ))
        lookups.append(F.map_from_entries(
            F.transform(members, lambda m: F.struct(m["@code"], _member_json(m)))
        ).alias(f"_map_{dim}"))
    paged = with_classes.filter(F.col("_ok")).select(*envelope, "_values", *lookups)

    def observation(v: Column) -> Column:
        return F.struct(
            *[v[f"@{d}"].alias(d) for d in dimensions],
            v["@unit"].alias("unit"),
            v["$"].alias("value"),
            *[F.element_at(F.col(f"_map_{d}"), v[f"@{d}"]).alias(f"{d}_metadata")
              for d in dimensions],
        )

    rows = paged.select(*envelope, F.explode(F.transform("_values", observation)).alias("o"))
    return rows.select(
        *envelope, *[F.col(f"o.{d}") for d in dimensions], "o.unit", "o.value",
        *[F.col(f"o.{d}_metadata") for d in dimensions],
    )


# ---------------------------------------------------------------------------
# Listing responses: one row per listed table

_LIST_SCHEMA = (
    "GET_STATS_LIST STRUCT<RESULT: STRUCT<STATUS: INT, ERROR_MSG: STRING>, "
    "DATALIST_INF: STRUCT<NUMBER: BIGINT, RESULT_INF: STRUCT<FROM_NUMBER: BIGINT, "
    "TO_NUMBER: BIGINT, NEXT_KEY: BIGINT>, TABLE_INF: STRING>>"
)
_CODE_TEXT = "STRUCT<`@code`: STRING, `$`: STRING>"
_TABLE_ENTRY = (
    f"`@id` STRING, STAT_NAME {_CODE_TEXT}, GOV_ORG {_CODE_TEXT}, STATISTICS_NAME STRING, "
    "TITLE STRING, CYCLE STRING, SURVEY_DATE STRING, OPEN_DATE STRING, SMALL_AREA INT, "
    f"COLLECT_AREA STRING, MAIN_CATEGORY {_CODE_TEXT}, SUB_CATEGORY {_CODE_TEXT}, "
    "OVERALL_TOTAL_NUMBER BIGINT, UPDATED_DATE STRING, "
    "STATISTICS_NAME_SPEC STRUCT<TABULATION_CATEGORY: STRING, TABULATION_SUB_CATEGORY1: STRING, "
    "TABULATION_SUB_CATEGORY2: STRING, TABULATION_SUB_CATEGORY3: STRING, "
    "TABULATION_SUB_CATEGORY4: STRING, TABULATION_SUB_CATEGORY5: STRING>, "
    "TITLE_SPEC STRUCT<TABLE_CATEGORY: STRING, TABLE_NAME: STRING, TABLE_EXPLANATION: STRING, "
    "TABLE_SUB_CATEGORY1: STRING, TABLE_SUB_CATEGORY2: STRING, TABLE_SUB_CATEGORY3: STRING>"
)


def listing_pages(responses: DataFrame) -> DataFrame:
    """Listing pages with their status and paging keys, statuses checked.

    A status other than 0 or 2 fails the job.
    """
    envelope = [c for c in responses.columns if c != "body"]
    r = F.from_json("body", _struct(_LIST_SCHEMA))["GET_STATS_LIST"]
    parsed = responses.select(*envelope, r.alias("r"))
    status = F.col("r.RESULT.STATUS")
    # A filter is never pruned away, so every page's status is checked even
    # when no column of the page is used downstream.
    checked = parsed.filter(
        F.when(status.isin(*OK_STATUSES), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("table listing error status "),
                                   F.coalesce(status.cast("string"), F.lit("NULL"))))
        )
    )
    return checked.select(
        *envelope,
        status.alias("status"),
        F.col("r.DATALIST_INF.RESULT_INF.FROM_NUMBER").alias("from_number"),
        F.col("r.DATALIST_INF.RESULT_INF.NEXT_KEY").alias("next_key"),
        F.col("r.DATALIST_INF.TABLE_INF").alias("_tables"),
    )


def listing_rows(responses: DataFrame) -> DataFrame:
    """One flattened row per table entry (object-or-list), nested keys as parent__child."""
    pages = listing_pages(responses)
    envelope = [c for c in responses.columns if c != "body"]
    entries = pages.select(*envelope, F.explode(as_object_list(F.col("_tables"), _TABLE_ENTRY))
                           .alias("t"))
    t = F.col("t")
    title = t["TITLE"]
    title_is_object = F.ltrim(title).startswith("{")
    spec, tspec = t["STATISTICS_NAME_SPEC"], t["TITLE_SPEC"]
    return entries.select(
        *envelope,
        t["@id"].alias("aid"),
        t["STAT_NAME"]["@code"].alias("stat_name__acode"),
        t["STAT_NAME"]["$"].alias("stat_name__x"),
        t["GOV_ORG"]["@code"].alias("gov_org__acode"),
        t["GOV_ORG"]["$"].alias("gov_org__x"),
        t["STATISTICS_NAME"].alias("statistics_name"),
        F.when(~title_is_object, title).alias("title"),
        F.when(title_is_object, F.get_json_object(title, "$['$']")).alias("title__x"),
        F.when(title_is_object, F.get_json_object(title, "$['@no']")).alias("title__ano"),
        t["CYCLE"].alias("cycle"),
        t["SURVEY_DATE"].alias("survey_date"),
        t["OPEN_DATE"].alias("open_date"),
        t["SMALL_AREA"].alias("small_area"),
        t["MAIN_CATEGORY"]["@code"].alias("main_category__acode"),
        t["MAIN_CATEGORY"]["$"].alias("main_category__x"),
        t["SUB_CATEGORY"]["@code"].alias("sub_category__acode"),
        t["SUB_CATEGORY"]["$"].alias("sub_category__x"),
        t["COLLECT_AREA"].alias("collect_area"),
        t["OVERALL_TOTAL_NUMBER"].alias("overall_total_number"),
        t["UPDATED_DATE"].alias("updated_date"),
        spec["TABULATION_CATEGORY"].alias("statistics_name_spec__tabulation_category"),
        *[spec[f"TABULATION_SUB_CATEGORY{i}"].alias(
            f"statistics_name_spec__tabulation_sub_category{i}") for i in range(1, 6)],
        tspec["TABLE_CATEGORY"].alias("title_spec__table_category"),
        tspec["TABLE_NAME"].alias("title_spec__table_name"),
        tspec["TABLE_EXPLANATION"].alias("title_spec__table_explanation"),
        *[tspec[f"TABLE_SUB_CATEGORY{i}"].alias(f"title_spec__table_sub_category{i}")
          for i in range(1, 4)],
    )


def page_chain_audit(responses: DataFrame, request: str = "request_id",
                     start: str = "start_position") -> DataFrame:
    """Per listing page, whether its next-page key moves past its start position.

    A chain ends on an empty key.  ``advances`` is false for a key at or
    before the page's start (a loop); ``matches_next`` is false when the
    following page of the same request starts elsewhere than the key says.
    """
    from pyspark.sql import Window

    pages = listing_pages(responses).select(request, start, "next_key")
    w = Window.partitionBy(request).orderBy(start)
    following = F.lead(start).over(w)
    return pages.select(
        request, start, "next_key",
        (F.col("next_key").isNull() | (F.col("next_key") > F.col(start))).alias("advances"),
        (F.col("next_key").isNull() | following.isNull() | (following == F.col("next_key")))
        .alias("matches_next"),
    ).withColumn("flagged", ~(F.col("advances") & F.col("matches_next")))


# ---------------------------------------------------------------------------
# Metadata responses: one row per dimension member

_META_SCHEMA = (
    "GET_META_INFO STRUCT<RESULT: STRUCT<STATUS: INT, ERROR_MSG: STRING>, "
    "METADATA_INF: STRUCT<CLASS_INF: STRUCT<CLASS_OBJ: STRING>>>"
)


def member_rows(responses: DataFrame, table_id: str = "stats_data_id") -> DataFrame:
    """Dimension members of every successful metadata response.

    Failed requests (status other than 0 or 2) and classes without members
    are skipped; missing optional member fields become ''.
    """
    envelope = [c for c in responses.columns if c != "body"]
    r = F.from_json("body", _struct(_META_SCHEMA))["GET_META_INFO"]
    parsed = responses.select(*envelope, r.alias("r")).filter(
        F.col("r.RESULT.STATUS").isin(*OK_STATUSES)
    )
    classes = parsed.select(
        *envelope,
        F.explode(as_object_list(F.col("r.METADATA_INF.CLASS_INF.CLASS_OBJ"),
                                 _CLASS_OBJ_ENTRY)).alias("c"),
    ).filter(F.col("c.CLASS").isNotNull())
    members = classes.select(
        *envelope, "c", F.explode(as_object_list(F.col("c.CLASS"), _CLASS_MEMBER)).alias("m")
    )
    blank = F.lit("")
    other = [c for c in envelope if c != table_id]
    return members.select(
        table_id,
        F.col("c.@id").alias("class_id"),
        F.coalesce(F.col("c.@name"), blank).alias("class_name"),
        F.coalesce(F.col("c.@description"), blank).alias("class_description"),
        F.col("m.@code").alias("item_code"),
        F.coalesce(F.col("m.@name"), blank).alias("item_name"),
        F.coalesce(F.col("m.@level"), blank).alias("level"),
        F.coalesce(F.col("m.@unit"), blank).alias("unit"),
        F.coalesce(F.col("m.@parentCode"), blank).alias("parent_code"),
        F.coalesce(F.col("m.@addInf"), blank).alias("add_inf"),
        *other,
    )
