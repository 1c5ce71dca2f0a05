"""The statistical-table listing, dimension members and the catalogs built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.operators.indicators import INDICATOR_SURVEY, NON_ITEM_CLASSES
from regiostat.operators.merge import keys_present, latest_per_key

MEMBER_KEY = ("stats_data_id", "class_id", "item_code")
# Among fetches of one member at the same time, the greatest in this order wins.
MEMBER_ORDER = (
    "fetched_at", "item_name", "unit", "level", "parent_code", "add_inf", "class_name",
    "class_description",
)

# search_kind of the main listing and of the small-area and grid listing.
MAIN_LISTING = 1
SMALL_AREA_LISTING = 2

# Title prefixes of the four small-area census topics.
SMALL_AREA_TOPICS = (
    ("age", "年齢（５歳階級、４区分）別、男女別人口"),
    ("household", "世帯の家族類型別一般世帯数"),
    ("industry", "産業（大分類）別及び従業上の地位別就業者数"),
    ("housing", "住宅の所有の関係別一般世帯数"),
)
CENSUS_SURVEY = "00200521"

# The resident and workplace grid tables: survey code, survey name, table name.
GRID_SOURCES = (
    ("population", "00200521", "令和２年国勢調査 世界測地系(1KMメッシュ)", "人口及び世帯"),
    (
        "establishment",
        "00200553",
        "平成２８年経済センサス活動調査 世界測地系(1KMメッシュ)",
        "産業（大分類）別事業所数及び従業者数",
    ),
)


def current_members(members: DataFrame) -> DataFrame:
    """The member store: per (table, class, item) the latest fetch."""
    return latest_per_key(keys_present(members, MEMBER_KEY), MEMBER_KEY, MEMBER_ORDER)


def _breadcrumb(*cols: str) -> F.Column:
    return F.concat_ws(" > ", *[F.when(F.col(c) != "", F.col(c)) for c in cols])


def stage_table_list(listing: DataFrame) -> DataFrame:
    """The main listing in 25 named columns, one title and two breadcrumb paths."""
    spec, tspec = "statistics_name_spec__", "title_spec__"
    return listing.filter(F.col("search_kind") == MAIN_LISTING).select(
        F.col("aid").alias("id"),
        F.col("stat_name__acode").alias("stat_code"),
        F.col("stat_name__x").alias("stat_name"),
        F.col("gov_org__acode").alias("gov_org_code"),
        F.col("gov_org__x").alias("gov_org_name"),
        "statistics_name",
        F.col(spec + "tabulation_category").alias("tabulation_category"),
        _breadcrumb(*[f"{spec}tabulation_sub_category{i}" for i in range(1, 6)]).alias(
            "tabulation_sub_category"
        ),
        F.coalesce(
            F.when(F.col("title") != "", F.col("title")),
            F.col("title__x"),
            F.col(tspec + "table_name"),
        ).alias("title"),
        F.col("title__ano").alias("table_number"),
        F.col(tspec + "table_category").alias("table_category"),
        F.col(tspec + "table_name").alias("table_name"),
        F.col(tspec + "table_explanation").alias("table_explanation"),
        _breadcrumb(*[f"{tspec}table_sub_category{i}" for i in range(1, 4)]).alias(
            "table_sub_category"
        ),
        F.col("main_category__acode").alias("main_category_code"),
        F.col("main_category__x").alias("main_category"),
        F.col("sub_category__acode").alias("sub_category_code"),
        F.col("sub_category__x").alias("sub_category"),
        "cycle",
        "survey_date",
        "open_date",
        "updated_date",
        "small_area",
        "collect_area",
        "overall_total_number",
    )


def class_name_lists(members: DataFrame) -> DataFrame:
    """Per table, its axis names other than area and time, ordered by class id.

    A name used by several classes takes its smallest class id; names sharing
    a class id are ordered by name.
    """
    per_name = (
        members.filter(~F.col("class_id").isin("area", "time"))
        .groupBy("stats_data_id", "class_name")
        .agg(F.min("class_id").alias("class_id"))
    )
    return per_name.groupBy("stats_data_id").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("class_id", "class_name"))),
            lambda s: s["class_name"],
        ).alias("class_names")
    )


STATS_CATALOG_COLUMNS = (
    "stats_data_id", "stat_code", "stat_name", "gov_org_name", "statistics_name",
    "table_title", "main_category_code", "main_category", "sub_category_code",
    "sub_category", "collect_area", "cycle", "survey_date", "updated_date", "class_names",
)


def stats_catalog(staged: DataFrame, members: DataFrame) -> DataFrame:
    """One row per distinct listed table with its axis names, sorted for reading."""
    tables = staged.select(
        F.col("id").alias("stats_data_id"), "stat_code", "stat_name", "gov_org_name",
        "statistics_name", F.col("title").alias("table_title"), "main_category_code",
        "main_category", "sub_category_code", "sub_category", "collect_area", "cycle",
        "survey_date", "updated_date",
    ).distinct()
    joined = tables.join(class_name_lists(members), "stats_data_id", "left")
    return joined.select(*STATS_CATALOG_COLUMNS).orderBy(
        "main_category", "sub_category", "stat_name", "stats_data_id"
    )


ITEM_CATALOG_COLUMNS = (
    "table_title", "stats_data_id", "class_id", "class_name", "class_description",
    "item_code", "item_name", "level", "unit", "parent_code", "add_inf",
)


def item_catalog(staged: DataFrame, members: DataFrame, survey: str = INDICATOR_SURVEY) -> DataFrame:
    """Members of one survey's tables without the tab, area and time axes, titled."""
    tables = (
        staged.filter(F.col("stat_code") == survey)
        .select(F.col("id").alias("stats_data_id"), F.col("title").alias("table_title"))
        .distinct()
    )
    items = members.filter(~F.col("class_id").isin(*NON_ITEM_CLASSES))
    return items.join(tables, "stats_data_id", "inner").select(*ITEM_CATALOG_COLUMNS)


def catalog_search(catalog: DataFrame, text: str, axis: str | None = None, k: int = 20) -> DataFrame:
    """Tables whose title contains ``text`` (and that have axis ``axis``)."""
    hits = catalog.filter(F.col("table_title").contains(text))
    if axis is not None:
        hits = hits.filter(F.array_contains("class_names", axis))
    return (
        hits.select("stats_data_id", "stat_name", "table_title", "gov_org_name",
                    "collect_area", "cycle")
        .orderBy("stats_data_id", "stat_name", "table_title")
        .limit(k)
    )


def indicator_search(items: DataFrame, text: str, k: int = 20) -> DataFrame:
    """Distinct non-derived items whose name contains ``text``."""
    return (
        items.filter(F.col("item_name").contains(text) & ~F.col("item_code").startswith("#"))
        .select("table_title", "item_code", "item_name", "unit")
        .distinct()
        .orderBy("item_code", "table_title", "item_name", "unit")
        .limit(k)
    )


def title_index(rows: DataFrame, title: str) -> DataFrame:
    """For every character and pair of neighbouring characters (``gram``), the distinct titles that hold it.

    Written sorted by ``gram``, the index answers a search from a few row groups
    however long the catalog is.
    """
    titles = rows.select(F.col(title).alias("title")).filter(F.length("title") > 0).distinct()
    places = F.sequence(F.lit(1), F.length("title"))
    grams = F.flatten(F.array(F.transform(places, lambda i: F.substring("title", i, F.lit(1))), F.transform(places, lambda i: F.substring("title", i, F.lit(2)))))
    return titles.select(F.explode(F.array_distinct(grams)).alias("gram"), "title")


def titles_with(index: DataFrame, text: str) -> DataFrame:
    """The titles in an index that contain ``text``: those with all of its pairs, checked by the text itself."""
    grams = sorted({text[k:k + 2] for k in range(max(len(text) - 1, 1))})
    if not text:
        return index.select("title").distinct()
    hits = index.filter(F.col("gram").isin(grams)).groupBy("title").agg(F.count("*").alias("_n"))
    return hits.filter((F.col("_n") == len(grams)) & F.col("title").contains(text)).select("title")


def items_per_table(items: DataFrame) -> DataFrame:
    """Distinct non-derived item codes per table title."""
    return (
        items.filter(~F.col("item_code").startswith("#"))
        .groupBy("table_title")
        .agg(F.countDistinct("item_code").alias("item_count"))
    )


def discover_small_area_tables(listing: DataFrame, topics=SMALL_AREA_TOPICS,
                               survey: str = CENSUS_SURVEY) -> DataFrame:
    """Small-area census table ids per topic, by title prefix, from the small-area listing."""
    title = F.coalesce(F.col("title"), F.col("title__x"))
    rows = listing.filter(
        (F.col("search_kind") == SMALL_AREA_LISTING)
        & (F.col("stat_name__acode") == survey)
        & (F.col("small_area") == 1)
    ).select(F.col("aid").alias("stats_data_id"), title.alias("_title"))
    # Each title is tested against the few topic prefixes in one expression, so
    # the listing is scanned once and never joined.
    matches = F.filter(
        F.array(*[F.when(F.col("_title").startswith(prefix), F.lit(topic))
                  for topic, prefix in topics]),
        lambda t: t.isNotNull(),
    )
    return rows.select(F.explode(matches).alias("topic"), "stats_data_id").distinct()


def discover_grid_tables(listing: DataFrame, sources=GRID_SOURCES) -> DataFrame:
    """Grid table ids per source by exact survey and table names."""
    spec = listing.sparkSession.createDataFrame(
        list(sources), "source STRING, _code STRING, _survey STRING, _table STRING"
    )
    rows = listing.filter(F.col("search_kind") == SMALL_AREA_LISTING)
    cond = (
        (rows["stat_name__acode"] == spec["_code"])
        & (rows["statistics_name"] == spec["_survey"])
        & (rows["title_spec__table_name"] == spec["_table"])
    )
    return rows.join(F.broadcast(spec), cond, "inner").select(
        "source", F.col("aid").alias("stats_data_id")
    ).distinct()


def require_every_source(found: DataFrame, sources=GRID_SOURCES) -> DataFrame:
    """Fail when a source found no table; a job that reads no grid is wrong."""
    names = [s[0] for s in sources]
    present = {r.source for r in found.select("source").distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"no grid table found for {missing}")
    return found


def refresh_worklist(staged: DataFrame, as_of: str, days: int = 3, full: bool = False) -> DataFrame:
    """Table ids updated within ``days`` before ``as_of`` (inclusive), or all."""
    ids = staged.select(F.col("id").alias("stats_data_id"), "updated_date")
    if not full:
        day = F.to_date(F.try_to_timestamp(F.col("updated_date"), F.lit("yyyy-MM-dd")))
        end = F.to_date(F.lit(as_of))
        ids = ids.filter(day.between(F.date_sub(end, days), end))
    return ids.select("stats_data_id").distinct()


def taxonomy_gaps(staged: DataFrame, seed: DataFrame) -> DataFrame:
    """Category pairs of listed tables missing from the taxonomy seed."""
    pairs = staged.select("main_category_code", "main_category", "sub_category_code",
                          "sub_category")
    known = seed.select(
        F.col("main_category_code").alias("_m"), F.col("sub_category_code").alias("_s")
    )
    cond = (pairs["main_category_code"] == known["_m"]) & (
        pairs["sub_category_code"] == known["_s"]
    )
    return pairs.join(known, cond, "left_anti").distinct()


def catalog_gaps(staged: DataFrame, items: DataFrame, expected_ids) -> DataFrame:
    """Expected table ids that are listed under the indicator survey but have no items."""
    listed = staged.filter(
        (F.col("stat_code") == INDICATOR_SURVEY) & F.col("id").isin(*expected_ids)
    ).select(F.col("id").alias("id")).distinct()
    return listed.join(
        items.select(F.col("stats_data_id").alias("id")), "id", "left_anti"
    )
