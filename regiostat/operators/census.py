"""Small-area census cubes: consolidation, labelled marts and area-level queries.

Census areas mix levels in one column: 5 characters are municipalities, 9
small areas and 11 details, with totals beside their parts.  Every sum here
fixes one level and one category so nothing is counted twice.  Suppressed
small areas hold 0 and their counts sit in the merged-into area of the same
municipality, so sums over all secrecy flags stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.functions.text import meta_name, plain_number, share_pct
from regiostat.operators.merge import keys_present, latest_per_key

CENSUS_KEY = ("topic", "cat01", "cat02", "area")
CENSUS_TOPICS = ("age", "household", "industry", "housing")
# The label column each topic's table gives its categories.
TOPIC_LABELS = {
    "age": "age_class",
    "household": "family_type",
    "industry": "industry",
    "housing": "tenure",
}
# Area code length to level.
AREA_LEVELS = ((5, "municipality"), (9, "small_area"), (11, "small_area_detail"))
SUPPRESSED = "3"
TOTAL_CATEGORY = "0010"

CURRENT_CENSUS_COLUMNS = (
    "topic", "cat01", "cat02", "area", "stats_data_id", "unit", "value", "cat01_metadata",
    "cat02_metadata", "area_metadata", "load_id",
)


def area_level(code) -> F.Column:
    """'municipality', 'small_area' or 'small_area_detail' by code length, else NULL."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for n, name in AREA_LEVELS:
        expr = F.when(F.length(c) == n, name) if expr is None else expr.when(F.length(c) == n, name)
    return expr


CENSUS_MART_COLUMNS = (
    "topic", "area", "area_name", "area_level", "cat01", "category_name", "cat02", "secrecy",
    "unit", "value",
)


CENSUS_NAMES = {"area_name": "area_metadata", "category_name": "cat01_metadata", "secrecy": "cat02_metadata"}


def current_census(landed: DataFrame) -> DataFrame:
    """Per key (topic, cat01, cat02, area) the latest delivered row, with names instead of metadata, which is longer to merge."""
    named = keys_present(landed, CENSUS_KEY).withColumns({name: meta_name(c) for name, c in CENSUS_NAMES.items()})
    return latest_per_key(named, CENSUS_KEY, columns=(*CENSUS_NAMES, "unit", "value"))


def census_marts(current: DataFrame) -> DataFrame:
    """Labelled census rows of all four topics, stacked, with the area level; metadata is read if the rows have no names yet."""
    if "area_name" not in current.columns:
        current = current.withColumns({name: meta_name(c) for name, c in CENSUS_NAMES.items()})
    return current.withColumns({"area_level": area_level("area"), "value": plain_number("value")}).select(*CENSUS_MART_COLUMNS)


def topic_columns(topic: str) -> dict[str, str]:
    """The columns of one topic's published table and where they come from: its own label column, and ``sex`` for the age table."""
    shown = {TOPIC_LABELS[topic] if c == "category_name" else c: c for c in CENSUS_MART_COLUMNS if c != "topic"}
    return shown | ({"sex": "secrecy"} if topic == "age" else {})


def _age_small_areas(marts: DataFrame, prefix: str | None = None) -> DataFrame:
    rows = marts.filter((F.col("topic") == "age") & (F.col("area_level") == "small_area"))
    return rows if prefix is None else rows.filter(F.col("area").startswith(prefix))


def category_share(marts: DataFrame, part: str = "0190", total: str = TOTAL_CATEGORY,
                   min_base: float = 500, prefix: str = "01", k: int = 10) -> DataFrame:
    """Small areas ranked by the share of one category in their total (e.g. ageing rate)."""
    rows = _age_small_areas(marts, prefix).filter(F.col("cat01").isin(part, total))
    per_area = rows.groupBy("area").agg(
        F.sum(F.when(F.col("cat01") == total, F.col("value"))).alias("population"),
        F.sum(F.when(F.col("cat01") == part, F.col("value"))).alias("_p"),
        F.max(F.when(F.col("cat01") == total, F.col("area_name"))).alias("area_name"),
    )
    ranked = per_area.filter(F.col("population") >= min_base).select(
        "area", "area_name", "population", share_pct("_p", "population").alias("pct")
    )
    return ranked.orderBy(F.desc_nulls_last("pct"), F.asc("area")).limit(k)


def top_small_areas(marts: DataFrame, prefix: str = "01", k: int = 10) -> DataFrame:
    """The most populous small areas within a code prefix."""
    rows = _age_small_areas(marts, prefix).filter(
        (F.col("cat01") == TOTAL_CATEGORY) & F.col("value").isNotNull()
    )
    return rows.select("area", "area_name", "cat02", "value").orderBy(
        F.desc("value"), F.asc("area"), F.asc("cat02")
    ).limit(k)


def suppression_summary(marts: DataFrame) -> DataFrame:
    """Suppressed small-area total rows against all of them."""
    rows = _age_small_areas(marts).filter(F.col("cat01") == TOTAL_CATEGORY)
    return rows.agg(
        F.count(F.when(F.col("cat02") == SUPPRESSED, 1)).alias("hidden"),
        F.count(F.lit(1)).alias("total"),
    )


def level_additivity(marts: DataFrame) -> DataFrame:
    """Municipality values against the sum of their small areas, per topic and category.

    Both sides are aggregated by (topic, cat01, municipality code) before the
    join, so each side shuffles once on the same key.
    """
    grain = ["topic", "cat01", "area"]
    muni = marts.filter(F.length("area") == 5).groupBy(*grain).agg(
        F.sum("value").alias("municipality_value")
    )
    small = (
        marts.filter(F.length("area") == 9)
        .groupBy("topic", "cat01", F.substring("area", 1, 5).alias("area"))
        .agg(F.sum("value").alias("small_area_sum"))
    )
    j = muni.join(small, grain, "full")
    return j.select(
        *grain, "municipality_value", "small_area_sum",
        (F.col("municipality_value") - F.col("small_area_sum")).alias("diff"),
    )


def unknown_area_levels(marts: DataFrame) -> DataFrame:
    """Census rows whose area code length maps to no level."""
    return marts.filter(F.col("area_level").isNull()).select("topic", "cat01", "cat02", "area")


def prefix_rollup(marts: DataFrame, municipalities: DataFrame, k: int = 10,
                  by_code: bool = False) -> DataFrame:
    """Small-area population summed to municipalities through the five-digit prefix.

    Grouped by prefecture and municipality name by default, so same-named
    areas of one prefecture merge; ``by_code`` groups by the code instead.
    """
    rows = _age_small_areas(marts).filter(F.col("cat01") == TOTAL_CATEGORY).select(
        F.substring("area", 1, 5).alias("_code"), "value"
    )
    # Municipalities are keyed by five-digit codes: under 100,000 rows.
    m = municipalities.select(F.col("area_code").alias("_code"), "pref_name",
                              "municipality_name")
    joined = rows.join(F.broadcast(m), "_code", "inner")
    keys = ["_code", "pref_name", "municipality_name"] if by_code else ["pref_name",
                                                                        "municipality_name"]
    out = joined.groupBy(*keys).agg(F.sum("value").alias("population"))
    return out.orderBy(F.desc_nulls_last("population"), "pref_name", "municipality_name").limit(
        k
    ).select("pref_name", "municipality_name", "population")


def household_share(marts: DataFrame, part: str = "0050", total: str = TOTAL_CATEGORY) -> DataFrame:
    """The share of one family type in the general households of every small area."""
    rows = marts.filter((F.col("topic") == "household") & (F.col("area_level") == "small_area") & F.col("cat01").isin(part, total))
    whole = F.col("cat01") == total
    per_area = rows.groupBy("area").agg(
        F.min(F.when(whole, F.col("area_name"))).alias("area_name"), F.max(whole).alias("_listed"),
        F.sum(F.when(whole, F.col("value"))).alias("households"),
        F.sum(F.when(F.col("cat01") == part, F.col("value"))).alias("part_households"))
    return per_area.filter("_listed").select(
        "area", "area_name", "households", "part_households", share_pct("part_households", "households").alias("pct"))


#: Shares of a small area's profile: topic, part and name; the whole is the topic's total.
PROFILE_SHARES = (("age", "0190", "pct_65plus"), ("household", "0050", "pct_couples_with_children"), ("housing", "0020", "pct_owned"))


def small_area_profiles(marts: DataFrame, boundary: DataFrame) -> DataFrame:
    """One profile per mapped small area from all census topics.

    Suppressed rows say nothing, so they are left out.  ``top_industry`` is the
    largest one above 0, of equal ones the smallest code.  Small areas without
    census rows keep NULLs; ``density`` is per km² and needs an area above 0.
    """
    figures = marts.filter(F.col("cat02") != SUPPRESSED).groupBy("area", "topic", "cat01").agg(F.sum("value").alias("value"))

    def figure(topic: str, category: str) -> F.Column:
        return F.max(F.when((F.col("topic") == topic) & (F.col("cat01") == category), F.col("value")))

    industry = (F.col("topic") == "industry") & (F.col("cat01") != TOTAL_CATEGORY) & (F.col("value") > 0)
    profile = figures.groupBy(F.col("area").alias("key_code")).agg(
        figure("age", TOTAL_CATEGORY).alias("population"),
        *[(100 * figure(topic, part) / F.nullif(figure(topic, TOTAL_CATEGORY), F.lit(0.0))).alias(name) for topic, part, name in PROFILE_SHARES],
        F.min_by("cat01", F.when(industry, F.struct(-F.col("value"), "cat01"))).alias("top_industry"))
    mapped = boundary.filter(F.length("key_code") > 2).groupBy("key_code").agg((F.sum("area_m2") / 1_000_000).alias("_km2"))
    density = F.when(F.col("_km2") > 0, F.col("population") / F.col("_km2"))
    return mapped.join(profile, "key_code", "left").select(
        "key_code", "population", density.alias("density"), *[name for _, _, name in PROFILE_SHARES], "top_industry")
