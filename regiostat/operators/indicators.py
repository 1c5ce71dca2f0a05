"""Indicator cubes: staging, the item lookup, labelled marts and coverage.

The 22 indicator tables share one layout, so they are kept as one stacked
table tagged by ``table_name``; every operator works on all of them at once
and ``table_name`` stays a partition column for pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import first_year, meta_name, plain_number
from regiostat.operators.merge import keys_present, latest_per_key

INDICATOR_KEY = ("table_name", "tab", "cat01", "area", "time")

# The indicator system's survey code; its tables feed the item lookup.
INDICATOR_SURVEY = "00200502"

# The 22 indicator tables: eleven domains, each for prefectures and municipalities.
INDICATOR_DOMAINS = (
    "a_population", "b_land", "c_economy", "d_administration", "e_education", "f_labor",
    "g_culture", "h_housing", "i_health", "j_welfare", "k_safety",
)
INDICATOR_TABLES = tuple(
    f"{d[0]}_{level}_{d[2:]}" for level in ("pref", "municipal") for d in INDICATOR_DOMAINS
)

# Table IDs of the 22 tables: prefecture tables 0000010101-0000010111 and
# municipal tables 0000020201-0000020211.
INDICATOR_TABLE_IDS = tuple(f"00000101{n:02d}" for n in range(1, 12)) + tuple(
    f"00000202{n:02d}" for n in range(1, 12)
)

NON_ITEM_CLASSES = ("tab", "area", "time")


def stack_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """Per-table frames of one layout stacked into one table tagged by ``table_name``."""
    stacked = None
    for name, df in frames.items():
        tagged = df.select(F.lit(name).alias("table_name"), *df.columns)
        stacked = tagged if stacked is None else stacked.unionByName(tagged)
    return stacked


#: What the labelled indicator tables need of an observation besides its key.
STAGED_COLUMNS = ("item_name", "area_name", "time_name", "unit", "value")


def current_indicators(landed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The indicator store as a merge of every landed row, with ``columns`` besides the key if given.

    One row per key (table_name, tab, cat01, area, time): the greatest load_id,
    then the greatest row_id.  Rows with a NULL key column are left out.
    """
    return latest_per_key(keys_present(landed, INDICATOR_KEY), INDICATOR_KEY, columns=columns)


def with_labels(landed: DataFrame) -> DataFrame:
    """The names in the dimension metadata as columns, which are shorter to merge than the metadata."""
    return landed.withColumns({
        "item_name": meta_name("cat01_metadata"), "area_name": meta_name("area_metadata"), "time_name": meta_name("time_metadata"),
    })


def stage_indicators(current: DataFrame) -> DataFrame:
    """Labels from the dimension metadata, the year and the numeric value."""
    current = current if "time_name" in current.columns else with_labels(current)
    time_name = F.col("time_name")
    return current.select(
        "table_name",
        "cat01",
        "item_name",
        "area",
        "area_name",
        time_name.alias("time_name"),
        first_year(time_name).alias("year"),
        "unit",
        plain_number("value").alias("value"),
    )


def item_lookup(members: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per item code of the indicator system's tables.

    ``members`` are current dimension members; ``tables`` are staged listing
    rows (``id``, ``stat_code``).  Name and unit come from the member of the
    smallest table id, then the smallest class id, skipping NULLs ('' is a
    value).  The parent of a code longer than five characters is its first
    five, whether or not that code exists.
    """
    ids = tables.filter(F.col("stat_code") == INDICATOR_SURVEY).select(
        F.col("id").alias("stats_data_id")
    ).distinct()
    items = members.filter(~F.col("class_id").isin(*NON_ITEM_CLASSES)).join(
        ids, "stats_data_id", "left_semi"
    )
    rank = F.struct("stats_data_id", "class_id")
    return items.groupBy("item_code").agg(
        F.min_by("item_name", F.when(F.col("item_name").isNotNull(), rank)).alias("item_name"),
        F.min_by("unit", F.when(F.col("unit").isNotNull(), rank)).alias("unit"),
    ).select(
        "item_code",
        "item_name",
        "unit",
        F.when(F.length("item_code") > 5, F.substring("item_code", 1, 5)).alias("parent_code"),
    )


def indicator_mart(staged: DataFrame, lookup: DataFrame) -> DataFrame:
    """Labelled indicator rows: the staged rows left-joined to the unique lookup.

    The lookup's name and unit win when non-NULL; ``cat01_parent`` is its
    parent code.  The lookup is unique per item, so the row count is unchanged.
    """
    lk = lookup.select(
        F.col("item_code").alias("_item"),
        F.col("item_name").alias("_lk_name"),
        F.col("unit").alias("_lk_unit"),
        F.col("parent_code").alias("_lk_parent"),
    )
    joined = staged.join(lk, staged["cat01"] == lk["_item"], "left")
    return joined.select(
        "table_name",
        "cat01",
        F.coalesce("_lk_name", "item_name").alias("item_name"),
        F.col("_lk_parent").alias("cat01_parent"),
        "area",
        "area_name",
        "time_name",
        "year",
        F.coalesce("_lk_unit", "unit").alias("unit"),
        "value",
    )


def series_coverage(mart: DataFrame) -> DataFrame:
    """First year, last year and number of years with a value per table and item.

    Years are pooled over areas.  One aggregation over the stacked table with
    partial aggregation before the shuffle.
    """
    return (
        mart.filter(F.col("value").isNotNull() & F.col("year").isNotNull())
        .groupBy("table_name", "cat01")
        .agg(
            F.min("item_name").alias("item_name"),
            F.min("year").alias("min_year"),
            F.max("year").alias("max_year"),
            F.countDistinct("year").alias("year_count"),
        )
    )


def flag_sparse_series(coverage: DataFrame) -> DataFrame:
    """Flags series that skip years and series published only every five years."""
    span = F.col("max_year") - F.col("min_year")
    return coverage.select(
        "table_name", "cat01", "item_name", "min_year", "max_year", "year_count",
        (F.col("year_count") < span + 1).alias("has_gap"),
        (F.col("year_count") * 4 < span).alias("five_yearly"),
    )


def rows_of(mart: DataFrame, table_name: str, item: str | None = None) -> DataFrame:
    """Rows of one indicator table (and item)."""
    df = mart.filter(F.col("table_name") == table_name)
    return df if item is None else df.filter(F.col("cat01") == item)


def latest_year_ranking(rows: DataFrame, k: int = 10, exclude_area_name: str | None = "全国",
                        allowed_areas: DataFrame | None = None) -> DataFrame:
    """Top ``k`` areas by value in the item's latest year.

    The latest year is the greatest non-NULL year of the rows, NULL-valued rows
    included.  Per area the greatest value; NULL values last, ties by area.
    ``allowed_areas`` (column ``area``) restricts the candidates.
    """
    latest = rows.filter(F.col("year").isNotNull()).agg(F.max("year").alias("_latest"))
    cands = rows.join(F.broadcast(latest), F.col("year") == F.col("_latest"), "inner")
    if exclude_area_name is not None:
        cands = cands.filter(~F.col("area_name").eqNullSafe(exclude_area_name))
    if allowed_areas is not None:
        cands = cands.join(allowed_areas, "area", "left_semi")
    per_area = cands.groupBy("area").agg(
        F.min("area_name").alias("area_name"),
        F.max("year").alias("year"),
        F.max("value").alias("value"),
    )
    return ranked_top(per_area, k, [F.desc_nulls_last("value"), F.asc("area")]).select(
        "rank", "area", "area_name", "year", "value"
    )


def ranked_top(df: DataFrame, k: int, order) -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``limit`` after ``orderBy`` plans as a top-k per partition, so only k rows
    per task reach the final merge; numbering those k rows is then trivial.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def indicator_trend(rows: DataFrame, national_name: str = "全国") -> DataFrame:
    """Per year: the national value and the sum over the other areas."""
    is_nat = F.col("area_name").eqNullSafe(national_name)
    return (
        rows.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.max(F.when(is_nat, F.col("value"))).alias("national"),
            F.sum(F.when(~is_nat, F.col("value"))).alias("prefecture_sum"),
        )
    )


def area_latest_year(rows: DataFrame) -> DataFrame:
    """Per area, the last year with a non-NULL value."""
    return (
        rows.filter(F.col("value").isNotNull() & F.col("year").isNotNull())
        .groupBy("area")
        .agg(F.max("year").alias("latest_year"))
    )


def item_hierarchy_slice(rows: DataFrame, parent: str | None = None) -> DataFrame:
    """Top-level items (``parent`` None) or the sub-items of one parent."""
    cond = F.col("cat01_parent").isNull() if parent is None else F.col("cat01_parent") == parent
    return rows.filter(cond).select("cat01", "item_name").distinct()


def hierarchy_additivity(mart: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Compare each parent value with the sum of its sub-items.

    One row per (table, parent, area, period) with at least one sub-item row.
    Status: no_parent, no_children, partition (equal within tolerance), subset
    (parent larger) or exceeds.
    """
    # Each row counts once for its parent and, if its code can be one, once as a parent: codes of parents have five characters.
    roles = F.array(F.struct(F.col("cat01_parent").alias("cat01_parent"), F.lit(True).alias("child")), F.struct(F.col("cat01").alias("cat01_parent"), F.lit(False).alias("child")))
    rows = mart.select("table_name", "area", "time_name", "value", F.inline(F.filter(
        roles, lambda r: r["cat01_parent"].isNotNull() & (r["child"] | (F.length(r["cat01_parent"]) == 5)))))
    joined = rows.groupBy("table_name", "cat01_parent", "area", "time_name").agg(
        F.max("child").alias("_has_child"), F.sum(F.when(F.col("child"), F.col("value"))).alias("children_sum"),
        F.max(F.when(~F.col("child"), F.col("value"))).alias("parent_value")).filter("_has_child")
    diff = F.col("parent_value") - F.col("children_sum")
    tol = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs("parent_value"))
    status = (
        F.when(F.col("parent_value").isNull(), "no_parent")
        .when(F.col("children_sum").isNull(), "no_children")
        .when(F.abs(diff) <= tol, "partition")
        .when(diff > 0, "subset")
        .otherwise("exceeds")
    )
    return joined.select(
        "table_name", "cat01_parent", "area", "time_name", "parent_value", "children_sum",
        diff.alias("diff"), status.alias("status"),
    )


def fanout_report(staged: DataFrame, mart: DataFrame) -> DataFrame:
    """Tables whose row count differs between the staged rows and the mart."""
    s = staged.groupBy("table_name").agg(F.count(F.lit(1)).alias("staged_rows"))
    m = mart.groupBy("table_name").agg(F.count(F.lit(1)).alias("mart_rows"))
    j = s.join(m, "table_name", "full")
    return j.select(
        "table_name",
        F.coalesce("staged_rows", F.lit(0)).alias("staged_rows"),
        F.coalesce("mart_rows", F.lit(0)).alias("mart_rows"),
    ).filter(F.col("staged_rows") != F.col("mart_rows"))


def coverage_out_of_bounds() -> Column:
    """Whether a coverage row has a NULL or inverted year bound, or no years."""
    return (F.col("min_year").isNull() | F.col("max_year").isNull()
            | (F.col("min_year") > F.col("max_year")) | (F.col("year_count") < 1))


def coverage_bound_violations(coverage: DataFrame) -> DataFrame:
    """Coverage rows with a NULL or inverted year bound, or no years."""
    return coverage.filter(coverage_out_of_bounds()).select("table_name", "cat01", "min_year", "max_year", "year_count")
