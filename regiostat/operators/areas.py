"""Area codes, the administrative hierarchy, code changes and their checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiostat.functions.text import clean_text, leading_code, trailing_name
from regiostat.session import ensure_checkpoint_dir

AREA_KINDS = ("prefecture", "designated_city", "ward", "district", "municipality")

# District-name suffixes: county, subprefecture (two spellings), designated city.
COUNTY_SUFFIX = "郡"
SUBPREFECTURE_SUFFIXES = ("振興局", "支庁")
CITY_SUFFIX = "市"
# District names that no suffix rule needs to classify (Tokyo's special wards).
NAME_SPLIT_EXEMPT = ("特別区部",)

# The header cell of a code-change sheet, and the mark of a deleted code.
CHANGE_SHEET_HEADER = "都道府県"
DELETED_MARK = "削除"


def area_codes(rows: DataFrame) -> DataFrame:
    """Clean typed area-code rows from the raw standard area-code list."""
    return rows.select(
        F.col("tiiki_code").alias("area_code"),
        F.col("ken_code").alias("pref_code"),
        F.col("ken_name").alias("pref_name"),
        clean_text("sityouson_name1").alias("district_name"),
        clean_text("sityouson_name3").alias("municipality_name"),
        clean_text("yomigana").alias("yomigana"),
        F.col("sityouson_code").eqNullSafe("000").alias("is_prefecture"),
    )


MUNICIPALITY_COLUMNS = (
    "area_code", "pref_code", "pref_name", "district_name", "municipality_name", "yomigana",
    "is_prefecture", "area_kind", "is_municipality", "county_name", "subprefecture_name",
    "designated_city_name", "municipality_code",
)


def classify_areas(codes: DataFrame) -> DataFrame:
    """Area kind of every code, suffix-split district names and the municipality pointer.

    A ward points to the designated city of the same prefecture and district
    name (one row per such city); municipalities and designated cities point
    to themselves; prefecture and district rows get NULL.
    """
    district = F.coalesce(F.col("district_name"), F.lit(""))
    kind = (
        F.when(F.col("is_prefecture"), "prefecture")
        .when(F.col("municipality_name").isNull() & district.endswith(CITY_SUFFIX),
              "designated_city")
        .when(F.col("municipality_name").isNull(), "district")
        .when(district.endswith(CITY_SUFFIX), "ward")
        .otherwise("municipality")
    )
    dn = F.col("district_name")
    classified = codes.select(
        *codes.columns,
        kind.alias("area_kind"),
        F.when(dn.endswith(COUNTY_SUFFIX), dn).alias("county_name"),
        F.when(dn.endswith(SUBPREFECTURE_SUFFIXES[0]) | dn.endswith(SUBPREFECTURE_SUFFIXES[1]),
               dn).alias("subprefecture_name"),
        F.when(dn.endswith(CITY_SUFFIX), dn).alias("designated_city_name"),
    )
    cities = classified.filter(F.col("area_kind") == "designated_city").select(
        F.col("pref_code").alias("_c_pref"),
        F.col("district_name").alias("_c_district"),
        F.col("area_code").alias("_c_code"),
    )
    # Area codes have five digits, so the designated cities are far fewer than
    # 100,000 rows and the self join broadcasts them.
    cond = (
        (F.col("area_kind") == "ward")
        & (F.col("pref_code") == F.col("_c_pref"))
        & (F.col("district_name") == F.col("_c_district"))
    )
    joined = classified.join(F.broadcast(cities), cond, "left")
    is_muni = F.col("area_kind").isin("municipality", "designated_city")
    return joined.select(
        "area_code", "pref_code", "pref_name", "district_name", "municipality_name", "yomigana",
        "is_prefecture", "area_kind", is_muni.alias("is_municipality"), "county_name",
        "subprefecture_name", "designated_city_name",
        F.when(F.col("area_kind") == "ward", F.col("_c_code"))
        .when(is_muni, F.col("area_code"))
        .alias("municipality_code"),
    )


def counted_municipalities(municipalities: DataFrame) -> DataFrame:
    """Area codes counted as one municipality each (designated cities once)."""
    return municipalities.filter(F.col("is_municipality")).select(
        F.col("area_code").alias("area")
    ).distinct()


def unresolvable_codes(m: DataFrame) -> DataFrame:
    """Rows whose municipality pointer is wrong or missing, by violation."""
    out = ["violation", "area_code", "municipality_code"]
    not_self = m.filter(
        F.col("is_municipality") & ~F.col("municipality_code").eqNullSafe(F.col("area_code"))
    ).select(F.lit("not_self_referencing").alias("violation"), "area_code", "municipality_code")
    ward_null = m.filter(
        (F.col("area_kind") == "ward") & F.col("municipality_code").isNull()
    ).select(F.lit("ward_without_municipality_code").alias("violation"), "area_code",
             "municipality_code")
    aggregate = m.filter(
        F.col("area_kind").isin("prefecture", "district") & F.col("municipality_code").isNotNull()
    ).select(F.lit("aggregate_row_has_municipality_code").alias("violation"), "area_code",
             "municipality_code")
    targets = m.filter(F.col("is_municipality")).select(F.col("area_code").alias("_t")).distinct()
    dangling = (
        m.filter(F.col("municipality_code").isNotNull())
        .join(F.broadcast(targets), F.col("municipality_code") == F.col("_t"), "left_anti")
        .select(F.lit("points_to_non_municipality").alias("violation"), "area_code",
                "municipality_code")
    )
    return not_self.unionByName(ward_null).unionByName(aggregate).unionByName(dangling).select(
        *out
    )


def hierarchy_breaks(m: DataFrame, n_top: int = 47) -> DataFrame:
    """Broken links in the area hierarchy and an unexpected prefecture count."""
    def of_kind(kind: str, alias: str) -> DataFrame:
        return m.filter(F.col("area_kind") == kind).select(
            F.col("pref_code").alias(f"{alias}_pref"),
            F.col("district_name").alias(f"{alias}_district"),
        ).distinct()

    def orphans(kind: str, parent_kind: str, violation: str, extra=None) -> DataFrame:
        rows = m.filter(F.col("area_kind") == kind)
        if extra is not None:
            rows = rows.filter(extra)
        parents = of_kind(parent_kind, "_p")
        cond = (F.col("pref_code") == F.col("_p_pref")) & (
            F.col("district_name") == F.col("_p_district")
        )
        return rows.join(F.broadcast(parents), cond, "left_anti").select(
            F.lit(violation).alias("violation"), "area_code",
            F.col("district_name").alias("detail"),
        )

    prefectures = (
        m.filter(F.col("area_kind") == "prefecture")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") != n_top)
        .select(
            F.lit("prefecture_count_changed").alias("violation"),
            F.col("n").cast("string").alias("area_code"),
            F.lit(None).cast("string").alias("detail"),
        )
    )
    return (
        orphans("ward", "designated_city", "ward_without_designated_city")
        .unionByName(orphans("designated_city", "ward", "designated_city_without_ward"))
        .unionByName(
            orphans("municipality", "district", "municipality_without_district",
                    F.col("district_name").isNotNull())
        )
        .unionByName(prefectures)
    )


def unsplit_district_names(m: DataFrame, exempt: Sequence[str] = NAME_SPLIT_EXEMPT) -> DataFrame:
    """Rows whose district name matches no suffix rule and is not exempt."""
    dn = F.col("district_name")
    matched = dn.endswith(COUNTY_SUFFIX) | dn.endswith(CITY_SUFFIX)
    for s in SUBPREFECTURE_SUFFIXES:
        matched = matched | dn.endswith(s)
    return m.filter(dn.isNotNull() & ~matched & ~dn.isin(*exempt)).select(
        "area_code", "district_name"
    )


def column_rule_failures(df: DataFrame, model: str, unique=(), not_null=(),
                         accepted: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Failures of declared unique, not-null and accepted-values rules.

    Unique: one row per repeated value with its count.  Not null: one row with
    value NULL and the NULL count, when there are any.  Accepted values: one
    row per other non-NULL value with its count.
    """
    parts = []
    for c in unique:
        parts.append(
            df.filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("failures")).filter(F.col("failures") > 1)
            .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("unique").alias("rule"), "value", "failures")
        )
    for c in not_null:
        parts.append(
            df.filter(F.col(c).isNull()).agg(F.count(F.lit(1)).alias("failures"))
            .filter(F.col("failures") > 0)
            .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("not_null").alias("rule"), F.lit(None).cast("string").alias("value"),
                    "failures")
        )
    for c, values in (accepted or {}).items():
        parts.append(
            df.filter(F.col(c).isNotNull() & ~F.col(c).isin(*values))
            .groupBy(F.col(c).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .select(F.lit(model).alias("model"), F.lit(c).alias("column_name"),
                    F.lit("accepted_values").alias("rule"), "value", "failures")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Code-change sheets


def fill_down(df: DataFrame, partition: str, order: str, columns: Sequence[str],
              block_rows: int = 100_000) -> DataFrame:
    """Carry the last non-NULL value of each column down, per partition in order.

    The scan is done in blocks of ``block_rows`` consecutive order values, so
    one huge partition (a single long sheet) is spread over many tasks: each
    block fills down locally, a small per-block table carries the last value
    of all earlier blocks into the next, and the two are combined.  Each
    output column is named ``<column>_filled``.
    """
    block = F.floor(F.col(order) / F.lit(block_rows)).alias("_block")
    blocked = df.withColumn("_block", block)
    local_w = (
        Window.partitionBy(partition, "_block").orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local = blocked.select(
        *blocked.columns,
        *[F.last(c, ignorenulls=True).over(local_w).alias(f"_local_{c}") for c in columns],
    )
    # Last non-NULL value of each block, then of all earlier blocks.
    per_block = blocked.groupBy(partition, "_block").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_blk_{c}")
          for c in columns]
    )
    carry_w = (
        Window.partitionBy(partition).orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = per_block.select(
        partition, "_block",
        *[F.last(f"_blk_{c}", ignorenulls=True).over(carry_w).alias(f"_carry_{c}")
          for c in columns],
    )
    joined = local.join(carry, [partition, "_block"], "left")
    return joined.select(
        *df.columns,
        *[F.coalesce(f"_local_{c}", f"_carry_{c}").alias(f"{c}_filled") for c in columns],
    )


CHANGE_COLUMNS = (
    "effective_date", "pref_code", "pref_name", "old_code", "old_name", "new_code", "new_name",
    "is_code_deleted", "reason",
)


def code_changes(sheet_rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Dated old-code to new-code records from numbered code-change sheet cells.

    Per sheet, rows up to the first header row are dropped; prefecture, reason
    and date carry down; a row is a record when its new-code cell holds a
    digit.  A sheet without a header, an unknown prefecture name or an
    unparsable date fails the job when the rows are evaluated.
    """
    cleaned = sheet_rows.select(
        "file", "row_no", *[clean_text(f"c{i}").alias(f"c{i}") for i in range(5)]
    )
    headers = cleaned.filter(F.col("c0") == CHANGE_SHEET_HEADER).groupBy("file").agg(
        F.min("row_no").alias("_header")
    )
    files = cleaned.select("file").distinct()
    checked = files.join(headers, "file", "left").select(
        "file",
        F.when(F.col("_header").isNull(),
               F.raise_error(F.concat(F.lit("code-change sheet without a header row: "),
                                      F.col("file"))))
        .otherwise(F.col("_header")).alias("_header"),
    )
    body = cleaned.join(checked, "file", "inner").filter(
        F.col("row_no") > F.col("_header")
    ).drop("_header")
    filled = fill_down(body, "file", "row_no", ["c0", "c3", "c4"])
    records = filled.filter(F.col("c2").rlike(r"(?U)\d"))
    # Prefecture rows of the code list: two-digit codes, at most 100 rows.
    prefs = codes.filter(F.col("is_prefecture")).select(
        F.col("pref_name").alias("_pname"), F.col("pref_code").alias("_pcode")
    ).distinct()
    with_pref = records.join(F.broadcast(prefs), F.col("c0_filled") == F.col("_pname"), "left")
    pref_code = F.when(
        F.col("_pcode").isNull(),
        F.raise_error(F.concat(F.lit("unknown prefecture name in code-change sheet: "),
                               F.coalesce(F.col("c0_filled"), F.lit("NULL")))),
    ).otherwise(F.col("_pcode"))
    date_text = F.substring(F.col("c4_filled"), 1, 10)
    date = F.try_to_timestamp(date_text, F.lit("yyyy-MM-dd")).cast("date")
    effective = F.when(
        date_text.isNotNull() & date.isNull(),
        F.raise_error(F.concat(F.lit("unparsable date in code-change sheet: "), date_text)),
    ).otherwise(date)
    old_code, new_code = leading_code("c1"), leading_code("c2")
    new_name = trailing_name("c2")
    return with_pref.select(
        effective.alias("effective_date"),
        pref_code.alias("pref_code"),
        F.col("c0_filled").alias("pref_name"),
        F.when(old_code.isNotNull(), F.concat(pref_code, old_code)).alias("old_code"),
        trailing_name("c1").alias("old_name"),
        F.when(new_code.isNotNull(), F.concat(pref_code, new_code)).alias("new_code"),
        new_name.alias("new_name"),
        F.coalesce(new_name.startswith(DELETED_MARK), F.lit(False)).alias("is_code_deleted"),
        F.col("c3_filled").alias("reason"),
    )


def _follow(links: DataFrame) -> DataFrame:
    """Where following ``links`` (``code``, ``at``, ``steps``) ends, with the steps to there and the ``least`` code on the way.

    Every code jumps to where its target has got to, so jumps double each round.
    Codes whose target is no ``code`` have arrived.  Those that lead into a cycle
    never arrive; once jumps are longer than there are codes, all of them are on it.
    """
    ways = links.withColumn("least", F.col("code")).withColumn("arrived", F.lit(False)).checkpoint()
    reach, codes = 1, ways.count()
    while True:
        onward = ways.select(*[F.col(c).alias(f"_{c}") for c in ("code", "at", "steps", "least")])
        ways = ways.join(onward, F.col("at") == F.col("_code"), "left").select(
            "code", F.coalesce("_at", "at").alias("at"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.least("least", "_least").alias("least"), F.col("_code").isNull().alias("arrived")).checkpoint()
        reach *= 2
        if reach >= codes or ways.filter(~F.col("arrived")).isEmpty():
            return ways


def code_crosswalk(changes: DataFrame, as_of: str) -> DataFrame:
    """Resolve every old code to its current successor by following code changes.

    Edges are distinct (old, new) pairs of non-deleted records up to ``as_of``.
    A walk stops at a split (two or more successors), a cycle (a code met
    before on the walk) or a code without edges: dead end if that code was
    deleted, else resolved to it.  ``steps`` counts the edges followed, with the
    one that leads back to a code met before.
    """
    ensure_checkpoint_dir(changes.sparkSession)
    # The records are read by several steps below; checkpointing them once keeps
    # the sheet parsing from running again for each.
    recs = changes.filter(F.col("effective_date") <= F.to_date(F.lit(as_of))).select(
        "old_code", "new_code", "is_code_deleted").filter(F.col("old_code").isNotNull()).checkpoint()
    moved = F.col("new_code").isNotNull() & ~F.col("is_code_deleted") & (F.col("new_code") != F.col("old_code"))
    codes = recs.groupBy(F.col("old_code").alias("code")).agg(
        F.countDistinct(F.when(moved, F.col("new_code"))).alias("successors"), F.min(F.when(moved, F.col("new_code"))).alias("at"),
        F.max("is_code_deleted").alias("deleted"))
    links = codes.filter("successors = 1").select("code", "at", F.lit(1).alias("steps"))
    ways = _follow(links)
    on_cycle = ways.filter(~F.col("arrived")).select(F.col("at").alias("code")).distinct()
    if not on_cycle.isEmpty():
        # Codes that lead to a cycle end where they meet it, and go once round from there.
        round_trips = ways.join(on_cycle, "code", "left_semi").select("code", "least")
        round_trips = round_trips.join(round_trips.groupBy("least").agg(F.count("*").alias("around")), "least").select("code", "around")
        ways = _follow(links.join(on_cycle, "code", "left_anti")).select("code", "at", "steps").union(
            on_cycle.select("code", F.col("code").alias("at"), F.lit(0).alias("steps")))
        ways = ways.join(round_trips.withColumnRenamed("code", "at"), "at", "left")
    else:
        ways = ways.withColumn("around", F.lit(None).cast("long"))
    ends = codes.select(F.col("code").alias("end"), "successors", "deleted")
    walks = codes.select("code").join(ways.select("code", "at", "steps", "around"), "code", "left").withColumn("end", F.coalesce("at", "code")).join(ends, "end", "left")
    status = (F.when(F.col("around").isNotNull(), "cycle").when(F.col("successors") > 1, "split")
              .when(F.coalesce("deleted", F.lit(False)), "dead_end").otherwise("resolved"))
    return walks.select(
        F.col("code").alias("old_code"), F.when(status == "resolved", F.col("end")).alias("final_code"),
        (F.coalesce("steps", F.lit(0)) + F.coalesce("around", F.lit(0))).cast("int").alias("steps"), status.alias("status"))


def series_across_mergers(facts: DataFrame, walks: DataFrame, codes: DataFrame) -> DataFrame:
    """Facts (``area``, ``year``, ``value``) under the codes of their time, summed under today's codes.

    ``walks`` tells where each old code ends.  A code that ends nowhere keeps its
    facts and says why in ``status``; ``reported`` and ``with_value`` tell from
    how many codes a sum was due and had a value.
    """
    joined = facts.join(walks.select(F.col("old_code").alias("area"), "final_code", F.col("status").alias("_walk")), "area", "left")
    moved = joined.select(
        F.coalesce("final_code", "area").alias("area"), "year", "value", F.col("area").alias("_code"),
        F.when(F.col("final_code").isNull(), F.col("_walk")).alias("_open"),
    ).groupBy("area", "year").agg(
        F.sum("value").alias("value"), F.countDistinct("_code").alias("reported"),
        F.countDistinct(F.when(F.col("value").isNotNull(), F.col("_code"))).alias("with_value"), F.max("_open").alias("_open"))
    listed = codes.select(F.col("area_code").alias("area"), F.lit("current").alias("_listed")).distinct()
    return moved.join(listed, "area", "left").select(
        "area", "year", "value", "reported", "with_value", F.coalesce("_open", "_listed", F.lit("unlisted")).alias("status"))
