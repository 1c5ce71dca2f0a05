"""Area hierarchy, code-change sheets, the code crosswalk and the area checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regiostat.operators import areas as ar

CODE_COLS = ("area_code STRING, pref_code STRING, pref_name STRING, district_name STRING, "
             "municipality_name STRING, yomigana STRING, is_prefecture BOOLEAN")


def _codes(spark, rows):
    return spark.createDataFrame(
        [(c, c[:2], "甲県", d, m, None, c[2:] == "000") for c, d, m in rows], CODE_COLS)


HIERARCHY = [
    ("01000", None, None, "prefecture", None),
    ("01100", "甲市", None, "designated_city", "01100"),
    ("01101", "甲市", "東区", "ward", "01100"),
    ("01102", "甲市", "西区", "ward", "01100"),
    ("01201", None, "乙市", "municipality", "01201"),
    ("01300", "丙郡", None, "district", None),
    ("01301", "丙郡", "丁町", "municipality", "01301"),
    ("01400", "戊振興局", None, "district", None),
    ("01401", "戊振興局", "己村", "municipality", "01401"),
    ("13100", "特別区部", None, "district", None),
    ("13101", None, "千代田区", "municipality", "13101"),
]


def test_classification_and_pointers(spark):
    m = ar.classify_areas(_codes(spark, [(c, d, n) for c, d, n, _, _ in HIERARCHY]))
    got = {r.area_code: (r.area_kind, r.municipality_code) for r in m.collect()}
    assert got == {c: (k, p) for c, _, _, k, p in HIERARCHY}
    names = {r.area_code: (r.county_name, r.subprefecture_name, r.designated_city_name)
             for r in m.collect()}
    assert names["01301"] == ("丙郡", None, None)
    assert names["01401"] == (None, "戊振興局", None)
    assert names["01101"] == (None, None, "甲市")
    assert ar.unresolvable_codes(m).count() == 0
    assert ar.unsplit_district_names(m).count() == 0
    breaks = {(r.violation, r.area_code) for r in ar.hierarchy_breaks(m, n_top=1).collect()}
    assert breaks == set()


def test_area_codes_clean_names(spark):
    rows = spark.createDataFrame(
        [("01", "000", "01000", "甲県", None, None, "　", "こう"),
         ("01", "101", "01101", "甲県", " 甲市　", None, "東区 ", "　")],
        "ken_code STRING, sityouson_code STRING, tiiki_code STRING, ken_name STRING, "
        "sityouson_name1 STRING, sityouson_name2 STRING, sityouson_name3 STRING, yomigana STRING")
    got = [tuple(r) for r in ar.area_codes(rows).orderBy("area_code").collect()]
    assert got == [("01000", "01", "甲県", None, None, "こう", True),
                   ("01101", "01", "甲県", "甲市", "東区", None, False)]


def test_planted_pointer_and_hierarchy_faults(spark):
    def row(code, kind, pointer, district=None, is_muni=None):
        muni = kind in ("municipality", "designated_city") if is_muni is None else is_muni
        return (code, code[:2], "甲県", district, None, None, kind == "prefecture", kind, muni,
                None, None, None, pointer)

    cols = ("area_code STRING, pref_code STRING, pref_name STRING, district_name STRING, "
            "municipality_name STRING, yomigana STRING, is_prefecture BOOLEAN, area_kind STRING, "
            "is_municipality BOOLEAN, county_name STRING, subprefecture_name STRING, "
            "designated_city_name STRING, municipality_code STRING")
    m = spark.createDataFrame([
        row("01000", "prefecture", None),
        row("01201", "municipality", "01202"),          # points elsewhere
        row("01202", "municipality", "01202"),
        row("01101", "ward", None, "甲市"),              # ward without pointer or city
        row("01300", "district", "01300", "丙郡"),       # district with a pointer
        row("01102", "ward", "01300", "乙市"),           # ward pointing to a district
        row("01100", "designated_city", "01100", "丁市"),  # city without wards
        row("01301", "municipality", "01301", "戊郡"),    # district row missing
    ], cols)
    resolv = sorted((r.violation, r.area_code) for r in ar.unresolvable_codes(m).collect())
    assert resolv == [
        ("aggregate_row_has_municipality_code", "01300"),
        ("not_self_referencing", "01201"),
        ("points_to_non_municipality", "01102"),
        ("points_to_non_municipality", "01300"),
        ("ward_without_municipality_code", "01101"),
    ]
    breaks = sorted((r.violation, r.area_code, r.detail)
                    for r in ar.hierarchy_breaks(m, n_top=47).collect())
    assert breaks == [
        ("designated_city_without_ward", "01100", "丁市"),
        ("municipality_without_district", "01301", "戊郡"),
        ("prefecture_count_changed", "1", None),
        ("ward_without_designated_city", "01101", "甲市"),
        ("ward_without_designated_city", "01102", "乙市"),
    ]


def test_name_split_reports_unknown_suffix(spark):
    m = ar.classify_areas(_codes(spark, [("01500", "庚地方", None), ("13100", "特別区部", None),
                                         ("01300", "丙郡", None)]))
    assert [r.area_code for r in ar.unsplit_district_names(m).collect()] == ["01500"]


def test_column_rules(spark):
    df = spark.createDataFrame(
        [("01000", "prefecture"), ("01000", "ward"), (None, "municipality"), ("01200", "other"),
         ("01300", None)], "area_code STRING, area_kind STRING")
    got = sorted(
        (r.column_name, r.rule, r.value, r.failures)
        for r in ar.column_rule_failures(df, "m", unique=["area_code"],
                                         not_null=["area_code", "area_kind"],
                                         accepted={"area_kind": ar.AREA_KINDS}).collect()
    )
    assert got == [
        ("area_code", "not_null", None, 1),
        ("area_code", "unique", "01000", 2),
        ("area_kind", "accepted_values", "other", 1),
        ("area_kind", "not_null", None, 1),
    ]


# A made-up code-change sheet; U+3000 separates code and name.
SHEET = [
    (0, "title", None, "2024", None, None),
    (1, "都道府県", None, None, None, None),
    (2, "甲県", "301　丁町", "301　削除", "編入", "2008-07-01 00:00:00"),
    (3, None, "ていちょう", None, None, None),
    (4, None, "401　己村", "202　己市", "市制", "2010-01-01"),
    (5, None, None, None, "新設", "2012-04-01"),
    (6, None, "　", "103　南区", None, None),
]
SHEET_COLS = "file STRING, row_no BIGINT, c0 STRING, c1 STRING, c2 STRING, c3 STRING, c4 STRING"
PREFS = [("01000", "01", "甲県", None, None, None, True)]


def _sheet(spark, rows, file="a.xls"):
    return spark.createDataFrame([(file, *r) for r in rows], SHEET_COLS)


def test_change_sheet_fill_down(spark):
    codes = spark.createDataFrame(PREFS, CODE_COLS)
    got = [tuple(r) for r in ar.code_changes(_sheet(spark, SHEET), codes)
           .orderBy("effective_date", "new_code").collect()]
    assert got == [
        (dt.date(2008, 7, 1), "01", "甲県", "01301", "丁町", "01301", "削除", True, "編入"),
        (dt.date(2010, 1, 1), "01", "甲県", "01401", "己村", "01202", "己市", False, "市制"),
        (dt.date(2012, 4, 1), "01", "甲県", None, None, "01103", "南区", False, "新設"),
    ]


def test_fill_down_across_blocks_equals_one_pass(spark):
    rows = [(i, None if i % 3 else f"v{i}") for i in range(1, 40)]
    df = spark.createDataFrame([("f", i, v) for i, v in rows], "file STRING, n BIGINT, v STRING")
    small = {r.n: r.v_filled for r in ar.fill_down(df, "file", "n", ["v"], block_rows=4)
             .collect()}
    last, expected = None, {}
    for i, v in rows:
        last = v if v is not None else last
        expected[i] = last
    assert small == expected


@pytest.mark.parametrize("rows,prefs,message", [
    ([r for r in SHEET if r[0] != 1], PREFS, "without a header row"),
    (SHEET, [("02000", "02", "乙県", None, None, None, True)], "unknown prefecture"),
    ([r if r[0] != 4 else (4, None, "401　己村", "202　己市", "市制", "2010-13-45") for r in SHEET],
     PREFS, "unparsable date"),
])
def test_change_sheet_failures(spark, rows, prefs, message):
    codes = spark.createDataFrame(prefs, CODE_COLS)
    with pytest.raises(Exception, match=message):
        ar.code_changes(_sheet(spark, rows), codes).collect()


CHANGE_COLS = ("effective_date DATE, pref_code STRING, pref_name STRING, old_code STRING, "
               "old_name STRING, new_code STRING, new_name STRING, is_code_deleted BOOLEAN, "
               "reason STRING")


def _walk(records, as_of):
    """Brute-force crosswalk: follow successors one step at a time."""
    recs = [r for r in records if r[0] <= as_of]
    succ: dict[str, set] = {}
    for d, old, new, deleted in recs:
        if old and new and not deleted and old != new:
            succ.setdefault(old, set()).add(new)
    deleted = {old for d, old, new, dl in recs if dl and old}
    out = {}
    for start in {old for _, old, _, _ in recs if old}:
        cur, seen, steps = start, {start}, 0
        while True:
            nxt = succ.get(cur, set())
            if len(nxt) >= 2:
                out[start] = (None, steps, "split")
                break
            if len(nxt) == 1:
                n = next(iter(nxt))
                if n in seen:
                    out[start] = (None, steps + 1, "cycle")
                    break
                cur, steps = n, steps + 1
                seen.add(cur)
                continue
            out[start] = (None, steps, "dead_end") if cur in deleted else (cur, steps, "resolved")
            break
    return out


def test_crosswalk_matches_brute_force(spark):
    d = dt.date(2010, 1, 1)
    late = dt.date(2030, 1, 1)
    records = [
        (d, "01001", "01002", False), (d, "01002", "01003", False),      # chain
        (d, "01010", "01011", False), (d, "01010", "01012", False),      # split
        (d, "01020", "01021", False), (d, "01021", "01020", False),      # cycle
        (d, "01030", "01031", False), (d, "01031", "01031", True),       # dead end
        (d, "01040", "01040", True),                                     # deleted start
        (d, "01050", "01050", False),                                    # renamed in place
        (d, "01060", "01061", False), (d, "01060", "01061", False),      # repeated edge
        (late, "01003", "01004", False),                                 # after as_of
        (d, None, "01070", False),                                       # new area
        (d, "02001", "02002", False), (d, "02002", "02003", False),      # a way into a cycle of three
        (d, "02003", "02004", False), (d, "02004", "02005", False), (d, "02005", "02003", False),
        *((d, f"03{k:03}", f"03{k + 1:03}", False) for k in range(70)),  # a long chain
    ]
    changes = spark.createDataFrame(
        [(day, "01", "甲県", old, None, new, None, dl, None) for day, old, new, dl in records],
        CHANGE_COLS)
    got = {r.old_code: (r.final_code, r.steps, r.status)
           for r in ar.code_crosswalk(changes, "2025-12-31").collect()}
    assert got == _walk(records, dt.date(2025, 12, 31))
    assert got["01001"] == ("01003", 2, "resolved")
    assert got["01030"] == (None, 1, "dead_end")
    assert (got["01020"], got["02001"], got["03000"]) == ((None, 2, "cycle"), (None, 5, "cycle"), ("03070", 70, "resolved"))


def test_counted_municipalities_skip_wards(spark):
    m = ar.classify_areas(_codes(spark, [(c, d, n) for c, d, n, _, _ in HIERARCHY]))
    got = sorted(r.area for r in ar.counted_municipalities(m).collect())
    assert got == ["01100", "01201", "01301", "01401", "13101"]
    assert m.filter(F.col("area_kind") == "ward").count() == 2
