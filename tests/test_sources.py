"""Payload parsers, release-page links, archives, GML and NDJSON on hand-made inputs."""

from __future__ import annotations

import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from regiostat.session import new_table_path
from regiostat.sources import payloads
from regiostat.sources.archives import unpack_archives
from regiostat.sources.ndjson import ndjson_roundtrip


def _listing(status, tables, next_key=None):
    inf = {"RESULT_INF": {"FROM_NUMBER": 1, "TO_NUMBER": 2}, "TABLE_INF": tables}
    if next_key is not None:
        inf["RESULT_INF"]["NEXT_KEY"] = next_key
    return json.dumps({"GET_STATS_LIST": {"RESULT": {"STATUS": status}, "DATALIST_INF": inf}},
                      ensure_ascii=False)


TABLE_A = {"@id": "0000010101", "STAT_NAME": {"@code": "00200502", "$": "体系"},
           "TITLE": {"@no": "A", "$": "人口"}, "SMALL_AREA": 0}
TABLE_B = {"@id": "0000010102", "STAT_NAME": {"@code": "00200502", "$": "体系"},
           "TITLE": "自然環境", "SMALL_AREA": 0}


# The listing, metadata and data responses below are made up for the tests.


def test_listing_entry_object_or_list(spark):
    responses = spark.createDataFrame(
        [("r1", 1, _listing(0, [TABLE_A, TABLE_B], 3)), ("r1", 3, _listing(2, TABLE_A))],
        "request_id STRING, start_position BIGINT, body STRING")
    rows = sorted((r.start_position, r.aid, r.title, r.title__x, r.title__ano)
                  for r in payloads.listing_rows(responses).collect())
    assert rows == [(1, "0000010101", None, "人口", "A"), (1, "0000010102", "自然環境", None, None),
                    (3, "0000010101", None, "人口", "A")]


def test_listing_bad_status_fails(spark):
    responses = spark.createDataFrame([("r1", 1, _listing(1, []))],
                                      "request_id STRING, start_position BIGINT, body STRING")
    with pytest.raises(Exception, match="error status 1"):
        payloads.listing_rows(responses).collect()


def test_page_chain_flags_a_key_that_does_not_advance(spark):
    responses = spark.createDataFrame(
        [("r1", 1, _listing(0, [TABLE_A], 3)), ("r1", 3, _listing(0, [TABLE_B], 3)),
         ("r2", 1, _listing(0, [TABLE_A], 2)), ("r2", 5, _listing(0, [TABLE_B]))],
        "request_id STRING, start_position BIGINT, body STRING")
    got = {(r.request_id, r.start_position): (r.advances, r.matches_next)
           for r in payloads.page_chain_audit(responses).collect()}
    assert got == {("r1", 1): (True, True), ("r1", 3): (False, True),
                   ("r2", 1): (True, False), ("r2", 5): (True, True)}


def _meta(status, classes):
    body = {"GET_META_INFO": {"RESULT": {"STATUS": status}}}
    if classes is not None:
        body["GET_META_INFO"]["METADATA_INF"] = {"CLASS_INF": {"CLASS_OBJ": classes}}
    return json.dumps(body, ensure_ascii=False)


def test_members_skip_failures_and_empty_classes(spark):
    classes = [
        {"@id": "tab", "@name": "表章項目", "CLASS": {"@code": "001", "@name": "数値"}},
        {"@id": "cat01", "@name": "項目", "@description": "説明",
         "CLASS": [{"@code": "A1101", "@name": "総人口", "@level": "1", "@unit": "人"},
                   {"@code": "A110101", "@name": "男", "@parentCode": "A1101"}]},
        {"@id": "cat02", "@name": "空"},
    ]
    responses = spark.createDataFrame(
        [("0000010101", _meta(0, classes)), ("0000010102", _meta(1, None))],
        "stats_data_id STRING, body STRING")
    rows = sorted(tuple(r) for r in payloads.member_rows(responses).collect())
    assert rows == [
        ("0000010101", "cat01", "項目", "説明", "A1101", "総人口", "1", "人", "", ""),
        ("0000010101", "cat01", "項目", "説明", "A110101", "男", "", "", "A1101", ""),
        ("0000010101", "tab", "表章項目", "", "001", "数値", "", "", "", ""),
    ]


def test_cube_rows_attach_member_metadata(spark):
    body = {"GET_STATS_DATA": {"RESULT": {"STATUS": 0}, "STATISTICAL_DATA": {
        "TABLE_INF": {"@id": "x", "TITLE": "large block that is never read"},
        "CLASS_INF": {"CLASS_OBJ": [
            {"@id": "tab", "CLASS": {"@code": "1", "@name": "値", "@level": ""}},
            {"@id": "cat01", "CLASS": [{"@code": "A", "@name": "a", "@unit": "人"},
                                       {"@code": "B", "@name": "b"}]},
            {"@id": "area", "CLASS": {"@code": "00000", "@name": "全国"}},
            {"@id": "time", "CLASS": {"@code": "2020100000", "@name": "2020年度"}}]},
        "DATA_INF": {"VALUE": [
            {"@tab": "1", "@cat01": "A", "@area": "00000", "@time": "2020100000",
             "@unit": "人", "$": "12"},
            {"@tab": "1", "@cat01": "B", "@area": "00000", "@time": "2020100000", "$": "-"}]}}}}
    responses = spark.createDataFrame([("t", json.dumps(body, ensure_ascii=False))],
                                      "table_name STRING, body STRING")
    rows = {r.cat01: r for r in payloads.cube_rows(responses).collect()}
    assert rows["A"].value == "12" and rows["A"].unit == "人"
    assert json.loads(rows["A"].cat01_metadata) == {"code": "A", "name": "a", "unit": "人"}
    assert rows["B"].unit is None and rows["B"].value == "-"
    assert json.loads(rows["B"].tab_metadata) == {"code": "1", "name": "値", "level": ""}


# Made-up release pages: relative, absolute and upper-case links.
PAGES = [
    (1, "https://example.org/toukei/index.html",
     '<a href="code.csv">a</a><a href="../files/changes.XLS">b</a><a href="x.pdf">c</a>'),
    (2, "https://example.org/a/b/",
     '<a href="//cdn.example.org/one.csv">a</a><a href="/two.CSV">b</a><a href="c.xlsx">c</a>'),
    (3, "https://example.org/", None),
    (4, "https://example.org/p?q=1", '<a href="?x=1.csv">a</a><a href="">empty</a>'),
]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


def test_archives_reject_bad_downloads_and_skip_extracted(spark):
    # Made-up downloads: two small zips, an HTML error page, plain text and a zip cut short.
    good = _zip({"a.gml": "<feature/>", "b.txt": "x"})
    other = _zip({"c.gml": "<feature/>"})
    archives = spark.createDataFrame(
        [("good.zip", "application/zip", bytearray(good)),
         ("done.zip", "application/zip", bytearray(other)),
         ("error.zip", "text/html", bytearray(b"<html>busy</html>")),
         ("plain.zip", None, bytearray(b"not a zip")),
         ("cut.zip", "application/zip", bytearray(good[:40]))],
        "path STRING, content_type STRING, content BINARY")
    done = spark.createDataFrame([("done.zip",)], "path STRING")
    got = sorted((r.path, r.status, r.member) for r in unpack_archives(archives, done).collect())
    assert got == [("cut.zip", "rejected_broken", None), ("error.zip", "rejected_html", None),
                   ("good.zip", "extracted", "a.gml"), ("good.zip", "extracted", "b.txt"),
                   ("plain.zip", "rejected_not_zip", None)]


def test_ndjson_roundtrip_keeps_types_and_nulls(spark):
    df = spark.createDataFrame(
        [("01000", "01", "甲県", None, None, "こう", True), ("01101", "01", "甲県", "甲市", "東区",
                                                            None, False)],
        "area_code STRING, pref_code STRING, pref_name STRING, district_name STRING, "
        "municipality_name STRING, yomigana STRING, is_prefecture BOOLEAN")
    back = ndjson_roundtrip(df, new_table_path(spark, "test_ndjson"))
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.filter(F.col("district_name") == "").count() == 0


def test_area_code_csv_in_shift_jis(spark):
    folder = new_table_path(spark, "test_csv").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    # A made-up two-line code list.
    text = ("ken-code,sityouson-code,tiiki-code,ken-name,sityouson-name1,sityouson-name2,"
            "sityouson-name3,yomigana\n01,000,01000,甲県,,,,こうけん\n"
            "01,101,01101,甲県,甲市,,東区,ひがしく\n")
    with open(os.path.join(folder, "codes.csv"), "wb") as f:
        f.write(text.encode("shift_jis"))
    from regiostat.sources.csv import read_area_code_csv

    rows = sorted(tuple(r) for r in read_area_code_csv(spark, folder).collect())
    assert rows == [("01", "000", "01000", "甲県", None, None, None, "こうけん"),
                    ("01", "101", "01101", "甲県", "甲市", None, "東区", "ひがしく")]


def test_seed_csv_keeps_leading_zeros(spark):
    folder = new_table_path(spark, "test_seed").replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "seed.csv"), "w", encoding="utf-8") as f:
        f.write("main_category_code,main_category,sub_category_code,sub_category\n"
                "01,国土・気象,0101,国土\n")
    from regiostat.sources.csv import read_seed_csv

    assert [tuple(r) for r in read_seed_csv(spark, folder).collect()] == [
        ("01", "国土・気象", "0101", "国土")]
