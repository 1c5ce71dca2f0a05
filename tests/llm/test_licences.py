from importlib.resources import files

import pytest

from regiostat.llm import licences
from tests.llm.odd import odd_documents


@pytest.mark.parametrize("short", [licences.SHORT_LIST, 0])
def test_wordings_lines_and_whole_texts(spark, monkeypatch, short):
    monkeypatch.setattr(licences, "SHORT_LIST", short)
    mit = licences.TEXTS["MIT"]
    docs = spark.createDataFrame([  # made up for the test
        (1, "Copyright (c) 2020 Somebody\n\n" + mit.upper().replace("SUBLICENSE", "Sub-Licence")), (2, "Text.\nreleased under the  M I T licence\nReleased under the MIT Licence!"),
        (3, "We like the MIT License."), (4, "Licensed under the terms of the Apache Licence, v2.0"), (5, mit[:-40]),
    ], "doc_id long, text string")
    known = spark.createDataFrame(licences.known_licences() + [("none", "..."), ("none", None)], "licence string, text string")
    got = {tuple(r) for r in licences.find_licences(docs, known).collect()}
    assert got == {(1, None, "MIT"), (2, 2, "MIT"), (4, None, "Apache-2.0")}
    odd = odd_documents(spark)
    assert licences.find_licences(odd, known).count() == licences.find_licences(odd.limit(0), known).count() == 0


def test_full_texts(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in (files("regiostat.llm") / "licence_texts").iterdir()}
    texts |= {key: f"{licences.NAMES[key][0]}\n\nCopyright (c) 2020, Somebody\nAll rights reserved.\n\n{text}" for key, text in licences.TEXTS.items()}  # made up for the test
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "MPL-2.0"} <= set(texts)
    docs = spark.createDataFrame([(key, "  " + text.replace("\n", "\r\n")) for key, text in texts.items()], "doc_id string, text string")
    known = spark.createDataFrame(licences.known_licences(), "licence string, text string")
    got = licences.find_licences(docs, known).filter("line is null").collect()
    assert sorted((r.doc_id, r.licence) for r in got) == sorted((key, key) for key in texts)


def test_given_notices(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    lines = docs.selectExpr("doc_id", "posexplode(split(text, '\n')) as (line, own)")
    notices = {(r.doc_id, r.line) for r in lines.filter("own rlike '(?i)licen[cs]e|rights reserved|copyright'").collect()}
    found = licences.document_licences(spark, sf001).filter("line is not null").collect()
    assert {(r.doc_id, r.line) for r in found} == notices and len(notices) > 0
