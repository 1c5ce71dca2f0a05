import re
from collections import defaultdict
from itertools import permutations

from regiostat.llm import filters
from tests.llm.odd import odd_documents

COUNTS = (*filters.COUNTS, "shapley")


def expected(docs: list, labels: list) -> dict:
    """Every order applied to every document, one by one."""
    first = {}
    for r in sorted(docs, key=lambda r: r.doc_id):
        first.setdefault(r.text or "", r.doc_id)
    good, toxic = ({r.doc_id for r in labels if r[c] == 1} for c in ("quality", "toxic"))
    out = defaultdict(int)
    orders = ["".join(o) for o in permutations("ABCDE")]
    for r in docs:
        text, part = r.text or "", r.source or ""
        words = re.findall(r"[^ \t-\r]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < r.doc_id}
        for order in orders:
            gone = False
            for step, f in enumerate(order, 1):
                lost = fails[f] and not gone
                for name, n in (("kept", not gone and not fails[f]), ("removed", lost), ("redundant", gone and fails[f]), ("unique_fails", fails[f] and sum(fails.values()) == 1),
                                ("good_lost", lost and r.doc_id in good), ("toxic_lost", lost and r.doc_id in toxic)):
                    out[part, order, step, name] += n
                out[part, f] += lost
                gone |= fails[f]
    return {(part, o, k): (*(out[part, o, k, c] for c in filters.COUNTS), out[part, o[k - 1]]) for part in {r.source or "" for r in docs} for o in orders for k in range(1, 6)}


def test_every_order_on_every_document(spark, sf0001):
    given = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source")
    labels = spark.read.parquet(f"{sf0001}/labels.parquet")
    # Made up for the test: null sources, labels that are null or repeated, and a text that ten others copy.
    odd = odd_documents(spark).selectExpr("doc_id", "text", "if(doc_id % 3 = 0, null, if(doc_id % 3 = 1, '', 'web')) source", "key", "1 part", "2 failed")
    odd = odd.union(spark.range(100, 111).selectExpr("id", "'Copied again & again'", "if(id = 100, 'first', 'web')", "''", "1", "2"))
    marks = spark.createDataFrame([(4, 1, 0), (4, 0, 1), (105, 1, None), (5, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for docs, marked in ((given, labels), (odd, marks), (given.limit(0), labels)):
        rows = filters.audit_filters(docs, marked).collect()
        got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COUNTS) for r in rows}
        assert len(got) == len(rows) and got == expected(docs.collect(), marked.collect())


def test_of_repeated_rows_one_is_no_copy(spark):
    docs = spark.createDataFrame([(1, "a", "web")] * 3 + [(None, "b", "web"), (2, "b", "web")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    last = filters.audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (last.removed, last.kept) == (3, 2)
