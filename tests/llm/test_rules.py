"""Quality rules: what the likeness to trusted text is measured against."""

from __future__ import annotations

from regiostat.llm.rules import judge, may_hold


def test_every_trusted_text_counts(spark):
    """With all documents trusted, no text is more or less likely in trusted text than in all of it."""
    documents = spark.range(12_000).selectExpr("id AS doc_id", "concat('w', id, ' x', id) AS text")
    ratings = documents.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    assert judge(documents, ratings).filter("likeness != 0 OR likeness IS NULL").count() == 0


def test_bound_leaves_out_the_least_likely(spark):
    """Of 400 trusted texts two are unlike the others; the bound lies between both kinds."""
    documents = spark.range(800).selectExpr(
        "id AS doc_id", "array_join(transform(sequence(1, 60), k -> concat(if(id < 398, 'good', 'poor'), k)), ' ') AS text")
    ratings = documents.selectExpr("doc_id", "if(doc_id < 400, 1, 0) AS quality", "0 AS toxic")
    kept = {r.doc_id for r in judge(documents, ratings).filter("kept").collect()}
    assert kept == set(range(398))


def test_texts_are_joined_once(spark, monkeypatch):
    """Texts move for the counts of trusted words only; the bound comes from the scores."""
    documents = spark.range(40).selectExpr("id AS doc_id", "concat('w', id, ' x', id) AS text")
    ratings = documents.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    joined, join = [], type(documents).join
    monkeypatch.setattr(type(documents), "join", lambda self, *given: joined.append(self.columns) or join(self, *given))
    assert judge(documents, ratings).count() == 40
    assert ["text" in columns for columns in joined] == [True, False]


def test_few_texts_without_trust_are_joined(spark):
    """Every trusted id is marked, and hardly any other, so that other texts don't move."""
    documents = spark.range(20_000).selectExpr("id * 7919 AS doc_id", "id % 4 = 0 AS trusted")
    marked = documents.filter(may_hold(documents.filter("trusted").select("doc_id"))).groupBy("trusted").count().collect()
    counts = {r.trusted: r["count"] for r in marked}
    assert counts[True] == 5000 and counts.get(False, 0) < 50
