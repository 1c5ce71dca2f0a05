"""The stages of the corpus pipeline on odd texts and empty tables."""

import os

import pytest

import corpus_pipeline
from tests.llm.odd import odd_documents


@pytest.fixture(scope="module")
def docs(spark):
    odd = odd_documents(spark).selectExpr("doc_id", "text", "cast(null as string) lang", "if(doc_id = 1, null, 'web') source", "cast(length(text) as long) n_chars")
    return odd.union(spark.range(200, 203).selectExpr("id", "'one text and its copies are kept once, whatever else is near them in the table'", "'en'", "'web'", "cast(78 as long)"))


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4], ids=[name for name, _ in corpus_pipeline.STAGES[:4]])
def test_filtering_stages_keep_the_columns(spark, sf0001, docs, name, stage):
    kept = stage(spark, docs, sf0001)
    assert kept.dtypes == docs.dtypes
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and set(ids) <= {r.doc_id for r in docs.collect()}
    if name == "near copies":
        assert 200 in ids and not {201, 202} & set(ids) and {0, 1, 2} <= set(ids)
    if name == "benchmark":
        assert len(ids) == docs.count()
    assert stage(spark, docs.limit(0), sf0001).count() == 0


def test_packing_holds_every_document(spark, sf0001, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs TOKENIZER_DIR")
    pieces = corpus_pipeline.packed(spark, docs, sf0001)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.packed(spark, docs.limit(0), sf0001).count() == 0
