import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regiostat.llm import language, samples
from tests.llm.odd import ODD, odd_documents


def test_documents_left_out_of_training(spark, sf001):
    given = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang", "text")
    found = language.document_languages(spark, sf001).join(given, "doc_id").filter("held_out and lang is not null and text rlike '\\\\p{L}'")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("all"),
                      F.avg(F.when(F.col("accepted"), (F.col("lang") == F.col("lang_pred")).cast("int"))).alias("accepted"),
                      F.min("score").alias("low"), F.max("score").alias("high")).first()
    assert right.all > 0.9 and right.accepted >= right.all and 0 <= right.low <= right.high <= 1


def test_odd_texts_and_no_examples(spark):
    docs = odd_documents(spark)
    model = language.train(docs.withColumn("lang", F.when(F.col("doc_id") == 40, "ja").otherwise("en")))
    got = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert set(got) == {i for i, _ in ODD}
    for i, text in ODD:
        letters = any(c.isalpha() for c in text or "")
        assert (got[i].lang_pred != "und") == letters and (letters or (got[i].score, got[i].accepted) == (0, False))
    none = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
    assert language.identify(docs.limit(0), model).count() == 0


def test_hashed_sample_holds_the_smallest_hashes(spark):
    rows = spark.range(20000).withColumnRenamed("id", "doc_id")
    first = {r.doc_id for r in rows.orderBy(F.xxhash64("doc_id")).limit(2000).collect()}
    got = {r.doc_id for r in samples.hashed_sample(rows, 2000).collect()}
    assert first <= got and len(got) < 2500
    assert samples.hashed_sample(rows.limit(0), 5).count() == 0 and samples.hashed_sample(rows, 30000).count() == 20000


def test_counted_features_give_their_shares():
    for found in ([], [5], [65535, 3, 3, 65535, 3], [7] * 300 + [1] * 100, [2] * 70000 + [9]):
        buckets, shares = samples.shares(*(pa.scalar(x, pa.binary()) for x in samples.counted(np.array(found, np.int64))))
        want = {x: found.count(x) / len(found) for x in found}
        assert dict(zip(buckets.tolist(), shares.tolist())) == pytest.approx(want)
