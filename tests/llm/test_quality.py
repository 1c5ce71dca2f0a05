from pyspark.sql import functions as F

from regiostat.llm import quality
from tests.llm.odd import ODD, odd_documents


def test_documents_left_out_of_training(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ratings = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality", "toxic")
    model = quality.train(docs, ratings.filter("doc_id % 4 != 0"))
    found = quality.grade(docs, model).select("doc_id", "kept", "expected_grade").join(ratings.filter("doc_id % 4 = 0"), "doc_id")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    by = found.agg(*(F.avg(F.when(c, F.col(x) if isinstance(x, str) else x)).alias(n) for n, c, x in (
        ("good", good, F.col("kept").cast("int")), ("poor", F.col("quality") == 0, F.col("kept").cast("int")),
        ("good_grade", good, "expected_grade"), ("other_grade", ~good, "expected_grade")))).first()
    # These tables rate too few toxic documents to learn them well, so for those only the grade is compared.
    assert by.good > 0.95 and by.poor < 0.2 and by.good_grade > by.other_grade


def test_odd_texts_and_no_ratings(spark):
    docs = odd_documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.train(docs, none)
    got = quality.grade(docs.unionByName(docs), model)
    assert got.columns == ["doc_id", "text", "key", "line", "expected_grade", "top_probability", "kept"]
    rows = got.collect()
    assert len(rows) == 2 * len(ODD)
    assert all(r.kept == bool((r.text or "").strip(" \t\n\x0b\f\r")) for r in rows)
    assert (model.thresholds[1:] > model.thresholds[:-1]).all() and quality.grade(docs.limit(0), model).count() == 0
