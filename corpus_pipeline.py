"""A training corpus from raw documents: rate, clean, deduplicate, decontaminate and pack.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns the packed pieces.  Null and
blank texts pass every stage that finds nothing to judge in them, each as one
empty document, and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm import decontamination, lines, packing, quality, similarity
from regiostat.session import new_table_path


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the grade model, fitted on the rated ones, accepts."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.grade(docs, model).filter("kept").select(*docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten of them share, save in the first that has them; those left without text go."""
    kept = lines.without_shared_lines(docs, keep_first=True).filter("n_dropped = 0 or text rlike '[^ \\t-\\r]'")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(dict(docs.dtypes)["n_chars"]))
    return kept.select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    first = similarity.similar_documents(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id").select(*docs.columns)


def unseen_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = decontamination.find_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.filter(F.size("spans") > 0).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", good_documents),
    ("lines", own_lines),
    ("near copies", one_of_each),
    ("benchmark", unseen_in_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in order over the documents in ``sf_dir``, each written and read again."""
    place = new_table_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
