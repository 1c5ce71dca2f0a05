"""Document quality from graded ratings by cumulative-link regression.

A document's grade is the number of ratings it passes, of two: good quality and
not toxic.  One weight for each hashed text feature gives its place on a line,
which ordered thresholds cut into grades.  From that follow the expected grade
and the probability of the top grade, by which documents are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.samples import collect_sample, hashed_sample
from regiostat.llm.textbytes import chunks, running, stretch, word_bounds

BUCKETS = 1 << 15
#: Rated documents that the model is fitted on, at most.
SAMPLE_ROWS = 20000
KEEP_FROM = 0.5


def features(buf: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Three features a word: the word, its last three bytes with their case, and whether it repeats the word before."""
    starts, ends, first = word_bounds(buf, offsets)
    word = stretch(running(buf, lower=True), starts, ends)
    tail = stretch(running(buf), np.maximum(starts, ends - 3), ends) + np.uint64(1)
    repeats = np.zeros(len(word), np.int64)
    repeats[1:] = word[1:] == word[:-1]
    word, tail = ((x % np.uint64(BUCKETS - 2)).astype(np.int64) + 2 for x in (word, tail))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.concatenate([word[a:b], tail[a:b], repeats[a + 1:b]])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


@dataclass
class GradeModel:
    """``weights`` by feature, and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, place: np.ndarray) -> np.ndarray:
        """For each document and threshold, the probability of a grade above it."""
        return _sigmoid(place[:, None] - self.thresholds)

    def place(self, found: np.ndarray) -> float:
        """Where a text lies; features count by the root of their share, which has length one in all."""
        return float(np.sqrt(np.bincount(found, minlength=BUCKETS) / max(len(found), 1)) @ self.weights)


def fit(sample: list, grades: np.ndarray, top: int, epochs: int = 15, rate: float = 2.0, seed: int = 11) -> GradeModel:
    """Maximum likelihood by minibatch gradient steps scaled by each weight's past gradients."""
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-6)
    low, gaps = -1.0, np.zeros(top - 1)  # thresholds ascend, as each gap is an exponential
    rng = np.random.default_rng(seed)
    order = np.arange(len(sample))
    for epoch in range(epochs):
        rng.shuffle(order)
        step = rate * (1 - epoch / epochs)
        for k in range(0, len(order), 128):
            part = order[k:k + 128]
            rows, y = np.arange(len(part)), grades[part]
            owner = np.repeat(rows, [len(sample[i][0]) for i in part])
            bucket = np.concatenate([sample[i][0] for i in part]).astype(np.int64)
            value = np.sqrt(np.concatenate([sample[i][1] for i in part]))
            place = np.bincount(owner, weights[bucket] * value, len(part))
            thresholds = low + np.concatenate([[0], np.cumsum(np.exp(gaps))])
            above = np.pad(_sigmoid(place[:, None] - thresholds), ((0, 0), (1, 1)), constant_values=((0, 0), (1, 0)))
            p = np.maximum(above[rows, y] - above[rows, y + 1], 1e-9)
            slope = above * (1 - above)
            pull = (slope[rows, y] - slope[rows, y + 1]) / p
            grad = np.bincount(bucket, pull[owner] * value, BUCKETS) / len(part) - 1e-5 * weights
            seen += grad * grad
            weights += step * grad / np.sqrt(seen)
            by = np.zeros((len(part), top + 2))
            by[rows, y] -= slope[rows, y] / p
            by[rows, y + 1] += slope[rows, y + 1] / p
            by = by[:, 1:-1].mean(axis=0)
            low += 0.2 * step * by.sum()
            gaps += 0.2 * step * np.exp(gaps) * by[::-1].cumsum()[::-1][1:]
    return GradeModel(weights, low + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def train(documents: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit on at most ``sample_rows`` documents that have ``quality`` and ``toxic`` ratings.

    Without any rated document every text gets the same place and is kept.
    """
    grade = F.when(F.col("toxic") == 0, 1).otherwise(0) + F.when(F.col("quality") == 1, 1).otherwise(0)
    rated = ratings.filter("quality is not null and toxic is not null").select("doc_id", grade.alias("target"))
    # The ratings picked are few by the bound on the sample, so every executor can hold them.
    rows = documents.filter("text is not null").select("doc_id", "text").join(F.broadcast(hashed_sample(rated, sample_rows)), "doc_id")
    sample, grades = collect_sample(rows, features, sample_rows)
    if not len(sample):
        return GradeModel(np.zeros(BUCKETS), np.array([-2.0, -1.0]))
    return fit(sample, grades.astype(int), 2)


def grade(documents: DataFrame, model: GradeModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``documents`` with ``expected_grade``, ``top_probability`` and ``kept`` behind their own columns.

    Only ``text`` is read; columns of these names are replaced.  Repeated rows
    are all graded.  A text without words, null included, has nothing to learn
    from and is not kept.
    """
    added = ("expected_grade", "top_probability", "kept")
    documents = documents.drop(*added)
    place = documents.columns.index("text")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema),
                        "expected_grade double", "top_probability double", "kept boolean"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above, some = np.zeros((len(batch), len(model.thresholds))), np.zeros(len(batch), bool)
            for first, end, buf, offsets in chunks(batch.column(place)):
                found = list(features(buf, offsets))
                above[first:end] = model.above(np.array([model.place(x) for x in found]))
                some[first:end] = [len(x) > 0 for x in found]
            above[~some] = 0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(above.sum(axis=1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= keep_from)],
                [*batch.schema.names, *added])

    return documents.mapInArrow(run, schema)


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document under ``root`` with a model of its rated ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return grade(documents, model).select("doc_id", "expected_grade", "top_probability", "kept")
