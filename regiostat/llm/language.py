"""Language identification from averaged hashed subword embeddings.

Every run of two, three or four bytes of a text, lower-cased, has an embedding
by its hash.  Their average goes through a linear softmax.  The model is trained
by stochastic gradient descent on a bounded sample; a temperature fitted on rows
that training left out makes its scores probabilities, and the score from which
predictions are accepted is the lowest that keeps the wanted precision there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.samples import collect_sample, hashed_sample
from regiostat.llm.textbytes import _LOWER, chunks

BUCKETS = 1 << 14
DIMENSIONS = 16
#: Labelled rows that the model is fitted on, at most.
SAMPLE_ROWS = 6000
PRECISION = 0.99
UNKNOWN = "und"


def subwords(buf: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the buckets of its two-, three- and four-byte runs."""
    low = _LOWER[buf].astype(np.uint32)
    grams, gram = [], low
    for n in (2, 3, 4):
        gram = (gram[:max(len(low) - n + 1, 0)] << np.uint32(8)) | low[n - 1:]
        grams.append((((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield np.concatenate([gram[start:max(end - n, start)] for n, gram in enumerate(grams, 1)])


def dense(sample: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The sampled texts as rows of a dense matrix."""
    out = np.zeros((len(sample), BUCKETS), np.float32)
    for row, (buckets, shares) in zip(out, sample):
        row[buckets] = shares
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    z = np.exp(z - z.max(axis=1, keepdims=True))
    return z / z.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    """``table`` has each bucket's contribution to each language's logit."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def predict(self, buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, as its place in ``languages``, and its probability."""
        counts = [np.bincount(found, minlength=BUCKETS) @ self.table / max(len(found), 1) for found in subwords(buf, offsets)]
        logits = np.array(counts)
        p = _softmax((logits + self.bias) / self.temperature)
        best = p.argmax(axis=1)
        return best, p[np.arange(len(best)), best]


def fit(sample: list, languages: np.ndarray, epochs: int = 6, rate: float = 8.0, seed: int = 7) -> LanguageModel:
    """Train on four fifths of the sample and calibrate on the rest."""
    names, target = np.unique(languages.astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    held = order[:len(order) // 5]
    train = order[len(held):]
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.3, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(train)
        for k in range(0, len(train), 64):
            part = train[k:k + 64]
            x = dense([sample[i] for i in part])
            mean = x @ embed
            error = _softmax(mean @ weights + bias).astype(np.float32)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back = error @ weights.T
            weights -= step * 0.1 * mean.T @ error
            bias -= step * 0.01 * error.sum(axis=0)
            embed -= (step * 10) * (x.T @ back)
    model = LanguageModel([str(x) for x in names], (embed @ weights).astype(np.float64), bias)
    if len(held):
        x = np.concatenate([dense([sample[i] for i in held[k:k + 256]]) @ model.table
                            for k in range(0, len(held), 256)]) + bias
        right = target[held]
        loss = {t: -np.log(_softmax(x / t)[np.arange(len(held)), right] + 1e-9).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(loss, key=loss.get))
        p = _softmax(x / model.temperature)
        score = p.max(axis=1)
        by = np.argsort(-score)
        precision = np.cumsum((p.argmax(axis=1) == right)[by]) / np.arange(1, len(by) + 1)
        enough = np.flatnonzero(precision >= PRECISION)
        model.accept_from = float(score[by[enough[-1]]]) if len(enough) else 1.0
    return model


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``accepted`` of every whole text.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored and
    repeated rows are all answered.  A text that is null or has no letter is
    ``und`` with score 0 and is not accepted; of equally likely languages the
    first by name counts.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for first, end, buf, offsets in chunks(batch.column(1)):
                best[first:end], score[first:end] = model.predict(buf, offsets)
            none = ~np.array(batch.column(2).to_numpy(zero_copy_only=False), bool)
            best[none], score[none] = len(names) - 1, 0
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), pa.array((score >= model.accept_from) & ~none)],
                ["doc_id", "lang_pred", "score", "accepted"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select("doc_id", "text", letters).mapInArrow(run, "doc_id bigint, lang_pred string, score double, accepted boolean")


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``sample_rows`` rows of ``doc_id``, ``text`` and ``lang``; rows without either are left out."""
    rows = hashed_sample(labelled.filter("lang is not null"), sample_rows).filter("text is not null").select("doc_id", "text", F.col("lang").alias("target"))
    sample, languages = collect_sample(rows, subwords, sample_rows)
    if not len(sample):
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    return fit(sample, languages)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; ``held_out`` marks the fourth."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify(documents, train(documents.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
