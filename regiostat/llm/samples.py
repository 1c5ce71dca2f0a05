"""Bounded training samples of hashed text features.

Features are counted on the executors, so what reaches the driver is bounded by
the number of sampled rows times the number of buckets, however long the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiostat.llm.textbytes import chunks

#: (bytes, text offsets) -> the bucket of each feature, below 65536, text by text
Features = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


def counted(found: np.ndarray) -> tuple[bytes, bytes]:
    """The distinct buckets of a text and how many of its features each has, in the fewest bytes that hold the largest count."""
    buckets, counts = np.unique(found, return_counts=True)
    return buckets.astype(np.uint16).tobytes(), counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()


def shares(buckets: pa.Scalar, counts: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a counted text, as a view, and the share of its features that each has."""
    own = np.frombuffer(buckets.as_buffer(), np.uint16)
    many = np.frombuffer(counts.as_buffer(), f"u{max(counts.as_buffer().size // max(len(own), 1), 1)}")
    return own, (many / max(many.sum(), 1)).astype(np.float32)


def hashed_sample(rows: DataFrame, limit: int) -> DataFrame:
    """About ``limit`` of the rows, or all if there are fewer: those whose ``doc_id`` has a small hash.

    A little more than ``limit`` are kept, so that a later exact limit finds enough.
    """
    share = min(1.0, 1.1 * limit / max(rows.count(), 1))
    return rows if share == 1 else rows.filter(F.xxhash64("doc_id") < int(share * 2.0**64) - 2**63)


def collect_sample(rows: DataFrame, features: Features, limit: int) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """At most ``limit`` rows (``doc_id``, ``text``, ``target``), picked by a hash of doc_id: their shares and targets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [counted(found) for _, _, buf, offsets in chunks(batch.column(1)) for found in features(buf, offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in own], pa.binary()), pa.array([x for _, x in own], pa.binary()), batch.column(2)],
                ["doc_id", "buckets", "counts", "target"])

    kind = dict(rows.dtypes)["target"]
    features_of = rows.select(F.col("doc_id").cast("long"), "text", "target").mapInArrow(run, f"doc_id long, buckets binary, counts binary, target {kind}")
    got = features_of.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).select("buckets", "counts", "target").toArrow()
    sample = [shares(a, b) for a, b in zip(got.column(0), got.column(1))]
    return sample, np.array(got.column(2).to_pylist())
