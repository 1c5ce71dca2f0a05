"""Adding up arrays of fixed length over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Numbers that travel in one row.
PART = 1 << 15


def _packed(part: np.ndarray) -> bytes:
    """The numbers of a part in the fewest bytes that hold its largest."""
    return part.astype(np.min_scalar_type(int(part.max()))).tobytes()


def _unpacked(part: bytes | memoryview) -> np.ndarray:
    return np.frombuffer(part, f"u{len(part) // PART}").astype(np.int64)


def summed(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], length: int) -> np.ndarray:
    """The sum over all rows of what ``count`` adds to an array of ``length`` for each batch; nothing may be taken away."""
    padded = -(-length // PART) * PART

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(padded, np.int64)
        for batch in batches:
            count(batch, total)
        parts = [_packed(x) for x in total.reshape(-1, PART)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = np.zeros(PART, np.int64)
        for x in group.column(1):
            total += _unpacked(x.as_py())
        return pa.table({"part": group.column(0).slice(0, 1), "sums": pa.array([_packed(total)], pa.binary())})

    schema = "part int, sums binary"
    found = rows.mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema).collect()  # as many rows as parts
    if not found:
        return np.zeros(length, np.int64)
    return np.concatenate([_unpacked(r.sums) for r in sorted(found, key=lambda r: r.part)])[:length]
