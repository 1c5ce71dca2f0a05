"""Vectorised work on the UTF-8 bytes of a column of texts, one Arrow batch at a time.

Texts are cut into words and hashed with a handful of numpy passes over their
bytes instead of a Python loop over words.  Hashes are polynomials modulo 2**64
over a random value for each byte, so the hash of any stretch of bytes comes
from two entries of one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at once; a single longer text is still taken whole.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Two independent values for each byte, so that equality can rest on two hashes.
_CODES, _OTHER_CODES = np.random.default_rng(2024).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes \x09 to \x0D and the space.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of texts of about ``limit`` bytes: first row, end row, bytes, and where each text starts and the last ends.

    A null text counts as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def running(buf: np.ndarray, lower: bool = False, other: bool = False) -> np.ndarray:
    """Running sums from which :func:`stretch` takes the hash of any stretch of ``buf``, or the ``other``, independent one."""
    codes = _OTHER_CODES if other else _CODES
    codes = codes[_LOWER] if lower else codes
    sums = np.zeros(len(buf) + 1, np.uint64)
    values = codes[buf]
    values *= _power(len(buf))[0]
    np.cumsum(values, out=sums[1:])
    return sums


def stretch(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to each end."""
    return mix((sums[ends] - sums[starts]) * _power(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def word_bounds(buf: np.ndarray, offsets: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ``gap`` bytes, and where each text's words start among them."""
    inside = np.zeros(len(buf) + 2, bool)
    inside[1:-1] = ~gap[buf]
    begins = inside[1:] & ~inside[:-1]
    stops = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(buf))]
    begins[cuts] = inside[1:][cuts]
    stops[cuts] = inside[:-1][cuts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return starts, ends, np.searchsorted(starts, offsets)


def words(buf: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every white-space separated word, and where each text's words start among them."""
    starts, ends, first = word_bounds(buf, offsets)
    return stretch(running(buf, lower), starts, ends), first


def shingles(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` words within a text, and the text of each.

    A text of fewer words, but not none, has its whole sequence as its only shingle.
    """
    counts = np.diff(first)
    many = np.maximum(counts - n + 1, 0)
    owner = np.repeat(np.arange(len(counts)), many)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + first[:-1][owner]
    out = np.zeros(len(at), np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[at + k]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        rest = np.zeros(len(short), np.uint64)
        for k in range(n - 1):
            has = counts[short] > k
            rest[has] = rest[has] * np.uint64(_BASE) + hashes[first[short][has] + k] + np.uint64(k + 1)
        out, owner = np.concatenate([out, rest]), np.concatenate([owner, short])
    return mix(out), owner
