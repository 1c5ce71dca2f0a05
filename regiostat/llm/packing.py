"""Packing tokenised documents into fixed-length training sequences with hardly any padding.

Each task packs its own documents as they stream in.  A document fills whole
windows first; its rest goes to the window fill level that keeps the sum over
levels of (number of open windows at that level) squared smallest.  That sum is
low when open windows are spread over many levels, so that a fitting gap is
usually at hand.  Windows still open at the end are joined, cut at full length,
and the last tokens are cut into pieces whose lengths are powers of two, which
need no padding.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

WINDOW = 2048
END_ID = 1
#: Encoded chunks that a Python worker remembers before it starts afresh.
REMEMBERED = 600_000
#: How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class ChunkEncoder:
    """Byte-level BPE that encodes each distinct space-separated chunk once.

    The split pattern never joins a space that stands between two non-space
    characters with what comes before it, so such chunks can be encoded on
    their own.  The file's added tokens are cut out first and keep their ids.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        vocabulary, added = content["model"]["vocab"], content.get("added_tokens") or []
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError(f"added tokens that depend on what is around them are not supported: {path}")
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in added}
        self.cut = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True))) or '(?!)'})")
        # The file shows bytes that don't print as the characters from 256 on.
        prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in prints]
        shown = {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(hidden)}
        ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if token not in self.added and all(c in shown for c in token)}
        self.plain = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.opens = np.zeros(max(ranks.values()) + 1, bool)
        self.opens[[i for token, i in ranks.items() if token[:1] == b" "]] = True
        self.blank = re.compile(r"\s\s")
        self.between = re.compile(r"(?<=\S) (?=\S)")
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return array("I", self.plain.encode_ordinary(text)).tobytes()

    def _learn(self, chunks: list[str]) -> None:
        """Remember each chunk's ids, with a space before it; those without outer white space are encoded together."""
        known = self.known
        if len(known) >= REMEMBERED:
            known.clear()
        plain = [c for c in chunks if c and not c[0].isspace() and not c[-1].isspace()]
        for k in range(0, len(plain), 4000):
            part = plain[k:k + 4000]
            raw = self.ids(" " + " ".join(part))
            cuts = (np.flatnonzero(self.opens[np.frombuffer(raw, np.uint32)]) * 4).tolist()
            if len(cuts) == len(part):
                known.update(zip(part, map(raw.__getitem__, map(slice, cuts, [*cuts[1:], len(raw)]))))
        for c in chunks:
            if c not in known:
                known[c] = self.ids(" " + c)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned 32-bit numbers."""
        cut = [self.cut.split(t) for t in texts]
        plain = self._encode_plain([p for parts in cut for p in parts[::2]])
        for parts in cut:
            yield b"".join([self.added[p] if k % 2 else next(plain) for k, p in enumerate(parts)])

    def _encode_plain(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of texts that hold no added token."""
        parts = [t.split(" ") if self.blank.search(t) is None else self.between.split(t) for t in texts]
        found = [list(map(self.known.get, p[1:])) for p in parts]
        missing = {c for p, ids in zip(parts, found) if None in ids for c, x in zip(p[1:], ids) if x is None}
        self._learn(list(missing))
        for p, ids in zip(parts, found):
            if None in ids:
                ids = [x if x is not None else self.known[c] for c, x in zip(p[1:], ids)]
            yield self.ids(p[0]) + b"".join(ids)


@cache
def encoder_of(path: str) -> ChunkEncoder:
    """One encoder for each Python worker, so that later tasks know the chunks of earlier ones."""
    return ChunkEncoder(path)


class LevelPacker:
    """Windows open at each fill level, and the pieces in them."""

    def __init__(self, window: int, first_id: int):
        self.window, self.next_id = window, first_id
        self.count = np.zeros(window + 1, np.int64)
        self.open: list[list[list]] = [[] for _ in range(window + 1)]
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc, start, n, zlib.crc32(ids), total, self.next_id, offset))
            offset += n
        self.next_id += 1

    def add(self, doc: int, ids: bytes) -> None:
        total, step = len(ids) // 4, self.window * 4
        whole = total // self.window
        for k in range(whole):
            self._close([(doc, k * self.window, ids[k * step:(k + 1) * step], total)])
        size = total - whole * self.window
        if size:
            self._place(size, (doc, whole * self.window, ids[whole * step:], total))

    def _place(self, size: int, piece: tuple) -> None:
        """Level 0 stands for a new window; a full window counts at no level."""
        count, last = self.count, self.window - size
        # By how much each choice changes the sum of squares.
        change = 2 * (count[size:] - count[:last + 1]) + 2
        change[last] = 1 - 2 * count[last]
        change[0] = 2 * count[size] + 1
        change[1:][count[1:last + 1] == 0] = np.iinfo(np.int64).max
        level = int(change.argmin())
        pieces = self.open[level].pop() if level else []
        count[level] -= level > 0
        pieces.append(piece)
        if level + size == self.window:
            self._close(pieces)
        else:
            count[level + size] += 1
            self.open[level + size].append(pieces)

    def finish(self) -> None:
        """Close the windows still open by cutting their pieces to fit."""
        pieces = [p for level in self.open[::-1] for window in level for p in window]
        left = sum(len(p[2]) // 4 for p in pieces)
        room = filled = min(self.window, 1 << max(left.bit_length() - 1, 0))
        held: list[tuple] = []
        for doc, start, ids, total in pieces:
            while ids:
                part, ids = ids[:room * 4], ids[room * 4:]
                held.append((doc, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    self._close(held)
                    left, held = left - filled, []
                    room = filled = min(self.window, 1 << max(left.bit_length() - 1, 0))

    def take(self) -> pa.RecordBatch:
        names = [f.split()[0] for f in PIECES.split(", ")]
        columns = zip(*self.rows) if self.rows else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
        self.rows = []
        return batch


def pack(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document with the sequence and offset it lies at.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.
    ``tokenizer`` is a byte-level BPE file that every executor can read.  Each
    document ends with ``end_id``; a null or empty text is that id alone.  Every
    sequence is ``window`` long or a power of two below it.  An empty table
    gives no rows; repeated rows are packed as often as they occur.
    """
    end = np.array([end_id], np.uint32).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder_of(tokenizer).encode
        packer = LevelPacker(window, TaskContext.get().partitionId() << 36)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), encode(texts)):
                    packer.add(doc, ids + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack every document under ``root`` with the 50k byte-level vocabulary in the TOKENIZER_DIR folder."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(spark.read.parquet(f"{root}/documents.parquet"), path)
