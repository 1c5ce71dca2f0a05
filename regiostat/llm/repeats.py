"""Removing passages that occur earlier in the corpus.

Every window of ``n`` bytes is represented by one sampled place inside it: the
start of the short byte run with the smallest hash.  Equal windows have equal
samples, and neighbouring windows mostly share theirs, so the samples, some
thirty times fewer than the bytes, are sorted first.  What surrounds a sample
decides for all its windows at once when it equals an earlier surrounding; only
where surroundings of one sample differ are the windows sorted one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.textbytes import chunks, mix, running, stretch
from regiostat.session import new_table_path

#: Bytes of the runs among which a window's sample is chosen.
SAMPLE = 32
#: Documents whose texts are in one task at a time.
BLOCK_ROWS = 2000
#: Samples that so many documents share are split by what surrounds them; they are counted in about so many of the documents that matter.
CROWD, COUNTED = 64_000, 1000
#: Crowded samples at most: any other one is too small a part of all to burden a task.
CROWDED = 100_000


def sampled_windows(buf: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Groups of neighbouring windows with one sample: text, first window, number of windows, hash of the sample, one of all their bytes and half of another."""
    if len(buf) < n:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 3
    sums = running(buf)
    at = np.arange(len(buf) - SAMPLE + 1)
    gram = stretch(sums, at, at + SAMPLE)
    least = ((gram >> np.uint64(32)) << np.uint64(32)) | at.astype(np.uint64)  # of equal hashes, the first
    width, wanted = 1, n - SAMPLE + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if wanted > width:
        least = np.minimum(least[:width - wanted], least[wanted - width:])
    sample = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = text[:len(sample)] == text[n - 1:]
    new = inside.copy()
    new[1:] &= (sample[1:] != sample[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new)
    ends = np.flatnonzero(inside & ~np.append(inside[1:] & ~new[1:], False)) + 1
    return text[first], first - offsets[text[first]], ends - first, gram[sample[first]], stretch(sums, first, ends + n - 1), stretch(
        running(buf, other=True), first, ends + n - 1) >> np.uint64(32)


#: Surroundings that are settled as copies, and those of crowded samples.
AGAIN, HOT = 1, 2


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names.split())


def _whole(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of a whole partition, whose size the number of shuffle partitions sets."""
    parts = [[c.to_numpy() for c in b.columns] for b in batches]
    return [np.concatenate(c) for c in zip(*parts)]


def _repeated(hashes: tuple[np.ndarray, ...], doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which places have the same hashes as an earlier one; rows keep their order, in which they compress well."""
    order = np.lexsort((start, doc, *hashes))
    again = np.zeros(len(order), bool)
    again[order[1:]] = np.all([h[order[1:]] == h[order[:-1]] for h in hashes], axis=0)
    return again


def _spread(keys: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Keys of their own for rows that needn't meet others, so that no key is crowded."""
    for x in more:
        keys = mix(keys + x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return keys


def crowded_samples(documents: DataFrame, n: int, crowd: int) -> np.ndarray:
    """Samples that about ``crowd`` documents share, counted in some of them; this only decides how work is split."""
    share = max(1, crowd // COUNTED)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, buf, offsets in chunks(batch.column(0)):
                text, _, _, key, _, _ = sampled_windows(buf, offsets, n)
                yield _batch("key", np.unique(np.stack([key.astype(np.int64), text]), axis=1)[0])

    some = documents.filter(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("text")
    counts = some.mapInArrow(keys, "key bigint").groupBy("key").count().filter(F.col("count") >= max(crowd // share, 2))
    return np.sort(np.array([r.key for r in counts.orderBy(F.desc("count"), "key").limit(CROWDED).collect()], np.int64).astype(np.uint64))


def remove_repeats(documents: DataFrame, n: int = 100, crowd: int = CROWD) -> DataFrame:
    """What each document keeps when every byte in an ``n``-byte string that also starts earlier goes.

    Earlier means in a document of smaller ``doc_id``, or before in the same
    one; strings never cross documents and are judged on the input.  Returns
    ``doc_id``, ``n_bytes``, ``spans`` (start, end of each removed stretch) and
    ``kept`` (the remaining bytes).  A null text is empty.  ``doc_id`` must be a
    unique integer; other columns are ignored.  Samples that some ``crowd`` of
    the documents share are dealt to many tasks.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    place = new_table_path(spark, "repeats")

    crowded = crowded_samples(documents, n, crowd)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = batch.column(0).to_numpy(), []
            for first, _, buf, offsets in chunks(batch.column(1)):
                text, start, many, key, whole, check = sampled_windows(buf, offsets, n)
                own.append((key, whole, check, ids[first + text], start, many))
            key, whole, check, doc, start, many = (np.concatenate(c) for c in zip(*own))
            again = _repeated((key, whole, check), doc, start)
            hot = np.isin(key, crowded)
            # Copies within the batch are settled here; crowded samples only meet those with equal surroundings.
            key = np.where(again, _spread(whole, doc, start), np.where(hot, _spread(key, whole), key))
            whole, check = np.where(again, 0, whole), np.where(again, 0, check)
            yield _batch("key whole check doc start many state", key, whole, check, doc, start, many, np.where(again, AGAIN, hot * HOT))

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _whole(batches)
        if not columns:
            return
        done = columns[6] == AGAIN
        yield _batch("doc start many open", *(c[done] for c in columns[3:6]), np.zeros(done.sum()))
        key, whole, check, doc, start, many, state = (c[~done] for c in columns)
        order = np.lexsort((start, doc, check, whole, key))
        key, whole, check, doc, start, many, state = (c[order] for c in (key, whole, check, doc, start, many, state))
        same = np.append(False, key[1:] == key[:-1])[:len(key)]
        copy = same & np.append(False, (whole[1:] == whole[:-1]) & (check[1:] == check[:-1]))[:len(key)]
        group = np.cumsum(~same) - 1
        kinds = np.bincount(group, ~copy)[group] if len(group) else np.zeros(0)
        pick = copy | (kinds > 1) | (state == HOT)
        yield _batch("doc start many open", doc[pick], start[pick], many[pick], ~copy[pick])

    blocks = 1 + documents.count() // BLOCK_ROWS

    def by_block(rows: DataFrame, key: str):
        return rows.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks))).groupBy("block")

    def windows(texts: pa.Table, found: pa.Table) -> pa.Table:
        """Two hashes of every window whose sample has differing surroundings; of equal ones only the first has to meet other blocks'."""
        doc, start, many = (found.column(c).to_numpy() for c in ("doc", "start", "many"))
        order = np.argsort(doc, kind="stable")
        doc, start, many = doc[order], start[order], many[order]
        ids, out = texts.column("doc_id").to_numpy(), [(np.zeros(0, np.int64),) * 4]
        for first, end, buf, offsets in chunks(texts.column("text")):
            sums, other = running(buf), running(buf, other=True)
            for k in range(first, end):
                a, b = np.searchsorted(doc, [ids[k], ids[k] + 1])
                if a < b:
                    at = np.repeat(start[a:b] - np.cumsum(many[a:b]) + many[a:b], many[a:b]) + np.arange(many[a:b].sum())
                    from_ = at + offsets[k - first]
                    out.append((*(stretch(x, from_, from_ + n).astype(np.int64) for x in (sums, other)), np.full(len(at), ids[k]), at))
        key, check, doc, start = (np.concatenate(c) for c in zip(*out))
        again = _repeated((key, check), doc, start)
        key = np.where(again, _spread(key.astype(np.uint64), doc, start).astype(np.int64), key)
        # Half of the other hash, the place (below 2 ** 31, as texts are) and whether it is settled share one number.
        rest = np.where(again, 0, check.astype(np.uint64) >> np.uint64(32)) << np.uint64(32) | (2 * start + again).astype(np.uint64)
        return pa.table([pa.array(c) for c in (key, rest.astype(np.int64), doc)], ["key", "rest", "doc"])

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = _whole(batches)
        if columns:
            key, rest, doc = columns
            check, place = np.divmod(rest.astype(np.uint64), np.uint64(1 << 32))
            order = np.lexsort((place, doc, check, key))
            key, check, doc, place = (c[order] for c in (key, check, doc, place))
            start, again = place // np.uint64(2), place % np.uint64(2) == 1
            again[1:] |= (key[1:] == key[:-1]) & (check[1:] == check[:-1])
            yield _batch("doc start many", doc[again], start[again], np.ones(again.sum()))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        doc, start, many = (found.column(c).to_numpy() for c in ("doc", "start", "many"))
        order = np.argsort(doc, kind="stable")
        doc, start, many = doc[order], start[order], many[order]
        ids, rows = texts.column("doc_id").to_numpy(), []
        for first, end, buf, offsets in chunks(texts.column("text")):
            for k in range(first, end):
                own = buf[offsets[k - first]:offsets[k - first + 1]]
                a, b = np.searchsorted(doc, [ids[k], ids[k] + 1])
                edge = np.bincount(start[a:b], minlength=len(own) + 1) - np.bincount(start[a:b] + many[a:b] + n - 1, minlength=len(own) + 1)
                gone = np.cumsum(edge)[:-1] > 0
                turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
                rows.append((int(ids[k]), len(own), [{"start": int(x), "end": int(y)} for x, y in turns], own[~gone].tobytes()))
        return pa.Table.from_pylist([dict(zip(("doc_id", "n_bytes", "spans", "kept"), r)) for r in rows], pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    samples = documents.mapInArrow(sample, "key bigint, whole bigint, check bigint, doc bigint, start bigint, many bigint, state bigint")
    samples.repartition("key").mapInArrow(settle, "doc bigint, start bigint, many bigint, open bigint").write.parquet(f"{place}/samples")
    settled = spark.read.parquet(f"{place}/samples")
    unsure = by_block(documents, "doc_id").cogroup(by_block(settled.filter("open = 1"), "doc")).applyInArrow(
        windows, "key bigint, rest bigint, doc bigint")
    unsure.repartition("key").mapInArrow(later, "doc bigint, start bigint, many bigint").write.parquet(f"{place}/windows")
    found = settled.filter("open = 0").select("doc", "start", "many").union(spark.read.parquet(f"{place}/windows"))
    return by_block(documents, "doc_id").cogroup(by_block(found, "doc")).applyInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document under ``root`` keeps without its 100-byte repeats."""
    found = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
