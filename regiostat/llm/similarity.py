"""Joining documents whose sets of word n-grams have a high Jaccard similarity.

A document that overlaps another in at least T of its shingles also meets it on
the shortest of its inverted lists.  So each document posts only its rarest
shingles; documents that meet on enough of them form small neighbourhoods, and
within one a search merges each document's short lists, looks its long lists up
by binary search, and keeps those that reach the overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators.components import components
from regiostat.llm.textbytes import chunks, shingles, words
from regiostat.llm.totals import summed
from regiostat.session import new_table_path

#: The corpus's shingles share 2 to this many counters, which tell frequent ones from the rest.
COUNTER_BITS = 21
#: Short lists that two similar documents must meet on: so many, and one more for each so many shingles.
MEETINGS, SHINGLES_A_MEETING = 3, 40
#: Members up to which the pairs of a list are looked at one by one.
SHORT_LIST = 24
#: Documents and shingles of a neighbourhood searched in one task; larger ones are searched block against block.
BLOCK, BLOCK_SHINGLES = 6000, 3_000_000
#: How much dearer it is to merge a list than to look a document up in it, from the published method's own measurements.
PROBE_WEIGHT = 0.0085
#: Documents looked up in lists at once.
PROBES = 1 << 19


def _ranks(documents: DataFrame, n: int, bits: int = COUNTER_BITS) -> np.ndarray:
    """How frequent the shingles of each counter are, in steps of a logarithm.

    All counters gather rare shingles alike, so only what one holds beyond the
    median is due to a frequent shingle, however large the corpus is.
    """
    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, buf, offsets in chunks(batch.column(0)):
            np.add.at(total, _counter(shingles(*words(buf, offsets), n)[0], 1 << bits), 1)

    counts = summed(documents.select("text"), count, 1 << bits)
    return np.minimum(4 * np.log2(np.maximum(counts - int(np.median(counts)), 0) + 1), 255).astype(np.uint8)


def _counter(found: np.ndarray, counters: int) -> np.ndarray:
    return (found >> np.uint64(65 - counters.bit_length())).astype(np.int64)


def _meetings(size, need, least):
    """Lists of each of two similar sets that they must meet on, by the smaller set's size; works on numbers and columns."""
    return least(size // SHINGLES_A_MEETING + MEETINGS if isinstance(size, int) else F.floor(size / SHINGLES_A_MEETING) + MEETINGS, need)


def _sets(buf: np.ndarray, offsets: np.ndarray, n: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, the rarest first."""
    found, owner = shingles(*words(buf, offsets), n)
    token = (ranks[_counter(found, len(ranks))].astype(np.uint64) << np.uint64(56)) | (found & np.uint64((1 << 56) - 1))
    by = np.argsort(owner, kind="stable")
    token, bounds = token[by], np.searchsorted(owner[by], np.arange(len(offsets)))
    for a, b in zip(bounds[:-1], bounds[1:]):
        yield np.unique(token[a:b])


def _search(sets: list[np.ndarray], percent: int, blocks: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the similar sets of a neighbourhood into components; sets of one block are only compared if there is no other."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    leader = np.arange(n)
    # Numbers of four bytes, and nothing kept that isn't needed again: a neighbourhood has millions of shingles.
    tokens = np.concatenate(sets)
    by = np.argsort(tokens, kind="stable")
    tokens = tokens[by]
    new = np.ones(len(tokens), bool)
    np.not_equal(tokens[1:], tokens[:-1], out=new[1:])
    del tokens
    start = np.append(np.flatnonzero(new), len(new))
    length = np.diff(start)
    entries = np.cumsum(new, dtype=np.int64)
    entries -= 1
    place = np.empty(len(by), np.int32)
    place[by] = entries
    members = np.repeat(np.arange(n, dtype=np.int32), sizes)[by]
    del by, new
    entries *= n
    entries += members  # all lists in one ascending array
    first = np.cumsum(sizes) - sizes
    links = []
    for x in range(n):
        own = place[first[x]:first[x] + sizes[x]]
        own = own[np.argsort(length[own], kind="stable")]
        need = -(-percent * sizes[x] // 100)  # of any similar set, whatever its size
        # The longest lists are only looked into for sets that the others have brought near the overlap.
        long = min(int(need / (PROBE_WEIGHT * math.log2(length[own[-1]] + 1) + 1)), need - 1)
        merged = own[:sizes[x] - long]
        merged = merged[length[merged] > 1]
        if not len(merged):
            continue
        near, shared = np.unique(np.concatenate([members[start[t]:start[t + 1]] for t in merged]), return_counts=True)
        # The overlap b of similar sets x and y satisfies 100 b >= percent (|x| + |y| - b).
        least = -(-percent * (sizes[x] + sizes[near]) // (100 + percent))
        fits = (near > x) & (leader[near] != leader[x]) & (shared + long >= least)
        if blocks[0] != blocks[-1]:
            fits &= blocks[near] != blocks[x]
        near, shared, least = near[fits], shared[fits], least[fits]
        lists, step = own[sizes[x] - long:].astype(np.int64) * n, PROBES // (long + 1) + 1
        for k in range(0, len(near), step):
            wanted = lists + near[k:k + step, None]
            shared[k:k + step] += (entries[np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)] == wanted).sum(axis=1)
        for y in near[shared >= least].tolist():
            if leader[x] != leader[y]:
                leader[leader == leader[y]] = leader[x]
                links.append((x, y))
    return links


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when they share at least ``percent`` of the
    distinct ``n``-word shingles that either has; fewer words form one shingle.
    ``component_id`` is the smallest ``doc_id`` reachable over links.  A null or
    blank text has no shingles and is linked with nothing.  ``doc_id`` must be a
    unique integer; other columns are ignored, and an empty table gives no rows.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    ranks = _ranks(documents, n)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, whole, rare = [], [], []
            for _, _, buf, offsets in chunks(batch.column(1)):
                for own in _sets(buf, offsets, n, ranks):
                    need = -(-percent * len(own) // 100)
                    size.append(len(own))
                    whole.append(int(np.bitwise_xor.reduce(own * np.uint64(0x9E3779B97F4A7C15) ^ (own >> np.uint64(29))).astype(np.int64)) if len(own) else None)
                    rare.append(own[:len(own) - need + _meetings(len(own), need, min)].astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(whole, pa.int64()), pa.array(rare, pa.list_(pa.int64()))],
                                             ["doc_id", "size", "whole", "rare"])

    place = new_table_path(spark, "similarity")
    documents.mapInArrow(post, "doc_id bigint, size bigint, whole bigint, rare array<bigint>").write.parquet(f"{place}/sets")
    sets = spark.read.parquet(f"{place}/sets")
    # Documents with equal sets are one from here on, under their smallest id.
    equal = sets.filter("whole is not null").groupBy("whole", "size").agg(F.min("doc_id").alias("first"))
    equal.write.parquet(f"{place}/equal")
    equal = spark.read.parquet(f"{place}/equal")
    posts = sets.join(equal.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "size", F.explode("rare").alias("token"))
    lists = posts.groupBy("token").agg(F.count("*").alias("members")).filter("members > 1")
    posts.join(lists, "token").write.parquet(f"{place}/lists")
    lists = spark.read.parquet(f"{place}/lists")
    # Long lists are cut by size, as similar sets are in the same class of sizes or in neighbouring ones.
    band = F.floor(F.log("size") / (1e-9 - math.log(percent / 100)) if percent < 100 else F.col("size")).cast("int")
    short = lists.filter(F.col("members") <= SHORT_LIST).select("token", F.lit(-1).alias("part"), "doc_id", "size", F.lit(-1).alias("band"))
    long = lists.filter(F.col("members") > SHORT_LIST).withColumn("band", band).select(
        "token", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("part"), "doc_id", "size", "band")
    parts = long.groupBy("token", "part").agg(F.count("*").alias("members"), F.min("doc_id").alias("head")).filter("members > 1")
    long = long.join(parts, ["token", "part"])
    short = short.union(long.filter(F.col("members") <= SHORT_LIST).select(short.columns))
    own = short.groupBy("token", "part").agg(F.collect_list(F.struct("doc_id", "size", "band")).alias("own"))  # SHORT_LIST at most
    pairs = own.select("part", F.posexplode("own").alias("i", "x"), "own").select("part", "x", F.explode(F.expr("slice(own, i + 2, size(own))")).alias("y"))
    low, high = F.least("x.size", "y.size"), F.greatest("x.size", "y.size")
    pairs = pairs.filter((100 * low >= percent * high) & (F.greatest("x.band", "y.band") == F.col("part")))
    need = _meetings(low, F.ceil(low * percent / 100), F.least)
    meetings = pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"), need.alias("need")).groupBy(
        "a", "b").agg(F.count("*").alias("n"), F.first("need").alias("need")).filter("n >= need").select("a", "b")
    crowds = long.filter((F.col("members") > SHORT_LIST) & (F.col("doc_id") != F.col("head"))).select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    near = components(meetings.union(crowds))
    near = near.union(near.select(F.col("component").alias("id"), "component").distinct())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group = [], None

        def links() -> pa.RecordBatch:
            found = _search([h[1] for h in held], percent, np.array([h[2] for h in held])) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([held[k[i]][0] for k in found], pa.int64()) for i in (0, 1)], ["a", "b"])

        for batch in batches:
            groups = list(zip(*(batch.column(i).to_pylist() for i in range(4))))
            row = 0
            for _, _, buf, offsets in chunks(batch.column(4)):
                for own in _sets(buf, offsets, n, ranks):
                    doc, *key, block = groups[row]
                    row += 1
                    if key != group:
                        yield links()
                        held, group = [], key
                    held.append((doc, own, block))
        yield links()

    sizes = near.join(sets.select(F.col("doc_id").alias("id"), "size"), "id").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.hash("doc_id"), F.col("blocks"))
    # Each block meets every other, and itself.
    met = near.join(sizes, "component").select(F.col("id").alias("doc_id"), "component", "blocks").withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meet = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    texts = documents.join(met.select("doc_id", "component", meet.cast("int").alias("meet"), "block"), "doc_id")
    links = texts.select("doc_id", "component", "meet", "block", "text").repartition("component", "meet").sortWithinPartitions(
        "component", "meet", "block").mapInArrow(search, "a bigint, b bigint")
    joined = components(links).withColumnRenamed("id", "first").withColumnRenamed("component", "smallest")
    first = equal.join(joined, "first", "left").select("whole", "size", F.coalesce("smallest", "first").alias("smallest"))
    return sets.drop("rare").join(first, ["whole", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the documents under ``root``: nine tenths of their three-word shingles are shared."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90)
