"""A hash tree over a dataset, with a proof for every row.

Digests travel up the tree in the order of their nodes' labels: a queue hands
each node the digests of its children, and the node's own digest joins the
queue.  A second sweep in reverse order hands every node the digests beside its
path to the root.  Each task works on one block of neighbouring leaves; the
digests of the blocks are the leaves of the next round, which Spark's shuffle
sorts, so no task holds more than a block.
"""

from __future__ import annotations

from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.text import ascii_lower
from regiostat.session import new_table_path

#: Children of a node.
BRANCH = 8
PATH = "path array<struct<before: string, after: string>>"


def _digest(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def _rise(leaves: list[str], size: int, most: int) -> tuple[list[tuple[int, int, list[str]]], str]:
    """The runs of siblings above a block's leaves, as (level, parent, digests) in the order of their labels, and the top digest.

    ``size`` is the number of leaves of the whole tree: levels, ``most`` of them, end where one node is left.
    """
    queue = [(0, k, own) for k, own in enumerate(leaves)]
    runs, top = [], leaves[0]
    levels = next((k for k in range(most) if BRANCH ** k >= size), most)
    while queue and queue[0][0] < levels:
        level, parent, run = queue[0][0], queue[0][1] // BRANCH, []
        while queue and queue[0][0] == level and queue[0][1] // BRANCH == parent:
            run.append(heappop(queue)[2])
        top = _digest(run)
        runs.append((level, parent, run))
        heappush(queue, (level + 1, parent, top))
    return runs, top


def _fall(runs: list[tuple[int, int, list[str]]], above: list[tuple[str, str]], n: int) -> list[list[tuple[str, str]]]:
    """What lies before and after each of ``n`` leaves, level by level up to the root."""
    waiting = {}
    for level, parent, run in reversed(runs):
        path = waiting.pop((level + 1, parent), above)
        for k in range(len(run)):
            waiting[level, parent * BRANCH + k] = [("".join(run[:k]), "".join(run[k + 1:])), *path]
    return [waiting.get((0, k), above) for k in range(n)]


def numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows``, kept under ``path``, with their ``place`` in their ``tree`` by ``order`` and the ``size`` of the tree."""
    sorted_rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    sorted_rows.withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("at", 33))
    own = Window.partitionBy("tree")
    before = own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    shifts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size"))
    return rows.join(shifts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame, levels: int):
    return nodes.withColumn("block", F.floor(F.col("place") / BRANCH ** levels)).groupBy("tree", "block")


def rise(nodes: DataFrame, path: str, levels: int) -> list[DataFrame]:
    """``nodes`` (``tree``, ``place``, ``size``, ``digest``) and the top nodes of their blocks, round by round until each tree has one."""
    def tops(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block.column("size")[0].as_py()
        top = _rise(block.column("digest").to_pylist(), size, levels)[1]
        return pa.table([block.column("tree").slice(0, 1), block.column("block").slice(0, 1), pa.array([-(-size // BRANCH ** levels)]), pa.array([top])],
                        ["tree", "place", "size", "digest"])

    rounds = [nodes]
    while (rounds[-1].agg(F.max("size")).first()[0] or 1) > 1:
        _blocks(rounds[-1].select("tree", "place", "size", "digest"), levels).applyInArrow(
            tops, "tree string, place bigint, size bigint, digest string").write.parquet(f"{path}/{len(rounds)}")
        rounds.append(nodes.sparkSession.read.parquet(f"{path}/{len(rounds)}"))
    return rounds


def fall(rounds: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The first of ``rounds`` with the ``path`` of each node and the ``subroot`` of its tree, given those of the trees' top nodes."""
    for nodes in reversed(rounds[:-1]):
        def paths(block: pa.Table, top: pa.Table) -> pa.Table:
            block = block.sort_by("place").drop(["block"])
            own = [(x["before"], x["after"]) for x in top.column("path")[0].as_py()]
            runs, _ = _rise(block.column("digest").to_pylist(), block.column("size")[0].as_py(), levels)
            found = _fall(runs, own, len(block))
            steps = pa.StructArray.from_arrays([pa.array([x[i] for p in found for x in p], pa.string()) for i in (0, 1)], ["before", "after"])
            ends = [0]
            for p in found:
                ends.append(ends[-1] + len(p))
            return block.append_column("path", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)).append_column(
                "subroot", pa.array([top.column("subroot")[0].as_py()] * len(block), pa.string()))

        schema = ", ".join(f"`{c}` {kind}" for c, kind in nodes.dtypes)
        tops = above.select("tree", F.col("place").alias("block"), "path", "subroot").groupBy("tree", "block")
        above = _blocks(nodes, levels).cogroup(tops).applyInArrow(paths, f"{schema}, {PATH}, subroot string")
    return above


def proofs(leaves: DataFrame, levels: int = 3) -> tuple[DataFrame, str | None]:
    """``leaves`` with ``subroot`` and ``path``, and the root of all.

    ``leaves`` has a ``tree`` (string, null first), a unique order ``key`` and a
    ``digest``.  Every tree's leaves ascend by key, and the trees' own digests, in
    the order of their names, are the leaves of one more tree.  ``path`` holds
    the digests before and after a row's own, from its siblings to the root.
    An empty table has no root.  One task works on blocks of so many ``levels``.
    """
    spark = leaves.sparkSession
    place = new_table_path(spark, "manifest")
    # An empty name stands for null, so that trees group and sort alike everywhere.
    named = leaves.withColumn("tree", F.when(F.col("tree").isNull(), "").otherwise(F.concat(F.lit("+"), "tree")))
    low = rise(numbered(named, ["key", "digest"], f"{place}/leaves"), f"{place}/rounds", levels)
    subroots = low[-1].select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest")
    high = rise(numbered(subroots, ["key"], f"{place}/trees"), f"{place}/tops", levels)
    root = high[-1].select("digest").first()
    start = high[-1].select(*(c for c in high[-1].columns), F.array().cast(PATH.removeprefix("path ")).alias("path"), F.lit("").alias("subroot"))
    tops = fall(high, start, levels).select(F.col("key").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    if len(low) == 1:  # every leaf is a tree of its own
        return low[0].join(tops.drop("place"), "tree"), root and root.digest
    return fall(low, tops, levels), root and root.digest


def row_digest(*columns: Column) -> Column:
    """The digest of a row: each value behind its length in bytes, so that no two rows are written alike."""
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value), F.lit(":"), value))

    return F.sha2(F.concat(*map(written, columns)), 256)


def proof_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path lead to."""
    return F.aggregate(path, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The proof of every document under ``root``, tried on texts of which a third were put in lower case."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    path = new_table_path(spark, "row_digests")
    documents.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), row_digest(*fields, F.col("text")).alias("digest"),
                     F.when(changed, row_digest(*fields, ascii_lower(F.col("text")))).alias("changed")).write.parquet(path)
    rows, top = proofs(spark.read.parquet(path))
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    rows = rows.select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", F.lit(top).cast("string").alias("root"),
                       F.sha2(beside, 256).alias("proof_sha256"), proof_root(F.coalesce("changed", "digest"), F.col("path")).alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
