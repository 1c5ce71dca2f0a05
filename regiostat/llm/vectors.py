"""Near copies among embeddings.

Vectors are dealt to coarse lists, and what a list's centre leaves of each is
stored as a short code.  A vector looks through its own list and those whose
border is near; table lookups on the codes rule most members out, and the
cosine of the full vectors decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.operators.components import components
from regiostat.session import new_table_path

#: Vectors on which lists and codes are fitted.
SAMPLE = 32768
#: Vectors a list has on average, up to so many lists.
LIST_LENGTH, LISTS = 2000, 1024
#: Parts of a vector that are coded on their own, and codes of each.
PARTS, CODES = 8, 256
#: Borders are near within so many standard deviations of where a neighbour at the greatest distance lies.
DEVIATIONS = 3.0
#: Numbers of the vectors that meet in one task; larger lists are searched block against block.
BLOCK_NUMBERS = 1 << 20
#: Vectors compared with all others of their block at once.
STRIPE = 256


def unit_rows(column: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length 1."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(rows: np.ndarray, k: int, steps: int = 6) -> np.ndarray:
    """``k`` centres of ``rows`` at most, by k-means from rows spread over the sample."""
    found = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)].copy()
    for _ in range(steps):
        own = nearness(rows, found).argmax(axis=1)
        n = np.bincount(own, minlength=len(found))
        order = np.argsort(own, kind="stable")
        full = np.flatnonzero(n)
        found[full] = np.add.reduceat(rows[order], (np.cumsum(n) - n)[full]) / n[full, None]
    return found


def nearness(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Greater for nearer points: half of (the square of a row's length less that of its distance to each point)."""
    return rows @ points.T - (points ** 2).sum(axis=1) / 2


@dataclass
class Index:
    """The centres of the lists, and the codes of each part of what they leave."""

    lists: np.ndarray
    codes: list[np.ndarray]

    def shaped(self, rows: np.ndarray) -> np.ndarray:
        """Rows as long as those of the index; what is cut off can only bring them nearer to each other."""
        width = self.lists.shape[1]
        return np.pad(rows[:, :width], ((0, 0), (0, max(width - rows.shape[1], 0))))

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of what centres leave, and how far each row is from what its codes stand for."""
        parts = np.split(rest, PARTS, axis=1)
        found = [nearness(part, code).argmax(axis=1) for part, code in zip(parts, self.codes)]
        miss = sum(((part - code[k]) ** 2).sum(axis=1) for part, code, k in zip(parts, self.codes, found))
        return np.stack(found, axis=1).astype(np.uint8), np.sqrt(miss)

    def distances(self, rest: np.ndarray, coded: np.ndarray) -> np.ndarray:
        """From each row to what each of the ``coded`` rows stands for, by tables of the distances to all codes."""
        total = np.zeros((len(rest), len(coded)))
        for part, code, own in zip(np.split(rest, PARTS, axis=1), self.codes, coded.T):
            table = (part ** 2).sum(axis=1)[:, None] - 2 * nearness(part, code)
            total += table[:, own]
        return np.sqrt(np.maximum(total, 0))


def fit(vectors: DataFrame, count: int) -> Index:
    """Lists and codes from ``SAMPLE`` of the vectors at most, those with the smallest hashes."""
    picked = vectors.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toArrow().column(0).to_pylist()
    width = -(-max(map(len, picked), default=1) // PARTS) * PARTS
    rows = np.zeros((max(len(picked), 1), width))
    for own, vector in zip(rows, picked):
        own[:len(vector)] = vector
    rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), np.finfo(float).tiny)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), np.finfo(float).tiny)
    lists = centres(rows, min(LISTS, -(-max(count, 1) // LIST_LENGTH)))
    rest = rows - lists[nearness(rows, lists).argmax(axis=1)]
    return Index(lists, [centres(part, CODES) for part in np.split(rest, PARTS, axis=1)])


def posted(vectors: DataFrame, index: Index, least: float) -> DataFrame:
    """Each vector in its own list with its code and the code's ``miss``, and without them in later lists that may hold neighbours.

    Of two neighbours in different lists the one in the earlier list visits the other's.
    """
    reach = np.sqrt(2 - 2 * least)
    gaps = np.sqrt(np.maximum(-2 * nearness(index.lists, index.lists) + (index.lists ** 2).sum(axis=1)[:, None], 1e-12))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for length in np.unique(lengths).tolist():
                own = batch.filter(pa.array(lengths == length))
                for at in range(0, len(own), 4096):
                    part = own.slice(at, 4096)
                    rows = index.shaped(unit_rows(part.column(2)))
                    near = nearness(rows, index.lists)
                    home = near.argmax(axis=1)
                    border = (near.max(axis=1)[:, None] - near) / gaps[home]
                    visits = (border <= reach * min(1.0, DEVIATIONS / np.sqrt(length))) & (np.arange(len(index.lists)) > home[:, None])
                    codes, miss = index.encode(rows - index.lists[home])
                    guest, hosts = np.nonzero(visits)
                    row = np.concatenate([np.arange(len(part)), guest])
                    stay = pa.array([c.tobytes() for c in codes] + [None] * len(guest), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(row)).columns, pa.array(np.concatenate([home, hosts]).astype(np.int32)), stay, pa.array(np.concatenate([miss, np.zeros(len(guest))]))],
                        ["label", "vec_id", "vector", "n", "list", "code", "miss"])

    kinds = dict(vectors.dtypes)
    return vectors.select("label", "vec_id", "vector", "n").mapInArrow(
        run, f"label {kinds['label']}, vec_id bigint, vector {kinds['vector']}, n bigint, list int, code binary, miss double")


def linked(index: Index, least: float, centre: int, vectors: np.ndarray, code: list, miss: np.ndarray, n: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of links of each vector, copies counted, and the first vector of its component.

    Vectors without a code are guests, which only meet members; if there are two blocks, only vectors of different ones meet.
    """
    reach, rest = np.sqrt(2 - 2 * least), index.shaped(vectors) - index.lists[centre]
    is_member = np.array([c is not None for c in code])
    member = np.flatnonzero(is_member)
    coded = np.frombuffer(b"".join(code[k] for k in member), np.uint8).reshape(-1, PARTS)
    links, leader = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    for first in range(0, len(vectors), STRIPE):
        own = np.arange(first, min(first + STRIPE, len(vectors)))
        # A pair of members is looked at once, by the later of them; a guest looks at all members.
        near = (member < own[:, None]) | ~is_member[own, None]
        if block[0] != block[-1]:
            near &= block[member] != block[own, None]
        near &= index.distances(rest[own], coded) <= reach + miss[member] + 1e-6
        some = np.flatnonzero(near.any(axis=0))
        other = member[some]
        near = near[:, some] & (vectors[own] @ vectors[other].T >= least)
        links[own] += near @ n[other]
        links[other] += n[own] @ near
        a, b = np.nonzero(near)
        a, b = leader[own[a]], leader[other[b]]
        for pair in np.unique(np.stack([a, b], axis=1)[a != b], axis=0):
            low, high = sorted(leader[pair])
            leader[leader == high] = low
    return links, leader


def near_vectors(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` of every row of ``embeddings`` (``vec_id``, ``embedding``, ``label``).

    Vectors of one label and length are linked when their cosine is at least
    ``least``.  Rows with a null label, and vectors that are null, empty, zero or
    hold null or non-finite numbers, are linked with nothing.  ``component_id``
    is the smallest ``vec_id`` reachable over links.  Repeated rows count as
    copies; other columns are ignored, and an empty table gives no rows.
    """
    spark = embeddings.sparkSession
    path = new_table_path(spark, "vectors")
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.when(usable, F.col("embedding")).alias("vector"))
    # Copies are one vector from here on, under their smallest id.
    rows.filter("vector is not null").groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    index = fit(distinct, distinct.count())
    posted(distinct, index, least).write.parquet(f"{path}/lists")
    lists = spark.read.parquet(f"{path}/lists").withColumn("length", F.size("vector"))

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by([("block", "ascending"), ("vec_id", "ascending")])
        ids, n, miss, block = (group.column(c).to_numpy() for c in ("vec_id", "n", "miss", "block"))
        links, first = linked(index, least, group.column("list")[0].as_py(), unit_rows(group.column("vector")), group.column("code").to_pylist(), miss, n, block)
        some = links > 0
        return pa.table([ids[some], links[some], ids[first[some]]], ["vec_id", "links", "other"])

    keys = ["label", "length", "list"]
    blocks = lists.groupBy(*keys).agg(F.ceil(F.count("*") * F.col("length") / BLOCK_NUMBERS).cast("int").alias("blocks"))
    met = lists.join(blocks, keys).withColumn("block", F.pmod(F.hash("vec_id"), F.col("blocks"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))  # each block meets every other, and itself
    met = met.withColumn("meet", F.least("block", "other") * F.col("blocks").cast("long") + F.greatest("block", "other"))
    met.groupBy(*keys, "meet").applyInArrow(search, "vec_id bigint, links bigint, other bigint").write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    joined = components(links.select(F.col("vec_id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("id", "vec_id")
    found = distinct.join(links.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(joined, "vec_id", "left").select(
        "label", "vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among the embeddings under ``root``; the first of each group is ``kept``."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
