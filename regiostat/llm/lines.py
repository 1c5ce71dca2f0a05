"""Removing lines that many documents share.

How many documents hold each line is kept in sorted runs of line hashes on
levels.  A new batch adds a run to the lowest level; when a level has gathered
``FANOUT`` runs they are merged into one run of the next level, so every hash is
rewritten a logarithmic number of times however many batches arrive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.text import BLANKS, ascii_lower, settled
from regiostat.session import new_table_path

#: Runs on one level before they are merged.
FANOUT = 3
KEY = ("key", "check")


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def keyed_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and two independent hashes of the line without outer blanks and case; blank lines have no key."""
    lines = documents.select("doc_id", F.posexplode(lines_of(ascii_lower(F.col("text")))).alias("line", "own"))
    own = F.btrim("own", F.lit(BLANKS))
    return lines.select("doc_id", "line", own.alias("own")).filter(F.length("own") > 0).select(
        "doc_id", "line", F.xxhash64("own").alias("key"), F.xxhash64(F.lit(1), F.col("own")).alias("check"))


@dataclass
class LineRuns:
    """Document counts of lines as sorted runs under ``path``; ``runs`` can be stored to go on later.

    With ``firsts`` they also hold the smallest ``doc_id`` that has each line.
    """

    spark: SparkSession
    path: str
    runs: list[tuple[int, str]] = field(default_factory=list)
    written: int = 0
    firsts: bool = False

    def _write(self, counts: DataFrame, level: int) -> None:
        place = f"{self.path}/run-{self.written:06d}"
        counts.sortWithinPartitions(*KEY).write.parquet(place)
        self.written += 1
        self.runs.append((level, place))

    def _merge(self, runs: list[tuple[int, str]], level: int) -> None:
        merged = self.spark.read.parquet(*(place for _, place in runs)).groupBy(*KEY).agg(
            F.sum("documents").alias("documents"), *[F.min("first").alias("first")] * self.firsts)
        self._write(merged, level)
        self.runs = [run for run in self.runs if run not in runs]

    def add(self, batch: DataFrame) -> None:
        """Count the lines of new documents (``doc_id``, ``text``); none of them may have been added before."""
        lines = batch.select("doc_id", F.explode(F.array_distinct(
            F.transform(lines_of(ascii_lower(F.col("text"))), lambda x: F.btrim(x, F.lit(BLANKS))))).alias("own"))
        keys = lines.filter(F.length("own") > 0).select("doc_id", F.xxhash64("own").alias("key"), F.xxhash64(F.lit(1), F.col("own")).alias("check"))
        self._write(keys.groupBy(*KEY).agg(F.count("*").alias("documents"), *[F.min("doc_id").alias("first")] * self.firsts), 0)
        level = 0
        while len(full := [run for run in self.runs if run[0] == level]) >= FANOUT:
            self._merge(full, level + 1)
            level += 1

    def frequent(self, at_least: int) -> DataFrame:
        """Hashes of the lines found in at least so many documents, with their ``first`` document if that is held."""
        if len(self.runs) > 1:
            self._merge(list(self.runs), max(level for level, _ in self.runs) + 1)
        return self.spark.read.parquet(self.runs[0][1]).filter(F.col("documents") >= at_least).drop("documents")


def drop_lines(documents: DataFrame, frequent: DataFrame) -> DataFrame:
    """``documents`` without the lines in ``frequent``, with ``n_lines`` before and ``n_dropped``.

    If ``frequent`` names the ``first`` document of each line, that one keeps it.
    A text that loses nothing stays as it is, null included; one that loses all
    its lines becomes empty.  Columns named ``n_lines`` or ``n_dropped`` are
    replaced.  ``doc_id`` must be unique and not null.
    """
    lines = keyed_lines(documents)
    if "first" in frequent.columns:
        shared = lines.join(frequent, list(KEY)).filter("doc_id != first")
    else:
        shared = lines.join(frequent, list(KEY), "left_semi")
    found = shared.groupBy("doc_id").agg(F.collect_list("line").alias("_gone"))
    own = documents.drop("n_lines", "n_dropped").join(found, "doc_id", "left")
    lines = lines_of(F.col("text"))
    kept = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone"))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"))
    return settled(own.withColumn("_lines", lines).select(
        *(text.alias("text") if c == "text" else F.col(f"`{c}`") for c in documents.columns if c not in ("n_lines", "n_dropped")),
        F.size("_lines").cast("long").alias("n_lines"), F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped")))


def without_shared_lines(documents: DataFrame, at_least: int = 10, batches: int = 4, keep_first: bool = False) -> DataFrame:
    """``documents`` without the lines that at least so many of them hold.

    With ``keep_first`` each such line stays in the document with the smallest
    ``doc_id`` that has it, so that no text is lost from the whole table.
    The table is added to the runs in ``batches``, each a share of the ids, so
    that one batch's counts fit the cluster's disks.  An empty table stays empty.
    """
    spark = documents.sparkSession
    runs = LineRuns(spark, new_table_path(spark, "line_runs"), firsts=keep_first)
    for k in range(batches):
        runs.add(documents.select("doc_id", "text").filter(F.pmod(F.hash("doc_id"), F.lit(batches)) == k))
    return drop_lines(documents, runs.frequent(at_least))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """What every document under ``root`` keeps when lines found in ten documents or more go."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return without_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
