"""Finding passages of benchmark items in documents.

An item's window is ten words in a row, or the whole item if it is shorter.  A
document that holds a window holds all its three-word shingles, so it is enough
to look for one of them: each window is looked up by its shingle that is rarest
in the documents.  Where that shingle stands, the window's start follows from
the shingle's offset, the window must fit into the text, and its words are then
compared one by one.  Texts are searched in stretches that overlap by a window,
so that the work for a text grows with its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.text import ascii_lower, pieces, runs
from regiostat.session import ensure_checkpoint_dir

WINDOW = 10
SHINGLE = 3
#: Windows that one search sends to every executor; more are searched in several blocks.
BLOCK_WINDOWS = 200_000
#: Words in which windows of one stretch of a text start.
STRETCH = 128
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _worded(table: DataFrame, key: str) -> DataFrame:
    return table.select(key, pieces(ascii_lower(F.col("text")), GAP).alias("words"))


def windows_of(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``words`` of every distinct window and the ``items`` (``item_id``) that have it."""
    own = _worded(items.filter("item_id is not null"), "item_id").filter(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    return own.select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window))).alias("words")).groupBy(
        "words").agg(F.collect_set("item_id").alias("items"))


def stretches(own: DataFrame, window: int) -> DataFrame:
    """``words`` of each stretch of a text, where the stretch starts (``base``), and the text's ``n_words``; an empty text has one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH))
    return own.select("doc_id", F.size("words").alias("n_words"), F.explode(F.transform(starts, lambda i: F.struct(
        i.alias("base"), F.slice("words", i + 1, STRETCH + window - 1).alias("words")))).alias("part")).select("doc_id", "n_words", "part.base", "part.words")


def rarest_shingles(own: DataFrame, windows: DataFrame, n: int) -> DataFrame:
    """Each window with its ``n``-word ``shingle`` that is rarest in the documents, and that shingle's ``offset``.

    Windows with a shingle that no document has are left out.
    """
    parts = windows.select("id", "words", "items", F.posexplode(runs(F.col("words"), n)).alias("offset", "shingle"))
    counts = own.select(F.explode(runs(F.col("words"), n)).alias("shingle")).join(
        F.broadcast(parts.select("shingle").distinct()), "shingle").groupBy("shingle").count()
    best = parts.join(counts, "shingle", "left").groupBy("id").agg(
        F.min(F.struct("count", "offset", "shingle")).alias("best"), F.first("words").alias("sought"), F.first("items").alias("items"),
        F.max(F.col("count").isNull()).alias("absent"))
    return best.filter(~F.col("absent")).select("best.shingle", "best.offset", "sought", "items")


def find_items(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row for each ``doc_id``: ``n_words``, ``spans`` (start, length) of item windows in words, and ``items`` found.

    Null or empty texts have no words and no spans.  Rows that repeat a
    ``doc_id`` are taken as one document.  Extra columns are ignored.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    own = _worded(documents, "doc_id")
    wanted = windows_of(items, window).withColumn("id", F.monotonically_increasing_id()).withColumn(
        "n", F.least(F.size("words"), F.lit(SHINGLE))).checkpoint()
    sizes = {r.n: r["count"] for r in wanted.groupBy("n").count().collect()}  # at most three
    # One more row, matched by a marker that every text has, gives each document a row of its own.
    marker = wanted.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("shingle"), F.lit(None).cast("int").alias("offset"),
        F.lit(None).cast("array<string>").alias("sought"), F.lit(None).cast(dict(wanted.dtypes)["items"]).alias("items"))
    searches = [(n, k, 1 + count // BLOCK_WINDOWS) for n, count in sorted(sizes.items(), reverse=True) for k in range(1 + count // BLOCK_WINDOWS)]
    found = []
    for n, k, blocks in searches or [(SHINGLE, 0, 1)]:
        block = wanted.filter((F.col("n") == n) & (F.pmod(F.hash("words"), F.lit(blocks)) == k))
        sought = rarest_shingles(own, block, n).checkpoint()
        placed = stretches(own, window).select("doc_id", "n_words", "base", "words", F.posexplode(F.concat(F.array(F.lit(0).cast("long")), runs(F.col("words"), n))).alias("place", "shingle"))
        start = F.col("place") - 1 - F.col("offset")
        fits = (start >= 0) & (start + F.size("sought") <= F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("sought")) == F.col("sought")
        found.append(placed.join(F.broadcast(sought if found else sought.union(marker)), "shingle").filter(
            F.col("sought").isNull() | (fits & same)).select(
            "doc_id", "n_words", "items",
            F.when(F.col("sought").isNotNull(), F.struct((F.col("base") + start).alias("start"), F.size("sought").alias("length"))).alias("span")))
    return reduce(DataFrame.union, found).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document under ``root`` lies in windows of benchmark items."""
    found = find_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    hit = F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
