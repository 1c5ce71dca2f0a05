"""How filters of a corpus interact: what each removes, and what it would remove in any other order.

Documents that fail the same filters behave alike in every order, so they are
counted first: at most one cell for each part of the corpus and set of failed
filters.  Each cell is then folded through all orders of the filters, and the
folds of a part are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiostat.llm.text import words
from regiostat.session import new_table_path

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
STEP = f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>"


def own_failures(text: Column) -> list[Column]:
    """Whether a text is short, repeats its words, shouts, or holds markup or currency signs."""
    own = words(text)
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(own) < 200, 100 * F.size(F.array_distinct(own)) < 50 * F.size(own), 100 * capitals > 2 * F.length(text), text.rlike("[#$%&*|]")]


def _fold(cell: Column, order: Column) -> Column:
    """What happens to a cell's documents at each step of an order, given as the bits of its filters."""
    def step(before: Column, bit: Column) -> Column:
        gone, fails = before["gone"], cell["failed"].bitwiseAND(bit) != 0
        now = [(~gone & ~fails, "n"), (~gone & fails, "n"), (gone & fails, "n"), (cell["failed"] == bit, "n"), (~gone & fails, "good"), (~gone & fails, "toxic")]
        counts = F.struct(*(F.when(where, cell[what]).otherwise(F.lit(0).cast("long")).alias(c) for c, (where, what) in zip(COUNTS, now)))
        return F.struct((gone | fails).alias("gone"), F.concat(before["steps"], F.array(counts)).alias("steps"))

    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<{STEP}>").alias("steps"))
    return F.aggregate(order, start, step, lambda after: after["steps"])


def fold_orders(cells: DataFrame, filters: str) -> DataFrame:
    """The counts of every ``part``, order of the ``filters`` and step.

    ``cells`` has, for each ``part`` and set of ``failed`` filters (bit 0 for the
    first letter), how many documents there are (``n``) and how many of them are
    ``good`` and ``toxic``, all bigint.  ``shapley`` is what a step's filter
    removes, added up over all orders.  No cells give no rows.
    """
    names = ["".join(order) for order in permutations(filters)]
    orders = F.array(*(F.array(*(F.lit(1 << filters.index(f)).cast("long") for f in order)) for order in names))
    nothing = F.array_repeat(F.struct(*(F.lit(0).cast("long").alias(c) for c in COUNTS)), len(names) * len(filters))

    def add(total: Column, cell: Column) -> Column:
        return F.zip_with(total, F.flatten(F.transform(orders, lambda order: _fold(cell, order))),
                          lambda a, b: F.struct(*((a[c] + b[c]).alias(c) for c in COUNTS)))

    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))  # 2 ** len(filters) at most
    steps = parts.select("part", F.posexplode(F.aggregate("cells", nothing, add)).alias("at", "counts"))
    place = F.floor(F.col("at") / len(filters))
    rows = steps.select("part", F.get(F.array(*map(F.lit, names)), place).alias("filter_order"), (F.col("at") % len(filters) + 1).alias("step"), "counts.*")
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return rows.withColumn("shapley", F.sum("removed").over(own))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts for all orders of five filters, by the ``source`` of ``documents`` (null: an empty string).

    A: under 200 words; B: fewer than half of the words distinct; C: over 2 %
    capitals; D: holds one of ``#$%&*|``; E: the same text has a smaller
    ``doc_id`` anywhere in the table.  A null text is empty.  A null ``doc_id``
    counts as the smallest, and of rows with equal ids and texts all but one are
    copies.  A document is good or toxic if any row of ``labels`` says so.
    Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    read = documents.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("text"))
    failed = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(own_failures(F.col("text")))), F.lit(0)).cast("long")
    read = read.select("doc_id", "part", failed.alias("failed"), F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("check"))
    rated = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        *(F.max(F.when(F.col(c) == 1, 1).otherwise(0)).cast("long").alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    path = new_table_path(documents.sparkSession, "filter_failures")
    read.join(rated, "doc_id", "left").na.fill(0, ["good", "toxic"]).write.parquet(path)
    read = documents.sparkSession.read.parquet(path)
    # All documents count as copies, and then the first of each text as none, so that no text's copies meet in a join.
    copy = 1 << 4
    first = read.groupBy("key", "check").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("own")).select("own.*")
    moved = first.select("part", F.inline(F.array(
        F.struct((F.col("failed") + copy).alias("failed"), F.lit(-1).alias("n"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic")),
        F.struct("failed", F.lit(1).alias("n"), "good", "toxic"))))
    cells = read.select("part", (F.col("failed") + copy).alias("failed"), F.lit(1).alias("n"), "good", "toxic").union(moved)
    return fold_orders(cells.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("n", "good", "toxic"))), "ABCDE")


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """How five filters interact on the documents under ``root``, by source."""
    return audit_filters(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
