"""Quality rules: counts that show broken texts, and likeness to trusted text.

Likeness compares two multinomials over hashed words and word pairs, one of
trusted documents and one of the whole corpus: the mean over a text's n-grams of
the logarithm of their ratio.  The bound is the score that all but a small share
of the trusted documents reach, so the same rule decides on every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.functions.marks import may_be_among
from regiostat.llm.text import words
from regiostat.session import new_table_path

BUCKETS = 10_000
#: Share of the trusted documents that may fall below the bound.
BELOW = 0.005
#: Digits to which scores are told apart when the bound is set.
SCORE_DIGITS = 4
#: Bits for a word's place in its text; no text has more than 2**30 words.
PLACE_BITS = 30


def neighbours(hashes: Column) -> Column:
    """A hash of every two neighbouring ``hashes``, in order."""
    last = F.greatest(F.size(hashes) - 1, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, last), F.slice(hashes, 2, last), lambda a, b: F.xxhash64(a, b))


def with_ngrams(documents: DataFrame, *kept: str) -> DataFrame:
    """``doc_id`` and ``kept`` with the ``_words`` of each text, their hashes (``_ones``) and those of word pairs (``_twos``)."""
    own = documents.select("doc_id", *kept, words(F.col("text")).alias("_words"))
    return own.withColumn("_ones", F.transform("_words", lambda w: F.xxhash64(w))).withColumn("_twos", neighbours(F.col("_ones")))


def with_counts(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``_ones`` and ``_twos`` with the counts that the rules need.

    ``n_repeat_words`` counts the words inside three-word windows that the text
    holds twice or more.  A null text has no words and a count of zero for each.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    own = with_ngrams(documents.withColumns({
        "_lines": lines, "_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long")}), "_lines", "_symbols")
    own = own.withColumn("_windows", neighbours(F.col("_twos")))
    # Sorting hash and place together brings equal windows side by side, where there are any ...
    places = F.transform("_windows", lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i.cast("long")))
    own = own.withColumn("_sorted", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(places)).otherwise(
        F.array().cast("array<bigint>")))

    def group(x: Column) -> Column:
        return F.shiftright(x, PLACE_BITS)

    near = F.filter("_sorted", lambda x, i: F.coalesce(group(x) == group(F.get("_sorted", i - 1)), F.lit(False))
                    | F.coalesce(group(x) == group(F.get("_sorted", i + 1)), F.lit(False)))
    # ... and the few that look equal are compared word by word.
    at = F.transform(near, lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int"))
    own = own.withColumn("_near", F.array_sort(F.transform(at, lambda i: F.struct(
        F.slice("_words", i + 1, 3).alias("window"), i.alias("place")))))
    twice = F.filter("_near", lambda x, i: F.coalesce(x["window"] == F.get("_near", i - 1)["window"], F.lit(False))
                     | F.coalesce(x["window"] == F.get("_near", i + 1)["window"], F.lit(False)))
    own = own.withColumn("_twice", F.sort_array(F.transform(twice, lambda x: x["place"])))
    covered = F.transform("_twice", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_twice", i + 1) - p, F.lit(3))))
    return own.select(
        "doc_id", "_ones", "_twos", F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"), F.col("_symbols").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"))


def bucket(ngram: Column) -> Column:
    """The bucket of an n-gram's hash."""
    return F.pmod(ngram, F.lit(BUCKETS)).cast("int")


def may_hold(ids: DataFrame) -> Column:
    """Whether a row's ``doc_id`` may be among ``ids``: true for all that are, and for few others."""
    return may_be_among(F.xxhash64("doc_id"), ids.select(F.xxhash64("doc_id")))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bucket, the log of its probability in trusted text over that in all text, one added to every count."""
    # Joined before the n-grams are made: texts are smaller, should the join have to move them.  Most others need no join.
    marked = may_hold(trusted)
    joined = documents.filter(marked).join(trusted.select("doc_id", F.lit(1).alias("_own")), "doc_id", "left").select("doc_id", "text", "_own")
    others = documents.filter(~marked).select("doc_id", "text", F.lit(None).cast("int").alias("_own"))
    own = with_ngrams(joined.union(others), "_own")
    grams = own.select("_own", F.explode(F.concat("_ones", "_twos")).alias("ngram")).select("_own", bucket(F.col("ngram")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("_own").alias("own"))
    ratios = F.log((F.coalesce("own", F.lit(0)) + 1) / (F.coalesce("own_total", F.lit(0)) + BUCKETS)) - F.log(
        (F.coalesce("n", F.lit(0)) + 1) / (F.coalesce("total", F.lit(0)) + BUCKETS))
    rows = counts.agg(F.sum("n").alias("total"), F.sum("own").alias("own_total"),
                      F.collect_list(F.struct("bucket", "n", "own")).alias("buckets")).select(
        "total", "own_total", F.explode("buckets").alias("b")).select("b.bucket", "b.n", "b.own", "total", "own_total")
    table = [0.0] * BUCKETS
    for row in rows.select("bucket", F.round(ratios, 6).alias("ratio")).collect():  # one row a bucket
        table[row.bucket] = row.ratio
    return table


def likeness(table: list[float]) -> Column:
    """The mean log ratio over the n-grams in ``_ones`` and ``_twos``; null without any."""
    ratios = F.split(F.lit(",".join(map(str, table))), ",").cast("array<double>")
    total = F.aggregate(F.concat("_ones", "_twos"), F.lit(0.0), lambda a, b: a + F.get(ratios, bucket(b)))
    return total / F.nullif(F.size("_ones") + F.size("_twos"), F.lit(0))


def judge(documents: DataFrame, ratings: DataFrame) -> DataFrame:
    """The counts of every whole text, whether a base rule fails, its likeness to trusted text, and whether it is kept.

    Base rules ask for 50 words and for no more than half of them in repeated
    windows.  ``ratings`` has ``doc_id``, ``quality`` and ``toxic``; documents
    good in both are trusted.  Without any, base rules alone decide.  Extra
    columns are ignored, and repeated rows are all judged.
    """
    trusted = ratings.filter("quality = 1 and toxic = 0").select("doc_id").distinct()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    own = with_counts(documents).withColumn("likeness", likeness(log_ratios(documents, trusted))).withColumn("base_failed", failed)
    # Stored, so that the bound comes from a join of these few numbers and not of the texts.
    place = new_table_path(documents.sparkSession, "rules")
    own.drop("_ones", "_twos").write.parquet(place)
    own = documents.sparkSession.read.parquet(place)
    scores = own.join(trusted, "doc_id", "left_semi")
    # Counted by score first, so that one task can take the percentile of any number of documents.
    steps = scores.groupBy(F.round("likeness", SCORE_DIGITS).alias("s")).agg(F.count("*").alias("n"))
    bound = steps.agg(F.percentile("s", F.lit(BELOW), F.col("n")).alias("bound")).first().bound
    passes = F.lit(True) if bound is None else F.coalesce(F.col("likeness") >= bound, F.lit(False))
    return own.withColumn("kept", ~F.col("base_failed") & passes)


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document under ``root``."""
    found = judge(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likeness")
