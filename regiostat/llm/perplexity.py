"""Scoring texts with a class-based bigram language model.

Frequent words, and the endings that stand for all rarer words, are dealt to
classes by exchange: each moves to the class that makes the training text most
likely, until few move.  Then each rarer word goes to the class that fits the
classes around it best; only words that training text lacks keep the class of
their ending.  A word's probability is that of its class after the class before
it, times the word's share of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiostat.llm.textbytes import chunks, running, stretch, word_bounds
from regiostat.llm.totals import summed
from regiostat.session import new_table_path

#: Words that move between classes one by one, the end of a text included; rarer ones are placed once classes stand.
SINGLE_WORDS = 1024
ENDINGS = 384
CLASSES = 48
SWEEPS = 4
#: The hash that stands for the end of a text.
END = np.uint64(1)
UNSEEN = 0.5


def tokens(buf: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the ending of every word and of each text's end, and where each text's tokens start among them."""
    starts, ends, first = word_bounds(buf, offsets)
    word = stretch(running(buf, lower=True), starts, ends)
    ending = stretch(running(buf, lower=True), np.maximum(starts, ends - 2), ends) % np.uint64(ENDINGS)
    return (np.insert(word, first[1:], END), np.insert(ending.astype(np.int64), first[1:], 0), first + np.arange(len(first)))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """The class of each unit, given how often each follows each."""
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    home = np.empty(len(pairs), np.int64)
    home[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[home]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for u in order:
            after, before, own = pairs[u] @ member, pairs[:, u] @ member, pairs[u, u]
            if not after.any() and not before.any():
                continue
            old = home[u]
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] += own
            after[old] -= own
            before[old] -= own
            held = f(joint)
            diagonal = np.diagonal(joint)
            gain = (f(joint + after) - held).sum(axis=1) + (f(joint + before[:, None]) - held).sum(axis=0)
            gain += f(diagonal + after + before + own) + f(diagonal) - f(diagonal + after) - f(diagonal + before)
            for side, more in ((joint.sum(axis=1), after.sum() + own), (joint.sum(axis=0), before.sum() + own)):
                gain -= f(side + more) - f(side)
            new = int(gain.argmax())
            moved += new != old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            member[u], home[u] = 0, new
            member[u, new] = 1
        if moved * 100 < len(pairs):
            break
    return home


@dataclass
class ClassModel:
    """All training ``words`` with their count ``n`` and class ``home``; the class of each ending; size, words and log10 of the weight of the classes."""

    words: DataFrame
    endings: np.ndarray
    share_of: np.ndarray
    total: int
    distinct: int


def units_of(word: np.ndarray, ending: np.ndarray, single: np.ndarray, unit: np.ndarray) -> np.ndarray:
    """The unit of each word: its own if it is one of the ``single`` words, else that of its ending after those."""
    at = np.minimum(np.searchsorted(single, word), len(single) - 1)
    return np.where(single[at] == word, unit[at], len(single) + ending)


def previous(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What stands before each token; texts start as after an end."""
    before = np.roll(own, 1)
    before[first[:-1]] = own[-1]
    return before


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, its ``ending`` and its count ``n`` in the column ``text``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [tokens(buf, offsets)[:2] for _, _, buf, offsets in chunks(batch.column(0))]
            if own:
                word, at, n = np.unique(np.concatenate([w for w, _ in own]), return_index=True, return_counts=True)
                ending = np.concatenate([e for _, e in own])[at]
                yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(ending.astype(np.int32)), pa.array(n)], ["word", "ending", "n"])

    found = texts.select("text").mapInArrow(run, "word bigint, ending int, n bigint")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def place(texts: DataFrame, single: np.ndarray, unit: np.ndarray, home: np.ndarray, joint: np.ndarray) -> DataFrame:
    """``word``, ``n`` and class ``home`` of every word that isn't ``single``, by the classes before and after it; of equally good ones the first."""
    after = np.log((joint + UNSEEN) / (joint.sum(axis=0) + UNSEEN * CLASSES))
    before = np.log((joint + UNSEEN) / (joint.sum(axis=1, keepdims=True) + UNSEEN * CLASSES)).T

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, buf, offsets in chunks(batch.column(0)):
                word, ending, first = tokens(buf, offsets)
                units = units_of(word, ending, single, unit)
                own = home[units]
                rare = np.flatnonzero(units >= len(single))
                if len(rare):
                    word, around = word[rare], (previous(own, first) * CLASSES + np.roll(own, -1))[rare]
                    order = np.lexsort((around, word))
                    word, around = word[order], around[order]
                    new = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (around[1:] != around[:-1])])
                    yield pa.RecordBatch.from_arrays([pa.array(word[new].astype(np.int64)), pa.array(around[new].astype(np.int16)),
                                                      pa.array(np.diff(np.r_[new, len(word)]).astype(np.int32))], ["word", "around", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(2)
            row = np.repeat(np.arange(len(batch)), np.diff(held.offsets.to_numpy())) * CLASSES
            around, n = (held.flatten().field(k).to_numpy() for k in (0, 1))
            sides = [np.bincount(row + side, n, len(batch) * CLASSES).reshape(-1, CLASSES) for side in np.divmod(around.astype(np.int64), CLASSES)]
            best = (sides[0] @ after + sides[1] @ before).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(best.astype(np.int32))], ["word", "n", "home"])

    found = texts.select("text").mapInArrow(neighbours, "word bigint, around smallint, n int").repartition("word")
    return found.groupBy("word", "around").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.sum("n").alias("total"), F.collect_list(F.struct("around", "n")).alias("held")).mapInArrow(choose, "word bigint, n bigint, home int")


def train(texts: DataFrame, counts: DataFrame, singles: int = SINGLE_WORDS) -> ClassModel:
    """Learn the classes of all words from the column ``text`` and its words' ``counts``."""
    spark = texts.sparkSession
    is_end = F.col("word") == int(END)
    top = counts.filter(is_end).collect() + counts.filter(~is_end).orderBy(F.desc("n"), "word").limit(singles - 1).collect()
    single = np.array([r.word for r in top] or [int(END)], np.int64).astype(np.uint64)
    unit = np.argsort(single)
    single = single[unit]
    size = len(single) + ENDINGS

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for _, _, buf, offsets in chunks(batch.column(0)):
            word, ending, first = tokens(buf, offsets)
            own = units_of(word, ending, single, unit)
            total[:size * size] += np.bincount(previous(own, first) * size + own, minlength=size * size)

    pairs = summed(texts.select("text"), count, size * size).reshape(size, size)
    home = exchange(pairs)
    member = np.eye(CLASSES)[home]
    frequent = spark.createDataFrame([(r.word, r.n, int(home[k])) for k, r in enumerate(top)], "word bigint, n bigint, home int")
    path = new_table_path(spark, "word_classes")
    place(texts, single, unit, home, member.T @ pairs @ member).union(frequent).write.parquet(path)
    words = spark.read.parquet(path)
    total, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in words.groupBy("home").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():  # one row a class
        total[r.home], distinct[r.home] = r.n, r.words
    return ClassModel(words, home[len(single):], np.log10(total + UNSEEN * (distinct + 1)), int(total.sum()), int(distinct.sum()))


def classes_in(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all tokens in a column of bytes, and where each text's start."""
    first = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[first[0]:first[-1]].astype(np.int64), first - first[0]


def score(documents: DataFrame, model: ClassModel, block: Column, training: Column | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every document.

    How classes follow one another is learnt from the documents marked as
    ``training``, or all.  ``block`` groups documents that are scored together; their
    texts and just their words of the model meet in one task, so a block should
    hold some megabytes.  A null or empty text is its end alone.  Repeated rows
    are all scored, and other columns are ignored.
    """
    spark = documents.sparkSession
    own = documents.select(block.alias("block"), "doc_id", "text", (F.lit(True) if training is None else training).alias("training"))
    endings, share_of, total, distinct = model.endings, model.share_of, model.total, model.distinct

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            for key in np.unique(blocks).tolist():
                texts = batch.column(1).filter(pa.array(blocks == key))
                new = [np.unique(tokens(buf, offsets)[0]) for _, _, buf, offsets in chunks(texts)]
                held[key] = np.unique(np.concatenate([held.get(key, np.zeros(0, np.uint64)), *new]))
        for key, word in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), key)), pa.array(word.astype(np.int64))], ["block", "word"])

    def answer(texts: pa.Table, known: pa.Table) -> pa.Table:
        word = known.column("word").to_numpy().astype(np.uint64)
        order = np.argsort(word)
        word, n, home = word[order], known.column("n").to_numpy()[order], known.column("home").to_numpy()[order]
        out, classes = [], []
        for _, _, buf, offsets in chunks(texts.column("text")):
            found, ending, starts = tokens(buf, offsets)
            count, own = np.zeros(len(found), np.int64), endings[ending]
            if len(word):
                at = np.minimum(np.searchsorted(word, found), len(word) - 1)
                hit = word[at] == found
                count, own = np.where(hit, n[at], 0), np.where(hit, home[at], own)
            seen = np.log10(count + UNSEEN)
            base = seen - np.log10(total + UNSEEN * (distinct + 1))
            sums = [np.add.reduceat(x, starts[:-1]) for x in ((count > 0).astype(np.int64), base, seen - share_of[own])]
            out.append((np.diff(starts), *sums))
            classes.append(pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
                None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(own.astype(np.uint8))]))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
        return pa.table([texts.column("doc_id"), texts.column("training"), *map(pa.array, columns), pa.chunked_array(classes, pa.binary())],
                        ["doc_id", "training", "n_tokens", "n_known", "base_score", "share", "classes"])

    wanted = own.select("block", "text").mapInArrow(ask, "block bigint, word bigint")
    known = wanted.join(model.words, "word").select("block", "word", "n", "home")
    path = new_table_path(spark, "text_classes")
    own.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        answer, "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, share double, classes binary").write.parquet(path)
    classed = spark.read.parquet(path)

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        if len(batch):
            own, first = classes_in(batch.column(0))
            total[:CLASSES * CLASSES] += np.bincount(previous(own, first) * CLASSES + own, minlength=CLASSES * CLASSES)

    joint = summed(classed.filter("training").select("classes"), count, CLASSES * CLASSES).reshape(CLASSES, CLASSES)
    follow = np.log10((joint + UNSEEN) / (joint.sum(axis=1, keepdims=True) + UNSEEN * CLASSES))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own, first = classes_in(batch.column(5))
                full = np.add.reduceat(follow[previous(own, first), own], first[:-1]) + batch.column(4).to_numpy()
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(full)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return classed.drop("training").mapInArrow(finish, "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document under ``root`` with a model of four fifths of them; ``held_out`` marks the fifth."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    training = documents.filter(~held_out)
    place = new_table_path(spark, "word_counts")
    count_words(training).write.parquet(place)
    counts = spark.read.parquet(place)
    model = train(training, counts)
    # Documents that lie together in a file are scored together, in two blocks for each split.
    block = F.xxhash64("_metadata.file_path", "_metadata.file_block_start", F.pmod(F.hash("doc_id"), F.lit(2)))
    found = score(documents, model, block, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
