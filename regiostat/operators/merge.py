"""Keyed merges: latest row per key, a versioned keyed store, and cursor loads.

Landed rows are merged by key with "greatest load wins, then greatest row
id".  That rule is a maximum, so merging is associative, commutative and
idempotent: the result does not depend on load order or partitioning, and
replaying a load changes nothing.  The per-key maximum is an aggregate, not a
window, so no task has to hold all rows of a key.  Rows are dealt by key first:
combined before the shuffle, whole splits of landed files would be sorted in
memory, though few of their rows share a key.  When a batch meets rows that a store holds already,
a shuffle of key hashes finds the rows that may share a key, and only those move.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Sequence
from contextlib import nullcontext
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiostat.functions.marks import may_be_among
from regiostat.session import unsorted_writes


def keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL (the others are set aside)."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def keys_missing(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL in some key column; they are never merged."""
    return df.filter(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("load_id", "row_id"),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row that is greatest in ``order``.

    ``columns`` names those wanted besides the keys; others are dropped before
    the merge, so they are neither read nor shuffled.  Ties in ``order`` are
    broken by the remaining columns, so the choice is deterministic even between
    rows that are not exact copies.  Output columns keep the input order.
    """
    keys, order = list(keys), list(order)
    if columns is not None:
        df = df.select(*[c for c in df.columns if c in {*keys, *order, *columns}])
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_latest")
    merged = df.repartition(*keys).groupBy(*keys).agg(packed)
    return merged.select(
        *[F.col(k) if k in keys else F.col(f"_latest.{k}").alias(k) for k in df.columns]
    )


def may_share_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Whether another row may have the same key: true for all rows where one has, and for few others."""
    own = F.xxhash64(*keys)
    return may_be_among(own, df.groupBy(own.alias("key")).count().filter("count > 1").select("key"))


def latest_of_few(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("load_id", "row_id")) -> DataFrame:
    """The rows of ``latest_per_key`` for wide rows that seldom share a key: only those that may do are moved."""
    shared = may_share_key(df, keys)
    return df.filter(~shared).unionByName(latest_per_key(df.filter(shared), keys, order))


def _safe_name(batch_id: str) -> str:
    return re.sub(r"[^0-9A-Za-z_.-]", "_", str(batch_id))


def escape_path_name(value: str) -> str:
    """A partition value as Spark writes it in a folder name (Hive-style escaping)."""
    return "".join(
        f"%{ord(ch):02X}" if ch in '"#%\'*/:=?\\\x7f{[]^' or ord(ch) < 0x20 else ch
        for ch in value
    )


class KeyedStore:
    """A keyed table on plain Parquet that is merged batch by batch.

    Data lives under ``<path>/data`` as ``[<partition>=<value>/]version=<v>``
    folders.  A merge reads only the partitions its batch touches, merges them
    with the batch, writes them as a new version and then appends one row to
    the store's commit log; partitions the batch does not touch are not
    rewritten.  Readers take, per partition, the latest committed version, so
    a path that is being read is never overwritten, an attempt that stopped
    before its commit is never read (each attempt writes its own version
    folder), and a batch that is already committed is skipped.  Rows with a
    NULL key column are written beside the store under ``_set_aside`` instead
    of being merged; an empty batch is committed without rewriting anything.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str] = ("load_id", "row_id"),
        partition_by: Sequence[str] = (),
        schema: T.StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.partition_by = list(partition_by)
        self.schema = schema

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    @property
    def _data_path(self) -> str:
        return f"{self.path}/data"

    _LOG_SCHEMA = ("batch_id STRING, version STRING, partitions STRING, number BIGINT, "
                   "loads STRING, cursors STRING")

    def commits(self) -> DataFrame | None:
        """The commit log, one row per merged batch, or None for an empty store."""
        try:
            return self.spark.read.schema(self._LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException:
            return None

    def _log_rows(self) -> list:
        log = self.commits()
        # One row per committed batch (a day's load): small enough to read whole.
        return [] if log is None else sorted(log.collect(), key=lambda r: r.number)

    def committed_batches(self) -> set[str]:
        """Batch ids already merged."""
        return {r.batch_id for r in self._log_rows()}

    def last_batch(self) -> str | None:
        """The most recently committed batch id, or None for an empty store."""
        log = self._log_rows()
        return log[-1].batch_id if log else None

    def merged_loads(self) -> set[str]:
        """The loads that the committed batches held."""
        return {load for r in self._log_rows() for load in json.loads(r.loads or "[]")}

    def cursors(self) -> dict[str, str]:
        """The load cursors after the last commit that moved them."""
        return next((json.loads(r.cursors) for r in reversed(self._log_rows()) if r.cursors), {})

    def merge_new_loads(self, landed: DataFrame, load: str = "load_id") -> DataFrame | None:
        """Merge the loads of ``landed`` that no commit names yet, whenever they arrive.

        Rows without a load come along with any new load, as merging them again changes nothing.
        """
        merged = self.merged_loads()
        new = loads_not_in(landed, merged, load)
        if not new and self.committed_batches():
            return self.current()
        rows = landed.filter(F.col(load).isin(new) | F.col(load).isNull()) if merged else landed
        return self.merge(rows, batch_name(new), new)

    def set_aside(self, batch_id: str) -> DataFrame:
        """Rows of a merged batch that had a NULL key column."""
        try:
            return self.spark.read.parquet(f"{self.path}/_set_aside/{_safe_name(batch_id)}")
        except AnalysisException:  # there were none
            return self.current().limit(0)

    @staticmethod
    def _versions_of(rows) -> dict[tuple, str]:
        latest: dict[tuple, str] = {}
        for r in rows:
            for part in json.loads(r.partitions):
                latest[tuple(part)] = r.version
        return latest

    def latest_versions(self) -> dict[tuple, str]:
        """Per partition value tuple, the version that holds it now."""
        return self._versions_of(self._log_rows())

    def _leaf(self, part: tuple, version: str) -> str:
        dirs = [f"{c}={escape_path_name(str(v))}" for c, v in zip(self.partition_by, part)]
        return "/".join([self._data_path, *dirs, f"version={version}"])

    def _read(self, versions: dict[tuple, str]) -> DataFrame | None:
        if not versions:
            return None
        reader = self.spark.read.option("basePath", self._data_path)
        if self.schema is not None:
            reader = reader.schema(T.StructType(
                list(self.schema.fields) + [T.StructField("version", T.StringType())]))
        paths = [self._leaf(part, v) for part, v in sorted(versions.items())]
        df = reader.parquet(*paths).drop("version")
        return df.select(*self.schema.fieldNames()) if self.schema is not None else df

    def current(self) -> DataFrame | None:
        """The latest committed rows of every partition, or None for an empty store."""
        return self._read(self.latest_versions())

    def merge(self, batch: DataFrame, batch_id: str, loads: Sequence = (),
              cursors: dict[str, str] | None = None) -> DataFrame:
        """Merge one batch by key; a batch already committed is skipped.

        The commit also records the ``loads`` that the batch holds and the
        ``cursors`` after it, so a stop leaves either all of it or nothing.
        """
        log = self._log_rows()
        latest = self._versions_of(log)
        if str(batch_id) in {r.batch_id for r in log}:
            return self._read(latest)
        columns = self.schema.fieldNames() if self.schema is not None else batch.columns
        incoming = keys_present(batch.select(*columns), self.keys)
        # Distinct partition values of one batch (tables or topics, a few dozen), and whether keys are whole or have a NULL.
        whole = F.forall(F.array(*[F.col(k).isNotNull() for k in self.keys]), lambda x: x)
        found = batch.select(*[F.col(c).alias(f"_{c}") for c in self.partition_by], whole.alias("whole")).distinct().collect()
        touched = sorted(tuple(r)[:-1] for r in found if r.whole)
        if not all(r.whole for r in found):
            # Set aside beside the store, never merged.
            keys_missing(batch.select(*columns), self.keys).write.mode("overwrite").parquet(
                f"{self.path}/_set_aside/{_safe_name(batch_id)}"
            )
        version = f"{_safe_name(batch_id)}-{uuid.uuid4().hex[:12]}"
        if touched:
            previous = self._read({p: latest[p] for p in touched if p in latest})
            if previous is None:
                merged, writing = latest_per_key(incoming, self.keys, self.order), nullcontext()
            else:  # Stored rows stay where they are, unless the batch may hold their keys.
                merged = latest_of_few(previous.unionByName(incoming), self.keys, self.order)
                writing = unsorted_writes(merged.sparkSession)
            with writing:
                (
                    merged.withColumn("version", F.lit(version))
                    .write.mode("append")
                    .partitionBy(*self.partition_by, "version")
                    .parquet(self._data_path)
                )
        self.spark.createDataFrame(
            [(str(batch_id), version, json.dumps([list(p) for p in touched]), len(log) + 1,
              json.dumps([str(x) for x in loads]), None if cursors is None else json.dumps(cursors))],
            self._LOG_SCHEMA,
        ).coalesce(1).write.mode("append").parquet(self._log_path)
        latest.update({p: version for p in touched})
        return self._read(latest)


def loads_not_in(landed: DataFrame, merged: set[str], load: str = "load_id") -> list:
    """The loads in ``landed``, in ascending order, that are not among the ``merged`` ones."""
    # One value a load: as many as deliveries, whatever their size.
    found = [r[0] for r in landed.select(load).distinct().collect() if r[0] is not None]
    return sorted(x for x in found if str(x) not in merged)


def batch_name(loads: Sequence) -> str:
    """A batch id that follows from the loads alone, so that a retry has the same."""
    return "loads-" + hashlib.sha1(repr([str(x) for x in loads]).encode()).hexdigest()[:16]


def rows_past_cursors(landed: DataFrame, stored: dict[str, str] | None = None, group: str = "table_name",
                      period: str = "time", load: str = "load_id", start: str = "0000000000") -> DataFrame:
    """The rows that daily cursor loads would apply, taking every load of ``landed`` in ascending order.

    Before each load the cursor of a group is the greatest period applied so
    far, by ``stored`` or an earlier load; rows before it are skipped.  If the
    greatest period M of a load is at or above the cursor c, the cursor becomes
    M; otherwise it stays c.  So the cursor before a load is the greatest period
    of all earlier ones: a prefix maximum over the small (group, load) table.
    """
    per_load = landed.groupBy(group, load).agg(F.max(period).alias("_load_max"))
    w = Window.partitionBy(group).orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    known = F.lit(start)
    if stored:
        pairs = [F.lit(x) for pair in sorted(stored.items()) for x in pair]
        known = F.coalesce(F.element_at(F.create_map(*pairs), F.col(group)), known)
    cursors = per_load.select(group, load, F.greatest(F.max("_load_max").over(w), known).alias("_cursor"))
    return landed.join(cursors, [group, load]).filter(F.col(period) >= F.col("_cursor")).drop("_cursor").select(*landed.columns)


def replay_cursor_loads(landed: DataFrame, keys: Sequence[str], load: str = "load_id", row: str = "row_id") -> DataFrame:
    """The store after applying every load in ascending order with the cursor rule."""
    return latest_per_key(keys_present(rows_past_cursors(landed, load=load), keys), keys, (load, row)).select(*landed.columns)


class ShardedLoad:
    """Consolidates per-shard landed tables into one keyed store.

    A shard is one delivery of one source table, identified by ``shard_cols``
    (by default the table id and the load).  Shards already merged are
    skipped on a re-run; the new ones are merged as one batch named after
    them, so a retry after a failure redoes exactly that batch.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 shard_cols: Sequence[str] = ("stats_data_id", "load_id"),
                 order: Sequence[str] = ("load_id", "row_id"),
                 partition_by: Sequence[str] = (), schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.shard_cols = list(shard_cols)
        self.store = KeyedStore(spark, f"{self.path}/store", keys, order, partition_by, schema)

    @property
    def _shards_path(self) -> str:
        return f"{self.path}/_shards"

    def loaded_shards(self) -> DataFrame | None:
        if not self.store.committed_batches():
            return None
        try:
            return self.spark.read.parquet(self._shards_path)
        except AnalysisException:
            return None

    def load(self, landed: DataFrame) -> DataFrame | None:
        """Merge the shards of ``landed`` that are not loaded yet; return the store."""
        loaded = self.loaded_shards()
        fresh = landed if loaded is None else landed.join(loaded, self.shard_cols, "left_anti")
        # One row per shard: a table id and a load, far fewer than the rows.
        shards = sorted(tuple(r) for r in fresh.select(*self.shard_cols).distinct().collect())
        if not shards:
            return self.store.current()
        batch_id = batch_name(shards)
        merged = self.store.merge(fresh, batch_id)
        fresh.select(*self.shard_cols).distinct().write.mode("append").parquet(self._shards_path)
        return merged
